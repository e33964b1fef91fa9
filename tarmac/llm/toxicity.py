"""Toxicity scores from a lexicon that also catches misspelled terms.

The lexicon is a trie. Running a word through it while keeping one row of the
edit-distance table per trie node is the intersection of the word's Levenshtein
automaton with the trie: branches end as soon as no completion can stay within
the allowed edits. Each hit is weighed by the words around it, so that a
reported or quoted insult counts less than one hurled at the reader. A logistic
model turns the hits of a text into a score.
"""


import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import pinned, strings

#: Everyday insults that need no labelled data.
INSULTS = ("idiot", "moron", "stupid", "scum", "trash", "worthless", "pathetic", "disgusting", "loser", "clown",
           "imbecile", "bastard", "dumbass", "retard", "bitch", "asshole")
REPORTING = frozenset("said says called calls quote quoted quotes wrote term word reported dit sagte dijo".split())
ADDRESS = frozenset("you your you're youre du dich dein tu te toi vous eres".split())
QUOTES = "\"'“”„«»‘’"
WINDOW = 6
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
INNER = re.compile(r"[\W_]+")
CACHE = 400_000
STEM = "*"


class Lexicon:
    """A trie of terms, and stems (terms that end in ``*``) that a word must begin with exactly."""

    def __init__(self, terms: list[str]) -> None:
        self.root: dict = {}
        self.heads: set[str] = set()
        self.tails: set[tuple[str, int]] = set()
        self.stems = {x.rstrip(STEM) for x in terms if x.endswith(STEM)}
        self.stem_sizes = sorted({len(x) for x in self.stems})
        for word in terms:
            if not word or word.endswith(STEM):
                continue
            node = self.root
            for letter in word:
                node = node.setdefault(letter, {})
            node["end"] = word
            half = len(word) // 2
            self.heads.add(word[:half] if half > 1 else word[:2])
            self.tails |= {(word[half:], n) for n in range(len(word) - 1, len(word) + 2)}
        self.longest = max((len(x) for x in terms), default=0) + 1
        self.sizes = sorted({len(x) for x in self.heads})
        self.ends = sorted({len(x) for x, _ in self.tails})

    def match(self, word: str) -> int | None:
        """Edits (0 or 1) between the word and the nearest term, or None. Short words must match exactly.

        One edit leaves the first or the second half of a term as it is, which
        rules most words out before the trie is walked.
        """
        n = len(word)
        if any(word[:k] in self.stems for k in self.stem_sizes):
            return 0
        if n > self.longest or not (any(word[:k] in self.heads for k in self.sizes) or any((word[-k:], n) in self.tails for k in self.ends)):
            return None
        allowed = 1 if n >= 5 else 0
        best: int | None = None
        todo = [(self.root, list(range(n + 1)))]
        while todo:
            node, row = todo.pop()
            if "end" in node and row[n] <= allowed:
                best = row[n] if best is None else min(best, row[n])
            if min(row) > allowed:
                continue
            for letter, child in node.items():
                if len(letter) == 1:
                    step = [row[0] + 1]
                    for i in range(1, n + 1):
                        step.append(min(step[-1] + 1, row[i] + 1, row[i - 1] + (word[i - 1] != letter)))
                    todo.append((child, step))
        return best


def term_hits(text: str, lexicon: Lexicon, known: dict[str, int]) -> list[float]:
    """Features of one text: exact, misspelled and quoted hits, hits by word and distinct terms.

    ``known`` keeps the distance (-1: no term) of tokens seen before.
    """
    tokens = text.lower().split()
    seen = set(tokens)
    for token in [x for x in seen if x not in known]:
        whole = EDGES.sub("", token)
        found = [lexicon.match(x) for x in {whole, *INNER.split(whole)} if len(x) > 2]
        known[token] = min((x for x in found if x is not None), default=-1)
    hits = {x for x in seen if known[x] >= 0}
    exact = near = quoted = 0.0
    if hits:
        for i, token in enumerate(tokens):
            if token not in hits:
                continue
            around = tokens[max(0, i - WINDOW):i] + tokens[i + 1:i + 1 + WINDOW]
            plain = {EDGES.sub("", x) for x in around}
            cited = token[0] in QUOTES or token[-1] in QUOTES or (
                any(x[0] in QUOTES for x in tokens[max(0, i - WINDOW):i]) and any(x[-1] in QUOTES for x in tokens[i:i + 1 + WINDOW]))
            if (cited or REPORTING & plain) and not ADDRESS & plain:
                quoted += 1
            elif known[token]:
                near += 1
            else:
                exact += 1
    if len(known) > CACHE:
        known.clear()
    total = exact + near
    return [math.log1p(exact), math.log1p(near), math.log1p(quoted), math.log1p(100 * total / max(len(tokens), 20)),
            math.log1p(len(hits)), float(total >= 2)]


def learn_terms(labelled: DataFrame, limit: int = 500, evidence: float = 14.0) -> list[str]:
    """Words and word stems that mark toxic texts in ``labelled`` (text, toxic), strongest first.

    Counts are in texts. A stem that ordinary words share by chance is told by
    the texts that use it at least twice (``**``). ``evidence`` is the
    log-likelihood gain a term must bring over the overall share of toxic texts.
    Whole words are given besides their stems, so that misspelled ones are found too.
    """

    def counted(frames):
        toxic, clean, texts = Counter(), Counter(), Counter()
        for frame in frames:
            for text, label in zip(frame["text"], frame["toxic"]):
                words = Counter(EDGES.sub("", x) for x in (text or "").lower().split())
                stems: Counter = Counter()
                for word, n in words.items():
                    for k in range(4, min(9, len(word))):
                        stems[word[:k] + STEM] += n
                terms = [*words, *stems, *(x + STEM for x, n in stems.items() if n > 1)]
                (toxic if label else clean).update(x for x in terms if len(x) > 3)
                texts[label] += 1
        keys = list(toxic)
        yield pd.DataFrame({"term": strings(keys), "toxic": [toxic[x] for x in keys], "clean": [clean[x] for x in keys]})
        rest = [x for x in clean if x not in toxic]
        yield pd.DataFrame({"term": strings(rest), "toxic": 0, "clean": [clean[x] for x in rest]})
        yield pd.DataFrame({"term": strings([""]), "toxic": [texts[1]], "clean": [texts[0]]})

    counts = pinned(labelled.select("text", "toxic").mapInPandas(counted, "term string, toxic long, clean long")
                    .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic > 2 or term = ''"))
    whole = counts.where("term = ''").first()
    if not whole or not whole["toxic"] or not whole["clean"]:
        return []
    base = whole["toxic"] / (whole["toxic"] + whole["clean"])
    rate = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    gain = F.col("toxic") * F.log(rate / base) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - rate) / (1 - base))).otherwise(0)
    rows = (counts.where("term <> ''").withColumn("gain", gain).where((rate > 0.7) & (F.col("gain") >= evidence))
            .orderBy(F.desc("gain"), F.length("term"), "term").limit(limit).collect())
    chosen: list[str] = []
    for row in rows:
        term = row["term"].rstrip(STEM)
        if not any(x.startswith(term) for x in INSULTS) and not any(
                term.startswith(x.rstrip(STEM)) or x.startswith(term) for x in chosen):
            chosen.append(term + STEM)  # whatever ending follows
    stems = tuple(x.rstrip(STEM) for x in chosen)
    return [*chosen, *(r["term"] for r in rows if not r["term"].endswith(STEM) and r["term"].startswith(stems))]


@dataclass
class ToxicityModel:
    terms: list[str]
    weights: np.ndarray
    intercept: float

    def score(self, features: list[float]) -> float:
        return float(1 / (1 + math.exp(-max(-50.0, min(50.0, float(self.weights @ features) + self.intercept)))))


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int = 8000) -> DataFrame:
    """Distinct (text, toxic) of about ``rows`` labelled documents, picked by a hash of doc_id.

    ``docs`` holds doc_id and text, ``labels`` one row (doc_id, toxic) for each
    labelled document. The picked ids go to the texts, so no text is shuffled
    that is not picked.
    """
    labels = labels.where(F.col("toxic").isNotNull())
    share = rows / max(labels.count(), 1)
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).select("doc_id", "toxic")
    return pinned(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic").distinct())


def train_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit on ``labelled`` (text, toxic 0 or 1), a few thousand rows; null labels are left out.

    Without rows of both labels the model falls back on the built-in lexicon
    with fixed weights: two hits make a text toxic.
    """
    labelled = labelled.where(F.col("toxic").isNotNull())
    terms = [*INSULTS, *learn_terms(labelled)]
    lexicon = Lexicon(terms)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        known: dict[str, int] = {}
        return texts.map(lambda x: term_hits(x or "", lexicon, known))

    data = pinned(labelled.select(F.col("toxic").cast("double").alias("label"), features("text").alias("hits")))
    if data.select("label").distinct().count() < 2:
        return ToxicityModel(terms, np.array([0.5, 0.3, 0.1, 0.3, 0.5, 3.0]), -4.0)
    fitted = LogisticRegression(maxIter=20, regParam=1e-3).fit(data.select("label", array_to_vector("hits").alias("features")))
    return ToxicityModel(terms, fitted.coefficients.toArray(), float(fitted.intercept))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of the whole text; null and empty texts score as a text without hits."""

    @F.pandas_udf("double")
    def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon, known = Lexicon(model.terms), {}
        for texts in parts:
            yield texts.map(lambda x: model.score(term_hits(x or "", lexicon, known)))

    return scored(text)
