"""Benchmark items that leaked into a training corpus, whole, in part or edited.

The rarest word n-grams of each test item are its seeds. A document that holds
a seed is aligned with the item around that place by Smith-Waterman over words;
the share of the item that the alignment recovers is the score.
"""

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
GRAM = 3
MATCHES = "array<struct<item_id: long, score: double, first_word: int, n_words: int>>"


class TestItems:
    """Test items in a form that a task can search texts for."""

    __test__ = False

    def __init__(self, rows: list[tuple[int, str]]) -> None:
        self.items = [(item_id, WORD.findall((text or "").lower())) for item_id, text in rows]
        self.vocabulary: dict[str, int] = {}
        self.coded = [np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words], np.int64)
                      for _, words in self.items]
        self.base = len(self.vocabulary) + 1
        self.grams = np.unique(np.concatenate([np.zeros(0, np.int64), *map(self.keys, self.coded)]))
        self.seeds: dict[int, list[tuple[int, int]]] = {}

    def keys(self, codes: np.ndarray) -> np.ndarray:
        """One number for each run of GRAM words."""
        if len(codes) < GRAM:
            return np.zeros(0, np.int64)
        return (codes[:-2] * self.base + codes[1:-1]) * self.base + codes[2:]

    def code(self, text: str) -> np.ndarray:
        """The words of a text by their number, 0 if no item has the word."""
        words = WORD.findall(text.lower())
        return np.fromiter((self.vocabulary.get(w, 0) for w in words), np.int64, len(words))

    def found(self, codes: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions where a text has one of the sorted ``grams``, and which."""
        known = codes > 0
        at = np.flatnonzero(known[:-2] & known[1:-1] & known[2:]) if len(codes) >= GRAM else np.zeros(0, np.int64)
        if not len(at) or not len(grams):
            return at[:0], at[:0]
        keys = (codes[at] * self.base + codes[at + 1]) * self.base + codes[at + 2]
        place = np.minimum(np.searchsorted(grams, keys), len(grams) - 1)
        hit = grams[place] == keys
        return at[hit], place[hit]

    def choose_seeds(self, documents: np.ndarray) -> None:
        """Keeps the rarer half of each item's n-grams, by the number of ``documents`` that hold each."""
        for i, codes in enumerate(self.coded):
            keys = self.keys(codes)
            counts = documents[np.searchsorted(self.grams, keys)]
            for offset in np.argsort(counts, kind="stable")[:(len(keys) + 1) // 2]:
                self.seeds.setdefault(int(keys[offset]), []).append((i, int(offset)))
        self.seed_grams = np.array(sorted(self.seeds), np.int64)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment (+1 equal word, -1 other word or gap): score, first word, end in the passage."""
    steps = np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    start = steps.copy()
    best = (0, 0, 0)
    for word in item:
        fits = np.where(passage == word, 1, -1)
        diagonal, above = row[:-1] + fits, row[1:] - 1
        now = np.concatenate([[0], np.maximum(np.maximum(diagonal, above), 0)])
        begun = np.concatenate([[0], np.where((diagonal >= above) & (diagonal > 0), start[:-1], np.where(above > 0, start[1:], steps[1:]))])
        # A gap in the item costs one for each word: the best earlier cell is a running maximum.
        source = np.maximum.accumulate((now + steps) * len(steps) + steps) % len(steps)
        row = now[source] - (steps - source)
        start = begun[source]
        top = int(row.argmax())
        if row[top] > best[0]:
            best = (int(row[top]), int(start[top]), top)
    return best


def leaks(text: str, tests: TestItems, least: float) -> list[dict]:
    """The best match of each test item that the text holds with at least that score."""
    codes = tests.code(text)
    places, which = tests.found(codes, tests.seed_grams)
    spots: dict[int, list[int]] = {}
    for at, gram in zip(places.tolist(), which.tolist()):
        for item, offset in tests.seeds[int(tests.seed_grams[gram])]:
            spots.setdefault(item, []).append(at - offset)
    out = []
    for item, starts in spots.items():
        words = tests.coded[item]
        slack, best = len(words) // 2 + 2, (0, 0, 0)
        starts = sorted(starts)
        i = 0
        while i < len(starts) and best[0] < len(words):
            j = i
            while j + 1 < len(starts) and starts[j + 1] - starts[i] <= slack:
                j += 1
            low = max(0, starts[i] - slack)
            score, first, end = align(words, codes[low:starts[j] + len(words) + slack])
            best = max(best, (score, low + first, low + end), key=lambda x: x[0])
            i = j + 1
        if best[0] >= least * len(words):
            out.append({"item_id": tests.items[item][0], "score": best[0] / len(words), "first_word": best[1], "n_words": best[2] - best[1]})
    return out


def prepare_tests(docs: DataFrame, benchmark: DataFrame, items_per_block: int = 5000) -> list[TestItems]:
    """Test items in blocks of bounded size, with seeds chosen by counts over all ``docs``.

    Items with fewer than three words have no n-gram and match nothing; a
    benchmark of any size is handled block by block.
    """
    blocks = -(-benchmark.count() // items_per_block)
    out = []
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").distinct().collect()
        tests = TestItems(sorted(((r[0], r[1]) for r in rows), key=str))

        def counted(frames: Iterator[pd.DataFrame], tests: TestItems = tests) -> Iterator[pd.DataFrame]:
            totals = np.zeros(len(tests.grams), np.int64)
            for frame in frames:
                for text in frame["text"]:
                    totals[np.unique(tests.found(tests.code(text or ""), tests.grams)[1])] += 1
            held = np.flatnonzero(totals)
            yield pd.DataFrame({"gram": held, "documents": totals[held]})

        counts = docs.select("text").mapInPandas(counted, "gram long, documents long").groupBy("gram").agg(F.sum("documents")).collect()
        documents = np.zeros(len(tests.grams), np.int64)
        for gram, n in counts:
            documents[gram] = n
        tests.choose_seeds(documents)
        out.append(tests)
    return out


def leaked_items(text: Column, tests: TestItems, least: float = 0.5) -> Column:
    """Array of matches (item_id, score, first_word, n_words) of each whole text; null and empty texts have none."""

    @F.pandas_udf(MATCHES)
    def matched(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: leaks(x or "", tests, least))

    return matched.asNondeterministic()(text)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """One row for each document and test item that it holds: doc_id, item_id, score, first_word, n_words.

    ``least`` is the share of an item's words, less edits, that a document must
    hold. Repeated documents each give their rows; an empty benchmark gives none.
    """
    out = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, score double, first_word int, n_words int")
    for tests in prepare_tests(docs, benchmark):
        found = docs.select("doc_id", F.explode(leaked_items(F.col("text"), tests, least)).alias("m")).select("doc_id", "m.*")
        out = out.unionByName(found)
    return out
