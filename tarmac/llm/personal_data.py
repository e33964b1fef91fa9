"""Personal data in texts: fixed patterns, and further spans that weak labelers agree on.

E-mail and IP addresses, payment cards and phone numbers are found by pattern
alone. Credentials have no sure pattern, so several labelers vote on every
candidate: its shape, a word list, the text around it. Expectation maximisation
estimates how reliable each labeler is without any labelled data, and a small
classifier trained on its answers decides which candidates count.
"""

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import pinned, strings

KINDS = ("email", "ip", "card", "phone", "secret")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SECRET = re.compile(r"[A-Za-z0-9_+/=-]{16,}")
DIGIT = re.compile(r"[0-9]")

#: Words that name a credential or a way to reach someone, and words that name harmless codes.
PRIVATE_WORDS = frozenset("token secret password passwd pwd apikey api_key key auth bearer credential credentials private "
                          "email mail phone tel call card account ip address".split())
HARMLESS_WORDS = frozenset("sha sha1 sha256 md5 checksum commit hash digest version uuid isbn build revision".split())
KNOWN_PREFIX = re.compile(r"(?:sk|pk|rk)[-_]|AKIA|gh[pousr]_|xox[abprs]-|AIza|eyJ")
LABELERS = 4
TRAITS = 8


def luhn(digits: str) -> bool:
    values = [int(x) for x in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * x, 10)) for x in values[1::2])) % 10 == 0


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the pattern kinds, in code points, by kind and start."""
    spans = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            spans.append((0, start, found.end()))
            free = found.end()
        at = text.find("@", max(at + 1, free))
    if DIGIT.search(text):
        for x in IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in x[0].split(".")):
                spans.append((1, *x.span()))
        for x in CARD.finditer(text):
            digits = x[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                spans.append((2, *x.span()))
        for x in PHONE.finditer(text):
            if 8 <= sum(map(str.isdigit, x[0])) <= 15:
                spans.append((3, *x.span()))
    return spans


def candidates(text: str) -> list[tuple[int, int, int, int, int]]:
    """(kind, start, end, votes, traits) of fixed spans and of possible credentials.

    votes packs one answer for each labeler (0 no opinion, 1 harmless, 2
    private) in base 3; traits packs what the classifier sees, as bits.
    """
    spans = fixed_spans(text)
    taken = sorted((a, b) for _, a, b in spans)
    if DIGIT.search(text):
        i = 0
        for x in SECRET.finditer(text):
            while i < len(taken) and taken[i][1] <= x.start():
                i += 1
            if DIGIT.search(x[0]) and (i == len(taken) or taken[i][0] >= x.end()):
                spans.append((4, *x.span()))
    out = []
    for kind, start, end in spans:
        span, before = text[start:end], text[max(0, start - 40):start]
        words = set(re.findall(r"\w+", before.lower())[-4:])
        digits = sum(x.isdigit() for x in span)
        letters = sum(x.isalpha() for x in span)
        mixed = kind < 4 or letters > 0 and 0.15 <= digits / len(span) <= 0.9
        assigned = before.rstrip(" \"'").endswith(("=", ":"))
        quoted = before[-1:] in "\"'`" and before != ""
        shape = 2 if kind < 4 or KNOWN_PREFIX.match(span) or len(span) >= 24 and mixed else 1
        listed = 1 if words & HARMLESS_WORDS else 2 if words & PRIVATE_WORDS else 0
        context = 2 if assigned or quoted else 1 if before.endswith(("/", "#")) else 0
        variety = 2 if mixed and len(set(span)) >= 6 else 1
        traits = [kind == 4, mixed, len(span) >= 24, len(set(span)) >= 10, bool(assigned), bool(quoted),
                  bool(words & PRIVATE_WORDS), bool(words & HARMLESS_WORDS)]
        out.append((kind, start, end, shape + 3 * listed + 9 * context + 27 * variety, sum(1 << i for i, x in enumerate(traits) if x)))
    return out


FIELDS = ("kind", "start", "end", "votes", "traits")
SPANS = "array<struct<kind: int, start: int, `end`: int, votes: int, traits: int>>"


def find_candidates(text: str) -> Column:
    """Candidate spans of each whole text; null has none."""

    @F.pandas_udf(SPANS)
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: [dict(zip(FIELDS, c)) for c in candidates(x or "")])

    return found(text)


def _traits(packed: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(packed)), *[(packed >> i) & 1 for i in range(TRAITS)]]).astype(float)


def train_span_classifier(found: DataFrame, rounds: int = 50) -> np.ndarray:
    """Weights of the classifier, from ``found`` (array column spans) over the whole corpus.

    Votes and traits take a few thousand combinations at most, so their counts
    hold all there is to learn. Mild priors keep labelers better than chance on
    a corpus with few candidates; with none, every candidate is left alone.
    """
    rows = (found.select(F.explode("spans").alias("s")).groupBy("s.votes", "s.traits").count().collect())
    if not rows:
        return np.array([-1.0, *[0.0] * TRAITS])
    packed, traits, n = (np.array([r[i] for r in sorted(rows)]) for i in range(3))
    votes = np.column_stack([packed // 3 ** i % 3 for i in range(LABELERS)])
    private = np.clip(((votes == 2).sum(1) - (votes == 1).sum(1)) / LABELERS / 2 + 0.5, 0.05, 0.95)
    for _ in range(rounds):
        share = ((n * private).sum() + 5) / (n.sum() + 10)
        odds = np.full(len(n), np.log(share / (1 - share)))
        for i in range(LABELERS):
            for answer in (1, 2):
                hit = votes[:, i] == answer
                right = ((n * private * hit).sum() + (8 if answer == 2 else 2)) / ((n * private * (votes[:, i] > 0)).sum() + 10)
                wrong = ((n * (1 - private) * hit).sum() + (2 if answer == 2 else 8)) / ((n * (1 - private) * (votes[:, i] > 0)).sum() + 10)
                odds += hit * np.log(right / wrong)
        private = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    x, weights, share = _traits(traits), np.zeros(TRAITS + 1), n / n.sum()
    for _ in range(30):  # Newton steps of a logistic regression on the estimated labels
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (share * (private - p)) - 1e-3 * weights
        weights += np.linalg.solve((x.T * (share * p * (1 - p))) @ x + 1e-3 * np.eye(len(weights)), gradient)
    return weights


def accepted(spans, weights: np.ndarray) -> list[tuple[int, int, int]]:
    """(kind, start, end) by kind and start: every fixed span, and candidates that the classifier takes."""
    return sorted((s["kind"], s["start"], s["end"]) for s in spans
                  if s["kind"] < 4 or float((_traits(np.array([s["traits"]])) @ weights)[0]) >= 0)


def listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)


def personal_data(docs: DataFrame) -> DataFrame:
    """Counts by kind, digest of the fixed spans and the list of all spans for each row of ``docs`` (doc_id, text).

    A null or empty text has no spans. Repeated rows are each answered.
    """
    found = pinned(docs.select("doc_id", find_candidates("text").alias("spans")))
    weights = train_span_classifier(found)

    def summed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            spans = [accepted(x, weights) for x in frame["spans"]]
            out = {"doc_id": frame["doc_id"].astype("Int64")}
            out |= {f"n_{name}": [sum(s[0] == k for s in x) for x in spans] for k, name in enumerate(KINDS)}
            out["base_sha256"] = strings(hashlib.sha256(listed([s for s in x if s[0] < 4]).encode()).hexdigest() for x in spans)
            out["spans"] = strings(listed(x) for x in spans)
            yield pd.DataFrame(out)

    return found.mapInPandas(summed, "doc_id long, " + ", ".join(f"n_{x} long" for x in KINDS) + ", base_sha256 string, spans string")


def masked(text: Column, weights: np.ndarray) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one. Null stays null."""

    def mask(x: str) -> str:
        out, end = [], 0
        for start, stop, kind in sorted((a, b, k) for k, a, b in accepted([dict(zip(FIELDS, c)) for c in candidates(x)], weights)):
            if start >= end:
                out += [x[end:start], f"<{KINDS[kind]}>"]
            end = max(end, stop)
        return "".join(out) + x[end:]

    @F.pandas_udf("string")
    def apply(texts: pd.Series) -> pd.Series:
        return strings(None if x is None else mask(x) for x in texts)

    return apply(text)
