"""Stretches of a text that repeat themselves over and over, as looping text generators write them.

A run is a maximal stretch of words with smallest period p that is several
periods long. Its first two periods begin suffixes with a long common prefix
(LCP). So the suffixes of a text are united into classes by decreasing LCP,
as Kruskal's algorithm takes edges, and each class keeps its positions in
order. Two positions that become neighbours when classes unite, at a
distance that the LCP exceeds often enough, seed a run with that distance as
its period. Each text is worked on by itself, in time n log n.
"""

from __future__ import annotations

from bisect import bisect, insort
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.llm.common import strings

RUNS = "array<struct<start: long, length: long, period: long>>"


def has_repeats(codes: np.ndarray, size: int) -> bool:
    """Whether any ``size`` words in a row may occur twice; equal hashes count as equal words."""
    if len(codes) <= size:
        return False
    grams, width = codes.astype(np.uint64) + np.uint64(1), 1
    while width < size:
        step = min(width, size - width)
        grams = grams[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + grams[step:]
        grams ^= grams >> np.uint64(29)
        width += step
    grams.sort()
    return bool((grams[1:] == grams[:-1]).any())


def suffix_order(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of all suffixes in sorted order, and the LCP of each with the one before it (first: 0).

    Ranks of 1, 2, 4, ... words are built until all suffixes differ; the same ranks then give the LCPs.
    """
    n = len(codes)
    ranks = [np.unique(codes, return_inverse=True)[1].astype(np.int64)]
    width = 1
    while width < n and ranks[-1].max() < n - 1:
        after = np.zeros(n, np.int64)
        after[:n - width] = ranks[-1][width:] + 1
        ranks.append(np.unique(ranks[-1] * (n + 1) + after, return_inverse=True)[1].astype(np.int64))
        width *= 2
    order = np.argsort(ranks[-1], kind="stable")
    left, right, common = order[:-1].copy(), order[1:].copy(), np.zeros(n, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        padded = np.append(ranks[level], [-1])
        same = (left < n) & (right < n) & (padded[np.minimum(left, n)] == padded[np.minimum(right, n)])
        step = same * (1 << level)
        left, right = left + step, right + step
        common[1:] += step
    return order, common


def find_runs(codes: np.ndarray, least_words: int = 24, least_periods: int = 3) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least that many words and periods, in order."""
    # The LCP of a run's first two periods is its length less one period.
    least_common = max(1, -(-least_words * (least_periods - 1) // least_periods))
    if not has_repeats(codes, least_common):
        return []
    order, common = suffix_order(codes)
    edges = np.flatnonzero(common >= least_common)
    edges = edges[np.argsort(-common[edges], kind="stable")]
    words, suffixes = codes.tolist(), order.tolist()
    home: dict[int, int] = {}
    members: dict[int, list[int]] = {}
    found = set()

    def root(x: int) -> int:
        while home.setdefault(x, x) != x:
            home[x] = x = home[home[x]]
        return x

    def seed(first: int, second: int, shared: int) -> None:
        period = second - first
        if shared >= (least_periods - 1) * period and shared + period >= least_words and (
                first == 0 or words[first - 1] != words[second - 1]):
            found.add((first, shared + period, period))

    for edge, shared in zip(edges.tolist(), common[edges].tolist()):
        a, b = root(suffixes[edge - 1]), root(suffixes[edge])
        one, other = members.pop(a, [a]), members.pop(b, [b])
        if len(one) > len(other):
            a, b, one, other = b, a, other, one
        for i, x in enumerate(one):
            at = bisect(other, x)
            if at and (i == 0 or one[i - 1] < other[at - 1]):
                seed(other[at - 1], x, shared)
            if at < len(other) and (i + 1 == len(one) or one[i + 1] > other[at]):
                seed(x, other[at], shared)
        for x in one:
            insort(other, x)
        home[a] = b
        members[b] = other
    return sorted(found, key=lambda x: (x[0], x[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, without those that any run repeats."""
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = [w for w, repeated in zip(words, np.cumsum(edges).tolist()) if not repeated]
    return b" ".join(words)


def periodic_runs(text: Column, least_words: int = 24, least_periods: int = 3) -> Column:
    """Struct of ``runs`` (start, length, period; by start, then period) and ``collapsed`` for each whole text.

    Words are what stands between ASCII white space, and are numbered from 0.
    ``collapsed`` is the text with one period left of each run and one space
    between words. A null, empty or blank text has no runs and is collapsed to ''.
    """

    @F.pandas_udf(f"runs {RUNS}, collapsed string")
    def found(texts: pd.Series) -> pd.DataFrame:
        runs, short = [], []
        for text in texts:
            words = (text or "").encode("utf-8", "surrogatepass").split()
            numbers = dict(zip(words, count()))
            codes = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
            own = find_runs(codes, least_words, least_periods)
            runs.append([{"start": a, "length": b, "period": c} for a, b, c in own])
            short.append(collapsed(words, own).decode("utf-8", "surrogatepass"))
        return pd.DataFrame({"runs": pd.Series(runs, dtype=object), "collapsed": strings(short)})

    return found(text)
