"""Hard negatives, periodic runs and common lines against brute force, on small made-up rows."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import hard_negatives
from tarmac.llm.common_lines import LineRuns, distinct_lines, without_common_lines
from tarmac.llm.hard_negatives import SortedLists, mine_hard_negatives
from tarmac.llm.periodic_runs import find_runs, periodic_runs

VECTORS = "vec_id long, label int, embedding array<float>, vector string, score string"


def plain_negatives(rows, every, positives=5, negatives=5, margin=80):
    """Scores every pair."""
    kept = {}
    for vec_id, label, vector, *_ in rows:
        if None in (vec_id, label, vector) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
        kept[vec_id] = min(kept.get(vec_id, row), row)
    out = set()
    for anchor, (label, vector) in kept.items():
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, x) for i, (x, v) in kept.items() if i != anchor and len(v) == len(vector))
        for p, i, _ in [x for x in scored if x[2] == label][:positives]:
            fitting = [x for x in scored if x[2] != label and margin * -p <= 100 * -x[0] <= 100 * -p][:negatives]
            out |= {(anchor, i, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fitting, 1)}
    return out


@pytest.fixture(scope="module")
def vectors():
    rng = random.Random(3)
    rows = [(i, rng.randrange(3), [round(rng.gauss(0, 0.4), 1) for _ in range(6)], "x", "y") for i in range(300)]
    rows += [(i, 1, [0.5] * 6, None, None) for i in range(300, 360)]
    rows += [(360, None, [0.1] * 6, None, None), (361, 1, None, None, None), (362, 1, [0.1, None, 0.0, 0.0, 0.0, 0.0], None, None), (None, 1, [0.1] * 6, None, None),
             (363, 1, [float("nan")] * 6, None, None), (365, 2, [float("inf")] * 6, None, None), (370, 2, [0.0] * 6, None, None), (380, 2, [], None, None),
             (390, 2, [0.3, 0.3], None, None), (391, 1, [0.3, 0.3], None, None), (392, 2, [0.3, 0.3], None, None), rows[10], (20, 0, [0.1] * 6, None, None)]
    return rows


@pytest.mark.parametrize("block", [100_000, 70])
def test_hard_negatives_equal_all_pairs(spark, vectors, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    found = mine_hard_negatives(spark.createDataFrame(vectors, VECTORS), F.col("vec_id") % 10 == 0).collect()
    expected = plain_negatives(vectors, 10)
    assert len(expected) > 300 and {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_hard_negatives_of_nothing(spark):
    assert mine_hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") % 10 == 0).count() == 0


def test_sorted_lists_stop_early():
    rng = np.random.default_rng(5)
    vectors = rng.integers(-50, 50, (20_000, 3))
    anchor = np.array([40, -3, 0])
    lists = SortedLists(vectors)
    reads = []

    class Counted(np.ndarray):
        def __getitem__(self, key):
            reads.append(np.size(key) if isinstance(key, np.ndarray) else 0)
            return super().__getitem__(key)

    lists.vectors = lists.vectors.view(Counted)
    (places, scores), = lists.best(anchor, [(-10**9, 10**9)], np.ones(len(vectors), bool), 5)
    exact = vectors @ anchor
    assert places.tolist() == np.lexsort((np.arange(len(exact)), -exact))[:5].tolist() and scores.tolist() == exact[places].tolist()
    assert sum(reads) < len(vectors) / 2


def plain_runs(words, least_words, least_periods):
    """Tries every period at every place."""
    n, out = len(words), []
    for period in range(1, n // least_periods + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            if j > i and length >= max(least_words, least_periods * period) and not any(
                    all(words[k] == words[k + p] for k in range(i, i + length - p)) for p in range(1, period)):
                out.append((i, length, period))
            i = max(j, i + 1)
    return sorted(out, key=lambda x: (x[0], x[2]))


def test_runs_equal_brute_force():
    rng = random.Random(1)
    total = 0
    for _ in range(400):
        letters, words = rng.choice([1, 2, 2, 3, 5]), []
        for _ in range(rng.randint(0, 8)):
            words += [rng.randrange(letters) for _ in range(rng.randint(1, 8))] * rng.randint(1, 9)
        least = rng.choice([(24, 3), (6, 3), (4, 2), (9, 4)])
        expected = plain_runs(words, *least)
        assert find_runs(np.array(words, np.int64), *least) == expected
        total += len(expected)
    assert total > 500


def test_runs_of_texts(spark):
    long = " ".join(str(i % 50) for i in range(60_000))
    texts = [(1, None), (2, ""), (3, " \n\t"), (4, "go  on\n" * 12), (5, "go on " * 11 + "now"), (6, "é\x1cü a " * 10), (7, long), (8, "one two three")]
    rows = {r["doc_id"]: r["x"] for r in spark.createDataFrame(texts, "doc_id long, text string")
            .select("doc_id", periodic_runs(F.col("text")).alias("x")).collect()}
    assert {i: [tuple(x) for x in r["runs"]] for i, r in rows.items() if r["runs"]} == {4: [(0, 24, 2)], 7: [(0, 60_000, 50)]}
    assert {i: r["collapsed"] for i, r in rows.items()} == {
        1: "", 2: "", 3: "", 4: "go on", 5: "go on " * 11 + "now", 6: ("é\x1cü a " * 10).strip(), 7: " ".join(map(str, range(50))), 8: "one two three"}


def folded(line):
    return "".join(x.lower() if "A" <= x <= "Z" else x for x in line.strip(" \t\n\x0b\x0c\r"))


@pytest.fixture(scope="module")
def lined():
    """Made-up documents: one line in nearly all of them, some rarer ones, odd white space and cases, nulls and repeats."""
    rng = random.Random(9)
    rows = []
    for i in range(120):
        lines = [f"line {rng.randrange(40)}" + rng.choice(["", " ", "\t"]) for _ in range(rng.randint(0, 6))] + [rng.choice(["Menu", " MENU\r", "menu\x0b"])] * (i % 9 > 0)
        lines += [rng.choice(["ÄRGER", "Ärger", "", " ", "\x1c"]), f"own {i}"]
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines), "a", 1))
    return rows + [(200, None, None, None), (201, "", None, None), (202, "\n\n", None, None), (None, "menu\nno id", None, None), rows[5], rows[5]]


@pytest.mark.parametrize("batches", [1, 6])
def test_common_lines_equal_brute_force(spark, lined, batches):
    held = Counter(key for _, text, *_ in lined for key in {folded(x) for x in (text or "").split("\n")} if key)
    expected = Counter()
    for i, text, *_ in lined:
        lines = (text or "").split("\n")
        kept = [x for x in lines if held[folded(x)] < 10]
        expected[i, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    docs = spark.createDataFrame(lined, "doc_id long, text string, gone string, line int").repartition(3)
    found = without_common_lines(docs, least=10, batches=batches).collect()
    assert Counter(map(tuple, found)) == expected
    assert sum(r["n_dropped"] for r in found) > 200


def test_line_runs_are_merged_by_level(spark, lined):
    """Seven batches, three runs a level: two merged runs and one single one, with each line's documents counted once."""
    docs = spark.createDataFrame(lined, "doc_id long, text string, gone string, line int")
    runs = LineRuns(spark, least=1000, fanout=3)
    for i in range(7):
        runs.add(docs.where(F.coalesce(F.col("doc_id"), F.lit(0)) % 7 == i).select(F.explode(distinct_lines(F.col("text"))).alias("line")))
    assert [len(x) for x in runs.levels] == [1, 2]
    counted = defaultdict(int)
    for name in runs.levels[0] + runs.levels[1]:
        rows = spark.table(name).collect()
        assert len({bytes(r["line"]) for r in rows}) == len(rows)
        for r in rows:
            counted[bytes(r["line"])] += r["docs"]
    held = Counter(key for _, text, *_ in lined for key in {folded(x) for x in (text or "").split("\n")} if key)
    assert sorted(counted.values()) == sorted(held.values())
    assert runs.close().count() == 0


def test_no_documents_have_no_common_lines(spark):
    assert without_common_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
