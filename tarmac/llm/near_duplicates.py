"""Near-duplicate documents: an n-gram Jaccard join through a MinHash LSH forest.

Each text has one MinHash signature for every tree of the forest, and a tree is
the sorted trie of those signatures. Two texts are candidates if they share a
prefix in some tree. Prefixes start at full depth and are shortened until pairs
at the threshold are found with the target recall. Candidates are then checked
exactly, on their sets of word n-grams.

Equal texts are compared once. Candidates are checked in blocks, so a group of
near copies of any size is spread over tasks, and only counts and one link for
each text leave a block.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import free_name, pinned, text_key
from tarmac.llm.graphs import components

TREES = 20
DEPTH = 12
WORDS = 5
#: Size of a block in n-grams; a text counts as this many more, which bounds the texts in a block.
BLOCK_GRAMS = 150_000
LEAST_GRAMS = 150
#: N-grams counted at a time within a block; bounds the memory of a comparison.
SLICE = 2048


def word_grams(text: str, n: int = WORDS) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``n`` words, without regard to case; a shorter text is one run."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(n, len(codes))
    grams = np.zeros(len(codes) - size + 1, np.uint64)
    for i in range(size):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + codes[i:len(codes) - size + 1 + i]
        grams ^= grams >> np.uint64(29)
    return np.unique(grams)


def prefix_depth(threshold: float, trees: int = TREES, depth: int = DEPTH, recall: float = 0.99) -> int:
    """Longest prefix with which a pair at the threshold meets in some tree with the given probability."""
    while depth > 1 and 1 - (1 - threshold ** depth) ** trees < recall:
        depth -= 1
    return depth


def tree_prefixes(grams: np.ndarray, depth: int, trees: int = TREES) -> list[int]:
    """A number for the signature's prefix of that depth in each tree."""
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 2**32, (trees * DEPTH, 1), dtype=np.uint32).reshape(trees, DEPTH)[:, :depth].reshape(-1, 1) | np.uint32(1)
    mixed = ((grams ^ (grams >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(mixed), 1024):
        values = mixed[None, start:start + 1024] * factors
        values ^= values >> np.uint32(15)
        values *= np.uint32(0x85EBCA6B)
        np.minimum(least, values.min(axis=1), out=least)
    key = np.arange(1, trees + 1, dtype=np.uint64)
    for column in least.reshape(trees, depth).T.astype(np.uint64):
        key = (key ^ column) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(31)
    return key.view(np.int64).tolist()


def linked(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Matrix that tells which of the ``left`` sets reach the threshold with which of the ``right`` ones.

    Only n-grams that several sets share matter; they are counted in slices.
    """
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, gram, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[gram] > 1
    owner, gram = owner[shared], gram[shared]
    _, gram = np.unique(gram, return_inverse=True)
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(gram[-1]) + 1 if len(gram) else 0, SLICE):
        a, b = np.searchsorted(gram, [start, start + SLICE])
        table = np.zeros((len(sets), SLICE), np.float32)
        table[owner[a:b], gram[a:b] - start] = 1
        common += table[left] @ table[right].T
    sizes = np.array([len(x) for x in sets], np.float64)
    either = sizes[left][:, None] + sizes[right][None, :] - common
    return common >= threshold * either - 1e-6


def _compare(threshold: float):
    """Checks one block of candidates: the links of each text, and what connects them."""

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[bytes, int, bytes]] = []
        for _, group in frame.drop_duplicates(["component", "key"]).groupby("component"):
            group = group.sort_values("key")
            keys, part = group["key"].tolist(), group["part"].to_numpy()
            sets = [np.frombuffer(x, np.uint64) for x in group["grams"]]
            first, second = int(group["one"].iloc[0]), int(group["other"].iloc[0])
            left, right = np.flatnonzero(part == first), np.flatnonzero(part == second)
            if not len(left) or not len(right):
                continue
            table = linked(sets, left, right, threshold)
            if first == second:
                np.fill_diagonal(table, False)
            sides = [(left, table)] if first == second else [(left, table), (right, table.T)]
            out += [(keys[i], int(row.sum()), keys[i]) for side, rows in sides for i, row in zip(side.tolist(), rows) if row.any()]
            out += _bridges(table, left, right, keys)
        return pd.DataFrame(out, columns=["key", "links", "near"])

    return compare


def _bridges(table: np.ndarray, left: np.ndarray, right: np.ndarray, keys: list[bytes]) -> list[tuple[bytes, int, bytes]]:
    """Links (counted as 0) that hold together what is connected in the block: one for each text at most."""
    label = np.arange(len(keys))
    while True:
        before = label.copy()
        reach = np.where(table, label[right][None, :], len(keys))
        label[left] = np.minimum(label[left], reach.min(axis=1, initial=len(keys)))
        reach = np.where(table, label[left][:, None], len(keys))
        label[right] = np.minimum(label[right], reach.min(axis=0, initial=len(keys)))
        if (label == before).all():
            break
    return [(keys[i], 0, keys[x]) for i, x in enumerate(label.tolist()) if x != i]


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """doc_id, class_id, n_links, n_copies, text_key and class_key for each row of ``docs`` (doc_id, text).

    class_id is the least doc_id among documents connected by equal texts or by
    a Jaccard similarity of at least ``threshold`` on five-word runs; n_links
    counts the other texts that reach it, n_copies the rows with the same text.
    A null text is the empty one; texts without words equal only themselves.
    A class whose ids are all null has a null class_id; class_key tells all classes apart.
    """
    depth = prefix_depth(threshold)

    @F.pandas_udf("array<long>")
    def prefixes(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: tree_prefixes(g, depth) if len(g := word_grams(x or "")) else [])

    @F.pandas_udf("binary")
    def grams(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: word_grams(x or "").tobytes())

    rows = pinned(docs.select("doc_id", text_key(F.col("text")).alias("key"), prefixes("text").alias("prefixes")))
    texts = pinned(rows.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n_copies"),
                                           F.first("prefixes").alias("prefixes")))
    nodes = texts.select("key", F.explode("prefixes").alias("prefix"))
    hubs = nodes.groupBy("prefix").agg(F.min("key").alias("hub"), F.max("key").alias("last")).where("hub <> last").drop("last")
    groups = pinned(components(nodes.join(hubs, "prefix").select(F.col("key").alias("a"), F.col("hub").alias("b")))
                    .withColumnRenamed("id", "key"))

    members = groups.join(texts.select("key", "first_id"), "key")
    sets = pinned(docs.select("doc_id", "text", text_key(F.col("text")).alias("key")).join(members, "key")
                  .where(F.col("doc_id").eqNullSafe(F.col("first_id"))).select("key", "component", grams("text").alias("grams")))
    volume = sets.groupBy("component").agg(F.sum(F.octet_length("grams") / 8 + LEAST_GRAMS).alias("grams_in_all"))
    parts = volume.select("component", F.ceil(F.col("grams_in_all") / BLOCK_GRAMS).cast("int").alias("parts"))
    bundles = max(1, int((volume.agg(F.sum("grams_in_all")).first()[0] or 0) // (4 * BLOCK_GRAMS)))
    dealt = (sets.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("one", F.least("part", "with")).withColumn("other", F.greatest("part", "with"))
             .withColumn("block", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), F.lit(bundles)))
                         .otherwise(F.xxhash64("component", "one", "other"))))
    found = pinned(dealt.groupBy("block", "one", "other").applyInPandas(_compare(threshold), "key binary, links long, near binary"))

    classes = components(found.select(F.col("key").alias("a"), F.col("near").alias("b")))
    links = found.groupBy("key").agg(F.sum("links").alias("n_links"))
    known = (texts.drop("prefixes").join(classes.withColumnRenamed("id", "key"), "key", "left").join(links, "key", "left")
             .withColumn("component", F.coalesce("component", "key")))
    leaders = known.groupBy("component").agg(F.min("first_id").alias("class_id"))
    labelled = known.join(leaders, "component").select(
        "key", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies", F.col("component").alias("class_key"))
    return rows.select("doc_id", "key").join(labelled, "key").select(
        "doc_id", "class_id", "n_links", "n_copies", F.col("key").alias("text_key"), "class_key")


def one_of_each_class(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` with one row of each class of near duplicates: that with the least doc_id (nulls first)."""

    def row_key(key: Column) -> Column:
        return F.md5(F.concat_ws(":", F.hex(key), F.col("doc_id").cast("string")))

    row = free_name(docs, "row_key")
    found = near_duplicates(docs, threshold)
    kept = (found.groupBy("class_key").agg(F.min(F.struct("doc_id", "text_key")).alias("r")).select("r.*")
            .select(row_key(F.col("text_key")).alias(row)))
    return docs.withColumn(row, row_key(text_key(F.col("text")))).join(kept, row).dropDuplicates([row]).drop(row)
