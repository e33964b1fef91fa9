"""Hard negatives for contrastive training: rows of another label nearly as close to an anchor as its positives.

Uses Fagin's threshold algorithm. The vectors of a block are listed once for each
dimension, in order of that component. For an anchor, the lists are read from
the end where the product is greatest: the top where the anchor's component is
positive, the bottom where it is negative. Every row met is scored in full. A row
that no list has reached yet can score no more than the last components read
would, together; once this threshold lies strictly below the k-th best score of
every wanted window, the search ends.

Rows and anchors are dealt into blocks, each pair of blocks is one task, and the
best rows of the blocks are merged. Scores are integers, so results are exact and
the same in whatever way the rows are dealt.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.common import pinned

#: Rows and anchors in a block, about.
BLOCK = 32_768
SCALE = 256
#: Scores that a window may have: any, for positives.
LEAST, MOST = -(1 << 62), 1 << 62


class SortedLists:
    """Vectors (rows of ``vectors``, integers) listed by each component."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.argsort(vectors, axis=0, kind="stable")
        # Products of doubles are exact up to 2**53 and much faster than those of integers.
        self.exact = float(np.abs(vectors).max(initial=0)) ** 2 * vectors.shape[1] < 2 ** 53
        self.vectors = vectors.astype(np.float64) if self.exact else vectors

    def best(self, anchor: np.ndarray, windows: list[tuple[int, int]], allowed: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Places and scores of the ``k`` best ``allowed`` rows within each window (lowest, highest score); ties by place."""
        n = len(self.vectors)
        anchor = anchor.astype(self.vectors.dtype)
        up, down = np.flatnonzero(anchor < 0), np.flatnonzero(anchor > 0)
        scores, seen = np.zeros(n, self.vectors.dtype), np.zeros(n, bool)
        depth, step = 0, 16
        while True:
            end = min(n, depth + step)
            met = np.concatenate([self.order[depth:end, up].ravel(), self.order[n - end:n - depth, down].ravel()])
            fresh = np.zeros(n, bool)
            fresh[met] = True
            fresh = np.flatnonzero(fresh & ~seen)
            if not len(up) + len(down) or end == n:
                fresh = np.flatnonzero(~seen)
            seen[fresh] = True
            scores[fresh] = self.vectors[fresh] @ anchor
            done = seen.all()
            threshold = 0 if done else (self.vectors[self.order[end - 1, up], up] @ anchor[up]
                                        + self.vectors[self.order[n - end, down], down] @ anchor[down])
            candidates = np.flatnonzero(seen & allowed)
            reached = scores[candidates]
            found = []
            for lowest, highest in windows:
                inside = (reached >= lowest) & (reached <= highest)
                values = reached[inside]
                if not done and threshold >= lowest and (len(values) < k or threshold >= np.partition(values, -k)[-k]):
                    break
                found.append((candidates[inside], values))
            if len(found) == len(windows):
                return [self._first(places, values, k) for places, values in found]
            depth, step = end, 2 * step

    @staticmethod
    def _first(places: np.ndarray, values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((places, -values))[:k]
        return places[order], values[order].astype(np.int64)


def _search(k: int, same_label: bool):
    """Best rows of one block for each window of each anchor in another block."""

    def search(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(anchors):
            rows = rows.sort_values("vec_id")
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            lists = SortedLists(np.stack(rows["vector"].to_numpy()).astype(np.int64))
            for anchor, label, vector, windows in zip(
                    anchors["anchor_id"], anchors["anchor_label"], anchors["anchor_vector"], anchors["windows"]):
                allowed = (labels == label) & (ids != anchor) if same_label else labels != label
                spans = [(w["lowest"], w["highest"]) for w in windows]
                for window, (places, scores) in zip(windows, lists.best(np.asarray(vector, np.int64), spans, allowed, k)):
                    out += [(anchor, window["positive_id"], window["highest"], i, s) for i, s in zip(ids[places].tolist(), scores.tolist())]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "found_id", "score"])

    return search


def _nearest(rows: DataFrame, anchors: DataFrame, blocks: tuple[int, int], k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows over all blocks for each window, with their ``rank`` from 1."""

    def dealt(side: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return (side.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long")))))

    keys = ["row_block", "anchor_block", "size"]
    left = dealt(rows, "row_block", blocks[0], "anchor_block", blocks[1]).withColumn("size", F.size("vector"))
    right = dealt(anchors, "anchor_block", blocks[1], "row_block", blocks[0]).select(
        "row_block", "anchor_block", F.size("vector").alias("size"), F.col("vec_id").alias("anchor_id"),
        F.col("label").alias("anchor_label"), F.col("vector").alias("anchor_vector"), "windows")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        _search(k, same_label), "anchor_id long, positive_id long, positive_score long, found_id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def whole_vectors(rows: DataFrame) -> DataFrame:
    """vec_id, label and the integer ``vector`` of the rows that take part, one for each vec_id."""
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    return (rows.where(usable).select("vec_id", F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, margin: int = 80) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score for ``rows`` (vec_id, label, embedding).

    Vectors are scored by the inner product of their components, each scaled
    by 256 and rounded down. The positives of an anchor (``is_anchor``, a
    condition on vec_id) are its best rows of the same label. For each
    of them, the negatives are the best rows of other labels that score at most
    as much, and at least ``margin`` per cent of it. Ties go to the smaller vec_id.

    Rows with a null in any of the three columns or a component that is null
    or not finite take no part. Of rows that share a vec_id, the one with the
    least label, then vector, counts. Vectors of different lengths never meet.
    Components must stay below 2**20 in size. Other columns are ignored.
    """
    vectors = pinned(whole_vectors(rows))
    anchors = vectors.where(is_anchor)
    blocks = tuple(max(1, -(-x.count() // BLOCK)) for x in (vectors, anchors))

    def window(positive: Column, lowest: Column, highest: Column) -> Column:
        return F.struct(positive.cast("long").alias("positive_id"), lowest.cast("long").alias("lowest"), highest.cast("long").alias("highest"))

    every = F.array(window(F.lit(None), F.lit(LEAST), F.lit(MOST)))
    near = _nearest(vectors, anchors.withColumn("windows", every), blocks, positives, True)
    lowest = F.ceil(F.col("score") * margin / F.lit(100).cast("decimal(20,0)"))
    windows = near.groupBy("anchor_id").agg(F.collect_list(window(F.col("found_id"), lowest, F.col("score"))).alias("windows"))
    wanted = pinned(anchors.join(windows.withColumnRenamed("anchor_id", "vec_id"), "vec_id"))
    return _nearest(vectors, wanted, blocks, negatives, False).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
