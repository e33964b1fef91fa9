"""Connected components of an edge list that no single task holds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import pinned


def components(edges: DataFrame) -> DataFrame:
    """``id`` and its ``component`` (least id in it) for the ids in ``edges`` (a, b).

    Alternates two steps until nothing changes: link larger neighbours to the
    least one, then smaller ones, so that every component ends up as a star.
    Minima are aggregated before they are shuffled, and nodes with many edges
    are split by adaptive skew joins. Ids may be of any type with an order.
    """
    edges = pinned(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("m", "a"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # ``large`` has a > b on every row; the least smaller neighbour of each id takes the others.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = pinned(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
