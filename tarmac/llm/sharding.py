"""Reproducible shuffle of a corpus into training shards.

Every row gets a global row number that depends on the rows alone, not on how
files are split. A Feistel network over those numbers is a permutation that
needs no state: the shard and slot of any row number can be computed on their
own, and row counts of shards differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 6
CHUNK = 100_000


def number_rows(rows: DataFrame, buckets: int = 4096) -> DataFrame:
    """Add ``row_number`` (from 0, gapless) and ``row_count`` to ``rows``.

    Rows are ranked within hashed buckets, and the bucket totals (``buckets``
    rows at most, hence safe to broadcast) give each bucket its first number.
    Equal rows are counted before anything is sorted, so a row repeated without
    end costs one record for each task; equal rows get consecutive numbers.
    """
    columns = rows.columns
    distinct = (rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
                .withColumn("_bucket", F.pmod(F.xxhash64(*columns), F.lit(buckets))))
    totals = distinct.groupBy("_bucket").agg(F.sum("_copies").alias("_rows"))
    whole = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = totals.select("_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"),
                           F.sum("_rows").over(whole).alias("row_count"))
    earlier = (Window.partitionBy("_bucket").orderBy(*columns)
               .rowsBetween(Window.unboundedPreceding, -1))
    placed = (distinct.withColumn("_before", F.coalesce(F.sum("_copies").over(earlier), F.lit(0)))
              .join(F.broadcast(firsts), "_bucket")
              .withColumn("_chunk", F.explode(F.expr(f"sequence(0L, (_copies - 1) div {CHUNK})")))
              .withColumn("_copy", F.explode(F.expr(
                  f"sequence(_chunk * {CHUNK}, least(_copies, (_chunk + 1) * {CHUNK}) - 1)"))))
    return placed.select(*columns, (F.col("_first") + F.col("_before") + F.col("_copy")).alias("row_number"),
                         "row_count")


def permuted(number: Column, count: Column, seed: int = 0) -> Column:
    """Position of row ``number`` after a shuffle of ``count`` rows (both long, 0 <= number < count).

    The network works on pairs (left, right) of a grid that holds at least
    ``count`` cells and at most about its square root more. A number that lands
    in a surplus cell walks on along its cycle until it is back in range; it
    can meet no more surplus cells than there are.
    """
    left_size = F.ceil(F.sqrt(count.cast("double"))).cast("long")
    right_size = F.floor((count + left_size - 1) / left_size).cast("long")

    def one_pass(x: Column) -> Column:
        def mix(pair: Column, i: Column) -> Column:
            left, right = pair["left"], pair["right"]
            new_left = (left + F.pmod(F.xxhash64(right, i, F.lit(seed)), left_size)) % left_size
            new_right = (right + F.pmod(F.xxhash64(left, i, F.lit(seed)), right_size)) % right_size
            return F.when(i % 2 == 0, F.struct(new_left.alias("left"), right.alias("right"))).otherwise(
                F.struct(left.alias("left"), new_right.alias("right")))

        start = F.struct(F.floor(x / right_size).cast("long").alias("left"), (x % right_size).alias("right"))
        return F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS)]), start, mix,
                           lambda pair: pair["left"] * right_size + pair["right"])

    def walk(x: Column, steps: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1).cast("long"), steps), x,
                           lambda y, _: F.when(y < count, y).otherwise(one_pass(y)))

    few = walk(one_pass(number), F.lit(8).cast("long"))
    return F.when(few < count, few).otherwise(walk(few, F.greatest(left_size * right_size - count, F.lit(1))))


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deal ``rows`` into ``shards`` shards in shuffled order; adds row_number, shard and slot.

    Slots run from 0 without gaps in each shard. Nulls order first, repeated
    rows each get a slot, and no rows give no rows. ``rows`` should hold what
    identifies a row (an id, a checksum), not whole texts; it may not have
    columns named row_number, row_count, shard or slot.
    """
    position = permuted(F.col("row_number"), F.col("row_count"), seed)
    return (number_rows(rows).withColumn("_position", position)
            .withColumn("shard", (F.col("_position") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_position") / shards).cast("long"))
            .drop("_position", "row_count"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, stored size (UTF-8 bytes and 16 of framing) and checksum of each text; null text is empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                       F.crc32(text).cast("long").alias("text_crc32"))
