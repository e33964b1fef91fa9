"""Flights delivered again with one identifying value changed, which would be counted twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import shuffle_partitions

IDENTITY = ["airline_code", "flight_number", "tail_number", "origin_code", "dest_code", "scheduled_dep_time"]


def redelivered_flight_matches(legs: DataFrame) -> DataFrame:
    """Pairs of flights of one day that differ in exactly one of the values of IDENTITY.

    ``legs`` also has date_id and landed_at. A row shows the flight delivered
    first, the column that differs and the later flight's value there; of flights
    that landed together, the one with the smaller value comes first. An
    unknown tail differs from every tail, another unknown one included.

    Two such flights agree in the first three values or in the last three. So the
    flights meet twice, once under each three, and are put in order where they are.
    """
    versions = legs.where(F.col("date_id").isNotNull()).groupBy("date_id", *IDENTITY).agg(F.min("landed_at").alias("landed_at"))
    half = len(IDENTITY) // 2
    return _matches(versions, IDENTITY[:half], IDENTITY[half:]).unionByName(_matches(versions, IDENTITY[half:], IDENTITY[:half]))


def _matches(versions: DataFrame, same: list[str], changing: list[str]) -> DataFrame:
    """Pairs of versions that agree in ``same`` and differ in one of ``changing``."""
    rows = versions.repartition(shuffle_partitions(versions.sparkSession), "date_id", *same)

    def pairs(name: str) -> Column:
        """A row's version with each of the earlier values of a column in turn, and the value it has now."""
        found = F.transform(f"earlier_{name}", lambda value: F.struct(*[(value if x == name else F.col(x)).alias(x) for x in IDENTITY],
                                                                      F.lit(name).alias("changed_field"), F.col(name).cast("string").alias("new_value")))
        return found if name == "tail_number" else F.when(F.col("tail_number") != "UNKNOWN", found).otherwise(F.array())

    for name in changing:
        # The windows' groups are parts of those that already lie together, so nothing is moved again.
        earlier = Window.partitionBy("date_id", *[x for x in IDENTITY if x != name]).orderBy("landed_at", name).rowsBetween(Window.unboundedPreceding, -1)
        rows = rows.withColumn(f"earlier_{name}", F.collect_list(name).over(earlier))
    found = sum(F.size(f"earlier_{name}") for name in changing) > 0
    return rows.where(found).select("date_id", F.explode(F.concat(*map(pairs, changing))).alias("pair")).select("date_id", "pair.*")
