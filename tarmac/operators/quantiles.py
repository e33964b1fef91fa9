"""Typical and worst arrival delays for any period, answered from small stored summaries.

A summary is a quantile sketch (KLL) of the arrival delays of one day, carrier and
departure airport. Sketches merge without loss of accuracy, so any selection of
days and carriers is answered by merging a few small rows instead of sorting
flights. A sketch of few delays holds all of them, and the answer is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a sketch. The rank of an answer is off by about 0.3 points of a per cent at the 99 % confidence level.
SKETCH_SIZE = 1000
SHARES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def delay_summaries(legs: DataFrame) -> DataFrame:
    """One row per date, carrier and origin of flown legs: month, number of legs and the sketch of their arrival delays."""
    return (legs.where((F.col("cancelled") == 0) & F.col("date_id").isNotNull()).groupBy("date_id", "airline_code", "origin_code")
            .agg(F.count(F.lit(1)).alias("flights"), F.kll_sketch_agg_bigint(F.col("arr_delay_min").cast("long"), SKETCH_SIZE).alias("delays"))
            .withColumn("month", F.floor(F.col("date_id") / 100).cast("int")))


def delay_quantiles(summaries: DataFrame, carrier: str | None = None, origin: str | None = None,
                    start: int | None = None, end: int | None = None) -> DataFrame:
    """Median, 90th and 99th percentile of arrival delays per month and departure airport, from stored summaries.

    ``carrier`` and ``origin`` must match exactly; ``start`` and ``end`` are the first and last date_id.
    """
    rows = summaries
    for column, value in (("airline_code", carrier), ("origin_code", origin)):
        rows = rows if value is None else rows.where(F.col(column) == value)
    if start is not None:
        rows = rows.where((F.col("date_id") >= start) & (F.col("month") >= start // 100))
    if end is not None:
        rows = rows.where((F.col("date_id") <= end) & (F.col("month") <= end // 100))
    merged = rows.groupBy("month", "origin_code").agg(F.sum("flights").alias("flights"), F.kll_merge_agg_bigint("delays", SKETCH_SIZE).alias("delays"))
    return merged.select("month", "origin_code", "flights", *[
        F.kll_sketch_get_quantile_bigint("delays", F.lit(share)).cast("int").alias(name) for name, share in SHARES.items()])
