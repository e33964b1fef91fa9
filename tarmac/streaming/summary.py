"""Daily totals per carrier and departure airport, kept current as files land.

The summary is a table of additive counts and sums, so a screen adds up the rows
it selects. Each micro-batch adds its files' totals to the table that the batch
before it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.clean import CLEAN_FLIGHTS_SQL, clean_flights, has_codes
from tarmac.sources.schemas import CAUSE_COLUMNS
from tarmac.streaming.refresh import landed_rows, landed_stream
from tarmac.streaming.versions import Generations

KEYS = ["date_id", "airline_code", "origin_code"]
ON_TIME = 15
MEASURES = ["total_flights", "completed", "total_cancelled", "total_diverted", "on_time_departures", "on_time_arrivals",
            "dep_delay_sum", "arr_delay_sum", "total_delay_mins", *CAUSE_COLUMNS]
SUMMARY = "date_id int, airline_code string, origin_code string, " + ", ".join(f"{x} long" for x in MEASURES)


def daily_totals(legs: DataFrame) -> DataFrame:
    """Counts and sums per date, carrier and origin; delays and causes are those of flown legs."""
    flown = F.col("cancelled") == 0

    def total(value) -> F.Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("long")

    def of_flown(name: str) -> F.Column:
        return total(F.when(flown, F.col(name).cast("long")))

    return legs.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("total_flights"), F.count_if(flown).alias("completed"),
        total("cancelled").alias("total_cancelled"), total("diverted").alias("total_diverted"),
        F.count_if(flown & (F.col("dep_delay_min") <= ON_TIME)).alias("on_time_departures"),
        F.count_if(flown & (F.col("arr_delay_min") <= ON_TIME)).alias("on_time_arrivals"),
        of_flown("dep_delay_min").alias("dep_delay_sum"), of_flown("arr_delay_min").alias("arr_delay_sum"),
        total(sum(F.col(c).cast("long") for c in CAUSE_COLUMNS)).alias("total_delay_mins"), *[of_flown(c).alias(c) for c in CAUSE_COLUMNS])


def refresh_daily_summary(spark: SparkSession, landing_dir: str, summary_dir: str, fmt: str = "parquet", files_per_batch: int | None = None) -> DataFrame:
    """Add every landed file that is not in the summary yet, then stop; returns the summary.

    ``summary_dir`` holds the table and the stream's progress, which belong
    together: removing it starts over with all files.
    """
    table = Generations(spark, f"{summary_dir}/totals", SUMMARY)

    def add(batch: DataFrame, batch_id: int) -> None:
        new = daily_totals(clean_flights(landed_rows(batch, fmt), where=has_codes()))
        both = table.read(before=batch_id).unionByName(new)
        table.write(batch_id, both.groupBy(*KEYS).agg(*[F.sum(x).alias(x) for x in MEASURES]))

    (landed_stream(spark, landing_dir, fmt=fmt, files_per_batch=files_per_batch).writeStream.foreachBatch(add)
     .option("checkpointLocation", f"{summary_dir}/progress").trigger(availableNow=True).start().awaitTermination())
    return table.read()


# Reference SQL (DuckDB dialect): the same totals over the whole table at once.
DAILY_AIRPORT_SUMMARY_SQL = CLEAN_FLIGHTS_SQL + """
SELECT date_id, airline_code, origin_code, COUNT(*) AS total_flights,
  COUNT(*) FILTER (cancelled = 0) AS completed, SUM(cancelled)::BIGINT AS total_cancelled, SUM(diverted)::BIGINT AS total_diverted,
  COUNT(*) FILTER (cancelled = 0 AND dep_delay_min <= 15) AS on_time_departures,
  COUNT(*) FILTER (cancelled = 0 AND arr_delay_min <= 15) AS on_time_arrivals,
  COALESCE(SUM(dep_delay_min) FILTER (cancelled = 0), 0)::BIGINT AS dep_delay_sum,
  COALESCE(SUM(arr_delay_min) FILTER (cancelled = 0), 0)::BIGINT AS arr_delay_sum,
  SUM(carrier_delay::BIGINT + weather_delay + nas_delay + security_delay + late_aircraft_delay)::BIGINT AS total_delay_mins,
  """ + ", ".join(f"COALESCE(SUM({c}) FILTER (cancelled = 0), 0)::BIGINT AS {c}" for c in CAUSE_COLUMNS) + """
FROM clean WHERE airline_code <> '' AND origin_code <> '' AND dest_code <> ''
GROUP BY date_id, airline_code, origin_code"""
