"""Route delay anomalies: legs far above their route's mean arrival delay.

Route statistics (mean and mean of squares) are one partial aggregation.
Only legs above the delay floor can be anomalies, so the legs are filtered
before they meet the statistics; the statistics table (one row per route) is
materialized in the shared checkpoint folder and broadcast when its row count
is under the limit, otherwise joined by shuffle. The flights themselves are
never shuffled to compute a per-route window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import labels as L
from tarmac.operators.dimensions import BROADCAST_ROW_LIMIT
from tarmac.operators.star import STAR_SQL as _STAR_SQL

ROUTE = ["origin_code", "dest_code"]


def route_statistics(completed_legs: DataFrame) -> DataFrame:
    """Per route: m = mean arrival delay, s = population deviation from E[x^2] - m^2.

    A non-positive variance (e.g. a constant route) gives s = 1.
    """
    a = F.col("arr_delay_min").cast("double")
    stats = completed_legs.groupBy(*ROUTE).agg(F.avg(a).alias("_m"), F.avg(a * a).alias("_q"))
    var = F.col("_q") - F.col("_m") * F.col("_m")
    return stats.select(*ROUTE, "_m", F.sqrt(F.when(var > 0, var).otherwise(F.lit(1.0))).alias("_s"))


def _small_stats(stats: DataFrame) -> DataFrame:
    """Materialize the statistics once and broadcast them if they are small enough."""
    pinned = stats.checkpoint(eager=True)
    n = pinned.count()
    return F.broadcast(pinned) if n <= BROADCAST_ROW_LIMIT else pinned


def _candidates(completed_legs: DataFrame, floor: int, sigmas: float) -> DataFrame:
    stats = _small_stats(route_statistics(completed_legs))
    above = completed_legs.where(F.col("arr_delay_min") > floor)
    joined = above.join(stats, ROUTE)
    return joined.where(F.col("arr_delay_min") > F.col("_m") + F.lit(sigmas) * F.col("_s"))


def route_delay_anomalies(legs: DataFrame, sigmas: float = 2.0, floor: int = 45) -> DataFrame:
    """Every completed leg with arrival delay > m + sigmas * s and > floor minutes."""
    done = legs.where(F.col("cancelled") == 0)
    c = _candidates(done, floor, sigmas)
    return c.select(
        "date_id", F.col("flight_date").alias("full_date"), "airline_code",
        F.col("origin_code").alias("origin"), F.col("dest_code").alias("destination"),
        "flight_number", "arr_delay_min",
        F.round("_m", 1).alias("route_baseline_avg"), F.round("_s", 1).alias("route_std_dev"),
        F.round((F.col("arr_delay_min") - F.col("_m")) / F.col("_s"), 2).alias("z_score"),
        F.lit(L.ANOMALY_FLAG).alias("anomaly_flag"))


def route_anomalies_top(selected_legs: DataFrame, n: int = 20, floor: int = 50,
                        sigmas: float = 2.0) -> DataFrame:
    """The n anomalies with the largest excess over the route mean (a top-n report)."""
    done = selected_legs.where(F.col("cancelled") == 0)
    c = _candidates(done, floor, sigmas).withColumn("_excess", F.col("arr_delay_min") - F.col("_m"))
    order = [F.col("_excess").desc(), F.col("flight_date").asc(), F.col("airline_code").asc(),
             F.col("flight_number").asc()]
    top = c.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        F.col("flight_date").alias("full_date"), "airline_code", "flight_number",
        F.col("origin_code").alias("origin"), F.col("dest_code").alias("dest"), "arr_delay_min",
        F.round("_m", 1).alias("route_avg"),
        F.round(F.col("_excess") / F.col("_s"), 2).alias("z_score"),
        F.lit(L.SEVERE_ANOMALY).alias("status"))


# Reference SQL (DuckDB dialect): route statistics as unordered windows.
ROUTE_DELAY_ANOMALIES_SQL = _STAR_SQL + """,
rs AS (
  SELECT *, AVG(CAST(arr_delay_min AS DOUBLE)) OVER r AS m,
    AVG(CAST(arr_delay_min AS DOUBLE) * arr_delay_min) OVER r AS q
  FROM star WHERE cancelled = 0 WINDOW r AS (PARTITION BY origin_code, dest_code)),
sd AS (SELECT *, SQRT(CASE WHEN q - m * m > 0 THEN q - m * m ELSE 1 END) AS s FROM rs)
SELECT date_id, full_date, airline_code, origin_code AS origin, dest_code AS destination,
  flight_number, arr_delay_min, ROUND(m, 1) AS route_baseline_avg, ROUND(s, 1) AS route_std_dev,
  ROUND((arr_delay_min - m) / s, 2) AS z_score, 'High Anomaly (>2σ)' AS anomaly_flag
FROM sd WHERE arr_delay_min > m + 2.0 * s AND arr_delay_min > 45"""

ROUTE_ANOMALIES_TOP_SQL = ROUTE_DELAY_ANOMALIES_SQL.split("SELECT date_id, full_date")[0] + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY arr_delay_min - m DESC, full_date, airline_code,
                               flight_number) AS INTEGER) AS position,
  full_date, airline_code, flight_number, origin_code AS origin, dest_code AS dest, arr_delay_min,
  ROUND(m, 1) AS route_avg, ROUND((arr_delay_min - m) / s, 2) AS z_score,
  'Severe Anomaly (>2σ)' AS status
FROM sd WHERE arr_delay_min > m + 2.0 * s AND arr_delay_min > 50
ORDER BY position LIMIT 20"""
