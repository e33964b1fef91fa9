"""Carrier league tables, rolling airport delay and route cause attribution.

Rankings run on per-carrier aggregates (one row per carrier), so the global
rank windows see a few dozen rows. The rolling average runs on daily
aggregates partitioned by airport: at most one row per airport and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators import star as S


def _completed():
    return F.col("cancelled") == 0


def _carrier_metrics(legs: DataFrame) -> DataFrame:
    done = _completed()
    return legs.groupBy("airline_code").agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.count(F.when(done & (F.col("dep_delay_min") <= 15), 1)).alias("_otd"),
        F.count(F.when(done & (F.col("arr_delay_min") <= 15), 1)).alias("_ota"),
        F.sum(F.col("cancelled").cast("long")).alias("_canc"),
        F.avg(F.when(done, F.col("dep_delay_min"))).alias("_avg_dep"),
        F.avg(F.when(done, F.col("arr_delay_min"))).alias("_avg_arr"))


def carrier_performance_ranking(legs: DataFrame, tables: S.Tables) -> DataFrame:
    m = S.with_airline_name(_carrier_metrics(legs), tables)
    ota_share = F.col("_ota") / F.col("total_flights")
    by_ontime = Window.orderBy(ota_share.desc())
    by_delay = Window.orderBy(F.col("_avg_arr").asc_nulls_first())
    return m.select(
        "airline_code", "airline_name", "total_flights",
        F.round(F.lit(100.0) * F.col("_otd") / F.col("total_flights"), 2).alias("on_time_dep_pct"),
        F.round(F.lit(100.0) * F.col("_ota") / F.col("total_flights"), 2).alias("on_time_arr_pct"),
        F.round(F.lit(100.0) * F.col("_canc") / F.col("total_flights"), 2).alias("cancellation_rate_pct"),
        F.round("_avg_dep", 2).alias("avg_dep_delay_min"),
        F.round("_avg_arr", 2).alias("avg_arr_delay_min"),
        F.rank().over(by_ontime).cast("int").alias("rank_by_ontime"),
        F.dense_rank().over(by_delay).cast("int").alias("dense_rank_by_least_delay"))


def carrier_ranking_dashboard(legs: DataFrame, tables: S.Tables) -> DataFrame:
    m = S.with_airline_name(_carrier_metrics(legs), tables)
    ota_share = F.col("_ota") / F.col("total_flights")
    return m.select(
        "airline_code", "airline_name", "total_flights",
        F.round(F.lit(100.0) * F.col("_ota") / F.col("total_flights"), 1).alias("on_time_pct"),
        F.round(F.lit(100.0) * F.col("_canc") / F.col("total_flights"), 2).alias("cancellation_pct"),
        F.round("_avg_dep", 1).alias("avg_dep_delay"),
        F.round("_avg_arr", 1).alias("avg_arr_delay"),
        F.rank().over(Window.orderBy(ota_share.desc())).cast("int").alias("punctuality_rank"),
        F.dense_rank().over(Window.orderBy(F.col("_avg_arr").asc_nulls_first()))
        .cast("int").alias("least_delay_rank"))


def carrier_avg_delay_rank(legs: DataFrame, tables: S.Tables) -> DataFrame:
    """Carriers (grouped by name) ranked by mean departure delay of flown legs."""
    per_code = (legs.where(_completed()).groupBy("airline_code")
                .agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col("dep_delay_min").cast("long")).alias("_s")))
    named = S.with_airline_name(per_code, tables)
    by_name = named.groupBy("airline_name").agg(F.sum("_n").alias("total_flights"),
                                                (F.sum("_s") / F.sum("_n")).alias("_avg"))
    order = Window.orderBy(F.col("_avg").asc())
    return by_name.select(
        "airline_name", F.col("total_flights").cast("long").alias("total_flights"),
        F.round("_avg", 2).alias("avg_delay"),
        F.rank().over(order).cast("int").alias("delay_rank"),
        F.dense_rank().over(order).cast("int").alias("delay_dense_rank"))


def daily_airport_delay(legs: DataFrame) -> DataFrame:
    """Completed departures per (origin airport, date) with the unrounded mean delay."""
    return (legs.where(_completed())
            .groupBy("origin_code", F.col("flight_date").alias("full_date"))
            .agg(F.count(F.lit(1)).alias("total_departures"),
                 F.avg("dep_delay_min").alias("_daily")))


def _rolling(daily: DataFrame, rows: int) -> DataFrame:
    w = Window.partitionBy("origin_code").orderBy("full_date").rowsBetween(-(rows - 1), 0)
    return daily.withColumn("_rolling", F.avg("_daily").over(w))


def rolling_airport_delay(legs: DataFrame, tables: S.Tables, rows: int = 7) -> DataFrame:
    """Daily mean departure delay per airport and its mean over the last ``rows`` days flown."""
    r = _rolling(daily_airport_delay(legs), rows)
    r = S.with_airport(r, tables, "origin_code", "o", {"airport_name": "airport_name"})
    return r.select(F.col("origin_code").alias("airport_code"), "airport_name", "full_date",
                    "total_departures", F.round("_daily", 2).alias("daily_avg_dep_delay"),
                    F.round("_rolling", 2).alias("rolling_7day_avg_delay"))


def preset_rolling_airport_delay(legs: DataFrame, n: int = 50, rows: int = 7) -> DataFrame:
    r = _rolling(daily_airport_delay(legs), rows)
    top = r.orderBy("origin_code", "full_date").limit(n)
    return top.select(F.col("origin_code").alias("airport_code"), "full_date", "total_departures",
                      F.round("_daily", 1).alias("daily_avg_delay"),
                      F.round("_rolling", 1).alias("rolling_7day_avg_delay"))


def _route_causes(legs: DataFrame) -> DataFrame:
    return (legs.where(_completed()).groupBy("origin_code", "dest_code")
            .agg(F.count(F.lit(1)).alias("flights"),
                 *[F.sum(F.col(c).cast("long")).alias(c) for c in (
                     "carrier_delay", "weather_delay", "nas_delay", "security_delay",
                     "late_aircraft_delay")]))


def route_cause_attribution(legs: DataFrame) -> DataFrame:
    r = _route_causes(legs)
    total = (F.col("carrier_delay") + F.col("weather_delay") + F.col("nas_delay")
             + F.col("security_delay") + F.col("late_aircraft_delay"))
    r = r.withColumn("total_explained_delay", total).where(F.col("total_explained_delay") > 0)

    def share(c):
        return F.round(F.lit(100.0) * F.col(c) / F.col("total_explained_delay"), 1)

    return r.select(F.col("origin_code").alias("origin"), F.col("dest_code").alias("destination"),
                    F.col("flights").alias("flight_count"), "total_explained_delay",
                    share("carrier_delay").alias("carrier_pct"),
                    share("weather_delay").alias("weather_pct"),
                    share("nas_delay").alias("nas_pct"),
                    share("late_aircraft_delay").alias("late_aircraft_pct"),
                    share("security_delay").alias("security_pct"))


def route_cause_minutes_top(legs: DataFrame, n: int = 50) -> DataFrame:
    """Routes with most carrier, weather, airspace and late-aircraft minutes (top n)."""
    r = _route_causes(legs)
    m = (F.col("carrier_delay") + F.col("weather_delay") + F.col("nas_delay")
         + F.col("late_aircraft_delay"))
    r = r.withColumn("_m", m).where(F.col("_m") > 0)
    order = [F.col("_m").desc(), F.col("origin_code").asc(), F.col("dest_code").asc()]
    top = r.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        F.col("origin_code").alias("origin"), F.col("dest_code").alias("dest"), "flights",
        F.col("carrier_delay").alias("carrier_delay_min"),
        F.col("weather_delay").alias("weather_delay_min"),
        F.col("nas_delay").alias("nas_delay_min"),
        F.col("late_aircraft_delay").alias("late_aircraft_delay_min"))


# Reference SQL (DuckDB dialect) for the rankings over all legs.
_CARRIER_CTE = """,
m AS (
  SELECT airline_code, ANY_VALUE(airline_name) AS airline_name, COUNT(*) AS total_flights,
    COUNT(*) FILTER (WHERE cancelled = 0 AND dep_delay_min <= 15) AS otd,
    COUNT(*) FILTER (WHERE cancelled = 0 AND arr_delay_min <= 15) AS ota,
    SUM(cancelled) AS canc,
    AVG(dep_delay_min) FILTER (WHERE cancelled = 0) AS avg_dep,
    AVG(arr_delay_min) FILTER (WHERE cancelled = 0) AS avg_arr
  FROM star GROUP BY airline_code)"""

CARRIER_PERFORMANCE_RANKING_SQL = S.STAR_SQL + _CARRIER_CTE + """
SELECT airline_code, airline_name, total_flights,
  ROUND(100.0 * otd / total_flights, 2) AS on_time_dep_pct,
  ROUND(100.0 * ota / total_flights, 2) AS on_time_arr_pct,
  ROUND(100.0 * canc / total_flights, 2) AS cancellation_rate_pct,
  ROUND(avg_dep, 2) AS avg_dep_delay_min, ROUND(avg_arr, 2) AS avg_arr_delay_min,
  CAST(RANK() OVER (ORDER BY CAST(ota AS DOUBLE) / total_flights DESC) AS INTEGER) AS rank_by_ontime,
  CAST(DENSE_RANK() OVER (ORDER BY avg_arr ASC NULLS FIRST) AS INTEGER) AS dense_rank_by_least_delay
FROM m"""

CARRIER_RANKING_DASHBOARD_SQL = S.STAR_SQL + _CARRIER_CTE + """
SELECT airline_code, airline_name, total_flights,
  ROUND(100.0 * ota / total_flights, 1) AS on_time_pct,
  ROUND(100.0 * canc / total_flights, 2) AS cancellation_pct,
  ROUND(avg_dep, 1) AS avg_dep_delay, ROUND(avg_arr, 1) AS avg_arr_delay,
  CAST(RANK() OVER (ORDER BY CAST(ota AS DOUBLE) / total_flights DESC) AS INTEGER) AS punctuality_rank,
  CAST(DENSE_RANK() OVER (ORDER BY avg_arr ASC NULLS FIRST) AS INTEGER) AS least_delay_rank
FROM m"""

CARRIER_AVG_DELAY_RANK_SQL = S.STAR_SQL + """
SELECT airline_name, COUNT(*) AS total_flights, ROUND(AVG(dep_delay_min), 2) AS avg_delay,
  CAST(RANK() OVER (ORDER BY AVG(dep_delay_min)) AS INTEGER) AS delay_rank,
  CAST(DENSE_RANK() OVER (ORDER BY AVG(dep_delay_min)) AS INTEGER) AS delay_dense_rank
FROM star WHERE cancelled = 0 GROUP BY airline_name"""

_DAILY_CTE = """,
daily AS (
  SELECT origin_code AS airport_code, ANY_VALUE(origin_name) AS airport_name, full_date,
    COUNT(*) AS total_departures, AVG(dep_delay_min) AS d
  FROM star WHERE cancelled = 0 GROUP BY origin_code, full_date)"""

ROLLING_AIRPORT_DELAY_SQL = S.STAR_SQL + _DAILY_CTE + """
SELECT airport_code, airport_name, full_date, total_departures,
  ROUND(d, 2) AS daily_avg_dep_delay,
  ROUND(AVG(d) OVER (PARTITION BY airport_code ORDER BY full_date
                     ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 2) AS rolling_7day_avg_delay
FROM daily"""

PRESET_ROLLING_AIRPORT_DELAY_SQL = S.STAR_SQL + _DAILY_CTE + """
SELECT airport_code, full_date, total_departures, ROUND(d, 1) AS daily_avg_delay,
  ROUND(AVG(d) OVER (PARTITION BY airport_code ORDER BY full_date
                     ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 1) AS rolling_7day_avg_delay
FROM daily ORDER BY airport_code, full_date LIMIT 50"""

_ROUTE_CTE = """,
r AS (
  SELECT origin_code, dest_code, COUNT(*) AS flights, SUM(carrier_delay) AS c,
    SUM(weather_delay) AS w, SUM(nas_delay) AS n, SUM(security_delay) AS s,
    SUM(late_aircraft_delay) AS l
  FROM legs WHERE cancelled = 0 GROUP BY origin_code, dest_code)"""

ROUTE_CAUSE_ATTRIBUTION_SQL = S.LEGS_SQL + _ROUTE_CTE + """
SELECT origin_code AS origin, dest_code AS destination, flights AS flight_count,
  CAST(c + w + n + s + l AS BIGINT) AS total_explained_delay,
  ROUND(100.0 * c / (c + w + n + s + l), 1) AS carrier_pct,
  ROUND(100.0 * w / (c + w + n + s + l), 1) AS weather_pct,
  ROUND(100.0 * n / (c + w + n + s + l), 1) AS nas_pct,
  ROUND(100.0 * l / (c + w + n + s + l), 1) AS late_aircraft_pct,
  ROUND(100.0 * s / (c + w + n + s + l), 1) AS security_pct
FROM r WHERE c + w + n + s + l > 0"""

ROUTE_CAUSE_MINUTES_TOP_SQL = S.LEGS_SQL + _ROUTE_CTE + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY c + w + n + l DESC, origin_code, dest_code) AS INTEGER) AS position,
  origin_code AS origin, dest_code AS dest, flights, CAST(c AS BIGINT) AS carrier_delay_min,
  CAST(w AS BIGINT) AS weather_delay_min, CAST(n AS BIGINT) AS nas_delay_min,
  CAST(l AS BIGINT) AS late_aircraft_delay_min
FROM r WHERE c + w + n + l > 0 ORDER BY position LIMIT 50"""
