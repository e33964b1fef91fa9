"""Screen metrics over the (optionally filtered) legs.

Every metric aggregates on codes first and attaches names and coordinates to
the aggregate afterwards, so lookups touch one row per group rather than one
row per flight. Aggregations are partial (map-side) before their shuffle, so a
hub airport or a dominant carrier costs one row per task, not a hot partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import labels as L
from tarmac.functions import parse as P
from tarmac.operators import star as S
from tarmac.operators.clean import CLEAN_FLIGHTS_SQL as _CLEAN_SQL
from tarmac.operators.star import STAR_SQL as _STAR_SQL
from tarmac.sources.schemas import CAUSE_COLUMNS

def _is_completed():
    return F.col("cancelled") == 0


def _completed(df: DataFrame) -> DataFrame:
    return df.where(_is_completed())


def flight_kpis(legs: DataFrame) -> DataFrame:
    """One row of headline figures for the given legs."""
    cause_sum = sum((F.col(c).cast("long") for c in CAUSE_COLUMNS), F.lit(0).cast("long"))
    COMPLETED = _is_completed()
    agg = legs.agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.count(F.when(COMPLETED & (F.col("dep_delay_min") <= 15), 1)).alias("on_time_departures"),
        F.count(F.when(COMPLETED & (F.col("arr_delay_min") <= 15), 1)).alias("on_time_arrivals"),
        F.coalesce(F.sum(F.col("cancelled").cast("long")), F.lit(0)).alias("total_cancelled"),
        F.coalesce(F.sum(F.col("diverted").cast("long")), F.lit(0)).alias("total_diverted"),
        F.avg(F.when(COMPLETED, F.col("dep_delay_min"))).alias("avg_dep_delay"),
        F.avg(F.when(COMPLETED, F.col("arr_delay_min"))).alias("avg_arr_delay"),
        F.coalesce(F.sum(cause_sum), F.lit(0).cast("long")).alias("total_delay_mins"),
    )
    cost = F.col("total_delay_mins") * F.lit(L.DELAY_COST_PER_MIN)
    return agg.select(
        "total_flights", "on_time_departures", "on_time_arrivals", "total_cancelled",
        "total_diverted", F.col("avg_dep_delay").cast("double").alias("avg_dep_delay"),
        F.col("avg_arr_delay").cast("double").alias("avg_arr_delay"), "total_delay_mins",
        L.pct("on_time_arrivals", "total_flights", 1).alias("on_time_pct"),
        L.pct("total_cancelled", "total_flights", 2).alias("cancel_pct"),
        cost.cast("double").alias("delay_cost_usd"),
        L.cost_label(cost).alias("cost_label"),
    )


def daily_delay_trend(legs: DataFrame) -> DataFrame:
    return (_completed(legs).groupBy(F.col("flight_date").alias("full_date"))
            .agg(F.count(F.lit(1)).alias("flights_count"),
                 F.round(F.avg("arr_delay_min"), 2).alias("avg_arr_delay"),
                 F.round(F.avg("dep_delay_min"), 2).alias("avg_dep_delay")))


def weekday_delay_profile(legs: DataFrame) -> DataFrame:
    wd = (F.weekday("flight_date") + 1).cast("int")
    daily = (_completed(legs).groupBy(wd.alias("day_num_of_week"))
             .agg(F.round(F.avg("arr_delay_min"), 2).alias("avg_delay")))
    # The day name is a function of the weekday number: attach after the shuffle.
    name = F.date_format(F.date_add(F.lit("2024-01-07").cast("date"), F.col("day_num_of_week")), "EEEE")
    return daily.select(name.alias("day_of_week"), "day_num_of_week", "avg_delay")


def severity_distribution(legs: DataFrame) -> DataFrame:
    return (legs.groupBy(L.severity_tier().alias("severity_tier"))
            .agg(F.count(F.lit(1)).alias("flight_count")))


def route_aggregates(legs: DataFrame) -> DataFrame:
    """Completed legs per directed route: volume and unrounded mean delays."""
    return (_completed(legs).groupBy("origin_code", "dest_code")
            .agg(F.count(F.lit(1)).alias("total_flights"),
                 F.avg("arr_delay_min").alias("_avg_arr"),
                 F.avg("dep_delay_min").alias("_avg_dep")))


def route_delay_by_hour(legs: DataFrame, clock: str) -> DataFrame:
    """Completed legs and mean arrival delay per route and hour of the clock text in ``clock``."""
    return (_completed(legs).groupBy("origin_code", "dest_code", P.hour_of_clock(clock).alias("hour"))
            .agg(F.count(F.lit(1)).alias("flights"), F.avg("arr_delay_min").alias("avg_arr_delay")))


def carrier_cancellation_reasons(legs: DataFrame, tables: S.Tables) -> DataFrame:
    """Cancelled legs per carrier and reason; a missing reason is an empty text."""
    counts = (legs.where("cancelled = 1").groupBy("airline_code", "cancellation_reason")
              .agg(F.count(F.lit(1)).alias("cancellations")))
    return S.with_airline_name(counts, tables).select(
        "airline_code", "airline_name", "cancellation_reason", "cancellations")


def tail_daily_utilization(legs: DataFrame, block: str) -> DataFrame:
    """Completed legs per tail and day, with scheduled minutes (text column ``block``) and miles."""
    return (_completed(legs).groupBy("tail_number", "date_id")
            .agg(F.count(F.lit(1)).alias("legs"), F.sum(P.lenient_int(block)).alias("block_minutes"),
                 F.sum("distance_miles").alias("distance_miles")))


def route_performance(legs: DataFrame, tables: S.Tables) -> DataFrame:
    routes = route_aggregates(legs)
    routes = S.with_airport(routes, tables, "origin_code", "orig",
                            {"airport_name": "orig_name", "city": "orig_city",
                             "latitude": "orig_lat", "longitude": "orig_lon"})
    routes = S.with_airport(routes, tables, "dest_code", "dest",
                            {"airport_name": "dest_name", "city": "dest_city",
                             "latitude": "dest_lat", "longitude": "dest_lon"})
    avg_arr = F.round(F.col("_avg_arr"), 1)
    return routes.select(
        F.col("origin_code").alias("orig_code"), "dest_code",
        L.route_label("origin_code", "dest_code").alias("route"),
        "orig_name", "orig_city", "orig_lat", "orig_lon",
        "dest_name", "dest_city", "dest_lat", "dest_lon", "total_flights",
        avg_arr.alias("avg_arr_delay"), F.round(F.col("_avg_dep"), 1).alias("avg_dep_delay"),
        L.congestion_band(avg_arr).alias("congestion_band"))


def top_delayed_corridors(legs: DataFrame, n: int = 10) -> DataFrame:
    """The n routes with the highest rounded mean arrival delay (a top-k report)."""
    routes = route_aggregates(legs).select(
        F.col("origin_code").alias("orig_code"), "dest_code", "total_flights",
        F.round(F.col("_avg_arr"), 1).alias("avg_arr_delay"))
    ordered = routes.orderBy(F.col("avg_arr_delay").desc(), F.col("total_flights").desc(),
                             F.col("orig_code").asc(), F.col("dest_code").asc()).limit(n)
    return _with_position(ordered, ["avg_arr_delay", "total_flights", "orig_code", "dest_code"],
                          [True, True, False, False]).select(
        "position", L.route_label("orig_code", "dest_code").alias("corridor"),
        "orig_code", "dest_code", "total_flights", "avg_arr_delay")


def _with_position(df: DataFrame, keys: list[str], descending: list[bool]) -> DataFrame:
    """1-based position of each row of an already-limited (small) frame."""
    from pyspark.sql import Window
    order = [F.col(k).desc() if d else F.col(k).asc() for k, d in zip(keys, descending)]
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def airport_departure_volume(legs: DataFrame, tables: S.Tables) -> DataFrame:
    dep = (_completed(legs).groupBy("origin_code")
           .agg(F.count(F.lit(1)).alias("dep_volume"),
                F.round(F.avg("dep_delay_min"), 1).alias("avg_dep_delay")))
    dep = S.with_airport(dep, tables, "origin_code", "o",
                         {"airport_name": "airport_name", "city": "city",
                          "latitude": "latitude", "longitude": "longitude"})
    return dep.select(F.col("origin_code").alias("airport_code"), "airport_name", "city",
                      "latitude", "longitude", "dep_volume", "avg_dep_delay")


def delay_cause_totals(legs: DataFrame) -> DataFrame:
    names = {"carrier_delay": "carrier", "weather_delay": "weather", "nas_delay": "nas",
             "security_delay": "security", "late_aircraft_delay": "late_aircraft"}
    return _completed(legs).agg(*[
        F.coalesce(F.sum(F.col(c).cast("long")), F.lit(0).cast("long")).alias(n)
        for c, n in names.items()])


def delay_causes_by_carrier(legs: DataFrame, tables: S.Tables) -> DataFrame:
    sums = (_completed(legs).groupBy("airline_code")
            .agg(*[F.sum(F.col(c).cast("long")).alias(n) for c, n in (
                ("carrier_delay", "carrier"), ("weather_delay", "weather"), ("nas_delay", "nas"),
                ("late_aircraft_delay", "late_aircraft"), ("security_delay", "security"))]))
    sums = S.with_airline_name(sums, tables)
    return sums.select(
        "airline_code", "airline_name", "carrier", "weather", "nas", "late_aircraft", "security",
        (F.col("carrier") + F.col("weather") + F.col("nas") + F.col("late_aircraft"))
        .alias("sort_minutes"))


def carrier_cause_mix(by_carrier: DataFrame) -> DataFrame:
    total = (F.col("carrier") + F.col("weather") + F.col("nas") + F.col("late_aircraft")
             + F.col("security"))
    return (by_carrier.withColumn("total_minutes", total).where(F.col("total_minutes") != 0)
            .select("airline_code", "airline_name", "total_minutes",
                    F.round(F.lit(100.0) * F.col("carrier") / F.col("total_minutes"), 1)
                    .alias("controllable_pct"),
                    F.round(F.lit(100.0) * F.col("late_aircraft") / F.col("total_minutes"), 1)
                    .alias("turnaround_pct"),
                    F.round(F.lit(100.0) * (F.col("weather") + F.col("nas") + F.col("security"))
                            / F.col("total_minutes"), 1).alias("external_pct")))


def flight_date_range(clean: DataFrame) -> DataFrame:
    return clean.agg(F.min("flight_date").alias("min_date"), F.max("flight_date").alias("max_date"))


# Reference SQL (DuckDB dialect) for the screen metrics over all legs.

FLIGHT_KPIS_SQL = _STAR_SQL + """,
k AS (
  SELECT COUNT(*) AS total_flights,
    COUNT(*) FILTER (WHERE cancelled = 0 AND dep_delay_min <= 15) AS on_time_departures,
    COUNT(*) FILTER (WHERE cancelled = 0 AND arr_delay_min <= 15) AS on_time_arrivals,
    COALESCE(SUM(cancelled), 0) AS total_cancelled, COALESCE(SUM(diverted), 0) AS total_diverted,
    AVG(dep_delay_min) FILTER (WHERE cancelled = 0) AS avg_dep_delay,
    AVG(arr_delay_min) FILTER (WHERE cancelled = 0) AS avg_arr_delay,
    COALESCE(SUM(CAST(carrier_delay AS BIGINT) + weather_delay + nas_delay + security_delay
                 + late_aircraft_delay), 0) AS total_delay_mins
  FROM star)
SELECT CAST(total_flights AS BIGINT) AS total_flights,
  CAST(on_time_departures AS BIGINT) AS on_time_departures,
  CAST(on_time_arrivals AS BIGINT) AS on_time_arrivals,
  CAST(total_cancelled AS BIGINT) AS total_cancelled, CAST(total_diverted AS BIGINT) AS total_diverted,
  avg_dep_delay, avg_arr_delay, CAST(total_delay_mins AS BIGINT) AS total_delay_mins,
  CASE WHEN total_flights > 0 THEN ROUND(100.0 * on_time_arrivals / total_flights, 1) ELSE 0 END AS on_time_pct,
  CASE WHEN total_flights > 0 THEN ROUND(100.0 * total_cancelled / total_flights, 2) ELSE 0 END AS cancel_pct,
  CAST(total_delay_mins * 47.00 AS DOUBLE) AS delay_cost_usd,
  CASE WHEN total_delay_mins * 47.0 >= 1000000 THEN '$' || printf('%.2f', total_delay_mins * 47.0 / 1000000) || 'M'
       ELSE '$' || printf('%.1f', total_delay_mins * 47.0 / 1000) || 'K' END AS cost_label
FROM k"""

DAILY_DELAY_TREND_SQL = _STAR_SQL + """
SELECT full_date, COUNT(*) AS flights_count, ROUND(AVG(arr_delay_min), 2) AS avg_arr_delay,
  ROUND(AVG(dep_delay_min), 2) AS avg_dep_delay
FROM star WHERE cancelled = 0 GROUP BY full_date"""

WEEKDAY_DELAY_PROFILE_SQL = _STAR_SQL + """
SELECT day_of_week, day_num_of_week, ROUND(AVG(arr_delay_min), 2) AS avg_delay
FROM star WHERE cancelled = 0 GROUP BY day_of_week, day_num_of_week"""

SEVERITY_DISTRIBUTION_SQL = _STAR_SQL + """
SELECT CASE WHEN cancelled = 1 THEN 'Cancelled' WHEN arr_delay_min <= 15 THEN 'On-Time (≤15m)'
            WHEN arr_delay_min <= 45 THEN 'Moderate Delay (15-45m)' ELSE 'Severe Delay (>45m)' END
       AS severity_tier, COUNT(*) AS flight_count
FROM star GROUP BY 1"""

ROUTE_PERFORMANCE_SQL = _STAR_SQL + """,
r AS (
  SELECT origin_code, dest_code, ANY_VALUE(origin_name) AS orig_name, ANY_VALUE(origin_city) AS orig_city,
    ANY_VALUE(origin_latitude) AS orig_lat, ANY_VALUE(origin_longitude) AS orig_lon,
    ANY_VALUE(dest_name) AS dest_name, ANY_VALUE(dest_city) AS dest_city,
    ANY_VALUE(dest_latitude) AS dest_lat, ANY_VALUE(dest_longitude) AS dest_lon,
    COUNT(*) AS total_flights, ROUND(AVG(arr_delay_min), 1) AS avg_arr_delay,
    ROUND(AVG(dep_delay_min), 1) AS avg_dep_delay
  FROM star WHERE cancelled = 0 GROUP BY origin_code, dest_code)
SELECT origin_code AS orig_code, dest_code, origin_code || ' -> ' || dest_code AS route,
  orig_name, orig_city, orig_lat, orig_lon, dest_name, dest_city, dest_lat, dest_lon,
  total_flights, avg_arr_delay, avg_dep_delay,
  CASE WHEN avg_arr_delay < 10 THEN 'On-Time' WHEN avg_arr_delay < 25 THEN 'Moderate Delay'
       ELSE 'Severe Congestion' END AS congestion_band
FROM r"""

TOP_DELAYED_CORRIDORS_SQL = _STAR_SQL + """,
r AS (
  SELECT origin_code AS orig_code, dest_code, COUNT(*) AS total_flights,
    ROUND(AVG(arr_delay_min), 1) AS avg_arr_delay
  FROM star WHERE cancelled = 0 GROUP BY origin_code, dest_code)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY avg_arr_delay DESC, total_flights DESC, orig_code, dest_code) AS INTEGER) AS position,
  orig_code || ' -> ' || dest_code AS corridor, orig_code, dest_code, total_flights, avg_arr_delay
FROM r ORDER BY position LIMIT 10"""

AIRPORT_DEPARTURE_VOLUME_SQL = _STAR_SQL + """
SELECT origin_code AS airport_code, ANY_VALUE(origin_name) AS airport_name,
  ANY_VALUE(origin_city) AS city, ANY_VALUE(origin_latitude) AS latitude,
  ANY_VALUE(origin_longitude) AS longitude, COUNT(*) AS dep_volume,
  ROUND(AVG(dep_delay_min), 1) AS avg_dep_delay
FROM star WHERE cancelled = 0 GROUP BY origin_code"""

DELAY_CAUSE_TOTALS_SQL = _STAR_SQL + """
SELECT CAST(COALESCE(SUM(carrier_delay), 0) AS BIGINT) AS carrier,
  CAST(COALESCE(SUM(weather_delay), 0) AS BIGINT) AS weather,
  CAST(COALESCE(SUM(nas_delay), 0) AS BIGINT) AS nas,
  CAST(COALESCE(SUM(security_delay), 0) AS BIGINT) AS security,
  CAST(COALESCE(SUM(late_aircraft_delay), 0) AS BIGINT) AS late_aircraft
FROM star WHERE cancelled = 0"""

DELAY_CAUSES_BY_CARRIER_SQL = _STAR_SQL + """,
c AS (
  SELECT airline_code, ANY_VALUE(airline_name) AS airline_name,
    CAST(SUM(carrier_delay) AS BIGINT) AS carrier, CAST(SUM(weather_delay) AS BIGINT) AS weather,
    CAST(SUM(nas_delay) AS BIGINT) AS nas, CAST(SUM(late_aircraft_delay) AS BIGINT) AS late_aircraft,
    CAST(SUM(security_delay) AS BIGINT) AS security
  FROM star WHERE cancelled = 0 GROUP BY airline_code)
SELECT *, carrier + weather + nas + late_aircraft AS sort_minutes FROM c"""

CARRIER_CAUSE_MIX_SQL = DELAY_CAUSES_BY_CARRIER_SQL.replace(
    "SELECT *, carrier + weather + nas + late_aircraft AS sort_minutes FROM c", """,
t AS (SELECT *, carrier + weather + nas + late_aircraft + security AS total_minutes FROM c)
SELECT airline_code, airline_name, total_minutes,
  ROUND(100.0 * carrier / total_minutes, 1) AS controllable_pct,
  ROUND(100.0 * late_aircraft / total_minutes, 1) AS turnaround_pct,
  ROUND(100.0 * (weather + nas + security) / total_minutes, 1) AS external_pct
FROM t WHERE total_minutes <> 0""")

FLIGHT_DATE_RANGE_SQL = _CLEAN_SQL + """
SELECT MIN(flight_date) AS min_date, MAX(flight_date) AS max_date FROM clean"""
