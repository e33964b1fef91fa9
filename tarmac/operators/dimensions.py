"""Dimensions: carrier, airport and calendar members, and surrogate keys.

Existing warehouse members never change; a code seen in the flights but absent
from the warehouse is added once, with reference attributes or defaults.
Reference files and the stored dimensions are small and do not grow with the
flights, so they are broadcast after a row-count check (``bounded_broadcast``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.parse import col_of
from tarmac.operators.clean import CLEAN_FLIGHTS_SQL as _CLEAN_SQL

# Attributes given to an airport code that has no reference row.
DEFAULT_CITY = "Unknown City"
DEFAULT_STATE = "US"
DEFAULT_LATITUDE = 39.8283
DEFAULT_LONGITUDE = -98.5795

# Largest lookup table that is broadcast; larger ones are joined by shuffle.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast-hint ``df`` only after checking it holds at most ``max_rows`` rows.

    The check reads at most max_rows + 1 rows. Above the limit the frame is
    returned unhinted and Spark plans a shuffle join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def airline_name_lookup(existing: DataFrame, carrier_ref: DataFrame) -> DataFrame:
    """code -> name: the stored member's name, else the reference name.

    Codes in neither get 'Airline <code>' at the join (see ``airline_name``).
    """
    stored = existing.select("airline_code", F.col("airline_name").alias("lookup_name"))
    ref = carrier_ref.select("airline_code", F.col("airline_name").alias("lookup_name"))
    return stored.unionByName(ref.join(stored.select("airline_code"), "airline_code", "left_anti"))


def airline_name(code, looked_up) -> Column:
    return F.coalesce(col_of(looked_up), F.concat(F.lit("Airline "), col_of(code)))


def airport_lookup(existing: DataFrame, airport_ref: DataFrame) -> DataFrame:
    """code -> (name, city, state, latitude, longitude) of stored members, else reference."""
    stored = existing.select(
        "airport_code", "airport_name", "city", "state",
        F.col("latitude").cast("decimal(9,6)").alias("latitude"),
        F.col("longitude").cast("decimal(9,6)").alias("longitude"))
    ref = airport_ref.select(
        "airport_code", "airport_name",
        F.coalesce(F.col("city"), F.lit(DEFAULT_CITY)).alias("city"), "state",
        F.col("latitude").cast("decimal(9,6)").alias("latitude"),
        F.col("longitude").cast("decimal(9,6)").alias("longitude"))
    return stored.unionByName(ref.join(stored.select("airport_code"), "airport_code", "left_anti"))


def airport_attributes(code, name, city, state, lat, lon) -> dict[str, Column]:
    """Looked-up airport attributes with the defaults for unknown codes."""
    c = col_of(code)
    return {
        "airport_name": F.coalesce(col_of(name), F.concat(c, F.lit(" Airport"))),
        "city": F.coalesce(col_of(city), F.lit(DEFAULT_CITY)),
        "state": F.coalesce(col_of(state), F.lit(DEFAULT_STATE)),
        "latitude": F.coalesce(col_of(lat), F.lit(DEFAULT_LATITUDE).cast("decimal(9,6)")),
        "longitude": F.coalesce(col_of(lon), F.lit(DEFAULT_LONGITUDE).cast("decimal(9,6)")),
    }


def distinct_codes(clean: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct non-null, non-empty codes found in ``columns`` as one ``code`` column.

    Each column is reduced with a partial (map-side) distinct before the union,
    so a hot code costs one row per task, not one row per flight.
    """
    parts = [clean.select(F.col(c).alias("code")).where(F.col("code").isNotNull() & (F.col("code") != ""))
             .distinct() for c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def assign_new_ids(new_codes: DataFrame, key: str, id_col: str, base_id: int,
                   buckets: int = 64) -> DataFrame:
    """Give each row of ``new_codes`` a distinct int id above ``base_id``.

    Ids follow code order. Numbering runs per hash bucket (row_number inside
    each bucket, then a prefix sum of bucket sizes over at most ``buckets``
    rows), so no single task sees all new codes.
    """
    base = F.lit(int(base_id))
    bucketed = new_codes.withColumn("_b", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)))
    numbered = bucketed.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_b").orderBy(F.col(key))))
    sizes = bucketed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_b").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    return (numbered.join(F.broadcast(offsets.select("_b", "_off")), "_b")
            .withColumn(id_col, (base + F.col("_off") + F.col("_rn")).cast("int"))
            .drop("_b", "_rn", "_off"))


def max_id(existing: DataFrame, id_col: str) -> int:
    """Largest stored surrogate key (0 for an empty dimension), read as one scalar."""
    value = existing.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def build_airline_dim(clean: DataFrame, existing: DataFrame, carrier_ref: DataFrame) -> DataFrame:
    """Stored carrier members unchanged plus one new row per unseen code."""
    return existing.select("airline_id", "airline_code", "airline_name").unionByName(
        new_airline_members(clean, existing, carrier_ref))


def new_airline_members(clean: DataFrame, existing: DataFrame, carrier_ref: DataFrame) -> DataFrame:
    codes = distinct_codes(clean, ["airline_code"]).withColumnRenamed("code", "airline_code")
    new = codes.join(bounded_broadcast(existing.select("airline_code")), "airline_code", "left_anti")
    ref = bounded_broadcast(carrier_ref.select("airline_code", F.col("airline_name").alias("_ref_name")))
    new = new.join(ref, "airline_code", "left").select(
        "airline_code", airline_name("airline_code", "_ref_name").alias("airline_name"))
    return assign_new_ids(new, "airline_code", "airline_id", max_id(existing, "airline_id")).select(
        "airline_id", "airline_code", "airline_name")


def build_airport_dim(clean: DataFrame, existing: DataFrame, airport_ref: DataFrame) -> DataFrame:
    """Stored airport members unchanged plus one new row per unseen origin/destination code."""
    stored = existing.select(
        "airport_id", "airport_code", "airport_name", "city", "state",
        F.col("latitude").cast("decimal(9,6)").alias("latitude"),
        F.col("longitude").cast("decimal(9,6)").alias("longitude"))
    return stored.unionByName(new_airport_members(clean, existing, airport_ref))


def new_airport_members(clean: DataFrame, existing: DataFrame, airport_ref: DataFrame) -> DataFrame:
    codes = distinct_codes(clean, ["origin_code", "dest_code"]).withColumnRenamed("code", "airport_code")
    new = codes.join(bounded_broadcast(existing.select("airport_code")), "airport_code", "left_anti")
    ref = bounded_broadcast(airport_ref.select(
        "airport_code", F.col("airport_name").alias("_n"), F.col("city").alias("_c"),
        F.col("state").alias("_s"), F.col("latitude").cast("decimal(9,6)").alias("_lat"),
        F.col("longitude").cast("decimal(9,6)").alias("_lon")))
    attrs = airport_attributes("airport_code", "_n", "_c", "_s", "_lat", "_lon")
    new = new.join(ref, "airport_code", "left").select(
        "airport_code", *[v.alias(k) for k, v in attrs.items()])
    return assign_new_ids(new, "airport_code", "airport_id", max_id(existing, "airport_id")).select(
        "airport_id", "airport_code", "airport_name", "city", "state", "latitude", "longitude")


def calendar_columns(date_col="full_date") -> dict[str, Column]:
    """Calendar attributes of a date: English names, Monday = 1, quarter, weekend flag."""
    d = col_of(date_col)
    weekday = F.weekday(d)  # 0 = Monday
    return {
        "day_of_week": F.date_format(d, "EEEE"),
        "day_num_of_week": (weekday + 1).cast("int"),
        "month": F.month(d).cast("int"),
        "month_name": F.date_format(d, "MMMM"),
        "quarter": F.quarter(d).cast("int"),
        "year": F.year(d).cast("int"),
        "is_weekend": F.when(weekday >= 5, 1).otherwise(0).cast("int"),
    }


def build_date_dim(clean: DataFrame) -> DataFrame:
    """One row per distinct flight date with calendar attributes."""
    dates = (clean.select("date_id", F.col("flight_date").alias("full_date"))
             .where(F.col("date_id").isNotNull()).distinct())
    cal = calendar_columns("full_date")
    return dates.select("date_id", "full_date", *[v.alias(k) for k, v in cal.items()])


def filter_option_labels(airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Selector options: '<code> - <name>' per carrier, '<code> (<city>)' per airport.

    ``position`` ranks codes within their kind in binary string order; the
    window runs over dimension members only (a few hundred rows).
    """
    a = airlines.select(F.lit("airline").alias("kind"), F.col("airline_code").alias("code"),
                        F.concat_ws(" - ", "airline_code", "airline_name").alias("label"))
    p = airports.select(F.lit("airport").alias("kind"), F.col("airport_code").alias("code"),
                        F.concat(F.col("airport_code"), F.lit(" ("), F.col("city"), F.lit(")"))
                        .alias("label"))
    both = a.unionByName(p)
    return both.withColumn("position", F.row_number().over(
        Window.partitionBy("kind").orderBy("code")).cast("int"))


# Reference SQL (DuckDB dialect) for the dimension screens.

BUILD_DATE_DIM_SQL = _CLEAN_SQL + """
SELECT DISTINCT date_id, flight_date AS full_date, dayname(flight_date) AS day_of_week,
  CAST(isodow(flight_date) AS INTEGER) AS day_num_of_week, CAST(month(flight_date) AS INTEGER) AS month,
  monthname(flight_date) AS month_name, CAST(quarter(flight_date) AS INTEGER) AS quarter,
  CAST(year(flight_date) AS INTEGER) AS year,
  CASE WHEN isodow(flight_date) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM clean WHERE date_id IS NOT NULL"""

FILTER_OPTION_LABELS_SQL = _CLEAN_SQL + """,
ac AS (SELECT DISTINCT airline_code AS code FROM clean WHERE airline_code IS NOT NULL AND airline_code <> ''),
pc AS (SELECT DISTINCT c AS code FROM (SELECT origin_code AS c FROM clean UNION ALL SELECT dest_code FROM clean)
       WHERE c IS NOT NULL AND c <> ''),
al AS (
  SELECT airline_code, airline_name FROM airline_dim
  UNION ALL
  SELECT ac.code, COALESCE(r.airline_name, 'Airline ' || ac.code) FROM ac
  LEFT JOIN carrier_ref r ON r.airline_code = ac.code
  WHERE ac.code NOT IN (SELECT airline_code FROM airline_dim)),
ap AS (
  SELECT airport_code, city FROM airport_dim
  UNION ALL
  SELECT pc.code, COALESCE(r.city, 'Unknown City') FROM pc
  LEFT JOIN airport_ref r ON r.airport_code = pc.code
  WHERE pc.code NOT IN (SELECT airport_code FROM airport_dim)),
o AS (
  SELECT 'airline' AS kind, airline_code AS code, airline_code || ' - ' || airline_name AS label FROM al
  UNION ALL
  SELECT 'airport', airport_code, airport_code || ' (' || city || ')' FROM ap)
SELECT kind, code, label,
  CAST(ROW_NUMBER() OVER (PARTITION BY kind ORDER BY code COLLATE "binary") AS INTEGER) AS position
FROM o"""
