"""The star view: loaded legs with carrier, airport and calendar attributes.

``Tables`` bundles the input frames. ``legs`` is the cleaned federal-header
flight rows that carry all three codes; every analytic screen starts from it.
Attributes come from the stored dimensions, else the reference files, else
defaults -- the same members a load would add -- so the view needs no
surrogate keys and no pass over the flights to build dimensions first. All
lookups are small, fixed-size tables joined by broadcast: the flights are
never shuffled to attach attributes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.parse import code_label_to_code
from tarmac.operators import dimensions as D
from tarmac.operators.clean import LEGS_SQL, clean_flights, has_codes
from tarmac.sources.tables import read_table

STAR_COLUMNS = [
    "date_id", "full_date", "day_of_week", "day_num_of_week", "airline_code", "airline_name",
    "origin_code", "origin_name", "origin_city", "origin_latitude", "origin_longitude",
    "dest_code", "dest_name", "dest_city", "dest_latitude", "dest_longitude",
    "flight_number", "tail_number", "scheduled_dep_time", "dep_delay_min", "arr_delay_min",
    "cancelled", "diverted", "carrier_delay", "weather_delay", "nas_delay", "security_delay",
    "late_aircraft_delay",
]


# Warehouse names of the clock columns on loaded legs.
LEG_NAMES = {"sched_dep_time": "scheduled_dep_time", "sched_arr_time": "scheduled_arr_time"}


@dataclass
class Tables:
    """Input frames of the analytic jobs."""

    flight_records: DataFrame
    carrier_ref: DataFrame
    airport_ref: DataFrame
    airline_dim: DataFrame
    airport_dim: DataFrame
    _airlines: DataFrame | None = None
    _airports: DataFrame | None = None
    loaded_legs: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> "Tables":
        return cls(*(read_table(spark, tables_dir, n) for n in (
            "flight_records", "carrier_ref", "airport_ref", "airline_dim", "airport_dim")))

    @classmethod
    def from_warehouse(cls, spark: SparkSession, warehouse_dir: str) -> "Tables":
        """Analytic inputs from a loaded star instead of raw files.

        The fact rows are already typed and trimmed, so screens skip the text
        parsing entirely; the stored dimensions hold every member. There are
        no raw lines here, so ``clean()`` is empty; use ``legs()``.
        """
        from tarmac.sources import schemas as SC
        root = warehouse_dir.rstrip("/")
        fact = spark.read.parquet(f"{root}/flights")
        legs = fact.select(
            F.to_date(F.col("date_id").cast("string"), "yyyyMMdd").alias("flight_date"),
            *[c for c in fact.columns if c not in ("flight_id", "airline_id", "origin_airport_id",
                                                   "dest_airport_id", "run_id", "load_source")])
        empty_carriers = spark.createDataFrame([], SC.CARRIER_REF)
        empty_airports = spark.createDataFrame([], SC.AIRPORT_REF)
        no_raw = spark.createDataFrame([], SC.FEDERAL_RAW)
        return cls(no_raw, empty_carriers, empty_airports,
                   spark.read.schema(SC.AIRLINES).parquet(f"{root}/airlines"),
                   spark.read.schema(SC.AIRPORTS).parquet(f"{root}/airports"),
                   loaded_legs=legs)

    def clean(self) -> DataFrame:
        return clean_flights(self.flight_records)

    def legs(self) -> DataFrame:
        """Loaded legs: cleaned rows with non-null, non-empty carrier and airports.

        Clock columns take the warehouse names scheduled_/actual_dep/arr_time.
        """
        if self.loaded_legs is not None:
            return self.loaded_legs
        return clean_flights(self.flight_records, rename=LEG_NAMES, where=has_codes())

    def airline_lookup(self) -> DataFrame:
        if self._airlines is None:
            self._airlines = D.bounded_broadcast(
                D.airline_name_lookup(self.airline_dim, self.carrier_ref))
        return self._airlines

    def airport_lookup(self) -> DataFrame:
        if self._airports is None:
            self._airports = D.bounded_broadcast(
                D.airport_lookup(self.airport_dim, self.airport_ref))
        return self._airports


def with_airline_name(df: DataFrame, tables: Tables, code_col: str = "airline_code") -> DataFrame:
    lookup = tables.airline_lookup().withColumnRenamed("airline_code", "_al_code")
    out = df.join(lookup, df[code_col] == lookup["_al_code"], "left")
    return out.withColumn("airline_name", D.airline_name(F.col(code_col), F.col("lookup_name"))) \
              .drop("_al_code", "lookup_name")


def with_airport(df: DataFrame, tables: Tables, code_col: str, prefix: str,
                 names: dict[str, str] | None = None) -> DataFrame:
    """Attach name, city, latitude, longitude (and state) of the airport in ``code_col``.

    Output columns are ``<prefix>_name``, ``<prefix>_city`` ... unless ``names``
    maps attribute -> output column.
    """
    lk = tables.airport_lookup()
    renamed = lk.select(*[F.col(c).alias(f"_ap_{c}") for c in lk.columns])
    out = df.join(renamed, df[code_col] == renamed["_ap_airport_code"], "left")
    attrs = D.airport_attributes(F.col(code_col), "_ap_airport_name", "_ap_city", "_ap_state",
                                 "_ap_latitude", "_ap_longitude")
    default_names = {"airport_name": f"{prefix}_name", "city": f"{prefix}_city",
                     "state": f"{prefix}_state", "latitude": f"{prefix}_latitude",
                     "longitude": f"{prefix}_longitude"}
    names = names or default_names
    for attr, expr in attrs.items():
        if attr in names:
            out = out.withColumn(names[attr], expr)
    return out.drop(*renamed.columns)


def with_calendar(df: DataFrame, date_col: str = "flight_date") -> DataFrame:
    cal = D.calendar_columns(date_col)
    return (df.withColumn("full_date", F.col(date_col))
            .withColumn("day_of_week", cal["day_of_week"])
            .withColumn("day_num_of_week", cal["day_num_of_week"]))


def star_view(tables: Tables, legs: DataFrame | None = None) -> DataFrame:
    """Each leg with carrier name, origin/destination attributes and calendar attributes."""
    legs = tables.legs() if legs is None else legs
    out = with_airline_name(legs, tables)
    out = with_airport(out, tables, "origin_code", "origin")
    out = with_airport(out, tables, "dest_code", "dest")
    out = with_calendar(out)
    return out.select(*STAR_COLUMNS)


def flight_filter(carrier: str | None = None, origin: str | None = None,
                  dest: str | None = None, start: int | None = None, end: int | None = None):
    """The optional screen filters as one Column predicate (None when no filter).

    Labels such as '<code> - <name>' or '<code> (<city>)' are reduced to the code.
    """
    cond = None
    tests = []
    if carrier is not None:
        tests.append(F.col("airline_code") == F.lit(code_label_to_code(carrier)))
    if origin is not None:
        tests.append(F.col("origin_code") == F.lit(code_label_to_code(origin)))
    if dest is not None:
        tests.append(F.col("dest_code") == F.lit(code_label_to_code(dest)))
    if start is not None:
        tests.append(F.col("date_id") >= F.lit(int(start)))
    if end is not None:
        tests.append(F.col("date_id") <= F.lit(int(end)))
    for t in tests:
        cond = t if cond is None else cond & t
    return cond


def apply_filters(df: DataFrame, **filters) -> DataFrame:
    cond = flight_filter(**filters)
    return df if cond is None else df.where(cond)


SELECT_COLUMNS = ["date_id", "airline_code", "origin_code", "dest_code", "flight_number",
                  "tail_number", "scheduled_dep_time", "dep_delay_min", "arr_delay_min",
                  "cancelled", "diverted"]


def select_flights(tables: Tables, **filters) -> DataFrame:
    """Legs matching the optional carrier, origin, destination and date-range filters."""
    return apply_filters(tables.legs(), **filters).select(*SELECT_COLUMNS)


# Reference SQL (DuckDB dialect): lookups and the star view over the legs.
STAR_SQL = LEGS_SQL + """,
al AS (
  SELECT airline_code, airline_name AS lookup_name FROM airline_dim
  UNION ALL
  SELECT airline_code, airline_name FROM carrier_ref
  WHERE airline_code NOT IN (SELECT airline_code FROM airline_dim)),
ap AS (
  SELECT airport_code, airport_name, city, state, CAST(latitude AS DECIMAL(9,6)) AS latitude,
         CAST(longitude AS DECIMAL(9,6)) AS longitude FROM airport_dim
  UNION ALL
  SELECT airport_code, airport_name, COALESCE(city, 'Unknown City'), state,
         CAST(latitude AS DECIMAL(9,6)), CAST(longitude AS DECIMAL(9,6)) FROM airport_ref
  WHERE airport_code NOT IN (SELECT airport_code FROM airport_dim)),
star AS (
  SELECT l.date_id, l.flight_date AS full_date, dayname(l.flight_date) AS day_of_week,
    CAST(isodow(l.flight_date) AS INTEGER) AS day_num_of_week,
    l.airline_code, COALESCE(al.lookup_name, 'Airline ' || l.airline_code) AS airline_name,
    l.origin_code, COALESCE(o.airport_name, l.origin_code || ' Airport') AS origin_name,
    COALESCE(o.city, 'Unknown City') AS origin_city, COALESCE(o.state, 'US') AS origin_state,
    COALESCE(o.latitude, CAST(39.8283 AS DECIMAL(9,6))) AS origin_latitude,
    COALESCE(o.longitude, CAST(-98.5795 AS DECIMAL(9,6))) AS origin_longitude,
    l.dest_code, COALESCE(d.airport_name, l.dest_code || ' Airport') AS dest_name,
    COALESCE(d.city, 'Unknown City') AS dest_city,
    COALESCE(d.latitude, CAST(39.8283 AS DECIMAL(9,6))) AS dest_latitude,
    COALESCE(d.longitude, CAST(-98.5795 AS DECIMAL(9,6))) AS dest_longitude,
    l.flight_number, l.tail_number, l.scheduled_dep_time, l.dep_delay_min, l.arr_delay_min,
    l.cancelled, l.diverted, l.carrier_delay, l.weather_delay, l.nas_delay, l.security_delay,
    l.late_aircraft_delay
  FROM legs l
  LEFT JOIN al ON l.airline_code = al.airline_code
  LEFT JOIN ap o ON l.origin_code = o.airport_code
  LEFT JOIN ap d ON l.dest_code = d.airport_code)"""

FLIGHTS_STAR_VIEW_SQL = STAR_SQL + """
SELECT """ + ", ".join(STAR_COLUMNS) + " FROM star"

SELECT_FLIGHTS_SQL = LEGS_SQL + """
SELECT """ + ", ".join(SELECT_COLUMNS) + " FROM legs"
