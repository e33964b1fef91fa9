"""Declared schemas: raw landed files (all text) and the star tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Data columns of the federal on-time header, as they are spelled in landed files.
FEDERAL_COLUMNS = [
    "FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "TAIL_NUM", "ORIGIN", "DEST",
    "CRS_DEP_TIME", "DEP_TIME", "DEP_DELAY", "CRS_ARR_TIME", "ARR_TIME", "ARR_DELAY",
    "CANCELLED", "CANCELLATION_CODE", "DIVERTED", "CRS_ELAPSED_TIME", "AIR_TIME",
    "DISTANCE", "CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY",
    "LATE_AIRCRAFT_DELAY",
]

# Data columns of the older on-time header dialect.
LEGACY_COLUMNS = [
    "YEAR", "MONTH", "DAY", "DAY_OF_WEEK", "AIRLINE", "FLIGHT_NUMBER", "TAIL_NUMBER",
    "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "SCHEDULED_DEPARTURE", "DEPARTURE_TIME",
    "DEPARTURE_DELAY", "SCHEDULED_ARRIVAL", "ARRIVAL_TIME", "ARRIVAL_DELAY", "DIVERTED",
    "CANCELLED", "CANCELLATION_REASON", "AIR_SYSTEM_DELAY", "SECURITY_DELAY",
    "AIRLINE_DELAY", "LATE_AIRCRAFT_DELAY", "WEATHER_DELAY", "AIR_TIME", "DISTANCE",
]

LANDING_COLUMNS = [
    T.StructField("source_file", T.StringType(), True),
    T.StructField("landed_at", T.TimestampType(), True),
]


def text_schema(columns: list[str], with_landing: bool = True) -> T.StructType:
    """Every data column as text; optional landing columns (file name, time)."""
    fields = [T.StructField(c, T.StringType(), True) for c in columns]
    return T.StructType(fields + (LANDING_COLUMNS if with_landing else []))


FEDERAL_RAW = text_schema(FEDERAL_COLUMNS)
LEGACY_RAW = text_schema(LEGACY_COLUMNS)

CARRIER_REF = T.StructType([
    T.StructField("airline_code", T.StringType(), True),
    T.StructField("airline_name", T.StringType(), True),
])

AIRPORT_REF = T.StructType([
    T.StructField("airport_code", T.StringType(), True),
    T.StructField("airport_name", T.StringType(), True),
    T.StructField("city", T.StringType(), True),
    T.StructField("state", T.StringType(), True),
    T.StructField("latitude", T.DoubleType(), True),
    T.StructField("longitude", T.DoubleType(), True),
])

AIRLINES = T.StructType([
    T.StructField("airline_id", T.IntegerType(), True),
    T.StructField("airline_code", T.StringType(), True),
    T.StructField("airline_name", T.StringType(), True),
])

AIRPORTS = T.StructType([
    T.StructField("airport_id", T.IntegerType(), True),
    T.StructField("airport_code", T.StringType(), True),
    T.StructField("airport_name", T.StringType(), True),
    T.StructField("city", T.StringType(), True),
    T.StructField("state", T.StringType(), True),
    T.StructField("latitude", T.DecimalType(9, 6), True),
    T.StructField("longitude", T.DecimalType(9, 6), True),
])

DATES = T.StructType([
    T.StructField("date_id", T.IntegerType(), True),
    T.StructField("full_date", T.DateType(), True),
    T.StructField("day_of_week", T.StringType(), True),
    T.StructField("day_num_of_week", T.IntegerType(), True),
    T.StructField("month", T.IntegerType(), True),
    T.StructField("month_name", T.StringType(), True),
    T.StructField("quarter", T.IntegerType(), True),
    T.StructField("year", T.IntegerType(), True),
    T.StructField("is_weekend", T.IntegerType(), True),
])

_INT = T.IntegerType()
FLIGHTS = T.StructType([
    T.StructField("flight_id", T.LongType(), True),
    T.StructField("date_id", _INT, True),
    T.StructField("airline_id", _INT, True),
    T.StructField("airline_code", T.StringType(), True),
    T.StructField("origin_airport_id", _INT, True),
    T.StructField("origin_code", T.StringType(), True),
    T.StructField("dest_airport_id", _INT, True),
    T.StructField("dest_code", T.StringType(), True),
    T.StructField("flight_number", T.StringType(), True),
    T.StructField("tail_number", T.StringType(), True),
    T.StructField("scheduled_dep_time", _INT, True),
    T.StructField("actual_dep_time", _INT, True),
    T.StructField("scheduled_arr_time", _INT, True),
    T.StructField("actual_arr_time", _INT, True),
    T.StructField("dep_delay_min", _INT, True),
    T.StructField("arr_delay_min", _INT, True),
    T.StructField("cancelled", _INT, True),
    T.StructField("cancellation_reason", T.StringType(), True),
    T.StructField("diverted", _INT, True),
    T.StructField("air_time_min", _INT, True),
    T.StructField("distance_miles", _INT, True),
    T.StructField("carrier_delay", _INT, True),
    T.StructField("weather_delay", _INT, True),
    T.StructField("nas_delay", _INT, True),
    T.StructField("security_delay", _INT, True),
    T.StructField("late_aircraft_delay", _INT, True),
    T.StructField("source_file", T.StringType(), True),
    T.StructField("run_id", T.LongType(), True),
])

ETL_LOG = T.StructType([
    T.StructField("run_id", T.LongType(), True),
    T.StructField("run_timestamp", T.TimestampType(), True),
    T.StructField("rows_inserted", _INT, True),
    T.StructField("source_file", T.StringType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("execution_time_sec", T.DecimalType(8, 2), True),
])

DQ_ISSUES = T.StructType([
    T.StructField("run_id", T.LongType(), True),
    T.StructField("issue_type", T.StringType(), True),
    T.StructField("record_ref", T.StringType(), True),
    T.StructField("violations", T.LongType(), True),
    T.StructField("details", T.StringType(), True),
    T.StructField("detected_at", T.TimestampType(), True),
    T.StructField("source_file", T.StringType(), True),
])

CLEAN_COLUMNS = [
    "flight_date", "date_id", "airline_code", "flight_number", "tail_number",
    "origin_code", "dest_code", "sched_dep_time", "actual_dep_time", "sched_arr_time",
    "actual_arr_time", "dep_delay_min", "arr_delay_min", "cancelled", "cancellation_reason",
    "diverted", "air_time_min", "distance_miles", "carrier_delay", "weather_delay",
    "nas_delay", "security_delay", "late_aircraft_delay", "source_file", "landed_at",
]

CAUSE_COLUMNS = ["carrier_delay", "weather_delay", "nas_delay", "security_delay",
                 "late_aircraft_delay"]

RISK_INQUIRIES = T.StructType([
    T.StructField("inquiry_id", T.LongType(), True),
    T.StructField("carrier", T.StringType(), True),
    T.StructField("origin", T.StringType(), True),
    T.StructField("dest", T.StringType(), True),
    T.StructField("dep_hour", T.IntegerType(), True),
    T.StructField("day_of_week", T.IntegerType(), True),
    T.StructField("month", T.IntegerType(), True),
])
