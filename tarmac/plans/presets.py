"""Named preset queries and analyst SQL over the star tables.

Presets are the six ready-made analyses of the SQL screen, chosen by name.
Analyst SQL runs on temporary views of the star (legs, carriers, airports,
dates and the denormalized star view), so any Spark SQL text works on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import anomaly as A
from tarmac.operators import dimensions as D
from tarmac.operators import rankings as R
from tarmac.operators import sequence as Q
from tarmac.operators.star import Tables, star_view


def _three_leg_top(legs: DataFrame, n: int = 50) -> DataFrame:
    chains = Q.three_leg_delay_chains(legs)
    return chains.orderBy(F.col("cumulative_delay_mins").desc(), "tail_number", "full_date").limit(n)


def _preset_table(tables: Tables) -> dict:
    return {
        "delay_propagation": lambda: Q.inbound_delay_lag_preset(tables.legs()),
        "rolling_airport_delay": lambda: R.preset_rolling_airport_delay(tables.legs()),
        "carrier_delay_rank": lambda: R.carrier_avg_delay_rank(tables.legs(), tables),
        "route_cause_minutes": lambda: R.route_cause_minutes_top(tables.legs()),
        "three_leg_chains": lambda: _three_leg_top(tables.legs()),
        "route_anomalies": lambda: A.route_anomalies_top(tables.legs(), n=50, floor=50),
    }


PRESET_NAMES = ["delay_propagation", "rolling_airport_delay", "carrier_delay_rank",
                "route_cause_minutes", "three_leg_chains", "route_anomalies"]


def run_preset(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Run one of the six named presets."""
    presets = _preset_table(Tables.read(spark, tables_dir))
    if name not in presets:
        raise KeyError(f"unknown preset {name!r}; choose one of {PRESET_NAMES}")
    return presets[name]()


def register_star_views(spark: SparkSession, tables_dir: str, prefix: str = "") -> list[str]:
    """Temporary views: flights (legs), airlines, airports, dates, flights_star."""
    t = Tables.read(spark, tables_dir)
    legs = t.legs()
    clean = t.clean()
    views = {
        "flights": legs.drop("flight_date", "landed_at"),
        "airlines": D.build_airline_dim(clean, t.airline_dim, t.carrier_ref),
        "airports": D.build_airport_dim(clean, t.airport_dim, t.airport_ref),
        "dates": D.build_date_dim(clean),
        "flights_star": star_view(t, legs),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + n for n in views]


DEFAULT_ADHOC_SQL = """SELECT airline_code, airline_name, COUNT(*) AS flights,
  ROUND(AVG(CASE WHEN cancelled = 0 THEN arr_delay_min END), 2) AS avg_arr_delay
FROM flights_star GROUP BY airline_code, airline_name"""


def run_sql(spark: SparkSession, tables_dir: str, text: str = DEFAULT_ADHOC_SQL) -> DataFrame:
    """Run analyst SQL text against the star views and return its result."""
    register_star_views(spark, tables_dir)
    return spark.sql(text)
