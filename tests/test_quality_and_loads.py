"""Quality checks, dimensions, audit screens and the warehouse load."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tarmac.plans import jobs as J


def test_cause_rule_law(spark, small_dir):
    out = J.apply_cause_rule(spark, small_dir)
    total = sum(F.col(c) for c in ["carrier_delay", "weather_delay", "nas_delay",
                                   "security_delay", "late_aircraft_delay"])
    bad = out.where(((F.col("arr_delay_min") < 15) & (total != 0))
                    | ((F.col("arr_delay_min") >= 15)
                       & ((total > F.col("arr_delay_min")) | (total <= F.col("arr_delay_min") - 5))))
    assert bad.count() == 0


def test_build_dims_keep_existing(spark, small_dir):
    airlines = J.build_airline_dim(spark, small_dir)
    stored = spark.read.parquet(f"{small_dir}/airline_dim.parquet")
    assert stored.join(airlines, ["airline_id", "airline_code", "airline_name"]).count() == stored.count()
    assert airlines.select("airline_id").distinct().count() == airlines.count()
    assert airlines.select("airline_code").distinct().count() == airlines.count()
    airports = J.build_airport_dim(spark, small_dir)
    assert airports.select("airport_id").distinct().count() == airports.count()
    assert airports.where("airport_code = '' OR airport_code IS NULL").count() == 0


def test_screens_from_loaded_star_match_raw(spark, small_dir):
    from tarmac.operators import metrics as M
    from tarmac.operators import sequence as Q
    from tarmac.operators.star import Tables, star_view
    from tarmac.session import scratch_dir
    wh_dir = scratch_dir(spark, "star-for-screens")
    J.load_flights_star(spark, small_dir, warehouse_dir=wh_dir)
    raw_t, wh_t = Tables.read(spark, small_dir), Tables.from_warehouse(spark, wh_dir)
    a, b = star_view(raw_t), star_view(wh_t)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0
    assert M.flight_kpis(raw_t.legs()).collect() == M.flight_kpis(wh_t.legs()).collect()
    x, y = Q.tail_leg_sequence(raw_t.legs()), Q.tail_leg_sequence(wh_t.legs())
    assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0


def test_minutes_to_clock(spark):
    from tarmac.functions.parse import hhmm_from_minutes
    df = spark.createDataFrame([(0,), (59,), (545,), (1439,), (1440,), (1500,)], "m int")
    got = [r[0] for r in df.select(hhmm_from_minutes("m")).collect()]
    assert got == [0, 59, 905, 2359, 0, 100]


def test_sample_check_and_issue_log(spark, small_dir):
    full = J.validate_flight_quality(spark, small_dir)
    sample = J.validate_flight_sample(spark, small_dir)  # the table is smaller than the sample
    assert sample.exceptAll(full).count() == 0 and full.exceptAll(sample).count() == 0
    fewer = J.validate_flight_sample(spark, small_dir, rows=100).collect()
    assert all(r["violations"] <= 100 for r in fewer)
    newest = J.recent_quality_issues(spark, small_dir, n=5)
    rows = newest.collect()
    assert 0 < len(rows) <= 5
    assert {"run_id", "issue_type", "record_ref", "violations", "detected_at"} <= set(newest.columns)
