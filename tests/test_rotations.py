"""Rotations, rankings and anomalies against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from tarmac.operators import anomaly as A
from tarmac.operators import rankings as R
from tarmac.operators import sequence as Q
from tarmac.plans import jobs as J

from oracle import assert_same_rows, duck_rows

CASES = [
    (J.tail_leg_sequence, Q.TAIL_LEG_SEQUENCE_SQL),
    (J.turnaround_propagation, Q.TURNAROUND_PROPAGATION_SQL),
    (J.turnaround_dashboard, Q.TURNAROUND_DASHBOARD_SQL),
    (J.turnaround_shares, Q.TURNAROUND_SHARES_SQL),
    (J.carrier_ground_recovery, Q.CARRIER_GROUND_RECOVERY_SQL),
    (J.inbound_delay_lag_preset, Q.INBOUND_DELAY_LAG_PRESET_SQL),
    (J.carrier_performance_ranking, R.CARRIER_PERFORMANCE_RANKING_SQL),
    (J.carrier_ranking_dashboard, R.CARRIER_RANKING_DASHBOARD_SQL),
    (J.carrier_avg_delay_rank, R.CARRIER_AVG_DELAY_RANK_SQL),
    (J.rolling_airport_delay, R.ROLLING_AIRPORT_DELAY_SQL),
    (J.preset_rolling_airport_delay, R.PRESET_ROLLING_AIRPORT_DELAY_SQL),
    (J.route_cause_attribution, R.ROUTE_CAUSE_ATTRIBUTION_SQL),
    (J.route_cause_minutes_top, R.ROUTE_CAUSE_MINUTES_TOP_SQL),
    (J.route_delay_anomalies, A.ROUTE_DELAY_ANOMALIES_SQL),
    (J.route_anomalies_top, A.ROUTE_ANOMALIES_TOP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, job, sql):
    n = assert_same_rows(job(spark, small_dir), duck_rows(small_dir, sql))
    assert n > 0


def test_sequence_splits_hot_group(spark):
    """Many legs of one tail and day at a few departure times number 1..n in order."""
    rows = []
    for i in range(300):
        # made-up legs: one tail, one day, ten departure times with ties
        rows.append(("UNKNOWN", 20240101, 600 + (i % 10), str(1000 + (i * 7) % 300), "AAA", "BBB",
                     i % 5, i % 11, "XX", 0))
    df = spark.createDataFrame(rows, "tail_number string, date_id int, scheduled_dep_time int, "
                               "flight_number string, origin_code string, dest_code string, "
                               "dep_delay_min int, arr_delay_min int, airline_code string, "
                               "cancelled int")
    out = Q.sequence_legs(df).select("leg_number", "scheduled_dep_time", "flight_number",
                                     "dep_delay_min", "arr_delay_min", "prev").collect()
    by_n = sorted(out, key=lambda r: r["leg_number"])
    assert [r["leg_number"] for r in by_n] == list(range(1, 301))
    keys = [(r["scheduled_dep_time"], r["flight_number"], r["dep_delay_min"], r["arr_delay_min"])
            for r in by_n]
    assert keys == sorted(keys)
    assert by_n[0]["prev"] is None
    for a, b in zip(by_n, by_n[1:]):
        assert (b["prev"]["scheduled_dep_time"], b["prev"]["flight_number"]) == \
            (a["scheduled_dep_time"], a["flight_number"])


def test_turnaround_shares_scan_and_shuffle_legs_once(spark, small_dir):
    """Both uses of the legs read one exchange, though the shares need no leg numbers; no leg-sized table is broadcast."""
    shares = J.turnaround_shares(spark, small_dir)
    assert sum(r["flights"] for r in shares.collect()) > 0
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = J.turnaround_shares(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan
    assert "BroadcastExchange" not in plan


def test_turnarounds_of_repeats_and_missing_values(spark):
    """Repeated legs and legs without a date or delay count as turnarounds as any others do."""
    # made-up legs of two tails
    rows = [("N1", 20240101, 600, "10", 0, 20), ("N1", 20240101, 700, "11", 20, 30), ("N1", 20240101, 700, "11", 20, 30),
            ("N1", 20240101, 700, "12", 0, None), ("N1", 20240101, 800, "13", 16, 0), ("N2", None, 600, "20", 0, 16), ("N2", None, 900, "21", None, 0)]
    legs = spark.createDataFrame([(*r, "AAA", "BBB", "XX", 0) for r in rows], "tail_number string, date_id int, scheduled_dep_time int, flight_number string, "
                                 "dep_delay_min int, arr_delay_min int, origin_code string, dest_code string, airline_code string, cancelled int")
    found = Q.turnaround_dashboard(legs)
    got = sorted((r["tail_number"], r["leg_number"], r["prev_flight_arr_delay"], r["current_dep_delay"], r["turnaround_category"]) for r in found.collect())
    assert got == [("N1", 2, 20, 20, "Propagated Delay"), ("N1", 3, 30, 20, "Propagated Delay"), ("N1", 4, 30, 0, "Recovered on Ground"),
                   ("N1", 5, None, 16, "New Local Delay"), ("N2", 2, 16, None, "Recovered on Ground")]
    assert {r["turnaround_category"]: (r["flights"], r["share_pct"]) for r in Q.turnaround_shares(found).collect()} == {
        "Propagated Delay": (2, 40.0), "Recovered on Ground": (2, 40.0), "New Local Delay": (1, 20.0)}


def test_sequence_collapses_repeated_legs(spark):
    """Many exact repeats of one leg are numbered consecutively, each seeing the one before."""
    # made-up legs: one tail and day, a leg repeated 500 times between two others
    rows = [("N1", 20240101, 600, "10", "AAA", "BBB", 0, 5, "XX", 0)]
    rows += [("N1", 20240101, 700, "11", "BBB", "CCC", 20, 30, "XX", 0)] * 500
    rows += [("N1", 20240101, 800, "12", "CCC", "AAA", 1, 2, "XX", 0)]
    df = spark.createDataFrame(rows, "tail_number string, date_id int, scheduled_dep_time int, "
                               "flight_number string, origin_code string, dest_code string, "
                               "dep_delay_min int, arr_delay_min int, airline_code string, "
                               "cancelled int")
    out = sorted(Q.sequence_legs(df).collect(), key=lambda r: r["leg_number"])
    assert [r["leg_number"] for r in out] == list(range(1, 503))
    assert out[0]["prev"] is None
    assert out[1]["prev"]["flight_number"] == "10"
    assert all(r["prev"]["flight_number"] == "11" for r in out[2:501])
    assert out[501]["flight_number"] == "12" and out[501]["prev"]["flight_number"] == "11"
