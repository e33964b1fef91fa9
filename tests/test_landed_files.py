"""Landed CSV files are read by header name and kept apart by path; all lines are made up for the test."""

from pyspark.sql import functions as F

from tarmac.functions import parse as P
from tarmac.operators.metrics import carrier_cancellation_reasons, route_delay_by_hour, tail_daily_utilization
from tarmac.operators.sequence import delay_cascade_sources, delay_ripple_pairs, sequence_legs, three_leg_delay_chains
from tarmac.operators.star import Tables
from tarmac.plans import jobs as J
from tarmac.session import scratch_dir
from tarmac.sources import schemas as S

FIRST = "FL_DATE,OP_CARRIER,OP_CARRIER_FL_NUM,ORIGIN,DEST,CRS_DEP_TIME,DEP_DELAY,ARR_DELAY\n2024-01-05,2N,11,AAA,BBB,900,5,12.00\n"
SWAPPED = "DEST,ORIGIN,ARR_DELAY,DEP_DELAY,FL_DATE,OP_CARRIER,OP_CARRIER_FL_NUM,CRS_DEP_TIME\nBBB,AAA,7,3,2024-01-06,2N,12,900\n"


def _refs(spark):
    return spark.createDataFrame([], S.CARRIER_REF), spark.createDataFrame([], S.AIRPORT_REF)


def _landing(tmp_path):
    for folder, lines in (("d1", FIRST), ("d2", SWAPPED)):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "flights.csv").write_text(lines)
    return f"{tmp_path}/*"


def _rows(fact):
    return sorted((r["flight_number"], r["origin_code"], r["dest_code"], r["dep_delay_min"], r["arr_delay_min"]) for r in fact.collect())


EXPECTED = [("11", "AAA", "BBB", 5, 12), ("12", "AAA", "BBB", 3, 7)]


def test_only_decimal_numbers_count(spark):
    texts = {"12d": 0, "7F": 0, "1,234": 0, "NaN": 0, "Infinity": 0, "late inbound": 0, None: 0, "12.00": 12, " -3 ": -3, "1e2": 100}
    rows = spark.createDataFrame([(x,) for x in texts], "x string").select("x", P.lenient_int("x"), P.lenient_int(F.col("x")), P.hour_of_clock("x"))
    for text, a, b, hour in rows.collect():
        assert a == b == texts[text]
        assert hour == (12 if texts[text] == 0 else max(0, texts[text] // 100))


def test_short_and_long_numbers_are_cut_alike(spark):
    texts = {"-0.99999": 0, "9.999999": 9, "99999.99": 99999, "99999999": 99999999, "1e9": 1000000000, "1e11": 0, "9e-8": 0, "9999e-4": 0, ".5": 0, "5.": 5,
             "2147483647.9": 2147483647, "2147483648": 0, "0.99999999999": 0, "000000000012.5": 12, "\t4\n": 4, "-": 0, "": 0}
    rows = spark.createDataFrame([(x,) for x in texts], "x string").select("x", P.lenient_int("x"), P.lenient_int(F.col("x")))
    assert {x: (a, b) for x, a, b in rows.collect()} == {x: (n, n) for x, n in texts.items()}


def test_codes_lose_outer_white_space_only(spark):
    texts = ["AB", "A B", " AB", "AB ", "\u3000AB", "AB\xa0", "\x1fAB\x85", "Å", "Å\u2003", "\x7fA\x01", "~", "!", " ", "", None, "A\u2028"]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, x string").select("i", P.trim_unicode("x"))
    assert dict(map(tuple, rows.collect())) == {i: x and x.strip() for i, x in enumerate(texts)}


LEG = "tail_number string, date_id int, flight_date date, airline_code string, flight_number string, origin_code string, dest_code string, scheduled_dep_time int, dep_delay_min int, arr_delay_min int, cancelled int"


def _legs(spark, rows):
    return spark.createDataFrame(rows, LEG.replace("flight_date date", "day string")).withColumn("flight_date", F.to_date("day")).drop("day")


def test_late_legs_and_what_follows(spark):
    day = (20240105, "2024-01-05", "2N")
    legs = _legs(spark, [("T1", *day, "1", "A", "B", 600, 0, 40, 0), ("T1", *day, "2", "B", "C", 900, 30, 20, 0), ("T1", *day, "3", "C", "A", 1200, 5, 0, 0)])
    pair, = delay_ripple_pairs(legs).collect()
    assert (pair["leg1_number"], pair["leg1_arr_delay"], pair["leg2_dep_delay"], pair["ground_buffer_recovery"]) == (1, 40, 30, -10)
    chain, = three_leg_delay_chains(legs).collect()
    assert (chain["leg3_dep_delay"], chain["cumulative_delay_mins"], chain["chain_propagation_status"]) == (5, 60, "Recovered at Leg 3 Turnaround")


def test_legs_without_a_date_are_kept(spark):
    legs = _legs(spark, [("T1", None, None, "2N", "1", "A", "B", 600, 0, 40, 0), ("T1", None, None, "2N", "2", "B", "C", 900, 30, 20, 0)])
    assert sorted((r["date_id"], r["leg_number"]) for r in sequence_legs(legs).collect()) == [(None, 1), (None, 2)]


def test_route_hours_cancellations_and_utilization(spark):
    legs = (_legs(spark, [("T1", 20240105, "2024-01-05", "2N", "1", "A", "B", 600, 0, 40, 0), ("T1", 20240105, "2024-01-05", "2N", "1", "A", "B", 600, 0, 10, 0),
                          ("T1", 20240105, "2024-01-05", "2N", "2", "B", "C", 900, 30, 20, 1)])
            .withColumn("text", F.lit("0645")).withColumn("distance_miles", F.lit(100)).withColumn("cancellation_reason", F.lit("B")))
    assert [tuple(r) for r in route_delay_by_hour(legs, "text").collect()] == [("A", "B", 6, 2, 25.0)]
    assert [tuple(r) for r in tail_daily_utilization(legs, "text").collect()] == [("T1", 20240105, 2, 1290, 200)]
    names = spark.createDataFrame([("2N", "Two North")], S.CARRIER_REF)
    tables = Tables(legs, names, spark.createDataFrame([], S.AIRPORT_REF), spark.createDataFrame([], S.AIRLINES), spark.createDataFrame([], S.AIRPORTS))
    assert [tuple(r) for r in carrier_cancellation_reasons(legs, tables).collect()] == [("2N", "Two North", "B", 1)]


def test_cascades_start_where_the_first_late_leg_left(spark):
    day = (20240105, "2024-01-05", "2N")
    late, fine = (20, 40), (0, 0)  # departure and arrival delay
    legs = _legs(spark, [("T1", *day, str(i), a, b, 600 + 100 * i, *delay, 0) for i, (a, b, delay) in enumerate(
        [("A", "B", late), ("B", "C", late), ("C", "D", late), ("D", "E", fine), ("E", "A", late), ("A", "F", late)])]
        + [("UNKNOWN", *day, "9", "Z", "B", 600, *late, 0), ("UNKNOWN", *day, "9", "B", "Z", 900, *late, 0)])
    found = sorted(tuple(r) for r in delay_cascade_sources(legs).collect())
    assert found == [("A", 1, 2, 40, 2), ("E", 1, 1, 20, 1)]


def test_tier_calibration_covers_the_held_out_flights(spark, small_dir):
    rows = J.risk_tier_calibration(spark, small_dir, model_dir=scratch_dir(spark, "model"), max_iter=5).collect()
    bounds = {"LOW RISK": (0, 0.2), "MODERATE RISK": (0.2, 0.45), "HIGH RISK": (0.45, 0.7), "CRITICAL / SEVERE RISK": (0.7, 1)}
    assert all(bounds[r["risk_level"]][0] <= r["predicted_share"] <= bounds[r["risk_level"]][1] for r in rows)
    assert 0.19 <= sum(r["flights"] for r in rows) / J.delay_training_features(spark, small_dir).count() <= 0.21


def test_cascades_hold_every_late_turnaround(spark, small_dir):
    late = J.turnaround_propagation(spark, small_dir).where("turnaround_status = 'Propagated Delay' and tail_number <> 'UNKNOWN'").count()
    assert sum(r["legs_hit"] for r in J.delay_cascade_sources(spark, small_dir).collect()) == late > 0
