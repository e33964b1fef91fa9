"""Flights delivered twice are matched; all flights are made up for the test."""

from tarmac.operators.redelivery import redelivered_flight_matches

LEGS = "date_id int, airline_code string, flight_number string, tail_number string, origin_code string, dest_code string, scheduled_dep_time int, day int"


def test_one_changed_value(spark):
    rows = [(20240105, "2N", "11", "T1", "A", "B", 900, 1), (20240105, "2N", "11", "T1", "A", "B", 900, 9), (20240105, "2N", "11", "T1", "A", "B", 1005, 1),
            (20240105, "2N", "911", "T1", "A", "B", 900, 5), (20240105, "2N", "911", "T2", "A", "B", 900, 7), (20240106, "2N", "11", "T9", "A", "B", 900, 1),
            (20240107, "2N", "1", "UNKNOWN", "A", "B", 900, 1), (20240107, "2N", "2", "UNKNOWN", "A", "B", 900, 1), (20240107, "2N", "1", "T1", "A", "B", 900, 2),
            (None, "2N", "1", "T1", "A", "B", 900, 1), (None, "2N", "2", "T1", "A", "B", 900, 1)]
    legs = spark.createDataFrame(rows, LEGS).selectExpr("*", "timestamp'2024-02-01' + make_dt_interval(day) AS landed_at")
    found = sorted((r["date_id"], r["flight_number"], r["tail_number"], r["scheduled_dep_time"], r["changed_field"], r["new_value"])
                   for r in redelivered_flight_matches(legs).collect())
    assert found == [(20240105, "11", "T1", 900, "flight_number", "911"), (20240105, "11", "T1", 900, "scheduled_dep_time", "1005"),
                     (20240105, "911", "T1", 900, "tail_number", "T2"), (20240107, "1", "UNKNOWN", 900, "tail_number", "T1")]


def test_flights_are_ordered_in_place_and_not_joined(spark):
    legs = spark.createDataFrame([(20240105, "2N", "11", "T1", "A", "B", 900, 1)], LEGS).selectExpr("*", "timestamp'2024-02-01' AS landed_at")
    assert "Join" not in redelivered_flight_matches(legs)._jdf.queryExecution().executedPlan().toString()
