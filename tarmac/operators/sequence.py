"""Aircraft rotations: number each tail's legs within a day and look back one leg.

A plain ``Window.partitionBy(tail, day)`` puts every leg of a (tail, day) in
one task. Legs without a tail number all share the tail 'UNKNOWN', so on a big
data set one (UNKNOWN, day) group holds a large slice of the day's flights.
``sequence_legs`` therefore numbers legs in two levels:

1. Window over (tail, day, scheduled departure) -- a prefix of the leg order,
   so each such bucket is a contiguous run of the day's sequence. Inside it:
   local row number and the previous row of the same bucket.
2. One summary row per bucket (row count, last row by leg order). A window over
   the summary per (tail, day) gives each bucket its offset (legs in earlier
   buckets) and the last leg of the bucket before it. A group's summary has at
   most one row per distinct departure time, so it stays small however many
   legs share the group.

The summary is joined back on the bucket key; both sides are already hash
partitioned on it, so only the narrow summary is shuffled a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import labels as L
from tarmac.operators.clean import LEGS_SQL as _LEGS_SQL

GROUP = ["tail_number", "date_id"]
# Leg order within (tail, day); the first key also splits the group into buckets.
# Legs equal in all of the first six keys are interchangeable; the carrier code
# as a last key only makes the numbering repeatable.
LEG_ORDER = ["scheduled_dep_time", "flight_number", "origin_code", "dest_code",
             "dep_delay_min", "arr_delay_min", "airline_code"]
# Values of the previous leg carried onto each leg.
CARRIED = ["airline_code", "flight_number", "origin_code", "dest_code", "scheduled_dep_time",
           "dep_delay_min", "arr_delay_min"]


NO_DATE = 0


def sequence_legs(legs: DataFrame, carried: list[str] | None = None,
                  keep: list[str] | None = None) -> DataFrame:
    """Add ``leg_number`` (1-based, in LEG_ORDER) and ``prev`` (struct of the leg before).

    ``prev`` is null on the first leg of a (tail, day). The result keeps the
    group keys, the order keys, ``carried`` and ``keep``; one output row per
    input leg, repeats included.

    Exact repeats of a leg (equal in every kept column) are first collapsed
    to one row with a multiplicity by a partial aggregation, so a flight
    delivered many times costs one row in the windows; the repeats are
    generated again at the end with consecutive leg numbers.
    """
    carried = CARRIED if carried is None else carried
    keep = keep or []
    cols = list(dict.fromkeys(GROUP + LEG_ORDER + carried + keep))
    # Legs without a date form a day of their own; a null would not meet itself in the join below.
    legs = legs.withColumn("date_id", F.coalesce("date_id", F.lit(NO_DATE)))
    distinct = legs.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))

    bucket = GROUP + [LEG_ORDER[0]]
    inner = Window.partitionBy(*bucket).orderBy(*LEG_ORDER[1:])
    whole_bucket = Window.partitionBy(*bucket)
    row = F.struct(*[F.col(c).alias(c) for c in carried])
    local = (distinct.withColumn("_rk", F.row_number().over(inner))
             .withColumn("_before", F.coalesce(
                 F.sum("_m").over(inner.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .withColumn("_prev_local", F.lag(row).over(inner))
             .withColumn("_n", F.sum("_m").over(whole_bucket)))

    # The last row of each bucket is told by the multiplicities, so this branch needs
    # them as the main branch does, whichever columns the caller goes on to use: both
    # read the same exchange, which Spark reuses -- the legs are scanned and shuffled once.
    summary = local.where(F.col("_before") + F.col("_m") == F.col("_n")).select(*bucket, "_n", row.alias("_last"))
    by_group = Window.partitionBy(*GROUP).orderBy(LEG_ORDER[0])
    summary = summary.select(
        *bucket,
        F.coalesce(F.sum("_n").over(by_group.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.lag("_last").over(by_group).alias("_prev_bucket"))

    # Most buckets hold a single leg, so the summary grows with the legs and must not be broadcast.
    out = local.join(summary.hint("merge"), bucket)
    first_prev = F.when(F.col("_rk") == 1, F.col("_prev_bucket")).otherwise(F.col("_prev_local"))
    out = out.withColumn("_first_prev", first_prev).withColumn(
        "_i", F.explode(F.sequence(F.lit(0), (F.col("_m") - 1).cast("int"))))
    return (out.withColumn("leg_number",
                           (F.col("_offset") + F.col("_before") + F.col("_i") + 1).cast("int"))
            .withColumn("prev", F.when(F.col("_i") == 0, F.col("_first_prev")).otherwise(row))
            .withColumn("date_id", F.nullif("date_id", F.lit(NO_DATE))).select(*cols, "leg_number", "prev"))


def completed(legs: DataFrame) -> DataFrame:
    return legs.where(F.col("cancelled") == 0)


TAIL_LEG_COLUMNS = ["tail_number", "date_id", "leg_number", "airline_code", "flight_number",
                    "origin_code", "dest_code", "scheduled_dep_time", "dep_delay_min",
                    "arr_delay_min"]


def tail_leg_sequence(legs: DataFrame) -> DataFrame:
    """Completed legs numbered within each tail and day."""
    return sequence_legs(completed(legs)).select(*TAIL_LEG_COLUMNS)


def turnaround_propagation(legs: DataFrame) -> DataFrame:
    """Every turnaround (leg with a predecessor) and whether the inbound delay carried over."""
    seq = sequence_legs(completed(legs)).where(F.col("prev").isNotNull())
    prev_arr = F.col("prev.arr_delay_min")
    return seq.select(
        "tail_number", "date_id", "leg_number", "airline_code",
        F.col("prev.dest_code").alias("arrived_from"),
        F.col("origin_code").alias("departing_from"), F.col("dest_code").alias("heading_to"),
        "scheduled_dep_time", prev_arr.alias("prev_flight_arr_delay"), "dep_delay_min",
        L.turnaround_category(prev_arr, "dep_delay_min").alias("turnaround_status"))


def turnaround_dashboard(selected_legs: DataFrame) -> DataFrame:
    """Turnarounds of already-filtered legs; predecessors come from the selection only."""
    seq = sequence_legs(completed(selected_legs), carried=["arr_delay_min"]).where(F.col("prev").isNotNull())
    prev_arr = F.col("prev.arr_delay_min")
    return seq.select(
        "tail_number", "date_id", "leg_number", "airline_code",
        F.col("origin_code").alias("dep_airport"), F.col("dest_code").alias("arr_airport"),
        prev_arr.alias("prev_flight_arr_delay"), F.col("dep_delay_min").alias("current_dep_delay"),
        L.turnaround_category(prev_arr, "dep_delay_min", L.NORMAL_TURNAROUND)
        .alias("turnaround_category"))


def turnaround_shares(turnarounds: DataFrame) -> DataFrame:
    """Rows per category and the category's share of all turnarounds."""
    counts = turnarounds.groupBy("turnaround_category").agg(F.count(F.lit(1)).alias("flights"))
    total = Window.partitionBy()  # a handful of categories: one tiny partition
    return counts.select("turnaround_category", "flights",
                         F.round(F.lit(100.0) * F.col("flights") / F.sum("flights").over(total), 1)
                         .alias("share_pct"))


def carrier_ground_recovery(turnarounds: DataFrame) -> DataFrame:
    """Share of late inbound aircraft (> 15 min) whose next departure left on time."""
    late = turnarounds.where(F.col("prev_flight_arr_delay") > L.ON_TIME_LIMIT_MIN)
    return (late.groupBy("airline_code")
            .agg(F.count(F.lit(1)).alias("delayed_inbounds"),
                 F.count(F.when(F.col("turnaround_category") == L.RECOVERED, 1)).alias("_rec"))
            .select("airline_code", "delayed_inbounds",
                    F.round(F.lit(100.0) * F.col("_rec") / F.col("delayed_inbounds"), 1)
                    .alias("recovery_rate")))


def delay_ripple_pairs(legs: DataFrame, min_delay: int = 30) -> DataFrame:
    """Consecutive legs k, k+1 of one tail and day where leg k arrived > min_delay late."""
    seq = sequence_legs(completed(legs)).where(F.col("prev.arr_delay_min") > min_delay)
    return seq.select(
        "date_id", "tail_number", (F.col("leg_number") - 1).cast("int").alias("leg1_number"),
        L.route_label("prev.origin_code", "prev.dest_code").alias("leg1_route"),
        F.col("prev.dep_delay_min").alias("leg1_dep_delay"),
        F.col("prev.arr_delay_min").alias("leg1_arr_delay"),
        L.route_label("origin_code", "dest_code").alias("leg2_route"),
        F.col("dep_delay_min").alias("leg2_dep_delay"),
        F.col("arr_delay_min").alias("leg2_arr_delay"),
        (F.col("dep_delay_min") - F.col("prev.arr_delay_min")).cast("int")
        .alias("ground_buffer_recovery"))


def delay_cascade_sources(legs: DataFrame) -> DataFrame:
    """Per airport: the delay cascades that start there and the lateness they pass on.

    A cascade is a longest unbroken series of turnarounds of one tail and day
    that carry a late arrival into the next departure; its source is the leg
    before the first of them. Consecutive leg numbers less their rank among
    the late turnarounds are equal, which tells the series apart. Legs without
    a tail number are left out.
    """
    carried_over = L.turnaround_category("prev.arr_delay_min", "dep_delay_min") == L.PROPAGATED
    seq = sequence_legs(completed(legs).where(F.col("tail_number") != "UNKNOWN"))
    hits = seq.where(F.col("prev").isNotNull() & carried_over)
    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy("leg_number"))
    cascades = hits.withColumn("_series", F.col("leg_number") - rank).groupBy(*GROUP, "_series").agg(
        F.min_by("prev.origin_code", "leg_number").alias("origin_code"), F.count(F.lit(1)).alias("_hit"),
        F.sum("dep_delay_min").alias("_minutes"))
    return cascades.groupBy("origin_code").agg(
        F.count(F.lit(1)).alias("cascades"), F.sum("_hit").alias("legs_hit"),
        F.sum("_minutes").alias("passed_on_minutes"), F.max("_hit").cast("int").alias("longest_cascade"))


def three_leg_delay_chains(legs: DataFrame, min_delay: int = 15) -> DataFrame:
    """Tail days whose leg 1 arrived > min_delay late, followed through legs 2 and 3.

    Tail 'UNKNOWN' is left out before numbering. After numbering only legs 1-3
    of each group survive, so the pivot to one row per (tail, day) is a
    partial aggregation over at most three rows per group.
    """
    seq = sequence_legs(completed(legs).where(F.col("tail_number") != "UNKNOWN"))
    first3 = seq.where(F.col("leg_number") <= 3).select(
        *GROUP, "leg_number",
        F.struct("airline_code", L.route_label("origin_code", "dest_code").alias("route"),
                 "dep_delay_min", "arr_delay_min").alias("leg"))
    chains = first3.groupBy(*GROUP).agg(
        *[F.max(F.when(F.col("leg_number") == k, F.col("leg"))).alias(f"l{k}") for k in (1, 2, 3)])
    chains = chains.where(F.col("l1").isNotNull() & F.col("l2").isNotNull()
                          & F.col("l3").isNotNull() & (F.col("l1.arr_delay_min") > min_delay))
    full_date = F.to_date(F.col("date_id").cast("string"), "yyyyMMdd")
    return chains.select(
        "tail_number", full_date.alias("full_date"), F.col("l1.airline_code").alias("airline_code"),
        F.col("l1.route").alias("leg1_route"), F.col("l1.arr_delay_min").alias("leg1_arr_delay"),
        F.col("l2.route").alias("leg2_route"), F.col("l2.dep_delay_min").alias("leg2_dep_delay"),
        F.col("l2.arr_delay_min").alias("leg2_arr_delay"),
        F.col("l3.route").alias("leg3_route"), F.col("l3.dep_delay_min").alias("leg3_dep_delay"),
        F.col("l3.arr_delay_min").alias("leg3_arr_delay"),
        (F.col("l1.arr_delay_min") + F.col("l2.arr_delay_min") + F.col("l3.arr_delay_min"))
        .cast("int").alias("cumulative_delay_mins"),
        L.chain_status("l2.dep_delay_min", "l3.dep_delay_min").alias("chain_propagation_status"))


def inbound_delay_lag_preset(legs: DataFrame, n: int = 50) -> DataFrame:
    """First n completed legs by date, tail and leg order, with the previous arrival delay."""
    seq = sequence_legs(completed(legs))
    top = seq.orderBy("date_id", "tail_number", "leg_number").limit(n)
    return top.select(
        F.row_number().over(Window.orderBy("date_id", "tail_number", "leg_number"))
        .cast("int").alias("position"),
        "tail_number", "airline_code", F.col("origin_code").alias("origin"),
        F.col("dest_code").alias("destination"), "scheduled_dep_time", "dep_delay_min",
        F.col("prev.arr_delay_min").alias("prev_flight_arr_delay"))


# Reference SQL (DuckDB dialect): the same rotations written as plain windows.

_SEQ_CTE = """,
seq AS (
  SELECT tail_number, date_id, flight_date, airline_code, flight_number, origin_code, dest_code,
    scheduled_dep_time, dep_delay_min, arr_delay_min,
    CAST(ROW_NUMBER() OVER w AS INTEGER) AS leg_number,
    LAG(arr_delay_min) OVER w AS prev_arr, LAG(dest_code) OVER w AS prev_dest,
    LAG(origin_code) OVER w AS prev_origin, LAG(dep_delay_min) OVER w AS prev_dep
  FROM legs WHERE cancelled = 0
  WINDOW w AS (PARTITION BY tail_number, date_id ORDER BY scheduled_dep_time, flight_number,
               origin_code, dest_code, dep_delay_min, arr_delay_min, airline_code))"""

TAIL_LEG_SEQUENCE_SQL = _LEGS_SQL + _SEQ_CTE + """
SELECT tail_number, date_id, leg_number, airline_code, flight_number, origin_code, dest_code,
  scheduled_dep_time, dep_delay_min, arr_delay_min FROM seq"""

TURNAROUND_PROPAGATION_SQL = _LEGS_SQL + _SEQ_CTE + """
SELECT tail_number, date_id, leg_number, airline_code, prev_dest AS arrived_from,
  origin_code AS departing_from, dest_code AS heading_to, scheduled_dep_time,
  prev_arr AS prev_flight_arr_delay, dep_delay_min,
  CASE WHEN prev_arr > 15 AND dep_delay_min > 15 THEN 'Propagated Delay'
       WHEN prev_arr > 15 THEN 'Recovered on Ground'
       WHEN dep_delay_min > 15 THEN 'New Local Delay' ELSE 'On-Time Turnaround' END AS turnaround_status
FROM seq WHERE leg_number > 1"""

TURNAROUND_DASHBOARD_SQL = _LEGS_SQL + _SEQ_CTE + """
SELECT tail_number, date_id, leg_number, airline_code, origin_code AS dep_airport,
  dest_code AS arr_airport, prev_arr AS prev_flight_arr_delay, dep_delay_min AS current_dep_delay,
  CASE WHEN prev_arr > 15 AND dep_delay_min > 15 THEN 'Propagated Delay'
       WHEN prev_arr > 15 THEN 'Recovered on Ground'
       WHEN dep_delay_min > 15 THEN 'New Local Delay' ELSE 'Normal Turnaround' END AS turnaround_category
FROM seq WHERE leg_number > 1"""

TURNAROUND_SHARES_SQL = (
    "WITH t AS (" + TURNAROUND_DASHBOARD_SQL + ") "
    "SELECT turnaround_category, COUNT(*) AS flights, "
    "ROUND(100.0 * COUNT(*) / SUM(COUNT(*)) OVER (), 1) AS share_pct "
    "FROM t GROUP BY turnaround_category")

CARRIER_GROUND_RECOVERY_SQL = (
    "WITH t AS (" + TURNAROUND_DASHBOARD_SQL + ") "
    "SELECT airline_code, COUNT(*) AS delayed_inbounds, "
    "ROUND(100.0 * COUNT(*) FILTER (WHERE turnaround_category = 'Recovered on Ground') / COUNT(*), 1) "
    "AS recovery_rate FROM t WHERE prev_flight_arr_delay > 15 GROUP BY airline_code")

INBOUND_DELAY_LAG_PRESET_SQL = _LEGS_SQL + _SEQ_CTE + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY date_id, tail_number, leg_number) AS INTEGER) AS position,
  tail_number, airline_code, origin_code AS origin, dest_code AS destination, scheduled_dep_time,
  dep_delay_min, prev_arr AS prev_flight_arr_delay
FROM seq ORDER BY date_id, tail_number, leg_number LIMIT 50"""
