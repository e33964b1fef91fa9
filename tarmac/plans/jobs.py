"""Ready-to-run jobs: each takes a session and the folder holding the tables.

These are the entry points a scheduler or notebook calls. Each reads the
stored tables it needs, builds one lazy plan from the operators, and returns
the result DataFrame; nothing is collected here. Jobs that write (loads,
audits, merges, streams) write below the session's shared checkpoint folder
unless the caller passes a warehouse folder to the plan function directly.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import adjusted, communities, journeys, route_shifts
from tarmac.operators import anomaly as A
from tarmac.operators import corrections as CR
from tarmac.operators import dimensions as D
from tarmac.operators import disruption as DR
from tarmac.operators import graph as G
from tarmac.operators import quality as QC
from tarmac.operators import quantiles as QT
from tarmac.operators import metrics as M
from tarmac.operators import rankings as R
from tarmac.operators import risk as RK
from tarmac.operators import sequence as Q
from tarmac.operators.clean import APPLY_CAUSE_RULE_COLUMNS, clean_flights, has_codes
from tarmac.operators.clean import apply_cause_rule as apply_rule
from tarmac.functions.parse import hour_of_clock
from tarmac.plans import audit as AU
from tarmac.plans import loads as L
from tarmac.plans import presets as PR
from tarmac.plans.warehouse import Warehouse
from tarmac.operators.star import Tables, select_flights as _select, star_view
from tarmac.session import checkpoint_dir, path_exists, scratch_dir
from tarmac.sources.tables import read_table


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables.read(spark, tables_dir)


# --- cleaning and the star view ----------------------------------------------

def clean_flight_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows of both header dialects, one per raw line."""
    fed = clean_flights(read_table(spark, tables_dir, "flight_records"))
    legacy = clean_flights(read_table(spark, tables_dir, "flight_records_alt"))
    return fed.unionByName(legacy)


def flights_star_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star_view(_tables(spark, tables_dir))


def select_flights(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    return _select(_tables(spark, tables_dir), **filters)


# --- screen metrics -------------------------------------------------------------

def _filtered_legs(spark, tables_dir, filters):
    from tarmac.operators.star import apply_filters
    t = _tables(spark, tables_dir)
    return t, apply_filters(t.legs(), **filters)


def flight_kpis(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    _, legs = _filtered_legs(spark, tables_dir, filters)
    return M.flight_kpis(legs)


def daily_delay_trend(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    _, legs = _filtered_legs(spark, tables_dir, filters)
    return M.daily_delay_trend(legs)


def weekday_delay_profile(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    _, legs = _filtered_legs(spark, tables_dir, filters)
    return M.weekday_delay_profile(legs)


def severity_distribution(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    _, legs = _filtered_legs(spark, tables_dir, filters)
    return M.severity_distribution(legs)


def route_performance(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    t, legs = _filtered_legs(spark, tables_dir, filters)
    return M.route_performance(legs, t)


def top_delayed_corridors(spark: SparkSession, tables_dir: str, n: int = 10, **filters) -> DataFrame:
    _, legs = _filtered_legs(spark, tables_dir, filters)
    return M.top_delayed_corridors(legs, n)


def airport_departure_volume(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    t, legs = _filtered_legs(spark, tables_dir, filters)
    return M.airport_departure_volume(legs, t)


def delay_cause_totals(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    _, legs = _filtered_legs(spark, tables_dir, filters)
    return M.delay_cause_totals(legs)


def delay_causes_by_carrier(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    t, legs = _filtered_legs(spark, tables_dir, filters)
    return M.delay_causes_by_carrier(legs, t)


def carrier_cause_mix(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    t, legs = _filtered_legs(spark, tables_dir, filters)
    return M.carrier_cause_mix(M.delay_causes_by_carrier(legs, t))


def flight_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.flight_date_range(_tables(spark, tables_dir).clean())


# --- rotations --------------------------------------------------------------------

def tail_leg_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.tail_leg_sequence(_tables(spark, tables_dir).legs())


def turnaround_propagation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.turnaround_propagation(_tables(spark, tables_dir).legs())


def turnaround_dashboard(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    _, legs = _filtered_legs(spark, tables_dir, filters)
    return Q.turnaround_dashboard(legs)


def turnaround_shares(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    return Q.turnaround_shares(turnaround_dashboard(spark, tables_dir, **filters))


def carrier_ground_recovery(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    return Q.carrier_ground_recovery(turnaround_dashboard(spark, tables_dir, **filters))


def delay_ripple_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.delay_ripple_pairs(_tables(spark, tables_dir).legs())


def delay_cascade_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports whose delays travel on with the aircraft, and how far."""
    return Q.delay_cascade_sources(_tables(spark, tables_dir).legs())


def three_leg_delay_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.three_leg_delay_chains(_tables(spark, tables_dir).legs())


def inbound_delay_lag_preset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.inbound_delay_lag_preset(_tables(spark, tables_dir).legs())


# --- rankings, rolling averages, route causes ---------------------------------------

def carrier_performance_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return R.carrier_performance_ranking(t.legs(), t)


def carrier_ranking_dashboard(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    t, legs = _filtered_legs(spark, tables_dir, filters)
    return R.carrier_ranking_dashboard(legs, t)


def carrier_avg_delay_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return R.carrier_avg_delay_rank(t.legs(), t)


def rolling_airport_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return R.rolling_airport_delay(t.legs(), t)


def preset_rolling_airport_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.preset_rolling_airport_delay(_tables(spark, tables_dir).legs())


def route_cause_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.route_cause_attribution(_tables(spark, tables_dir).legs())


def route_cause_minutes_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.route_cause_minutes_top(_tables(spark, tables_dir).legs())


# --- anomalies --------------------------------------------------------------------------

def route_delay_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.route_delay_anomalies(_tables(spark, tables_dir).legs())


def route_anomalies_top(spark: SparkSession, tables_dir: str, n: int = 20, floor: int = 50,
                        **filters) -> DataFrame:
    _, legs = _filtered_legs(spark, tables_dir, filters)
    return A.route_anomalies_top(legs, n=n, floor=floor)


def route_delay_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean arrival delay per route and scheduled hour, from flown legs."""
    legs = clean_flights(read_table(spark, tables_dir, "flight_records"), where=has_codes(), keep=["CRS_DEP_TIME"])
    return M.route_delay_by_hour(legs, "CRS_DEP_TIME")


def carrier_cancellation_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled legs per carrier and reason code."""
    t = _tables(spark, tables_dir)
    return M.carrier_cancellation_reasons(t.legs(), t)


def tail_daily_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs, scheduled block minutes and distance per tail and day."""
    legs = clean_flights(read_table(spark, tables_dir, "flight_records"), where=has_codes(), keep=["CRS_ELAPSED_TIME"])
    return M.tail_daily_utilization(legs, "CRS_ELAPSED_TIME")


def delay_quantiles_by_range(spark: SparkSession, tables_dir: str, summary_dir: str | None = None, **filters) -> DataFrame:
    """Arrival delay quantiles per month and departure airport, from summaries stored by month.

    An existing ``summary_dir`` is only read; otherwise the summaries are written first.
    """
    path = f"{summary_dir or scratch_dir(spark, 'delay-summaries')}/summaries"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        (QT.delay_summaries(_tables(spark, tables_dir).legs()).repartition("month").write.mode("overwrite").partitionBy("month").parquet(path))
    return QT.delay_quantiles(spark.read.parquet(path), **filters)


def _latest_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return DR.latest_flights(clean_flights(read_table(spark, tables_dir, "flight_records"), where=has_codes()))


def airport_peak_ground_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most aircraft on the ground at once, per airport and day."""
    return DR.airport_peak_ground_load(_latest_flights(spark, tables_dir))


def airport_disruption_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which an airport's departures broke down, as events with start, end and size."""
    return DR.airport_disruption_events(_latest_flights(spark, tables_dir))


def missed_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned connections per carrier and airport, and how many delays and cancellations broke."""
    return journeys.missed_connections(_latest_flights(spark, tables_dir))


def earliest_arrival_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How soon each airport can be reached from each other on each day, as planned and as flown."""
    return journeys.earliest_arrival_connections(_latest_flights(spark, tables_dir))


def route_delay_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of steady punctuality of each route, from flown legs."""
    return route_shifts.route_delay_shifts(_tables(spark, tables_dir).legs())


def adjusted_carrier_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carriers by arrival delay, after allowing for the routes and hours they fly."""
    legs = clean_flights(read_table(spark, tables_dir, "flight_records"), where=has_codes(), keep=["CRS_DEP_TIME"])
    return adjusted.adjusted_carrier_ranking(legs.withColumn("hour", hour_of_clock("CRS_DEP_TIME")))


# --- quality ----------------------------------------------------------------------------

def _log_quality(spark: SparkSession, tables_dir: str, warehouse_dir: str | None) -> tuple[Warehouse, int]:
    """Check the federal-header table; its issues go to the issue log under a run id of their own.

    A check loads nothing, so it leaves no entry in the load log.
    """
    wh = L.warehouse_for(spark, tables_dir, warehouse_dir)
    run_id = wh.next_run_id()
    wh.append_issues(QC.validate_flights(_tables(spark, tables_dir).clean()), run_id, "flight_records")
    return wh, run_id


def validate_flight_quality(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Issues of the federal-header table, as appended to the issue log."""
    wh, run_id = _log_quality(spark, tables_dir, warehouse_dir)
    return wh.read("dq_issues").where(F.col("run_id") == run_id).select(
        "issue_type", "record_ref", "violations", "details")


def duplicate_flight_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return QC.duplicate_flight_groups(_tables(spark, tables_dir).clean())


def validate_flight_sample(spark: SparkSession, tables_dir: str, rows: int = 10_000) -> DataFrame:
    return QC.validate_sample(read_table(spark, tables_dir, "flight_records"), clean_flights, rows)


def apply_cause_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    done = _tables(spark, tables_dir).clean().where("cancelled = 0")
    return apply_rule(done).select(*APPLY_CAUSE_RULE_COLUMNS)


# --- dimensions ------------------------------------------------------------------------

def build_date_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.build_date_dim(_tables(spark, tables_dir).clean())


def build_airline_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return D.build_airline_dim(t.clean(), t.airline_dim, t.carrier_ref)


def build_airport_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return D.build_airport_dim(t.clean(), t.airport_dim, t.airport_ref)


def filter_option_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    clean = t.clean()
    return D.filter_option_labels(D.build_airline_dim(clean, t.airline_dim, t.carrier_ref),
                                  D.build_airport_dim(clean, t.airport_dim, t.airport_ref))


# --- audit and inventory ------------------------------------------------------------------

def latest_load_runs(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return AU.latest_load_runs(read_table(spark, tables_dir, "load_audit"), n)


def unfinished_load_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AU.unfinished_load_runs(read_table(spark, tables_dir, "load_audit"))


def reconcile_file_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file against the load log: never loaded, loaded twice or in part."""
    return AU.reconcile_file_loads(read_table(spark, tables_dir, "flight_records"), read_table(spark, tables_dir, "load_audit"))


def table_row_counts(spark: SparkSession, tables_dir: str, only: str | None = None) -> DataFrame:
    tables = {name: read_table(spark, tables_dir, name) for name in AU.STORED_TABLES}
    return AU.table_row_counts(tables, only)


# --- loads into the warehouse ----------------------------------------------------------------

def load_flights_star(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
                      ) -> DataFrame:
    """Full load of the federal-header table into a warehouse; returns its fact rows."""
    _, _, fact = L.load_table(spark, tables_dir, "flight_records", warehouse_dir)
    return fact.select(*L.FACT_OUTPUT)


def load_legacy_dialect_flights(spark: SparkSession, tables_dir: str,
                                warehouse_dir: str | None = None) -> DataFrame:
    _, _, fact = L.load_table(spark, tables_dir, "flight_records_alt", warehouse_dir)
    return fact.select(*L.FACT_OUTPUT)


def record_load_audit(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
                      ) -> DataFrame:
    """The final audit row a full load of the federal-header table leaves behind."""
    wh, run_id, _ = L.load_table(spark, tables_dir, "flight_records", warehouse_dir)
    return AU.latest_per_run(wh.read("etl_log")).where(f"run_id = {run_id}")


def recent_quality_issues(spark: SparkSession, tables_dir: str, n: int = 5,
                          warehouse_dir: str | None = None) -> DataFrame:
    """Newest n entries of the stored issue log of a warehouse.

    Without ``warehouse_dir`` there is no log yet, and the federal-header table is checked first.
    """
    wh = Warehouse(spark, warehouse_dir) if warehouse_dir else _log_quality(spark, tables_dir, None)[0]
    wh.ensure_tables()
    return AU.newest(wh.read("dq_issues"), "detected_at", n, "run_id")


def export_flights_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Write the loaded legs as CSV with header lines and return the rows read back."""
    return L.export_csv(spark, _tables(spark, tables_dir).legs(), out_dir)


# --- route graph ------------------------------------------------------------------------------

def route_graph_edges(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    return G.route_edges(route_performance(spark, tables_dir, **filters))


def _pinned_edges(spark, tables_dir, filters):
    # The edge list (one row per route) feeds many rounds: materialize it once.
    return route_graph_edges(spark, tables_dir, **filters).checkpoint(eager=True)


def airport_degree(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    return G.degrees(route_graph_edges(spark, tables_dir, **filters))


def airport_betweenness(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    return G.betweenness(_pinned_edges(spark, tables_dir, filters))


def airport_betweenness_sampled(spark: SparkSession, tables_dir: str, k: int = 32,
                                seed: int = 42, **filters) -> DataFrame:
    return G.betweenness_sampled(_pinned_edges(spark, tables_dir, filters), k, seed)


def airport_pagerank(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    return G.pagerank(_pinned_edges(spark, tables_dir, filters))


def route_graph_communities(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    """Blocks of airports that mostly fly among themselves."""
    return communities.route_graph_communities(_pinned_edges(spark, tables_dir, filters))


def hub_centrality_table(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    edges = _pinned_edges(spark, tables_dir, filters)
    return G.hub_table(edges, G.betweenness(edges), G.pagerank(edges))


# --- delay risk -----------------------------------------------------------------------------------

def delay_training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RK.delay_training_features(read_table(spark, tables_dir, "flight_records"))


def model_category_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RK.category_catalog(delay_training_features(spark, tables_dir))


def _stored_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature rows, written once: training reads them several times, and parsing the raw text takes longest."""
    path = scratch_dir(spark, "delay-features")
    delay_training_features(spark, tables_dir).write.parquet(path)
    return spark.read.parquet(path)


def default_model_dir(spark: SparkSession, tables_dir: str) -> str:
    """Where the model trained on the tables in ``tables_dir`` is kept (shared folder)."""
    digest = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_dir(spark)}/delay-model-{digest}"


def train_delay_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                      max_iter: int = 150) -> DataFrame:
    """Fit, evaluate on the held-out fifth, save; returns the metrics row.

    The model is saved where scoring looks for it, so later scoring reuses it.
    """
    features = _stored_features(spark, tables_dir)
    model, metrics, catalog = RK.train(features, max_iter=max_iter)
    path = model_dir or default_model_dir(spark, tables_dir)
    RK.save_model(model, metrics, catalog, path)
    return spark.read.parquet(f"{path}/metrics")


def risk_tier_calibration(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                          max_iter: int = 150) -> DataFrame:
    """Predicted against observed lateness per risk tier, on the flights held out of training.

    The model is fitted anew, so that it has seen none of the flights held out now.
    """
    features = _stored_features(spark, tables_dir)
    model, metrics, catalog = RK.train(features, max_iter=max_iter)
    RK.save_model(model, metrics, catalog, model_dir or default_model_dir(spark, tables_dir))
    return RK.tier_calibration(model, RK.split_holdout(features)[1])


def score_risk_inquiries(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                         max_iter: int = 150) -> DataFrame:
    """Score every inquiry with the saved model (trained first when none is saved)."""
    path = model_dir or default_model_dir(spark, tables_dir)
    model = RK.load_model(spark, path)
    if model is None:
        model, metrics, catalog = RK.train(_stored_features(spark, tables_dir), max_iter=max_iter)
        RK.save_model(model, metrics, catalog, path)
        model = RK.load_model(spark, path)
    return RK.score(model, read_table(spark, tables_dir, "risk_inquiries"))


def heuristic_delay_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RK.heuristic_delay_risk(read_table(spark, tables_dir, "risk_inquiries"))


def intraday_risk_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RK.intraday_risk_curve(read_table(spark, tables_dir, "risk_inquiries"))


def serve_delay_risk(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    return RK.serve(spark, read_table(spark, tables_dir, "risk_inquiries"),
                    model_dir or default_model_dir(spark, tables_dir),
                    lambda: _stored_features(spark, tables_dir))


# --- presets, analyst SQL, corrections -------------------------------------------------------------

def run_named_preset(spark: SparkSession, tables_dir: str, name: str = "delay_propagation"
                     ) -> DataFrame:
    return PR.run_preset(spark, tables_dir, name)


def adhoc_sql_query(spark: SparkSession, tables_dir: str, text: str = PR.DEFAULT_ADHOC_SQL
                    ) -> DataFrame:
    return PR.run_sql(spark, tables_dir, text)


def upsert_flight_corrections(spark: SparkSession, tables_dir: str, table_dir: str | None = None
                              ) -> DataFrame:
    """Merge every landed file of the federal-header table; return the current flights."""
    path = table_dir or scratch_dir(spark, "current-flights")
    CR.apply_deliveries(_tables(spark, tables_dir).clean(), path)
    return CR.current_flights(spark, path)
