"""Tier and label expressions shared by the screens and presets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.parse import col_of

ON_TIME_LIMIT_MIN = 15          # the 15-minute on-time standard
DELAY_COST_PER_MIN = 47.00      # dollars per delay minute used by the KPI screen

# Severity tiers of a leg, first match wins.
SEVERITY_CANCELLED = "Cancelled"
SEVERITY_ON_TIME = "On-Time (≤15m)"
SEVERITY_MODERATE = "Moderate Delay (15-45m)"
SEVERITY_SEVERE = "Severe Delay (>45m)"

# Turnaround categories; the last one has two spellings (analysis vs. screen).
PROPAGATED = "Propagated Delay"
RECOVERED = "Recovered on Ground"
NEW_LOCAL = "New Local Delay"
ON_TIME_TURNAROUND = "On-Time Turnaround"
NORMAL_TURNAROUND = "Normal Turnaround"

# Three-leg chain statuses.
CASCADED_ALL = "Cascaded Through All 3 Legs"
RECOVERED_LEG3 = "Recovered at Leg 3 Turnaround"
ABSORBED_LEG2 = "Buffer Absorbed at Leg 2"

# Route congestion bands on the rounded mean arrival delay.
BAND_ON_TIME = "On-Time"
BAND_MODERATE = "Moderate Delay"
BAND_SEVERE = "Severe Congestion"

ANOMALY_FLAG = "High Anomaly (>2σ)"
SEVERE_ANOMALY = "Severe Anomaly (>2σ)"

# Delay-risk tiers: upper bounds, tier names and the advice shown with each.
RISK_TIERS = [
    (0.20, "LOW RISK",
     "Flights like this one mostly leave on time; plan as usual."),
    (0.45, "MODERATE RISK",
     "Some flights like this one leave late; check where the aircraft is coming from."),
    (0.70, "HIGH RISK",
     "A late departure is likely; leave room before any connection."),
    (None, "CRITICAL / SEVERE RISK",
     "Expect a late departure; have another connection ready."),
]


def severity_tier(cancelled="cancelled", arr_delay="arr_delay_min") -> Column:
    c, a = col_of(cancelled), col_of(arr_delay)
    return (F.when(c == 1, F.lit(SEVERITY_CANCELLED))
            .when(a <= ON_TIME_LIMIT_MIN, F.lit(SEVERITY_ON_TIME))
            .when(a <= 45, F.lit(SEVERITY_MODERATE))
            .otherwise(F.lit(SEVERITY_SEVERE)))


def turnaround_category(prev_arr_delay, dep_delay, default_label: str = ON_TIME_TURNAROUND) -> Column:
    p, d = col_of(prev_arr_delay), col_of(dep_delay)
    limit = ON_TIME_LIMIT_MIN
    return (F.when((p > limit) & (d > limit), F.lit(PROPAGATED))
            .when(p > limit, F.lit(RECOVERED))
            .when(d > limit, F.lit(NEW_LOCAL))
            .otherwise(F.lit(default_label)))


def chain_status(leg2_dep_delay, leg3_dep_delay) -> Column:
    d2, d3 = col_of(leg2_dep_delay), col_of(leg3_dep_delay)
    limit = ON_TIME_LIMIT_MIN
    return (F.when((d2 > limit) & (d3 > limit), F.lit(CASCADED_ALL))
            .when(d2 > limit, F.lit(RECOVERED_LEG3))
            .otherwise(F.lit(ABSORBED_LEG2)))


def congestion_band(avg_arr_delay) -> Column:
    a = col_of(avg_arr_delay)
    return (F.when(a < 10, F.lit(BAND_ON_TIME))
            .when(a < 25, F.lit(BAND_MODERATE))
            .otherwise(F.lit(BAND_SEVERE)))


def route_label(origin, dest) -> Column:
    return F.concat_ws(" -> ", col_of(origin), col_of(dest))


def risk_level(probability) -> Column:
    p = col_of(probability)
    expr = None
    for bound, name, _ in RISK_TIERS:
        if bound is None:
            expr = expr.otherwise(F.lit(name))
        elif expr is None:
            expr = F.when(p < bound, F.lit(name))
        else:
            expr = expr.when(p < bound, F.lit(name))
    return F.when(p.isNull(), F.lit(None).cast("string")).otherwise(expr)


def risk_recommendation(probability) -> Column:
    p = col_of(probability)
    expr = None
    for bound, _, advice in RISK_TIERS:
        if bound is None:
            expr = expr.otherwise(F.lit(advice))
        elif expr is None:
            expr = F.when(p < bound, F.lit(advice))
        else:
            expr = expr.when(p < bound, F.lit(advice))
    return F.when(p.isNull(), F.lit(None).cast("string")).otherwise(expr)


def cost_label(cost) -> Column:
    """'$1.23M' at a million dollars or more, else '$45.6K'."""
    c = col_of(cost)
    return (F.when(c >= 1_000_000, F.concat(F.lit("$"), F.format_string("%.2f", c / 1_000_000), F.lit("M")))
            .otherwise(F.concat(F.lit("$"), F.format_string("%.1f", c / 1_000), F.lit("K"))))


def pct(numerator, denominator, digits: int) -> Column:
    """100 x n / d rounded, 0 when the denominator is 0."""
    n, d = col_of(numerator), col_of(denominator)
    return F.when(d > 0, F.round(F.lit(100.0) * n / d, digits)).otherwise(F.lit(0.0))
