"""Delay quantiles from stored summaries against the exact ranks of the same legs."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tarmac.operators import quantiles as QT
from tarmac.plans import jobs as J
from tarmac.session import scratch_dir

LEGS = "date_id int, airline_code string, origin_code string, arr_delay_min int, cancelled int"


def check_ranks(answers, legs):
    """``legs`` are (month, origin, delay) of the selection."""
    held = defaultdict(list)
    for month, origin, delay in legs:
        held[month, origin].append(delay)
    assert {(r["month"], r["origin_code"]): r["flights"] for r in answers} == {k: len(v) for k, v in held.items()}
    for r in answers:
        delays = sorted(held[r["month"], r["origin_code"]])
        assert r["p50"] <= r["p90"] <= r["p99"]
        for name, share in QT.SHARES.items():
            assert r[name] in delays
            assert bisect_left(delays, r[name]) <= (share + 0.01) * len(delays) and bisect_right(delays, r[name]) >= (share - 0.01) * len(delays)


def test_large_groups_stay_within_the_rank_error(spark):
    rng = random.Random(4)
    rows = [(20240100 + rng.randint(1, 28), rng.choice(["2N", "3X"]), "HUB", int(rng.lognormvariate(3, 1)) - 20, 0) for _ in range(60_000)]
    rows += [(20240201, "2N", "ONE", 7, 0), (None, "2N", "HUB", 9, 0), (20240201, "2N", "HUB", 9, 1)]
    summaries = QT.delay_summaries(spark.createDataFrame(rows, LEGS)).cache()
    check_ranks(QT.delay_quantiles(summaries).collect(), [(d // 100, o, x) for d, _, o, x, c in rows if d and not c])
    some = QT.delay_quantiles(summaries, carrier="3X", origin="HUB", start=20240105, end=20240120).collect()
    check_ranks(some, [(d // 100, o, x) for d, a, o, x, c in rows if d and not c and a == "3X" and 20240105 <= d <= 20240120])


@pytest.mark.parametrize("filters", [{}, {"carrier": "2N", "start": 20240210, "end": 20240320}])
def test_stored_summaries_answer_without_flights(spark, small_dir, filters):
    folder = scratch_dir(spark, "summaries")
    J.delay_quantiles_by_range(spark, small_dir, summary_dir=folder)
    answers = J.delay_quantiles_by_range(spark, "no such folder", summary_dir=folder, **filters).collect()
    legs = J.select_flights(spark, small_dir, **filters).where("cancelled = 0 AND date_id IS NOT NULL")
    check_ranks(answers, [(r["date_id"] // 100, r["origin_code"], r["arr_delay_min"]) for r in legs.collect()])
