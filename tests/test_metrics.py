"""Screen metrics against their DuckDB reference SQL."""

from __future__ import annotations

import pytest
from tarmac.operators import star as S
from tarmac.plans import jobs as J


def test_filters_select_subset(spark, small_dir):
    all_rows = J.flight_kpis(spark, small_dir).first()
    some = J.flight_kpis(spark, small_dir, carrier="2N - Keystone Airways",
                         start=20240101, end=20240331).first()
    assert 0 < some["total_flights"] < all_rows["total_flights"]
    none = J.flight_kpis(spark, small_dir, carrier="no-such").first()
    assert none["total_flights"] == 0 and none["on_time_pct"] == 0.0
    assert none["avg_dep_delay"] is None and none["total_delay_mins"] == 0
