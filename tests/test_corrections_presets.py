"""Flight corrections (merge-on-read), presets and analyst SQL."""

from __future__ import annotations

import pytest
from tarmac.operators.star import Tables
from tarmac.plans import jobs as J
from tarmac.plans import presets as PR


@pytest.mark.parametrize("name", PR.PRESET_NAMES)
def test_presets_run(spark, small_dir, name):
    df = PR.run_preset(spark, small_dir, name)
    n = df.count()
    assert 0 < n <= 50


def test_unknown_preset(spark, small_dir):
    with pytest.raises(KeyError):
        PR.run_preset(spark, small_dir, "nope")


def test_adhoc_sql(spark, small_dir):
    out = J.adhoc_sql_query(spark, small_dir, "SELECT COUNT(*) AS n FROM flights").first()
    legs = Tables.read(spark, small_dir).legs().count()
    assert out["n"] == legs
    names = J.adhoc_sql_query(spark, small_dir, "SELECT * FROM airlines").count()
    assert names >= spark.read.parquet(f"{small_dir}/airline_dim.parquet").count()
