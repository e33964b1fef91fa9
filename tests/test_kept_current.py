"""Tables that files update as they land: the same as one pass over all files, whatever stops in between."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tarmac.plans import jobs as J
from tarmac.session import scratch_dir
from tarmac.sources.tables import read_table
from tarmac.streaming import summary


@pytest.fixture(scope="module")
def landing(spark, small_dir):
    """The flight table as three folders of landed files, the flights of any day in all of them."""
    folder = scratch_dir(spark, "landing")
    raw = read_table(spark, small_dir, "flight_records").withColumn("part", F.pmod(F.hash("source_file"), F.lit(3)))
    raw.repartition(1, "part").write.partitionBy("part").parquet(folder)
    return folder


def test_summary_adds_up_to_the_kpis(spark, small_dir, landing):
    table = summary.refresh_daily_summary(spark, landing, scratch_dir(spark, "table")).where("airline_code = '2N' AND date_id BETWEEN 20240201 AND 20240331")
    kpis = J.flight_kpis(spark, small_dir, carrier="2N", start=20240201, end=20240331).first()
    sums = table.agg(*[F.sum(x).alias(x) for x in summary.MEASURES]).first()
    assert sums["total_flights"] == kpis["total_flights"] > 0
    assert sums["total_delay_mins"] == kpis["total_delay_mins"]
