"""Delay-risk features, closed-form rule, model training and scoring."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tarmac.plans import jobs as J


def test_train_save_score(spark, mid_dir):
    from tarmac.session import scratch_dir
    path = scratch_dir(spark, "test-model")
    # fewer boosting rounds than the default keep this test quick
    metrics = J.train_delay_model(spark, mid_dir, model_dir=path, max_iter=20).first()
    total = metrics["train_rows"] + metrics["test_rows"]
    assert 0.19 <= metrics["test_rows"] / total <= 0.21
    majority = max(metrics["positive_share"], 1 - metrics["positive_share"])
    assert metrics["roc_auc"] >= 0.55
    assert metrics["accuracy"] >= majority - 0.01
    scored = J.score_risk_inquiries(spark, mid_dir, model_dir=path)
    rows = scored.collect()
    assert len(rows) == spark.read.parquet(f"{mid_dir}/risk_inquiries.parquet").count()
    for r in rows:
        p = r["delay_probability"]
        assert 0.0 <= p <= 1.0
        want = ("LOW RISK" if p < 0.2 else "MODERATE RISK" if p < 0.45
                else "HIGH RISK" if p < 0.7 else "CRITICAL / SEVERE RISK")
        assert r["risk_level"] == want
    served = J.serve_delay_risk(spark, mid_dir, model_dir=path)
    assert served.count() == len(rows)
    assert spark.read.parquet(f"{path}/catalog").where(F.col("kind") == "carrier").count() > 0
