"""Invariants of the model-based reports that have no exact reference."""

from __future__ import annotations

from compare import data_dir
from test_models import blobs

from tillscope.operators import segments
from tillscope.plans import batch


def test_silhouette_sweep_prefers_the_true_k(spark):
    sweep = {r["k"]: r for r in segments.silhouette_sweep(blobs(spark).drop("blob"), ks=range(2, 6), starts=2).collect()}
    assert max(sweep, key=lambda k: sweep[k]["silhouette_est"]) == 4
    costs = [sweep[k]["within_cluster_cost"] for k in sorted(sweep)]
    assert all(a >= b for a, b in zip(costs, costs[1:]))
    assert all(sweep[k]["clusters"] == k for k in sweep)


def test_segment_report_covers_every_customer(spark):
    tables = data_dir("sf0.001")
    report = batch.segment_report(spark, tables).collect()
    assert sum(r["customers"] for r in report) == batch.rfm_metrics(spark, tables).count()
    assert len({r["silhouette_est"] for r in report}) == 1


def test_churn_risk_ranking_is_the_top_of_the_predictions(spark):
    rows = batch.churn_risk_ranking(spark, data_dir("sf0.001")).collect()
    assert len(rows) == 20
    probs = [r["churn_probability"] for r in rows]
    assert probs == sorted(probs, reverse=True)
    assert all(0 <= p <= 1 for p in probs)
