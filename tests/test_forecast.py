"""Forecasts learn from earlier cutoffs only; reports of the fitted forest agree with each other."""

from __future__ import annotations

import datetime as dt
import math

from compare import data_dir
from helpers import raw_lines
from tillscope.plans import batch
from tillscope.sources.stage_tables import read_stage_table


def test_no_lines_no_forecast(spark, tmp_path):
    raw_lines(spark, []).write.parquet(str(tmp_path / "invoice_lines.parquet"))
    for job in (batch.churn_forecast_features, batch.churn_forecast, batch.spend_forecast, batch.churn_label_check, batch.cohort_comparison):
        assert job(spark, str(tmp_path)).isEmpty()


def test_reports_of_one_forest_agree(spark):
    tables = data_dir("sf0.001")
    report = {r["label"]: r for r in batch.churn_test_report(spark, tables).collect()}
    deciles = sorted(batch.churn_calibration(spark, tables).collect(), key=lambda r: r["decile"])
    assert sum(r["customers"] for r in deciles) == report["accuracy"]["support"]
    assert sum(r["churned"] for r in deciles) == report["1"]["support"]
    assert [r["mean_probability"] for r in deciles] == sorted(r["mean_probability"] for r in deciles)
    metrics = batch.churn_model_training(spark, tables).first()
    assert math.isclose(metrics["accuracy"], report["accuracy"]["f1"]) and math.isclose(metrics["recall_1"], report["1"]["recall"])
