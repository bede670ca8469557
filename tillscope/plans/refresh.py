"""The end-to-end refresh: every stage table, in order, resumable after a stop.

Stages and the tables they write:

1. cleaning -> ``transactions``
2. scoring -> ``rfm`` (reads ``transactions``)
3. segmentation -> ``segments`` (reads ``rfm``)
4. churn modelling -> ``predictions`` and ``importance`` (reads ``transactions`` and ``rfm``; one fit writes both)
5. cohort retention -> ``retention`` (reads ``transactions``)

Cleaning, segmentation and churn modelling also write their reports: ``quality``,
``segment_profile``, ``churn_report`` (one row of test figures) and
``churn_test_report`` (per class). ``refresh_summary`` puts the headline figures
of a run in one row.

Each table is replaced whole or not at all. A run marks the steps it has finished
under ``_runs``. After a stop, the next run goes on with the first step that is
not marked or whose tables are missing; after a finished run, all steps start
anew. So all tables derive from the same input, also where older ones exist.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.operators import churn, cohorts, segments
from tillscope.operators.cleaning import data_quality_report
from tillscope.operators.rfm import rfm_metrics, rfm_scores
from tillscope.plans import inputs
from tillscope.session import materialize, scratch_path
from tillscope.sources.stage_tables import is_complete, list_dirs, make_dir, read_stage_table, write_stage_table

STAGE_TABLES = ["transactions", "rfm", "segments", "predictions", "importance", "retention"]
STEPS = [
    ("cleaning", ["transactions", "quality"]),
    ("scoring", ["rfm"]),
    ("segmentation", ["segments", "segment_profile"]),
    ("churn", ["predictions", "importance", "churn_report", "churn_test_report"]),
    ("retention", ["retention"]),
]
# Figures that a summary adds to the data quality report.
SUMMARY_FIGURES = [
    ("scored_customers", "bigint"),
    ("churn_rate", "double"),
    ("silhouette", "double"),
    ("roc_auc", "double"),
    ("accuracy", "double"),
]


class Refresh:
    """Runs the stages into ``out_dir``; see the module docstring."""

    def __init__(self, spark: SparkSession, tables_dir: str, out_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self.out_dir = out_dir.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.out_dir}/{table}"

    def read(self, table: str) -> DataFrame:
        return read_stage_table(self.spark, self.path(table))

    def first_unfinished(self) -> int:
        """Index of the first step that the latest run has not finished (len(STEPS) when it has finished all)."""
        runs = list_dirs(self.spark, self.path("_runs"))
        done = list_dirs(self.spark, self.path(f"_runs/{max(runs)}")) if runs else []
        for i, (name, tables) in enumerate(STEPS):
            if name not in done or not all(is_complete(self.spark, self.path(t)) for t in tables):
                return i
        return len(STEPS)

    def cleaning(self) -> None:
        write_stage_table(inputs.clean_lines(self.spark, self.tables_dir), self.path("transactions"))
        write_stage_table(data_quality_report(inputs.loaded_lines(self.spark, self.tables_dir)), self.path("quality"))

    def scoring(self) -> None:
        write_stage_table(rfm_scores(rfm_metrics(self.read("transactions")), materialized=True), self.path("rfm"))

    def segmentation(self) -> None:
        rfm = self.read("rfm")
        fit = segments.fit_kmeans(segments.standardize(rfm))
        labelled = write_stage_table(segments.customer_segments(rfm, fit), self.path("segments"))
        write_stage_table(segments.segment_profile(labelled), self.path("segment_profile"))

    def churn(self) -> None:
        features = materialize(churn.churn_features(self.read("rfm"), churn.purchase_stats(self.read("transactions"))))
        fitted = churn.train_churn_model(features)
        fitted.test_scored = materialize(fitted.test_scored)  # both test reports read it
        write_stage_table(churn.churn_predictions(fitted, features), self.path("predictions"))
        write_stage_table(churn.feature_importance(fitted), self.path("importance"))
        write_stage_table(churn.training_metrics(fitted), self.path("churn_report"))
        write_stage_table(churn.churn_test_report(fitted), self.path("churn_test_report"))

    def retention(self) -> None:
        counts = materialize(cohorts.cohort_retention(cohorts.cohort_counts(self.read("transactions"))))
        write_stage_table(cohorts.retention_matrix(counts), self.path("retention"))

    def run(self, stop_after: int | None = None) -> list[str]:
        """Go on with a stopped run or start a new one; ``stop_after`` ends after that many steps. Returns steps run."""
        ran, first, run = [], self.first_unfinished() % len(STEPS), self.path(f"_runs/{time.time_ns():020d}")
        make_dir(self.spark, run)
        for name, _ in STEPS[:first]:
            make_dir(self.spark, f"{run}/{name}")
        for i in range(first, len(STEPS)):
            if stop_after is not None and len(ran) >= stop_after:
                break
            name, _ = STEPS[i]
            getattr(self, name)()
            make_dir(self.spark, f"{run}/{name}")
            ran.append(name)
        return ran

    def row_counts(self) -> DataFrame:
        """One row per stage table with its row count."""
        rows = [(t, self.read(t).count()) for t in STAGE_TABLES]
        return self.spark.createDataFrame(rows, "stage string, rows bigint")

    def summary(self) -> DataFrame:
        """One row with the run's figures: cleaning, customers, churn rate, silhouette and churn test quality.

        Everything comes from the tables that the run wrote. The silhouette is
        estimated for its clusters, against a bounded sample of each.
        """
        labelled = self.read("segments")
        points = segments.standardize(labelled).join(labelled.select("customer_id", "cluster"), "customer_id")
        silhouette = segments.silhouette_estimate(points).select(F.col("silhouette_est").alias("silhouette"))
        churned = churn.churn_rate(self.read("predictions")).select(F.col("customers").alias("scored_customers"), "churn_rate")
        tested = self.read("churn_report").select("roc_auc", "accuracy")
        figures = [df.first().asDict() for df in (churned, silhouette, tested)]
        known = {name: F.lit(value) for part in figures for name, value in part.items()}
        return self.read("quality").select("*", *[known[name].cast(t).alias(name) for name, t in SUMMARY_FIGURES])


def refresh_all_stages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run (or resume) every stage into ``out_dir`` and return the tables' row counts."""
    job = Refresh(spark, tables_dir, out_dir or scratch_path(spark, "refresh"))
    job.run()
    return job.row_counts()


def refresh_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run (or resume) every stage into ``out_dir``; write and return the figures of that run in one row."""
    job = Refresh(spark, tables_dir, out_dir or scratch_path(spark, "refresh"))
    job.run()
    return write_stage_table(job.summary(), job.path("summary"))
