"""The shared first steps of every job: read the tables and build the stage inputs.

Each function takes the folder that holds the input tables
(``invoice_lines.parquet``, ``invoice_feed.parquet``,
``segment_centroids.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators.churn import churn_features, purchase_stats_of_totals
from tillscope.operators.cleaning import clean_transactions
from tillscope.operators.rfm import customer_totals_with_lines, metrics_of_totals, rfm_metrics, rfm_scores
from tillscope.schema import RAW_FEED, SEGMENT_CENTROIDS
from tillscope.session import materialize, table_path
from tillscope.sources.invoice_lines import load_transactions, read_invoice_lines


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw invoice lines as stored."""
    return read_invoice_lines(spark, table_path(tables_dir, "invoice_lines"))


def loaded_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed invoice lines."""
    return load_transactions(raw_lines(spark, tables_dir))


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean invoice lines (the transactions table), computed lazily."""
    return clean_transactions(loaded_lines(spark, tables_dir))


def metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer recency, frequency and spend."""
    return rfm_metrics(clean_lines(spark, tables_dir))


def scored_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scored customer table, materialized because several steps read it."""
    return materialize(rfm_scores(metrics(spark, tables_dir), materialized=True))


def features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The churn feature table, materialized; both of its aggregates scan only the columns they need."""
    clean = clean_lines(spark, tables_dir)
    totals = materialize(customer_totals_with_lines(clean))
    rfm = rfm_scores(metrics_of_totals(totals), materialized=True)
    return materialize(churn_features(rfm, purchase_stats_of_totals(totals, clean)))


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw CSV feed records."""
    return spark.read.schema(RAW_FEED).parquet(table_path(tables_dir, "invoice_feed"))


def centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frozen segment models."""
    return spark.read.schema(SEGMENT_CENTROIDS).parquet(table_path(tables_dir, "segment_centroids"))
