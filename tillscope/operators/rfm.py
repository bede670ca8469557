"""Recency, frequency and monetary (RFM) figures and quintile scores per customer.

Customer figures come from a two-stage aggregate: first per
(customer, invoice), then per customer. The first stage spreads a wholesale
account that holds a large share of all lines over many tasks (one group per
invoice); the second stage then sees at most one row per invoice and combines
them map-side before shuffling on the customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.money import exact, money_sum
from tillscope.functions.timestamps import whole_days
from tillscope.operators.ranking import (
    quantile_positions,
    values_at_positions,
    values_at_positions_by_histogram,
    with_row_index,
)
from tillscope.schema import RFM_COLUMNS, SCORED_RFM_COLUMNS
from tillscope.session import materialize

SCORE_BINS = 5


def snapshot_date(clean: DataFrame) -> DataFrame:
    """One row: the latest invoice time and that time plus one day."""
    return clean.agg(F.max("invoice_ts").alias("last_ts")).select(
        "last_ts", (F.col("last_ts") + F.expr("INTERVAL 1 DAY")).alias("snapshot")
    )


def ts_literal(value: dt.datetime | None) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def snapshot_value(clean: DataFrame) -> dt.datetime | None:
    """The scoring reference time as a Python value (one scalar reaches the driver)."""
    return snapshot_date(clean).first()["snapshot"]


def invoice_partials(clean: DataFrame) -> DataFrame:
    """Per (customer, invoice): latest time, spend (exact decimal) and lines."""
    return clean.groupBy("customer_id", "invoice_no").agg(
        F.max("invoice_ts").alias("last_ts"),
        F.sum(exact(F.col("total_price"))).alias("spend"),
        F.count(F.lit(1)).alias("lines"),
    )


def totals_of_invoices(invoices: DataFrame) -> DataFrame:
    """Per customer: latest time, distinct invoices and spend, from one row per customer and invoice."""
    return invoices.groupBy("customer_id").agg(
        F.max("last_ts").alias("last_ts"),
        F.count("invoice_no").alias("frequency"),
        F.sum("spend").cast("double").alias("monetary"),
    )


def customer_totals(clean: DataFrame) -> DataFrame:
    """Per customer: latest time, distinct invoices and spend."""
    return totals_of_invoices(invoice_partials(clean))


def customer_totals_with_lines(clean: DataFrame) -> DataFrame:
    """``customer_totals`` with the customer's ``lines`` and how many of them have an invoice number (``numbered``)."""
    return invoice_partials(clean).groupBy("customer_id").agg(
        F.max("last_ts").alias("last_ts"),
        F.count("invoice_no").alias("frequency"),
        F.sum("spend").cast("double").alias("monetary"),
        F.sum("lines").alias("lines"),
        F.sum(F.when(F.col("invoice_no").isNotNull(), F.col("lines")).otherwise(0)).alias("numbered"),
    )


def rfm_metrics(clean: DataFrame, snapshot: dt.datetime | None = None) -> DataFrame:
    """Per customer with at least one dated line: recency, frequency, monetary.

    ``recency`` counts whole 24-hour periods from the customer's latest invoice
    time to the snapshot (latest clean time plus one day), so it is at least 1.
    ``frequency`` and ``monetary`` cover all the customer's clean lines,
    including those without a time. The customer table is materialized once;
    the default snapshot is read from it rather than from another pass over
    the lines.
    """
    return metrics_of_totals(customer_totals(clean), snapshot)


def metrics_of_totals(totals: DataFrame, snapshot: dt.datetime | None = None) -> DataFrame:
    """The figures of ``rfm_metrics`` from customer totals."""
    totals = materialize(totals)
    if snapshot is None:
        snapshot = snapshot_value(totals.select(F.col("last_ts").alias("invoice_ts")))
    return totals.filter(F.col("last_ts").isNotNull()).select(
        "customer_id",
        whole_days(F.col("last_ts"), ts_literal(snapshot)).cast("bigint").alias("recency"),
        "frequency",
        "monetary",
    )


def _edges_below(value: Column, edges: list[float]) -> Column:
    """Number of quantile edges strictly below ``value``.

    Each edge lies between two neighbouring sorted values, lo <= edge <= hi,
    and no data value lies strictly between them, so ``value > edge`` holds
    exactly when ``value > lo``. Comparing with the lower neighbour avoids the
    rounding of the interpolation.
    """
    return sum((F.when(value > F.lit(e), 1).otherwise(0) for e in edges), F.lit(0))


def rfm_scores(metrics: DataFrame, bins: int = SCORE_BINS, materialized: bool = False) -> DataFrame:
    """Add quintile scores 1..5 and the three-digit RFM code.

    ``m_score`` = 1 + monetary edges below; ``r_score`` = 5 - recency edges
    below (recent buyers score high); equal values score equally and repeated
    edges leave bins empty. ``f_score`` bins the rank by (frequency,
    customer_id): rank i of n scores ``max(1, ceil(bins (i-1) / (n-1)))``.

    Recency is a whole number of days, so its edges come from a per-day
    histogram; spend and frequency ranks use the distributed row numbering.
    The metrics are read several times; pass ``materialized=True`` when they
    are already a cheap read (``rfm_metrics`` output is a projection of a
    checkpoint), otherwise they are checkpointed first.
    """
    metrics = metrics.select(*RFM_COLUMNS)
    if not materialized:
        metrics = materialize(metrics)
    n = metrics.count()
    positions = quantile_positions(n, bins)
    recency_edges = values_at_positions_by_histogram(metrics, "recency", positions)
    monetary_edges = values_at_positions(metrics, "monetary", "customer_id", positions)
    ranked = with_row_index(metrics, ["frequency", "customer_id"], "_f_index")
    if n > 1:
        f_score = F.greatest(F.lit(1), F.expr(f"(_f_index * {bins} + {n - 2}) div {n - 1}"))
    else:
        f_score = F.lit(1)
    scored = ranked.select(
        *RFM_COLUMNS,
        (F.lit(bins) - _edges_below(F.col("recency"), recency_edges)).cast("int").alias("r_score"),
        f_score.cast("int").alias("f_score"),
        (F.lit(1) + _edges_below(F.col("monetary"), monetary_edges)).cast("int").alias("m_score"),
    )
    return scored.withColumn(
        "rfm_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")),
    ).select(*SCORED_RFM_COLUMNS)


def rfm_table(clean: DataFrame, bins: int = SCORE_BINS) -> DataFrame:
    """Metrics and scores for every scored customer."""
    return rfm_scores(rfm_metrics(clean), bins, materialized=True)


def rfm_preview(rfm: DataFrame, rows: int = 5) -> DataFrame:
    """The rows with the lowest customer numbers (a top-k, not a full sort)."""
    return rfm.orderBy("customer_id").limit(rows)


def rfm_code_counts(rfm: DataFrame) -> DataFrame:
    """Customers per RFM code that occurs."""
    return rfm.groupBy("rfm_score").agg(F.count(F.lit(1)).alias("customers"))


def rfm_grid(rfm: DataFrame) -> DataFrame:
    """Customers and revenue for each pair of recency and frequency scores that occurs."""
    return rfm.groupBy("r_score", "f_score").agg(F.count(F.lit(1)).alias("customers"), money_sum(F.col("monetary")).alias("revenue"))


def cooling_high_value(rfm: DataFrame, m_score: int = 5, quiet_days: int = 30, churn_days: int = 90) -> DataFrame:
    """Top-spend customers silent for a while but not yet counted as churned."""
    return rfm.filter(
        (F.col("m_score") == m_score) & (F.col("recency") > quiet_days) & (F.col("recency") <= churn_days)
    ).select("customer_id", "recency", "frequency", "monetary", "rfm_score")
