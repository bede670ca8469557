"""Refunds as a sign that a customer may leave, which their silence alone does not show."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.money import line_total, money_sum
from tillscope.operators.rfm import customer_totals


def refund_lines(loaded: DataFrame) -> DataFrame:
    """Lines on which a known customer sent priced goods back, whatever their invoice number looks like."""
    return loaded.filter(F.col("customer_id").isNotNull() & (F.col("quantity") < 0) & (F.col("unit_price") > 0))


def refund_signals(loaded: DataFrame, clean: DataFrame) -> DataFrame:
    """Per customer with refunds: how much went back, how much they bought, and whether they bought again since.

    ``bought_since`` compares the latest purchase with the latest refund, so both
    sides are reduced to one row per customer before they meet. Lines without a
    time count in the sums only; without any refund time, ``last_refund_ts`` and
    ``bought_since`` are null.
    """
    refunds = refund_lines(loaded).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("refund_lines"),
        money_sum(line_total(-F.col("quantity"), F.col("unit_price"))).alias("refunded"),
        F.max("invoice_ts").alias("last_refund_ts"),
    )
    bought_since = F.coalesce((F.col("last_ts") > F.col("last_refund_ts")).cast("int"), F.lit(0))
    return refunds.join(customer_totals(clean), "customer_id", "left").select(
        "customer_id",
        "refund_lines",
        "refunded",
        F.coalesce("monetary", F.lit(0.0)).alias("spend"),
        "last_refund_ts",
        F.when(F.col("last_refund_ts").isNotNull(), bought_since).alias("bought_since"),
    )
