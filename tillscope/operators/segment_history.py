"""Since when each customer has been in their segment, and in which ones before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.money import exact
from tillscope.functions.timestamps import month_start, whole_days
from tillscope.operators.segments import FrozenModel, score_frozen
from tillscope.session import materialize


def _active_months(dated: DataFrame) -> DataFrame:
    """Per customer and month with purchases: latest time, spend, and invoices not seen in an earlier month."""
    invoices = dated.groupBy("customer_id", "invoice_no", month_start(F.col("invoice_ts")).alias("month")).agg(
        F.max("invoice_ts").alias("last_ts"), F.sum(exact(F.col("total_price"))).alias("spend")
    )
    earlier = F.row_number().over(Window.partitionBy("customer_id", "invoice_no").orderBy("month")) > 1
    return (
        invoices.withColumn("is_new", F.col("invoice_no").isNotNull() & ~earlier)
        .groupBy("customer_id", "month")
        .agg(F.max("last_ts").alias("last_ts"), F.sum("spend").alias("spend"), F.count_if("is_new").alias("invoices"))
    )


def states_by_month(clean: DataFrame) -> DataFrame:
    """Recency, frequency and spend of each customer at the start of every month after their first purchase.

    ``cutoff`` runs to the month after the latest line of all. Only lines before
    it count; undated ones never do. Totals are summed once per month with
    purchases and carried on to the next such month, so the lines are read once
    however many months there are.
    """
    months = materialize(_active_months(clean.filter(F.col("invoice_ts").isNotNull())))
    end = months.agg(F.add_months(F.max("month"), 1).alias("end")).first()["end"]
    so_far = Window.partitionBy("customer_id").orderBy("month")
    totals = months.select(
        "customer_id",
        F.add_months("month", 1).alias("from"),
        F.coalesce(F.lead("month").over(so_far), F.lit(end).cast("date")).alias("to"),
        F.max("last_ts").over(so_far).alias("last_ts"),
        F.sum("invoices").over(so_far).alias("frequency"),
        F.sum("spend").over(so_far).cast("double").alias("monetary"),
    )
    at_cutoffs = totals.withColumn("cutoff", F.explode(F.sequence("from", "to", F.expr("INTERVAL 1 MONTH"))))
    recency = whole_days(F.col("last_ts"), F.col("cutoff").cast("timestamp_ntz")).cast("bigint")
    return at_cutoffs.select("customer_id", "cutoff", recency.alias("recency"), "frequency", "monetary")


def segment_history(clean: DataFrame, model: FrozenModel) -> DataFrame:
    """One row per customer and spell in a segment, as seen at the start of each month.

    ``valid_from`` is the first month start at which the customer is in the
    segment, ``valid_to`` the first at which they are in another one, null for the
    segment they are in now. A customer who comes back starts a new spell.
    """
    scored = score_frozen(states_by_month(clean), model, ["customer_id", "cutoff"])
    in_order = Window.partitionBy("customer_id").orderBy("cutoff")
    before = scored.select("customer_id", "cutoff", "segment", F.lag("segment").over(in_order).alias("previous"))
    starts = before.filter(~F.col("segment").eqNullSafe(F.col("previous")))
    return starts.select(
        "customer_id", "segment", F.col("cutoff").alias("valid_from"), F.lead("cutoff").over(in_order).alias("valid_to")
    )
