"""Revenue and activity reports over clean lines.

Each report is one aggregate over the lines, grouped on a key that is small
(month, country, invoice) so Spark combines rows map-side before the single
shuffle on that key. Means of per-invoice totals are computed as the total of
dated, numbered lines divided by the distinct invoice count, which equals the
mean of invoice sums without a second aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.money import money_sum, money_sum_exact
from tillscope.functions.timestamps import month_start

TOP_COUNTRIES = 10
HOUR_US = 3_600_000_000


def overview_kpis(clean: DataFrame) -> DataFrame:
    """One row: customers, revenue, mean invoice value, first and last date.

    Lines are summed per invoice first: two distinct counts copy every row they see.
    """
    invoices = clean.groupBy("customer_id", "invoice_no").agg(
        money_sum_exact(F.col("total_price")).alias("_total"),
        F.min("invoice_ts").alias("_first"),
        F.max("invoice_ts").alias("_last"),
    )
    numbered = F.col("invoice_no").isNotNull()
    return invoices.agg(
        F.count_distinct("customer_id").alias("customers"),
        F.sum("_total").alias("_revenue"),
        F.sum(F.when(numbered, F.col("_total"))).alias("_numbered_revenue"),
        F.count_distinct("invoice_no").alias("_invoices"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
    ).select(
        "customers",
        F.col("_revenue").cast("double").alias("revenue"),
        F.try_divide(F.col("_numbered_revenue").cast("double"), F.col("_invoices")).alias("avg_invoice_value"),
        F.to_date("_first").alias("first_date"),
        F.to_date("_last").alias("last_date"),
    )


def top_countries(clean: DataFrame, top: int = TOP_COUNTRIES) -> DataFrame:
    """The ``top`` countries by revenue, ties by country; null country left out."""
    return (
        clean.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(money_sum(F.col("total_price")).alias("revenue"))
        .orderBy(F.desc("revenue"), F.asc("country"))
        .limit(top)
    )


def invoice_totals(clean: DataFrame) -> DataFrame:
    """One row per numbered invoice: customer, earliest time, lines and total."""
    return (
        clean.filter(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("invoice_ts").alias("invoice_ts"),
            F.count(F.lit(1)).alias("lines"),
            money_sum(F.col("total_price")).alias("invoice_total"),
        )
    )


def monthly_kpis(clean: DataFrame) -> DataFrame:
    """Per month with dated lines: revenue, invoices, customers, lines, mean invoice."""
    numbered = F.col("invoice_no").isNotNull()
    invoices = (
        clean.filter(F.col("invoice_ts").isNotNull())
        .groupBy(month_start(F.col("invoice_ts")).alias("month"), "customer_id", "invoice_no")
        .agg(money_sum_exact(F.col("total_price")).alias("_total"), F.count(F.lit(1)).alias("_lines"))
    )
    return (
        invoices.groupBy("month")
        .agg(
            F.sum("_total").alias("_revenue"),
            F.sum(F.when(numbered, F.col("_total"))).alias("_numbered_revenue"),
            F.count_distinct("invoice_no").alias("invoices"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("_lines").alias("lines"),
        )
        .select(
            "month",
            F.col("_revenue").cast("double").alias("revenue"),
            "invoices",
            "customers",
            "lines",
            F.when(
                F.col("invoices") > 0, F.col("_numbered_revenue").cast("double") / F.col("invoices")
            ).alias("avg_invoice_value"),
        )
    )


def reorder_intervals(clean: DataFrame) -> DataFrame:
    """Per customer with two or more purchase dates: gaps between consecutive dates.

    Lines are first reduced to distinct (customer, date), so a customer has at
    most one row per calendar day; the window and the exact median then work
    on rows bounded by the calendar, not by line volume.
    """
    days = (
        clean.filter(F.col("invoice_ts").isNotNull())
        .select("customer_id", F.to_date("invoice_ts").alias("day"))
        .distinct()
    )
    by_customer = Window.partitionBy("customer_id").orderBy("day")
    gaps = days.withColumn("gap", F.datediff(F.col("day"), F.lag("day").over(by_customer)))
    return (
        gaps.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("purchase_days"),
            F.avg("gap").alias("mean_gap_days"),
            F.median("gap").cast("double").alias("median_gap_days"),
            F.max("gap").cast("bigint").alias("max_gap_days"),
        )
        .filter(F.col("purchase_days") >= 2)
    )


def late_arrivals(loaded: DataFrame, late_hours: int = 72, very_late_days: int = 30) -> DataFrame:
    """How late lines arrive, per invoice month, over all dated loaded lines."""
    delay = F.timestamp_diff("MICROSECOND", F.col("invoice_ts"), F.col("ingest_ts"))
    return (
        loaded.filter(F.col("invoice_ts").isNotNull())
        .select(month_start(F.col("invoice_ts")).alias("month"), delay.alias("delay_us"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("delay_us") > late_hours * HOUR_US).alias("late_lines"),
            F.count_if(F.col("delay_us") > very_late_days * 24 * HOUR_US).alias("very_late_lines"),
            F.floor(F.max("delay_us") / (24 * HOUR_US)).cast("bigint").alias("max_delay_days"),
        )
    )


def approx_customers_by_country(clean: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Distinct customers per country estimated with HyperLogLog++ (fixed memory per country)."""
    return (
        clean.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.approx_count_distinct("customer_id", relative_sd).cast("bigint").alias("customers_est"))
    )
