"""Acquisition cohorts and monthly retention.

A customer's cohort is the calendar month of their first dated clean line; a
line's period is the number of calendar months from the cohort month to the
line's month. Every query here first reduces the lines to one row per
(customer, month) with a map-side partial aggregate, so a wholesale account
with a large share of all lines becomes at most one row per month before any
shuffle. The cohort of each customer is then a window over that customer's
few month rows, and the cohort tables are small aggregates of those rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.money import money_sum_exact
from tillscope.functions.timestamps import month_start, month_text, months_apart
from tillscope.session import materialize


def customer_months(clean: DataFrame) -> DataFrame:
    """One row per (customer, month) with dated lines: first time, lines and exact spend."""
    return (
        clean.filter(F.col("invoice_ts").isNotNull())
        .groupBy("customer_id", month_start(F.col("invoice_ts")).alias("month"))
        .agg(
            F.min("invoice_ts").alias("first_ts"),
            F.count(F.lit(1)).alias("lines"),
            money_sum_exact(F.col("total_price")).alias("spend"),
        )
    )


def with_cohort(months: DataFrame) -> DataFrame:
    """Add each customer's cohort month and the period of every month row."""
    by_customer = Window.partitionBy("customer_id")
    return months.withColumn("cohort", F.min("month").over(by_customer)).withColumn(
        "period", months_apart(F.col("cohort"), F.col("month"))
    )


def customer_cohorts(clean: DataFrame) -> DataFrame:
    """Per customer: first dated purchase time and its month as ``yyyy-MM``."""
    return (
        clean.filter(F.col("invoice_ts").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("invoice_ts").alias("first_ts"))
        .select("customer_id", "first_ts", month_text(month_start(F.col("first_ts"))).alias("cohort_month"))
    )


def cohort_counts(clean: DataFrame) -> DataFrame:
    """Distinct active customers per (cohort month, period)."""
    return (
        with_cohort(customer_months(clean).select("customer_id", "month"))
        .groupBy("cohort", "period")
        .agg(F.count(F.lit(1)).alias("active"))
        .select(month_text(F.col("cohort")).alias("cohort_month"), "period", "active")
    )


def cohort_retention(counts: DataFrame) -> DataFrame:
    """Retention of each cohort per period, as a percentage of its period-0 size.

    The cohort sizes are one row per cohort (bounded by the number of calendar
    months), joined back with a broadcast. Half-even rounding to one decimal.
    """
    sizes = counts.filter(F.col("period") == 0).select("cohort_month", F.col("active").alias("cohort_size"))
    return counts.join(F.broadcast(sizes), "cohort_month", "left").select(
        "cohort_month",
        "period",
        "active",
        "cohort_size",
        F.bround(F.col("active") / F.col("cohort_size") * 100, 1).alias("retention_pct"),
    )


def retention_matrix(retention: DataFrame, periods: Sequence[int] | None = None) -> DataFrame:
    """Cohorts as rows and periods as columns named ``"0"``, ``"1"``, ...

    Without ``periods`` there is a column for each period in which some cohort
    was active (these few numbers reach the driver to fix the schema). Cells
    without activity are null.
    """
    if periods is None:
        periods = sorted(r["period"] for r in retention.select("period").distinct().collect())
    periods = list(periods)
    wide = retention.groupBy("cohort_month").pivot("period", periods).agg(F.first("retention_pct"))
    return wide.select("cohort_month", *[F.col(str(p)).cast("double").alias(str(p)) for p in periods])


def cohort_revenue(clean: DataFrame) -> DataFrame:
    """Distinct customers and revenue per (cohort month, period)."""
    return (
        with_cohort(customer_months(clean).select("customer_id", "month", "spend"))
        .groupBy("cohort", "period")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("spend").cast("double").alias("revenue"))
        .select(month_text(F.col("cohort")).alias("cohort_month"), "period", "customers", "revenue")
    )


def cohort_revenue_retention(revenue: DataFrame) -> DataFrame:
    """Each cohort's revenue per period, as a percentage of its first month's revenue."""
    initial = revenue.filter(F.col("period") == 0).select("cohort_month", F.col("revenue").alias("initial_revenue"))
    return revenue.join(F.broadcast(initial), "cohort_month").select(
        "cohort_month",
        "period",
        "revenue",
        "initial_revenue",
        F.bround(F.col("revenue") / F.col("initial_revenue") * 100, 1).alias("revenue_retention_pct"),
    )


def cohort_comparison(counts: DataFrame) -> DataFrame:
    """Retention of each cohort beside that of all older cohorts at the same age.

    Every cohort gets a row for each period from 1 up to the latest month, also
    where nobody was active. Older cohorts are taken together: running totals of
    their active customers and sizes. ``gap_points`` is negative where a cohort
    retains worse; it is null, like ``older_retention_pct``, for the oldest one.
    All tables here have at most one row per pair of months.
    """
    counts = materialize(counts)
    month = F.to_date(F.concat("cohort_month", F.lit("-01")))
    latest = counts.agg(F.max(F.add_months(month, F.col("period"))).alias("m")).first()["m"]
    sizes = counts.filter(F.col("period") == 0).select("cohort_month", F.col("active").alias("cohort_size"))
    ages = F.sequence(F.lit(0), months_apart(month, F.lit(latest).cast("date")))
    grid = sizes.select("cohort_month", "cohort_size", F.explode(ages).alias("period")).filter("period > 0")
    grid = grid.join(counts, ["cohort_month", "period"], "left").withColumn("active", F.coalesce("active", F.lit(0).cast("bigint")))
    older = Window.partitionBy("period").orderBy("cohort_month").rowsBetween(Window.unboundedPreceding, -1)
    percent = lambda active, size: F.bround(active / size * 100, 1)
    return grid.select(
        "cohort_month",
        "period",
        "cohort_size",
        "active",
        percent(F.col("active"), F.col("cohort_size")).alias("retention_pct"),
        percent(F.sum("active").over(older), F.sum("cohort_size").over(older)).alias("older_retention_pct"),
    ).withColumn("gap_points", F.bround(F.col("retention_pct") - F.col("older_retention_pct"), 1))


def month_spine(months: DataFrame, month_col: str = "month") -> DataFrame:
    """Every calendar month from the earliest to the latest in ``months``, as dates.

    The range is one row; ``sequence`` expands it into one row per month.
    """
    return months.agg(F.min(month_col).alias("lo"), F.max(month_col).alias("hi")).select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )


def with_every_month(per_month: DataFrame) -> DataFrame:
    """``per_month`` with a row for every month of its range, nulls in those that it lacks.

    Its few rows are materialized, so that the lines behind them are read once.
    """
    per_month = materialize(per_month)
    return month_spine(per_month).join(per_month, "month", "left")


def monthly_active_customers(clean: DataFrame) -> DataFrame:
    """Active and newly acquired customers in every month of the dated range."""
    months = with_cohort(customer_months(clean).select("customer_id", "month"))
    per_month = months.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(F.col("period") == 0).alias("new_customers"),
    )
    return with_every_month(per_month).select(
        "month",
        F.coalesce(F.col("active_customers"), F.lit(0)).cast("bigint").alias("active_customers"),
        F.coalesce(F.col("new_customers"), F.lit(0)).cast("bigint").alias("new_customers"),
    )


def approx_monthly_active(clean: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Distinct active customers per month estimated with HyperLogLog++.

    Memory per month is fixed by ``relative_sd`` (0.01 keeps estimates well
    within a few percent), independent of the number of customers.
    """
    return (
        clean.filter(F.col("invoice_ts").isNotNull())
        .groupBy(month_start(F.col("invoice_ts")).alias("month"))
        .agg(F.approx_count_distinct("customer_id", relative_sd).cast("bigint").alias("active_customers_est"))
    )


def monthly_revenue(clean: DataFrame) -> DataFrame:
    """Revenue per month of the dated range; months without lines are 0."""
    per_month = (
        clean.filter(F.col("invoice_ts").isNotNull())
        .groupBy(month_start(F.col("invoice_ts")).alias("month"))
        .agg(money_sum_exact(F.col("total_price")).alias("revenue"))
    )
    return with_every_month(per_month).select(
        "month", F.coalesce(F.col("revenue"), F.lit(0)).cast("double").alias("revenue")
    )

