"""Single steps of the pipelines as jobs of their own, for inspection and checking.

Each returns the intermediate table one step produces: the parsed invoice
time, the lines left after each cleaning rule, line totals, single scores,
the churn label, cohort assignment and period, the cohort pivot and stage
table round trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions.timestamps import month_start, month_text, months_apart, parse_invoice_time
from tillscope.operators import churn, cleaning, cohorts
from tillscope.plans import inputs
from tillscope.schema import LOADED_COLUMNS, TRANSACTION_COLUMNS
from tillscope.session import scratch_path
from tillscope.sources import stage_tables


def parse_invoice_ts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw invoice-time text with its parsed time (null when not a real time)."""
    raw = inputs.raw_lines(spark, tables_dir)
    return raw.select("invoice_date", parse_invoice_time(F.col("invoice_date")).alias("invoice_ts"))


def drop_anonymous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded lines with a customer number."""
    return cleaning.drop_anonymous(inputs.loaded_lines(spark, tables_dir))


def drop_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines left after dropping anonymous lines and non-positive quantities."""
    return cleaning.drop_returns(cleaning.drop_anonymous(inputs.loaded_lines(spark, tables_dir)))


def drop_unpriced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines left after the three row rules."""
    loaded = inputs.loaded_lines(spark, tables_dir)
    return cleaning.drop_unpriced(cleaning.drop_returns(cleaning.drop_anonymous(loaded)))


def drop_rare_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines left after the row rules and the rare-country rule, before line totals."""
    return cleaning.drop_rare_countries(drop_unpriced(spark, tables_dir)).select(*LOADED_COLUMNS)


def line_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines passing the row rules with quantity x unit price."""
    return cleaning.line_totals(drop_unpriced(spark, tables_dir)).select(*TRANSACTION_COLUMNS)


def _scores(spark: SparkSession, tables_dir: str, value: str, score: str) -> DataFrame:
    return inputs.scored_customers(spark, tables_dir).select("customer_id", value, score)


def recency_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's recency and its reversed quintile score."""
    return _scores(spark, tables_dir, "recency", "r_score")


def frequency_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's invoice count and its rank-quintile score."""
    return _scores(spark, tables_dir, "frequency", "f_score")


def monetary_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's spend and its quintile score."""
    return _scores(spark, tables_dir, "monetary", "m_score")


def rfm_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's three score digits joined into the RFM code."""
    return inputs.scored_customers(spark, tables_dir).select("customer_id", "r_score", "f_score", "m_score", "rfm_score")


def churn_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scored customer's recency and 90-day churn label."""
    rfm = inputs.scored_customers(spark, tables_dir)
    return rfm.select("customer_id", "recency", churn.churn_label().alias("churn"))


def cohort_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dated clean line's customer, time, invoice month and the customer's cohort month.

    The first purchases, one row per customer, are what a task holds; lines pass by them unsorted.
    """
    clean = inputs.clean_lines(spark, tables_dir).filter(F.col("invoice_ts").isNotNull())
    firsts = cohorts.customer_cohorts(clean).select("customer_id", "first_ts")
    return clean.select("customer_id", "invoice_no", "invoice_ts").join(firsts.hint("shuffle_hash"), "customer_id").select(
        "customer_id",
        "invoice_no",
        "invoice_ts",
        month_text(month_start(F.col("invoice_ts"))).alias("invoice_month"),
        month_text(month_start(F.col("first_ts"))).alias("cohort_month"),
    )


def cohort_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (customer, invoice month) with the cohort month and calendar months since it."""
    months = cohorts.with_cohort(cohorts.customer_months(inputs.clean_lines(spark, tables_dir)).select("customer_id", "month"))
    return months.select(
        "customer_id",
        month_text(F.col("month")).alias("invoice_month"),
        month_text(F.col("cohort")).alias("cohort_month"),
        months_apart(F.col("cohort"), F.col("month")).alias("period"),
    )


def cohort_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active customers per cohort with one column per period; null where a cohort had none."""
    counts = cohorts.cohort_counts(inputs.clean_lines(spark, tables_dir))
    top = counts.agg(F.max("period")).first()[0]
    periods = list(range(0, (top if top is not None else -1) + 1))
    wide = counts.groupBy("cohort_month").pivot("period", periods).agg(F.first("active"))
    return wide.select("cohort_month", *[F.col(str(p)).cast("bigint").alias(str(p)) for p in periods])


def write_stage_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the transactions table as Parquet and return what was written."""
    path = f"{(out_dir or scratch_path(spark, 'stage-parquet')).rstrip('/')}/transactions"
    return stage_tables.write_stage_table(inputs.clean_lines(spark, tables_dir), path, "parquet")


def read_stage_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the transactions table as headed CSV, then read it back with its schema (times restored)."""
    clean = inputs.clean_lines(spark, tables_dir)
    path = f"{(out_dir or scratch_path(spark, 'stage-csv')).rstrip('/')}/transactions"
    stage_tables.write_stage_table(clean, path, "csv")
    return stage_tables.read_stage_table(spark, path, clean.schema, "csv")
