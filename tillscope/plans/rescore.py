"""The scored customer table, kept up to date with the delivered feed files.

Lines are not read again on every run. Each load, the invoice lines as a whole
and every feed file, is summed once into rows per customer, invoice and country,
stored in a partition of its own. A run adds the partitions of new files, then
judges countries and scores customers on the sums of all partitions. A stopped
run leaves whole partitions or none, so the next one goes on where it ended, and
a run without new files changes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions.money import exact
from tillscope.operators.cleaning import MIN_COUNTRY_LINES, line_totals, passes_first_rules
from tillscope.operators.rfm import metrics_of_totals, rfm_scores, totals_of_invoices
from tillscope.plans import inputs
from tillscope.plans.feed import ingest_feed_batches
from tillscope.schema import SCORED_RFM_COLUMNS
from tillscope.session import materialize, scratch_path, table_path
from tillscope.sources.stage_tables import content_version, list_dirs, write_stage_table

#: The load that holds the invoice lines; feed files have their own, higher numbers.
INVOICE_LINES = -1
TOTALS_SCHEMA = "customer_id bigint, invoice_no string, country string, last_ts timestamp_ntz, spend decimal(38,10), lines bigint, load_id bigint"


def load_totals(lines: DataFrame) -> DataFrame:
    """Lines that pass the row rules, summed per load, customer, invoice and country."""
    kept = line_totals(lines.filter(passes_first_rules()))
    return kept.groupBy("load_id", "customer_id", "invoice_no", "country").agg(
        F.max("invoice_ts").alias("last_ts"),
        F.sum(exact(F.col("total_price"))).alias("spend"),
        F.count(F.lit(1)).alias("lines"),
    )


def scored(totals: DataFrame, min_lines: int = MIN_COUNTRY_LINES) -> DataFrame:
    """Scored customers from the sums of some loads; countries are judged on the lines of all of them together."""
    per_country = totals.filter(F.col("country").isNotNull()).groupBy("country").agg(F.sum("lines").alias("n"))
    rare = materialize(per_country.filter(F.col("n") < min_lines).select("country"))
    invoices = totals.join(rare, "country", "left_anti").groupBy("customer_id", "invoice_no")
    summed = invoices.agg(F.max("last_ts").alias("last_ts"), F.sum("spend").alias("spend"))
    return rfm_scores(metrics_of_totals(totals_of_invoices(summed)), materialized=True)


def rescore_after_feed(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Ingest new feed files, bring the scored customers up to date and show whose RFM code changed.

    Returns and writes the scored table over invoice lines and feed together, with
    ``previous_rfm_score``, the code without the feed (null for new customers).
    With ``store_dir`` unset everything is built anew.
    """
    store = (store_dir or scratch_path(spark, "rescore")).rstrip("/")
    lines = inputs.loaded_lines(spark, tables_dir).withColumn("load_id", F.lit(INVOICE_LINES).cast("bigint"))
    feed = ingest_feed_batches(spark, tables_dir, f"{store}/feed").withColumnRenamed("batch_id", "load_id")

    version = content_version(spark, table_path(tables_dir, "invoice_lines"))
    path = f"{store}/totals-{hashlib.sha256(version.encode()).hexdigest()[:16]}"
    done = {int(name.split("=")[1]) for name in list_dirs(spark, path) if name.startswith("load_id=")}
    loads = {r["load_id"] for r in feed.select("load_id").distinct().collect()}
    new = [load_totals(lines)] if INVOICE_LINES not in done else []
    if loads - done:
        new.append(load_totals(feed.filter(F.col("load_id").isin(sorted(loads - done)))))
    for totals in new:
        totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_id").parquet(path)

    totals = spark.read.schema(TOTALS_SCHEMA).parquet(path)
    before = scored(totals.filter(F.col("load_id") == INVOICE_LINES)).select("customer_id", F.col("rfm_score").alias("previous_rfm_score"))
    after = scored(totals).join(before, "customer_id", "left")
    return write_stage_table(after.select(*SCORED_RFM_COLUMNS, "previous_rfm_score"), f"{store}/rfm")
