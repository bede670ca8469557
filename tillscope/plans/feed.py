"""Jobs over the delivered CSV feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillscope.plans import inputs
from tillscope.session import scratch_path
from tillscope.sources import feed as feed_ops
from tillscope.sources.stage_tables import write_stage_table


def ingest_feed_batches(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Ingest every pending feed file into the line store and return the stored lines.

    With ``store_dir`` unset a fresh store is used, so the result holds every
    kept record of every delivered file.
    """
    store = feed_ops.FeedIngest(store_dir or scratch_path(spark, "feed-store"))
    store.run(inputs.feed(spark, tables_dir))
    return store.lines(spark)


def feed_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quarantine of feed records failing validation, with the reason, and return it."""
    path = f"{(out_dir or scratch_path(spark, 'feed-quarantine')).rstrip('/')}/feed_rejects"
    return write_stage_table(feed_ops.feed_rejects(inputs.feed(spark, tables_dir)), path)


def feed_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounting of every delivered feed file."""
    return feed_ops.feed_batch_summary(inputs.feed(spark, tables_dir))
