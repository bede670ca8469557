"""Delivered CSV feed files: parsing, validation, re-send detection and ingestion.

The feed table holds one row per text line of a delivered file. Every step
here is a built-in Spark expression or a keyed shuffle:

- each (batch_id, line_no) counts once however often its file was delivered
  (an aggregate on that key keeps the earliest delivery's text);
- headers (first field ``invoice_no`` in any case, after a byte-order mark
  and spaces) and blank lines are skipped;
- records are split as CSV by a regular expression (comma separator,
  optional double quotes, ``""`` for a quote inside quotes) and checked in a
  fixed order: field count, quantity, unit price, customer id;
- a valid record whose exact text already occurs in a lower batch is a
  re-send and is dropped (a window on the record text finds the lowest
  batch holding it).

``FeedIngest`` appends kept lines to a line store partitioned by batch,
commits each group of batches after it is written, and on a rerun skips the
committed batches, so a stop and restart neither loses nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.functions.timestamps import parse_invoice_time
from tillscope.schema import RAW_FEED
from tillscope.session import materialize
from tillscope.sources.stage_tables import path_exists

HEADER_FIRST_FIELD = "invoice_no"
FEED_FIELDS = 8
REASONS = ["field_count", "quantity", "unit_price", "customer_id"]

# One CSV field: a quoted field with "" escapes, or an unquoted field without commas or quotes.
_FIELD = r'(?:"(?:[^"]|"")*+"|[^,"]*+)'
RECORD_PATTERN = rf"^{_FIELD}(?:,{_FIELD})*+$"
# Each field with the comma before it; the record is scanned with a comma prepended, so no match is
# empty and an empty first field is not skipped.
FIELD_PATTERN = rf",({_FIELD})"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)$"
# The same with a whole value: nothing but zeros after the point.
WHOLE_PATTERN = r"^[+-]?(?:[0-9]+(?:\.0*)?|\.0+)$"

KEPT_COLUMNS = [
    "batch_id",
    "line_no",
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
]


def _unquote(field: Column) -> Column:
    """Field text without its surrounding quotes, with ``""`` turned into ``"``."""
    quoted = field.startswith('"')
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def _blank_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def _whole_number(text: Column) -> Column:
    """Value of a text with a whole number; null where it does not fit a bigint."""
    return text.try_cast("decimal(38,0)").try_cast("bigint")


def distinct_records(feed: DataFrame) -> DataFrame:
    """One row per (batch_id, line_no): the earliest delivery's text and arrival."""
    return feed.groupBy("batch_id", "line_no").agg(
        F.min_by("record", "received_at").alias("record"),
        F.min("received_at").alias("first_received"),
        F.count_distinct("received_at").alias("deliveries"),
    )


def classify_records(records: DataFrame) -> DataFrame:
    """Add ``kind`` (header, blank, valid, rejected), ``reason`` and the split fields."""
    record = F.col("record")
    first_field = F.regexp_extract(record, r"^([^,]*)", 1)
    first_clean = F.lower(F.trim(F.regexp_replace(F.regexp_replace(first_field, "^\\x{FEFF}", ""), '^\\s*"|"\\s*$', "")))
    is_blank = record.rlike(r"^\s*$")
    is_header = first_clean == HEADER_FIRST_FIELD
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    well_formed = record.rlike(RECORD_PATTERN) & (F.size(fields) == FEED_FIELDS)
    withf = records.withColumn("_f", F.when(well_formed, F.transform(fields, _unquote)))
    f = F.col("_f")
    quantity, price, customer = f[3], f[5], f[6]
    customer_ok = (customer == "") | (
        customer.rlike(WHOLE_PATTERN) & _whole_number(customer).isNotNull()
    )
    reason = (
        F.when(f.isNull(), F.lit("field_count"))
        .when(~quantity.rlike(INTEGER_PATTERN), F.lit("quantity"))
        .when(~price.rlike(NUMBER_PATTERN), F.lit("unit_price"))
        .when(~customer_ok, F.lit("customer_id"))
    )
    kind = (
        F.when(is_blank, F.lit("blank"))
        .when(is_header, F.lit("header"))
        .when(reason.isNull(), F.lit("valid"))
        .otherwise(F.lit("rejected"))
    )
    return withf.withColumn("kind", kind).withColumn("reason", F.when(F.col("kind") == "rejected", reason))


def typed_fields(classified: DataFrame) -> DataFrame:
    """Typed invoice-line columns of valid records, as in loading the line table."""
    f = F.col("_f")
    return classified.select(
        "*",
        _blank_to_null(f[0]).alias("invoice_no"),
        _blank_to_null(f[1]).alias("stock_code"),
        _blank_to_null(f[2]).alias("description"),
        f[3].try_cast("bigint").alias("quantity"),
        parse_invoice_time(f[4]).alias("invoice_ts"),
        f[5].try_cast("double").alias("unit_price"),
        _whole_number(_blank_to_null(f[6])).alias("customer_id"),
        _blank_to_null(f[7]).alias("country"),
    )


def mark_resent(valid: DataFrame) -> DataFrame:
    """Add ``resent``: the exact text already occurs in a lower batch."""
    lowest = F.min("batch_id").over(Window.partitionBy("record"))
    return valid.withColumn("resent", F.col("batch_id") > lowest)


def feed_records(feed: DataFrame) -> DataFrame:
    """Every distinct record with its kind, reason, typed fields and re-send flag."""
    classified = classify_records(distinct_records(feed))
    valid = mark_resent(typed_fields(classified.filter(F.col("kind") == "valid")))
    others = classified.filter(F.col("kind") != "valid")
    return valid.unionByName(others, allowMissingColumns=True)


def feed_lines(feed: DataFrame) -> DataFrame:
    """Kept feed lines: valid, not re-sent, typed."""
    return feed_records(feed).filter((F.col("kind") == "valid") & ~F.col("resent")).select(*KEPT_COLUMNS)


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Records that fail validation, with the first failing check."""
    return (
        classify_records(distinct_records(feed))
        .filter(F.col("kind") == "rejected")
        .select("batch_id", "line_no", "record", "reason")
    )


def feed_batch_summary(feed: DataFrame) -> DataFrame:
    """Per delivered file: deliveries, record kinds, re-sent and kept counts."""
    deliveries = feed.groupBy("batch_id").agg(
        F.count_distinct("received_at").alias("deliveries"), F.min("received_at").alias("first_received")
    )
    kinds = feed_records(feed).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("kind") == "header").alias("headers"),
        F.count_if(F.col("kind") == "blank").alias("blanks"),
        F.count_if(F.col("kind") == "valid").alias("valid"),
        F.count_if(F.col("kind") == "rejected").alias("rejected"),
        F.count_if((F.col("kind") == "valid") & F.col("resent")).alias("resent"),
    )
    return deliveries.join(kinds, "batch_id").select(
        "batch_id",
        "deliveries",
        "first_received",
        "records",
        "headers",
        "blanks",
        "valid",
        "rejected",
        "resent",
        (F.col("valid") - F.col("resent")).alias("kept"),
    )


class FeedIngest:
    """Incremental, restartable ingestion of feed files into a line store.

    Layout under ``store_dir``: ``lines/`` and ``rejects/`` (Parquet,
    partitioned by ``batch_id``) and ``commits/`` (one row per committed
    batch). Pending batches are processed in ascending order, ``group_size``
    at a time; each group's partitions are written with dynamic partition
    overwrite, so a group that was written but not committed before a stop
    is rewritten identically on the next run, never duplicated. Each run
    parses only the pending files: re-sends are found among them with a
    window on the record text and against earlier, committed files through
    ``seen_index``. Batch ids grow with delivery time, so committed files are
    always the lower ones. The classification is checkpointed once per run
    and each group reads its own batches from it.
    """

    def __init__(self, store_dir: str, group_size: int = 16):
        self.store_dir = store_dir.rstrip("/")
        self.group_size = group_size

    @property
    def lines_path(self) -> str:
        return f"{self.store_dir}/lines"

    @property
    def rejects_path(self) -> str:
        return f"{self.store_dir}/rejects"

    @property
    def commits_path(self) -> str:
        return f"{self.store_dir}/commits"

    def committed(self, spark: SparkSession) -> set[int]:
        """Batch ids already committed (one small row per batch reaches the driver)."""
        if not path_exists(spark, self.commits_path):
            return set()
        return {r["batch_id"] for r in spark.read.parquet(self.commits_path).select("batch_id").collect()}

    def seen_index(self, spark: SparkSession) -> DataFrame | None:
        """Lowest committed batch holding each stored record text, keyed by the text's SHA-256.

        The first occurrence of every valid text is kept, so the stored lines
        of committed batches index every text seen before; a run checks its
        pending files against this one-column index instead of re-reading
        every file ever delivered.
        """
        if not path_exists(spark, self.lines_path) or not path_exists(spark, self.commits_path):
            return None
        committed = spark.read.parquet(self.commits_path).select("batch_id").distinct()
        stored = spark.read.schema("record_sha string, batch_id bigint").parquet(self.lines_path)
        return (
            stored.join(committed, "batch_id", "left_semi")
            .groupBy("record_sha")
            .agg(F.min("batch_id").alias("seen_batch"))
        )

    def run(self, feed: DataFrame, max_groups: int | None = None) -> list[int]:
        """Ingest every pending batch; returns the batch ids committed by this run."""
        spark = feed.sparkSession
        done = self.committed(spark)
        pending = sorted(
            r["batch_id"] for r in feed.select("batch_id").distinct().collect() if r["batch_id"] not in done
        )
        if not pending:
            return []
        pending_ids = spark.createDataFrame([(int(b),) for b in pending], "batch_id bigint")
        records = feed_records(feed.join(pending_ids, "batch_id", "left_semi")).withColumn(
            "record_sha", F.sha2(F.col("record"), 256)
        )
        seen = self.seen_index(spark)
        if seen is not None:
            earlier = F.coalesce(F.col("seen_batch") < F.col("batch_id"), F.lit(False))
            records = (
                records.join(seen, "record_sha", "left")
                .withColumn("resent", F.when(F.col("kind") == "valid", F.col("resent") | earlier))
                .drop("seen_batch")
            )
        records = materialize(records)
        committed_now: list[int] = []
        groups = [pending[i : i + self.group_size] for i in range(0, len(pending), self.group_size)]
        for n, group in enumerate(groups):
            if max_groups is not None and n >= max_groups:
                break
            chosen = records.filter(F.col("batch_id").isin(group))
            kept = chosen.filter((F.col("kind") == "valid") & ~F.col("resent")).select(*KEPT_COLUMNS, "record_sha")
            rejects = chosen.filter(F.col("kind") == "rejected").select("batch_id", "line_no", "record", "reason")
            for df, path in ((kept, self.lines_path), (rejects, self.rejects_path)):
                df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                    "batch_id"
                ).parquet(path)
            spark.createDataFrame([(int(b),) for b in group], "batch_id bigint").write.mode("append").parquet(
                self.commits_path
            )
            committed_now += group
        return committed_now

    def lines(self, spark: SparkSession) -> DataFrame:
        """The line store: kept lines of all committed batches."""
        none = feed_lines(spark.createDataFrame([], RAW_FEED))
        if not path_exists(spark, self.commits_path):
            return none
        committed = spark.read.parquet(self.commits_path).select("batch_id").distinct()
        stored = spark.read.schema(none.schema).parquet(self.lines_path)
        return stored.join(committed, "batch_id", "left_semi").select(*KEPT_COLUMNS)

    def rejects(self, spark: SparkSession) -> DataFrame:
        """The quarantine of rejected records of committed batches."""
        schema = "batch_id bigint, line_no bigint, record string, reason string"
        if not path_exists(spark, self.commits_path):
            return spark.createDataFrame([], schema)
        committed = spark.read.parquet(self.commits_path).select("batch_id").distinct()
        stored = spark.read.schema(schema).parquet(self.rejects_path)
        return stored.join(committed, "batch_id", "left_semi").select(
            "batch_id", "line_no", "record", "reason"
        )
