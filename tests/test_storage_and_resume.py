"""Stage-table round trips, feed ingestion restarts and the resumable refresh."""

from __future__ import annotations

import datetime as dt
import uuid

from compare import data_dir
from pyspark.sql import functions as F

from tillscope.plans import inputs
from tillscope.plans.refresh import Refresh
from tillscope.session import scratch_path
from tillscope.sources import feed as feed_ops
from tillscope.sources.stage_tables import is_complete, read_stage_table, write_stage_table


def same(a, b):
    """Equal as multisets of rows."""
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stage_table_round_trips(spark):
    clean = inputs.clean_lines(spark, data_dir("sf0.001"))
    for fmt in ("parquet", "csv"):
        path = scratch_path(spark, f"roundtrip-{fmt}")
        written = write_stage_table(clean, path, fmt)
        assert same(written, clean)
        few = clean.filter(F.col("customer_id") == clean.first()["customer_id"])
        again = write_stage_table(few, path, fmt)
        assert is_complete(spark, path)
        assert same(again, few) and same(read_stage_table(spark, path, clean.schema, fmt), few)


def test_readers_keep_a_table_while_it_is_replaced(spark):
    path = scratch_path(spark, "replaced")
    before = write_stage_table(spark.range(3), path)
    spark.range(9).write.parquet(f"{path}/version-000000002-unfinished")
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/version-000000002-unfinished/_SUCCESS")
    hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop, False)
    assert read_stage_table(spark, path).count() == 3
    assert write_stage_table(spark.range(5), path).count() == read_stage_table(spark, path).count() == 5
    assert before.count() == 3


def test_missing_stage_table_fails(spark):
    missing = scratch_path(spark, "absent")
    try:
        read_stage_table(spark, missing)
    except FileNotFoundError:
        return
    raise AssertionError("reading a missing table must fail")


# Made-up feed files for the test: a header with a byte-order mark, a quoted description,
# a re-sent record, a truncated record and a second delivery of the first file.
FEED_ROWS = [
    (1, 1, "﻿invoice_no,stock_code,description,quantity,invoice_date,unit_price,customer_id,country"),
    (1, 2, '9000001,10001,"MUG, ""big""",2,2024-01-01 10:00:00,1.50,13000.0,France'),
    (1, 3, "9000001,10002,PLATE,1,2024-01-01 10:00:00,2.00,,France"),
    (1, 4, ""),
    (2, 1, "invoice_no,stock_code,description,quantity,invoice_date,unit_price,customer_id,country"),
    (2, 2, "9000001,10002,PLATE,1,2024-01-01 10:00:00,2.00,,France"),
    (2, 3, "9000002,10003,BOWL,1O,2024-01-02 10:00:00,2.00,13001.0,France"),
    (2, 4, "9000003,10004,JUG,3,2024-01-02 10:00:00,4.00,13001.0"),
    (3, 1, "9000004,10005,CUP,3,2024-02-30 10:00:00,£1.25,13001.0,Spain"),
    (3, 2, "9000005,10006,CUP,-3,2024-01-03 10:00:00,1.25,13002.5,Spain"),
    (3, 3, "9000006,10007,CUP,3,2024-02-30 10:00:00,1.25,13003.0,Spain"),
    (3, 4, ",10008,,2,2024-01-03 10:00:00,1.00,13003.0,"),
]


def feed_frame(spark):
    first = dt.datetime(2024, 1, 2)
    rows = [(b, n, r, first + dt.timedelta(days=b)) for b, n, r in FEED_ROWS]
    rows += [(1, n, r, first + dt.timedelta(days=5)) for b, n, r in FEED_ROWS if b == 1]
    return spark.createDataFrame(rows, "batch_id bigint, line_no bigint, record string, received_at timestamp_ntz")


def test_feed_rules(spark):
    feed = feed_frame(spark)
    kept = {(r["batch_id"], r["line_no"]): r for r in feed_ops.feed_lines(feed).collect()}
    assert set(kept) == {(1, 2), (1, 3), (3, 3), (3, 4)}
    assert (kept[(3, 4)]["invoice_no"], kept[(3, 4)]["description"], kept[(3, 4)]["country"]) == (None, None, None)
    assert kept[(1, 2)]["description"] == 'MUG, "big"' and kept[(1, 3)]["customer_id"] is None
    assert kept[(3, 3)]["invoice_ts"] is None
    reasons = {(r["batch_id"], r["line_no"]): r["reason"] for r in feed_ops.feed_rejects(feed).collect()}
    assert reasons == {(2, 3): "quantity", (2, 4): "field_count", (3, 1): "unit_price", (3, 2): "customer_id"}
    summary = {r["batch_id"]: r for r in feed_ops.feed_batch_summary(feed).collect()}
    assert (summary[1]["deliveries"], summary[1]["records"], summary[1]["headers"], summary[1]["blanks"]) == (2, 4, 1, 1)
    assert (summary[2]["resent"], summary[2]["kept"], summary[2]["rejected"]) == (1, 0, 2)


def test_feed_ingest_resumes_without_duplicates(spark):
    feed = feed_frame(spark)
    store = feed_ops.FeedIngest(scratch_path(spark, "feed-resume"), group_size=1)
    assert store.run(feed, max_groups=1) == [1]
    assert store.run(feed.filter("batch_id <= 2")) == [2]
    assert store.run(feed) == [3]
    assert store.run(feed) == []
    assert same(store.lines(spark), feed_ops.feed_lines(feed))
    assert store.rejects(spark).count() == 4


def test_feed_without_rows_or_rejects(spark):
    feed = feed_frame(spark)
    store = feed_ops.FeedIngest(scratch_path(spark, "feed-empty"))
    assert store.run(feed.limit(0)) == [] and store.lines(spark).count() == store.rejects(spark).count() == 0
    store.run(feed.filter("batch_id = 1"))
    assert store.lines(spark).count() == 2 and store.rejects(spark).count() == 0


def test_customer_numbers_must_be_whole(spark):
    texts = ["13000", "13000.", "13000.00", "13000.00000000001", "1" * 29, "1e4", ""]
    rows = [(1, n, f"9,10001,MUG,1,2024-01-03 10:00:00,1.00,{t},Spain", dt.datetime(2024, 1, 4)) for n, t in enumerate(texts)]
    feed = spark.createDataFrame(rows, "batch_id bigint, line_no bigint, record string, received_at timestamp_ntz")
    kept = {r["line_no"]: r["customer_id"] for r in feed_ops.feed_lines(feed).collect()}
    assert kept == {0: 13000, 1: 13000, 2: 13000, 6: None}
