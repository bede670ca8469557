"""Scores kept up with the feed against scoring all lines at once."""

from __future__ import annotations

from compare import data_dir
from pyspark.sql import functions as F

from tillscope.operators.cleaning import clean_transactions
from tillscope.operators.rfm import rfm_table
from tillscope.plans import feed, inputs, rescore
from tillscope.schema import LOADED_COLUMNS, SCORED_RFM_COLUMNS
from tillscope.session import scratch_path


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_equals_scoring_all_lines_and_reads_each_file_once(spark, monkeypatch):
    tables, store = data_dir("odd"), scratch_path(spark, "rescore-test")
    files = inputs.feed(spark, tables)
    first_files = files.filter(F.col("batch_id") <= files.agg(F.min("batch_id")).first()[0])
    with monkeypatch.context() as patched:
        patched.setattr(inputs, "feed", lambda *_: first_files)
        early = rescore.rescore_after_feed(spark, tables, store)
        early_rows = early.count()
    found = rescore.rescore_after_feed(spark, tables, store)

    loaded, sent = inputs.loaded_lines(spark, tables), feed.ingest_feed_batches(spark, tables)
    filled = [F.col(c) if c in sent.columns else F.lit(None).cast(loaded.schema[c].dataType).alias(c) for c in LOADED_COLUMNS]
    assert same(found.select(*SCORED_RFM_COLUMNS), rfm_table(clean_transactions(loaded.unionByName(sent.select(*filled)))))
    before = {r["customer_id"]: r["rfm_score"] for r in rfm_table(clean_transactions(loaded)).collect()}
    assert {r["customer_id"]: r["previous_rfm_score"] for r in found.collect()} == {r["customer_id"]: before.get(r["customer_id"]) for r in found.collect()}
    assert early_rows > 0 and not same(early, found)

    summed = []
    monkeypatch.setattr(rescore, "load_totals", lambda lines: summed.append(lines))
    assert same(rescore.rescore_after_feed(spark, tables, store), found) and not summed
