"""Streaming jobs: final state equals the batch result, across a stop and restart."""

from __future__ import annotations

import datetime as dt
import time

from helpers import raw_lines

from tillscope.operators import cleaning, cohorts, rfm
from tillscope.session import scratch_path
from tillscope.sources.invoice_lines import load_transactions
from tillscope.streaming import jobs


def arrivals():
    """Lines in three arrival files; the last file holds a late line with an earlier invoice time."""
    first, second, third = [], [], []
    for c in range(12):
        first.append({"customer_id": float(c), "invoice_no": f"a{c}", "invoice_date": "2011-02-10 10:00:00", "country": "A", "ingest_ts": dt.datetime(2011, 2, 11)})
    for c in range(9):
        second.append({"customer_id": float(c), "invoice_no": f"b{c}", "invoice_date": "2011-03-10 10:00:00", "country": "B", "ingest_ts": dt.datetime(2011, 3, 11)})
    second.append({"customer_id": 1.0, "invoice_no": "a1", "invoice_date": "2011-02-10 10:00:00", "country": "A", "ingest_ts": dt.datetime(2011, 3, 11)})
    third.append({"customer_id": 5.0, "invoice_no": "late", "invoice_date": "2011-01-05 10:00:00", "country": "B", "ingest_ts": dt.datetime(2011, 4, 1)})
    third.append({"customer_id": 7.0, "invoice_no": None, "invoice_date": None, "country": None, "ingest_ts": dt.datetime(2011, 4, 1)})
    return [first, second, third]


def land(spark, landing, rows, i):
    raw_lines(spark, rows).coalesce(1).write.parquet(f"{landing}/chunk={i:04d}")


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_streams_restart_and_match_batch(spark):
    files = arrivals()
    run = scratch_path(spark, "stream-test")
    landing = f"{run}/landing"
    cleaner = jobs.StreamingCleaner(f"{run}/clean")
    keyed = {
        "monthly": jobs.monthly_revenue_job(),
        "rfm": jobs.customer_invoices_job(),
        "cohorts": jobs.customer_months_job(),
    }
    land(spark, landing, files[0], 0)
    cleaner.run(jobs.line_stream(spark, landing))
    for name, job in keyed.items():
        job.run(jobs.line_stream(spark, landing), f"{run}/{name}")
        assert job.compact(spark, f"{run}/{name}") is not None
    land(spark, landing, files[1], 1)
    land(spark, landing, files[2], 2)
    cleaner.run(jobs.line_stream(spark, landing))
    for name, job in keyed.items():
        job.run(jobs.line_stream(spark, landing), f"{run}/{name}")
    cleaner.run(jobs.line_stream(spark, landing))

    settings = spark.read.text(f"{run}/rfm/checkpoint/offsets")
    assert settings.filter(settings.value.contains(jobs.DISK_STATE_STORE)).count() > 0
    assert spark.conf.get(jobs.STATE_STORE_SETTING, None) is None

    everything = files[0] + files[1] + files[2]
    batch_clean = cleaning.clean_transactions(load_transactions(raw_lines(spark, everything)))
    assert rows_of(cleaner.transactions(spark)) == rows_of(batch_clean)
    published = cleaner.publish(spark, f"{run}/transactions")
    assert rows_of(published) == rows_of(batch_clean)
    assert rows_of(jobs.monthly_revenue_from_state(keyed["monthly"].state(spark, f"{run}/monthly"))) == rows_of(
        cohorts.monthly_revenue(batch_clean)
    )
    assert rows_of(jobs.customer_rfm_from_state(keyed["rfm"].state(spark, f"{run}/rfm"))) == rows_of(
        rfm.rfm_metrics(batch_clean)
    )
    assert rows_of(jobs.cohort_counts_from_state(keyed["cohorts"].state(spark, f"{run}/cohorts"))) == rows_of(
        cohorts.cohort_counts(batch_clean)
    )


def test_watermark_drops_lines_for_closed_hours(spark):
    run = scratch_path(spark, "stream-hourly-test")
    landing = f"{run}/landing"
    files = [
        [{"invoice_no": "1", "invoice_date": "2011-01-01 10:15:00", "ingest_ts": dt.datetime(2011, 1, 1, 11)}],
        [{"invoice_no": "2", "invoice_date": "2011-01-06 10:15:00", "ingest_ts": dt.datetime(2011, 1, 6, 11)}],
        [{"invoice_no": "3", "invoice_date": "2011-01-06 11:15:00", "ingest_ts": dt.datetime(2011, 1, 6, 12)}],
        [{"invoice_no": "4", "invoice_date": "2011-01-01 10:30:00", "ingest_ts": dt.datetime(2011, 1, 7)}],
        [{"invoice_no": "5", "invoice_date": "2011-01-12 10:30:00", "ingest_ts": dt.datetime(2011, 1, 12, 11)}],
    ]
    for i, rows in enumerate(files):
        land(spark, landing, rows, i)
        time.sleep(1.1)
    jobs.hourly_revenue_watermarked(jobs.line_stream(spark, landing, files_per_trigger=1), f"{run}/out")
    rows = jobs.hourly_windows(spark, f"{run}/out").collect()
    starts = [r["window_start"] for r in rows]
    assert len(starts) == len(set(starts))
    got = {r["window_start"]: r["lines"] for r in rows}
    assert got[dt.datetime(2011, 1, 1, 10)] == 1
    assert got[dt.datetime(2011, 1, 6, 10)] == 1
    states = spark.read.format("state-metadata").load(f"{run}/out/checkpoint").first()
    assert states["numPartitions"] == jobs.HOURLY_STATE_PARTITIONS < int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_continuous_run_picks_up_new_files(spark):
    files = arrivals()
    run = scratch_path(spark, "stream-continuous")
    landing = f"{run}/landing"
    land(spark, landing, files[0], 0)
    job = jobs.customer_months_job()
    query = job.run(jobs.line_stream(spark, landing), f"{run}/state", every="1 second")
    try:
        query.processAllAvailable()
        land(spark, landing, files[1] + files[2], 1)
        query.processAllAvailable()
    finally:
        query.stop()
    batch_clean = cleaning.clean_transactions(load_transactions(raw_lines(spark, files[0] + files[1] + files[2])))
    assert rows_of(jobs.cohort_counts_from_state(job.state(spark, f"{run}/state"))) == rows_of(
        cohorts.cohort_counts(batch_clean)
    )
