"""Steps over the line table that must not sort it or leave a file to one task."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from collections import Counter

import pyarrow as pa

from tillscope.operators import baskets, churn, rfm
from tillscope.operators.cleaning import duplicate_lines
from tillscope.plans import steps
from tillscope.schema import RAW_INVOICE_LINES
from tillscope.sources import stage_tables


def _lines(spark, n: int = 40):
    at = dt.datetime(2024, 1, 1)
    rows = [(f"{i % 20}", "A", "mug", 1, "2024-01-01 10:00:00", 2.0, float(i % 5), "France", at + dt.timedelta(i)) for i in range(n)]
    names = ["invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price", "customer_id", "country", "ingest_ts"]
    assert set(names) == set(RAW_INVOICE_LINES.fieldNames())
    return spark.createDataFrame([tuple(dict(zip(names, row))[c] for c in RAW_INVOICE_LINES.fieldNames()) for row in rows], RAW_INVOICE_LINES)


def _plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as text:
        df.explain()
    return text.getvalue()


def test_many_repeated_lines_are_found_without_sorting(spark):
    found = duplicate_lines(_lines(spark), broadcast_limit=0)
    assert "SortMergeJoin" not in _plan(found)
    assert {(r["invoice_no"], r["copies"], r["loads"]) for r in found.collect()} == {(f"{i}", 2, 2) for i in range(20)}


def test_cohorts_of_many_customers_are_assigned_without_sorting(spark, tmp_path):
    _lines(spark).write.parquet(str(tmp_path / "invoice_lines.parquet"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = steps.cohort_assignment(spark, str(tmp_path))
        assert found.count() == 40
        assert "ShuffledHashJoin" in _plan(found)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_csv_tables_are_cut_into_files_of_bounded_length(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stage_tables, "CSV_FILE_ROWS", 10)
    written = stage_tables.write_stage_table(spark.range(0, 95, 1, 1), str(tmp_path / "numbers"), "csv")
    assert len(written.inputFiles()) == 10
    assert sorted(r["id"] for r in written.collect()) == list(range(95))


def test_pairs_of_products_are_counted_before_they_are_passed_on(monkeypatch):
    # Made-up invoices, sorted as a task gets them: they go on over batches and repeat products.
    invoices = {f"i{n:02d}": sorted({(n * k) % 7 for k in range(1, 5)}) for n in range(40)}
    lines = [(name, product) for name, products in invoices.items() for product in products for _ in range(1 + product % 2)]
    batches = lambda: (
        pa.record_batch({"invoice_no": [name for name, _ in part], "product": pa.array([p for _, p in part], pa.int32())})
        for part in (lines[i:i + 3] for i in range(0, len(lines), 3))
    )
    expected = Counter((a << 32) + b for products in invoices.values() for a in products for b in products if a <= b)
    expected[baskets.ANY_PAIR] = len(invoices)
    rows = [(r["pair"], r["invoices"]) for b in baskets._counted_pairs(batches()) for r in b.to_pylist()]
    assert len(rows) == len(expected) and dict(rows) == expected
    monkeypatch.setattr(baskets, "PAIRS_AT_ONCE", 4)
    monkeypatch.setattr(baskets, "PAIRS_HELD", 5)
    summed = Counter()
    for batch in baskets._counted_pairs(batches()):
        summed.update({r["pair"]: r["invoices"] for r in batch.to_pylist()})
    assert summed == expected


def test_purchase_stats_need_no_money_per_product(spark):
    at = dt.datetime(2024, 1, 1)
    # Made-up lines: a missing invoice number, a missing product and repeated products.
    rows = [(1, "a", "X", 0.1), (1, "a", "Y", 0.2), (1, None, "X", 0.7), (2, None, None, 3.0), (2, "b", "Z", 4.5), (2, "b", "Z", 4.5)]
    clean = spark.createDataFrame(
        [(*row, at) for row in rows], "customer_id bigint, invoice_no string, stock_code string, total_price double, invoice_ts timestamp_ntz"
    )
    found = churn.purchase_stats_of_totals(rfm.customer_totals_with_lines(clean), clean)
    assert sorted(found.collect()) == sorted(churn.purchase_stats(clean).collect()) and found.count() == 2
