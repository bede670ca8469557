"""Reading raw lines: explicit schema, CSV input, and failure on missing or unreadable input."""

from __future__ import annotations

import os

import pytest
from compare import data_dir
from helpers import raw_lines
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tillscope.plans import batch
from tillscope.plans.refresh import Refresh
from tillscope.session import scratch_path
from tillscope.sources.invoice_lines import WORKBOOK_COLUMNS, load_transactions, loaded_lines, read_invoice_lines, rename_columns


def test_missing_input_fails(spark):
    missing = os.path.join(scratch_path(spark, "nothing-here"), "invoice_lines.parquet")
    with pytest.raises(AnalysisException):
        read_invoice_lines(spark, missing)
    with pytest.raises(AnalysisException):
        Refresh(spark, os.path.dirname(missing), scratch_path(spark, "refresh-missing")).run()


def test_unreadable_input_fails(spark):
    folder = scratch_path(spark, "not-parquet")
    spark.createDataFrame([("just text",)], "value string").write.text(folder)
    with pytest.raises(Exception):
        loaded_lines(spark, folder).collect()


def test_csv_input_reads_like_parquet(spark):
    # Made-up lines for the test, with a quoted comma, a trailing space and a missing customer.
    rows = [
        {"description": 'MUG, "big"', "country": "France "},
        {"customer_id": None, "invoice_date": "n/a"},
        {"unit_price": 2.5, "quantity": -3},
    ]
    raw = raw_lines(spark, rows)
    folder = scratch_path(spark, "csv-lines")
    raw.write.option("header", True).option("escape", '"').option("ignoreTrailingWhiteSpace", False).option(
        "ignoreLeadingWhiteSpace", False
    ).csv(folder)
    back = load_transactions(read_invoice_lines(spark, folder, "csv"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, load_transactions(raw).collect()), key=repr)


def test_load_keeps_every_row(spark):
    tables = data_dir("sf0.001")
    raw = spark.read.parquet(os.path.join(tables, "invoice_lines.parquet"))
    assert batch.load_transactions(spark, tables).count() == raw.count()


def test_other_column_names(spark):
    """A made-up extract with its own names and column order."""
    path = scratch_path(spark, "named")
    names = {"Invoice": "invoice_no", "StockCode": "stock_code", "Description": "description", "Quantity": "quantity",
             "InvoiceDate": "invoice_date", "Price": "unit_price", "Customer ID": "customer_id", "Country": "country"}
    row = {"Country": "France", "Invoice": "536365", "StockCode": "10001", "Description": 'MUG, "big"', "Quantity": "6",
           "InvoiceDate": "2023-01-03 10:00:00", "Price": "2.55", "Customer ID": "17850.0"}
    spark.createDataFrame([tuple(row.values())], list(row)).write.option("header", True).option("escape", '"').csv(path)
    line = load_transactions(read_invoice_lines(spark, path, "csv", names)).first()
    assert (line["invoice_no"], line["description"], line["quantity"], line["unit_price"]) == ("536365", 'MUG, "big"', 6, 2.55)
    assert (line["customer_id"], line["country"], line["ingest_ts"]) == (17850, "France", None)
    with pytest.raises(ValueError):
        read_invoice_lines(spark, path, "csv", {"Invoice": "invoice_no"})


def test_workbook_columns_in_any_order(spark):
    """Made-up rows under the workbook's names, beside columns of its own."""
    raw = raw_lines(spark, [{}, {}, {"invoice_no": None, "customer_id": None, "unit_price": float("nan")}])
    theirs = {ours: name for name, ours in WORKBOOK_COLUMNS.items()}
    named = [F.col(c).alias(theirs.get(c, c)) for c in sorted(raw.columns)]
    extract = raw.select(F.lit(7).alias("Remark"), *named, F.lit(8).alias("remark"))
    loaded, expected = load_transactions(rename_columns(extract)), load_transactions(raw)
    assert loaded.schema == expected.schema
    assert sorted(map(str, loaded.collect())) == sorted(map(str, expected.collect()))
    with pytest.raises(ValueError, match="CustomerID"):
        rename_columns(extract.drop("CustomerID"))
    with pytest.raises(ValueError, match="CustomerID"):
        rename_columns(extract.withColumnRenamed("CustomerID", "customer_id"))
    with pytest.raises(ValueError, match="more than one"):
        rename_columns(extract.withColumn("customer_id", F.lit(1.0)))
