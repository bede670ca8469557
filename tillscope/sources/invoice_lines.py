"""Reading raw invoice lines and typing them.

The raw extract keeps invoice times as text, prices as doubles that may be NaN
and customer numbers written as floats. ``load_transactions`` turns it into
typed columns without dropping or altering any row's text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions.timestamps import parse_invoice_time
from tillscope.schema import RAW_INVOICE_LINES

# Column names of the original retail workbook, with ours.
WORKBOOK_COLUMNS = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}


def read_invoice_lines(
    spark: SparkSession, path: str, fmt: str = "parquet", columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Read raw invoice lines with their explicit schema.

    ``fmt`` is ``parquet`` or ``csv`` (headed, comma separated). A missing or
    unreadable input fails when the plan is built or first run.

    ``columns`` is for extracts that name their columns otherwise, such as
    ``{"Invoice": "invoice_no", "Price": "unit_price"}``. Columns are then found
    by name, in any order; only the load time may be missing, and is null.
    """
    if columns is not None:
        return rename_columns(spark.read.option("header", True).option("escape", '"').format(fmt).load(path), columns)
    reader = spark.read.schema(RAW_INVOICE_LINES)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return reader.option("header", True).option("mode", "FAILFAST").option("escape", '"').csv(path)
    raise ValueError(f"unsupported format: {fmt}")


def rename_columns(extract: DataFrame, columns: Mapping[str, str] = WORKBOOK_COLUMNS) -> DataFrame:
    """The columns of raw invoice lines, taken from an extract by their names there, in any order.

    Columns outside the mapping keep their names; those that raw lines don't have
    are left out. Fails if the extract lacks a mapped column, if two columns would
    get the same name, or if a column other than the load time has no source.
    """
    absent = [name for name in columns if name not in extract.columns]
    if absent:
        raise ValueError(f"the extract has no column {', '.join(absent)}")
    names = [columns.get(name, name) for name in extract.columns]
    wanted = [f.name for f in RAW_INVOICE_LINES]
    twice = [name for name in wanted if names.count(name) > 1]
    if twice:
        raise ValueError(f"more than one column for {', '.join(twice)}")
    missing = [name for name in wanted if name not in names]
    if set(missing) - {"ingest_ts"}:
        raise ValueError(f"no columns for {', '.join(missing)}")
    found = extract.toDF(*[name if name in wanted else f"other_{i}" for i, name in enumerate(names)])
    value = lambda name: F.lit(None) if name in missing else F.col(name)
    return found.select(*[value(f.name).cast(f.dataType).alias(f.name) for f in RAW_INVOICE_LINES])


def load_transactions(raw: DataFrame) -> DataFrame:
    """Typed invoice lines: one row per raw row, repeated rows kept.

    ``invoice_ts`` is the invoice time parsed strictly (null when the text is
    not a real ``yyyy-MM-dd HH:mm:ss`` time); a NaN price becomes null; the
    float customer number becomes a whole number. Text columns are unchanged.
    """
    price = F.col("unit_price")
    return raw.select(
        "invoice_no",
        "stock_code",
        "description",
        "quantity",
        parse_invoice_time(F.col("invoice_date")).alias("invoice_ts"),
        F.when(~F.isnan(price), price).alias("unit_price"),
        F.col("customer_id").try_cast("bigint").alias("customer_id"),
        "country",
        F.col("ingest_ts").cast("timestamp_ntz").alias("ingest_ts"),
    )


def loaded_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read and type invoice lines in one step."""
    return load_transactions(read_invoice_lines(spark, path, fmt))
