"""Explicit schemas of the input tables and the stage tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Raw invoice lines as delivered (invoice_lines).
RAW_INVOICE_LINES = StructType(
    [
        StructField("invoice_no", StringType()),
        StructField("stock_code", StringType()),
        StructField("description", StringType()),
        StructField("quantity", LongType()),
        StructField("invoice_date", StringType()),
        StructField("unit_price", DoubleType()),
        StructField("customer_id", DoubleType()),
        StructField("country", StringType()),
        StructField("ingest_ts", TimestampNTZType()),
    ]
)

# Raw CSV feed lines (invoice_feed).
RAW_FEED = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("line_no", LongType()),
        StructField("record", StringType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

# Frozen segment models (segment_centroids).
SEGMENT_CENTROIDS = StructType(
    [
        StructField("centroid_id", LongType()),
        StructField("model_id", StringType()),
        StructField("frozen_at", TimestampNTZType()),
        StructField("cluster", IntegerType()),
        StructField("segment", StringType()),
        StructField("recency_mean", DoubleType()),
        StructField("frequency_mean", DoubleType()),
        StructField("monetary_mean", DoubleType()),
        StructField("recency_std", DoubleType()),
        StructField("frequency_std", DoubleType()),
        StructField("monetary_std", DoubleType()),
        StructField("recency_center", DoubleType()),
        StructField("frequency_center", DoubleType()),
        StructField("monetary_center", DoubleType()),
    ]
)

# Typed invoice lines, the output of loading.
LOADED_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
    "ingest_ts",
]

# Clean lines: loaded columns plus the line total.
TRANSACTION_COLUMNS = LOADED_COLUMNS + ["total_price"]

RFM_COLUMNS = ["customer_id", "recency", "frequency", "monetary"]
SCORED_RFM_COLUMNS = RFM_COLUMNS + ["r_score", "f_score", "m_score", "rfm_score"]

# Features of the churn forest, in model order.
CHURN_FEATURES = [
    "r_score",
    "f_score",
    "m_score",
    "total_transactions",
    "avg_order_value",
    "unique_products",
]
