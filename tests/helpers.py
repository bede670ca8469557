"""Builders of small hand-made input tables for the tests."""

from __future__ import annotations

import datetime as dt

from tillscope.schema import RAW_INVOICE_LINES

RAW_DEFAULTS = {
    "invoice_no": "100",
    "stock_code": "10001",
    "description": "ITEM",
    "quantity": 1,
    "invoice_date": "2011-01-01 10:00:00",
    "unit_price": 1.0,
    "customer_id": 1.0,
    "country": "A",
    "ingest_ts": dt.datetime(2011, 1, 2, 0, 0),
}


def raw_lines(spark, rows):
    """Raw invoice lines built from dicts; missing columns take RAW_DEFAULTS."""
    cols = [f.name for f in RAW_INVOICE_LINES.fields]
    data = [tuple({**RAW_DEFAULTS, **r}[c] for c in cols) for r in rows]
    return spark.createDataFrame(data, RAW_INVOICE_LINES)
