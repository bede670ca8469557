"""Column expressions for invoice times.

Invoice times are zone-less (``timestamp_ntz``). All expressions here are
built-in Spark functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted text layout: yyyy-MM-dd HH:mm:ss with a single space.
INVOICE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_invoice_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text into ``timestamp_ntz``.

    Any other layout, blank or junk text, and impossible calendar values
    (February 30, month 13, hour 24) give null instead of failing the job.
    The layout is checked exactly first because Spark's cast alone also
    accepts shorter fields, a ``T`` separator and surrounding spaces.
    """
    return F.when(text.rlike(INVOICE_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down.

    ``datediff`` counts calendar midnights instead, which can be one higher.
    """
    return F.timestamp_diff("DAY", start, end)


def month_start(ts: Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(ts, "month")


def month_text(month: Column) -> Column:
    """A month as ``yyyy-MM`` text."""
    return F.date_format(month, "yyyy-MM")


def months_apart(first_month: Column, later_month: Column) -> Column:
    """Calendar months between two months by year and month fields."""
    return (
        (F.year(later_month) - F.year(first_month)) * 12 + (F.month(later_month) - F.month(first_month))
    ).cast("int")
