"""Money expressions.

Line totals are doubles, but sums of doubles depend on the order in which a
distributed aggregate adds them, so two customers with the same spend can end
up a few units in the last place apart, and a rerun after a lost executor can
give a slightly different figure. Sums therefore run over an exact decimal
image of each value and are turned back into doubles at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal image used for money sums: 28 integer digits, 10 decimals.
MONEY_DECIMAL = "decimal(38,10)"


def exact(value: Column) -> Column:
    """Decimal image of a money value, for summing."""
    return value.cast(MONEY_DECIMAL)


def money_sum(value: Column) -> Column:
    """Order-independent sum of a money column, as a double."""
    return F.sum(exact(value)).cast("double")


def money_sum_exact(value: Column) -> Column:
    """Order-independent sum kept as a decimal, for sums of partial sums."""
    return F.sum(exact(value))


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Quantity times unit price, as a double."""
    return (quantity * unit_price).cast("double")
