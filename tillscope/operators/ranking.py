"""Exact global ranks and order statistics without a single-task sort.

A window with an ``orderBy`` but no ``partitionBy`` runs in one task, and
Spark's exact ``percentile`` gathers every value into one buffer. Both break
at scale. Instead:

1. range-partition the rows on the ordering keys (Spark samples the keys to
   pick balanced boundaries) and sort each partition;
2. number rows inside each partition with ``monotonically_increasing_id``,
   whose low 33 bits are the row's position in its partition;
3. count rows per partition, take running sums over that table (one row per
   partition, so its size is bounded by the partition count) and broadcast
   those offsets back.

The ordering keys must form a total order (add a unique tie-break column) so
that the numbering is deterministic and a recomputed partition gets the same
numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.session import materialize

_LOCAL_BITS = 33


def with_row_index(
    df: DataFrame, order_cols: Sequence[str], index_col: str = "row_index", partitions: int | None = None
) -> DataFrame:
    """Add the 0-based position of each row in the order of ``order_cols``."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = df.columns
    ordered = (
        df.repartitionByRange(n_parts, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .select(
            *columns,
            F.shiftright("_mid", _LOCAL_BITS).alias("_part"),
            F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1).alias("_local"),
        )
    )
    ordered = materialize(ordered)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ordered.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    )
    return ordered.join(F.broadcast(offsets), "_part").select(
        *columns, (F.col("_offset") + F.col("_local")).alias(index_col)
    )


def quantile_positions(n: int, bins: int = 5) -> list[int]:
    """Zero-based positions ``floor(j(n-1)/bins)`` of the inner quantile edges."""
    if n <= 0:
        return []
    return [(j * (n - 1)) // bins for j in range(1, bins)]


def values_at_positions(
    df: DataFrame, value_col: str, tiebreak_col: str, positions: Sequence[int]
) -> list[float]:
    """Values at the given 0-based positions of ``value_col`` sorted ascending.

    Returns one value per requested position, in the order requested; only
    those few values reach the driver.
    """
    if not positions:
        return []
    indexed = with_row_index(df.select(value_col, tiebreak_col), [value_col, tiebreak_col], "_pos")
    wanted = sorted(set(positions))
    found = {
        row["_pos"]: row[value_col]
        for row in indexed.filter(F.col("_pos").isin(wanted)).select("_pos", value_col).collect()
    }
    return [found[p] for p in positions]


def values_at_positions_by_histogram(df: DataFrame, value_col: str, positions: Sequence[int]) -> list:
    """Values at 0-based sorted positions for a column with few distinct values.

    Counts rows per distinct value and takes running totals over that small
    table (its size is the number of distinct values, e.g. calendar days for
    a day count), so no row-level sort is needed. Only the requested values
    reach the driver.
    """
    if not positions:
        return []
    hist = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_n"))
    through = Window.orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    ranged = hist.select(value_col, (F.sum("_n").over(through) - F.col("_n")).alias("_lo"), F.sum("_n").over(through).alias("_hi"))
    wanted = sorted(set(positions))
    hit = F.lit(False)
    for p in wanted:
        hit = hit | ((F.col("_lo") <= p) & (F.lit(p) < F.col("_hi")))
    rows = ranged.filter(hit).select(value_col, "_lo", "_hi").collect()
    found = {}
    for p in wanted:
        for r in rows:
            if r["_lo"] <= p < r["_hi"]:
                found[p] = r[value_col]
    return [found[p] for p in positions]
