"""Cleaning invoice lines into transactions, and the reports about it.

Rules, in their fixed order:

1. ``anonymous``: no customer number (guest checkout).
2. ``quantity``: quantity not above zero (returns, write-offs).
3. ``price``: unit price not above zero or missing.
4. ``rare_country``: the line's country has fewer than ``min_lines`` lines
   left after rules 1-3 (country text compared exactly; a null country is
   never rare).

Rare countries are found with one aggregate over the lines. The result has
one row per rare country; it is materialized, its size checked, and it is
broadcast only below ``broadcast_limit`` rows, so the line table itself is
never shuffled by country (the largest country holds most lines).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.money import line_total
from tillscope.schema import LOADED_COLUMNS, TRANSACTION_COLUMNS
from tillscope.session import materialize

RULES = ["anonymous", "quantity", "price", "rare_country"]
MIN_COUNTRY_LINES = 10
BROADCAST_LIMIT = 200_000
# Hashes of repeated lines are 8 bytes each, so that more of them can be broadcast.
HASH_BROADCAST_LIMIT = 2_000_000


def passes_first_rules() -> Column:
    """Filter for lines that pass rules 1-3.

    A plain conjunction, so that a filter drops rows where it is null (unknown
    quantity or price) and Catalyst can push its simple parts to the scan.
    """
    return F.col("customer_id").isNotNull() & (F.col("quantity") > 0) & (F.col("unit_price") > 0)


def drop_anonymous(lines: DataFrame) -> DataFrame:
    """Rule 1: keep lines with a customer number."""
    return lines.filter(F.col("customer_id").isNotNull())


def drop_returns(lines: DataFrame) -> DataFrame:
    """Rule 2: keep lines with a positive quantity; returns are not netted."""
    return lines.filter(F.col("quantity") > 0)


def drop_unpriced(lines: DataFrame) -> DataFrame:
    """Rule 3: keep lines with a positive, known unit price."""
    return lines.filter(F.col("unit_price") > 0)


def country_line_counts(lines: DataFrame) -> DataFrame:
    """Lines per non-null country text (exact comparison)."""
    return lines.filter(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("lines"))


def rare_countries(lines: DataFrame, min_lines: int = MIN_COUNTRY_LINES) -> DataFrame:
    """Countries with fewer than ``min_lines`` of the given lines."""
    return country_line_counts(lines).filter(F.col("lines") < min_lines)


def _checked_small(df: DataFrame, broadcast_limit: int) -> DataFrame:
    """Materialize a small side and hint a broadcast only if its row count is within the limit."""
    small = materialize(df)
    if small.count() <= broadcast_limit:
        return F.broadcast(small)
    return small


def drop_rare_countries(
    lines: DataFrame, min_lines: int = MIN_COUNTRY_LINES, broadcast_limit: int = BROADCAST_LIMIT
) -> DataFrame:
    """Drop lines of countries with fewer than ``min_lines`` lines; null countries stay."""
    rare = _checked_small(rare_countries(lines, min_lines).select("country"), broadcast_limit)
    cols = lines.columns
    return lines.join(rare, on="country", how="left_anti").select(*cols)


def line_totals(lines: DataFrame) -> DataFrame:
    """Add ``total_price`` = quantity x unit price."""
    return lines.withColumn("total_price", line_total(F.col("quantity"), F.col("unit_price")))


def clean_transactions(
    loaded: DataFrame, min_lines: int = MIN_COUNTRY_LINES, broadcast_limit: int = BROADCAST_LIMIT
) -> DataFrame:
    """Clean typed lines into the transactions table; repeated lines stay."""
    kept = loaded.select(*LOADED_COLUMNS).filter(passes_first_rules())
    kept = drop_rare_countries(kept, min_lines, broadcast_limit)
    return line_totals(kept).select(*TRANSACTION_COLUMNS)


def tag_rejections(
    loaded: DataFrame, min_lines: int = MIN_COUNTRY_LINES, broadcast_limit: int = BROADCAST_LIMIT
) -> DataFrame:
    """Every loaded line with ``reason``: its first failing rule, or null when kept."""
    first = loaded.select(*LOADED_COLUMNS)
    rare = _checked_small(
        rare_countries(first.filter(passes_first_rules()), min_lines).select(
            "country", F.lit(True).alias("_rare")
        ),
        broadcast_limit,
    )
    tagged = first.join(rare, on="country", how="left")
    reason = (
        F.when(F.col("customer_id").isNull(), F.lit("anonymous"))
        .when(~F.coalesce(F.col("quantity") > 0, F.lit(False)), F.lit("quantity"))
        .when(~F.coalesce(F.col("unit_price") > 0, F.lit(False)), F.lit("price"))
        .when(F.col("_rare"), F.lit("rare_country"))
    )
    return tagged.select(*LOADED_COLUMNS, reason.alias("reason"))


def rejected_lines(
    loaded: DataFrame, min_lines: int = MIN_COUNTRY_LINES, broadcast_limit: int = BROADCAST_LIMIT
) -> DataFrame:
    """The quarantine: every loaded line that cleaning removes, with its first failing rule."""
    return tag_rejections(loaded, min_lines, broadcast_limit).filter(F.col("reason").isNotNull())


def removal_breakdown(
    loaded: DataFrame, min_lines: int = MIN_COUNTRY_LINES, broadcast_limit: int = BROADCAST_LIMIT
) -> DataFrame:
    """Lines removed by each rule in order, and lines left after it.

    One global aggregate of conditional counts, unpivoted into one row per rule.
    """
    tagged = tag_rejections(loaded, min_lines, broadcast_limit)
    counts = tagged.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in RULES],
    )
    rows = []
    for step, rule in enumerate(RULES, start=1):
        removed_so_far = sum((F.col(r) for r in RULES[:step]), F.lit(0))
        rows.append(
            F.struct(
                F.lit(rule).alias("rule"),
                F.lit(step).alias("step"),
                F.col(rule).alias("removed"),
                (F.col("total") - removed_so_far).alias("remaining"),
            )
        )
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def data_quality_report(
    loaded: DataFrame, min_lines: int = MIN_COUNTRY_LINES, broadcast_limit: int = BROADCAST_LIMIT
) -> DataFrame:
    """One row summarizing cleaning: row counts, time range, customers and countries.

    Kept lines are counted per customer and country first, removed ones
    together, so the two distinct counts copy those few rows and not every line.
    """
    tagged = tag_rejections(loaded, min_lines, broadcast_limit)
    kept = F.col("reason").isNull()
    counted = tagged.groupBy(
        kept.alias("_kept"), *[F.when(kept, F.col(c)).alias(c) for c in ("customer_id", "country")]
    ).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.min(F.when(kept, F.col("invoice_ts"))).alias("_first"),
        F.max(F.when(kept, F.col("invoice_ts"))).alias("_last"),
    )
    return counted.agg(
        F.coalesce(F.sum("_lines"), F.lit(0)).alias("original_rows"),
        F.coalesce(F.sum(F.when(F.col("_kept"), F.col("_lines"))), F.lit(0)).alias("final_rows"),
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("country").alias("countries"),
    ).select(
        "original_rows",
        (F.col("original_rows") - F.col("final_rows")).alias("removed_rows"),
        "final_rows",
        "first_ts",
        "last_ts",
        "customers",
        "countries",
    )


def duplicate_lines(raw: DataFrame, broadcast_limit: int = HASH_BROADCAST_LIMIT) -> DataFrame:
    """Raw lines that occur more than once, ignoring load time.

    Groups on every stored column except ``ingest_ts``; grouping treats nulls
    as equal, and NaN prices are normalized so that they group together too.
    Lines are first counted by an 8-byte hash of these columns. Only those whose
    hash repeats are then grouped with their whole text. Hashes too many to
    broadcast meet the lines in a hash join, which does not sort the lines.
    """
    keys = [
        "invoice_no",
        "stock_code",
        "description",
        "quantity",
        "invoice_date",
        "unit_price",
        "customer_id",
        "country",
    ]
    hashed = raw.withColumn("_hash", F.xxhash64(*keys))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("lines")).filter(F.col("lines") > 1).select("_hash")
    repeated = materialize(repeated)
    repeated = F.broadcast(repeated) if repeated.count() <= broadcast_limit else repeated.hint("shuffle_hash")
    return (
        hashed.join(repeated, "_hash", "left_semi")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("ingest_ts").alias("loads"))
        .filter(F.col("copies") > 1)
    )
