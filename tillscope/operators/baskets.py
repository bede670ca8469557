"""Which products are bought together.

Invoices have many more pairs of products than lines, so pairs are counted where
they arise and never become rows of their own. Products are numbered, a task
pairs the numbers of its invoices in arrays, and only its counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.operators.cleaning import BROADCAST_LIMIT
from tillscope.operators.ranking import with_row_index
from tillscope.session import materialize

# Pairs that a task counts at once, about, and different pairs that it holds before it passes them on.
PAIRS_AT_ONCE = 8_000_000
PAIRS_HELD = 8_000_000
# Stands for any invoice, with any products.
ANY_PAIR = -1


def _invoices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The different products of whole invoices, and where each invoice starts among them.

    Lines come sorted by invoice and product. The last invoice of a batch is kept until the next one, as it may go on there.
    """
    number, kept = None, np.empty(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        invoice, product = batch.column(0), batch.column(1).to_numpy().astype(np.int64)
        starts = np.ones(len(product), bool)
        starts[1:] = pc.not_equal(invoice.slice(1), invoice.slice(0, len(invoice) - 1)).to_numpy(zero_copy_only=False)
        starts[0] = invoice[0].as_py() != number
        product, starts = np.concatenate([kept, product]), np.concatenate([np.arange(len(kept)) == 0, starts])
        different = starts.copy()
        different[1:] |= product[1:] != product[:-1]
        product, starts = product[different], np.flatnonzero(starts[different])
        number, kept = invoice[len(invoice) - 1].as_py(), product[starts[-1]:]
        if len(starts) > 1:
            yield product[:starts[-1]], starts[:-1]
    if len(kept):
        yield kept, np.zeros(1, np.int64)


def _pairs(product: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """Each product of an invoice with itself and each later one, as (first << 32) + later, some millions at a time."""
    ends = np.append(starts[1:], len(product))
    partners = np.repeat(ends, ends - starts) - np.arange(len(product))
    before = np.cumsum(partners) - partners
    start = 0
    while start < len(product):
        end = max(int(np.searchsorted(before, before[start] + PAIRS_AT_ONCE)), start + 1)
        n = partners[start:end]
        # The partners of the product at i stand at i, i + 1 and so on.
        shift = np.arange(start, end) - (before[start:end] - before[start])
        yield np.repeat(product[start:end] << 32, n) + product[np.arange(n.sum()) + np.repeat(shift, n)]
        start = end


def _added(held: np.ndarray, counts: np.ndarray, pairs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The sorted pairs ``held`` and their counts, with those of ``pairs`` added."""
    found, times = np.unique(np.concatenate(pairs), return_counts=True)
    at = np.searchsorted(held, found)
    known = np.append(held, ANY_PAIR)[at] == found
    counts[at[known]] += times[known]
    return np.insert(held, at[~known], found[~known]), np.insert(counts, at[~known], times[~known])


def _counted_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of products with their number of invoices, and the number of all invoices; a pair may come more than once."""
    nothing = np.empty(0, np.int64)
    held, counts, waiting, n_waiting, invoices = nothing, nothing, [], 0, 0
    for product, starts in _invoices(batches):
        invoices += len(starts)
        for pairs in _pairs(product, starts):
            waiting.append(pairs)
            n_waiting += len(pairs)
            if n_waiting >= PAIRS_AT_ONCE:
                held, counts = _added(held, counts, waiting)
                waiting, n_waiting = [], 0
            if len(held) >= PAIRS_HELD:
                yield pa.record_batch({"pair": held, "invoices": counts})
                held, counts = nothing, nothing
    if waiting:
        held, counts = _added(held, counts, waiting)
    yield pa.record_batch({"pair": np.append(held, ANY_PAIR), "invoices": np.append(counts, invoices)})


def products_bought_together(clean: DataFrame) -> DataFrame:
    """Each pair of products that at least one invoice has both of, with its lift.

    ``product_a`` comes before ``product_b`` in code point order. ``lift`` is how
    many times more invoices have both than would by chance; above 1, the two sell
    together. Repeated lines of a product count once per invoice, and lines without
    an invoice number are left out.

    Products are numbered in code point order. An invoice is paired in one task,
    which takes no more pairs than the result has rows.
    """
    lines = clean.filter(F.col("invoice_no").isNotNull()).select("invoice_no", "stock_code")
    products = materialize(with_row_index(lines.select("stock_code").distinct(), ["stock_code"], "product"))
    small = F.broadcast(products) if products.count() <= BROADCAST_LIMIT else products
    numbered = lines.join(small.withColumnRenamed("stock_code", "_code"), F.col("stock_code").eqNullSafe(F.col("_code"))).select("invoice_no", F.col("product").cast("int").alias("product"))
    # One partition for each task that runs at a time or two, since each may hold most pairs.
    tasks = 2 * clean.sparkSession.sparkContext.defaultParallelism
    counted = materialize(
        numbered.repartition(tasks, "invoice_no")
        .sortWithinPartitions("invoice_no", "product")
        .mapInArrow(_counted_pairs, "pair bigint, invoices bigint")
        .groupBy("pair")
        .agg(F.sum("invoices").alias("invoices"))
    )
    invoices = counted.filter(F.col("pair") == ANY_PAIR).agg(F.sum("invoices").alias("n")).first()["n"]
    pairs = counted.filter(F.col("pair") != ANY_PAIR).select(
        F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND((1 << 32) - 1).alias("b"), "invoices"
    )
    known = products.filter(F.col("stock_code").isNotNull())  # lines without a code count as invoices only
    bought = pairs.filter(F.col("a") == F.col("b")).select(F.col("a").alias("product"), "invoices").join(known, "product")
    of = lambda letter: bought.select(
        F.col("product").alias(letter), F.col("stock_code").alias(f"product_{letter}"), F.col("invoices").alias(f"invoices_{letter}")
    )
    both = pairs.filter(F.col("a") != F.col("b")).withColumnRenamed("invoices", "invoices_both")
    by_chance = F.col("invoices_a").cast("double") * F.col("invoices_b") / F.lit(invoices)
    return both.join(of("a"), "a").join(of("b"), "b").select(
        "product_a", "product_b", "invoices_a", "invoices_b", "invoices_both", (F.col("invoices_both") / by_chance).alias("lift")
    )
