"""Mix document sources to target weights.

Every source gets a share of the mix by its weight, limited by how often its
documents may repeat. Within a source, documents are put in a random but
repeatable order: each gets a hash as its key, rows are range-sorted by source
and key, and running word totals are computed per range and then across ranges.
The mix takes documents in that order up to the source's exact budget, whole
passes first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.llm.storage import store
from tillscope.operators.ranking import with_row_index

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], mix_share: float, max_repeats: int) -> DataFrame:
    """Words that the mix takes from each source: ``source, source_no, source_size, target``.

    ``sizes`` has ``source`` and ``size``. Sources take ``weights`` in turn, in
    code point order with null last. They share ``mix_share`` times all words by
    weight; none gives more than ``max_repeats`` times its size, and the excess
    is shared again among the others. The level per unit of weight rises until
    it no longer changes; each step is one aggregate over the source table.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("no_source", F.col("source").isNull())
    ranked = with_row_index(totals, ["no_source", "source"], "source_no")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = store(
        ranked.select(
            "source",
            "source_no",
            "source_size",
            F.get(cycle, (F.col("source_no") % len(weights)).cast("int")).alias("weight"),
            (F.col("source_size") * F.lit(float(max_repeats))).alias("most"),
        ),
        "mix-sources",
    )
    budget = mix_share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        full = F.col("weight") * level >= F.col("most")
        taken, open_weight = ranked.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight:
            break
        higher = (budget - (taken or 0.0)) / open_weight
        if higher <= level:
            break
        level = higher
    # Where every source is full, the last level already reaches each one's limit.
    return ranked.select("source", "source_no", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def words_before(rows: DataFrame, group: str, order: Sequence[str], value: str, result: str) -> DataFrame:
    """Add the running total of ``value`` before each row, within ``group`` in the given order.

    Rows are range-partitioned by group and order, so a group of any size is
    spread over many tasks; only one total per range and group is gathered.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = store(
        rows.repartitionByRange(parts, group, *order).withColumn("_range", F.spark_partition_id()), "mix-ranges"
    )
    offsets = (
        ranges.groupBy(group, "_range")
        .agg(F.sum(value).alias("_sum"))
        .withColumn("_offset", F.sum("_sum").over(Window.partitionBy(group).orderBy("_range")) - F.col("_sum"))
    )
    inside = Window.partitionBy("_range", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranges.withColumn("_through", F.sum(value).over(inside))
        .join(offsets.drop("_sum"), [group, "_range"])
        .withColumn(result, F.col("_offset") + F.col("_through") - F.col(value))
        .drop("_offset", "_through", "_range")
    )


def mix_sources(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    mix_share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Words that the mix takes from each document.

    Returns one row per document: ``doc_id, size, source_size, target, taken``.
    ``target`` is its source's; ``taken`` counts repeats and is the document's
    size times the whole passes over its source, plus what the last, partial
    pass takes. The takings of a source add up to its target, rounded to words.
    Null and empty texts have size 0 and give nothing. Null sources form one
    source. The order depends on ids and ``seed`` only. Other columns are ignored.
    """
    sizes = store(
        documents.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(text_col).alias("size")),
        "mix-sizes",
    )
    targets = store(source_targets(sizes, weights, mix_share, max_repeats), "mix-targets")
    same = sizes["source"].eqNullSafe(targets["source"])
    rows = sizes.join(targets, same).select(
        "doc_id", "size", "source_no", "source_size", "target", F.xxhash64(F.lit(seed), "doc_id").alias("key")
    )
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    last = F.greatest(F.lit(0), F.least("size", budget - passes * F.col("source_size") - F.col("before")))
    return words_before(rows, "source_no", ["key", "doc_id"], "size", "before").select(
        "doc_id", "size", "source_size", "target", (passes * F.col("size") + last).cast("long").alias("taken")
    )


def first_words(text: Column, words: Column) -> Column:
    """The start of a text up to the end of its ``words``-th word."""
    return F.array_join(F.slice(F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"), F.lit(1), words), "")


def write_out_mix(documents: DataFrame, mix: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with ``copy_no`` from 1.

    A document where a source's budget ends is cut after the word that meets it.
    All columns of the documents stay; documents that the mix does not take go.
    Rows that repeat an id with as many words share what the mix takes from them.
    A column ``copy_no`` of an earlier mix is replaced.
    """
    key = lambda id_value, size: F.struct(id_value.alias("id"), size.alias("size")).alias("key")
    taken = mix.groupBy(key(F.col("doc_id"), F.col("size"))).agg(F.count("*").alias("rows"), F.sum("taken").alias("all")).filter("all > 0")
    # The document travels as one column, so its own columns can have any names.
    rows = documents.select(F.struct("*").alias("document"), key(F.col(id_col), word_count(text_col))).join(taken, "key")
    document_text = F.col("document")[text_col]
    row_no = F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64(document_text)))
    rows = rows.withColumn("size", F.col("key.size")).withColumn("passes", F.expr("all div (rows * size)"))
    rows = rows.withColumn("before", (row_no - 1) * F.col("size"))
    last = F.greatest(F.lit(0), F.least("size", F.expr("all - passes * rows * size - before")))
    rows = rows.withColumn("taken", F.col("passes") * F.col("size") + last).filter("taken > 0")
    copies = F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int")))
    rows = rows.select("*", copies.alias("copy_no"))
    words = F.least("size", F.col("taken") - (F.col("copy_no") - 1) * F.col("size")).cast("int")
    text = F.when(words < F.col("size"), first_words(document_text, words)).otherwise(document_text)
    kept = [c for c in documents.columns if c != "copy_no"]
    return rows.select(*[(text if c == text_col else F.col("document")[c]).alias(c) for c in kept], "copy_no")
