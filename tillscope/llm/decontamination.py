"""Benchmark decontamination: find passages of test items inside documents.

Wu-Manber multi-pattern search over words. Every run of ``window`` consecutive
words of a test item is a pattern. A shift table over two-word blocks tells how
far the search may jump: a block that no pattern contains lets it skip almost a
whole window. Where the shift is zero, the block selects the patterns that end
with it, and a direct comparison confirms the occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lower-cases A-Z, keeps digits, a-z and every byte of a non-ASCII character, and turns the rest into spaces.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)

#: Test items are searched in slices of at most this many bytes of text, so the broadcast tables are bounded.
SLICE_BYTES = 32 << 20

FOUND_SCHEMA = "doc_id {id_type}, digest binary, n_words long, hit_words array<int>, items array<string>"


def words_of(text: bytes) -> list[bytes]:
    """Words of a text: runs of digits, letters a-z in either case and non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


class WindowSearch:
    """Shift table and pattern buckets for patterns of one length."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set[str]]):
        self.length, self.block = length, min(2, length)
        self.skip = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = {}
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                block = pattern[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.skip), length - end)
            self.buckets.setdefault(pattern[-self.block :], {})[pattern] = items

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Start position and items of every occurrence, left to right."""
        shift, skip, length, n = self.shift.get, self.skip, self.length, len(words)
        end = length
        while end <= n:
            block = (words[end - 2], words[end - 1]) if self.block == 2 else (words[end - 1],)
            step = shift(block, skip)
            if step:
                end += step
                continue
            items = self.buckets[block].get(tuple(words[end - length : end]))
            if items is not None:
                yield end - length, items
            end += 1


def build_searches(items: list[tuple[str | None, bytes]], window: int) -> list[WindowSearch]:
    """One search per pattern length; items shorter than the window form a single pattern."""
    patterns: dict[int, dict[tuple[bytes, ...], set[str]]] = {}
    for item_id, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            found = patterns.setdefault(length, {}).setdefault(tuple(words[start : start + length]), set())
            if item_id is not None:
                found.add(item_id)
    return [WindowSearch(length, found) for length, found in patterns.items()]


def find_test_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Words of each document that lie in a passage of a test item.

    Returns one row per document: ``doc_id``, ``n_words``, ``hit_words`` (sorted
    0-based positions) and ``items`` (sorted ids, as strings, of the items with
    an occurring window). Null and empty texts have no words; items without
    words match nothing; those without an id are searched too, but not listed;
    items that share an id count as one. Every row gets its own result, rows that
    repeat an id included. Other columns are ignored.
    """
    spark = documents.sparkSession
    tests = benchmark.select(
        F.col(item_id_col).cast("string").alias("item"),
        F.coalesce(F.col(item_text_col), F.lit("")).cast("binary").alias("body"),
    ).filter("length(body) > 0")
    total = tests.agg(F.sum(F.length("body"))).first()[0] or 0
    slices = total // slice_bytes + 1
    body = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    digest = F.unhex(F.sha2(body, 256)) if slices > 1 else F.lit(None).cast("binary")
    texts = documents.select(F.col(id_col).alias("doc_id"), digest.alias("digest"), body.alias("body"))
    schema = FOUND_SCHEMA.format(id_type=texts.schema["doc_id"].dataType.simpleString())

    parts = []
    for number in range(slices):
        own = tests.filter(F.pmod(F.xxhash64("item", "body"), F.lit(slices)) == number)
        shipped = spark.sparkContext.broadcast([(r["item"], bytes(r["body"])) for r in own.collect()])

        def search(batches: Iterator[pa.RecordBatch], shipped=shipped) -> Iterator[pa.RecordBatch]:
            searches = build_searches(shipped.value, window)
            for batch in batches:
                n_words, hits, found_items = [], [], []
                for body in batch.column(2):
                    words = words_of(body.as_py())
                    hit: set[int] = set()
                    items: set[str] = set()
                    for one in searches:
                        for start, found in one.occurrences(words):
                            hit.update(range(start, start + one.length))
                            items |= found
                    n_words.append(len(words))
                    hits.append(sorted(hit))
                    found_items.append(sorted(items))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        batch.column(1),
                        pa.array(n_words, pa.int64()),
                        pa.array(hits, pa.list_(pa.int32())),
                        pa.array(found_items, pa.list_(pa.string())),
                    ],
                    names=["doc_id", "digest", "n_words", "hit_words", "items"],
                )

        parts.append(texts.mapInArrow(search, schema))
    if slices == 1:
        return parts[0].drop("digest")
    merged = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
    found = reduce(DataFrame.unionByName, parts).groupBy("doc_id", "digest").agg(
        F.array_repeat(F.lit(0), (F.count("*") / slices).cast("int")).alias("rows"),
        F.max("n_words").alias("n_words"),
        merged("hit_words"),
        merged("items"),
    )
    return found.withColumn("row", F.explode("rows")).select("doc_id", "n_words", "hit_words", "items")
