"""Byte strings that occur more than once in a corpus, however they are aligned.

Every position starts a suffix, and two suffixes that agree for ``length`` bytes
are a repeat. Suffixes are sorted only as deep as that, from the most
significant digit on, and only those that still share all digits so far go on:

1. The first digit of a suffix is the gram with the smallest hash among those in
   its first ``length`` bytes. Neighbouring suffixes mostly share it, so a whole
   run of them travels as one row. Runs with equal content repeat as a whole.
2. Runs that share the digit but differ in content are cut into short chunks at
   fixed distances from that gram, one run for each content. The second digit is
   a chunk's core: the bytes that all its suffixes have in common.
3. Suffixes that share the core are told apart by the few bytes before and after
   it, which come with the chunk.

Groups of more than one suffix at the end are exactly the repeated windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.llm.hashing import Stretches, mix
from tillscope.llm.storage import store

GRAM = 24
#: Long texts are read in pieces of so many suffixes; positions in a piece fit into ``_PLACE_BITS``.
PIECE = 1 << 20
_PLACE_BITS = np.uint64(21)

#: Suffixes in a chunk.
CHUNK = 16

#: ``gram`` is the distance from the first suffix of the run to its gram.
RUN_SCHEMA = "digit long, content long, doc_id {id_type}, first int, suffixes short, gram short"
CHUNK_SCHEMA = "core long, before binary, after binary, doc_id {id_type}, start int, low int, high int, single boolean"


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each window of ``width`` values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def suffix_runs(text: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of suffixes with the same first digit: digit, content, first position, number, distance to the gram."""
    data = np.frombuffer(text, dtype=np.uint8)
    for start in range(0, len(data) - length + 1, PIECE):
        piece = data[start : start + PIECE + length - 1]
        hashes = Stretches(piece)
        grams = mix(hashes.windows(GRAM))
        ranked = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
        place = (sliding_min(ranked, length - GRAM + 1) & np.uint64((1 << 21) - 1)).astype(np.int64)
        first = np.concatenate(([0], np.flatnonzero(place[1:] != place[:-1]) + 1))
        number = np.diff(np.append(first, len(place)))
        content = mix(Stretches(piece, 1).of(first, first + number + length - 1) + number.astype(np.uint64))
        yield grams[place[first]].view(np.int64), content.view(np.int64), first + start, number, place[first] - first


def _bodies(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("body"))


def find_runs(bodies: DataFrame, length: int) -> DataFrame:
    """The runs of all documents."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, *run) for row, body in enumerate(batch.column(1)) for run in suffix_runs(body.as_py(), length)]
            if found:
                rows, *columns = zip(*found)
                digit, content, first, number, gram = map(np.concatenate, columns)
                owner = np.repeat(rows, [len(x) for x in columns[0]])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(digit),
                        pa.array(content),
                        batch.column(0).take(pa.array(owner)),
                        pa.array(first.astype(np.int32)),
                        pa.array(number.astype(np.int16)),
                        pa.array(gram.astype(np.int16)),
                    ],
                    names=["digit", "content", "doc_id", "first", "suffixes", "gram"],
                )

    return bodies.mapInArrow(scan, RUN_SCHEMA.format(id_type=bodies.schema["doc_id"].dataType.simpleString()))


def chunks_of(text: bytes, runs: dict[str, np.ndarray], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Cut runs into chunks: core, bytes before and after it, place of the first suffix, suffixes in use, single.

    A chunk's suffixes start ``low`` to ``high`` bytes after ``start``; bytes past
    the ends of the text are zero and belong to no suffix in use.
    """
    margin, pieces = CHUNK - 1, runs["first"] // PIECE
    for piece in np.unique(pieces):
        first, number, gram, single = (runs[c][pieces == piece].astype(np.int64) for c in ("first", "suffixes", "gram", "single"))
        origin = max(0, int(first.min()) - CHUNK)
        body = text[origin : int((first + number).max()) + length + CHUNK]
        data = np.zeros(len(body) + 2 * CHUNK, dtype=np.uint8)
        data[CHUNK : CHUNK + len(body)] = np.frombuffer(body, dtype=np.uint8)
        nearest, farthest = (gram - number + 1) // CHUNK, gram // CHUNK
        of_run = np.repeat(np.arange(len(first)), farthest - nearest + 1)
        step = np.arange(len(of_run)) - np.repeat(np.cumsum(farthest - nearest + 1) - (farthest - nearest + 1), farthest - nearest + 1)
        start = (first + gram)[of_run] - CHUNK * (nearest[of_run] + step) - margin
        at = start - origin + CHUNK
        core = mix(Stretches(data, 1).of(at + margin, at + length))
        around = np.arange(margin)
        low = np.maximum(first[of_run] - start, 0)
        high = np.minimum((first + number)[of_run] - 1 - start, margin)
        yield core.view(np.int64), data[at[:, None] + around], data[at[:, None] + length + around], start, low, high, single[of_run]


def split_runs(bodies_with_runs: DataFrame, length: int) -> DataFrame:
    """Chunks of the listed runs."""
    id_type = bodies_with_runs.schema["doc_id"].dataType.simpleString()
    binary = lambda rows: pa.FixedSizeBinaryArray.from_buffers(pa.binary(CHUNK - 1), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in np.flatnonzero(batch.column(2).is_valid().to_numpy(zero_copy_only=False)):
                runs = batch.column(2)[row].values
                columns = {name: runs.field(name).to_numpy(zero_copy_only=False) for name in ("first", "suffixes", "gram", "single")}
                found += [(row, *chunks) for chunks in chunks_of(batch.column(1)[row].as_py(), columns, length)]
            if found:
                rows, *columns = zip(*found)
                core, before, after, start, low, high, single = map(np.concatenate, columns)
                owner = pa.array(np.repeat(rows, [len(x) for x in columns[0]]))
                small = lambda x: pa.array(x.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(core), binary(before), binary(after), batch.column(0).take(owner), small(start), small(low), small(high), pa.array(single > 0)],
                    names=["core", "before", "after", "doc_id", "start", "low", "high", "single"],
                )

    return bodies_with_runs.mapInArrow(split, CHUNK_SCHEMA.format(id_type=id_type))


def equal_suffixes(chunks: DataFrame, length: int) -> DataFrame:
    """Spans of the suffixes that another chunk has as well: ``doc_id, first, end``.

    All grouping is by core, so the chunks are shuffled once.
    """
    shared = chunks.withColumn("n", F.count("*").over(Window.partitionBy("core"))).filter("n > 1").drop("n")
    suffix = shared.withColumn("at", F.explode(F.sequence("low", "high"))).select(
        "core",
        "at",
        F.expr(f"substring(before, at + 1, {CHUNK - 1} - at)").alias("before"),
        F.expr("substring(after, 1, at)").alias("after"),
        "doc_id",
        (F.col("start") + F.col("at")).alias("first"),
        "single",
    )
    same = suffix.withColumn("n", F.count("*").over(Window.partitionBy("core", "at", "before", "after")))
    return same.filter("n > 1 and single").select("doc_id", "first", (F.col("first") + length).alias("end"))


def remove_repeats(documents: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts anywhere else.

    Returns one row per document: ``doc_id``, ``n_bytes``, the removed ``spans``
    (maximal, in bytes, end exclusive) and ``kept``, the other bytes joined. All
    occurrences go, the first included; those in the same document count, even
    if they overlap. Null texts are empty; shorter texts stay whole. Ids must be
    unique. Other columns are ignored.
    """
    bodies = _bodies(documents, id_col, text_col)
    content = Window.partitionBy("digit", "content")
    runs = find_runs(bodies, length).withColumns(
        {"place": F.row_number().over(content.orderBy("doc_id", "first")), "equal": F.count("*").over(content)}
    )
    runs = runs.withColumn("sharing", F.count("*").over(Window.partitionBy("digit"))).filter("sharing > 1")
    shared = store(
        runs.select(
            "doc_id",
            "first",
            "suffixes",
            "gram",
            (F.col("equal") > 1).alias("whole"),
            ((F.col("equal") < F.col("sharing")) & (F.col("place") == 1)).alias("split"),
        ).filter("whole or split"),
        "shared-runs",
    )
    whole = shared.filter("whole").select("doc_id", "first", (F.col("first") + F.col("suffixes") + (length - 1)).alias("end"))
    to_split = (
        shared.filter("split")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("first", "suffixes", "gram", (~F.col("whole")).alias("single"))).alias("runs"))
    )
    # Both joins read the texts through the same exchange, so they are shuffled once.
    chunks = split_runs(bodies.join(to_split.hint("shuffle_hash"), "doc_id", "left"), length)
    spans = whole.unionByName(equal_suffixes(chunks, length)).groupBy("doc_id").agg(F.collect_list(F.struct("first", "end")).alias("spans"))

    id_type = bodies.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            removed, kept = [], []
            for body, found in zip(batch.column(1), batch.column(2)):
                text, merged = body.as_py(), []
                for one in sorted(found.as_py() or [], key=lambda s: s["first"]):
                    if merged and one["first"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], one["end"])
                    else:
                        merged.append({"start": one["first"], "end": one["end"]})
                edges = [0, *[x for s in merged for x in (s["start"], s["end"])], len(text)]
                removed.append(merged)
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(b.as_py()) for b in batch.column(1)], pa.int64()), pa.array(removed, span), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept"],
            )

    return bodies.join(spans.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        cut, f"doc_id {id_type}, n_bytes long, spans array<struct<start:int,end:int>>, kept binary"
    )
