"""Lines that many documents share, kept in one document only.

Most lines occur once, so two Bloom filters sort them out before anything is
shuffled in earnest: one holds the hashes seen once, the other those seen again.
A line whose hash is not in the second filter occurs in one document and stays
where it is. Only the others, the suspected repeats, are grouped by an exact
digest, counted, and dropped outside the last document that holds them.

The filters are cut into slices of the hash space. Each slice is filled by one
task and covers a bounded number of lines, so filters grow in number, not in
size, and the lookup is a join that Spark broadcasts while the slices are small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.llm.storage import store

#: Lines that a slice of the filters covers on average, and its positions.
SLICE_LINES, SLICE_BITS = 1 << 13, 1 << 16
HASHES = 4
#: The second filter is folded while no more than this share of its positions is taken.
FILLED = 0.25
#: Hashes gathered in a scan before repeated ones among them are merged.
CHUNK = 1 << 20

_SPACE = " \t\n\v\f\r"


def line_digests(lines: list[str], min_chars: int) -> list[bytes | None]:
    """Digest of each line, white space around it and the case of A-Z aside; none for lines that are too short."""
    keys = (line.strip(_SPACE) for line in lines)
    return [blake2b(key.encode().lower(), digest_size=16).digest() if len(key) >= min_chars else None for key in keys]


def _hash_and_slice(digests: list[bytes], slices: int) -> tuple[np.ndarray, np.ndarray]:
    halves = np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 2)
    return halves[:, 0], (halves[:, 1] % np.uint64(slices)).astype(np.int64)


def _document_digests(text: str | None, min_chars: int) -> set[bytes]:
    return set(line_digests((text or "").split("\n"), min_chars)) - {None}


def _scan_hashes(min_chars: int, slices: int) -> Callable:
    """Hashes of the lines of each document. Of one that repeats in a chunk two are sent on, however common it is."""

    def merged(digests: list[bytes]) -> pa.RecordBatch:
        distinct, count = np.unique(np.array(digests, dtype="V16"), return_counts=True)
        hashes, slice_no = _hash_and_slice([distinct.tobytes()], slices)
        times = np.minimum(count, 2)
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(slice_no, times)), pa.array(np.repeat(hashes.view(np.int64), times))], ["slice", "hash"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[bytes] = []
        for batch in batches:
            for text in batch.column(0):
                waiting.extend(_document_digests(text.as_py(), min_chars))
                if len(waiting) >= CHUNK:
                    yield merged(waiting)
                    waiting = []
        if waiting:
            yield merged(waiting)

    return scan


def _positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    low, high = hashes & np.uint64(0xFFFFFFFF), (hashes >> np.uint64(32)) | np.uint64(1)
    return np.stack([(low + np.uint64(i) * high) & np.uint64(bits - 1) for i in range(HASHES)]).astype(np.int64)


def _fill_slice(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass the hashes of one slice through both filters and return the second, as words of 64 positions."""
    once, twice = np.zeros(SLICE_BITS, dtype=bool), np.zeros(SLICE_BITS, dtype=bool)
    for batch in batches:
        hashes, count = np.unique(batch.column("hash").to_numpy().view(np.uint64), return_counts=True)
        at = _positions(hashes, SLICE_BITS)
        again = once[at].all(axis=0) | (count > 1)
        twice[at[:, again]] = True
        once[at] = True
    while len(twice) > 64:
        folded = twice[: len(twice) // 2] | twice[len(twice) // 2 :]
        if folded.mean() > FILLED:
            break
        twice = folded
    words = np.packbits(twice, bitorder="little").view("<i8")
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int64()), pa.array([words.tolist()], pa.list_(pa.int64()))], ["slice", "words"])


def _seen_twice(hash_: Column, words: Column) -> Column:
    """Whether the second filter of a slice lets a hash through."""
    low, high = hash_.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(hash_, 32).bitwiseOR(F.lit(1).cast("long"))
    passes = F.lit(True)
    for i in range(HASHES):
        at = (low + i * high).bitwiseAND(F.size(words).cast("long") * 64 - 1)
        passes = passes & (F.getbit(words[F.shiftright(at, 6).cast("int")], at.bitwiseAND(63).cast("int")) == 1)
    return passes


def _scan_lines(min_chars: int, slices: int) -> Callable:
    """One row for each document and different line, with its slice, hash and digest."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(_document_digests(text.as_py(), min_chars)) for text in batch.column(1)]
            digests = [digest for of_one in found for digest in of_one]
            hashes, slice_no = _hash_and_slice(digests, slices)
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(of_one) for of_one in found])))
            yield pa.RecordBatch.from_arrays([ids, pa.array(slice_no), pa.array(hashes.view(np.int64)), pa.array(digests, pa.binary())], ["id", "slice", "hash", "digest"])

    return scan


def suspected_repeats(docs: DataFrame, min_chars: int) -> DataFrame:
    """``id, digest`` of the lines whose hash the filters have seen twice: all repeated ones and few others.

    ``docs`` has the columns ``id`` and ``text``.
    """
    line_ends = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit("")))
    lines = docs.agg(F.count("*") + F.coalesce(F.sum(line_ends), F.lit(0))).first()[0]
    slices = max(1, -(-lines // SLICE_LINES))
    hashes = docs.select("text").mapInArrow(_scan_hashes(min_chars, slices), "slice long, hash long")
    filters = store(hashes.groupBy("slice").applyInArrow(_fill_slice, "slice long, words array<long>"), "line-filters")
    id_type = docs.schema["id"].dataType.simpleString()
    found = docs.select("id", "text").mapInArrow(_scan_lines(min_chars, slices), f"id {id_type}, slice long, hash long, digest binary")
    known = (found["slice"] == filters["slice"]) & _seen_twice(found["hash"], filters["words"])
    return found.join(filters, known, "left_semi").select("id", "digest")


def _without_dropped(min_chars: int) -> Callable:
    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_lines, n_dropped, kept = [], [], []
            for text, digests in zip(batch.column(1), batch.column(2)):
                lines, dropped = (text.as_py() or "").split("\n"), set(digests.as_py() or ())
                stay = lines
                if dropped:
                    stay = [line for line, digest in zip(lines, line_digests(lines, min_chars)) if digest not in dropped]
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(stay))
                kept.append("\n".join(stay))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(kept, pa.string())], ["id", "n_lines", "n_dropped", "kept"])

    return rebuild


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """Drop lines found in ``min_documents`` documents or more, except from the document with the largest id.

    Returns ``id_col``, ``n_lines`` (before dropping), ``n_dropped`` and the
    ``kept`` text, one row per row of the input. Lines are compared without the
    white space around them and without regard to the case of A-Z; lines of fewer
    than ``min_chars`` characters always stay. Within the document that keeps a
    line all its repeats stay.

    A null or empty text is one empty line. Rows with the same id count as one
    document, and so do rows without an id, which come before all others. Other
    columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    repeats = store(suspected_repeats(docs, min_chars).distinct(), "suspected-lines")
    shared = repeats.groupBy("digest").agg(F.count("*").alias("documents"), F.max("id").alias("keeper")).filter(F.col("documents") >= min_documents)
    shared = store(shared, "shared-lines")
    dropped = repeats.join(shared, "digest").filter(~F.col("id").eqNullSafe(F.col("keeper")))
    dropped = store(dropped.groupBy("id").agg(F.collect_list("digest").alias("digests")), "dropped-lines")
    id_type = docs.schema["id"].dataType.simpleString()
    matched = docs.join(dropped, docs["id"].eqNullSafe(dropped["id"]), "left").select(docs["id"], "text", "digests")
    kept = matched.mapInArrow(_without_dropped(min_chars), f"id {id_type}, n_lines long, n_dropped long, kept string")
    return kept.withColumnRenamed("id", id_col)
