"""Documents whose sets of word n-grams are similar by Jaccard, linked into groups.

Overlaps come from a product of the document by n-gram incidence matrix with its
transpose, computed in blocks. Two steps keep it sparse:

- The n-grams of a document are dealt to numbered parts by hash. Two sets as
  similar as asked differ in a bounded number of n-grams, so with more parts than
  that, some part is equal in both. Only documents that share a part can be
  linked. A parity sketch of each set separates those that must differ in more
  n-grams than their sizes allow; what stays together forms candidate groups.
- Candidate groups are cut into blocks of bounded size. A task takes two blocks,
  multiplies their columns a slice at a time, accumulates the overlap counts and
  drops the pairs below the bound that their sizes set. Blocks that one pivot
  block has already linked into one group are not multiplied with each other.

Equal sets count as one node throughout, and a task returns one link for each
document that has any, not every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.llm.components import connected_components
from tillscope.llm.hashing import Stretches, mix
from tillscope.llm.storage import store

#: Documents and n-grams in a block at most (on average, blocks being dealt by hash).
BLOCK_DOCUMENTS, BLOCK_NGRAMS = 256, 400_000
#: Up to so many different documents that share a part are told apart by sketch; larger groups stay together untested.
TESTED_GROUP = 4096
#: Up to so many candidates, below 100 MB, are sent to the texts; from there on texts and candidates meet by id.
BROADCAST_MEMBERS = 2_000_000
#: Columns multiplied at once.
SLICE = 4096
#: Parts beyond the largest possible difference, so that documents with few empty parts need not list those.
SPARE = 2
#: Texts are hashed in pieces of about this many bytes, cut at white space.
PIECE = 1 << 20

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def word_hashes(text: bytes) -> np.ndarray:
    """Hash of every word between white space, A-Z taken as lower case."""
    text, found, start = text.lower(), [], 0
    while start < len(text):
        end = start + PIECE
        while end < len(text) and not _IS_SPACE[text[end]]:
            end += 1
        data = np.frombuffer(text, dtype=np.uint8, count=min(end, len(text)) - start, offset=start)
        edge = np.diff(np.concatenate(([True], _IS_SPACE[data], [True])).astype(np.int8))
        starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        found.append(mix(Stretches(data).of(starts, ends) + (ends - starts).astype(np.uint64)))
        start = end
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def ngram_set(text: bytes, n: int) -> np.ndarray:
    """Sorted hashes of the distinct n-grams; a text of fewer words is one n-gram, one without words has none."""
    words = word_hashes(text)
    size = min(n, len(words))
    if not size:
        return words
    grams = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        grams = mix(grams + words[i : len(words) - size + 1 + i])
    return np.unique(grams)


class PartKeys:
    """Keys such that any two sets with a Jaccard similarity of ``percent`` or more share one.

    Sizes fall into classes so that similar sets are in the same or in
    neighbouring ones. A set is keyed for its own class and the next; each class
    has as many parts as its largest sets may differ in n-grams, and more.
    """

    def __init__(self, percent: int):
        self.percent, self.bounds = percent, [1, 2]

    def class_of(self, size: int) -> int:
        while self.bounds[-1] <= size:
            self.bounds.append(max(self.bounds[-1] + 1, (self.bounds[-1] - 1) * 100 // self.percent + 1))
        return int(np.searchsorted(self.bounds, size, side="right")) - 1

    def parts(self, number: int) -> int:
        """Parts of a class: two sets of its largest size differ in at most (1-t)/(1+t) of their sizes' sum."""
        self.class_of(self.bounds[-1]) if number + 1 >= len(self.bounds) else None
        largest = self.bounds[number + 1] - 1
        return (100 - self.percent) * 2 * largest // (100 + self.percent) + 1 + SPARE

    def of(self, grams: np.ndarray) -> np.ndarray:
        if not len(grams):
            return grams
        own, found = self.class_of(len(grams)), []
        spread = mix(grams)
        low, high = (spread & np.uint64(0xFFFFFFFF)).astype(float), (spread >> np.uint64(32)).astype(float)
        for number in (own, own + 1):
            parts = self.parts(number)
            part = (grams % np.uint64(parts)).astype(np.int64)
            total = np.bincount(part, low, parts).astype(np.uint64) + (np.bincount(part, high, parts).astype(np.uint64) << np.uint64(32))
            filled = np.bincount(part, minlength=parts) > 0
            keys = mix(total + mix(np.arange(parts, dtype=np.uint64) + np.uint64(number << 32)))
            found.append(keys[filled] if np.count_nonzero(~filled) <= SPARE else keys)
        return np.concatenate(found)


def parity_sketch(grams: np.ndarray) -> bytes:
    """For each of about as many bits as there are n-grams, whether an odd number of them falls on it."""
    bits = 1 << max(6, int(len(grams) - 1).bit_length())
    odd = np.bincount((mix(grams) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def linked_roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one of its group of links, from a blocked incidence product."""
    count, sizes = len(sets), np.array([len(s) for s in sets], dtype=np.int64)
    grams, columns, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(count), sizes)
    shared = uses[columns] > 1
    number = np.cumsum(uses > 1) - 1  # columns that only one document has add no overlap
    rows, columns = rows[shared], number[columns[shared]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    overlap = np.zeros((count, count), dtype=np.float32)
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, SLICE):
        a, b = np.searchsorted(columns, (start, start + SLICE))
        part = np.zeros((count, min(SLICE, int(columns[b - 1]) - start + 1)), dtype=np.float32)
        part[rows[a:b], columns[a:b] - start] = 1
        overlap += part @ part.T
    union = sizes[:, None] + sizes[None] - overlap
    links = 100 * overlap.astype(np.float64) >= percent * union
    roots = np.full(count, -1)
    for first in range(count):
        if roots[first] < 0:
            reached, edge = np.zeros(count, dtype=bool), np.zeros(count, dtype=bool)
            edge[first] = True
            while edge.any():
                reached |= edge
                edge = links[edge].any(axis=0) & ~reached
            roots[reached] = first
    return roots


def similar_documents(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80
) -> DataFrame:
    """Groups of documents whose n-gram sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per document: ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id reachable over links, itself included.
    Words lie between white space and A-Z count as lower case. Texts with fewer
    than ``n`` words are one n-gram; null texts and those without words are
    empty and linked with nothing. Other columns are ignored.
    """
    texts = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("body"))
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [ngram_set(body.as_py(), n) for body in batch.column(1)]
            node = np.array([set_id(s) for s in sets], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(node),
                    pa.array([parity_sketch(s) for s in sets], pa.binary()),
                ],
                names=["doc_id", "n_shingles", "node", "sketch"],
            )

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_keys = PartKeys(percent)
        for batch in batches:
            sets = [ngram_set(body.as_py(), n) for body in batch.column(0)]
            keys = [part_keys.of(s) for s in sets]
            if keys:
                node = np.repeat(np.array([set_id(s) for s in sets], dtype=np.uint64), [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(node.view(np.int64))], names=["key", "node"]
                )

    sizes = store(texts.mapInArrow(measure, f"doc_id {id_type}, n_shingles long, node long, sketch binary"), "ngram-sizes")
    keys = texts.select("body").mapInArrow(keyed, "key long, node long")
    sharing = keys.repartition("key").sortWithinPartitions("key", "node").mapInArrow(groups_of_equal_keys, "group long, node long, head long")
    sharing = store(sharing.distinct(), "ngram-sharing")
    first = sizes.filter("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch"))
    groups = connected_components(_candidate_links(sharing, first.drop("doc_id"), percent))
    groups = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
    members = store(first.drop("sketch").join(groups, "node"), "ngram-members")
    linked = _linked_members(texts, members, n, percent)

    labelled = sizes.join(linked, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).alias("label")
    )
    smallest = labelled.groupBy("label").agg(F.min("doc_id").alias("smallest")).filter("label is not null")
    return labelled.join(smallest, "label", "left").select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def set_id(grams: np.ndarray) -> np.uint64:
    """One number for a set of n-grams."""
    return np.add.reduce(mix(grams + np.uint64(1)), dtype=np.uint64) + np.uint64(len(grams))


def groups_of_equal_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of nodes that share a key; rows come sorted by key and node.

    Near copies share many keys, mostly all of them the same ones. A group is
    therefore numbered by its members, so that repetitions fall together. A group
    of more than ``TESTED_GROUP`` nodes is never held at once: its nodes get the
    first one as ``head``, which links them without a test.
    """
    key = node = np.zeros(0, dtype=np.int64)
    large = None
    for batch in chain(batches, [None]):
        if batch is not None:
            key, node = np.append(key, batch.column(0).to_numpy()), np.append(node, batch.column(1).to_numpy())
        if not len(key):
            continue
        new = np.append(True, (key[1:] != key[:-1]) | (node[1:] != node[:-1]))
        key, node = key[new], node[new]
        end = len(key) if batch is None else int(np.searchsorted(key, key[-1]))  # the last key may go on
        first = int(np.searchsorted(key[:end], large, side="right")) if large is not None else 0
        if first:
            yield _grouped(np.zeros(first - 1, dtype=np.int64), node[1:first], node[0])
            large = None
        starts = first + np.flatnonzero(np.append(True, key[first + 1 : end] != key[first : end - 1])) if first < end else np.zeros(0, dtype=int)
        if len(starts):
            counts = np.diff(np.append(starts, end))
            number = np.add.reduceat(mix(node[:end].view(np.uint64)), starts, dtype=np.uint64) + counts.astype(np.uint64)
            chosen = np.zeros(len(starts), dtype=bool)
            chosen[np.unique(number, return_index=True)[1]] = True
            chosen &= counts > 1
            yield _grouped(np.repeat(number[chosen], counts[chosen]).view(np.int64), node[first:end][np.repeat(chosen, counts)])
        key, node = key[end:], node[end:]
        if len(node) > TESTED_GROUP:
            yield _grouped(np.zeros(len(node) - 1, dtype=np.int64), node[1:], node[0])
            large, key, node = key[0], key[:1], node[:1]


def _grouped(group: np.ndarray, node: np.ndarray, head: int | None = None) -> pa.RecordBatch:
    heads = pa.nulls(len(node), pa.int64()) if head is None else pa.array(np.full(len(node), head))
    return pa.RecordBatch.from_arrays([pa.array(group), pa.array(node), heads], names=["group", "node", "head"])


def joined_by_sketch(sizes: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """For each set the first one that it is joined to over pairs that may be similar.

    Every bit that differs stands for at least one n-gram that only one set has,
    so only pairs that surely differ in too many n-grams are apart. Longer
    sketches are folded to the length of the shortest. A set is compared only
    with those not yet reached, which in a family of near copies are few.
    """
    width = min(map(len, sketches))
    bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(s, dtype=np.uint64).reshape(-1, width // 8), axis=0) for s in sketches])
    roots, left = np.arange(len(sizes)), np.arange(len(sizes))
    while len(left):
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            one = reached.pop()
            differ = np.bitwise_count(bits[left] ^ bits[one]).sum(axis=1, dtype=np.int64)
            near = differ * (100 + percent) <= (100 - percent) * (sizes[left] + sizes[one])
            roots[left[near]] = root
            reached += left[near].tolist()
            left = left[~near]
    return roots


def _candidate_links(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that hold all nodes together which share a key and may be similar."""

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        for _, members in groupby(rows, key=lambda r: r[0]):
            _, nodes, sizes, sketches = zip(*members)
            roots, node = joined_by_sketch(np.array(sizes), list(sketches), percent), np.array(nodes)
            joined = np.flatnonzero(roots != np.arange(len(roots)))
            if len(joined):
                yield pa.RecordBatch.from_arrays([pa.array(node[roots[joined]]), pa.array(node[joined])], names=["a", "b"])

    tested = groups.filter("head is null").join(sets, "node").select("group", "node", "size", "sketch")
    tested = tested.repartition("group").sortWithinPartitions("group").mapInArrow(test, "a long, b long")
    return tested.unionByName(groups.filter("head is not null").select(F.col("head").alias("a"), F.col("node").alias("b")))


def _blocks(rows: Column | None = None) -> Column:
    """Blocks that the rows of a group need, all rows or those that a condition picks."""
    rows = F.lit(True) if rows is None else rows
    documents, grams = F.count_if(rows) / BLOCK_DOCUMENTS, F.sum(F.when(rows, F.col("size")).otherwise(0)) / BLOCK_NGRAMS
    return F.greatest(F.ceil(documents), F.ceil(grams)).cast("int")


def _linked_members(texts: DataFrame, members: DataFrame, n: int, percent: int) -> DataFrame:
    """Groups of links within the candidate groups: ``node, component``.

    One block of each candidate group is multiplied with all others first. In a
    family of near copies that links nearly every document to the same group.
    Only documents outside the largest group found are then multiplied with all
    blocks, so the work grows with the family's size, not with its square.
    """
    few = members.count() <= BROADCAST_MEMBERS
    own = lambda blocks: F.pmod(F.xxhash64("node"), F.greatest(blocks, F.lit(1))).cast("int")
    placed = members.join(members.groupBy("component").agg(_blocks().alias("blocks")), "component")
    placed = placed.withColumn("own", own(F.col("blocks"))).withColumn("pivots", F.lit(1))
    links = store(_multiplied(texts, placed, few, n, percent), "ngram-links")
    linked = connected_components(links)

    roots = placed.filter("blocks > 1").drop("blocks", "own", "pivots").join(linked.withColumnRenamed("component", "root"), "node", "left")
    roots = store(roots.withColumn("root", F.coalesce("root", "node")), "ngram-roots")
    largest = roots.groupBy("component", "root").count().groupBy("component").agg(F.max_by("root", F.struct("count", "root")).alias("largest"))
    roots = roots.join(largest, "component").withColumn("apart", F.col("root") != F.col("largest"))
    counts = roots.groupBy("component").agg(_blocks(F.col("apart")).alias("pivots"), _blocks(~F.col("apart")).alias("others")).filter("pivots > 0")
    placed = roots.join(counts, "component").withColumn("blocks", F.col("pivots") + F.col("others"))
    placed = placed.withColumn("own", F.when(F.col("apart"), own(F.col("pivots"))).otherwise(F.col("pivots") + own(F.col("others"))))
    placed = store(placed.select(*members.columns, "blocks", "own", "pivots"), "ngram-apart")
    if placed.isEmpty():
        return linked
    return connected_components(links.unionByName(store(_multiplied(texts, placed, few, n, percent), "ngram-links")))


def _multiplied(texts: DataFrame, placed: DataFrame, few: bool, n: int, percent: int) -> DataFrame:
    """Links ``a, b`` between the first ``pivots`` blocks of each group and all its blocks, at most one for each node and pair of blocks."""

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [ngram_set(body.as_py(), n).tobytes() for body in batch.column(5)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sets, pa.binary())], names=[*place, "grams"])

    place = ["component", "node", "blocks", "own", "pivots"]
    placed = placed.select("doc_id", *place)
    sets = (
        texts.join(F.broadcast(placed) if few else placed, "doc_id")
        .select(*place, "body")
        .mapInArrow(read_sets, "component long, node long, blocks int, own int, pivots int, grams binary")
    )
    partners = F.when(F.col("own") < F.col("pivots"), F.col("blocks")).otherwise(F.col("pivots"))
    pairs = sets.withColumn("other", F.explode(F.sequence(F.lit(0), partners - 1))).filter("own != other or blocks = 1")
    pairs = pairs.select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "grams")

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        for _, group in groupby(rows, key=lambda r: r[:3]):
            nodes, grams = zip(*[(r[3], np.frombuffer(r[4], dtype=np.uint64)) for r in group])
            roots = linked_roots(list(grams), percent)
            linked = np.flatnonzero(roots != np.arange(len(roots)))
            if len(linked):
                node = np.array(nodes, dtype=np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[roots[linked]])], names=["a", "b"])

    by = ["component", "i", "j"]
    return pairs.repartition(*by).sortWithinPartitions(*by).mapInArrow(multiply, "a long, b long")
