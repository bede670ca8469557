"""Approximate nearest neighbours by largest inner product.

Vectors are hashed with p-stable projections into buckets. A query visits its
own bucket and then neighbouring ones, in the order in which they are estimated
to hold near vectors: by how far its projections lie from the bucket. All
candidates of all tables are scored exactly on the original vectors. A query that
finds too few this way is compared with every vector.

Inner products become distances by one more coordinate, which gives all vectors
of a band of similar length the same length.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.llm.storage import store

#: Vectors and queries that meet in one group at most; larger buckets are split into blocks.
BLOCK = 4096


@dataclass(frozen=True)
class Hashing:
    """Projections of all tables. ``longest`` has the greatest length of each band."""

    directions: np.ndarray  # tables x (dimensions + 1) x hashes
    offsets: np.ndarray  # tables x hashes
    width: float
    longest: dict[int, float]

    def cells(self, unit: np.ndarray, table: int) -> np.ndarray:
        """Positions of unit vectors along the projections of a table, in bucket widths."""
        return (unit @ self.directions[table] + self.offsets[table]) / self.width

    @staticmethod
    def keys(cells: np.ndarray, table: int, band: int) -> np.ndarray:
        """One number per bucket; two buckets that share one only add candidates."""
        key = np.full(cells.shape[:-1], table * 4099 + band, dtype=np.int64)
        for i in range(cells.shape[-1]):
            key = key * np.int64(1_000_003) + cells[..., i].astype(np.int64)
        return key

    def data_keys(self, vectors: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Bucket of each vector in each table."""
        most = np.array([self.longest[b] for b in bands.tolist()])
        scaled = vectors / most[:, None]
        unit = np.column_stack([scaled, np.sqrt(np.maximum(0.0, 1 - (scaled**2).sum(axis=1)))])
        return np.column_stack([self.keys(np.floor(self.cells(unit, t)), t, bands) for t in range(len(self.directions))])

    def query_keys(self, queries: np.ndarray, probes: int) -> np.ndarray:
        """Buckets that each query visits, over all tables and bands."""
        unit = np.column_stack([queries / np.linalg.norm(queries, axis=1)[:, None], np.zeros(len(queries))])
        steps = np.array(list(itertools.product((-1, 0, 1), repeat=self.offsets.shape[1])))
        visited = []
        for t in range(len(self.directions)):
            at = self.cells(unit, t)
            own = np.floor(at)
            below = (at - own)[:, None]
            miss = (np.where(steps == -1, below**2, 0) + np.where(steps == 1, (1 - below) ** 2, 0)).sum(axis=2)
            first = np.argsort(miss, axis=1, kind="stable")[:, :probes]
            cells = own[:, None] + steps[first]
            visited += [self.keys(cells, t, band) for band in self.longest]
        return np.concatenate(visited, axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int | None = None) -> DataFrame:
    """``id``, ``vector`` and ``band`` of the vectors that can be compared.

    Null, empty and zero vectors, those with null or non-finite components, and
    those not of ``dimensions`` components, by default the most common length,
    take no part.
    """
    vector = F.col("vector")
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    norm = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda s, x: s + x * x))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).filter(
        vector.isNotNull() & finite
    )
    rows = rows.withColumn("norm", norm).filter((F.col("norm") > 0) & (F.col("norm") < float("inf")))
    if dimensions is None:
        common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
        dimensions = common["n"] if common else 0
    return rows.filter(F.size("vector") == dimensions).withColumn(
        "band", F.floor(F.log2("norm") + 0.5).cast("int")
    )


def one_row_per_id(rows: DataFrame) -> DataFrame:
    """``id, vector, band`` with one vector for each id, always the same one where an id has several."""
    return rows.groupBy("id").agg(F.min(F.struct("vector", "band")).alias("row")).select("id", "row.vector", "row.band")


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple]:
    """For each query the k nearest vectors of a block: query id, vector id, score."""
    found = []
    rough = queries @ vectors.T
    for q, (query_id, query) in enumerate(zip(query_ids, queries)):
        others = np.flatnonzero(ids != query_id)
        if len(others) > k:
            scores = rough[q, others]
            least = np.partition(scores, -k)[-k]
            others = others[scores >= least - 1e-9 * (1 + abs(least))]  # equal vectors may differ in the last digits here
        exact = (vectors[others] * query).sum(axis=1)
        order = np.lexsort((ids[others], -exact))[:k]
        found.append((np.full(len(order), query_id), ids[others[order]], exact[order]))
    return found


def _meet(placed: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """``query_id, vec_id, score`` of the ``k`` nearest vectors for each query in each block of the buckets it visits.

    A bucket's vectors and visitors are cut into blocks; every block of one meets every block of the other.
    """
    spread = lambda rows: rows.select("id", "vector", F.explode(F.array_distinct("keys")).alias("key"))
    blocks = lambda rows, name: (
        rows.select(F.explode(F.array_distinct("keys")).alias("key")).groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    )
    sizes = store(blocks(placed, "data_blocks").join(blocks(visits, "query_blocks"), "key"), "bucket-sizes")
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = spread(placed).join(sizes, "key").select("key", "id", "vector", own("data_blocks").alias("a"), every("query_blocks").alias("b"))
    right = spread(visits).join(sizes, "key").select("key", "id", "vector", own("query_blocks").alias("b"), every("data_blocks").alias("a"))
    result = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def search(candidates: pa.Table, visitors: pa.Table) -> pa.Table:
        if not candidates.num_rows or not visitors.num_rows:
            return result.empty_table()
        found = _best(
            visitors["id"].to_numpy(), _matrix(visitors["vector"]), candidates["id"].to_numpy(), _matrix(candidates["vector"]), k
        )
        return pa.table([np.concatenate(column) for column in zip(*found)], schema=result)

    by = ["key", "a", "b"]
    return left.groupBy(*by).cogroup(right.groupBy(*by)).applyInArrow(search, "query_id long, vec_id long, score double")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tables: int = 2,
    hashes: int = 4,
    width: float = 2.0,
    probes: int = 24,
    seed: int = 7,
) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id, rank, vec_id, score``.

    Both tables hold ids and vectors; a query's own id is no candidate. Scores
    are inner products in double precision, ties go to the smaller id. ``hashes``
    sets how finely each table is cut and ``probes`` how many buckets a query
    visits in each: more hashes make a search cheaper, more probes more complete.
    A query gets fewer than ``k`` rows only if there are not as many other vectors.
    Rows that repeat an id count once; queries not as long as the vectors find
    nothing. See ``usable_vectors`` for what is left out.
    """
    data = usable_vectors(vectors, id_col, vector_col)
    longest = {r["band"]: r["m"] for r in data.groupBy("band").agg(F.max("norm").alias("m")).collect()}
    id_type = data.schema["id"].dataType.simpleString()
    dimensions = (data.select(F.size("vector")).first() or [1])[0]
    asked = usable_vectors(queries, id_col, vector_col, dimensions)
    random = np.random.default_rng(seed)
    hashing = Hashing(
        random.standard_normal((tables, dimensions + 1, hashes)), random.random((tables, hashes)) * width, width, longest
    )

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                keys = hashing.data_keys(_matrix(batch.column(1)), batch.column(2).to_numpy())
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(list(keys))], names=["id", "vector", "keys"])

    def visit(batches):
        for batch in batches:
            if batch.num_rows:
                keys = hashing.query_keys(_matrix(batch.column(1)), probes)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(list(keys))], names=["id", "vector", "keys"])

    schema = f"id {id_type}, vector array<double>, keys array<long>"
    placed = store(one_row_per_id(data).mapInArrow(place, schema), "vector-buckets")
    visits = store(one_row_per_id(asked).select("id", "vector").mapInArrow(visit, schema), "vector-visits")

    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda rows, most: rows.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= most)
    best = ranked(_meet(placed, visits, k), k * tables)  # a vector comes once a table
    found = store(best.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), "neighbours-found")

    enough = found.groupBy("query_id").count().filter(F.col("count") >= min(k, placed.count()))
    short = visits.join(enough, visits["id"] == enough["query_id"], "left_anti").select("id", "vector")
    short = store(short.withColumn("keys", F.array(F.lit(0).cast("long"))), "queries-short")
    if not short.isEmpty():
        everything = placed.select("id", "vector", F.array(F.lit(0).cast("long")).alias("keys"))
        complete = found.join(enough, "query_id", "left_semi")
        found = complete.unionByName(_meet(everything, short, k))
    return ranked(found, k).select("query_id", "rank", "vec_id", "score")
