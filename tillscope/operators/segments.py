"""Customer segments: standardization, k-means, cluster names, frozen models.

Clustering runs on the customer table (one row per customer), never on
lines. Model parameters that the scoring expressions need — k cluster
centres, three means and three deviations — are a handful of numbers and are
folded into the plan as literals, the same way MLlib ships its centres to
the executors.

Cluster names come from ranks of the clusters' mean raw values (1 = best:
low recency, high frequency, high spend; ties share the mean rank). Names are
picked in turn, each pick leaving the pool: Champions has the smallest
r + f + m, At Risk the smallest m - r, Lost the largest f + m - r, and the
rest are Promising. Ties go to the lowest cluster number.
"""

from __future__ import annotations

import datetime as dt
import math
import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.money import exact, money_sum
from tillscope.functions.timestamps import whole_days
from tillscope.operators.rfm import ts_literal
from tillscope.session import materialize

RAW_COLS = ["recency", "frequency", "monetary"]
Z_COLS = ["recency_z", "frequency_z", "monetary_z"]
K = 4
STARTS = 10
SEED = 42
MAX_ITER = 300
# Points that starting centres are drawn from, about, and the largest move of a centre that has settled.
START_SAMPLE = 10_000
SETTLED = 1e-9
SEGMENT_NAMES = ["Champions", "At Risk", "Lost", "Promising"]
# Largest frozen model or label table that is folded into a plan as literals.
MAX_MODEL_ROWS = 256


def standardize(rfm: DataFrame, raw_cols: Sequence[str] = RAW_COLS, key: str = "customer_id") -> DataFrame:
    """Z-scores of raw values with population mean and deviation over all rows.

    A zero deviation leaves the centred value (divides by 1).
    """
    stats = rfm.agg(
        *[F.avg(c).alias(f"{c}_mean") for c in raw_cols],
        *[F.stddev_pop(c).alias(f"{c}_sd") for c in raw_cols],
    ).first()
    cols = []
    for c in raw_cols:
        mean = stats[f"{c}_mean"]
        sd = stats[f"{c}_sd"]
        scale = sd if sd not in (None, 0.0) else 1.0
        mean = mean if mean is not None else 0.0
        cols.append(((F.col(c) - F.lit(mean)) / F.lit(scale)).cast("double").alias(f"{c}_z"))
    return rfm.select(key, *cols)


def _nearest(points: Sequence[Column], centres: Sequence[tuple[int, Sequence[float]]]) -> Column:
    """Struct (distance, cluster) of the nearest centre; ties go to the lowest cluster."""
    candidates = []
    for cluster, centre in sorted(centres, key=lambda c: c[0]):
        sq = sum(((p - F.lit(float(v))) * (p - F.lit(float(v))) for p, v in zip(points, centre)), F.lit(0.0))
        candidates.append(F.struct(F.sqrt(sq).alias("distance"), F.lit(int(cluster)).alias("cluster")))
    return F.array_min(F.array(*candidates))


@dataclass
class KMeansFit:
    """Assignments of the kept k-means start, with its cost and centres."""

    assigned: DataFrame
    cost: float
    centres: list[tuple[int, list[float]]]


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of each point in ``a`` to each in ``b``, a coordinate at a time."""
    total = np.zeros((len(a), len(b)))
    for x, y in zip(a.T, b.T):
        apart = np.subtract.outer(x, y)
        apart *= apart
        total += apart
    return total


def _cluster_of(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centre of each point and the squared distance to it."""
    squares = _squares(points, centres)
    nearest = squares.argmin(axis=1)
    return nearest, squares[np.arange(len(points)), nearest]


def _spread_centres(sample: np.ndarray, k: int, random: np.random.Generator) -> np.ndarray:
    """Starting centres: points of the sample, each drawn by its squared distance to those before it."""
    centres = sample[[random.integers(len(sample))]]
    while len(centres) < k:
        distance = _cluster_of(sample, centres)[1]
        total = distance.sum()
        chance = distance / total if total > 0 else None
        centres = np.vstack([centres, sample[random.choice(len(sample), p=chance)]])
    return centres


def _cluster_sums(starts: dict[int, np.ndarray]):
    """Per partition, start and cluster: points, their coordinates' sums and their cost."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {start: np.zeros((len(centres), centres.shape[1] + 2)) for start, centres in starts.items()}
        for batch in batches:
            points = batch.to_numpy(dtype=float)
            for start, centres in starts.items():
                nearest, squares = _cluster_of(points, centres)
                columns = [np.ones(len(points)), squares, *points.T]
                totals[start] += np.stack([np.bincount(nearest, c, len(centres)) for c in columns], axis=1)
        for start, rows in totals.items():
            yield pd.DataFrame({"start": start, "cluster": np.arange(len(rows)), "sums": list(rows)})

    return run


def _lloyd_pass(points: DataFrame, starts: dict[int, np.ndarray]) -> dict[int, tuple[np.ndarray, float]]:
    """One scan for all starts: the means of each one's clusters and its cost. A cluster without points keeps its centre."""
    width = 2 + next(iter(starts.values())).shape[1]
    totals = (
        points.mapInPandas(_cluster_sums(starts), "start int, cluster int, sums array<double>")
        .groupBy("start", "cluster")
        .agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
        .collect()
    )
    found = {start: (centres.copy(), 0.0) for start, centres in starts.items()}
    for row in sorted(totals, key=lambda r: (r["start"], r["cluster"])):
        means, cost = found[row["start"]]
        n, squares, *sums = row["sums"]
        if n:
            means[row["cluster"]] = np.array(sums) / n
        found[row["start"]] = means, cost + squares
    return found


def fit_kmeans(
    points: DataFrame,
    k: int = K,
    starts: int = STARTS,
    seed: int = SEED,
    max_iter: int = MAX_ITER,
    cols: Sequence[str] = Z_COLS,
    key: str = "customer_id",
) -> KMeansFit:
    """K-means with several seeded starts; keeps the lowest within-cluster sum of squares.

    Starting centres are spread over a fixed sample of at most ``START_SAMPLE``
    points. Each scan of the points then moves the centres of all starts that
    have not settled to the means of their clusters. A start has settled when no
    centre moves by more than ``SETTLED``, so that every point is nearest to the
    mean of its own cluster; ``max_iter`` scans end the fit in any case. Clusters
    are renumbered by their centres so the numbering is repeatable. Without
    points there are no clusters.
    """
    return next(fit_kmeans_for_each(points, [k], starts, seed, max_iter, cols, key))


def fit_kmeans_for_each(
    points: DataFrame,
    ks: Sequence[int],
    starts: int = STARTS,
    seed: int = SEED,
    max_iter: int = MAX_ITER,
    cols: Sequence[str] = Z_COLS,
    key: str = "customer_id",
) -> Iterator[KMeansFit]:
    """The fit of ``fit_kmeans`` for each number of clusters. All of them share their scans of the points."""
    cols = list(cols)
    data = materialize(points.select(key, *cols))
    rows = data.count()
    if not rows:
        yield from (KMeansFit(data.withColumn("cluster", F.lit(None).cast("int")), 0.0, []) for _ in ks)
        return

    buckets = 1 << 30
    share = F.lit(min(buckets, START_SAMPLE * buckets // rows))
    picked = data.filter(F.pmod(F.xxhash64(F.lit(seed), key), F.lit(buckets)) < share).orderBy(key).select(*cols).toPandas()
    sample = (picked if len(picked) else data.select(*cols).limit(max(ks)).toPandas()).to_numpy(dtype=float)

    moving = {
        n * starts + i: _spread_centres(sample, k, np.random.default_rng(seed + i)) for n, k in enumerate(ks) for i in range(starts)
    }
    settled: dict[int, tuple[np.ndarray, float]] = {}
    for _ in range(max_iter):
        found = _lloyd_pass(data.select(*cols), moving)
        settled |= {i: result for i, result in found.items() if np.abs(result[0] - moving[i]).max() <= SETTLED}
        moving = {i: means for i, (means, _) in found.items() if i not in settled}
        if not moving:
            break
    settled |= {i: found[i] for i in moving}

    for n in range(len(ks)):
        best, _ = min((settled[n * starts + i] for i in range(starts)), key=lambda result: result[1])
        nearest = _nearest([F.col(c) for c in cols], list(enumerate(sorted(best.tolist()))))
        assigned = materialize(data.select(key, *cols, nearest["cluster"].alias("cluster"), nearest["distance"].alias("_d")))
        groups = assigned.groupBy("cluster").agg(F.sum(F.col("_d") * F.col("_d")).alias("cost"), *[F.avg(c).alias(c) for c in cols]).collect()
        centres = sorted((r["cluster"], [r[c] for c in cols]) for r in groups)
        yield KMeansFit(assigned.drop("_d"), math.fsum(r["cost"] for r in groups), centres)


def fit_report(fit: KMeansFit, per_cluster: int = 1000) -> DataFrame:
    """One row describing a fit: k, customers, within-cluster cost and estimated silhouette."""
    sil = silhouette_estimate(fit.assigned, per_cluster=per_cluster).first()
    spark = fit.assigned.sparkSession
    return spark.createDataFrame(
        [(len(fit.centres), sil["customers"], fit.cost, sil["silhouette_est"])],
        "k int, customers bigint, within_cluster_cost double, silhouette_est double",
    )


def cluster_centroids(segmented: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Per cluster: customers and mean raw recency, frequency and spend."""
    return segmented.groupBy(F.col(cluster_col).cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("recency").alias("avg_recency"),
        F.avg("frequency").alias("avg_frequency"),
        F.avg("monetary").alias("avg_monetary"),
    )


def _lost_by_formula(x: Column) -> Column:
    """Largest f + m - r first (as a minimum of its negation)."""
    return -(x["f_rank"] + x["m_rank"] - x["r_rank"])


def _lost_by_highest_ranks(x: Column) -> Column:
    """Largest r + f + m first: worst on all three."""
    return -(x["r_rank"] + x["f_rank"] + x["m_rank"])


LOST_RULES = {"formula": _lost_by_formula, "highest_ranks": _lost_by_highest_ranks}


def cluster_labels(centroids: DataFrame, lost_rule: str = "formula") -> DataFrame:
    """Rank clusters on their means and name them (one row per cluster).

    The k centroid rows are gathered into one array, ranked and named with
    array expressions, and exploded back. ``lost_rule="formula"`` picks Lost
    by the largest f + m - r; ``"highest_ranks"`` picks it by the largest
    r + f + m (worst on all three) instead.
    """
    arr = centroids.agg(
        F.collect_list(
            F.struct(
                F.col("cluster").cast("int").alias("cluster"),
                F.col("avg_recency").alias("r"),
                F.col("avg_frequency").alias("f"),
                F.col("avg_monetary").alias("m"),
            )
        ).alias("c")
    )

    def avg_rank(field: str, better: str) -> Column:
        def rank(x: Column) -> Column:
            ahead = F.size(F.filter("c", lambda y: (y[field] < x[field]) if better == "low" else (y[field] > x[field])))
            tied = F.size(F.filter("c", lambda y: y[field] == x[field]))
            return ahead + (tied + 1) / 2.0

        return rank

    r_rank, f_rank, m_rank = avg_rank("r", "low"), avg_rank("f", "high"), avg_rank("m", "high")
    ranked = arr.select(
        F.transform(
            "c",
            lambda x: F.struct(
                x["cluster"].alias("cluster"),
                r_rank(x).cast("double").alias("r_rank"),
                f_rank(x).cast("double").alias("f_rank"),
                m_rank(x).cast("double").alias("m_rank"),
            ),
        ).alias("c")
    )

    def pick(pool: Column, score) -> Column:
        return F.array_min(F.transform(pool, lambda x: F.struct(score(x).alias("s"), x["cluster"].alias("cluster"))))["cluster"]

    if lost_rule not in LOST_RULES:
        raise ValueError(f"unknown lost_rule: {lost_rule}")
    lost_score = LOST_RULES[lost_rule]
    pool0 = F.col("c")
    champions = pick(pool0, lambda x: x["r_rank"] + x["f_rank"] + x["m_rank"])
    picked = ranked.withColumn("p1", champions)
    pool1 = F.filter("c", lambda x: x["cluster"] != F.col("p1"))
    picked = picked.withColumn("p2", pick(pool1, lambda x: x["m_rank"] - x["r_rank"]))
    pool2 = F.filter("c", lambda x: (x["cluster"] != F.col("p1")) & (x["cluster"] != F.col("p2")))
    picked = picked.withColumn("p3", F.when(F.col("p2").isNotNull(), pick(pool2, lost_score)))
    rows = picked.select(F.explode("c").alias("x"), "p1", "p2", "p3")
    segment = (
        F.when(F.col("x.cluster") == F.col("p1"), F.lit(SEGMENT_NAMES[0]))
        .when(F.col("x.cluster") == F.col("p2"), F.lit(SEGMENT_NAMES[1]))
        .when(F.col("x.cluster") == F.col("p3"), F.lit(SEGMENT_NAMES[2]))
        .otherwise(F.lit(SEGMENT_NAMES[3]))
    )
    return rows.select("x.cluster", "x.r_rank", "x.f_rank", "x.m_rank", segment.alias("segment"))


def assign_segments(customers: DataFrame, labels: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Attach each cluster's name; the label table has one row per cluster (broadcast)."""
    names = labels.select(F.col("cluster").alias(cluster_col), "segment")
    return customers.join(F.broadcast(names), cluster_col, "left")


def segment_profile(segments: DataFrame) -> DataFrame:
    """Per segment: customers and mean R, F, M rounded half-even to two places."""
    return segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.bround(F.avg("recency"), 2).alias("avg_recency"),
        F.bround(F.avg("frequency"), 2).alias("avg_frequency"),
        F.bround(F.avg("monetary"), 2).alias("avg_monetary"),
    )


def segment_sizes(segments: DataFrame) -> DataFrame:
    """Customers per segment, largest first (ties by name)."""
    return (
        segments.groupBy("segment")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.desc("customers"), F.asc("segment"))
    )


def segment_avg_revenue(segments: DataFrame) -> DataFrame:
    """Unrounded mean spend per segment."""
    return segments.groupBy("segment").agg(F.avg("monetary").alias("avg_monetary"))


def segment_points(segments: DataFrame) -> DataFrame:
    """Per customer: raw R, F, M and segment (the scatter chart's data)."""
    return segments.select("customer_id", "recency", "frequency", "monetary", "segment")


def customer_segments(rfm: DataFrame, fit: KMeansFit, lost_rule: str = "formula") -> DataFrame:
    """Scored customers with their k-means cluster and its name."""
    clustered = rfm.join(fit.assigned.select("customer_id", "cluster"), "customer_id")
    labels = cluster_labels(cluster_centroids(clustered), lost_rule)
    return assign_segments(clustered, labels)


# ---------------------------------------------------------------- silhouette


#: Distances held at once, so that they stay in a processor's cache.
TILE = 1 << 17


def _sorted_block(cluster: np.ndarray, *coordinates: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Points in the order of their clusters: that order, the points, the clusters and where each begins."""
    order = np.argsort(cluster, kind="stable")
    clusters, starts = np.unique(cluster[order], return_index=True)
    return order, np.column_stack(coordinates)[order], clusters, starts


def _block_distance_sums():
    """A task function: for each pair of blocks, per point of either and cluster
    of the other, the sum of Euclidean distances and the number of points.

    Each distance is computed once and counts for both of its points. The pair
    of a block with itself holds every distance twice, so only one side is taken.
    """

    def sums(ids, own, order, clusters, sizes, totals):
        return pd.DataFrame(
            {
                "customer_id": np.repeat(ids[order], len(clusters)),
                "own": np.repeat(own[order].astype(np.int32), len(clusters)),
                "other": np.tile(clusters.astype(np.int32), len(ids)),
                "dist_sum": totals.ravel(),
                "members": np.tile(sizes.astype(np.int64), len(ids)),
            }
        )

    def run(batches):
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                q_order, q, q_clusters, q_starts = _sorted_block(row.qc, row.qx, row.qy, row.qz)
                r_order, r, r_clusters, r_starts = _sorted_block(row.rc, row.rx, row.ry, row.rz)
                to_r, to_q = np.empty((len(q), len(r_clusters))), np.zeros((len(q_clusters), len(r)))
                q_ends, step = np.append(q_starts[1:], len(q)), max(1, TILE // len(r))
                for c, (first, end) in enumerate(zip(q_starts, q_ends)):
                    for i in range(first, end, step):
                        rows = slice(i, min(i + step, end))
                        distances = _squares(q[rows], r)
                        np.sqrt(distances, out=distances)
                        to_r[rows] = np.add.reduceat(distances, r_starts, axis=1)
                        to_q[c] += distances.sum(axis=0)
                yield sums(row.qid, row.qc, q_order, r_clusters, np.diff(np.append(r_starts, len(r))), to_r)
                if row.qb != row.rb:
                    yield sums(row.rid, row.rc, r_order, q_clusters, q_ends - q_starts, to_q.T)

    return run


_SUMS_SCHEMA = "customer_id bigint, own int, other int, dist_sum double, members bigint"


def _silhouette_from_sums(sums: DataFrame, self_counted: bool) -> DataFrame:
    """Per point silhouette from per-(point, cluster) distance sums and member counts."""
    own = F.col("own") == F.col("other")
    totals = sums.groupBy("customer_id", "own", "other").agg(
        F.sum("dist_sum").alias("dist_sum"), F.sum("members").alias("members")
    )
    per_point = totals.groupBy("customer_id", "own").agg(
        F.sum(F.when(own, F.col("dist_sum"))).alias("own_sum"),
        F.sum(F.when(own, F.col("members"))).alias("own_members"),
        F.min(F.when(~own, F.col("dist_sum") / F.col("members"))).alias("b"),
    )
    others = F.col("own_members") - (1 if self_counted else 0)
    a = F.when(others > 0, F.col("own_sum") / others)
    top = F.greatest(a, F.col("b"))
    s = F.when(others <= 0, F.lit(0.0)).when(top == 0, F.lit(0.0)).otherwise((F.col("b") - a) / top)
    return per_point.select("customer_id", "own", F.coalesce(s, F.lit(0.0)).alias("s"))


#: Up to this many customers, the exact silhouette takes minutes (10^11 distances), not hours.
MOST_EXACT_CUSTOMERS = 300_000
#: Blocks of the exact silhouette at least, if they hold a thousand customers each: enough pairs for many tasks.
LEAST_BLOCKS = 32


def silhouette(points: DataFrame, cluster_col: str = "cluster", cols: Sequence[str] = Z_COLS, block_rows: int = 16_384) -> DataFrame:
    """Exact mean Euclidean silhouette over all points.

    The silhouette is defined over all pairs of points, so its exact cost is
    quadratic. Points are hashed into blocks of at most about ``block_rows``.
    Each two blocks, and each block with itself, meet in one task, where
    vectorized code computes every distance once and emits only
    per-(point, cluster) sums. Shuffled data is O(n * blocks), never O(n^2)
    rows. Warns above ``MOST_EXACT_CUSTOMERS``; use ``silhouette_estimate`` there.
    """
    cols = list(cols)
    pts = materialize(points.select("customer_id", F.col(cluster_col).cast("int").alias("cluster"), *cols))
    n = pts.count()
    if n > MOST_EXACT_CUSTOMERS:
        warnings.warn(f"the exact silhouette compares all pairs of {n} customers; silhouette_estimate takes one pass", stacklevel=2)
    blocks_n = max(1, math.ceil(n / block_rows), min(LEAST_BLOCKS, n // 1024))
    blocks = pts.groupBy(F.pmod(F.xxhash64("customer_id"), F.lit(blocks_n)).cast("bigint").alias("block")).agg(
        F.collect_list(F.struct("customer_id", "cluster", *[F.col(c).alias(f"v{i}") for i, c in enumerate(cols)])).alias("p")
    )
    names = {"id": "customer_id", "c": "cluster", "x": "v0", "y": "v1", "z": "v2"}

    def side(own: str, partners: Column) -> DataFrame:
        other = "rb" if own == "q" else "qb"
        return blocks.select(F.col("block").alias(f"{own}b"), F.explode(partners).alias(other), *[F.col(f"p.{c}").alias(own + name) for name, c in names.items()])

    # A pair is a key of its own, so that pairs spread evenly over the tasks.
    query = side("q", F.sequence("block", F.lit(blocks_n - 1).cast("bigint")))
    reference = side("r", F.sequence(F.lit(0).cast("bigint"), "block"))
    sums = query.join(reference.hint("merge"), ["qb", "rb"]).mapInPandas(_block_distance_sums(), _SUMS_SCHEMA)
    per_point = _silhouette_from_sums(sums, self_counted=True)
    clusters = pts.agg(F.count_distinct("cluster").alias("clusters"), F.count(F.lit(1)).alias("customers")).first()
    result = per_point.agg(F.avg("s").alias("silhouette"))
    return result.select(
        F.when(F.lit(clusters["clusters"]) >= 2, F.col("silhouette")).alias("silhouette"),
        F.lit(clusters["customers"]).cast("bigint").alias("customers"),
        F.lit(clusters["clusters"]).cast("bigint").alias("clusters"),
    )


#: Customers whose distances to the sample are held at once.
DISTANCE_ROWS = 64


def _sample_distance_sums(sample: pd.DataFrame):
    """Per point and sampled cluster: distance sums to the (bounded) reference sample."""
    sample = sample.sort_values("cluster", kind="stable")
    ref = sample[["v0", "v1", "v2"]].to_numpy(dtype=float)
    ref_id = sample["customer_id"].to_numpy()
    clusters, starts, sizes = np.unique(sample["cluster"].to_numpy(), return_index=True, return_counts=True)

    def run(batches):
        for pdf in (batch[i : i + DISTANCE_ROWS] for batch in batches for i in range(0, len(batch), DISTANCE_ROWS)):
            qid = pdf["customer_id"].to_numpy()
            d = _squares(pdf[["v0", "v1", "v2"]].to_numpy(dtype=float), ref)
            np.sqrt(d, out=d)
            members = np.tile(sizes, (len(pdf), 1))
            if np.isin(qid, ref_id).any():
                point, itself = np.nonzero(qid[:, None] == ref_id[None, :])
                d[point, itself] = 0.0
                np.subtract.at(members, (point, np.searchsorted(starts, itself, side="right") - 1), 1)
            yield pd.DataFrame(
                {
                    "customer_id": np.repeat(qid.astype(np.int64), len(clusters)),
                    "own": np.repeat(pdf["cluster"].to_numpy().astype(np.int32), len(clusters)),
                    "other": np.tile(clusters.astype(np.int32), len(pdf)),
                    "dist_sum": np.add.reduceat(d, starts, axis=1).ravel(),
                    "members": members.ravel().astype(np.int64),
                }
            )

    return run


def silhouette_estimate(
    points: DataFrame,
    cluster_col: str = "cluster",
    cols: Sequence[str] = Z_COLS,
    per_cluster: int = 1000,
    seed: int = SEED,
) -> DataFrame:
    """Silhouette estimated against a bounded reference sample, for every point.

    Each cluster contributes at most ``per_cluster`` reference points, chosen
    by the lowest seeded hash values (a repeatable uniform sample), so the
    broadcast sample is bounded by k x ``per_cluster`` rows whatever the data
    size. Every point's mean distances to each cluster are estimated from
    that sample (excluding the point itself) and the silhouette is averaged
    over all points; true cluster sizes decide the one-member rule.
    """
    cols = list(cols)
    pts = materialize(
        points.select(
            "customer_id",
            F.col(cluster_col).cast("int").alias("cluster"),
            *[F.col(c).alias(f"v{i}") for i, c in enumerate(cols)],
            (F.xxhash64(F.lit(seed), "customer_id").bitwiseAND(F.lit((1 << 52) - 1)) / float(1 << 52)).alias("_u"),
        )
    )
    sizes = {r["cluster"]: r["n"] for r in pts.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) > MAX_MODEL_ROWS:
        raise ValueError(f"too many clusters for a bounded sample: {len(sizes)}")
    rate = F.lit(1.0)
    for c, n_c in sizes.items():
        rate = F.when(F.col("cluster") == c, F.lit(min(1.0, 2.0 * per_cluster / n_c))).otherwise(rate)
    candidates = pts.filter(F.col("_u") < rate)
    ordered = Window.partitionBy("cluster").orderBy("_u", "customer_id")
    sample = (
        candidates.withColumn("_r", F.row_number().over(ordered))
        .filter(F.col("_r") <= per_cluster)
        .select("customer_id", "cluster", "v0", "v1", "v2")
        .toPandas()
    )
    sums = pts.select("customer_id", "cluster", "v0", "v1", "v2").mapInPandas(
        _sample_distance_sums(sample), _SUMS_SCHEMA
    )
    per_point = _silhouette_from_sums(sums, self_counted=False)
    size_of = F.lit(None).cast("bigint")
    for c, n_c in sizes.items():
        size_of = F.when(F.col("own") == c, F.lit(n_c)).otherwise(size_of)
    per_point = per_point.withColumn("s", F.when(size_of <= 1, F.lit(0.0)).otherwise(F.col("s")))
    total = sum(sizes.values())
    return per_point.agg(F.avg("s").alias("s")).select(
        F.when(F.lit(len(sizes)) >= 2, F.col("s")).alias("silhouette_est"),
        F.lit(total).cast("bigint").alias("customers"),
        F.lit(len(sizes)).cast("bigint").alias("clusters"),
    )


def silhouette_sweep(
    points: DataFrame, ks: Sequence[int] = range(2, 9), starts: int = STARTS, seed: int = SEED, per_cluster: int = 1000
) -> DataFrame:
    """Within-cluster cost and estimated silhouette of k-means fits for each k."""
    rows = []
    spark = points.sparkSession
    for k, fit in zip(ks, fit_kmeans_for_each(points, ks, starts=starts, seed=seed)):
        sil = silhouette_estimate(fit.assigned, per_cluster=per_cluster).first()
        rows.append((int(k), fit.cost, sil["silhouette_est"], sil["customers"], sil["clusters"]))
    return spark.createDataFrame(
        rows, "k int, within_cluster_cost double, silhouette_est double, customers bigint, clusters bigint"
    )


# ------------------------------------------------------------ frozen models


@dataclass
class FrozenModel:
    """One frozen scaler-and-centres model."""

    model_id: str
    means: list[float]
    stds: list[float]
    centres: list[tuple[int, list[float]]]
    names: dict[int, str]


def frozen_model(centroids: DataFrame, model_id: str | None = None) -> FrozenModel:
    """Load one model from the frozen-centroid table; default the latest frozen.

    Where a name was used again, it stands for the latest model of that name.
    The table is small and fixed (one row per model and cluster); only the
    chosen model's rows reach the driver, and their number is checked.
    """
    if model_id is None:
        latest = centroids.agg(F.max_by("model_id", F.struct("frozen_at", "model_id")).alias("m")).first()["m"]
        if latest is None:
            raise ValueError("no frozen model")
        model_id = latest
    named = centroids.filter(F.col("model_id") == model_id)
    frozen_at = named.agg(F.max("frozen_at").alias("t")).first()["t"]
    rows = named.filter(F.col("frozen_at") == ts_literal(frozen_at)).limit(MAX_MODEL_ROWS + 1).collect()
    if not rows:
        raise ValueError(f"unknown model: {model_id}")
    if len(rows) > MAX_MODEL_ROWS:
        raise ValueError(f"model {model_id} has too many clusters")
    first = rows[0]
    return FrozenModel(
        model_id=model_id,
        means=[first[f"{c}_mean"] for c in RAW_COLS],
        stds=[first[f"{c}_std"] for c in RAW_COLS],
        centres=[(r["cluster"], [r[f"{c}_center"] for c in RAW_COLS]) for r in rows],
        names={r["cluster"]: r["segment"] for r in rows},
    )


def freeze_model(segmented: DataFrame, fit: KMeansFit, model_id: str, frozen_at: dt.datetime, first_id: int = 0) -> DataFrame:
    """A fit as rows of the frozen-model table, one per cluster, with which ``score_frozen`` repeats its segments.

    Rows are numbered from ``first_id`` on. ``segmented`` holds the customers that the fit standardized, with their
    clusters' names. A value without deviation is scaled by 1.
    """
    scale = segmented.agg(
        *[F.avg(c).alias(f"{c}_mean") for c in RAW_COLS],
        *[F.coalesce(F.nullif(F.stddev_pop(c), F.lit(0.0)), F.lit(1.0)).alias(f"{c}_std") for c in RAW_COLS],
    ).first()
    centres = segmented.sparkSession.createDataFrame(
        [(cluster, *map(float, centre)) for cluster, centre in fit.centres],
        "cluster int, " + ", ".join(f"{c}_center double" for c in RAW_COLS),
    )
    rows = centres.join(segmented.groupBy("cluster").agg(F.first("segment").alias("segment")), "cluster")
    return rows.select(
        (F.lit(first_id) + F.col("cluster")).cast("bigint").alias("centroid_id"),
        F.lit(model_id).alias("model_id"),
        F.lit(frozen_at.isoformat(sep=" ")).cast("timestamp_ntz").alias("frozen_at"),
        "cluster",
        "segment",
        *[F.lit(scale[f"{c}_{part}"]).cast("double").alias(f"{c}_{part}") for part in ("mean", "std") for c in RAW_COLS],
        *[f"{c}_center" for c in RAW_COLS],
    )


def _segment_name(model: FrozenModel, cluster: Column) -> Column:
    name = F.lit(None).cast("string")
    for c, s in sorted(model.names.items()):
        name = F.when(cluster == c, F.lit(s)).otherwise(name)
    return name


def score_frozen(states: DataFrame, model: FrozenModel, keys: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Nearest frozen centre in the model's standardized space, with its segment, for each state named by ``keys``."""
    z = [(F.col(c) - F.lit(float(m))) / F.lit(float(s)) for c, m, s in zip(RAW_COLS, model.means, model.stds)]
    near = states.select(*keys, _nearest(z, model.centres).alias("_n"))
    return near.select(
        *keys,
        F.lit(model.model_id).alias("model_id"),
        F.col("_n.cluster").cast("int").alias("cluster"),
        _segment_name(model, F.col("_n.cluster")).alias("segment"),
        F.col("_n.distance").alias("distance"),
    )


def states_at_cutoffs(clean: DataFrame, cutoffs: Sequence) -> DataFrame:
    """Per customer, recency/frequency/monetary using only lines before each cutoff.

    One pass: a (customer, invoice) partial aggregate with one conditional
    column set per cutoff, then a per-customer aggregate. Columns are suffixed
    with the cutoff's position: ``recency_0``, ``frequency_0``, ...
    """
    aggs = []
    for i, c in enumerate(cutoffs):
        before = F.col("invoice_ts") < ts_literal(c)
        aggs += [
            F.max(F.when(before, F.col("invoice_ts"))).alias(f"last_{i}"),
            F.sum(F.when(before, exact(F.col("total_price")))).alias(f"spend_{i}"),
            F.count_if(before).alias(f"lines_{i}"),
        ]
    partials = clean.groupBy("customer_id", "invoice_no").agg(*aggs)
    per_customer = []
    for i, _ in enumerate(cutoffs):
        per_customer += [
            F.max(f"last_{i}").alias(f"last_{i}"),
            F.count_if(F.col("invoice_no").isNotNull() & (F.col(f"lines_{i}") > 0)).alias(f"frequency_{i}"),
            F.sum(f"spend_{i}").cast("double").alias(f"monetary_{i}"),
        ]
    states = partials.groupBy("customer_id").agg(*per_customer)
    out = [F.col("customer_id")]
    for i, c in enumerate(cutoffs):
        out += [
            F.col(f"last_{i}").isNotNull().alias(f"has_{i}"),
            whole_days(F.col(f"last_{i}"), ts_literal(c)).cast("bigint").alias(f"recency_{i}"),
            F.col(f"frequency_{i}"),
            F.coalesce(F.col(f"monetary_{i}"), F.lit(0.0)).alias(f"monetary_{i}"),
        ]
    return states.select(*out)


def segment_transitions(clean: DataFrame, model: FrozenModel, first_cutoff, second_cutoff) -> DataFrame:
    """Customers moving from their segment at the first cutoff to that at the second."""
    states = materialize(states_at_cutoffs(clean, [first_cutoff, second_cutoff]))

    def segments_at(i: int) -> DataFrame:
        s = states.filter(F.col(f"has_{i}")).select(
            "customer_id",
            F.col(f"recency_{i}").alias("recency"),
            F.col(f"frequency_{i}").alias("frequency"),
            F.col(f"monetary_{i}").alias("monetary"),
        )
        return score_frozen(s, model).select("customer_id", F.col("segment").alias(f"seg_{i}"))

    moved = segments_at(1).join(segments_at(0), "customer_id", "left")
    return moved.groupBy(
        F.coalesce(F.col("seg_0"), F.lit("New")).alias("from_segment"), F.col("seg_1").alias("to_segment")
    ).agg(F.count(F.lit(1)).alias("customers"))


def segment_model_drift(metrics: DataFrame, old: FrozenModel, new: FrozenModel) -> DataFrame:
    """Customers by their segments under two models: what changes only because one model replaces the other."""
    scored = lambda model, name: score_frozen(metrics, model).select("customer_id", F.col("segment").alias(name))
    both = metrics.select("customer_id", "monetary").join(scored(old, "old_segment"), "customer_id").join(scored(new, "new_segment"), "customer_id")
    return both.groupBy("old_segment", "new_segment").agg(F.count(F.lit(1)).alias("customers"), money_sum(F.col("monetary")).alias("revenue"))


def winback_targets(scores: DataFrame, rfm: DataFrame, segment: str = "At Risk") -> DataFrame:
    """Customers of one frozen-model segment with their RFM values and distance."""
    return (
        scores.filter(F.col("segment") == segment)
        .select("customer_id", "distance")
        .join(rfm.select("customer_id", "recency", "frequency", "monetary", "rfm_score"), "customer_id")
        .select("customer_id", "recency", "frequency", "monetary", "rfm_score", "distance")
    )


def churn_rate_by_segment(scores: DataFrame, features: DataFrame) -> DataFrame:
    """Churn rate of each frozen-model segment."""
    return (
        scores.select("customer_id", "segment")
        .join(features.select("customer_id", "churn"), "customer_id")
        .groupBy("segment")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("churn") == 1).alias("churned"))
        .select("segment", "customers", "churned", (F.col("churned") / F.col("customers")).alias("churn_rate"))
    )
