"""The exact silhouette computes each distance once; fits for several numbers of clusters share their scans."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tillscope.operators import segments


def test_a_pair_of_blocks_gives_the_sums_of_both(spark):
    random = np.random.default_rng(5)
    points, cluster = random.normal(size=(50, 3)), random.integers(0, 3, 50)
    side = lambda name, block, rows: {
        f"{name}b": block, f"{name}id": rows, f"{name}c": cluster[rows], **{name + c: points[rows, i] for i, c in enumerate("xyz")}
    }
    pairs = [side("q", 0, np.arange(30)) | side("r", 1, np.arange(30, 50)), *(side("q", b, r) | side("r", b, r) for b, r in enumerate((np.arange(30), np.arange(30, 50))))]
    found = pd.concat(segments._block_distance_sums()(iter([pd.DataFrame(pairs)])))
    found = found.groupby(["customer_id", "own", "other"], as_index=False).sum()
    distances = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2))
    assert len(found) == 150
    for row in found.itertuples():
        assert row.own == cluster[row.customer_id]
        assert row.members == (cluster == row.other).sum()
        assert np.isclose(row.dist_sum, distances[row.customer_id, cluster == row.other].sum(), rtol=1e-12)


def test_a_sweep_scans_the_points_as_often_as_its_slowest_fit(spark, monkeypatch):
    random = np.random.default_rng(6)
    rows = [(i, *map(float, random.normal(size=3))) for i in range(200)]
    points = spark.createDataFrame(rows, "customer_id long, recency_z double, frequency_z double, monetary_z double")
    scans, scan = [], segments._lloyd_pass
    monkeypatch.setattr(segments, "_lloyd_pass", lambda *args: scans.append(1) or scan(*args))
    alone, costs = [], []
    for k in (2, 3):
        costs.append(segments.fit_kmeans(points, k=k, starts=2).cost)
        alone.append(len(scans))
        scans.clear()
    swept = segments.silhouette_sweep(points, ks=(2, 3), starts=2).collect()
    assert len(scans) == max(alone)
    assert [row["within_cluster_cost"] for row in swept] == costs
