"""Invariants of the fitted models: k-means assignments and the churn forest."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from compare import data_dir
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tillscope.operators import churn, segments
from tillscope.plans import batch, inputs, refresh
from tillscope.session import scratch_path
from tillscope.sources.stage_tables import read_stage_table


def blobs(spark, per_blob=40, seed=3):
    rng = np.random.default_rng(seed)
    centres = [(0.0, 0.0, 0.0), (8.0, 0.0, 0.0), (0.0, 8.0, 0.0), (0.0, 0.0, 8.0)]
    rows, cid = [], 0
    for b, c in enumerate(centres):
        for p in rng.normal(size=(per_blob, 3)) * 0.5 + np.array(c):
            cid += 1
            rows.append((cid, b, float(p[0]), float(p[1]), float(p[2])))
    return spark.createDataFrame(rows, "customer_id bigint, blob int, recency_z double, frequency_z double, monetary_z double")


def nearest_own_mean(assigned):
    pts = assigned.select("cluster", *segments.Z_COLS).collect()
    means = {}
    for c in {p["cluster"] for p in pts}:
        members = np.array([[p[z] for z in segments.Z_COLS] for p in pts if p["cluster"] == c])
        means[c] = members.mean(axis=0)
    for p in pts:
        x = np.array([p[z] for z in segments.Z_COLS])
        own = np.linalg.norm(x - means[p["cluster"]])
        assert all(own <= np.linalg.norm(x - m) + 1e-9 for m in means.values())
    return means


def test_kmeans_recovers_separated_blobs(spark):
    df = blobs(spark)
    fit = segments.fit_kmeans(df.drop("blob"), k=4, starts=3)
    joined = fit.assigned.join(df.select("customer_id", "blob"), "customer_id")
    pairs = {(r["blob"], r["cluster"]) for r in joined.select("blob", "cluster").distinct().collect()}
    assert len(pairs) == 4 and len({b for b, _ in pairs}) == 4 and len({c for _, c in pairs}) == 4
    assert fit.assigned.count() == df.count()
    nearest_own_mean(fit.assigned)


def test_kmeans_on_customers_keeps_invariants(spark):
    z = segments.standardize(inputs.scored_customers(spark, data_dir("sf0.001")))
    fit = segments.fit_kmeans(z, k=4, starts=2)
    rows = fit.assigned.collect()
    assert len(rows) == len({r["customer_id"] for r in rows}) == z.count()
    assert {r["cluster"] for r in rows} == {0, 1, 2, 3}
    nearest_own_mean(fit.assigned)
    assert fit.cost >= 0


def test_segments_get_four_distinct_names(spark):
    scored = inputs.scored_customers(spark, data_dir("sf0.001"))
    fit = segments.fit_kmeans(segments.standardize(scored), k=4, starts=2)
    named = segments.customer_segments(scored, fit)
    names = {r["cluster"]: r["segment"] for r in named.select("cluster", "segment").distinct().collect()}
    assert sorted(names.values()) == sorted(segments.SEGMENT_NAMES)


def test_saved_forest_gives_the_same_scores(spark):
    tables = data_dir("sf0.001")
    out = scratch_path(spark, "churn-saved")
    metrics = batch.churn_model_training(spark, tables, out_dir=out).first()
    saved = batch.churn_predictions(spark, tables, model_dir=f"{out}/churn_model")
    written = read_stage_table(spark, f"{out}/predictions")
    assert saved.exceptAll(written).count() == 0 and written.exceptAll(saved).count() == 0
    importance = batch.feature_importance(spark, tables, model_dir=f"{out}/churn_model").collect()
    assert [r["feature"] for r in importance] == [r["feature"] for r in read_stage_table(spark, f"{out}/importance").orderBy(F.desc("importance"), "feature").collect()]
    assert metrics["test_rows"] > 0


def test_forest_does_not_depend_on_the_number_of_shuffle_partitions(spark):
    columns = [(F.col("customer_id") * step % 97).cast("double").alias(c) for step, c in enumerate(churn.CHURN_FEATURES, start=3)]
    features = spark.range(400).withColumnRenamed("id", "customer_id").select("customer_id", *columns, (F.col("customer_id") % 97 > 40).cast("int").alias("churn"))
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in ("8", "5"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            fitted = churn.train_churn_model(features, trees=5, max_depth=6)
            found.append(sorted((r["customer_id"], r["churn_probability"]) for r in fitted.test_scored.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


def test_scores_are_those_of_the_fitted_forest(spark):
    columns = [(F.pmod(F.xxhash64("customer_id", F.lit(c)), F.lit(50)) / 7).alias(c) for c in churn.CHURN_FEATURES]
    features = spark.range(600).withColumnRenamed("id", "customer_id").select("customer_id", *columns, (F.col("customer_id") % 3 == 0).cast("int").alias("churn"))
    fitted = churn.train_churn_model(features, trees=9)
    assembled = VectorAssembler(inputCols=fitted.feature_cols, outputCol="features").transform(features)
    expected = {r["customer_id"]: r["probability"][1] for r in fitted.model.transform(assembled).collect()}
    scored = churn.score(fitted.trees, features, fitted.feature_cols)
    found = {r["customer_id"]: r["churn_probability"] for r in scored.collect()}
    assert found.keys() == expected.keys() and len(set(found.values())) > 5
    assert all(math.isclose(found[c], expected[c], abs_tol=1e-12) for c in found)
    # The trees must not be sent to each task as part of the plan.
    assert "ArrowEvalPython" in scored._jdf.queryExecution().toString()


def test_churn_model_without_customers(spark):
    columns = ", ".join(f"{c} double" for c in [*churn.CHURN_FEATURES, "recency", "frequency", "monetary"])
    features = spark.createDataFrame([], f"customer_id bigint, {columns}, churn int")
    fitted = churn.train_churn_model(features)
    assert churn.churn_predictions(fitted, features).count() == churn.feature_importance(fitted).count() == 0


def test_frozen_fit_repeats_its_segments(spark):
    scored = inputs.scored_customers(spark, data_dir("sf0.001"))
    fit = segments.fit_kmeans(segments.standardize(scored), starts=2)
    named = segments.customer_segments(scored, fit)
    frozen = segments.freeze_model(named, fit, "now", dt.datetime(2024, 2, 1))
    scores = segments.score_frozen(scored, segments.frozen_model(frozen))
    same = named.select("customer_id", "cluster", "segment").intersect(scores.select("customer_id", "cluster", "segment"))
    assert same.count() == scored.count() > 0


def test_a_frozen_fit_joins_the_earlier_models(spark):
    tables, models = data_dir("sf0.001"), scratch_path(spark, "models")
    given = inputs.centroids(spark, tables).agg(F.max("centroid_id"), F.max("frozen_at")).first()
    first, second = (batch.freeze_segment_model(spark, tables, models_dir=models).collect() for _ in range(2))
    ids = [r["centroid_id"] for r in first + second]
    assert min(ids) > given[0] and len(set(ids)) == len(ids) == 8
    assert {r["model_id"] for r in first} == {"rfm-2024-01"} and min(r["frozen_at"] for r in first) > given[1]
    scores = batch.score_with_frozen_centroids(spark, tables, models_dir=models)
    segment = {r["cluster"]: r["segment"] for r in second}
    assert all(r["model_id"] == "rfm-2024-01" and r["segment"] == segment[r["cluster"]] for r in scores.collect())
    assert batch.score_with_frozen_centroids(spark, tables).first()["model_id"] != "rfm-2024-01"


def test_no_customers_no_clusters(spark):
    none = inputs.scored_customers(spark, data_dir("sf0.001")).limit(0)
    fit = segments.fit_kmeans(segments.standardize(none))
    assert fit.centres == [] and segments.customer_segments(none, fit).count() == 0


def test_refresh_scores_the_test_customers_once(spark, monkeypatch):
    job = refresh.Refresh(spark, data_dir("sf0.001"), scratch_path(spark, "refresh"))
    job.cleaning()
    job.scoring()
    plans, report, train = [], churn.churn_test_report, churn.train_churn_model
    monkeypatch.setattr(churn, "train_churn_model", lambda features: train(features, trees=3, max_depth=4))
    monkeypatch.setattr(
        churn, "churn_test_report", lambda fitted: plans.append(fitted.test_scored._jdf.queryExecution().toString()) or report(fitted)
    )
    job.churn()
    assert len(plans) == 1 and "mean_share" not in plans[0]
    assert job.read("churn_test_report").count() == 5
