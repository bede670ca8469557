"""Hand-built edge cases for cleaning, scoring, cohorts, metrics and order values."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from helpers import raw_lines

from tillscope.operators import churn, cleaning, cohorts, reports, rfm, segments
from tillscope.sources.invoice_lines import load_transactions


def clean(spark, rows):
    return cleaning.clean_transactions(load_transactions(raw_lines(spark, rows)))


def test_cleaning_rules_and_report(spark):
    rows = [{"country": "A", "stock_code": str(i)} for i in range(9)] + [{"country": "A", "stock_code": "0"}]
    rows += [
        {"country": "A", "customer_id": None},
        {"country": "A", "quantity": 0},
        {"country": "A", "unit_price": 0.0},
        {"country": "A", "unit_price": float("nan")},
    ]
    rows += [{"country": "B"} for _ in range(9)] + [{"country": "B", "quantity": -1} for _ in range(3)]
    rows += [{"country": None}]
    loaded = load_transactions(raw_lines(spark, rows))
    kept = cleaning.clean_transactions(loaded).collect()
    assert len(kept) == 11
    assert sum(1 for r in kept if r["country"] is None) == 1
    report = cleaning.data_quality_report(loaded).first()
    assert (report["original_rows"], report["removed_rows"], report["final_rows"]) == (27, 16, 11)
    assert report["countries"] == 1
    breakdown = {r["rule"]: (r["removed"], r["remaining"]) for r in cleaning.removal_breakdown(loaded).collect()}
    assert breakdown == {"anonymous": (1, 26), "quantity": (4, 22), "price": (2, 20), "rare_country": (9, 11)}
    rejected = cleaning.rejected_lines(loaded)
    assert rejected.count() + len(kept) == loaded.count()


def test_invoice_time_parsing_is_strict(spark):
    texts = ["2011-02-28 10:00:00", "2011-02-30 10:00:00", "2011-13-01 10:00:00", "n/a", "", "   ",
             "01/02/2011 10:00", "2011-02-28T10:00:00", " 2011-02-28 10:00:00", None]
    loaded = load_transactions(raw_lines(spark, [{"invoice_date": t, "stock_code": str(i)} for i, t in enumerate(texts)]))
    got = {r["stock_code"]: r["invoice_ts"] for r in loaded.collect()}
    assert got["0"] == dt.datetime(2011, 2, 28, 10, 0)
    assert all(got[str(i)] is None for i in range(1, len(texts)))


def test_customer_numbers_and_nan_prices(spark):
    loaded = load_transactions(raw_lines(spark, [{"customer_id": 14641.0, "unit_price": float("nan")}])).first()
    assert loaded["customer_id"] == 14641
    assert loaded["unit_price"] is None


def test_recency_counts_whole_days_and_churn(spark):
    times = ["2011-12-09 12:50:00", "2011-12-08 18:00:00", "2011-09-10 12:51:00", "2011-09-10 12:50:00"]
    rows = [{"customer_id": float(i + 1), "invoice_no": str(i), "invoice_date": t, "country": None} for i, t in enumerate(times)]
    metrics = {r["customer_id"]: r["recency"] for r in rfm.rfm_metrics(clean(spark, rows)).collect()}
    assert metrics == {1: 1, 2: 1, 3: 90, 4: 91}
    labels = [1 if metrics[c] > churn.CHURN_DAYS else 0 for c in sorted(metrics)]
    assert labels == [0, 0, 0, 1]


def scores(spark, values, column):
    data = []
    for i, v in enumerate(values):
        row = {"customer_id": i + 1, "recency": 10, "frequency": 3, "monetary": 5.0}
        row[column] = v
        data.append((row["customer_id"], row["recency"], row["frequency"], float(row["monetary"])))
    df = spark.createDataFrame(data, "customer_id bigint, recency bigint, frequency bigint, monetary double")
    return [r for r in rfm.rfm_scores(df).orderBy("customer_id").collect()]


def test_frequency_score_bins_ranks(spark):
    got = [r["f_score"] for r in scores(spark, [4] * 7, "frequency")]
    assert got == [1, 1, 2, 3, 4, 5, 5]


def test_value_quintiles(spark):
    values = [1, 2, 2, 2, 3, 4, 5, 6, 7, 8]
    assert [r["m_score"] for r in scores(spark, values, "monetary")] == [1, 1, 1, 1, 3, 3, 4, 4, 5, 5]
    assert [r["r_score"] for r in scores(spark, values, "recency")] == [5, 5, 5, 5, 3, 3, 2, 2, 1, 1]
    assert [r["m_score"] for r in scores(spark, [1, 1, 1, 1, 1, 2, 3], "monetary")] == [1, 1, 1, 1, 1, 5, 5]
    codes = {r["rfm_score"] for r in scores(spark, values, "monetary")}
    assert all(len(c) == 3 for c in codes)


def test_single_customer_scores(spark):
    row = scores(spark, [7], "frequency")[0]
    assert (row["f_score"], row["rfm_score"][1]) == (1, "1")


def test_cluster_names_follow_formula_and_option(spark):
    cents = spark.createDataFrame(
        [(0, 1, 10.0, 20.0, 5000.0), (1, 1, 300.0, 8.0, 3000.0), (2, 1, 30.0, 1.0, 200.0), (3, 1, 200.0, 2.0, 100.0)],
        "cluster int, customers bigint, avg_recency double, avg_frequency double, avg_monetary double",
    )
    default = {r["cluster"]: r["segment"] for r in segments.cluster_labels(cents).collect()}
    assert default == {0: "Champions", 1: "At Risk", 2: "Lost", 3: "Promising"}
    option = {r["cluster"]: r["segment"] for r in segments.cluster_labels(cents, "highest_ranks").collect()}
    assert option == {0: "Champions", 1: "At Risk", 2: "Promising", 3: "Lost"}
    ranks = {r["cluster"]: (r["r_rank"], r["f_rank"], r["m_rank"]) for r in segments.cluster_labels(cents).collect()}
    assert ranks[2] == (2.0, 4.0, 3.0)


def test_cluster_names_tie_and_run_out(spark):
    tied = spark.createDataFrame([(0, 1, 5.0, 5.0, 5.0), (1, 1, 5.0, 5.0, 5.0)],
                                 "cluster int, customers bigint, avg_recency double, avg_frequency double, avg_monetary double")
    got = {r["cluster"]: (r["r_rank"], r["segment"]) for r in segments.cluster_labels(tied).collect()}
    assert got == {0: (1.5, "Champions"), 1: (1.5, "At Risk")}


def test_silhouette_of_two_line_clusters(spark):
    pts = spark.createDataFrame(
        [(1, 0, 0.0, 0.0, 0.0), (2, 0, 1.0, 0.0, 0.0), (3, 1, 4.0, 0.0, 0.0), (4, 1, 5.0, 0.0, 0.0)],
        "customer_id bigint, cluster int, recency_z double, frequency_z double, monetary_z double",
    )
    exact = segments.silhouette(pts).first()
    assert math.isclose(exact["silhouette"], (7 / 9 + 5 / 7) / 2, rel_tol=1e-12)
    est = segments.silhouette_estimate(pts).first()
    assert math.isclose(est["silhouette_est"], exact["silhouette"], rel_tol=1e-12)


def test_silhouette_singleton_and_single_cluster(spark):
    schema = "customer_id bigint, cluster int, recency_z double, frequency_z double, monetary_z double"
    pts = spark.createDataFrame([(1, 0, 0.0, 0.0, 0.0), (2, 0, 1.0, 0.0, 0.0), (3, 1, 9.0, 0.0, 0.0)], schema)
    s = segments.silhouette(pts).first()["silhouette"]
    a0, b0 = 1.0, 9.0
    a1, b1 = 1.0, 8.0
    assert math.isclose(s, ((b0 - a0) / b0 + (b1 - a1) / b1 + 0.0) / 3, rel_tol=1e-12)
    one = spark.createDataFrame([(1, 0, 0.0, 0.0, 0.0), (2, 0, 1.0, 0.0, 0.0)], schema)
    assert segments.silhouette(one).first()["silhouette"] is None


def test_cohort_retention_rounding_and_gaps(spark):
    rows = [{"customer_id": float(c), "invoice_no": f"d{c}", "invoice_date": "2010-12-31 10:00:00", "country": None} for c in range(16)]
    rows += [{"customer_id": 0.0, "invoice_no": "j1", "invoice_date": "2011-01-01 09:00:00", "country": None},
             {"customer_id": 0.0, "invoice_no": "j2", "invoice_date": "2011-01-01 11:00:00", "country": None}]
    rows += [{"customer_id": float(c), "invoice_no": f"m{c}", "invoice_date": "2011-03-15 10:00:00", "country": None} for c in range(5)]
    base = cohorts.cohort_retention(cohorts.cohort_counts(clean(spark, rows)))
    got = {(r["cohort_month"], r["period"]): r["retention_pct"] for r in base.collect()}
    assert got == {("2010-12", 0): 100.0, ("2010-12", 1): 6.2, ("2010-12", 3): 31.2}
    rows_null = rows + [{"customer_id": 99.0, "invoice_no": "x", "invoice_date": None, "country": None}]
    again = cohorts.cohort_retention(cohorts.cohort_counts(clean(spark, rows_null)))
    assert {(r["cohort_month"], r["period"]): r["retention_pct"] for r in again.collect()} == got
    matrix = cohorts.retention_matrix(base).first().asDict()
    assert matrix == {"cohort_month": "2010-12", "0": 100.0, "1": 6.2, "3": 31.2}


def test_stratified_quotas_and_split(spark):
    assert churn.split_quotas({0: 70, 1: 31}) == {0: 15, 1: 6}
    data = [(i, 0) for i in range(70)] + [(100 + i, 1) for i in range(31)]
    feats = spark.createDataFrame(data, "customer_id bigint, churn int")
    split = churn.stratified_split(feats).collect()
    test = [r for r in split if r["split"] == "test"]
    assert len(split) == 101 and len(test) == 21
    assert sum(1 for r in test if r["churn"] == 0) == 15
    again = {r["customer_id"] for r in churn.stratified_split(feats.repartition(3)).collect() if r["split"] == "test"}
    assert again == {r["customer_id"] for r in test}


def test_per_line_and_per_invoice_order_values(spark):
    rows = [
        {"invoice_no": "1", "invoice_date": "2011-01-05 10:00:00", "quantity": 1, "unit_price": 10.0, "stock_code": "a", "country": None},
        {"invoice_no": "1", "invoice_date": "2011-01-05 10:00:00", "quantity": 1, "unit_price": 20.0, "stock_code": "b", "country": None},
        {"invoice_no": "2", "invoice_date": "2011-03-05 10:00:00", "quantity": 1, "unit_price": 60.0, "stock_code": "a", "country": None},
    ]
    tx = clean(spark, rows)
    stats = churn.purchase_stats(tx).first()
    assert (stats["total_transactions"], stats["avg_order_value"], stats["unique_products"]) == (3, 30.0, 2)
    assert rfm.rfm_metrics(tx).first()["frequency"] == 2
    assert reports.overview_kpis(tx).first()["avg_invoice_value"] == 45.0
    months = [(r["month"].month, r["revenue"]) for r in cohorts.monthly_revenue(tx).orderBy("month").collect()]
    assert months == [(1, 30.0), (2, 0.0), (3, 60.0)]


def test_duplicates_group_nan_and_nulls(spark):
    rows = [{"unit_price": float("nan"), "customer_id": None}] * 2 + [{"ingest_ts": dt.datetime(2011, 2, 1)}, {}]
    got = {(r["customer_id"], r["copies"], r["loads"]) for r in cleaning.duplicate_lines(raw_lines(spark, rows)).collect()}
    assert got == {(None, 2, 1), (1.0, 2, 2)}


@pytest.mark.parametrize("parts", [1, 5])
def test_scores_ignore_partitioning(spark, parts):
    data = [(i, (i * 7) % 13 + 1, (i * 5) % 4 + 1, float((i * 11) % 17)) for i in range(1, 60)]
    df = spark.createDataFrame(data, "customer_id bigint, recency bigint, frequency bigint, monetary double")
    base = {r["customer_id"]: r["rfm_score"] for r in rfm.rfm_scores(df).collect()}
    other = {r["customer_id"]: r["rfm_score"] for r in rfm.rfm_scores(df.repartition(parts)).collect()}
    assert base == other


def brute_force_silhouette(points):
    import numpy as np

    xs = np.array([p[2:] for p in points])
    cl = np.array([p[1] for p in points])
    d = np.sqrt(((xs[:, None, :] - xs[None, :, :]) ** 2).sum(axis=2))
    s = []
    for i in range(len(points)):
        own = (cl == cl[i]) & (np.arange(len(points)) != i)
        if own.sum() == 0:
            s.append(0.0)
            continue
        a = d[i, own].mean()
        b = min(d[i, cl == c].mean() for c in set(cl) if c != cl[i])
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


def test_silhouette_blocks_match_brute_force(spark):
    points = [(i, (i * 7) % 3, float((i * 13) % 11), float((i * 5) % 7), float(i % 4)) for i in range(1, 41)]
    df = spark.createDataFrame(points, "customer_id bigint, cluster int, recency_z double, frequency_z double, monetary_z double")
    want = brute_force_silhouette(points)
    for block_rows in (2048, 7):
        got = segments.silhouette(df, block_rows=block_rows).first()["silhouette"]
        assert math.isclose(got, want, rel_tol=1e-9)
    est = segments.silhouette_estimate(df, per_cluster=1000).first()["silhouette_est"]
    assert math.isclose(est, want, rel_tol=1e-9)
