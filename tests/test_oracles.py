"""Every exact batch and feed job against its reference SQL, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, data_dir, duckdb_frame

from tillscope.plans import batch, batch_sql, feed, feed_sql, steps, steps_sql
from tillscope.plans.batch_sql import with_base

BATCH = [
    "load_transactions", "clean_transactions", "data_quality_report", "removal_breakdown", "rejected_lines",
    "rare_countries", "duplicate_lines", "late_arrivals", "snapshot_date", "rfm_metrics", "rfm_table",
    "rfm_preview", "rfm_code_counts", "cooling_high_value", "purchase_stats", "churn_features", "churn_rate",
    "churn_threshold_sweep", "customer_cohorts", "cohort_counts", "cohort_retention", "retention_matrix",
    "cohort_revenue", "monthly_active_customers", "overview_kpis", "monthly_revenue", "top_countries",
    "invoice_totals", "monthly_kpis", "reorder_intervals", "standardize_rfm", "score_with_frozen_centroids",
    "segment_transitions", "winback_targets", "churn_rate_by_segment", "segment_model_drift", "rfm_grid",
    "cohort_revenue_retention", "cohort_comparison", "refund_signals", "churn_label_check", "churn_forecast_features",
    "segment_history", "products_bought_together",
]
FEED = ["ingest_feed_batches", "feed_rejects", "feed_batch_summary"]
STEPS = [
    "parse_invoice_ts", "drop_anonymous", "drop_returns", "drop_unpriced", "drop_rare_countries", "line_totals",
    "recency_score", "frequency_score", "monetary_score", "rfm_code", "churn_label", "cohort_assignment",
    "cohort_period", "cohort_pivot", "write_stage_table", "read_stage_table",
]
ORDERED = {"top_countries", "rfm_preview"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", BATCH)
def test_batch_job_matches_sql(spark, name, scale):
    tables = data_dir(scale)
    job = getattr(batch, name)
    assert_same_rows(job(spark, tables), getattr(batch_sql, f"{name.upper()}_SQL"), tables, ordered=name in ORDERED)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", STEPS)
def test_step_job_matches_sql(spark, name, scale):
    tables = data_dir(scale)
    assert_same_rows(getattr(steps, name)(spark, tables), getattr(steps_sql, f"{name.upper()}_SQL"), tables)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", FEED)
def test_feed_job_matches_sql(spark, name, scale):
    tables = data_dir(scale)
    assert_same_rows(getattr(feed, name)(spark, tables), getattr(feed_sql, f"{name.upper()}_SQL"), tables)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approximate_counts_within_five_percent(spark, scale):
    tables = data_dir(scale)
    exact_monthly = duckdb_frame(batch_sql.MONTHLY_ACTIVE_CUSTOMERS_SQL, tables)
    exact = {str(m)[:10]: a for m, a in zip(exact_monthly["month"], exact_monthly["active_customers"]) if a > 0}
    est = {str(r["month"]): r["active_customers_est"] for r in batch.approx_monthly_active(spark, tables).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    by_country = duckdb_frame(
        with_base("SELECT country, count(DISTINCT customer_id) AS n FROM clean WHERE country IS NOT NULL GROUP BY country"),
        tables,
    )
    exact_c = dict(zip(by_country["country"], by_country["n"]))
    est_c = {r["country"]: r["customers_est"] for r in batch.approx_customers_by_country(spark, tables).collect()}
    assert set(est_c) == set(exact_c)
    assert all(abs(est_c[c] - exact_c[c]) <= 0.05 * exact_c[c] for c in exact_c)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approximate_monetary_edges_within_rank_error(spark, scale):
    tables = data_dir(scale)
    spend = sorted(duckdb_frame(batch_sql.RFM_METRICS_SQL, tables)["monetary"].tolist())
    n = len(spend)
    edges = {r["edge_index"]: r["monetary_edge"] for r in batch.approx_monetary_edges(spark, tables).collect()}
    assert sorted(edges) == [1, 2, 3, 4]
    assert [edges[j] for j in range(1, 5)] == sorted(edges.values())
    for j, e in edges.items():
        at_or_below = sum(1 for v in spend if v <= e + 1e-9)
        assert abs(at_or_below - j * n / 5) <= 0.01 * n
