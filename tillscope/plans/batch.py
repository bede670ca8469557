"""Batch jobs over the invoice tables, one function per report or stage table.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame. Jobs whose
result is a stage table also write it (whole or not at all) under
``out_dir``, by default a fresh folder under the session's checkpoint
directory, and return the written table.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.operators import (
    baskets, churn, cleaning, cohorts, evaluation, forecast, refunds, reports, rfm, segment_history as history, segments,
)
from tillscope.plans import inputs
from tillscope.session import checkpoint_dir, materialize, scratch_path, table_path
from tillscope.sources.stage_tables import content_version, is_committed, is_complete, list_dirs, read_stage_table, write_stage_table

FIRST_CUTOFF = dt.datetime(2023, 10, 1)
SECOND_CUTOFF = dt.datetime(2024, 1, 1)
MONETARY_EDGE_ACCURACY = 10_000


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    base = out_dir or scratch_path(spark, "stages")
    return f"{base.rstrip('/')}/{name}"


# ------------------------------------------------------------------ loading


def load_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed invoice lines, one per raw line."""
    return inputs.loaded_lines(spark, tables_dir)


def clean_transactions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the transactions table; the data quality report is written beside it."""
    base = out_dir or scratch_path(spark, "stages")
    written = write_stage_table(inputs.clean_lines(spark, tables_dir), _out(spark, base, "transactions"))
    write_stage_table(
        cleaning.data_quality_report(inputs.loaded_lines(spark, tables_dir)), _out(spark, base, "data_quality_report")
    )
    return written


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of cleaning."""
    return cleaning.data_quality_report(inputs.loaded_lines(spark, tables_dir))


def removal_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines removed by each cleaning rule, in order."""
    return cleaning.removal_breakdown(inputs.loaded_lines(spark, tables_dir))


def rejected_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the quarantine of removed lines with their reason."""
    return write_stage_table(
        cleaning.rejected_lines(inputs.loaded_lines(spark, tables_dir)), _out(spark, out_dir, "rejected_lines")
    )


def rare_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries dropped for having too few lines."""
    loaded = inputs.loaded_lines(spark, tables_dir)
    return cleaning.rare_countries(loaded.filter(cleaning.passes_first_rules()))


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines stored more than once."""
    return cleaning.duplicate_lines(inputs.raw_lines(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delay of dated lines per invoice month."""
    return reports.late_arrivals(inputs.loaded_lines(spark, tables_dir))


# ---------------------------------------------------------------------- RFM


def snapshot_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scoring reference time."""
    return rfm.snapshot_date(inputs.clean_lines(spark, tables_dir))


def rfm_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer recency, frequency and spend."""
    return inputs.metrics(spark, tables_dir)


def rfm_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the scored customer table."""
    return write_stage_table(inputs.scored_customers(spark, tables_dir), _out(spark, out_dir, "rfm"))


def rfm_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five scored customers with the lowest numbers."""
    return rfm.rfm_preview(inputs.scored_customers(spark, tables_dir))


def rfm_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per RFM code."""
    return rfm.rfm_code_counts(inputs.scored_customers(spark, tables_dir))


def rfm_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and revenue per pair of recency and frequency scores."""
    return rfm.rfm_grid(inputs.scored_customers(spark, tables_dir))


def cooling_high_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top spenders going quiet but not yet churned."""
    return rfm.cooling_high_value(inputs.scored_customers(spark, tables_dir))


def approx_monetary_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate spend quintile edges from a mergeable quantile sketch."""
    edges = inputs.metrics(spark, tables_dir).agg(
        F.percentile_approx("monetary", [0.2, 0.4, 0.6, 0.8], MONETARY_EDGE_ACCURACY).alias("e")
    )
    return edges.select(F.posexplode("e").alias("i", "monetary_edge")).select(
        (F.col("i") + 1).cast("int").alias("edge_index"), "monetary_edge"
    )


# -------------------------------------------------------------------- churn


def purchase_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer line count, mean line total and distinct products."""
    return churn.purchase_stats(inputs.clean_lines(spark, tables_dir))


def churn_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The churn feature table."""
    return inputs.features(spark, tables_dir)


def churn_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of customers labelled churned."""
    return churn.churn_rate(inputs.features(spark, tables_dir))


def churn_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate under several silence thresholds."""
    return churn.churn_threshold_sweep(inputs.scored_customers(spark, tables_dir))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact stratified 80/20 split of customers."""
    return churn.stratified_split(inputs.features(spark, tables_dir))


def churn_model_training(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the churn forest, write predictions, importances and the model, return test metrics.

    The model goes to ``<out_dir>/churn_model``; pass that folder as
    ``model_dir`` to the prediction and importance jobs to reuse the fit.
    """
    base = out_dir or scratch_path(spark, "stages")
    feats = inputs.features(spark, tables_dir)
    fitted = churn.train_churn_model(feats)
    write_stage_table(churn.churn_predictions(fitted, feats), _out(spark, base, "predictions"))
    write_stage_table(churn.feature_importance(fitted), _out(spark, base, "importance"))
    churn.save_model(fitted, _out(spark, base, "churn_model"))
    return churn.training_metrics(fitted)


def _fitted(spark: SparkSession, tables_dir: str, feats: DataFrame, model_dir: str | None) -> churn.ChurnModel:
    """The forest saved in ``model_dir`` or, without one, that of these tables, fitted and saved on first use."""
    if model_dir is not None:
        return churn.load_model(spark, model_dir, feats)
    version = content_version(spark, table_path(tables_dir, "invoice_lines"))
    shared = f"{checkpoint_dir(spark)}/churn-forest-{hashlib.sha256(version.encode()).hexdigest()[:16]}"
    for name in list_dirs(spark, shared):
        if is_committed(spark, f"{shared}/{name}/features"):
            return churn.load_model(spark, f"{shared}/{name}", feats)
    return churn.train_churn_model(feats, model_dir=f"{shared}/{uuid.uuid4().hex[:12]}")


def churn_predictions(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Class and probability for every customer from the fitted forest."""
    feats = inputs.features(spark, tables_dir)
    return materialize(churn.churn_predictions(_fitted(spark, tables_dir, feats, model_dir), feats))


def feature_importance(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Impurity importance of the churn features."""
    return churn.feature_importance(_fitted(spark, tables_dir, inputs.features(spark, tables_dir), model_dir))


def churn_risk_ranking(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """The twenty customers the forest rates most likely to churn."""
    return churn.top_churn_risk(churn_predictions(spark, tables_dir, model_dir))


def churn_test_report(spark: SparkSession, tables_dir: str, model_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write and return the forest's precision, recall, F1 and support per class on its test customers."""
    fitted = _fitted(spark, tables_dir, inputs.features(spark, tables_dir), model_dir)
    return write_stage_table(churn.churn_test_report(fitted), _out(spark, out_dir, "churn_test_report"))


def churn_calibration(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Predicted churn probability beside the observed rate, per tenth of the test customers."""
    return churn.churn_calibration(_fitted(spark, tables_dir, inputs.features(spark, tables_dir), model_dir))


def churn_label_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers labelled churned at the start of each month, and how many of them came back."""
    return forecast.churn_label_check(inputs.clean_lines(spark, tables_dir))


def refund_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with refunds: how much went back and whether they bought again since."""
    return refunds.refund_signals(inputs.loaded_lines(spark, tables_dir), inputs.clean_lines(spark, tables_dir))


# ---------------------------------------------------------------- forecasts


def churn_forecast_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers as known at three cutoffs, and whether they bought in the 90 days after."""
    return forecast.churn_forecast_features(inputs.clean_lines(spark, tables_dir))


def churn_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the probability of each customer to buy nothing in the next 90 days.

    The test of the model, its ROC-AUC at the cutoff before the last, is written beside it.
    """
    base = out_dir or scratch_path(spark, "stages")
    found = forecast.churn_forecast(materialize(churn_forecast_features(spark, tables_dir)))
    written = write_stage_table(found, _out(spark, base, "churn_forecast"))
    tested = evaluation.roc_auc(written.filter("lapsed IS NOT NULL"), label="lapsed", score="lapse_probability")
    write_stage_table(tested, _out(spark, base, "churn_forecast_test"))
    return written


def spend_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return what each customer is expected to spend in the next 90 days.

    The mean absolute error at the cutoff before the last is written beside it, with that of expecting the last 90 days again.
    """
    base = out_dir or scratch_path(spark, "stages")
    found = materialize(forecast.spend_forecast(materialize(forecast.customers_at_cutoffs(inputs.clean_lines(spark, tables_dir)))))
    error = lambda name: F.avg(F.abs(F.col("actual_spend") - F.col(name)))
    tested = found.filter("actual_spend IS NOT NULL").agg(error("expected_spend").alias("mean_error"), error("previous_spend").alias("mean_error_of_repeating"))
    write_stage_table(tested, _out(spark, base, "spend_forecast_test"))
    return write_stage_table(found.drop("previous_spend"), _out(spark, base, "spend_forecast"))


# ------------------------------------------------------------------ cohorts


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's first purchase time and cohort month."""
    return cohorts.customer_cohorts(inputs.clean_lines(spark, tables_dir))


def cohort_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active customers per cohort and period."""
    return cohorts.cohort_counts(inputs.clean_lines(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention per cohort and period, long form."""
    return cohorts.cohort_retention(cohorts.cohort_counts(inputs.clean_lines(spark, tables_dir)))


def retention_matrix(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the cohort-by-period retention matrix."""
    retention = materialize(cohort_retention(spark, tables_dir))
    return write_stage_table(cohorts.retention_matrix(retention), _out(spark, out_dir, "retention"))


def cohort_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and customers per cohort and period."""
    return cohorts.cohort_revenue(inputs.clean_lines(spark, tables_dir))


def cohort_revenue_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per cohort and period as a percentage of the cohort's first month."""
    return cohorts.cohort_revenue_retention(materialize(cohort_revenue(spark, tables_dir)))


def cohort_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention of each cohort beside that of all older ones at the same age."""
    return cohorts.cohort_comparison(cohort_counts(spark, tables_dir))


def monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active and new customers per month."""
    return cohorts.monthly_active_customers(inputs.clean_lines(spark, tables_dir))


def approx_monthly_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated active customers per month."""
    return cohorts.approx_monthly_active(inputs.clean_lines(spark, tables_dir))


# ------------------------------------------------------------------ reports


def overview_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures."""
    return reports.overview_kpis(inputs.clean_lines(spark, tables_dir))


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per month, gaps as zero."""
    return cohorts.monthly_revenue(inputs.clean_lines(spark, tables_dir))


def top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten countries with the most revenue."""
    return reports.top_countries(inputs.clean_lines(spark, tables_dir))


def invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per invoice."""
    return reports.invoice_totals(inputs.clean_lines(spark, tables_dir))


def monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue, invoices, customers, lines and mean invoice value."""
    return reports.monthly_kpis(inputs.clean_lines(spark, tables_dir))


def reorder_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps between consecutive purchase dates per customer."""
    return reports.reorder_intervals(inputs.clean_lines(spark, tables_dir))


def approx_customers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per country."""
    return reports.approx_customers_by_country(inputs.clean_lines(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products on the same invoice, and how far above chance."""
    return baskets.products_bought_together(inputs.clean_lines(spark, tables_dir))


# ----------------------------------------------------------------- segments


def standardize_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-scores of raw recency, frequency and spend."""
    return segments.standardize(inputs.scored_customers(spark, tables_dir))


def kmeans_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K-means clusters of the standardized customers."""
    z = segments.standardize(inputs.scored_customers(spark, tables_dir))
    return segments.fit_kmeans(z).assigned.select("customer_id", *segments.Z_COLS, "cluster")


def customer_segments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit k-means, name the clusters, write and return the segments table.

    The segment profile and a one-row fit report (k, within-cluster cost,
    estimated silhouette) are written beside it.
    """
    scored = inputs.scored_customers(spark, tables_dir)
    fit = segments.fit_kmeans(segments.standardize(scored))
    named = segments.customer_segments(scored, fit).select(
        "customer_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score", "rfm_score",
        "cluster", "segment",
    )
    base = out_dir or scratch_path(spark, "stages")
    written = write_stage_table(named, _out(spark, base, "segments"))
    write_stage_table(segments.segment_profile(written), _out(spark, base, "segment_profile"))
    write_stage_table(segments.fit_report(fit), _out(spark, base, "segment_fit"))
    return written


def segment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the fitted k-means segments, with the fit's silhouette estimate."""
    scored = inputs.scored_customers(spark, tables_dir)
    fit = segments.fit_kmeans(segments.standardize(scored))
    named = materialize(segments.customer_segments(scored, fit))
    sil = segments.silhouette_estimate(fit.assigned).first()["silhouette_est"]
    return segments.segment_profile(named).withColumn("silhouette_est", F.lit(sil).cast("double"))


def _frozen_models(spark: SparkSession, tables_dir: str, models_dir: str | None) -> DataFrame:
    """All frozen models: those among the tables and those that ``freeze_segment_model`` has added to ``models_dir``."""
    given = inputs.centroids(spark, tables_dir)
    path = f"{models_dir.rstrip('/')}/segment_centroids" if models_dir else None
    return given.unionByName(read_stage_table(spark, path)) if path and is_complete(spark, path) else given


def freeze_segment_model(
    spark: SparkSession, tables_dir: str, model_id: str | None = None, models_dir: str | None = None
) -> DataFrame:
    """Fit the segments and add the model to the frozen ones in ``models_dir``, for scoring later customers without a refit.

    Pass the same ``models_dir`` to the jobs that score with frozen models. A model
    is named by the month of the latest invoice, unless ``model_id`` is given.
    """
    models_dir = models_dir or scratch_path(spark, "segment-models")
    scored = inputs.scored_customers(spark, tables_dir)
    fit = segments.fit_kmeans(segments.standardize(scored))
    named = materialize(segments.customer_segments(scored, fit))
    if model_id is None:
        last_ts = rfm.snapshot_date(inputs.clean_lines(spark, tables_dir)).first()["last_ts"]
        model_id = f"rfm-{last_ts:%Y-%m}" if last_ts else "rfm-empty"
    first_id = (_frozen_models(spark, tables_dir, models_dir).agg(F.max("centroid_id").alias("m")).first()["m"] or 0) + 1
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    frozen = materialize(segments.freeze_model(named, fit, model_id, now, first_id))
    path = f"{models_dir.rstrip('/')}/segment_centroids"
    write_stage_table(read_stage_table(spark, path).unionByName(frozen) if is_complete(spark, path) else frozen, path)
    return frozen


def segment_model_drift(
    spark: SparkSession, tables_dir: str, old_id: str | None = None, new_id: str | None = None, models_dir: str | None = None
) -> DataFrame:
    """Customers whose segment changes only because a newer frozen model replaces the previous one."""
    models = _frozen_models(spark, tables_dir, models_dir)
    if old_id is None or new_id is None:
        latest = models.groupBy("model_id").agg(F.max("frozen_at").alias("t")).orderBy(F.desc("t"), F.desc("model_id")).limit(2).collect()
        old_id, new_id = old_id or latest[-1]["model_id"], new_id or latest[0]["model_id"]
    old, new = (segments.frozen_model(models, name) for name in (old_id, new_id))
    return segments.segment_model_drift(inputs.metrics(spark, tables_dir), old, new)


def silhouette_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost and silhouette of k-means fits for k = 2..8."""
    z = materialize(segments.standardize(inputs.scored_customers(spark, tables_dir)))
    return segments.silhouette_sweep(z)


def score_with_frozen_centroids(
    spark: SparkSession, tables_dir: str, model_id: str | None = None, models_dir: str | None = None
) -> DataFrame:
    """Segments from a frozen model, by default the latest, instead of a refit."""
    model = segments.frozen_model(_frozen_models(spark, tables_dir, models_dir), model_id)
    return segments.score_frozen(inputs.metrics(spark, tables_dir), model)


def segment_transitions(
    spark: SparkSession,
    tables_dir: str,
    first_cutoff: dt.datetime = FIRST_CUTOFF,
    second_cutoff: dt.datetime = SECOND_CUTOFF,
    model_id: str | None = None,
) -> DataFrame:
    """Customers moving between frozen-model segments from one cutoff to the next."""
    model = segments.frozen_model(inputs.centroids(spark, tables_dir), model_id)
    return segments.segment_transitions(inputs.clean_lines(spark, tables_dir), model, first_cutoff, second_cutoff)


def segment_history(
    spark: SparkSession, tables_dir: str, model_id: str | None = None, models_dir: str | None = None
) -> DataFrame:
    """Each customer's spells in the segments of one frozen model, month by month."""
    model = segments.frozen_model(_frozen_models(spark, tables_dir, models_dir), model_id)
    return history.segment_history(inputs.clean_lines(spark, tables_dir), model)


def winback_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At Risk customers of the latest frozen model."""
    scored = inputs.scored_customers(spark, tables_dir)
    model = segments.frozen_model(inputs.centroids(spark, tables_dir))
    return segments.winback_targets(segments.score_frozen(scored, model), scored)


def churn_rate_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate per frozen-model segment."""
    feats = inputs.features(spark, tables_dir)
    model = segments.frozen_model(inputs.centroids(spark, tables_dir))
    return segments.churn_rate_by_segment(segments.score_frozen(feats, model), feats)
