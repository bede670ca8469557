"""Plan checks: pruning and pushdown reach the scan, no Python in the hot path, no single-task stages."""

from __future__ import annotations

from compare import data_dir

from tillscope.operators import cohorts, reports
from tillscope.plans import batch, inputs


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_row_rules(spark):
    plan = physical(reports.top_countries(inputs.clean_lines(spark, data_dir("sf0.01"))))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "description" not in scan and "ingest_ts" not in scan
    assert "GreaterThan(quantity,0)" in scan and "IsNotNull(customer_id)" in scan


def test_reports_read_the_lines_once_and_copy_only_invoices(spark):
    clean = inputs.clean_lines(spark, data_dir("sf0.01"))
    assert "invoice_lines" not in physical(cohorts.monthly_revenue(clean))  # from the materialized months
    for report in (reports.overview_kpis(clean), reports.monthly_kpis(clean)):
        below = physical(report).split("Expand", 1)[1]
        assert "invoice_no" in below.split("HashAggregate", 1)[1].splitlines()[0]


def test_scores_use_no_python(spark):
    df = batch.rfm_table(spark, data_dir("sf0.01"))
    plan = physical(batch.rfm_code_counts(spark, data_dir("sf0.01")))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert df.count() > 0


def test_line_level_aggregates_do_not_gather_into_one_task(spark):
    clean = inputs.clean_lines(spark, data_dir("sf0.01"))
    for df in (cohorts.cohort_counts(clean), reports.monthly_kpis(clean), reports.reorder_intervals(clean)):
        plan = physical(df)
        assert "SinglePartition" not in plan
        assert "EvalPython" not in plan


def test_customer_figures_aggregate_per_invoice_first(spark):
    import re

    from tillscope.operators import churn, rfm

    clean = inputs.clean_lines(spark, data_dir("sf0.01"))
    plan = physical(rfm.customer_totals(clean))
    assert re.search(r"hashpartitioning\(customer_id#\d+L?, invoice_no#\d+", plan)
    stats = physical(churn.purchase_stats(clean))
    assert re.search(r"hashpartitioning\(customer_id#\d+L?, stock_code#\d+", stats)
    months = physical(cohorts.customer_months(clean))
    assert re.search(r"hashpartitioning\(customer_id#\d+L?, \w+#\d+", months)
