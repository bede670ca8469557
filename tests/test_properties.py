"""Property tests: results ignore row order and partitioning, scores are monotone, totals add up."""

from __future__ import annotations

import datetime as dt
import math

from helpers import raw_lines
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillscope.operators import cleaning, cohorts, rfm
from tillscope.sources.invoice_lines import load_transactions

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

customers = st.lists(
    st.tuples(st.integers(1, 400), st.integers(1, 30), st.floats(0.5, 5000, allow_nan=False)),
    min_size=2,
    max_size=40,
)


@SETTINGS
@given(rows=customers, parts=st.integers(1, 6))
def test_scores_monotone_and_partition_free(spark, rows, parts):
    data = [(i + 1, r, f, round(m, 2)) for i, (r, f, m) in enumerate(rows)]
    df = spark.createDataFrame(data, "customer_id bigint, recency bigint, frequency bigint, monetary double")
    a = {r["customer_id"]: r for r in rfm.rfm_scores(df).collect()}
    b = {r["customer_id"]: r for r in rfm.rfm_scores(df.repartition(parts)).collect()}
    assert {k: v["rfm_score"] for k, v in a.items()} == {k: v["rfm_score"] for k, v in b.items()}
    vals = list(a.values())
    for x in vals:
        for y in vals:
            if x["monetary"] < y["monetary"]:
                assert x["m_score"] <= y["m_score"]
            if x["recency"] < y["recency"]:
                assert x["r_score"] >= y["r_score"]
            if (x["frequency"], x["customer_id"]) < (y["frequency"], y["customer_id"]):
                assert x["f_score"] <= y["f_score"]
            if x["monetary"] == y["monetary"]:
                assert x["m_score"] == y["m_score"]


purchases = st.lists(
    st.tuples(
        st.integers(1, 12),
        st.datetimes(min_value=dt.datetime(2011, 1, 1), max_value=dt.datetime(2011, 12, 31)),
        st.integers(1, 20),
        st.sampled_from([0.5, 1.25, 3.0, 9.99]),
    ),
    min_size=1,
    max_size=60,
)


@SETTINGS
@given(rows=purchases)
def test_cohort_and_revenue_laws(spark, rows):
    lines = [
        {
            "customer_id": float(c),
            "invoice_no": f"{c}-{t:%m%d}",
            "invoice_date": t.strftime("%Y-%m-%d %H:%M:00"),
            "quantity": q,
            "unit_price": p,
            "country": None,
        }
        for c, t, q, p in rows
    ]
    clean = cleaning.clean_transactions(load_transactions(raw_lines(spark, lines)))
    retention = cohorts.cohort_retention(cohorts.cohort_counts(clean)).collect()
    assert all(r["retention_pct"] == 100.0 for r in retention if r["period"] == 0)
    assert all(0 < r["retention_pct"] <= 100.0 for r in retention)
    monthly = cohorts.monthly_revenue(clean).agg(F.sum("revenue")).first()[0]
    expected = sum(q * p for _, _, q, p in rows)
    assert math.isclose(monthly, expected, rel_tol=1e-9)
    shuffled = cohorts.cohort_counts(clean.repartition(3)).collect()
    assert sorted(map(tuple, shuffled)) == sorted(map(tuple, cohorts.cohort_counts(clean).collect()))
