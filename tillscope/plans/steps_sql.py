"""Reference SQL (DuckDB dialect) for the single-step jobs."""

from __future__ import annotations

from tillscope.plans.batch_sql import CLEAN_TRANSACTIONS_SQL, with_base

LOADED = "invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country, ingest_ts"

PARSE_INVOICE_TS_SQL = r"""
SELECT invoice_date,
       CASE WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS invoice_ts
FROM invoice_lines
"""

DROP_ANONYMOUS_SQL = with_base(f"SELECT {LOADED} FROM loaded WHERE customer_id IS NOT NULL")

DROP_RETURNS_SQL = with_base(f"SELECT {LOADED} FROM loaded WHERE customer_id IS NOT NULL AND quantity > 0")

DROP_UNPRICED_SQL = with_base(f"SELECT {LOADED} FROM first3")

DROP_RARE_COUNTRIES_SQL = with_base(f"SELECT {LOADED} FROM clean")

LINE_TOTALS_SQL = with_base(f"SELECT {LOADED}, CAST(quantity * unit_price AS DOUBLE) AS total_price FROM first3")

RECENCY_SCORE_SQL = with_base("SELECT customer_id, recency, r_score FROM rfm")

FREQUENCY_SCORE_SQL = with_base("SELECT customer_id, frequency, f_score FROM rfm")

MONETARY_SCORE_SQL = with_base("SELECT customer_id, monetary, m_score FROM rfm")

RFM_CODE_SQL = with_base("SELECT customer_id, r_score, f_score, m_score, rfm_score FROM rfm")

CHURN_LABEL_SQL = with_base("SELECT customer_id, recency, CAST(recency > 90 AS INT) AS churn FROM rfm")

COHORT_ASSIGNMENT_SQL = with_base(
    "SELECT customer_id, invoice_no, invoice_ts, strftime(month, '%Y-%m') AS invoice_month, "
    "strftime(cohort, '%Y-%m') AS cohort_month FROM cohort_lines"
)

COHORT_PERIOD_SQL = with_base(
    "SELECT DISTINCT customer_id, strftime(month, '%Y-%m') AS invoice_month, strftime(cohort, '%Y-%m') AS cohort_month, "
    "period FROM cohort_lines"
)

COHORT_PIVOT_SQL = with_base(
    "SELECT cohort_month, "
    + ", ".join(f'max(active) FILTER (WHERE period = {p}) AS "{p}"' for p in range(13))
    + " FROM counts GROUP BY cohort_month"
)

WRITE_STAGE_TABLE_SQL = CLEAN_TRANSACTIONS_SQL

READ_STAGE_TABLE_SQL = CLEAN_TRANSACTIONS_SQL
