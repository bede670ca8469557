"""Reference SQL (DuckDB dialect) stating what each exact batch job returns.

The statements read views named after the input tables (``invoice_lines``,
``segment_centroids``). They spell each rule out directly, without the
distributed tricks of the Spark jobs, and the tests compare the two.
Money is summed as doubles here, so comparisons allow a tiny relative error.
"""

from __future__ import annotations

# Loaded, clean, scored and featured lines, shared by the statements below.
BASE_CTES = r"""
loaded AS (
  SELECT invoice_no, stock_code, description, quantity,
         CASE WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS invoice_ts,
         CASE WHEN CAST(unit_price AS VARCHAR) ILIKE 'nan' THEN NULL ELSE unit_price END AS unit_price,
         CAST(trunc(customer_id) AS BIGINT) AS customer_id,
         country, ingest_ts
  FROM invoice_lines),
first3 AS (
  SELECT * FROM loaded WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0),
rare AS (
  SELECT country, count(*) AS lines FROM first3 WHERE country IS NOT NULL GROUP BY country HAVING count(*) < 10),
clean AS (
  SELECT *, CAST(quantity * unit_price AS DOUBLE) AS total_price FROM first3
  WHERE country IS NULL OR country NOT IN (SELECT country FROM rare)),
snap AS (
  SELECT max(invoice_ts) AS last_ts, max(invoice_ts) + INTERVAL 1 DAY AS snapshot FROM clean),
cust AS (
  SELECT customer_id, max(invoice_ts) AS last_ts, count(DISTINCT invoice_no) AS frequency,
         sum(total_price) AS monetary
  FROM clean GROUP BY customer_id),
metrics AS (
  SELECT customer_id, CAST(date_sub('day', last_ts, (SELECT snapshot FROM snap)) AS BIGINT) AS recency,
         CAST(frequency AS BIGINT) AS frequency, monetary
  FROM cust WHERE last_ts IS NOT NULL),
n_cust AS (SELECT count(*) AS n FROM metrics),
edges AS (
  SELECT quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS re, quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS me
  FROM metrics),
franked AS (SELECT *, row_number() OVER (ORDER BY frequency, customer_id) AS fi FROM metrics),
scores AS (
  SELECT customer_id, recency, frequency, monetary,
         CAST(5 - ((recency > re[1])::INT + (recency > re[2])::INT + (recency > re[3])::INT + (recency > re[4])::INT) AS INT) AS r_score,
         CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ceil(5.0 * (fi - 1) / (n - 1))) END AS INT) AS f_score,
         CAST(1 + (monetary > me[1])::INT + (monetary > me[2])::INT + (monetary > me[3])::INT + (monetary > me[4])::INT AS INT) AS m_score
  FROM franked, edges, n_cust),
rfm AS (
  SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score FROM scores),
pstats AS (
  SELECT customer_id, count(invoice_no) AS total_transactions, sum(total_price) / count(*) AS avg_order_value,
         count(DISTINCT stock_code) AS unique_products
  FROM clean GROUP BY customer_id),
features AS (
  SELECT r.*, p.total_transactions, p.avg_order_value, p.unique_products,
         CAST(r.recency > 90 AS INT) AS churn
  FROM rfm r LEFT JOIN pstats p USING (customer_id)),
dated AS (SELECT *, CAST(date_trunc('month', invoice_ts) AS DATE) AS month FROM clean WHERE invoice_ts IS NOT NULL),
firsts AS (SELECT customer_id, min(invoice_ts) AS first_ts, CAST(date_trunc('month', min(invoice_ts)) AS DATE) AS cohort FROM dated GROUP BY customer_id),
cohort_lines AS (
  SELECT d.*, f.cohort,
         CAST(12 * (year(d.month) - year(f.cohort)) + (month(d.month) - month(f.cohort)) AS INT) AS period
  FROM dated d JOIN firsts f USING (customer_id)),
counts AS (
  SELECT strftime(cohort, '%Y-%m') AS cohort_month, period, count(DISTINCT customer_id) AS active
  FROM cohort_lines GROUP BY 1, 2),
retention AS (
  SELECT c.cohort_month, c.period, c.active, s.active AS cohort_size,
         round_even(c.active * 100.0 / s.active, 1) AS retention_pct
  FROM counts c LEFT JOIN (SELECT cohort_month, active FROM counts WHERE period = 0) s USING (cohort_month)),
spine AS (
  SELECT CAST(m AS DATE) AS month
  FROM (SELECT min(month) AS lo, max(month) AS hi FROM dated), range(lo, hi + INTERVAL 1 MONTH, INTERVAL 1 MONTH) t(m))
"""


def with_base(select: str) -> str:
    """A full statement: the shared CTEs followed by ``select``."""
    return f"WITH {BASE_CTES.strip()}\n{select.strip()}\n"


LOAD_TRANSACTIONS_SQL = with_base("SELECT * FROM loaded")

CLEAN_TRANSACTIONS_SQL = with_base(
    "SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country, "
    "ingest_ts, total_price FROM clean"
)

DATA_QUALITY_REPORT_SQL = with_base(
    """
SELECT (SELECT count(*) FROM invoice_lines) AS original_rows,
       (SELECT count(*) FROM invoice_lines) - count(*) AS removed_rows,
       count(*) AS final_rows, min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts,
       count(DISTINCT customer_id) AS customers, count(DISTINCT country) AS countries
FROM clean
"""
)

REMOVAL_BREAKDOWN_SQL = with_base(
    """
, steps AS (
  SELECT (SELECT count(*) FROM loaded) AS s0,
         (SELECT count(*) FROM loaded WHERE customer_id IS NOT NULL) AS s1,
         (SELECT count(*) FROM loaded WHERE customer_id IS NOT NULL AND quantity > 0) AS s2,
         (SELECT count(*) FROM first3) AS s3,
         (SELECT count(*) FROM clean) AS s4)
SELECT 'anonymous' AS rule, 1 AS step, s0 - s1 AS removed, s1 AS remaining FROM steps
UNION ALL SELECT 'quantity', 2, s1 - s2, s2 FROM steps
UNION ALL SELECT 'price', 3, s2 - s3, s3 FROM steps
UNION ALL SELECT 'rare_country', 4, s3 - s4, s4 FROM steps
"""
)

REJECTED_LINES_SQL = with_base(
    """
SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country, ingest_ts,
       CASE WHEN customer_id IS NULL THEN 'anonymous'
            WHEN NOT coalesce(quantity > 0, false) THEN 'quantity'
            WHEN NOT coalesce(unit_price > 0, false) THEN 'price'
            ELSE 'rare_country' END AS reason
FROM loaded
WHERE customer_id IS NULL OR NOT coalesce(quantity > 0, false) OR NOT coalesce(unit_price > 0, false)
   OR country IN (SELECT country FROM rare)
"""
)

RARE_COUNTRIES_SQL = with_base("SELECT country, lines FROM rare")

DUPLICATE_LINES_SQL = """
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       count(*) AS copies, count(DISTINCT ingest_ts) AS loads
FROM invoice_lines
GROUP BY ALL
HAVING count(*) > 1
"""

LATE_ARRIVALS_SQL = with_base(
    """
, d AS (SELECT CAST(date_trunc('month', invoice_ts) AS DATE) AS month,
               epoch(ingest_ts) - epoch(invoice_ts) AS delay_s
        FROM loaded WHERE invoice_ts IS NOT NULL)
SELECT month, count(*) AS lines, count(*) FILTER (WHERE delay_s > 72 * 3600) AS late_lines,
       count(*) FILTER (WHERE delay_s > 30 * 86400) AS very_late_lines,
       CAST(floor(max(delay_s) / 86400) AS BIGINT) AS max_delay_days
FROM d GROUP BY month
"""
)

SNAPSHOT_DATE_SQL = with_base("SELECT last_ts, snapshot FROM snap")

RFM_METRICS_SQL = with_base("SELECT customer_id, recency, frequency, monetary FROM metrics")

RFM_TABLE_SQL = with_base(
    "SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score, rfm_score FROM rfm"
)

RFM_PREVIEW_SQL = with_base(
    "SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score, rfm_score FROM rfm "
    "ORDER BY customer_id LIMIT 5"
)

RFM_CODE_COUNTS_SQL = with_base("SELECT rfm_score, count(*) AS customers FROM rfm GROUP BY rfm_score")

COOLING_HIGH_VALUE_SQL = with_base(
    "SELECT customer_id, recency, frequency, monetary, rfm_score FROM rfm "
    "WHERE m_score = 5 AND recency > 30 AND recency <= 90"
)

PURCHASE_STATS_SQL = with_base("SELECT * FROM pstats")

CHURN_FEATURES_SQL = with_base(
    "SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score, rfm_score, "
    "total_transactions, avg_order_value, unique_products, churn FROM features"
)

CHURN_RATE_SQL = with_base("SELECT avg(churn) AS churn_rate, count(*) AS customers FROM features")

CHURN_THRESHOLD_SWEEP_SQL = with_base(
    """
SELECT CAST(t AS INT) AS threshold_days, count(*) AS customers, count(*) FILTER (WHERE recency > t) AS churned,
       count(*) FILTER (WHERE recency > t) / count(*) AS churn_rate
FROM rfm, (VALUES (30), (60), (90), (120), (150), (180)) v(t)
GROUP BY t
"""
)

CUSTOMER_COHORTS_SQL = with_base(
    "SELECT customer_id, first_ts, strftime(cohort, '%Y-%m') AS cohort_month FROM firsts"
)

COHORT_COUNTS_SQL = with_base("SELECT cohort_month, period, active FROM counts")

COHORT_RETENTION_SQL = with_base("SELECT * FROM retention")

RETENTION_MATRIX_SQL = with_base(
    "SELECT cohort_month, "
    + ", ".join(f'max(retention_pct) FILTER (WHERE period = {p}) AS "{p}"' for p in range(13))
    + " FROM retention GROUP BY cohort_month"
)

COHORT_REVENUE_SQL = with_base(
    """
SELECT strftime(cohort, '%Y-%m') AS cohort_month, period, count(DISTINCT customer_id) AS customers,
       sum(total_price) AS revenue
FROM cohort_lines GROUP BY 1, 2
"""
)

MONTHLY_ACTIVE_CUSTOMERS_SQL = with_base(
    """
, act AS (SELECT month, count(DISTINCT customer_id) AS a FROM dated GROUP BY month),
  new AS (SELECT cohort AS month, count(*) AS c FROM firsts GROUP BY cohort)
SELECT s.month, coalesce(act.a, 0) AS active_customers, coalesce(new.c, 0) AS new_customers
FROM spine s LEFT JOIN act USING (month) LEFT JOIN new USING (month)
"""
)

OVERVIEW_KPIS_SQL = with_base(
    """
, inv AS (SELECT invoice_no, sum(total_price) AS t FROM clean WHERE invoice_no IS NOT NULL GROUP BY invoice_no)
SELECT count(DISTINCT customer_id) AS customers, sum(total_price) AS revenue,
       (SELECT avg(t) FROM inv) AS avg_invoice_value,
       CAST(min(invoice_ts) AS DATE) AS first_date, CAST(max(invoice_ts) AS DATE) AS last_date
FROM clean
"""
)

MONTHLY_REVENUE_SQL = with_base(
    """
, m AS (SELECT month, sum(total_price) AS revenue FROM dated GROUP BY month)
SELECT s.month, coalesce(m.revenue, 0.0) AS revenue FROM spine s LEFT JOIN m USING (month)
"""
)

TOP_COUNTRIES_SQL = with_base(
    "SELECT country, sum(total_price) AS revenue FROM clean WHERE country IS NOT NULL GROUP BY country "
    "ORDER BY revenue DESC, country LIMIT 10"
)

INVOICE_TOTALS_SQL = with_base(
    "SELECT invoice_no, min(customer_id) AS customer_id, min(invoice_ts) AS invoice_ts, count(*) AS lines, "
    "sum(total_price) AS invoice_total FROM clean WHERE invoice_no IS NOT NULL GROUP BY invoice_no"
)

MONTHLY_KPIS_SQL = with_base(
    """
SELECT month, sum(total_price) AS revenue, count(DISTINCT invoice_no) AS invoices,
       count(DISTINCT customer_id) AS customers, count(*) AS lines,
       CASE WHEN count(DISTINCT invoice_no) > 0
            THEN sum(total_price) FILTER (WHERE invoice_no IS NOT NULL) / count(DISTINCT invoice_no) END AS avg_invoice_value
FROM dated GROUP BY month
"""
)

REORDER_INTERVALS_SQL = with_base(
    """
, days AS (SELECT DISTINCT customer_id, CAST(invoice_ts AS DATE) AS day FROM dated),
  gaps AS (SELECT customer_id, day, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM days)
SELECT customer_id, count(*) AS purchase_days, avg(gap) AS mean_gap_days,
       CAST(median(gap) AS DOUBLE) AS median_gap_days, CAST(max(gap) AS BIGINT) AS max_gap_days
FROM gaps GROUP BY customer_id HAVING count(*) >= 2
"""
)

STANDARDIZE_RFM_SQL = with_base(
    """
, st AS (SELECT avg(recency) AS rm, stddev_pop(recency) AS rs, avg(frequency) AS fm, stddev_pop(frequency) AS fs,
                avg(monetary) AS mm, stddev_pop(monetary) AS ms FROM rfm)
SELECT customer_id,
       (recency - rm) / CASE WHEN rs = 0 THEN 1 ELSE rs END AS recency_z,
       (frequency - fm) / CASE WHEN fs = 0 THEN 1 ELSE fs END AS frequency_z,
       (monetary - mm) / CASE WHEN ms = 0 THEN 1 ELSE ms END AS monetary_z
FROM rfm, st
"""
)

# Frozen-model scoring against the latest model, shared by the next statements.
FROZEN_CTES = r"""
, model AS (
  SELECT * FROM segment_centroids
  WHERE model_id = (SELECT arg_max(model_id, (frozen_at, model_id)) FROM segment_centroids)),
frozen_scores AS (
  SELECT customer_id, model_id, cluster, segment, distance FROM (
    SELECT m.customer_id, c.model_id, c.cluster, c.segment,
           sqrt(power((m.recency - c.recency_mean) / c.recency_std - c.recency_center, 2)
              + power((m.frequency - c.frequency_mean) / c.frequency_std - c.frequency_center, 2)
              + power((m.monetary - c.monetary_mean) / c.monetary_std - c.monetary_center, 2)) AS distance,
           row_number() OVER (PARTITION BY m.customer_id ORDER BY
              sqrt(power((m.recency - c.recency_mean) / c.recency_std - c.recency_center, 2)
                 + power((m.frequency - c.frequency_mean) / c.frequency_std - c.frequency_center, 2)
                 + power((m.monetary - c.monetary_mean) / c.monetary_std - c.monetary_center, 2)), c.cluster) AS rn
    FROM metrics m, model c) WHERE rn = 1)
"""

SCORE_WITH_FROZEN_CENTROIDS_SQL = with_base(FROZEN_CTES + "SELECT * FROM frozen_scores")

WINBACK_TARGETS_SQL = with_base(
    FROZEN_CTES
    + "SELECT r.customer_id, r.recency, r.frequency, r.monetary, r.rfm_score, s.distance "
    "FROM frozen_scores s JOIN rfm r USING (customer_id) WHERE s.segment = 'At Risk'"
)

CHURN_RATE_BY_SEGMENT_SQL = with_base(
    FROZEN_CTES
    + "SELECT s.segment, count(*) AS customers, count(*) FILTER (WHERE f.churn = 1) AS churned, "
    "count(*) FILTER (WHERE f.churn = 1) / count(*) AS churn_rate "
    "FROM frozen_scores s JOIN features f USING (customer_id) GROUP BY s.segment"
)

SEGMENT_TRANSITIONS_SQL = with_base(
    r"""
, model AS (
  SELECT * FROM segment_centroids
  WHERE model_id = (SELECT arg_max(model_id, (frozen_at, model_id)) FROM segment_centroids)),
states AS (
  SELECT k, c, customer_id,
         CAST(date_sub('day', max(invoice_ts), c) AS BIGINT) AS recency,
         count(DISTINCT invoice_no) AS frequency, sum(total_price) AS monetary
  FROM clean, (VALUES (1, TIMESTAMP '2023-10-01 00:00:00'), (2, TIMESTAMP '2024-01-01 00:00:00')) v(k, c)
  WHERE invoice_ts < c
  GROUP BY k, c, customer_id),
scored AS (
  SELECT k, customer_id, segment FROM (
    SELECT s.k, s.customer_id, m.segment,
           row_number() OVER (PARTITION BY s.k, s.customer_id ORDER BY
              sqrt(power((s.recency - m.recency_mean) / m.recency_std - m.recency_center, 2)
                 + power((s.frequency - m.frequency_mean) / m.frequency_std - m.frequency_center, 2)
                 + power((s.monetary - m.monetary_mean) / m.monetary_std - m.monetary_center, 2)), m.cluster) AS rn
    FROM states s, model m) WHERE rn = 1)
SELECT coalesce(a.segment, 'New') AS from_segment, b.segment AS to_segment, count(*) AS customers
FROM (SELECT * FROM scored WHERE k = 2) b LEFT JOIN (SELECT * FROM scored WHERE k = 1) a USING (customer_id)
GROUP BY 1, 2
"""
)

SEGMENT_MODEL_DRIFT_SQL = with_base(
    r"""
, models AS (
  SELECT model_id, row_number() OVER (ORDER BY max(frozen_at) DESC, model_id DESC) AS age FROM segment_centroids GROUP BY model_id),
scored AS (
  SELECT age, customer_id, monetary, segment FROM (
    SELECT o.age, m.customer_id, m.monetary, c.segment,
           row_number() OVER (PARTITION BY o.age, m.customer_id ORDER BY
              sqrt(power((m.recency - c.recency_mean) / c.recency_std - c.recency_center, 2)
                 + power((m.frequency - c.frequency_mean) / c.frequency_std - c.frequency_center, 2)
                 + power((m.monetary - c.monetary_mean) / c.monetary_std - c.monetary_center, 2)), c.cluster) AS rn
    FROM metrics m, segment_centroids c JOIN models o USING (model_id) WHERE o.age <= 2) WHERE rn = 1)
SELECT a.segment AS old_segment, b.segment AS new_segment, count(*) AS customers, sum(b.monetary) AS revenue
FROM scored a JOIN scored b USING (customer_id) WHERE a.age = 2 AND b.age = 1 GROUP BY 1, 2
"""
)

# The state of every customer at every month start, scored with the latest model; a new spell starts where the segment changes.
SEGMENT_HISTORY_SQL = with_base(
    r"""
, model AS (
  SELECT * FROM segment_centroids
  WHERE model_id = (SELECT arg_max(model_id, (frozen_at, model_id)) FROM segment_centroids)),
cutoffs AS (
  SELECT unnest(generate_series(min(month) + INTERVAL 1 MONTH, max(month) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS c FROM dated),
states AS (
  SELECT c, customer_id, CAST(date_sub('day', max(invoice_ts), c) AS BIGINT) AS recency,
         count(DISTINCT invoice_no) AS frequency, sum(total_price) AS monetary
  FROM dated JOIN cutoffs ON invoice_ts < c GROUP BY c, customer_id),
scored AS (
  SELECT c, customer_id, segment FROM (
    SELECT s.c, s.customer_id, m.segment,
           row_number() OVER (PARTITION BY s.c, s.customer_id ORDER BY
              sqrt(power((s.recency - m.recency_mean) / m.recency_std - m.recency_center, 2)
                 + power((s.frequency - m.frequency_mean) / m.frequency_std - m.frequency_center, 2)
                 + power((s.monetary - m.monetary_mean) / m.monetary_std - m.monetary_center, 2)), m.cluster) AS rn
    FROM states s, model m) WHERE rn = 1),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY c)
            - row_number() OVER (PARTITION BY customer_id, segment ORDER BY c) AS run FROM scored)
SELECT customer_id, segment, CAST(min(c) AS DATE) AS valid_from,
       CAST(CASE WHEN max(c) < (SELECT max(c) FROM cutoffs) THEN max(c) + INTERVAL 1 MONTH END AS DATE) AS valid_to
FROM runs GROUP BY customer_id, segment, run
"""
)

PRODUCTS_BOUGHT_TOGETHER_SQL = with_base(
    """
, baskets AS (SELECT DISTINCT invoice_no, stock_code FROM clean WHERE invoice_no IS NOT NULL),
  bought AS (SELECT stock_code, count(*) AS invoices FROM baskets GROUP BY stock_code)
SELECT a.stock_code AS product_a, b.stock_code AS product_b, any_value(na.invoices) AS invoices_a,
       any_value(nb.invoices) AS invoices_b, count(*) AS invoices_both,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT invoice_no) FROM baskets)
         / (any_value(na.invoices) * any_value(nb.invoices)) AS lift
FROM baskets a JOIN baskets b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
JOIN bought na ON na.stock_code = a.stock_code JOIN bought nb ON nb.stock_code = b.stock_code
GROUP BY 1, 2
"""
)

RFM_GRID_SQL = with_base("SELECT r_score, f_score, count(*) AS customers, sum(monetary) AS revenue FROM rfm GROUP BY 1, 2")

COHORT_REVENUE_RETENTION_SQL = with_base(
    """
, revenue AS (
  SELECT strftime(cohort, '%Y-%m') AS cohort_month, period, sum(total_price) AS revenue FROM cohort_lines GROUP BY 1, 2)
SELECT r.cohort_month, r.period, r.revenue, i.revenue AS initial_revenue,
       round_even(r.revenue / i.revenue * 100, 1) AS revenue_retention_pct
FROM revenue r JOIN revenue i ON r.cohort_month = i.cohort_month AND i.period = 0
"""
)

COHORT_COMPARISON_SQL = with_base(
    """
, sizes AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM cohort_lines GROUP BY 1),
grid AS (
  SELECT s.cohort, s.cohort_size, CAST(p AS INT) AS period,
         (SELECT count(DISTINCT customer_id) FROM cohort_lines l WHERE l.cohort = s.cohort AND l.period = p) AS active
  FROM sizes s, range(1, 1000) t(p)
  WHERE s.cohort + INTERVAL 1 MONTH * p <= (SELECT max(month) FROM dated)),
compared AS (
  SELECT g.*, round_even(active * 100.0 / cohort_size, 1) AS retention_pct,
         (SELECT round_even(sum(o.active) * 100.0 / sum(o.cohort_size), 1) FROM grid o
          WHERE o.period = g.period AND o.cohort < g.cohort) AS older_retention_pct
  FROM grid g)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, period, cohort_size, active, retention_pct, older_retention_pct,
       retention_pct - older_retention_pct AS gap_points
FROM compared
"""
)

REFUND_SIGNALS_SQL = with_base(
    """
, refunds AS (
  SELECT customer_id, count(*) AS refund_lines, sum(-quantity * unit_price) AS refunded, max(invoice_ts) AS last_refund_ts
  FROM loaded WHERE customer_id IS NOT NULL AND quantity < 0 AND unit_price > 0 GROUP BY 1)
SELECT customer_id, refund_lines, refunded,
       coalesce((SELECT sum(total_price) FROM clean c WHERE c.customer_id = r.customer_id), 0) AS spend,
       last_refund_ts,
       CASE WHEN last_refund_ts IS NOT NULL THEN CAST(EXISTS (
         SELECT 1 FROM clean c WHERE c.customer_id = r.customer_id AND c.invoice_ts > r.last_refund_ts) AS INT) END AS bought_since
FROM refunds r
"""
)

CHURN_LABEL_CHECK_SQL = with_base(
    """
, ends AS (SELECT max(invoice_ts) AS last_ts FROM dated),
at_cutoff AS (
  SELECT s.month, d.customer_id,
         max(d.invoice_ts) FILTER (WHERE d.invoice_ts < s.month) AS before,
         max(d.invoice_ts) >= s.month AS came_back
  FROM spine s, dated d WHERE s.month > (SELECT min(month) FROM dated) GROUP BY s.month, d.customer_id),
labelled AS (
  SELECT *, date_sub('day', before, CAST(month AS TIMESTAMP)) > 90 AS churned FROM at_cutoff WHERE before IS NOT NULL)
SELECT month, count(*) AS customers, count(*) FILTER (WHERE churned) AS churned,
       count(*) FILTER (WHERE churned AND came_back) AS returned,
       count(*) FILTER (WHERE churned AND came_back) / nullif(count(*) FILTER (WHERE churned), 0) AS return_rate,
       (SELECT date_sub('day', CAST(month AS TIMESTAMP), last_ts) FROM ends) AS days_observed
FROM labelled GROUP BY month
"""
)

CHURN_FORECAST_FEATURES_SQL = with_base(
    """
, cutoffs AS (
  SELECT snapshot - INTERVAL 1 DAY * d AS cutoff, d = 0 AS is_last FROM snap, (VALUES (180), (90), (0)) v(d)),
known AS (
  SELECT c.cutoff, d.customer_id, CAST(date_sub('day', max(d.invoice_ts), c.cutoff) AS BIGINT) AS recency,
         count(DISTINCT d.invoice_no) AS frequency, sum(d.total_price) AS monetary, count(d.invoice_no) AS total_transactions,
         sum(d.total_price) / count(*) AS avg_order_value, count(DISTINCT d.stock_code) AS unique_products
  FROM dated d JOIN cutoffs c ON d.invoice_ts < c.cutoff GROUP BY 1, 2),
at_edges AS (
  SELECT cutoff, count(*) AS n, quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS re, quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS me
  FROM known GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY cutoff ORDER BY frequency, customer_id) AS fi FROM known)
SELECT k.cutoff, k.customer_id, recency, frequency, monetary,
       CAST(5 - ((recency > re[1])::INT + (recency > re[2])::INT + (recency > re[3])::INT + (recency > re[4])::INT) AS INT) AS r_score,
       CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ceil(5.0 * (fi - 1) / (n - 1))) END AS INT) AS f_score,
       CAST(1 + (monetary > me[1])::INT + (monetary > me[2])::INT + (monetary > me[3])::INT + (monetary > me[4])::INT AS INT) AS m_score,
       total_transactions, avg_order_value, unique_products,
       CASE WHEN NOT c.is_last THEN CAST(NOT EXISTS (
         SELECT 1 FROM dated d WHERE d.customer_id = k.customer_id AND d.invoice_ts >= k.cutoff
           AND d.invoice_ts < k.cutoff + INTERVAL 90 DAY) AS INT) END AS lapsed
FROM ranked k JOIN at_edges USING (cutoff) JOIN cutoffs c USING (cutoff)
"""
)
