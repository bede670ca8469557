"""Reference SQL (DuckDB dialect) for the feed jobs, over a view named ``invoice_feed``."""

from __future__ import annotations

# One CSV field (RE2 syntax): quoted with "" escapes, or unquoted without commas or quotes.
_FIELD = '"(?:[^"]|"")*"|[^,"]*'

FEED_CTES = rf"""
recs AS (
  SELECT batch_id, line_no, arg_min(record, received_at) AS record FROM invoice_feed GROUP BY batch_id, line_no),
split AS (
  SELECT *, regexp_extract_all(',' || record, ',({_FIELD})', 1) AS parts,
         regexp_full_match(record, '(?:{_FIELD})(?:,(?:{_FIELD}))*') AS shaped,
         lower(trim(regexp_replace(ltrim(regexp_extract(record, '^([^,]*)', 1), chr(65279)), '^\s*"|"\s*$', '', 'g'))) AS first_field
  FROM recs),
fields AS (
  SELECT *, CASE WHEN shaped AND len(parts) = 8
                 THEN list_transform(parts, lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END) END AS f
  FROM split),
checked AS (
  SELECT *,
         CASE WHEN regexp_full_match(record, '\s*') THEN 'blank'
              WHEN first_field = 'invoice_no' THEN 'header'
              WHEN f IS NULL THEN 'rejected'
              WHEN NOT regexp_full_match(f[4], '[+-]?[0-9]+') THEN 'rejected'
              WHEN NOT regexp_full_match(f[6], '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'rejected'
              WHEN NOT (f[7] = '' OR (regexp_full_match(f[7], '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)')
                        AND TRY_CAST(f[7] AS DECIMAL(38,10)) = floor(TRY_CAST(f[7] AS DECIMAL(38,10))))) THEN 'rejected'
              ELSE 'valid' END AS kind,
         CASE WHEN f IS NULL THEN 'field_count'
              WHEN NOT regexp_full_match(f[4], '[+-]?[0-9]+') THEN 'quantity'
              WHEN NOT regexp_full_match(f[6], '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'unit_price'
              ELSE 'customer_id' END AS why
  FROM fields),
valid AS (
  SELECT *, batch_id > min(batch_id) OVER (PARTITION BY record) AS resent FROM checked WHERE kind = 'valid')
"""


def with_feed(select: str) -> str:
    """The shared feed CTEs followed by ``select``."""
    return f"WITH {FEED_CTES.strip()}\n{select.strip()}\n"


FEED_REJECTS_SQL = with_feed("SELECT batch_id, line_no, record, why AS reason FROM checked WHERE kind = 'rejected'")

FEED_BATCH_SUMMARY_SQL = with_feed(
    """
, dl AS (SELECT batch_id, count(DISTINCT received_at) AS deliveries, min(received_at) AS first_received
         FROM invoice_feed GROUP BY batch_id),
  k AS (SELECT j.batch_id, count(*) AS records,
               count(*) FILTER (WHERE j.kind = 'header') AS headers, count(*) FILTER (WHERE j.kind = 'blank') AS blanks,
               count(*) FILTER (WHERE j.kind = 'valid') AS valid, count(*) FILTER (WHERE j.kind = 'rejected') AS rejected,
               count(*) FILTER (WHERE v.resent) AS resent
        FROM checked j LEFT JOIN valid v USING (batch_id, line_no) GROUP BY j.batch_id)
SELECT batch_id, deliveries, first_received, records, headers, blanks, valid, rejected, resent, valid - resent AS kept
FROM dl JOIN k USING (batch_id)
"""
)

INGEST_FEED_BATCHES_SQL = with_feed(
    r"""
SELECT batch_id, line_no,
       nullif(f[1], '') AS invoice_no, nullif(f[2], '') AS stock_code, nullif(f[3], '') AS description,
       TRY_CAST(f[4] AS BIGINT) AS quantity,
       CASE WHEN regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(f[5], '%Y-%m-%d %H:%M:%S') END AS invoice_ts,
       TRY_CAST(f[6] AS DOUBLE) AS unit_price,
       CAST(trunc(TRY_CAST(nullif(f[7], '') AS DECIMAL(38,10))) AS BIGINT) AS customer_id,
       nullif(f[8], '') AS country
FROM valid WHERE NOT resent
"""
)
