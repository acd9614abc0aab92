"""DuckDB SQL stating the rules of the cleaning operators, over the premium_feed view."""

from __future__ import annotations

from paymart.operators.sql_text import half_up, na, normalize, parse_date, parse_id, parse_premium
from paymart.schema import BUSINESS_COLUMNS, CATEGORY_COLUMNS

READ_RAW_FEED = f"""
SELECT {", ".join(f"{na(c)} AS {c}" for c in BUSINESS_COLUMNS)}, batch_id, line_no
FROM premium_feed
"""

DEDUP_FIRST_PER_TRANSACTION = f"""
SELECT {", ".join(BUSINESS_COLUMNS)}, batch_id, line_no, received_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY {parse_id("transaction_id")} ORDER BY batch_id, line_no) AS rn
    FROM premium_feed)
WHERE rn = 1
"""

NORMALIZE_FEED_TEXT = f"""
SELECT batch_id, line_no, {", ".join(f"{normalize(c)} AS {c}" for c in CATEGORY_COLUMNS)}
FROM premium_feed
"""

PARSE_FEED_DATES = f"""
SELECT batch_id, line_no, transaction_date AS raw_date, {parse_date("transaction_date")} AS transaction_date
FROM premium_feed
"""

PARSE_FEED_PREMIUMS = f"""
SELECT batch_id, line_no, premium_amount AS raw_premium, {parse_premium("premium_amount")} AS premium_amount
FROM premium_feed
"""

_TYPED = {
    "transaction_id": "pid",
    "customer_id": na("customer_id"),
    "policy_id": na("policy_id"),
    "transaction_date": parse_date("transaction_date"),
    "premium_amount": parse_premium("premium_amount"),
    **{c: normalize(c) for c in CATEGORY_COLUMNS},
}
_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in BUSINESS_COLUMNS)

# Every landed row with its parsed id and its rank within the id in file order.
_RANKED = f"""
ranked AS (
    SELECT *, {parse_id("transaction_id")} AS pid,
           row_number() OVER (PARTITION BY {parse_id("transaction_id")} ORDER BY batch_id, line_no) AS rn
    FROM premium_feed),
typed AS (
    SELECT {", ".join(f"{_TYPED[c]} AS {c}" for c in BUSINESS_COLUMNS)}, batch_id, line_no, received_at
    FROM ranked WHERE rn = 1)
"""

CLEAN_PREMIUM_FEED = f"""
WITH {_RANKED}
SELECT {", ".join(BUSINESS_COLUMNS)} FROM typed WHERE {_COMPLETE}
"""

PROFILE_RAW_FEED = f"""
WITH f AS (SELECT {parse_id("transaction_id")} AS pid,
                  {", ".join(f"{na(c)} AS {c}" for c in BUSINESS_COLUMNS)}
           FROM premium_feed)
SELECT CAST(count(*) AS BIGINT) AS rows_received,
       CAST(count(*) - count(DISTINCT pid) - (CASE WHEN count(*) > count(pid) THEN 1 ELSE 0 END) AS BIGINT)
           AS duplicate_ids,
       {", ".join(f"CAST(count(*) - count({c}) AS BIGINT) AS missing_{c}" for c in BUSINESS_COLUMNS)}
FROM f
"""

CLEANING_REPORT = f"""
WITH {_RANKED}
SELECT CAST(count(*) FILTER (WHERE {_COMPLETE}) AS BIGINT) AS rows_written,
       CAST(count(*) FILTER (WHERE NOT ({_COMPLETE})) AS BIGINT) AS rows_removed,
       CAST(count(*) FILTER (WHERE {_COMPLETE})
            - count(DISTINCT transaction_id) FILTER (WHERE {_COMPLETE}) AS BIGINT) AS remaining_duplicate_ids,
       CAST(coalesce(sum(CASE WHEN {_COMPLETE} THEN
            {" + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in BUSINESS_COLUMNS)} ELSE 0 END), 0) AS BIGINT)
           AS remaining_missing_values
FROM typed
"""

_MISSING_LIST = (
    "list_filter(["
    + ", ".join(f"CASE WHEN {_TYPED[c]} IS NULL THEN '{c}' END" for c in BUSINESS_COLUMNS)
    + "], lambda v: v IS NOT NULL)"
)

FEED_REJECT_REASONS = f"""
WITH r AS (
    SELECT *, {parse_id("transaction_id")} AS pid,
           row_number() OVER (PARTITION BY {parse_id("transaction_id")} ORDER BY batch_id, line_no) AS rn
    FROM premium_feed),
labelled AS (
    SELECT batch_id, line_no, transaction_id, rn, {_MISSING_LIST} AS missing FROM r)
SELECT batch_id, line_no, transaction_id,
       CASE WHEN rn > 1 THEN 'duplicate' ELSE 'incomplete' END AS reason,
       CASE WHEN rn > 1 THEN CAST([] AS VARCHAR[]) ELSE missing END AS missing_columns
FROM labelled
WHERE rn > 1 OR len(missing) > 0
"""

BATCH_LOAD_SUMMARY = f"""
WITH {_RANKED},
received AS (SELECT batch_id, count(*) AS n FROM premium_feed GROUP BY batch_id),
kept AS (
    SELECT batch_id, count(*) FILTER (WHERE {_COMPLETE}) AS written,
           count(*) FILTER (WHERE NOT ({_COMPLETE})) AS incomplete
    FROM typed GROUP BY batch_id)
SELECT b.batch_id, b.file_name, b.source_system,
       CAST(coalesce(r.n, 0) AS BIGINT) AS rows_received,
       CAST(coalesce(r.n, 0) - coalesce(k.written, 0) - coalesce(k.incomplete, 0) AS BIGINT) AS duplicate_rows,
       CAST(coalesce(k.incomplete, 0) AS BIGINT) AS incomplete_rows,
       CAST(coalesce(k.written, 0) AS BIGINT) AS rows_written
FROM feed_batches b
LEFT JOIN received r ON b.batch_id = r.batch_id
LEFT JOIN kept k ON b.batch_id = k.batch_id
"""

CLEAN_FEED_EXPORT = f"""
WITH {_RANKED}, clean AS (SELECT * FROM typed WHERE {_COMPLETE})
SELECT CAST(transaction_id AS VARCHAR) AS transaction_id, customer_id, policy_id,
       strftime(transaction_date, '%Y-%m-%d') AS transaction_date, product_type, policy_status,
       CAST(premium_amount AS VARCHAR) AS premium_amount, province, payment_frequency, payment_status
FROM clean
"""

STAGING_FROM_CLEAN_FEED = f"""
WITH {_RANKED}, clean AS (SELECT * FROM typed WHERE {_COMPLETE})
SELECT transaction_id, nullif(customer_id, '') AS customer_id, nullif(policy_id, '') AS policy_id,
       transaction_date, nullif(product_type, '') AS product_type, nullif(policy_status, '') AS policy_status,
       premium_amount, nullif(province, '') AS province, nullif(payment_frequency, '') AS payment_frequency,
       nullif(payment_status, '') AS payment_status
FROM clean
"""

DOMAIN_DRIFT_REPORT = f"""
WITH {_RANKED}, clean AS (SELECT * FROM typed WHERE {_COMPLETE}),
cells AS (
    SELECT 'province' AS column_name, province AS value FROM clean
        WHERE province NOT IN ('Ontario', 'British Columbia', 'Alberta', 'Manitoba', 'Quebec', 'Nova Scotia')
    UNION ALL SELECT 'product_type', product_type FROM clean WHERE product_type NOT IN ('Life', 'Annuity')
    UNION ALL SELECT 'policy_status', policy_status FROM clean
        WHERE policy_status NOT IN ('Active', 'Lapsed', 'Pending')
    UNION ALL SELECT 'payment_frequency', payment_frequency FROM clean
        WHERE payment_frequency NOT IN ('Monthly', 'Quarterly')
    UNION ALL SELECT 'payment_status', payment_status FROM clean
        WHERE payment_status NOT IN ('Paid', 'Pending', 'Overdue'))
SELECT column_name, value, CAST(count(*) AS BIGINT) AS row_count FROM cells GROUP BY column_name, value
"""

LATE_ARRIVALS_BY_MONTH = f"""
WITH {_RANKED}, clean AS (SELECT * FROM typed WHERE {_COMPLETE}),
flagged AS (
    SELECT year(transaction_date) AS year, month(transaction_date) AS month, premium_amount,
           received_at >= CAST(date_trunc('month', transaction_date) + INTERVAL 1 MONTH AS TIMESTAMP) AS late
    FROM clean)
SELECT CAST(year AS BIGINT) AS year, CAST(month AS BIGINT) AS month, CAST(count(*) AS BIGINT) AS clean_rows,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_rows,
       CAST(coalesce(sum(premium_amount) FILTER (WHERE late), 0) AS DECIMAL(28,2)) AS late_premium
FROM flagged GROUP BY year, month
"""

FEED_QUARANTINE = f"""
WITH r AS (
    SELECT *, {parse_id("transaction_id")} AS pid,
           row_number() OVER (PARTITION BY {parse_id("transaction_id")} ORDER BY batch_id, line_no) AS rn
    FROM premium_feed),
labelled AS (SELECT *, {_MISSING_LIST} AS missing FROM r)
SELECT {", ".join(BUSINESS_COLUMNS)}, batch_id, line_no, received_at,
       CASE WHEN rn > 1 THEN 'duplicate' ELSE 'incomplete' END AS reason,
       CASE WHEN rn > 1 THEN CAST([] AS VARCHAR[]) ELSE missing END AS missing_columns
FROM labelled
WHERE rn > 1 OR len(missing) > 0
"""

SOURCE_SYSTEM_LOAD_QUALITY = f"""
WITH per_file AS ({BATCH_LOAD_SUMMARY})
SELECT source_system, CAST(count(*) AS BIGINT) AS files,
       CAST(sum(rows_received) AS BIGINT) AS rows_received,
       CAST(sum(duplicate_rows) AS BIGINT) AS duplicate_rows,
       CAST(sum(incomplete_rows) AS BIGINT) AS incomplete_rows,
       CAST(sum(rows_written) AS BIGINT) AS rows_written,
       {half_up("(sum(duplicate_rows) + sum(incomplete_rows)) * 100", "sum(rows_received)", 1)} AS rejected_percent
FROM per_file GROUP BY source_system
ORDER BY rejected_percent DESC NULLS LAST, source_system ASC NULLS LAST
"""

_SAME_LINE = " AND ".join(f"r.{c} IS NOT DISTINCT FROM o.{c}" for c in BUSINESS_COLUMNS)

RESEND_OVERLAP_REPORT = f"""
WITH pairs AS (SELECT batch_id AS resend, resend_of AS original FROM feed_batches WHERE resend_of IS NOT NULL),
lines AS (
    SELECT batch_id, line_no, {", ".join(f"any_value({c}) AS {c}" for c in BUSINESS_COLUMNS)}, count(*) AS copies
    FROM premium_feed GROUP BY batch_id, line_no),
r AS (SELECT p.resend AS file, l.* FROM lines l JOIN pairs p ON l.batch_id = p.resend),
o AS (SELECT p.resend AS file, l.* FROM lines l JOIN pairs p ON l.batch_id = p.original),
per_file AS (
    SELECT coalesce(r.file, o.file) AS file,
           sum(r.copies) AS rows_received,
           count(*) FILTER (WHERE r.line_no IS NOT NULL AND o.line_no IS NOT NULL AND {_SAME_LINE}) AS identical_lines,
           count(*) FILTER (WHERE r.line_no IS NOT NULL AND o.line_no IS NOT NULL AND NOT ({_SAME_LINE}))
               AS changed_lines,
           count(*) FILTER (WHERE r.line_no IS NOT NULL AND o.line_no IS NULL) AS new_lines,
           count(*) FILTER (WHERE r.line_no IS NULL AND o.line_no IS NOT NULL) AS missing_lines
    FROM r FULL OUTER JOIN o ON r.file = o.file AND r.line_no = o.line_no
    GROUP BY 1)
SELECT b.batch_id, b.resend_of, b.file_name, b.source_system,
       CAST(coalesce(p.rows_received, 0) AS BIGINT) AS rows_received,
       CAST(coalesce(p.identical_lines, 0) AS BIGINT) AS identical_lines,
       CAST(coalesce(p.changed_lines, 0) AS BIGINT) AS changed_lines,
       CAST(coalesce(p.new_lines, 0) AS BIGINT) AS new_lines,
       CAST(coalesce(p.missing_lines, 0) AS BIGINT) AS missing_lines
FROM feed_batches b LEFT JOIN per_file p ON b.batch_id = p.file
WHERE b.resend_of IS NOT NULL
"""

CLEAN_PREMIUM_BY_SOURCE_SYSTEM_MONTH = f"""
WITH {_RANKED}, clean AS (SELECT * FROM typed WHERE {_COMPLETE})
SELECT b.source_system, CAST(year(c.transaction_date) AS BIGINT) AS year,
       CAST(month(c.transaction_date) AS BIGINT) AS month, CAST(count(*) AS BIGINT) AS clean_rows,
       CAST(sum(c.premium_amount) AS DECIMAL(28,2)) AS clean_premium
FROM clean c LEFT JOIN feed_batches b ON c.batch_id = b.batch_id
GROUP BY 1, 2, 3
ORDER BY source_system ASC NULLS LAST, year, month
"""
