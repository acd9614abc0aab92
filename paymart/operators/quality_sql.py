"""DuckDB SQL stating the rules of the quality checks, over the premium_staging view."""

from __future__ import annotations

from paymart.operators.cleaning_sql import CLEAN_PREMIUM_FEED
from paymart.operators.sql_text import with_star

DUPLICATE_CUSTOMERS = with_star(
    "SELECT customer_id, CAST(count(*) AS BIGINT) AS dup_count FROM dim_customer "
    "GROUP BY customer_id HAVING count(*) > 1"
)

DUPLICATE_POLICIES = with_star(
    "SELECT policy_id, CAST(count(*) AS BIGINT) AS dup_count FROM dim_policy GROUP BY policy_id HAVING count(*) > 1"
)

DUPLICATE_TRANSACTIONS = with_star(
    "SELECT transaction_id, CAST(count(*) AS BIGINT) AS dup_count FROM fact "
    "GROUP BY transaction_id HAVING count(*) > 1"
)

_FACT_NULLS = ", ".join(
    f"CAST(sum(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_{c}"
    for c in ["transaction_id", "customer_id", "policy_id", "date_key", "premium_amount", "payment_status"]
)

FACT_MISSING_VALUES = with_star(f"SELECT {_FACT_NULLS} FROM fact")

ORPHAN_CUSTOMERS = with_star(
    "SELECT f.transaction_id, f.customer_id FROM fact f "
    "WHERE NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = f.customer_id)"
)

ORPHAN_POLICIES = with_star(
    "SELECT f.transaction_id, f.policy_id FROM fact f "
    "WHERE NOT EXISTS (SELECT 1 FROM dim_policy p WHERE p.policy_id = f.policy_id)"
)

ORPHAN_DATES = with_star(
    "SELECT f.transaction_id, f.date_key FROM fact f "
    "WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.date_key)"
)

NONPOSITIVE_PREMIUMS = with_star("SELECT * FROM fact WHERE premium_amount <= 0")

UNEXPECTED_PAYMENT_STATUSES = with_star(
    "SELECT DISTINCT payment_status FROM fact WHERE payment_status NOT IN ('Paid', 'Pending', 'Overdue')"
)

LAYER_RECONCILIATION = with_star(
    """
SELECT s.n AS staging_rows, f.n AS fact_rows, m.n AS mart_rows, s.n - f.n AS staging_vs_fact_diff
FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM premium_staging) s,
     (SELECT CAST(count(*) AS BIGINT) AS n FROM fact) f,
     (SELECT CAST(count(*) AS BIGINT) AS n FROM mart) m
"""
)

SOURCE_RECONCILIATION = with_star(
    """
SELECT s.n AS staging_count, f.n AS fact_count, s.n - f.n AS difference
FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM premium_staging) s,
     (SELECT CAST(count(*) AS BIGINT) AS n FROM fact) f
"""
)

QUALITY_CHECK_SUMMARY = with_star(
    """
SELECT check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM (
    SELECT 'duplicate_customers' AS check_name, (SELECT count(*) FROM (
        SELECT customer_id FROM dim_customer GROUP BY customer_id HAVING count(*) > 1)) AS violations
    UNION ALL SELECT 'duplicate_policies', (SELECT count(*) FROM (
        SELECT policy_id FROM dim_policy GROUP BY policy_id HAVING count(*) > 1))
    UNION ALL SELECT 'duplicate_transactions', (SELECT count(*) FROM (
        SELECT transaction_id FROM fact GROUP BY transaction_id HAVING count(*) > 1))
    UNION ALL SELECT 'fact_missing_values', (SELECT
        count(*) - count(transaction_id) + count(*) - count(customer_id) + count(*) - count(policy_id)
        + count(*) - count(date_key) + count(*) - count(premium_amount) + count(*) - count(payment_status)
        FROM fact)
    UNION ALL SELECT 'orphan_customers', (SELECT count(*) FROM fact f
        WHERE NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = f.customer_id))
    UNION ALL SELECT 'orphan_policies', (SELECT count(*) FROM fact f
        WHERE NOT EXISTS (SELECT 1 FROM dim_policy p WHERE p.policy_id = f.policy_id))
    UNION ALL SELECT 'orphan_dates', (SELECT count(*) FROM fact f
        WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.date_key))
    UNION ALL SELECT 'nonpositive_premiums', (SELECT count(*) FROM fact WHERE premium_amount <= 0)
    UNION ALL SELECT 'unexpected_payment_statuses', (SELECT count(DISTINCT payment_status) FROM fact
        WHERE payment_status NOT IN ('Paid', 'Pending', 'Overdue'))
    UNION ALL SELECT 'layer_reconciliation', (SELECT abs((SELECT count(*) FROM premium_staging)
        - (SELECT count(*) FROM fact))))
"""
)

MART_DUPLICATE_TRANSACTIONS = with_star(
    "SELECT transaction_id, CAST(count(*) AS BIGINT) AS duplicate_count FROM mart "
    "GROUP BY transaction_id HAVING count(*) > 1"
)

_MART_NULLS = ", ".join(
    f"CAST(sum(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS {name}"
    for name, c in [
        ("missing_transaction_id", "transaction_id"),
        ("missing_customer_id", "customer_id"),
        ("missing_policy_id", "policy_id"),
        ("missing_transaction_date", "transaction_date"),
        ("missing_province", "province"),
        ("missing_premium", "premium_amount"),
        ("missing_payment_status", "payment_status"),
    ]
)

MART_MISSING_VALUES = with_star(f"SELECT {_MART_NULLS} FROM mart")

MART_NEGATIVE_PREMIUMS = with_star("SELECT * FROM mart WHERE premium_amount < 0")

STAGING_VS_FEED_RECONCILIATION = f"""
WITH feed AS (
    SELECT year(transaction_date) AS year, month(transaction_date) AS month, count(*) AS n,
           sum(premium_amount) AS s
    FROM ({CLEAN_PREMIUM_FEED}) GROUP BY 1, 2),
stage AS (
    SELECT year(transaction_date) AS year, month(transaction_date) AS month, count(*) AS n,
           sum(premium_amount) AS s
    FROM premium_staging GROUP BY 1, 2)
SELECT CAST(coalesce(f.year, g.year) AS BIGINT) AS year, CAST(coalesce(f.month, g.month) AS BIGINT) AS month,
       CAST(coalesce(f.n, 0) AS BIGINT) AS feed_rows, CAST(coalesce(g.n, 0) AS BIGINT) AS staging_rows,
       CAST(coalesce(g.n, 0) - coalesce(f.n, 0) AS BIGINT) AS row_difference,
       CAST(coalesce(f.s, 0) AS DECIMAL(28,2)) AS feed_premium,
       CAST(coalesce(g.s, 0) AS DECIMAL(28,2)) AS staging_premium,
       CAST(coalesce(g.s, 0) - coalesce(f.s, 0) AS DECIMAL(28,2)) AS premium_difference
FROM feed f FULL OUTER JOIN stage g ON f.year IS NOT DISTINCT FROM g.year AND f.month IS NOT DISTINCT FROM g.month
ORDER BY year ASC NULLS LAST, month ASC NULLS LAST
"""
