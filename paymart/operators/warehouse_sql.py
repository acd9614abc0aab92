"""DuckDB SQL stating the rules of the warehouse operators, over the premium_staging view."""

from __future__ import annotations

from paymart.operators.sql_text import with_star

DIM_CUSTOMER = with_star("SELECT customer_id, province FROM dim_customer")

DIM_POLICY = with_star(
    "SELECT policy_id, customer_id, product_type, policy_status, payment_frequency FROM dim_policy"
)

DIM_DATE = with_star(
    "SELECT date_key, CAST(year AS BIGINT) AS year, CAST(month AS BIGINT) AS month, "
    "CAST(quarter AS BIGINT) AS quarter, CAST(day AS BIGINT) AS day FROM dim_date"
)

FACT_TRANSACTION = with_star(
    "SELECT transaction_id, customer_id, policy_id, date_key, premium_amount, payment_status FROM fact"
)

PAYMENT_PRIORITY = """
SELECT transaction_id,
       CASE WHEN payment_status = 'Overdue' AND policy_status = 'Lapsed' THEN 'HIGH'
            WHEN payment_status IN ('Overdue', 'Pending') THEN 'MEDIUM'
            ELSE 'LOW' END AS payment_priority
FROM premium_staging
"""

PAYMENT_MART = with_star("SELECT * FROM mart")

WAREHOUSE_ROW_COUNTS = with_star(
    """
SELECT 'staging.transactions' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM premium_staging
UNION ALL SELECT 'dw.fact_transaction', CAST(count(*) AS BIGINT) FROM fact
UNION ALL SELECT 'mart.operations_payment_mart', CAST(count(*) AS BIGINT) FROM mart
"""
)

CUSTOMER_PROVINCE_CONFLICTS = with_star(
    """
SELECT customer_id, CAST(count(*) AS BIGINT) AS province_count,
       list_sort(list_distinct(list(province))) AS provinces
FROM dim_customer WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(*) > 1
"""
)

POLICY_ATTRIBUTE_CONFLICTS = with_star(
    """
SELECT policy_id, CAST(count(*) AS BIGINT) AS version_count,
       list_sort(list_distinct(list(policy_status))) AS policy_statuses,
       list_sort(list_distinct(list(customer_id))) AS customer_ids
FROM dim_policy WHERE policy_id IS NOT NULL
GROUP BY policy_id HAVING count(*) > 1
"""
)

MART_FANOUT_INFLATION = with_star(
    """
SELECT f.n AS fact_rows, m.n AS mart_rows, m.n - f.n AS extra_rows,
       CAST(f.s AS DECIMAL(28,2)) AS fact_premium, CAST(m.s AS DECIMAL(28,2)) AS mart_premium,
       CAST(m.s - f.s AS DECIMAL(28,2)) AS inflated_premium
FROM (SELECT CAST(count(*) AS BIGINT) AS n, sum(premium_amount) AS s FROM fact) f,
     (SELECT CAST(count(*) AS BIGINT) AS n, sum(premium_amount) AS s FROM mart) m
"""
)

POLICY_STATUS_HISTORY = """
SELECT policy_id,
       CAST(row_number() OVER (PARTITION BY policy_id ORDER BY first_seen ASC NULLS LAST,
                                policy_status ASC NULLS LAST) AS BIGINT) AS version,
       policy_status, first_seen, last_seen, transactions
FROM (SELECT policy_id, policy_status, min(transaction_date) AS first_seen, max(transaction_date) AS last_seen,
             CAST(count(*) AS BIGINT) AS transactions
      FROM premium_staging WHERE policy_id IS NOT NULL GROUP BY policy_id, policy_status)
"""
