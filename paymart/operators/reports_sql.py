"""DuckDB SQL stating the rules of the mart reports, over the premium_staging view.

Rounded amounts use decimal ``round``; averages and percentages use exact
integer division rounded half away from zero (see ``sql_text.half_up``).
"""

from __future__ import annotations

from paymart.operators.sql_text import amount_share, average, count_share, rounded, with_star

_SUMMARY = "count(*) AS transaction_count, sum(premium_amount) AS s, count(premium_amount) AS n"
_TOTAL = f"{rounded('s')} AS total_premium"
_AVERAGE = f"{average('s', 'n')} AS average_premium"
_PRIORITY_RANK = "CASE payment_priority WHEN 'HIGH' THEN 0 WHEN 'MEDIUM' THEN 1 WHEN 'LOW' THEN 2 ELSE 3 END"


def _grouped(keys: str, order: str, extremes: bool = False) -> str:
    extra = ", min(premium_amount) AS lo, max(premium_amount) AS hi" if extremes else ""
    extra_cols = f", {rounded('lo')} AS minimum_premium, {rounded('hi')} AS maximum_premium" if extremes else ""
    return with_star(
        f"""
SELECT {keys}, CAST(transaction_count AS BIGINT) AS transaction_count, {_TOTAL}, {_AVERAGE}{extra_cols}
FROM (SELECT {keys}, {_SUMMARY}{extra} FROM mart GROUP BY {keys})
ORDER BY {order}
"""
    )


MART_PREMIUM_BY_PROVINCE = with_star(
    """
SELECT province, CAST(sum(premium_amount) AS DECIMAL(28,2)) AS total_premium
FROM mart GROUP BY province ORDER BY total_premium DESC NULLS LAST, province ASC NULLS LAST
"""
)

MART_OVERDUE_BY_PROVINCE = with_star(
    """
SELECT province, CAST(count(*) AS BIGINT) AS overdue_transactions,
       CAST(sum(premium_amount) AS DECIMAL(28,2)) AS overdue_amount
FROM mart WHERE payment_status = 'Overdue'
GROUP BY province ORDER BY overdue_amount DESC NULLS LAST, province ASC NULLS LAST
"""
)

MART_PRODUCT_PERFORMANCE = with_star(
    """
SELECT product_type, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(sum(premium_amount) AS DECIMAL(28,2)) AS total_premium,
       CAST(sum(premium_amount) AS DOUBLE) / count(premium_amount) AS average_premium
FROM mart GROUP BY product_type ORDER BY total_premium DESC NULLS LAST, product_type ASC NULLS LAST
"""
)

MART_PRIORITY_CASES = with_star(
    f"""
SELECT payment_priority, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(sum(premium_amount) AS DECIMAL(28,2)) AS total_premium
FROM mart GROUP BY payment_priority ORDER BY {_PRIORITY_RANK}
"""
)

PORTFOLIO_SUMMARY = with_star(
    f"""
SELECT CAST(transaction_count AS BIGINT) AS total_transactions, {_TOTAL}, {_AVERAGE},
       {rounded('lo')} AS minimum_premium, {rounded('hi')} AS maximum_premium
FROM (SELECT {_SUMMARY}, min(premium_amount) AS lo, max(premium_amount) AS hi FROM mart)
"""
)

PAYMENT_STATUS_SUMMARY = with_star(
    f"""
SELECT payment_status, CAST(transaction_count AS BIGINT) AS transaction_count, {_TOTAL},
       {count_share('transaction_count', 'sum(transaction_count) OVER ()')} AS percentage_of_transactions
FROM (SELECT payment_status, {_SUMMARY} FROM mart GROUP BY payment_status)
ORDER BY total_premium DESC NULLS LAST, payment_status ASC NULLS LAST
"""
)

PREMIUM_BY_PROVINCE = _grouped("province", "total_premium DESC NULLS LAST, province ASC NULLS LAST")

OVERDUE_BY_PROVINCE = with_star(
    f"""
SELECT province, CAST(overdue_transactions AS BIGINT) AS overdue_transactions,
       {rounded('s')} AS overdue_amount,
       {amount_share('s', 'sum(s) OVER ()')} AS percent_of_overdue_amount
FROM (SELECT province, count(*) AS overdue_transactions, sum(premium_amount) AS s
      FROM mart WHERE payment_status = 'Overdue' GROUP BY province)
ORDER BY overdue_amount DESC NULLS LAST, province ASC NULLS LAST
"""
)

PRODUCT_PERFORMANCE = _grouped(
    "product_type", "total_premium DESC NULLS LAST, product_type ASC NULLS LAST", extremes=True
)

PAYMENT_STATUS_BY_PRODUCT = with_star(
    f"""
SELECT product_type, payment_status, CAST(transaction_count AS BIGINT) AS transaction_count, {_TOTAL}
FROM (SELECT product_type, payment_status, {_SUMMARY} FROM mart GROUP BY product_type, payment_status)
ORDER BY product_type ASC NULLS LAST, total_premium DESC NULLS LAST, payment_status ASC NULLS LAST
"""
)

POLICY_STATUS_SUMMARY = _grouped("policy_status", "transaction_count DESC, policy_status ASC NULLS LAST")

PAYMENT_PRIORITY_SUMMARY = _grouped("payment_priority", _PRIORITY_RANK)

HIGH_PRIORITY_TRANSACTIONS = with_star(
    f"""
SELECT transaction_id, customer_id, policy_id, province, product_type, policy_status, payment_status,
       {rounded('premium_amount')} AS premium_amount, payment_priority
FROM mart WHERE payment_priority = 'HIGH'
ORDER BY premium_amount DESC NULLS LAST, transaction_id ASC NULLS LAST, customer_id ASC NULLS LAST,
         policy_id ASC NULLS LAST, province ASC NULLS LAST, product_type ASC NULLS LAST,
         policy_status ASC NULLS LAST, payment_status ASC NULLS LAST
"""
)

PREMIUM_BY_MONTH = _grouped("year, month", "year ASC NULLS LAST, month ASC NULLS LAST")

PAYMENT_STATUS_BY_MONTH = with_star(
    f"""
SELECT year, month, payment_status, CAST(transaction_count AS BIGINT) AS transaction_count, {_TOTAL}
FROM (SELECT year, month, payment_status, {_SUMMARY} FROM mart GROUP BY year, month, payment_status)
ORDER BY year ASC NULLS LAST, month ASC NULLS LAST, payment_status ASC NULLS LAST
"""
)

PROVINCE_PRODUCT_PERFORMANCE = _grouped(
    "province, product_type", "total_premium DESC NULLS LAST, province ASC NULLS LAST, product_type ASC NULLS LAST"
)

PAYMENT_FREQUENCY_SUMMARY = _grouped(
    "payment_frequency", "total_premium DESC NULLS LAST, payment_frequency ASC NULLS LAST"
)


def _overdue_rate(key: str) -> str:
    return with_star(
        f"""
SELECT {key}, CAST(total_transactions AS BIGINT) AS total_transactions,
       CAST(overdue_transactions AS BIGINT) AS overdue_transactions,
       {count_share('overdue_transactions', 'total_transactions')} AS overdue_rate_percent
FROM (SELECT {key}, count(*) AS total_transactions,
             sum(CASE WHEN payment_status = 'Overdue' THEN 1 ELSE 0 END) AS overdue_transactions
      FROM mart GROUP BY {key})
ORDER BY overdue_rate_percent DESC NULLS LAST, {key} ASC NULLS LAST
"""
    )


OVERDUE_RATE_BY_PROVINCE = _overdue_rate("province")
OVERDUE_RATE_BY_PRODUCT = _overdue_rate("product_type")

EXECUTIVE_KPIS = with_star(
    f"""
SELECT CAST(transaction_count AS BIGINT) AS total_transactions, {_TOTAL}, {_AVERAGE},
       {rounded('paid')} AS paid_premium, {rounded('overdue')} AS overdue_premium,
       {rounded('pending')} AS pending_premium,
       CAST(high AS BIGINT) AS high_priority_transactions,
       {count_share('paid_rows', 'transaction_count')} AS paid_transaction_rate_percent
FROM (SELECT {_SUMMARY},
             sum(CASE WHEN payment_status = 'Paid' THEN premium_amount ELSE 0 END) AS paid,
             sum(CASE WHEN payment_status = 'Overdue' THEN premium_amount ELSE 0 END) AS overdue,
             sum(CASE WHEN payment_status = 'Pending' THEN premium_amount ELSE 0 END) AS pending,
             sum(CASE WHEN payment_priority = 'HIGH' THEN 1 ELSE 0 END) AS high,
             sum(CASE WHEN payment_status = 'Paid' THEN 1 ELSE 0 END) AS paid_rows
      FROM mart)
"""
)

_KPI_BODY = f"""
{count_share('paid_rows', 'total_rows', 2)} AS collection_paid_rate,
CAST(revenue AS DOUBLE) AS total_revenue, CAST(policies AS BIGINT) AS total_policies
"""

COLLECTION_KPIS = with_star(
    f"""
SELECT {_KPI_BODY}
FROM (SELECT count(*) AS total_rows, sum(CASE WHEN payment_status = 'Paid' THEN 1 ELSE 0 END) AS paid_rows,
             sum(premium_amount) AS revenue, count(DISTINCT policy_id) AS policies FROM mart)
"""
)

COLLECTION_KPIS_BY_PROVINCE = with_star(
    f"""
SELECT province, {_KPI_BODY}
FROM (SELECT province, count(*) AS total_rows,
             sum(CASE WHEN payment_status = 'Paid' THEN 1 ELSE 0 END) AS paid_rows,
             sum(premium_amount) AS revenue, count(DISTINCT policy_id) AS policies
      FROM mart GROUP BY province)
ORDER BY province ASC NULLS LAST
"""
)


def _revenue_share(key: str) -> str:
    return with_star(
        f"""
SELECT {key}, CAST(s AS DOUBLE) AS total_revenue, {amount_share('s', 'sum(s) OVER ()', 2)} AS revenue_share_percent
FROM (SELECT {key}, sum(premium_amount) AS s FROM mart GROUP BY {key})
ORDER BY total_revenue DESC NULLS LAST, {key} ASC NULLS LAST
"""
    )


REVENUE_SHARE_BY_PROVINCE = _revenue_share("province")
REVENUE_SHARE_BY_PRODUCT = _revenue_share("product_type")

COLLECTION_BY_FREQUENCY = with_star(
    f"""
SELECT payment_frequency, CAST(transaction_count AS BIGINT) AS transaction_count,
       CAST(paid_transactions AS BIGINT) AS paid_transactions,
       {count_share('paid_transactions', 'transaction_count', 2)} AS collection_paid_rate
FROM (SELECT payment_frequency, count(*) AS transaction_count,
             sum(CASE WHEN payment_status = 'Paid' THEN 1 ELSE 0 END) AS paid_transactions
      FROM mart GROUP BY payment_frequency)
ORDER BY payment_frequency ASC NULLS LAST
"""
)

MONTHLY_COLLECTION_RATE = with_star(
    f"""
SELECT year, month, CAST(transaction_count AS BIGINT) AS transaction_count,
       CAST(paid_transactions AS BIGINT) AS paid_transactions,
       {count_share('paid_transactions', 'transaction_count', 2)} AS collection_paid_rate,
       CAST(s AS DOUBLE) AS total_revenue
FROM (SELECT year, month, count(*) AS transaction_count,
             sum(CASE WHEN payment_status = 'Paid' THEN 1 ELSE 0 END) AS paid_transactions,
             sum(premium_amount) AS s
      FROM mart GROUP BY year, month)
ORDER BY year ASC NULLS LAST, month ASC NULLS LAST
"""
)

COLLECTION_WORKLIST_BY_CUSTOMER = with_star(
    """
SELECT customer_id,
       CAST(sum(CASE WHEN payment_priority = 'HIGH' THEN 1 ELSE 0 END) AS BIGINT) AS high_transactions,
       CAST(sum(CASE WHEN payment_priority = 'MEDIUM' THEN 1 ELSE 0 END) AS BIGINT) AS medium_transactions,
       CAST(sum(premium_amount) AS DECIMAL(28,2)) AS open_premium
FROM mart WHERE payment_priority IN ('HIGH', 'MEDIUM')
GROUP BY customer_id ORDER BY open_premium DESC NULLS LAST, customer_id ASC NULLS LAST
"""
)

OVERDUE_AGING_BY_PROVINCE = with_star(
    """
, as_of AS (SELECT max(transaction_date) AS d FROM mart),
aged AS (
    SELECT m.province, m.premium_amount, date_diff('day', m.transaction_date, a.d) AS days, a.d AS as_of
    FROM mart m, as_of a WHERE m.payment_status = 'Overdue')
SELECT province,
       CASE WHEN days >= 91 THEN '91+' WHEN days >= 61 THEN '61-90' WHEN days >= 31 THEN '31-60'
            WHEN days >= 0 THEN '0-30' ELSE 'unknown' END AS age_bucket,
       CAST(count(*) AS BIGINT) AS overdue_transactions,
       CAST(sum(premium_amount) AS DECIMAL(28,2)) AS overdue_amount,
       as_of
FROM aged GROUP BY 1, 2, as_of
ORDER BY province ASC NULLS LAST, age_bucket ASC NULLS LAST
"""
)

CUSTOMER_COLLECTION_HISTORY = with_star(
    f"""
SELECT customer_id, year, month, CAST(transaction_count AS BIGINT) AS transaction_count,
       CAST(paid AS BIGINT) AS paid_transactions, CAST(pending AS BIGINT) AS pending_transactions,
       CAST(overdue AS BIGINT) AS overdue_transactions,
       CAST(s AS DECIMAL(28,2)) AS total_premium,
       CAST(coalesce(overdue_premium, 0) AS DECIMAL(28,2)) AS overdue_premium,
       {count_share('paid', 'transaction_count', 2)} AS paid_rate
FROM (SELECT customer_id, year, month, count(*) AS transaction_count,
             sum(CASE WHEN payment_status = 'Paid' THEN 1 ELSE 0 END) AS paid,
             sum(CASE WHEN payment_status = 'Pending' THEN 1 ELSE 0 END) AS pending,
             sum(CASE WHEN payment_status = 'Overdue' THEN 1 ELSE 0 END) AS overdue,
             sum(premium_amount) AS s,
             sum(CASE WHEN payment_status = 'Overdue' THEN premium_amount END) AS overdue_premium
      FROM mart GROUP BY customer_id, year, month)
ORDER BY customer_id ASC NULLS LAST, year ASC NULLS LAST, month ASC NULLS LAST
"""
)
