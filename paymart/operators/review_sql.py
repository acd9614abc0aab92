"""DuckDB statements of the review lists and the dated mart."""

DATED_PAYMENT_MART = """
WITH customer AS (
  SELECT customer_id, transaction_date, province FROM premium_staging WHERE customer_id IS NOT NULL
  GROUP BY customer_id, transaction_date, province
  QUALIFY row_number() OVER (PARTITION BY customer_id, transaction_date ORDER BY count(*) DESC, province NULLS LAST) = 1
), policy AS (
  SELECT policy_id, transaction_date, product_type, policy_status, payment_frequency FROM premium_staging
  WHERE policy_id IS NOT NULL
  GROUP BY policy_id, transaction_date, product_type, policy_status, payment_frequency
  QUALIFY row_number() OVER (PARTITION BY policy_id, transaction_date ORDER BY count(*) DESC,
    product_type NULLS LAST, policy_status NULLS LAST, payment_frequency NULLS LAST) = 1
)
SELECT s.transaction_id, s.customer_id, c.province, s.policy_id, p.product_type, p.policy_status, p.payment_frequency,
  s.transaction_date, year(s.transaction_date) AS year, month(s.transaction_date) AS month,
  quarter(s.transaction_date) AS quarter, s.premium_amount, s.payment_status,
  CASE WHEN s.payment_status = 'Overdue' AND p.policy_status = 'Lapsed' THEN 'HIGH'
    WHEN s.payment_status IN ('Overdue', 'Pending') THEN 'MEDIUM' ELSE 'LOW' END AS payment_priority
FROM premium_staging s
LEFT JOIN customer c ON s.customer_id = c.customer_id AND s.transaction_date IS NOT DISTINCT FROM c.transaction_date
LEFT JOIN policy p ON s.policy_id = p.policy_id AND s.transaction_date IS NOT DISTINCT FROM p.transaction_date
"""

PREMIUM_OUTLIERS_BY_POLICY = """
WITH counted AS (
  SELECT DISTINCT * FROM premium_staging WHERE policy_id IS NOT NULL AND premium_amount IS NOT NULL
), usual AS (
  SELECT *, median(premium_amount::DOUBLE) OVER w AS usual, count(*) OVER w AS policy_rows
  FROM counted WINDOW w AS (PARTITION BY policy_id)
), spread AS (
  SELECT *, median(round(abs(premium_amount::DOUBLE - usual), 3)) OVER (PARTITION BY policy_id) AS spread FROM usual
)
SELECT transaction_id, customer_id, policy_id, transaction_date, premium_amount, payment_status,
  usual::DECIMAL(20,3) AS usual_premium, spread::DECIMAL(20,3) AS median_deviation, policy_rows
FROM spread
WHERE abs(premium_amount::DECIMAL(20,3) - usual::DECIMAL(20,3)) > 3 * spread::DECIMAL(20,3)
"""

DOUBLE_BILLING_SUSPECTS = """
SELECT policy_id, transaction_date, premium_amount, list_sort(list(DISTINCT transaction_id)) AS transaction_ids,
  count(DISTINCT transaction_id) AS times_billed,
  (premium_amount * (count(DISTINCT transaction_id) - 1))::DECIMAL(28,2) AS excess_premium
FROM premium_staging
WHERE policy_id IS NOT NULL AND transaction_date IS NOT NULL AND premium_amount > 0
GROUP BY policy_id, transaction_date, premium_amount
HAVING count(DISTINCT transaction_id) > 1
"""

MISSING_PREMIUM_PERIODS = """
WITH filled AS (
  SELECT DISTINCT policy_id, payment_frequency,
    date_trunc(CASE payment_frequency WHEN 'Monthly' THEN 'month' ELSE 'quarter' END, transaction_date)::DATE AS period
  FROM premium_staging
  WHERE policy_id IS NOT NULL AND transaction_date IS NOT NULL AND payment_frequency IN ('Monthly', 'Quarterly')
), spans AS (
  SELECT policy_id, payment_frequency, min(period) AS first_period, max(period) AS last_period, list(period) AS periods
  FROM filled GROUP BY ALL
), listed AS (
  SELECT *, list_transform(range(first_period::TIMESTAMP, last_period::TIMESTAMP + INTERVAL 1 DAY,
    CASE payment_frequency WHEN 'Monthly' THEN INTERVAL 1 MONTH ELSE INTERVAL 3 MONTH END), lambda t: t::DATE) AS expected
  FROM spans
)
SELECT policy_id, payment_frequency, first_period, last_period, len(expected) AS expected_periods,
  list_filter(expected, lambda d: NOT list_contains(periods, d)) AS missing_periods
FROM listed WHERE len(expected) > len(periods)
"""
