"""DuckDB statements of the portfolio reports, worked out row by row."""

from paymart.operators.cleaning_sql import CLEAN_PREMIUM_FEED
from paymart.operators.sql_text import na, normalize, parse_date, parse_id, parse_premium
from paymart.schema import BUSINESS_COLUMNS, CATEGORY_COLUMNS

POLICY_LAPSE_BY_COHORT = """
WITH states AS (
  SELECT policy_id, transaction_date AS day, bool_or(policy_status = 'Lapsed') AS lapsed
  FROM premium_staging
  WHERE policy_id IS NOT NULL AND transaction_date IS NOT NULL AND policy_status IS NOT NULL
  GROUP BY ALL
),
cohorts AS (SELECT policy_id, date_trunc('month', min(day)) AS cohort FROM states GROUP BY ALL),
ends AS (
  SELECT policy_id, cohort, unnest(generate_series(cohort, (SELECT date_trunc('month', max(day)) FROM states), INTERVAL 1 MONTH)) AS month
  FROM cohorts
),
standing AS (
  SELECT e.cohort, e.month, (SELECT max_by(s.lapsed, s.day) FROM states s WHERE s.policy_id = e.policy_id AND s.day <= last_day(e.month)) AS lapsed
  FROM ends e
)
SELECT year(cohort) AS cohort_year, month(cohort) AS cohort_month, datediff('month', cohort, month) AS months_since,
  count(*) AS policies, count_if(lapsed) AS lapsed_policies,
  ((2000 * count_if(lapsed) + count(*)) // (2 * count(*))) / 10.0 AS lapsed_percent
FROM standing GROUP BY cohort, month
"""

EARNED_PREMIUM_BY_MONTH = f"""
WITH clean AS ({CLEAN_PREMIUM_FEED}),
premiums AS (
  SELECT product_type, transaction_date AS day, premium_amount AS amount,
    CAST(transaction_date + to_months(CASE payment_frequency WHEN 'Monthly' THEN 1 ELSE 3 END) AS DATE) AS until
  FROM clean WHERE payment_frequency IN ('Monthly', 'Quarterly')
),
grid AS (
  SELECT product_type, unnest(generate_series(date_trunc('month', min(day)), date_trunc('month', max(until) - 1), INTERVAL 1 MONTH)) AS month
  FROM premiums GROUP BY product_type
),
closed AS (
  SELECT g.product_type, g.month,
    coalesce(sum(amount) FILTER (WHERE date_trunc('month', day) = g.month), 0) AS written,
    coalesce(sum(amount) FILTER (WHERE day <= last_day(g.month)), 0) AS written_so_far,
    coalesce(sum((2 * CAST(amount * 100 AS HUGEINT) * least(until - day, last_day(g.month) + 1 - day) + (until - day)) // (2 * (until - day)))
      FILTER (WHERE day <= last_day(g.month)), 0) AS earned_so_far
  FROM grid g JOIN premiums p ON p.product_type = g.product_type GROUP BY ALL
)
SELECT product_type, year(month) AS year, month(month) AS month, written AS written_premium,
  (earned_so_far - lag(earned_so_far, 1, 0) OVER (PARTITION BY product_type ORDER BY month)) / 100.0 AS earned_premium,
  written_so_far - earned_so_far / 100.0 AS unearned_premium
FROM closed
"""

UNPAID_PREMIUM_RECOVERY_CURVE = f"""
WITH complete AS (
  SELECT {parse_id("transaction_id")} AS id, {normalize("payment_status")} AS status, received_at
  FROM premium_feed
  WHERE {parse_id("transaction_id")} IS NOT NULL AND {na("customer_id")} IS NOT NULL AND {na("policy_id")} IS NOT NULL
    AND {parse_date("transaction_date")} IS NOT NULL AND {parse_premium("premium_amount")} IS NOT NULL
    AND {" AND ".join(f"{normalize(c)} IS NOT NULL" for c in CATEGORY_COLUMNS)}
),
times AS (
  SELECT min(received_at) FILTER (WHERE status IN ('Pending', 'Overdue')) AS opened, min(received_at) FILTER (WHERE status = 'Paid') AS paid
  FROM complete GROUP BY id
),
watched AS (
  SELECT (epoch_us(coalesce(paid, (SELECT max(received_at) FROM premium_feed))) - epoch_us(opened)) // 86400000000 AS days, paid
  FROM times WHERE opened IS NOT NULL AND (paid IS NULL OR paid > opened)
),
steps AS (
  SELECT d.days, (SELECT count(*) FROM watched w WHERE w.days >= d.days) AS open_transactions, count(*) AS paid_transactions
  FROM watched d WHERE paid IS NOT NULL GROUP BY d.days
)
SELECT days, open_transactions, paid_transactions,
  100 * (SELECT product(1 - s.paid_transactions / s.open_transactions) FROM steps s WHERE s.days <= steps.days) AS percent_unpaid
FROM steps
"""

PREMIUM_DEVELOPMENT_BY_MONTH = f"""
WITH RECURSIVE complete AS (
  SELECT {parse_id("transaction_id")} AS id, date_trunc('month', {parse_date("transaction_date")}) AS month,
    {parse_premium("premium_amount")} AS amount, received_at, coalesce(resend_of, f.batch_id) AS place, line_no, f.batch_id
  FROM premium_feed f LEFT JOIN feed_batches b ON b.batch_id = f.batch_id
  WHERE {parse_id("transaction_id")} IS NOT NULL AND {na("customer_id")} IS NOT NULL AND {na("policy_id")} IS NOT NULL
    AND {parse_date("transaction_date")} IS NOT NULL AND {parse_premium("premium_amount")} IS NOT NULL
    AND {" AND ".join(f"{normalize(c)} IS NOT NULL" for c in CATEGORY_COLUMNS)}
),
latest AS (SELECT date_trunc('month', max(received_at)) - INTERVAL 1 MONTH AS month FROM premium_feed),
ends AS (
  SELECT unnest(generate_series((SELECT min(month) FROM complete), (SELECT month FROM latest), INTERVAL 1 MONTH)) AS closed
),
states AS (
  SELECT closed, id, month, amount FROM ends JOIN complete ON received_at < closed + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY closed, id ORDER BY place DESC, line_no DESC, batch_id DESC) = 1
),
months AS (SELECT DISTINCT month FROM states WHERE closed = (SELECT month FROM latest) AND month <= closed),
grid AS (
  SELECT month, unnest(range(datediff('month', (SELECT min(month) FROM months), (SELECT month FROM latest)) + 1)) AS age FROM months
),
seen AS (
  SELECT g.month, g.age, coalesce(sum(amount), 0)::DOUBLE AS premium
  FROM grid g LEFT JOIN states s ON s.month = g.month AND s.closed = g.month + to_months(g.age::INTEGER)
  WHERE g.month + to_months(g.age::INTEGER) <= (SELECT month FROM latest) GROUP BY ALL
),
factors AS (
  SELECT s.age, CASE WHEN sum(p.premium) = 0 THEN 1 ELSE sum(s.premium) / sum(p.premium) END AS factor
  FROM seen s JOIN seen p ON p.month = s.month AND p.age = s.age - 1 GROUP BY s.age
),
developed AS (
  SELECT month, age, premium, true AS observed FROM seen WHERE age = 0
  UNION ALL
  SELECT d.month, d.age + 1, coalesce(s.premium, d.premium * factor), s.premium IS NOT NULL
  FROM developed d JOIN factors f ON f.age = d.age + 1 LEFT JOIN seen s ON s.month = d.month AND s.age = d.age + 1
)
SELECT year(month) AS year, month(month) AS month, age AS months_since, premium, observed FROM developed
"""

_FACTS = ["customer_id", "product_type", "policy_status", "province", "payment_frequency"]
_ORDERED_FACTS = [c for c in BUSINESS_COLUMNS if c in _FACTS]
_AGREED = {c: f"(SELECT any_value({c}) FROM clean k WHERE k.policy_id = t.policy_id AND {c} <> '' HAVING count(DISTINCT {c}) = 1)" for c in _FACTS}

REPAIR_INCOMPLETE_TRANSACTIONS = f"""
WITH clean AS ({CLEAN_PREMIUM_FEED}),
firsts AS (
  SELECT {parse_id("transaction_id")} AS transaction_id, {na("customer_id")} AS customer_id, {na("policy_id")} AS policy_id,
    {parse_date("transaction_date")} AS transaction_date, {parse_premium("premium_amount")} AS premium_amount,
    {", ".join(f"{normalize(c)} AS {c}" for c in CATEGORY_COLUMNS)}
  FROM premium_feed
  QUALIFY row_number() OVER (PARTITION BY {parse_id("premium_feed.transaction_id")} ORDER BY batch_id, line_no) = 1
),
repaired AS (
  SELECT {", ".join(f"coalesce(t.{c}, {_AGREED[c]}) AS {c}" if c in _FACTS else f"t.{c}" for c in BUSINESS_COLUMNS)},
    list_filter([{", ".join(f"CASE WHEN t.{c} IS NULL THEN '{c}' END" for c in _ORDERED_FACTS)}], lambda x: x IS NOT NULL) AS filled_columns
  FROM firsts t WHERE {" OR ".join(f"t.{c} IS NULL" for c in BUSINESS_COLUMNS)}
)
SELECT * FROM repaired WHERE {" AND ".join(f"{c} IS NOT NULL" for c in BUSINESS_COLUMNS)}
"""
