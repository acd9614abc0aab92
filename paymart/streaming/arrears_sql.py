"""DuckDB statement of the arrears alerts, worked out over the whole feed at once."""

from paymart.operators.cleaning_sql import CLEAN_PREMIUM_FEED
from paymart.operators.sql_text import parse_id

STREAMING_ARREARS_ALERTS = f"""
WITH clean AS ({CLEAN_PREMIUM_FEED}),
places AS (
  SELECT {parse_id("transaction_id")} AS transaction_id, min((batch_id, line_no)) AS place FROM premium_feed GROUP BY 1
),
placed AS (
  SELECT c.*, place, count_if(payment_status <> 'Overdue') OVER (PARTITION BY policy_id ORDER BY place) AS run
  FROM clean c JOIN places p ON p.transaction_id = c.transaction_id
),
overdue AS (
  SELECT *, row_number() OVER w AS number, sum(premium_amount) OVER w AS total
  FROM placed WHERE payment_status = 'Overdue' WINDOW w AS (PARTITION BY policy_id, run ORDER BY place)
)
SELECT transaction_id, policy_id, customer_id, total AS overdue_premium FROM overdue WHERE number = 3
"""
