"""Column expressions used across the jobs: text, parsing, rounding and labels.

Every helper returns a built-in Spark ``Column`` expression, so the work stays
in the JVM and inside whole-stage code generation; none of them is a UDF.
"""

from paymart.functions.labels import payment_priority
from paymart.functions.parsing import below_zero, parse_amount, parse_date, parse_premium, parse_transaction_id
from paymart.functions.rounding import (
    average_half_up,
    count_share_half_up,
    amount_share_half_up,
    round_amount,
)
from paymart.functions.text import na_to_null, normalize_category, strip_unicode, title_case_runs

__all__ = [
    "amount_share_half_up",
    "average_half_up",
    "count_share_half_up",
    "na_to_null",
    "normalize_category",
    "below_zero",
    "parse_amount",
    "parse_date",
    "parse_premium",
    "parse_transaction_id",
    "payment_priority",
    "round_amount",
    "strip_unicode",
    "title_case_runs",
]
