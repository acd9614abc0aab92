"""Business labels derived from transaction attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paymart.schema import HIGH, LAPSED, LOW, MEDIUM, OVERDUE, PENDING


def payment_priority(payment_status: Column | str, policy_status: Column | str) -> Column:
    """Collection priority of a transaction.

    HIGH when the payment is Overdue on a Lapsed policy; otherwise MEDIUM when
    the payment is Overdue or Pending; otherwise LOW, including NULL and
    unknown statuses. Comparisons are exact and case-sensitive.
    """
    pay = F.col(payment_status) if isinstance(payment_status, str) else payment_status
    pol = F.col(policy_status) if isinstance(policy_status, str) else policy_status
    return (
        F.when((pay == OVERDUE) & (pol == LAPSED), F.lit(HIGH))
        .when(pay.isin(OVERDUE, PENDING), F.lit(MEDIUM))
        .otherwise(F.lit(LOW))
    )
