"""Rules that only show on odd values, empty tables and repeated runs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from builders import staging_rows
from pyspark.sql import functions as F

from paymart.functions import normalize_category, parse_date
from paymart.operators import reports, scoring, warehouse
from paymart.plans import queries


def test_a_date_followed_by_a_line_break_is_no_date(spark):
    rows = spark.createDataFrame([("2025-03-04",), ("2025-03-04\n",)], "t string")
    assert [r[0] for r in rows.select(parse_date("t")).collect()] == [dt.date(2025, 3, 4), None]


def test_title_case_ignores_the_letter_case_and_is_stable(spark):
    texts = ["ßa", "ﬁne", "İzmir", "ΟΔΟΣ", "straße", "saint-jean", "o'neil", "école"]
    once = lambda c: normalize_category(c)
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    for first, upper, twice in rows.select(once("t"), once(F.upper("t")), once(once("t"))).collect():
        assert first == upper == twice
    assert rows.where("t = 'saint-jean'").select(once("t")).first()[0] == "Saint-Jean"


def test_headline_figures_of_an_empty_mart_are_zero(spark):
    mart = warehouse.mart_from_staging(staging_rows(spark, [{}]).limit(0))
    row = reports.executive_kpis(mart).first()
    assert [row[c] for c in ("paid_premium", "overdue_premium", "pending_premium", "high_priority_transactions")] == [0] * 4


def test_each_pending_transaction_has_one_score(spark):
    rows = [
        {"transaction_id": 1, "province": "Ontario", "payment_status": "Pending", "premium_amount": Decimal(9)},
        {"transaction_id": 2, "province": "Quebec", "payment_status": "Paid", "premium_amount": Decimal(9)},
        {"transaction_id": 3, "province": "Quebec", "payment_status": "Overdue", "premium_amount": Decimal(9)},
    ]
    assert [r.transaction_id for r in scoring.overdue_propensity_scores(staging_rows(spark, rows)).collect()] == [1]
