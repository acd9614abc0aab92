"""Lapse and forecast reports on small tables, and forecasts against months held back."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from builders import feed_rows, staging_rows
from pyspark.sql import functions as F

from paymart.operators import portfolio
from paymart.sources.tables import read_staging


def _row(policy, day, status, **more):
    return {"policy_id": policy, "transaction_date": dt.date.fromisoformat(day), "policy_status": status, **more}


def test_lapsed_policies_keep_their_state_and_may_return(spark):
    rows = [
        _row("A", "2025-11-03", "Active"),
        _row("A", "2025-12-05", "Lapsed"),
        _row("A", "2025-12-05", "Active"),
        _row("A", "2026-02-01", "Active"),
        _row("B", "2025-11-30", "Lapsed"),
        _row("B", "2025-11-30", "Lapsed"),
        _row("C", "2026-01-01", "Pending"),
        _row("C", "2026-03-01", None),
        _row(None, "2026-04-01", "Lapsed"),
    ]
    found = [tuple(r) for r in portfolio.policy_lapse_by_cohort(staging_rows(spark, rows)).collect()]
    assert found == [
        (2025, 11, 0, 2, 1, 50.0),
        (2025, 11, 1, 2, 2, 100.0),
        (2025, 11, 2, 2, 2, 100.0),
        (2025, 11, 3, 2, 1, 50.0),
        (2026, 1, 0, 1, 0, 0.0),
        (2026, 1, 1, 1, 0, 0.0),
    ]
    assert portfolio.policy_lapse_by_cohort(staging_rows(spark, rows).limit(0)).count() == 0


def test_forecast_is_the_daily_rate_times_the_days_to_come(spark):
    paid = lambda day, dollars, **more: _row("A", day, "Active", premium_amount=Decimal(dollars), **more)
    rows = [
        *[paid(f"2025-{month:02d}-28", 10 * days) for month, days in ((8, 31), (9, 30), (10, 31), (11, 30))],
        paid("2025-11-30", 500, payment_status="Overdue"),
        paid("2025-12-05", 999),
        paid("2025-10-31", 7, province=None),
    ]
    found = [tuple(r) for r in portfolio.premium_forecast_by_province(staging_rows(spark, rows)).collect()]
    assert [r[:4] for r in found[3:]] == [("Ontario", 2025, 12, 310), ("Ontario", 2026, 1, 310), ("Ontario", 2026, 2, 280)]
    assert all(r[4] == r[5] == r[3] and r[7] == 0 for r in found[3:])
    assert [r[0] for r in found[:3]] == [None] * 3
    assert portfolio.premium_forecast_by_province(staging_rows(spark, rows).limit(0)).count() == 0


def test_forecasts_of_held_back_months_beat_the_last_month(spark, sf_medium):
    staging = read_staging(spark, sf_medium).where("transaction_date is not null").cache()
    series = {(r.province, r.month): r.premium for r in portfolio.paid_premium_by_month(staging).collect()}
    ours = last_month = 0.0
    for end in (dt.date(2025, 12, 31), dt.date(2026, 3, 31)):
        known = staging.where(F.col("transaction_date") <= end)
        for r in portfolio.premium_forecast_by_province(known).collect():
            then = r.year * 12 + r.month - 1
            if (r.province, then) in series:
                ours += abs(float(r.expected_premium) - series[r.province, then])
                last_month += abs(series.get((r.province, end.year * 12 + end.month - 1), 0.0) - series[r.province, then])
    assert 0 < ours < last_month


def test_months_grow_with_late_rows_and_young_months_follow_older_ones(spark):
    def row(number, day, dollars, landed, line):
        return {"transaction_id": number, "transaction_date": day, "premium_amount": dollars, "received_at": dt.datetime.fromisoformat(landed), "line_no": line}

    rows = [
        row("1", "2025-01-05", "100", "2025-01-06", 1),
        row("2", "2025-01-31", "50", "2025-02-01", 2),
        row("3", "2025-02-10", "200", "2025-02-11", 3),
        # A correction that moves the premium from January to February.
        row("1", "2025-02-01", "80", "2025-03-31", 4),
        row("4", "2025-04-01", "999", "2025-04-01", 5),
    ]
    feed = feed_rows(spark, [*rows, rows[0]])
    batches = spark.createDataFrame([(1, None)], "batch_id long, resend_of long")
    found = [tuple(r)[1:] for r in portfolio.premium_development_by_month(feed, batches).collect()]
    assert found == [
        (1, 0, 100.0, True), (1, 1, 150.0, True), (1, 2, 50.0, True),
        (2, 0, 200.0, True), (2, 1, 280.0, True), (2, 2, 280.0 / 3, False),
    ]
    assert portfolio.premium_development_by_month(feed.limit(0), batches).count() == 0
