"""Checks and reports on hand-built marts: planted defects, empty input, ordering and rounding."""

from __future__ import annotations

from decimal import Decimal

from builders import staging_rows

from paymart.operators import quality, reports, warehouse


def _mart(spark, rows):
    return warehouse.build_star(staging_rows(spark, rows))


def test_checks_find_planted_defects(spark):
    star = _mart(
        spark,
        [
            {"transaction_id": 1, "premium_amount": "0.00"},
            {"transaction_id": 1, "premium_amount": "-2.00", "payment_status": "paid"},
            {"transaction_id": 2, "premium_amount": None, "payment_status": None, "customer_id": None, "policy_id": "P2"},
            {"transaction_id": 3, "payment_status": "Refunded"},
        ],
    )
    rows = quality.quality_check_summary(star).collect()
    assert [r.check_name for r in rows] == quality.CHECK_NAMES
    summary = {r.check_name: (r.violations, r.passed) for r in rows}
    assert summary == {
        "duplicate_customers": (0, True),
        "duplicate_policies": (0, True),
        "duplicate_transactions": (1, False),
        "fact_missing_values": (3, False),
        "orphan_customers": (1, False),
        "orphan_policies": (0, True),
        "orphan_dates": (0, True),
        "nonpositive_premiums": (2, False),
        "unexpected_payment_statuses": (2, False),
        "layer_reconciliation": (0, True),
    }
    assert sorted(r.payment_status for r in quality.unexpected_payment_statuses(star.fact).collect()) == [
        "Refunded",
        "paid",
    ]
    assert [r.transaction_id for r in quality.mart_negative_premiums(star.mart).collect()] == [1]


def test_empty_mart_gives_null_counts_and_sums(spark):
    star = _mart(spark, [{"transaction_id": 1}])
    empty = star.mart.where("false")
    assert all(v is None for v in quality.mart_missing_values(empty).first())
    assert all(v is None for v in quality.fact_missing_values(star.fact.where("false")).first())
    kpis = reports.executive_kpis(empty).first()
    assert kpis.total_transactions == 0 and kpis.total_premium is None and kpis.paid_transaction_rate_percent is None
    assert reports.portfolio_summary(empty).first().total_transactions == 0
    assert reports.collection_kpis(empty).first().collection_paid_rate is None


def test_zero_overdue_total_gives_null_share(spark):
    star = _mart(spark, [{"transaction_id": 1, "payment_status": "Overdue", "premium_amount": "0.00"}])
    row = reports.overdue_by_province(star.mart).first()
    assert row.overdue_amount == 0.0 and row.percent_of_overdue_amount is None


def test_rounding_uses_exact_sums(spark):
    star = _mart(
        spark,
        [
            {"transaction_id": 1, "premium_amount": "0.15"},
            {"transaction_id": 2, "premium_amount": "0.30"},
            {"transaction_id": 3, "premium_amount": None},
        ],
    )
    row = reports.portfolio_summary(star.mart).first()
    assert (row.total_transactions, row.total_premium, row.average_premium) == (3, 0.5, 0.2)
    assert (row.minimum_premium, row.maximum_premium) == (0.2, 0.3)


def test_orders_put_ties_in_key_order_and_nulls_last(spark):
    rows = [
        {"transaction_id": 1, "customer_id": "A", "province": "Quebec", "premium_amount": "10.00"},
        {"transaction_id": 2, "customer_id": "B", "province": "Alberta", "premium_amount": "10.00"},
        {"transaction_id": 3, "customer_id": "C", "province": None, "premium_amount": "10.00"},
        {"transaction_id": 4, "customer_id": "D", "province": "Ontario", "premium_amount": "20.00"},
    ]
    mart = _mart(spark, rows).mart
    assert [r.province for r in reports.premium_by_province(mart).collect()] == [
        "Ontario",
        "Alberta",
        "Quebec",
        None,
    ]
    months = _mart(
        spark,
        [{"transaction_id": 1, "transaction_date": None}, {"transaction_id": 2}],
    ).mart
    assert [r.year for r in reports.premium_by_month(months).collect()] == [2025, None]


def test_priority_reports_run_high_medium_low(spark):
    mart = _mart(
        spark,
        [
            {"transaction_id": 1, "payment_status": "Paid"},
            {"transaction_id": 2, "payment_status": "Pending", "policy_id": "P2"},
            {"transaction_id": 3, "payment_status": "Overdue", "policy_status": "Lapsed", "policy_id": "P3"},
        ],
    ).mart
    assert [r.payment_priority for r in reports.payment_priority_summary(mart).collect()] == ["HIGH", "MEDIUM", "LOW"]
    assert [r.payment_priority for r in reports.mart_priority_cases(mart).collect()] == ["HIGH", "MEDIUM", "LOW"]
    worklist = {r.customer_id: (r.high_transactions, r.medium_transactions, r.open_premium)
                for r in reports.collection_worklist_by_customer(mart).collect()}
    assert worklist == {"C1": (1, 1, Decimal("200.00"))}


def test_policy_kpis_count_distinct_policies_per_scope(spark):
    mart = _mart(
        spark,
        [
            {"transaction_id": 1, "policy_id": "P1", "customer_id": "C1", "province": "Ontario"},
            {"transaction_id": 2, "policy_id": "P1", "customer_id": "C1", "province": "Ontario",
             "payment_status": "Overdue"},
            {"transaction_id": 3, "policy_id": "P2", "customer_id": "C2", "province": "Quebec"},
            {"transaction_id": 4, "policy_id": None, "customer_id": "C2", "province": "Quebec"},
        ],
    ).mart
    whole = reports.collection_kpis(mart).first()
    assert (whole.collection_paid_rate, whole.total_revenue, whole.total_policies) == (75.0, 400.0, 2)
    by_province = {r.province: (r.collection_paid_rate, r.total_policies) for r in reports.collection_kpis_by_province(mart).collect()}
    assert by_province == {"Ontario": (50.0, 1), "Quebec": (100.0, 1)}
    shares = {r.province: r.revenue_share_percent for r in reports.revenue_share_by_province(mart).collect()}
    assert shares == {"Ontario": 50.0, "Quebec": 50.0}


def test_approximate_policy_count_is_exact_for_small_counts(spark, sf_medium):
    mart = warehouse.mart_from_staging(spark.read.parquet(f"{sf_medium}/premium_staging.parquet"))
    approx = {r.province: r.approx_policies for r in reports.approx_distinct_policies_by_province(mart).collect()}
    exact = {
        r.province: r.total_policies for r in reports.collection_kpis_by_province(mart).collect()
    }
    assert set(approx) == set(exact)
    for province, n in exact.items():
        if n < 100:
            assert approx[province] == n
        else:
            assert abs(approx[province] - n) <= 0.05 * n


def test_overdue_aging_buckets_by_days_before_the_latest_date(spark):
    import datetime as dt

    latest = dt.date(2025, 6, 30)
    rows = [
        {"transaction_id": i, "customer_id": f"C{i}", "policy_id": f"P{i}", "payment_status": "Overdue",
         "transaction_date": latest - dt.timedelta(days=d)}
        for i, d in enumerate([0, 30, 31, 60, 61, 90, 91, 400])
    ] + [
        {"transaction_id": 99, "customer_id": "C99", "policy_id": "P99", "payment_status": "Overdue",
         "transaction_date": None},
        {"transaction_id": 100, "customer_id": "C100", "policy_id": "P100", "payment_status": "Paid",
         "transaction_date": latest},
    ]
    aging = reports.overdue_aging_by_province(_mart(spark, rows).mart).collect()
    got = {r.age_bucket: r.overdue_transactions for r in aging}
    assert got == {"0-30": 2, "31-60": 2, "61-90": 2, "91+": 2, "unknown": 1}
    assert {r.as_of for r in aging} == {latest}
