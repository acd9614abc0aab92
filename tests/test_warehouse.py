"""Star schema and mart: distinct dimension rows, fan-out and dimension-side keys."""

from __future__ import annotations

import datetime as dt

from builders import staging_rows

from paymart.operators import quality, warehouse
from paymart.schema import MART_COLUMNS


def test_customer_in_two_provinces_fans_out(spark):
    staging = staging_rows(
        spark,
        [
            {"transaction_id": 1, "customer_id": "C1", "province": "Ontario"},
            {"transaction_id": 2, "customer_id": "C1", "province": "Quebec"},
        ],
    )
    star = warehouse.build_star(staging)
    assert star.customers.count() == 2
    assert star.mart.count() == 4
    assert {(r.customer_id, r.dup_count) for r in quality.duplicate_customers(star.customers).collect()} == {("C1", 2)}
    dups = {(r.transaction_id, r.duplicate_count) for r in quality.mart_duplicate_transactions(star.mart).collect()}
    assert dups == {(1, 2), (2, 2)}
    recon = quality.layer_reconciliation(star.staging, star.fact, star.mart).first()
    assert (recon.staging_rows, recon.fact_rows, recon.mart_rows, recon.staging_vs_fact_diff) == (2, 2, 4, 0)
    inflation = warehouse.mart_fanout_inflation(star.fact, star.mart).first()
    assert (inflation.extra_rows, str(inflation.inflated_premium)) == (2, "200.00")


def test_unmatched_keys_come_back_null_from_the_dimension_side(spark):
    staging = staging_rows(spark, [{"transaction_id": 1, "customer_id": "C1"}])
    star = warehouse.build_star(staging)
    empty_customers = star.customers.where("false")
    mart = warehouse.payment_mart(star.fact, empty_customers, star.policies, star.dates)
    row = mart.first()
    assert row.customer_id is None and row.province is None and row.policy_id == "P1"
    orphans = quality.orphan_customers(star.fact, empty_customers).collect()
    assert [(r.transaction_id, r.customer_id) for r in orphans] == [(1, "C1")]


def test_null_keys_never_match(spark):
    staging = staging_rows(
        spark,
        [
            {"transaction_id": 1, "customer_id": None, "policy_id": None, "transaction_date": None},
            {"transaction_id": 2},
        ],
    )
    star = warehouse.build_star(staging)
    mart = {r.transaction_id: r for r in star.mart.collect()}
    assert mart[1].customer_id is None and mart[1].policy_id is None and mart[1].year is None
    assert [r.transaction_id for r in quality.orphan_customers(star.fact, star.customers).collect()] == [1]
    assert [r.transaction_id for r in quality.orphan_policies(star.fact, star.policies).collect()] == [1]
    assert [r.transaction_id for r in quality.orphan_dates(star.fact, star.dates).collect()] == [1]
    assert star.dates.where("date_key is null").count() == 1


def test_mart_for_writing_has_the_same_rows(spark):
    many = warehouse.PROVINCES_TOGETHER * 2 + 1
    rows = [{"transaction_id": i, "customer_id": "C1", "province": f"Province {i}"} for i in range(many)]
    rows += [{"transaction_id": 100, "customer_id": "C2"}, {"transaction_id": 101, "customer_id": None}, {"transaction_id": 102, "customer_id": "C1", "province": None}]
    star = warehouse.build_star(staging_rows(spark, rows))
    customers = star.customers.where("customer_id IS NULL OR customer_id = 'C1'")
    plain, written = (
        warehouse.payment_mart(star.fact, customers, star.policies, star.dates, for_writing=way) for way in (False, True)
    )
    # The policy has a row for each of its three customers, null included.
    assert plain.count() == written.count() == 3 * ((many + 1) ** 2 + 2)
    assert plain.exceptAll(written).count() == 0


def test_priority_uses_the_dimension_policy_status(spark):
    staging = staging_rows(
        spark,
        [
            {"transaction_id": 1, "policy_id": "P1", "policy_status": "Lapsed", "payment_status": "Overdue"},
            {"transaction_id": 2, "policy_id": "P1", "policy_status": "Active", "payment_status": "Paid"},
        ],
    )
    mart = warehouse.build_star(staging).mart.collect()
    got = sorted((r.transaction_id, r.policy_status, r.payment_priority) for r in mart)
    assert got == [(1, "Active", "MEDIUM"), (1, "Lapsed", "HIGH"), (2, "Active", "LOW"), (2, "Lapsed", "LOW")]


def test_date_dimension_parts(spark):
    staging = staging_rows(spark, [{"transaction_date": dt.date(2025, 11, 30)}, {"transaction_date": dt.date(2025, 11, 30)}])
    dates = warehouse.dim_date(staging).collect()
    assert [tuple(r) for r in dates] == [(dt.date(2025, 11, 30), 2025, 11, 4, 30)]


def test_mart_columns_and_row_counts(spark, sf_small):
    staging = spark.read.parquet(f"{sf_small}/premium_staging.parquet")
    star = warehouse.build_star(staging)
    assert star.mart.columns == MART_COLUMNS
    counts = {r.table_name: r.row_count for r in warehouse.warehouse_row_counts(star.staging, star.fact, star.mart).collect()}
    assert counts["staging.transactions"] == counts["dw.fact_transaction"] == staging.count()
    assert counts["mart.operations_payment_mart"] >= counts["dw.fact_transaction"]


def test_conflict_reports_list_sorted_values(spark):
    staging = staging_rows(
        spark,
        [
            {"transaction_id": 1, "customer_id": "C1", "province": "Quebec", "policy_status": "Lapsed"},
            {"transaction_id": 2, "customer_id": "C1", "province": "Alberta"},
            {"transaction_id": 3, "customer_id": "C1", "province": None},
            {"transaction_id": 4, "customer_id": "C2", "policy_id": "P2"},
        ],
    )
    star = warehouse.build_star(staging)
    cust = warehouse.customer_province_conflicts(star.customers).collect()
    assert [(r.customer_id, r.province_count, r.provinces) for r in cust] == [("C1", 3, ["Alberta", "Quebec"])]
    pol = warehouse.policy_attribute_conflicts(star.policies).collect()
    assert [(r.policy_id, r.version_count, r.policy_statuses, r.customer_ids) for r in pol] == [
        ("P1", 2, ["Active", "Lapsed"], ["C1"])
    ]
