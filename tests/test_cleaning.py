"""Cleaning: first row per id in file order, validation, profile, report and rejects."""

from __future__ import annotations

from decimal import Decimal

from builders import feed_rows
from pyspark.sql import functions as F

from paymart.operators import cleaning


def _clean_ids(df):
    return sorted(r.transaction_id for r in cleaning.clean_transactions(df).collect())


def test_first_row_wins_even_when_incomplete_across_splits(spark):
    # An incomplete row, then a valid row with the same id in a later file:
    # the id is lost, whichever split each row is read in.
    rows = [
        {"transaction_id": "7", "payment_status": None, "batch_id": 1, "line_no": 5},
        {"transaction_id": "7", "batch_id": 2, "line_no": 1},
        {"transaction_id": "8", "batch_id": 2, "line_no": 2},
    ]
    for partitions in (1, 2, 3):
        assert _clean_ids(feed_rows(spark, rows, partitions)) == [8]


def test_first_row_is_by_batch_then_line_not_by_arrival(spark):
    rows = [
        {"transaction_id": "5", "premium_amount": "2.00", "batch_id": 3, "line_no": 1},
        {"transaction_id": "5", "premium_amount": "1.00", "batch_id": 2, "line_no": 9},
        {"transaction_id": " 05", "premium_amount": "3.00", "batch_id": 2, "line_no": 10},
    ]
    out = cleaning.clean_transactions(feed_rows(spark, rows, 3)).collect()
    assert [(r.transaction_id, r.premium_amount) for r in out] == [(5, Decimal("1.00"))]


def test_identical_landed_copies_count_once(spark):
    row = {"transaction_id": "9", "batch_id": 1, "line_no": 1}
    df = feed_rows(spark, [row, row, {"transaction_id": "10", "line_no": 2}], 2)
    assert _clean_ids(df) == [9, 10]
    rejects = cleaning.feed_reject_reasons(df).collect()
    assert [(r.transaction_id, r.reason, r.missing_columns) for r in rejects] == [("9", "duplicate", [])]


def test_validation_drops_rows_with_any_missing_value(spark):
    rows = [
        {"transaction_id": "1"},
        {"transaction_id": "2", "transaction_date": "not-a-date"},
        {"transaction_id": "3", "premium_amount": "-5"},
        {"transaction_id": "4", "province": "NA"},
        {"transaction_id": "5", "province": "   "},
        {"transaction_id": "6", "policy_id": "N/A"},
        {"transaction_id": "7", "premium_amount": "0"},
        {"transaction_id": "8", "payment_status": "REFUNDED"},
        {"transaction_id": "x"},
    ]
    out = {r.transaction_id: r for r in cleaning.clean_transactions(feed_rows(spark, rows)).collect()}
    assert sorted(out) == [1, 5, 7, 8]
    assert out[5].province == ""
    assert out[7].premium_amount == Decimal("0.00")
    assert out[8].payment_status == "Refunded"


def test_rejects_name_their_reason_and_missing_columns(spark):
    rows = [
        {"transaction_id": "1", "customer_id": "", "premium_amount": "abc"},
        {"transaction_id": "1"},
        {"transaction_id": None, "province": None},
        {"transaction_id": "2"},
    ]
    rejects = {
        (r.line_no, r.reason, tuple(r.missing_columns)) for r in cleaning.feed_reject_reasons(feed_rows(spark, rows)).collect()
    }
    assert rejects == {
        (1, "incomplete", ("customer_id", "premium_amount")),
        (2, "duplicate", ()),
        (3, "incomplete", ("transaction_id", "province")),
    }


def test_profile_report_and_rejects_add_up(spark, sf_small):
    feed = spark.read.parquet(f"{sf_small}/premium_feed.parquet")
    profile = cleaning.profile_raw(feed).first()
    report = cleaning.cleaning_report(feed).first()
    assert profile.rows_received == profile.duplicate_ids + report.rows_removed + report.rows_written
    assert report.remaining_duplicate_ids == 0 and report.remaining_missing_values == 0
    clean_count = cleaning.clean_transactions(feed).count()
    assert report.rows_written == clean_count
    rejects = cleaning.feed_reject_reasons(feed)
    assert rejects.count() + clean_count == feed.count()
    by_reason = {r.reason: r["count"] for r in rejects.groupBy("reason").count().collect()}
    assert by_reason["duplicate"] == profile.duplicate_ids
    assert by_reason["incomplete"] == report.rows_removed


def test_batch_summary_balances_per_file(spark, sf_small):
    feed = spark.read.parquet(f"{sf_small}/premium_feed.parquet")
    batches = spark.read.parquet(f"{sf_small}/feed_batches.parquet")
    summary = cleaning.batch_load_summary(feed, batches).collect()
    assert len(summary) == batches.count()
    for r in summary:
        assert r.rows_received == r.duplicate_rows + r.incomplete_rows + r.rows_written
    assert sum(r.rows_written for r in summary) == cleaning.clean_transactions(feed).count()


def test_batch_summary_keeps_files_without_rows(spark):
    feed = feed_rows(spark, [{"transaction_id": "1", "batch_id": 1}, {"transaction_id": "1", "batch_id": 1}])
    batches = spark.createDataFrame(
        [(1, "a.csv", "bank_lockbox"), (2, "b.csv", "broker_portal")], "batch_id long, file_name string, source_system string"
    )
    got = {r.batch_id: tuple(r)[3:] for r in cleaning.batch_load_summary(feed, batches).collect()}
    assert got == {1: (2, 1, 0, 1), 2: (0, 0, 0, 0)}


def test_clean_export_renders_plain_text(spark):
    rows = [{"transaction_id": "007", "premium_amount": "1e3", "transaction_date": "2025-01-02"}]
    out = cleaning.clean_feed_export(cleaning.clean_transactions(feed_rows(spark, rows))).first()
    assert (out.transaction_id, out.transaction_date, out.premium_amount) == ("7", "2025-01-02", "1000.00")


def test_domain_drift_counts_values_outside_domains(spark):
    rows = [
        {"transaction_id": "1", "province": "québec"},
        {"transaction_id": "2", "province": "Quebec"},
        {"transaction_id": "3", "province": " "},
        {"transaction_id": "4", "payment_status": "refunded"},
        {"transaction_id": "5", "payment_status": "Refunded"},
    ]
    drift = cleaning.domain_drift_report(cleaning.clean_transactions(feed_rows(spark, rows)))
    got = {(r.column_name, r.value): r.row_count for r in drift.collect()}
    assert got == {("province", "Québec"): 1, ("province", ""): 1, ("payment_status", "Refunded"): 2}


def test_late_arrivals_use_the_start_of_the_next_month(spark):
    import datetime as dt

    rows = [
        {"transaction_id": "1", "transaction_date": "2025-01-31", "received_at": dt.datetime(2025, 1, 31, 23, 59)},
        {"transaction_id": "2", "transaction_date": "2025-01-15", "received_at": dt.datetime(2025, 2, 1, 0, 0),
         "premium_amount": "10.50"},
        {"transaction_id": "3", "transaction_date": "2025-02-01", "received_at": dt.datetime(2025, 2, 3)},
    ]
    df = cleaning.late_arrivals_by_month(cleaning.clean_with_origin(feed_rows(spark, rows)))
    got = {(r.year, r.month): (r.clean_rows, r.late_rows, r.late_premium) for r in df.collect()}
    assert got == {(2025, 1): (2, 1, Decimal("10.50")), (2025, 2): (1, 0, Decimal("0.00"))}


def test_normalize_and_parse_keep_every_landed_row(spark, sf_small):
    feed = spark.read.parquet(f"{sf_small}/premium_feed.parquet")
    n = feed.count()
    assert cleaning.normalize_feed_text(feed).count() == n
    assert cleaning.parse_feed_dates(feed).count() == n
    assert cleaning.parse_feed_premiums(feed).count() == n
    assert cleaning.read_raw_feed(feed).count() == n
    assert cleaning.dedup_first_per_transaction(feed).select("batch_id", "line_no").distinct().count() == (
        feed.select(F.col("transaction_id")).count() - cleaning.profile_raw(feed).first().duplicate_ids
    )


def test_resend_overlap_compares_lines_with_the_original(spark):
    rows = [
        {"transaction_id": "1", "batch_id": 1, "line_no": 1},
        {"transaction_id": "2", "batch_id": 1, "line_no": 2, "province": None},
        {"transaction_id": "3", "batch_id": 1, "line_no": 3},
        {"transaction_id": "1", "batch_id": 2, "line_no": 1},
        {"transaction_id": "1", "batch_id": 2, "line_no": 1},
        {"transaction_id": "2", "batch_id": 2, "line_no": 2, "province": None},
        {"transaction_id": "3", "batch_id": 2, "line_no": 3, "premium_amount": "1.00"},
        {"transaction_id": "4", "batch_id": 2, "line_no": 4},
        {"transaction_id": "9", "batch_id": 3, "line_no": 1},
    ]
    batches = spark.createDataFrame(
        [(1, "a.csv", "bank_lockbox", None), (2, "a_resend1.csv", "bank_lockbox", 1), (3, "b.csv", "agency_upload", None),
         (4, "b_resend1.csv", "agency_upload", 3)],
        "batch_id long, file_name string, source_system string, resend_of long",
    )
    report = {r.batch_id: tuple(r)[4:] for r in cleaning.resend_overlap_report(feed_rows(spark, rows, 2), batches).collect()}
    assert report == {2: (5, 2, 1, 1, 0), 4: (0, 0, 0, 0, 1)}


def test_surplus_copies_are_rebuilt_exactly_in_chunks(spark):
    lines = spark.createDataFrame([(1, 1, 10), (1, 2, 1), (2, 1, 7)], "batch_id long, line_no long, copies long")
    out = cleaning._expand_copies(lines, F.col("copies") - 1, chunk_rows=3)
    got = {(r.batch_id, r.line_no): r["count"] for r in out.groupBy("batch_id", "line_no").count().collect()}
    assert got == {(1, 1): 9, (2, 1): 6}
    numbers = sorted(r._k for r in out.where("batch_id = 1 and line_no = 1").collect())
    assert numbers == list(range(1, 10))


def test_many_copies_of_a_first_line_reject_all_but_one(spark):
    row = {"transaction_id": "4", "batch_id": 1, "line_no": 1}
    df = feed_rows(spark, [row] * 25 + [{"transaction_id": "4", "batch_id": 2, "line_no": 1}], 4)
    rejects = cleaning.feed_reject_reasons(df).collect()
    assert len(rejects) == 25 and {r.reason for r in rejects} == {"duplicate"}
    assert sorted((r.batch_id, r.line_no) for r in rejects).count((1, 1)) == 24
