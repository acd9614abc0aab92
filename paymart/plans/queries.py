"""One entry point per query, each a function of ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<name>.parquet``: ``premium_feed``
(landed raw rows), ``premium_staging`` (typed staging rows) and
``feed_batches`` (one row per landed file). Queries over the warehouse
build the star schema and mart from ``premium_staging`` as lazy DataFrames,
so Catalyst plans each report from the staging scan up. Jobs that publish
or write files put them below the session's shared checkpoint folder, in a
folder per query and input, and replace what an earlier run left there.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from paymart.operators import cleaning, portfolio, quality, reports, scoring, warehouse
from paymart.plans.analysis import run_analysis_reports
from paymart.schema import MART_LAYER, MART_TABLE, STAGING_LAYER, STAGING_TABLE, WAREHOUSE_LAYER
from paymart.session import work_path
from paymart.sources.tables import read_batches, read_feed, read_staging


def _output_root(spark: SparkSession, query: str, data_dir: str) -> str:
    """A folder for one query's output over one input folder."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, query, key)


def _mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.mart_from_staging(read_staging(spark, data_dir))


def _star(spark: SparkSession, data_dir: str) -> warehouse.Star:
    return warehouse.build_star(read_staging(spark, data_dir))


# ---------------------------------------------------------------- cleaning


def read_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows as text, missing-value tokens as NULL, with file position."""
    return cleaning.read_raw_feed(read_feed(spark, data_dir))


def dedup_first_per_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """First landed row per transaction id in file order, raw values unchanged."""
    return cleaning.dedup_first_per_transaction(read_feed(spark, data_dir))


def normalize_feed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row's categorical columns stripped and title-cased."""
    return cleaning.normalize_feed_text(read_feed(spark, data_dir))


def parse_feed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row's date text and the date it names."""
    return cleaning.parse_feed_dates(read_feed(spark, data_dir))


def parse_feed_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row's premium text and its amount in cents."""
    return cleaning.parse_feed_premiums(read_feed(spark, data_dir))


def profile_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows received, surplus ids and missing values per column, before cleaning."""
    return cleaning.profile_raw(read_feed(spark, data_dir))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written, rows removed as incomplete and checks on the written rows."""
    return cleaning.cleaning_report(read_feed(spark, data_dir))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected landed rows with all raw columns, reason and missing columns."""
    return cleaning.quarantine_rows(read_feed(spark, data_dir))


def source_system_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sending system: landed, duplicate, incomplete and written rows, and the share rejected."""
    summary = cleaning.batch_load_summary(read_feed(spark, data_dir), read_batches(spark, data_dir))
    return cleaning.source_system_load_quality(summary)


def resend_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per resent file: lines identical to, changed from, new to and missing from the original."""
    return cleaning.resend_overlap_report(read_feed(spark, data_dir), read_batches(spark, data_dir))


def clean_premium_by_source_system_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows and premium per sending system and transaction month."""
    clean = cleaning.clean_with_origin(read_feed(spark, data_dir))
    return cleaning.clean_premium_by_source_system_month(clean, read_batches(spark, data_dir))


def batch_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: rows received, duplicates, incomplete rows and rows written."""
    return cleaning.batch_load_summary(read_feed(spark, data_dir), read_batches(spark, data_dir))


def domain_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean categorical values outside their domains, with row counts."""
    return cleaning.domain_drift_report(cleaning.clean_transactions(read_feed(spark, data_dir)))


def late_arrivals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction month, clean rows and premium that landed after the month ended."""
    return cleaning.late_arrivals_by_month(cleaning.clean_with_origin(read_feed(spark, data_dir)))


# ---------------------------------------------------------------- warehouse


def payment_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collection priority of each staging transaction."""
    return warehouse.payment_priority_labels(read_staging(spark, data_dir))


def warehouse_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of staging, fact and mart."""
    star = _star(spark, data_dir)
    return warehouse.warehouse_row_counts(star.staging, star.fact, star.mart)


def customer_province_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with more than one province."""
    return warehouse.customer_province_conflicts(warehouse.dim_customer(read_staging(spark, data_dir)))


def policy_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies with more than one attribute combination."""
    return warehouse.policy_attribute_conflicts(warehouse.dim_policy(read_staging(spark, data_dir)))


def policy_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each policy's statuses with the first and last dates seen, in time order."""
    return warehouse.policy_status_history(read_staging(spark, data_dir))


def mart_fanout_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and premium that dimension fan-out adds to the mart."""
    star = _star(spark, data_dir)
    return warehouse.mart_fanout_inflation(star.fact, star.mart)


# ---------------------------------------------------------------- quality checks


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer keys with more than one customer-dimension row."""
    return quality.duplicate_customers(_star(spark, data_dir).customers)


def duplicate_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy keys with more than one policy-dimension row."""
    return quality.duplicate_policies(_star(spark, data_dir).policies)


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids repeated in the fact."""
    return quality.duplicate_transactions(_star(spark, data_dir).fact)


def fact_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of each fact column."""
    return quality.fact_missing_values(_star(spark, data_dir).fact)


def orphan_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose customer is not in the customer dimension."""
    star = _star(spark, data_dir)
    return quality.orphan_customers(star.fact, star.customers)


def orphan_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose policy is not in the policy dimension."""
    star = _star(spark, data_dir)
    return quality.orphan_policies(star.fact, star.policies)


def orphan_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose date is not in the date dimension."""
    star = _star(spark, data_dir)
    return quality.orphan_dates(star.fact, star.dates)


def nonpositive_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with a premium at or below zero; NULL premiums are not included."""
    return quality.nonpositive_premiums(_star(spark, data_dir).fact)


def unexpected_payment_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct payment statuses outside Paid, Pending and Overdue; NULL is not reported."""
    return quality.unexpected_payment_statuses(_star(spark, data_dir).fact)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of staging, fact and mart, and staging minus fact."""
    star = _star(spark, data_dir)
    return quality.layer_reconciliation(star.staging, star.fact, star.mart)


def staging_vs_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction month, clean feed rows and premium against staging rows and premium."""
    clean = cleaning.clean_transactions(read_feed(spark, data_dir))
    return quality.staging_vs_feed_reconciliation(clean, read_staging(spark, data_dir))


def quality_check_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ten warehouse checks, one violation count each."""
    return quality.quality_check_summary(_star(spark, data_dir))


def mart_duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids with more than one mart row."""
    return quality.mart_duplicate_transactions(_mart(spark, data_dir))


def mart_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the mart's key, date, province, premium and status columns."""
    return quality.mart_missing_values(_mart(spark, data_dir))


def mart_negative_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart rows with a premium strictly below zero (zero is not included)."""
    return quality.mart_negative_premiums(_mart(spark, data_dir))


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging and fact row counts and their difference."""
    star = _star(spark, data_dir)
    return quality.source_reconciliation(star.staging, star.fact)


# ---------------------------------------------------------------- reports


def mart_premium_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact total premium per province, largest first."""
    return reports.mart_premium_by_province(_mart(spark, data_dir))


def mart_overdue_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count and amount of Overdue rows per province, largest amount first."""
    return reports.mart_overdue_by_province(_mart(spark, data_dir))


def mart_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count, total and average premium per product type, largest total first."""
    return reports.mart_product_performance(_mart(spark, data_dir))


def mart_priority_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count and premium per collection priority, ordered HIGH, MEDIUM, LOW."""
    return reports.mart_priority_cases(_mart(spark, data_dir))


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, total, average, minimum and maximum premium over the whole mart."""
    return reports.portfolio_summary(_mart(spark, data_dir))


def payment_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, premium and share of rows per payment status, largest total first."""
    return reports.payment_status_summary(_mart(spark, data_dir))


def premium_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total and average premium per province, largest total first."""
    return reports.premium_by_province(_mart(spark, data_dir))


def overdue_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overdue count and amount per province, and its share of all overdue premium."""
    return reports.overdue_by_province(_mart(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total, average, minimum and maximum premium per product type."""
    return reports.product_performance(_mart(spark, data_dir))


def payment_status_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and premium per product type and payment status."""
    return reports.payment_status_by_product(_mart(spark, data_dir))


def policy_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total and average premium per policy status, most rows first."""
    return reports.policy_status_summary(_mart(spark, data_dir))


def payment_priority_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total and average premium per collection priority, HIGH first."""
    return reports.payment_priority_summary(_mart(spark, data_dir))


def high_priority_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every HIGH-priority mart row, largest rounded premium first."""
    return reports.high_priority_transactions(_mart(spark, data_dir))


def premium_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total and average premium per calendar month, in time order."""
    return reports.premium_by_month(_mart(spark, data_dir))


def payment_status_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and premium per calendar month and payment status, in time order."""
    return reports.payment_status_by_month(_mart(spark, data_dir))


def province_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total and average premium per province and product type."""
    return reports.province_product_performance(_mart(spark, data_dir))


def payment_frequency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total and average premium per payment frequency."""
    return reports.payment_frequency_summary(_mart(spark, data_dir))


def overdue_rate_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows that are Overdue per province, highest first; zero rates kept."""
    return reports.overdue_rate_by_province(_mart(spark, data_dir))


def overdue_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows that are Overdue per product type, highest first."""
    return reports.overdue_rate_by_product(_mart(spark, data_dir))


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures: rows, premium, premium by payment status, HIGH count and paid rate."""
    return reports.executive_kpis(_mart(spark, data_dir))


def collection_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard cards: paid rate by row count, total revenue and distinct policies."""
    return reports.collection_kpis(_mart(spark, data_dir))


def collection_kpis_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard cards with each province in turn as the filter."""
    return reports.collection_kpis_by_province(_mart(spark, data_dir))


def revenue_share_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional revenue concentration."""
    return reports.revenue_share_by_province(_mart(spark, data_dir))


def revenue_share_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product split of revenue."""
    return reports.revenue_share_by_product(_mart(spark, data_dir))


def collection_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and paid rate per payment frequency."""
    return reports.collection_by_frequency(_mart(spark, data_dir))


def monthly_collection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid rate and revenue per calendar month, for the trend line."""
    return reports.monthly_collection_rate(_mart(spark, data_dir))


def collection_worklist_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """HIGH and MEDIUM priority rows and their premium, per customer to chase."""
    return reports.collection_worklist_by_customer(_mart(spark, data_dir))


def customer_collection_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and calendar month: rows, rows and premium by payment status, and the paid share."""
    return reports.customer_collection_history(_mart(spark, data_dir))


def approx_distinct_policies_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct policies per province from mergeable HLL sketches."""
    return reports.approx_distinct_policies_by_province(_mart(spark, data_dir))


def overdue_aging_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overdue rows and premium per province by age, as of the latest transaction date."""
    latest = reports.latest_transaction_date(read_staging(spark, data_dir))
    return reports.overdue_aging_by_province(_mart(spark, data_dir), latest)


def overdue_propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending transactions scored by how likely they are to become overdue."""
    return scoring.overdue_propensity_scores(read_staging(spark, data_dir))


# ---------------------------------------------------------------- review


def policy_lapse_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies lapsed by month since first billing, per month of first billing."""
    return portfolio.policy_lapse_by_cohort(read_staging(spark, data_dir))


def premium_forecast_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium that each province is expected to pay in the coming three months."""
    return portfolio.premium_forecast_by_province(read_staging(spark, data_dir))


def earned_premium_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium written, earned and unearned per product and month, for the accounting close."""
    return portfolio.earned_premium_by_month(cleaning.clean_transactions(read_feed(spark, data_dir)))


def premium_development_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's premium at every later month's end, carried on for recent months."""
    return portfolio.premium_development_by_month(read_feed(spark, data_dir), read_batches(spark, data_dir))


def unpaid_premium_recovery_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of unpaid premiums still unpaid after each number of days."""
    return portfolio.unpaid_premium_recovery_curve(read_feed(spark, data_dir))


def repair_incomplete_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incomplete transactions whose missing values the policy's other transactions supply."""
    return portfolio.repair_incomplete_transactions(read_feed(spark, data_dir))
