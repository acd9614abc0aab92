"""Run every analysis report over the published mart and publish each result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.operators import quality, reports
from paymart.operators.joins import materialize
from paymart.plans.concurrent import run_concurrently
from paymart.sources.catalog import ensure_layers, publish_table

REPORTS_LAYER = "reports"


def analysis_results(mart: DataFrame, staging: DataFrame, fact: DataFrame) -> dict[str, DataFrame]:
    """The twenty analysis reports, by name, in their usual order.

    The grouped ones are computed from one stored roll-up of the mart.
    """
    rolled = materialize(reports.premium_rollup(mart))
    return {
        "portfolio_summary": reports.portfolio_summary(rolled),
        "payment_status_summary": reports.payment_status_summary(rolled),
        "premium_by_province": reports.premium_by_province(rolled),
        "overdue_by_province": reports.overdue_by_province(rolled),
        "product_performance": reports.product_performance(rolled),
        "payment_status_by_product": reports.payment_status_by_product(rolled),
        "policy_status_summary": reports.policy_status_summary(rolled),
        "payment_priority_summary": reports.payment_priority_summary(rolled),
        "high_priority_transactions": reports.high_priority_transactions(mart),
        "premium_by_month": reports.premium_by_month(rolled),
        "payment_status_by_month": reports.payment_status_by_month(rolled),
        "province_product_performance": reports.province_product_performance(rolled),
        "payment_frequency_summary": reports.payment_frequency_summary(rolled),
        "overdue_rate_by_province": reports.overdue_rate_by_province(rolled),
        "overdue_rate_by_product": reports.overdue_rate_by_product(rolled),
        "mart_duplicate_transactions": quality.mart_duplicate_transactions(mart),
        "mart_missing_values": quality.mart_missing_values(mart),
        "mart_negative_premiums": quality.mart_negative_premiums(mart),
        "source_reconciliation": quality.source_reconciliation(staging, fact),
        "executive_kpis": reports.executive_kpis(rolled),
    }


def run_analysis_reports(spark: SparkSession, root: str, mart_table: str = "mart.operations_payment_mart",
                         staging_table: str = "staging.transactions",
                         fact_table: str = "dw.fact_transaction") -> DataFrame:
    """Publish each report as ``reports.<name>`` below ``root``; return one row per report.

    Reads the published tables, so reports never rebuild the mart. Reports
    are independent small jobs and are published from several driver threads
    at once. The returned frame lists report_name, table_name and row_count,
    read from the published reports.
    """
    mart, staging, fact = spark.table(mart_table), spark.table(staging_table), spark.table(fact_table)
    ensure_layers(spark, root, [REPORTS_LAYER])
    results = analysis_results(mart, staging, fact)
    published = run_concurrently(
        {name: (lambda name=name, df=df: publish_table(df, root, REPORTS_LAYER, name)) for name, df in results.items()}
    )
    summary = None
    for position, (name, table) in enumerate(published.items(), start=1):
        row = table.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(position).alias("report_number"),
            F.lit(name).alias("report_name"),
            F.lit(f"{REPORTS_LAYER}.{name}").alias("table_name"),
            "row_count",
        )
        summary = row if summary is None else summary.unionByName(row)
    return summary
