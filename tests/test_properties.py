"""Properties: results do not depend on partitioning, and group totals add up to the whole."""

from __future__ import annotations

from pyspark.sql import functions as F

from paymart.operators import cleaning, reports, warehouse


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_cleaning_and_rejects_do_not_depend_on_partitioning(spark, sf_small):
    feed = spark.read.parquet(f"{sf_small}/premium_feed.parquet")
    one, many = feed.coalesce(1), feed.repartition(7, "line_no")
    assert _rows(cleaning.clean_transactions(one)) == _rows(cleaning.clean_transactions(many))
    assert _rows(cleaning.feed_reject_reasons(one)) == _rows(cleaning.feed_reject_reasons(many))


def test_mart_reports_do_not_depend_on_partitioning(spark, sf_small):
    staging = spark.read.parquet(f"{sf_small}/premium_staging.parquet")
    one = warehouse.mart_from_staging(staging.coalesce(1))
    many = warehouse.mart_from_staging(staging.repartition(5, "customer_id"))
    for report in (reports.premium_by_province, reports.collection_kpis_by_province, reports.executive_kpis):
        assert report(one).collect() == report(many).collect()


def test_group_totals_add_up_to_the_whole(spark, sf_small):
    mart = warehouse.mart_from_staging(spark.read.parquet(f"{sf_small}/premium_staging.parquet"))
    whole = mart.agg(F.sum("premium_amount"), F.count(F.lit(1))).first()
    by_province = reports.mart_premium_by_province(mart).agg(F.sum("total_premium")).first()[0]
    by_priority = reports.mart_priority_cases(mart).agg(F.sum("total_premium"), F.sum("transaction_count")).first()
    assert by_province == whole[0] == by_priority[0]
    assert by_priority[1] == whole[1]
    shares = reports.revenue_share_by_province(mart).agg(F.sum("revenue_share_percent")).first()[0]
    assert abs(shares - 100.0) < 0.01 * mart.select("province").distinct().count()
