"""Physical plans: no Python in the hot path, filters reach the scan, hot keys shrink before shuffles."""

from __future__ import annotations

from builders import feed_rows, staging_rows
from pyspark.sql import functions as F

from paymart.operators import cleaning, portfolio, reports, warehouse
from paymart.schema import CATEGORY_COLUMNS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_runs_without_python_and_limits_before_the_shuffle(spark, sf_small):
    feed = spark.read.parquet(f"{sf_small}/premium_feed.parquet")
    plan = _plan(cleaning.clean_transactions(feed))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_report_filter_and_columns_reach_the_scan(spark, sf_small):
    staging = spark.read.parquet(f"{sf_small}/premium_staging.parquet")
    df = reports.mart_overdue_by_province(warehouse.mart_from_staging(staging))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "PushedFilters: [IsNotNull(payment_status), EqualTo(payment_status,Overdue)]" in plan
    assert "ReadSchema: struct<customer_id:string,province:string>" in plan
    assert "PythonUDF" not in plan


def test_grouped_reports_aggregate_partially_before_the_shuffle(spark, sf_small):
    staging = spark.read.parquet(f"{sf_small}/premium_staging.parquet")
    mart = warehouse.mart_from_staging(staging)
    for df in (reports.premium_by_province(mart), reports.collection_kpis_by_province(mart)):
        plan = _plan(df)
        assert "partial_sum" in plan or "partial_count" in plan


def test_cleaning_report_and_profile_shuffle_once_by_id(spark, sf_small):
    feed = spark.read.parquet(f"{sf_small}/premium_feed.parquet")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plans = [_plan(cleaning.cleaning_report(feed)), _plan(cleaning.profile_raw(feed))]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    for plan in plans:
        # One shuffle by id (the report reuses the deduplication's), then one row gathered.
        assert plan.count("Exchange hashpartitioning") == 1
        assert plan.count("Exchange SinglePartition") == 1


def _shuffled_rows(spark, make) -> int:
    """Rows that all shuffles of a query write, with no join broadcast and no plan changed on the way."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        execution = make()._jdf.queryExecution()
        execution.toRdd().count()
        total, nodes = 0, [execution.executedPlan()]
        while nodes:
            node = nodes.pop()
            nodes += [node.children().apply(i) for i in range(node.children().size())]
            if node.nodeName() == "Exchange":
                total += node.metrics().apply("shuffleRecordsWritten").value()
        return total
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_rows_that_a_customer_repeats_are_not_shuffled_again(spark):
    rows = [{"transaction_id": i, "customer_id": "C1", "policy_id": f"P{i}", "province": f"Province {i}"} for i in range(60)]
    staging = staging_rows(spark, rows).localCheckpoint()
    star = warehouse.build_star(staging)
    tables = [df.localCheckpoint() for df in (star.fact, star.customers, star.policies, star.dates)]
    assert warehouse.payment_mart(*tables).count() == 3600
    assert _shuffled_rows(spark, lambda: warehouse.payment_mart(*tables)) < 1000


def test_complete_rows_of_a_single_landing_are_shuffled_once_for_the_quarantine(spark):
    feed = feed_rows(spark, [{"transaction_id": str(i), "line_no": i} for i in range(200)]).localCheckpoint()
    assert cleaning.quarantine_rows(feed).count() == 0
    # Twice as ids and once as whole rows.
    assert _shuffled_rows(spark, lambda: cleaning.quarantine_rows(feed)) <= 600


def _window_columns(df):
    """Columns that the query's deduplication, its one window in file order, sorts and shuffles."""
    nodes = [df._jdf.queryExecution().optimizedPlan()]
    while nodes:
        node = nodes.pop(0)
        children = [node.children().apply(i) for i in range(node.children().size())]
        columns = {child.output().apply(i).name() for child in children for i in range(child.output().size())}
        if node.nodeName() == "Window" and "line_no" in columns:
            return columns
        nodes += children


def test_deduplication_sorts_only_the_columns_a_query_uses(spark):
    feed = feed_rows(spark, [{}])
    batches = spark.createDataFrame([(1, "a", "b")], "batch_id long, file_name string, source_system string")
    place = {"transaction_id", "batch_id", "line_no", "is_complete"}
    assert _window_columns(cleaning.batch_load_summary(feed, batches)) == place
    report = cleaning.domain_drift_report(cleaning.clean_transactions(feed))
    assert _window_columns(report) == place | set(CATEGORY_COLUMNS)
    earned = portfolio.earned_premium_by_month(cleaning.clean_transactions(feed))
    assert _window_columns(earned) == place | {"product_type", "payment_frequency", "transaction_date", "premium_amount"}


def test_few_copies_of_a_rejected_line_stay_in_its_task(spark):
    lines = spark.range(0, 40, 1, 4).withColumn("task", F.spark_partition_id())
    copies = cleaning._expand_copies(lines, F.lit(2)).withColumn("now", F.spark_partition_id()).collect()
    assert sorted((r.id, r._k) for r in copies) == [(i, k) for i in range(40) for k in (1, 2)]
    assert all(r.now == r.task for r in copies)
