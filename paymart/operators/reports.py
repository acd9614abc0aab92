"""Reports over the operations payment mart.

Every report is one grouped aggregation over the mart. Grouping keys have
few values (provinces, products, statuses, months), so Spark aggregates
partially on every map task and shuffles only a handful of rows per task;
a hot key costs nothing extra. Whole-table totals for shares are a window
over the already-grouped rows, never over mart rows.

Money is summed exactly as decimals. Unless a report says otherwise, amounts
are rounded half up to one decimal and returned as doubles, averages are the
exact sum over the number of non-NULL premiums rounded the same way, and
percentages are exact ratios of counts rounded half up. Dashboard KPIs use
two decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions import (
    amount_share_half_up,
    average_half_up,
    count_share_half_up,
    round_amount,
)
from paymart.schema import (
    CUSTOMER_ID,
    HIGH,
    MEDIUM,
    MONEY_SUM,
    OVERDUE,
    PAID,
    PAYMENT_FREQUENCY,
    PAYMENT_STATUS,
    PENDING,
    POLICY_ID,
    POLICY_STATUS,
    PREMIUM_AMOUNT,
    PRIORITY_ORDER,
    PRODUCT_TYPE,
    PROVINCE,
    TRANSACTION_ID,
)

#: Marks a roll-up of the mart: how many mart rows each of its rows stands for.
MART_ROWS = "mart_rows"


def _premium() -> Column:
    return F.col(PREMIUM_AMOUNT)


def _is_rolled(mart: DataFrame | None) -> bool:
    return mart is not None and MART_ROWS in mart.columns


def _rows(mart: DataFrame | None = None) -> Column:
    """Mart rows; those that the groups stand for if ``mart`` is a roll-up."""
    return F.coalesce(F.sum(MART_ROWS), F.lit(0)) if _is_rolled(mart) else F.count(F.lit(1))


# ---------------------------------------------------------------- helpers


def _is(column: str, value: str) -> Column:
    return F.col(column) == value


def _count_where(condition: Column, mart: DataFrame | None = None) -> Column:
    """Mart rows meeting ``condition``, as a sum (NULL on an empty input)."""
    return F.sum(F.when(condition, F.col(MART_ROWS) if _is_rolled(mart) else 1).otherwise(0)).cast("long")


def money_measures(*names: str, mart: DataFrame | None = None) -> list[Column]:
    """Exact grouped measures, named for what the rounded report columns need.

    ``_sum`` is the exact decimal sum, ``_n`` the non-NULL premium count,
    ``_min``/``_max`` the extremes; ``transaction_count`` counts rows. Pass
    ``mart`` where it may be a roll-up.
    """
    rolled = _is_rolled(mart)
    known = {
        "transaction_count": _rows(mart).alias("transaction_count"),
        "_sum": F.sum(_premium()).cast(MONEY_SUM).alias("_sum"),
        "_n": (F.sum("premium_count") if rolled else F.count(_premium())).alias("_n"),
        "_min": F.min("premium_min" if rolled else PREMIUM_AMOUNT).alias("_min"),
        "_max": F.max("premium_max" if rolled else PREMIUM_AMOUNT).alias("_max"),
    }
    return [known[n] for n in names]


def _total() -> Column:
    return round_amount(F.col("_sum")).alias("total_premium")


def _average() -> Column:
    return average_half_up(F.col("_sum"), F.col("_n")).alias("average_premium")


def _asc_last(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def _priority_rank(column: str = "payment_priority") -> Column:
    rank = F.lit(len(PRIORITY_ORDER))
    for i, label in reversed(list(enumerate(PRIORITY_ORDER))):
        rank = F.when(F.col(column) == label, F.lit(i)).otherwise(rank)
    return rank


def grouped_premium_summary(mart: DataFrame, keys: list[str], with_extremes: bool = False) -> DataFrame:
    """Count, rounded total and rounded average premium per group of ``keys``."""
    measures = ["transaction_count", "_sum", "_n"] + (["_min", "_max"] if with_extremes else [])
    grouped = mart.groupBy(*keys).agg(*money_measures(*measures, mart=mart))
    cols = [*keys, "transaction_count", _total(), _average()]
    if with_extremes:
        cols += [
            round_amount(F.col("_min")).alias("minimum_premium"),
            round_amount(F.col("_max")).alias("maximum_premium"),
        ]
    return grouped.select(*cols)


def _whole(column: str) -> Column:
    """Sum of ``column`` over all grouped rows: a window over the few groups."""
    return F.sum(column).over(Window.partitionBy())


# ---------------------------------------------------------------- unrounded mart summaries


def mart_premium_by_province(mart: DataFrame) -> DataFrame:
    """Exact total premium per province, largest first."""
    return (
        mart.groupBy(PROVINCE)
        .agg(F.sum(_premium()).cast(MONEY_SUM).alias("total_premium"))
        .orderBy(F.col("total_premium").desc_nulls_last(), *_asc_last(PROVINCE))
    )


def mart_overdue_by_province(mart: DataFrame) -> DataFrame:
    """Exact count and amount of Overdue rows per province, largest amount first."""
    return (
        mart.where(_is(PAYMENT_STATUS, OVERDUE))
        .groupBy(PROVINCE)
        .agg(
            _rows().alias("overdue_transactions"),
            F.sum(_premium()).cast(MONEY_SUM).alias("overdue_amount"),
        )
        .orderBy(F.col("overdue_amount").desc_nulls_last(), *_asc_last(PROVINCE))
    )


def mart_product_performance(mart: DataFrame) -> DataFrame:
    """Exact count, total and average premium per product type, largest total first."""
    grouped = mart.groupBy(PRODUCT_TYPE).agg(*money_measures("transaction_count", "_sum", "_n"))
    return grouped.select(
        PRODUCT_TYPE,
        "transaction_count",
        F.col("_sum").alias("total_premium"),
        (F.col("_sum").cast("double") / F.col("_n")).alias("average_premium"),
    ).orderBy(F.col("total_premium").desc_nulls_last(), *_asc_last(PRODUCT_TYPE))


def mart_priority_cases(mart: DataFrame) -> DataFrame:
    """Exact count and premium per collection priority, ordered HIGH, MEDIUM, LOW."""
    return (
        mart.groupBy("payment_priority")
        .agg(_rows().alias("transaction_count"), F.sum(_premium()).cast(MONEY_SUM).alias("total_premium"))
        .orderBy(_priority_rank())
    )


# ---------------------------------------------------------------- analysis reports

#: The columns that the grouped analysis reports tell rows apart by.
REPORT_DIMENSIONS = [
    PROVINCE, PRODUCT_TYPE, PAYMENT_STATUS, POLICY_STATUS, PAYMENT_FREQUENCY, "payment_priority", "year", "month"
]


def premium_rollup(mart: DataFrame) -> DataFrame:
    """The mart summed up per combination of all report dimensions.

    Every grouped analysis report takes this in place of the mart and gives the
    same result, so that a run of many reports scans the mart once.
    ``premium_amount`` holds exact sums.
    """
    return mart.groupBy(*REPORT_DIMENSIONS).agg(
        _rows().alias(MART_ROWS),
        F.sum(_premium()).cast(MONEY_SUM).alias("_premium"),
        F.count(_premium()).alias("premium_count"),
        F.min(_premium()).alias("premium_min"),
        F.max(_premium()).alias("premium_max"),
    ).withColumnRenamed("_premium", PREMIUM_AMOUNT)



def portfolio_summary(mart: DataFrame) -> DataFrame:
    """Row count, total, average, minimum and maximum premium over the whole mart."""
    grouped = mart.agg(*money_measures("transaction_count", "_sum", "_n", "_min", "_max", mart=mart))
    return grouped.select(
        F.col("transaction_count").alias("total_transactions"),
        _total(),
        _average(),
        round_amount(F.col("_min")).alias("minimum_premium"),
        round_amount(F.col("_max")).alias("maximum_premium"),
    )


def payment_status_summary(mart: DataFrame) -> DataFrame:
    """Count, premium and share of rows per payment status, largest total first."""
    grouped = mart.groupBy(PAYMENT_STATUS).agg(*money_measures("transaction_count", "_sum", mart=mart))
    return grouped.select(
        PAYMENT_STATUS,
        "transaction_count",
        _total(),
        count_share_half_up(F.col("transaction_count"), _whole("transaction_count")).alias(
            "percentage_of_transactions"
        ),
    ).orderBy(F.col("total_premium").desc_nulls_last(), *_asc_last(PAYMENT_STATUS))


def premium_by_province(mart: DataFrame) -> DataFrame:
    """Count, total and average premium per province, largest total first."""
    return grouped_premium_summary(mart, [PROVINCE]).orderBy(
        F.col("total_premium").desc_nulls_last(), *_asc_last(PROVINCE)
    )


def overdue_by_province(mart: DataFrame) -> DataFrame:
    """Overdue count and amount per province, and its share of all overdue premium."""
    grouped = (
        mart.where(_is(PAYMENT_STATUS, OVERDUE))
        .groupBy(PROVINCE)
        .agg(_rows(mart).alias("overdue_transactions"), F.sum(_premium()).cast(MONEY_SUM).alias("_sum"))
    )
    return grouped.select(
        PROVINCE,
        "overdue_transactions",
        round_amount(F.col("_sum")).alias("overdue_amount"),
        amount_share_half_up(F.col("_sum"), _whole("_sum")).alias("percent_of_overdue_amount"),
    ).orderBy(F.col("overdue_amount").desc_nulls_last(), *_asc_last(PROVINCE))


def product_performance(mart: DataFrame) -> DataFrame:
    """Count, total, average, minimum and maximum premium per product type."""
    return grouped_premium_summary(mart, [PRODUCT_TYPE], with_extremes=True).orderBy(
        F.col("total_premium").desc_nulls_last(), *_asc_last(PRODUCT_TYPE)
    )


def payment_status_by_product(mart: DataFrame) -> DataFrame:
    """Count and premium per product type and payment status."""
    grouped = mart.groupBy(PRODUCT_TYPE, PAYMENT_STATUS).agg(*money_measures("transaction_count", "_sum", mart=mart))
    return grouped.select(PRODUCT_TYPE, PAYMENT_STATUS, "transaction_count", _total()).orderBy(
        F.col(PRODUCT_TYPE).asc_nulls_last(), F.col("total_premium").desc_nulls_last(), *_asc_last(PAYMENT_STATUS)
    )


def policy_status_summary(mart: DataFrame) -> DataFrame:
    """Count, total and average premium per policy status, most rows first."""
    return grouped_premium_summary(mart, [POLICY_STATUS]).orderBy(
        F.col("transaction_count").desc(), *_asc_last(POLICY_STATUS)
    )


def payment_priority_summary(mart: DataFrame) -> DataFrame:
    """Count, total and average premium per collection priority, HIGH first."""
    return grouped_premium_summary(mart, ["payment_priority"]).orderBy(_priority_rank())


def high_priority_transactions(mart: DataFrame) -> DataFrame:
    """Every HIGH-priority mart row, largest rounded premium first, ties in order of the other columns."""
    return (
        mart.where(_is("payment_priority", HIGH))
        .select(
            TRANSACTION_ID,
            CUSTOMER_ID,
            POLICY_ID,
            PROVINCE,
            PRODUCT_TYPE,
            POLICY_STATUS,
            PAYMENT_STATUS,
            round_amount(_premium()).alias(PREMIUM_AMOUNT),
            "payment_priority",
        )
        .orderBy(
            F.col(PREMIUM_AMOUNT).desc_nulls_last(),
            *_asc_last(
                TRANSACTION_ID, CUSTOMER_ID, POLICY_ID, PROVINCE, PRODUCT_TYPE, POLICY_STATUS, PAYMENT_STATUS
            ),
        )
    )


def premium_by_month(mart: DataFrame) -> DataFrame:
    """Count, total and average premium per calendar month, in time order."""
    return grouped_premium_summary(mart, ["year", "month"]).orderBy(*_asc_last("year", "month"))


def payment_status_by_month(mart: DataFrame) -> DataFrame:
    """Count and premium per calendar month and payment status, in time order."""
    grouped = mart.groupBy("year", "month", PAYMENT_STATUS).agg(*money_measures("transaction_count", "_sum", mart=mart))
    return grouped.select("year", "month", PAYMENT_STATUS, "transaction_count", _total()).orderBy(
        *_asc_last("year", "month", PAYMENT_STATUS)
    )


def province_product_performance(mart: DataFrame) -> DataFrame:
    """Count, total and average premium per province and product type."""
    return grouped_premium_summary(mart, [PROVINCE, PRODUCT_TYPE]).orderBy(
        F.col("total_premium").desc_nulls_last(), *_asc_last(PROVINCE, PRODUCT_TYPE)
    )


def payment_frequency_summary(mart: DataFrame) -> DataFrame:
    """Count, total and average premium per payment frequency."""
    return grouped_premium_summary(mart, [PAYMENT_FREQUENCY]).orderBy(
        F.col("total_premium").desc_nulls_last(), *_asc_last(PAYMENT_FREQUENCY)
    )


def _overdue_rate(mart: DataFrame, key: str) -> DataFrame:
    grouped = mart.groupBy(key).agg(
        _rows(mart).alias("total_transactions"),
        _count_where(_is(PAYMENT_STATUS, OVERDUE), mart).alias("overdue_transactions"),
    )
    return grouped.select(
        key,
        "total_transactions",
        "overdue_transactions",
        count_share_half_up(F.col("overdue_transactions"), F.col("total_transactions")).alias(
            "overdue_rate_percent"
        ),
    ).orderBy(F.col("overdue_rate_percent").desc_nulls_last(), *_asc_last(key))


def overdue_rate_by_province(mart: DataFrame) -> DataFrame:
    """Share of rows that are Overdue per province, highest first; zero rates kept."""
    return _overdue_rate(mart, PROVINCE)


def overdue_rate_by_product(mart: DataFrame) -> DataFrame:
    """Share of rows that are Overdue per product type, highest first."""
    return _overdue_rate(mart, PRODUCT_TYPE)


def executive_kpis(mart: DataFrame) -> DataFrame:
    """Headline figures: rows, premium, premium by payment status, HIGH count and paid rate."""

    def premium_if(status: str) -> Column:
        return F.coalesce(F.sum(F.when(_is(PAYMENT_STATUS, status), _premium())), F.lit(0)).cast(MONEY_SUM)

    grouped = mart.agg(
        *money_measures("transaction_count", "_sum", "_n", mart=mart),
        premium_if(PAID).alias("_paid"),
        premium_if(OVERDUE).alias("_overdue"),
        premium_if(PENDING).alias("_pending"),
        F.coalesce(_count_where(_is("payment_priority", HIGH), mart), F.lit(0)).alias("high_priority_transactions"),
        _count_where(_is(PAYMENT_STATUS, PAID), mart).alias("_paid_rows"),
    )
    return grouped.select(
        F.col("transaction_count").alias("total_transactions"),
        _total(),
        _average(),
        round_amount(F.col("_paid")).alias("paid_premium"),
        round_amount(F.col("_overdue")).alias("overdue_premium"),
        round_amount(F.col("_pending")).alias("pending_premium"),
        "high_priority_transactions",
        count_share_half_up(F.col("_paid_rows"), F.col("transaction_count")).alias(
            "paid_transaction_rate_percent"
        ),
    )


# ---------------------------------------------------------------- dashboard measures


def _kpi_columns() -> list[Column]:
    return [
        count_share_half_up(F.col("_paid_rows"), F.col("_rows"), 2).alias("collection_paid_rate"),
        F.col("_sum").cast("double").alias("total_revenue"),
    ]


def _per_policy(mart: DataFrame, keys: list[str]) -> DataFrame:
    """Rows, paid rows and premium per ``keys`` and policy: the first of two aggregations.

    Grouping by the policy as well spreads any hot key across many tasks,
    and the second aggregation counts each policy once for the distinct
    policy count.
    """
    return mart.groupBy(*keys, POLICY_ID).agg(
        _rows().alias("_rows"),
        F.sum(F.when(_is(PAYMENT_STATUS, PAID), 1).otherwise(0)).alias("_paid_rows"),
        F.sum(_premium()).alias("_sum"),
    )


def _policy_kpis(per_policy: DataFrame, keys: list[str]) -> DataFrame:
    grouped = per_policy.groupBy(*keys).agg(
        F.sum("_rows").alias("_rows"),
        F.sum("_paid_rows").alias("_paid_rows"),
        F.sum("_sum").cast(MONEY_SUM).alias("_sum"),
        F.count(POLICY_ID).alias("total_policies"),
    )
    return grouped.select(*keys, *_kpi_columns(), F.col("total_policies").cast("long"))


def collection_kpis(mart: DataFrame, where: Column | None = None) -> DataFrame:
    """Dashboard cards: paid rate by row count, total revenue and distinct policies.

    ``where`` narrows the rows in scope, as a dashboard filter does. Revenue
    includes unpaid premium. The rate is NULL when no rows are in scope.
    """
    scoped = mart if where is None else mart.where(where)
    return _policy_kpis(_per_policy(scoped, []), [])


def collection_kpis_by_province(mart: DataFrame) -> DataFrame:
    """The dashboard cards with each province in turn as the filter."""
    return _policy_kpis(_per_policy(mart, [PROVINCE]), [PROVINCE]).orderBy(*_asc_last(PROVINCE))


def revenue_share(mart: DataFrame, by: str) -> DataFrame:
    """Premium per ``by`` value and its share of all premium, to two decimals."""
    grouped = mart.groupBy(by).agg(F.sum(_premium()).cast(MONEY_SUM).alias("_sum"))
    return grouped.select(
        by,
        F.col("_sum").cast("double").alias("total_revenue"),
        amount_share_half_up(F.col("_sum"), _whole("_sum"), 2).alias("revenue_share_percent"),
    ).orderBy(F.col("total_revenue").desc_nulls_last(), *_asc_last(by))


def revenue_share_by_province(mart: DataFrame) -> DataFrame:
    """Regional revenue concentration."""
    return revenue_share(mart, PROVINCE)


def revenue_share_by_product(mart: DataFrame) -> DataFrame:
    """Product split of revenue."""
    return revenue_share(mart, PRODUCT_TYPE)


def _paid_rate_by(mart: DataFrame, keys: list[str], with_revenue: bool) -> DataFrame:
    grouped = mart.groupBy(*keys).agg(
        _rows().alias("transaction_count"),
        _count_where(_is(PAYMENT_STATUS, PAID)).alias("paid_transactions"),
        *([F.sum(_premium()).cast(MONEY_SUM).alias("_sum")] if with_revenue else []),
    )
    cols = [
        *keys,
        "transaction_count",
        "paid_transactions",
        count_share_half_up(F.col("paid_transactions"), F.col("transaction_count"), 2).alias(
            "collection_paid_rate"
        ),
    ]
    if with_revenue:
        cols.append(F.col("_sum").cast("double").alias("total_revenue"))
    return grouped.select(*cols).orderBy(*_asc_last(*keys))


def collection_by_frequency(mart: DataFrame) -> DataFrame:
    """Rows and paid rate per payment frequency."""
    return _paid_rate_by(mart, [PAYMENT_FREQUENCY], with_revenue=False)


def monthly_collection_rate(mart: DataFrame) -> DataFrame:
    """Paid rate and revenue per calendar month, for the trend line."""
    return _paid_rate_by(mart, ["year", "month"], with_revenue=True)


def collection_worklist_by_customer(mart: DataFrame) -> DataFrame:
    """HIGH and MEDIUM priority rows and their premium, per customer to chase."""
    return (
        mart.where(F.col("payment_priority").isin(HIGH, MEDIUM))
        .groupBy(CUSTOMER_ID)
        .agg(
            _count_where(_is("payment_priority", HIGH)).alias("high_transactions"),
            _count_where(_is("payment_priority", MEDIUM)).alias("medium_transactions"),
            F.sum(_premium()).cast(MONEY_SUM).alias("open_premium"),
        )
        .orderBy(F.col("open_premium").desc_nulls_last(), *_asc_last(CUSTOMER_ID))
    )


def approx_distinct_policies_by_province(mart: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct policies per province from mergeable HLL sketches.

    Sketches merge across map tasks, so no task sees all of a province's
    policies. With ``lg_config_k`` 14 the relative standard error is under
    1%; small counts are kept as exact coupon lists inside the sketch.
    """
    return (
        mart.groupBy(PROVINCE)
        .agg(F.hll_sketch_agg(POLICY_ID, lg_config_k).alias("_sketch"))
        .select(PROVINCE, F.hll_sketch_estimate("_sketch").cast("long").alias("approx_policies"))
        .orderBy(*_asc_last(PROVINCE))
    )


# Lower edges of the overdue age buckets, in days.
AGE_BUCKET_EDGES = [0, 31, 61, 91]


def _age_bucket(days: Column, edges: list[int] = AGE_BUCKET_EDGES) -> Column:
    bucket = F.lit("unknown")
    for low, high in zip(edges, edges[1:] + [None]):
        label = f"{low}+" if high is None else f"{low}-{high - 1}"
        bucket = F.when(days >= low, F.lit(label)).otherwise(bucket)
    return bucket


def latest_transaction_date(mart: DataFrame):
    """The latest transaction date in ``mart``: one value from one global aggregation."""
    return mart.agg(F.max("transaction_date")).first()[0]


def overdue_aging_by_province(mart: DataFrame, as_of=None) -> DataFrame:
    """Overdue rows and premium per province in age buckets of days before ``as_of``.

    ``as_of`` defaults to the latest transaction date in the mart. Buckets are
    0-30, 31-60, 61-90 and 91+ days; rows without a date are ``unknown``, and
    rows dated after ``as_of`` fall in ``unknown`` too.
    """
    if as_of is None:
        as_of = latest_transaction_date(mart)
    days = F.datediff(F.lit(as_of).cast("date"), F.col("transaction_date"))
    return (
        mart.where(_is(PAYMENT_STATUS, OVERDUE))
        .groupBy(PROVINCE, _age_bucket(days).alias("age_bucket"))
        .agg(
            _rows().alias("overdue_transactions"),
            F.sum(_premium()).cast(MONEY_SUM).alias("overdue_amount"),
        )
        .withColumn("as_of", F.lit(as_of).cast("date"))
        .orderBy(*_asc_last(PROVINCE, "age_bucket"))
    )


def customer_collection_history(mart: DataFrame) -> DataFrame:
    """Per customer and calendar month: rows, rows and premium by payment status, and the paid share.

    Lets collection teams see customers drifting into arrears month by month.
    ``paid_rate`` is 100 x Paid rows / all rows, rounded half up to two
    decimals. Grouping by customer is partial on every map task, so a
    group-plan customer with a large share of rows costs nothing extra.
    """
    grouped = mart.groupBy(CUSTOMER_ID, "year", "month").agg(
        _rows().alias("transaction_count"),
        _count_where(_is(PAYMENT_STATUS, PAID)).alias("paid_transactions"),
        _count_where(_is(PAYMENT_STATUS, PENDING)).alias("pending_transactions"),
        _count_where(_is(PAYMENT_STATUS, OVERDUE)).alias("overdue_transactions"),
        F.sum(_premium()).cast(MONEY_SUM).alias("total_premium"),
        F.sum(F.when(_is(PAYMENT_STATUS, OVERDUE), _premium())).cast(MONEY_SUM).alias("overdue_premium"),
    )
    return grouped.select(
        CUSTOMER_ID,
        "year",
        "month",
        "transaction_count",
        "paid_transactions",
        "pending_transactions",
        "overdue_transactions",
        "total_premium",
        F.coalesce(F.col("overdue_premium"), F.lit(0).cast(MONEY_SUM)).alias("overdue_premium"),
        count_share_half_up(F.col("paid_transactions"), F.col("transaction_count"), 2).alias("paid_rate"),
    ).orderBy(*_asc_last(CUSTOMER_ID, "year", "month"))
