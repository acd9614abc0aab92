"""Data-quality checks over the warehouse layers.

Checks return the offending rows (or one row of counts); they never raise,
so a build publishes its tables whatever they find. Six generic checks
(duplicate keys, NULL counts, orphans, range, domain and layer counts) are
bound here to the warehouse's tables and columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.operators.warehouse import Star
from paymart.schema import (
    CUSTOMER_ID,
    FACT_COLUMNS,
    PAYMENT_STATUS,
    PAYMENT_STATUSES,
    POLICY_ID,
    PREMIUM_AMOUNT,
    TRANSACTION_ID,
)

# ---------------------------------------------------------------- generic checks


def duplicate_keys(df: DataFrame, key: str, count_name: str = "dup_count") -> DataFrame:
    """Keys with more than one row, NULL included as a key, with their row count."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def null_counts(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row: for each output name, the number of rows whose column is NULL.

    Sums of conditional ones, so every count is NULL on an empty table.
    """
    return df.agg(
        *[F.sum(F.when(F.col(col).isNull(), 1).otherwise(0)).cast("long").alias(name) for name, col in columns.items()]
    )


def orphans(rows: DataFrame, dimension: DataFrame, key: str, keep: list[str]) -> DataFrame:
    """Rows whose ``key`` equals no ``dimension`` key; NULL keys never match.

    An anti join: rows are not multiplied by repeated dimension keys.
    """
    keys = dimension.select(F.col(key).alias("_dim_key"))
    return rows.join(keys, rows[key] == keys["_dim_key"], "left_anti").select(*keep)


def out_of_range(df: DataFrame, condition: Column) -> DataFrame:
    """Rows meeting ``condition``; a NULL condition is not a match."""
    return df.where(condition)


def outside_domain(df: DataFrame, column: str, allowed: list[str]) -> DataFrame:
    """Distinct non-NULL values of ``column`` not exactly in ``allowed``."""
    return df.where(~F.col(column).isin(allowed)).select(column).distinct()


def row_count(df: DataFrame, label: str) -> DataFrame:
    """One row: ``label`` and the row count of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(label).alias("layer"), "n")


def counts_side_by_side(frames: dict[str, DataFrame]) -> DataFrame:
    """One row with each frame's row count in a column named by its key."""
    stacked = None
    for label, df in frames.items():
        part = row_count(df, label)
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.agg(
        *[F.max(F.when(F.col("layer") == label, F.col("n"))).cast("long").alias(label) for label in frames]
    )


# ---------------------------------------------------------------- warehouse checks


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Customer keys with more than one customer-dimension row."""
    return duplicate_keys(customers, CUSTOMER_ID)


def duplicate_policies(policies: DataFrame) -> DataFrame:
    """Policy keys with more than one policy-dimension row."""
    return duplicate_keys(policies, POLICY_ID)


def duplicate_transactions(fact: DataFrame) -> DataFrame:
    """Transaction ids repeated in the fact."""
    return duplicate_keys(fact, TRANSACTION_ID)


def fact_missing_values(fact: DataFrame) -> DataFrame:
    """NULL counts of each fact column."""
    return null_counts(fact, {f"missing_{c}": c for c in FACT_COLUMNS})


def orphan_customers(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact rows whose customer is not in the customer dimension."""
    return orphans(fact, customers, CUSTOMER_ID, [TRANSACTION_ID, CUSTOMER_ID])


def orphan_policies(fact: DataFrame, policies: DataFrame) -> DataFrame:
    """Fact rows whose policy is not in the policy dimension."""
    return orphans(fact, policies, POLICY_ID, [TRANSACTION_ID, POLICY_ID])


def orphan_dates(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Fact rows whose date is not in the date dimension."""
    return orphans(fact, dates, "date_key", [TRANSACTION_ID, "date_key"])


def nonpositive_premiums(fact: DataFrame) -> DataFrame:
    """Fact rows with a premium at or below zero; NULL premiums are not included."""
    return out_of_range(fact, F.col(PREMIUM_AMOUNT) <= 0).select(*FACT_COLUMNS)


def unexpected_payment_statuses(fact: DataFrame) -> DataFrame:
    """Distinct payment statuses outside Paid, Pending and Overdue; NULL is not reported."""
    return outside_domain(fact, PAYMENT_STATUS, PAYMENT_STATUSES)


def layer_reconciliation(staging: DataFrame, fact: DataFrame, mart: DataFrame) -> DataFrame:
    """Row counts of staging, fact and mart, and staging minus fact."""
    counts = counts_side_by_side({"staging_rows": staging, "fact_rows": fact, "mart_rows": mart})
    return counts.select(
        "staging_rows",
        "fact_rows",
        "mart_rows",
        (F.col("staging_rows") - F.col("fact_rows")).alias("staging_vs_fact_diff"),
    )


def source_reconciliation(staging: DataFrame, fact: DataFrame) -> DataFrame:
    """Staging and fact row counts and their difference."""
    counts = counts_side_by_side({"staging_count": staging, "fact_count": fact})
    return counts.select(
        "staging_count", "fact_count", (F.col("staging_count") - F.col("fact_count")).alias("difference")
    )


def mart_duplicate_transactions(mart: DataFrame) -> DataFrame:
    """Transaction ids with more than one mart row."""
    return duplicate_keys(mart, TRANSACTION_ID, "duplicate_count")


def mart_missing_values(mart: DataFrame) -> DataFrame:
    """NULL counts of the mart's key, date, province, premium and status columns."""
    return null_counts(
        mart,
        {
            "missing_transaction_id": TRANSACTION_ID,
            "missing_customer_id": CUSTOMER_ID,
            "missing_policy_id": POLICY_ID,
            "missing_transaction_date": "transaction_date",
            "missing_province": "province",
            "missing_premium": PREMIUM_AMOUNT,
            "missing_payment_status": PAYMENT_STATUS,
        },
    )


def mart_negative_premiums(mart: DataFrame) -> DataFrame:
    """Mart rows with a premium strictly below zero (zero is not included)."""
    return out_of_range(mart, F.col(PREMIUM_AMOUNT) < 0)


# ---------------------------------------------------------------- all ten together

CHECK_NAMES = [
    "duplicate_customers",
    "duplicate_policies",
    "duplicate_transactions",
    "fact_missing_values",
    "orphan_customers",
    "orphan_policies",
    "orphan_dates",
    "nonpositive_premiums",
    "unexpected_payment_statuses",
    "layer_reconciliation",
]


def warehouse_checks(star: Star) -> dict[str, DataFrame]:
    """The ten warehouse checks over one build, by name, in run order."""
    return {
        "duplicate_customers": duplicate_customers(star.customers),
        "duplicate_policies": duplicate_policies(star.policies),
        "duplicate_transactions": duplicate_transactions(star.fact),
        "fact_missing_values": fact_missing_values(star.fact),
        "orphan_customers": orphan_customers(star.fact, star.customers),
        "orphan_policies": orphan_policies(star.fact, star.policies),
        "orphan_dates": orphan_dates(star.fact, star.dates),
        "nonpositive_premiums": nonpositive_premiums(star.fact),
        "unexpected_payment_statuses": unexpected_payment_statuses(star.fact),
        "layer_reconciliation": layer_reconciliation(star.staging, star.fact, star.mart),
    }


def _fact_column_violations(fact: DataFrame) -> DataFrame:
    """Violations of the three checks on single fact columns, from one scan."""
    nulls = reduce(lambda a, b: a + b, [F.count_if(F.col(c).isNull()) for c in FACT_COLUMNS])
    by_status = fact.groupBy(PAYMENT_STATUS).agg(
        nulls.alias("nulls"), F.count_if(F.col(PREMIUM_AMOUNT) <= 0).alias("nonpositive")
    )
    counts = {
        "fact_missing_values": F.sum("nulls"),
        "nonpositive_premiums": F.sum("nonpositive"),
        "unexpected_payment_statuses": F.count_if(~F.col(PAYMENT_STATUS).isin(PAYMENT_STATUSES)),
    }
    one = by_status.agg(*[F.coalesce(count, F.lit(0)).cast("long").alias(name) for name, count in counts.items()])
    return one.unpivot([], list(counts), "check_name", "violations")


def quality_check_summary(star: Star) -> DataFrame:
    """One row per check: its name, violation count and whether it passed.

    Violations are the rows a check returns, except the NULL check (the sum
    of its counts) and the reconciliation (the absolute staging-fact gap),
    which therefore needs no mart.
    """
    columns = _fact_column_violations(star.fact)
    gap = source_reconciliation(star.staging, star.fact).select(
        F.lit("layer_reconciliation").alias("check_name"), F.abs("difference").cast("long").alias("violations")
    )
    returned = [
        check.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"), "violations")
        for name, check in warehouse_checks(star).items()
        if name.startswith(("duplicate_", "orphan_"))
    ]
    summary = reduce(DataFrame.unionByName, [*returned, columns, gap])
    place = F.array_position(F.array(*map(F.lit, CHECK_NAMES)), F.col("check_name"))
    return summary.orderBy(place).select("check_name", "violations", (F.col("violations") == 0).alias("passed"))


def staging_vs_feed_reconciliation(clean: DataFrame, staging: DataFrame) -> DataFrame:
    """Per transaction month: clean feed rows and premium against staging rows and premium.

    Shows, month by month, how the volume cleaned from landed files compares
    with what the staging layer holds. Each side is aggregated to one row per
    month first, so the full outer join matches a few rows per side; a month
    present on one side only has zeros on the other. Differences are staging
    minus clean feed.
    """

    def per_month(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy(
            F.year("transaction_date").cast("long").alias("year"),
            F.month("transaction_date").cast("long").alias("month"),
        ).agg(
            F.count(F.lit(1)).alias(f"{prefix}_rows"),
            F.sum(PREMIUM_AMOUNT).cast("decimal(28,2)").alias(f"{prefix}_premium"),
        )

    feed, stage = per_month(clean, "feed"), per_month(staging, "staging")
    same_month = feed["year"].eqNullSafe(stage["year"]) & feed["month"].eqNullSafe(stage["month"])
    joined = feed.join(stage, same_month, "full_outer")
    zero_rows, zero_money = F.lit(0).cast("long"), F.lit(0).cast("decimal(28,2)")
    rows = {c: F.coalesce(F.col(c), zero_rows) for c in ["feed_rows", "staging_rows"]}
    money = {c: F.coalesce(F.col(c), zero_money) for c in ["feed_premium", "staging_premium"]}
    return joined.select(
        F.coalesce(feed["year"], stage["year"]).alias("year"),
        F.coalesce(feed["month"], stage["month"]).alias("month"),
        rows["feed_rows"].alias("feed_rows"),
        rows["staging_rows"].alias("staging_rows"),
        (rows["staging_rows"] - rows["feed_rows"]).alias("row_difference"),
        money["feed_premium"].alias("feed_premium"),
        money["staging_premium"].alias("staging_premium"),
        (money["staging_premium"] - money["feed_premium"]).cast("decimal(28,2)").alias("premium_difference"),
    ).orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last())
