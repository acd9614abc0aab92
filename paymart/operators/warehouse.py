"""Star schema and operations payment mart built from staging transactions.

Dimensions are the distinct attribute rows seen in staging, not one row per
key: a customer seen in two provinces has two customer rows, and a policy
whose status changed has two policy rows. The mart left-joins the fact to
each dimension on its single key, so such keys repeat their transactions.
That fan-out is part of the model, and the quality checks exist to expose it.

Plan shape: each dimension is a partial aggregation (``distinct``) over the
pruned staging columns. The mart joins the fact to the policy and then the
customer dimension with shuffle joins, which adaptive execution turns into
broadcast joins when a dimension's shuffle output is small and splits when one
key (a group-plan customer, say) holds a large share of fact rows. Customers
come last because they repeat transactions most, and repeated rows are not
shuffled again. The date dimension holds one row per calendar day seen, so it is
always small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions import payment_priority
from paymart.schema import (
    CUSTOMER_ID,
    DIM_CUSTOMER_COLUMNS,
    DIM_POLICY_COLUMNS,
    FACT_COLUMNS,
    MART_COLUMNS,
    PAYMENT_FREQUENCY,
    PAYMENT_STATUS,
    POLICY_ID,
    POLICY_STATUS,
    PREMIUM_AMOUNT,
    PRODUCT_TYPE,
    PROVINCE,
    TRANSACTION_DATE,
    TRANSACTION_ID,
)


def dim_customer(staging: DataFrame) -> DataFrame:
    """Distinct (customer_id, province) pairs; NULL is a value."""
    return staging.select(*DIM_CUSTOMER_COLUMNS).distinct()


def dim_policy(staging: DataFrame) -> DataFrame:
    """Distinct combinations of the five policy columns; NULL is a value."""
    return staging.select(*DIM_POLICY_COLUMNS).distinct()


def dim_date(staging: DataFrame) -> DataFrame:
    """Each observed transaction date with its calendar year, month, quarter and day.

    Gaps are not filled. A NULL date is one row whose parts are NULL.
    """
    dates = staging.select(F.col(TRANSACTION_DATE).cast("date").alias("date_key")).distinct()
    key = F.col("date_key")
    return dates.select(
        key,
        F.year(key).cast("long").alias("year"),
        F.month(key).cast("long").alias("month"),
        F.quarter(key).cast("long").alias("quarter"),
        F.dayofmonth(key).cast("long").alias("day"),
    )


def fact_transaction(staging: DataFrame) -> DataFrame:
    """One row per staging row with its keys, date key, premium and payment status."""
    return staging.select(
        TRANSACTION_ID,
        CUSTOMER_ID,
        POLICY_ID,
        F.col(TRANSACTION_DATE).cast("date").alias("date_key"),
        PREMIUM_AMOUNT,
        PAYMENT_STATUS,
    )


def payment_priority_labels(staging: DataFrame) -> DataFrame:
    """Each staging transaction's collection priority from its own statuses."""
    return staging.select(
        TRANSACTION_ID,
        payment_priority(F.col(PAYMENT_STATUS), F.col(POLICY_STATUS)).alias("payment_priority"),
    )


#: Provinces of one customer that are joined together when a mart is written.
PROVINCES_TOGETHER = 16


def _dealt_by_province(fact: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with ``_part``: a customer's rows in parts of ``PROVINCES_TOGETHER``, its facts once for each part."""
    by_customer = Window.partitionBy(CUSTOMER_ID).orderBy(PROVINCE)
    part = F.floor((F.row_number().over(by_customer) - 1) / PROVINCES_TOGETHER)
    customers = customers.where(F.col(CUSTOMER_ID).isNotNull()).withColumn("_part", part)
    crowded = customers.where("_part > 0").groupBy(CUSTOMER_ID).agg(F.max("_part").alias("_last"))
    parts = F.sequence(F.lit(0).cast("long"), F.coalesce("_last", F.lit(0).cast("long")))
    fact = fact.join(F.broadcast(crowded), CUSTOMER_ID, "left").withColumn("_part", F.explode(parts)).drop("_last")
    return fact, customers


def payment_mart(
    fact: DataFrame, customers: DataFrame, policies: DataFrame, dates: DataFrame, for_writing: bool = False
) -> DataFrame:
    """Each fact row widened with customer, policy and date attributes and a priority.

    Keys and attributes come from the dimension side, so they are NULL when a
    fact row has no match; NULL keys never match. A fact row yields
    max(1, customer matches) x max(1, policy matches) rows. The priority uses
    the dimension's policy status.

    A customer with very many transactions and provinces makes most of the rows.
    ``for_writing`` spreads them over tasks by province and keeps rows of the same
    provinces together, so that files hold each text once and not in every row.
    """
    customers = customers.select(*DIM_CUSTOMER_COLUMNS)
    same_customer = F.col("f.customer_id") == F.col("c.customer_id")
    if for_writing:
        fact, customers = _dealt_by_province(fact, customers)
        customers = customers.hint("merge")
        same_customer &= F.col("f._part") == F.col("c._part")
    f, c = fact.alias("f"), customers.alias("c")
    p = policies.select(POLICY_ID, PRODUCT_TYPE, POLICY_STATUS, PAYMENT_FREQUENCY).alias("p")
    d = dates.select("date_key", "year", "month", "quarter").alias("d")
    joined = (
        f.join(p, F.col("f.policy_id") == F.col("p.policy_id"), "left")
        .join(d, F.col("f.date_key") == F.col("d.date_key"), "left")
        .join(c, same_customer, "left")
    )
    return joined.select(
        F.col("f.transaction_id").alias(TRANSACTION_ID),
        F.col("c.customer_id").alias(CUSTOMER_ID),
        F.col("c.province").alias(PROVINCE),
        F.col("p.policy_id").alias(POLICY_ID),
        F.col("p.product_type").alias(PRODUCT_TYPE),
        F.col("p.policy_status").alias(POLICY_STATUS),
        F.col("p.payment_frequency").alias(PAYMENT_FREQUENCY),
        F.col("d.date_key").alias(TRANSACTION_DATE),
        F.col("d.year").alias("year"),
        F.col("d.month").alias("month"),
        F.col("d.quarter").alias("quarter"),
        F.col("f.premium_amount").alias(PREMIUM_AMOUNT),
        F.col("f.payment_status").alias(PAYMENT_STATUS),
        payment_priority(F.col("f.payment_status"), F.col("p.policy_status")).alias("payment_priority"),
    )


@dataclass(frozen=True)
class Star:
    """The four warehouse tables and the mart built over them."""

    staging: DataFrame
    customers: DataFrame
    policies: DataFrame
    dates: DataFrame
    fact: DataFrame
    mart: DataFrame


def build_star(staging: DataFrame) -> Star:
    """Dimensions, fact and mart over ``staging``, as lazy DataFrames."""
    customers = dim_customer(staging)
    policies = dim_policy(staging)
    dates = dim_date(staging)
    fact = fact_transaction(staging)
    return Star(staging, customers, policies, dates, fact, payment_mart(fact, customers, policies, dates))


def mart_from_staging(staging: DataFrame) -> DataFrame:
    """The payment mart over ``staging``."""
    return build_star(staging).mart


def warehouse_row_counts(staging: DataFrame, fact: DataFrame, mart: DataFrame) -> DataFrame:
    """Confirmation counts of the staging, fact and mart tables, one row each."""

    def count_of(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")

    return (
        count_of(staging, "staging.transactions")
        .unionByName(count_of(fact, "dw.fact_transaction"))
        .unionByName(count_of(mart, "mart.operations_payment_mart"))
    )


def customer_province_conflicts(customers: DataFrame) -> DataFrame:
    """Customers with more than one customer-dimension row, and their provinces.

    ``province_count`` counts the customer's rows (a NULL province counts);
    ``provinces`` lists its distinct non-NULL provinces, sorted.
    """
    return (
        customers.where(F.col(CUSTOMER_ID).isNotNull())
        .groupBy(CUSTOMER_ID)
        .agg(
            F.count(F.lit(1)).alias("province_count"),
            F.sort_array(F.collect_set(PROVINCE)).alias("provinces"),
        )
        .where(F.col("province_count") > 1)
    )


def policy_attribute_conflicts(policies: DataFrame) -> DataFrame:
    """Policies with more than one policy-dimension row, and the statuses and customers seen."""
    return (
        policies.where(F.col(POLICY_ID).isNotNull())
        .groupBy(POLICY_ID)
        .agg(
            F.count(F.lit(1)).alias("version_count"),
            F.sort_array(F.collect_set(POLICY_STATUS)).alias("policy_statuses"),
            F.sort_array(F.collect_set(CUSTOMER_ID)).alias("customer_ids"),
        )
        .where(F.col("version_count") > 1)
    )


def mart_fanout_inflation(fact: DataFrame, mart: DataFrame) -> DataFrame:
    """How many rows and how much premium dimension fan-out adds to the mart."""

    def totals(df: DataFrame, label: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(PREMIUM_AMOUNT).cast("decimal(28,2)").alias("premium"),
        ).select(F.lit(label).alias("layer"), "rows", "premium")

    def pick(name: str, col: str):
        return F.max(F.when(F.col("layer") == name, F.col(col)))

    both = totals(fact, "fact").unionByName(totals(mart, "mart"))
    wide = both.agg(
        pick("fact", "rows").alias("fact_rows"),
        pick("mart", "rows").alias("mart_rows"),
        pick("fact", "premium").alias("fact_premium"),
        pick("mart", "premium").alias("mart_premium"),
    )
    return wide.select(
        "fact_rows",
        "mart_rows",
        (F.col("mart_rows") - F.col("fact_rows")).alias("extra_rows"),
        "fact_premium",
        "mart_premium",
        (F.col("mart_premium") - F.col("fact_premium")).cast("decimal(28,2)").alias("inflated_premium"),
    )


__all__ = [
    "FACT_COLUMNS",
    "MART_COLUMNS",
    "Star",
    "build_star",
    "customer_province_conflicts",
    "dim_customer",
    "dim_date",
    "dim_policy",
    "fact_transaction",
    "mart_fanout_inflation",
    "mart_from_staging",
    "payment_mart",
    "payment_priority_labels",
    "policy_attribute_conflicts",
    "warehouse_row_counts",
]


def policy_status_history(staging: DataFrame) -> DataFrame:
    """Per policy, each status it carried with the first and last transaction date seen.

    ``version`` numbers a policy's statuses by first date seen (ties by
    status, NULL last). Statuses are aggregated first, so the numbering
    window sees a few rows per policy, however many transactions it has.
    """
    per_status = (
        staging.where(F.col(POLICY_ID).isNotNull())
        .groupBy(POLICY_ID, POLICY_STATUS)
        .agg(
            F.min(TRANSACTION_DATE).alias("first_seen"),
            F.max(TRANSACTION_DATE).alias("last_seen"),
            F.count(F.lit(1)).alias("transactions"),
        )
    )
    order = Window.partitionBy(POLICY_ID).orderBy(
        F.col("first_seen").asc_nulls_last(), F.col(POLICY_STATUS).asc_nulls_last()
    )
    return per_status.select(
        POLICY_ID,
        F.row_number().over(order).cast("long").alias("version"),
        POLICY_STATUS,
        "first_seen",
        "last_seen",
        "transactions",
    )
