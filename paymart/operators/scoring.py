"""Overdue propensity: score pending transactions for collection planning.

The model learns from settled staging rows (payment status Paid or Overdue)
how often each value of a few factors ends up Overdue, and scores every
Pending row from the values it carries:

    logit(score) = base + sum over factors of (logit(rate of value) - base)

where ``base`` is the log-odds of Overdue over all settled rows and each
value's rate is smoothed toward the overall rate with ``prior_rows`` pseudo
rows (an m-estimate), so rare values stay close to the base. A value never
seen among settled rows adds nothing. The factors are the policy status,
province, payment frequency, product type and a premium band.

Training is one grouped aggregation over the settled rows, exploded into
(factor, value) pairs. The per-value counts hold one row per distinct value;
they are written to the checkpoint folder, so that the planner knows their
size when it joins the weights to the pending rows.

Staging rows are learnt from and scored, not mart rows: the mart repeats a
transaction for every version of its customer and policy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.operators.joins import materialize
from paymart.schema import (
    CUSTOMER_ID,
    OVERDUE,
    PAID,
    PAYMENT_FREQUENCY,
    PAYMENT_STATUS,
    PENDING,
    POLICY_ID,
    POLICY_STATUS,
    PREMIUM_AMOUNT,
    PRODUCT_TYPE,
    PROVINCE,
    TRANSACTION_ID,
)

# Lower edges of the premium bands, in dollars.
PREMIUM_BAND_EDGES = [0, 500, 1000, 2000, 5000]
FACTORS = [POLICY_STATUS, PROVINCE, PAYMENT_FREQUENCY, PRODUCT_TYPE, "premium_band"]


def premium_band(amount: Column, edges: list[int] = PREMIUM_BAND_EDGES) -> Column:
    """Label of the band an amount falls in, such as ``1000-2000`` or ``5000+``."""
    band = F.lit(None).cast("string")
    for low, high in zip(edges, edges[1:] + [None]):
        label = f"{low}+" if high is None else f"{low}-{high}"
        band = F.when(amount >= low, F.lit(label)).otherwise(band)
    return F.when(amount < edges[0], F.lit(f"below {edges[0]}")).otherwise(band)


def _logit(p: Column) -> Column:
    return F.log(p / (F.lit(1.0) - p))


def _with_band(transactions: DataFrame) -> DataFrame:
    return transactions.withColumn("premium_band", premium_band(F.col(PREMIUM_AMOUNT)))


def _settled(transactions: DataFrame) -> DataFrame:
    return _with_band(transactions).where(F.col(PAYMENT_STATUS).isin(PAID, OVERDUE))


def factor_counts(transactions: DataFrame) -> DataFrame:
    """Settled and overdue rows per factor and value, in one pass over the transactions.

    Each settled row is exploded into its five (factor, value) pairs and all
    are counted by one grouped aggregation, partial on every map task, rather
    than one aggregation (and one evaluation of the transactions) per factor.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("value")) for f in FACTORS])
    )
    return (
        _settled(transactions)
        .select(pairs.alias("pair"), (F.col(PAYMENT_STATUS) == OVERDUE).cast("long").alias("_overdue"))
        .groupBy("pair.factor", "pair.value")
        .agg(F.count(F.lit(1)).alias("settled_rows"), F.sum("_overdue").alias("overdue_rows"))
    )


def base_overdue_rate(counts: DataFrame) -> float:
    """Share of settled rows that are Overdue, with half a pseudo row each way.

    This is the model's intercept: a single number, summed from the counts of
    one factor, whose values partition the settled rows.
    """
    row = counts.where(F.col("factor") == FACTORS[0]).agg(
        F.sum("settled_rows").alias("n"), F.sum("overdue_rows").alias("o")
    ).first()
    return ((row["o"] or 0) + 0.5) / ((row["n"] or 0) + 1.0)


def factor_weights(counts: DataFrame, base_rate: float, prior_rows: float = 20.0) -> DataFrame:
    """Per factor and value: settled rows, overdue rows and the value's log-odds shift.

    Returns ``factor``, ``value``, ``settled_rows``, ``overdue_rows`` and
    ``weight``; NULL is a value like any other.
    """
    base = F.lit(float(base_rate))
    rate = (F.col("overdue_rows") + F.lit(prior_rows) * base) / (F.col("settled_rows") + F.lit(prior_rows))
    return counts.select(
        "factor",
        "value",
        "settled_rows",
        "overdue_rows",
        (_logit(rate) - _logit(base)).alias("weight"),
    )


def overdue_propensity_scores(transactions: DataFrame, prior_rows: float = 20.0) -> DataFrame:
    """Every Pending transaction row with its probability of becoming Overdue.

    Rows keep their identifying columns and factor values; ``overdue_score``
    is between 0 and 1, and ``top_factor`` names the factor that raises the
    score most (NULL when none raises it).
    """
    counts = materialize(factor_counts(transactions))
    base_rate = base_overdue_rate(counts)
    weights = factor_weights(counts, base_rate, prior_rows)
    scored = _with_band(transactions).where(F.col(PAYMENT_STATUS) == PENDING)
    for f in FACTORS:
        w = weights.where(F.col("factor") == f).select(F.col("value").alias(f"_v_{f}"), F.col("weight").alias(f"_w_{f}"))
        scored = scored.join(w, F.col(f).cast("string").eqNullSafe(F.col(f"_v_{f}")), "left")
    shifts = [F.coalesce(F.col(f"_w_{f}"), F.lit(0.0)) for f in FACTORS]
    logit = reduce(lambda a, b: a + b, shifts, _logit(F.lit(float(base_rate))))
    top = F.greatest(*shifts)
    top_factor = reduce(
        lambda acc, pair: F.when((pair[1] == top) & (top > 0), F.lit(pair[0])).otherwise(acc),
        reversed(list(zip(FACTORS, shifts))),
        F.lit(None).cast("string"),
    )
    return scored.select(
        TRANSACTION_ID,
        CUSTOMER_ID,
        POLICY_ID,
        PROVINCE,
        PRODUCT_TYPE,
        POLICY_STATUS,
        PAYMENT_FREQUENCY,
        PREMIUM_AMOUNT,
        "premium_band",
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))).alias("overdue_score"),
        top_factor.alias("top_factor"),
    )
