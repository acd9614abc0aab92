"""Alerts for policies whose premiums stay overdue, raised as the rows land.

Clean rows are followed per policy in the order in which they landed. Overdue
rows form a run until a row with another status ends it, and the third row of a
run raises one alert. Two tables in the feed's ledger belong to this:

``arrears_alerts``  the alerts that each load raised; never changed afterwards
``arrears_runs``    the run that each load left open, for every policy it had rows of

Runs are first counted within each file and then added up over a policy's files,
so a policy with very many rows is spread over as many tasks as it has files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.operators.joins import materialize
from paymart.plans.ledger import FeedLedger
from paymart.schema import BATCH_ID, CUSTOMER_ID, LINE_NO, PAYMENT_STATUS, POLICY_ID, PREMIUM_AMOUNT, TRANSACTION_ID

ALERT_AFTER = 3

_MONEY = "decimal(28,2)"
ALERTS = f"transaction_id bigint, policy_id string, customer_id string, overdue_premium {_MONEY}"
RUNS = f"policy_id string, load bigint, overdue bigint, overdue_premium {_MONEY}"


def arrears_alerts(ledger: FeedLedger) -> DataFrame:
    """All alerts raised so far."""
    return ledger.table("arrears_alerts", ALERTS)


def follow_arrears(ledger: FeedLedger, clean: DataFrame, load_id: int) -> None:
    """Continue every policy's run with the ``clean`` rows of one load and write the alerts they raise."""
    in_order = Window.partitionBy(POLICY_ID, BATCH_ID).orderBy(LINE_NO, TRANSACTION_ID)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    is_overdue = F.col(PAYMENT_STATUS) == "Overdue"
    rows = clean.select(
        TRANSACTION_ID, POLICY_ID, CUSTOMER_ID, BATCH_ID, LINE_NO, is_overdue.alias("_is_overdue"),
        F.sum((~is_overdue).cast("long")).over(so_far).alias("_run"),
        F.sum(is_overdue.cast("long")).over(so_far).alias("_overdue"),
        F.sum(F.when(is_overdue, F.col(PREMIUM_AMOUNT)).otherwise(0)).over(so_far).alias("_premium"),
        F.lead(TRANSACTION_ID).over(in_order).isNull().alias("_is_last"),
    )
    # Both sums never fall, as no premium is negative. So what they were at the run's start is their greatest value at an end.
    in_run = lambda name: F.col(name) - F.coalesce(F.max(F.when(~F.col("_is_overdue"), F.col(name))).over(so_far), F.lit(0))
    rows = rows.select(
        TRANSACTION_ID, POLICY_ID, CUSTOMER_ID, BATCH_ID, "_run", "_is_last",
        in_run("_overdue").alias("overdue"), in_run("_premium").cast(_MONEY).alias("overdue_premium"),
    )
    # Only the first rows of a run in a file can be the run's third.
    early = F.col("overdue").between(1, ALERT_AFTER)
    rows = materialize(rows.where(early | F.col("_is_last")))
    # What each file leaves open: its last run, which continues an earlier file's if no row ended that.
    files = rows.where("_is_last").select(POLICY_ID, BATCH_ID, "_run", "overdue", "overdue_premium")
    policies = files.select(POLICY_ID).distinct()
    earlier = ledger.table("arrears_runs", RUNS, besides=load_id).join(policies, POLICY_ID, "left_semi")
    earlier = earlier.groupBy(POLICY_ID).agg(F.max(F.struct("load", "overdue", "overdue_premium")).alias("last"))
    nothing = F.lit(None).cast("long").alias(BATCH_ID)
    earlier = earlier.select(POLICY_ID, nothing, F.lit(0).cast("long").alias("_run"), "last.overdue", "last.overdue_premium")
    # A policy's earlier run has no file here and so comes first.
    by_file = Window.partitionBy(POLICY_ID).orderBy(BATCH_ID)
    files = files.unionByName(earlier).withColumn("_ended", F.sum((F.col("_run") > 0).cast("long")).over(by_file))
    open_run = Window.partitionBy(POLICY_ID, "_ended").orderBy(BATCH_ID)
    files = files.select(
        POLICY_ID, BATCH_ID, F.sum("overdue").over(open_run).alias("overdue"), F.sum("overdue_premium").over(open_run).cast(_MONEY).alias("overdue_premium")
    )
    files = materialize(files.select("*", F.lag("overdue").over(by_file).alias("_overdue"), F.lag("overdue_premium").over(by_file).alias("_overdue_premium")))
    latest = files.groupBy(POLICY_ID).agg(F.max(F.struct(BATCH_ID, "overdue", "overdue_premium")).alias("last"))
    ledger.write(latest.select(POLICY_ID, F.lit(load_id).cast("long").alias("load"), "last.overdue", "last.overdue_premium"), "arrears_runs", load_id)
    rows = rows.where(early).join(files.drop("overdue", "overdue_premium"), [POLICY_ID, BATCH_ID])
    carried = lambda name: F.when(F.col("_run") == 0, F.coalesce(f"_{name}", F.lit(0))).otherwise(0)
    raised = rows.where(F.col("overdue") + carried("overdue") == ALERT_AFTER)
    premium = (F.col("overdue_premium") + carried("overdue_premium")).cast(_MONEY).alias("overdue_premium")
    ledger.write(raised.select(TRANSACTION_ID, POLICY_ID, CUSTOMER_ID, premium), "arrears_alerts", load_id)
