"""How the portfolio develops: policies that lapse, premium earned and to expect, and unpaid premium recovered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions import na_to_null, parse_transaction_id
from paymart.functions.rounding import count_share_half_up
from paymart.operators.cleaning import complete, deduplicated_typed, typed_columns
from paymart.operators.joins import materialize
from paymart.operators.review import complete_versions
from paymart.schema import (
    BUSINESS_COLUMNS,
    CUSTOMER_ID,
    PAYMENT_FREQUENCY,
    PAYMENT_STATUS,
    POLICY_ID,
    POLICY_STATUS,
    PREMIUM_AMOUNT,
    PRODUCT_TYPE,
    PROVINCE,
    RECEIVED_AT,
    TRANSACTION_DATE,
    TRANSACTION_ID,
)

TOTAL = "decimal(28,2)"
#: What a policy's other transactions can tell about one that lacks it, in table order.
POLICY_FACTS = [c for c in BUSINESS_COLUMNS if c in (CUSTOMER_ID, PRODUCT_TYPE, POLICY_STATUS, PROVINCE, PAYMENT_FREQUENCY)]

FORECAST_MONTHS = 3
HELD_BACK_MONTHS = 6
AVERAGED_MONTHS = (1, 3, 6, 12)


def month_number(day: Column | str) -> Column:
    """Months since year 0, so that neighbouring months differ by one."""
    return (F.year(day) * 12 + F.month(day) - 1).cast("int")


def _year_and_month(number: Column) -> tuple[Column, Column]:
    return F.floor(number / 12).cast("long"), (number % 12 + 1).cast("long")


def policy_lapse_by_cohort(staging: DataFrame) -> DataFrame:
    """Per month of first billing, how many of its policies stand lapsed at the end of each month since.

    A policy is lapsed if any row of its latest day up to then says so, and
    keeps that state in months without rows. Rows without policy, date or status
    do not count. Every cohort runs to the latest month of all rows.

    Only a policy's changes of state are counted; their running totals give the
    policies lapsed at each month's end, so no policy is repeated for months without rows.
    """
    known = F.col(POLICY_ID).isNotNull() & F.col(TRANSACTION_DATE).isNotNull() & F.col(POLICY_STATUS).isNotNull()
    lapsed = F.struct(F.col(TRANSACTION_DATE).alias("day"), (F.col(POLICY_STATUS) == "Lapsed").cast("int").alias("lapsed"))
    months = staging.where(known).groupBy(POLICY_ID, month_number(TRANSACTION_DATE).alias("month"))
    months = months.agg(F.max(lapsed)["lapsed"].alias("lapsed"))
    policy = Window.partitionBy(POLICY_ID).orderBy("month")
    before = F.lag("lapsed").over(policy)
    months = months.select(
        F.first("month").over(policy).alias("cohort"),
        "month",
        before.isNull().cast("int").alias("started"),
        (F.col("lapsed") - F.coalesce(before, F.lit(0))).alias("change"),
    )
    changes = months.groupBy("cohort", "month").agg(F.sum("started").alias("started"), F.sum("change").alias("change"))
    cohort = Window.partitionBy("cohort")
    changes = changes.withColumn("last", F.max("month").over(Window.partitionBy()))
    # A change holds until the month before the cohort's next one.
    until = F.coalesce(F.lead("month").over(cohort.orderBy("month")) - 1, "last")
    changes = changes.select(
        "cohort",
        F.sum("started").over(cohort).alias("policies"),
        F.sum("change").over(cohort.orderBy("month")).alias("lapsed_policies"),
        F.sequence("month", until).alias("months"),
    )
    changes = changes.withColumn("month", F.explode("months"))
    year, month = _year_and_month(F.col("cohort"))
    return changes.select(
        year.alias("cohort_year"),
        month.alias("cohort_month"),
        (F.col("month") - F.col("cohort")).cast("long").alias("months_since"),
        "policies",
        "lapsed_policies",
        count_share_half_up(F.col("lapsed_policies"), F.col("policies")).alias("lapsed_percent"),
    ).orderBy("cohort_year", "cohort_month", "months_since")


def paid_premium_by_month(staging: DataFrame) -> DataFrame:
    """Paid premium per province and whole month, with zero for months without any.

    Months run from a province's first paid premium to the last month whose
    final day the rows have reached. Columns: province, month (a number), days, premium.
    """
    dated = staging.where(F.col(TRANSACTION_DATE).isNotNull()).groupBy(PROVINCE, month_number(TRANSACTION_DATE).alias("month")).agg(
        F.sum(F.when(F.col(PAYMENT_STATUS) == "Paid", F.col(PREMIUM_AMOUNT))).alias("premium"), F.max(TRANSACTION_DATE).alias("latest")
    )
    latest = F.max("latest").over(Window.partitionBy())
    whole = month_number(F.date_add(latest, 1)) - 1
    dated = dated.withColumn("last", whole).where("month <= last and premium is not null")
    following = F.lead("month").over(Window.partitionBy(PROVINCE).orderBy("month"))
    dated = dated.select(PROVINCE, "month", "premium", F.coalesce(following - 1, "last").alias("until"))
    dated = dated.select(PROVINCE, F.posexplode(F.sequence("month", "until")).alias("gap", "month"), "premium")
    return dated.select(
        PROVINCE, "month", _days("month").alias("days"), F.when(F.col("gap") == 0, F.col("premium")).otherwise(0).cast("double").alias("premium")
    )


def _days(month: str | Column) -> Column:
    year, month = _year_and_month(F.col(month) if isinstance(month, str) else month)
    return F.dayofmonth(F.last_day(F.make_date(year.cast("int"), month.cast("int"), F.lit(1))))


def premium_forecast_by_province(
    staging: DataFrame, months: int = FORECAST_MONTHS, held_back: int = HELD_BACK_MONTHS, averaged: tuple[int, ...] = AVERAGED_MONTHS
) -> DataFrame:
    """Premium that each province is expected to pay in each of the coming ``months``.

    The forecast is the premium a day of the latest months, times the days of the month to
    come. How many months are averaged is chosen per province: the last ``held_back`` months are
    forecast from those before them in each way, and the way with the least mean
    error is taken. ``error_percent`` is that error as a share of the premium
    then paid, and ``low`` and ``high`` lie one mean error around the forecast.
    ``error_percent`` is NULL where a province has too short a history to try.

    Rows without a date are left out; NULL is a province of its own.
    """
    series = paid_premium_by_month(staging)
    past = Window.partitionBy(PROVINCE).orderBy("month")
    latest = F.max("month").over(Window.partitionBy(PROVINCE))
    rate = lambda n: F.sum("premium").over(past.rowsBetween(1 - n, 0)) / F.sum("days").over(past.rowsBetween(1 - n, 0))
    ways = F.array(*(F.struct(F.lit(n).alias("averaged_months"), rate(n).alias("rate")) for n in averaged))
    later = [F.struct(F.lit(h).alias("ahead"), F.lead("premium", h).over(past).alias("paid")) for h in range(1, months + 1)]
    ways = series.select(PROVINCE, "month", latest.alias("latest"), ways.alias("ways"), F.array(*later).alias("later"))
    ways = ways.select(PROVINCE, "month", "latest", F.inline("ways"), "later").select("*", F.inline("later")).drop("later")
    expected = F.col("rate") * _days(F.col("month") + F.col("ahead"))
    tried = F.col("paid").isNotNull() & (F.col("month") + F.col("ahead") > F.col("latest") - held_back)
    errors = ways.groupBy(PROVINCE, "averaged_months").agg(
        F.avg(F.when(tried, F.abs(expected - F.col("paid")))).alias("error"),
        F.avg(F.when(tried, F.col("paid"))).alias("paid"),
        *(F.max(F.when((F.col("month") == F.col("latest")) & (F.col("ahead") == h), expected)).alias(f"in_{h}") for h in range(1, months + 1)),
        F.first("latest").alias("latest"),
    )
    best = Window.partitionBy(PROVINCE).orderBy(F.col("error").asc_nulls_last(), F.desc("averaged_months"))
    chosen = errors.withColumn("rank", F.row_number().over(best)).where("rank = 1")
    coming = F.array(*(F.struct(F.lit(h).alias("ahead"), F.col(f"in_{h}").alias("expected")) for h in range(1, months + 1)))
    chosen = chosen.select(PROVINCE, "latest", "averaged_months", "error", "paid", F.inline(coming))
    year, month = _year_and_month(F.col("latest") + F.col("ahead"))
    money = lambda value: F.round(value, 2).cast("decimal(18,2)")
    return chosen.select(
        PROVINCE,
        year.alias("year"),
        month.alias("month"),
        money(F.col("expected")).alias("expected_premium"),
        money(F.greatest(F.col("expected") - F.col("error"), F.lit(0.0))).alias("low"),
        money(F.col("expected") + F.col("error")).alias("high"),
        "averaged_months",
        F.round(100 * F.try_divide("error", "paid"), 1).alias("error_percent"),
    ).orderBy(PROVINCE, "year", "month")


def earned_premium_by_month(clean: DataFrame) -> DataFrame:
    """Premium written, earned and still unearned at the end of each month, per product.

    A premium covers the days up to the same day one month later, or three if it is
    quarterly, and is earned day by day, rounded half up to cents at each month's
    end. Rows of any other frequency do not count. No month is left out between a
    product's first premium and the last day covered.
    """
    months = F.when(F.col(PAYMENT_FREQUENCY) == "Monthly", 1).when(F.col(PAYMENT_FREQUENCY) == "Quarterly", 3)
    rows = clean.select(PRODUCT_TYPE, TRANSACTION_DATE, (F.col(PREMIUM_AMOUNT) * 100).cast("long").alias("cents"), months.alias("months"))
    rows = rows.where("months is not null").withColumn("end", F.add_months(TRANSACTION_DATE, F.col("months")))
    covered = F.sequence(month_number(TRANSACTION_DATE), month_number(F.date_sub("end", 1)))
    rows = rows.select("*", F.datediff("end", TRANSACTION_DATE).alias("days"), F.posexplode(covered).alias("place", "month"))
    year, month = _year_and_month(F.col("month") + 1)
    reach = F.datediff(F.make_date(year.cast("int"), month.cast("int"), F.lit(1)), TRANSACTION_DATE)
    so_far, before = F.least("days", reach), reach - _days("month")
    earned = lambda days: F.call_function("div", 2 * F.col("cents").cast("decimal(38,0)") * days + F.col("days"), 2 * F.col("days"))
    by_month = rows.groupBy(PRODUCT_TYPE, "month").agg(
        F.sum(F.when(F.col("place") == 0, F.col("cents")).otherwise(0)).alias("written"),
        F.sum(earned(so_far) - F.when(F.col("place") == 0, 0).otherwise(earned(before))).alias("earned"),
    )
    product = Window.partitionBy(PRODUCT_TYPE).orderBy("month")
    by_month = by_month.select(
        "*",
        F.sum(F.col("written") - F.col("earned")).over(product).alias("unearned"),
        F.sequence("month", F.coalesce(F.lead("month").over(product) - 1, "month")).alias("until"),
    )
    by_month = by_month.select(PRODUCT_TYPE, "written", "earned", "unearned", F.posexplode("until").alias("gap", "month"))
    year, month = _year_and_month(F.col("month"))
    dollars = lambda cents: (cents.cast("decimal(26,0)") / 100).cast(TOTAL)
    return by_month.select(
        PRODUCT_TYPE,
        year.alias("year"),
        month.alias("month"),
        *(dollars(F.when(F.col("gap") == 0, F.col(name)).otherwise(0)).alias(f"{name}_premium") for name in ("written", "earned")),
        dollars(F.col("unearned")).alias("unearned_premium"),
    ).orderBy(PRODUCT_TYPE, "year", "month")


def _premium_changes(feed: DataFrame, batches: DataFrame) -> DataFrame:
    """By how much each month's premium changed in each month of arrival, up to the last month that has ended.

    A correction takes the transaction out of the month where it stood and adds
    it to the one where it now stands. Changes that land before a month is over count at age 0.
    """
    arrived = month_number(RECEIVED_AT)
    state = F.struct("version", month_number(TRANSACTION_DATE).alias("month"), PREMIUM_AMOUNT)
    states = complete_versions(feed, batches).groupBy(TRANSACTION_ID, arrived.alias("arrived")).agg(F.max(state).alias("state"))
    so_far = Window.partitionBy(TRANSACTION_ID).orderBy("arrived")
    states = states.select(TRANSACTION_ID, "arrived", F.max("state").over(so_far).alias("now"))
    states = states.withColumn("before", F.lag("now").over(so_far)).where("before is null or now != before")
    part = lambda name, sign: F.struct(
        F.col(f"{name}.month").alias("month"), (F.col(f"{name}.{PREMIUM_AMOUNT}") * sign).alias("premium"), F.lit(sign).alias("transactions")
    )
    moves = states.select("arrived", F.inline(F.array(part("now", 1), part("before", -1)))).where("month is not null")
    last = feed.agg(month_number(F.max(RECEIVED_AT)) - 1).scalar()
    moves = moves.withColumn("last", last).where("arrived <= last and month <= last")
    age = F.greatest(F.col("arrived") - F.col("month"), F.lit(0))
    return moves.groupBy("month", "last", age.alias("age")).agg(
        F.sum("premium").cast(TOTAL).alias("premium"), F.sum("transactions").alias("transactions")
    )


def premium_development_by_month(feed: DataFrame, batches: DataFrame) -> DataFrame:
    """Each month's premium as it stood at the end of that month and of every later one, and where it will end up.

    Late files and corrections change a month's premium after it has ended. Months that are
    too young to have reached an age are carried on by the growth that all older months
    together showed at that age (the chain-ladder method); ``observed`` is false there.
    """
    changes = materialize(_premium_changes(feed, batches))
    months = changes.groupBy("month", "last").agg(F.sum("transactions").alias("transactions")).where("transactions > 0")
    months = months.withColumn("span", F.col("last") - F.min("month").over(Window.partitionBy()))
    months = months.select("month", "last", F.explode(F.sequence(F.lit(0), F.col("span"))).alias("age"))
    by_age = Window.partitionBy("month").orderBy("age")
    grown = months.join(changes.drop("last", "transactions"), ["month", "age"], "left")
    grown = grown.select(
        "month", "age", (F.col("month") + F.col("age") <= F.col("last")).alias("observed"), F.coalesce(F.sum("premium").over(by_age), F.lit(0)).alias("premium")
    )
    grown = grown.withColumn("before", F.lag("premium").over(by_age))
    known = lambda name: F.sum(F.when(F.col("observed"), F.col(name))).over(Window.partitionBy("age")).cast("double")
    growth = F.when(F.col("observed"), 1.0).otherwise(F.coalesce(F.try_divide(known("premium"), known("before")), F.lit(1.0)))
    grown = grown.withColumn("growth", growth)
    year, month = _year_and_month(F.col("month"))
    return grown.select(
        year.alias("year"),
        month.alias("month"),
        F.col("age").cast("long").alias("months_since"),
        (F.col("premium").cast("double") * F.product("growth").over(by_age)).alias("premium"),
        "observed",
    ).orderBy("year", "month", "months_since")


def unpaid_premium_recovery_curve(feed: DataFrame) -> DataFrame:
    """Share of unpaid premiums still unpaid after each number of days at which one was paid.

    A transaction is open from its first complete row that is pending or overdue,
    and paid at its first complete row that says so. One that is never seen paid
    counts as open until the latest arrival in the feed, so that recent ones do not
    pass for unpaid for good (the product-limit estimate).
    """
    rows = feed.select(*typed_columns(parse_transaction_id(na_to_null(TRANSACTION_ID))), F.unix_micros(F.col(RECEIVED_AT).cast("timestamp")).alias("at"))
    status = F.col(PAYMENT_STATUS)
    times = rows.where(complete()).groupBy(TRANSACTION_ID).agg(
        F.min(F.when(status.isin("Pending", "Overdue"), F.col("at"))).alias("open"), F.min(F.when(status == "Paid", F.col("at"))).alias("paid")
    )
    times = times.where("open is not null and (paid is null or paid > open)")
    last = feed.agg(F.max(F.unix_micros(F.col(RECEIVED_AT).cast("timestamp")))).scalar()
    days = F.floor((F.coalesce(F.col("paid"), last) - F.col("open")) / 86_400_000_000)
    days = times.groupBy(days.alias("days")).agg(F.count("*").alias("n"), F.count("paid").alias("paid_transactions"))
    longer = Window.orderBy(F.desc("days"))
    days = days.select("days", F.sum("n").over(longer).alias("open_transactions"), "paid_transactions").where("paid_transactions > 0")
    unpaid = F.product(1 - F.col("paid_transactions") / F.col("open_transactions")).over(Window.orderBy("days"))
    return days.withColumn("percent_unpaid", 100 * unpaid).orderBy("days")


def repair_incomplete_transactions(feed: DataFrame) -> DataFrame:
    """Transactions that cleaning drops for missing values which the policy's clean rows supply.

    A value is filled in only where all clean rows of the policy that have one agree;
    empty text counts as none there. Dates, amounts, ids and payment status are never
    filled. ``filled_columns`` names what was filled, in table order.
    """
    rows = deduplicated_typed(feed, carry=[])
    known = rows.where(complete()).groupBy(F.col(POLICY_ID).alias("_policy")).agg(
        *(F.struct(F.min(F.nullif(c, F.lit(""))).alias("least"), F.max(F.nullif(c, F.lit(""))).alias("most")).alias(f"_{c}") for c in POLICY_FACTS)
    )
    rows = rows.where(~complete()).join(known, F.col(POLICY_ID) == F.col("_policy"))
    agreed = {c: F.when(F.col(f"_{c}.least") == F.col(f"_{c}.most"), F.col(f"_{c}.least")) for c in POLICY_FACTS}
    filled = F.array_compact(F.array(*(F.when(F.col(c).isNull(), c) for c in POLICY_FACTS)))
    values = [F.coalesce(c, agreed[c]).alias(c) if c in agreed else F.col(c) for c in BUSINESS_COLUMNS]
    return rows.select(*values, filled.alias("filled_columns")).where(complete())
