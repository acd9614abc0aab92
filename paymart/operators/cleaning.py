"""Cleaning landed premium rows into typed, deduplicated transactions.

The rules, in the order they apply:

1. Missing-value tokens (and the empty string) become NULL; all other text
   is kept exactly.
2. ``transaction_id`` is trimmed text read as a signed 64-bit integer.
3. Per id (NULL is one id) only the first landed row in file order
   (``batch_id``, then ``line_no``) survives, valid or not. A row landed twice
   counts once.
4. The five categorical columns are stripped of Unicode white space and
   title-cased run by run; dates and premiums are parsed strictly; negative
   premiums become NULL.
5. Rows with a NULL in any of the ten business columns are dropped.

Each rule is a DataFrame step (``map_missing_tokens``, ``parse_ids``,
``dedup_keep_first``, ``normalize_text``, ``coerce_dates``,
``coerce_numeric``, ``null_negative``, ``drop_incomplete``) and the cleaning
job chains them with ``DataFrame.transform``. Deduplication is the only
shuffle. It uses ``row_number() == 1`` over the id, which Spark runs as a
group limit on both sides of the exchange, so a hot id is cut down to one row
per map task before it is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions import (
    count_share_half_up,
    na_to_null,
    normalize_category,
    below_zero,
    parse_amount,
    parse_date,
    parse_premium,
    parse_transaction_id,
)
from paymart.schema import (
    BATCH_ID,
    BUSINESS_COLUMNS,
    CATEGORY_COLUMNS,
    CUSTOMER_ID,
    DOMAINS,
    FILE_ORDER,
    LINE_NO,
    POLICY_ID,
    PREMIUM_AMOUNT,
    RECEIVED_AT,
    TRANSACTION_DATE,
    TRANSACTION_ID,
)

# Internal column holding the parsed transaction id of a landed row.
_ID = "_parsed_id"
#: Column of ``first_typed_rows`` that tells whether all business columns have a value.
IS_COMPLETE = "is_complete"


def read_raw_feed(feed: DataFrame) -> DataFrame:
    """Landed rows as text with missing-value tokens mapped to NULL.

    One row per landed row, copies included. ``batch_id`` and ``line_no``
    are kept so that file order survives any split of the input.
    """
    return feed.select(*[na_to_null(c).alias(c) for c in BUSINESS_COLUMNS], BATCH_ID, LINE_NO)


def _with_parsed_id(feed: DataFrame) -> DataFrame:
    return feed.withColumn(_ID, parse_transaction_id(na_to_null(TRANSACTION_ID)))


def dedup_keep_first(df: DataFrame, keys: list[str], order: list[str] = FILE_ORDER) -> DataFrame:
    """Keep the first row per ``keys`` by ``order``, valid or not; NULL is one key value.

    Ties on ``order`` (identical landed copies) keep one of them. Spark runs
    ``row_number() == 1`` as a group limit before and after the shuffle, so a
    key with many rows is cut to one row per map task before it moves.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def map_missing_tokens(df: DataFrame, cols: list[str] = BUSINESS_COLUMNS) -> DataFrame:
    """Empty text and missing-value tokens in ``cols`` become NULL; other text is kept exactly."""
    return df.withColumns({c: na_to_null(c) for c in cols})


def parse_ids(df: DataFrame, col: str = TRANSACTION_ID) -> DataFrame:
    """``col`` as trimmed text read as a signed 64-bit integer, else NULL."""
    return df.withColumn(col, parse_transaction_id(col))


def normalize_text(df: DataFrame, cols: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Strip Unicode white space from ``cols`` and title-case each run of letters."""
    return df.withColumns({c: normalize_category(c) for c in cols})


def coerce_dates(df: DataFrame, col: str = TRANSACTION_DATE) -> DataFrame:
    """``col`` as a date from the two accepted layouts, else NULL."""
    return df.withColumn(col, parse_date(col))


def coerce_numeric(df: DataFrame, col: str = PREMIUM_AMOUNT) -> DataFrame:
    """``col`` as ``decimal(18,2)`` rounded half up from decimal text, else NULL."""
    return df.withColumn(col, parse_amount(col))


def null_negative(df: DataFrame, col: str = PREMIUM_AMOUNT) -> DataFrame:
    """Amounts below zero become NULL; zero is kept.

    ``col`` may still be text. Apply this before ``coerce_numeric``, which rounds
    to cents and so turns ``-0.001`` into zero.
    """
    return df.withColumn(col, F.when(~below_zero(col), F.col(col)))


def drop_incomplete(df: DataFrame, required: list[str] = BUSINESS_COLUMNS) -> DataFrame:
    """Drop rows with a NULL in any ``required`` column; ``''`` counts as present."""
    return df.where(complete(required))


def format_dates(df: DataFrame, col: str = TRANSACTION_DATE, pattern: str = "yyyy-MM-dd") -> DataFrame:
    """Render the date column ``col`` as text."""
    return df.withColumn(col, F.date_format(col, pattern))


def dedup_first_per_transaction(feed: DataFrame) -> DataFrame:
    """The first landed row per parsed transaction id, raw values unchanged."""
    firsts = dedup_keep_first(_with_parsed_id(feed), [_ID])
    return firsts.select(*BUSINESS_COLUMNS, BATCH_ID, LINE_NO, RECEIVED_AT)


def normalize_feed_text(feed: DataFrame) -> DataFrame:
    """Every landed row with its five categorical columns standardized."""
    return feed.select(
        BATCH_ID,
        LINE_NO,
        *[normalize_category(na_to_null(c)).alias(c) for c in CATEGORY_COLUMNS],
    )


def parse_feed_dates(feed: DataFrame) -> DataFrame:
    """Every landed row's date text and the date it names, or NULL."""
    return feed.select(
        BATCH_ID,
        LINE_NO,
        F.col(TRANSACTION_DATE).alias("raw_date"),
        parse_date(na_to_null(TRANSACTION_DATE)).alias(TRANSACTION_DATE),
    )


def parse_feed_premiums(feed: DataFrame) -> DataFrame:
    """Every landed row's premium text and its amount in cents, or NULL."""
    return feed.select(
        BATCH_ID,
        LINE_NO,
        F.col(PREMIUM_AMOUNT).alias("raw_premium"),
        parse_premium(na_to_null(PREMIUM_AMOUNT)).alias(PREMIUM_AMOUNT),
    )


def typed_columns(id_col: Column) -> list[Column]:
    """The ten business columns typed from NA-mapped landed text, in table order."""
    typed = {
        TRANSACTION_ID: id_col,
        CUSTOMER_ID: na_to_null(CUSTOMER_ID),
        POLICY_ID: na_to_null(POLICY_ID),
        TRANSACTION_DATE: parse_date(na_to_null(TRANSACTION_DATE)),
        PREMIUM_AMOUNT: parse_premium(na_to_null(PREMIUM_AMOUNT)),
    }
    for c in CATEGORY_COLUMNS:
        typed[c] = normalize_category(na_to_null(c))
    return [typed[c].alias(c) for c in BUSINESS_COLUMNS]


def complete(cols: list[str] = BUSINESS_COLUMNS) -> Column:
    """True when none of ``cols`` is NULL."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def first_typed_rows(feed: DataFrame, order: list[str] = FILE_ORDER, carry: list[str] = (BATCH_ID, LINE_NO, RECEIVED_AT)) -> DataFrame:
    """First landed row per id, typed, with ``is_complete``: whether cleaning keeps it.

    ``order`` names the columns that give file order (by default ``batch_id``
    then ``line_no``); ``carry`` are columns of the surviving row kept beside
    the ten business columns. Rows are typed and judged before they are
    deduplicated. Typed values are smaller than their text, and what a query
    does not use is never sorted or shuffled.
    """
    return (
        feed.transform(map_missing_tokens)
        .transform(parse_ids)
        .transform(normalize_text)
        .transform(coerce_dates)
        .transform(null_negative)
        .transform(coerce_numeric)
        .withColumn(IS_COMPLETE, complete())
        .transform(dedup_keep_first, [TRANSACTION_ID], list(order))
        .select(*BUSINESS_COLUMNS, *carry, IS_COMPLETE)
    )


def deduplicated_typed(
    feed: DataFrame, order: list[str] = FILE_ORDER, carry: list[str] = (BATCH_ID, LINE_NO, RECEIVED_AT)
) -> DataFrame:
    """First landed row per id, typed, before incomplete rows are dropped."""
    return first_typed_rows(feed, order, carry).drop(IS_COMPLETE)


def clean_with_origin(feed: DataFrame) -> DataFrame:
    """Clean transactions plus the landed position and arrival time of each."""
    return first_typed_rows(feed).where(IS_COMPLETE).drop(IS_COMPLETE)


def clean_transactions(feed: DataFrame) -> DataFrame:
    """Typed, deduplicated, complete transactions: the cleaning job's output."""
    return clean_with_origin(feed).select(*BUSINESS_COLUMNS)


def profile_raw(feed: DataFrame) -> DataFrame:
    """Rows received, surplus ids and missing values per column, before cleaning.

    Missing means NULL after token mapping only, so unparseable text is not
    counted here. Runs as a partial aggregation per id and then one global
    aggregation, so no id's rows are gathered in one place.
    """
    rows = _with_parsed_id(feed).select(_ID, *[na_to_null(c).alias(c) for c in BUSINESS_COLUMNS])
    per_id = rows.groupBy(_ID).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(F.col(c).isNull().cast("long")).alias(f"_missing_{c}") for c in BUSINESS_COLUMNS],
    )
    return per_id.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows_received"),
        (F.coalesce(F.sum("_rows"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("duplicate_ids"),
        *[
            F.coalesce(F.sum(f"_missing_{c}"), F.lit(0)).cast("long").alias(f"missing_{c}")
            for c in BUSINESS_COLUMNS
        ],
    )


def report_from_deduplicated(dedup: DataFrame) -> DataFrame:
    """The cleaning report over deduplicated, typed rows (one row per id, before validation).

    The remaining-duplicates check counts written rows per id in one more
    aggregation, which Spark plans on the partitioning the deduplication
    already produced.
    """
    written = complete()
    missing_cells = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("long") for c in BUSINESS_COLUMNS])
    per_id = dedup.groupBy(TRANSACTION_ID).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(written.cast("long")).alias("_written"),
        F.sum(F.when(written, missing_cells).otherwise(0)).alias("_missing"),
    )
    return per_id.agg(
        F.coalesce(F.sum("_written"), F.lit(0)).cast("long").alias("rows_written"),
        F.coalesce(F.sum(F.col("_rows") - F.col("_written")), F.lit(0)).cast("long").alias("rows_removed"),
        F.coalesce(F.sum(F.greatest(F.col("_written") - 1, F.lit(0))), F.lit(0))
        .cast("long")
        .alias("remaining_duplicate_ids"),
        F.coalesce(F.sum("_missing"), F.lit(0)).cast("long").alias("remaining_missing_values"),
    )


def cleaning_report(feed: DataFrame) -> DataFrame:
    """Rows written, rows removed as incomplete, and two checks on the written rows.

    ``rows_removed`` excludes rows dropped as duplicates. The remaining
    duplicate ids and missing cells are measured on the written rows and are
    0 when cleaning is correct.
    """
    return report_from_deduplicated(deduplicated_typed(feed))


def _first_positions(rows: DataFrame) -> DataFrame:
    """Per parsed id, the file position of its first landed row and how many rows it has.

    A partial aggregation, so a hot id is reduced on each map task before
    the shuffle.
    """
    return rows.groupBy(_ID).agg(
        F.min(F.struct(F.col(BATCH_ID), F.col(LINE_NO))).alias("_first"), F.count(F.lit(1)).alias("_landed")
    )


# Surplus copies of one landed line are regenerated in chunks of at most this
# many rows, each chunk in its own task. A few copies stay in the line's task.
COPY_CHUNK_ROWS = 100_000
FEW_COPIES = 16


def _expand_copies(lines: DataFrame, count: Column, chunk_rows: int = COPY_CHUNK_ROWS) -> DataFrame:
    """Repeat each row ``count`` times, adding ``_k``, its copy number from 1.

    Rows with few copies are repeated where they are. Each other row first becomes
    one descriptor per chunk of ``chunk_rows``; the
    descriptors are dealt round-robin over the shuffle partitions, and only
    then is each chunk expanded. A line copied a billion times is rebuilt by
    ten thousand tasks, not one.
    """
    shuffle_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = lines.withColumn("_count", count.cast("long"))
    few = counted.where(F.col("_count").between(1, FEW_COPIES))
    few = few.withColumn("_k", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_count")))).drop("_count")
    chunks = counted.where(F.col("_count") > FEW_COPIES).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("_count") / chunk_rows).cast("long") - 1))
    ).repartition(shuffle_partitions)
    size = F.least(F.lit(chunk_rows).cast("long"), F.col("_count") - F.col("_chunk") * chunk_rows)
    expanded = chunks.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), size)))
    many = expanded.withColumn("_k", F.col("_chunk") * chunk_rows + F.col("_copy")).drop("_count", "_chunk", "_copy")
    return few.unionByName(many)


def rejected_landed_rows(feed: DataFrame) -> DataFrame:
    """Every landed row that cleaning drops, with ``reason`` and ``missing_columns``.

    A row is a duplicate when it is not the first in file order for its id;
    of several identical copies of a first row, one counts as the first and
    the rest are duplicates. Other first rows with a NULL after parsing are
    incomplete, and list those columns in table order.

    One pipeline, and no step gathers a hot group in one task: each id's
    first position is a partial aggregation; the join back to it is a
    sort-merge join that adaptive execution splits when one id holds many
    rows (or a broadcast when the positions are small); copies of one landed
    line are collapsed by a partial aggregation, and the rejected copies of
    each line are regenerated in chunks spread over tasks. The only row of an id
    is written if it is complete, so such rows, usually most, leave after the join.
    """
    rows = _with_parsed_id(feed)
    firsts = _first_positions(rows)
    joined = rows.join(firsts, rows[_ID].eqNullSafe(firsts[_ID]), "inner").drop(firsts[_ID])
    all_read = reduce(lambda a, b: a & b, [col.isNotNull() for col in typed_columns(F.col(_ID))])
    joined = joined.where((F.col("_landed") > 1) | ~all_read)
    kept = [*BUSINESS_COLUMNS, BATCH_ID, LINE_NO, RECEIVED_AT]
    # Copies of a landed line are equal in every column, so grouping by all of
    # them collapses exactly the copies, with a plain count as the only measure.
    lines = joined.groupBy(*kept, _ID, "_first").agg(F.count(F.lit(1)).alias("_copies"))
    is_first = (F.col(BATCH_ID) == F.col("_first.batch_id")) & (F.col(LINE_NO) == F.col("_first.line_no"))
    no_columns = F.array().cast("array<string>")
    missing = F.array_compact(
        F.array(*[F.when(col.isNull(), F.lit(name)) for name, col in zip(BUSINESS_COLUMNS, typed_columns(F.col(_ID)))])
    )
    lines = lines.withColumn("_missing", F.when(is_first, missing).otherwise(no_columns)).withColumn(
        "_incomplete", F.size("_missing") > 0
    )
    rejected = F.col("_copies") - is_first.cast("long") + F.col("_incomplete").cast("long")
    expanded = _expand_copies(lines, rejected)
    as_incomplete = F.col("_incomplete") & (F.col("_k") == 1)
    return expanded.select(
        *kept,
        F.when(as_incomplete, F.lit("incomplete")).otherwise(F.lit("duplicate")).alias("reason"),
        F.when(as_incomplete, F.col("_missing")).otherwise(no_columns).alias("missing_columns"),
    )


def feed_reject_reasons(feed: DataFrame) -> DataFrame:
    """Every landed row that cleaning drops, with the reason and missing columns.

    ``missing_columns`` lists, in table order, the business columns that are
    NULL after parsing, for incomplete rows; it is empty for duplicates.
    Rejected rows plus clean rows equal the landed rows.
    """
    return rejected_landed_rows(feed).select(BATCH_ID, LINE_NO, TRANSACTION_ID, "reason", "missing_columns")


def quarantine_rows(feed: DataFrame) -> DataFrame:
    """Rejected landed rows with all their raw columns, for a quarantine table."""
    return rejected_landed_rows(feed)


def batch_load_summary(feed: DataFrame, batches: DataFrame) -> DataFrame:
    """Per landed file: rows received, dropped as duplicates or incomplete, and written.

    Files with no rows appear with zeros. Counts come from two partial
    aggregations per file (all landed rows, and the surviving first rows), so
    no per-row join is needed: duplicates are whatever is left over.
    """
    received = feed.groupBy(BATCH_ID).agg(F.count(F.lit(1)).alias("rows_received"))
    kept = first_typed_rows(feed).groupBy(BATCH_ID).agg(
        F.sum(F.col(IS_COMPLETE).cast("long")).alias("rows_written"),
        F.sum((~F.col(IS_COMPLETE)).cast("long")).alias("incomplete_rows"),
    )
    summary = (
        batches.select(BATCH_ID, "file_name", "source_system")
        .join(received, BATCH_ID, "left")
        .join(kept, BATCH_ID, "left")
    )
    zero = F.lit(0).cast("long")
    rows_received = F.coalesce(F.col("rows_received"), zero)
    rows_written = F.coalesce(F.col("rows_written"), zero)
    incomplete_rows = F.coalesce(F.col("incomplete_rows"), zero)
    return summary.select(
        BATCH_ID,
        "file_name",
        "source_system",
        rows_received.alias("rows_received"),
        (rows_received - rows_written - incomplete_rows).alias("duplicate_rows"),
        incomplete_rows.alias("incomplete_rows"),
        rows_written.alias("rows_written"),
    )


def clean_feed_export(clean: DataFrame) -> DataFrame:
    """Clean transactions rendered as text for the clean CSV file.

    Ids in plain digits, dates as yyyy-MM-dd, premiums as plain decimals.
    """
    return (
        clean.transform(format_dates)
        .withColumn(TRANSACTION_ID, F.col(TRANSACTION_ID).cast("string"))
        .withColumn(PREMIUM_AMOUNT, F.col(PREMIUM_AMOUNT).cast("string"))
        .select(*BUSINESS_COLUMNS)
    )


def domain_drift_report(clean: DataFrame) -> DataFrame:
    """Categorical values outside their expected domain, per column, with row counts.

    Compared exactly, so ``Québec`` and ``''`` are outside.
    """
    long_form = clean.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CATEGORY_COLUMNS])
        ).alias("cell")
    ).select("cell.*")
    outside = reduce(
        lambda a, b: a | b,
        [(F.col("column_name") == c) & ~F.col("value").isin(values) for c, values in DOMAINS.items()],
    )
    return (
        long_form.where(outside)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def late_arrivals_by_month(clean_with_arrival: DataFrame) -> DataFrame:
    """Per transaction month: clean rows, and those that landed after the month ended.

    Input is clean transactions with the ``received_at`` of their landed row.
    A row is late when it arrived on or after the first day of the next month,
    midnight, taken in ``received_at``'s own type so that a zone-less arrival
    time is not shifted by the session time zone.
    """
    month_start = F.trunc(TRANSACTION_DATE, "month")
    arrival_type = clean_with_arrival.schema[RECEIVED_AT].dataType
    next_month = F.add_months(month_start, 1).cast(arrival_type)
    late = F.col(RECEIVED_AT) >= next_month
    return (
        clean_with_arrival.groupBy(
            F.year(TRANSACTION_DATE).cast("long").alias("year"),
            F.month(TRANSACTION_DATE).cast("long").alias("month"),
        )
        .agg(
            F.count(F.lit(1)).alias("clean_rows"),
            F.sum(late.cast("long")).alias("late_rows"),
            F.sum(F.when(late, F.col(PREMIUM_AMOUNT)).otherwise(F.lit(0).cast("decimal(18,2)"))).alias(
                "late_premium"
            ),
        )
        .select("year", "month", "clean_rows", "late_rows", F.col("late_premium").cast("decimal(28,2)"))
    )


def source_system_load_quality(summary: DataFrame) -> DataFrame:
    """Per sending system: files, landed rows, duplicates, incomplete rows, rows written, share rejected.

    Input is ``batch_load_summary``'s output, one row per file, so this is a
    small aggregation over files rather than over rows.
    """
    grouped = summary.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("rows_received").alias("rows_received"),
        F.sum("duplicate_rows").alias("duplicate_rows"),
        F.sum("incomplete_rows").alias("incomplete_rows"),
        F.sum("rows_written").alias("rows_written"),
    )
    return grouped.select(
        "source_system",
        "files",
        "rows_received",
        "duplicate_rows",
        "incomplete_rows",
        "rows_written",
        count_share_half_up(F.col("duplicate_rows") + F.col("incomplete_rows"), F.col("rows_received")).alias(
            "rejected_percent"
        ),
    ).orderBy(F.col("rejected_percent").desc_nulls_last(), F.col("source_system").asc_nulls_last())


def resend_overlap_report(feed: DataFrame, batches: DataFrame) -> DataFrame:
    """Per resent file: how its lines compare with the original file's lines.

    ``identical_lines`` repeat the original line (same ``line_no``, same ten
    business values, NULLs equal), ``changed_lines`` share a line number but
    not the content, ``new_lines`` have no such line in the original, and
    ``missing_lines`` are original lines the resend lacks. ``rows_received``
    counts the resend's landed rows, copies included. Lines are compared
    after collapsing identical landed copies. Only the resent files and their
    originals are grouped. The comparison itself is a join on (file, line),
    which spreads evenly however large one file is.
    """
    pairs = batches.where(F.col("resend_of").isNotNull()).select(
        F.col(BATCH_ID).alias("_resend"), F.col("resend_of").alias("_original")
    )
    # Copies of a landed line are equal in every column: grouping by all of
    # them collapses the copies with a plain count.
    involved = pairs.select(F.explode(F.array("_resend", "_original")).alias(BATCH_ID)).distinct()
    lines = feed.join(involved, BATCH_ID, "left_semi")
    lines = lines.groupBy(BATCH_ID, LINE_NO, *BUSINESS_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    resent = lines.join(pairs, lines[BATCH_ID] == pairs["_resend"]).select(
        "_resend", LINE_NO, "_copies", *[F.col(c).alias(f"r_{c}") for c in BUSINESS_COLUMNS]
    )
    original = lines.join(pairs, lines[BATCH_ID] == pairs["_original"]).select(
        F.col("_resend").alias("_o_resend"),
        F.col(LINE_NO).alias("_o_line"),
        *[F.col(c).alias(f"o_{c}") for c in BUSINESS_COLUMNS],
    )
    both = resent.join(
        original,
        (resent["_resend"] == original["_o_resend"]) & (resent[LINE_NO] == original["_o_line"]),
        "full_outer",
    )
    same = reduce(lambda a, b: a & b, [F.col(f"r_{c}").eqNullSafe(F.col(f"o_{c}")) for c in BUSINESS_COLUMNS])
    in_resend, in_original = F.col(LINE_NO).isNotNull(), F.col("_o_line").isNotNull()
    per_file = both.groupBy(F.coalesce("_resend", "_o_resend").alias("_file")).agg(
        F.sum("_copies").alias("rows_received"),
        F.sum((in_resend & in_original & same).cast("long")).alias("identical_lines"),
        F.sum((in_resend & in_original & ~same).cast("long")).alias("changed_lines"),
        F.sum((in_resend & ~in_original).cast("long")).alias("new_lines"),
        F.sum((~in_resend & in_original).cast("long")).alias("missing_lines"),
    )
    files = batches.where(F.col("resend_of").isNotNull()).select(BATCH_ID, "resend_of", "file_name", "source_system")
    report = files.join(per_file, files[BATCH_ID] == per_file["_file"], "left")
    zero = F.lit(0).cast("long")
    return report.select(
        BATCH_ID,
        "resend_of",
        "file_name",
        "source_system",
        *[
            F.coalesce(F.col(c), zero).cast("long").alias(c)
            for c in ["rows_received", "identical_lines", "changed_lines", "new_lines", "missing_lines"]
        ],
    )


def clean_premium_by_source_system_month(clean_with_file: DataFrame, batches: DataFrame) -> DataFrame:
    """Clean rows and premium per sending system and transaction month.

    Input is clean transactions with the ``batch_id`` of the landed row they
    came from. The aggregation is partial on every map task.
    """
    files = batches.select(F.col(BATCH_ID).alias("_file"), "source_system")
    with_source = clean_with_file.join(files, F.col(BATCH_ID) == F.col("_file"), "left")
    return (
        with_source.groupBy(
            "source_system",
            F.year(TRANSACTION_DATE).cast("long").alias("year"),
            F.month(TRANSACTION_DATE).cast("long").alias("month"),
        )
        .agg(
            F.count(F.lit(1)).alias("clean_rows"),
            F.sum(PREMIUM_AMOUNT).cast("decimal(28,2)").alias("clean_premium"),
        )
        .orderBy(F.col("source_system").asc_nulls_last(), "year", "month")
    )
