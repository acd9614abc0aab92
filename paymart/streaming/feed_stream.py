"""Clean premium rows continuously as landed files arrive.

The stream reads the landing folder with Spark's file source, which takes
files oldest first, so files are processed in delivery order. Each
micro-batch is loaded into a ``FeedLedger`` under the micro-batch's epoch
id: rows whose transaction id any earlier micro-batch saw are dropped (ids
are never forgotten, even when their first row was incomplete), the rest
are cleaned by the usual rules and appended as the epoch's partition of the
clean table. Emitted rows are never retracted.

Restarts are exact. The stream's checkpoint replays an epoch that did not
finish with the same files; the epoch's partitions are overwritten rather
than appended, and an epoch the ledger already committed is skipped, so no
row is lost or written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paymart.plans.ledger import FeedLedger
from paymart.schema import BATCH_ID, BUSINESS_COLUMNS, LINE_NO, RECEIVED_AT

# Landed feed rows: the ten business columns as text and the landed position.
FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in BUSINESS_COLUMNS]
    + [
        T.StructField(BATCH_ID, T.LongType()),
        T.StructField(LINE_NO, T.LongType()),
        T.StructField(RECEIVED_AT, T.TimestampType()),
    ]
)


def _load_epoch(ledger: FeedLedger):
    def load(batch: DataFrame, epoch_id: int) -> None:
        already = ledger.commits().where(F.col("load_id") == epoch_id).limit(1).count()
        if already:
            return
        ledger.load(batch, batch.select(BATCH_ID).distinct(), load_id=epoch_id)

    return load


def start_feed_cleaning_stream(
    spark: SparkSession,
    landing_dir: str,
    ledger_path: str,
    checkpoint_location: str,
    files_per_trigger: int = 1,
    run_once: bool = True,
    follow: Callable[[FeedLedger, DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start the cleaning stream; returns the running query.

    ``run_once`` processes every file already landed, in as many
    micro-batches as ``files_per_trigger`` requires, and then stops;
    otherwise the stream keeps watching the folder. Clean rows accumulate in
    ``FeedLedger(spark, ledger_path).clean()``. ``follow`` keeps further tables in
    the same ledger, such as ``arrears.follow_arrears``.
    """
    ledger = FeedLedger(spark, ledger_path, follow)
    stream = (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )
    writer = (
        stream.writeStream.foreachBatch(_load_epoch(ledger))
        .option("checkpointLocation", checkpoint_location)
        .queryName("premium_feed_cleaning")
    )
    writer = writer.trigger(availableNow=True) if run_once else writer.trigger(processingTime="30 seconds")
    return writer.start()
