"""Land a feed table as files in delivery order and clean it as a stream."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.plans.ledger import FeedLedger
from paymart.schema import BATCH_ID
from paymart.session import work_path
from paymart.sources.tables import read_feed
from paymart.streaming.arrears import arrears_alerts, follow_arrears
from paymart.streaming.feed_stream import start_feed_cleaning_stream

DELIVERIES = 4
ALL_FILES = 1_000_000


def stream_deliveries(
    feed: DataFrame, root: str, deliveries: int = DELIVERIES, follow: Callable[[FeedLedger, DataFrame, int], None] | None = None
) -> FeedLedger:
    """Deliver ``feed`` in parts of consecutive ``batch_id`` order and stream-clean each as it lands.

    Each part is one Spark write to the landing folder. The stream then takes
    all new files as one micro-batch, inside which file and line order decide,
    and stops; the next part continues from its checkpoint. Returns the ledger with the
    clean rows and the tables that ``follow`` keeps.
    """
    spark = feed.sparkSession
    cuts = feed.select(BATCH_ID).distinct().approxQuantile(BATCH_ID, [i / deliveries for i in range(1, deliveries)], 0.0)
    part = sum((F.when(F.col(BATCH_ID) > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    for number in range(deliveries):
        feed.where(part == number).write.mode("append").parquet(f"{root}/landing")
        start_feed_cleaning_stream(
            spark, f"{root}/landing", f"{root}/ledger", f"{root}/checkpoint", files_per_trigger=ALL_FILES, follow=follow
        ).awaitTermination()
    return FeedLedger(spark, f"{root}/ledger")


def streaming_feed_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landed feed as a stream of deliveries."""
    return stream_deliveries(read_feed(spark, data_dir), work_path(spark, "streaming_feed_clean", uuid4().hex)).clean()


def streaming_arrears_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed feed and return the alerts raised by third overdue premiums in a row."""
    root = work_path(spark, "streaming_arrears_alerts", uuid4().hex)
    return arrears_alerts(stream_deliveries(read_feed(spark, data_dir), root, follow=follow_arrears))
