"""Builders of small input tables for the tests, and a DuckDB view helper."""

from __future__ import annotations

import datetime as dt

import duckdb
from pyspark.sql import SparkSession

from paymart.schema import BUSINESS_COLUMNS, TRANSACTION_SCHEMA
from paymart.streaming import FEED_SCHEMA


def duck_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the three input tables as views."""
    con = duckdb.connect()
    for table in ["premium_feed", "premium_staging", "feed_batches"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return con


_BASE = {
    "transaction_id": "1",
    "customer_id": "C1",
    "policy_id": "P1",
    "transaction_date": "2025-03-04T00:00:00.000000000",
    "product_type": "Life",
    "policy_status": "Active",
    "premium_amount": "100.00",
    "province": "Ontario",
    "payment_frequency": "Monthly",
    "payment_status": "Paid",
}


def feed_rows(spark: SparkSession, rows: list[dict], partitions: int = 1):
    """Landed feed rows from partial dicts; unset business columns take valid values.

    ``batch_id`` defaults to 1 and ``line_no`` to the row's position.
    """
    records = []
    for i, r in enumerate(rows, start=1):
        full = {**_BASE, **r}
        batch = full.get("batch_id", 1)
        records.append(
            tuple(full[c] for c in BUSINESS_COLUMNS)
            + (batch, full.get("line_no", i), full.get("received_at", dt.datetime(2025, 3, 10, 12, 0, 0)))
        )
    return spark.createDataFrame(records, FEED_SCHEMA).repartition(partitions)


_STAGING_BASE = {
    "transaction_id": 1,
    "customer_id": "C1",
    "policy_id": "P1",
    "transaction_date": dt.date(2025, 3, 4),
    "product_type": "Life",
    "policy_status": "Active",
    "premium_amount": None,
    "province": "Ontario",
    "payment_frequency": "Monthly",
    "payment_status": "Paid",
}


def staging_rows(spark: SparkSession, rows: list[dict]):
    """Typed staging rows from partial dicts; premiums are given as strings or Decimals."""
    from decimal import Decimal

    records = []
    for r in rows:
        full = {**_STAGING_BASE, "premium_amount": Decimal("100.00"), **r}
        amount = full["premium_amount"]
        full["premium_amount"] = Decimal(amount) if isinstance(amount, str) else amount
        records.append(tuple(full[c] for c in BUSINESS_COLUMNS))
    return spark.createDataFrame(records, TRANSACTION_SCHEMA)


def land_batches(feed, landing_dir: str, batch_ids: list[int], start_time: float) -> None:
    """Write each listed batch's rows as its own file, stamped in batch order from ``start_time``."""
    import glob
    import os

    from pyspark.sql import functions as F

    for i, batch_id in enumerate(batch_ids):
        folder = os.path.join(landing_dir, f"batch_id={batch_id}")
        feed.where(F.col("batch_id") == batch_id).drop("batch_id").coalesce(1).write.mode("overwrite").parquet(folder)
        for path in glob.glob(os.path.join(folder, "*.parquet")):
            os.utime(path, (start_time + 10 * i, start_time + 10 * i))
