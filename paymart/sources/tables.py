"""Parquet tables in a data folder, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED = "premium_feed"
STAGING = "premium_staging"
BATCHES = "feed_batches"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; filters and column choices reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed raw premium rows, all business columns as text."""
    return read_table(spark, data_dir, FEED)


def read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed staging transactions."""
    return read_table(spark, data_dir, STAGING)


def read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed file."""
    return read_table(spark, data_dir, BATCHES)
