"""Small derived tables that several steps of a job read."""

from __future__ import annotations

from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the session's shared work folder and read it back.

    Used for small derived tables that are both counted and joined, so they
    are computed once, and a lost executor rereads them instead of
    recomputing their lineage.
    """
    from uuid import uuid4

    from paymart.session import work_path

    path = work_path(df.sparkSession, "materialized", uuid4().hex)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
