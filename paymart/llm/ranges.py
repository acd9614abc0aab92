"""Consecutive ranges of rows in key order that do not depend on how the cluster deals rows out."""

from __future__ import annotations

from bisect import bisect_right

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 16_384
_PER_RANGE = 16
_SCALE = 1 << 30


def with_ranges(rows: DataFrame, key: str, size: Column, target: int) -> tuple[DataFrame, int]:
    """Add ``range``: the number of the key range a row is in, each with about ``target`` of the summed ``size``.

    Returns the rows and the number of ranges. Bounds come from a sample of keys chosen by their
    hash, about ``_PER_RANGE`` for each range, so equal rows always have equal
    ranges. There are at most ``MAX_RANGES``, which grow beyond ``target`` instead, so the
    sample has a bound however many rows there are. Rows of one key stay together; null keys come first.
    """
    total, count = rows.agg(F.sum(size), F.count("*")).first()
    ranges = min(MAX_RANGES, max(1, -(-int(total or 0) // target)))
    if ranges == 1:
        return rows.withColumn("range", F.lit(0)), 1
    chosen = F.pmod(F.xxhash64(key, F.lit("range")), F.lit(_SCALE)) < int(_SCALE * min(1, _PER_RANGE * ranges / count))
    keys = sorted(r[0] for r in rows.filter(chosen & F.col(key).isNotNull()).select(key).distinct().collect())
    bounds = sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)} if keys else set())

    @F.pandas_udf("int")
    def place(values: pd.Series) -> pd.Series:
        return pd.Series([0 if pd.isna(v) else bisect_right(bounds, v) for v in values], dtype="int32")

    return rows.withColumn("range", place(key)), len(bounds) + 1
