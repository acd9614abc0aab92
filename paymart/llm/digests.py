"""Digests by which results of any size can be compared."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def joined_sha256(lines: DataFrame, key: str, order: str | Column, line: Column) -> DataFrame:
    """Per ``key`` the SHA-256 (lower-case hex) of its lines in order, joined by line feeds, as ``sha256``.

    Lines are read as a stream, so the joined text may be of any size.
    """
    rows = lines.select(F.col(key).alias("key"), F.col(order).alias("place"), line.alias("line"))
    rows = rows.repartition("key").sortWithinPartitions("key", "place").select("key", F.encode("line", "UTF-8").alias("line"))

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            done = []
            for new, line in zip(batch.column("key").to_pylist(), batch.column("line").to_pylist()):
                if digest is None or new != key:
                    done += [(key, digest.hexdigest())] if digest else []
                    key, digest = new, hashlib.sha256(line)
                else:
                    digest.update(b"\n" + line)
            yield found(done)
        yield found([(key, digest.hexdigest())] if digest else [])

    def found(pairs: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"key": k, "sha256": d} for k, d in pairs], schema=kinds)

    kinds = pa.schema([("key", _arrow_type(rows)), ("sha256", pa.string())])
    result = rows.mapInArrow(digests, f"key {rows.schema['key'].dataType.simpleString()}, sha256 string")
    return result.withColumnRenamed("key", key)


def _arrow_type(rows: DataFrame) -> pa.DataType:
    return rows.limit(0).toArrow().schema.field("key").type
