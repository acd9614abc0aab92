"""Tables and files in the session's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from paymart.session import work_path


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder, below the shared working folder, that nothing has used yet."""
    return work_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that later steps and lost executors start from files."""
    path = new_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


#: Splits of input files that depend on the files alone, not on how many cores the cluster has at the moment.
_SPLITS = {
    "spark.sql.files.minPartitionNum": "24",
    "spark.sql.files.maxPartitionBytes": str(128 << 20),
    "spark.sql.files.openCostInBytes": str(4 << 20),
}


@contextmanager
def fixed_splits(spark: SparkSession) -> Iterator[None]:
    """Tables whose reading starts inside this block are split into the same partitions every time, on any cluster."""
    before = {name: spark.conf.get(name, None) for name in _SPLITS}
    try:
        for name, value in _SPLITS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path inside it; works in any process that sees the storage.

    Spark's names for object storage (``s3a``, ``s3n``) are understood. Keys, region and
    endpoint then come from the usual environment variables of every process.
    """
    scheme, colon, rest = path.partition(":")
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    if colon and rest.startswith("/"):
        path = f"{scheme}:{rest}" if rest.startswith("//") else f"{scheme}://{rest}"
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


class CommittedFile:
    """A file that appears under its name only once it is complete.

    It is written under a temporary name that no other attempt uses. Attempts
    at the same file must write the same bytes; whichever ends last leaves them.
    """

    def __init__(self, folder: str, name: str):
        self.files, base = opened(folder)
        self.files.create_dir(base)
        self.final, self.temporary = f"{base}/{name}", f"{base}/_temporary-{uuid.uuid4().hex}-{name}"
        self.stream = self.files.open_output_stream(self.temporary, compression=None)
        self.size = 0

    def write(self, data: bytes) -> None:
        self.stream.write(data)
        self.size += len(data)

    def commit(self) -> None:
        self.stream.close()
        self.files.move(self.temporary, self.final)
