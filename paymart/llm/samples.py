"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 24


def crc_fold(key: str, folds: int):
    """The crc32 of the key written as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def labelled_sample(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of the key.

    All rows are taken of labels that have fewer. Rows without a label are left
    out. The same rows give the same sample.
    """
    rows = rows.filter(F.col(label).isNotNull() & F.col(key).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    shares = [F.lit(x) for k, n in sorted(counts.items()) for x in (k, int(_SCALE * min(1, per_label / n)))]
    return rows.filter(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(_SCALE)) < F.create_map(*shares)[F.col(label)])
