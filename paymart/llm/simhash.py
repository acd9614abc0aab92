"""Near-duplicate documents by SimHash fingerprints, linked through pigeonring filtering.

A 64-bit fingerprint is seen as a ring of segments. If two fingerprints differ in
at most d bits, then from some segment on, the differences summed over one, two,
three, ... consecutive segments all stay within their share of d. Such a chain
leaves some of its segments without any difference, in one of few patterns. The
values of those segments are the join keys; the chain's budgets then prune the
candidates before the full distance is counted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.components import connected_components
from paymart.llm.storage import stored
from paymart.llm.text_arrays import slices, word_pieces

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
SEGMENTS = 8
CHAIN = 5
BLOCK_ROWS = 2000


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit number; 0 without words.

    Words are runs of characters other than white space of ASCII, with A-Z in
    lower case. Each shingle counts as often as it occurs.
    """
    bits, count, last = np.zeros(64, np.int64), 0, []
    for words in word_pieces(text or b""):
        words = last + words
        if len(words) >= shingle_words:
            bits, count = bits + _set_bits(words, shingle_words), count + len(words) - shingle_words + 1
        last = words[len(words) - shingle_words + 1 :] if len(words) >= shingle_words else words
    if not count and last:
        bits, count = _set_bits(last, len(last)), 1
    return int(np.packbits(2 * bits > count).view(">i8")[0])


def _set_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    """How many shingles have each bit of their hash set."""
    joined, count = b" ".join(words).lower(), len(words) - shingle_words + 1
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[: count - 1] + 1]).tolist()
    digest = xxhash.xxh64_intdigest
    stops = ends[-count:].tolist()
    hashes = np.fromiter((digest(joined[i:j], SEED) for i, j in zip(starts, stops)), np.uint64, count)
    return np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(count, 64).sum(0, dtype=np.int64)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Columns ``id`` and ``print`` (signed 64-bit) for every row."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else None, shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.int64())], names=["id", "print"])

    return rows.mapInArrow(hashed, f"id {rows.schema['id'].dataType.simpleString()}, print long")


def equal_segments(max_bits: int, segments: int = SEGMENTS, chain: int = CHAIN) -> list[tuple[int, ...]]:
    """Which segments of a chain must be equal: one pattern for each largest set that may differ."""
    allowed = [
        set(some)
        for size in range(chain)
        for some in combinations(range(chain), size)
        if all(sum(s < length for s in some) <= length * max_bits // segments for length in range(1, chain + 1))
    ]
    largest = [some for some in allowed if not any(some < other for other in allowed)]
    return [tuple(sorted(set(range(chain)) - some)) for some in largest]


def _links_in_groups(group: np.ndarray, start: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Link close fingerprints inside sorted groups; returns as few links as join the same fingerprints."""
    edge = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    end = np.repeat(np.append(edge[1:], len(group)), np.diff(np.append(edge, len(group))))
    budgets = np.arange(1, SEGMENTS + 1) * max_bits // SEGMENTS
    here, one, two = np.arange(len(group)), [], []
    for gap in range(1, int((end - here).max(initial=1))):
        here = here[here + gap < end[here]]
        change = (prints[here] ^ prints[here + gap]).view(np.uint8).reshape(-1, 8)
        change = np.bitwise_count(change)
        ring = (start[here, None] + np.arange(SEGMENTS)) % SEGMENTS
        spent = np.cumsum(np.take_along_axis(change, ring, 1), axis=1, dtype=np.int64)
        close = here[(spent <= budgets).all(1)]
        one.append(close)
        two.append(close + gap)
    if not one or not sum(map(len, one)):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    one, two = np.concatenate(one), np.concatenate(two)
    root = np.arange(len(group))
    while True:
        least = root.copy()
        np.minimum.at(least, one, root[two])
        np.minimum.at(least, two, root[one])
        least = least[least]
        if (least == root).all():
            moved = np.flatnonzero(root != np.arange(len(group)))
            return prints[moved], prints[root[moved]]
        root = least


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``a``-``b`` that connect distinct fingerprints exactly as all pairs within ``max_bits`` would.

    Fingerprints meet in a task when they agree in the segments of a pattern.
    Groups over ``block_rows`` are dealt out as pairs of blocks, so that every
    pair still meets while no task holds a whole large group. Where many
    fingerprints of a group are close, a spanning set of links stands for all.
    """
    patterns = [(i, p) for i in range(SEGMENTS) for p in equal_segments(max_bits)]
    part = lambda s: F.shiftrightunsigned("print", 8 * (s % SEGMENTS)).bitwiseAND(255)
    keys = [
        F.struct(
            F.lit(i).cast("tinyint").alias("start"),
            sum((F.shiftleft(part(i + s), 8 * k) for k, s in enumerate(p)), F.lit(n).cast("long") * (1 << 40)).alias("key"),
        )
        for n, (i, p) in enumerate(patterns)
    ]
    spread = prints.select("print", F.explode(F.array(*keys)).alias("k")).select("print", "k.start", "k.key")
    large = spread.groupBy("key").count().filter(F.col("count") > block_rows)
    large = large.select("key", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks"))
    spread = spread.join(large, "key", "left")
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    meets = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.least(other, own) * F.col("blocks") + F.greatest(other, own)
    )
    spread = spread.select("print", "start", "key", F.explode(F.coalesce(meets, F.array(F.lit(0)))).alias("block"))
    spread = spread.repartition("key", "block").sortWithinPartitions("key", "block", "print")

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((0, 4), np.int64)
        for batch in batches:
            rows = np.column_stack([batch.column(name).to_numpy() for name in ("key", "block", "start", "print")])
            rows = np.concatenate([rest, rows])
            other = np.flatnonzero((rows[:, :2] != rows[-1:, :2]).any(1))
            whole = other[-1] + 1 if len(other) else 0
            yield linked(rows[:whole])
            rest = rows[whole:]
        yield linked(rest)

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        group = np.cumsum((rows[1:, :2] != rows[:-1, :2]).any(1)) if len(rows) else rows[:, 0]
        group = np.append(0, group) if len(rows) else group
        one, two = _links_in_groups(group, rows[:, 2], np.ascontiguousarray(rows[:, 3]), max_bits)
        return pa.RecordBatch.from_arrays([pa.array(one), pa.array(two)], names=["a", "b"])

    return spread.mapInArrow(link, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others, by at most ``max_bits`` bits.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id in the group. Null and empty texts share
    the fingerprint zero, which is linked like any other. Only the id and text
    columns are read. Documents of equal fingerprint are joined to their
    fingerprint's group, not to each other.
    """
    found = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(found.groupBy("print").agg(F.min("id").alias("least")), "distinct-fingerprints")
    linked = connected_components(close_fingerprints(distinct, max_bits))
    groups = distinct.join(linked, distinct["print"] == linked["node"], "left")
    groups = groups.select("print", "least", F.coalesce("root", "print").alias("root"))
    lowest = groups.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = groups.join(lowest, "root").select("print", "component_id")
    return found.join(groups, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
