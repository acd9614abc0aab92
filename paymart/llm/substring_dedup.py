"""Remove byte strings that occur more than once anywhere in a corpus.

Every string of ``LENGTH`` bytes is sent to the place of its anchor: among its
parts of ``PART`` bytes, the one with the least hash. Equal strings have equal anchors, and
neighbouring strings mostly share theirs, so a text falls into overlapping
stretches with one anchor each. Stretches whose anchor occurs once repeat nothing.
Of the others, equal ones are counted and kept once. The different stretches of an
anchor are sorted by all their suffixes, by induction; common prefixes of neighbours in that
order tell which strings occur again. The repeated spans of every stretch go back
to all texts that hold it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.induced_sort import sorted_suffixes
from paymart.llm.storage import stored
from paymart.llm.text_arrays import slices, span_hashes, text_bytes, text_parts, window_hashes

LENGTH = 200
PART = 64
SORT_BYTES = 2 << 20
RESULT = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"
_PLACE_BITS = np.uint64(26)


def stretches(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH, part: int = PART) -> tuple[np.ndarray, ...]:
    """Cut texts into stretches whose strings of ``length`` bytes share an anchor: text, start, end, anchor's hash."""
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    hashes = window_hashes(data, part)
    least = (hashes >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    width, span = length - part + 1, 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if width > span:
        least = np.minimum(least[: span - width], least[width - span :])
    anchor = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    inside = np.zeros(len(data) + 1, np.int64)
    size = np.diff(offsets)
    np.add.at(inside, offsets[:-1][size >= length], 1)
    np.add.at(inside, offsets[1:][size >= length] - length + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside[: len(anchor)]) > 0)
    text = np.searchsorted(offsets, starts, side="right") - 1
    new = np.flatnonzero(np.concatenate([[True], (anchor[starts[1:]] != anchor[starts[:-1]]) | (text[1:] != text[:-1])])[: len(starts)])
    last = np.append(new[1:], len(starts))[: len(new)] - 1
    return text[new], starts[new], starts[last] + length, hashes[anchor[starts[new]]].view(np.int64)


def repeated_starts(data: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Where strings of ``length`` bytes start that also start elsewhere.

    ``data`` holds texts end to end, each closed by a byte at one of ``ends``. A string occurs again if its
    suffix shares that much with a neighbour in the order of all suffixes.
    """
    order, shared = sorted_suffixes(data, ends, length)
    same = np.flatnonzero(shared >= length)
    starts = np.unique(np.concatenate([order[same - 1], order[same]]))
    starts = starts[starts < len(data)]
    return starts[starts + length <= ends[np.searchsorted(ends, starts)]]


def _repeated_spans(strings: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of each string covered by strings of ``length`` bytes that occur again: string, start, end."""
    size = np.fromiter(map(len, strings), np.int64, len(strings))
    ends = np.cumsum(size + 1) - 1
    starts = repeated_starts(np.frombuffer(b"\0".join([*strings, b""]), np.uint8), ends, length)
    string = np.searchsorted(ends, starts)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(starts) > length) | (np.diff(string) > 0)])[: len(starts)])
    last = np.append(new[1:], len(starts))[: len(new)] - 1
    before = (ends - size)[string[new]]
    return string[new], starts[new] - before, starts[last] + length - before


def remove_repeated_strings(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, part: int = PART
) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that starts anywhere else too.

    Strings are judged on the input and never cross texts. Returns one row per
    id: the id, ``n_bytes`` of the text in UTF-8, ``n_removed``, ``n_spans`` of
    neighbouring removed bytes, and ``kept_sha256`` of the bytes left, joined. Null is an empty text.
    Ids must tell rows apart. Only the id and text columns are read. Long texts are searched in overlapping parts.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = ((batch, *some) for batch in slices(batches, "text") for some in text_parts(batch.column("text"), length - 1))
        for batch, texts, shift in parts:
            data, offsets = text_bytes(texts)
            text, start, end, anchor = stretches(data, offsets, length, part)
            whole = span_hashes(data, start, end).view(np.int64) if len(text) else text
            place = (start - offsets[text] + shift).astype(np.int64) if len(text) else start
            columns = [batch.column("id").take(pa.array(text)), pa.array(place), pa.array(end - start), pa.array(anchor), pa.array(whole)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "start", "size", "anchor", "whole"])

    pieces = stored(rows.mapInArrow(cut, f"id {kind}, start long, size long, anchor long, whole long"), "stretches")
    different = pieces.groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.min(F.struct("id", "start", "size")).alias("first"))
    repeated = pieces.groupBy("anchor").agg(F.count("*").alias("m")).filter("m > 1").select("anchor")
    different = stored(different.join(repeated, "anchor"), "different-stretches")
    lone = different.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1").select("anchor")
    wanted = different.join(lone, "anchor").select(F.col("first.id").alias("id"), F.struct("first.start", "first.size", "anchor", "whole").alias("at"))
    wanted = wanted.groupBy("id").agg(F.collect_list("at").alias("at"))
    texts = rows.join(wanted, "id").select(F.explode("at").alias("at"), "text").select(
        "at.anchor", "at.whole", F.substring(F.col("text"), F.col("at.start").cast("int") + 1, F.col("at.size").cast("int")).alias("string")
    )
    ordered = texts.repartition("anchor").sortWithinPartitions("anchor", "whole")

    def sort(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[int, int, bytes]] = []
        held = 0
        for batch in batches:
            for row in zip(batch.column("anchor").to_pylist(), batch.column("whole").to_pylist(), batch.column("string").to_pylist()):
                if held > SORT_BYTES and row[0] != waiting[-1][0]:
                    yield found(waiting)
                    waiting, held = [], 0
                waiting.append(row)
                held += len(row[2])
        if waiting:
            yield found(waiting)

    def found(waiting: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        anchor, whole, strings = zip(*waiting)
        anchor, whole = np.array(anchor), np.array(whole)
        string, start, end = _repeated_spans(list(strings), length)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (anchor[string], whole[string], start, end)], names=["anchor", "whole", "from", "to"])

    partial = ordered.mapInArrow(sort, "anchor long, whole long, from long, to long")
    several = different.filter("n > 1").select("anchor", "whole", F.lit(0).cast("long").alias("from"), F.col("first.size").alias("to"))
    spans = stored(partial.union(several), "repeated-spans")
    hits = pieces.join(spans, ["anchor", "whole"]).select("id", F.struct((F.col("start") + F.col("from")).alias("a"), (F.col("start") + F.col("to")).alias("b")).alias("span"))
    hits = hits.groupBy("id").agg(F.sort_array(F.collect_list("span")).alias("spans"))

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            results = []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
                text, last, runs, left, digest = memoryview(text.as_buffer()), 0, 0, 0, hashlib.sha256()
                for span in [*(spans or ()), {"a": len(text), "b": None}]:
                    if span["a"] > last or not runs:
                        digest.update(text[last : span["a"]])
                        left += max(0, span["a"] - last)
                        runs += span["b"] is not None
                    last = max(last, span["b"] or 0)
                results.append((len(text), len(text) - left, runs, digest.hexdigest()))
            columns = [pa.array(c, k) for c, k in zip(zip(*results), (pa.int64(), pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], names=["id", *(f.split()[0] for f in RESULT.split(", "))])

    return rows.join(hits, "id", "left").mapInArrow(remove, f"id {kind}, {RESULT}").withColumnRenamed("id", id_col)
