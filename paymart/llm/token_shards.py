"""Write a corpus as token ids in training order, in shards of fixed-size records.

Documents are tokenized, each ended by an end token, and packed into sequences
of equal length. A keyed Feistel permutation gives sequence number i its slot in
the training order; numbers that fall outside the range are permuted again until
they fall inside. Ranges of slots become shards. Every record has the same size, so
slot s is found by arithmetic and reading can resume anywhere.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.storage import CommittedFile, fixed_splits, new_folder, opened
from paymart.llm.text_arrays import Words, mixed, ordered_span_hashes, slices, words

SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 16_384
KEY = 20_240_501
ROUNDS = 6
PACK_BYTES = 8 << 20
#: How text is cut before byte pairs are merged: contractions, words, numbers, marks and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
INDEX = "slot long, shard int, n_tokens int, doc_ids array<long>, doc_tokens array<int>"


def training_slots(numbers: np.ndarray, total: int, key: int = KEY) -> np.ndarray:
    """A permutation of 0 to ``total - 1``, fixed by ``key``, at the given numbers."""
    half = np.uint64(max(1, -(-int(total - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mixed(np.arange(ROUNDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key))
    slots, outside = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(outside):
        left, right = slots[outside] >> half, slots[outside] & mask
        for each in keys:
            left, right = right, left ^ (mixed(right ^ each) & mask)
        slots[outside] = (left << half) | right
        outside = outside[slots[outside] >= total]
    return slots.astype(np.int64)


class Tokenizer:
    """Byte-pair encoding of many texts at once; every distinct word is encoded once.

    A piece is a word with the white space before it, or the white space at the
    end of a text. Merges never cross pieces, so most distinct pieces are
    encoded in one go, set apart by line breaks, and cut by their lengths.
    """

    def __init__(self, ranks: bytes):
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.end = len(merges)
        self.width = np.uint16 if self.end < 1 << 16 else np.uint32
        self.length = np.zeros(self.end + 1, np.int64)
        self.length[list(merges.values())] = list(map(len, merges))
        self.coder = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})

    def _pieces(self, found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text of every piece, in order; every text ends with a piece that may be empty."""
        place = np.arange(len(found.text)) + found.text
        size = len(found.text) + len(found.offsets) - 1
        text, ends = np.zeros(size, np.int64), np.zeros(size, np.int64)
        text[place], ends[place] = found.text, found.ends
        last = found.first[1:] + np.arange(len(found.offsets) - 1)
        text[last], ends[last] = np.arange(len(last)), found.offsets[1:]
        return np.maximum(np.append(0, ends[:-1])[:size], found.offsets[text]), ends, text

    def _encoded(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of distinct pieces, how many each has, and which depend on what follows them."""
        raw = data.tobytes()
        blank = np.isin(np.append(data, np.zeros(2, np.uint8)), [9, 10, 11, 12, 13, 32])
        final = data[np.maximum(ends - 1, 0)] if len(data) else np.zeros(len(ends), np.uint8)
        alone = (blank[starts] & blank[starts + 1]) | blank[np.maximum(ends - 1, 0)] | (starts == ends)
        open_end = np.zeros(len(starts), bool)
        for i in np.flatnonzero((final >= 0x80) | ((final >= 0x1C) & (final < 0x20))):
            open_end[i] = raw[max(starts[i], ends[i] - 4) : ends[i]].decode(errors="ignore")[-1:].isspace()
        alone |= open_end
        joined = np.flatnonzero(~alone)
        text = b"\n".join([b"", *[raw[a:b] for a, b in zip(starts[joined].tolist(), ends[joined].tolist())]])
        ids = self.coder.encode_to_numpy(text.decode(), disallowed_special=()).astype(np.int64)
        stops = np.searchsorted(np.cumsum(self.length[ids]), np.cumsum(ends[joined] - starts[joined] + 1)) + 1
        count = np.zeros(len(starts), np.int64)
        count[joined] = np.diff(stops, prepend=0) - 1
        ids = np.delete(ids, np.append(0, stops[:-1])[: len(joined)])
        rest = [self.coder.encode_ordinary(raw[starts[i] : ends[i]].decode()) for i in np.flatnonzero(alone)]
        count[alone] = list(map(len, rest))
        first = np.zeros(len(starts), np.int64)
        order = np.concatenate([joined, np.flatnonzero(alone)])
        first[order] = np.cumsum(count[order]) - count[order]
        return np.concatenate([ids, *[np.array(r, np.int64) for r in rest]]).astype(self.width), np.stack([first, count]), open_end

    def __call__(self, texts: pa.Array, ids: bool = True) -> tuple[np.ndarray | None, np.ndarray]:
        """Token ids of all texts with an end token after each, and the offset of every text; ids only if asked for."""
        found = words(texts)
        data, (starts, ends, text) = found.data, self._pieces(found)
        del found
        _, chosen, piece = np.unique(ordered_span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        # From here on only distinct pieces are needed; the places of all would fill most of the memory.
        starts, ends, piece = starts[chosen], ends[chosen], piece.astype(np.int32)
        flat, (first, count), open_end = self._encoded(data, starts, ends)
        last = np.append(text[1:] != text[:-1], True)[: len(text)]
        size = count[piece] + last
        offsets = np.concatenate([[0], np.cumsum(np.bincount(text, size, len(texts)).astype(np.int64))])
        strange = {i: [*self.coder.encode_ordinary(texts[int(i)].as_py()), self.end] for i in np.unique(text[open_end[piece]])}
        if not strange and not ids:
            return None, offsets
        place = np.repeat(first[piece] - np.cumsum(size) + size, size)
        place += np.arange(len(place))
        flat = np.append(flat, self.width(self.end))
        out = flat[np.minimum(place, len(flat) - 1, out=place)]
        out[np.cumsum(size)[last] - 1] = self.end
        if strange:
            parts = [np.array(strange[i], self.width) if i in strange else out[offsets[i] : offsets[i + 1]] for i in range(len(texts))]
            out, offsets = np.concatenate(parts), np.concatenate([[0], np.cumsum(list(map(len, parts)))])
        return out, offsets


def _packed(batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sequences of ``length`` tokens from documents laid end to end: tokens, ids of their documents, tokens of each."""
    tokens, owner, size = np.zeros(0, tokenizer.width), np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in slices(batches, "text", PACK_BYTES):
        ids, offsets = tokenizer(batch.column("text"))
        tokens, owner = np.concatenate([tokens, ids]), np.concatenate([owner, pc.fill_null(batch.column("id"), -1).to_numpy()])
        size = np.concatenate([size, np.diff(offsets)])
        ends, full = np.cumsum(size), len(tokens) // length
        for i in range(full):
            a, b = np.searchsorted(ends, i * length, "right"), np.searchsorted(ends, (i + 1) * length)
            cuts = np.clip(np.append((ends - size)[a], ends[a : b + 1]), i * length, (i + 1) * length)
            yield tokens[i * length : (i + 1) * length], owner[a : b + 1], np.diff(cuts)
        a = np.searchsorted(ends, full * length, "right")
        tokens, owner, size = tokens[full * length :], owner[a:], np.minimum(size, ends - full * length)[a:]
    if len(tokens):
        yield tokens, owner, size


def write_training_order(
    docs: DataFrame,
    vocabulary: str,
    folder: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = SEQUENCE_TOKENS,
    shard_sequences: int = SHARD_SEQUENCES,
    key: int = KEY,
) -> tuple[str, DataFrame]:
    """Write all documents as shards ``tokens-<n>.bin`` in ``folder`` and return it with the index of sequences.

    ``docs`` is read twice and must give the same rows in the same partitions
    each time, as tables read from files do; this is checked. The files are cut alike on any
    cluster, so the same files always give the same order. Each partition's
    documents are packed together, so only its last sequence may be short; it is
    filled up with end tokens. ``vocabulary`` is a file of byte-pair ranks. Ids must be
    whole numbers; null becomes -1. Null and empty texts are an end token alone.
    The index (columns ``INDEX``) tells which documents each slot holds, and how many
    tokens of each. It is written last, as the sign that the shards are complete.
    """
    spark = docs.sparkSession
    files, path = opened(vocabulary)
    ranks = spark.sparkContext.broadcast(files.open_input_stream(path).read())
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(ranks.value)
        total = sum(int(tokenizer(b.column("text"), ids=False)[1][-1]) for b in slices(batches, "text", PACK_BYTES))
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "n": [-(-total // length)]})

    folder = folder or new_folder(spark, "token-shards")
    opened(folder)
    with fixed_splits(spark):
        counts = dict(rows.mapInArrow(count, "part long, n long").collect())
    before = np.concatenate([[0], np.cumsum([counts[part] for part in sorted(counts)])])
    begin, total = dict(zip(sorted(counts), before.tolist())), int(before[-1])
    known = spark.sparkContext.broadcast((begin, counts))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, done = Tokenizer(ranks.value), TaskContext.get().partitionId(), 0
        start, expected = (table.get(part, 0) for table in known.value)
        packed = _packed(batches, tokenizer, length)
        while some := list(islice(packed, 512)):
            slots = training_slots(start + done + np.arange(len(some)), total, key)
            done += len(some)
            filled = [np.append(t, np.full(length - len(t), tokenizer.end, t.dtype)).tobytes() for t, _, _ in some]
            columns = [slots, filled, [len(t) for t, _, _ in some], [o for _, o, _ in some], [n.astype(np.int32) for _, _, n in some]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["slot", "tokens", "n_tokens", "doc_ids", "doc_tokens"])
        if done != expected:
            raise RuntimeError(f"partition {part} gave {done} sequences, then {expected}: docs must be read from files")

    schema = "slot long, tokens binary, n_tokens long, doc_ids array<long>, doc_tokens array<int>"
    shard = F.floor(F.col("slot") / shard_sequences).cast("int")
    placed = rows.mapInArrow(place, schema).withColumn("shard", shard)
    ordered = placed.repartitionById(max(1, -(-total // shard_sequences)), "shard").sortWithinPartitions("slot")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, now = None, None
        for batch in batches:
            for number, tokens in zip(batch.column("shard").to_pylist(), batch.column("tokens")):
                if number != now:
                    if file:
                        file.commit()
                    file, now = CommittedFile(folder, f"tokens-{number:07d}.bin"), number
                file.write(tokens.as_buffer())
            yield pa.RecordBatch.from_arrays(
                [batch.column("slot"), batch.column("shard"), batch.column("n_tokens").cast("int32"), batch.column("doc_ids"), batch.column("doc_tokens")],
                names=["slot", "shard", "n_tokens", "doc_ids", "doc_tokens"],
            )
        if file:
            file.commit()

    with fixed_splits(spark):
        ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return folder, spark.read.parquet(f"{folder}/index")


def read_sequences(folder: str, start: int, count: int, length: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES, width: type = np.uint16) -> np.ndarray:
    """The sequences at slots ``start`` to ``start + count - 1``, one per row, read without the index."""
    files, base = opened(folder)
    record, parts = length * width().itemsize, []
    while count > 0:
        shard, place = divmod(start, shard_sequences)
        now = min(count, shard_sequences - place)
        with files.open_input_file(f"{base}/tokens-{shard:07d}.bin") as file:
            file.seek(place * record)
            parts.append(np.frombuffer(file.read(now * record), width).reshape(-1, length))
        start, count = start + now, count - now
    return np.concatenate(parts) if parts else np.zeros((0, length), width)
