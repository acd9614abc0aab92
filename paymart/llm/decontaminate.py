"""Find benchmark items in documents, even when edited, through CGK embedding and LSH.

Texts are compared as words. A CGK walk reads a window of words: at each step it
writes the present word and moves on or stays, as a random function of the step
and the word decides. Two windows that differ by few edits soon walk in step
again, so their outputs differ in few places: edit distance becomes Hamming
distance. Each repetition walks anew and keys a window by a few sampled places of
the output. Document windows that share a key with a window of an item are then
verified by exact edit distance to the whole item.

Items are read at every word. Documents may be read at every few words where items
are longer than a window by as much: some pair of windows still starts at the same
place of a passage. Short items have few windows, so they get more repetitions.
Items too short for any edit are looked up by all their words.

Scripts without spaces between words have each character taken as a word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.text_arrays import Words, mixed, slices, words

SIMILARITY = 0.8
MIN_WORDS = 5
#: Words of a window, and for items of at least so many words: steps between document windows, repetitions.
WINDOWS = (*((size, size, 1, 1) for size in range(1, MIN_WORDS)), (5, 5, 1, 24), (8, 8, 1, 24), (8, 15, 3, 12))
SAMPLES = 4
BLOCK_BYTES = 4 << 20
_FILTER_BITS = 22
_MARKS = np.array([v < 128 and not bytes([v]).isalnum() for v in range(256)])
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\x{30FC}\x{FF70}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
_WIDE_MARKS = r"[\x{3000}-\x{3003}\x{3008}-\x{3020}\x{30FB}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"


def _words(texts: pa.Array) -> Words:
    """Words between marks and blanks, and single characters of scripts that put no spaces between words."""
    texts = pa.compute.replace_substring_regex(texts, _WIDE_MARKS, " ")
    return words(pa.compute.replace_substring_regex(texts, _UNSPACED, r" \1 "), _MARKS)


def _walk(tokens: np.ndarray, starts: np.ndarray, size: int, repeat: int) -> np.ndarray:
    """The key of each window of ``size`` tokens: a hash of the sampled places of its walk's output, or of all words if they are few."""
    if size < MIN_WORDS:
        keys = np.full(len(starts), size, np.uint64)
        for step in range(size):
            keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + tokens[starts + step])
        return keys
    rng = np.random.default_rng([size, repeat])
    steps = 2 * size
    turns = rng.integers(1, 2**63, steps, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    part = np.linspace(0, steps, SAMPLES + 1).astype(int)
    sampled = {int(rng.integers(a, b)) for a, b in zip(part[:-1], part[1:])}
    place, last = starts.copy(), starts + size
    keys = np.full(len(starts), size * 1000 + repeat, np.uint64)
    for step in range(max(sampled) + 1):
        # A walk moves at most one word a step, so it cannot leave its window before step ``size``.
        word = tokens[place] if step < size else np.where(place < last, tokens[np.minimum(place, last - 1)], np.uint64(0))
        if step in sampled:
            keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + word)
        place += ((word * turns[step]) >> np.uint64(63)).astype(place.dtype)
    return keys


def _window_starts(found: Words, size: int, stride: int) -> np.ndarray:
    place = np.arange(len(found.text), dtype=np.int64)
    inside = (place - found.first[found.text]) % stride == 0
    return place[inside & (place + size <= found.first[found.text + 1])]


class ItemIndex:
    """Keys of all windows of a block of items, sorted, with a bit table in front."""

    def __init__(self, texts: pa.Array):
        found = _words(texts)
        self.tokens, self.first = found.hashes, found.first
        length = np.diff(found.first)
        longer = [shortest for _, shortest, _, _ in WINDOWS[1:]] + [1 << 60]
        self.sizes, keys, place = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for (size, shortest, stride, repeats), after in zip(WINDOWS, longer):
            starts = _window_starts(found, size, 1)
            starts = starts[(length[found.text[starts]] >= shortest) & (length[found.text[starts]] < after)]
            if len(starts):
                self.sizes.append((size, stride, repeats))
            for repeat in range(repeats if len(starts) else 0):
                keys.append(_walk(self.tokens, starts, size, repeat))
                place.append(starts)
        keys, place = np.concatenate(keys), np.concatenate(place)
        order = np.argsort(keys, kind="stable")
        self.keys, self.place, self.text = keys[order], place[order], found.text
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[self.keys >> np.uint64(64 - _FILTER_BITS)] = True

    def candidates(self, found: Words, tokens: np.ndarray) -> np.ndarray:
        """Rows of an item, the text that may hold it, and the word at which it would start there."""
        rows = [np.zeros((0, 3), np.int64)]
        for size, stride, repeats in self.sizes:
            windows = _window_starts(found, size, stride)
            for repeat in range(repeats if len(windows) else 0):
                keys = _walk(tokens, windows, size, repeat)
                likely = np.flatnonzero(self.seen[keys >> np.uint64(64 - _FILTER_BITS)])
                low = np.searchsorted(self.keys, keys[likely], "left")
                count = np.searchsorted(self.keys, keys[likely], "right") - low
                hit = np.repeat(np.arange(len(likely)), count)
                which = np.arange(len(hit)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
                item = self.text[self.place[which]]
                window = windows[likely[hit]]
                rows.append(np.column_stack([item, found.text[window], window - (self.place[which] - self.first[item])]))
        return np.unique(np.concatenate(rows), axis=0)


def _edits(item: np.ndarray, areas: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest word edits that turn the item into some stretch of each area, and where the best stretch ends."""
    column = np.arange(areas.shape[1] + 1)
    best = np.zeros((len(areas), areas.shape[1] + 1), np.int64)
    for word in item:
        step = np.empty_like(best)
        step[:, 0] = best[:, 0] + 1
        step[:, 1:] = np.minimum(best[:, 1:] + 1, best[:, :-1] + (areas != word))
        best = np.minimum.accumulate(step - column, axis=1) + column
    return best.min(1), best.argmin(1)


def _matches(index: ItemIndex, found: Words, similarity: float) -> tuple[np.ndarray, ...]:
    """Per text and item that match: text, item, similarity and the word after the match, within its text."""
    tokens = found.hashes
    rows, results = index.candidates(found, tokens), [np.zeros((0, 5), np.int64)]
    for item in np.unique(rows[:, 0]):
        own = index.tokens[index.first[item] : index.first[item + 1]]
        allowed = int((1 - similarity) * len(own) + 1e-9) if len(own) >= MIN_WORDS else 0
        text, begin = rows[rows[:, 0] == item, 1:].T
        place = begin[:, None] + np.arange(-allowed, len(own) + allowed)
        inside = (place >= found.first[text][:, None]) & (place < found.first[text + 1][:, None])
        areas = np.where(inside, tokens[np.clip(place, 0, len(tokens) - 1)], np.uint64(1))
        # All but the edited words of the item stand in the area, so areas with fewer of them cannot match.
        likely = np.isin(areas, own).sum(1) >= len(own) - allowed
        text, begin, areas = text[likely], begin[likely], areas[likely]
        for i in range(0, len(areas), 4096):
            edits, end = _edits(own, areas[i : i + 4096])
            good = np.flatnonzero(edits <= allowed)
            own_text, last = text[i + good], begin[i + good] - allowed + end[good]
            of_item = np.tile([item, len(own)], (len(good), 1))
            results.append(np.column_stack([own_text, of_item[:, 0], edits[good], last - found.first[own_text], of_item[:, 1]]))
    rows = np.concatenate(results)
    rows = rows[np.lexsort((rows[:, 3], rows[:, 2], rows[:, 1], rows[:, 0]))]
    rows = rows[np.concatenate([[True], (rows[1:, :2] != rows[:-1, :2]).any(1)])] if len(rows) else rows
    return rows[:, 0], rows[:, 1], 1 - rows[:, 2] / np.maximum(rows[:, 4], 1), rows[:, 3]


def benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    similarity: float = SIMILARITY,
) -> DataFrame:
    """Find every item that a document holds with at most ``1 - similarity`` edits per word of the item.

    Returns a row per document row and item: the document's id, ``item``,
    ``similarity`` and ``end_word``, the number of words up to the end of the best match.
    Case and marks between words do not matter. Items under ``MIN_WORDS`` words
    match only where all their words stand in a row. Null and empty texts match nothing. Items
    are indexed in blocks of about ``BLOCK_BYTES`` of text, with one pass over the
    documents for each block.
    """
    items = items.select(F.col(item_col).alias("item"), F.lower(item_text_col).alias("text")).filter("text is not null")
    rows = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES)
    schema = f"id {rows.schema['id'].dataType.simpleString()}, item {items.schema['item'].dataType.simpleString()}, similarity double, end_word long"

    def search(block: int) -> DataFrame:
        chosen = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        names, texts = (pa.concat_arrays(chosen[c].chunks) if chosen.num_rows else chosen[c].combine_chunks() for c in ("item", "text"))
        shared = docs.sparkSession.sparkContext.broadcast((names, texts))

        def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, texts = shared.value
            index = ItemIndex(texts)
            for batch in slices(batches, "text"):
                text, item, alike, end = _matches(index, _words(batch.column("text")), similarity)
                columns = [batch.column("id").take(pa.array(text)), names.take(pa.array(item)), pa.array(alike), pa.array(end)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "item", "similarity", "end_word"])

        return rows.mapInArrow(match, schema)

    empty = docs.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.union, [search(block) for block in range(blocks)] or [empty]).withColumnRenamed("id", id_col)
