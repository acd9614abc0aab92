"""Quality rule on repetition inside a text, from a suffix array over its words.

Suffixes that share a prefix lie together in the suffix array, as an interval of
common-prefix lengths. The deepest interval around a suffix is the longest
repeated word string that starts there. Joined over all starts, these strings
cover what the text says more than once. A text fails when they cover too much
of it or when one of them is too long.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.text_arrays import Words, mixed, slices, span_hashes, sums, words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_SPAN_WORDS = 5
MAX_COVERED = 0.3
MAX_LONGEST = 50
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,"
    " covered_fraction double, longest_repeat long, kept boolean"
)


def repetition_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_span_words: int = MIN_SPAN_WORDS,
    max_covered: float = MAX_COVERED,
    max_longest: int = MAX_LONGEST,
) -> DataFrame:
    """Measure repetition in every whole text and decide whether to keep it.

    Returns one row per input row: the id and ``COLUMNS``. ``n_repeat_words``
    counts words inside three-word windows that occur twice or more in the text.
    ``covered_fraction`` is the share of words inside repeated strings of at
    least ``min_span_words`` words; ``longest_repeat`` is the longest such
    string. ``base_failed`` marks texts under 50 words or with more than half
    of their words repeated. Null and empty texts have zero words and fail. Other
    columns of ``docs`` are not read, so their names cannot clash.
    """

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = _measures(words(batch.column("text")), min_span_words)
            failed = (found["n_words"] < MIN_WORDS) | (
                100 * found["n_repeat_words"] > MAX_REPEAT_PERCENT * found["n_words"]
            )
            good = (found["covered_fraction"] <= max_covered) & (found["longest_repeat"] <= max_longest)
            found |= {"base_failed": failed, "kept": ~failed & good}
            order = [field.split()[0] for field in COLUMNS.split(", ")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(found[name]) for name in order)], names=["id", *order]
            )

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(measure, f"id {kind}, {COLUMNS}").withColumnRenamed("id", id_col)


def _measures(found: Words, min_span: int) -> dict[str, np.ndarray]:
    count = np.diff(found.first)
    reach = longest_repeats(found.text, found.hashes, found.first[1:][found.text])
    covered = sums(_covered(reach, min_span, reach), found.first)
    longest = np.zeros(len(count), np.int64)
    np.maximum.at(longest, found.text, np.where(reach >= min_span, reach, 0))
    inside = np.concatenate([[0], np.cumsum((found.data & 0xC0) != 0x80)])
    return {
        "n_words": count,
        "word_chars": sums(inside[found.ends] - inside[found.starts], found.first),
        "n_symbols": sums(_SYMBOL[found.data], found.offsets),
        "n_dup_lines": _repeated_lines(found),
        "n_repeat_words": sums(_covered(reach, 3, np.full(len(reach), 3)), found.first),
        "covered_fraction": covered / np.maximum(count, 1),
        "longest_repeat": longest,
    }


def _covered(reach: np.ndarray, least: int, length: np.ndarray) -> np.ndarray:
    """Which positions lie in a span of ``length`` that starts where ``reach`` is at least ``least``."""
    starts = np.flatnonzero(reach >= least)
    depth = np.bincount(starts, minlength=len(reach) + 1) - np.bincount(starts + length[starts], minlength=len(reach) + 1)
    return np.cumsum(depth[: len(reach)]) > 0


def _repeated_lines(found: Words) -> np.ndarray:
    """Per text, lines that hold a word and equal an earlier line of it."""
    edges = np.unique(np.concatenate([found.offsets, np.flatnonzero(found.data == 10) + 1]))
    starts, ends = edges[:-1], edges[1:] - (found.data[edges[1:] - 1] == 10)
    full = np.searchsorted(found.starts, starts) < np.searchsorted(found.starts, ends)
    starts, ends = starts[full], ends[full]
    text = np.searchsorted(found.offsets, starts, side="right") - 1
    keys = mixed(span_hashes(found.data, starts, ends) + (ends - starts).astype(np.uint64)) ^ mixed(text.astype(np.uint64) + np.uint64(1))
    _, first = np.unique(keys, return_index=True)
    again = np.ones(len(keys), bool)
    again[first] = False
    return np.bincount(text[again], minlength=len(found.offsets) - 1)


def longest_repeats(group: np.ndarray, token: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest token string from there that its group repeats.

    Strings stop before ``end`` of the position they start at.
    """
    size = len(token)
    reach = np.zeros(size, np.int64)
    if not size:
        return reach
    levels = suffix_ranks(mixed(token) ^ mixed(group.astype(np.uint64) + np.uint64(1)), end)
    order = np.argsort(levels[-1], kind="stable")
    left, right = order[:-1], order[1:]
    alike = levels[0][left] == levels[0][right]
    left, right = left[alike], right[alike]
    shared = np.zeros(len(left), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        rank = levels[level]
        one, two = left + shared, right + shared
        inside = (one < end[left]) & (two < end[right])
        same = inside & (rank[np.where(inside, one, 0)] == rank[np.where(inside, two, 0)])
        shared += same * np.minimum(1 << level, end[left] - one)
    np.maximum.at(reach, left, shared)
    np.maximum.at(reach, right, shared)
    return reach


def suffix_ranks(key: np.ndarray, end: np.ndarray, width: int = 1, enough: int = 1 << 62) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... times ``width`` tokens, until that is ``enough``.

    ``key`` stands for the first ``width`` tokens from each position. Tied
    suffixes have the rank of their first place, so that only ties are
    sorted again. Suffixes that are equal to their ends stay tied.
    """
    size = len(key)
    order = np.argsort(key)
    rank, tied = _ranked(order, key[order], np.zeros(size, np.int64), size)
    levels = [rank]
    while len(tied) and width < enough:
        ahead = tied + width
        inside = ahead < end[tied]
        if not inside.any():
            break
        second = np.where(inside, rank[np.where(inside, ahead, 0)] + 1, 0)
        pair = rank[tied] * (size + 1) + second
        order = np.argsort(pair)
        place = tied[order]
        rank = rank.copy()
        ranked, tied = _ranked(place, pair[order], rank[place], size)
        rank[place] = ranked[place]
        levels.append(rank)
        width *= 2
    return levels


def _ranked(place: np.ndarray, key: np.ndarray, group: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Split sorted groups at changes of the key; returns new ranks by place and the places still tied."""
    index = np.arange(len(place))
    new = np.concatenate([[True], key[1:] != key[:-1]])
    old = np.concatenate([[True], group[1:] != group[:-1]])
    start = np.maximum.accumulate(np.where(new, index, 0))
    ranks = np.zeros(size, np.int64)
    ranks[place] = group + start - np.maximum.accumulate(np.where(old, index, 0))
    tied = ~(new & np.concatenate([new[1:], [True]]))
    return ranks, place[tied]
