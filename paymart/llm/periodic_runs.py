"""Finds and collapses stretches of a text that repeat the same words over and over.

A word inside such a run occurs at least once in every period. Words that occur
too rarely in the text therefore cannot be in one, and cut the text into
segments, inside which further words are too rare. What is left when nothing
more can be cut is scanned for lags.

The lags are scanned an octave at a time. In a run whose smallest period q is
over half of w and at most w, the next equal string of w words begins exactly q
words later, at every place where it ends inside the run. So a stretch of
places with that distance gives the start, length and period of the run at
once, and no stretch is missed if the run has three periods or more.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.text_arrays import slices, word_pieces

MIN_WORDS = 24
MIN_PERIODS = 3
_RUN = "struct<start:long,length:long,period:long>"
COLUMNS = f"n_runs long, strongest {_RUN}, runs array<{_RUN}>, text string"


def _segments(at: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Of sorted places those in stretches of ``min_words`` or more, and the number of places from each to its stretch's end."""
    edges = np.concatenate([[0], np.flatnonzero(np.diff(at) != 1) + 1, [len(at)]])
    sizes = np.diff(edges)
    long = np.repeat(sizes >= min_words, sizes)
    return at[long], (np.repeat(edges[1:], sizes) - np.arange(len(at)))[long]


def candidate_words(codes: np.ndarray, min_words: int, min_periods: int) -> np.ndarray:
    """Places left after words that occur fewer than ``min_periods`` times in their segment have split it, again and again.

    ``codes`` holds a number for each word. The first pass counts in a table of
    hashes, which can only count too much. Splitting ends early when a pass
    finds under a hundredth of the words, as the scan needs no split to be right.
    """
    mask = (1 << int(np.clip(4 * len(codes), 1, 1 << 26)).bit_length()) - 1
    buckets = codes & mask
    at, _ = _segments(np.flatnonzero(np.bincount(buckets)[buckets] >= min_periods), min_words)
    while len(at):
        segment = np.cumsum(np.diff(at, prepend=at[0]) != 1)
        order = np.lexsort((codes[at], segment))
        value, part = codes[at][order], segment[order]
        edges = np.flatnonzero(np.concatenate([[True], (value[1:] != value[:-1]) | (part[1:] != part[:-1]), [True]]))
        often = np.empty(len(at), bool)
        often[order] = np.repeat(np.diff(edges) >= min_periods, np.diff(edges))
        before = len(at)
        at, _ = _segments(at[often], min_words)
        if before - len(at) <= before // 100:
            break
    return at


def periodic_runs(codes: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """Rows of start, length and smallest period of every run, by start and then period.

    A run cannot be extended and has at least ``min_words`` words and
    ``min_periods`` (3 or more) periods.
    """
    if min_periods < 3:
        raise ValueError("runs of fewer than three periods are not found")
    found = [np.zeros((0, 3), np.int64)]
    at, left = _segments(candidate_words(codes, min_words, min_periods), min_words) if len(codes) >= min_words else (codes[:0], codes[:0])
    places, key, size = np.arange(len(at)), codes[at], 1
    longest = int(left.max(initial=0)) // min_periods
    while len(places) and size < 2 * longest:
        order = np.argsort(key, kind="stable")
        same = key[order[1:]] == key[order[:-1]]
        name = np.full(len(at) + size, -1)
        name[places[order]] = np.cumsum(np.append(True, ~same))
        here, then = places[order[:-1][same]], places[order[1:][same]]
        lag = np.zeros(len(at), np.int64)
        lag[here] = at[then] - at[here]
        near = np.flatnonzero((2 * lag > size) & (lag <= size))
        if len(near):
            edge = np.flatnonzero((np.diff(at[near]) != 1) | (np.diff(lag[near]) != 0))
            first, last = near[np.append(0, edge + 1)], near[np.append(edge, len(near) - 1)]
            length, period = at[last] + size + lag[first] - at[first], lag[first]
            fits = length >= np.maximum(min_words, min_periods * period)
            found.append(np.column_stack([at[first], length, period])[fits])
        again = np.zeros(len(at) + size, bool)
        again[here] = again[then] = True
        places = places[again[places] & (left[places] >= 2 * size)]
        places = places[again[places + size]]
        key = name[places] * (len(at) + 1) + name[places + size]
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_text(text: bytes, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> tuple[np.ndarray, bytes]:
    """The runs of a UTF-8 text, and its words without those that a run repeats, joined by single spaces."""
    parts = [np.fromiter(map(hash, words), np.int64, len(words)) for words in word_pieces(text)]
    codes = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    runs = periodic_runs(codes, min_words, min_periods)
    if not len(runs):
        return runs, b" ".join(b" ".join(words) for words in word_pieces(text) if words)
    cover = np.zeros(len(codes) + 1, np.int32)
    np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
    np.add.at(cover, runs[:, 0] + runs[:, 1], -1)
    keep = np.cumsum(cover) == 0
    kept, first = [], 0
    for words in word_pieces(text):
        if keep[first : first + len(words)].any():
            kept.append(b" ".join(compress(words, keep[first : first + len(words)].tolist())))
        first += len(words)
    return runs, b" ".join(kept)


def collapse_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS
) -> DataFrame:
    """Find every periodic run of words in whole texts, and collapse each to its first period.

    Returns one row per input row: the id and ``COLUMNS``. Places count words
    from 0. ``strongest`` is the run with most periods, the first and shortest
    one of equals, and null without runs. ``text`` is what is left, joined by
    single spaces; a word goes if any run repeats it. Null and blank texts have
    no runs and give an empty text. Only the id and text columns are read.

    Texts are judged one by one, each by a single task, which needs memory of
    about 20 times the text's words in bytes besides the text.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def collapsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            strongest, all_runs, texts = [], [], []
            for text in batch.column("text"):
                runs, left = collapse_text(text.as_buffer().to_pybytes() if text.is_valid else b"", min_words, min_periods)
                named = [dict(zip(("start", "length", "period"), run)) for run in runs.tolist()]
                strongest.append(max(named, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]), default=None))
                all_runs.append(named)
                texts.append(left)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(map(len, all_runs), pa.int64()),
                    pa.array(strongest, run_type),
                    pa.array(all_runs, pa.list_(run_type)),
                    pa.array(texts, pa.binary()).cast(pa.string()),
                ],
                names=["id", "n_runs", "strongest", "runs", "text"],
            )

    run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    found = rows.mapInArrow(collapsed, f"id {rows.schema['id'].dataType.simpleString()}, {COLUMNS}")
    return found.withColumnRenamed("id", id_col)
