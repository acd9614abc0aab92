"""Suffix sorting by induction, with common-prefix lengths.

A suffix is falling (its first change of byte is downwards) or rising. The order
of the rising suffixes that follow a falling one, about a third of all, fixes
the order of the rest: suffixes leave a queue in order, and each puts the
suffix one byte longer at the end of the queue of that byte. The common prefix
of neighbours travels along: it is one more than the least among those passed since.
A queue is worked off in whole runs, so that each step is one array operation.
"""

from __future__ import annotations

import numpy as np

from paymart.llm.repetition import suffix_ranks
from paymart.llm.text_arrays import coded_span_hashes

SYMBOLS = 258


def range_minima(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of ``values[first : last + 1]`` for each pair."""
    out = np.zeros(len(first), values.dtype)
    power = np.frexp((last - first + 1).astype(np.float64))[1] - 1
    table = values
    for level in range(int(power.max(initial=-1)) + 1):
        if level:
            half = 1 << (level - 1)
            table = np.minimum(table[:-half], table[half:])
        now = np.flatnonzero(power == level)
        out[now] = np.minimum(table[first[now]], table[last[now] + 1 - (1 << level)])
    return out


def induce(
    text: np.ndarray, run: np.ndarray, seeds: np.ndarray, common: np.ndarray, sizes: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort all falling suffixes, given the sorted suffixes that come after them in each queue.

    ``common`` holds each seed's common prefix with the seed before, ``run`` how
    often the symbol repeats from each position on, ``sizes`` the falling suffixes
    per symbol. Returns the suffixes in order and their common prefixes with the one before, up to ``limit``;
    these are left out if ``limit`` is 0.
    """
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    order, shared = np.zeros(bounds[-1], np.int64), np.zeros(bounds[-1], np.uint16)
    filled, least = bounds[:-1].copy(), np.zeros(SYMBOLS, np.uint16)
    seed_bounds = np.searchsorted(text[seeds], np.arange(SYMBOLS + 1))

    def pass_on(some: np.ndarray, near: np.ndarray, lowest: int) -> None:
        before = some - 1
        symbol = text[before]
        goes = np.flatnonzero((symbol >= lowest) & (some > 0))
        symbol = symbol[goes]
        by = np.argsort(symbol, kind="stable")
        place, symbol = goes[by], symbol[by]
        new = np.flatnonzero(np.concatenate([[True], symbol[1:] != symbol[:-1]])[: len(symbol)])
        count = np.diff(np.append(new, len(symbol)))
        kinds = symbol[new]
        to = np.repeat(filled[kinds] - new, count) + np.arange(len(symbol))
        order[to] = before[place]
        if limit:
            shared[to] = prefixes(near, place, new, count, kinds)
        filled[kinds] += count

    def prefixes(near: np.ndarray, place: np.ndarray, new: np.ndarray, count: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        gap = np.zeros(len(place), np.uint16)
        later = np.ones(len(place), bool)
        later[new] = False
        later = np.flatnonzero(later)
        gap[later] = range_minima(near, place[later - 1] + 1, place[later])
        gap[new] = np.minimum(least[kinds], np.minimum.accumulate(near)[place[new]])
        np.minimum(least, near.min(), out=least)
        after = np.append(np.minimum.accumulate(near[::-1])[::-1], np.uint16(limit))
        least[kinds] = after[place[new + count - 1] + 1]
        gap = np.minimum(gap + 1, limit)
        gap[new[filled[kinds] == bounds[kinds]]] = 0
        return gap

    for symbol in range(SYMBOLS):
        done = bounds[symbol]
        while done < filled[symbol]:
            now = slice(done, filled[symbol])
            done = filled[symbol]
            pass_on(order[now], shared[now], symbol)
        some = seeds[seed_bounds[symbol] : seed_bounds[symbol + 1]]
        if len(some):
            near = common[seed_bounds[symbol] : seed_bounds[symbol + 1]].copy()
            near[0] = min(run[some[0]], run[order[done - 1]], limit) if done > bounds[symbol] else 0
            pass_on(some, near, symbol + 1)
    return order, shared


def _common_prefixes(words: np.ndarray, one: np.ndarray, two: np.ndarray, limit: int) -> np.ndarray:
    """Common prefixes, up to ``limit``, of pairs of suffixes; ``words`` packs eight bytes from each position."""
    out, left = np.full(len(one), limit, np.int64), np.arange(len(one))
    for done in range(0, limit, 8):
        a, b = one[left] + done, two[left] + done
        inside = np.maximum(a, b) < len(words)
        change = np.where(inside, words[np.where(inside, a, 0)] ^ words[np.where(inside, b, 0)], np.uint64(1))
        differ = change != 0
        low = change[differ]
        out[left[differ]] = done + np.bitwise_count((low & (~low + np.uint64(1))) - np.uint64(1)) // 8
        left = left[~differ]
    return np.minimum(out, limit).astype(np.uint16)


def sorted_suffixes(data: np.ndarray, ends: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes of strings laid end to end, each string closed by one byte that is not part of it.

    ``ends`` are the places of the closing bytes. Returns the suffixes in order and each one's common prefix with
    the one before, up to ``limit``. Suffixes that share so much stand in any order. Common prefixes that reach
    past a closing byte have no meaning.
    """
    text = np.append(data.astype(np.int16) + np.int16(2), np.int16(0))
    text[ends] = 1
    size = len(text)
    change = np.append(np.flatnonzero(text[1:] != text[:-1]), size - 1)
    length = np.diff(change, prepend=-1)
    rises = np.append(text[change[:-1]] < text[change[:-1] + 1], True)
    run = np.repeat(change + 1, length) - np.arange(size)
    rising = np.repeat(rises, length)
    chosen = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    turned = np.int16(SYMBOLS - 1) - text
    falling_sizes = np.bincount(text[~rising], minlength=SYMBOLS)
    rising_sizes = np.bincount(turned[rising], minlength=SYMBOLS)

    def both(seeds: np.ndarray, common: np.ndarray, limit: int) -> tuple[np.ndarray, ...]:
        falling, near = induce(text, run, seeds, common, falling_sizes, limit)
        back = np.append(near[1:], np.uint16(0))[::-1]
        upward, far = induce(turned, run, falling[::-1], back, rising_sizes, limit)
        upward[-1] = size - 1
        return falling, near, upward, far

    seeds = chosen[np.argsort(text[chosen], kind="stable")]
    rough = both(seeds, np.zeros(len(seeds), np.uint16), 0)[2][::-1]
    number = np.full(size, -1)
    number[chosen] = np.arange(len(chosen))
    rough = number[rough]
    rough = rough[rough >= 0]
    stop = np.append(chosen[1:] + 1, size)
    keys = coded_span_hashes(text, chosen, stop) + (stop - chosen).astype(np.uint64)
    names = np.zeros(len(chosen), np.int64)
    names[rough] = np.cumsum(np.concatenate([[False], keys[rough[1:]] != keys[rough[:-1]]]))
    ranks = suffix_ranks(names, np.full(len(names), len(names)), enough=limit // 2 + 1)[-1]
    exact = chosen[np.argsort(ranks, kind="stable")]

    padded = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    words = sum(padded[i : i + len(data) + 1] << np.uint64(8 * i) for i in range(8))
    common = np.append(np.uint16(0), _common_prefixes(words, exact[:-1], exact[1:], limit))
    falling, near, rising_order, back = both(exact, common, limit)
    order = np.concatenate([falling, rising_order[::-1]])
    shared = np.concatenate([near, np.append(np.uint16(0), back[::-1])[:-1]])
    by = np.argsort(text[order], kind="stable")
    order, shared = order[by], shared[by]
    meet = np.flatnonzero((text[order[1:]] == text[order[:-1]]) & rising[order[1:]] & ~rising[order[:-1]]) + 1
    shared[meet] = np.minimum(np.minimum(run[order[meet]], run[order[meet - 1]]), limit)
    return order, shared
