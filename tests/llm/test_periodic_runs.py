"""Periodic runs against a search of every start and period. All texts are made up."""

from __future__ import annotations

import random
import re
from fractions import Fraction

import numpy as np
import pytest

from paymart.llm import periodic_runs as runs

WORD = re.compile("[^\x20\x09-\x0d]+")


def _plain_runs(words, least, periods):
    found = {}
    for q in range(1, len(words) // periods + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(least, periods * q) and not any(length >= 2 * p and found.get((i, p)) == length for p in range(1, q)):
                found[i, q] = length
            i = j + 1
    return sorted((i, length, q) for (i, q), length in found.items())


def _texts(rng):
    word = lambda letters: "".join(rng.choices(letters, k=rng.randint(1, 2)))
    for letters in ("ab", "abc", "abcdefghij"):
        for _ in range(60):
            words = []
            while len(words) < 120:
                part = [word(letters) for _ in range(rng.randint(1, 14))]
                words += (part * 9)[: rng.randint(1, 8 * len(part))]
            yield words


@pytest.mark.parametrize(("least", "periods"), [(24, 3), (4, 3), (5, 4)])
def test_runs_equal_those_of_a_search_of_all_periods(least, periods):
    seen = 0
    for words in _texts(random.Random(least)):
        codes = np.array([hash(w) for w in words])
        plain = _plain_runs(words, least, periods)
        assert runs.periodic_runs(codes, least, periods).tolist() == [list(r) for r in plain]
        seen += len(plain)
    assert seen > 100


def test_words_that_a_run_repeats_are_dropped(documents):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "a " * 23, "a\n" * 24, "é\xa0x y\x0bz " * 9, *map(" ".join, _texts(rng))]
    found = {r.doc_id: r for r in runs.collapse_runs(documents(texts)).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        plain = _plain_runs(words, 24, 3)
        gone = {k for start, length, q in plain for k in range(start + q, start + length)}
        best = max(plain, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        assert found[i].text == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert [tuple(r) for r in found[i].runs] == plain and found[i].n_runs == len(plain)
        assert (tuple(found[i].strongest) if found[i].strongest else None) == best
    assert runs.collapse_runs(documents([])).count() == 0


def test_long_texts_are_read_in_pieces(monkeypatch):
    monkeypatch.setattr(runs.word_pieces, "__defaults__", (7,))
    text = b"one two three\n" * 30 + b"a-very-long-word end"
    found, left = runs.collapse_text(text)
    assert found.tolist() == [[0, 90, 3]]
    assert left == b"one two three a-very-long-word end"
    whole = [w for piece in runs.word_pieces(text) for w in piece]
    assert whole == text.split()
