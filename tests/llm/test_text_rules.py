"""Repetition, classifiers, mixing and near duplicates against plain computations. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product

import pytest
import xxhash

import corpus_pipeline
from paymart.llm import decontaminate, language_codes, mixing, repetition, simhash

WORD = re.compile("[^\x20\x09-\x0d]+")
ODD = [None, "", " \n\t", "a", "a a a a a a", "één été\xa0x\ny y", "1234 !!", "x\ny\nx\n \nx"]


def _prose(rng, size, letters="abcdefghij"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(size))


def _repeat_words(text):
    words = WORD.findall(text or "")
    counts = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    return len({i + k for i in range(len(words) - 2) for k in range(3) if counts[tuple(words[i : i + 3])] > 1})


def test_repetition_equals_a_plain_count(documents):
    rng = random.Random(1)
    part = _prose(rng, 60)
    texts = [*ODD, part, f"{part} {part}", _prose(rng, 300, "ab"), "\n".join([part, "z", part, "z"])]
    found = {r.doc_id: r for r in repetition.repetition_quality(documents(texts)).collect()}
    for i, text in enumerate(texts):
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert (found[i].n_words, found[i].n_repeat_words) == (len(WORD.findall(text or "")), _repeat_words(text))
        assert found[i].n_dup_lines == len(lines) - len(set(lines))
    assert [found[len(ODD) + k].kept for k in (0, 1)] == [True, False]


def test_languages_are_told_apart_on_texts_not_trained_on(spark, documents):
    rng = random.Random(2)
    alphabets = {"one": "abcde", "two": "efghi", "three": "ijklm"}
    langs = [name for name in alphabets for _ in range(40)]
    model = language_codes.fit_languages(documents([_prose(rng, 30, alphabets[x]) for x in langs], langs=langs), "doc_id", "text", "lang")
    new = [*[_prose(rng, 30, a) for a in alphabets.values()], None, "", "12 34 !"]
    found = language_codes.identify_language(documents(new), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["one", "two", "three", "und", "und", "und"]
    none = language_codes.fit_languages(documents(new), "doc_id", "text", "lang")
    assert {r.lang_pred for r in language_codes.identify_language(documents(new), none).collect()} == {"und"}


def test_texts_unlike_every_known_language_are_dropped(spark, documents):
    rng = random.Random(10)
    alphabets = {"one": "abcde", "two": "efghi", "three": "ijklm"}
    langs = [name for name in alphabets for _ in range(40)]
    texts = [_prose(rng, 30, alphabets[x]) for x in langs]
    new = [*[_prose(rng, 30, a) for a in alphabets.values()], None, "", "12 34 !", _prose(rng, 60, "nopqrstuvwxyz")]
    docs = documents([*texts, *new], langs=[*langs, *[None] * len(new)])
    kept = {r.doc_id for r in corpus_pipeline.keep_identified_languages(spark, docs, "").collect()}
    assert kept == set(range(len(texts) + 3))
    kept = {r.doc_id for r in corpus_pipeline.keep_identified_languages(spark, documents(new), "").collect()}
    assert kept == {0, 1, 2, 6}


def _targets(texts, sources):
    """Shares of 150% of all words by weights 3, 1, 2, with at most twice a source's words; the rest is shared again."""
    size = Counter()
    for text, source in zip(texts, sources):
        size[source] += len(WORD.findall(text or ""))
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {source: (3, 1, 2)[i % 3] for i, source in enumerate(order)}
    target: dict = {}
    while True:
        free = [s for s in order if s not in target]
        left = 1.5 * sum(size.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] > 2 * size[s]]
        if not over:
            return target | share
        target |= {s: 2 * size[s] for s in over}


def test_last_gap_is_closed_as_far_as_copies_allow():
    rng = random.Random(12)
    for _ in range(300):
        sizes = [rng.randint(1, 30) for _ in range(rng.randint(0, 5))]
        copies = [rng.randint(0, 2) for _ in sizes]
        gap = rng.randint(-60, 60)
        steps = mixing.closing_changes(gap, sizes, copies)
        assert len(steps) == len(sizes) and all(0 <= c + s <= 2 for c, s in zip(copies, steps))
        sums = {sum(k * s for k, s in zip(way, sizes)) for way in product(range(3), repeat=len(sizes))}
        now = sum(c * s for c, s in zip(copies, sizes))
        got = now + sum(a * b for a, b in zip(steps, sizes))
        assert abs(got - now - gap) == min(abs(s - now - gap) for s in sums)


@pytest.mark.parametrize("count", [0, 300])
def test_mix_meets_its_targets_and_repeats_itself(documents, count):
    """Targets are worked out anew here; a source with some small documents meets its own to the word."""
    rng = random.Random(4)
    texts = [None if i % 50 == 0 else _prose(rng, rng.randint(0, 60)) for i in range(count)]
    docs = documents(texts, sources=[rng.choice(["a", "a", "a", "b", None]) for _ in texts])
    mix = mixing.mix_sources(docs).orderBy("doc_id").collect()
    assert mix == mixing.mix_sources(docs.repartition(5)).orderBy("doc_id").collect()
    for source in {r.source for r in mix}:
        own = [r for r in mix if r.source == source]
        assert own[0].target == pytest.approx(_targets(texts, [r.source for r in mix])[source])
        assert abs(sum(r.taken for r in own) - own[0].target) <= (1 if len(own) > 10 else 40)
        assert all(0 <= r.taken <= 2 * r.size for r in own)
    assert mixing.mixed_documents(docs, mixing.mix_sources(docs)).count() == sum(r.copies for r in mix)


def _fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64(" ".join(words[i : i + 4]).encode(), 42).intdigest() for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("block", [2000, 5])
def test_near_duplicates_equal_all_pairs(documents, block, monkeypatch):
    rng = random.Random(5)
    base = _prose(rng, 400).split()
    texts = list(ODD)
    for _ in range(60):
        words = list(base)
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [_prose(rng, 20) for _ in range(40)]
    monkeypatch.setattr(simhash.close_fingerprints, "__defaults__", (simhash.MAX_BITS, block))
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(texts)).collect()}
    prints = [_fingerprint(text) for text in texts]
    group = list(range(len(texts)))
    while True:
        lower = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
        if lower == group:
            break
        group = lower
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [found[i].component_id for i in range(len(texts))] == group


def test_edited_benchmark_items_are_found_and_others_left(spark, documents):
    rng = random.Random(6)
    items = [_prose(rng, rng.randint(8, 40)) for _ in range(40)]
    texts = [*ODD]
    for item in items:
        words = item.split()
        for _ in range(len(words) // 8):
            words[rng.randrange(len(words))] = "edited"
        texts.append(f"{_prose(rng, 50)} {' '.join(words).upper()}, {_prose(rng, 30)}")
    texts += [_prose(rng, 200) for _ in range(30)]
    table = spark.createDataFrame([*enumerate(items), (98, None), (99, "too short")], "item_id long, text string")
    found = {(r.doc_id, r["item"]) for r in decontaminate.benchmark_matches(documents(texts), table).collect()}
    planted = {(len(ODD) + i, i) for i in range(len(items))}
    assert found <= planted and len(found) >= 0.95 * len(planted)
    assert decontaminate.benchmark_matches(documents(texts), table.limit(0)).count() == 0


def test_items_of_every_length_are_found_with_a_fifth_of_their_words_edited(spark, documents):
    rng = random.Random(9)
    items = [_prose(rng, size) for size in (8, 14, 15, 16, 17, 18, 20, 22, 25, 30, 40) for _ in range(60)]
    texts = []
    for item in items:
        words = item.split()
        for place in sorted(rng.sample(range(len(words)), len(words) // 5), reverse=True):
            words[place : place + 1] = rng.choice([["edited"], [], [words[place], "added"]])
        texts.append(f"{_prose(rng, rng.randint(20, 40))} {' '.join(words)} {_prose(rng, 20)}")
    table = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = {r.doc_id for r in decontaminate.benchmark_matches(documents(texts), table).collect() if r.doc_id == r["item"]}
    missed = Counter(len(item.split()) for i, item in enumerate(items) if i not in found)
    assert max(missed.values(), default=0) <= 1, missed


def test_short_items_and_scripts_without_spaces_are_found(spark, documents):
    items = ["Blue whale", "no", "今天天气很好我们去公园散步吧", "ปลาวาฬสีน้ำเงิน", "東京"]
    texts = ["A blue, WHALE!", "a blue old whale", "他说：今天天气很好，我们去公园跑步吧。", "เห็นปลาวาฬสีน้ำเงินแล้ว", "北東京都", "東の京", "know", "oh no", None]
    table = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r["item"]) for r in decontaminate.benchmark_matches(documents(texts), table).collect()}
    assert found == {(0, 0), (2, 2), (3, 3), (4, 4), (7, 1)}
