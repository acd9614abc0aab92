"""The induced suffix order against sorting all suffixes outright."""

import random

import numpy as np

from paymart.llm.induced_sort import sorted_suffixes


def test_suffixes_and_common_prefixes_equal_a_plain_sort():
    rng = random.Random(3)
    for _ in range(200):
        strings = ["".join(rng.choices("abcd"[: rng.randint(1, 4)], k=rng.randint(0, 25))) for _ in range(rng.randint(1, 6))]
        strings += [strings[0] * 2] * rng.randint(0, 2)
        limit = rng.randint(1, 12)
        text = "".join(s + "\0" for s in strings)
        ends = np.array([i for i, c in enumerate(text) if c == "\0"])
        order, shared = sorted_suffixes(np.frombuffer(text.encode(), np.uint8), ends, limit)
        assert sorted(order) == list(range(len(text) + 1))
        heads = [text[i:][:limit] for i in order[1:]]
        assert heads == sorted(heads)
        for one, two, common in zip(heads, heads[1:], shared[2:]):
            same = next((i for i, (a, b) in enumerate(zip(one, two)) if a != b), min(len(one), len(two)))
            assert common == same or "\0" in (one[: same + 1] + two[: same + 1])
