"""Near-duplicate vectors against all pairs compared one by one. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from paymart.llm.embedding_dedup import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, size string, cell double, copies int"


def _expected(rows, least):
    """Links and groups by comparing every pair."""
    sound = lambda v: v is not None and len(v) and None not in v and np.isfinite(v).all() and np.any(v)
    ids = [r[0] for r in rows]
    links = {i: set() for i in range(len(rows))}
    for i, (_, v, label) in enumerate(rows):
        for j in range(i):
            w = rows[j][1]
            if label is None or label != rows[j][2] or not sound(v) or not sound(w) or len(v) != len(w):
                continue
            a, b = np.float32(v).astype(float), np.float32(w).astype(float)
            if a @ b / np.sqrt((a @ a) * (b @ b)) >= least:
                links[i].add(j)
                links[j].add(i)
    group = list(range(len(rows)))
    for i in range(len(rows)):
        reached, more = {i}, [i]
        while more:
            new = links[more.pop()] - reached
            reached |= new
            more += new
        group[i] = min(ids[k] for k in reached)
    return {ids[i]: (len(links[i]), group[i], ids[i] == group[i]) for i in range(len(rows))}


def _rows(rng, groups, size, spread):
    centres = rng.normal(size=(groups, 12))
    points = np.concatenate([c + spread * rng.normal(size=(size, 12)) for c in centres])
    rows = [(i * 3, p.tolist(), int(i % 2)) for i, p in enumerate(points)]
    again = [(1000 + i, (np.float32(rows[i][1]) * 2).tolist() if i % 2 else rows[i][1], rows[i][2]) for i in range(0, 40)]
    odd = [None, [], [0.0] * 12, [1.0, None], [float("nan"), 1.0], [float("inf")], [1.0, 0.0], [1.0, 0.01], [3e38, 0.0], [-0.0, 1.0]]
    return [*rows, *again, *[(2000 + i, v, 1) for i, v in enumerate(odd)], (3000, rows[0][1], None)]


@pytest.mark.parametrize(("cells", "block_rows", "least"), [(1, 4096, 0.98), (7, 4096, 0.98), (7, 16, 0.98), (20, 16, 0.9)])
def test_links_and_groups_equal_those_of_all_pairs(spark, cells, block_rows, least):
    rows = _rows(np.random.default_rng(cells), 12, 14, 0.14)
    frame = spark.createDataFrame([(*r, "x", 0.5, 1) for r in rows], SCHEMA)
    found = near_duplicate_vectors(frame, min_cosine=least, cells=cells, block_rows=block_rows)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    result = {r.vec_id: tuple(r)[1:] for r in found.collect()}
    assert result == _expected(rows, least)
    assert len({g for _, g, _ in result.values()}) < len(rows) - 60


def test_no_vectors_and_rows_without_an_id(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, [1.0, 0.0], 1, "", 0.0, 0), (5, [1.0, 0.0], 1, "", 0.0, 0), (5, [1.0, 0.0], 1, "", 0.0, 0)]
    found = sorted(map(tuple, near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert found == [(5, 1, 5, True), (5, 1, 5, True), (None, 0, None, False)]
