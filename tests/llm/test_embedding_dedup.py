"""Embedding links and groups against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from picsift.llm import embedding_dedup

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def expected(rows):
    vectors = {i: (np.array(v, np.float64), label) for i, v, label, _ in rows if i is not None and v and label is not None and None not in v}
    vectors = {i: (v, label) for i, (v, label) in vectors.items() if np.isfinite(v).all() and v.any()}
    reach = {i: i for i, *_ in rows}
    links = {i: set() for i in reach}
    for i, (v, a) in vectors.items():
        for j, (w, b) in vectors.items():
            if i < j and a == b and len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.98:
                links[i].add(j)
                links[j].add(i)
    changed = True
    while changed:
        changed = False
        for i in links:
            low = min([reach[i], *(reach[j] for j in links[i])], key=lambda x: -1 if x is None else x)
            changed |= low != reach[i]
            reach[i] = low
    return {i: (len(links[i]), reach[i]) for i in reach}


def test_all_pairs(spark):
    random = np.random.default_rng(3)
    centres = random.standard_normal((12, 16))
    rows = []
    for i in range(400):
        v = centres[random.integers(12)] + random.standard_normal(16) * random.choice([0.02, 0.15, 0.2, 1.0])
        rows.append((1000 - i, [float(x) for x in np.float32(v * random.choice([1, 1e-20, 1e20]))], int(random.integers(3)), "x"))
    rows += [(2000 + i, rows[0][1], rows[0][2], None) for i in range(50)]
    rows += [(1, None, 1, None), (2, [0.0] * 16, 1, None), (3, [float("nan")] * 16, 1, None), (4, [None, 1.0], 1, None)]
    rows += [(5, [1.0, 2.0], 1, None), (6, [1.0, 2.0], 1, None), (7, [1.0, 2.0], None, None), (8, [float("inf"), 1.0], 1, None), (9, [], 1, None)]
    frame = spark.createDataFrame([*rows, rows[5], (None, [1.0, 2.0], 1, None)], SCHEMA)
    got = embedding_dedup.near_duplicate_vectors(frame, block_rows=32).collect()
    assert len(got) == len(rows) + 2
    want = expected(rows)
    assert sum(n for n, _ in want.values()) > 1000
    for row in got:
        assert (row.n_links, row.component_id) == (want[row.vec_id] if row.vec_id is not None else (0, None))
        assert row.kept == (row.vec_id == row.component_id)


def test_empty_table(spark):
    assert embedding_dedup.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
