"""Links, groups and counts of near-duplicate vectors against all pairs, with crowded keys and odd rows."""

import numpy as np
import pytest

from brewlake.llm import embedding_neighbours as near


@pytest.mark.parametrize("tile", [7, 256])
def test_links_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(near, "TILE", tile)
    rng = np.random.default_rng(1)
    rows = []
    for centre in rng.standard_normal((12, 16)):
        for spread in (0.03, 0.06):
            rows += [(centre + spread * rng.standard_normal(16)).astype(np.float32).tolist() for _ in range(12)]
    rows += [rows[0]] * 40 + [[2 * x for x in rows[5]]]
    rows = [(i, v, i % 2) for i, v in enumerate(rows)]
    n = len(rows)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, rows[0][1][:8]]
    rows += [(n + i, v, 0) for i, v in enumerate(odd)] + [(n + 20, rows[0][1], None), (n + 21, rows[0][1], None)]
    table = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, embedding array<float>, label int, n_links int").repartition(4)
    unit = np.array([v for _, v, _ in rows[:n]], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(n)[:, None] % 2 == np.arange(n) % 2) & ~np.eye(n, dtype=bool)
    low = np.arange(n)
    for _ in range(n):
        low = np.minimum(low, np.where(linked, low, n).min(axis=1))
    want = {i: (int(linked[i].sum()), int(low[i])) for i in range(n)} | {r[0]: (0, r[0]) for r in rows[n:]}
    got = near.linked_vectors(table).collect()
    assert len(got) == len(rows) and {r.vec_id: (r.n_links, r.component_id) for r in got} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert near.linked_vectors(table.limit(0)).count() == 0
