"""Linked vectors against all cosines.  The vectors are made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest

from rotolake.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, label int, copies int"


def brute_force(rows):
    """Links and components of the rows, by comparing all."""
    ids = [i for i, _ in rows]
    width = max(len(v or []) for _, v in rows)
    usable = [v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v) for _, v in rows]
    matrix = np.zeros((len(rows), width))
    for k, (_, v) in enumerate(rows):
        if usable[k]:
            matrix[k, :len(v)] = np.array(v, np.float32)
            matrix[k] /= np.linalg.norm(matrix[k])
    linked = matrix @ matrix.T >= vectors.SIMILARITY
    np.fill_diagonal(linked, False)
    component = np.array(ids)
    while True:
        least = np.where(linked, component, np.iinfo(np.int64).max).min(1)
        if (least >= component).all():
            return {i: (int(n), int(c)) for i, n, c in zip(ids, linked.sum(1), component)}
        component = np.minimum(component, least)


def made_up(count, width, seed):
    """Lone vectors, groups of near copies, chains, and one large group."""
    draw = np.random.default_rng(seed)
    rows = draw.normal(size=(count, width))
    for first, size in ((0, count // 3), (count // 3, 9), (count // 2, 40)):
        rows[first:first + size] = rows[first] + 0.11 * draw.normal(size=(size, width))
    for k in range(count - 20, count):
        rows[k] = rows[k - 1] + 0.2 * draw.normal(size=width)
    return [(int(i), [float(np.float32(x)) for x in v]) for i, v in zip(draw.permutation(count) * 3, rows)]


def test_links_match_all_cosines(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LEAST_SHARDS", 3)
    rows = made_up(3000, 24, 2)
    odd = [(-1, None), (-2, []), (-3, [0.0] * 24), (-4, [1.0, None]), (-5, [float("nan")] * 24), (-6, [float("inf"), 1.0]),
           (-7, [1.0]), (-8, [2.0, 0.0]), (-9, [1e30, 0.0]), (-10, [1e-30])]
    rows += odd + [(10_000 + k, rows[5][1]) for k in range(50)]
    given = spark.createDataFrame([(i, v, 1, 2) for i, v in [*rows, (None, [1.0])]], SCHEMA).repartition(4)
    found = {r.vec_id: r for r in vectors.linked_vectors(given).collect()}
    want = brute_force(rows)
    assert found.keys() == want.keys()
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert all(found[i].n_links <= n for i, (n, _) in want.items())
    assert sum(r.n_links for r in found.values()) >= 0.98 * sum(n for n, _ in want.values())
    assert np.mean([found[i].component_id == c for i, (_, c) in want.items()]) >= 0.98
    assert {i: (found[i].n_links, found[i].component_id) for i, _ in odd} == {i: want[i] for i, _ in odd}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (1, [1.0, 2.0])]])
def test_few_vectors(spark, rows):
    found = vectors.linked_vectors(spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA)).collect()
    assert [(r.vec_id, r.n_links, r.component_id, r.kept) for r in found] == [(1, len(rows) - 1, 1, True)] * len(rows)


def test_audit_widens_the_beam():
    """A graph whose links lead nowhere is searched with ever wider beams, at last by comparing all vectors."""
    matrix = np.random.default_rng(4).normal(size=(2000, 16))
    matrix = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)
    graph = vectors.Graph(matrix)
    assert graph.audited_beam(0.95) == vectors.LEAST_BEAM
    graph.levels[-1][:] = -1
    beam = graph.audited_beam(0.95)
    assert beam > vectors.LEAST_BEAM
    query, hit = graph.near(matrix[:50], 0.999, beam)
    assert sorted(zip(query, hit)) == [(k, k) for k in range(50)]
