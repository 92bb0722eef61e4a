"""Vector search and vector links against brute force, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendwatch.llm import vector_links, vector_search


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(30, 64))
    rows = [(n, [float(x) for x in centres[n % 30] + random.normal(size=64) * (0.09 if n % 3 else 0.5)], n % 2) for n in range(300)]
    rows += [(300, rows[1][1], 1), (301, [0.0] * 64, 1), (302, None, 1), (303, [float("nan")] * 64, 0), (304, [1.0], 0), (305, rows[1][1], None), rows[7]]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def usable(vectors):
    rows = {r.vec_id: r for r in vectors.collect() if r.embedding and len(r.embedding) == 64 and np.isfinite(r.embedding).all()}
    return rows, np.array([*rows]), np.array([r.embedding for r in rows.values()], float)


def test_search_equals_brute_force(vectors):
    _, ids, matrix = usable(vectors)
    whole = np.floor(64 * matrix)
    found: dict[int, list] = {}
    for r in vector_search.search(vectors, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for query in ids[ids % 20 == 0]:
        scores = whole @ whole[ids == query][0]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:5]
        assert found[query] == [(ids[i], int(scores[i])) for i in best]


def test_links_equal_brute_force(vectors):
    rows, ids, matrix = usable(vectors)
    with np.errstate(invalid="ignore"):
        unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        linked = unit @ unit.T >= 0.98
    labels = np.array([-1 - n if r.label is None else r.label for n, r in enumerate(rows.values())])
    linked &= labels[:, None] == labels[None, :]
    np.fill_diagonal(linked, False)
    assert linked.sum() > 100
    least = ids.copy()
    for _ in ids:
        least = np.minimum(least, np.where(linked, least[None, :], 1 << 60).min(axis=1))
    expected = {i: (int(n), int(c)) for i, n, c in zip(ids, linked.sum(axis=1), least, strict=True)}
    for r in vector_links.linked_vectors(vectors).collect():
        assert (r.n_links, r.component_id) == expected.get(r.vec_id, (0, r.vec_id))
        assert r.kept == (r.component_id == r.vec_id)


def test_chains_are_one_component(spark):
    """The ends of a chain are linked only through its largest id."""
    random = np.random.default_rng(7)
    rows = []
    for n in range(0, 300, 10):
        start, aside = np.linalg.qr(random.normal(size=(64, 2)))[0].T
        rows += [(n + i, [float(x) for x in np.cos(angle) * start + np.sin(angle) * aside], 0) for i, angle in ((1, 0.0), (5, 0.12), (3, 0.24))]
    found = vector_links.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {i: (2 if i % 10 == 5 else 1, i - i % 10 + 1, i % 10 == 1) for i, _, _ in rows}


def test_no_link_just_above_the_threshold_is_lost(spark):
    random = np.random.default_rng(11)
    rows = []
    for n in range(0, 2000, 2):
        start, aside = np.linalg.qr(random.normal(size=(64, 2)))[0].T
        rows += [(n, [float(x) for x in start], 0), (n + 1, [float(x) for x in 0.9801 * start + np.sqrt(1 - 0.9801**2) * aside], 0)]
    found = vector_links.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert found.where("n_links = 1 and component_id = vec_id - vec_id % 2").count() == len(rows)
