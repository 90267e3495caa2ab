"""Clusters and whitened components of embeddings against plain computations.  All vectors here are made up for the tests."""

import hashlib

import numpy as np
import pytest

from loomwork.llm import centroids, whitening
from loomwork.sources.tables import read_table

SCHEMA = "vec_id long, embedding array<float>, key string, x int, cluster int, n long"


@pytest.fixture(scope="module")
def vectors():
    """Clumped vectors with repeated rows, exact ties and unusable ones."""
    draw = np.random.default_rng(7)
    clumps = draw.normal(size=(6, 4))
    rows = [(i, (clumps[i % 6] + 0.3 * draw.normal(size=4)).astype("float32").tolist()) for i in range(300)]
    rows += rows[:20] + [(400 + i, [float(i % 2), 0.0, 0.0, 0.0]) for i in range(8)]
    rows += [(500, None), (501, []), (502, [1.0, None, 2.0, 3.0]), (503, [1.0, float("nan"), 2.0, 3.0]), (504, [float("inf"), 0.0, 0.0, 0.0]), (505, [1.0, 2.0])]
    return rows


def _usable(rows):
    return [(k, v) for k, v in rows if v is not None and len(v) == 4 and all(c is not None and np.isfinite(c) for c in v)]


def _frame(spark, rows):
    return spark.createDataFrame([(k, v, "a", 1, 2, 3) for k, v in rows], SCHEMA)


def _plain_clusters(rows, clusters, rounds):
    """Nearest centroid by comparing all of them."""
    x = [[int(np.floor(1024 * float(np.float32(c)))) for c in v] for _, v in rows]
    first = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"3:{rows[i][0]}".encode()).hexdigest(), x[i]))[:clusters]
    centres = [x[i] for i in first]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centres))

    for _ in range(rounds):
        found = [near(v)[1] for v in x]
        for c in set(found):
            mine = [v for v, f in zip(x, found) if f == c]
            centres[c] = [sum(column) // len(mine) for column in zip(*mine)]
    return [(k, *near(v)[::-1]) for (k, _), v in zip(rows, x)], centres


@pytest.mark.parametrize("clusters,rounds", [(8, 10), (40, 3), (1, 2), (1000, 1)])
def test_clusters_equal_a_comparison_with_every_centroid(spark, vectors, clusters, rounds):
    found = centroids.cluster(_frame(spark, vectors), width=4, clusters=clusters, rounds=rounds).collect()
    expected, centres = _plain_clusters(_usable(vectors), clusters, rounds)
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in found) == sorted(expected)
    for r in found:
        assert r["inertia"] == sum(d for _, _, d in expected)
        assert r["cluster_inertia"] == sum(d for _, c, d in expected if c == r["cluster"])
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centres[r["cluster"]])).encode()).hexdigest()


def test_search_stops_early_and_keeps_ties():
    draw = np.random.default_rng(1)
    centres, x = draw.integers(-5, 6, size=(60, 2)), draw.integers(-6, 7, size=(500, 2))
    between, lists = centroids.neighbour_lists(centres)
    found, distance = centroids.nearest(x, centres, between, lists)
    every = ((x[:, None] - centres[None]) ** 2).sum(axis=2)
    assert (found == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_nothing_to_cluster_or_whiten(spark, vectors):
    for rows in ([], [r for r in vectors if r[0] in (500, 501, 502, 503)]):
        assert centroids.cluster(_frame(spark, rows), width=4).count() == 0
        assert whitening.whiten(_frame(spark, rows)).count() == 0
    assert whitening.whiten(_frame(spark, [(1, [1.0, 2.0])] * 3)).count() == 0


def test_components_beyond_exact_distances_are_refused(spark):
    with pytest.raises(Exception, match="beyond"):
        centroids.cluster(_frame(spark, [(1, [1e12] * 4)]), width=4).collect()


def _assert_white(found, rows, width):
    """``found`` against numpy's eigenvectors in double precision."""
    x = np.array([[int(np.floor(64 * float(np.float32(c)))) + 1_000_000 for c in v] for _, v in rows], dtype=np.int64)
    n, centred = len(x), x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    components = min(width, 32)
    assert len(found) == n * components
    sums = x.sum(axis=0).tolist()
    keys, deviation = {}, {}
    for (k, _), v, c in zip(rows, x.tolist(), centred):
        keys[k] = c
        deviation[k] = sum((n * a - s) ** 2 for a, s in zip(v, sums))
    signs = {}
    for r in found:
        at = r["component"] - 1
        plain = keys[r["vec_id"]] @ directions[:, at] / np.sqrt(values[at])
        if abs(plain) > 0.1:
            signs.setdefault(at, np.sign(plain * r["whitened"]))
        assert abs(plain - signs.get(at, 1) * r["whitened"]) < 1e-6 or abs(plain) <= 0.1
        assert (r["n"], int(r["deviation"])) == (n, deviation[r["vec_id"]])
        assert abs(r["explained"] / (values[at] / values.sum()) - 1) < 1e-9 and r["identity_error"] < 1e-9


def test_whitened_components_equal_plain_ones(spark, vectors, sf001):
    _assert_white(whitening.whiten(_frame(spark, vectors)).collect(), _usable(vectors), 4)
    given = read_table(spark, sf001, "embeddings")
    _assert_white(whitening.whiten(given).collect(), [(r["vec_id"], r["embedding"]) for r in given.collect()], 64)


def test_directions_without_variance_are_left_out(spark):
    draw = np.random.default_rng(2)
    rows = [(i, [float(a), float(a), 1.0, float(b)]) for i, (a, b) in enumerate(draw.normal(size=(50, 2)))]
    assert {r["component"] for r in whitening.whiten(_frame(spark, rows)).collect()} == {1, 2}


@pytest.mark.parametrize("values", [
    np.linspace(1, 2, 40), np.r_[np.ones(6), 1 + 1e-7 * np.arange(6), np.linspace(2, 3, 28)], np.r_[np.zeros(20), np.ones(20)], np.geomspace(1, 1e-8, 40)])
def test_eigenvectors_of_clustered_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(40, 40)))[0]
    given = (turn * values) @ turn.T
    given = (given + given.T) / 2
    found, vectors = whitening.eigen(given)
    assert np.abs(given @ vectors - vectors * found).max() < 1e-13
    assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-12
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-13


def test_deviations_stay_exact_beyond_64_bits():
    centre = whitening.Centre(10**12, (5 * 10**11, -3))
    x = np.array([[1000, -2000], [0, 0]])
    assert [int(d) for d in centre.deviations(x)] == [sum((10**12 * a - s) ** 2 for a, s in zip(v, centre.sums)) for v in x.tolist()]
