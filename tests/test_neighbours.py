"""Nearest buildings against a comparison of all outlines.  The outlines are made up for the tests."""

import random

import numpy as np
import pytest

from loomwork.operators import neighbours
from loomwork.operators.tiles import parse_polygons

SCHEMA = "id bigint, name string, height double, rings array<array<struct<x:double,y:double>>>"


def _square(x, y, size):
    x, y = float(x), float(y)
    return [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]


def _edges(rings):
    found = [(*a, *b) for ring in rings for a, b in zip(ring, ring[1:])]
    return np.array(found, dtype=float).T, np.array([len(found)])


def _distance(a, b):
    return neighbours.area_distances(*_edges(a), *_edges(b))[0]


@pytest.mark.parametrize("a,b,expected", [
    ([_square(0, 0, 1)], [_square(4, 5, 1)], 5.0),  # corner to corner
    ([_square(0, 0, 1)], [_square(3, 0.5, 9)], 2.0),
    ([_square(0, 0, 2)], [_square(2, 2, 1)], 0.0),  # a shared corner
    ([_square(0, 0, 2)], [_square(1, 1, 5)], 0.0),
    ([_square(0, 0, 9)], [_square(4, 4, 1)], 0.0),  # inside the area
    ([_square(0, 0, 9), _square(2, 2, 5)], [_square(3, 4, 2)], 1.0),  # inside the hole
    ([_square(0, 0, 9), _square(2, 2, 5)], [_square(2, 4, 2)], 0.0),  # at the hole's border
    ([_square(0, 0, 9), _square(2, 2, 5)], [_square(0.5, 0.5, 1)], 0.0),
    ([_square(0, 0, 9), _square(1, 1, 7)], [_square(2, 2, 5), _square(3, 3, 3)], 1.0),  # ring within ring
    ([[(0, 3), (9, 3), (9, 4), (0, 4), (0, 3)]], [[(4, 0), (5, 0), (5, 9), (4, 9), (4, 0)]], 0.0),  # a cross without a corner inside
    ([[(0, 0), (4, 0), (0, 3), (0, 0)]], [[(4, 3), (5, 3), (5, 4), (4, 3)]], 2.4),  # corner to slanted edge
])
def test_distances_between_areas(a, b, expected):
    assert _distance(a, b) == pytest.approx(expected, abs=1e-12) and _distance(a, b) == _distance(b, a)


def _compare_all(rows):
    """The nearest other id of every row, by measuring every pair."""
    answers = []
    for number, rings in rows:
        others = [(o, r) for o, r in rows if o != number]
        mine, theirs = [_edges(rings)] * len(others), [_edges(r) for _, r in others]
        if not others:
            answers.append((number, None, None))
            continue
        distances = neighbours.area_distances(np.hstack([e for e, _ in mine]), np.hstack([n for _, n in mine]), np.hstack([e for e, _ in theirs]), np.hstack([n for _, n in theirs]))
        answers.append((number, *min(zip(distances.tolist(), (o for o, _ in others)))[::-1]))
    return sorted(answers, key=str)


def _found(frame):
    return sorted(map(tuple, neighbours.nearest_buildings(frame).collect()), key=str)


def test_search_equals_a_comparison_of_all_pairs(spark):
    draw = random.Random(8)
    # A dense town, a few large outlines over it, copies, repeated ids, and remote buildings.
    rows = [(i, [_square(draw.uniform(0, 300), draw.uniform(0, 300), draw.choice([0.5, 3, 8]))]) for i in range(150)]
    rows += [(200, [_square(-50, -50, 500), _square(-20, -20, 400)]), (201, [_square(310, 0, 60)]), (202, [_square(9_000, 40_000, 5)]), (203, [_square(9_500, 40_000, 5)]),
             (204, [_square(-900_000, 0, 2)])]
    rows += [(300 + i, rows[7][1]) for i in range(30)] + [(5, [_square(100, 100, 1)]), (5, [_square(101, 100, 1)])] + rows[:5]
    frame = spark.createDataFrame([(i, "x", None, r) for i, r in rows], SCHEMA)
    assert _found(frame) == _compare_all(rows)


def test_buildings_without_another(spark):
    assert _found(spark.createDataFrame([], SCHEMA)) == []
    same = [(1, "x", None, [_square(0, 0, 1)]), (1, "y", 2.0, [_square(0, 0, 1)]), (1, "x", None, [_square(9, 0, 1)])]
    assert _found(spark.createDataFrame(same, SCHEMA)) == [(1, None, None)] * 3


def test_given_outlines(spark, data_root):
    for folder in ("sf0.001", "odd"):
        buildings = parse_polygons(spark.read.parquet(f"{data_root}/{folder}/building_lines.parquet"))
        rows = [(r["id"], [[(p["x"], p["y"]) for p in ring] for ring in r["rings"]]) for r in buildings.collect()]
        assert _found(buildings) == _compare_all(rows)
