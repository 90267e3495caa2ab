"""Tile cover, pixel features and vector-tile round trip on shapes with known answers."""

import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from loomwork.functions import vector_tile as vt
from loomwork.operators import tiles

RES0 = tiles.LEVEL0_RESOLUTION


def _xy(u, v, level):
    res = RES0 / 2 ** level
    return tiles.GRID_X0 + u * res * 256, tiles.GRID_Y0 - v * res * 256


def _line(pid, name, rings_uv, level, height="12.5"):
    rings = []
    for ring in rings_uv:
        pts = ", ".join("%.6f %.6f" % _xy(u, v, level) for u, v in ring)
        rings.append(f"({pts})")
    return f"{pid},{pid + 1},{name},0,B0,POLYGON ({', '.join(rings)}),{height},POLYGON EMPTY"


def _square(u0, v0, u1, v1):
    return [(u0, v0), (u1, v0), (u1, v1), (u0, v1), (u0, v0)]


def test_polygon_ingest_drops_bad_lines(spark):
    # Invented building lines for the test.
    good = _line(1, "Hall", [_square(10.2, 20.2, 10.4, 20.4)], 5)
    lines = [
        good, good,
        "3,4,Bad,0,B0,MULTIPOLYGON EMPTY,1.0,MULTIPOLYGON EMPTY",
        "5,6,Cut,0,B0,POLYGON ((1 2, 3 4",
        "",
        "7,x,Bad id,0,B0,POLYGON ((1 1, 2 1, 2 2, 1 1)),3,POLYGON EMPTY",
        "8,9,,0,B0,POLYGON ((1 1, 2 1, 1 1)),,POLYGON EMPTY",
        "10,11,,0,B0,POLYGON ((1 1, 2 1, 2 2, 1 1)),,POLYGON EMPTY",
    ]
    p = tiles.parse_polygons(spark.createDataFrame([(x,) for x in lines], "line string")).orderBy("id").collect()
    assert [r.id for r in p] == [2, 11]
    assert p[1].name is None and p[1].height is None
    assert p[0].height == 12.5 and len(p[0].rings[0]) == 5


def _cover(spark, lines, levels):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    return tiles.tile_cover(tiles.parse_polygons(df), levels)


def test_cover_of_rectangles_matches_closed_box_rule(spark):
    level = 8
    rect = _square(10.25, 20.5, 12.75, 21.5)
    got = {(r.col, r.row) for r in _cover(spark, [_line(1, "R", [rect], level)], [level]).collect()}
    want = {(c, r) for c in range(10, 13) for r in range(20, 22)}
    assert got == want


def test_cover_counts_touching_and_skips_hole_tiles(spark):
    level = 6
    outer = _square(3.5, 3.5, 6.5, 6.5)
    hole = _square(3.75, 3.75, 6.25, 6.25)[::-1]
    got = {(r.col, r.row) for r in _cover(spark, [_line(1, "Holed", [outer, hole], level)], [level]).collect()}
    assert (4, 4) not in got and (5, 5) not in got and (3, 3) in got and (6, 6) in got


def test_cover_counts_edges_and_corners_that_touch(spark):
    def uv(*rings):
        return [[{"x": float(u), "y": float(v)} for u, v in r] for r in rings]

    rows = [
        (1, 0, uv(_square(4.0, 4.0, 4.5, 4.5))),
        (2, 0, uv([(7.5, 7.5), (8.0, 8.0), (7.5, 8.0), (7.5, 7.5)])),
        (3, 0, uv(_square(0.0, 0.0, 3.0, 3.0), _square(0.5, 0.5, 2.5, 2.5)[::-1])),
    ]
    df = spark.createDataFrame(rows, f"id long, level int, uv {tiles.RINGS}")
    got = {}
    for r in tiles.cover_grid(df).collect():
        got.setdefault(r.id, set()).add((r.col, r.row))
    assert got[1] == {(3, 3), (3, 4), (4, 3), (4, 4)}
    assert got[2] == {(7, 7), (7, 8), (8, 8), (8, 7)}
    assert (1, 1) not in got[3] and len(got[3]) == 5 * 5 - 1


def test_features_area_and_clip(spark):
    level = 10
    big = _square(7.9, 7.9, 9.1, 9.1)
    tiny = _square(3.0001, 3.0001, 3.0002, 3.0002)
    df = spark.createDataFrame([(x,) for x in [_line(1, "Big", [big], level), _line(3, "Tiny", [tiny], level)]], "line string")
    polys = tiles.parse_polygons(df)
    feats = tiles.tile_features(polys, tiles.tile_cover(polys, [level])).collect()
    assert {r.id for r in feats} == {2}
    inner = [r for r in feats if (r.col, r.row) == (8, 8)][0]
    assert math.isclose(inner.area_px, (4096 + 32) ** 2, rel_tol=1e-6)
    for r in feats:
        xs = [p.x for ring in r.rings for p in ring]
        assert min(xs) >= -16 and max(xs) <= 4112


def test_vector_tile_round_trip():
    ext = [(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)]
    hole = [(2, 2), (2, 4), (4, 4), (4, 2), (2, 2)]
    data = vt.encode_tile("buildings", [(7, {"id": 7, "name": "A", "height": None}, [ext[::-1], hole])])
    (f,) = vt.decode_tile(data)
    assert f["id"] == 7 and f["attrs"] == {"id": 7, "name": "A"}
    assert vt.signed_area(f["rings"][0][:-1]) > 0 and vt.signed_area(f["rings"][1][:-1]) < 0
    assert sorted(f["rings"][0][:-1]) == sorted(ext[:-1])


def test_tile_name_expression(spark):
    df = spark.createDataFrame([(12, 345, 3)], "c long, r long, l int")
    assert df.select(tiles.tile_name(F.col("c"), F.col("r"), F.col("l"))).first()[0] == "543_21_3"


def test_join_free_path_equals_cover_then_join(spark, sf001):
    polys = tiles.parse_polygons(spark.read.parquet(f"{sf001}/building_lines.parquet"))
    levels = [0, 9, 16]

    def rows(df):
        return sorted((r.id, r.level, r.col, r.row, round(r.area_px, 6), str(r.rings)) for r in df.collect())

    direct = tiles.pixel_features(tiles.covered_shapes(polys, levels))
    joined = tiles.tile_features(polys, tiles.tile_cover(polys, levels))
    assert rows(direct) == rows(joined)
    full = tiles.tile_pyramid(polys, direct).select("level", "name", "features", "data")
    via = tiles.tile_pyramid(polys, joined).select("level", "name", "features", "data")
    assert sorted(tuple(r) for r in full.collect()) == sorted(tuple(r) for r in via.collect())


def test_named_tiles_hold_their_features(spark, sf001, tmp_path):
    polygons = tiles.parse_polygons(spark.read.parquet(f"{sf001}/building_lines.parquet")).cache()
    tiles.store_levels(polygons, f"{tmp_path}/tiles", [5, 6])
    features = {(r.id, r.col, r.row): r for r in tiles.tile_features(polygons, tiles.tile_cover(polygons, [6])).collect()}
    places = sorted({(c, r) for _, c, r in features})
    names = [f"{c}_{r}" for c, r in places[::2]]
    stored = spark.read.parquet(f"{tmp_path}/tiles")
    found = tiles.tiles_by_name(stored, 6, names + names[:2] + ["0_0", "no tile"])
    plan = found._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(level" in plan and "PushedFilters: [In(name" in plan
    rows, attributes = found.collect(), {r.id: (r.name, r.height) for r in polygons.collect()}
    assert {(r.id, r.col, r.row) for r in rows} == {k for k in features if k[1:] in places[::2]} and len(rows) == len({(r.id, r.col, r.row) for r in rows})
    for r in rows:
        assert (r.level, r.layer, r.name, r.height) == (6, tiles.LAYER, *attributes[r.id])
        assert abs(r.area - features[r.id, r.col, r.row].area_px / 256) < 0.05 and r.geometry.startswith("POLYGON ((")
    assert tiles.tiles_by_name(stored, 6, ["0_0"]).count() == 0


def test_stored_tile_is_read_feature_by_feature():
    outline = [[(0, 0), (10, 0), (10, 10), (0, 0)]]
    data = vt.encode_tile("buildings", [(k, {"id": k}, outline) for k in range(25_000)])
    frames = tiles._stored_features(iter([pd.DataFrame({"name": ["0_0_6"], "data": [data]})]))
    found = [list(f["id"]) for f in frames]
    assert max(map(len, found)) <= tiles.FRAME_ROWS and sum(found, []) == list(range(25_000))


def test_features_evaluate_the_cover_once(spark, sf001):
    polygons = tiles.parse_polygons(spark.read.parquet(f"{sf001}/building_lines.parquet"))
    plan = tiles.tile_features(polygons)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Union" not in plan


def test_busy_tile_is_not_gathered_as_a_list(spark, sf001):
    polygons = tiles.parse_polygons(spark.read.parquet(f"{sf001}/building_lines.parquet"))
    assert "collect_list" not in tiles.tile_pyramid(polygons)._jdf.queryExecution().optimizedPlan().toString()


def test_outlines_of_a_batch_are_encoded_like_single_ones():
    rng = random.Random(5)
    shapes = []
    for _ in range(400):
        rings = [[(rng.randint(-16, 40), rng.randint(-16, 4112)) for _ in range(rng.randint(1, 7))] for _ in range(rng.randint(1, 3))]
        shapes.append([[p for p in ring for _ in range(rng.randint(1, 2))] + [ring[0]] for ring in rings])
    first = np.cumsum([0, *map(len, shapes)])
    rings = [ring for shape in shapes for ring in shape]
    x, y = (np.array([p[k] for ring in rings for p in ring]) for k in (0, 1))
    data, sizes = vt.encode_polygons(first, np.repeat(np.arange(len(rings)), [*map(len, rings)]), x, y)
    ends = np.cumsum([0, *sizes])
    assert [data[a:b].tobytes() for a, b in zip(ends, ends[1:])] == [vt._packed(vt.encode_polygon(shape)) for shape in shapes]
