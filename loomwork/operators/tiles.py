"""Map tiling of building outlines: ingest, tile cover, pixel features, vector tiles.

Grid: origin (x0, y0), 256-pixel tiles and a level-0 resolution in metres per
pixel, halved at each level.  For a point (x, y), u = (x - x0)/res/256 and
v = (y0 - y)/res/256; tile (col, row) is the closed square [col, col+1] x
[row, row+1] in (u, v).

Cover and pixel conversion are Spark expressions (explode over levels and
candidate tiles, exact segment/box and point-in-polygon tests with higher-order
functions).  Clipping and the encoding of outlines work on whole Arrow batches; the
grouping of features into tiles is one shuffle and sort on (level, col, row), and
tiny shapes are dropped before it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from loomwork.functions import vector_tile
from loomwork.session import output_dir
from loomwork.sources.tables import read_table

# Tiling grid of the map: origin, level-0 metres per pixel, tile size in pixels, levels built.
GRID_X0 = -5466274.966255
GRID_Y0 = 10345174.966255
LEVEL0_RESOLUTION = 8669.8840064346805
TILE_PIXELS = 256
LEVELS = list(range(0, 17))

# Vector-tile extent and clip buffer (pixels), and the minimum pixel area kept.
EXTENT = 4096
BUFFER = 16
MIN_AREA = 1.0
LAYER = "buildings"

POINT = "struct<x:double,y:double>"
RINGS = f"array<array<{POINT}>>"

_NUM = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_POINT_RE = rf"^\s*({_NUM})\s+({_NUM})\s*$"


# ---------------------------------------------------------------- ingest


def parse_polygons(lines: DataFrame) -> DataFrame:
    """id, name, height and rings of the first POLYGON of each building line; bad lines dropped."""
    d = lines.select("line").distinct()
    at = F.instr(F.col("line"), "POLYGON")
    prefix = F.substring(F.col("line"), F.lit(1), at - 1)
    rest = F.substring(F.col("line"), at, F.length("line"))
    head = F.split(F.regexp_replace(prefix, ",$", ""), ",", -1)
    body = F.regexp_extract(rest, r"^POLYGON\s*\(\((.*?)\)\)", 1)
    height = F.regexp_extract(rest, r"^POLYGON\s*\(\(.*?\)\)\s*,([^,]*)", 1)
    d = d.select(
        at.alias("_at"), prefix.alias("_prefix"), head.alias("_head"), body.alias("_body"), height.alias("_height"),
    )
    rings_text = F.split(F.col("_body"), r"\)\s*,\s*\(", -1)
    rings = F.transform(
        rings_text,
        lambda r: F.transform(
            F.split(r, ",", -1),
            lambda p: F.struct(
                F.regexp_extract(p, _POINT_RE, 1).try_cast("double").alias("x"),
                F.regexp_extract(p, _POINT_RE, 2).try_cast("double").alias("y"),
            ),
        ),
    )
    d = d.withColumn("_rings", rings)
    ok = (
        (F.col("_at") > 0)
        & F.col("_prefix").endswith(",")
        & (F.size("_head") == 5)
        & F.get(F.col("_head"), 1).rlike(r"^[+-]?[0-9]+$")
        & (F.col("_body") != "")
        & F.forall("_rings", lambda r: (F.size(r) >= 4) & F.forall(r, lambda p: p["x"].isNotNull() & p["y"].isNotNull()))
    )
    kept = d.filter(F.coalesce(ok, F.lit(False)))
    name = F.get(F.col("_head"), 2)
    return kept.select(
        F.get(F.col("_head"), 1).try_cast("bigint").alias("id"),
        F.when(F.trim(name) != "", name).alias("name"),
        F.trim(F.col("_height")).try_cast("double").alias("height"),
        F.col("_rings").cast(RINGS).alias("rings"),
    )


# ---------------------------------------------------------------- cover


def _resolution(level: Column) -> Column:
    return F.lit(LEVEL0_RESOLUTION) / F.pow(F.lit(2.0), level.cast("double"))


def to_grid(rings: Column, level: Column) -> Column:
    """Rings in (u, v) tile units at ``level``."""
    res = _resolution(level)
    return F.transform(
        rings,
        lambda r: F.transform(
            r,
            lambda p: F.struct(
                ((p["x"] - F.lit(GRID_X0)) / res / F.lit(float(TILE_PIXELS))).alias("x"),
                ((F.lit(GRID_Y0) - p["y"]) / res / F.lit(float(TILE_PIXELS))).alias("y"),
            ),
        ),
    )


def segments(rings: Column) -> Column:
    """All edges of all rings as structs (x1, y1, x2, y2)."""
    return F.flatten(
        F.transform(
            rings,
            lambda r: F.transform(
                F.sequence(F.lit(0), F.size(r) - 2),
                lambda i: F.struct(
                    F.get(r, i)["x"].alias("x1"), F.get(r, i)["y"].alias("y1"),
                    F.get(r, i + 1)["x"].alias("x2"), F.get(r, i + 1)["y"].alias("y2"),
                ),
            ),
        )
    )


def _segment_hits_box(s: Column, c: Column, r: Column) -> Column:
    """Closed segment meets the closed unit box [c, c+1] x [r, r+1] (Liang-Barsky)."""
    dx, dy = s["x2"] - s["x1"], s["y2"] - s["y1"]
    lo_x, hi_x = c.cast("double"), c.cast("double") + 1.0
    lo_y, hi_y = r.cast("double"), r.cast("double") + 1.0
    ta, tb = F.try_divide(lo_x - s["x1"], dx), F.try_divide(hi_x - s["x1"], dx)
    tc, td = F.try_divide(lo_y - s["y1"], dy), F.try_divide(hi_y - s["y1"], dy)
    x_ok = F.when(dx == 0, (s["x1"] >= lo_x) & (s["x1"] <= hi_x)).otherwise(F.lit(True))
    y_ok = F.when(dy == 0, (s["y1"] >= lo_y) & (s["y1"] <= hi_y)).otherwise(F.lit(True))
    t0 = F.greatest(
        F.lit(0.0),
        F.when(dx == 0, F.lit(0.0)).otherwise(F.least(ta, tb)),
        F.when(dy == 0, F.lit(0.0)).otherwise(F.least(tc, td)),
    )
    t1 = F.least(
        F.lit(1.0),
        F.when(dx == 0, F.lit(1.0)).otherwise(F.greatest(ta, tb)),
        F.when(dy == 0, F.lit(1.0)).otherwise(F.greatest(tc, td)),
    )
    return x_ok & y_ok & (t0 <= t1)


def _inside_ring(ring: Column, px: Column, py: Column) -> Column:
    """Ray-casting parity test of a point against one closed ring."""
    crossings = F.size(
        F.filter(
            F.sequence(F.lit(0), F.size(ring) - 2),
            lambda i: (
                (F.get(ring, i)["y"] > py) != (F.get(ring, i + 1)["y"] > py)
            ) & (
                px < F.try_divide(
                    (F.get(ring, i + 1)["x"] - F.get(ring, i)["x"]) * (py - F.get(ring, i)["y"]),
                    F.get(ring, i + 1)["y"] - F.get(ring, i)["y"],
                ) + F.get(ring, i)["x"]
            ),
        )
    )
    return F.pmod(crossings, F.lit(2)) == 1


def _inside_area(rings: Column, px: Column, py: Column) -> Column:
    holes = F.slice(rings, 2, F.greatest(F.size(rings) - 1, F.lit(0)))
    return _inside_ring(F.get(rings, 0), px, py) & ~F.exists(holes, lambda h: _inside_ring(h, px, py))


def _leveled(polygons: DataFrame, levels: list[int] | None, keep: list[str]) -> DataFrame:
    levels = levels if levels is not None else LEVELS
    lv = polygons.select(
        "id", "rings", *keep, F.explode(F.array(*[F.lit(x) for x in levels])).alias("level")
    )
    return lv.select("id", "level", to_grid(F.col("rings"), F.col("level")).alias("uv"), *keep)


def tile_cover(polygons: DataFrame, levels: list[int] | None = None) -> DataFrame:
    """(id, level, col, row) for every tile whose closed square meets the polygon's area."""
    return cover_grid(_leveled(polygons, levels, [])).select("id", "level", "col", "row")


def covered_shapes(polygons: DataFrame, levels: list[int] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Covered tiles with the polygon's (u, v) rings and the ``keep`` columns carried along,
    so pixel features need no join back to the polygons."""
    return cover_grid(_leveled(polygons, levels, keep or []))


def cover_grid(lv: DataFrame) -> DataFrame:
    """Tiles met by rings already in (u, v) units (columns id, level, uv; other columns are kept).

    Candidates come from the bounding box; a candidate counts when an edge of
    any ring touches the square, or, failing that, when a corner of the square
    lies inside the exterior and outside every hole.  A shape with a single
    candidate lies within that square and needs no test."""
    extra = [c for c in lv.columns if c not in ("id", "level", "uv")]
    pts = F.flatten(F.col("uv"))
    xs, ys = F.transform(pts, lambda p: p["x"]), F.transform(pts, lambda p: p["y"])
    lv = lv.select(
        "id", "level", "uv", *extra,
        F.ceil(F.array_min(xs) - 1).alias("_c0"), F.floor(F.array_max(xs)).alias("_c1"),
        F.ceil(F.array_min(ys) - 1).alias("_r0"), F.floor(F.array_max(ys)).alias("_r1"),
    ).withColumn("_one", (F.col("_c0") == F.col("_c1")) & (F.col("_r0") == F.col("_r1")))
    lv = lv.withColumn("_segs", F.when(~F.col("_one"), segments(F.col("uv"))))
    cand = lv.withColumn("col", F.explode(F.sequence("_c0", "_c1"))).withColumn("row", F.explode(F.sequence("_r0", "_r1")))
    hit = F.col("_one") | F.exists("_segs", lambda s: _segment_hits_box(s, F.col("col"), F.col("row"))) | _inside_area(
        F.col("uv"), F.col("col").cast("double"), F.col("row").cast("double")
    )
    return cand.filter(hit).select("id", F.col("level").cast("int").alias("level"),
                                   F.col("col").cast("long").alias("col"), F.col("row").cast("long").alias("row"),
                                   "uv", *extra)


# ---------------------------------------------------------------- features


def _points(shapes: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shapes as flat arrays: the shape of each ring, the ring of each point, and the points' x and y."""
    rings = shapes.flatten()
    points = rings.flatten()
    shape = np.repeat(np.arange(len(shapes)), pc.list_value_length(shapes).to_numpy(zero_copy_only=False))
    ring = np.repeat(np.arange(len(rings)), pc.list_value_length(rings).to_numpy(zero_copy_only=False))
    return shape, ring, points.field("x").to_numpy(zero_copy_only=False), points.field("y").to_numpy(zero_copy_only=False)


def _shapes(n: int, shape: np.ndarray, ring: np.ndarray, x: np.ndarray, y: np.ndarray) -> pa.Array:
    """The reverse of ``_points`` for ``n`` shapes; rings without points are left out."""
    used, ring = np.unique(ring, return_inverse=True)
    points = pa.StructArray.from_arrays([pa.array(x, pa.int32()), pa.array(y, pa.int32())], ["x", "y"])
    rings = pa.ListArray.from_arrays(pa.array(np.searchsorted(ring, np.arange(len(used) + 1)), pa.int32()), points)
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(shape[used], np.arange(n + 1)), pa.int32()), rings)


def _ends(ring: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point the first and the last point of its ring."""
    return np.searchsorted(ring, ring), np.searchsorted(ring, ring, "right") - 1


def _clip(ring: np.ndarray, x: np.ndarray, y: np.ndarray, lo: float, hi: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sutherland-Hodgman clip of open rings to the square [lo, hi]^2."""
    for axis, bound, above in ((0, lo, True), (0, hi, False), (1, lo, True), (1, hi, False)):
        first, last = _ends(ring)
        at = np.arange(len(ring))
        before = np.where(at == first, last, at - 1)
        c = (x, y)[axis]
        inside = c >= bound if above else c <= bound
        crosses = inside != inside[before]
        t = np.divide(bound - c[before], c - c[before], out=np.zeros(len(c)), where=crosses)
        keep = np.stack([crosses, inside], 1)
        x, y = (np.stack([v[before] + t * (v - v[before]), v], 1)[keep] for v in (x, y))
        ring = np.repeat(ring, 2).reshape(-1, 2)[keep]
    return ring, x, y


def _area_open(pts: list[tuple[float, float]]) -> float:
    if len(pts) < 3:
        return 0.0
    s = 0.0
    for (x1, y1), (x2, y2) in zip(pts, pts[1:] + pts[:1]):
        s += x1 * y2 - x2 * y1
    return abs(s) / 2.0


def _shape_areas(n: int, shape: np.ndarray, areas: np.ndarray) -> np.ndarray:
    """Area of each shape's first ring less those of its other rings."""
    exterior = np.ones(len(shape), bool)
    exterior[1:] = shape[1:] != shape[:-1]
    return np.bincount(shape, np.where(exterior, areas, -areas), n)


def _pixels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shapes in integer pixels of their tile, trunc((u - col) * extent) and likewise for v, without tiny ones, clipped to the buffer."""
    lo, hi = -BUFFER, EXTENT + BUFFER
    for batch in batches:
        shape, ring, x, y = _points(batch["uv"])
        n, rings, owner = len(batch), len(shape), shape[ring]
        x, y = (np.trunc((v - batch[c].to_numpy()[owner]) * EXTENT) for v, c in ((x, "col"), (y, "row")))
        first, last = _ends(ring)
        at = np.arange(len(ring))
        after = np.minimum(at + 1, last)
        areas = np.abs(np.bincount(ring, x * y[after] - x[after] * y, rings)) / 2.0
        area = _shape_areas(n, shape, areas)
        large = area >= MIN_AREA
        out = np.bincount(owner, (x < lo) | (x > hi) | (y < lo) | (y > hi), n) > 0

        def made(kept: np.ndarray, area: np.ndarray, ring: np.ndarray, x: np.ndarray, y: np.ndarray) -> pa.RecordBatch:
            mine = kept[shape[ring]]
            number = np.cumsum(kept) - 1
            found = _shapes(int(kept.sum()), number[shape], ring[mine], x[mine].astype(np.int32), y[mine].astype(np.int32))
            rest = batch.filter(pa.array(kept)).drop_columns(["uv"])
            names = ["id", "level", "col", "row"]
            extra = [c for c in rest.schema.names if c not in names]
            return pa.RecordBatch.from_arrays([*(rest[c] for c in names), pa.array(area[kept]), found, *(rest[c] for c in extra)],
                                              [*names, "area_px", "rings", *extra])

        yield made(large & ~out, area, ring, x, y)
        closing = (at == last) & (at != first) & (x == x[first]) & (y == y[first])
        cut = (large & out)[owner] & ~closing
        ring, x, y = _clip(ring[cut], x[cut], y[cut], float(lo), float(hi))
        first, last = _ends(ring)
        at = np.arange(len(ring))
        after = np.where(at == last, first, at + 1)
        areas = np.where(np.bincount(ring, minlength=rings) < 3, 0.0, np.abs(np.bincount(ring, x * y[after] - x[after] * y, rings)) / 2.0)
        exterior = np.ones(rings, bool)
        exterior[1:] = shape[1:] != shape[:-1]
        kept = np.bincount(shape, exterior & (areas > 0), n) > 0
        held = (areas > 0)[ring]
        ends = np.where(at == last, 2, 1) * held  # the first point comes again at the end
        again = np.repeat(at, ends)
        closes = np.zeros(len(again), bool)
        closes[1:] = again[1:] == again[:-1]
        again = np.where(closes, first[again], again)
        yield made(kept, _shape_areas(n, shape, areas), ring[again], np.rint(x[again]), np.rint(y[again]))


def pixel_features(covered: DataFrame) -> DataFrame:
    """Pixel features of covered shapes (id, level, col, row, uv, ...): tiny shapes dropped before
    clipping, then clipped to the buffer.  Extra columns are carried along."""
    extra = [c for c in covered.columns if c not in ("id", "level", "col", "row", "uv")]
    kinds = {f.name: f.dataType.simpleString() for f in covered.schema}
    schema = [*(f"{c} {kinds[c]}" for c in ("id", "level", "col", "row")), "area_px double", "rings array<array<struct<x:int,y:int>>>",
              *(f"{c} {kinds[c]}" for c in extra)]
    return covered.mapInArrow(_pixels, ", ".join(schema))


def tile_features(polygons: DataFrame, cover: DataFrame | None = None) -> DataFrame:
    """Pixel features per covered tile; the rows of a given ``cover`` are joined back to the rings by id."""
    if cover is None:
        return pixel_features(covered_shapes(polygons))
    j = cover.select("id", "level", "col", "row").join(polygons.select("id", "rings"), "id")
    return pixel_features(j.select("id", "level", "col", "row", to_grid(F.col("rings"), F.col("level")).alias("uv")))


# ---------------------------------------------------------------- pyramid


def tile_name(col: Column, row: Column, level: Column) -> Column:
    """reverse('col_row') + '_' + level, e.g. col 12, row 345, level 3 -> '543_21_3'."""
    return F.concat(F.reverse(F.concat_ws("_", col.cast("string"), row.cast("string"))), F.lit("_"), level.cast("string"))


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features with their rings encoded for the tile."""
    for batch in batches:
        shape, ring, x, y = _points(batch["rings"])
        first = np.searchsorted(shape, np.arange(len(batch) + 1))
        data, sizes = vector_tile.encode_polygons(first, ring, x.astype(np.int64), y.astype(np.int64))
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        outlines = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(ends), pa.py_buffer(data)])
        names = ["level", "col", "row", "id", "name", "height"]
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), outlines], [*names, "outline"])


def _assembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tiles of features that come sorted by tile and id; only the tile at hand is held, as bytes."""
    def made() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip((*tile, count, writer.data()), kinds)],
                                          ["level", "col", "row", "features", "data"])

    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
    tile, count, writer = None, 0, None
    done: list[pa.RecordBatch] = []
    for batch in batches:
        for level, col, row, key, name, height, outline in zip(*(c.to_pylist() for c in batch.columns)):
            if (level, col, row) != tile:
                if tile:
                    done.append(made())
                tile, count, writer = (level, col, row), 0, vector_tile.TileWriter(LAYER)
            writer.add(key, {"id": key, "name": name, "height": None if height is None or height != height else height}, outline)
            count += 1
        if done:
            yield from pa.Table.from_batches(done).combine_chunks().to_batches()
            done = []
    if tile:
        yield made()


def tile_pyramid(polygons: DataFrame, features: DataFrame | None = None) -> DataFrame:
    """One encoded vector tile per non-empty (level, col, row); attributes are joined to given ``features`` by id."""
    if features is None:
        return encoded_tiles(pixel_features(covered_shapes(polygons, keep=["name", "height"])))
    return encoded_tiles(features.join(polygons.select("id", "name", "height"), "id"))


def encoded_tiles(features: DataFrame) -> DataFrame:
    """One encoded vector tile for all features (with name and height) of each (level, col, row).

    Outlines are encoded before the one shuffle, so the task that writes a busy tile only strings bytes together."""
    place = ["level", "col", "row"]
    ready = features.select(F.col("level").cast("int"), "col", "row", "id", "name", "height", "rings").mapInArrow(
        _outlines, "level int, col long, row long, id long, name string, height double, outline binary")
    tiles = ready.repartition(*place).sortWithinPartitions(*place, "id").mapInArrow(
        _assembled, "level int, col long, row long, features int, data binary")
    return tiles.select("level", tile_name(F.col("col"), F.col("row"), F.col("level")).alias("name"), "features", "data")


QUERY_SCHEMA = StructType([
    StructField("level", IntegerType()), StructField("name", StringType()), StructField("layer", StringType()),
    StructField("feature_id", LongType()), StructField("attributes", StringType()), StructField("wkt", StringType()),
])


FRAME_ROWS = 10_000


def _frames(rows: Iterator[tuple], schema: StructType) -> Iterator[pd.DataFrame]:
    """Rows in frames of bounded size."""
    for some in batched(rows, FRAME_ROWS):
        yield pd.DataFrame(some, columns=schema.names)


def _expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows() -> Iterator[tuple]:
        for pdf in batches:
            for level, name, data in zip(pdf["level"], pdf["name"], pdf["data"]):
                for feat in vector_tile.read_tile(data):
                    scale = 256.0 / feat["extent"]
                    rings = ", ".join(
                        "(" + ", ".join(f"{x * scale:g} {y * scale:g}" for x, y in ring) + ")" for ring in feat["rings"]
                    )
                    yield int(level), name, feat["layer"], feat["id"], json.dumps(feat["attrs"], sort_keys=True), f"POLYGON ({rings})"

    return _frames(rows(), QUERY_SCHEMA)


def tile_query(tiles: DataFrame, level: int | None = None, names: DataFrame | None = None) -> DataFrame:
    """Expand stored tiles chosen by level (partition pruning) or by a table of names (semi join)
    into one row per feature: layer, attributes (JSON) and geometry scaled to 0-256."""
    t = tiles
    if level is not None:
        t = t.filter(F.col("level") == level)
    if names is not None:
        t = t.join(names.select("name").distinct(), "name", "left_semi")
    return t.select("level", "name", "data").mapInPandas(_expand, QUERY_SCHEMA)


STORED_FEATURE = StructType([
    StructField("tile", StringType()), StructField("layer", StringType()), StructField("id", LongType()), StructField("name", StringType()),
    StructField("height", DoubleType()), StructField("geometry", StringType()), StructField("area", DoubleType()),
])


def _stored_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every feature of each stored tile, in units of 1/256 of the tile."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            for tile, data in zip(batch["name"], batch["data"]):
                for feature in vector_tile.read_tile(data):
                    scale = TILE_PIXELS / feature["extent"]
                    rings = [[(x * scale, y * scale) for x, y in ring] for ring in feature["rings"]]
                    text = ", ".join("(" + ", ".join(f"{x:.10g} {y:.10g}" for x, y in ring) + ")" for ring in rings)
                    areas = [_area_open(ring) for ring in rings]
                    attrs = feature["attrs"]
                    yield tile, feature["layer"], attrs["id"], attrs.get("name"), attrs.get("height"), f"POLYGON ({text})", areas[0] - sum(areas[1:])

    return _frames(rows(), STORED_FEATURE)


def store_levels(polygons: DataFrame, path: str, levels: list[int]) -> None:
    """Build the tiles of ``levels`` alone and store them by level and name, so that a lookup reads few row groups."""
    tiles = encoded_tiles(pixel_features(covered_shapes(polygons, levels, ["name", "height"])))
    tiles.repartitionByRange("level", "name").sortWithinPartitions("level", "name").write.mode("overwrite").partitionBy("level").parquet(path)


def tiles_by_name(stored: DataFrame, level: int, names: list[str]) -> DataFrame:
    """The features of the stored tiles of one level called ``names`` ('col_row'), with attributes, outline and area.

    Level and names reach the scan, so no other tile is read or decoded.  Unknown and repeated names do no harm."""
    wanted = sorted({f"{name[::-1]}_{level}" for name in names})
    found = stored.where((F.col("level") == level) & F.col("name").isin(wanted)).select("name", "data").mapInPandas(_stored_features, STORED_FEATURE)
    place = F.split(F.reverse(F.substring_index("tile", "_", 2)), "_")
    return found.select(F.lit(level).alias("level"), F.get(place, 0).cast("long").alias("col"), F.get(place, 1).cast("long").alias("row"),
                        "layer", "id", "name", "height", "geometry", "area")


# ------------------------------------------------------------ query wrappers


def _polygons(spark: SparkSession, base: str) -> DataFrame:
    return parse_polygons(read_table(spark, base, "building_lines"))


def run_polygon_ingest(spark: SparkSession, base: str) -> DataFrame:
    return _polygons(spark, base)


def run_tile_cover(spark: SparkSession, base: str) -> DataFrame:
    return tile_cover(_polygons(spark, base))


def run_tile_features(spark: SparkSession, base: str) -> DataFrame:
    return tile_features(_polygons(spark, base))


def build_pyramid(spark: SparkSession, base: str, path: str) -> None:
    tiles = tile_pyramid(_polygons(spark, base))
    tiles.write.mode("overwrite").partitionBy("level").parquet(path)


def run_tile_pyramid(spark: SparkSession, base: str) -> DataFrame:
    path = output_dir(spark, "tiles", "pyramid")
    build_pyramid(spark, base, path)
    return spark.read.parquet(path).select("level", "name", "features", "data")


def run_tile_query(spark: SparkSession, base: str, level: int = 16) -> DataFrame:
    path = output_dir(spark, "tiles", "pyramid_for_query")
    build_pyramid(spark, base, path)
    return tile_query(spark.read.parquet(path), level=level)


NAMED_LEVEL = 6
NAMED_TILES = ("30_30", "30_31", "31_30", "31_31", "0_0")


def run_tiles_by_name(spark: SparkSession, base: str, level: int = NAMED_LEVEL, names: tuple[str, ...] = NAMED_TILES) -> DataFrame:
    """Look up tiles of one level, which is built and stored first."""
    path = output_dir(spark, "tiles", "levels")
    store_levels(_polygons(spark, base), path, [level])
    return tiles_by_name(spark.read.parquet(path), level, list(names))
