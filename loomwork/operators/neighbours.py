"""Nearest other building by the distance between outlines.

Buildings lie in square grids whose cells grow fourfold from level to level; each is entered
at the first level whose cells are as large as itself, so it covers four cells at most.  The search
widens with the levels: a building meets all others within one cell's side, and is done if
the nearest is no farther than that, since none that it hasn't met can be nearer.  Only the rest go on, and
they are at least a side apart, so few of them share a cell however dense the other buildings are.

Distances are those between areas: inside the exterior ring, outside the holes, borders included.  Of equal
outlines only the two smallest ids can be the answer, so copies meet those instead of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomwork.operators.tiles import parse_polygons, segments
from loomwork.session import work_dir
from loomwork.sources.tables import read_table

GROWTH = 4
# Pairs of edges that are compared at once.
EDGE_PAIRS = 500_000


# ---------------------------------------------------------------- distances


def _to_edge(px, py, x1, y1, x2, y2) -> np.ndarray:
    """Distance of points from edges."""
    dx, dy = x2 - x1, y2 - y1
    long = dx * dx + dy * dy
    t = np.clip(((px - x1) * dx + (py - y1) * dy) / np.where(long > 0, long, 1), 0, 1)
    return np.hypot(px - x1 - t * dx, py - y1 - t * dy)


def _side(x1, y1, x2, y2, px, py) -> np.ndarray:
    """On which side of an edge's line a point lies."""
    return np.sign((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1))


def _edge_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance between edges (rows x1, y1, x2, y2); 0 if they cross."""
    ends = [_to_edge(a[0], a[1], *b), _to_edge(a[2], a[3], *b), _to_edge(b[0], b[1], *a), _to_edge(b[2], b[3], *a)]
    cross = (_side(*a, b[0], b[1]) * _side(*a, b[2], b[3]) < 0) & (_side(*b, a[0], a[1]) * _side(*b, a[2], a[3]) < 0)
    return np.where(cross, 0.0, np.minimum.reduce(ends))


def _crossings(point: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Whether a ray from the point to the right crosses the edge."""
    x1, y1, x2, y2 = edges
    across = (y1 > point[1]) != (y2 > point[1])
    return across & (point[0] < x1 + (x2 - x1) * (point[1] - y1) / np.where(across, y2 - y1, 1))


def area_distances(a: np.ndarray, a_sizes: np.ndarray, b: np.ndarray, b_sizes: np.ndarray) -> np.ndarray:
    """Distance between the areas of each pair; ``a`` and ``b`` hold the edges of all outlines as columns, one outline after the other.

    If no edges touch, one area lies inside the other exactly if its first point does."""
    found = np.full(len(a_sizes), np.inf)
    a_first, b_first = np.cumsum(a_sizes) - a_sizes, np.cumsum(b_sizes) - b_sizes
    for edges, sizes, others, firsts in ((a, a_sizes, b, b_first), (b, b_sizes, a, a_first)):
        pair = np.repeat(np.arange(len(sizes)), sizes)
        crossed = np.bincount(pair, _crossings(others[:, firsts[pair]], edges), minlength=len(sizes))
        found[crossed % 2 == 1] = 0
    # Each edge of a with all edges of b, in parts of bounded size.
    pair = np.repeat(np.arange(len(a_sizes)), a_sizes)
    cuts = np.flatnonzero(np.diff(np.cumsum(b_sizes[pair]) // EDGE_PAIRS)) + 1
    for part in np.split(np.arange(len(pair)), cuts):
        sizes = b_sizes[pair[part]]
        mine = np.repeat(part, sizes)
        other = np.arange(len(mine)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + b_first[pair[mine]]
        np.minimum.at(found, pair[mine], _edge_distances(a[:, mine], b[:, other]))
    return found


def _edges(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    flat = column.flatten()
    return np.stack([flat.field(i).to_numpy(zero_copy_only=False) for i in range(4)]), column.value_lengths().to_numpy().astype(np.int64)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distance = area_distances(*_edges(batch["edges"]), *_edges(batch["other_edges"]))
        yield pa.RecordBatch.from_arrays([batch["key"], batch["other_id"], pa.array(distance)], ["key", "other_id", "distance"])


# ---------------------------------------------------------------- search


def _with_box(shapes: DataFrame) -> DataFrame:
    points = F.flatten("rings")
    ends = {name: (F.array_min if name[1] == "0" else F.array_max)(F.transform(points, lambda p: p[name[0]])) for name in ("x0", "x1", "y0", "y1")}
    return shapes.select("*", segments(F.col("rings")).alias("edges")).withColumns(ends)


def _in_cells(shapes: DataFrame, side: Column, margin: float) -> DataFrame:
    """One row per cell that the box, widened by ``margin``, covers; ``cx0`` and ``cy0`` are its first cells."""
    first = {"cx0": F.floor((F.col("x0") - margin) / side), "cy0": F.floor((F.col("y0") - margin) / side)}
    cells = shapes.withColumns(first)
    cells = cells.withColumn("cx", F.explode(F.sequence("cx0", F.floor((F.col("x1") + margin) / side))))
    return cells.withColumn("cy", F.explode(F.sequence("cy0", F.floor((F.col("y1") + margin) / side))))


def nearest_buildings(buildings: DataFrame) -> DataFrame:
    """For every row of ``buildings`` (id, rings) the building with another id at the smallest distance (ties: the smallest
    id), and that distance; both NULL if there is no other id."""
    work_dir(buildings.sparkSession)
    shapes = _with_box(buildings.groupBy("id", "rings").agg(F.count(F.lit(1)).alias("rows")))
    shapes = shapes.withColumn("key", F.monotonically_increasing_id()).checkpoint()
    longest = F.greatest(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0"))
    extent = shapes.agg(F.avg(longest), F.max("x1") - F.min("x0"), F.max("y1") - F.min("y0")).first()
    if extent[0] is None:
        return buildings.select("id", F.lit(None).cast("long").alias("nearest_id"), F.lit(None).cast("double").alias("distance"))
    base, whole = 2 * extent[0] or 1.0, extent[1] + extent[2]
    level = F.greatest(F.lit(0), F.ceil(F.log(float(GROWTH), F.greatest(longest, F.lit(base)) / base))).cast("int")
    pending = shapes.withColumn("level", level)
    levels = [r["level"] for r in pending.select("level").distinct().collect()]  # at most one per fourfold size
    order = Window.partitionBy("rings").orderBy("id")
    others = pending.where("id IS NOT NULL").withColumn("_copy", F.row_number().over(order)).where("_copy <= 2").select(
        F.col("id").alias("other_id"), F.col("edges").alias("other_edges"), "x0", "x1", "y0", "y1", "level").checkpoint()

    found, step = [], 0
    while True:
        side = base * GROWTH**step
        size = F.lit(base) * F.pow(F.lit(float(GROWTH)), F.col("at"))
        entered = _in_cells(others.withColumn("at", F.greatest("level", F.lit(step))), size, 0.0).alias("b")
        at = F.explode(F.array(*[F.lit(n) for n in sorted({step, *(n for n in levels if n > step)})])).alias("at")
        asking = _in_cells(pending.where(F.col("level") <= step).select("*", at), size, side).alias("a")
        gap = F.hypot(F.greatest(F.lit(0.0), F.col("a.x0") - F.col("b.x1"), F.col("b.x0") - F.col("a.x1")),
                      F.greatest(F.lit(0.0), F.col("a.y0") - F.col("b.y1"), F.col("b.y0") - F.col("a.y1")))
        # Two buildings that share several cells meet in the first.
        first = (F.col("a.cx") == F.greatest("a.cx0", "b.cx0")) & (F.col("a.cy") == F.greatest("a.cy0", "b.cy0"))
        same_cell = (F.col("a.at") == F.col("b.at")) & (F.col("a.cx") == F.col("b.cx")) & (F.col("a.cy") == F.col("b.cy"))
        met = asking.join(entered, same_cell & first & ~F.col("a.id").eqNullSafe(F.col("b.other_id")) & (gap <= side))
        measured = met.select("a.key", "a.edges", "b.other_id", "b.other_edges").mapInArrow(_measure, "key long, other_id long, distance double")
        best = measured.groupBy("key").agg(F.min(F.struct("distance", "other_id")).alias("best"))
        last = side > whole and step >= max(levels)
        found.append((best if last else best.where(F.col("best.distance") <= side)).checkpoint())
        pending = pending.join(found[-1].select("key"), "key", "left_anti").checkpoint()
        if last or pending.isEmpty():
            break
        step += 1
    answers = found[0]
    for part in found[1:]:
        answers = answers.union(part)
    rows = shapes.select("key", "id", F.explode(F.sequence(F.lit(1), "rows")))
    return rows.join(answers, "key", "left").select("id", F.col("best.other_id").alias("nearest_id"), F.col("best.distance").alias("distance"))


def run_nearest_building(spark: SparkSession, base: str) -> DataFrame:
    return nearest_buildings(parse_polygons(read_table(spark, base, "building_lines")))
