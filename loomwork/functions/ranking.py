"""Ranks and neighbours over a whole DataFrame without funnelling it through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomwork.session import work_dir


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """1-based row number (bigint) in ``order`` across the whole DataFrame.

    Rows are range-partitioned on the order, numbered inside each range, and
    shifted by the sizes of the earlier ranges (a per-partition count, tiny).
    The ranged rows are stored once: ranges drawn anew for the counts would differ.
    ``order`` must be a total order (end it with a unique key)."""
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    work_dir(df.sparkSession)
    ranged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_offset")
    local = F.row_number().over(Window.partitionBy("_pid").orderBy(*order))
    numbered = ranged.withColumn("_local", local).join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(name, F.col("_offset") + F.col("_local")).drop("_pid", "_local", "_offset")


def with_neighbours(df: DataFrame, key: str, order: list[str], value: str, prev: str, following: str) -> DataFrame:
    """Add the ``value`` of the row before and after within ``key``, in ``order`` (NULLs first), however many rows a key has.

    Rows are range-partitioned by key and order, so a busy key (or NULL) spans many ranges.  The first and
    last row of each range, all that neighbouring ranges need to know, are one row per range."""
    total = [key, *order]
    work_dir(df.sparkSession)
    ranged = df.repartitionByRange(*total).withColumn("_pid", F.spark_partition_id()).checkpoint()
    edge = F.struct(F.struct(*total), F.struct(F.col(key).alias("key"), F.col(value).alias("value")).alias("row"))
    edges = ranged.groupBy("_pid").agg(F.min(edge).alias("_a"), F.max(edge).alias("_b"))
    across = Window.orderBy("_pid")
    edges = edges.select("_pid", F.lag("_b.row").over(across).alias("_before"), F.lead("_a.row").over(across).alias("_after"))
    within = Window.partitionBy("_pid").orderBy(*total)
    own = F.struct(F.col(key).alias("key"), F.col(value).alias("value"))
    joined = ranged.withColumns({"_prev": F.lag(own).over(within), "_next": F.lead(own).over(within)}).join(F.broadcast(edges), "_pid")

    def near(inner: str, outer: str) -> Column:
        row = F.coalesce(inner, outer)
        return F.when(row["key"].eqNullSafe(F.col(key)), row["value"])

    return joined.withColumns({prev: near("_prev", "_before"), following: near("_next", "_after")}).drop("_pid", "_prev", "_next", "_before", "_after")
