"""Versioned wide-column data as a long DataFrame of cells.

A cell is (row_key, family, qualifier); each version has a timestamp ``ts_ms``.
The mutation log has one row per mutation: ``op`` is put, delete_version,
delete_column, delete_family or delete_row; ``seq`` identifies a mutation
(rows with the same seq are replays) and breaks ties between equal timestamps.

Resolution order matters: deletes, then time-to-live, then version limits and
value filters -- filtering values first would revive older versions.  All steps
are joins and aggregates keyed by the cell, family or row, so a hot row key is
split by adaptive skew-join handling instead of landing in one window task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomwork.functions.text import unicode_trim
from loomwork.session import output_dir, work_dir
from loomwork.sources.tables import read_table

CELL = ["row_key", "family", "qualifier"]
DEFAULT_NOW_MS = 1688169600000

# Round-robin salt prefixes, indexed by seq mod 4.
SALT_PREFIXES = ["a", "b", "c", "d"]

# Device columns kept in the metadata family.
DEVICE_FIELDS = ["name", "site", "owner", "status", "firmware"]


def distinct_mutations(log: DataFrame) -> DataFrame:
    """One row per mutation (replays removed) with a NULL qualifier read as ''."""
    return log.dropDuplicates(["seq"]).withColumn("qualifier", F.coalesce(F.col("qualifier"), F.lit("")))


def resolve_snapshot(log: DataFrame, now_ms: int = DEFAULT_NOW_MS, share_tombstones: bool = True) -> DataFrame:
    """Visible cell versions at ``now_ms``: one row per (cell, ts_ms), the highest seq winning.

    Replays are full copies of a mutation, and every step below is insensitive to
    copies (max of delete times, existence of a version delete, max over
    (seq, value) per version), so the log is not de-duplicated first.  All delete
    scopes come from one grouping-sets aggregate over the delete rows.  With
    ``share_tombstones`` that aggregate is checkpointed to the shared work folder
    (a job runs at call time), so one scan and one shuffle of the deletes serve the
    version, column, family and row tombstones instead of one per scope; one-off
    callers such as a micro-batch can turn it off."""
    m = log.withColumn("qualifier", F.coalesce(F.col("qualifier"), F.lit("")))
    puts = m.filter(F.col("op") == "put")
    deletes = m.filter(F.col("op").startswith("delete_"))
    tomb = deletes.groupingSets(
        [["row_key", "family", "qualifier", "ts_ms"], ["row_key", "family", "qualifier"], ["row_key", "family"], ["row_key"]],
        "row_key", "family", "qualifier", "ts_ms",
    ).agg(
        F.grouping_id().alias("_g"),
        F.max((F.col("op") == "delete_version").cast("int")).alias("_dv"),
        F.max(F.when(F.col("op") == "delete_column", F.col("ts_ms"))).alias("_dc"),
        F.max(F.when(F.col("op") == "delete_family", F.col("ts_ms"))).alias("_df"),
        F.max(F.when(F.col("op") == "delete_row", F.col("ts_ms"))).alias("_dr"),
    )
    if share_tombstones:
        work_dir(log.sparkSession)
        tomb = tomb.checkpoint(eager=True)
    d_ver = tomb.filter((F.col("_g") == 0) & (F.col("_dv") == 1)).select(*CELL, "ts_ms")
    d_col = tomb.filter((F.col("_g") == 1) & F.col("_dc").isNotNull()).select(*CELL, "_dc")
    d_fam = tomb.filter((F.col("_g") == 3) & F.col("_df").isNotNull()).select("row_key", "family", "_df")
    d_row = tomb.filter((F.col("_g") == 7) & F.col("_dr").isNotNull()).select("row_key", "_dr")

    alive = (
        puts.filter(F.col("ttl_ms").isNull() | ((F.col("ts_ms") + F.col("ttl_ms")) > F.lit(now_ms)))
        .join(d_ver, [*CELL, "ts_ms"], "left_anti")
        .join(d_col, CELL, "left")
        .join(d_fam, ["row_key", "family"], "left")
        .join(d_row, "row_key", "left")
    )
    newest_delete = F.greatest(F.col("_dc"), F.col("_df"), F.col("_dr"))
    alive = alive.filter(newest_delete.isNull() | (F.col("ts_ms") > newest_delete))
    best = alive.groupBy(*CELL, "ts_ms").agg(F.max(F.struct("seq", "value")).alias("_w"))
    return best.select(*CELL, "ts_ms", F.col("_w.seq").alias("seq"), F.col("_w.value").alias("value"))


def newest_versions(snapshot: DataFrame, n: int = 3) -> DataFrame:
    """The n newest visible versions of each cell; version 1 is the newest.

    ``row_number() <= n`` is planned as a window group limit, which trims each
    cell to n rows before the shuffle."""
    w = Window.partitionBy(*CELL).orderBy(F.col("ts_ms").desc())
    return (
        snapshot.withColumn("version", F.row_number().over(w).cast("int"))
        .filter(F.col("version") <= n)
        .select(*CELL, "version", "ts_ms", "value")
    )


def latest_cells(snapshot: DataFrame) -> DataFrame:
    """The newest visible version of every cell (an aggregate, so partial per task)."""
    g = snapshot.groupBy(*CELL).agg(F.max(F.struct("ts_ms", "seq", "value")).alias("_w"))
    return g.select(*CELL, F.col("_w.ts_ms").alias("ts_ms"), F.col("_w.value").alias("value"))


def assemble_rows(latest: DataFrame) -> DataFrame:
    """One record per row key: map of 'family:qualifier' to value, entry count and newest ts."""
    return latest.groupBy("row_key").agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.concat_ws(":", "family", "qualifier"), F.col("value")))
        ).alias("cells"),
        F.count(F.lit(1)).cast("int").alias("cell_count"),
        F.max("ts_ms").alias("latest_ms"),
    )


def get_cells(snapshot: DataFrame, keys: DataFrame, family: str | None = "m", ts_ms: int | None = None) -> DataFrame:
    """Bulk lookup of row keys; a missing key gives no rows.

    Without ``ts_ms`` the newest version per cell, else the version at exactly ``ts_ms``."""
    cells = snapshot if family is None else snapshot.filter(F.col("family") == family)
    cells = cells.join(keys.select("row_key").distinct(), "row_key", "left_semi")
    if ts_ms is None:
        return latest_cells(cells)
    return cells.filter(F.col("ts_ms") == ts_ms).select(*CELL, "ts_ms", "value")


def scan_rows(snapshot: DataFrame, start: str, stop: str, limit: int) -> DataFrame:
    """Newest cells of the first ``limit`` row keys in [start, stop); the limit counts rows, not cells."""
    in_range = snapshot.filter((F.col("row_key") >= start) & (F.col("row_key") < stop))
    page = in_range.select("row_key").distinct().orderBy("row_key").limit(limit)
    return latest_cells(in_range.join(page, "row_key", "left_semi"))


def row_filter(latest: DataFrame, conditions: dict[tuple[str, str], Column]) -> DataFrame:
    """Newest cells of rows where every named column that exists satisfies its condition.

    ``conditions`` maps (family, qualifier) to a predicate on ``value``; a row
    lacking the column passes that condition."""
    failing = None
    for (fam, qual), cond in conditions.items():
        bad = (F.col("family") == fam) & (F.col("qualifier") == qual) & ~F.coalesce(cond, F.lit(False))
        failing = bad if failing is None else (failing | bad)
    rejected = latest.filter(failing).select("row_key").distinct()
    return latest.join(rejected, "row_key", "left_anti")


def device_row_conditions() -> dict[tuple[str, str], Column]:
    """Healthy devices: status contains 'ok' (any case, spaces trimmed), firmware starts with 'v2'."""
    return {
        ("m", "status"): F.lower(F.trim(F.col("value"))).contains("ok"),
        ("m", "firmware"): F.col("value").startswith("v2"),
    }


def value_filter(snapshot: DataFrame) -> DataFrame:
    """Visible versions matching any of: counter above 40, status exactly 'degraded', row key starting 'ff'."""
    counter = (F.col("family") == "c") & (F.col("value").try_cast("long") > 40)
    degraded = (F.col("family") == "m") & (F.col("qualifier") == "status") & (F.col("value") == "degraded")
    key = F.col("row_key").rlike("^ff")
    return snapshot.filter(F.coalesce(counter, F.lit(False)) | degraded | key).select(*CELL, "ts_ms", "value")


def column_filter(latest: DataFrame) -> DataFrame:
    """Cells of the event family from evt00100 to evt00199, of metadata columns starting with 's', and all counters."""
    family, qualifier = F.col("family"), F.coalesce(F.col("qualifier"), F.lit(""))
    events = (family == "e") & qualifier.between("evt00100", "evt00199")
    return latest.filter(events | ((family == "m") & qualifier.startswith("s")) | (family == "c")).select(*CELL, "ts_ms", "value")


def count_rows(snapshot: DataFrame, log: DataFrame) -> DataFrame:
    """Distinct row keys with a visible cell, and distinct row keys in the log."""
    logged = log.agg(F.count_distinct("row_key")).scalar()
    return snapshot.agg(F.count_distinct("row_key").alias("rows"), logged.alias("logged_rows"))


def as_device_table(latest: DataFrame) -> DataFrame:
    """Typed device columns from the metadata family, a counter map and the event count."""
    m = F.col("family") == "m"
    as_long = F.col("value").try_cast("long")
    counter = F.when((F.col("family") == "c") & as_long.isNotNull(), F.struct(F.col("qualifier"), as_long))
    aggs = [F.max(F.when(m & (F.col("qualifier") == f), F.col("value"))).alias(f) for f in DEVICE_FIELDS]
    aggs += [
        F.map_from_entries(F.collect_list(counter)).cast("map<string,bigint>").alias("counters"),
        F.count_if(F.col("family") == "e").alias("events"),
    ]
    return latest.groupBy("row_key").agg(*aggs)


def status_history(snapshot: DataFrame, bucket_ms: int = 86_400_000) -> DataFrame:
    """The periods during which each device had each status; neighbouring versions that differ in case or outer white space only are one status.

    Windows run over one device and one day; a summary per day carries the last status, the number
    of versions and the next change across days, so a device with very many versions is spread over tasks."""
    status = F.lower(unicode_trim(F.col("value")))
    seen = snapshot.where("family = 'm' AND qualifier = 'status'").select(
        "row_key", "ts_ms", status.alias("status"), F.floor(F.col("ts_ms") / bucket_ms).alias("_day"))
    within = Window.partitionBy("row_key", "_day").orderBy("ts_ms")
    across = Window.partitionBy("row_key").orderBy("_day")
    days = seen.groupBy("row_key", "_day").agg(F.count(F.lit(1)).alias("_n"), F.max(F.struct("ts_ms", "status")).alias("_last"))
    days = days.select("row_key", "_day", F.lag("_last").over(across).alias("_carried"),
                       F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
                       F.sum("_n").over(Window.partitionBy("row_key")).alias("_all"))
    placed = seen.withColumns({"_prev": F.lag(F.struct("ts_ms", "status")).over(within), "_i": F.row_number().over(within)}).join(days, ["row_key", "_day"])
    prev = F.coalesce("_prev", "_carried")
    changes = placed.where(prev.isNull() | ~prev["status"].eqNullSafe(F.col("status"))).select(
        "row_key", "_day", "status", "_all", F.struct("ts_ms", (F.col("_before") + F.col("_i")).alias("place")).alias("_at"), "ts_ms")
    following = changes.groupBy("row_key", "_day").agg(F.min("_at").alias("_first")).select(
        "row_key", "_day", F.lead("_first").over(across).alias("_later"))
    ended = changes.withColumn("_next", F.lead("_at").over(within)).join(following, ["row_key", "_day"]).withColumn("_next", F.coalesce("_next", "_later"))
    return ended.select("row_key", "status", F.col("ts_ms").alias("valid_from_ms"), F.col("_next.ts_ms").alias("valid_to_ms"),
                        (F.coalesce("_next.place", F.col("_all") + 1) - F.col("_at.place")).alias("versions"))


def counter_values(snapshot: DataFrame) -> DataFrame:
    """Counters as the sum of their visible integer increments."""
    c = snapshot.filter(F.col("family") == "c").withColumn("_v", F.col("value").try_cast("long"))
    return c.groupBy("row_key", "qualifier").agg(
        F.coalesce(F.sum("_v"), F.lit(0)).alias("value"), F.count("_v").alias("increments")
    )


def build_event_index(latest: DataFrame) -> DataFrame:
    """Secondary index (row_key, event_id, event_type, part_name) over event-family cells."""
    e = latest.filter(F.col("family") == "e")
    return e.select(
        "row_key",
        F.col("qualifier").alias("event_id"),
        F.get_json_object("value", "$.event_type").alias("event_type"),
        F.get_json_object("value", "$.part_name").alias("part_name"),
    )


def index_lookup(index: DataFrame, terms: dict[str, str]) -> DataFrame:
    """All index entries of rows having an entry that matches every term, with a ``matched`` flag."""
    match = F.lit(True)
    for col, val in terms.items():
        match = match & F.coalesce(F.col(col) == val, F.lit(False))
    flagged = index.withColumn("matched", match)
    hit_rows = flagged.filter("matched").select("row_key").distinct()
    return flagged.join(hit_rows, "row_key", "left_semi")


def salted_keys(log: DataFrame) -> DataFrame:
    """Write-spreading keys for every put: round-robin salt by seq, MD5 and reversed forms."""
    puts = log.filter(F.col("op") == "put").dropDuplicates(["seq"])
    prefixes = F.array(*[F.lit(p) for p in SALT_PREFIXES])
    prefix = F.get(prefixes, F.pmod(F.col("seq"), F.lit(4)).cast("int"))
    return puts.select(
        "seq",
        "row_key",
        F.concat(prefix, F.lit("-"), F.col("row_key")).alias("salted_key"),
        F.md5("row_key").alias("hashed_key"),
        F.reverse("row_key").alias("reversed_key"),
    )


def salted_lookup(salted: DataFrame, keys: DataFrame) -> DataFrame:
    """Find keys again by trying every salt prefix (one equi-join on the salted key)."""
    candidates = keys.select(
        "row_key", F.explode(F.array(*[F.lit(p) for p in SALT_PREFIXES])).alias("_p")
    ).select(F.concat(F.col("_p"), F.lit("-"), F.col("row_key")).alias("salted_key"))
    return salted.join(candidates, "salted_key", "left_semi")


def sensor_cells(lines: DataFrame) -> DataFrame:
    """Sensor CSV lines 'id,eventId,eventType,...' as event cells keyed by md5(id)."""
    parts = F.split(F.col("line"), ",", -1)
    return lines.select(
        F.md5(F.get(parts, 0)).alias("row_key"),
        F.lit("e").alias("family"),
        F.get(parts, 1).alias("qualifier"),
        F.col("line").alias("value"),
    ).filter(F.col("qualifier").isNotNull())


def write_sorted_cells(cells: DataFrame, path: str) -> None:
    """Write cells range-partitioned and sorted by (row_key, qualifier), ready for key-ordered loading."""
    (
        cells.repartitionByRange("row_key", "qualifier")
        .sortWithinPartitions("row_key", "qualifier")
        .write.mode("overwrite")
        .parquet(path)
    )


def conditional_apply(latest: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply guarded puts and deletes against the pre-batch snapshot; returns the new newest cells.

    ``changes``: row_key, guard_family, guard_qualifier, guard_value (NULL = guard
    cell must be absent), op ('put' or 'delete'), family, qualifier, value, ts_ms.
    A change applies when the guard cell's current value equals ``guard_value``
    null-safely."""
    guard = latest.select(
        "row_key",
        F.col("family").alias("guard_family"),
        F.col("qualifier").alias("guard_qualifier"),
        F.col("value").alias("_current"),
    )
    checked = changes.join(guard, ["row_key", "guard_family", "guard_qualifier"], "left")
    passed = checked.filter(F.col("_current").eqNullSafe(F.col("guard_value")))
    deletes = passed.filter(F.col("op") == "delete").select(*CELL).distinct()
    puts = passed.filter(F.col("op") == "put").select(*CELL, "ts_ms", "value")
    kept = latest.join(deletes, CELL, "left_anti").select(*CELL, "ts_ms", "value")
    merged = kept.unionByName(puts)
    g = merged.groupBy(*CELL).agg(F.max(F.struct("ts_ms", "value")).alias("_w"))
    return g.select(*CELL, F.col("_w.ts_ms").alias("ts_ms"), F.col("_w.value").alias("value"))


def append_values(latest: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Append suffixes to cell values in ``seq`` order; one current value per cell.

    ``suffixes``: row_key, family, qualifier, seq, suffix.  A missing cell starts empty."""
    per_cell = suffixes.groupBy(*CELL).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("seq", "suffix"))), lambda s: s["suffix"]), ""
        ).alias("_tail"),
        F.max("seq").alias("_seq"),
    )
    joined = latest.join(per_cell, CELL, "full")
    return joined.select(
        *CELL,
        F.concat(F.coalesce(F.col("value"), F.lit("")), F.coalesce(F.col("_tail"), F.lit(""))).alias("value"),
    )


# ------------------------------------------------------------ query wrappers


def _snapshot(spark: SparkSession, base: str, now_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    return resolve_snapshot(read_table(spark, base, "cell_log"), now_ms)


def run_cells_snapshot(spark: SparkSession, base: str, now_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    import time

    path = output_dir(spark, "cells", "snapshot", f"version={int(time.time() * 1000)}")
    _snapshot(spark, base, now_ms).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def run_cells_versions(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    return newest_versions(_snapshot(spark, base), n)


def run_cells_assemble(spark: SparkSession, base: str) -> DataFrame:
    return assemble_rows(latest_cells(_snapshot(spark, base)))


def run_cells_scan(spark: SparkSession, base: str, start: str = "4", stop: str = "8", limit: int = 1000) -> DataFrame:
    return scan_rows(_snapshot(spark, base), start, stop, limit)


def run_cells_row_filter(spark: SparkSession, base: str) -> DataFrame:
    return row_filter(latest_cells(_snapshot(spark, base)), device_row_conditions())


def run_cells_column_filter(spark: SparkSession, base: str) -> DataFrame:
    return column_filter(latest_cells(_snapshot(spark, base)))


def run_cells_value_filter(spark: SparkSession, base: str) -> DataFrame:
    return value_filter(_snapshot(spark, base))


def run_cells_count(spark: SparkSession, base: str) -> DataFrame:
    return count_rows(_snapshot(spark, base), read_table(spark, base, "cell_log"))


def run_cells_as_table(spark: SparkSession, base: str) -> DataFrame:
    return as_device_table(latest_cells(_snapshot(spark, base)))


def run_device_status_history(spark: SparkSession, base: str) -> DataFrame:
    return status_history(_snapshot(spark, base))


def run_cells_increment(spark: SparkSession, base: str) -> DataFrame:
    return counter_values(_snapshot(spark, base))


def run_index_build(spark: SparkSession, base: str) -> DataFrame:
    path = output_dir(spark, "cells", "event_index")
    index = build_event_index(latest_cells(_snapshot(spark, base)))
    index.write.mode("overwrite").partitionBy("event_type").parquet(path)
    return spark.read.schema(index.schema).parquet(path).select("row_key", "event_id", "event_type", "part_name")


def run_index_lookup(spark: SparkSession, base: str) -> DataFrame:
    index = build_event_index(latest_cells(_snapshot(spark, base)))
    return index_lookup(index, {"event_type": "fault", "part_name": "pump"})


def run_salted_keys(spark: SparkSession, base: str) -> DataFrame:
    return salted_keys(read_table(spark, base, "cell_log"))


def put_rows(wide: DataFrame, key: str, family: str, columns: list[str], ts_ms: int, seq_base: int) -> DataFrame:
    """Wide rows as put mutations: one cell per non-NULL column, all at ``ts_ms``."""
    long = wide.select(
        F.col(key).alias("row_key"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("qualifier"), F.col(c).cast("string").alias("value")) for c in columns])).alias("_c"),
    ).filter(F.col("_c.value").isNotNull())
    return long.select(
        "row_key", F.lit(family).alias("family"), F.col("_c.qualifier").alias("qualifier"), F.lit(ts_ms).alias("ts_ms"),
        (F.lit(seq_base) + F.monotonically_increasing_id()).alias("seq"), F.lit("put").alias("op"),
        F.col("_c.value").alias("value"), F.lit(None).cast("bigint").alias("ttl_ms"),
    )


def upsert(log: DataFrame, puts: DataFrame, now_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    """Newest visible cells after adding ``puts`` to the log: the newest write of each cell wins."""
    return latest_cells(resolve_snapshot(log.unionByName(puts), now_ms))
