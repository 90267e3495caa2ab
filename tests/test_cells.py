"""Cell resolution rules on a small hand-made mutation log, and the stream equal to the batch."""

import uuid

from pyspark.sql import functions as F

from loomwork.operators import cells
from loomwork.streaming import cells_stream

SCHEMA = "row_key string, family string, qualifier string, ts_ms bigint, seq bigint, op string, value string, ttl_ms bigint"
NOW = 1000

# Invented mutations for the test.
LOG = [
    ("r1", "m", "status", 10, 1, "put", "ok", None),
    ("r1", "m", "status", 20, 2, "put", "degraded", None),
    ("r1", "m", "status", 20, 3, "put", "ok again", None),   # same ts: higher seq wins
    ("r1", "m", "status", 20, 3, "put", "ok again", None),   # replay
    ("r1", "m", "status", 30, 4, "put", "late", None),
    ("r1", "m", "status", 30, 5, "delete_version", None, None),
    ("r1", "m", None, 5, 6, "put", "empty qualifier", None),
    ("r1", "c", "hits", 15, 7, "put", "41", None),
    ("r1", "c", "hits", 16, 8, "put", "x", None),
    ("r1", "c", "hits", 14, 9, "delete_column", None, None),  # hides ts <= 14 only
    ("r2", "m", "name", 50, 10, "put", "pump", None),
    ("r2", "m", "name", 40, 11, "delete_family", None, None),  # put at 50 survives
    ("r2", "e", "evt1", 45, 12, "put", "{}", None),
    ("r2", "e", "evt1", 10, 13, "delete_row", None, None),
    ("r3", "m", "name", 100, 14, "put", "gone", None),
    ("r3", None, None, 100, 15, "delete_row", None, None),     # ts equal: hidden
    ("r4", "m", "name", 100, 16, "put", "expired", 900),       # 100 + 900 <= 1000
    ("r4", "m", "site", 100, 17, "put", "alive", 901),
]


def _log(spark):
    return spark.createDataFrame(LOG, SCHEMA)


def test_snapshot_rules(spark):
    snap = {(r.row_key, r.family, r.qualifier, r.ts_ms): r.value for r in cells.resolve_snapshot(_log(spark), NOW).collect()}
    assert snap == {
        ("r1", "m", "status", 10): "ok",
        ("r1", "m", "status", 20): "ok again",
        ("r1", "m", "", 5): "empty qualifier",
        ("r1", "c", "hits", 15): "41",
        ("r1", "c", "hits", 16): "x",
        ("r2", "m", "name", 50): "pump",
        ("r2", "e", "evt1", 45): "{}",
        ("r4", "m", "site", 100): "alive",
    }


def test_versions_after_deletes(spark):
    v = cells.newest_versions(cells.resolve_snapshot(_log(spark), NOW), 1).filter(F.col("row_key") == "r1").collect()
    assert {(r.qualifier, r.value) for r in v} == {("status", "ok again"), ("", "empty qualifier"), ("hits", "x")}


def test_counters_filters_and_rows(spark):
    snap = cells.resolve_snapshot(_log(spark), NOW)
    counters = cells.counter_values(snap).collect()
    assert [(r.row_key, r.value, r.increments) for r in counters] == [("r1", 41, 1)]
    latest = cells.latest_cells(snap)
    passing = {r.row_key for r in cells.row_filter(latest, cells.device_row_conditions()).collect()}
    assert passing == {"r1", "r2", "r4"}
    assert cells.count_rows(snap, _log(spark)).first().asDict() == {"rows": 3, "logged_rows": 4}
    keys = spark.createDataFrame([("r2",), ("nope",)], "row_key string")
    assert [r.value for r in cells.get_cells(snap, keys, "m").collect()] == ["pump"]


def test_salted_lookup_law(spark):
    salted = cells.salted_keys(_log(spark))
    keys = spark.createDataFrame([("r1",)], "row_key string")
    found = cells.salted_lookup(salted, keys)
    puts_r1 = _log(spark).filter((F.col("op") == "put") & (F.col("row_key") == "r1")).select("seq").distinct().count()
    assert found.count() == puts_r1
    assert {r.salted_key[0] for r in found.collect()} <= set("abcd")


def test_stream_equals_batch_with_out_of_order_batches(spark, tmp_path):
    log = _log(spark)
    src = tmp_path / "log"
    # Deletes arrive before the puts they hide; the replay arrives in its own batch.
    order = [[5, 9, 13, 15], [0, 1, 2, 4, 6], [3, 7, 8], [10, 11, 12, 14, 16, 17], [2, 3]]
    rows = log.collect()
    for i, idx in enumerate(order):
        spark.createDataFrame([rows[j] for j in idx], SCHEMA).write.parquet(str(src / f"chunk={i}"))
    out = str(tmp_path / f"out-{uuid.uuid4().hex}")
    cells_stream.run_cell_stream(spark, cells_stream.cell_log_stream(spark, str(src), 1), out, buckets=4, now_ms=NOW)
    got = sorted(tuple(r) for r in cells_stream.read_snapshot(spark, out).collect())
    want = sorted(tuple(r) for r in cells.resolve_snapshot(log, NOW).select(*cells_stream.SNAPSHOT_COLUMNS).collect())
    assert got == want


def test_conditional_and_append(spark):
    latest = cells.latest_cells(cells.resolve_snapshot(_log(spark), NOW))
    changes = spark.createDataFrame(
        [
            ("r1", "m", "status", "ok again", "put", "m", "checked", "yes", 2000),
            ("r2", "m", "status", None, "put", "m", "checked", "no status", 2000),
            ("r2", "m", "name", "wrong", "delete", "m", "name", None, 2000),
            ("r2", "m", "name", "pump", "delete", "e", "evt1", None, 2000),
        ],
        "row_key string, guard_family string, guard_qualifier string, guard_value string, op string, "
        "family string, qualifier string, value string, ts_ms bigint",
    )
    out = {(r.row_key, r.family, r.qualifier): r.value for r in cells.conditional_apply(latest, changes).collect()}
    assert out[("r1", "m", "checked")] == "yes" and out[("r2", "m", "checked")] == "no status"
    assert out[("r2", "m", "name")] == "pump" and ("r2", "e", "evt1") not in out
    suffixes = spark.createDataFrame(
        [("r2", "m", "name", 2, "-b"), ("r2", "m", "name", 1, "-a"), ("r9", "m", "log", 1, "x")],
        "row_key string, family string, qualifier string, seq bigint, suffix string",
    )
    app = {(r.row_key, r.qualifier): r.value for r in cells.append_values(latest, suffixes).collect()}
    assert app[("r2", "name")] == "pump-a-b" and app[("r9", "log")] == "x"


def test_delete_in_a_later_batch_empties_the_snapshot(spark, tmp_path):
    src, out = tmp_path / f"cells-{uuid.uuid4().hex}", str(tmp_path / f"empty-{uuid.uuid4().hex}")
    for i, row in enumerate([("r", "f", "q", 1000, 1, "put", "v", None), ("r", None, None, 2000, 2, "delete_row", None, None)]):
        spark.createDataFrame([row], cells_stream.CELL_LOG_SCHEMA).write.parquet(str(src / f"chunk={i}"))
        cells_stream.run_cell_stream(spark, cells_stream.cell_log_stream(spark, str(src)), out, now_ms=NOW)
        assert cells_stream.read_snapshot(spark, out).count() == 1 - i


def test_status_periods_do_not_depend_on_the_windows(spark):
    import random

    draw, rows = random.Random(2), []
    # Invented status versions: a busy device and quiet ones, with unset, empty and oddly written values.
    for key, n in (("busy", 300), ("calm", 7), ("once", 1)):
        for ts in sorted(draw.sample(range(2_000), n)):
            rows.append((key, "m", "status", ts, draw.choice(["ok", " OK ", "ok", "down", "", " ", None, None])))
    snapshot = spark.createDataFrame(rows + [("busy", "m", "name", 5, "ok"), ("other", "e", "status", 5, "ok")],
                                     "row_key string, family string, qualifier string, ts_ms bigint, value string")
    expected = []
    for key, _, _, ts, value in rows:
        status = None if value is None else value.strip().lower()
        if expected and expected[-1][0] == key and expected[-1][1] == status:
            expected[-1][4] += 1
        else:
            if expected and expected[-1][0] == key:
                expected[-1][3] = ts
            expected.append([key, status, ts, None, 1])
    for bucket in (10, 700, 10_000):
        found = cells.status_history(snapshot, bucket).orderBy("row_key", "valid_from_ms").collect()
        assert [list(r) for r in found] == expected
