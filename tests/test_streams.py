"""Stream jobs fed the topic in several files: replays across batches, restarts, windows."""

import uuid
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from loomwork.streaming import incidents, jobs, outer_join
from loomwork.streaming import topic as T

SCHEMA = "kafka_partition int, kafka_offset bigint, kafka_time timestamp, value string"
T0 = datetime(2024, 3, 4, 0, 0, 0)


def _msgs():
    # Invented page-view messages for the test, with malformed values, a retry at a new
    # offset, and a replay of a whole row that arrives in a later file.
    rows = []
    for i in range(40):
        status = 500 if i % 7 == 0 else 200
        rows.append((i % 2, i // 2, T0 + timedelta(milliseconds=700 * i), f"http://h{i % 3}.test/p/{i % 4}.html {status} {100 + i % 5} {i % 6}"))
    rows.append((0, 100, T0 + timedelta(seconds=1), "http://h1.test/x.html 200 100"))
    rows.append((1, 100, T0 + timedelta(seconds=2), "http://h1.test/x.html\t200\t100\t3"))
    rows.append((0, 101, T0 + timedelta(seconds=3), "http://h1.test/x.html 20x 100 3"))
    rows.append((0, 102, rows[5][2], rows[5][3]))
    return rows


def _write_chunks(spark, tmp_path, chunks):
    src = tmp_path / f"topic-{uuid.uuid4().hex}"
    for i, rows in enumerate(chunks):
        spark.createDataFrame(rows, SCHEMA).write.parquet(str(src / f"chunk={i}"))
    return str(src)


def _batch_page_counts(spark, rows, size=10, slide=2):
    views = T.clean_views(T.distinct_messages(spark.createDataFrame(rows, SCHEMA)))
    return T.merge_page_counts(T.page_count_panes(views, size, slide), size, slide)


def test_ingest_drops_replays_across_batches(spark, tmp_path):
    rows = _msgs()
    chunks = [rows[:20], rows[20:] + [rows[3], rows[4]], [rows[10]]]
    src = _write_chunks(spark, tmp_path, chunks)
    out = str(tmp_path / "ingest")
    T.run_topic_job(spark, T.topic_stream(spark, src, 1), out)
    ledger = T.read_ledger(spark, out)
    assert ledger.count() == len({(r[0], r[1]) for r in rows})
    views = T.clean_views(ledger)
    assert views.count() == 41
    assert ledger.filter(~F.col("valid")).count() == 3


def test_restart_equals_one_run(spark, tmp_path):
    rows = _msgs()
    src = tmp_path / f"staged-{uuid.uuid4().hex}"
    out = str(tmp_path / "recovery")
    spark.createDataFrame(rows[:25], SCHEMA).write.parquet(str(src / "part=1"))
    jobs.page_counts_job(spark, str(src), out)
    spark.createDataFrame(rows[25:] + rows[:3], SCHEMA).write.parquet(str(src / "part=2"))
    jobs.page_counts_job(spark, str(src), out)
    got = sorted(tuple(r) for r in jobs.read_page_counts(spark, out).collect())
    want = sorted(tuple(r) for r in _batch_page_counts(spark, rows).collect())
    assert got == want


def test_window_assignment_ends_on_slide_multiples(spark):
    rows = [(0, 0, T0 + timedelta(seconds=1, milliseconds=500), "http://h.test/a 200 1 1")]
    w = _batch_page_counts(spark, rows, 15, 2).orderBy("window_start").collect()
    ends = [r["window_end"] for r in w]
    assert ends[0] == T0 + timedelta(seconds=2) and ends[-1] == T0 + timedelta(seconds=16)
    assert len(ends) == 8
    assert all((e - T0).total_seconds() % 2 == 0 for e in ends)
    assert all(r["window_end"] - r["window_start"] == timedelta(seconds=15) for r in w)


def test_error_rate_threshold_is_strict(spark):
    rows = [(0, i, T0 + timedelta(milliseconds=10 * i), f"http://h.test/a {404 if i == 0 else 200} 7 {i}") for i in range(20)]
    views = T.clean_views(T.distinct_messages(spark.createDataFrame(rows, SCHEMA)))
    r = T.merge_error_rate(T.error_rate_panes(views, 30, 2), 30, 2).collect()
    assert all(x["rate"] == 0.05 and not x["flagged"] for x in r)


def test_stream_join_pairs_each_once(spark, tmp_path):
    rows = [
        (0, 0, T0 + timedelta(seconds=1), "http://h.test/f 500 1 9"),
        (0, 1, T0 + timedelta(seconds=2), "http://h.test/s 200 1 9"),
        (1, 0, T0 + timedelta(seconds=3), "http://h.test/s2 200 1 9"),
        (1, 1, T0 + timedelta(seconds=6), "http://h.test/s3 200 1 9"),
    ]
    src = _write_chunks(spark, tmp_path, [[rows[1]], [rows[0]], [rows[2], rows[3]]])
    out = str(tmp_path / "pairs")

    T.run_topic_job(spark, T.topic_stream(spark, src, 1), out, jobs.new_pairs)
    pairs = sorted((r.fail_offset, r.ok_partition, r.ok_offset) for r in T.read_partials(spark, out, T.PAIR_SCHEMA).collect())
    assert pairs == [(0, 0, 1), (0, 1, 0)]


def test_keyed_state_seed_and_expiry(spark):
    rows = [
        (0, 0, T0, "http://h.test/a 200 1 10"),
        (0, 1, T0 + timedelta(seconds=30), "http://h.test/a 200 1 10"),
        (0, 2, T0 + timedelta(seconds=60, milliseconds=1), "http://h.test/a 200 1 10"),
        (0, 3, T0 + timedelta(seconds=61), "http://h.test/a 200 1 10"),
        (0, 4, T0, "http://h.test/a 200 1 7"),
    ]
    views = T.clean_views(T.distinct_messages(spark.createDataFrame(rows, SCHEMA)))
    got = {(r.kafka_offset): r.running for r in T.keyed_running_counts(views).collect()}
    assert got == {0: 101, 1: 102, 2: 1, 3: 2, 4: 1}
    # User 10 expires once and is live at the end; user 7 has been idle for 61 seconds by then.
    assert sorted(r.user_id for r in T.expired_markers(views).collect()) == [7, 10]
    assert [(r.user_id, r.running) for r in T.live_totals(T.keyed_running_counts(views)).collect()] == [(10, 2)]


def test_bucketed_running_counts_equal_per_user_window(spark):
    import random

    rnd = random.Random(5)
    rows, off = [], 0
    # Invented views: a busy user with bursts across many hours, ties in time, and quiet users.
    for user, n in ((10, 400), (3, 40), (20, 15)):
        t = T0
        for _ in range(n):
            t += timedelta(milliseconds=rnd.choice([0, 500, 29_999, 30_000, 30_001, 600_000, 5_400_000]))
            rows.append((off % 3, off, t, f"http://h.test/p 200 1 {user}"))
            off += 1
    views = T.clean_views(T.distinct_messages(spark.createDataFrame(rows, SCHEMA)))
    got = sorted(tuple(r) for r in T.keyed_running_counts(views, bucket_s=600).collect())
    want = sorted(tuple(r) for r in T.keyed_running_counts_by_user(views).collect())
    assert got == want
    markers = T.expired_markers(views).count() + T.live_totals(T.keyed_running_counts(views)).count()
    segments = T.keyed_running_counts_by_user(views).filter(F.col("running").isin(1, 101)).count()
    assert markers == segments


def test_each_batch_writes_views_and_quarantine(spark, tmp_path):
    rows = _msgs()
    src = _write_chunks(spark, tmp_path, [rows[:20], rows[20:] + rows[:2]])
    out = str(tmp_path / "views")
    T.run_topic_job(spark, T.topic_stream(spark, src, 1), out, jobs.ingest_views)
    views = T.read_partials(spark, out)
    assert views.count() == 41 and views.select("batch_id").distinct().count() > 1
    assert sorted((r.kafka_partition, r.kafka_offset) for r in spark.read.parquet(f"{out}/quarantine").collect()) == [(0, 100), (0, 101), (1, 100)]


def test_late_partner_takes_a_lone_view_back(spark, tmp_path):
    rows = [
        (0, 0, T0 + timedelta(seconds=1), "http://h.test/f 500 1 9"),
        (0, 1, T0 + timedelta(seconds=2), "http://h.test/s 200 1 9"),
        (0, 2, T0 + timedelta(seconds=3), "http://h.test/g 404 1 8"),
        (0, 3, T0 + timedelta(seconds=6), "http://h.test/s 200 1 8"),
    ]
    out, found = str(tmp_path / "outer"), []
    for i, part in enumerate([[rows[0], rows[2]], [rows[3]], [rows[1], rows[0]]]):
        spark.createDataFrame(part, SCHEMA).write.parquet(f"{tmp_path}/topic/part={i}")
        outer_join.outer_join_job(spark, T.topic_stream(spark, f"{tmp_path}/topic"), out)
        found.append(sorted((r["kind"], r["fail_offset"], r["ok_offset"]) for r in outer_join.read_outer_join(spark, out).collect()))
    assert found == [[("failure", 0, None), ("failure", 2, None)], [("failure", 0, None), ("failure", 2, None), ("success", None, 3)],
                     [("both", 0, 1), ("failure", 2, None), ("success", None, 3)]]
    kinds = {how: sorted(r["kind"] for r in outer_join.read_outer_join(spark, out, how).collect()) for how in outer_join.SIDES}
    assert kinds == {"inner": ["both"], "left": ["both", "failure"], "right": ["both", "success"], "full": ["both", "failure", "success"]}


def test_incidents_merge_windows_that_touch(spark, tmp_path):
    # Errors 60 s apart have flagged windows that touch; those 62 s apart don't.
    times = [0, 58, 120, 500]
    rows = [(0, i, T0 + timedelta(seconds=s), "http://h.test/a 500 7 1") for i, s in enumerate(times)] + [(1, 0, T0 + timedelta(seconds=30), "http://h.test/a 200 7 1")]
    for i, part in enumerate([rows[1:3], rows[3:] + rows[:2]]):
        spark.createDataFrame(part, SCHEMA).write.parquet(f"{tmp_path}/topic/part={i}")
        incidents.incidents_job(spark, T.topic_stream(spark, f"{tmp_path}/topic"), f"{tmp_path}/out")
    found = [((r["started"] - T0).total_seconds(), (r["ended"] - T0).total_seconds(), r["flagged_windows"], r["views"], r["errors"])
             for r in incidents.read_incidents(spark, f"{tmp_path}/out").orderBy("started").collect()]
    assert found == [(-28, 88, 30, 3, 2), (92, 150, 15, 1, 1), (472, 530, 15, 1, 1)]
