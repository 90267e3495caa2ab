"""Live per-user state against a plain count, whatever the batches, the lateness and the restarts.  The views are made up for the tests."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from loomwork.sources.tables import table_path
from loomwork.streaming import live_state, topic as T

SCHEMA = "kafka_partition int, kafka_offset bigint, kafka_time timestamp, value string"
T0 = datetime(2024, 3, 4)


def _plain(rows):
    """Kind, partition, offset, user, time and count of every row, from each user's views in order."""
    views = {(p, o): (at, int(value.split(" ")[3])) for p, o, at, value in rows if " 200 " in value}
    latest, users = max(at for at, _ in views.values()), {}
    for (p, o), (at, user) in views.items():
        users.setdefault(user, []).append((at, p, o))
    found, idle = set(), timedelta(seconds=30)
    for user, seen in users.items():
        seen.sort()
        running = 100 if user % 10 == 0 else 0
        for i, (at, p, o) in enumerate(seen):
            running = 1 if i and at - seen[i - 1][0] > idle else running + 1
            found.add(("view", p, o, user, at, running))
            last = i + 1 == len(seen)
            if (latest if last else seen[i + 1][0]) - at > idle:
                found.add(("expired", p, o, user, at + idle, running))
            elif last:
                found.add(("live", p, o, user, at, running))
    return found


def _made_up(seed, n=260):
    draw, rows, at = random.Random(seed), [], T0
    for i in range(n):
        at += timedelta(milliseconds=draw.choice([0, 700, 9_000, 15_000, 30_000, 30_001]))
        late = timedelta(seconds=draw.choice([0] * 12 + [5, 40, 110, 9_000]))
        rows.append((i % 2, i // 2, at - late, f"http://h.test/p 200 1 {draw.choice([10, 10, 10, 3, 20, 7, 33])}"))
    return rows + [(0, 5000, at, "broken"), (1, 5000, at + timedelta(hours=9), "http://h.test/p 2x0 1 3")]


@pytest.mark.parametrize("cuts", [[], [90, 91, 180], [30, 60, 90, 120, 150, 200, 240]])
def test_counts_follow_each_users_views(spark, tmp_path, cuts):
    rows = _made_up(len(cuts))
    source, out = tmp_path / "topic", str(tmp_path / "out")
    edges = [0, *cuts, len(rows)]
    for i, (a, b) in enumerate(zip(edges, edges[1:])):
        # Some rows of earlier parts are replayed.
        spark.createDataFrame(rows[a:b] + rows[:a:40], SCHEMA).coalesce(1).write.parquet(f"{source}/part={i}")
        if i % 3 == 0 or b == len(rows):  # a stop and a restart between some of the parts
            live_state.keyed_state_job(spark, T.topic_stream(spark, str(source), 1), out, max_files=1)
    found = [tuple(r) for r in live_state.read_keyed_state(spark, out).collect()]
    assert len(found) == len(set(found)) and set(found) == _plain(rows)
    sent = spark.read.parquet(f"{out}/rows")
    assert sent.where("kind = 'expired'").select("batch_id").distinct().count() > (1 if cuts else 0)


def test_timer_expires_a_user_who_does_not_come_back(spark, tmp_path):
    rows = [(0, 0, T0, "http://h.test/p 200 1 10"), (0, 1, T0 + timedelta(seconds=30, milliseconds=1), "http://h.test/p 200 1 3")]
    for i, row in enumerate(rows):
        spark.createDataFrame([row], SCHEMA).write.parquet(f"{tmp_path}/topic/part={i}")
        live_state.keyed_state_job(spark, T.topic_stream(spark, f"{tmp_path}/topic"), f"{tmp_path}/out")
    sent = {(r["kind"], r["user_id"], r["running"]) for r in spark.read.parquet(f"{tmp_path}/out/rows").collect()}
    assert sent == {("view", 10, 101), ("live", 10, 101), ("live", 10, None), ("expired", 10, 101), ("view", 3, 1), ("live", 3, 1)}


def test_views_equal_the_batch_counts(spark, sf001):
    found = live_state.run_live_keyed_state(spark, sf001)
    views = T.clean_views(T.distinct_messages(spark.read.schema(T.TOPIC_SCHEMA).parquet(table_path(sf001, "pageview_topic"))))
    expected = T.keyed_running_counts(views)
    got = found.where("kind = 'view'").select(expected.columns)
    assert got.count() == expected.count() and got.exceptAll(expected).isEmpty()
    assert found.where(F.col("kind") == "expired").count() == T.expired_markers(views).count()
