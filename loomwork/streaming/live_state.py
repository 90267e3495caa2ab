"""Running view counts per user, held as live state while the page-view topic streams in.

Two streams run one after the other.  The first ingests the topic: it removes replays and
stores each batch's clean views with a clock, the latest event time seen so far.  The second
groups these views by user and keeps each user's state in Spark's state store.  Its
watermark follows the clock, so a view is never dropped for being late, and a timer
expires a user's state once the clock is over 30 s past the last view.

State holds the views of the last ten minutes of the clock, so a late view takes its place among them:
counts that change are sent again, and markers that no longer hold are taken back.  Of
what lies further back only the last view stays.  A view that comes later than that flags its user,
whose counts are then read from the ingested views instead.  The result is therefore the same however
the topic is cut into batches, and after any stop and restart.

A user's views of one batch meet in one task; ``max_files`` bounds a batch.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from loomwork.session import fresh_dir
from loomwork.sources.tables import table_path
from loomwork.streaming import topic as T

IDLE_MS = 30_000
RETAINED_MS = 600_000
SEED_EVERY = 10
SEED = 100

VIEW_SCHEMA = "kafka_partition INT, kafka_offset BIGINT, event_time TIMESTAMP, url STRING, status INT, zip_code INT, user_id BIGINT, clock TIMESTAMP"
STATE_SCHEMA = "times array<bigint>, partitions array<int>, offsets array<bigint>, start bigint, whole boolean, clock bigint"
ROW_SCHEMA = "kind string, kafka_partition int, kafka_offset bigint, user_id bigint, at bigint, running bigint"

# (time in ms, partition, offset)
View = tuple[int, int, int]


def outcome(views: list[View], start: int, clock: int) -> dict[tuple[str, int, int], tuple[int, int]]:
    """(time, running count) of every view, of every expired state and of the live one; the first view counts ``start``."""
    found, running, before = {}, start - 1, views[0][0]
    for i, (at, partition, offset) in enumerate(views):
        running = running + 1 if at - before <= IDLE_MS else 1
        found["view", partition, offset] = at, running
        last = i + 1 == len(views)
        if (clock if last else views[i + 1][0]) - at > IDLE_MS:
            found["expired", partition, offset] = at + IDLE_MS, running
        elif last:
            found["live", partition, offset] = at, running
        before = at
    return found


def advance(user: int, views: list[View], start: int, whole: bool, new: list[View], before: int, clock: int):
    """A user's state after ``new`` views and the passing of time from ``before`` to ``clock``, and the rows that change.

    ``whole`` tells that no view has left the state yet.  A row without a count takes an earlier one back."""
    old = outcome(views, start, before) if views else {}
    rows = []
    views = list(views)
    if whole:
        views = sorted(views + new)
        start = 1 + (SEED if user % SEED_EVERY == 0 else 0)
    else:
        for view in new:
            if view < views[0]:
                rows.append(("late", view[1], view[2], user, view[0], 0))
            else:
                insort(views, view)
    now = outcome(views, start, clock)
    rows += [(*key, user, *value) for key, value in now.items() if old.get(key) != value]
    rows += [(*key, user, old[key][0], None) for key in old.keys() - now.keys()]
    gone = sum(v[0] < clock - RETAINED_MS for v in views[:-1])
    if gone:
        start, whole, views = now["view", views[gone][1], views[gone][2]][1], False, views[gone:]
    return views, start, whole, rows


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Takes a user's new views, or the end of the idle time, into the state."""
    views, start, whole, before, new = [], 1, True, 0, []
    if state.exists:
        times, partitions, offsets, start, whole, before = state.get
        views = list(zip(times, partitions, offsets))
    clock = max(before, state.getCurrentWatermarkMs() + 1)
    for batch in batches if not state.hasTimedOut else ():
        new += zip(batch["at"].tolist(), batch["kafka_partition"].tolist(), batch["kafka_offset"].tolist())
        clock = max(clock, int(batch["clock_ms"].max()))
    views, start, whole, rows = advance(int(key[0]), views, start, whole, new, before, clock)
    state.update((*map(list, zip(*views)), start, whole, clock))
    if views[-1][0] + IDLE_MS >= clock:
        state.setTimeoutTimestamp(views[-1][0] + IDLE_MS - 1)
    # as objects, whole numbers stay whole beside a missing count, and no column is converted for each user
    yield pd.DataFrame(rows, columns=["kind", "kafka_partition", "kafka_offset", "user_id", "at", "running"], dtype=object)


def _with_clock(new: DataFrame, batch_id: int, out: str) -> DataFrame:
    """The batch's clean views, with the latest event time up to this batch."""
    views, spark = T.clean_views(new), new.sparkSession
    earlier = T.read_parquet_if_any(spark, f"{out}/clock/batch_id={batch_id - 1}")
    times = [views.agg(F.max(F.unix_micros("event_time"))).first()[0], earlier.first()[0] if earlier else None]
    clock = max((t for t in times if t is not None), default=None)
    T.write_partial(spark.createDataFrame([(clock,)], "clock long"), batch_id, f"{out}/clock")
    return views.withColumn("clock", F.timestamp_micros(F.lit(clock).cast("long")))


def keyed_state_job(spark: SparkSession, source: DataFrame, out: str, max_files: int = 1000) -> None:
    """Take all that has arrived into the state, resuming from the checkpoints under ``out``."""
    T.run_topic_job(spark, source, f"{out}/ingest", _with_clock)
    views = spark.readStream.schema(VIEW_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(f"{out}/ingest/partials")
    clocked = views.withWatermark("clock", "1 millisecond").select(
        "user_id", "kafka_partition", "kafka_offset", F.unix_millis("event_time").alias("at"), F.unix_millis("clock").alias("clock_ms"), "clock")
    rows = clocked.groupBy("user_id").applyInPandasWithState(_update, ROW_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.EventTimeTimeout)
    query = (
        rows.writeStream.outputMode("update").foreachBatch(lambda batch, batch_id: T.write_partial(batch, batch_id, f"{out}/rows"))
        .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()


def read_keyed_state(spark: SparkSession, out: str) -> DataFrame:
    """What the state has sent, each row as last sent: kind ``view`` for every view, ``expired`` for every expired state and
    ``live`` for the current total of every user whose state hasn't expired."""
    sent = spark.read.schema(ROW_SCHEMA + ", batch_id INT").parquet(f"{out}/rows")
    key = ["kind", *T.MESSAGE_KEY]
    latest = sent.groupBy(*key, "user_id").agg(F.max_by(F.struct("at", "running"), "batch_id").alias("_row"))
    held = latest.where("_row.running IS NOT NULL").select(*key, "user_id", F.timestamp_millis("_row.at").alias("event_time"), "_row.running")
    late = sent.where("kind = 'late'").select("user_id").distinct()
    views = spark.read.schema(VIEW_SCHEMA).parquet(f"{out}/ingest/partials")
    recounted = T.keyed_running_counts(views.join(late, "user_id", "left_semi"), IDLE_MS / 1000, SEED_EVERY, SEED)
    now = views.agg(F.max(F.unix_millis("event_time"))).scalar()
    ended = T.expired_views(recounted, now, IDLE_MS / 1000).withColumn("event_time", F.timestamp_millis(F.unix_millis("event_time") + IDLE_MS))
    total = T.live_totals(recounted, IDLE_MS / 1000, now)
    parts = [held.join(late, "user_id", "left_anti")]
    parts += [df.select(F.lit(kind).alias("kind"), *T.MESSAGE_KEY, "user_id", "event_time", "running")
              for kind, df in (("view", recounted), ("expired", ended), ("live", total.withColumnRenamed("last_view", "event_time")))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3]).select(*key, "user_id", "event_time", "running")


def run_live_keyed_state(spark: SparkSession, base: str) -> DataFrame:
    """Running counts and expiries of all users; the table ``live`` holds the totals of those whose state hasn't expired."""
    out = fresh_dir(spark, "streams", "live_state")
    keyed_state_job(spark, T.topic_stream(spark, table_path(base, "pageview_topic")), out)
    rows = read_keyed_state(spark, out)
    rows.write.parquet(f"{out}/result")
    rows = spark.read.parquet(f"{out}/result")
    rows.where("kind = 'live'").drop("kind").write.parquet(f"{out}/live")
    return rows.where("kind <> 'live'")
