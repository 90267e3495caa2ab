"""Page-view topic as a stream: ingest, replay removal and incremental aggregates.

Messages carry (kafka_partition, kafka_offset, kafka_time, value); ``value`` is
``url status zip_code user_id``.  A message is identified by (partition, offset);
a replayed row must count once even when it arrives in a later micro-batch.

Every job here is a Structured Streaming query whose ``foreachBatch`` step

1. removes replays: rows already in the job's ledger are dropped with an
   anti-join restricted to the batch's partitions and offset ranges (so only
   the matching slice of history is read);
2. appends the new messages, valid or not, to the ledger under
   ``batch_id=N`` -- a replayed batch overwrites its own partition, which
   makes the sink idempotent;
3. writes the job's partial result for the new rows under ``batch_id=N``.

The published result merges the partials.  Aggregation state therefore lives in
the sink, not in the state store, so a message is counted however late it
arrives and no watermark is needed to bound memory.  Sliding windows are built
from panes (the gcd of size and slide): each message falls in one pane and
panes are expanded to windows only after aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomwork.functions.columns import url_host

TOPIC_SCHEMA = "kafka_partition INT, kafka_offset BIGINT, kafka_time TIMESTAMP, value STRING"
MESSAGE_KEY = ["kafka_partition", "kafka_offset"]
INTEGER = r"^[+-]?[0-9]+$"

PartialFn = Callable[[DataFrame, int, str], DataFrame]


# ---------------------------------------------------------------- parsing


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``valid`` and the parsed url, status, zip_code and user_id (NULL when invalid)."""
    f = F.split(F.col("value"), " ", -1)
    ok = (
        (F.size(f) == 4)
        & F.get(f, 1).rlike(INTEGER) & F.get(f, 2).rlike(INTEGER) & F.get(f, 3).rlike(INTEGER)
        & F.get(f, 1).try_cast("int").isNotNull() & F.get(f, 2).try_cast("int").isNotNull()
        & F.get(f, 3).try_cast("bigint").isNotNull()
    )
    ok = F.coalesce(ok, F.lit(False))
    return messages.select(
        *MESSAGE_KEY, "kafka_time", "value",
        ok.alias("valid"),
        F.when(ok, F.get(f, 0)).alias("url"),
        F.when(ok, F.get(f, 1).try_cast("int")).alias("status"),
        F.when(ok, F.get(f, 2).try_cast("int")).alias("zip_code"),
        F.when(ok, F.get(f, 3).try_cast("bigint")).alias("user_id"),
    )


def clean_views(parsed: DataFrame) -> DataFrame:
    """Valid messages in the published page-view shape."""
    return parsed.filter("valid").select(
        *MESSAGE_KEY, F.col("kafka_time").alias("event_time"), "url", "status", "zip_code", "user_id"
    )


def distinct_messages(topic: DataFrame) -> DataFrame:
    """The topic with replays removed (batch form of the ledger)."""
    return parse_messages(topic.dropDuplicates(MESSAGE_KEY))


# ---------------------------------------------------------------- windows


def _ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def pane_start_ms(ts: Column, size_s: int, slide_s: int) -> Column:
    g = math.gcd(size_s, slide_s) * 1000
    return F.floor(_ms(ts) / g).cast("long") * g


def expand_panes(df: DataFrame, size_s: int, slide_s: int, pane: str = "pane_ms") -> DataFrame:
    """Give each pane row every window [end - size, end) containing it; ends are multiples of the slide."""
    g = math.gcd(size_s, slide_s) * 1000
    size, slide = size_s * 1000, slide_s * 1000
    first_end = F.ceil((F.col(pane) + g) / slide).cast("long") * slide
    ends = F.sequence(first_end, F.col(pane) + size, F.lit(slide).cast("long"))
    out = df.withColumn("_end", F.explode(ends))
    return out.withColumn("window_start", F.timestamp_millis(F.col("_end") - size)).withColumn(
        "window_end", F.timestamp_millis(F.col("_end"))
    ).drop("_end", pane)


def tumbling_start(ts: Column, size_s: int) -> Column:
    size = size_s * 1000
    return F.timestamp_millis(F.floor(_ms(ts) / size).cast("long") * size)


# ---------------------------------------------------------------- runner


def hadoop_path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_parquet_if_any(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    from pyspark.errors import AnalysisException

    if not hadoop_path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":  # the folder has no data file yet
            return None
        raise


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the topic's Parquet files; each newly arriving file is picked up by the next batch.

    ``path`` is a folder of files, or a single file (then its folder is watched
    for files of exactly that name)."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _offset_ranges_filter(batch: DataFrame) -> Column | None:
    """Predicate selecting history rows that could repeat a message of ``batch``.

    One (partition, min, max) triple per topic partition is collected; that is
    bounded by the topic's partition count, not by the data."""
    ranges = batch.groupBy("kafka_partition").agg(
        F.min("kafka_offset").alias("lo"), F.max("kafka_offset").alias("hi")
    ).collect()
    cond = None
    for r in ranges:
        c = (F.col("kafka_partition") == r["kafka_partition"]) & F.col("kafka_offset").between(r["lo"], r["hi"])
        cond = c if cond is None else (cond | c)
    return cond


def ingest_batch(batch: DataFrame, batch_id: int, ledger: str) -> DataFrame:
    """Append the batch's new distinct messages to ``ledger`` and return them (re-read from the ledger)."""
    spark = batch.sparkSession
    new = batch.dropDuplicates(MESSAGE_KEY)
    history = read_parquet_if_any(spark, ledger)
    if history is not None:
        cond = _offset_ranges_filter(new)
        if cond is not None:
            seen = history.filter((F.col("batch_id") < batch_id) & cond).select(*MESSAGE_KEY)
            new = new.join(seen, MESSAGE_KEY, "left_anti")
    # Each batch owns the folder batch_id=N: a retried batch overwrites it, and an
    # empty batch still leaves a schema-only file behind.
    parse_messages(new).write.mode("overwrite").parquet(f"{ledger}/batch_id={batch_id}")
    written = read_parquet_if_any(spark, ledger)
    if written is None:
        return parse_messages(batch.limit(0))
    return written.filter(F.col("batch_id") == batch_id).drop("batch_id")


def write_partial(df: DataFrame, batch_id: int, path: str) -> None:
    """Store one batch's partial result in its own folder (replaced if the batch is retried)."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def run_topic_job(
    spark: SparkSession, source: DataFrame, out: str, partial: PartialFn | None = None,
    extra: Callable[[DataFrame, int], None] | None = None,
) -> None:
    """Run one streaming job over ``source`` until the available input is consumed.

    ``partial(new_rows, batch_id, out)`` gives the batch's partial result, stored
    under ``out/partials``; ``extra(raw_batch, batch_id)`` may record more."""
    ledger = f"{out}/ledger"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # it is read for its offsets, for the ledger and by ``extra``
        try:
            if extra is not None:
                extra(batch, batch_id)
            new = ingest_batch(batch, batch_id, ledger)
            if partial is not None:
                write_partial(partial(new, batch_id, out), batch_id, f"{out}/partials")
        finally:
            batch.unpersist()

    query = (
        source.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_partials(spark: SparkSession, out: str, schema: str | None = None) -> DataFrame:
    """All partial results of a job; with ``schema``, an empty result when no batch produced rows."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(f"{out}/partials")
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema + ", batch_id INT")


LEDGER_SCHEMA = (
    "kafka_partition INT, kafka_offset BIGINT, kafka_time TIMESTAMP, value STRING, valid BOOLEAN, url STRING, "
    "status INT, zip_code INT, user_id BIGINT, batch_id INT"
)


def read_ledger(spark: SparkSession, out: str) -> DataFrame:
    """Every distinct message the job has consumed (an empty table before the first rows arrive)."""
    found = read_parquet_if_any(spark, f"{out}/ledger")
    return found if found is not None else spark.createDataFrame([], LEDGER_SCHEMA)


# ---------------------------------------------------------------- partials and merges


def page_count_panes(views: DataFrame, size_s: int, slide_s: int) -> DataFrame:
    return views.groupBy(pane_start_ms(F.col("event_time"), size_s, slide_s).alias("pane_ms"), "url").agg(
        F.count(F.lit(1)).alias("views")
    )


def merge_page_counts(panes: DataFrame, size_s: int, slide_s: int) -> DataFrame:
    p = panes.groupBy("pane_ms", "url").agg(F.sum("views").alias("views"))
    w = expand_panes(p, size_s, slide_s)
    return w.groupBy("window_start", "window_end", "url").agg(F.sum("views").cast("long").alias("views"))


def error_rate_panes(views: DataFrame, size_s: int, slide_s: int) -> DataFrame:
    return views.groupBy(pane_start_ms(F.col("event_time"), size_s, slide_s).alias("pane_ms"), "zip_code").agg(
        F.count(F.lit(1)).alias("views"), F.count_if(F.col("status") != 200).alias("errors")
    )


def merge_error_rate(panes: DataFrame, size_s: int, slide_s: int, threshold: float = 0.05) -> DataFrame:
    p = panes.groupBy("pane_ms", "zip_code").agg(F.sum("views").alias("views"), F.sum("errors").alias("errors"))
    w = expand_panes(p, size_s, slide_s).groupBy("window_start", "window_end", "zip_code").agg(
        F.sum("views").cast("long").alias("views"), F.sum("errors").cast("long").alias("errors")
    )
    rate = F.col("errors").cast("double") / F.col("views").cast("double")
    return w.withColumn("rate", rate).withColumn("flagged", F.col("rate") > threshold)


def user_panes(views: DataFrame, size_s: int, slide_s: int) -> DataFrame:
    return views.select(pane_start_ms(F.col("event_time"), size_s, slide_s).alias("pane_ms"), "user_id").distinct()


def merge_active_users(panes: DataFrame, size_s: int, slide_s: int) -> DataFrame:
    pairs = expand_panes(panes.distinct(), size_s, slide_s).select("window_start", "window_end", "user_id").distinct()
    return pairs.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("users"))


def path_words(url: Column) -> Column:
    """Words of the URL path (after the host, before '?'), split on '/' and '.'."""
    path = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?]*)?([^?]*)", 1)
    return F.filter(F.split(path, r"[/.]", -1), lambda w: w != "")


def word_count_partial(views: DataFrame, size_s: int = 60, contains: str | None = None) -> DataFrame:
    words = views.select(tumbling_start(F.col("event_time"), size_s).alias("window_start"),
                         F.explode(path_words(F.col("url"))).alias("word"))
    if contains is not None:
        words = words.filter(F.col("word").contains(contains))
    return words.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("count"))


def merge_word_count(partials: DataFrame) -> DataFrame:
    return partials.groupBy("window_start", "word").agg(F.sum("count").cast("long").alias("count"))


def event_count_partial(messages: DataFrame, size_s: int = 5) -> DataFrame:
    return messages.groupBy(tumbling_start(F.col("kafka_time"), size_s).alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(~F.col("valid")).alias("invalid")
    )


def merge_event_count(partials: DataFrame) -> DataFrame:
    return partials.groupBy("window_start").agg(
        F.sum("messages").cast("long").alias("messages"), F.sum("invalid").cast("long").alias("invalid")
    )


def host_status_panes(views: DataFrame, size_s: int, slide_s: int) -> DataFrame:
    return views.groupBy(
        pane_start_ms(F.col("event_time"), size_s, slide_s).alias("pane_ms"),
        url_host(F.col("url")).alias("host"),
        F.floor(F.col("status") / 100).cast("int").alias("status_class"),
    ).agg(F.count(F.lit(1)).alias("views"))


def merge_host_status(panes: DataFrame, size_s: int, slide_s: int) -> DataFrame:
    p = panes.groupBy("pane_ms", "host", "status_class").agg(F.sum("views").alias("views"))
    return expand_panes(p, size_s, slide_s).groupBy("window_start", "window_end", "host", "status_class").agg(
        F.sum("views").cast("long").alias("views")
    )


def latest_value_partial(views: DataFrame) -> DataFrame:
    return views.groupBy("url").agg(
        F.max(F.struct("event_time", *MESSAGE_KEY, "status")).alias("latest"), F.count(F.lit(1)).alias("views")
    )


def merge_latest_value(partials: DataFrame) -> DataFrame:
    g = partials.groupBy("url").agg(F.max("latest").alias("latest"), F.sum("views").cast("long").alias("views"))
    return g.select("url", F.col("latest.status").alias("status"), F.col("latest.event_time").alias("event_time"), "views")


def failure_codes_partial(views: DataFrame, size_s: int = 10) -> DataFrame:
    return views.filter(F.col("status") != 200).select(
        tumbling_start(F.col("event_time"), size_s).alias("window_start"), "event_time", *MESSAGE_KEY, "status"
    )


def merge_failure_codes(rows: DataFrame) -> DataFrame:
    g = rows.groupBy("window_start").agg(
        F.array_sort(F.collect_list(F.struct("event_time", *MESSAGE_KEY, "status"))).alias("_s")
    )
    return g.select(
        "window_start",
        F.array_join(F.transform("_s", lambda e: e["status"].cast("string")), ",").alias("codes"),
        F.size("_s").cast("long").alias("failures"),
    )


def watched_partial(views: DataFrame, watchlist: DataFrame, size_s: int = 5, k: int = 10) -> DataFrame:
    hits = views.join(watchlist, "user_id", "left_semi").withColumn(
        "window_start", tumbling_start(F.col("event_time"), size_s)
    )
    return earliest_per_window(hits, k)


def earliest_per_window(rows: DataFrame, k: int = 10) -> DataFrame:
    w = Window.partitionBy("window_start").orderBy("event_time", *MESSAGE_KEY)
    return rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).select(
        "window_start", "user_id", "event_time", "url", *MESSAGE_KEY
    )


PAIR_SECONDS = 5
PAIR_SCHEMA = (
    "window_start TIMESTAMP, user_id BIGINT, fail_url STRING, ok_url STRING, fail_partition INT, "
    "fail_offset BIGINT, ok_partition INT, ok_offset BIGINT"
)


def pair_failures(new: DataFrame, history: DataFrame, size_s: int = PAIR_SECONDS) -> DataFrame:
    """Pairs (failure, success) of one user in one tumbling window that involve at least one new row.

    new failures x (all successes) plus old failures x new successes, so each
    pair is produced exactly once over the life of the stream."""
    def tag(df: DataFrame) -> DataFrame:
        return df.withColumn("window_start", tumbling_start(F.col("event_time"), size_s))

    new, history = tag(new), tag(history)
    everything = history.unionByName(new)
    new_f = new.filter(F.col("status") != 200)
    new_s = new.filter(F.col("status") == 200)
    old_f = history.filter(F.col("status") != 200)
    all_s = everything.filter(F.col("status") == 200)

    def fail_side(df: DataFrame) -> DataFrame:
        return df.select("window_start", "user_id", F.col("url").alias("fail_url"),
                         F.col("kafka_partition").alias("fail_partition"), F.col("kafka_offset").alias("fail_offset"))

    def ok_side(df: DataFrame) -> DataFrame:
        return df.select("window_start", "user_id", F.col("url").alias("ok_url"),
                         F.col("kafka_partition").alias("ok_partition"), F.col("kafka_offset").alias("ok_offset"))

    a = fail_side(new_f).join(ok_side(all_s), ["window_start", "user_id"])
    b = fail_side(old_f).join(ok_side(new_s), ["window_start", "user_id"])
    return a.unionByName(b).select(
        "window_start", "user_id", "fail_url", "ok_url", "fail_partition", "fail_offset", "ok_partition", "ok_offset"
    )


def offset_audit(ledger: DataFrame) -> DataFrame:
    """Per topic partition: offset range consumed, distinct messages and gaps."""
    g = ledger.groupBy("kafka_partition").agg(
        F.min("kafka_offset").alias("from_offset"),
        (F.max("kafka_offset") + 1).alias("until_offset"),
        F.count_distinct("kafka_offset").alias("messages"),
    )
    return g.withColumn("missing", F.col("until_offset") - F.col("from_offset") - F.col("messages"))


def batch_offset_ranges(batch: DataFrame, batch_id: int) -> DataFrame:
    """The offset range of one micro-batch per partition (recorded as it is consumed)."""
    return batch.groupBy("kafka_partition").agg(
        F.min("kafka_offset").alias("from_offset"), (F.max("kafka_offset") + 1).alias("until_offset")
    ).withColumn("batch", F.lit(batch_id))


def keyed_running_counts(
    views: DataFrame, idle_s: float = 30.0, seed_every: int = 10, seed: int = 100, bucket_s: int = 3600
) -> DataFrame:
    """Per-user running view count with state expiring after ``idle_s`` idle seconds of event time.

    Users whose id is a multiple of ``seed_every`` start at ``seed`` once, at
    their first view; after an expiry the count restarts at 1 without it.
    Views are ordered per user by (event_time, partition, offset).  Windows run
    per (user, hour bucket) and a small per-bucket summary carries row counts,
    the last segment start and the previous bucket's last time across buckets,
    so a user with a large share of the views is spread over many tasks."""
    idle_ms = int(idle_s * 1000)
    t = views.withColumn("_t", F.unix_millis("event_time")).withColumn(
        "_b", F.floor(F.col("_t") / F.lit(bucket_s * 1000)).cast("long")
    )
    w_in = Window.partitionBy("user_id", "_b").orderBy("_t", *MESSAGE_KEY)
    t = t.withColumn("_prev", F.lag("_t").over(w_in)).withColumn("_i", F.row_number().over(w_in))
    inner = F.col("_prev").isNotNull() & ((F.col("_t") - F.col("_prev")) > idle_ms)
    summary = t.groupBy("user_id", "_b").agg(
        F.min("_t").alias("_min"), F.max("_t").alias("_max"), F.count(F.lit(1)).alias("_n"),
        F.count_if(inner).alias("_inner"), F.max(F.when(inner, F.col("_i"))).alias("_last_inner"),
    )
    w_c = Window.partitionBy("user_id").orderBy("_b")
    before = w_c.rowsBetween(Window.unboundedPreceding, -1)
    summary = (
        summary.withColumn("_first", F.lag("_max").over(w_c).isNull() | ((F.col("_min") - F.lag("_max").over(w_c)) > idle_ms))
        .withColumn("_rows_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .withColumn("_starts", F.col("_inner") + F.col("_first").cast("long"))
        .withColumn("_starts_before", F.coalesce(F.sum("_starts").over(before), F.lit(0)))
        .withColumn("_last_start", F.col("_rows_before") + F.coalesce(F.col("_last_inner"), F.when(F.col("_first"), F.lit(1))))
        .withColumn("_carried", F.max("_last_start").over(before))
        .select("user_id", "_b", "_first", "_rows_before", "_starts_before", "_carried")
    )
    j = t.join(summary, ["user_id", "_b"])
    is_start = (F.col("_prev").isNull() & F.col("_first")) | inner
    upto = w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    j = j.withColumn("_s", is_start).withColumn("_g", F.col("_rows_before") + F.col("_i"))
    seg_start = F.coalesce(F.max(F.when(F.col("_s"), F.col("_g"))).over(upto), F.col("_carried"))
    seg_no = F.col("_starts_before") + F.sum(F.col("_s").cast("long")).over(upto)
    j = j.withColumn("_start", seg_start).withColumn("_seg", seg_no)
    seeded = F.when((F.col("_seg") == 1) & (F.pmod(F.col("user_id"), F.lit(seed_every)) == 0), seed).otherwise(0)
    running = F.col("_g") - F.col("_start") + 1 + seeded
    return j.select(*MESSAGE_KEY, "user_id", "event_time", running.cast("long").alias("running"))


def keyed_running_counts_by_user(views: DataFrame, idle_s: float = 30.0, seed_every: int = 10, seed: int = 100) -> DataFrame:
    """The same counts from one window per user (simple form, used to check the bucketed one)."""
    order = [F.col("event_time"), *[F.col(c) for c in MESSAGE_KEY]]
    w = Window.partitionBy("user_id").orderBy(*order)
    gap_ms = F.unix_millis(F.col("event_time")) - F.unix_millis(F.lag("event_time").over(w))
    t = views.withColumn("_new", F.when(gap_ms.isNull() | (gap_ms > idle_s * 1000), 1).otherwise(0))
    t = t.withColumn("_seg", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    n = F.row_number().over(Window.partitionBy("user_id", "_seg").orderBy(*order))
    seeded = F.when((F.col("_seg") == 1) & (F.pmod(F.col("user_id"), F.lit(seed_every)) == 0), seed).otherwise(0)
    return t.select(*MESSAGE_KEY, "user_id", "event_time", (n + seeded).cast("long").alias("running"))


def live_totals(running: DataFrame, idle_s: float = 30.0, now: int | Column | None = None) -> DataFrame:
    """Latest running count of every user whose last view is at most ``idle_s`` before ``now`` (ms; default: the latest view of all)."""
    last = running.groupBy("user_id").agg(F.max(F.struct("event_time", *MESSAGE_KEY, "running")).alias("_last"))
    now = _latest(running) if now is None else now
    return last.filter(now - F.unix_millis("_last.event_time") <= idle_s * 1000).select(
        "user_id", F.col("_last.event_time").alias("last_view"), F.col("_last.running").alias("running"),
        *[F.col(f"_last.{c}").alias(c) for c in MESSAGE_KEY])


def _latest(views: DataFrame) -> Column:
    return views.select(F.max(F.unix_millis("event_time"))).scalar()


def expired_views(views: DataFrame, now: int | Column | None = None, idle_s: float = 30.0) -> DataFrame:
    """The views after which a user's state expired: the user's next view, or else ``now`` (ms; default: the latest view
    of all), is over ``idle_s`` later.

    The next view of the same user is found with an aggregate-free window per
    (user, hour bucket); the last view of a bucket looks at the first view of
    the user's next non-empty bucket through the per-bucket summary."""
    t = views.withColumn("_t", F.unix_millis("event_time")).withColumn("_b", F.floor(F.col("_t") / F.lit(3600_000)).cast("long"))
    w_in = Window.partitionBy("user_id", "_b").orderBy("_t", *MESSAGE_KEY)
    t = t.withColumn("_next", F.lead("_t").over(w_in))
    firsts = t.groupBy("user_id", "_b").agg(F.min("_t").alias("_min"))
    firsts = firsts.withColumn("_next_bucket_min", F.lead("_min").over(Window.partitionBy("user_id").orderBy("_b")))
    j = t.join(firsts.select("user_id", "_b", "_next_bucket_min"), ["user_id", "_b"])
    nxt = F.coalesce(F.col("_next"), F.col("_next_bucket_min"), _latest(views) if now is None else F.lit(now))
    return j.filter((nxt - F.col("_t")) > idle_s * 1000).select(*views.columns)


def expired_markers(views: DataFrame, idle_s: float = 30.0) -> DataFrame:
    """One marker per expiry: the user, the last view before the idle gap and when the state expired."""
    return expired_views(views, None, idle_s).select(
        "user_id", F.col("event_time").alias("last_view"),
        F.timestamp_millis(F.unix_millis("event_time") + int(idle_s * 1000)).alias("expired_at"))
