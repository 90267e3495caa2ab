"""Runnable stream jobs over the page-view topic and the cell mutation log.

Each ``run_*`` function starts the streaming query on the topic table of a data
folder, lets it consume everything available (``availableNow``), and returns
the published result as a DataFrame.  Every run uses its own checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.session import fresh_dir
from loomwork.sources.tables import read_table, table_path
from loomwork.streaming import topic as T


def _source(spark: SparkSession, base: str) -> DataFrame:
    return T.topic_stream(spark, table_path(base, "pageview_topic"))


def _run(spark: SparkSession, base: str, name: str, partial=None, extra=None) -> str:
    out = fresh_dir(spark, "streams", name)
    T.run_topic_job(spark, _source(spark, base), out, partial, extra)
    return out


def _views(new: DataFrame) -> DataFrame:
    return T.clean_views(new)


def run_pageview_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Clean views of the topic, appended batch by batch; invalid messages land in the quarantine table."""
    return T.read_partials(spark, _run(spark, base, "pageview_ingest", ingest_views)).drop("batch_id")


def ingest_views(new: DataFrame, batch_id: int, out: str) -> DataFrame:
    """The batch's clean views; its invalid messages go to the table ``out/quarantine``."""
    T.write_partial(new.filter(~F.col("valid")).select(*T.MESSAGE_KEY, "kafka_time", "value"), batch_id, f"{out}/quarantine")
    return _views(new)


def run_page_counts(spark: SparkSession, base: str, size_s: int = 10, slide_s: int = 2) -> DataFrame:
    out = _run(spark, base, "page_counts", lambda new, b, o: T.page_count_panes(_views(new), size_s, slide_s))
    return T.merge_page_counts(T.read_partials(spark, out), size_s, slide_s)


def page_counts_job(spark: SparkSession, source_path: str, out: str, size_s: int = 10, slide_s: int = 2) -> None:
    """Run (or resume from ``out/checkpoint``) the sliding page-count stream over ``source_path``."""
    T.run_topic_job(spark, T.topic_stream(spark, source_path), out,
                    lambda new, b, o: T.page_count_panes(_views(new), size_s, slide_s))


def read_page_counts(spark: SparkSession, out: str, size_s: int = 10, slide_s: int = 2) -> DataFrame:
    return T.merge_page_counts(T.read_partials(spark, out), size_s, slide_s)


def run_error_rate(spark: SparkSession, base: str, size_s: int = 30, slide_s: int = 2) -> DataFrame:
    out = _run(spark, base, "error_rate", lambda new, b, o: T.error_rate_panes(_views(new), size_s, slide_s))
    return T.merge_error_rate(T.read_partials(spark, out), size_s, slide_s)


def run_active_users(spark: SparkSession, base: str, size_s: int = 15, slide_s: int = 2) -> DataFrame:
    out = _run(spark, base, "active_users", lambda new, b, o: T.user_panes(_views(new), size_s, slide_s))
    return T.merge_active_users(T.read_partials(spark, out).drop("batch_id"), size_s, slide_s)


def run_stream_word_count(spark: SparkSession, base: str, contains: str | None = None) -> DataFrame:
    out = _run(spark, base, "word_count", lambda new, b, o: T.word_count_partial(_views(new), 60, contains))
    return T.merge_word_count(T.read_partials(spark, out))


def run_stream_event_count(spark: SparkSession, base: str) -> DataFrame:
    out = _run(spark, base, "event_count", lambda new, b, o: T.event_count_partial(new, 5))
    return T.merge_event_count(T.read_partials(spark, out))


def _window_rows(new: DataFrame, batch_id: int, out: str) -> DataFrame:
    """Each new message once for every 20 s window that holds it; the batch's counts of 10 s windows are stored beside."""
    short = F.window("kafka_time", "10 seconds", "2 seconds").alias("w")
    counts = new.select(short).groupBy("w").agg(F.count(F.lit(1)).alias("messages"))
    counts.select("w.start", "w.end", "messages").write.mode("overwrite").parquet(f"{out}/window_counts/batch_id={batch_id}")
    rows = new.select(F.window("kafka_time", "20 seconds", "2 seconds").alias("w"), "kafka_partition", "kafka_offset", "kafka_time", "value")
    return rows.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "kafka_partition", "kafka_offset", "kafka_time", "value")


def run_stream_window_rows(spark: SparkSession, base: str) -> DataFrame:
    """The messages of every sliding window; message counts of shorter windows go to the table window_totals."""
    out = _run(spark, base, "window_rows", _window_rows)
    totals = spark.read.parquet(f"{out}/window_counts").groupBy("start", "end").agg(F.sum("messages").alias("messages"))
    totals.write.mode("overwrite").parquet(f"{out}/window_totals")
    return T.read_partials(spark, out).drop("batch_id")


def run_stream_window_by_key(spark: SparkSession, base: str, size_s: int = 60, slide_s: int = 10) -> DataFrame:
    out = _run(spark, base, "window_by_key", lambda new, b, o: T.host_status_panes(_views(new), size_s, slide_s))
    return T.merge_host_status(T.read_partials(spark, out), size_s, slide_s)


def _running_totals(only_errors: bool):
    def partial(new: DataFrame, batch_id: int, out: str) -> DataFrame:
        views = _views(new)
        if only_errors:
            views = views.filter(F.col("status") != 200)
        counts = views.groupBy("status").agg(F.count(F.lit(1)).alias("views"))
        history = T.read_parquet_if_any(new.sparkSession, f"{out}/partials")
        if history is not None:
            prev = history.filter(F.col("batch_id") < batch_id)
            last = prev.agg(F.max("batch_id")).scalar()
            prev = prev.filter(F.col("batch_id") == last).select("status", "views")
            counts = prev.unionByName(counts)
        # The full table of totals so far is republished for this batch.
        return counts.groupBy("status").agg(F.sum("views").cast("long").alias("views"))

    return partial


def run_stream_running_total(spark: SparkSession, base: str, only_errors: bool = False) -> DataFrame:
    out = _run(spark, base, "running_total", _running_totals(only_errors))
    parts = T.read_partials(spark, out)
    last = parts.agg(F.max("batch_id")).scalar()
    return parts.filter(F.col("batch_id") == last).select("status", "views")


def run_stream_latest_value(spark: SparkSession, base: str) -> DataFrame:
    out = _run(spark, base, "latest_value", lambda new, b, o: T.latest_value_partial(_views(new)))
    return T.merge_latest_value(T.read_partials(spark, out))


def run_stream_window_reduce(spark: SparkSession, base: str) -> DataFrame:
    out = _run(spark, base, "window_reduce", lambda new, b, o: T.failure_codes_partial(_views(new), 10))
    return T.merge_failure_codes(T.read_partials(spark, out).drop("batch_id"))


def watchlist_from_topic(topic: DataFrame, divisor: int = 97) -> DataFrame:
    """Users to watch: ids that are multiples of ``divisor`` among the topic's users."""
    views = T.clean_views(T.parse_messages(topic))
    return views.select("user_id").filter(F.pmod(F.col("user_id"), F.lit(divisor)) == 0).distinct()


def run_watched_users(spark: SparkSession, base: str) -> DataFrame:
    path = fresh_dir(spark, "streams", "watch_list")
    watchlist_from_topic(read_table(spark, base, "pageview_topic")).write.parquet(path)
    watch = spark.read.parquet(path)  # written once, not worked out again in every batch
    out = _run(spark, base, "watched_users", lambda new, b, o: T.watched_partial(_views(new), watch))
    return T.earliest_per_window(T.read_partials(spark, out).drop("batch_id"))


def earlier_views(new: DataFrame, batch_id: int, out: str) -> DataFrame:
    """Views of earlier batches in the time span of the new rows' pairing windows; no more of the history is read."""
    ledger = T.read_ledger(new.sparkSession, out).filter(F.col("batch_id") < batch_id)
    start = F.unix_millis(T.tumbling_start(F.col("kafka_time"), T.PAIR_SECONDS))
    first, last = new.agg(F.min(start), F.max(start)).first()
    if first is None:
        return _views(new)
    end = last + 1000 * T.PAIR_SECONDS
    past = ledger.filter((F.col("kafka_time") >= F.timestamp_millis(F.lit(first))) & (F.col("kafka_time") < F.timestamp_millis(F.lit(end))))
    return T.clean_views(past.drop("batch_id"))


def new_pairs(new: DataFrame, batch_id: int, out: str) -> DataFrame:
    """Pairs of a failure and a success that the batch completes."""
    return T.pair_failures(_views(new), earlier_views(new, batch_id, out), T.PAIR_SECONDS)


def run_stream_stream_join(spark: SparkSession, base: str) -> DataFrame:
    out = _run(spark, base, "stream_join", new_pairs)
    return T.read_partials(spark, out, T.PAIR_SCHEMA).drop("batch_id")


def run_stream_offset_audit(spark: SparkSession, base: str) -> DataFrame:
    box: dict[str, str] = {}

    def record(batch: DataFrame, batch_id: int) -> None:
        T.write_partial(T.batch_offset_ranges(batch, batch_id), batch_id, f"{box['out']}/batch_ranges")

    out = fresh_dir(spark, "streams", "offset_audit")
    box["out"] = out
    T.run_topic_job(spark, _source(spark, base), out, None, record)
    return T.offset_audit(T.read_ledger(spark, out))


def run_stream_keyed_state(spark: SparkSession, base: str) -> DataFrame:
    """Running per-user counts over the ingested views; the tables ``expired`` and ``live`` hold the expiry markers and the
    latest total of every user whose state has not expired."""
    out = _run(spark, base, "keyed_state")
    views = T.clean_views(T.read_ledger(spark, out))
    T.keyed_running_counts(views).write.parquet(f"{out}/running")
    running = spark.read.parquet(f"{out}/running")
    T.expired_markers(views).write.parquet(f"{out}/expired")
    T.live_totals(running).write.parquet(f"{out}/live")
    return running


def run_stream_union(spark: SparkSession, base: str) -> DataFrame:
    """Two streams (even and odd topic partitions) merged into one ingest: the clean views of the whole topic."""
    src = _source(spark, base)
    merged = src.filter(F.pmod("kafka_partition", F.lit(2)) == 0).unionByName(src.filter(F.pmod("kafka_partition", F.lit(2)) == 1))
    out = fresh_dir(spark, "streams", "union")
    T.run_topic_job(spark, merged, out)
    return T.clean_views(T.read_ledger(spark, out))


BATCH_SQL = "SELECT status, count(*) AS views FROM batch_views GROUP BY status"


def run_stream_batch_sql(spark: SparkSession, base: str, sql: str = BATCH_SQL) -> DataFrame:
    """Run SQL on every micro-batch's new views, stamp the rows with the batch id and keep them per batch."""
    def partial(new: DataFrame, batch_id: int, out: str) -> DataFrame:
        _views(new).createOrReplaceTempView("batch_views")
        return new.sparkSession.sql(sql)

    out = _run(spark, base, "batch_sql", partial)
    return T.read_partials(spark, out)


def run_stream_file_sink(spark: SparkSession, base: str) -> DataFrame:
    """Valid views written as text lines by the exactly-once file sink (replays included, as they arrive)."""
    out = fresh_dir(spark, "streams", "file_sink")
    parsed = T.parse_messages(_source(spark, base))
    lines = parsed.filter("valid").select(
        F.concat_ws("\t", F.col("kafka_partition").cast("string"), F.col("kafka_offset").cast("string"),
                    F.col("url"), F.col("status").cast("string")).alias("value")
    )
    q = lines.writeStream.format("text").option("path", f"{out}/text").option("checkpointLocation", f"{out}/checkpoint") \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    return spark.read.text(f"{out}/text")
