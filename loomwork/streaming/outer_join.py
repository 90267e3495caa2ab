"""Outer joins of two streams: failed and successful views of one user in one five-second window.

Each batch stores the pairs that it completes, and its views that have no partner yet.  A partner
may come in any later batch; its pair then takes the lone rows back.  So nothing waits for a
watermark, and the result is the same however late views are and however the topic is cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.session import fresh_dir
from loomwork.sources.tables import table_path
from loomwork.streaming import jobs
from loomwork.streaming import topic as T

SIDES = {"inner": (), "left": ("failure",), "right": ("success",), "full": ("failure", "success")}
ROW_SCHEMA = "kind STRING, " + T.PAIR_SCHEMA


def lone_views(new: DataFrame, history: DataFrame) -> DataFrame:
    """New views whose user has no view of the other kind in the same window, among the new ones and ``history``."""
    def tag(views: DataFrame) -> DataFrame:
        return views.withColumn("window_start", T.tumbling_start(F.col("event_time"), T.PAIR_SECONDS)).withColumn("_failed", F.col("status") != 200)

    slot = ["window_start", "user_id", "_failed"]
    new = tag(new)
    partners = tag(history).select(slot).unionByName(new.select(slot)).distinct().withColumn("_failed", ~F.col("_failed"))
    lone, failed = new.join(partners, slot, "left_anti"), F.col("_failed")
    return lone.select(
        F.when(failed, "failure").otherwise("success").alias("kind"), "window_start", "user_id",
        F.when(failed, F.col("url")).alias("fail_url"), F.when(~failed, F.col("url")).alias("ok_url"),
        F.when(failed, F.col("kafka_partition")).alias("fail_partition"), F.when(failed, F.col("kafka_offset")).alias("fail_offset"),
        F.when(~failed, F.col("kafka_partition")).alias("ok_partition"), F.when(~failed, F.col("kafka_offset")).alias("ok_offset"))


def _join_batch(new: DataFrame, batch_id: int, out: str) -> DataFrame:
    views, history = T.clean_views(new), jobs.earlier_views(new, batch_id, out)
    pairs = T.pair_failures(views, history, T.PAIR_SECONDS).withColumn("kind", F.lit("both"))
    return pairs.unionByName(lone_views(views, history))


def outer_join_job(spark: SparkSession, source: DataFrame, out: str) -> None:
    """Join all that has arrived, resuming from the checkpoint under ``out``."""
    T.run_topic_job(spark, source, out, _join_batch)


def read_outer_join(spark: SparkSession, out: str, how: str = "full") -> DataFrame:
    """The join so far: ``inner``, ``left`` (with lone failures), ``right`` (with lone successes) or ``full``."""
    rows = T.read_partials(spark, out, ROW_SCHEMA).drop("batch_id")
    pairs = rows.where("kind = 'both'")
    if not SIDES[how]:
        return pairs
    found = [pairs.select(F.col(f"{side}_partition").alias("_partition"), F.col(f"{side}_offset").alias("_offset")) for side in ("fail", "ok")]
    lone = rows.where(F.col("kind").isin(*SIDES[how])).withColumns({
        "_partition": F.coalesce("fail_partition", "ok_partition"), "_offset": F.coalesce("fail_offset", "ok_offset")})
    still = lone.join(found[0].union(found[1]).distinct(), ["_partition", "_offset"], "left_anti").drop("_partition", "_offset")
    return pairs.unionByName(still).select("kind", *pairs.drop("kind").columns)


def run_outer_join(spark: SparkSession, base: str) -> DataFrame:
    """Failed and successful views of the whole topic, with and without a partner."""
    out = fresh_dir(spark, "streams", "outer_join")
    outer_join_job(spark, T.topic_stream(spark, table_path(base, "pageview_topic")), out)
    return read_outer_join(spark, out)
