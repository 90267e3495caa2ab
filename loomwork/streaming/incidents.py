"""Incidents: spans of time in which a zip code's page views failed too often.

The stream counts views and errors in panes of two seconds.  Panes make up sliding windows; windows
above the error threshold that overlap or touch form one incident.  An incident's views are
those of its panes, so each counts once however many windows hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.session import fresh_dir
from loomwork.sources.tables import table_path
from loomwork.streaming import topic as T

SIZE_S = 30
SLIDE_S = 2
# Panes and incidents meet by the hour they lie in.
HOUR_MS = 3_600_000


def incidents_job(spark: SparkSession, source: DataFrame, out: str) -> None:
    """Count all that has arrived, resuming from the checkpoint under ``out``."""
    T.run_topic_job(spark, source, out, lambda new, batch_id, _: T.error_rate_panes(T.clean_views(new), SIZE_S, SLIDE_S))


def merge_incidents(panes: DataFrame, threshold: float = 0.05) -> DataFrame:
    """One row per incident, from the panes' counts per zip code."""
    panes = panes.groupBy("pane_ms", "zip_code").agg(F.sum("views").alias("views"), F.sum("errors").alias("errors"))
    flagged = T.merge_error_rate(panes, SIZE_S, SLIDE_S, threshold).where("flagged")
    # Starts are multiples of the slide, so a gap of half a slide more than the size joins windows that touch and no others.
    span = F.session_window("window_start", f"{SIZE_S * 1000 + SLIDE_S * 500} milliseconds")
    found = flagged.groupBy("zip_code", span).agg(
        F.min("window_start").alias("started"), F.max("window_end").alias("ended"), F.count(F.lit(1)).alias("flagged_windows"), F.max("rate").alias("peak_rate"),
    ).drop("session_window")
    start, end = F.unix_millis("started"), F.unix_millis("ended")
    hours = F.explode(F.sequence(F.floor(start / HOUR_MS), F.floor((end - 1) / HOUR_MS))).alias("_hour")
    inside = (F.col("pane_ms") >= start) & (F.col("pane_ms") < end)
    counted = found.select("*", hours).join(panes.withColumn("_hour", F.floor(F.col("pane_ms") / HOUR_MS)), ["zip_code", "_hour"]).where(inside)
    return counted.groupBy("zip_code", "started", "ended", "flagged_windows", "peak_rate").agg(
        F.sum("views").cast("long").alias("views"), F.sum("errors").cast("long").alias("errors"))


def read_incidents(spark: SparkSession, out: str) -> DataFrame:
    return merge_incidents(T.read_partials(spark, out, "pane_ms BIGINT, zip_code INT, views BIGINT, errors BIGINT"))


def run_error_incidents(spark: SparkSession, base: str) -> DataFrame:
    """Incidents of the whole topic."""
    out = fresh_dir(spark, "streams", "incidents")
    incidents_job(spark, T.topic_stream(spark, table_path(base, "pageview_topic")), out)
    return read_incidents(spark, out)
