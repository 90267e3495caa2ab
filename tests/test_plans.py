"""Physical plans: pruning, pushed filters, skew-safe windows and JVM-only hot paths."""

import re

from loomwork.operators import cells, clickstream, seasons
from loomwork.plans import warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucket_lookup_reads_only_matching_buckets(spark, sf001):
    plan = _plan(warehouse.run_bucketed_ratings(spark, sf001))
    m = re.search(r"SelectedBucketsCount: (\d+) out of (\d+)", plan)
    assert m and int(m.group(1)) < int(m.group(2))


def test_session_windows_are_keyed_by_cookie_and_bucket(spark, sf001):
    plan = _plan(clickstream.run_sessionize_gap(spark, sf001))
    # Events are grouped per (cookie, bucket); only the small per-bucket summary is windowed per cookie.
    assert re.search(r"hashpartitioning\(cookie#\d+, _bucket#\d+", plan)


def test_gap_sessions_read_the_log_twice(spark, sf001):
    plan = _plan(clickstream.run_sessionize_gap(spark, sf001))
    # One read finds the buckets, the other brings the events.
    assert plan.count("FileScan parquet") == 2


def test_marker_sessions_read_the_log_twice(spark, sf001):
    # Without adaptive execution the plan shows which shuffles are read again instead of made anew.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(clickstream.run_sessionize_marker(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("FileScan parquet") == 2


def test_funnel_reads_the_log_in_one_job(spark, sf001, monkeypatch):
    plans, frame = [], type(spark.range(0))
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df: plans.append(_plan(df)) or checkpoint(df))
    plans.append(_plan(clickstream.run_visit_funnel(spark, sf001)))
    assert sum("FileScan parquet" in plan for plan in plans) == 1


def test_cell_tombstones_are_computed_once_for_all_scopes(spark, sf001):
    plan = _plan(cells.resolve_snapshot(spark.read.parquet(f"{sf001}/cell_log.parquet")))
    # The four delete scopes read one checkpointed aggregate; only the puts scan the log.
    assert plan.count("FileScan parquet") == 1 and plan.count("Scan ExistingRDD") >= 4


def test_cohort_scores_use_two_aggregations(spark, sf001):
    plan = _plan(seasons.composite_scores(seasons.clean_season_stats(spark.read.parquet(f"{sf001}/season_lines.parquet"))))
    assert "Python" not in plan and plan.count("FileScan parquet") <= 4
