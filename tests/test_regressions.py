"""Cases that once gave wrong rows: ranks over large inputs, leftovers of earlier loads, clauses on bad or missing fields."""

import pytest
from pyspark.sql import functions as F

from loomwork.functions.ranking import global_row_number
from loomwork.operators import catalogue, cells, clickstream, ratings, relational
from loomwork.streaming import jobs


def test_ranks_are_one_to_n_in_key_order(spark):
    rows = spark.range(0, 150_000).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 50).alias("pad"), F.col("id").cast("string").alias("name"))
    ranked = global_row_number(rows, [F.col("key")], "r").checkpoint()
    assert ranked.agg(F.min("r"), F.max("r"), F.count_distinct("r")).first() == (1, 150_000, 150_000)
    top = [r["key"] for r in ranked.orderBy("r").limit(1000).collect()]
    assert top == sorted(top)


def test_a_load_returns_its_own_rows_only(spark, data_root):
    for run, table, key in ((catalogue.run_movie_etl, "movie_details", "movie_id"), (ratings.run_ratings_etl, "ratings", "user_id")):
        run(spark, f"{data_root}/sf0.01").count()
        small = run(spark, f"{data_root}/sf0.001").count()
        assert 0 < small <= spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").count()


def test_strict_read_fails_on_a_bad_line(spark):
    lines = spark.createDataFrame([("pageview|2024-03-01",)], "line string")
    assert clickstream.visit_quarantine(lines).count() == 1
    with pytest.raises(Exception, match="malformed visit line"):
        clickstream.visit_quarantine(lines, strict=True).collect()


def test_run_metrics_returns_its_counters(spark, sf001):
    rows = relational.run_run_metrics(spark, sf001).collect()
    assert {r["rows"] for r in rows} == {sum(r["events"] for r in rows)}


def test_rating_model_beats_its_bound(spark, sf001):
    assert ratings.run_als_evaluate(spark, sf001).first()["rmse"] < 1.5


def test_column_filter(spark):
    latest = spark.createDataFrame(
        [("r", f, q, 1, None) for f, q in (("e", "evt00099"), ("e", "evt00100"), ("e", "evt00199"), ("e", "evt00200"), ("m", "status"), ("m", "owner"), ("c", ""), ("c", None))],
        "row_key string, family string, qualifier string, ts_ms long, value string")
    assert [r["qualifier"] for r in cells.column_filter(latest).collect()] == ["evt00100", "evt00199", "status", "", None]


def test_every_message_lies_in_ten_windows(spark, data_root):
    topic = spark.read.parquet(f"{data_root}/sf0.001/pageview_topic.parquet").select("kafka_partition", "kafka_offset").distinct()
    rows = jobs.run_stream_window_rows(spark, f"{data_root}/sf0.001")
    per = rows.groupBy("kafka_partition", "kafka_offset").count()
    assert per.count() == topic.count()
    assert {r[0] for r in per.select("count").distinct().collect()} == {10}
