"""Relational and function queries compared with their reference SQL, plus property checks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loomwork.functions.ranking import with_neighbours
from loomwork.operators import relational
from loomwork.operators.relational_sql import REFERENCE_SQL
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, sf001, name):
    got = getattr(relational, f"run_{name}")(spark, sf001)
    want = duck(sf001, REFERENCE_SQL[name])
    cols = [c for c in want.columns]
    assert_same(got, want, cols)


def test_ranking_row_number_is_a_permutation(spark, sf001):
    r = relational.run_ranking(spark, sf001)
    per = r.groupBy("o_custkey").agg(F.count("*").alias("n"), F.max("row_number").alias("m"), F.countDistinct("row_number").alias("d"))
    assert per.filter((F.col("n") != F.col("m")) | (F.col("n") != F.col("d"))).count() == 0


def test_samples_are_reproducible_and_sized(spark, sf001):
    a = relational.run_sample_fraction(spark, sf001)
    assert a.exceptAll(relational.run_sample_fraction(spark, sf001)).count() == 0
    n = spark.read.parquet(f"{sf001}/orders.parquet").count()
    assert abs(a.count() - 0.1 * n) < 4 * (n * 0.09) ** 0.5
    assert relational.run_sample_n(spark, sf001).count() == 100


def test_layout_properties(spark, sf001):
    hosts = relational.run_partition_by_host(spark, sf001)
    assert hosts.groupBy("host").agg(F.countDistinct("part").alias("p")).filter("p > 1").count() == 0
    ranges = relational.run_repartition_by(spark, sf001).orderBy("part").collect()
    assert all(a.hi <= b.lo for a, b in zip(ranges, ranges[1:]))
    profile = relational.run_partition_profile(spark, sf001).agg(F.sum("rows")).first()[0]
    assert profile == spark.read.parquet(f"{sf001}/lineitem.parquet").count()


def test_bucketed_join_has_no_shuffle(spark, sf001):
    df = relational.run_join_bucketed(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
    assert df.count() == spark.read.parquet(f"{sf001}/lineitem.parquet").join(
        spark.read.parquet(f"{sf001}/orders.parquet"), F.col("l_orderkey") == F.col("o_orderkey")).count()


def test_key_range_reaches_the_scan(spark, sf001):
    plan = relational.run_key_range(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(o_orderkey,100)" in plan and "ReadSchema: struct<o_orderkey:bigint,o_custkey:bigint>" in plan


def test_udf_reverse_is_null_safe(spark):
    df = spark.createDataFrame([("abc",), (None,)], "s string")
    assert [r[0] for r in df.select(relational.reverse_text("s")).collect()] == ["cba", None]


def test_distribution_equals_windows(spark):
    rows = [(k, k % 3 if k % 7 else None, float(k * k % 5) if k % 11 else None) for k in range(60)] + [(60, 9, 1.0)]
    df = spark.createDataFrame(rows, "k long, g long, v double")
    w = Window.partitionBy("g").orderBy("v")
    want = df.select("k", F.cume_dist().over(w), F.percent_rank().over(w), F.ntile(4).over(w.orderBy("v", "k")))
    got = relational.distribution(df, "g", "v", "k").select("k", "cume_dist", "percent_rank", "quartile")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_custom_mean_equals_the_built_in_one(spark, data_root):
    rows = relational.run_udaf_average(spark, f"{data_root}/odd").collect()
    assert rows and all(r["custom_mean"] == pytest.approx(r["builtin_mean"]) for r in rows)


def test_neighbours_across_ranges(spark):
    # Made-up rows: a busy key and NULL keys that span ranges, and NULL times.
    rows = [(k, None if i % 50 == 0 else i // 2, i, f"v{i}") for i in range(600) for k in [None if i % 3 == 0 else 7 if i % 3 == 1 else i]]
    frame = spark.createDataFrame(rows, "k int, t int, i int, v string").repartition(7)
    found = {r["i"]: (r["p"], r["n"]) for r in with_neighbours(frame, "k", ["t", "i"], "v", "p", "n").collect()}
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(row[0], []).append(row)
    for group in groups.values():
        for at, row in enumerate(group):
            assert found[row[2]] == (group[at - 1][3] if at else None, group[at + 1][3] if at + 1 < len(group) else None)
    assert with_neighbours(frame.limit(0), "k", ["t", "i"], "v", "p", "n").count() == 0
