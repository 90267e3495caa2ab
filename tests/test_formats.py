"""Format round trips give back their source rows; nested and fixed-width layouts parse back."""

import struct

import pytest
from pyspark.sql import functions as F

from loomwork.plans import warehouse
from loomwork.sources import formats
from loomwork.sources.formats_sql import REFERENCE_SQL
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_round_trip_matches_source(spark, sf001, name):
    got = getattr(formats, f"run_{name}")(spark, sf001)
    want = duck(sf001, REFERENCE_SQL[name])
    assert_same(got, want, list(want.columns))


def test_nested_delimited_round_trip(spark, sf001):
    back = formats.run_nested_delimited_io(spark, sf001)
    c = spark.read.parquet(f"{sf001}/customer.parquet")
    j = back.join(c, "c_custkey")
    assert j.count() == c.count()
    assert j.filter((F.col("attrs")["segment"] != F.col("c_mktsegment")) | (F.get("tags", 0) != F.col("c_mktsegment"))).count() == 0


def test_fixed_records(spark, tmp_path):
    path = tmp_path / "recs"
    path.mkdir()
    # Invented records for the test, one of them with a negative key.
    with open(path / "a.bin", "wb") as fh:
        for k, cents in ((1, 1050), (-7, 99), (2 ** 40, 123456789)):
            fh.write(struct.pack(">qq", k, cents))
    rows = formats.decode_key_price(formats.read_fixed_records(spark, str(path), 16)).orderBy("o_orderkey").collect()
    assert [(r.o_orderkey, r.o_totalprice) for r in rows] == [(-7, 0.99), (1, 10.5), (2 ** 40, 1234567.89)]


def test_whole_files_follow_the_table(spark, tmp_path):
    spark.range(6000).selectExpr("repeat('x', 9) AS html").write.parquet(f"{tmp_path}/pages.parquet")
    chars = [r.chars for r in formats.run_whole_files(spark, str(tmp_path)).collect()]
    assert sum(chars) == 6000 * 10 and max(chars) <= 256 * 10


def test_partition_maintenance(spark, tmp_path):
    def found(months):
        # One rating at noon of the second day of each month, and one without a time.
        times = " UNION ALL ".join(f"SELECT unix_timestamp('{m}-02 12:00:00') AS t" for m in months) + " UNION ALL SELECT NULL"
        path = tmp_path / str(len(months))
        spark.sql(f"SELECT 1L AS user_id, 2L AS item_id, 3 AS rating, t AS rate_time FROM ({times})").write.parquet(f"{path}/ratings.parquet")
        return {(r.table_name, r.year, r.month): r.rows for r in warehouse.run_partition_maintenance(spark, str(path)).collect()}

    left = {("main", None, None): 1, ("main", 2022, 202212): 0}
    assert found(["2019-06", "2019-06", "2020-06", "2020-07", "2021-12", "2021-11"]) == left | {
        ("main", 2018, 201806): 2, ("archive", 2020, 202006): 1, ("main", 2020, 202007): 0, ("main", 2021, 202111): 1}
    # The target of the renaming exists; the other partitions are missing.
    assert found(["2019-06", "2018-06"]) == left | {("main", 2019, 201906): 1, ("main", 2018, 201806): 1}


def test_save_modes(spark, sf001):
    r = formats.run_save_modes(spark, sf001).collect()
    assert all(x.second_create_refused and x.rows_after_ignore == 25 and x.rows_after_append == 50 for x in r)
    assert all(x.copies_after_append == 2 and x.copies_after_overwrite == 1 for x in r)


def test_partition_read_is_pruned(spark, sf001):
    plan = formats.run_partitioned_io(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(o_orderstatus" in plan and "(o_orderstatus" in plan
