"""Warehouse layouts and maintenance: dated partitions, routed inserts, hot-key
folders, bucketed tables, dynamic partition overwrite and table lifecycle."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.operators import clickstream
from loomwork.operators.ratings import with_local_time
from loomwork.session import fresh_dir, output_dir
from loomwork.sources.tables import read_table

VISIT_FIELDS = ["log_type", "log_server_time", "cookie", "ip", "url"]

# Class name of the Avro file format (the short name needs the external package).
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def delimited_visits(lines: DataFrame) -> DataFrame:
    """Headerless '|' lines with exactly five fields as named string columns (no type check)."""
    f = F.split(F.col("line"), r"\|", -1)
    rows = lines.filter(~F.col("line").startswith("#") & (F.size(f) == 5))
    return rows.select(*[F.get(f, i).alias(n) for i, n in enumerate(VISIT_FIELDS)])


def write_dated_partition(df: DataFrame, path: str, load_date: str, fmt: str = "parquet") -> None:
    """Write ``df`` as partition dt=load_date of the table at ``path``, replacing only that partition."""
    writer = (
        df.withColumn("dt", F.lit(load_date)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("dt")
    )
    writer.format(AVRO_FORMAT if fmt == "avro" else fmt).save(path)


def read_format(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT if fmt == "avro" else fmt).load(path)


def multi_insert(lines: DataFrame, out: str) -> dict[str, str]:
    """One scan of the lines feeds three tables, each holding only its route."""
    routed = clickstream.route_lines(lines).cache()
    paths = {}
    for route in ("pageview", "click", "other"):
        paths[route] = f"{out}/{route}"
        routed.filter(F.col("route") == route).write.mode("overwrite").parquet(paths[route])
    routed.unpersist()
    return paths


def bucketed_table(df: DataFrame, name: str, path: str, buckets: int, key: str, sort: str) -> None:
    """Save ``df`` as an external table hashed into ``buckets`` on ``key`` and sorted by ``sort``."""
    (
        df.write.mode("overwrite").bucketBy(buckets, key).sortBy(sort)
        .option("path", path).format("parquet").saveAsTable(name)
    )


# ------------------------------------------------------------ query wrappers


def run_convert_format(spark: SparkSession, base: str, load_date: str = "2024-03-15", fmt: str = "parquet") -> DataFrame:
    path = output_dir(spark, "warehouse", f"visits_{fmt}")
    write_dated_partition(delimited_visits(read_table(spark, base, "visit_log")), path, load_date, fmt)
    return read_format(spark, path, fmt).filter(F.col("dt") == load_date).select(*VISIT_FIELDS, F.col("dt").cast("string"))


def run_multi_insert(spark: SparkSession, base: str) -> DataFrame:
    paths = multi_insert(read_table(spark, base, "visit_log"), output_dir(spark, "warehouse", "routes"))
    parts = [spark.read.parquet(p) for p in paths.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_skewed_layout(spark: SparkSession, base: str) -> DataFrame:
    events = clickstream.parse_visits(read_table(spark, base, "visit_log")).select("cookie", "log_time", "log_type", "ip", "url")
    laid = clickstream.hot_key_layout(events)
    path = output_dir(spark, "warehouse", "visits_by_hot_cookie")
    laid.write.mode("overwrite").partitionBy("layout_key").parquet(path)
    # Read with the written schema: folder names such as an all-digit cookie must stay strings.
    return spark.read.schema(laid.schema).parquet(path).select("cookie", "log_time", "log_type", "ip", "url", "layout_key")


def run_bucketed_ratings(spark: SparkSession, base: str, buckets: int = 64, lookups: int = 20) -> DataFrame:
    name = f"ratings_bucketed_{uuid.uuid4().hex[:8]}"
    bucketed_table(read_table(spark, base, "ratings"), name, fresh_dir(spark, "warehouse", "ratings_bucketed"),
                   buckets, "user_id", "item_id")
    # The lookup keys are a bounded list (``lookups`` ids), so they go into the plan as literals
    # and let the scan read only the matching buckets.
    keys = [r[0] for r in read_table(spark, base, "rating_users").select("user_id").orderBy("user_id").limit(lookups).collect()]
    # Bucket pruning needs a bucketed scan; the planner would otherwise drop it for a plain filter.
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    return spark.table(name).filter(F.col("user_id").isin(keys)).select("user_id", "item_id", "rating", "rate_time")


def run_table_maintenance(spark: SparkSession, base: str) -> DataFrame:
    """Create an external partitioned rating table, recover its partitions, rename it, drop one partition and then the table.

    Returns rows per month read back from the table's folder after the drop:
    dropping an external table (or one of its partitions) keeps the files."""
    tag = uuid.uuid4().hex[:8]
    path = fresh_dir(spark, "warehouse", "ratings_ext")
    rows = with_local_time(read_table(spark, base, "ratings")).select("user_id", "item_id", "rating", "rate_time", "month")
    rows.write.mode("overwrite").partitionBy("month").parquet(path)
    t1, t2 = f"ratings_ext_{tag}", f"ratings_monthly_{tag}"
    spark.sql(
        f"CREATE TABLE {t1} (user_id BIGINT, item_id BIGINT, rating INT, rate_time BIGINT, month INT) "
        f"USING parquet PARTITIONED BY (month) LOCATION '{path}'"
    )
    spark.sql(f"ALTER TABLE {t1} RECOVER PARTITIONS")
    spark.sql(f"ALTER TABLE {t1} RENAME TO {t2}")
    months = [r[0] for r in spark.table(t2).select("month").distinct().orderBy("month").limit(2).collect()]
    if len(months) == 2:
        spark.sql(f"ALTER TABLE {t2} DROP IF EXISTS PARTITION (month={months[0]})")
    spark.sql(f"DROP TABLE {t2}")
    return spark.read.parquet(path).groupBy("month").agg(F.count(F.lit(1)).alias("rows"))


def run_partition_maintenance(spark: SparkSession, base: str) -> DataFrame:
    """Add, rename, move, empty and drop partitions of a managed rating table; rows per partition that is left, in it and its archive.

    A step does nothing if its partition is missing or its target exists.  The tables are dropped with their data in the end."""
    db = f"ratings_{uuid.uuid4().hex[:8]}"
    main, archive = f"{db}.main", f"{db}.archive"

    def part(year: int, month: int) -> str:
        return f"PARTITION (year={year}, month={month})"

    def has(table: str, spec: str) -> bool:
        return bool(spark.sql(f"SHOW PARTITIONS {table} {spec}").head(1))

    def left(table: str) -> DataFrame:
        # Empty partitions have no rows to count, so the list comes from the catalog.
        value = F.regexp_extract("partition", "^year=(.*)/month=(.*)$", 1), F.regexp_extract("partition", "^year=(.*)/month=(.*)$", 2)
        listed = spark.sql(f"SHOW PARTITIONS {table}").select(*[v.try_cast("int").alias(n) for v, n in zip(value, ("year", "month"))])
        counted = spark.table(table).groupBy(F.col("year").alias("_year"), F.col("month").alias("_month")).agg(F.count(F.lit(1)).alias("n"))
        same = F.col("year").eqNullSafe(F.col("_year")) & F.col("month").eqNullSafe(F.col("_month"))
        return listed.join(counted, same, "left").select(
            F.lit(table.split(".")[1]).alias("table_name"), "year", "month", F.coalesce("n", F.lit(0)).cast("long").alias("rows"))

    spark.sql(f"CREATE DATABASE {db} LOCATION '{fresh_dir(spark, 'warehouse', 'ratings_parts')}'")
    rows = with_local_time(read_table(spark, base, "ratings"))
    rows.write.partitionBy("year", "month").saveAsTable(main)
    rows.limit(0).write.partitionBy("year", "month").saveAsTable(archive)

    spark.sql(f"ALTER TABLE {main} ADD IF NOT EXISTS {part(2022, 202212)}")
    old, new = part(2019, 201906), part(2018, 201806)
    if has(main, old) and not has(main, new):
        spark.sql(f"ALTER TABLE {main} {old} RENAME TO {new}")
    moved = part(2020, 202006)
    if has(main, moved) and not has(archive, moved):
        spark.sql(f"ALTER TABLE {archive} ADD {moved}")
        spark.sql(f"INSERT INTO {archive} {moved} SELECT user_id, item_id, rating, rate_time, rate_time_text FROM {main} WHERE year = 2020 AND month = 202006")
        spark.sql(f"ALTER TABLE {main} DROP {moved}")
    emptied = part(2020, 202007)
    if has(main, emptied):
        spark.sql(f"TRUNCATE TABLE {main} {emptied}")
    spark.sql(f"ALTER TABLE {main} DROP IF EXISTS {part(2021, 202112)}")

    report = fresh_dir(spark, "warehouse", "ratings_parts_report")
    found = left(main).unionByName(left(archive))
    found.write.parquet(report)
    for table in (main, archive):
        spark.sql(f"DROP TABLE {table}")
    spark.sql(f"DROP DATABASE {db}")
    return spark.read.schema(found.schema).parquet(report)
