"""File formats and table operations: round trips through every supported format,
permissive parsing, save modes, partitioned and nested-delimited layouts, views,
catalog listing, staged loads and inserts.

Each ``run_*`` job writes a given table in one format to a fresh folder under the
output folder and returns what reading it back gives, so the result must equal
the source rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.session import fresh_dir
from loomwork.sources.tables import read_table

# Class name of the Avro file format (the short name needs the external package).
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def read_merged(spark: SparkSession, *paths: str) -> DataFrame:
    """Read Parquet files written under several schema versions as one table; missing columns are NULL."""
    return spark.read.option("mergeSchema", True).parquet(*paths)


def run_text_io(spark: SparkSession, base: str) -> DataFrame:
    """Document texts written as gzip text lines and read back one row per line."""
    path = fresh_dir(spark, "io", "text")
    docs = read_table(spark, base, "documents").select(F.regexp_replace("text", r"[\r\n]+", " ").alias("value"))
    docs.write.option("compression", "gzip").text(path)
    return spark.read.text(path)


def run_whole_files(spark: SparkSession, base: str, pages_per_file: int = 256) -> DataFrame:
    """Page HTML written into text files of up to ``pages_per_file`` pages and read back one row per file (path, characters).

    The number of files follows the table, so no file outgrows the one value that it is read into."""
    path = fresh_dir(spark, "io", "pages_text")
    read_table(spark, base, "pages").select("html").write.option("maxRecordsPerFile", pages_per_file).text(path)
    whole = spark.read.text(path, wholetext=True)
    return whole.select(F.input_file_name().alias("path"), F.length("value").alias("chars"))


def run_csv_io(spark: SparkSession, base: str) -> DataFrame:
    """Orders through CSV with a header, a custom separator, quoting, NULL token and timestamp format."""
    path = fresh_dir(spark, "io", "orders_csv")
    o = read_table(spark, base, "orders")
    opts = {"header": "true", "sep": ";", "nullValue": "\\N", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "quote": '"'}
    o.write.options(**opts).csv(path)
    return spark.read.options(**opts).schema(o.schema).csv(path)


def run_json_io(spark: SparkSession, base: str) -> DataFrame:
    """Events through line-delimited JSON read back with a declared schema."""
    path = fresh_dir(spark, "io", "events_json")
    e = read_table(spark, base, "events")
    # Microsecond times survive only with an explicit pattern (the default keeps milliseconds).
    fmt = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    e.write.options(**fmt).json(path)
    return spark.read.options(**fmt).schema(e.schema).json(path)


def parse_props(events: DataFrame, mode: str = "PERMISSIVE") -> DataFrame:
    """Field k of each event's JSON props.  Of props that don't parse, PERMISSIVE keeps the whole text in column
    ``corrupt``, DROPMALFORMED leaves out the row, and FAILFAST stops the job."""
    strict = {"mode": "FAILFAST"} if mode == "FAILFAST" else {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}
    schema = "k INT" if mode == "FAILFAST" else "k INT, _corrupt STRING"
    parsed = events.select("event_id", F.from_json("props", schema, strict).alias("p"))
    corrupt = F.lit(None).cast("string") if mode == "FAILFAST" else F.col("p._corrupt")
    found = parsed.select("event_id", F.col("p.k").alias("k"), corrupt.alias("corrupt"))
    return found.where("corrupt IS NULL") if mode == "DROPMALFORMED" else found


def run_malformed_records(spark: SparkSession, base: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Event props parsed permissively: bad JSON kept whole in a corrupt-record column."""
    return parse_props(read_table(spark, base, "events"), mode)


def run_parquet_io(spark: SparkSession, base: str) -> DataFrame:
    """Lineitem through zstd Parquet, read back through a narrower schema."""
    path = fresh_dir(spark, "io", "lineitem_parquet")
    read_table(spark, base, "lineitem").write.option("compression", "zstd").parquet(path)
    return spark.read.schema("l_orderkey BIGINT, l_linenumber INT, l_quantity DOUBLE").parquet(path)


def run_orc_io(spark: SparkSession, base: str) -> DataFrame:
    """Orders through snappy ORC and back."""
    path = fresh_dir(spark, "io", "orders_orc")
    read_table(spark, base, "orders").write.option("compression", "snappy").orc(path)
    return spark.read.orc(path)


def run_avro_io(spark: SparkSession, base: str) -> DataFrame:
    """Customers through an Avro container file and back."""
    path = fresh_dir(spark, "io", "customer_avro")
    read_table(spark, base, "customer").write.format(AVRO_FORMAT).save(path)
    return spark.read.format(AVRO_FORMAT).load(path)


def run_sequence_file_io(spark: SparkSession, base: str) -> DataFrame:
    """Nations as a (key, name) SequenceFile, written and read at the RDD edge."""
    path = fresh_dir(spark, "io", "nation_seq")
    n = read_table(spark, base, "nation")
    n.rdd.map(lambda r: (str(r["n_nationkey"]), r["n_name"])).saveAsSequenceFile(path)
    back = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.Text", "org.apache.hadoop.io.Text")
    return back.toDF(["key", "name"]).select(F.col("key").cast("int").alias("n_nationkey"), F.col("name").alias("n_name"))


def read_fixed_records(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Split files into fixed-length byte records (splittable at record boundaries)."""
    return spark.sparkContext.binaryRecords(path, width).map(lambda b: (bytes(b),)).toDF("record binary")


def decode_key_price(records: DataFrame) -> DataFrame:
    """Records of a big-endian 8-byte key and an 8-byte price in cents."""
    # A negative target base makes conv read the 64 bits as a signed number.
    signed = F.conv(F.hex(F.substring("record", 1, 8)), 16, -10).cast("long")
    cents = F.conv(F.hex(F.substring("record", 9, 8)), 16, -10).cast("long")
    return records.select(signed.alias("o_orderkey"), (cents / 100.0).alias("o_totalprice"))


def run_save_modes(spark: SparkSession, base: str) -> DataFrame:
    """Error, ignore, append and overwrite on an existing target; returns rows per nation after each step."""
    from pyspark.errors import AnalysisException

    path = fresh_dir(spark, "io", "nation_modes")
    n = read_table(spark, base, "nation")
    n.write.mode("errorifexists").parquet(path)
    try:
        n.write.mode("errorifexists").parquet(path)
        refused = False
    except AnalysisException:
        refused = True
    n.write.mode("ignore").parquet(path)
    after_ignore = spark.read.parquet(path).count()
    n.write.mode("append").parquet(path)
    after_append = spark.read.parquet(path).count()
    appended = spark.read.parquet(path).groupBy("n_nationkey").agg(F.count(F.lit(1)).alias("copies_after_append"))
    appended = appended.select("*", F.lit(refused).alias("second_create_refused"),
                               F.lit(after_ignore).alias("rows_after_ignore"), F.lit(after_append).alias("rows_after_append"))
    result_path = fresh_dir(spark, "io", "nation_modes_report")
    appended.write.parquet(result_path)
    n.write.mode("overwrite").parquet(path)
    return spark.read.parquet(result_path).join(
        spark.read.parquet(path).groupBy("n_nationkey").agg(F.count(F.lit(1)).alias("copies_after_overwrite")), "n_nationkey"
    )


def run_partitioned_io(spark: SparkSession, base: str) -> DataFrame:
    """Orders written partitioned by status and priority; a pruned read of one partition."""
    path = fresh_dir(spark, "io", "orders_by_status")
    read_table(spark, base, "orders").write.partitionBy("o_orderstatus", "o_orderpriority").parquet(path)
    return spark.read.parquet(path).filter(F.col("o_orderstatus") == "F").select("o_orderkey", "o_orderstatus", "o_orderpriority")


def run_views(spark: SparkSession, base: str) -> DataFrame:
    """The same aggregate through a session view, a global view and a permanent view."""
    tag = uuid.uuid4().hex[:8]
    o = read_table(spark, base, "orders")
    o.createOrReplaceTempView(f"orders_v_{tag}")
    o.createOrReplaceGlobalTempView(f"orders_g_{tag}")
    session = spark.sql(f"SELECT o_orderstatus, count(*) AS n FROM orders_v_{tag} GROUP BY o_orderstatus")
    glob = spark.sql(f"SELECT o_orderstatus AS status, count(*) AS n_global FROM global_temp.orders_g_{tag} GROUP BY o_orderstatus")
    # A permanent view outlives the session, so it may only name a table of the catalog.
    o.write.option("path", fresh_dir(spark, "io", "orders_viewed")).saveAsTable(f"orders_t_{tag}")
    spark.sql(f"CREATE VIEW orders_p_{tag} AS SELECT o_orderstatus AS kept_status, count(*) AS n_permanent FROM orders_t_{tag} GROUP BY o_orderstatus")
    kept = spark.table(f"orders_p_{tag}")
    j = session.join(glob, session["o_orderstatus"].eqNullSafe(glob["status"])).join(kept, session["o_orderstatus"].eqNullSafe(kept["kept_status"]))
    return j.select("o_orderstatus", "n", "n_global", "n_permanent")


def run_catalog_report(spark: SparkSession, base: str) -> DataFrame:
    """A database with one external table, listed with its columns through the catalog."""
    tag = uuid.uuid4().hex[:8]
    db = f"loomwork_{tag}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    path = fresh_dir(spark, "io", "catalog_nation")
    read_table(spark, base, "nation").write.parquet(path)
    spark.catalog.createTable(f"{db}.nation", path=path, source="parquet")
    cols = spark.sql(f"DESCRIBE TABLE {db}.nation").filter(~F.col("col_name").startswith("#"))
    return cols.select(F.lit(db).alias("database"), F.lit("nation").alias("table"), "col_name", "data_type")


def run_load_files(spark: SparkSession, base: str) -> DataFrame:
    """Staged order files added to a partitioned table with insertInto; the staged files stay in place."""
    tag = uuid.uuid4().hex[:8]
    stage = fresh_dir(spark, "io", "orders_stage")
    o = read_table(spark, base, "orders").select("o_orderkey", "o_custkey", "o_totalprice", "o_orderstatus")
    o.write.parquet(stage)
    table = f"orders_loaded_{tag}"
    spark.sql(
        f"CREATE TABLE {table} (o_orderkey BIGINT, o_custkey BIGINT, o_totalprice DOUBLE, o_orderstatus STRING) "
        f"USING parquet PARTITIONED BY (o_orderstatus) LOCATION '{fresh_dir(spark, 'io', 'orders_loaded')}'"
    )
    spark.read.parquet(stage).write.insertInto(table)
    return spark.table(table)


def run_insert_select(spark: SparkSession, base: str) -> DataFrame:
    """CREATE TABLE AS SELECT, INSERT INTO with a SELECT, and INSERT OVERWRITE of a static partition."""
    tag = uuid.uuid4().hex[:8]
    read_table(spark, base, "orders").createOrReplaceTempView(f"src_{tag}")
    t = f"orders_ins_{tag}"
    spark.sql(
        f"CREATE TABLE {t} USING parquet PARTITIONED BY (o_orderstatus) LOCATION '{fresh_dir(spark, 'io', 'orders_ins')}' "
        f"AS SELECT o_orderkey, o_totalprice, o_orderstatus FROM src_{tag} WHERE o_orderstatus = 'O'"
    )
    spark.sql(f"INSERT INTO {t} SELECT o_orderkey, o_totalprice, o_orderstatus FROM src_{tag} WHERE o_orderstatus = 'F'")
    spark.sql(f"INSERT OVERWRITE {t} PARTITION (o_orderstatus = 'P') SELECT o_orderkey, o_totalprice FROM src_{tag} WHERE o_orderstatus = 'P'")
    return spark.table(t).select("o_orderkey", "o_totalprice", "o_orderstatus")


def run_evolve_columns(spark: SparkSession, base: str) -> DataFrame:
    """Add a column to a table, then rename, retype and reorder by rewriting into a new table."""
    tag = uuid.uuid4().hex[:8]
    t = f"customer_evo_{tag}"
    read_table(spark, base, "customer").write.option("path", fresh_dir(spark, "io", "customer_evo")).saveAsTable(t)
    spark.sql(f"ALTER TABLE {t} ADD COLUMNS (c_note STRING COMMENT 'added later')")
    c = spark.table(t)
    return c.select(
        F.col("c_name").alias("name"), F.col("c_custkey").alias("key"),
        F.col("c_acctbal").cast("decimal(12,2)").alias("balance"), "c_note",
    )


NESTED_SEPARATORS = {"field": "\t", "item": ",", "key": ":"}


def to_nested_lines(df: DataFrame) -> DataFrame:
    """Customer rows with an array and a map column rendered as delimited text."""
    f, i, k = NESTED_SEPARATORS["field"], NESTED_SEPARATORS["item"], NESTED_SEPARATORS["key"]
    tags = F.array("c_mktsegment", F.col("c_nationkey").cast("string"))
    attrs = F.create_map(F.lit("balance"), F.col("c_acctbal").cast("string"), F.lit("segment"), F.col("c_mktsegment"))
    line = F.concat_ws(
        f, F.col("c_custkey").cast("string"), "c_name", F.array_join(tags, i),
        F.array_join(F.transform(F.map_entries(attrs), lambda e: F.concat_ws(k, e["key"], e["value"])), i),
    )
    return df.select(line.alias("line"))


def parse_nested_lines(lines: DataFrame) -> DataFrame:
    """Delimited text back to key, name, an array column and a map column."""
    f, i, k = NESTED_SEPARATORS["field"], NESTED_SEPARATORS["item"], NESTED_SEPARATORS["key"]
    p = F.split("line", f, -1)
    return lines.select(
        F.get(p, 0).cast("bigint").alias("c_custkey"), F.get(p, 1).alias("c_name"),
        F.split(F.get(p, 2), i, -1).alias("tags"), F.str_to_map(F.get(p, 3), F.lit(i), F.lit(k)).alias("attrs"),
    )


def run_nested_delimited_io(spark: SparkSession, base: str) -> DataFrame:
    """Customers with array and map columns through tab/comma/colon-delimited text and back."""
    path = fresh_dir(spark, "io", "customer_nested")
    to_nested_lines(read_table(spark, base, "customer")).write.text(path)
    return parse_nested_lines(spark.read.text(path).withColumnRenamed("value", "line"))


ACCESS_LOG_PATTERN = r'^(\S+) (\S+) (\S+) \[([^\]]+)\] "([^"]*)" (\d{3}) (\d+|-)$'


def access_log_lines(events: DataFrame) -> DataFrame:
    """Events rendered as access-log lines: ip, user id, user name, [time], "request", status, size.

    Events without a user or a time are not rendered."""
    ip = F.concat_ws(".", F.lit("10"), F.pmod("user_id", F.lit(256)).cast("string"), F.lit("0"), F.lit("1"))
    status = F.when(F.col("event_type") == "error", "500").otherwise("200")
    line = F.format_string('%s %s %s [%s] "GET /%s HTTP/1.1" %s %d', ip, F.col("user_id").cast("string"),
                           F.concat(F.lit("u"), F.col("user_id").cast("string")), F.date_format("ts", "dd/MMM/yyyy:HH:mm:ss"),
                           F.coalesce(F.col("event_type"), F.lit("-")), status, F.col("event_id"))
    return events.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(line.alias("line"))


def parse_access_log(lines: DataFrame) -> DataFrame:
    """One column per capture group of the access-log pattern; lines that do not match are dropped."""
    g = [F.regexp_extract("line", ACCESS_LOG_PATTERN, i) for i in range(1, 8)]
    names = ["ip", "userid", "user_name", "time", "request", "status", "file_size"]
    return lines.filter(F.col("line").rlike(ACCESS_LOG_PATTERN)).select(*[c.alias(n) for c, n in zip(g, names)])


def run_regex_source(spark: SparkSession, base: str) -> DataFrame:
    """Access-log lines rendered from events and parsed back one column per capture group."""
    return parse_access_log(access_log_lines(read_table(spark, base, "events")))
