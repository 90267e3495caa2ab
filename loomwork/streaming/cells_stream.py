"""Keep the visible cell snapshot current while the mutation log streams in.

Each micro-batch appends its new mutations (replays removed by ``seq``) to a
log ledger laid out by (bucket, batch_id), where bucket is a hash of the row
key, and then re-resolves only the buckets it touched.  Resolution always sees
every mutation of a row key, so deletes that arrive before the puts they hide,
out-of-order timestamps and replays all end in the same snapshot as a batch
resolution of the whole log.  Every batch writes folders of its own and notes
which buckets it resolved; readers take each bucket from the last such batch.  So
a bucket whose cells are all deleted reads as empty, and a replayed batch is
idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.operators.cells import DEFAULT_NOW_MS, resolve_snapshot
from loomwork.session import fresh_dir
from loomwork.sources.tables import table_path
from loomwork.streaming.topic import _is_file, read_parquet_if_any

CELL_LOG_SCHEMA = (
    "row_key STRING, family STRING, qualifier STRING, ts_ms BIGINT, seq BIGINT, op STRING, value STRING, ttl_ms BIGINT"
)
SNAPSHOT_COLUMNS = ["row_key", "family", "qualifier", "ts_ms", "seq", "value"]


def cell_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CELL_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("row_key"), F.lit(buckets)).cast("int")


def _dealt(df: DataFrame, buckets: int) -> DataFrame:
    """``df`` with the rows of every bucket, a busy row key's included, dealt over as many tasks as the shuffle setting has for it."""
    tasks = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // buckets)
    return df.repartition("bucket", F.pmod(F.xxhash64("seq"), F.lit(tasks)))


def apply_cell_batch(batch: DataFrame, batch_id: int, out: str, buckets: int = 64, now_ms: int = DEFAULT_NOW_MS) -> None:
    spark = batch.sparkSession
    ledger, snapshot = f"{out}/log", f"{out}/snapshot"
    new = batch.dropDuplicates(["seq"]).withColumn("bucket", _bucket(buckets))
    history = read_parquet_if_any(spark, ledger)
    if history is not None:
        lo, hi = new.agg(F.min("seq"), F.max("seq")).first()
        if lo is not None:
            seen = history.filter((F.col("batch_id") < batch_id) & F.col("seq").between(lo, hi))
            new = new.join(seen.select("seq"), "seq", "left_anti")
    (
        _dealt(new.withColumn("batch_id", F.lit(batch_id)), buckets).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "batch_id").parquet(ledger)
    )
    # Touched buckets: at most ``buckets`` values, used as a partition filter.
    touched = [r[0] for r in new.select("bucket").distinct().collect()]
    history = read_parquet_if_any(spark, ledger)
    if not touched or history is None:
        return
    log = history.filter(F.col("bucket").isin(touched) & (F.col("batch_id") <= batch_id))
    resolved = resolve_snapshot(log.drop("batch_id"), now_ms, share_tombstones=False).withColumn("bucket", _bucket(buckets))
    _dealt(resolved, buckets).write.mode("overwrite").partitionBy("bucket").parquet(f"{snapshot}/batch_id={batch_id}")
    # Written last: a bucket counts as resolved by this batch even if no cell of it is left.
    spark.createDataFrame([(b,) for b in touched], "bucket int").coalesce(1).write.mode("overwrite").parquet(f"{out}/resolved/batch_id={batch_id}")


def run_cell_stream(spark: SparkSession, source: DataFrame, out: str, buckets: int = 64, now_ms: int = DEFAULT_NOW_MS) -> None:
    query = (
        source.writeStream.foreachBatch(lambda df, bid: apply_cell_batch(df, bid, out, buckets, now_ms))
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The visible cells: of every bucket, those that the last batch to resolve it left."""
    cells = read_parquet_if_any(spark, f"{out}/snapshot")
    if cells is None:
        return spark.createDataFrame([], CELL_LOG_SCHEMA).select(*SNAPSHOT_COLUMNS)
    # One row for each bucket, so it is broadcast and only current folders are read.
    last = spark.read.parquet(f"{out}/resolved").groupBy("bucket").agg(F.max("batch_id").alias("batch_id"))
    return cells.join(F.broadcast(last), ["bucket", "batch_id"]).select(*SNAPSHOT_COLUMNS)


def run_stream_cell_ops(spark: SparkSession, base: str) -> DataFrame:
    out = fresh_dir(spark, "streams", "cell_ops")
    run_cell_stream(spark, cell_log_stream(spark, table_path(base, "cell_log")), out)
    return read_snapshot(spark, out)
