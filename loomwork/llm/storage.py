"""Cutting lineage through the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loomwork.session import fresh_dir, work_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder; later reads don't compute it again, even after an executor is lost."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def stored_table(df: DataFrame) -> DataFrame:
    """``df`` written as a table of its own.  Its size is then known before a join is planned, so Spark
    broadcasts it if it is small and shuffles both sides if it isn't."""
    path = fresh_dir(df.sparkSession, "llm")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
