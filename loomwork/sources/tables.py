"""Reading the input tables of a data folder: one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomwork.session import ship_package


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base``; column pruning and filters reach the scan."""
    ship_package(spark)
    return spark.read.parquet(table_path(base, name))
