"""Each job compared row for row with its DuckDB reference SQL over the sf0.01 tables."""

from pathlib import Path

import pytest

from loomwork.operators import cells, clickstream
from tests.oracle import assert_same, duck

LIB = Path(__file__).resolve().parents[1] / "loomwork"


def sql(rel: str) -> str:
    return (LIB / rel).read_text()


def _latest(spark, base):
    return cells.latest_cells(cells.resolve_snapshot(spark.read.parquet(f"{base}/cell_log.parquet")))


def test_session_etl_matches_reference(spark, sf001):
    got = clickstream.run_session_etl(spark, sf001)
    cols = [c for c in got.columns if c != "session_id"]
    assert_same(got, duck(sf001, sql("operators/sql/session_etl.sql")), cols)
    assert got.select("session_id").distinct().count() == got.count()
