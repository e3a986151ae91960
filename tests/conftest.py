"""Shared fixtures: one local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1
table folders.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["customers_raw", "orders_raw", "products", "landing_files", "landing_lines"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("orderlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not (session.sparkContext.getConf().get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderlens-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run reference SQL on DuckDB over the Parquet tables of ``folder``."""
    con = duckdb.connect()
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    return [c[0] for c in res.description], res.fetchall()


def _same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sort_key(row: tuple) -> tuple:
    return tuple((v is None, round(v, 6) if isinstance(v, float) else v if v is not None else 0)
                 for v in row)


def assert_same_rows(columns: list[str], rows: list[tuple], exp_columns: list[str], expected: list[tuple]):
    """Equal column names and equal multisets of rows, doubles within 1e-9 relative."""
    assert columns == exp_columns
    assert len(rows) == len(expected)
    got = sorted((tuple(r) for r in rows), key=lambda r: tuple(str(x) for x in _sort_key(r)))
    exp = sorted((tuple(r) for r in expected), key=lambda r: tuple(str(x) for x in _sort_key(r)))
    for g, e in zip(got, exp):
        assert len(g) == len(e)
        assert all(_same_value(x, y) for x, y in zip(g, e)), (g, e)


def assert_matches_sql(df, sql: str, folder: str):
    cols, expected = duck_rows(sql, folder)
    assert_same_rows(df.columns, [tuple(r) for r in df.collect()], cols, expected)
