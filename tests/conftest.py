"""Shared fixtures: one local Spark session and DuckDB views over the landed feed tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from paddock.session import build_session

FEED_TABLES = ("circuits", "constructors", "drivers", "races", "results", "pit_stops", "lap_times", "qualifying")
STAMP_COLUMNS = {"created_date", "updated_date", "ingestion_date"}


def data_dir(scale: str) -> str:
    """Folder of one scale's tables, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="paddock-test-warehouse-")
    session = build_session(
        "paddock-tests", master="local[4]", shuffle_partitions=4,
        conf={"spark.sql.warehouse.dir": warehouse, "spark.driver.memory": "4g",
              "spark.checkpoint.dir": tempfile.mkdtemp(prefix="paddock-test-ckpt-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, (list, np.ndarray)):
        return tuple(map(_norm, v))
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        return float(f"{v:.10g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, duck_pdf: pd.DataFrame, ignore=STAMP_COLUMNS):
    """Equal as multisets of rows over the shared non-stamp columns; column names must match."""
    spark_cols = list(spark_df.columns)
    assert spark_cols == list(duck_pdf.columns), (spark_cols, list(duck_pdf.columns))
    cols = [c for c in spark_cols if c not in ignore]
    left = rows_of(spark_df.select(*cols).toPandas(), cols)
    right = rows_of(duck_pdf, cols)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert a == b, (a, b)
