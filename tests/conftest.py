"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import duckdb
import pytest

from ratewise.session import local_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding the sf0.001 / sf0.01 / sf0.1 tables", 2)
    return root


@pytest.fixture(scope="session")
def spark():
    session = local_session("ratewise-tests", cores="4", shuffle_partitions=4)
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ratewise-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    return os.path.join(_data_root(), "odd")


@pytest.fixture()
def out_dir() -> str:
    return tempfile.mkdtemp(prefix="ratewise-out-")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    for f in sorted(Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM '{f}'")
    return con


def same_rows(spark_df, expected, digits: int = 6) -> bool:
    """Order-free equality of a Spark frame and a pandas frame, doubles rounded."""
    import numpy as np
    import pandas as pd

    got = spark_df.toPandas()

    def norm(df):
        df = df.copy()
        for c in df.columns:
            df[c] = df[c].map(
                lambda v: None
                if v is None or (isinstance(v, float) and np.isnan(v))
                else (repr(round(float(v), digits)) if isinstance(v, (int, float, np.integer, np.floating))
                      and not isinstance(v, bool) else (tuple(v) if isinstance(v, (list, np.ndarray)) else v))
            )
        return df.astype(str).sort_values(list(df.columns)).reset_index(drop=True)

    if list(got.columns) != list(expected.columns) or len(got) != len(expected):
        return False
    return norm(got).equals(norm(pd.DataFrame(expected)[list(got.columns)]))
