"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import duckdb
import pytest

from labrev.session import build_session

TABLES = ("order_dump", "creator_lookup", "physician_lookup", "cancelled_patients", "rule_lists")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="labrev-tests-")
    session = build_session(
        "local[*]",
        app_name="labrev-tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoint"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET enable_progress_bar = false")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


DUCK_TO_SPARK = {"VARCHAR": "string", "BIGINT": "bigint", "INTEGER": "int", "DATE": "date", "BOOLEAN": "boolean", "TIMESTAMP": "timestamp_ntz"}


def duck_type(t: str) -> str:
    t = str(t)
    if t.startswith("DECIMAL"):
        return t.lower().replace(" ", "")
    return DUCK_TO_SPARK.get(t, t.lower())


def rows_of(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def assert_same_as_sql(df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    rel = con.sql(sql)
    expected_schema = [(c, duck_type(t)) for c, t in zip(rel.columns, rel.types)]
    assert df.dtypes == expected_schema
    expected = Counter(tuple(r) for r in rel.fetchall())
    actual = rows_of(df)
    missing, extra = expected - actual, actual - expected
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
