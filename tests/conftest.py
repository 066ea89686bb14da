"""Shared fixtures: one local Spark session and DuckDB views over the same Parquet tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from gavel.session import local_session

TABLES = ["courts", "judges", "case_types", "court_holidays", "judge_leave", "lawyers", "case_lawyers",
          "case_register", "hearing_log", "filing_messages"]


def data_dir(name: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="gavel-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gavel-tests-"))
    yield session


def duck_for(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con
