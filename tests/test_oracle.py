"""Each job with a SQL statement beside it must return the same rows as that
SQL run by DuckDB over the same Parquet tables (as a multiset)."""

from __future__ import annotations

import os

import duckdb
import pytest

from meterledger.plans import reports, statements
from meterledger.sources.tables import TABLE_NAMES
from tests.compare import diff, same_rows

SQL_DIR = os.path.join(os.path.dirname(statements.__file__), "sql")
NAMES = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def _job(name):
    for module in (statements, reports):
        if hasattr(module, name):
            return getattr(module, name)
    raise AssertionError(f"no job named {name}")


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(name, spark, small_dir, duck):
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        sql = fh.read()
    expected = duck.sql(sql).fetchall()
    df = _job(name)(spark, small_dir)
    got = df.collect()
    assert len(df.columns) == len(duck.sql(sql).columns)
    assert same_rows(got, expected), diff(got, expected)
