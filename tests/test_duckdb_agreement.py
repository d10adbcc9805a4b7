"""Every result that DuckDB SQL can state is computed by both engines on the
same tables and compared row for row, ignoring order."""

import os

import duckdb
import pytest

from typelens.plans import duckdb_sql, jobs, results, streams
from helpers import rows_of, norm, sort_key

TABLES = ("keypress_log", "capture_sessions", "layouts", "keymaps", "bigram_exports")


def _function(name):
    for module in (results, jobs, streams):
        if hasattr(module, name):
            return getattr(module, name)
    return None


CASES = sorted(n.lower() for n in dir(duckdb_sql)
               if n.isupper() and not n.startswith("_") and _function(n.lower()))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", CASES)
def test_spark_equals_duckdb(spark, folder, name):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(getattr(duckdb_sql, name.upper()))
    expected_cols = [d[0] for d in rel.description]
    expected = sorted((tuple(norm(list(r))) for r in rel.fetchall()), key=sort_key)
    df = _function(name)(spark, folder)
    assert df.columns == expected_cols
    assert rows_of(df) == expected


def test_every_statement_has_a_query():
    names = [n for n in dir(duckdb_sql) if n.isupper() and not n.startswith("_")]
    assert names and all(_function(n.lower()) for n in names
                         if n != "INCREMENTAL_KEY_COUNTS_MERGE")
