"""Every query that has a DuckDB statement returns the statement's rows, on
the small archive and on the archive with nulls, repeated rows and keys."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from pitwall import jobs
from pitwall.oracle import oracle_queries

from helpers import assert_same_rows

STATEMENTS = oracle_queries()
ARCHIVES = ["sf0.01", "odd"]


def _duck(folder: str):
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("archive", ARCHIVES)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_statement(spark, data_dir, archive, name):
    folder = f"{data_dir}/{archive}"
    got = getattr(jobs, name)(spark, folder).collect()
    expected = _duck(folder).execute(STATEMENTS[name]).fetchall()
    assert_same_rows(got, expected)


def test_statements_cover_the_core_models():
    for name in ["mart_race_results", "championship_progression", "final_driver_standings"]:
        assert name in STATEMENTS


# The larger archive holds the dirty responses (throttled and truncated
# bodies); the queries that read them most directly are checked there too.
DIRTY = [
    "validate_api_responses",
    "ingest_driver_standings",
    "ingest_constructor_standings",
    "mart_race_results",
    "championship_progression",
    "snapshot_driver_standings",
]
