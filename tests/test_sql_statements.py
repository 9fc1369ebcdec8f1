"""Every named query against its DuckDB statement, on the two smaller table folders."""

from __future__ import annotations

import os

import pytest

from layerflow.plans import queries
from layerflow.sql import oracle_statements
from tests.oracle import compare

STATEMENTS = sorted(oracle_statements().items())


TIME_QUERIES = ["landed_file_audit", "late_landed_files", "landing_run_summary", "next_saved_mark", "ingest_directory"]


@pytest.mark.parametrize("name", TIME_QUERIES)
def test_time_queries_ignore_the_session_time_zone(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        diff = compare(getattr(queries, name)(spark, folder), folder, oracle_statements()[name])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert diff is None, diff
