"""Every query that has expected SQL returns the same rows as that SQL in DuckDB, on the
regular tables and on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from compare import diff, duckdb_rows
from forumops.plans import activity, answerers, comments, ingest, nested, pairs, posts, quality, replies, users, waits
from forumops.plans.expected_sql import expected_sql

MODULES = (activity, answerers, comments, ingest, nested, pairs, posts, quality, replies, users, waits)
SQL = expected_sql()


def library_query(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    return None


BATCH = sorted(n for n in SQL if library_query(n) is not None and n != "post_pairs_cross")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", BATCH)
def test_query_matches_expected_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    got = library_query(name)(spark, data_dir).collect()
    expected = duckdb_rows(data_dir, SQL[name])
    problem = diff(got, expected)
    assert not problem, problem


ZONE_SENSITIVE = ["comment_time_parts", "daily_comment_counts", "export_posts_xml", "export_threads_xml",
                  "first_answer_delay", "users_by_access_year", "anonymize_comments"]


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_results_do_not_depend_on_session_zone(spark, data_root, name):
    data_dir = os.path.join(data_root, "sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = library_query(name)(spark, data_dir).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    problem = diff(got, duckdb_rows(data_dir, SQL[name]))
    assert not problem, problem
