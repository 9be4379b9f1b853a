"""Streaming and incremental jobs over invented comment files: restarts, repeated ids and
late rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from forumops.sources.tables import COMMENTS, USERS
from forumops.streaming import comments as sc
from forumops.streaming import changelog, loads


def _comment(i, user, when, post=1, name=None):
    return (i, post, None, "t", dt.datetime.fromisoformat(when), user, name)


BATCHES = [
    [_comment(1, 7, "2011-01-01 10:15:00"), _comment(2, 7, "2011-01-01 10:45:00"), _comment(3, None, "2011-01-01 11:00:00", name="guest")],
    [_comment(2, 7, "2011-01-01 10:45:00"), _comment(4, 8, "2011-01-02 09:00:00", post=2)],
    [_comment(5, 7, "2010-06-01 08:00:00"), _comment(6, None, "2011-01-02 09:30:00", post=2), _comment(1, 7, "2011-01-01 10:15:00")],
]


def _arrive(spark, folder, batch):
    spark.createDataFrame(batch, COMMENTS).coalesce(1).write.mode("append").parquet(folder)


def _run_in_two_parts(spark, tmp_dir, start):
    src, out, ckpt = f"{tmp_dir}/src", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    _arrive(spark, src, BATCHES[0])
    start(spark, src, out, ckpt).awaitTermination()
    for b in BATCHES[1:]:
        _arrive(spark, src, b)
    start(spark, src, out, ckpt).awaitTermination()
    start(spark, src, out, ckpt).awaitTermination()
    return out


def test_comment_activity_survives_restart(spark, tmp_dir):
    def start_and_compact(spark, src, out, ckpt):
        if os.path.exists(out):
            sc.compact_comment_activity(spark, out)
        return sc.run_comment_activity(spark, src, out, ckpt)

    out = _run_in_two_parts(spark, tmp_dir, start_and_compact)
    got = {r["user_key"]: (r["first_date"], r["last_date"], r["n_comments"])
           for r in sc.read_comment_activity(spark, out).collect()}
    assert got == {
        "7": (dt.datetime(2010, 6, 1, 8), dt.datetime(2011, 1, 1, 10, 45), 3),
        "8": (dt.datetime(2011, 1, 2, 9), dt.datetime(2011, 1, 2, 9), 1),
        "guest": (dt.datetime(2011, 1, 1, 11), dt.datetime(2011, 1, 1, 11), 1),
    }


def test_post_activity(spark, tmp_dir):
    out = _run_in_two_parts(spark, tmp_dir, sc.run_post_activity)
    got = {r["PostId"]: (r["n_comments"], r["last_comment"]) for r in sc.read_post_activity(spark, out).collect()}
    assert got == {1: (4, dt.datetime(2011, 1, 1, 11)), 2: (2, dt.datetime(2011, 1, 2, 9, 30))}


def test_hourly_counts(spark, tmp_dir):
    out = _run_in_two_parts(spark, tmp_dir, sc.run_hourly_counts)
    got = {r["window_start"]: (r["n_comments"], r["n_users"]) for r in sc.read_hourly_counts(spark, out).collect()}
    assert got == {dt.datetime(2011, 1, 1, 10): (2, 1), dt.datetime(2011, 1, 1, 11): (1, 1),
                   dt.datetime(2011, 1, 2, 9): (2, 1), dt.datetime(2010, 6, 1, 8): (1, 1)}


def test_incremental_load_holds_each_id_once(spark, tmp_dir):
    out = _run_in_two_parts(spark, tmp_dir, lambda s, a, b, c: loads.run_incremental_load(s, a, b, c))
    got = sorted(r["Id"] for r in loads.read_loaded(spark, out).collect())
    assert got == [1, 2, 3, 4, 5, 6]


def test_upsert_is_idempotent_and_split_independent(spark, tmp_dir):
    rows = [(1, 5, None, "a", dt.datetime(2012, 1, 1), None, None), (2, 1, None, "b", None, None, None),
            (1, 9, None, "a", dt.datetime(2013, 1, 1), None, None), (2, 3, None, "b", dt.datetime(2011, 1, 1), None, None),
            (1, 2, None, "a", dt.datetime(2011, 1, 1), None, None)]
    def current(table):
        return loads.read_current_state(spark, table, USERS, "Id", "LastAccessDate")

    results = []
    for split in ([rows], [rows[:2], rows[2:]], [rows[:1], rows[1:3], rows[3:]]):
        table = f"{tmp_dir}/t{len(results)}"
        for i, part in enumerate(split):
            loads.upsert_latest(spark, table, spark.createDataFrame(part, USERS), "Id", "LastAccessDate")
            if i == 0 and len(split) > 2:
                loads.compact(spark, table, USERS, "Id", "LastAccessDate")
        before = sorted(map(tuple, current(table).collect()))
        loads.upsert_latest(spark, table, spark.createDataFrame(split[-1], USERS), "Id", "LastAccessDate")
        assert sorted(map(tuple, current(table).collect())) == before
        results.append(before)
    assert results[0] == results[1] == results[2]
    assert [(r[0], r[1]) for r in results[0]] == [(1, 9), (2, 3)]


def test_ingest_stream_matches_batch_ingest(spark, tmp_dir):
    from forumops.plans.ingest import DUMP_SCHEMAS
    from forumops.sources import xml_dump
    lines = [("comments/a.xml", 1, "<comments>"), ("comments/a.xml", 2, '<row Id="1" PostId="2" Text="x &amp; y" />'),
             ("comments/a.xml", 3, '<row Id="2" Text="cut'), ("users/u.xml", 1, '<row Id="3" />'),
             ("comments/b.xml", 1, '<row Id="4" CreationDate="2011-01-01T00:00:00.000" />')]
    schema = "file string, line_no bigint, line string"
    src, out, ckpt = f"{tmp_dir}/src", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    spark.createDataFrame(lines[:3], schema).coalesce(1).write.mode("append").parquet(src)
    loads.run_ingest_stream(spark, src, out, ckpt, DUMP_SCHEMAS["comments"], "comments/").awaitTermination()
    spark.createDataFrame(lines[3:], schema).coalesce(1).write.mode("append").parquet(src)
    loads.run_ingest_stream(spark, src, out, ckpt, DUMP_SCHEMAS["comments"], "comments/").awaitTermination()
    got = sorted(map(tuple, loads.read_ingested(spark, out, DUMP_SCHEMAS["comments"]).collect()), key=str)
    batch = xml_dump.read_xml_rows(spark.createDataFrame(lines, schema).filter("file like 'comments/%'"),
                                   DUMP_SCHEMAS["comments"])[0]
    assert got == sorted(map(tuple, batch.collect()), key=str) and len(got) == 2
    assert [(r["line_no"], r["reason"]) for r in loads.read_quarantined(spark, out).collect()] == [(3, xml_dump.MALFORMED)]


def test_hourly_windows_ignore_session_zone(spark, tmp_dir):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        src, out, ckpt = f"{tmp_dir}/src", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
        # 02:30 on 2015-03-08 does not exist in that zone; as a zone-less time it stays put.
        _arrive(spark, src, [_comment(1, 7, "2015-03-08 02:30:00"), _comment(2, 8, "2015-03-08 02:59:59.999")])
        sc.run_hourly_counts(spark, src, out, ckpt).awaitTermination()
        got = [(r["window_start"], r["n_comments"]) for r in sc.read_hourly_counts(spark, out).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [(dt.datetime(2015, 3, 8, 2), 2)]


def test_uncommitted_and_replayed_attempts(spark, tmp_dir):
    from forumops.streaming import changelog
    schema = COMMENTS
    table = f"{tmp_dir}/log"
    rows = spark.createDataFrame([_comment(1, 7, "2011-01-01 10:00:00")], schema)
    changelog.write_batch(rows, table, 0)
    changelog.write_batch(rows, table, 0)  # the same batch replayed after a failure
    # A write that stopped before its commit entry: data present, never read.
    rows.write.parquet(f"{table}/batch_id={1:012d}/attempt=unfinished")
    assert changelog.read_all(spark, table, schema).count() == 1


@pytest.mark.parametrize("start, read", [(sc.run_comment_activity, sc.read_comment_activity), (sc.run_post_activity, sc.read_post_activity),
                                         (sc.run_hourly_counts, sc.read_hourly_counts)])
def test_counted_ids_are_not_held_in_memory(spark, tmp_dir, start, read):
    src = f"{tmp_dir}/src"
    for b in BATCHES:
        _arrive(spark, src, b)
    query = start(spark, src, f"{tmp_dir}/out", f"{tmp_dir}/ckpt")
    query.awaitTermination()
    assert query.recentProgress and not any(p["stateOperators"] for p in query.recentProgress)
    assert read(spark, f"{tmp_dir}/out").count() > 0


def test_a_replayed_batch_finds_the_same_unseen_rows(spark, tmp_dir):
    def unseen(ids, batch_id):
        rows = spark.createDataFrame([(i,) for i in ids], "Id bigint")
        return sorted((r["Id"] for r in changelog.write_unseen(rows, ["Id"], f"{tmp_dir}/ids", batch_id).collect()), key=str)

    assert unseen([1, 2, 2, None], 0) == [1, 2, None]
    for _ in range(2):
        assert unseen([2, 3, None, 3], 1) == [3]
    assert unseen([1, 3, 4], 2) == [4]
