"""XML export lines: ingest rules, quarantine, report jobs, thread documents and the
export → ingest round trip. All rows and texts are invented for the tests."""

from __future__ import annotations

import datetime as dt

from tables import ts, write_tables
from forumops.plans import ingest, nested
from forumops.sources import threads, xml_dump
from forumops.sources.tables import flat_schema

BOM = "﻿"

COMMENT_LINES = [
    BOM + '<?xml version="1.0" encoding="utf-8"?>',
    "<comments>",
    "",
    '  <row Id="1" PostId="4" Score="2" Text="salt &amp; pepper" CreationDate="2011-05-06T09:15:00.000" UserId="7" />',
    '\t<row Id="2" PostId="4" Text="" CreationDate="2011-05-07T09:45:00.000" UserDisplayName="guest" />',
    '<row Id="3" PostId="4" Text="line&#xA;two &lt;b&gt; &quot;q&quot; &apos;a&apos; &#233;" CreationDate="2010-13-30T18:46:26.453" />',
    '<row Id=" 4 " PostId="n/a" Score=" 5 " Text="  pad  " CreationDate=" 2012-01-01T00:00:00.000 " UserId="8" />',
    '<row Id="5" PostId="4" Text="cut off',
    '<row Id="" PostId="4" Text="no id" />',
    '<row PostId="4" Text="dropped id" />',
    '<row Id="6" PostId="4" /> trailing',
    '<rowx Id="7" />',
    '<row Id="8" Text="a" Text="b" />',
    '<row Id="9" PostId="4" CreationDate="2011-05-06T09:15:00" UserId="12x" UserDisplayName="fallback" />',
    "</comments>",
]


def _dump(spark, folder, lines, file="comments/Comments-00000.xml"):
    return write_tables(spark, folder, dump_lines=[{"file": file, "line_no": i + 1, "line": s}
                                                   for i, s in enumerate(lines)])


def test_ingest_rules(spark, tmp_dir):
    d = _dump(spark, tmp_dir, COMMENT_LINES)
    got = {r["Id"]: r for r in ingest.ingest_comments_dump(spark, d).collect()}
    assert sorted(got) == [1, 2, 3, 4, 9]
    assert got[1]["Text"] == "salt & pepper" and got[1]["Score"] == 2 and got[1]["UserId"] == 7
    assert got[1]["CreationDate"] == dt.datetime(2011, 5, 6, 9, 15)
    assert got[2]["Text"] is None and got[2]["UserDisplayName"] == "guest"
    assert got[3]["Text"] == "line\ntwo <b> \"q\" 'a' é" and got[3]["CreationDate"] is None
    assert got[4]["PostId"] is None and got[4]["Score"] == 5 and got[4]["Text"] == "  pad  "
    assert got[4]["CreationDate"] == dt.datetime(2012, 1, 1)
    assert got[9]["CreationDate"] is None and got[9]["UserId"] is None
    assert got[4]["line_no"] == 7 and got[4]["file"] == "comments/Comments-00000.xml"


def test_quarantine_and_counts(spark, tmp_dir):
    d = _dump(spark, f"{tmp_dir}/in", COMMENT_LINES)
    counts = ingest.run_ingest(spark, d, "comments", f"{tmp_dir}/out")
    assert counts == {"kept": 5, "skipped": 4, "quarantined": 6}
    q = {r["line_no"]: r["reason"] for r in spark.read.parquet(f"{tmp_dir}/out/quarantine").collect()}
    assert q == {8: xml_dump.MALFORMED, 9: xml_dump.BAD_ID, 10: xml_dump.BAD_ID, 11: xml_dump.MALFORMED,
                 12: xml_dump.MALFORMED, 13: xml_dump.MALFORMED}
    assert spark.read.parquet(f"{tmp_dir}/out/rows").count() == 5


def test_comment_activity_report_lines(spark, tmp_dir):
    d = _dump(spark, tmp_dir, COMMENT_LINES)
    lines = sorted(r["line"] for r in ingest.dump_comment_activity_report(spark, d).collect())
    assert lines == ["7\t{firstDatePost=2011-05-06T09:15:00.000, lastDatePost=2011-05-06T09:15:00.000, count=1}",
                     "8\t{firstDatePost=2012-01-01T00:00:00.000, lastDatePost=2012-01-01T00:00:00.000, count=1}",
                     "guest\t{firstDatePost=2011-05-07T09:45:00.000, lastDatePost=2011-05-07T09:45:00.000, count=1}"]


def test_users_per_state_report(spark, tmp_dir):
    lines = ['<users>', '<row Id="1" Location="Austin, TX" />', '<row Id="2" Location="" />',
             '<row Id="" Location="Reno NV" />', '<row Id="4" Location="Lyon" />', '<row Id="5" Location="Rome, GA',
             '</users>']
    d = _dump(spark, tmp_dir, lines, file="users/Users-00000.xml")
    got = sorted(r["line"] for r in ingest.dump_users_per_state_report(spark, d).collect())
    assert got == ["NV - 1", "Null or Empty - 1", "TX - 1", "Unknown - 1"]


def test_export_then_ingest_round_trip(spark, tmp_dir):
    posts = [
        {"Id": 4, "PostTypeId": 1, "CreationDate": ts("2011-05-06 09:15:00.120"), "Score": -2,
         "Body": 'Tabs\tand\r\nnewlines & <b>"quotes"</b> \'single\' > ünïcode 😀', "Title": "  spaced  ",
         "Tags": "<hive><pig>", "LastActivityDate": ts("2012-01-01 00:00:00"), "AnswerCount": 0},
        {"Id": 5, "PostTypeId": 2, "ParentId": 4, "CreationDate": ts("2011-05-06 10:00:00"), "Score": 0,
         "Body": "x", "LastActivityDate": ts("2011-05-06 10:00:00"), "OwnerUserId": 9_000_000_000},
    ]
    src = write_tables(spark, f"{tmp_dir}/src", posts=posts)
    lines = nested.export_posts_xml(spark, src).collect()
    assert all("\n" not in r["line"] and "\r" not in r["line"] and "\t" not in r["line"] for r in lines)
    d = _dump(spark, f"{tmp_dir}/dump", ["<posts>"] + [r["line"] for r in lines] + ["</posts>"],
              file="posts/Posts-00000.xml")
    back = ingest.ingest_posts_dump(spark, d).drop("file", "line_no")
    original = spark.read.parquet(f"{src}/posts.parquet")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, original.collect()), key=str)


def test_thread_documents(spark, tmp_dir):
    docs = [
        '<post Id="4" PostTypeId="1" Title="a &amp; b" Tags="&lt;hive&gt;" CreationDate="2011-01-01T00:00:00.000">'
        '<comment Id="31" PostId="4" Text="c1"/><post Id="5" PostTypeId="2" ParentId="4" Score="3">'
        '<comment Id="40" PostId="5" Text="on answer"/></post><comment Id="30" PostId="4" Text="c0"/>'
        '<post Id="6" PostTypeId="2" ParentId="4"></post></post>',
        '<post Id="7" PostTypeId="1"></post>',
        '<post Id="8" PostTypeId="1"><comment Id="1"/>',
    ]
    d = write_tables(spark, tmp_dir, thread_lines=[{"doc_no": i + 1, "line": s} for i, s in enumerate(docs)])
    got = {r["doc_no"]: r for r in nested.read_thread_documents(spark, d).collect()}
    assert sorted(got) == [1, 2]
    one = got[1]
    assert one["Title"] == "a & b" and one["Tags"] == "<hive>" and one["Score"] is None
    assert [c["Id"] for c in one["comments"]] == [31, 30]
    assert [(a["Id"], a["Score"]) for a in one["answers"]] == [(5, 3), (6, None)]
    assert [(c["Id"], c["PostId"]) for c in one["answer_comments"]] == [(40, 5)]
    assert got[2]["comments"] == [] and got[2]["answers"] == [] and got[2]["answer_comments"] == []
    counts = nested.thread_document_counts(spark, d).first()
    assert (counts["read"], counts["dropped"]) == (2, 1)


def test_thread_export_shape(spark, tmp_dir):
    d = write_tables(spark, tmp_dir, posts=[
        {"Id": 1, "PostTypeId": 1, "Body": "q", "CreationDate": ts("2011-01-01 00:00:00")},
        {"Id": 3, "PostTypeId": 2, "ParentId": 1, "Body": "a3"},
        {"Id": 2, "PostTypeId": 2, "ParentId": 1, "Body": "a2"}],
        comments=[{"Id": 9, "PostId": 1, "Text": "c"}, {"Id": 8, "PostId": 2, "Text": "d"}])
    line = nested.export_threads_xml(spark, d).collect()[0]["line"]
    assert line == ('<post Id="1" PostTypeId="1" CreationDate="2011-01-01T00:00:00.000" Body="q">'
                    '<comment Id="9" PostId="1" Text="c"/>'
                    '<post Id="2" PostTypeId="2" ParentId="1" Body="a2"><comment Id="8" PostId="2" Text="d"/></post>'
                    '<post Id="3" PostTypeId="2" ParentId="1" Body="a3"></post></post>')


def test_only_one_whole_element_is_a_record(spark):
    """Made-up damaged lines: text after the element, two elements, cut off."""
    lines = ['<row Id="1" />', ' <row Id="2"/> \t', '<row Id="3" /> x />', '<row Id="4" /> x', '<row Id="5" /><row Id="6" />', '<row Id="7"']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    rows, bad = xml_dump.read_xml_rows(df, flat_schema("Id bigint"))
    assert sorted(r.Id for r in rows.collect()) == [1, 2] and bad.count() == 4


def test_only_one_whole_thread_is_read(spark):
    """Made-up damaged lines beside a self-closing document."""
    lines = ['<post Id="1"/>', '<post Id="2"><comment Id="9"/></post>', '<post Id="3"></post><post Id="4"></post>', '<post Id="5"></post> text', '<post Id="6">']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert sorted(r.Id for r in threads.read_nested_xml(df).where("ok").collect()) == [1, 2]
