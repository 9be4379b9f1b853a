"""The export ingest against Python's XML parser, line by line, over the test tables."""

from __future__ import annotations

import datetime as dt
import os
import re
import xml.etree.ElementTree as ET

import pytest

from compare import duckdb_rows
from forumops.plans import ingest

INT = re.compile(r"^[+-]?[0-9]+$")
TIME = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-5][0-9])[.]([0-9]{3})$")
KINDS = {"LongType": "long", "IntegerType": "int", "TimestampNTZType": "time", "StringType": "str"}


def kinds(entity):
    return {f.name: KINDS[type(f.dataType).__name__] for f in ingest.DUMP_SCHEMAS[entity].fields}


def _value(raw, kind):
    if raw is None or raw == "":
        return None
    if kind == "str":
        return raw
    s = raw.strip()
    if kind in ("long", "int"):
        if not INT.match(s):
            return None
        v = int(s)
        limit = 2**63 if kind == "long" else 2**31
        return v if -limit <= v < limit else None
    m = TIME.match(s)
    if not m:
        return None
    y, mo, d, h, mi, sec, ms = (int(x) for x in m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, sec, ms * 1000)
    except ValueError:
        return None


def expected_rows(lines, types):
    kept = {}
    for file, line_no, line in lines:
        text = line.lstrip(" \t\n\r\x0b\x0c﻿")
        if not text.startswith("<row"):
            continue
        try:
            el = ET.fromstring(text)
        except ET.ParseError:
            continue
        if el.tag != "row" or len(el) or (el.text or "").strip():
            continue
        row = {k: _value(el.attrib.get(k), kind) for k, kind in types.items()}
        if row["Id"] is None:
            continue
        kept[(file, line_no)] = row
    return kept


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("entity", ["users", "posts", "comments"])
def test_ingest_matches_python_parser(spark, data_root, folder, entity):
    d = os.path.join(data_root, folder)
    types = kinds(entity)
    lines = duckdb_rows(d, f"SELECT file, line_no, line FROM dump_lines WHERE starts_with(file, '{entity}/')")
    want = expected_rows(lines, types)
    got = {(r["file"], r["line_no"]): {k: r[k] for k in types} for r in ingest.ingest(spark, d, entity).collect()}
    assert set(got) == set(want)
    assert got == want


def _typed(attrs, schema):
    return tuple(_value(attrs.get(f.name), KINDS[type(f.dataType).__name__]) for f in schema.fields)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_thread_documents_match_python_parser(spark, data_root, folder):
    from forumops.plans import nested
    from forumops.sources.threads import ANSWER_FIELDS, COMMENT_FIELDS, QUESTION_FIELDS

    d = os.path.join(data_root, folder)
    want = {}
    for doc_no, line in duckdb_rows(d, "SELECT doc_no, line FROM thread_lines"):
        try:
            el = ET.fromstring(line.lstrip(" \t\n\r\x0b\x0c﻿"))
        except ET.ParseError:
            continue
        if el.tag != "post":
            continue
        answers = [c for c in el if c.tag == "post"]
        want[doc_no] = (
            _typed(el.attrib, QUESTION_FIELDS),
            [_typed(c.attrib, COMMENT_FIELDS) for c in el if c.tag == "comment"],
            [_typed(a.attrib, ANSWER_FIELDS) for a in answers],
            [_typed(c.attrib, COMMENT_FIELDS) for a in answers for c in a if c.tag == "comment"],
        )
    got = {}
    for r in nested.read_thread_documents(spark, d).collect():
        got[r["doc_no"]] = (
            tuple(r[f.name] for f in QUESTION_FIELDS.fields),
            [tuple(c) for c in r["comments"]], [tuple(a) for a in r["answers"]],
            [tuple(c) for c in r["answer_comments"]],
        )
    assert got == want


def _records(lines):
    for _, _, line in lines:
        text = line.lstrip(" \t\n\r\x0b\x0c﻿")
        if not text.startswith("<row"):
            continue
        try:
            el = ET.fromstring(text)
        except ET.ParseError:
            continue
        if el.tag == "row" and not len(el):
            yield el.attrib


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dump_reports_match_python_parser(spark, data_root, folder):
    from forumops.functions.states import US_STATES

    d = os.path.join(data_root, folder)
    comment_lines = duckdb_rows(d, "SELECT file, line_no, line FROM dump_lines WHERE starts_with(file, 'comments/')")
    acc = {}
    for a in _records(comment_lines):
        uid = _value(a.get("UserId"), "long")
        key = str(uid) if uid is not None else (a.get("UserDisplayName") or None)
        when = _value(a.get("CreationDate"), "time")
        if key is None or when is None:
            continue
        lo, hi, n = acc.get(key, (when, when, 0))
        acc[key] = (min(lo, when), max(hi, when), n + 1)
    fmt = lambda t: t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}"
    want = sorted(f"{k}\t{{firstDatePost={fmt(lo)}, lastDatePost={fmt(hi)}, count={n}}}" for k, (lo, hi, n) in acc.items())
    assert sorted(r["line"] for r in ingest.dump_comment_activity_report(spark, d).collect()) == want

    user_lines = duckdb_rows(d, "SELECT file, line_no, line FROM dump_lines WHERE starts_with(file, 'users/')")
    counts = {}
    for a in _records(user_lines):
        loc = a.get("Location")
        if not loc:
            label = "Null or Empty"
        else:
            hits = [p for p in re.split(r"[ \t\n\x0b\x0c\r]", loc) if p in US_STATES]
            label = hits[0] if hits else "Unknown"
        counts[label] = counts.get(label, 0) + 1
    want = sorted(f"{k} - {v}" for k, v in counts.items())
    assert sorted(r["line"] for r in ingest.dump_users_per_state_report(spark, d).collect()) == want
