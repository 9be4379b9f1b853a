"""Operators used directly on small invented DataFrames."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from forumops.functions.times import with_time_parts
from forumops.operators import bloom, layout
from forumops.sources import sinks, xml_dump
from forumops.sources.tables import COMMENTS


def test_time_parts_drop_unparsable(spark):
    df = spark.createDataFrame([("2010-13-30T18:46:26.453",), ("2010-12-30T18:46:26.453",), ("2010-12-30 18:46",),
                                ("2010-02-29T00:00:00.000",), (None,)], "t string")
    got = [(r["t"], r["hour"], r["year"], r["day"]) for r in with_time_parts(df, "t").collect()]
    assert got == [(dt.datetime(2010, 12, 30, 18, 46, 26, 453000), 18, 2010, dt.date(2010, 12, 30))]
    custom = with_time_parts(df, "t", "yyyy-MM-dd HH:mm").collect()
    assert [(r["hour"], r["day"]) for r in custom] == [(18, dt.date(2010, 12, 30))]


def test_bloom_has_no_false_negatives(spark):
    keys = spark.range(0, 30000, 7).withColumnRenamed("id", "k")
    sketch = bloom.build_bloom(keys, "k", 50_000, 4)
    assert sketch.first()["words"].__len__() == (50_000 + 63) // 64
    kept = bloom.bloom_filter_rows(keys, "k", sketch, 50_000, 4)
    assert kept.count() == keys.count()


def test_report_and_xml_writers(spark, tmp_dir):
    df = spark.createDataFrame([(3, 2, 1.5), (4, 1, None)], "hour int, n long, mean double")
    sinks.write_report(df, f"{tmp_dir}/r", "%d\t{count=%d, average=%s}", ["hour", "n", "mean"])
    text = "".join(open(p, newline="").read() for p in sorted(glob.glob(f"{tmp_dir}/r/part-*")))
    assert sorted(text.split("\r\n")) == ["", "3\t{count=2, average=1.5}", "4\t{count=1, average=null}"]
    rows = spark.createDataFrame([(1, 2, None, 'a "q" & <b>\n\ttab', dt.datetime(2011, 1, 2, 3, 4, 5, 6000), None, "n")],
                                 COMMENTS)
    sinks.write_xml_rows(rows, f"{tmp_dir}/x")
    lines = spark.read.text(f"{tmp_dir}/x").withColumnRenamed("value", "line")
    back, bad = xml_dump.read_xml_rows(lines, COMMENTS)
    assert bad.count() == 0 and [tuple(r) for r in back.collect()] == [tuple(r) for r in rows.collect()]


def test_top_k_ties_and_distinct_scores(spark):
    df = spark.createDataFrame([(1, 9), (2, 9), (3, 8)], "id long, score int")
    top = layout.top_k(df, [F.col("score").desc(), F.col("id").asc()], 2).orderBy("rank").collect()
    assert [(r["rank"], r["score"], r["id"]) for r in top] == [(1, 9, 1), (2, 9, 2)]
    distinct = layout.distinct_top_k(df, "score", "id", 2).orderBy("rank").collect()
    assert [(r["rank"], r["score"], r["id"]) for r in distinct] == [(1, 9, 1), (2, 8, 3)]
