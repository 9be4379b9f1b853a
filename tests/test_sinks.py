"""Jobs that write files: binned folders with counts, report lines with their line ends,
joined record lines, the two-output comment job and generated XML rows read back."""

from __future__ import annotations

import glob
import os

from tables import ts, write_tables
from forumops.plans import activity, comments, pairs, users
from forumops.sources import sinks, xml_dump
from forumops.sources.tables import COMMENTS


def _text(folder: str) -> str:
    return "".join(open(p, encoding="utf-8", newline="").read() for p in sorted(glob.glob(f"{folder}/part-*")))


def _user(i, rep, last=None, loc=None):
    return {"Id": i, "Reputation": rep, "CreationDate": ts("2009-01-01 00:00:00"), "DisplayName": f"u{i}",
            "LastAccessDate": ts(last) if last else None, "Location": loc}


def test_activity_bin_folders(spark, tmp_dir):
    d = write_tables(spark, f"{tmp_dir}/in", users=[_user(1, 10)], posts=[
        {"Id": i, "PostTypeId": 1, "OwnerUserId": owner} for i, owner in enumerate([1, 1, 1, 2])])
    counts = activity.run_user_activity_bins(spark, d, f"{tmp_dir}/out")
    assert counts == {"aboveAverage": 1, "belowAverage": 1}
    assert _text(f"{tmp_dir}/out/bin=aboveAverage") == "1\treputation:10\tnumOfPosts:3\n"
    assert _text(f"{tmp_dir}/out/bin=belowAverage") == "2\treputation:null\tnumOfPosts:1\n"
    activity.run_activity_cohort_reputation(spark, d, f"{tmp_dir}/cohort")
    assert _text(f"{tmp_dir}/cohort/means") == "aboveAverage\t10.0\n"


def test_report_line_ends(spark, tmp_dir):
    d = write_tables(spark, f"{tmp_dir}/in", users=[_user(1, 1, loc="Austin, TX")], comments=[
        {"Id": 1, "PostId": 1, "UserId": 1, "Text": "abc", "CreationDate": ts("2011-02-03 04:05:06.007")}])
    comments.run_user_comment_first_last_count(spark, d, f"{tmp_dir}/a")
    assert _text(f"{tmp_dir}/a") == "1\t{firstDatePost=2011-02-03T04:05:06.007, lastDatePost=2011-02-03T04:05:06.007, count=1}\r\n"
    users.run_users_per_state(spark, d, f"{tmp_dir}/s")
    assert _text(f"{tmp_dir}/s") == "TX - 1\n"
    comments.run_comment_length_by_hour(spark, d, f"{tmp_dir}/h")
    assert _text(f"{tmp_dir}/h") == "4\t{count=1, averageLength=3.0}\r\n"


def test_joined_record_lines(spark, tmp_dir):
    d = write_tables(spark, f"{tmp_dir}/in", users=[_user(1, 5), _user(2, 6)], comments=[
        {"Id": 9, "PostId": 3, "UserId": 1, "Text": "a\tb", "CreationDate": ts("2011-01-01 00:00:00")},
        {"Id": 8, "PostId": 3, "UserId": 4, "Text": "x", "CreationDate": ts("2011-01-01 00:00:00")}])
    pairs.run_users_comments(spark, d, f"{tmp_dir}/out", "full")
    lines = sorted(_text(f"{tmp_dir}/out").splitlines())
    assert len(lines) == 3 and all(line.count("\t") == 1 for line in lines)
    assert any(line.startswith("\t<row Id=\"8\"") for line in lines)
    assert any(line.startswith('<row Id="2" ') and line.endswith("\t") for line in lines)
    assert any('Text="a&#x9;b"' in line for line in lines)


def test_two_outputs_from_one_read(spark, tmp_dir):
    d = write_tables(spark, f"{tmp_dir}/in", comments=[
        {"Id": 1, "PostId": 1, "UserId": 5, "CreationDate": ts("2011-01-01 10:00:00")},
        {"Id": 2, "PostId": 1, "UserDisplayName": "g", "CreationDate": None},
        {"Id": 3, "PostId": 1, "CreationDate": ts("2011-01-02 10:00:00")}])
    comments.run_anonymize_and_distinct(spark, d, f"{tmp_dir}/out", seed=1)
    assert spark.read.parquet(f"{tmp_dir}/out/anonym").count() == 2
    assert sorted(r["user_key"] for r in spark.read.parquet(f"{tmp_dir}/out/distinct").collect()) == ["5", "g"]


def test_generated_rows_read_back(spark, tmp_dir):
    d = write_tables(spark, f"{tmp_dir}/in", vocab_lines=[{"line_no": 1, "line": "a <b> & \"c\""}])
    comments.run_generate_random_comments(spark, d, f"{tmp_dir}/out", partitions=2, rows_per_partition=20, seed=3)
    lines = spark.read.text(f"{tmp_dir}/out").withColumnRenamed("value", "line")
    rows, bad = xml_dump.read_xml_rows(lines, COMMENTS)
    assert bad.count() == 0
    original = comments.generate_random_comments(spark, d, 2, 20, 3)
    got = sorted(map(tuple, rows.select(*original.columns).collect()))
    assert got == sorted(map(tuple, original.collect()))


def test_year_folders_report_counts(spark, tmp_dir):
    d = write_tables(spark, f"{tmp_dir}/in", users=[_user(1, 1, "2011-05-01 00:00:00"), _user(2, 1, "2011-06-01 00:00:00"),
                                                    _user(3, 1, "2015-01-01 00:00:00"), _user(4, 1)])
    assert users.run_users_by_access_year(spark, d, f"{tmp_dir}/y") == {"2011": 2, "2015": 1}
    assert users.run_users_by_access_year(spark, d, f"{tmp_dir}/s", by_shard=True) == {"1": 3}
    assert sorted(n for n in os.listdir(f"{tmp_dir}/y") if n.startswith("access_year=")) == [
        "access_year=2011", "access_year=2015"]


def test_binned_folders_read_back(spark, tmp_dir):
    # Invented report files, one folder per bin.
    for name, lines in (("aboveAverage", ["1\treputation:10\tnumOfPosts:5", "2\treputation:null\tnumOfPosts:9"]),
                        ("belowAverage", ["3\treputation:4\tnumOfPosts:1", "4\treputation:6\tnumOfPosts:1"])):
        os.makedirs(f"{tmp_dir}/{name}")
        with open(f"{tmp_dir}/{name}/part-m-00000", "w") as fh:
            fh.write("\n".join(lines) + "\n")
    got = {r["bin"]: r["mean_reputation"]
           for r in activity.mean_reputation_per_bin_files(spark, f"{tmp_dir}/*/part-*").collect()}
    assert got == {"aboveAverage": 10.0, "belowAverage": 5.0}


def test_counts_taken_while_writing_equal_those_of_the_folders(spark, tmp_dir):
    rows = spark.range(100).selectExpr("id", "CASE WHEN id % 10 < 3 THEN 'a' WHEN id % 10 < 9 THEN 'b' END AS bin")
    assert sinks.write_bins(rows, f"{tmp_dir}/known", "bin", bins=("a", "b", "never")) == {"a": 30, "b": 60}
    assert sinks.write_bins(rows, f"{tmp_dir}/found", "bin") == {"a": 30, "b": 60, "None": 10}
    assert spark.read.parquet(f"{tmp_dir}/known").count() == 100
