"""Subsets by tag on rows made up for the test, and their way through the export files."""

from pyspark.sql import functions as F
from tables import ts, write_tables

from forumops.plans import subsets
from forumops.sources import export_files
from forumops.sources.tables import SCHEMAS


def test_subset_is_complete_and_stable(spark, tmp_dir):
    posts = [{"Id": 1, "PostTypeId": 1, "Tags": "<Hive><x>", "OwnerUserId": 5, "Body": "a <b>\n\"c\""}, {"Id": 2, "PostTypeId": 1, "Tags": "<beehive>", "OwnerUserId": 6},
             {"Id": 3, "PostTypeId": 2, "ParentId": 1, "LastEditorUserId": 7}, {"Id": 4, "PostTypeId": 2, "ParentId": 2, "OwnerUserId": 6},
             {"Id": 5, "PostTypeId": 4, "Tags": "<pig>"}, {"Id": 6, "PostTypeId": 1, "OwnerUserId": 6}, {"Id": 7, "PostTypeId": 2}]
    comments = [{"Id": 10, "PostId": 3, "UserId": 8}, {"Id": 11, "PostId": 2, "UserId": 6}, {"Id": 12, "PostId": 1, "UserId": 99, "Text": "& é"}, {"Id": 13, "PostId": 1}]
    users = [{"Id": i, "DisplayName": "old", "LastAccessDate": None} for i in (5, 6, 7, 8, 9)] + [{"Id": 8, "DisplayName": "new", "LastAccessDate": ts("2015-01-01")}]
    tables = {"posts": posts + posts[:3], "comments": comments + comments[:1], "users": users}
    folder = write_tables(spark, f"{tmp_dir}/all", **tables)
    found = subsets.export_tag_subset(spark, folder).collect()
    assert sorted((r.table_name, r.Id) for r in found) == [
        ("comments", 10), ("comments", 12), ("comments", 13), ("posts", 1), ("posts", 3), ("users", 5), ("users", 7), ("users", 8)]
    lines = {(r.table_name, r.Id): r.line for r in found}
    assert lines["users", 8] == '<row Id="8" DisplayName="new" LastAccessDate="2015-01-01T00:00:00.000" />'
    assert lines["posts", 1] == '<row Id="1" PostTypeId="1" Body="a &lt;b&gt;&#xA;&quot;c&quot;" OwnerUserId="5" Tags="&lt;Hive&gt;&lt;x&gt;" />'
    assert subsets.export_tag_subset(spark, folder, tags=[]).count() == 0


def test_written_subset_loads_again_and_stays_whole(spark, sf001, tmp_dir):
    subsets.run_export_tag_subset(spark, sf001, f"{tmp_dir}/files")
    export_files.load_export(spark, f"{tmp_dir}/files", f"{tmp_dir}/loaded", SCHEMAS)
    for name, schema in SCHEMAS.items():
        rows = spark.read.parquet(f"{tmp_dir}/loaded").where(f"table = '{name}'").select(schema.fieldNames())
        rows.write.parquet(f"{tmp_dir}/again/{name}.parquet")
    first, second = (subsets.export_tag_subset(spark, d) for d in (sf001, f"{tmp_dir}/again"))
    assert first.count() == second.count() > 100
    # The reader takes empty attributes as NULL.
    same = F.regexp_replace("line", ' \\w+=""', "").alias("line")
    assert first.select("table_name", "Id", same).exceptAll(second).count() == 0
