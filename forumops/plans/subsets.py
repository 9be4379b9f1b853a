"""Smaller exports cut from a large one, complete in themselves."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumops.functions.text import tag_names
from forumops.functions.xml import row_element
from forumops.operators.snapshot import current_users, drop_copies
from forumops.runtime import materialize
from forumops.sources import sinks
from forumops.sources.tables import SCHEMAS, read_table

TAGS = ("hadoop", "pig", "hive", "hbase")


def tag_subset(spark: SparkSession, data_dir: str, tags: Sequence[str] = TAGS) -> dict[str, DataFrame]:
    """The users, posts and comments around questions with at least one of ``tags`` (in any case).

    Kept are these questions, their answers, all comments on both, and every known account that owns,
    edited last or commented. Repeated rows are kept once, accounts in their latest state. Cutting the
    subset again by the same tags keeps all of it.
    """
    users, posts, comments = (read_table(spark, data_dir, t).select(SCHEMAS[t].fieldNames()) for t in ("users", "posts", "comments"))
    people = ["OwnerUserId", "LastEditorUserId"]
    wanted = F.arrays_overlap(tag_names("Tags"), F.array(*[F.lit(t.lower()) for t in tags]).cast("array<string>"))
    questions = posts.where((F.col("PostTypeId") == 1) & wanted).select("Id", *people)
    answers = posts.where("PostTypeId = 2").join(questions.select(F.col("Id").alias("ParentId")), "ParentId", "left_semi").select("Id", *people)
    # Narrow rows that the three tables are cut by.
    kept = materialize(questions.unionByName(answers).distinct())
    posts = drop_copies(posts.join(kept, "Id", "left_semi"), "Id")
    comments = comments.join(kept.select(F.col("Id").alias("PostId")), "PostId", "left_semi").select(comments.columns)
    involved = [kept.select(F.col(c).alias("Id")) for c in people] + [comments.select(F.col("UserId").alias("Id"))]
    users = current_users(users.join(reduce(DataFrame.unionByName, involved).distinct(), "Id", "left_semi"))
    return {"users": users, "posts": posts, "comments": drop_copies(comments, "Id")}


def export_tag_subset(spark: SparkSession, data_dir: str, tags: Sequence[str] = TAGS) -> DataFrame:
    """(table_name, Id, line): every record of the subset as an XML row element."""
    tables = tag_subset(spark, data_dir, tags)
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("table_name"), "Id", row_element(SCHEMAS[name]).alias("line")) for name, rows in tables.items()])


def run_export_tag_subset(spark: SparkSession, data_dir: str, out_path: str, tags: Sequence[str] = TAGS) -> None:
    """Write the subset as XML export files to ``users/``, ``posts/`` and ``comments/``, which
    ``ingest_export_files`` loads again."""
    for name, rows in tag_subset(spark, data_dir, tags).items():
        sinks.write_xml_rows(rows, f"{out_path}/{name}")
