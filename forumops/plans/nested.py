"""Nested documents: posts with their comments, question threads, thread documents read
from text, and XML exports of posts and threads (one element or document per line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumops.functions.xml import attributes, row_element
from forumops.operators import nesting
from forumops.operators.snapshot import drop_copies
from forumops.sources import sinks, threads
from forumops.sources.tables import COMMENTS, POSTS, read_table

COMMENT_COLUMNS = COMMENTS.fieldNames()
ANSWER_FIELDS = ["Id", "PostTypeId", "ParentId", "CreationDate", "Score", "Body", "OwnerUserId"]


def _posts(spark: SparkSession, data_dir: str, kind: int) -> DataFrame:
    return read_table(spark, data_dir, "posts").filter(F.col("PostTypeId") == kind)


def _comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_copies(read_table(spark, data_dir, "comments").filter(F.col("PostId").isNotNull()), "PostId")


def posts_with_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct post with its comments nested, ascending by comment Id."""
    return nesting.nest_children(drop_copies(read_table(spark, data_dir, "posts"), "Id"), _comments(spark, data_dir),
                                 "Id", "PostId", "comments", COMMENT_COLUMNS)


def run_posts_with_comments(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the nested rows as a parquet table."""
    posts_with_comments(spark, data_dir).write.parquet(out_path)


def question_answer_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question with its comments, its answers and the comments on those answers."""
    questions = drop_copies(_posts(spark, data_dir, 1), "Id")
    answers = drop_copies(_posts(spark, data_dir, 2).filter(F.col("ParentId").isNotNull()).select(*ANSWER_FIELDS), "ParentId")
    return nesting.nest_threads(questions, answers, _comments(spark, data_dir), ANSWER_FIELDS, COMMENT_COLUMNS)


def read_thread_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of questions with comments, answers and answer comments from ``thread_lines``."""
    parsed = threads.read_nested_xml(read_table(spark, data_dir, "thread_lines"))
    return parsed.filter("ok").drop("ok")


def thread_document_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and dropped line counts of ``thread_lines``, as one row."""
    parsed = threads.read_nested_xml(read_table(spark, data_dir, "thread_lines"))
    return parsed.agg(F.count_if("ok").alias("read"), F.count_if(~F.col("ok")).alias("dropped"))


def export_posts_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``<row ... />`` line per post row, non-NULL columns in table order."""
    posts = read_table(spark, data_dir, "posts")
    return posts.select(row_element(POSTS).alias("line"))


def run_export_posts_xml(spark: SparkSession, data_dir: str, out_path: str) -> None:
    sinks.write_lines(export_posts_xml(spark, data_dir).withColumnRenamed("line", "value"), out_path)


def _joined_children(df: DataFrame, parent: str, xml: str, name: str) -> DataFrame:
    """Concatenated child elements per parent, ascending by child Id."""
    return df.groupBy(F.col(parent).alias("_p")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("Id", xml))), lambda x: x[xml]), "").alias(name))


def export_threads_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested ``<post>`` document per question line: its comments, then its answers
    holding their own comments, all ascending by Id."""
    cxml = _comments(spark, data_dir).select("Id", "PostId", F.concat(F.lit("<comment"), attributes(COMMENTS), F.lit("/>")).alias("x"))
    per_post = _joined_children(cxml, "PostId", "x", "c")
    answers = drop_copies(_posts(spark, data_dir, 2).filter(F.col("ParentId").isNotNull()), "Id")
    a = answers.join(per_post, answers["Id"] == per_post["_p"], "left").select(
        "Id", "ParentId",
        F.concat(F.lit("<post"), attributes(POSTS), F.lit(">"), F.coalesce(F.col("c"), F.lit("")),
                 F.lit("</post>")).alias("x"))
    per_question = _joined_children(a, "ParentId", "x", "a")
    questions = drop_copies(_posts(spark, data_dir, 1), "Id")
    q = (questions.join(per_post, questions["Id"] == per_post["_p"], "left").drop("_p")
         .join(per_question, questions["Id"] == per_question["_p"], "left"))
    return q.select(F.concat(F.lit("<post"), attributes(POSTS), F.lit(">"), F.coalesce(F.col("c"), F.lit("")),
                             F.coalesce(F.col("a"), F.lit("")), F.lit("</post>")).alias("line"))


def run_export_threads_xml(spark: SparkSession, data_dir: str, out_path: str) -> None:
    sinks.write_lines(export_threads_xml(spark, data_dir).withColumnRenamed("line", "value"), out_path)
