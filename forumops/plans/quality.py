"""Consistency checks between tables: stored counters against actual rows, dangling
references, and the busiest posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumops.operators import layout
from forumops.operators.snapshot import drop_copies
from forumops.sources.tables import read_table


def _distinct_children(df: DataFrame, parent: str, child_id: str, name: str) -> DataFrame:
    """Distinct child ids per parent key. Made distinct on (parent, id) first, which spreads a
    busy parent over many tasks, then counted with partial aggregation."""
    return df.filter(F.col(parent).isNotNull()).select(parent, child_id).distinct().groupBy(
        F.col(parent).alias("_p")).agg(F.count(F.lit(1)).alias(name))


def post_comment_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose CommentCount (NULL as 0) differs from their distinct comments."""
    posts = drop_copies(read_table(spark, data_dir, "posts").select("Id", "CommentCount"))
    actual = _distinct_children(read_table(spark, data_dir, "comments"), "PostId", "Id", "actual")
    j = posts.join(actual, posts["Id"] == actual["_p"], "left")
    out = j.select("Id", F.coalesce(F.col("CommentCount"), F.lit(0)).alias("stored"),
                   F.coalesce(F.col("actual"), F.lit(0).cast("long")).alias("actual"))
    return out.filter(F.col("stored").cast("long") != F.col("actual"))


def question_answer_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions whose AnswerCount (NULL as 0) differs from their distinct answers."""
    posts = read_table(spark, data_dir, "posts").select("Id", "PostTypeId", "ParentId", "AnswerCount")
    questions = drop_copies(posts.filter(F.col("PostTypeId") == 1))
    actual = _distinct_children(posts.filter(F.col("PostTypeId") == 2), "ParentId", "Id", "actual")
    j = questions.join(actual, questions["Id"] == actual["_p"], "left")
    out = j.select("Id", F.coalesce(F.col("AnswerCount"), F.lit(0)).alias("stored"),
                   F.coalesce(F.col("actual"), F.lit(0).cast("long")).alias("actual"))
    return out.filter(F.col("stored").cast("long") != F.col("actual"))


def orphan_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment rows whose PostId names no post."""
    comments = read_table(spark, data_dir, "comments")
    ids = read_table(spark, data_dir, "posts").select(F.col("Id").alias("_pid"))
    return comments.join(ids, comments["PostId"] == ids["_pid"], "left_anti")


def orphan_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer rows whose ParentId is NULL or names no post."""
    posts = read_table(spark, data_dir, "posts")
    ids = posts.select(F.col("Id").alias("_pid"))
    answers = posts.filter(F.col("PostTypeId") == 2)
    return answers.join(ids, answers["ParentId"] == ids["_pid"], "left_anti")


def top_ten_commented_posts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k PostIds with most distinct comments (ties by smaller PostId) and their PostTypeId."""
    counts = _distinct_children(read_table(spark, data_dir, "comments"), "PostId", "Id", "n_comments")
    counts = counts.withColumnRenamed("_p", "PostId")
    top = layout.top_k(counts, [F.col("n_comments").desc(), F.col("PostId").asc()], k)
    posts = read_table(spark, data_dir, "posts").select(F.col("Id").alias("_pid"), F.col("PostTypeId"))
    kinds = posts.join(F.broadcast(top.select(F.col("PostId").alias("_t"))), F.col("_pid") == F.col("_t"),
                       "left_semi").groupBy("_pid").agg(F.first("PostTypeId").alias("PostType"))
    out = top.join(F.broadcast(kinds), top["PostId"] == kinds["_pid"], "left")
    return out.select("rank", "PostId", "n_comments", "PostType")


def accepted_answer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions whose AcceptedAnswerId names no answer of that question.

    ``problem`` is 'missing' when no post has that Id, and 'not an answer of this question'
    when the post exists but is not an answer (PostTypeId 2) whose ParentId is the question.
    """
    posts = drop_copies(read_table(spark, data_dir, "posts").select("Id", "PostTypeId", "ParentId", "AcceptedAnswerId"))
    questions = posts.filter((F.col("PostTypeId") == 1) & F.col("AcceptedAnswerId").isNotNull()).select(
        "Id", "AcceptedAnswerId")
    targets = posts.select(F.col("Id").alias("_aid"), F.col("PostTypeId").alias("_type"), F.col("ParentId").alias("_parent"))
    j = questions.join(targets, questions["AcceptedAnswerId"] == targets["_aid"], "left")
    problem = (F.when(F.col("_aid").isNull(), F.lit("missing"))
               .when(~F.coalesce((F.col("_type") == 2) & (F.col("_parent") == F.col("Id")), F.lit(False)),
                     F.lit("not an answer of this question")))
    return j.select("Id", "AcceptedAnswerId", problem.alias("problem")).filter(F.col("problem").isNotNull())
