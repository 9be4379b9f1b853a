"""Alerts for questions left without an answer, kept over the stream of posts.

The stream keeps one small state per question: its own fields and the date of its earliest
answer, whichever of them came first. The newest date of all posts is kept beside them and serves as the
clock. An alert stands when the clock has passed a question's due time and no answer is dated before it.
So an answer that arrives late, before its question or after the alert, withdraws the alert, and
the order of arrival never matters. Nothing is dropped for being late, hence no watermark.
Repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forumops.sources.tables import POSTS, flat_schema
from forumops.streaming import changelog

#: The row without an Id is the clock; a row without CreationDate is a question yet to arrive.
STATE = flat_schema("Id bigint, CreationDate timestamp_ntz, OwnerUserId bigint, Title string, first_answer timestamp_ntz, newest timestamp_ntz")


def question_state(posts: DataFrame) -> DataFrame:
    """Per question its fields and earliest answer date, and one row with the newest date of all posts."""
    is_question, question = F.col("PostTypeId") == 1, F.struct("CreationDate", "OwnerUserId", "Title")
    about = F.struct(F.when(is_question, F.col("Id")).when(F.col("PostTypeId") == 2, F.col("ParentId")).alias("Id"),
                     F.when(is_question, question).alias("question"),
                     F.when(F.col("PostTypeId") == 2, F.col("CreationDate")).alias("answer"),
                     F.lit(None).cast("timestamp_ntz").alias("newest"))
    clock = F.struct(F.lit(None).cast("long").alias("Id"), F.when(F.lit(False), question).alias("question"),
                     F.lit(None).cast("timestamp_ntz").alias("answer"), F.col("CreationDate").alias("newest"))
    rows = posts.select(F.inline(F.array(about, clock))).where("Id IS NOT NULL OR newest IS NOT NULL")
    return rows.groupBy("Id").agg(F.max("question").alias("q"), F.min("answer").alias("first_answer"), F.max("newest").alias("newest")).select(
        "Id", "q.CreationDate", "q.OwnerUserId", "q.Title", "first_answer", "newest")


def run_question_alerts(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int = 1,
                        available_now: bool = True) -> StreamingQuery:
    """Keep the state of all questions in ``table`` while posts arrive as parquet files in ``source``.

    State and progress live in ``checkpoint``; a restart after a stop gives the same result.
    """
    posts = spark.readStream.schema(POSTS).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    writer = question_state(posts).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        changelog.changelog_writer(table))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_question_alerts(spark: SparkSession, table: str, wait_hours: int = 24) -> DataFrame:
    """(Id, CreationDate, OwnerUserId, Title, due_time): the questions that stand unanswered now.

    ``due_time`` is ``wait_hours`` after the question. It is read from the state, so different waits can
    be asked of one stream.
    """
    state = changelog.read_current(spark, table, ["Id"], STATE)
    clock = state.where("Id IS NULL").agg(F.max("newest")).scalar()
    due = state.where("Id IS NOT NULL AND CreationDate IS NOT NULL").withColumn(
        "due_time", F.timestamp_add("HOUR", F.lit(wait_hours), F.col("CreationDate")))
    return due.where((F.col("due_time") <= clock) & F.coalesce(F.col("first_answer") >= F.col("due_time"), F.lit(True))).select(
        "Id", "CreationDate", "OwnerUserId", "Title", "due_time")


def compact_question_alerts(spark: SparkSession, table: str) -> int | None:
    """Fold the batches so far into one state per question, so that reading stays fast."""
    return changelog.compact_changelog(spark, table, ["Id"], STATE)
