"""Streaming jobs over comments arriving as parquet files, in file order.

Each distinct comment Id counts once however often its row repeats, so every job keeps the
Ids it has counted beside its result and skips them when they come again; late rows (older
than rows already seen) are never dropped. The Ids are stored as a table and not in a state
store, which would hold every one of them in memory. Results are kept as changelogs (see
:mod:`forumops.streaming.changelog`) of what each micro-batch adds, and each job has a
``read_*`` function for its current result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from forumops.functions.keys import user_key
from forumops.functions.times import hour_start
from forumops.sources.tables import COMMENTS
from forumops.streaming import changelog
from forumops.sources.tables import flat_schema

ACTIVITY = flat_schema("user_key string, first_date timestamp_ntz, last_date timestamp_ntz, n_comments bigint")
POST_ACTIVITY = flat_schema("PostId bigint, n_comments bigint, last_comment timestamp_ntz")
HOURLY = flat_schema("window_start timestamp_ntz, n_comments bigint, n_users bigint")


def comment_stream(spark: SparkSession, source: str, files_per_batch: int = 1,
                   schema: T.StructType = COMMENTS, glob: str | None = None) -> DataFrame:
    """Comments as a stream of parquet files under ``source``, oldest file first."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(source)


def _start(comments: DataFrame, table: str, checkpoint: str, additions: Callable[[DataFrame, str, int], DataFrame],
           available_now: bool = True) -> StreamingQuery:
    """Append to ``table`` what each micro-batch adds to its keys."""
    def write(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(additions(batch, table.rstrip("/"), batch_id), table, batch_id)

    writer = comments.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def merge_activity(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_key").agg(F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
                                        F.sum("n_comments").alias("n_comments"))


def merge_post_activity(rows: DataFrame) -> DataFrame:
    return rows.groupBy("PostId").agg(F.sum("n_comments").alias("n_comments"), F.max("last_comment").alias("last_comment"))


def merge_hourly(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start").agg(F.sum("n_comments").alias("n_comments"), F.sum("n_users").alias("n_users"))


def comment_activity(batch: DataFrame, table: str, batch_id: int) -> DataFrame:
    """First and last comment time and comments per user key, over the Ids new in this batch."""
    comments = batch.select("Id", "CreationDate", user_key().alias("user_key"))
    new = changelog.write_unseen(comments, ["Id"], f"{table}/_ids", batch_id)
    return merge_activity(new.where("user_key IS NOT NULL").select(
        "user_key", F.col("CreationDate").alias("first_date"), F.col("CreationDate").alias("last_date"), _count(1).alias("n_comments")))


def post_activity(batch: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Comments and latest comment time per PostId, over the Ids new in this batch."""
    new = changelog.write_unseen(batch.select("Id", "PostId", "CreationDate"), ["Id"], f"{table}/_ids", batch_id)
    return merge_post_activity(new.select("PostId", _count(1).alias("n_comments"), F.col("CreationDate").alias("last_comment")))


def hourly_counts(batch: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Comments and user keys per one-hour window of comment time, over those new in this batch."""
    comments = batch.where("CreationDate IS NOT NULL").select("Id", hour_start("CreationDate").alias("window_start"),
                                                              user_key().alias("user_key"))
    ids = changelog.write_unseen(comments.select("Id", "window_start"), ["Id"], f"{table}/_ids", batch_id)
    users = changelog.write_unseen(comments.where("user_key IS NOT NULL").select("window_start", "user_key"),
                                   ["window_start", "user_key"], f"{table}/_users", batch_id)
    return merge_hourly(ids.select("window_start", _count(1).alias("n_comments"), _count(0).alias("n_users")).unionByName(
        users.select("window_start", _count(0).alias("n_comments"), _count(1).alias("n_users"))))


def _count(n: int) -> Column:
    return F.lit(n).cast("long")


def run_comment_activity(spark: SparkSession, source: str, table: str, checkpoint: str,
                         available_now: bool = True, glob: str | None = None, files_per_batch: int = 1) -> StreamingQuery:
    return _start(comment_stream(spark, source, files_per_batch, glob=glob), table, checkpoint, comment_activity, available_now)


def run_post_activity(spark: SparkSession, source: str, table: str, checkpoint: str,
                      available_now: bool = True, glob: str | None = None, files_per_batch: int = 1) -> StreamingQuery:
    return _start(comment_stream(spark, source, files_per_batch, glob=glob), table, checkpoint, post_activity, available_now)


def run_hourly_counts(spark: SparkSession, source: str, table: str, checkpoint: str,
                      available_now: bool = True, glob: str | None = None, files_per_batch: int = 1) -> StreamingQuery:
    return _start(comment_stream(spark, source, files_per_batch, glob=glob), table, checkpoint, hourly_counts, available_now)


def read_comment_activity(spark: SparkSession, table: str) -> DataFrame:
    return changelog.read_current(spark, table, merge_activity, ACTIVITY)


def read_post_activity(spark: SparkSession, table: str) -> DataFrame:
    return changelog.read_current(spark, table, merge_post_activity, POST_ACTIVITY)


def read_hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    return changelog.read_current(spark, table, merge_hourly, HOURLY)


def compact_comment_activity(spark: SparkSession, table: str) -> int | None:
    return changelog.compact_changelog(spark, table, merge_activity, ACTIVITY)


def compact_post_activity(spark: SparkSession, table: str) -> int | None:
    return changelog.compact_changelog(spark, table, merge_post_activity, POST_ACTIVITY)


def compact_hourly_counts(spark: SparkSession, table: str) -> int | None:
    return changelog.compact_changelog(spark, table, merge_hourly, HOURLY)
