"""How long questions wait for an answer, with those still open taken into account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumops.functions.text import tag_names
from forumops.operators.snapshot import drop_copies
from forumops.sources.tables import read_table

MINUTE, DAY = 60_000, 86_400_000


def question_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """(Id, Tags, wait, answered): each question's wait in milliseconds until its first answer, or for an
    open one until the latest post of the table. Answers dated before their question count as no wait."""
    posts = read_table(spark, data_dir, "posts")
    questions = drop_copies(posts.where("PostTypeId = 1").select("Id", "CreationDate", "Tags"))
    first = posts.where("PostTypeId = 2 AND ParentId IS NOT NULL").groupBy("ParentId").agg(F.min("CreationDate").alias("first"))
    end = posts.agg(F.max("CreationDate").alias("end"))
    waited = F.timestamp_diff("MILLISECOND", F.col("CreationDate"), F.coalesce("first", "end"))
    return questions.join(first, F.col("Id") == F.col("ParentId"), "left").crossJoin(F.broadcast(end)).select(
        "Id", "Tags", F.greatest(waited, F.lit(0)).alias("wait"), F.col("first").isNotNull().alias("answered"))


def still_waiting(waits: DataFrame, group: str) -> DataFrame:
    """(group, minute, wait, n, n_answered, log_open): for each distinct wait of a group, how many ended so
    and the logarithm of the share that stayed open (Kaplan-Meier's factor) among all that waited as long.

    Running counts are taken over minutes first and then inside each minute, so a group with very many
    rows is never sorted by one task: a minute has at most 60,000 distinct waits.
    """
    each = waits.groupBy(group, "wait").agg(F.count(F.lit(1)).alias("n"), F.count_if("answered").alias("n_answered"))
    each = each.withColumn("minute", F.floor(F.col("wait") / MINUTE))
    later = Window.partitionBy(group).orderBy(F.desc("minute")).rowsBetween(Window.unboundedPreceding, -1)
    minutes = each.groupBy(group, "minute").agg(F.sum("n").alias("m")).select(
        group, "minute", F.coalesce(F.sum("m").over(later), F.lit(0)).alias("later"))
    inside = Window.partitionBy(group, "minute").orderBy(F.desc("wait"))
    waiting = F.col("later") + F.col("inside")
    factor = F.when(F.col("n_answered") == waiting, F.lit(float("-inf"))).otherwise(F.log1p(-F.col("n_answered") / waiting))
    return each.withColumn("inside", F.sum("n").over(inside)).join(minutes, [group, "minute"]).select(
        group, "minute", "wait", "n", "n_answered", factor.alias("log_open"))


def answer_wait_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each tag the share of questions answered within a day and a week, and the median wait in seconds.

    Leaving out open questions would make waits look short. They count as waiting for as long as they have
    been open (the Kaplan-Meier estimate). The median is NULL where over half may still be open.
    """
    tagged = question_waits(spark, data_dir).select(F.explode(F.array_distinct(tag_names("Tags"))).alias("tag"), "wait", "answered")
    waits = still_waiting(tagged, "tag")

    def answered_within(limit: int):
        return 1 - F.exp(F.coalesce(F.sum(F.when(F.col("wait") <= limit, F.col("log_open"))), F.lit(0.0)))

    totals = waits.groupBy("tag").agg(F.sum("n").alias("n_questions"), F.sum("n_answered").alias("n_answered"),
                                      answered_within(DAY).alias("answered_in_day"), answered_within(7 * DAY).alias("answered_in_week"))
    # The median lies in the first minute at whose end half are answered.
    half = F.log(F.lit(0.5 + 1e-9))
    so_far = Window.partitionBy("tag").orderBy("minute")
    minutes = waits.groupBy("tag", "minute").agg(F.sum("log_open").alias("own")).select(
        "tag", "minute", F.sum("own").over(so_far).alias("log_end"),
        F.coalesce(F.sum("own").over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("log_start"))
    reached = minutes.where(F.col("log_end") <= half + 1e-12).groupBy("tag").agg(F.min("minute").alias("minute"), F.max("log_start").alias("log_start"))
    inside = waits.join(reached, ["tag", "minute"]).withColumn("log_now", F.col("log_start") + F.sum("log_open").over(so_far.orderBy("wait")))
    medians = inside.where(F.col("log_now") <= half + 1e-12).groupBy("tag").agg((F.min("wait") / 1000).alias("median_wait_seconds"))
    return totals.join(medians, "tag", "left")
