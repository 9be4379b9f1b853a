"""Who answers well: the best accounts of each tag, and authority among those who answer each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumops.functions.text import tag_names
from forumops.operators.snapshot import drop_copies
from forumops.runtime import materialize
from forumops.sources.tables import read_table


def _answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """(asker, Tags, user_id, Score) of each answer with a known owner and question."""
    posts = read_table(spark, data_dir, "posts")
    questions = drop_copies(posts.where("PostTypeId = 1").select(F.col("Id").alias("question"), F.col("OwnerUserId").alias("asker"), "Tags"))
    answers = drop_copies(posts.where("PostTypeId = 2 AND OwnerUserId IS NOT NULL").select("Id", "ParentId", F.col("OwnerUserId").alias("user_id"), "Score"))
    return answers.join(questions, F.col("ParentId") == F.col("question")).select("asker", "Tags", "user_id", "Score")


def tag_top_answerers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each tag, the ``k`` accounts whose answers to its questions earned the highest total
    score; ties go to the smaller account id."""
    tagged = _answers(spark, data_dir).withColumn("tag", F.explode(F.array_distinct(tag_names("Tags"))))
    totals = tagged.groupBy("tag", "user_id").agg(F.coalesce(F.sum("Score"), F.lit(0).cast("long")).alias("total_score"), F.count(F.lit(1)).alias("n_answers"))
    best = Window.partitionBy("tag").orderBy(F.desc("total_score"), "user_id")
    return totals.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("tag", "rank", "user_id", "total_score", "n_answers")


def answerer_authority(spark: SparkSession, data_dir: str, damping: float = 0.85, change: float = 1e-5) -> DataFrame:
    """Accounts ranked by authority: being the answerer of trusted answerers counts for more.

    Every answer links its question's owner to its own. An account passes ``damping`` of its
    authority on in equal parts over its outgoing links; those without any pass it on to all.
    Steps are repeated until no account changes by more than the share ``change``. All parallel
    links of two accounts are one row with their number, and each step starts from stored results.
    """
    links = _answers(spark, data_dir).where("asker <> user_id").groupBy("asker", "user_id").agg(F.count(F.lit(1)).alias("n"))
    links = materialize(links)
    ends = links.select(F.col("asker").alias("id"), F.col("n").alias("n_out"), F.lit(0).cast("long").alias("n_in")).unionByName(
        links.select(F.col("user_id").alias("id"), F.lit(0).cast("long").alias("n_out"), F.col("n").alias("n_in")))
    accounts = materialize(ends.groupBy("id").agg(F.sum("n_out").alias("n_out"), F.sum("n_in").alias("n_in")))
    count = accounts.count()
    ranked, moved = accounts.withColumn("authority", F.lit(1.0 / max(count, 1))), 1.0
    while count and moved > change:
        idle = ranked.where("n_out = 0").agg(F.sum("authority")).first()[0] or 0.0
        passed = links.join(ranked.select(F.col("id").alias("asker"), F.try_divide("authority", "n_out").alias("part")), "asker").groupBy(
            F.col("user_id").alias("id")).agg(F.sum(F.col("part") * F.col("n")).alias("got"))
        now = (1 - damping) / count + damping * (F.coalesce("got", F.lit(0.0)) + idle / count)
        ranked = materialize(ranked.join(passed, "id", "left").select("id", "n_out", "n_in", now.alias("authority"), F.col("authority").alias("before")))
        moved = ranked.agg(F.max(F.abs(F.col("authority") / F.col("before") - 1))).first()[0]
    return ranked.select(F.col("id").alias("user_id"), F.col("n_in").alias("n_answers"), "authority")
