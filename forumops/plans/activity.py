"""Owner activity: bins by post count against the mean, bins by reputation threshold,
binned-user report lines and one-row-per-account engagement summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumops.functions.times import epoch_ntz
from forumops.operators import aggregates
from forumops.operators.snapshot import current_users, drop_copies
from forumops.sources import kv_text, sinks
from forumops.sources.tables import read_table

ABOVE, BELOW = "aboveAverage", "belowAverage"
ABOVE_REP, BELOW_REP = "aboveAverageReputation", "belowAverageReputation"


def _owner_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = read_table(spark, data_dir, "posts").select("OwnerUserId")
    return aggregates.count_by_key(posts, "OwnerUserId", "num_posts").withColumnRenamed("OwnerUserId", "user_id")


def _reputations(spark: SparkSession, data_dir: str) -> DataFrame:
    users = current_users(read_table(spark, data_dir, "users").select("Id", "Reputation", "LastAccessDate"))
    return users.select(F.col("Id").alias("_uid"), F.col("Reputation").alias("reputation"))


def user_activity_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, reputation, num_posts, bin): 'aboveAverage' when num_posts ≥ the mean posts
    per owner, else 'belowAverage'; owners unknown to users stay with a NULL reputation.

    The mean is one scalar subquery, computed once. The comparison is exact: a whole-number
    count can equal the mean only when the mean is a whole number, which the division of two
    counts represents exactly.
    """
    counts = _owner_counts(spark, data_dir)
    mean = counts.agg(F.sum("num_posts") / F.count(F.lit(1))).scalar()
    binned = counts.withColumn("bin", F.when(F.col("num_posts") >= mean, F.lit(ABOVE)).otherwise(F.lit(BELOW)))
    reps = _reputations(spark, data_dir)
    joined = binned.join(reps, binned["user_id"] == reps["_uid"], "left")
    return joined.select("user_id", "reputation", "num_posts", "bin")


def binned_user_lines(binned: DataFrame) -> DataFrame:
    """``id TAB reputation:N TAB numOfPosts:M`` lines with a ``bin`` column; N is 'null' when unknown."""
    return binned.select("bin", F.concat(
        F.col("user_id").cast("string"), F.lit("\treputation:"),
        F.coalesce(F.col("reputation").cast("string"), F.lit("null")),
        F.lit("\tnumOfPosts:"), F.col("num_posts").cast("string")).alias("value"))


def run_user_activity_bins(spark: SparkSession, data_dir: str, out_path: str) -> dict[str, int]:
    """Write one folder of report lines per bin and return each bin's line count."""
    return sinks.write_bins(binned_user_lines(user_activity_bins(spark, data_dir)), out_path, "bin", fmt="text", bins=(ABOVE, BELOW))


def activity_cohort_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean known reputation of each activity bin, in one plan from posts and users."""
    binned = user_activity_bins(spark, data_dir)
    return aggregates.average_per_bin(binned, "bin", "reputation", "mean_reputation")


def run_activity_cohort_reputation(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the binned users (``binned/``) and then one ``bin TAB mean`` line per bin (``means/``).

    The means are computed from the written binned lines, as a downstream job would.
    """
    run_user_activity_bins(spark, data_dir, f"{out_path}/binned")
    lines = spark.read.text(f"{out_path}/binned").withColumnRenamed("value", "line")
    parsed = parse_binned_users(lines)
    means = aggregates.average_per_bin(parsed, "bin", "reputation", "mean_reputation")
    sinks.write_kv_text(means, f"{out_path}/means", F.col("bin"), F.col("mean_reputation"))


def reputation_threshold_bins(spark: SparkSession, data_dir: str, threshold: int = 5000) -> DataFrame:
    """(user_id, reputation, num_posts, bin) for owners with a known reputation, binned by
    ``reputation < threshold``; owners unknown to users are dropped."""
    counts = _owner_counts(spark, data_dir)
    reps = _reputations(spark, data_dir).filter(F.col("reputation").isNotNull())
    joined = counts.join(reps, counts["user_id"] == reps["_uid"])
    return joined.select("user_id", "reputation", "num_posts",
                         F.when(F.col("reputation") < threshold, F.lit(BELOW_REP)).otherwise(F.lit(ABOVE_REP)).alias("bin"))


def run_reputation_threshold_bins(spark: SparkSession, data_dir: str, out_path: str,
                                  threshold: int = 5000) -> dict[str, int]:
    """Write one folder of report lines per bin."""
    return sinks.write_bins(binned_user_lines(reputation_threshold_bins(spark, data_dir, threshold)),
                            out_path, "bin", fmt="text", bins=(ABOVE_REP, BELOW_REP))


def parse_binned_users(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """(user_id, reputation, num_posts, bin) from binned report lines with a ``bin`` column."""
    parsed = kv_text.read_kv_text(lines, {"reputation": "reputation:int", "num_posts": "numOfPosts:bigint"},
                                  line_col=line_col, key_name="user_id")
    return parsed.select("user_id", "reputation", "num_posts", "bin")


def read_binned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows from the ``bin_lines`` table."""
    return parse_binned_users(read_table(spark, data_dir, "bin_lines"))


def mean_reputation_per_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean known reputation per bin of a binned-user report."""
    return aggregates.average_per_bin(read_binned_users(spark, data_dir), "bin", "reputation", "mean_reputation")


def user_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per account: current snapshot, distinct posts by kind and comment activity.

    Posts and comments are first made distinct by Id (a shuffle on the unique id, free of
    skew); the per-owner counts then combine partially, so a very active account costs one
    partial row per task.
    """
    users = current_users(read_table(spark, data_dir, "users")).select("Id", "DisplayName", "Reputation")
    posts = drop_copies(read_table(spark, data_dir, "posts").select("Id", "OwnerUserId", "PostTypeId"))
    pc = posts.filter(F.col("OwnerUserId").isNotNull()).groupBy(F.col("OwnerUserId").alias("_pid")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("PostTypeId") == 1).alias("n_questions"),
        F.count_if(F.col("PostTypeId") == 2).alias("n_answers"))
    comments = drop_copies(read_table(spark, data_dir, "comments").select("Id", "UserId", "CreationDate"))
    cc = comments.filter(F.col("UserId").isNotNull()).groupBy(F.col("UserId").alias("_cid")).agg(
        F.count(F.lit(1)).alias("n_comments"), F.min("CreationDate").alias("first_comment"),
        F.max("CreationDate").alias("last_comment"))
    out = users.join(pc, users["Id"] == pc["_pid"], "left").join(cc, users["Id"] == cc["_cid"], "left")
    zero = F.lit(0).cast("long")
    return out.select("Id", "DisplayName", "Reputation",
                      *[F.coalesce(F.col(c), zero).alias(c) for c in ("n_posts", "n_questions", "n_answers", "n_comments")],
                      "first_comment", "last_comment")


def access_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current accounts whose LastAccessDate is earlier than their own latest post or comment,
    a sign of a stale re-export. ``last_activity`` is the latest CreationDate over the posts
    they own and the comments they wrote."""
    users = current_users(read_table(spark, data_dir, "users")).select("Id", "LastAccessDate")
    posts = read_table(spark, data_dir, "posts").select(F.col("OwnerUserId").alias("_u"), "CreationDate")
    comments = read_table(spark, data_dir, "comments").select(F.col("UserId").alias("_u"), "CreationDate")
    latest = posts.unionByName(comments).filter(F.col("_u").isNotNull()).groupBy("_u").agg(
        F.max("CreationDate").alias("last_activity"))
    j = users.join(latest, users["Id"] == latest["_u"])
    return j.filter(F.col("LastAccessDate") < F.col("last_activity")).select("Id", "LastAccessDate", "last_activity")


def mean_reputation_per_bin_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Mean known reputation per bin of binned report files laid out one folder per bin."""
    lines = kv_text.read_lines_with_folder(spark, paths, folder_col="bin")
    return aggregates.average_per_bin(parse_binned_users(lines), "bin", "reputation", "mean_reputation")


def monthly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many accounts of each cohort are active again in each later month.

    An account is active in a month with a post or comment of its own; its cohort is its first
    such month. Every month up to the last active one has a row, with ``n_active`` 0 where
    nobody of the cohort came back. An account costs one row of its distinct months, however
    much it wrote.
    """
    posts = read_table(spark, data_dir, "posts").select(F.col("OwnerUserId").alias("user"), "CreationDate")
    comments = read_table(spark, data_dir, "comments").select(F.col("UserId").alias("user"), "CreationDate")
    month = F.year("CreationDate") * 12 + F.month("CreationDate") - 1
    accounts = posts.unionByName(comments).dropna().groupBy("user").agg(F.collect_set(month).alias("months"))
    active = accounts.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    counts = active.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("n"))
    cohorts = counts.groupBy("cohort").agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("active"))
    last = counts.agg(F.max("month")).scalar()
    rows = cohorts.select("cohort", "active", F.explode(F.sequence(F.col("cohort"), last)).alias("month"))
    size = F.element_at("active", F.col("cohort"))
    n_active = F.coalesce(F.try_element_at("active", F.col("month")), F.lit(0).cast("long"))
    return rows.select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_later"), size.alias("cohort_size"), n_active.alias("n_active"),
        (n_active / size).alias("retention"))


def user_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Each account's posts and comments grouped into visits: a pause longer than the gap ends one.

    Actions are first summed up by account and time slot of one gap's length. Actions in one slot
    always share a session, so what is sorted per account is bounded by time, not by how much the
    account wrote.
    """
    def actions(table: str, user: str, is_post: bool) -> DataFrame:
        rows = drop_copies(read_table(spark, data_dir, table).select("Id", F.col(user).alias("user_id"), F.col("CreationDate").alias("at")))
        return rows.dropna().select("user_id", "at", F.lit(is_post).alias("is_post"))

    every = actions("posts", "OwnerUserId", True).unionByName(actions("comments", "UserId", False)).unionByName(
        actions("comment_feed", "UserId", False))
    micros = F.timestamp_diff("MICROSECOND", epoch_ntz(), F.col("at"))
    length = F.lit(gap_seconds * 1_000_000).cast("long")
    slots = every.groupBy("user_id", (micros - F.pmod(micros, length)).alias("slot")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"),
        F.count_if("is_post").alias("posts"), F.count_if(~F.col("is_post")).alias("comments"))
    in_time = Window.partitionBy("user_id").orderBy("slot")
    pause = F.timestamp_diff("MICROSECOND", F.lag("last").over(in_time), F.col("first"))
    numbered = slots.withColumn("starts", F.coalesce(pause > length, F.lit(False)).cast("int")).withColumn(
        "session", F.sum("starts").over(in_time))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        F.sum("posts").alias("n_posts"), F.sum("comments").alias("n_comments")).drop("session")
