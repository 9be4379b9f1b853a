"""Jobs over the comments table: per-user activity, key checks, time parts, text lengths,
daily counts, grep, sampling, anonymising and generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumops import runtime
from forumops.functions.keys import user_key
from forumops.functions.text import code_points
from forumops.functions.times import format_export_time
from forumops.operators import aggregates, filters, layout
from forumops.sources import generator, sinks
from forumops.sources.tables import read_table, read_with_position
from forumops.functions.xml import row_element


def _comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comments")


def _keyed(comments: DataFrame) -> DataFrame:
    return comments.withColumn("user_key", user_key()).filter(F.col("user_key").isNotNull())


def user_comment_first_last_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last comment time and comment count per user key (UserId, else name)."""
    c = _keyed(_comments(spark, data_dir).select("UserId", "UserDisplayName", "CreationDate"))
    return aggregates.min_max_count(c, "user_key", "CreationDate", ("first_date", "last_date", "n_comments"))


def activity_report_lines(activity: DataFrame) -> DataFrame:
    """``key TAB {firstDatePost=F, lastDatePost=L, count=N}`` lines."""
    return activity.select(F.concat(
        F.col("user_key"), F.lit("\t{firstDatePost="), format_export_time("first_date"),
        F.lit(", lastDatePost="), format_export_time("last_date"),
        F.lit(", count="), F.col("n_comments").cast("string"), F.lit("}"),
    ).alias("value"))


def run_user_comment_first_last_count(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write one CRLF-terminated report line per user key."""
    sinks.write_lines(activity_report_lines(user_comment_first_last_count(spark, data_dir)), out_path, "\r\n")


def top_ten_commenters(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k user keys with most comments (ties by ascending key), with first/last times."""
    act = user_comment_first_last_count(spark, data_dir)
    ranked = layout.top_k(act, [F.col("n_comments").desc(), F.col("user_key").asc()], k)
    return ranked.select("rank", "user_key", "n_comments", "first_date", "last_date")


def validate_comment_user_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment with its user key and a reason ('missing user') when it has none."""
    c = _comments(spark, data_dir).select("Id", "UserId", "UserDisplayName")
    return filters.require_key(c, user_key(), "user_key").select("Id", "user_key", "reason")


def run_validate_comment_user_keys(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write valid rows to ``valid/`` and rejected rows to ``rejected/``."""
    checked = validate_comment_user_keys(spark, data_dir)
    valid, rejected = filters.split_valid(checked)
    valid.write.parquet(f"{out_path}/valid")
    rejected.write.parquet(f"{out_path}/rejected")


def distinct_comment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct user keys of all comments."""
    return validate_comment_user_keys(spark, data_dir).filter(F.col("reason").isNull()).select("user_key").distinct()


def run_distinct_comment_users(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the distinct keys to ``distinct/`` and the rejected comments, with reason, to ``rejected/``."""
    checked = validate_comment_user_keys(spark, data_dir)
    valid, rejected = filters.split_valid(checked)
    valid.select("user_key").distinct().write.parquet(f"{out_path}/distinct")
    rejected.write.parquet(f"{out_path}/rejected")


def comment_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each timed comment with hour of day, year and calendar date of its time, as written."""
    c = _comments(spark, data_dir).select("Id", "CreationDate").filter(F.col("CreationDate").isNotNull())
    ts = F.col("CreationDate")
    return c.select("Id", "CreationDate", F.hour(ts).alias("hour"), F.year(ts).alias("year"),
                    F.to_date(ts).alias("day"))


def _lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _comments(spark, data_dir).select("Text", "CreationDate")
    c = c.filter(F.col("Text").isNotNull() & (F.col("Text") != "") & F.col("CreationDate").isNotNull())
    return c.select(F.hour("CreationDate").alias("hour"), code_points("Text").alias("length"))


def comment_length_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment count and mean text length (code points) per hour of day, over all dates."""
    return aggregates.average_by(_lengths(spark, data_dir), "hour", F.col("length"), ("n_comments", "mean_length"))


def run_comment_length_by_hour(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write ``hour TAB {count=N, averageLength=M}`` lines, CRLF-terminated."""
    r = comment_length_by_hour(spark, data_dir)
    lines = r.select(F.format_string("%d\t{count=%d, averageLength=%s}", "hour", "n_comments",
                                     F.col("mean_length").cast("string")).alias("value"))
    sinks.write_lines(lines, out_path, "\r\n")


def comment_length_median_stddev_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and sample standard deviation of text length per hour of day."""
    return aggregates.median_stddev_by(_lengths(spark, data_dir), "hour", F.col("length"),
                                       ("median_length", "stddev_length"))


def run_comment_length_median_stddev_by_hour(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write ``hour TAB {median=M, standardDeviation=S}`` lines, CRLF-terminated."""
    r = comment_length_median_stddev_by_hour(spark, data_dir)
    lines = r.select(F.format_string("%d\t{median=%s, standardDeviation=%s}", "hour",
                                     F.col("median_length").cast("string"),
                                     F.coalesce(F.col("stddev_length").cast("string"), F.lit("null"))).alias("value"))
    sinks.write_lines(lines, out_path, "\r\n")


def approx_comment_length_quantiles_by_hour(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of text length per hour (rank error ≤ n/accuracy)."""
    q = aggregates.approx_quantiles_by(_lengths(spark, data_dir), "hour", F.col("length"),
                                       {"p50": 0.5, "p90": 0.9, "p99": 0.99}, accuracy)
    return q.select("hour", *[F.col(c).cast("int").alias(c) for c in ("p50", "p90", "p99")])


def approx_distinct_commenters_per_post(spark: SparkSession, data_dir: str, rsd: float = 0.03) -> DataFrame:
    """HyperLogLog estimate of distinct commenting user keys per post."""
    c = _keyed(_comments(spark, data_dir).select("PostId", "UserId", "UserDisplayName"))
    return aggregates.approx_distinct_by(c, "PostId", F.col("user_key"), "distinct_users", rsd)


def daily_comment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct comments and distinct commenting user keys per calendar day."""
    c = _comments(spark, data_dir).select("Id", "CreationDate", "UserId", "UserDisplayName")
    c = c.filter(F.col("CreationDate").isNotNull())
    return c.groupBy(F.to_date("CreationDate").alias("day")).agg(
        F.count_distinct("Id").alias("n_comments"), F.count_distinct(user_key()).alias("n_users"))


# Default grep: comments written only in lower-case ASCII letters and single spaces.
DEFAULT_GREP_PATTERN = "[a-z]+(?: [a-z]+)*+"


def grep_comment_text(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_GREP_PATTERN) -> DataFrame:
    """Comments whose whole Text matches a Java regular expression."""
    return filters.grep(_comments(spark, data_dir), "Text", pattern)


def sample_comments(spark: SparkSession, data_dir: str, percent: float = 30, seed: int = 0) -> DataFrame:
    """Each comment row kept independently with probability percent/100, repeatably.

    The decision hashes the seed with the row's file and position, so repeated rows are
    decided separately and the sample does not depend on partitioning.
    """
    c = read_with_position(spark, data_dir, "comments")
    cols = [x for x in c.columns if x not in ("_file", "_row")]
    return filters.sample_rows(c, percent, seed, [F.col("_file"), F.col("_row")]).select(*cols)


def _shuffled_anonymous(comments: DataFrame, seed: int) -> DataFrame:
    columns = ["PostId", "Score", "Text", "CreationDate", "UserDisplayName"]
    return layout.shuffle_rows(filters.anonymize(comments).select(*columns, "_file", "_row"), seed, ("_file", "_row"))


def anonymize_comments(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Comments without Id and UserId, dates cut to the day, in a seeded random order."""
    return _shuffled_anonymous(read_with_position(spark, data_dir, "comments"), seed)


def run_anonymize_comments(spark: SparkSession, data_dir: str, out_path: str, seed: int = 0) -> None:
    """Write the shuffled rows; part files follow the seeded order."""
    anonymize_comments(spark, data_dir, seed).write.parquet(out_path)


def run_anonymize_and_distinct(spark: SparkSession, data_dir: str, out_path: str, seed: int = 0) -> str:
    """One read of comments → ``anonym/`` (seeded order) and ``distinct/`` (user keys).

    The projected input is materialised once in the shared folder, and both outputs are
    computed from that copy; each output applies its own rejection rule.
    """
    c = read_with_position(spark, data_dir, "comments")
    staged = f"{runtime.fresh_dir(spark, 'comments-read')}"
    c.write.parquet(staged)
    once = spark.read.parquet(staged)
    _shuffled_anonymous(once, seed).write.parquet(f"{out_path}/anonym")
    keys = filters.require_key(once.select("UserId", "UserDisplayName"), user_key(), "user_key")
    keys.filter(F.col("reason").isNull()).select("user_key").distinct().write.parquet(f"{out_path}/distinct")
    return out_path


def anonymize_and_distinct_comments(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Runs the two-output job into the shared folder and returns its ``distinct`` output."""
    out = runtime.fresh_dir(spark, "anonymize-distinct")
    run_anonymize_and_distinct(spark, data_dir, out, seed)
    return spark.read.parquet(f"{out}/distinct")


def generate_random_comments(spark: SparkSession, data_dir: str, partitions: int = 1,
                             rows_per_partition: int = 1000, seed: int = 0) -> DataFrame:
    """Random comments drawn from the prose in ``vocab_lines``; repeatable for a seed."""
    vocab = read_table(spark, data_dir, "vocab_lines")
    return generator.generate_comments(spark, vocab, partitions, rows_per_partition, seed)


def run_generate_random_comments(spark: SparkSession, data_dir: str, out_path: str, partitions: int = 1,
                                 rows_per_partition: int = 1000, seed: int = 0) -> None:
    """Write the generated comments as XML row lines."""
    rows = generate_random_comments(spark, data_dir, partitions, rows_per_partition, seed)
    sinks.write_lines(rows.select(row_element(rows.schema).alias("value")), out_path)


def comment_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each ``@name`` is mentioned in comment text, and in how many distinct comments.

    A mention is ``@`` followed by one or more ASCII letters, digits or underscores, at the
    start of the text or after a character that is none of those (so e-mail addresses do not
    count); names keep their case.
    """
    c = _comments(spark, data_dir).select("Id", "Text")
    m = c.select("Id", F.explode(F.regexp_extract_all(F.col("Text"), F.lit("(?:^|[^\\w])@(\\w+)"), 1)).alias("name"))
    return m.groupBy("name").agg(F.count(F.lit(1)).alias("n_mentions"), F.count_distinct("Id").alias("n_comments"))


def user_comment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user key: comment rows and the longest gap in seconds between consecutive comments
    in time order (repeated rows give zero gaps; NULL for a single comment).

    A very active account is not sorted in one task. Comments are first grouped by
    (user key, hour of comment time): gaps inside an hour come from a window over that hour's
    rows only. Each (user, hour) then becomes one summary row (first, last, count, longest
    inner gap), and a second window over a user's summary rows adds the gaps between
    consecutive hours. That second window holds at most one row per hour of the time span,
    however many comments the user wrote.
    """
    from pyspark.sql import Window

    from forumops.functions.times import hour_start

    c = _keyed(_comments(spark, data_dir).select("UserId", "UserDisplayName", "CreationDate")).filter(
        F.col("CreationDate").isNotNull()).select("user_key", "CreationDate", hour_start("CreationDate").alias("h"))
    inner = Window.partitionBy("user_key", "h").orderBy("CreationDate")
    gaps = c.withColumn("gap", F.timestamp_diff("MICROSECOND", F.lag("CreationDate").over(inner), F.col("CreationDate")))
    hours = gaps.groupBy("user_key", "h").agg(
        F.min("CreationDate").alias("first"), F.max("CreationDate").alias("last"),
        F.count(F.lit(1)).alias("n"), F.max("gap").alias("inner_gap"))
    across = Window.partitionBy("user_key").orderBy("h")
    joined = hours.withColumn("cross_gap", F.timestamp_diff("MICROSECOND", F.lag("last").over(across), F.col("first")))
    out = joined.groupBy("user_key").agg(
        F.sum("n").cast("long").alias("n_comments"),
        F.greatest(F.max("inner_gap"), F.max("cross_gap")).alias("_gap"))
    return out.select("user_key", "n_comments", (F.col("_gap") / F.lit(1_000_000.0)).alias("longest_gap_seconds"))
