"""Users joined to their comments in every join mode, with Bloom pruning, lookups and stored
bucketed copies. Output columns carry the prefixes ``user_`` and ``comment_``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumops import runtime
from forumops.functions.xml import attributes
from forumops.operators import bloom, joins
from forumops.operators.snapshot import current_users
from forumops.sources import sinks
from forumops.sources.tables import COMMENTS, USERS, read_table

HIGH_REPUTATION = 1500
BLOOM_BITS = 1_000_000
BLOOM_HASHES = 8


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "users"), read_table(spark, data_dir, "comments")


def users_comments(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    users, comments = _sides(spark, data_dir)
    return joins.equi_join(users, comments, "Id", "UserId", how, "user_", "comment_")


def users_comments_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (user row, comment row) with Id = UserId."""
    return users_comments(spark, data_dir, "inner")


def users_comments_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner pairs plus users without comments."""
    return users_comments(spark, data_dir, "left")


def users_comments_right_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner pairs plus comments whose user is unknown."""
    return users_comments(spark, data_dir, "right")


def users_comments_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner pairs plus the unmatched rows of both sides."""
    return users_comments(spark, data_dir, "full")


def users_comments_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the unmatched rows of both sides: users without comments, comments without users."""
    return users_comments(spark, data_dir, "full_anti")


def joined_record_lines(joined: DataFrame) -> DataFrame:
    """``<user record> TAB <comment record>`` lines; each record is a ``<row .../>`` element with
    the original column names, and a missing side is empty text."""
    user_rec = F.when(F.col("user_Id").isNotNull(), F.concat(F.lit("<row"), attributes(USERS, "user_"), F.lit(" />")))
    comment_rec = F.when(F.col("comment_Id").isNotNull(),
                         F.concat(F.lit("<row"), attributes(COMMENTS, "comment_"), F.lit(" />")))
    return joined.select(sinks.kv_line(user_rec, comment_rec).alias("value"))


def run_users_comments(spark: SparkSession, data_dir: str, out_path: str, how: str = "inner") -> None:
    """Write one text line per joined row: user record, tab, comment record."""
    sinks.write_lines(joined_record_lines(users_comments(spark, data_dir, how)), out_path)


def high_reputation_comment_join(spark: SparkSession, data_dir: str, min_reputation: int = HIGH_REPUTATION) -> DataFrame:
    """Users with Reputation ≥ 1500 paired with each of their comments (inner only).

    The user filter is pushed into the users scan; Spark itself adds a Bloom filter to the comment
    scan where that pays off.
    """
    users, comments = _sides(spark, data_dir)
    return joins.equi_join(users.filter(F.col("Reputation") >= min_reputation), comments, "Id", "UserId", "inner", "user_", "comment_")


def build_user_sketch(spark: SparkSession, data_dir: str, min_reputation: int = HIGH_REPUTATION,
                      bits: int = BLOOM_BITS, hashes: int = BLOOM_HASHES) -> DataFrame:
    """The Bloom filter of the distinct Ids of users with Reputation ≥ ``min_reputation``."""
    users = read_table(spark, data_dir, "users")
    ids = users.filter(F.col("Reputation") >= min_reputation).select("Id").distinct()
    return bloom.build_bloom(ids, "Id", bits, hashes)


def bloom_prefilter_comments(spark: SparkSession, data_dir: str, min_reputation: int = HIGH_REPUTATION,
                             bits: int = BLOOM_BITS, hashes: int = BLOOM_HASHES) -> DataFrame:
    """Comments whose UserId may belong to a high-reputation user, via a stored Bloom filter.

    The filter is written as a one-row table to the shared folder, then read back and
    broadcast to the comment scan.
    """
    path = runtime.fresh_dir(spark, "user-sketch")
    build_user_sketch(spark, data_dir, min_reputation, bits, hashes).write.parquet(path)
    stored = spark.read.parquet(path)
    comments = read_table(spark, data_dir, "comments")
    return bloom.bloom_filter_rows(comments, "UserId", stored, bits, hashes)


def _lookup(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    users, comments = _sides(spark, data_dir)
    return joins.lookup_join(comments, current_users(users), "UserId", "Id", how, "user_")


def comments_with_user_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each comment with a UserId plus its user's current record (NULLs when unknown)."""
    return _lookup(spark, data_dir, "left")


def comments_with_user_lookup_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each comment of a known user plus that user's current record."""
    return _lookup(spark, data_dir, "inner")


def bucketed_users_comments_merge_join(spark: SparkSession, data_dir: str, how: str = "inner",
                                       buckets: int | None = None) -> DataFrame:
    """Store users by Id and comments by UserId, bucketed alike and sorted, then join the copies."""
    users, comments = _sides(spark, data_dir)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return joins.stored_merge_join(spark, users, comments, "Id", "UserId", n, how, "user_", "comment_")
