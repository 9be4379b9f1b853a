"""Jobs over the users table: current snapshots, state counts, rankings and layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumops.functions.states import vocabulary_label
from forumops.operators import aggregates, layout
from forumops.operators.snapshot import current_users
from forumops.sources import sinks
from forumops.sources.tables import USERS, read_table

USER_COLUMNS = USERS.fieldNames()


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "users")


def users_current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per account Id: its latest snapshot (greatest LastAccessDate)."""
    return current_users(_users(spark, data_dir))


def run_users_current_snapshot(spark: SparkSession, data_dir: str, out_path: str, buckets: int = 8) -> None:
    """Write the snapshot as a parquet table laid out by Id (hash-partitioned, sorted)."""
    snap = users_current_snapshot(spark, data_dir)
    snap.repartition(buckets, "Id").sortWithinPartitions("Id").write.parquet(out_path)


def users_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per US state code found in Location, plus 'Unknown' and 'Null or Empty'."""
    u = _users(spark, data_dir).select("Location")
    return aggregates.count_by_label(u, vocabulary_label("Location"), "state", "n_users")


def counter_report_lines(counts: DataFrame, label: str = "state", n: str = "n_users") -> DataFrame:
    """``name - count`` lines."""
    return counts.select(F.concat(F.col(label), F.lit(" - "), F.col(n).cast("string")).alias("value"))


def run_users_per_state(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write one LF-terminated ``name - count`` line per label."""
    sinks.write_lines(counter_report_lines(users_per_state(spark, data_dir)), out_path, "\n")


def mean_reputation_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current users and their mean known reputation per state label."""
    u = current_users(_users(spark, data_dir))
    return u.groupBy(vocabulary_label("Location").alias("state")).agg(
        F.count(F.lit(1)).alias("n_users"), F.avg(F.col("Reputation").cast("double")).alias("mean_reputation"))


def top_ten_users_by_reputation(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k current users with highest Reputation (ties by smaller Id), whole records."""
    u = current_users(_users(spark, data_dir)).filter(F.col("Reputation").isNotNull())
    ranked = layout.top_k(u, [F.col("Reputation").desc(), F.col("Id").asc()], k)
    return ranked.select("rank", *USER_COLUMNS)


def top_ten_distinct_reputations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k highest distinct Reputation values, each with the current user of least Id."""
    u = current_users(_users(spark, data_dir)).filter(F.col("Reputation").isNotNull())
    return layout.distinct_top_k(u, "Reputation", "Id", k)


def users_sorted_by_last_access(spark: SparkSession, data_dir: str, partitions: int = 4) -> DataFrame:
    """Users with a LastAccessDate in global ascending order (ties by Id), in ``partitions``
    range partitions, each sorted."""
    u = _users(spark, data_dir).filter(F.col("LastAccessDate").isNotNull())
    return layout.total_sort(u, ["LastAccessDate", "Id"], partitions)


def run_users_sorted_by_last_access(spark: SparkSession, data_dir: str, out_path: str, partitions: int = 4) -> None:
    """Write ``partitions`` files whose concatenation in name order is globally sorted."""
    users_sorted_by_last_access(spark, data_dir, partitions).write.parquet(out_path)


def users_by_access_year(spark: SparkSession, data_dir: str, base_year: int = 2010, shards: int = 4) -> DataFrame:
    """Users with a LastAccessDate, with ``access_year`` and ``shard`` = (year - 2010) mod 4."""
    return layout.year_shards(_users(spark, data_dir), "LastAccessDate", base_year, shards)


def run_users_by_access_year(spark: SparkSession, data_dir: str, out_path: str, by_shard: bool = False,
                             base_year: int = 2010, shards: int = 4) -> dict[str, int]:
    """Write one folder per access year (or per shard) and return each folder's row count."""
    df = users_by_access_year(spark, data_dir, base_year, shards)
    return sinks.write_bins(df, out_path, "shard" if by_shard else "access_year")
