"""Current-state reduction: one row per key, the latest by an ordering column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """The row with the greatest ``order_col`` for each ``key`` (NULL is lowest).

    Rows tied on ``order_col`` must be identical. Planned as a rank-1 window, which Spark runs
    with a partial group limit before the shuffle, so each task ships at most one row per key
    however many snapshots a key has.
    """
    w = Window.partitionBy(key).orderBy(F.col(order_col).desc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def current_users(users: DataFrame) -> DataFrame:
    """Users reduced to the current snapshot of each account: greatest LastAccessDate."""
    return latest_per_key(users, "Id", "LastAccessDate")


def drop_copies(df: DataFrame, by: str | None = None) -> DataFrame:
    """Remove repeated copies of whole rows (tables whose rows sharing an id are copies).

    With ``by``, a column in which copies agree, rows are shuffled by it alone: joins and groupings by
    that column need no second shuffle. Use it where rows are wide and few are copies.

    Whole-row duplicates are removed by hash aggregation with a partial step per task;
    keeping the first row per id instead would need a sort-based aggregate for string
    columns, sorting every row with its text.
    """
    return (df.repartition(by) if by else df).distinct()
