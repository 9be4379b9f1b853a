"""Row filters: key validation, full-match grep, repeatable sampling, anonymising."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumops.functions.text import full_match

MISSING_USER = "missing user"


def require_key(df: DataFrame, key: Column, key_name: str = "key",
                reason: str = MISSING_USER) -> DataFrame:
    """Every row with its ``key_name`` and a ``reason`` that is NULL when the key is set."""
    return df.withColumn(key_name, key).withColumn(
        "reason", F.when(F.col(key_name).isNull(), F.lit(reason))
    )


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) from the output of :func:`require_key`."""
    return checked.filter(F.col("reason").isNull()), checked.filter(F.col("reason").isNotNull())


def grep(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows whose whole ``col`` matches ``pattern``; NULL never matches."""
    return df.filter(full_match(col, pattern))


def uniform(seed: int, *identity: Column) -> Column:
    """A repeatable uniform double in [0, 1) from a hash of the seed and a row identity."""
    h = F.xxhash64(F.lit(seed), *identity)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def sample_rows(df: DataFrame, percent: float, seed: int, identity: list[Column]) -> DataFrame:
    """Keep each row independently with probability percent/100.

    ``identity`` must tell every row apart (repeated rows included), such as the file and
    row index of a scan; the decision then depends only on the seed and the row, never on
    partitioning.
    """
    p = percent / 100.0
    if p <= 0:
        return df.limit(0)
    if p >= 1:
        return df
    return df.filter(uniform(seed, *identity) < F.lit(p))


def anonymize(df: DataFrame, drop: tuple[str, ...] = ("Id", "UserId"),
              to_day: tuple[str, ...] = ("CreationDate",)) -> DataFrame:
    """Drop id columns and cut times to their calendar date; rows without a time are dropped.

    Names and free text stay, so this alone does not make records anonymous.
    """
    out = df
    for c in to_day:
        out = out.filter(F.col(c).isNotNull()).withColumn(c, F.to_date(F.col(c)))
    return out.drop(*drop)
