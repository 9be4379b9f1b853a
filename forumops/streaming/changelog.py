"""Result tables kept by streams as a changelog of micro-batch outputs.

Each micro-batch writes the rows it produced into a new folder
``<table>/batch_id=<n>/attempt=<id>`` and then appends a commit entry (batch id, attempt) to
``<table>/_commits``. Readers use one committed attempt per batch, so a half-written attempt
is never read, and a batch replayed after a failure (same input, same rows) cannot duplicate
rows. Nothing is ever overwritten or deleted. Together with the query's checkpoint (offsets
and state) this gives exactly-once results across stops and restarts. For keyed results the
current table is the row of the highest batch for each key, or, where batches hold what they
add to a key, all of its rows merged.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMITS = "batch_id long, attempt string"


def read_existing(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame | None:
    """A parquet table, or None if its path doesn't exist yet; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table that Spark's file sink appends to: the files of finished batches, empty before the first."""
    rows = read_existing(spark, path, schema)
    return spark.createDataFrame([], schema) if rows is None else rows


def write_batch(df: DataFrame, table: str, batch_id: int) -> str:
    """Write one micro-batch's rows as a new attempt, then commit it. Returns the attempt's folder."""
    table = table.rstrip("/")
    attempt = uuid.uuid4().hex
    path = f"{table}/batch_id={batch_id:012d}/attempt={attempt}"
    df.write.parquet(path)
    spark = df.sparkSession
    spark.createDataFrame([(batch_id, attempt)], _COMMITS).write.mode("append").parquet(f"{table}/_commits")
    return path


def changelog_writer(table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends each batch to the changelog ``table``."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, table, batch_id)

    return write


def committed_batches(spark: SparkSession, table: str) -> list[str]:
    """One committed attempt folder per batch (a handful of rows: one per micro-batch)."""
    table = table.rstrip("/")
    commits = read_existing(spark, f"{table}/_commits", _COMMITS)
    if commits is None:
        return []
    chosen = commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt")).collect()
    return sorted(f"{table}/batch_id={r['batch_id']:012d}/attempt={r['attempt']}" for r in chosen)


def read_last_batch(spark: SparkSession, table: str, schema: T.StructType, before: int) -> DataFrame:
    """The rows of the last committed batch before ``before``."""
    paths = [p for p in committed_batches(spark, table) if p < f"{table.rstrip('/')}/batch_id={before:012d}"]
    return spark.read.schema(schema).parquet(paths[-1]) if paths else spark.createDataFrame([], schema)


def write_unseen(rows: DataFrame, keys: list[str], table: str, batch_id: int) -> DataFrame:
    """Write the batch's rows whose ``keys`` no earlier batch of ``table`` had, one for each, and return them.

    Only the keys of earlier batches are read, and joined like those of any table, so they needn't fit
    into memory. A batch replayed after a failure finds the same rows again.
    """
    spark, schema = rows.sparkSession, rows.schema
    earlier = [p for p in committed_batches(spark, table) if p < f"{table.rstrip('/')}/batch_id={batch_id:012d}"]
    unseen = rows.dropDuplicates(keys)
    if earlier:
        def same(left, right):
            return reduce(and_, (left[k].eqNullSafe(right[f"_{k}"]) for k in keys))

        # A small batch is sent to the earlier keys, which then stay where they are.
        stored = spark.read.schema(schema).parquet(*earlier).select(*keys)
        arrived = rows.select(*(F.col(k).alias(f"_{k}") for k in keys))
        known = stored.join(arrived, same(stored, arrived), "left_semi").select(*(F.col(k).alias(f"_{k}") for k in keys))
        unseen = unseen.join(known, same(unseen, known), "left_anti")
    return spark.read.schema(schema).parquet(write_batch(unseen, table, batch_id))


def read_with_batch(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Rows of the committed batches, with their ``batch_id``."""
    with_batch = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType()),
                                                     T.StructField("attempt", T.StringType())])
    paths = committed_batches(spark, table)
    if not paths:
        return spark.createDataFrame([], with_batch).drop("attempt")
    return spark.read.schema(with_batch).option("basePath", table.rstrip("/")).parquet(*paths).drop("attempt")


def read_all(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Every row of every batch (for append-only outputs)."""
    return read_with_batch(spark, table, schema).drop("batch_id")


_BASES = "upto long, path string"


def _latest_base(spark: SparkSession, table: str):
    bases = read_existing(spark, f"{table.rstrip('/')}/_bases", _BASES)
    if bases is None:
        return None
    rows = bases.orderBy(F.col("upto").desc(), F.col("path")).limit(1).collect()
    return (rows[0]["upto"], rows[0]["path"]) if rows else None


#: The keys whose latest row counts, or a function that merges the rows of each key.
Keyed = list[str] | Callable[[DataFrame], DataFrame]


def _current(spark: SparkSession, table: str, keys: Keyed, schema: T.StructType,
             upto: int | None = None) -> DataFrame:
    """One row per key over the latest base and the committed batches after it (up to
    ``upto`` when given)."""
    df = read_with_batch(spark, table, schema)
    if upto is not None:
        df = df.filter(F.col("batch_id") <= upto)
    base = _latest_base(spark, table)
    if base is not None:
        done, path = base
        rows = spark.read.schema(schema).parquet(path).withColumn("batch_id", F.lit(done).cast("long"))
        df = rows.unionByName(df.filter(F.col("batch_id") > done))
    if callable(keys):
        return keys(df.drop("batch_id"))
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "batch_id")


def read_current(spark: SparkSession, table: str, keys: Keyed, schema: T.StructType) -> DataFrame:
    """The current version of each key: the row from its highest batch, or its rows merged, starting
    from the latest compacted base when there is one."""
    return _current(spark, table, keys, schema)


def compact_changelog(spark: SparkSession, table: str, keys: Keyed, schema: T.StructType) -> int | None:
    """Fold the committed batches into a base holding the current row per key, so later reads
    start from it instead of every batch since the stream began. Safe while the stream runs:
    batches committed after the fold stay outside the base. Returns the last batch folded in."""
    table = table.rstrip("/")
    top = read_with_batch(spark, table, schema).agg(F.max("batch_id")).first()[0]
    if top is None:
        return None
    path = f"{table}/_base/upto={top:012d}/attempt={uuid.uuid4().hex}"
    _current(spark, table, keys, schema, top).write.parquet(path)
    spark.createDataFrame([(top, path)], _BASES).write.mode("append").parquet(f"{table}/_bases")
    return top
