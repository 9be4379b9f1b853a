"""Restartable loads: the XML export ingested as a stream of lines, comments loaded into a
table keyed by Id in increments, and batches of user snapshots merged into a current-state
table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from forumops.operators.snapshot import latest_per_key
from forumops.sources import xml_dump
from forumops.sources.tables import COMMENTS
from forumops.streaming import changelog
from forumops.sources.tables import flat_schema

DUMP_LINES = flat_schema("file string, line_no bigint, line string")
_LINE = flat_schema("file string, line_no bigint")
_STATUS = flat_schema("reason string, status string")


def append_files(rows: DataFrame, table: str, checkpoint: str, available_now: bool, partitions: list[str] | None = None) -> StreamingQuery:
    """Append a stream's finished rows to the Parquet table ``table`` by Spark's file sink."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).partitionBy(*(partitions or []))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(table)


def run_ingest_stream(spark: SparkSession, source: str, table: str, checkpoint: str, schema: T.StructType,
                      prefix: str, files_per_batch: int = 1, available_now: bool = True,
                      glob: str | None = None) -> StreamingQuery:
    """Parse export lines arriving as parquet files (file, line_no, line) into the Parquet table
    ``table``, with a folder for kept and one for quarantined lines; the parse is the batch ingest's.

    Spark's file sink lists the files of finished batches in the table, so a restart after a stop neither
    loses nor repeats lines.
    """
    reader = spark.readStream.schema(DUMP_LINES).option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    lines = reader.parquet(source).filter(F.col("file").startswith(prefix))
    rows = xml_dump.classify_rows(lines, schema).filter(F.col("status") != xml_dump.SKIPPED)
    return append_files(rows.select("file", "line_no", *schema.fieldNames(), "reason", "status"), table, checkpoint, available_now, ["status"])


def read_ingested(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The typed rows of the kept lines."""
    stored = T.StructType(_LINE.fields + schema.fields + _STATUS.fields)
    return changelog.read_appended(spark, table, stored).where(F.col("status") == xml_dump.KEPT).drop("reason", "status")


def read_quarantined(spark: SparkSession, table: str) -> DataFrame:
    """(file, line_no, reason) of the lines that could not be read."""
    stored = T.StructType(_LINE.fields + _STATUS.fields)
    return changelog.read_appended(spark, table, stored).where(F.col("status") == xml_dump.QUARANTINED).drop("status")


def run_incremental_load(spark: SparkSession, source: str, table: str, checkpoint: str, key: str = "Id",
                         schema: T.StructType = COMMENTS, files_per_batch: int = 1, available_now: bool = True,
                         glob: str | None = None) -> StreamingQuery:
    """Append rows arriving as parquet files to a table holding each ``key`` once.

    Ids already stored are skipped through the stream's deduplication state, which the
    checkpoint commits together with the source offsets; late rows with old Ids and times
    are loaded like any other. Rerunning a finished load finds no new files and changes
    nothing.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    fresh = reader.parquet(source).dropDuplicates([key])
    return append_files(fresh, table, checkpoint, available_now)


def read_loaded(spark: SparkSession, table: str, schema: T.StructType = COMMENTS) -> DataFrame:
    return changelog.read_appended(spark, table, schema)


_LOG_SCHEMA = "version long, kind string, path string"


def _entries(spark: SparkSession, table: str) -> list[tuple[int, str, str]]:
    """The committed (version, kind, path) entries; a handful of rows, one per merge or compaction."""
    log = changelog.read_existing(spark, f"{table}/_log", _LOG_SCHEMA)
    return [] if log is None else sorted(tuple(r) for r in log.collect())


def _write(spark: SparkSession, table: str, rows: DataFrame, kind: str) -> int:
    """Write the next version into a folder of its own attempt, then commit it to the log. What an
    interrupted attempt leaves behind is never read and never in the way."""
    version = max((v for v, _, _ in _entries(spark, table)), default=0) + 1
    path = f"{kind}={version:09d}/attempt={uuid.uuid4().hex}"
    rows.write.parquet(f"{table}/{path}")
    spark.createDataFrame([(version, kind, path)], _LOG_SCHEMA).write.mode("append").parquet(f"{table}/_log")
    return version


def read_current_state(spark: SparkSession, table: str, schema: T.StructType, key: str, order_col: str) -> DataFrame:
    """The current state: the latest row per key over the last base and every later delta.

    Data folders are written before their log entry, so an interrupted merge is never read.
    """
    entries = _entries(spark, table)
    start = max((v for v, kind, _ in entries if kind == "base"), default=0)
    paths = [f"{table}/{path}" for v, kind, path in entries if v == start or (kind == "delta" and v > start)]
    if not paths:
        return spark.createDataFrame([], schema)
    return latest_per_key(spark.read.schema(schema).parquet(*paths), key, order_col)


def upsert_latest(spark: SparkSession, table: str, batch: DataFrame, key: str, order_col: str) -> int:
    """Merge ``batch`` into the current-state ``table`` keyed by ``key``.

    A batch row inserts a new key or replaces the stored row when its ``order_col`` is later
    (NULL earliest); otherwise nothing changes. The merge appends the batch as a delta, so its
    cost grows with the batch, not the table; reads reduce base and deltas to the latest row
    per key, and :func:`compact` folds the deltas into a new base. Because the rule keeps the
    greatest ``order_col`` per key, the result does not depend on how rows were split into
    batches, and merging the same batch again changes nothing. Returns the delta's version.
    """
    return _write(spark, table, batch, "delta")


def compact(spark: SparkSession, table: str, schema: T.StructType, key: str, order_col: str) -> int:
    """Write the current state as a new base (hash-partitioned and sorted by key) so that reads
    no longer scan the folded deltas. Returns the base's version."""
    current = read_current_state(spark, table, schema, key, order_col)
    return _write(spark, table, current.repartition(key).sortWithinPartitions(key), "base")
