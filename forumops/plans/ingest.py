"""Ingest of the raw XML export (``dump_lines``: file, line_no, line) into typed tables, and
report jobs that read the export directly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumops.functions.keys import user_key
from forumops.functions.states import vocabulary_label
from forumops.functions.xml import strip_lead
from forumops.operators import aggregates
from forumops.plans.comments import activity_report_lines
from forumops.plans.users import counter_report_lines
from forumops.sources import export_files, sinks, xml_dump
from forumops.sources.tables import COMMENTS, POSTS, read_table
from forumops.sources.tables import flat_schema

DUMP_USERS = flat_schema(
    "Id bigint, Reputation int, CreationDate timestamp_ntz, DisplayName string, "
    "LastAccessDate timestamp_ntz, Location string"
)
DUMP_SCHEMAS = {"users": DUMP_USERS, "posts": POSTS, "comments": COMMENTS}


def export_lines(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """The export lines of one entity's files (file path starting with ``<entity>/``)."""
    lines = read_table(spark, data_dir, "dump_lines")
    return lines.filter(F.col("file").startswith(entity + "/"))


def classify_export(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    return xml_dump.classify_rows(export_lines(spark, data_dir, entity), DUMP_SCHEMAS[entity])


def ingest(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Typed rows of one entity: file, line_no and the attribute columns."""
    c = classify_export(spark, data_dir, entity)
    return c.filter(F.col("status") == xml_dump.KEPT).select("file", "line_no", *DUMP_SCHEMAS[entity].fieldNames())


def ingest_users_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed users rows from the users export."""
    return ingest(spark, data_dir, "users")


def ingest_posts_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed posts rows from the posts export."""
    return ingest(spark, data_dir, "posts")


def ingest_comments_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed comments rows from the comments export."""
    return ingest(spark, data_dir, "comments")


def run_ingest(spark: SparkSession, data_dir: str, entity: str, out_path: str) -> dict[str, int]:
    """Write ``rows/`` (typed) and ``quarantine/`` (file, line_no, reason) and return the counts
    of kept, skipped and quarantined lines.

    Lines are classified once into a staged copy, so the counts and both outputs come from one
    parse of the export.
    """
    classified = classify_export(spark, data_dir, entity)
    classified.write.parquet(f"{out_path}/_classified")
    staged = spark.read.parquet(f"{out_path}/_classified")
    cols = DUMP_SCHEMAS[entity].fieldNames()
    staged.filter(F.col("status") == xml_dump.KEPT).select("file", "line_no", *cols).write.parquet(f"{out_path}/rows")
    staged.filter(F.col("status") == xml_dump.QUARANTINED).select("file", "line_no", "reason").write.parquet(
        f"{out_path}/quarantine")
    return xml_dump.line_counts(staged).first().asDict()


def ingest_export_files(spark: SparkSession, folder: str, out_path: str) -> DataFrame:
    """Load a folder of export files into typed users, posts and comments tables below ``out_path`` and
    return the rows of all three, columns of other tables NULL.

    ``export_files`` has readers for each table, the quarantined lines and the counts per file.
    """
    export_files.load_export(spark, folder, out_path, DUMP_SCHEMAS)
    tables = [export_files.read_loaded_table(spark, out_path, name, DUMP_SCHEMAS) for name in DUMP_SCHEMAS]
    first = ["file", "Id", "CreationDate"]
    rows = tables[0].unionByName(tables[1], allowMissingColumns=True).unionByName(tables[2], allowMissingColumns=True)
    return rows.select(*first, *[c for c in rows.columns if c not in first])


def _records(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Complete, well-formed record elements of the export, attributes typed (Id not required)."""
    c = classify_export(spark, data_dir, entity)
    return c.filter(F.col("status") != xml_dump.SKIPPED).filter(
        (F.col("reason").isNull()) | (F.col("reason") == xml_dump.BAD_ID))


def dump_comment_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user key of the comments export: first and last comment time and record count."""
    r = _records(spark, data_dir, "comments").select("UserId", "UserDisplayName", "CreationDate")
    keyed = r.withColumn("user_key", user_key()).filter(F.col("user_key").isNotNull() & F.col("CreationDate").isNotNull())
    return aggregates.min_max_count(keyed, "user_key", "CreationDate", ("first_date", "last_date", "n_comments"))


def dump_comment_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``key TAB {firstDatePost=F, lastDatePost=L, count=N}`` lines from the comments export."""
    return activity_report_lines(dump_comment_activity(spark, data_dir)).withColumnRenamed("value", "line")


def run_dump_comment_activity_report(spark: SparkSession, data_dir: str, out_path: str) -> int:
    """Write CRLF-terminated report lines; returns the number of dropped records."""
    r = _records(spark, data_dir, "comments").select("UserId", "UserDisplayName", "CreationDate")
    dropped = r.filter(user_key().isNull() | F.col("CreationDate").isNull()).count()
    sinks.write_lines(activity_report_lines(dump_comment_activity(spark, data_dir)), out_path, "\r\n")
    return dropped


def dump_users_per_state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``label - count`` lines of users per state code, from the users export."""
    r = _records(spark, data_dir, "users").select("Location")
    counts = aggregates.count_by_label(r, vocabulary_label("Location"), "state", "n_users")
    return counter_report_lines(counts).withColumnRenamed("value", "line")


def run_dump_users_per_state_report(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write LF-terminated counter report lines."""
    sinks.write_lines(dump_users_per_state_report(spark, data_dir).withColumnRenamed("line", "value"), out_path, "\n")


def export_raw_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attribute of the export's records exactly as written, entities still escaped.

    For looking into an unknown or damaged export before typing it: cut-off and malformed records
    count too. If a record names an attribute twice, its last value is returned.
    """
    lines = read_table(spark, data_dir, "dump_lines").where(strip_lead(F.col("line")).startswith("<row"))
    attribute = '([A-Za-z0-9_]+)="([^"]+)"'
    found = lines.select("file", "line_no", *[F.regexp_extract_all("line", F.lit(attribute), k).alias(c) for k, c in ((1, "names"), (2, "values"))])
    each = found.select("file", "line_no", "names", F.posexplode(F.arrays_zip("names", "values")).alias("at", "one"))
    again = F.array_contains(F.slice("names", F.col("at") + 2, F.size("names")), F.col("one.names"))
    return each.where(~again).select("file", "line_no", F.col("one.names").alias("name"), F.col("one.values").alias("value"))
