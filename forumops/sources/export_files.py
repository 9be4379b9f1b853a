"""A folder of XML export files, as downloaded, loaded into typed tables.

The folder has a subfolder for each table (``users/``, ``posts/``, ``comments/``) with any number of text
files, also in further subfolders or compressed. All files are read and parsed once, and one write
gives every table, the quarantined lines and what is needed to count lines per file.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumops.sources import xml_dump

TABLE = "table"
QUARANTINE = "quarantine"


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file, line): every text line below ``folder`` with its file's path from there on.

    Lines end with a line feed; a carriage return before it stays part of the line.
    """
    root = "/" + urlparse(folder).path.strip("/") + "/"
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    # Paths come with some characters percent-encoded, but a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return lines.select(F.substring(path, F.locate(root, path) + len(root), F.length(path)).alias("file"), F.col("value").alias("line"))


def united(schemas: dict[str, T.StructType]) -> T.StructType:
    """All columns of several tables, each once; equal names must have equal types."""
    fields: dict[str, T.StructField] = {}
    for schema in schemas.values():
        for field in schema.fields:
            if fields.setdefault(field.name, field).dataType != field.dataType:
                raise ValueError(f"{field.name} has two types")
    return T.StructType(list(fields.values()))


def _stored(schemas: dict[str, T.StructType]) -> T.StructType:
    string = T.StringType()
    return T.StructType([T.StructField("file", string), *united(schemas).fields, T.StructField("reason", string),
                         T.StructField("line", string), T.StructField(TABLE, string)])


def load_export(spark: SparkSession, folder: str, out_path: str, schemas: dict[str, T.StructType]) -> None:
    """Load the files below ``folder/<table>/`` for each table of ``schemas`` into ``out_path``.

    Lines are kept, skipped or quarantined as by ``xml_dump.classify_rows``. ``out_path`` gets a folder
    ``table=<name>`` for each table, for ``quarantine`` and for ``skipped`` lines, of which only the
    file is stored. Files in other subfolders are left out. The path must not exist yet.
    """
    table = F.substring_index("file", "/", 1)
    lines = read_text_files(spark, folder).where(table.isin(*schemas) & F.col("file").contains("/"))
    rows = xml_dump.classify_rows(lines.withColumn("record", F.col("line")), united(schemas))
    homes = {f.name: [name for name, schema in schemas.items() if f.name in schema.fieldNames()] for f in united(schemas).fields}
    kept = F.col("status") == xml_dump.KEPT
    columns = [F.when(kept & table.isin(*home), F.col(name)).alias(name) for name, home in homes.items()]
    bad = F.col("status") == xml_dump.QUARANTINED
    rows.select("file", *columns, "reason", F.when(bad, F.col("record")).alias("line"),
                F.when(kept, table).when(bad, F.lit(QUARANTINE)).otherwise(F.lit(xml_dump.SKIPPED)).alias(TABLE)).write.partitionBy(TABLE).parquet(out_path)


def read_loaded_table(spark: SparkSession, out_path: str, name: str, schemas: dict[str, T.StructType]) -> DataFrame:
    """The typed rows of one table, with the file each came from."""
    rows = spark.read.schema(_stored(schemas)).parquet(out_path)
    return rows.where(F.col(TABLE) == name).select("file", *schemas[name].fieldNames())


def read_quarantine(spark: SparkSession, out_path: str, schemas: dict[str, T.StructType]) -> DataFrame:
    """(file, reason, line) of the records that could not be read."""
    return spark.read.schema(_stored(schemas)).parquet(out_path).where(F.col(TABLE) == QUARANTINE).select("file", "reason", "line")


def file_counts(spark: SparkSession, out_path: str, schemas: dict[str, T.StructType]) -> DataFrame:
    """(file, kept, skipped, quarantined): how many lines of each file became what."""
    rows = spark.read.schema(_stored(schemas)).parquet(out_path).select("file", TABLE)
    return rows.groupBy("file").agg(
        F.count_if(F.col(TABLE).isin(*schemas)).alias(xml_dump.KEPT),
        F.count_if(F.col(TABLE) == xml_dump.SKIPPED).alias(xml_dump.SKIPPED),
        F.count_if(F.col(TABLE) == QUARANTINE).alias(xml_dump.QUARANTINED))
