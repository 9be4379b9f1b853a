"""Key/value report lines: ``KEY<TAB>label:value<TAB>label:value``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumops.functions.times import parse_integer


def split_key(line: Column) -> tuple[Column, Column]:
    """(key, rest) at the first tab; the rest is empty when there is no tab."""
    parts = F.split(line, "\t", 2)
    return F.get(parts, 0), F.coalesce(F.get(parts, 1), F.lit(""))


def field_value(rest: Column, label: str) -> Column:
    """The value of the first ``label:value`` field; ``null`` and empty values are NULL."""
    fields = F.transform(F.split(rest, "\t"), lambda f: F.split(f, ":", 2))
    hit = F.get(F.filter(fields, lambda kv: F.get(kv, 0) == F.lit(label)), 0)
    value = F.get(hit, 1)
    return F.when(value != F.lit("null"), F.nullif(value, F.lit("")))


def read_kv_text(lines: DataFrame, fields: dict[str, str], line_col: str = "line",
                 key_name: str = "key", key_type: str = "bigint") -> DataFrame:
    """Parse labelled fields into typed columns; lines whose key fails its type are dropped.

    ``fields`` maps output column → (label, integer type) as ``{"reputation": "reputation:int"}``.
    Missing, ``null``, empty and non-integer values are NULL.
    """
    key, rest = split_key(F.col(line_col))
    carry = [c for c in lines.columns if c != line_col]
    cols = []
    for out_name, spec in fields.items():
        label, type_name = spec.split(":")
        cols.append(parse_integer(field_value(rest, label), type_name).alias(out_name))
    parsed = lines.select(parse_integer(key, key_type).alias(key_name), *cols, *carry)
    return parsed.filter(F.col(key_name).isNotNull())


def read_lines_with_folder(spark: SparkSession, paths: str | list[str], folder_col: str = "folder",
                           line_col: str = "line") -> DataFrame:
    """Text files → (folder, line), where folder is the name of each file's parent folder, as
    in report outputs written one folder per bin (``aboveAverage/part-00000``)."""
    df = spark.read.text(paths)
    folder = F.regexp_extract(df["_metadata.file_path"], "([^/]+)/[^/]+$", 1)
    return df.select(folder.alias(folder_col), F.col("value").alias(line_col))
