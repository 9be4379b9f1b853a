"""Reading XML export lines (one ``<row .../>`` element per line) into typed tables.

Each line is parsed once by Spark's XML reader with every attribute read as a string, so one
badly typed attribute cannot void the row; each column is then typed on its own. Entities are
decoded by the parser, exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumops.functions.times import parse_export_time, parse_integer
from forumops.functions.xml import is_single_empty_element, strip_lead

SKIPPED = "skipped"
KEPT = "kept"
QUARANTINED = "quarantined"

MALFORMED = "malformed record"
BAD_ID = "missing or invalid Id"

_PARSE_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
}


def string_schema(schema: T.StructType) -> str:
    """The parser schema: each field as an ``_``-prefixed string attribute."""
    return f"struct<{', '.join(f'_{f.name}: string' for f in schema.fields)}>"


def typed_value(raw: Column, data_type: T.DataType) -> Column:
    """Attribute text → typed value. Empty text is NULL; a value failing its type is NULL."""
    value = F.nullif(raw, F.lit(""))
    if isinstance(data_type, T.LongType):
        return parse_integer(value, "bigint")
    if isinstance(data_type, T.IntegerType):
        return parse_integer(value, "int")
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return parse_export_time(value)
    if isinstance(data_type, T.StringType):
        return value
    return value.try_cast(data_type)


def classify_rows(lines: DataFrame, schema: T.StructType, line_col: str = "line",
                  id_col: str = "Id", tag: str = "row") -> DataFrame:
    """Every line with ``status`` (kept, skipped, quarantined), ``reason`` and typed columns.

    Lines that do not start with ``<row`` after leading white space and a byte-order mark are
    skipped. A record line is kept when it is one complete, well-formed element with a valid
    ``Id``; otherwise it is quarantined with a reason.
    """
    text = strip_lead(F.col(line_col))
    is_record = text.startswith("<" + tag)
    # Inside a wrapper, text or further elements after the record don't escape the parser.
    wrapper = f"struct<{tag}: array<{string_schema(schema)}>, _VALUE: string, _corrupt_record: string>"
    parsed = F.from_xml(F.concat(F.lit("<w>"), F.rtrim(text), F.lit("</w>")), wrapper, _PARSE_OPTIONS)
    # Parse once per line: the generator keeps filters on the parsed value from being pushed
    # below it, where the optimiser would copy the parser call into each predicate.
    staged = lines.select("*", F.inline(F.array(F.struct(text.alias("_text"), F.when(is_record, parsed).alias("_x")))))
    shape_ok = (is_single_empty_element(F.col("_text"), tag) & F.col("_x._corrupt_record").isNull()
                & F.coalesce(F.size(f"_x.{tag}") == 1, F.lit(False)) & (F.trim(F.coalesce("_x._VALUE", F.lit(""))) == ""))
    typed = [typed_value(F.get(F.col(f"_x.{tag}"), F.lit(0))[f"_{f.name}"], f.dataType).alias(f.name) for f in schema.fields]
    id_ok = F.col(id_col).isNotNull()
    keep_cols = [c for c in lines.columns if c != line_col]
    out = staged.select(*keep_cols, F.col("_text"), F.col("_x").isNotNull().alias("_rec"),
                        shape_ok.alias("_shape"), *typed)
    status = (
        F.when(~F.col("_rec"), F.lit(SKIPPED))
        .when(F.col("_shape") & id_ok, F.lit(KEPT))
        .otherwise(F.lit(QUARANTINED))
    )
    reason = (
        F.when(~F.col("_rec"), F.lit(None).cast("string"))
        .when(~F.col("_shape"), F.lit(MALFORMED))
        .when(~id_ok, F.lit(BAD_ID))
    )
    return out.withColumn("status", status).withColumn("reason", reason).drop("_text", "_rec", "_shape")


def read_xml_rows(lines: DataFrame, schema: T.StructType, line_col: str = "line",
                  tag: str = "row") -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined lines) from XML export lines.

    Extra columns of ``lines`` (such as file and line number) are carried into both outputs.
    """
    classified = classify_rows(lines, schema, line_col=line_col, tag=tag)
    carry = [c for c in lines.columns if c != line_col]
    rows = classified.filter(F.col("status") == KEPT).select(*carry, *[f.name for f in schema.fields])
    quarantine = classified.filter(F.col("status") == QUARANTINED).select(*carry, "reason")
    return rows, quarantine


def line_counts(classified: DataFrame) -> DataFrame:
    """Kept, skipped and quarantined line counts, as one row."""
    return classified.agg(
        F.count_if(F.col("status") == KEPT).alias(KEPT),
        F.count_if(F.col("status") == SKIPPED).alias(SKIPPED),
        F.count_if(F.col("status") == QUARANTINED).alias(QUARANTINED),
    )
