"""XML attribute text: escaping for export and the shape tests used on import."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumops.functions.times import format_export_time

# Characters escaped in attribute values, in the order they are replaced ('&' first).
ATTRIBUTE_ESCAPES = (
    ("&", "&amp;"),
    ("<", "&lt;"),
    (">", "&gt;"),
    ('"', "&quot;"),
    ("\r", "&#xD;"),
    ("\n", "&#xA;"),
    ("\t", "&#x9;"),
)


def escape_attribute(text: Column) -> Column:
    """Escape & < > " CR LF TAB so the value fits on one line inside double quotes."""
    out = text
    for raw, entity in ATTRIBUTE_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def attribute_value(col: Column, data_type: T.DataType) -> Column:
    """Text of one attribute value: decimal integers, export-format times, escaped strings."""
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return format_export_time(col)
    if isinstance(data_type, T.StringType):
        return escape_attribute(col)
    return col.cast("string")


def attributes(schema: T.StructType, prefix: str = "") -> Column:
    """`` Name="value"`` for each non-NULL field in schema order, as one string.

    ``prefix`` addresses the fields inside a struct, as in ``"c."``.
    """
    parts = [
        F.concat(F.lit(f' {f.name}="'), attribute_value(F.col(prefix + f.name), f.dataType), F.lit('"'))
        for f in schema.fields
    ]
    return F.concat_ws("", *parts)


def row_element(schema: T.StructType, tag: str = "row") -> Column:
    """One self-closing element per row: ``<row Name="value" ... />``."""
    return F.concat(F.lit("<" + tag), attributes(schema), F.lit(" />"))


def strip_lead(line: Column) -> Column:
    """Drop leading white space and any byte-order mark."""
    return F.regexp_replace(line, "^[\\s\\x{FEFF}]+", "")


def is_single_empty_element(text: Column, tag: str) -> Column:
    """True for exactly one self-closing ``<tag .../>`` element and nothing after it.

    Attribute values cannot hold a literal ``<`` in well-formed XML, so one ``<`` means one
    element; the XML parser then checks the attributes themselves.
    """
    return text.rlike("^<" + tag + "(?:\\s[^<]*)?/>\\s*$")
