"""Writers: text lines, labelled report lines, XML row lines and binned folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from forumops.functions.xml import row_element


def write_lines(lines: DataFrame, path: str, line_sep: str = "\n", mode: str = "errorifexists") -> None:
    """Write a one-string-column DataFrame as text part files."""
    lines.write.mode(mode).option("lineSep", line_sep).text(path)


def kv_line(key: Column, value: Column, sep: str = "\t") -> Column:
    """``key SEP value``; a NULL side is written as empty text."""
    return F.concat(F.coalesce(key.cast("string"), F.lit("")), F.lit(sep),
                    F.coalesce(value.cast("string"), F.lit("")))


def write_kv_text(df: DataFrame, path: str, key: Column, value: Column, sep: str = "\t",
                  line_sep: str = "\n", mode: str = "errorifexists") -> None:
    """Write ``key TAB value`` lines."""
    write_lines(df.select(kv_line(key, value, sep).alias("value")), path, line_sep, mode)


def write_bins(df: DataFrame, path: str, bin_col: str, fmt: str = "parquet", mode: str = "errorifexists",
               bins: Sequence[str] | None = None) -> dict[str, int]:
    """Write one folder per distinct ``bin_col`` value and return the row count of each.

    With ``bins``, all values that can occur, rows are counted while they are written. Without it, the
    written folders are counted; for Parquet that reads file footers only.
    """
    if bins is not None:
        counted = Observation()
        metrics = [F.count_if(F.col(bin_col) == value).alias(value) for value in bins]
        df.observe(counted, *metrics).write.mode(mode).partitionBy(bin_col).format(fmt).save(path)
        return {value: n for value, n in counted.get.items() if n}
    df.write.mode(mode).partitionBy(bin_col).format(fmt).save(path)
    written = df.sparkSession.read.format(fmt).load(path)
    return {str(r[bin_col]): r["count"] for r in written.groupBy(bin_col).count().collect()}


def write_report(df: DataFrame, path: str, template: str, cols: list, line_sep: str = "\r\n",
                 mode: str = "errorifexists") -> None:
    """Write one report line per row from a ``format_string`` template, such as
    ``"%s\\t{count=%d, average=%s}"``.

    Every field is rendered as text first (NULL as ``null``), so each ``%d`` in the template is
    filled like ``%s``; numbers print as Spark casts them to strings.
    """
    args = [F.coalesce(F.col(c).cast("string"), F.lit("null")) if isinstance(c, str) else c for c in cols]
    template_s = template.replace("%d", "%s")
    write_lines(df.select(F.format_string(template_s, *args).alias("value")), path, line_sep, mode)


def write_xml_rows(df: DataFrame, path: str, tag: str = "row", mode: str = "errorifexists") -> None:
    """Write one self-closing XML element per row and line, with no declaration or root.

    Non-NULL columns become attributes in column order; strings are escaped so no line
    holds a line break, and the ingest reader gives the rows back exactly.
    """
    write_lines(df.select(row_element(df.schema, tag).alias("value")), path, "\n", mode)
