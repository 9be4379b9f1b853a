"""Text helpers: words, links, tags and lengths, all as built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters that separate words: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def words(text: Column | str, fold_case: bool = False) -> Column:
    """Distinct maximal runs of non-white-space characters, as an array (never empty words)."""
    col = F.col(text) if isinstance(text, str) else text
    if fold_case:
        col = F.lower(col)
    pieces = F.split(col, WHITESPACE_CLASS + "+")
    return F.array_distinct(F.array_remove(pieces, ""))


def pieces(text: Column | str) -> Column:
    """Split at every single white-space character, keeping empty pieces."""
    col = F.col(text) if isinstance(text, str) else text
    return F.split(col, WHITESPACE_CLASS)


def links(html: Column | str, contains: str | None = None) -> Column:
    """URLs of literal ``<a href="...">`` links, left to right, optionally containing a text."""
    col = F.col(html) if isinstance(html, str) else html
    urls = F.regexp_extract_all(col, F.lit('<a href="([^"]+)"'), 1)
    if contains is None:
        return urls
    return F.filter(urls, lambda u: u.contains(contains))


def tag_names(tags: Column | str) -> Column:
    """Lower-cased names between ``<`` and ``>`` in strings such as ``<hive><pig>``."""
    col = F.col(tags) if isinstance(tags, str) else tags
    names = F.regexp_extract_all(F.coalesce(col, F.lit("")), F.lit("<([^<>]*)>"), 1)
    return F.transform(names, lambda t: F.lower(t))


def code_points(text: Column | str) -> Column:
    """Length in Unicode code points."""
    col = F.col(text) if isinstance(text, str) else text
    return F.length(col)


def full_match(text: Column | str, pattern: str) -> Column:
    """True when the whole text matches a Java regular expression.

    ``\\A`` and ``\\z`` anchor at the very ends, so a final line feed must be matched too.
    """
    col = F.col(text) if isinstance(text, str) else text
    return col.rlike("\\A(?:" + pattern + ")\\z")
