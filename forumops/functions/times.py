"""Strict timestamp parsing and formatting without time-zone shifts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The export's time format, yyyy-MM-ddTHH:mm:ss.SSS, as a pattern.
EXPORT_TIME_REGEX = "^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-5][0-9][.][0-9]{3})$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` removes only spaces)."""
    return F.regexp_replace(col, "^\\s+|\\s+$", "")


def parse_export_time(text: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSS`` → timestamp_ntz; NULL unless it is a real time.

    Surrounding white space is ignored; month 13, day 31 of a short month, trailing text
    and other shapes give NULL. Built from the parts, so no session time zone applies.
    """
    col = F.col(text) if isinstance(text, str) else text
    s = strip_ws(col)
    ok = s.rlike(EXPORT_TIME_REGEX)

    def part(i: int) -> Column:
        return F.regexp_extract(s, EXPORT_TIME_REGEX, i)

    ts = F.try_make_timestamp_ntz(
        part(1).cast("int"),
        part(2).cast("int"),
        part(3).cast("int"),
        part(4).cast("int"),
        part(5).cast("int"),
        part(6).cast("decimal(16,6)"),
    )
    return F.when(ok, ts)


def epoch_ntz() -> Column:
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))


def format_export_time(ts: Column | str) -> Column:
    """timestamp_ntz → ``yyyy-MM-ddTHH:mm:ss.SSS``, from the calendar fields.

    ``date_format`` would pass through the session time zone, which shifts wall-clock times
    that fall in a daylight-saving gap; the fields of a zone-less time involve no zone.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    millis = F.pmod(F.floor(F.timestamp_diff("MICROSECOND", epoch_ntz(), col) / 1000), F.lit(1000))
    text = F.format_string("%04d-%02d-%02dT%02d:%02d:%02d.%03d", F.year(col), F.month(col), F.dayofmonth(col),
                           F.hour(col), F.minute(col), F.second(col), millis.cast("int"))
    return F.when(col.isNotNull(), text)


def hour_start(ts: Column | str) -> Column:
    """The zone-less time truncated to its hour, from the calendar fields (no zone involved)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.lit(0), F.lit(0))


def parse_integer(text: Column | str, type_name: str = "bigint") -> Column:
    """Decimal integer text (surrounding white space ignored) → integer; NULL otherwise."""
    col = F.col(text) if isinstance(text, str) else text
    s = strip_ws(col)
    return F.when(s.rlike("^[+-]?[0-9]+$"), s.try_cast(type_name))


def with_time_parts(df, col: str, fmt: str | None = None, prefix: str = ""):
    """Adds hour of day, year and calendar date of a time column; rows without a time are
    dropped.

    A string column is parsed first: with ``fmt=None`` by the export format (strict, built from
    the fields, so no zone applies), else with a Spark datetime pattern, which Spark parses in
    the session time zone (use a UTC session for such patterns). A value that does not parse
    drops the row. Times are taken as written, with no zone shift.
    """
    from pyspark.sql import types as T

    c = F.col(col)
    if isinstance(df.schema[col].dataType, T.StringType):
        parsed = parse_export_time(c) if fmt is None else F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz")
        df = df.withColumn(col, parsed)
    out = df.filter(F.col(col).isNotNull())
    return (out.withColumn(prefix + "hour", F.hour(col)).withColumn(prefix + "year", F.year(col))
            .withColumn(prefix + "day", F.to_date(col)))
