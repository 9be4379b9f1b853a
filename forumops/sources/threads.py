"""Reading nested thread documents: one ``<post>`` question per line, holding its
``<comment/>`` children and its answer ``<post>`` elements with their own comments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumops.functions.xml import strip_lead
from forumops.sources.xml_dump import typed_value
from forumops.sources.tables import flat_schema

QUESTION_FIELDS = flat_schema(
    "Id bigint, PostTypeId int, CreationDate timestamp_ntz, Score int, Title string, "
    "Tags string, OwnerUserId bigint"
)
COMMENT_FIELDS = flat_schema(
    "Id bigint, PostId bigint, Score int, Text string, CreationDate timestamp_ntz, "
    "UserId bigint, UserDisplayName string"
)
ANSWER_FIELDS = flat_schema(
    "Id bigint, PostTypeId int, ParentId bigint, CreationDate timestamp_ntz, Score int"
)


def _strings(schema: T.StructType) -> str:
    return ", ".join(f"_{f.name}: string" for f in schema.fields)


def _parser_schema() -> str:
    comment = f"struct<{_strings(COMMENT_FIELDS)}>"
    answer = f"struct<{_strings(ANSWER_FIELDS)}, comment: array<{comment}>>"
    return (
        f"struct<{_strings(QUESTION_FIELDS)}, comment: array<{comment}>, "
        f"post: array<{answer}>>"
    )


def _typed_struct(x: Column, schema: T.StructType) -> Column:
    return F.struct(*[typed_value(x[f"_{f.name}"], f.dataType).alias(f.name) for f in schema.fields])


def _typed_array(arr: Column, schema: T.StructType) -> Column:
    return F.transform(F.coalesce(arr, F.array()), lambda x: _typed_struct(x, schema))


def read_nested_xml(lines: DataFrame, line_col: str = "line", tag: str = "post") -> DataFrame:
    """Parse nested documents; adds ``ok`` (False for a line that is not one whole element).

    Arrays keep document order and are empty, not NULL, when there are none. Answer comments
    are the ``<comment>`` children of all answers, answer by answer.
    """
    text = strip_lead(F.col(line_col))
    wrapper = f"struct<{tag}: array<{_parser_schema()}>, comment: array<string>, _VALUE: string, _corrupt_record: string>"
    x = F.from_xml(F.concat(F.lit("<w>"), F.rtrim(text), F.lit("</w>")), wrapper, {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE",
                                             "columnNameOfCorruptRecord": "_corrupt_record"})
    def whole(w: Column) -> Column:
        return (F.coalesce(text.startswith("<" + tag), F.lit(False)) & w["_corrupt_record"].isNull() & w["comment"].isNull()
                & F.coalesce(F.size(w[tag]) == 1, F.lit(False)) & (F.trim(F.coalesce(w["_VALUE"], F.lit(""))) == ""))

    # One parse per line (see ``xml_dump.classify_rows``).
    staged = lines.select("*", F.inline(F.array(F.struct(x.alias("_w"))))).select(
        *lines.columns, F.get(F.col(f"_w.{tag}"), F.lit(0)).alias("_x"), whole(F.col("_w")).alias("ok"))
    answers = F.coalesce(F.col("_x.post"), F.array())
    answer_comments = F.flatten(F.transform(answers, lambda a: F.coalesce(a["comment"], F.array())))
    carry = [c for c in lines.columns if c != line_col]
    return staged.select(
        *carry,
        *[typed_value(F.col(f"_x._{f.name}"), f.dataType).alias(f.name) for f in QUESTION_FIELDS.fields],
        _typed_array(F.col("_x.comment"), COMMENT_FIELDS).alias("comments"),
        _typed_array(answers, ANSWER_FIELDS).alias("answers"),
        _typed_array(answer_comments, COMMENT_FIELDS).alias("answer_comments"),
        "ok",
    )
