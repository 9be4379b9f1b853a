"""Nesting children inside parents: posts with their comments, and question threads.

Children are grouped by their parent key (partial lists per task, merged after the
shuffle), sorted by id and attached with a left join, so parents without children keep an
empty array and children without a parent are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _empty(struct_type: T.DataType) -> Column:
    return F.array().cast(T.ArrayType(struct_type))


def children_by_parent(child: DataFrame, child_on: str, fields: list[str], name: str,
                       parent_key: str = "_parent") -> DataFrame:
    """(parent key, ascending-by-first-field array of child structs)."""
    return child.filter(F.col(child_on).isNotNull()).groupBy(F.col(child_on).alias(parent_key)).agg(
        F.array_sort(F.collect_list(F.struct(*fields))).alias(name)
    )


def nest_children(parent: DataFrame, child: DataFrame, parent_on: str, child_on: str,
                  name: str = "children", child_fields: list[str] | None = None) -> DataFrame:
    """Each parent row with an array of its children, ascending by the first child field.

    Parent keys must be unique; the array is empty, not NULL, for a parent with no children.
    """
    fields = child_fields or child.columns
    grouped = children_by_parent(child, child_on, fields, name)
    struct_type = grouped.schema[name].dataType.elementType
    joined = parent.join(grouped, parent[parent_on] == grouped["_parent"], "left")
    return joined.select(*[parent[c] for c in parent.columns],
                         F.coalesce(F.col(name), _empty(struct_type)).alias(name))


def nest_threads(questions: DataFrame, answers: DataFrame, comments: DataFrame,
                 answer_fields: list[str], comment_fields: list[str],
                 id_col: str = "Id", parent_col: str = "ParentId", post_col: str = "PostId") -> DataFrame:
    """Each question with ``comments``, ``answers`` and ``answer_comments`` (ascending ids).

    Answers attach by ``parent_col``; answer comments are the comments on those answers,
    gathered per question. Answers of missing questions and comments on posts outside a
    thread are dropped.
    """
    q = nest_children(questions, comments, id_col, post_col, "comments", comment_fields)
    q = nest_children(q, answers, id_col, parent_col, "answers", answer_fields)
    answer_keys = answers.select(F.col(id_col).alias("_aid"), F.col(parent_col).alias("_qid"))
    on_answers = comments.join(answer_keys, comments[post_col] == answer_keys["_aid"]).select(*comment_fields, "_qid")
    return nest_children(q, on_answers, id_col, "_qid", "answer_comments", comment_fields)
