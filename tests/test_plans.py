"""Physical plan checks: pushdown, pruning, broadcast of bounded sides, no shuffle on stored
bucketed copies, no all-pairs product in the similarity join, no Python evaluation."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from test_queries_match_sql import BATCH, library_query
from forumops.plans import pairs, posts


def plan(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize("name", BATCH)
def test_no_python_evaluation(spark, sf001, name):
    text = plan(library_query(name)(spark, sf001), "extended")
    assert not any(node in text for node in PYTHON_NODES)


def test_filter_and_columns_reach_the_scan(spark, sf001):
    text = plan(pairs.high_reputation_comment_join(spark, sf001))
    assert "GreaterThanOrEqual(Reputation,1500)" in text
    owners = plan(posts.posts_per_owner(spark, sf001))
    assert "ReadSchema: struct<OwnerUserId:bigint>" in owners


def test_bucketed_join_reads_without_shuffle(spark, sf001):
    df = pairs.bucketed_users_comments_merge_join(spark, sf001, buckets=4)
    df.collect()
    text = plan(df)
    assert "SortMergeJoin" in text and "Exchange" not in text


def test_similarity_join_has_no_product(spark, sf001):
    text = plan(posts.similar_post_pairs(spark, sf001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_similarity_join_broadcasts_no_word_sets(spark, sf001):
    df = posts.similar_post_pairs(spark, sf001)
    df.collect()
    assert "BroadcastHashJoin" not in plan(df)


def test_small_lookup_side_is_broadcast(spark, sf001):
    df = pairs.comments_with_user_lookup(spark, sf001)
    df.collect()
    assert "BroadcastHashJoin" in plan(df)
