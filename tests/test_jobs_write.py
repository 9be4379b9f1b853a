"""Every file-writing job runs on the smallest tables, and what it writes matches its query."""

from __future__ import annotations

import glob
import os

import pytest

from forumops.plans import activity, comments, ingest, nested, pairs, posts, users


def _lines(folder: str) -> list[str]:
    out = []
    for p in sorted(glob.glob(f"{folder}/**/part-*", recursive=True)):
        with open(p, encoding="utf-8", newline="") as fh:
            out += [x for x in fh.read().replace("\r\n", "\n").split("\n") if x]
    return out


def _parquet_rows(spark, folder: str) -> int:
    return spark.read.parquet(folder).count()


TEXT_JOBS = [
    (comments.run_user_comment_first_last_count, comments.user_comment_first_last_count),
    (comments.run_comment_length_by_hour, comments.comment_length_by_hour),
    (comments.run_comment_length_median_stddev_by_hour, comments.comment_length_median_stddev_by_hour),
    (users.run_users_per_state, users.users_per_state),
    (posts.run_wikipedia_link_index, posts.wikipedia_link_index),
    (nested.run_export_posts_xml, nested.export_posts_xml),
    (nested.run_export_threads_xml, nested.export_threads_xml),
    (ingest.run_dump_users_per_state_report, ingest.dump_users_per_state_report),
    (comments.run_generate_random_comments, comments.generate_random_comments),
]


@pytest.fixture(scope="module")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job,query", TEXT_JOBS, ids=[j.__name__ for j, _ in TEXT_JOBS])
def test_text_jobs(spark, tiny, tmp_dir, job, query):
    job(spark, tiny, f"{tmp_dir}/out")
    assert len(_lines(f"{tmp_dir}/out")) == query(spark, tiny).count()


def test_text_lines_equal_query_lines(spark, tiny, tmp_dir):
    nested.run_export_posts_xml(spark, tiny, f"{tmp_dir}/x")
    assert sorted(_lines(f"{tmp_dir}/x")) == sorted(r["line"] for r in nested.export_posts_xml(spark, tiny).collect())
    dropped = ingest.run_dump_comment_activity_report(spark, tiny, f"{tmp_dir}/r")
    assert dropped >= 0
    assert sorted(_lines(f"{tmp_dir}/r")) == sorted(r["line"] for r in ingest.dump_comment_activity_report(spark, tiny).collect())


def test_parquet_jobs(spark, tiny, tmp_dir):
    users.run_users_current_snapshot(spark, tiny, f"{tmp_dir}/snap")
    assert _parquet_rows(spark, f"{tmp_dir}/snap") == users.users_current_snapshot(spark, tiny).count()
    nested.run_posts_with_comments(spark, tiny, f"{tmp_dir}/nested")
    assert _parquet_rows(spark, f"{tmp_dir}/nested") == nested.posts_with_comments(spark, tiny).count()
    comments.run_anonymize_comments(spark, tiny, f"{tmp_dir}/anon", seed=2)
    assert _parquet_rows(spark, f"{tmp_dir}/anon") == comments.anonymize_comments(spark, tiny, 2).count()
    comments.run_validate_comment_user_keys(spark, tiny, f"{tmp_dir}/valid")
    total = _parquet_rows(spark, f"{tmp_dir}/valid/valid") + _parquet_rows(spark, f"{tmp_dir}/valid/rejected")
    assert total == comments.validate_comment_user_keys(spark, tiny).count()
    comments.run_distinct_comment_users(spark, tiny, f"{tmp_dir}/distinct")
    assert _parquet_rows(spark, f"{tmp_dir}/distinct/distinct") == comments.distinct_comment_users(spark, tiny).count()


def test_bin_jobs(spark, tiny, tmp_dir):
    counts = posts.run_posts_by_tag_bins(spark, tiny, f"{tmp_dir}/tags")
    assert sum(counts.values()) == posts.posts_by_tag_bins(spark, tiny).count()
    counts = activity.run_reputation_threshold_bins(spark, tiny, f"{tmp_dir}/rep")
    assert sum(counts.values()) == len(_lines(f"{tmp_dir}/rep")) == activity.reputation_threshold_bins(spark, tiny).count()
    pairs.run_users_comments(spark, tiny, f"{tmp_dir}/join", "left")
    assert len(_lines(f"{tmp_dir}/join")) == pairs.users_comments_left_join(spark, tiny).count()
