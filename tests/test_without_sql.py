"""Queries without an exact SQL statement, checked on the test tables against brute force:
approximation bounds, sampling bounds, Bloom guarantees, generated text, ingest accounting."""

from __future__ import annotations

import math
import os

import pytest

from compare import duckdb_rows
from forumops.plans import comments, ingest, nested, pairs

KEY = ("CASE WHEN UserId IS NOT NULL THEN CAST(UserId AS VARCHAR) "
       "WHEN UserDisplayName IS NOT NULL AND UserDisplayName <> '' THEN UserDisplayName END")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_commenters_within_bounds(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    exact = dict(duckdb_rows(d, f"SELECT PostId, count(DISTINCT {KEY}) FROM comments WHERE ({KEY}) IS NOT NULL GROUP BY 1"))
    got = {r["PostId"]: r["distinct_users"] for r in comments.approx_distinct_commenters_per_post(spark, d).collect()}
    assert set(got) == set(exact)
    for post, n in exact.items():
        assert abs(got[post] - n) <= (2 if n < 20 else 0.15 * n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_rank_error(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    lengths = {}
    for hour, n in duckdb_rows(d, "SELECT CAST(hour(CreationDate) AS INTEGER), length(Text) FROM comments "
                                  "WHERE Text IS NOT NULL AND Text <> '' AND CreationDate IS NOT NULL"):
        lengths.setdefault(hour, []).append(n)
    got = comments.approx_comment_length_quantiles_by_hour(spark, d).collect()
    assert {r["hour"] for r in got} == set(lengths)
    for r in got:
        values = sorted(lengths[r["hour"]])
        n = len(values)
        for name, f in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = r[name]
            assert v in values
            lo, hi = values.index(v), n - 1 - values[::-1].index(v)
            assert min(abs(lo - f * n), abs(hi - f * n), 0 if lo <= f * n <= hi else n) <= 0.01 * n + 1


def test_sample_on_table(spark, sf001):
    n = duckdb_rows(sf001, "SELECT count(*) FROM comments")[0][0]
    k = comments.sample_comments(spark, sf001, 30, 11).count()
    assert abs(k - 0.3 * n) <= 4 * math.sqrt(n * 0.3 * 0.7) + 1


def test_bloom_prefilter_on_table(spark, sf001):
    kept = {r["Id"]: r["UserId"] for r in pairs.bloom_prefilter_comments(spark, sf001).collect()}
    high = {r[0] for r in duckdb_rows(sf001, "SELECT DISTINCT Id FROM users WHERE Reputation >= 1500")}
    rows = duckdb_rows(sf001, "SELECT Id, UserId FROM comments")
    must = {cid for cid, uid in rows if uid in high}
    assert must <= set(kept) and all(uid is not None for uid in kept.values())
    others = [cid for cid, uid in rows if uid is not None and uid not in high]
    fp = sum(1 for cid in others if cid in kept)
    assert fp / max(1, len(others)) <= (1 - math.exp(-8 * len(high) / 1_000_000)) ** 8 + 0.01


def test_generated_text_uses_vocabulary(spark, sf001):
    vocab = set()
    for (line,) in duckdb_rows(sf001, "SELECT line FROM vocab_lines"):
        vocab |= set(line.split())
    rows = comments.generate_random_comments(spark, sf001, partitions=2, rows_per_partition=300, seed=9).collect()
    assert len(rows) == 600
    assert all(1 <= len(r["Text"].split(" ")) <= 30 and set(r["Text"].split(" ")) <= vocab for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("entity", ["users", "posts", "comments"])
def test_ingest_accounts_for_every_line(spark, data_root, folder, entity, tmp_dir):
    d = os.path.join(data_root, folder)
    total = duckdb_rows(d, f"SELECT count(*) FROM dump_lines WHERE starts_with(file, '{entity}/')")[0][0]
    counts = ingest.run_ingest(spark, d, entity, f"{tmp_dir}/{entity}")
    assert sum(counts.values()) == total and counts["quarantined"] >= 1 and counts["kept"] > 0
    rows = spark.read.parquet(f"{tmp_dir}/{entity}/rows")
    assert rows.filter("Id IS NULL").count() == 0 and rows.count() == counts["kept"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_thread_documents_account_for_every_line(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    total = duckdb_rows(d, "SELECT count(*) FROM thread_lines")[0][0]
    counts = nested.thread_document_counts(spark, d).first()
    assert counts["read"] + counts["dropped"] == total and counts["dropped"] >= 1
    assert nested.read_thread_documents(spark, d).count() == counts["read"]
