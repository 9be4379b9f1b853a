"""Edge cases of each job on small invented rows (all names, texts and ids are made up)."""

from __future__ import annotations

import datetime as dt

import pytest

from tables import ts, write_tables
from forumops.plans import activity, comments, nested, pairs, posts, users
from forumops.operators import layout


def _key(t):
    return tuple((0,) if v is None else (1, v) for v in t)


def rows(df, *cols):
    """Selected columns of every row, sorted with NULL first."""
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_key)


def test_user_keys_and_rejects(spark, tmp_dir):
    d = write_tables(spark, tmp_dir, comments=[
        {"Id": 1, "PostId": 1, "UserId": 7, "UserDisplayName": "x", "CreationDate": ts("2011-01-01 00:00:00")},
        {"Id": 2, "PostId": 1, "UserDisplayName": "guest", "CreationDate": ts("2011-01-02 00:00:00")},
        {"Id": 3, "PostId": 1, "CreationDate": ts("2011-01-03 00:00:00")},
        {"Id": 4, "PostId": 1, "UserDisplayName": "", "CreationDate": ts("2011-01-04 00:00:00")},
        {"Id": 5, "PostId": 1, "UserId": -3, "CreationDate": ts("2011-01-05 00:00:00")},
        {"Id": 6, "PostId": 1, "UserDisplayName": " Gäst ", "CreationDate": ts("2011-01-06 00:00:00")},
    ])
    checked = comments.validate_comment_user_keys(spark, d)
    assert rows(checked, "Id", "user_key", "reason") == [
        (1, "7", None), (2, "guest", None), (3, None, "missing user"), (4, None, "missing user"),
        (5, "-3", None), (6, " Gäst ", None)]
    assert rows(comments.distinct_comment_users(spark, d), "user_key") == [(" Gäst ",), ("-3",), ("7",), ("guest",)]


def test_first_last_count_keeps_ids_and_names_apart(spark, tmp_dir):
    d = write_tables(spark, tmp_dir, comments=[
        {"Id": 1, "PostId": 1, "UserId": 8, "CreationDate": ts("2012-05-01 10:00:00")},
        {"Id": 1, "PostId": 1, "UserId": 8, "CreationDate": ts("2012-05-01 10:00:00")},
        {"Id": 2, "PostId": 1, "UserId": 8, "CreationDate": ts("2010-01-01 00:00:00")},
        {"Id": 3, "PostId": 1, "UserDisplayName": "8", "CreationDate": ts("2013-01-01 00:00:00")},
        {"Id": 4, "PostId": 1, "UserDisplayName": "ann", "CreationDate": ts("1969-12-31 23:00:00")},
    ])
    got = rows(comments.user_comment_first_last_count(spark, d), "user_key", "first_date", "last_date", "n_comments")
    assert got == [
        ("8", ts("2010-01-01 00:00:00"), ts("2013-01-01 00:00:00"), 4),
        ("ann", ts("1969-12-31 23:00:00"), ts("1969-12-31 23:00:00"), 1)]


def test_top_ten_commenters_ties_by_binary_key(spark, tmp_dir):
    cs = []
    for i, key in enumerate(["b", "B", "a", "é", "a"]):
        cs.append({"Id": i, "PostId": 1, "UserDisplayName": key, "CreationDate": ts("2011-01-01 00:00:00")})
    d = write_tables(spark, tmp_dir, comments=cs)
    got = comments.top_ten_commenters(spark, d).orderBy("rank").collect()
    assert [(r["rank"], r["user_key"], r["n_comments"]) for r in got] == [(1, "a", 2), (2, "B", 1), (3, "b", 1), (4, "é", 1)]


def test_median_and_sample_deviation(spark, tmp_dir):
    cs, i = [], 0
    for hour, lengths in ((1, [1, 2, 3, 4]), (2, [2, 4]), (3, [5])):
        for n in lengths:
            i += 1
            cs.append({"Id": i, "PostId": 1, "Text": "x" * n, "CreationDate": ts(f"2011-01-01 {hour:02d}:30:00")})
    cs.append({"Id": 99, "PostId": 1, "Text": "", "CreationDate": ts("2011-01-01 01:00:00")})
    cs.append({"Id": 98, "PostId": 1, "Text": None, "CreationDate": ts("2011-01-01 01:00:00")})
    d = write_tables(spark, tmp_dir, comments=cs)
    got = {r["hour"]: (r["median_length"], r["stddev_length"])
           for r in comments.comment_length_median_stddev_by_hour(spark, d).collect()}
    assert got[1][0] == 2.5 and got[1][1] == pytest.approx(1.290994, abs=1e-6)
    assert got[2][0] == 3.0 and got[2][1] == pytest.approx(1.414214, abs=1e-6)
    assert got[3] == (5.0, None)
    means = {r["hour"]: (r["n_comments"], r["mean_length"]) for r in comments.comment_length_by_hour(spark, d).collect()}
    assert means[1] == (4, 2.5)


def test_length_counts_code_points(spark, tmp_dir):
    d = write_tables(spark, tmp_dir, comments=[
        {"Id": 1, "PostId": 1, "Text": "a & b", "CreationDate": ts("2011-01-01 05:00:00")},
        {"Id": 2, "PostId": 1, "Text": "😀é", "CreationDate": ts("2011-01-01 05:00:00")},
    ])
    got = comments.comment_length_by_hour(spark, d).collect()[0]
    assert got["mean_length"] == 3.5


def test_grep_matches_whole_text(spark, tmp_dir):
    texts = ["ab", "xaby", "ab\n", "AB", None]
    d = write_tables(spark, tmp_dir, comments=[
        {"Id": i, "PostId": 1, "Text": t, "CreationDate": ts("2011-01-01 00:00:00")} for i, t in enumerate(texts)])
    assert rows(comments.grep_comment_text(spark, d, "ab"), "Text") == [("ab",)]
    assert rows(comments.grep_comment_text(spark, d, "(?i)ab"), "Text") == [("AB",), ("ab",)]
    assert rows(comments.grep_comment_text(spark, d, "ab\\n"), "Text") == [("ab\n",)]


def test_sample_bounds_and_repeatability(spark, tmp_dir):
    cs = [{"Id": i % 50, "PostId": 1, "CreationDate": ts("2011-01-01 00:00:00")} for i in range(4000)]
    d = write_tables(spark, tmp_dir, comments=cs)
    assert comments.sample_comments(spark, d, 0, 1).count() == 0
    assert comments.sample_comments(spark, d, 100, 1).count() == 4000
    a = comments.sample_comments(spark, d, 30, 7)
    k = a.count()
    assert abs(k - 1200) <= 4 * (4000 * 0.3 * 0.7) ** 0.5 + 1
    assert sorted(a.collect()) == sorted(comments.sample_comments(spark, d, 30, 7).collect())
    assert sorted(a.collect()) != sorted(comments.sample_comments(spark, d, 30, 8).collect())


def test_time_parts_and_anonymize(spark, tmp_dir):
    d = write_tables(spark, tmp_dir, comments=[
        {"Id": 1, "PostId": 4, "UserId": 3, "Score": 2, "Text": "t", "UserDisplayName": None,
         "CreationDate": ts("2010-03-14 02:30:00.123")},
        {"Id": 2, "PostId": 4, "CreationDate": None},
    ])
    parts = comments.comment_time_parts(spark, d).collect()
    assert [(r["hour"], r["year"], r["day"]) for r in parts] == [(2, 2010, dt.date(2010, 3, 14))]
    anon = comments.anonymize_comments(spark, d, seed=3)
    assert anon.columns == ["PostId", "Score", "Text", "CreationDate", "UserDisplayName"]
    assert [tuple(r) for r in anon.collect()] == [(4, 2, "t", dt.date(2010, 3, 14), None)]


def test_shuffle_is_a_seeded_permutation(spark):
    df = spark.range(200).selectExpr("id", "id % 7 AS k")
    a = [tuple(r) for r in layout.shuffle_rows(df, 1).collect()]
    b = [tuple(r) for r in layout.shuffle_rows(df.repartition(5), 1).collect()]
    c = [tuple(r) for r in layout.shuffle_rows(df, 2).collect()]
    assert sorted(a) == sorted(tuple(r) for r in df.collect())
    assert a == b and a != c and a != sorted(a)


def test_states(spark, tmp_dir):
    locs = ["Austin, TX", "Portland OR WA", "Pierre, SD", "Fresno CA, USA", "Lyon", None, "", "Town, ca",
            "a\tNY", "DC"]
    d = write_tables(spark, tmp_dir, users=[
        {"Id": i, "Location": loc, "Reputation": 10 * i, "CreationDate": ts("2010-01-01 00:00:00"), "DisplayName": "u"}
        for i, loc in enumerate(locs)])
    got = dict(rows(users.users_per_state(spark, d), "state", "n_users"))
    assert got == {"TX": 1, "OR": 1, "SD": 1, "NY": 1, "Unknown": 4, "Null or Empty": 2}
    means = {r["state"]: r["mean_reputation"] for r in users.mean_reputation_by_state(spark, d).collect()}
    assert means["TX"] == 0.0 and means["Null or Empty"] == 55.0


def _user(i, rep, last, **kw):
    return {"Id": i, "Reputation": rep, "CreationDate": ts("2009-01-01 00:00:00"), "DisplayName": f"user{i}",
            "LastAccessDate": ts(last) if last else None, **kw}


def test_current_snapshot_and_rankings(spark, tmp_dir):
    d = write_tables(spark, tmp_dir, users=[
        _user(1, 5, "2012-01-01 00:00:00"), _user(1, 50, "2013-01-01 00:00:00"),
        _user(2, 9, None), _user(2, 9, None),
        _user(3, 9, "2011-01-01 00:00:00"), _user(4, 8, "2011-01-01 00:00:00"), _user(5, None, "2011-01-01 00:00:00"),
        _user(6, 3, None), _user(6, 4, "2010-01-01 00:00:00"),
    ])
    snap = rows(users.users_current_snapshot(spark, d), "Id", "Reputation")
    assert snap == [(1, 50), (2, 9), (3, 9), (4, 8), (5, None), (6, 4)]
    top2 = users.top_ten_users_by_reputation(spark, d, k=2).orderBy("rank").collect()
    assert [(r["rank"], r["Id"]) for r in top2] == [(1, 1), (2, 2)]
    top3 = users.top_ten_users_by_reputation(spark, d, k=3).orderBy("rank").collect()
    assert [r["Id"] for r in top3] == [1, 2, 3]
    distinct = users.top_ten_distinct_reputations(spark, d).orderBy("rank").collect()
    assert [(r["Reputation"], r["Id"]) for r in distinct] == [(50, 1), (9, 2), (8, 4), (4, 6)]


def test_year_shards(spark, tmp_dir):
    d = write_tables(spark, tmp_dir, users=[
        _user(1, 1, "2009-06-01 00:00:00"), _user(2, 1, "2010-06-01 00:00:00"), _user(3, 1, "2014-06-01 00:00:00"),
        _user(4, 1, None)])
    assert rows(users.users_by_access_year(spark, d), "Id", "access_year", "shard") == [
        (1, 2009, 3), (2, 2010, 0), (3, 2014, 0)]


def test_total_sort_files_are_in_order(spark, tmp_dir):
    us = [_user(i, 1, f"2011-{1 + i % 12:02d}-{1 + i % 27:02d} 00:00:00") for i in range(300)]
    d = write_tables(spark, f"{tmp_dir}/in", users=us)
    out = f"{tmp_dir}/out"
    users.run_users_sorted_by_last_access(spark, d, out, partitions=4)
    import glob
    files = sorted(glob.glob(f"{out}/part-*.parquet"))
    assert len(files) == 4
    seq = []
    for f in files:
        seq += [(r["LastAccessDate"], r["Id"]) for r in spark.read.parquet(f).collect()]
    assert seq == sorted(seq) and len(seq) == 300


def _post(i, kind, **kw):
    return {"Id": i, "PostTypeId": kind, "CreationDate": ts("2011-01-01 00:00:00"), "Score": 0, "Body": "b",
            "LastActivityDate": ts("2011-01-02 00:00:00"), **kw}


def test_tag_bins(spark, tmp_dir):
    d = write_tables(spark, tmp_dir, posts=[
        _post(1, 1, Tags="<Hive><pig>", Body="Hadoop"), _post(2, 1, Body="Hadoop"), _post(3, 1, Tags="", Body="hadoop"),
        _post(4, 1, Tags="<hbase><hbase><java>", Body="none")])
    assert rows(posts.posts_by_tag_bins(spark, d), "Id", "bin") == [
        (1, "hadoop-post"), (1, "hive-tag"), (1, "pig-tag"), (4, "hbase-tag")]
    assert rows(posts.post_tags(spark, d), "Id", "tag") == [
        (1, "hive"), (1, "pig"), (4, "hbase"), (4, "hbase"), (4, "java")]


def test_link_index_keeps_repeats(spark, tmp_dir):
    url = "https://en.wikipedia.org/wiki/Median"
    d = write_tables(spark, tmp_dir, posts=[
        _post(4, 1, Body=f'<a href="{url}">q</a>'),
        _post(5, 2, ParentId=4, Body=f'<a href="{url}">x</a> and <a href="{url}">y</a>'),
        _post(12, 2, ParentId=4, Body=f"<a href='{url}'>single</a> <a title=\"t\" href=\"{url}\">other order</a>"),
        _post(13, 2, ParentId=4, Body='<a href="https://en.wikipedia-fake.org/x">z</a>'),
        _post(6, 3, Body=f'<a href="{url}">z</a>')])
    assert rows(posts.wikipedia_link_index(spark, d), "url", "post_ids") == [(url, "5 5 6")]
    assert rows(posts.wikipedia_link_post_sets(spark, d), "url", "post_ids", "n_posts") == [(url, "5 6", 2)]
    assert len(posts.post_wikipedia_links(spark, d).collect()) == 4


def test_similar_pairs_threshold(spark, tmp_dir):
    common = [f"w{i}" for i in range(12)]
    d = write_tables(spark, tmp_dir, posts=[
        _post(1, 1, Body=" ".join(common + ["a1", "a2"])),
        _post(2, 1, Body="\t".join(common + ["b1", "b2"])),
        _post(3, 1, Body=" ".join(common + ["x", "c1"]) + "\n"),
        _post(4, 1, Body="  ".join(common + ["x", "d1", "d1"])),
        _post(4, 1, Body="  ".join(common + ["x", "d1", "d1"])),
    ])
    got = rows(posts.similar_post_pairs(spark, d), "id_a", "id_b", "shared_words")
    assert got == [(3, 4, 13), (4, 3, 13)]


def test_similar_pairs_equal_brute_force(spark, tmp_dir):
    import random
    rnd = random.Random(5)
    vocab = [f"t{i}" for i in range(40)]
    ps = [_post(i, 1, Body=" ".join(rnd.choice(vocab[: 10 + i % 30]) for _ in range(30 + i % 20))) for i in range(80)]
    d = write_tables(spark, tmp_dir, posts=ps)
    got = set(rows(posts.similar_post_pairs(spark, d), "id_a", "id_b", "shared_words"))
    sets = {p["Id"]: set(p["Body"].split()) for p in ps}
    want = {(a, b, len(sets[a] & sets[b])) for a in sets for b in sets if a != b and len(sets[a] & sets[b]) >= 13}
    assert got == want and want


def test_join_modes(spark, tmp_dir):
    d = write_tables(spark, tmp_dir, users=[_user(1, 1, None), _user(2, 1, None)], comments=[
        {"Id": 10, "PostId": 1, "UserId": 1, "CreationDate": ts("2011-01-01 00:00:00")},
        {"Id": 11, "PostId": 1, "UserId": 1, "CreationDate": ts("2011-01-01 00:00:00")},
        {"Id": 12, "PostId": 1, "UserId": 3, "CreationDate": ts("2011-01-01 00:00:00")},
        {"Id": 13, "PostId": 1, "UserId": None, "CreationDate": ts("2011-01-01 00:00:00")}])
    counts = {how: pairs.users_comments(spark, d, how).count() for how in ("inner", "left", "right", "full", "full_anti")}
    assert counts == {"inner": 2, "left": 3, "right": 3, "full": 4, "full_anti": 2}
    anti = rows(pairs.users_comments_unmatched(spark, d), "user_Id", "comment_Id")
    assert anti == [(None, 12), (2, None)]
    full = pairs.users_comments_full_join(spark, d).collect()
    inner_plus_anti = pairs.users_comments_inner_join(spark, d).collect() + pairs.users_comments_unmatched(spark, d).collect()
    assert sorted(map(tuple, full), key=str) == sorted(map(tuple, inner_plus_anti), key=str)
    merged = pairs.bucketed_users_comments_merge_join(spark, d, "full", buckets=3)
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(map(tuple, full), key=str)


def test_high_reputation_and_bloom(spark, tmp_dir):
    us = [_user(1, 1499, None), _user(2, 1500, None), _user(3, None, None)]
    us += [_user(100 + i, 2000 + i, None) for i in range(1000)]
    cs = [{"Id": i, "PostId": 1, "UserId": u, "CreationDate": ts("2011-01-01 00:00:00")}
          for i, u in enumerate([1, 2, 3, None] + list(range(100, 1100)) + list(range(5000, 25000)))]
    d = write_tables(spark, tmp_dir, users=us, comments=cs)
    joined = pairs.high_reputation_comment_join(spark, d)
    assert 1 not in {r["user_Id"] for r in joined.collect()} and joined.count() == 1001
    kept = pairs.bloom_prefilter_comments(spark, d)
    ids = {r["UserId"] for r in kept.collect()}
    assert set(range(100, 1100)) | {2} <= ids and None not in ids
    false_pos = len([u for u in ids if u not in set(range(100, 1100)) | {2}])
    n = 1001
    import math
    assert false_pos / 20002 <= (1 - math.exp(-8 * n / 1_000_000)) ** 8 + 0.01


def test_lookup_join_uses_current_user(spark, tmp_dir):
    d = write_tables(spark, tmp_dir, users=[_user(1, 5, "2010-01-01 00:00:00"), _user(1, 7, "2012-01-01 00:00:00")],
                     comments=[{"Id": 10, "PostId": 1, "UserId": 1, "CreationDate": ts("2011-01-01 00:00:00")},
                               {"Id": 11, "PostId": 1, "UserId": 2, "CreationDate": ts("2011-01-01 00:00:00")},
                               {"Id": 12, "PostId": 1, "UserId": None, "CreationDate": ts("2011-01-01 00:00:00")}])
    assert rows(pairs.comments_with_user_lookup(spark, d), "Id", "user_Reputation") == [(10, 7), (11, None)]
    assert rows(pairs.comments_with_user_lookup_inner(spark, d), "Id", "user_Reputation") == [(10, 7)]


def test_nesting(spark, tmp_dir):
    d = write_tables(spark, tmp_dir, posts=[
        _post(1, 1), _post(1, 1), _post(2, 1), _post(3, 2, ParentId=1), _post(4, 2, ParentId=99), _post(5, 4)],
        comments=[{"Id": 31, "PostId": 1, "CreationDate": ts("2011-01-01 00:00:00")},
                  {"Id": 30, "PostId": 1, "CreationDate": ts("2011-01-01 00:00:00")},
                  {"Id": 30, "PostId": 1, "CreationDate": ts("2011-01-01 00:00:00")},
                  {"Id": 32, "PostId": 9, "CreationDate": ts("2011-01-01 00:00:00")},
                  {"Id": 33, "PostId": 3, "CreationDate": ts("2011-01-01 00:00:00")}])
    pc = {r["Id"]: [c["Id"] for c in r["comments"]] for r in nested.posts_with_comments(spark, d).collect()}
    assert pc == {1: [30, 31], 2: [], 3: [33], 4: [], 5: []}
    th = {r["Id"]: ([c["Id"] for c in r["comments"]], [a["Id"] for a in r["answers"]],
                    [c["Id"] for c in r["answer_comments"]]) for r in nested.question_answer_threads(spark, d).collect()}
    assert th == {1: ([30, 31], [3], [33]), 2: ([], [], [])}


def test_activity_bins(spark, tmp_dir):
    d = write_tables(spark, tmp_dir, users=[_user(1, 4999, None), _user(2, 5000, None)], posts=[
        _post(10, 1, OwnerUserId=1), _post(11, 1, OwnerUserId=2), _post(12, 1, OwnerUserId=2),
        _post(13, 1, OwnerUserId=3), _post(14, 1, OwnerUserId=3), _post(15, 1, OwnerUserId=3), _post(16, 1)])
    assert rows(activity.user_activity_bins(spark, d), "user_id", "reputation", "num_posts", "bin") == [
        (1, 4999, 1, "belowAverage"), (2, 5000, 2, "aboveAverage"), (3, None, 3, "aboveAverage")]
    assert rows(activity.reputation_threshold_bins(spark, d), "user_id", "bin") == [
        (1, "belowAverageReputation"), (2, "aboveAverageReputation")]
    assert rows(activity.activity_cohort_reputation(spark, d), "bin", "mean_reputation") == [
        ("aboveAverage", 5000.0), ("belowAverage", 4999.0)]
    assert rows(posts.mean_posts_per_owner(spark, d), "total_posts", "owners", "mean_posts") == [(6, 3, 2.0)]


def test_binned_lines(spark, tmp_dir):
    lines = ["7\treputation:1500\tnumOfPosts:4", "8\treputation:null\tnumOfPosts:1", "x9\treputation:3",
             "10\tnumOfPosts:2", "11\treputation: 12 \tnumOfPosts:n/a", "12", "-1\treputation:7\treputation:9"]
    d = write_tables(spark, tmp_dir, bin_lines=[{"bin": "aboveAverage", "line": s} for s in lines])
    assert rows(activity.read_binned_users(spark, d), "user_id", "reputation", "num_posts") == [
        (-1, 7, None), (7, 1500, 4), (8, None, 1), (10, None, 2), (11, 12, None), (12, None, None)]
    assert rows(activity.mean_reputation_per_bin(spark, d), "bin", "mean_reputation") == [
        ("aboveAverage", (7 + 1500 + 12) / 3)]


def test_first_answer_delay(spark, tmp_dir):
    d = write_tables(spark, tmp_dir, posts=[
        _post(1, 1, CreationDate=ts("2011-01-01 00:00:00")),
        _post(3, 2, ParentId=1, CreationDate=ts("2010-12-31 23:59:59.500")),
        _post(2, 2, ParentId=1, CreationDate=ts("2010-12-31 23:59:59.500")),
        _post(4, 1, CreationDate=ts("2011-01-01 00:00:00"))])
    assert rows(posts.first_answer_delay(spark, d), "Id", "first_answer_id", "delay_seconds") == [(1, 2, -0.5)]


def test_generator_is_repeatable(spark, tmp_dir):
    d = write_tables(spark, tmp_dir, vocab_lines=[{"line_no": 1, "line": "alpha beta  beta"},
                                                  {"line_no": 2, "line": ""}, {"line_no": 3, "line": "\tgamma"}])
    a = comments.generate_random_comments(spark, d, partitions=3, rows_per_partition=50, seed=4)
    ra = sorted(map(tuple, a.collect()))
    assert len(ra) == 150
    assert ra == sorted(map(tuple, comments.generate_random_comments(spark, d, 3, 50, 4).collect()))
    assert ra != sorted(map(tuple, comments.generate_random_comments(spark, d, 3, 50, 5).collect()))
    for r in a.collect():
        ws = r["Text"].split(" ")
        assert 1 <= len(ws) <= 30 and set(ws) <= {"alpha", "beta", "gamma"}
        assert 0 <= r["Id"] < 100000 and 0 <= r["PostId"] < 10000 and 0 <= r["Score"] < 100
        assert dt.datetime(2008, 1, 1) <= r["CreationDate"] < dt.datetime(2017, 1, 1)
        assert r["CreationDate"].microsecond % 1000 == 0


def test_comment_gaps_inside_and_across_hours(spark, tmp_dir):
    times = ["2011-01-01 10:00:00", "2011-01-01 10:50:00", "2011-01-01 12:10:00", "2011-01-01 12:10:00",
             "2011-01-03 12:10:00.500"]
    cs = [{"Id": i, "PostId": 1, "UserId": 8, "CreationDate": ts(t)} for i, t in enumerate(times)]
    cs.append({"Id": 99, "PostId": 1, "UserDisplayName": "solo", "CreationDate": ts("2012-01-01 00:00:00")})
    d = write_tables(spark, tmp_dir, comments=cs)
    got = rows(comments.user_comment_gaps(spark, d), "user_key", "n_comments", "longest_gap_seconds")
    assert got == [("8", 5, 2 * 86400 + 0.5), ("solo", 1, None)]


def test_sample_and_shuffle_do_not_depend_on_the_folder(spark, sf001, tmp_dir):
    import shutil

    shutil.copy(f"{sf001}/comments.parquet", f"{tmp_dir}/comments.parquet")
    here, there = (sorted(map(str, comments.sample_comments(spark, d).collect())) for d in (sf001, tmp_dir))
    assert here == there
    order = [tuple(r) for r in comments.anonymize_comments(spark, tmp_dir).collect()]
    assert order == [tuple(r) for r in comments.anonymize_comments(spark, sf001).collect()]
    assert sum(a == b for a, b in zip(order, order[1:], strict=False)) < 5


def test_an_interrupted_merge_is_not_in_the_way(spark, tmp_dir):
    from forumops.sources.tables import flat_schema
    from forumops.streaming import loads

    schema, table = flat_schema("k bigint, t int"), f"{tmp_dir}/state"
    rows = lambda *r: spark.createDataFrame(r, schema)
    rows((9, 9)).write.parquet(f"{table}/delta=000000001/attempt=cut")
    loads.upsert_latest(spark, table, rows((1, 1), (2, 1)), "k", "t")
    rows((9, 9)).write.parquet(f"{table}/base=000000002/attempt=cut")
    loads.compact(spark, table, schema, "k", "t")
    loads.upsert_latest(spark, table, rows((1, 2)), "k", "t")
    assert sorted(map(tuple, loads.read_current_state(spark, table, schema, "k", "t").collect())) == [(1, 2), (2, 1)]
