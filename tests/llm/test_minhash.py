from near_rows import brute_force, edited_copies

from forumops.llm import minhash

ODD = [None, "", " \n\t", "one", "ONE", "one two", "one two three", "one two three one two three",
       "two one", "one two three", "é É", " ", "a b", "a b c d " * 5000]


def check(spark, texts, size, percent, **options):
    rows = [(7 * k + 3, t, "extra") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string").repartition(3)
    got = minhash.near_duplicates(docs, size=size, percent=percent, **options).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force([r[:2] for r in rows], size, percent)
    assert len(got) == len(rows) and all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_equals_comparison_of_all_pairs(spark):
    check(spark, ODD + edited_copies(1, groups=30, copies=6) + edited_copies(2, groups=1, copies=80), 3, 85)
    check(spark, ODD + edited_copies(3, groups=20, copies=5), 5, 80)


def test_large_family_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_TEXTS", 20)
    check(spark, edited_copies(4, groups=2, copies=90), 3, 85)


def test_texts_of_a_large_family_seldom_travel(spark, monkeypatch):
    met = []

    def counted(docs, places, *options):
        met.append(places.count())
        return compare(docs, places, *options)

    compare = minhash.compare
    monkeypatch.setattr(minhash, "BLOCK_TEXTS", 20)
    monkeypatch.setattr(minhash, "compare", counted)
    check(spark, edited_copies(6, groups=1, copies=700), 3, 70)
    # 35 blocks: comparing each with each would place every text 35 times.
    assert len(met) == 3 and sum(met) < 5 * 700


def test_families_of_unlike_texts_in_several_blocks(spark, monkeypatch):
    # One half of each text is common to all, so they share buckets, but only some pairs are linked.
    monkeypatch.setattr(minhash, "BLOCK_TEXTS", 15)
    common = " ".join(f"c{k}" for k in range(150))
    check(spark, [f"{common} {t}" for t in edited_copies(7, groups=40, copies=4, length=100)], 3, 85)


def test_no_link_is_lost_at_a_low_threshold(spark):
    # Pairs of texts that share just over 60 % of their words.
    texts = []
    for k in range(400):
        common, own = [f"c{k}w{i}" for i in range(61)], [[f"{side}{k}w{i}" for i in range(19)] for side in "ab"]
        texts += [" ".join(common + o) for o in own]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = minhash.near_duplicates(docs, size=1, percent=60).collect()
    assert {r.doc_id: r.component_id for r in rows} == {k: k - k % 2 for k in range(len(texts))}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert minhash.near_duplicates(docs).collect() == []


def test_fewest_matches_grows_with_the_number_compared():
    least = minhash.fewest_matches(0.85, 1e-4)
    assert len(least) == 8 and list(least) == sorted(least) and 0.5 < least[-1] / 128 < 0.85


def test_only_wanted_texts_are_moved(spark):
    docs = spark.range(20_000).selectExpr("id", "concat('text ', id) AS text")
    ids = spark.range(0, 20_000, 100)
    kept = {r.id for r in minhash.wanted(docs, ids).collect()}
    assert kept >= set(range(0, 20_000, 100)) and len(kept) < 400


def test_an_id_in_many_places_enters_the_filter_once(spark, monkeypatch):
    repeats, build = [], minhash.bloom.build_bloom

    def counted(ids, *rest):
        repeats.append(ids.count() - ids.select("id").distinct().count())
        return build(ids, *rest)

    monkeypatch.setattr(minhash.bloom, "build_bloom", counted)
    check(spark, edited_copies(4, groups=3, copies=8), 3, 85)
    assert repeats and not any(repeats)
