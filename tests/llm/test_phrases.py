import os
import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from forumops.llm import phrases
from forumops.llm.counting_filter import CountingFilter, permute


def plain_collocations(docs, least=10, share=50, top=2000):
    """The same by counting every phrase of every text."""
    counts = defaultdict(Counter)
    for lang, text in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[k: k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        n = sum(a for p, a in f.items() if len(p) == 1)
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = defaultdict(int)
        for p, a in often.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    longer[part] = max(longer[part], a)
        rows = []
        for p, a in often.items():
            if 100 * longer[p] < share * a:
                s, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-s, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, n, -s) for rank, (s, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def test_permutation_is_one_to_one():
    for bits, size in ((1, 2), (5, 2), (3, 3), (21, 3), (32, 3), (32, 2)):
        rest = bits * (size - 1)
        rnd = np.random.default_rng(1)
        a, b = (rnd.integers(0, 2**w, 3000, dtype=np.uint64) for w in (bits, min(rest, 63)))
        x, y = permute(a, b, bits, rest)
        assert int(x.max()) < 2**bits and int(y.max()) < 2**rest
        back = permute(x, y, bits, rest, back=True)
        assert (back[0] == a).all() and (back[1] == b).all()


@pytest.mark.parametrize("bits", [1, 4, 20, 23, 32])
def test_merged_filters_count_exactly(bits):
    rnd = random.Random(bits)
    ids = [rnd.randrange(2**bits) for _ in range(12)]
    for size in (2, 3):
        counting, total, parts = CountingFilter(size, bits, 3), Counter(), defaultdict(list)
        for _ in range(4):
            rows = [tuple(rnd.choices(ids, k=size)) for _ in range(600)] + [(ids[0],) * size] * 400
            total.update(rows)
            for part, fields in counting.build([np.array(c) for c in zip(*rows, strict=True)]):
                parts[part].append(fields)
        found = {}
        for part, fields in parts.items():
            columns, n = counting.merge(part, fields, 3)
            found |= dict(zip(zip(*(c.tolist() for c in columns), strict=True), n.tolist(), strict=True))
        assert found == {k: v for k, v in total.items() if v >= 3}


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    for name, value in (("BLOCK", 2000), ("SHARD_ROWS", 5), ("RANGE_WORDS", 400)):
        monkeypatch.setattr(phrases, name, value)
    rnd = random.Random(9)
    words = ["the", "The", "of", "new", "york", "times", "é", "É", "a\xa0b", "\x00", "x-y"]
    ends = [" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\x0b", "!"]
    texts = [None, "", ".,;", " \t "] + ["".join(rnd.choice(words) + rnd.choice(ends) for _ in range(rnd.randrange(120))) for _ in range(300)]
    texts += ["new york times " * 400, "no end of a piece here " * 200]
    docs = [(rnd.choice(["en", "en", "en", "fr", None]), t, 1, 2) for t in texts]
    got = phrases.collocations(spark.createDataFrame(docs, "lang string, text string, word int, n int").repartition(4), top=60)
    assert sorted(map(tuple, got.collect())) == plain_collocations([d[:2] for d in docs], top=60)


def test_scores_are_exact_for_large_counts(spark):
    for a, left, right in ((10**15 + 7, 10**15 + 9, 10**15 + 11), (3 * 10**9 + 1, 9 * 10**15, 4 * 10**9), (10, 10, 10)):
        row = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(phrases.score("a", "l", "r")).first()
        assert row[0] == 1_000_000 * a * a // (left * right)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_phrases_of_the_documents(spark, data_root, folder):
    docs = duckdb.sql(f"SELECT lang, text FROM '{os.path.join(data_root, folder)}/documents.parquet'").fetchall()
    rows = phrases.document_phrases(spark, os.path.join(data_root, folder)).collect()
    assert rows and sorted(map(tuple, rows)) == plain_collocations(docs)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
