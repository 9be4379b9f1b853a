import hashlib
import random

import numpy as np

from forumops.llm import periodic_runs


def plain_runs(words, times=4, least=6):
    """All runs, by trying every period at every start."""
    found, n = {}, len(words)
    for q in range(1, n // times + 1):
        start = 0
        while start + q < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            if end - start >= max(least, times * q):
                found.setdefault((start, end), q)
            start = max(start + 1, end - q + 1)
    return sorted((a, b - a, q) for (a, b), q in found.items())


def plain_collapse(words, found):
    gone = {i for start, length, q in found for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_text(rnd):
    """Words from a small set, with stretches that repeat."""
    words = []
    while rnd.random() < 0.85:
        part = rnd.choices("abcd"[: rnd.randrange(1, 5)], k=rnd.choice([1, 2, 3, 7, 40]))
        words += (part * rnd.choice([1, 1, 3, 4, 5, 9, 60]))[: rnd.choice([10, 50, 700])]
        words += rnd.choices("abcdefgh", k=rnd.randrange(3))
    return words


def test_extensions_equal_a_word_by_word_comparison():
    rnd = random.Random(3)
    for size in (1, 2, 30, 31, 32, 500, 3000):
        words = np.array((rnd.choices(range(2), k=rnd.randrange(1, 90)) * size)[:size] + [9], dtype=np.int32)
        i, j = (np.array(rnd.choices(range(len(words)), k=300)) for _ in range(2))
        i, j = i[i != j], j[i != j]
        for a, b, got in zip(i, j, periodic_runs.Extensions(words).of(i, j), strict=True):
            expected = 0
            while max(a, b) + expected < len(words) and words[a + expected] == words[b + expected]:
                expected += 1
            assert got == expected


def test_runs_equal_those_of_every_period(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "PAIRS", 500)
    monkeypatch.setattr(periodic_runs, "BLOCK", 5000)
    rnd = random.Random(8)
    texts = [made_up_text(rnd) for _ in range(400)] + [["z"] * 1500, [], ["a"] * 5, ["a"] * 6, ["a", "b"] * 4, ["a", "b"] * 3 + ["a"], ["é", "É"] * 9]
    rows = [(k, "\t".join(t), 7) for k, t in enumerate(texts)]
    got = {r.doc_id: r for r in periodic_runs.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()}
    assert len(got) == len(texts)
    for k, words in enumerate(texts):
        expected = plain_runs(words)
        assert [tuple(r) for r in got[k].runs] == expected, (k, words)
        assert got[k].collapsed == plain_collapse(words, expected)


def test_summary_names_the_run_with_the_most_periods(spark):
    # Made-up texts: no words, no run, two runs of equal exponent, odd white space, repeated rows.
    texts = [None, "", " \n", "a b c", "a a a a a a x b c b c b c b c b c b c", "q\x0b q\x0c q\r\nq q q\xa0 q q"]
    rows = periodic_runs.run_summary(spark.createDataFrame([(k, t) for k, t in enumerate(texts)] + [(3, "a b c")], "doc_id long, text string")).collect()
    assert len(rows) == 7
    got = {r.doc_id: r for r in rows}
    for k, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        expected = plain_runs(words)
        top = max(expected, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None, None, None))
        assert (got[k].n_runs, got[k].start, got[k].length, got[k].period) == (len(expected), *top)
        assert got[k].exponent_milli == (1000 * top[1] // top[2] if expected else None)
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert got[k].runs_sha256 == digest("".join(f"{a},{n},{q}\n" for a, n, q in expected))
        assert got[k].collapsed_sha256 == digest(plain_collapse(words, expected))
    assert got[4].n_runs == 2 and got[4].start == 0 and got[5].n_runs == 0


def test_empty_table(spark):
    assert periodic_runs.run_summary(spark.createDataFrame([], "doc_id long, text string")).collect() == []
