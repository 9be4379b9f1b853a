import random

from forumops.llm import text_quality as quality


def texts(seed, n):
    """Made-up rated texts: shouting costs one point, the word "grumble" another."""
    rnd, rows = random.Random(seed), []
    for k in range(n):
        words = [rnd.choice(["river", "stone", "light", "field", "paper", "winter", "garden"]) + rnd.choice(["", "s"]) for _ in range(60)]
        bad, loud = rnd.random() < 0.3, rnd.random() < 0.3
        if bad:
            words[rnd.randrange(60)] = "grumble"
        rows.append((k, " ".join(w.upper() + "!!" if loud else w for w in words), 2 - bad - loud))
    return rows


def test_held_out_grades(spark):
    schema = "doc_id long, text string, grade int"
    known, fresh = spark.createDataFrame(texts(1, 800), schema), texts(2, 300)
    model = quality.train(known, known)
    assert list(model.thresholds) == sorted(model.thresholds)
    rows = quality.grade(spark.createDataFrame(fresh, schema), model).collect()
    assert sum(round(r.expected_grade) == r.grade for r in rows) > 0.9 * len(rows)
    assert sum(r.accepted for r in rows if r.grade == 2) > 0.97 * sum(r.grade == 2 for r in rows)
    assert sum(r.accepted for r in rows if r.grade < 2) < 0.2 * sum(r.grade < 2 for r in rows)


def test_odd_texts_and_missing_ratings(spark):
    rows = [(1, None, 1, 5.0), (2, "", 0, 5.0), (3, "a b", None, 5.0), (3, "word " * 100_000, 1, 5.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int, p_best double")
    model = quality.train(docs, docs)
    graded = quality.grade(docs, model).collect()
    assert len(graded) == 4 and all(0 <= r.p_best <= 1 for r in graded)
    empty = docs.where("false")
    assert quality.train(empty, empty) is None and quality.grade(empty, model).collect() == []
    assert all(r.accepted and r.p_best is None for r in quality.grade(docs, None).collect())
