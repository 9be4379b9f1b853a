from pyspark.sql import functions as F

from forumops.llm import language


def test_held_out_accuracy(spark, sf001):
    rows = language.document_languages(spark, sf001).join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").collect()
    right = [r.lang == r.lang_pred for r in rows]
    assert len(rows) > 200 and sum(right) / len(right) > 0.97
    assert sum(r.accepted for r in rows) / len(rows) > 0.98


def test_odd_texts_keep_their_other_columns(spark, sf001):
    model = language.train(spark.read.parquet(f"{sf001}/documents.parquet"), rows=400)
    texts = [None, "", "123 !!", "l", "é", "der die das und nicht " * 30_000]
    docs = spark.createDataFrame([(k, t, 9) for k, t in enumerate(texts)], "doc_id long, text string, score int")
    rows = sorted(language.identify(docs, model).collect())
    assert [r.lang_pred == "und" for r in rows] == [True, True, True, False, False, False]
    assert [r.text for r in rows] == texts and all(0 <= r.score <= 1 for r in rows)
    assert not any(r.accepted for r in rows[:3]) and rows[5].lang_pred == "de"
    assert rows[5].score > 0.9


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "text", None), (2, "12", None), (3, None, None)], "doc_id long, text string, lang string")
    assert language.train(docs) is None
    rows = sorted(language.identify(docs, None).collect())
    assert [(r.lang_pred, r.score, r.accepted) for r in rows] == [("und", 0.0, True), ("und", 0.0, False), ("und", 0.0, False)]
    assert language.identify(docs.where(F.lit(False)), None).collect() == []
