import os
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_most_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, counts = docs.dtypes, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.store(stage(spark, docs, sf001), "test")
        assert docs.dtypes == columns, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[1] >= 0.98 * counts[0] and counts[-1] > 0.6 * counts[0]
    assert docs.select("text").distinct().count() > 0.95 * counts[-1]


def test_documents_without_language_labels_stay(spark, sf001, tmp_dir):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(200).withColumn("lang", F.lit(None).cast("string"))
    for name, rows in (("unlabelled", docs), ("empty", docs.limit(0))):
        rows.write.parquet(f"{tmp_dir}/{name}/documents.parquet")
        spark.read.parquet(f"{sf001}/labels.parquet").limit(0).write.parquet(f"{tmp_dir}/{name}/labels.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_dir}/unlabelled").count() > 100
    assert corpus_pipeline.run(spark, f"{tmp_dir}/empty").collect() == []


def test_no_passage_of_over_fifty_words_is_left_twice(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = corpus_pipeline.without_repeated_passages(spark, docs, sf001).collect()
    seen = Counter(run for r in rows for run in {tuple(w[k: k + 51]) for w in [(r.text or "").split()] for k in range(len(w) - 50)})
    assert rows and max(seen.values()) == 1 and all((r.text or "x").strip() for r in rows)


def test_whole_run_on_odd_documents(spark, data_root):
    rows = corpus_pipeline.run(spark, os.path.join(data_root, "odd")).collect()
    assert len({r.doc_id for r in rows}) == len(rows) > 500 and all(r.padded_tokens >= r.n_tokens for r in rows)
