import itertools
import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from forumops.llm import length_buckets, word_tokens
from forumops.llm.byte_bpe import read_vocabulary


def padding(lengths, counts, bounds):
    return sum(n * (min(b for b in bounds if b >= x) - x) for x, n in zip(lengths, counts, strict=True))


def test_boundaries_have_the_least_padding():
    rnd = random.Random(2)
    for _ in range(60):
        lengths = sorted(rnd.sample(range(1, 60), rnd.randrange(1, 9)))
        counts = [rnd.randrange(1, 20) for _ in lengths]
        for buckets in (1, 2, 3, 12):
            bounds = length_buckets.best_boundaries(lengths, counts, buckets)
            every = [[*c, lengths[-1]] for k in range(min(buckets, len(lengths))) for c in itertools.combinations(lengths[:-1], k)]
            assert len(bounds) <= buckets and padding(lengths, counts, bounds) == min(padding(lengths, counts, b) for b in every)
    assert length_buckets.best_boundaries([], [], 4) == []


def test_batches_hold_every_row_within_the_budget(spark, monkeypatch):
    monkeypatch.setattr(length_buckets, "SHARD_ROWS", 100)
    texts = [None, "", "a b", "a b"] + ["x " * (k * k % 700) for k in range(1500)]
    docs = spark.createDataFrame([(k // 2, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, bucket int")
    rows = length_buckets.pack(docs, F.regexp_count("text", F.lit(r"\w+|[^\w\s]")), buckets=5, budget=512, step=4).collect()
    assert len(rows) == len(texts)
    assert sorted(r.n_tokens for r in rows) == sorted((t or "").count("x") or (t or "").count(" ") * 2 for t in texts)
    batches = {}
    for r in rows:
        assert 0 <= r.padded_tokens - r.n_tokens and r.padded_tokens % 4 == 0
        batches.setdefault((r.bucket, r.batch), []).append(r.padded_tokens)
    for (bucket, _), sizes in batches.items():
        assert len(set(sizes)) == 1 and (sum(sizes) <= 512 or (bucket == -1 and len(sizes) == 1))
    for bucket in {b for b, _ in batches} - {-1}:
        full = [len(v) for (b, _), v in sorted(batches.items()) if b == bucket]
        assert len(set(full[:-1])) <= 1 and full[-1] <= full[0]


def test_lengths_are_the_tokens_of_whole_texts(spark, tmp_dir):
    # Made-up texts; the first is an unbroken run of letters and digits, as in encoded files.
    rnd = random.Random(4)
    texts = ["".join(rnd.choices("abcdefghijklmnopqrstuvwxyzABCDEFGH0123456789", k=n)) for n in (30_000, 9000)] + ["It's unquestionably so. " * 300, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = {k: len(library.encode(t or "", add_special_tokens=False).ids) for k, t in enumerate(texts)}
    rows = length_buckets.document_batches(spark, tmp_dir).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == expected and expected[0] > 16_384
    assert {r.doc_id for r in rows if r.bucket == -1} == {0}
    packed = corpus_pipeline.training_batches(spark, docs, tmp_dir).collect()
    assert sorted(packed) == sorted(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert length_buckets.pack(docs, F.length("text")).collect() == []


def test_counting_remembers_a_bounded_number_of_words():
    counts = word_tokens.WordCounts(read_vocabulary(None, "byte_bpe_50k.json"))
    for start in range(0, 450_000, 50_000):
        counts.count(" ".join(str(n) for n in range(start, start + 50_000)))
    assert len(counts) + len(counts.older) <= 400_000
