"""The jobs over whole document tables, with the thresholds they are run with. All texts are made up."""

import hashlib
import json
import random

import numpy as np

from forumops.llm import byte_bpe, minhash, near_vectors, piece_counts, repeated_text, text_quality


def words(rnd, n):
    return ["".join(rnd.choices("abcdefghij", k=5)) for _ in range(n)]


def test_near_duplicate_documents_link_from_85_percent_of_three_word_runs(spark, tmp_dir):
    rnd = random.Random(1)
    base = words(rnd, 102)  # 100 runs of three words
    texts = [" ".join(base), " ".join(base[8:]).upper(), " ".join(base[:-17]), " ".join(words(rnd, 60)), None]
    spark.createDataFrame([(k + 5, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, id string").write.parquet(f"{tmp_dir}/documents.parquet")
    rows = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicate_documents(spark, tmp_dir).collect()}
    # 92 of 100 runs are shared with the second text, 83 with the third.
    assert rows == {5: (100, 5, True), 6: (92, 5, False), 7: (83, 7, True), 8: (58, 8, True), 9: (0, 9, True)}


def test_document_repeats_remove_from_400_bytes(spark, tmp_dir):
    rnd = random.Random(2)
    letters = lambda n: "".join(rnd.choices("abcdefghij ", k=n))
    long, short = letters(400), letters(399)
    texts = ["<" + long + ">", "(" + long + ")", "<" + short + ">", "(" + short + ")", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    rows = {r.doc_id: tuple(r)[1:] for r in repeated_text.document_repeats(spark, tmp_dir).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert rows == {0: (402, 400, 1, digest("<>")), 1: (402, 400, 1, digest("()")), 2: (401, 0, 0, digest(texts[2])),
                    3: (401, 0, 0, digest(texts[3])), 4: (0, 0, 0, digest(""))}


def test_near_duplicate_embeddings_link_from_a_cosine_of_098(spark, tmp_dir):
    angle = lambda cosine: [float(cosine), float(np.sqrt(1 - cosine**2)), 0.0]
    vectors = [(1, [1.0, 0.0, 0.0], 1), (2, angle(0.9801), 1), (3, angle(0.9801), 2), (4, [0.9799, 0.0, -angle(0.9799)[1]], 1), (5, [2.0, 0.0, 0.0], None),
               (6, [0.0, 0.0, 0.0], 1), (7, None, 1)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_dir}/embeddings.parquet")
    rows = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_duplicate_embeddings(spark, tmp_dir).collect()}
    assert rows == {1: (1, 1, True), 2: (1, 1, False)} | {k: (0, k, True) for k in range(3, 8)}


def test_document_piece_counts_take_the_longest_piece_first(spark, tmp_dir):
    texts = ["It's unquestionably so,  42 times!", "", None, "\n" * 9 + "ééß日本" * 5]
    spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, n_tokens int").write.parquet(f"{tmp_dir}/documents.parquet")
    letters = byte_bpe.letter_bytes()
    pieces = {bytes(map(letters.__getitem__, p)) for p in json.loads(byte_bpe.read_vocabulary(None, "byte_bpe_50k.json"))["model"]["vocab"] if "<|" not in p}

    def greedy(word):
        n = 0
        while word:
            word, n = word[max(k for k in range(1, len(word) + 1) if word[:k] in pieces):], n + 1
        return n

    expected = {k: sum(greedy(w.encode()) for part in byte_bpe.words_of(t or "") for w in part) for k, t in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in piece_counts.document_piece_counts(spark, tmp_dir).collect()} == expected


def test_document_quality_tells_good_documents_from_others(spark, sf001):
    rows = text_quality.document_quality(spark, sf001).join(text_quality.document_ratings(spark, sf001), "doc_id").collect()
    accepted = {best: [r.accepted for r in rows if (r.grade == 2) == best] for best in (True, False)}
    assert sum(accepted[True]) > 0.97 * len(accepted[True]) and sum(accepted[False]) < 0.2 * len(accepted[False])
