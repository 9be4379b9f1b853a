import random

import pytest

from forumops.llm import inner_products


@pytest.mark.parametrize("rows, blocks", [(400, False), (400, True), (9, False)])
def test_equals_all_products(spark, monkeypatch, rows, blocks):
    if blocks:
        monkeypatch.setattr(inner_products, "CANDIDATE_ROWS", 90)
        monkeypatch.setattr(inner_products, "QUERY_ROWS", 15)
    monkeypatch.setattr(inner_products, "STEP", 32)
    rnd = random.Random(rows)
    vectors = [(k, [rnd.randrange(-3, 4) * (1 + k % 3) for _ in range(6 if k % 7 else 4)]) for k in range(rows)]
    vectors += [(rows + k, [2, 2, 2, 2, 2, 2]) for k in range(rows // 4)] + [(-5, [0] * 6)]
    frame = spark.createDataFrame(vectors, "id long, vector array<long>")
    got = {}
    for r in inner_products.top_products(frame, frame.where("id % 5 = 0"), k=12).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.id, r.score))
    expected = {q: sorted(((i, sum(a * b for a, b in zip(v, w))) for i, w in vectors if i != q), key=lambda x: (-x[1], x[0]))[:12]
                for q, v in vectors if q % 5 == 0}
    assert got == expected


def test_unusable_vectors_take_no_part(spark, tmp_dir):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.51]), (20, None), (40, [nan, 1.0]), (60, [1.0, None]), (80, [inf, 1.0]), (1, [-0.01, 1.0]), (2, []), (3, [1.0, 0.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_dir}/embeddings.parquet")
    got = [tuple(r) for r in inner_products.embedding_inner_products(spark, tmp_dir).collect()]
    assert sorted(got) == [(0, 1, 3, 64 * 64), (0, 2, 1, 32 * 64 - 64)]
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{tmp_dir}/none/embeddings.parquet")
    assert inner_products.embedding_inner_products(spark, f"{tmp_dir}/none").collect() == []
