import random

import numpy as np
from near_rows import component_of

from forumops.llm import near_vectors, small_worlds


def clusters(seed, groups, size, width=24, spread=0.035):
    """Made-up vectors: groups around random centres, at cosines on both sides of 0.98."""
    rnd = np.random.default_rng(seed)
    centres = rnd.normal(size=(groups, width))
    return (centres[:, None, :] + rnd.normal(size=(groups, size, width)) * spread * np.linalg.norm(centres, axis=1)[:, None, None] / 2).reshape(-1, width)


def test_graph_finds_the_nearest():
    vectors = clusters(3, 300, 8, spread=0.2)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = small_worlds.SmallWorld(vectors)
    near, _ = graph.search(vectors[::7], 20)
    truth = np.argsort(-(vectors[::7] @ vectors.T), axis=1)[:, :10]
    found = [len(set(graph.order[a[a >= 0]]) & set(b)) for a, b in zip(near, truth, strict=True)]
    assert np.mean(found) >= 9.8


def test_large_group_does_not_hide_missed_pairs():
    group, pairs = clusters(5, 1, 1200, spread=0.01), clusters(6, 100, 2, spread=0.01)
    vectors = np.concatenate([group, pairs])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = small_worlds.SmallWorld(vectors)
    # A made-up fault: no link leads to the second vector of any pair.
    lost = (graph.order >= 1200) & (graph.order % 2 == 1)
    for links in graph.layers:
        links[lost[links] & (links >= 0)] = -1
    found = {(int(a), int(b)) for i, j in small_worlds.close_pairs(graph, vectors, np.arange(1400), 0.98) for a, b in zip(i, j, strict=True)}
    truth = set(zip(*(x.tolist() for x in np.nonzero(vectors @ vectors.T >= 0.98)), strict=True))
    assert len(truth) > 1200 * 1200 and truth <= found


def test_equals_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "SHARD_ROWS", 300)
    monkeypatch.setattr(near_vectors, "QUERY_ROWS", 250)
    rnd = random.Random(1)
    vectors = [v.tolist() for v in clusters(1, 120, 6)]
    vectors += vectors[:40] + [vectors[5]] * 60 + [[2 * x for x in vectors[9]]]
    nan = float("nan")
    rows = [(3 * k, None if k % 50 == 7 else k % 2 if k % 3 else 0, v) for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [nan] * 24, [1.0, None], [float("inf")] * 24, [1.0], [3.0]]
    rows += [(100_000 + k, 0, v) for k, v in enumerate(odd)]
    rnd.shuffle(rows)
    usable = [r for r in rows if r[1] is not None and r[2] and None not in r[2] and np.isfinite(r[2]).all() and any(r[2])]
    links = []
    for k, (a, label, v) in enumerate(usable):
        for b, other, w in usable[:k]:
            if label == other and len(v) == len(w) and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                links.append((a, b))
    label = component_of([r[0] for r in rows], links)
    n = {r[0]: 0 for r in rows}
    for pair in links:
        for x in pair:
            n[x] += 1
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").repartition(3)
    got = near_vectors.near_vectors(table).collect()
    assert len(got) == len(rows) and len(set(label.values())) < len(rows) - 100
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (n[i], label[i]) for i in n}
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_empty_table(spark):
    assert near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, label int, embedding array<float>")).collect() == []
