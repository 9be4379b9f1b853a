"""Authority against a dense solution, on a small made-up set of posts."""

import numpy as np
from tables import write_tables

from forumops.plans.answerers import answerer_authority


def test_authority_solves_its_equation(spark, tmp_dir):
    rnd = np.random.default_rng(4)
    posts, links = [], []
    for k in range(60):
        asker = int(rnd.integers(1, 15)) if k % 9 else None
        posts.append({"Id": k, "PostTypeId": 1, "OwnerUserId": asker})
        for a in range(int(rnd.integers(0, 5))):
            user = 8 if a == 0 else int(rnd.integers(5, 25))
            posts.append({"Id": 1000 + 10 * k + a, "PostTypeId": 2, "ParentId": k, "OwnerUserId": user})
            if asker not in (None, user):
                links.append((asker, user))
    posts += posts[:20] + [{"Id": 9000, "PostTypeId": 2, "ParentId": 77777, "OwnerUserId": 3}, {"Id": 9001, "PostTypeId": 2, "ParentId": 1}]
    ids = sorted({x for pair in links for x in pair})
    step = np.zeros((len(ids), len(ids)))
    for a, b in links:
        step[ids.index(b), ids.index(a)] += 1
    out = step.sum(axis=0)
    step = np.where(out > 0, step / np.maximum(out, 1), 1 / len(ids))
    truth = np.linalg.solve(np.eye(len(ids)) - 0.85 * step, np.full(len(ids), 0.15 / len(ids)))
    got = {r.user_id: r for r in answerer_authority(spark, write_tables(spark, tmp_dir, posts=posts)).collect()}
    assert sorted(got) == ids
    assert np.allclose([got[i].authority for i in ids], truth, rtol=1e-3)
    assert [got[i].n_answers for i in ids] == [sum(b == i for _, b in links) for i in ids]


def test_no_answers(spark, tmp_dir):
    assert answerer_authority(spark, write_tables(spark, tmp_dir)).collect() == []
