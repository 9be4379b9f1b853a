import glob

from forumops.llm.components import components


def test_small_graphs_leave_few_files(spark):
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    stored = lambda: len(glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/**/part-*", recursive=True))
    files = stored()
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        found = components(spark.range(1, 399).selectExpr("id AS a", "id - id % 7 AS b")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert all(r["component"] == r["node"] - r["node"] % 7 for r in found) and len(found) == 399
    assert stored() - files < 2 * 64
