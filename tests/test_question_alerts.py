"""Alerts for unanswered questions, over made-up posts in several orders of arrival."""

import datetime as dt
import itertools
import os

import pytest

from forumops.sources.tables import POSTS
from forumops.streaming import questions


def post(i, kind, when, parent=None):
    row = dict.fromkeys(POSTS.fieldNames()) | {"Id": i, "PostTypeId": kind, "ParentId": parent, "CreationDate": dt.datetime.fromisoformat(when),
                                               "Title": f"title {i}" if kind == 1 else None}
    return tuple(row.values())


#: 1 is answered in time, 2 too late, 3 never, 4 is not due yet, 5 by a post dated before it.
ROWS = [post(1, 1, "2011-01-01 10:00"), post(2, 1, "2011-01-01 11:00"), post(3, 1, "2011-01-02 10:00"), post(4, 1, "2011-01-09 10:00"),
        post(5, 1, "2011-01-03 10:00"), post(11, 2, "2011-01-02 09:59", 1), post(12, 2, "2011-01-02 11:00", 2),
        post(15, 2, "2011-01-01 10:00", 5), post(20, 6, "2011-01-09 11:00"), post(30, 2, "2011-01-01 00:00", 99), post(31, 2, "2011-01-01 00:00")]


def arrive(spark, folder, rows):
    spark.createDataFrame(rows, POSTS).coalesce(1).write.mode("append").parquet(folder)


def alerts(spark, tmp_dir, **options):
    return {r.Id: (r.Title, r.due_time) for r in questions.read_question_alerts(spark, f"{tmp_dir}/out", **options).collect()}


@pytest.mark.parametrize("order", [1, -1])
def test_any_order_of_arrival_and_restarts_give_the_same_alerts(spark, tmp_dir, order):
    for batch in itertools.batched(ROWS[::order], 4):
        arrive(spark, f"{tmp_dir}/in", [*batch, batch[0]])
        questions.run_question_alerts(spark, f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/checkpoint").awaitTermination()
    assert alerts(spark, tmp_dir) == {2: ("title 2", dt.datetime(2011, 1, 2, 11)), 3: ("title 3", dt.datetime(2011, 1, 3, 10))}
    assert set(alerts(spark, tmp_dir, wait_hours=1)) == {1, 2, 3, 4}


def test_a_late_answer_withdraws_the_alert(spark, tmp_dir):
    run = lambda: questions.run_question_alerts(spark, f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/checkpoint").awaitTermination()
    os.makedirs(f"{tmp_dir}/in")
    arrive(spark, f"{tmp_dir}/in", ROWS[:2])
    run()
    assert alerts(spark, tmp_dir) == {}
    arrive(spark, f"{tmp_dir}/in", [ROWS[8]])
    run()
    assert set(alerts(spark, tmp_dir)) == {1, 2}
    questions.compact_question_alerts(spark, f"{tmp_dir}/out")
    arrive(spark, f"{tmp_dir}/in", [ROWS[5]])
    run()
    assert set(alerts(spark, tmp_dir)) == {2}
