"""No task gets more of a long log than its share, however well the log compresses."""

import pytest
from pyspark.sql import functions as F

from helpers import keypress_log, log_line
from typelens import session
from typelens.operators import events as ev
from typelens.operators.sessions import out_of_order_sessions

KEY = "spark.sql.maxConcurrentOutputFileWriters"


def largest_share(rows):
    return rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture()
def log(spark, monkeypatch):
    monkeypatch.setattr(session, "FEW_ROWS", 100)
    return keypress_log(spark, {"s": [log_line("a", k) for k in range(1000)]})


def test_number_of_tasks_follows_the_rows():
    assert [session.tasks_for(n) for n in (0, 250_001, 60_000_000, 1_000_000_000)] == [1, 2, 200, 500]


def test_repeated_lines_are_told_apart_in_many_tasks(log):
    assert largest_share(ev.dedup_keypresses(log.unionByName(log))) < 200


def test_event_ids_are_given_in_many_tasks(log):
    assert largest_share(ev.with_event_id(log)) < 300


def test_a_repeated_step_back_counts_once(spark):
    events = spark.createDataFrame([("s", n, t) for n, t in ((1, 5), (2, 9), (3, 4), (3, 4), (4, 9), (5, 8), (5, 8))],
                                   "session string, line_no long, event_us long")
    for tasks in (None, 3):
        assert [tuple(r) for r in out_of_order_sessions(events, block=2, tasks=tasks).collect()] == [("s", 2, 5)]


def test_setting_for_open_files_is_put_back(spark):
    before = spark.conf.get(KEY)
    with pytest.raises(ZeroDivisionError), session.open_side_by_side(spark, 2):
        assert spark.conf.get(KEY) == "2"
        1 / 0
    assert spark.conf.get(KEY) == before
