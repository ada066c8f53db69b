"""The story service while polls keep landing, stopped and started again. Polls and stories are made up for the tests."""

import datetime as dt
import time

import pytest

from tagpulse.schemas import STORY_ITEMS, STORY_POLLS
from tagpulse.plans import story_service as S
from tagpulse.streaming.runner import read_stream

START = dt.datetime(2026, 1, 31)


def land(spark, folder, name, polls):
    rows = [(p, START + dt.timedelta(minutes=p), kind, ids) for p, kind, ids in polls]
    spark.createDataFrame(rows, STORY_POLLS).coalesce(1).write.parquet(f"{folder}/polls/{name}")


def land_items(spark, folder, ids, minute):
    rows = [(i, START + dt.timedelta(minutes=minute), f'{{"id": {i}, "title": "story {i}", "time": 5}}') for i in ids]
    spark.createDataFrame(rows + rows[:1], STORY_ITEMS).write.mode("append").parquet(f"{folder}/items")


def begin(spark, folder, interval="1 second"):
    return S.start_service(read_stream(spark, f"{folder}/polls/*", STORY_POLLS), lambda: spark.read.schema(STORY_ITEMS).parquet(f"{folder}/items"),
                           f"{folder}/out", interval=interval)


def log(spark, folder):
    return sorted((r.poll_id, r.new_ids, r.archived) for r in S.service_log(spark, f"{folder}/out").collect())


def wait_for(condition):
    until = time.time() + 60
    while not condition():
        assert time.time() < until
        time.sleep(0.5)


def test_polls_that_land_while_it_runs_are_taken(spark, scratch):
    land_items(spark, scratch, [1, 2, 3], 0)
    land(spark, scratch, "a", [(1, "new", [2, 1]), (1, "new", [2, 1]), (2, "new", None), (3, "top", [9])])
    assert log(spark, scratch) == []
    query = begin(spark, scratch)
    wait_for(lambda: len(log(spark, scratch)) == 2)
    land_items(spark, scratch, [4, 5], 3)
    land(spark, scratch, "b", [(4, "new", [5, 4, 3, 2]), (5, "new", [6, 5])])
    wait_for(lambda: len(log(spark, scratch)) == 4)
    query.stop()
    land_items(spark, scratch, [6], 6)
    land(spark, scratch, "c", [(6, "new", [7, 6]), (7, "new", [None])])
    query = begin(spark, scratch)
    wait_for(lambda: len(log(spark, scratch)) == 6)
    query.stop()
    assert log(spark, scratch) == [(1, 2, 2), (2, 0, 0), (4, 3, 3), (5, 1, 0), (6, 1, 0), (7, 0, 0)]
    assert sorted(r.id for r in S.archived_stories(spark, f"{scratch}/out").collect()) == [1, 2, 3, 4, 5]


def test_a_round_that_fails_half_way_is_repeated_without_traces(spark, scratch, monkeypatch):
    land_items(spark, scratch, [1, 2], 0)
    land(spark, scratch, "a", [(1, "new", [1, 2])])
    stored = S.store_once

    def fail_at_log(df, path, batch_id, fmt="parquet"):
        if path.endswith("/log"):
            raise OSError("lost")
        stored(df, path, batch_id, fmt)

    monkeypatch.setattr(S, "store_once", fail_at_log)
    query = begin(spark, scratch)
    with pytest.raises(Exception, match="lost"):
        query.awaitTermination(60)
    assert log(spark, scratch) == []
    monkeypatch.setattr(S, "store_once", stored)
    query = begin(spark, scratch)
    query.processAllAvailable()
    query.stop()
    assert log(spark, scratch) == [(1, 2, 2)]
    assert S.archived_stories(spark, f"{scratch}/out").count() == 2
