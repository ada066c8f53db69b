"""Streams over landed files, stopped and restarted on the same checkpoint."""

import datetime as dt
import json
import os

from tagpulse.schemas import REPO_EVENTS, STORY_MESSAGE, STORY_POLLS, TOPIC_RECORDS
from tagpulse.streaming.runner import read_stream, run_once
from tagpulse.streaming.stars import batch_writer, current_counts, hourly_star_counts
from tagpulse.streaming.topic import parse_story_messages
from tagpulse.plans.live import archive_topic, publish_first_seen, store_first_seen


def land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def poll(pid, minute, ids, lst="new"):
    return (pid, dt.datetime(2026, 1, 31, 0, minute), lst, ids)


def test_first_seen_ids_survive_restart(spark, scratch):
    landing, ws = os.path.join(scratch, "polls"), os.path.join(scratch, "ws")
    ids40 = list(range(100, 140))
    land(spark, [poll(1, 0, ids40), poll(1, 0, ids40), poll(2, 1, [None, 7] + ids40[:5]), poll(3, 1, [7], "top")],
         STORY_POLLS, landing, "a")
    store_first_seen(read_stream(spark, landing + "/*", STORY_POLLS), ws)
    land(spark, [poll(0, 0, [7, 200]), poll(4, 2, [7, 201, 135])], STORY_POLLS, landing, "b")
    store_first_seen(read_stream(spark, landing + "/*", STORY_POLLS), ws)
    got = {r.id: r.first_poll_id for r in spark.read.parquet(f"{ws}/ids").collect()}
    assert spark.read.parquet(f"{ws}/ids").count() == len(got)
    assert got[7] == 2 and got[100] == 1 and got[200] == 0 and got[201] == 4
    assert 130 not in got and got[135] == 4
    assert len(got) == 30 + 1 + 2 + 1


def test_story_stream_archive_looks_up_once(spark, scratch):
    landing, ws = os.path.join(scratch, "polls"), os.path.join(scratch, "ws")
    land(spark, [poll(1, 0, [1, 2, 3])], STORY_POLLS, landing, "a")
    items = spark.createDataFrame([
        (1, dt.datetime(2026, 1, 30), '{"id": 1, "title": "one", "time": 9}'),
        (2, dt.datetime(2026, 2, 1), '{"id": 2, "title": "late"}'),
        (3, dt.datetime(2026, 1, 30), "null"), (1, dt.datetime(2026, 1, 30), '{"id": 1, "title": "one", "time": 9}'),
    ], "id bigint, fetched_at timestamp, body string")
    publish_first_seen(spark, read_stream(spark, landing + "/*", STORY_POLLS), items, ws)
    land(spark, [poll(2, 5, [1, 2, 4])], STORY_POLLS, landing, "b")
    publish_first_seen(spark, read_stream(spark, landing + "/*", STORY_POLLS), items, ws)
    archive_topic(spark, read_stream(spark, f"{ws}/topic", spark.read.parquet(f"{ws}/topic").schema), ws)
    rows = [tuple(r) for r in spark.read.schema(STORY_MESSAGE).json(f"{ws}/archive").collect()]
    assert rows == [(1, "one", 0, 9)]


def test_topic_archive_restart_writes_each_record_once(spark, scratch):
    landing, ws = os.path.join(scratch, "topic"), os.path.join(scratch, "ws")
    ts = dt.datetime(2026, 1, 30)
    land(spark, [(0, 0, ts, "t", None, b'{"id": 1, "score": 2}'), (0, 1, ts, "t", None, b"ping")],
         TOPIC_RECORDS, landing, "a")
    archive_topic(spark, read_stream(spark, landing + "/*", TOPIC_RECORDS), ws)
    land(spark, [(0, 2, ts, "t", None, b'{"id": 1, "score": 5}')], TOPIC_RECORDS, landing, "b")
    archive_topic(spark, read_stream(spark, landing + "/*", TOPIC_RECORDS), ws)
    lines = sorted(line for f in os.listdir(f"{ws}/archive") if f.endswith(".json")
                   for line in open(f"{ws}/archive/{f}").read().splitlines())
    assert sorted(json.loads(x).get("score", -1) for x in lines) == [-1, 2, 5]
    assert "{}" in lines
    assert len(parse_story_messages(spark.read.parquet(landing + "/*")).collect()) == 3


def test_merged_batches_are_read_instead_of_single_ones(spark, scratch):
    hour = dt.datetime(2026, 1, 30, 10)
    write = batch_writer(scratch)
    assert current_counts(spark, scratch).count() == 0
    for i in [*range(23), 19, 22]:
        write(spark.createDataFrame([("o/all", hour, i + 1), (f"o/{i % 7}", hour, i + 1)], "repo string, window_start timestamp, stars long").coalesce(1), i)
    counts = current_counts(spark, scratch)
    assert {r.repo: r.stars for r in counts.collect()} == {"o/all": 23} | {f"o/{i % 7}": i + 1 for i in range(23)}
    folders = {os.path.dirname(f).removeprefix(f"file://{scratch}/") for f in counts.inputFiles()}
    assert folders == {"batches=10/last=9", "batches=10/last=19", "batches=1/last=20", "batches=1/last=21", "batches=1/last=22"}


def test_hourly_star_counts_restart(spark, scratch):
    landing, ws = os.path.join(scratch, "events"), os.path.join(scratch, "ws")

    def ev(i, typ, repo, created):
        return (i, typ, (1, "u"), (1, repo), "{}", True, created, "f")
    land(spark, [ev(1, "WatchEvent", "o/r", "2026-01-30T10:15:00Z"), ev(2, "WatchEvent", "o/r", "2026-01-30T10:15:00Z"),
                 ev(3, "watchevent", "o/r", "2026-01-30T10:20:00Z"), ev(4, "WatchEvent", None, "2026-01-30T10:20:00Z")],
         REPO_EVENTS, landing, "a")
    def run():
        run_once(hourly_star_counts(read_stream(spark, landing + "/*", REPO_EVENTS)), None, f"{ws}/ck",
                 output_mode="update", foreach_batch=batch_writer(f"{ws}/counts"))
    run()
    land(spark, [ev(5, "WatchEvent", "o/r", "2026-01-30T08:59:59Z"), ev(6, "WatchEvent", "o/r", "2026-01-30T10:00:00Z")],
         REPO_EVENTS, landing, "b")
    run()
    got = {(r.repo, r.window_start.hour): r.stars for r in current_counts(spark, f"{ws}/counts").collect()}
    assert got == {("o/r", 10): 3, ("o/r", 8): 1}
