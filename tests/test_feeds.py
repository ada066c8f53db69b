"""Parsing of landed JSON bodies: stories, article pages, topic messages, and the event archive."""

import gzip
import json
import os

from tagpulse.operators import stories as S
from tagpulse.operators.articles import merge_crawl
from tagpulse.sources import archive as A
from tagpulse.plans import collect
from tagpulse.sources.archive import archive_hour_gaps
from tagpulse.sources.catalog import register_table
from tagpulse.sources.files import read_jsonl, write_jsonl
from tagpulse.streaming.topic import parse_story_messages, quarantine_messages
from tagpulse.schemas import ARTICLES, STARS


def test_story_defaults_apply_to_absent_keys_only(spark):
    items = spark.createDataFrame([
        (1, '{"id": 1}'), (2, '{"id": 2, "score": null, "url": null}'), (3, "null"),
        (4, '{"id": 4, "score": "12", "descendants": 3, "by": "x", "kids": [1]}'), (5, "[1]"),
        (6, '{"title": "Ünïcode ✓", "score": 7}'), (1, '{"id": 1}'),
    ], "id bigint, body string")
    rows = {r.item_id: r for r in S.normalize_stories(items.dropDuplicates(["id"]), keep_item_id=True).collect()}
    assert set(rows) == {1, 2, 4, 6}
    assert (rows[1].score, rows[1].comments, rows[1].url, rows[1].title) == (0, 0, "", None)
    assert (rows[2].score, rows[2].url) == (None, None)
    assert (rows[4].score, rows[4].comments) == (None, 3)
    assert (rows[6].id, rows[6].title, rows[6].score) == (None, "Ünïcode ✓", 7)


def test_encoded_messages_write_nulls(spark):
    items = spark.createDataFrame([(1, '{"id": 1, "title": null}'), (2, "null")], "id bigint, body string")
    values = [json.loads(bytes(r.value).decode()) for r in S.encode_messages(items).collect()]
    assert values == [{"id": 1, "title": None, "score": 0, "time": None}]


def test_lookup_drops_missing_and_repeated_items(spark):
    ids = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    items = spark.createDataFrame([(1, "a"), (1, "a"), (3, "null"), (9, "x")], "id bigint, body string")
    assert sorted((r.id, r.body) for r in S.lookup_items(ids, items).collect()) == [(1, "a"), (3, "null")]


def test_merge_crawl_takes_latest_version(spark):
    import datetime as dt
    old = spark.createDataFrame([(1, "old", None, 1, 0, None, None), (1, "old", None, 2, 0, None, None),
                                 (2, "keep", None, 0, 0, None, None)], ARTICLES)
    pages = spark.createDataFrame([
        (1, dt.datetime(2026, 1, 1), '[{"id": 1, "title": "first"}]'),
        (2, dt.datetime(2026, 1, 2), '[{"id": 1, "title": "mid"}, {"id": 1, "title": "new"}]'),
    ], "page_id bigint, fetched_at timestamp, body string")
    got = sorted((r.id, r.title) for r in merge_crawl(old, pages).collect())
    assert got == [(1, "new"), (2, "keep")]


def test_messages_parse_and_quarantine(spark):
    # Made-up topic records for the test.
    recs = spark.createDataFrame([
        (0, 0, b'{"id": 1, "title": "caf\\u00e9", "score": 3, "time": 5}'), (0, 1, None), (0, 2, b"ping"),
        (0, 3, b'{"id": 2, "score": "9", "extra": true}'), (0, 4, b'{"id": 3, "title": 4}'), (0, 5, b'{"id": 4'),
        (0, 6, b'{"title": "x"}'), (0, 7, b'{"id": 5, "score": null}'),
    ], "partition int, offset bigint, value binary")
    parsed = [tuple(r) for r in parse_story_messages(recs).collect()]
    assert parsed[0] == (1, "café", 3, 5)
    assert parsed[1] == parsed[2] == parsed[5] == (None, None, None, None)
    assert parsed[3] == (2, None, None, None)
    bad = {r.offset: r.reason for r in quarantine_messages(recs).collect()}
    assert bad == {1: "null_value", 2: "not_json", 3: "bad_field", 4: "bad_field", 5: "not_json", 6: "bad_field"}


def test_archive_window_by_file_name(spark, scratch):
    def land(name, events):
        with gzip.open(os.path.join(scratch, name), "wt") as f:
            for e in events:
                f.write(json.dumps(e) + "\n")
    star = {"type": "WatchEvent", "repo": {"id": 1, "name": "o/r"}, "created_at": "2026-01-30T23:59:00Z"}
    land("2026-01-31-0.json.gz", [star, dict(star, type="watchevent")])
    land("2026-01-31-5.json.gz", [star])
    land("2026-02-01-0.json.gz", [star])
    land("2026-01-27-3.json.gz", [star])
    events = A.read_event_archive(spark, scratch, "2026-02-01", days=3)
    assert sorted(r.archive_file for r in events.collect()) == [
        "2026-01-31-0.json.gz", "2026-01-31-0.json.gz", "2026-01-31-5.json.gz"]
    gaps = {r.archive_file for r in A.archive_hour_gaps(spark, events, "2026-02-01").collect()}
    assert len(gaps) == 70 and "2026-01-29-0.json.gz" in gaps and "2026-01-31-5.json.gz" not in gaps


def test_dataset_write_and_table_declaration_rerun(spark, scratch):
    stars = spark.createDataFrame([("WatchEvent", "o/r", "t"), ("WatchEvent", None, "t")], STARS)
    path = os.path.join(scratch, "stars")
    assert write_jsonl(stars, path) == 2
    assert write_jsonl(stars, path) == 2
    for _ in range(2):
        table = register_table(spark, "stars", STARS, path)
    assert spark.sql("SELECT count(*) FROM " + table).first()[0] == 2
    assert read_jsonl(spark, path, STARS).where("repo IS NULL").count() == 1


def test_messages_with_trailing_text_are_not_json(spark):
    records = spark.createDataFrame([(0, 1, bytearray(b'{"id": 1} trailing')), (0, 2, bytearray(b'{"id": 1}'))],
                                    "partition int, offset bigint, value binary")
    assert [(r.offset, r.reason) for r in quarantine_messages(records).collect()] == [(1, "not_json")]


def test_leaderboard_leaves_other_tables_alone(spark, data_dir):
    spark.sql("CREATE TABLE IF NOT EXISTS stars USING parquet AS SELECT 1 AS mine")
    assert collect.repo_star_leaderboard(spark, os.path.join(data_dir, "sf0.001")).count() == 20
    assert spark.table("stars").collect() == [(1,)]
    spark.sql("DROP TABLE stars")


def test_missing_newest_day_is_reported(spark):
    files = [(f"2026-01-{day}-{hour}.json.gz",) for day in (29, 30) for hour in range(24)]
    gaps = archive_hour_gaps(spark, spark.createDataFrame(files, "archive_file string"), "2026-02-01", 3)
    assert {r.archive_file for r in gaps.collect()} == {f"2026-01-31-{hour}.json.gz" for hour in range(24)}


def test_score_history_gains_from_the_first_known_score(spark):
    items = spark.createDataFrame([(1, 10, '{"score": null}'), (1, 20, '{"score": 5}'), (2, 10, "null"), (3, 10, "{}")], "id bigint, t bigint, body string")
    again = spark.createDataFrame([(1, 20, '{"score": 9}'), (1, 30, '{"score": 4}'), (1, 30, '{"score": 4}')], "id bigint, t bigint, body string")
    polls = spark.createDataFrame([(15, [1, 2]), (5, [None, 1])], "t bigint, ids array<bigint>").selectExpr("timestamp_seconds(t) polled_at", "ids")
    timed = [t.selectExpr("id", "timestamp_seconds(t) fetched_at", "body") for t in (items, again)]
    rows = S.score_history(polls, *timed).selectExpr("id", "unix_seconds(fetched_at)", "unix_seconds(first_polled_at)", "score", "gain").collect()
    assert sorted(map(tuple, rows)) == [(1, 10, 5, None, None), (1, 20, 5, 5, 0), (1, 30, 5, 4, -1), (3, 10, None, 0, 0)]
