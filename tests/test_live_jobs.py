"""The live jobs over landed tables, checked against batch derivations of the same rules."""

import os

from pyspark.sql import functions as F

from tagpulse.operators.stories import message_struct, object_bodies
from tagpulse.plans import live
from tagpulse.sources.files import read_landed
from tagpulse.streaming.polls import first_seen_ids, latest_ids


def test_first_seen_and_archive_match_batch_rules(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    polls = read_landed(spark, root, "story_polls")
    batch_first = first_seen_ids(latest_ids(polls))
    streamed = live.first_seen_story_ids(spark, root)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch_first.collect()))

    items = object_bodies(read_landed(spark, root, "story_items").dropDuplicates(["id"]), keep=("id", "fetched_at"))
    hits = batch_first.join(items, "id").where(F.col("fetched_at") <= F.col("first_polled_at"))
    expected = hits.select(message_struct(F.col("v")).alias("m")).select("m.*")
    archived = live.story_stream_archive(spark, root)
    assert sorted(map(tuple, archived.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_tables_landed_as_folders_of_part_files(spark, scratch):
    polls = spark.range(4).selectExpr("id AS poll_id", "timestamp_seconds(id * 60) AS polled_at", "'new' AS list", "array(id, id + 1) AS ids")
    items = spark.range(5).selectExpr("id", "timestamp_seconds(0) AS fetched_at", """concat('{"id": ', id, ', "title": "t", "score": 1, "time": 2}') AS body""")
    polls.repartition(2).write.parquet(f"{scratch}/story_polls.parquet")
    items.repartition(2).write.parquet(f"{scratch}/story_items.parquet")
    assert sorted(map(tuple, live.latest_poll_ids(spark, scratch).collect())) == [(p, i + 1, p + i) for p in range(4) for i in range(2)]
    assert sorted(r.id for r in live.first_seen_story_ids(spark, scratch).collect()) == list(range(5))
    assert sorted(r.id for r in live.story_stream_archive(spark, scratch).collect()) == list(range(5))
