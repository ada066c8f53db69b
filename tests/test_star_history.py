"""The lasting star table under late, repeated and reordered hours. Events are made up for the tests."""

import gzip
import itertools
import json
import os

from tagpulse.plans import star_history as H
from tagpulse.sources.archive import archive_files

#: Events by file: id, repository, user. Event 3 is in three files, and the hour 10 holds only events of others.
HOURS = {
    "2026-01-30-9.json.gz": [(1, "o/a", "ann"), (2, "o/b", None), (3, "o/nine", "bo"), (1, "o/a", "ann")],
    "2026-01-30-10.json.gz": [(3, "o/ten", "bo"), (2, "o/ten", "cy")],
    "2026-01-30-11.json.gz": [(3, "o/eleven", "bo"), (7, None, "di")],
    "2026-01-31-0.json.gz": [],
}
EXPECTED = [(1, "o/a", "ann", "t", "2026-01-30-9.json.gz"), (2, "o/b", None, "t", "2026-01-30-9.json.gz"),
            (3, "o/nine", "bo", "t", "2026-01-30-9.json.gz"), (7, None, "di", "t", "2026-01-30-11.json.gz")]


def write(folder, names=HOURS):
    os.makedirs(folder, exist_ok=True)
    for name in names:
        events = [{"id": i, "type": "WatchEvent", "actor": {"id": 1, "login": user}, "repo": {"id": 1, "name": repo}, "created_at": "t"}
                  for i, repo, user in HOURS[name]]
        events += [{"id": 50, "type": "watchevent"}, {"id": 51, "type": "PushEvent", "payload": {"size": 1}}, {"type": "WatchEvent"}]
        with gzip.open(f"{folder}/{name}", "wt") as file:
            file.writelines(json.dumps(event) + "\n" for event in events)
            file.write("{broken\n")


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_any_order_of_loading_gives_the_same_table(spark, scratch):
    write(f"{scratch}/archives")
    for i, order in enumerate(itertools.permutations(sorted(HOURS)[:3])):
        table = f"{scratch}/table{i}"
        for name in order:
            H.add_hours(spark, f"{scratch}/archives", table, [name])
        assert rows(H.star_history(spark, table)) == EXPECTED, order
    H.add_hours(spark, f"{scratch}/archives", table, ["2026-01-30-10.json.gz", "2026-01-30-11.json.gz"])
    assert rows(H.star_history(spark, table)) == EXPECTED


def test_only_missing_hours_are_loaded(spark, scratch):
    archives, table = f"{scratch}/archives", f"{scratch}/table"
    write(archives, ["2026-01-30-11.json.gz", "2026-01-31-0.json.gz"])
    open(f"{archives}/notes-2026.json.gz", "wb").close()
    assert rows(H.load_star_history(spark, archives, table)) == [(3, "o/eleven", "bo", "t", "2026-01-30-11.json.gz"), EXPECTED[3]]
    write(archives)
    assert len(archive_files(spark, archives)) == 4
    assert rows(H.load_star_history(spark, archives, table, at_once=1)) == EXPECTED
    assert H.loaded_files(spark, table) == set(HOURS)
    assert H.add_hours(spark, archives, table, []) == 0
    assert H.add_hours(spark, archives, table, ["2026-01-30-9.json.gz"]) == 3
