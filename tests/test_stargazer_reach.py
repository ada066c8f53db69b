"""People who starred a repository within a window, from summaries that were stored in several runs. All events are made up."""

import random

from tagpulse.plans import events as jobs
from tagpulse.plans.stargazer_reach import add_events, people_within, stargazer_reach, stored_summaries
from tagpulse.schemas import REPO_EVENTS
from tagpulse.sources.files import read_landed
from tagpulse.streaming.stars import star_hours


def exact(events, hours):
    seen = {}
    for r in star_hours(events, "actor.id").collect():
        seen.setdefault((r.repo, int(r.window_start.timestamp()) // 3600), set()).add(r.id)
    return {(repo, at): len(set().union(*[seen.get((repo, at - i), set()) for i in range(hours)]) - {None}) for repo, at in seen}


def estimates(rows):
    return {(r.repo, int(r.window_start.timestamp()) // 3600): r.stargazers for r in rows.collect()}


def test_any_split_and_order_of_events_gives_the_same_store(spark, scratch):
    rng = random.Random(4)
    rows = [(i, rng.choice(["WatchEvent"] * 9 + ["PushEvent"]), (rng.choice([None, *range(40)]), "u"), (1, rng.choice(["o/a", "o/b", None])), "{}", True,
             f"2026-01-{rng.randint(10, 20)}T{rng.randint(0, 23):02}:00:01Z", "f") for i in range(600)]
    rows.append((900, "WatchEvent", (None, None), (1, "o/unknown"), "{}", True, "2026-01-12T01:00:00Z", "f"))
    events = spark.createDataFrame(rows, REPO_EVENTS)
    for part in (rows[300:], rows[:350], rows[300:], []):
        add_events(spark, scratch + "/store", spark.createDataFrame(part, REPO_EVENTS))
    stored = stored_summaries(spark, scratch + "/store")
    assert stored.count() == stored.select("repo", "window_start").distinct().count()
    for hours in (1, 5, 72):
        assert estimates(people_within(stored, hours)) == exact(events, hours)


def test_estimates_are_close_on_landed_events(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got, wanted = estimates(stargazer_reach(spark, root)), exact(read_landed(spark, root, "repo_events"), 72)
    assert got.keys() == wanted.keys()
    off = [abs(got[key] - x) - max(2, 0.05 * x) for key, x in wanted.items()]
    assert sum(d > 0 for d in off) <= 0.05 * len(off)
    assert all(abs(got[key] - x) <= max(5, 0.2 * x) for key, x in wanted.items())


def test_estimated_stargazers_of_the_window(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    people = {}
    for r in jobs.read_event_archive_window(spark, root).where("type = 'WatchEvent' AND repo.name IS NOT NULL").select("repo.name", "actor.id").collect():
        people.setdefault(r.name, set()).add(r.id)
    got = {r.repo: r.stargazers for r in jobs.approx_distinct_stargazers(spark, root).collect()}
    assert got.keys() == people.keys()
    assert all(abs(got[repo] - len(ids - {None})) <= max(2, 0.05 * len(ids)) for repo, ids in people.items())
