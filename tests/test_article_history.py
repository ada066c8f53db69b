"""The history of crawled articles, loaded in several runs. All articles are made up for the tests."""

import datetime as dt
import json

from tagpulse.plans.article_history import add_crawl, article_versions
from tagpulse.schemas import ARTICLE_PAGES


def page(number, day, *articles):
    return (number, dt.datetime(2026, 1, day), 1, 30, 200, json.dumps([{"id": i, "title": title, "tag_list": tags} for i, title, tags in articles]))


PAGES = [
    page(1, 1, (1, "a", ["x", None]), (2, "b", None), (5_000_000, "far", [])),
    page(2, 2, (1, "a", ["x", None]), (1, "lost", []), (None, "no id", [])),
    page(3, 2, (1, "a", ["x", None])),
    page(4, 3, (1, "a", [None, "x"]), (2, None, None)),
    page(5, 4, (1, "a", ["x", None]), (2, None, None)),
    page(6, 4, (2, "b", None)),
]
DAY = {day: dt.datetime(2026, 1, day) for day in range(1, 5)}
EXPECTED = [(1, 1, "a", ["x", None], DAY[1], DAY[3]), (1, 2, "a", [None, "x"], DAY[3], DAY[4]), (1, 3, "a", ["x", None], DAY[4], None),
            (2, 1, "b", None, DAY[1], DAY[3]), (2, 2, None, None, DAY[3], DAY[4]), (2, 3, "b", None, DAY[4], None), (5_000_000, 1, "far", [], DAY[1], None)]


def test_any_split_into_runs_gives_the_same_history(spark, scratch):
    for i, runs in enumerate([[PAGES], [PAGES[:1], PAGES[1:2], PAGES[2:5], PAGES[5:]], [PAGES[:5], PAGES, PAGES, []]]):
        for pages in runs:
            add_crawl(spark, f"{scratch}/{i}", spark.createDataFrame(pages, ARTICLE_PAGES))
        rows = article_versions(spark, f"{scratch}/{i}").orderBy("id", "version").collect()
        assert [(r.id, r.version, r.title, r.tags, r.valid_from, r.valid_to) for r in rows] == EXPECTED
