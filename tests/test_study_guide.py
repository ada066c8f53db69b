"""Reading lists for recommended pairs of technologies, against a scan of all articles. The small rows are made up for the test."""

import os
from tagpulse.plans import tags as jobs
from tagpulse.schemas import STOP_TAGS
from tagpulse.sources.files import read_landed


def scan(pairs, articles, k=6):
    """The expected rows, from plain loops over all rows."""
    last = lambda value: (value is None, value)
    found = []
    for seed, tag in pairs:
        best = {}
        for r in articles:
            if seed in r.tags and tag in r.tags:
                row = ((r.reactions is None, -(r.reactions or 0)), last(r.title), last(r.url))
                best[r.id] = min(best.get(r.id, row), row)
        for position, (id, row) in enumerate(sorted(best.items(), key=lambda item: (item[1][0], item[0]))[:k], 1):
            found.append((seed, tag, position, id, row[1][1], row[2][1], None if row[0][0] else -row[0][1]))
    return sorted(found)


def test_reading_lists_of_landed_articles(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    pairs = [(r.seed, r.tag) for r in jobs.recommend_tags(spark, root).collect()]
    articles = [r for r in read_landed(spark, root, "articles").collect()
                if r.tags and len(r.tags) >= 2 and len([t for t in r.tags if t not in STOP_TAGS]) >= 2]
    got = jobs.study_guide(spark, root)
    assert got.columns == ["seed", "tag", "position", "id", "title", "url", "reactions"]
    assert sorted(map(tuple, got.collect())) == scan(pairs, articles)
    assert got.count() > 0
