"""Labels, mentions, engagement and shared stargazers on small tables, and tables declared over folders with similar names.

All titles, people and repositories are made up for the tests.
"""

import os

from tagpulse.operators import labels as L
from tagpulse.operators import mentions as M
from tagpulse.operators import stargazers as G
from tagpulse.operators import tags as T
from tagpulse.plans import communities
from tagpulse.schemas import REPO_EVENTS, STARS
from tagpulse.sources.catalog import register_table
from tagpulse.sources.files import read_landed, write_jsonl


def test_titles_that_name_a_known_label_get_it(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    clean = T.clean_tag_lists(read_landed(spark, root, "articles"), keep=("id", "title")).collect()
    labels = [r.tag for r in T.popular_tags(T.tag_frequency(T.clean_tag_lists(read_landed(spark, root, "articles"))), 40).orderBy("rank").collect()]
    holds = lambda title, label: label.lower() in title.lower().split()
    known = {x for x in labels if sum(x in r.tags and holds(r.title, x) for r in clean if r.title) >= 50}
    rows = communities.label_stories(spark, root).collect()
    named = [(r.tag, [x for x in labels if holds(r.title, x)]) for r in rows]
    judged = [tag == found[0] for tag, found in named if len(found) == 1 and found[0] in known]
    assert len(judged) > 100 and sum(judged) >= 0.9 * len(judged)
    assert {r.tag for r in rows} <= set(labels)
    assert sorted(map(repr, rows)) == sorted(map(repr, communities.label_stories(spark, root).collect()))


def test_without_examples_titles_have_no_label(spark):
    stories = spark.createDataFrame([(1, "a"), (2, None)], "id long, title string")
    examples = L.label_examples(spark.createDataFrame([(None, ["x"]), ("t", ["y"])], "title string, tags array<string>"), ["x"])
    assert [tuple(r) for r in L.label_titles(stories, examples, ["x"]).collect()] == [(1, "a", None)]
    assert [tuple(r) for r in L.label_titles(stories, examples, []).collect()] == [(1, "a", None)]


def test_words_of_any_script_are_whole(spark):
    rows = spark.createDataFrame([("Go, go! C++ é2 日本-語 ١٢ a_b",), (None,), ("",)], "text string").select(M.words("text").alias("w")).collect()
    assert [r.w for r in rows] == [["go", "c", "é2", "日本", "語", "١٢", "a", "b"], None, []]


def test_engagement_counts_an_article_once_per_tag(spark):
    rows = [(1, 5, None, ["a", "b", "a"]), (1, 3, 9, ["a", None]), (2, None, 1, ["a", "x"]), (3, 8, 0, ["a", "b"])]
    got = T.tag_engagement(spark.createDataFrame(rows, "id long, reactions int, comments int, tags array<string>"))
    assert sorted(map(tuple, got.collect())) == [("a", 3, 13, 10, 5.0), ("b", 2, 13, 0, 6.5), ("x", 1, 0, 1, 0.0)]


def test_repos_are_alike_through_their_people(spark):
    pairs = [("r1", 1), ("r1", 2), ("r1", 3), ("r2", 1), ("r2", 2), ("r3", 3), ("r3", 3), ("r4", 9), (None, 1), ("r5", None)]
    events = [(i, "WatchEvent", (user, None), (1, repo), None, True, "t", "f") for i, (repo, user) in enumerate(pairs)]
    events.append((99, "PushEvent", (1, None), (1, "r4"), None, True, "t", "f"))
    got = G.recommend_repos(G.stargazers(spark.createDataFrame(events, REPO_EVENTS)), n_seeds=2, k=1)
    assert [(r.seed, r.rank, r.repo, r.shared, round(r.similarity, 6)) for r in got.orderBy("seed").collect()] == \
        [("r1", 1, "r2", 2, 0.816497), ("r2", 1, "r1", 2, 0.816497)]


def test_a_table_is_declared_anew_over_another_folder(spark, scratch):
    folders = [f"{scratch}/backup{scratch}/stars", f"{scratch}/stars"]
    for i, folder in enumerate(folders):
        write_jsonl(spark.createDataFrame([("WatchEvent", f"o/{i}", "t")], STARS), folder)
    for i, folder in enumerate([*folders, f"file:{folders[1]}/"]):
        assert spark.table(register_table(spark, "stars", STARS, folder)).first()["repo"] == f"o/{min(i, 1)}"
    assert spark.table(register_table(spark, "stars", STARS, "/" + folders[0].lstrip("/"))).first()["repo"] == "o/0"
