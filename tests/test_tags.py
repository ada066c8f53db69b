import datetime as dt
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from tagpulse.operators import tags as T

ARTICLE_DDL = "id bigint, tags array<string>, published_at string"


def articles(spark, rows):
    return spark.createDataFrame(rows, ARTICLE_DDL)


def test_tag_lists_drop_short_null_and_empty(spark):
    df = articles(spark, [(1, None, None), (2, [], None), (3, ["a"], None), (4, ["a", None], None),
                          (5, ["a", "b"], None)])
    assert sorted(r.id for r in T.tag_lists(df).collect()) == [4, 5]
    assert T.explode_tags(df).where("id = 3").count() == 1


def test_stop_tags_match_lower_case_only_and_keep_order(spark):
    df = articles(spark, [(1, ["News", "b", "B", "b"], None), (2, ["a", "help"], None),
                          (3, [" webdev", "WEBDEV", "x"], None), (4, [None, "Discuss", "c"], None)])
    rows = {r.id: r.tags for r in T.clean_tag_lists(df).collect()}
    assert rows == {1: ["b", "B", "b"], 3: [" webdev", "x"], 4: [None, "c"]}


def test_raw_and_clean_counts_differ(spark):
    df = articles(spark, [(1, ["a", "help"], None), (2, ["a", "b", "a"], None)])
    freq = {r.tag: r["count"] for r in T.tag_frequency(T.clean_tag_lists(df)).collect()}
    assert freq == {"a": 2, "b": 1}


def test_rank_ties_by_tag_and_null_last(spark):
    freq = spark.createDataFrame([("b", 3), ("a", 3), (None, 3), ("c", 5), ("d", 1)], "tag string, count bigint")
    got = [(r["rank"], r.tag) for r in T.rank_tags(freq, 4).collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b"), (4, None)]
    assert [r.tag for r in T.rank_tags(freq, 4, non_null=True).collect()] == ["c", "a", "b", "d"]


def test_pair_counts_use_distinct_non_null_tags(spark):
    df = spark.createDataFrame([(["b", "a", "a", None],), (["a", "b", "c"],), (["c"],)], "tags array<string>")
    got = {(r.tag_a, r.tag_b): r.lists for r in T.tag_pair_counts(df).collect()}
    assert got == {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1}


def test_pair_counts_match_brute_force_on_odd_rows(spark, data_dir):
    clean = T.clean_tag_lists(spark.read.parquet(f"{data_dir}/sf0.001/articles.parquet"))
    expected = Counter()
    for r in clean.collect():
        for a, b in combinations(sorted({t for t in r.tags if t is not None}), 2):
            expected[(a, b)] += 1
    got = {(r.tag_a, r.tag_b): r.lists for r in T.tag_pair_counts(clean).collect()}
    assert got == dict(expected)


def test_weekly_counts_start_on_monday_in_utc(spark):
    df = articles(spark, [(1, ["a", "b"], "2026-01-25T23:59:59Z"), (2, ["a", "b"], "2026-01-26T00:00:00.123Z"),
                          (3, ["a", "b"], "garbage"), (4, ["a", None], "2026-01-27T10:00:00Z")])
    got = {(r.week_start, r.tag): r["count"] for r in T.weekly_tag_counts(
        T.clean_tag_lists(df, keep=("id", "published_at"))).collect()}
    assert got == {(dt.date(2026, 1, 19), "a"): 1, (dt.date(2026, 1, 19), "b"): 1,
                   (dt.date(2026, 1, 26), "a"): 2, (dt.date(2026, 1, 26), "b"): 1}


def test_heavy_hitters_threshold(spark):
    rows = [(i, ["hot", f"t{i % 500}"], None) for i in range(2000)]
    df = articles(spark, rows)
    got = {r.tag: r.est_count for r in T.heavy_hitters(df, share=0.001).collect()}
    assert got["hot"] == 2000
    assert all(v >= 4 for v in got.values())
    assert len(got) == 501
    assert T.heavy_hitters(df, share=0.3).select(F.collect_list("tag")).first()[0] == ["hot"]
