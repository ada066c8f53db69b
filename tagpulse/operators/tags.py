"""Tag lists, stop-tag cleaning, occurrence counts and popularity rankings.

Tag comparisons are exact (case, white space and Unicode form matter) and ties are broken by the tag in
code-point order, which is Spark's binary string order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.functions.time import iso_instant, utc_date, week_start
from tagpulse.schemas import STOP_TAGS


def tag_lists(articles: DataFrame, min_tags: int = 2, keep: Iterable[str] = ("id",)) -> DataFrame:
    """Articles whose tag list has at least ``min_tags`` elements (null elements count); null and empty lists drop out."""
    return articles.where(F.size("tags") >= min_tags).select(*keep, "tags")


def remove_stop_tags(lists: DataFrame, stop: Iterable[str] = STOP_TAGS, min_tags: int = 2) -> DataFrame:
    """Drop elements whose lower-cased value is a stop tag, then keep lists that still have ``min_tags`` elements.

    Other elements stay unchanged and in order, with repeats and null elements kept.
    """
    stop_values = [F.lit(s) for s in stop]
    cleaned = F.filter("tags", lambda x: x.isNull() | ~F.lower(x).isin(*stop_values))
    return lists.withColumn("tags", cleaned).where(F.size("tags") >= min_tags)


def clean_tag_lists(articles: DataFrame, stop: Iterable[str] = STOP_TAGS, min_tags: int = 2,
                    keep: Iterable[str] = ("id",)) -> DataFrame:
    """The training sentences: lists with at least ``min_tags`` tags before and after stop-tag removal."""
    return remove_stop_tags(tag_lists(articles, min_tags, keep), stop, min_tags)


def explode_tags(lists: DataFrame, keep: Iterable[str] = ("id",)) -> DataFrame:
    """One row per element of each list; a null element gives a null tag, null or empty lists give nothing."""
    return lists.select(*keep, F.explode("tags").alias("tag"))


def tag_frequency(lists: DataFrame) -> DataFrame:
    """Occurrences per tag (null is its own tag); a tag twice in one list counts twice."""
    return explode_tags(lists, keep=()).groupBy("tag").agg(F.count(F.lit(1)).alias("count"))


def _popularity_order(count_col: str = "count", key: str = "tag"):
    return [F.col(count_col).desc(), F.col(key).asc_nulls_last()]


def rank_tags(freq: DataFrame, n: int, non_null: bool = False, count_col: str = "count",
              key: str = "tag") -> DataFrame:
    """The first ``n`` tags by count descending, then tag (null last), with a 1-based ``rank``.

    The cut is a top-k (per-partition heaps, then one merge of at most ``n`` rows per partition), so only
    the ``n`` surviving rows meet in the single-partition window that numbers them.
    """
    src = freq.where(F.col(key).isNotNull()) if non_null else freq
    order = _popularity_order(count_col, key)
    top = src.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), key, count_col)


def popular_tags(freq: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent non-null tags with their rank (the set that is clustered and recommended)."""
    return rank_tags(freq, n, non_null=True)


def tag_vocabulary(freq: DataFrame, min_count: int = 5) -> DataFrame:
    """Non-null tags occurring at least ``min_count`` times: exactly the tags that receive an embedding."""
    return freq.where(F.col("tag").isNotNull() & (F.col("count") >= min_count)).select("tag", "count")


def tag_pair_counts(lists: DataFrame) -> DataFrame:
    """Number of lists holding each unordered pair of distinct non-null tags, ``tag_a`` < ``tag_b``.

    Pairs are generated inside each row from its sorted distinct tags, so no join or grouping ever
    pairs rows with each other; the count is a partial-then-final aggregation that absorbs hot pairs.
    """
    distinct = F.array_sort(F.array_distinct(F.filter("tags", lambda x: x.isNotNull())))
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), F.size("s") - 1),
        lambda i: F.transform(F.slice("s", i + 1, F.size("s")),
                              lambda b: F.struct(F.element_at("s", i).alias("tag_a"), b.alias("tag_b")))))
    return (lists.select(distinct.alias("s"))
            .where(F.size("s") >= 2)
            .select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
            .agg(F.count(F.lit(1)).alias("lists")))


def weekly_tag_counts(clean_lists: DataFrame, published_col: str = "published_at") -> DataFrame:
    """Non-null tag occurrences per UTC publication week (starting Monday); unparsable times are left out."""
    ts = iso_instant(published_col)
    return (clean_lists.select(week_start(utc_date(ts)).alias("week_start"), F.explode("tags").alias("tag"))
            .where(F.col("week_start").isNotNull() & F.col("tag").isNotNull())
            .groupBy("week_start", "tag").agg(F.count(F.lit(1)).alias("count")))


def weekly_change(weekly: DataFrame, popular: DataFrame) -> DataFrame:
    """Each popular tag's count in a week beside that of the week before: ``tag, week_start, count, previous, change``.

    A tag that vanishes has one row with count 0. In the earliest week of ``weekly`` nothing is known of the
    week before, so ``previous`` and ``change`` are null there.
    """
    weeks = weekly.agg(F.min("week_start").alias("first"), F.max("week_start").alias("last")).first()
    own = weekly.join(popular.select("tag"), "tag", "left_semi")
    now = own.select("tag", "week_start", "count", F.lit(0).cast("long").alias("previous"))
    later = own.select("tag", F.date_add("week_start", 7).alias("week_start"), F.lit(0).cast("long").alias("count"), F.col("count").alias("previous"))
    both = now.unionByName(later.where(F.col("week_start") <= F.lit(weeks["last"]))).groupBy("tag", "week_start") \
        .agg(F.sum("count").alias("count"), F.sum("previous").alias("previous"))
    previous = F.when(F.col("week_start") > F.lit(weeks["first"]), F.col("previous"))
    return both.select("tag", "week_start", "count", previous.alias("previous"), (F.col("count") - previous).alias("change"))


def tag_engagement(clean_lists: DataFrame) -> DataFrame:
    """Articles, reactions and comments per tag of cleaned lists (``id, reactions, comments, tags``), and the exact median of reactions.

    An article counts once per tag, with the most reactions and the most comments that any of its rows with the tag has.
    Equal numbers of reactions are counted before they meet, so a tag costs its distinct numbers, not its articles.
    """
    most = [F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in ("reactions", "comments")]
    articles = explode_tags(clean_lists, keep=("id", "reactions", "comments")).where("tag IS NOT NULL").groupBy("tag", "id").agg(*most)
    levels = articles.groupBy("tag", "reactions").agg(F.count("*").alias("n"), F.sum("comments").alias("comments"))
    return levels.groupBy("tag").agg(
        F.sum("n").alias("articles"), F.sum(F.col("reactions") * F.col("n")).alias("reactions"), F.sum("comments").alias("comments"),
        F.percentile("reactions", 0.5, F.col("n")).alias("median_reactions"))


def heavy_hitters(articles: DataFrame, share: float = 0.001, slack: float = 0.05) -> DataFrame:
    """Raw tags making up at least ``share`` of all non-null tag occurrences, with their counts.

    Counts are exact (partial aggregation keeps the shuffle to one row per tag and partition); the
    threshold is lowered by ``slack`` of itself so that tags right at the boundary are kept.
    """
    counts = (articles.select(F.explode("tags").alias("tag")).where(F.col("tag").isNotNull())
              .groupBy("tag").agg(F.count(F.lit(1)).alias("est_count")))
    total = counts.select(F.sum("est_count")).scalar()
    return counts.where(F.col("est_count") >= total * (share * (1.0 - slack)))


_STOP_SQL = ", ".join(f"'{s}'" for s in STOP_TAGS)

# Reference SQL (DuckDB) over the landed ``articles`` table, used by the tests as an independent check.
TAG_LISTS_SQL = "SELECT id, tags FROM articles WHERE len(tags) >= 2"

CLEAN_TAG_LISTS_SQL = f"""
SELECT id, tags FROM (
  SELECT id, list_filter(tags, lambda x: x IS NULL OR lower(x) NOT IN ({_STOP_SQL})) AS tags
  FROM articles WHERE len(tags) >= 2)
WHERE len(tags) >= 2
"""

TAG_OCCURRENCES_SQL = f"SELECT id, unnest(tags) AS tag FROM ({CLEAN_TAG_LISTS_SQL})"

CLEAN_TAG_FREQUENCY_SQL = f"SELECT tag, count(*) AS count FROM ({TAG_OCCURRENCES_SQL}) GROUP BY tag"

TRENDING_TAGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, tag ASC NULLS LAST) AS INTEGER) AS rank, tag, count
FROM ({CLEAN_TAG_FREQUENCY_SQL}) QUALIFY rank <= 30
"""

TAG_VOCABULARY_SQL = f"SELECT tag, count FROM ({CLEAN_TAG_FREQUENCY_SQL}) WHERE tag IS NOT NULL AND count >= 5"

TAG_PAIR_COUNTS_SQL = f"""
WITH s AS (SELECT list_sort(list_distinct(list_filter(tags, lambda x: x IS NOT NULL))) AS s FROM ({CLEAN_TAG_LISTS_SQL})),
p AS (SELECT s[i] AS tag_a, s[j] AS tag_b
      FROM s, range(1, len(s) + 1) AS r1(i), range(1, len(s) + 1) AS r2(j) WHERE i < j)
SELECT tag_a, tag_b, count(*) AS lists FROM p GROUP BY tag_a, tag_b
"""

WEEKLY_TAG_COUNTS_SQL = f"""
WITH c AS (
  SELECT published_at, tags FROM (
    SELECT published_at, list_filter(tags, lambda x: x IS NULL OR lower(x) NOT IN ({_STOP_SQL})) AS tags
    FROM articles WHERE len(tags) >= 2) WHERE len(tags) >= 2),
t AS (SELECT CAST(TRY_CAST(published_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS d, unnest(tags) AS tag FROM c
      WHERE regexp_matches(published_at, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?Z$'))
SELECT CAST(d - CAST(isodow(d) - 1 AS INTEGER) AS DATE) AS week_start, tag, count(*) AS count
FROM t WHERE tag IS NOT NULL AND d IS NOT NULL GROUP BY 1, 2
"""

# Reference SQL (DuckDB) over the landed ``articles`` table: weekly counts of the popular tags beside the week before.
TAG_TREND_CHANGE_SQL = f"""
WITH w AS ({WEEKLY_TAG_COUNTS_SQL}), f AS ({CLEAN_TAG_FREQUENCY_SQL}),
p AS (SELECT tag FROM f WHERE tag IS NOT NULL ORDER BY "count" DESC, tag LIMIT 100),
k AS (SELECT tag, week_start FROM w UNION SELECT tag, CAST(week_start + INTERVAL 7 DAY AS DATE) FROM w),
j AS (SELECT k.tag, k.week_start, CAST(coalesce(a."count", 0) AS BIGINT) AS "count",
             CASE WHEN k.week_start > (SELECT min(week_start) FROM w) THEN CAST(coalesce(b."count", 0) AS BIGINT) END AS previous
      FROM k LEFT JOIN w a ON a.tag = k.tag AND a.week_start = k.week_start
             LEFT JOIN w b ON b.tag = k.tag AND b.week_start = k.week_start - INTERVAL 7 DAY
      WHERE k.tag IN (SELECT tag FROM p) AND k.week_start <= (SELECT max(week_start) FROM w))
SELECT tag, week_start, "count", previous, "count" - previous AS change FROM j
"""

# Reference SQL (DuckDB) over the landed ``articles`` table: what the articles on each tag draw.
TAG_ENGAGEMENT_SQL = f"""
WITH c AS (SELECT id, reactions, comments, list_filter(tags, lambda x: x IS NULL OR lower(x) NOT IN ({_STOP_SQL})) AS tags
           FROM articles WHERE len(tags) >= 2),
t AS (SELECT id, reactions, comments, unnest(tags) AS tag FROM c WHERE len(tags) >= 2),
a AS (SELECT tag, id, coalesce(max(reactions), 0) AS r, coalesce(max(comments), 0) AS c FROM t WHERE tag IS NOT NULL GROUP BY tag, id)
SELECT tag, count(*) AS articles, CAST(sum(r) AS BIGINT) AS reactions, CAST(sum(c) AS BIGINT) AS comments, median(r) AS median_reactions
FROM a GROUP BY tag
"""
