"""Every version of each crawled article and when it held, kept in a lasting table that each crawl is added to.

A version is stored with the crawled rows that it was first and last seen in. Later crawls are compared with
these, so loading pages again, or a crawl in several runs from old to new, gives the same table. Article ids grow with time
and the table is partitioned by ranges of them, so a crawl of recent articles reads and writes the last few ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.session import cut_lineage, workspace
from tagpulse.sources.files import exists, read_landed
from tagpulse.sources.pages import ARTICLE_COLUMNS, ARTICLE_FIELDS_SQL, normalize_articles

FIELDS = ARTICLE_COLUMNS[1:]
#: Ids in each partition of the table.
ID_RANGE = 1_000_000
_SEEN = "struct<fetched_at:timestamp,page_id:bigint,position:int>"
STORED = ("id bigint, version int, title string, tags array<string>, reactions int, comments int, published_at string, url string, "
          f"valid_from timestamp, valid_to timestamp, first_seen {_SEEN}, last_seen {_SEEN}, id_range bigint")


def _stored(spark: SparkSession, table: str) -> DataFrame:
    if not exists(spark, table):
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).parquet(table)


def versions(sightings: DataFrame) -> DataFrame:
    """The versions of each article from rows of ``id``, ``seen`` (when and where it was crawled) and the article's fields.

    Of several rows fetched at the same time the last on the last page counts. A row that equals the one before, nulls
    included, opens no version; values that come back do.
    """
    single = sightings.groupBy("id", "seen.fetched_at").agg(F.max_by(F.struct("seen", F.struct(*FIELDS).alias("fields")), "seen").alias("row")).select("id", "row.*")
    by_time = Window.partitionBy("id").orderBy("seen")
    opens = ~F.col("fields").eqNullSafe(F.lag("fields").over(by_time))
    numbered = single.withColumn("opens", opens.cast("int")).withColumn("version", F.sum("opens").over(by_time).cast("int"))
    found = numbered.groupBy("id", "version").agg(F.min_by("fields", "seen").alias("fields"), F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))
    valid_from = F.col("first_seen.fetched_at")
    return found.select("id", "version", "fields.*", valid_from.alias("valid_from"),
                        F.lead(valid_from).over(Window.partitionBy("id").orderBy("version")).alias("valid_to"), "first_seen", "last_seen")


def add_crawl(spark: SparkSession, table: str, pages: DataFrame) -> None:
    """Add crawled pages to the table; after a failure, adding them again completes the work."""
    crawled = normalize_articles(pages, keep=("page_id", "fetched_at")).where("id IS NOT NULL")
    id_range = F.floor(F.col("id") / ID_RANGE)
    new = cut_lineage(crawled.select("id", F.struct("fetched_at", "page_id", "position").alias("seen"), *FIELDS))
    ranges = [row["id_range"] for row in new.select(id_range.alias("id_range")).distinct().collect()]
    old = _stored(spark, table).where(F.col("id_range").isin(ranges))
    known = old.select("id", F.explode(F.array("first_seen", "last_seen")).alias("seen"), *FIELDS)
    merged = cut_lineage(versions(known.unionByName(new)).withColumn("id_range", id_range))
    merged.repartition("id_range", F.pmod(F.xxhash64("id"), F.lit(8))).write.partitionBy("id_range").mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").parquet(table)


def article_versions(spark: SparkSession, table: str) -> DataFrame:
    """One row per article and version; ``valid_to`` is null for the version that still holds."""
    return _stored(spark, table).drop("first_seen", "last_seen", "id_range")


def article_history(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Add the landed article pages to the history and return all of it, to show edits and how reactions grew."""
    table = table or workspace(spark, "article-history")
    add_crawl(spark, table, read_landed(spark, root, "article_pages"))
    return article_versions(spark, table)


# Reference SQL (DuckDB) over the landed ``article_pages`` table.
ARTICLE_HISTORY_SQL = f"""
WITH p AS (SELECT page_id, fetched_at, body FROM article_pages WHERE json_valid(body)),
a AS (SELECT page_id, fetched_at, from_json(body, '["JSON"]') AS arr FROM p WHERE json_type(body) = 'ARRAY'),
e AS (SELECT page_id, fetched_at, unnest(arr) AS body, unnest(range(1, len(arr) + 1)) AS position FROM a),
o AS (SELECT page_id, fetched_at, position, {ARTICLE_FIELDS_SQL} FROM e WHERE json_type(body) = 'OBJECT'),
l AS (SELECT *, {{'a': title, 'b': tags, 'c': reactions, 'd': comments, 'e': published_at, 'f': url}} AS fields FROM o WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY page_id DESC, position DESC) = 1),
c AS (SELECT *, lag(fields) OVER (PARTITION BY id ORDER BY fetched_at) IS DISTINCT FROM fields AS opens FROM l)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, title, tags, reactions, comments, published_at, url,
       fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM c WHERE opens WINDOW w AS (PARTITION BY id ORDER BY fetched_at)
"""
