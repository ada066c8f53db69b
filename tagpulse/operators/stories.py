"""Story ids, item lookups, typed stories and topic messages.

Item bodies are parsed once into a VARIANT. Defaults apply only to absent keys: an explicit JSON null
stays null, and a value of the wrong JSON type (a score given as a string) reads as null.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.functions import json as J

ID_LISTS = ("top", "new", "best")


def merge_story_ids(polls: DataFrame, lists: Iterable[str] | None = ID_LISTS) -> DataFrame:
    """Distinct non-null ids at any position of the polled lists (all lists when ``lists`` is None)."""
    src = polls if lists is None else polls.where(F.col("list").isin(*lists))
    return src.select(F.explode("ids").alias("id")).where(F.col("id").isNotNull()).distinct()


def lookup_items(ids: DataFrame, items: DataFrame) -> DataFrame:
    """The landed item of each id; ids without one drop out and repeated item rows give one row.

    The semi join and the deduplication are keyed on ``id`` alike, so they share one shuffle.
    """
    return items.join(ids.select("id"), "id", "left_semi").dropDuplicates(["id"])


def story_fields(body) -> list:
    """Typed story columns from an item object, with the collector's defaults for absent keys."""
    return [
        J.as_integer(J.field(body, "id"), "bigint").alias("id"),
        J.as_string(J.field(body, "title")).alias("title"),
        J.integer_or_default(body, "score", 0, "int").alias("score"),
        J.integer_or_default(body, "descendants", 0, "int").alias("comments"),
        J.as_integer(J.field(body, "time"), "bigint").alias("time"),
        J.string_or_default(body, "url", "").alias("url"),
    ]


def object_bodies(items: DataFrame, keep=("id",)) -> DataFrame:
    """Items whose body is a JSON object, with the parsed body as ``v``; null and other bodies drop out."""
    parsed = items.select(*keep, J.parse("body").alias("v"))
    return parsed.where(J.kind(F.col("v")) == "object")


def normalize_stories(items: DataFrame, keep_item_id: bool = False) -> DataFrame:
    """One typed story row per item whose body is an object; ``item_id`` is the landed id when kept."""
    bodies = object_bodies(items, keep=(F.col("id").alias("item_id"),))
    cols = story_fields(F.col("v"))
    return bodies.select(*(["item_id"] if keep_item_id else []), *cols)


def message_struct(body):
    """The topic message of an item: id, title, score (0 when absent) and time, as a struct."""
    return F.struct(
        J.as_integer(J.field(body, "id"), "bigint").alias("id"),
        J.as_string(J.field(body, "title")).alias("title"),
        J.integer_or_default(body, "score", 0, "bigint").alias("score"),
        J.as_integer(J.field(body, "time"), "bigint").alias("time"),
    )


def message_value(message):
    """A message struct as UTF-8 JSON, nulls written."""
    return F.to_json(message, {"ignoreNullFields": "false"}).cast("binary")


def encode_messages(items: DataFrame) -> DataFrame:
    """UTF-8 JSON message values (keys id, title, score, time; nulls written) for items with an object body."""
    bodies = object_bodies(items, keep=("id",))
    return bodies.select("id", message_value(message_struct(F.col("v"))).alias("value"))


def messages_at_first_poll(first: DataFrame, items: DataFrame) -> DataFrame:
    """``first`` (``id, first_poll_id, first_polled_at``) with ``message``, the topic message of the item landed by then, if any.

    Ids rise with time, so the range of the ids looked up lets the scan skip most of the landed items. Only
    the items found are parsed.
    """
    span = first.agg(F.min("id").alias("low"), F.max("id").alias("high")).first()
    landed = items.where(F.col("id").between(span["low"], span["high"])).select(F.col("id").alias("item_id"), "fetched_at", "body")
    found = first.select("id", "first_polled_at").join(landed, (F.col("id") == F.col("item_id")) & (F.col("fetched_at") <= F.col("first_polled_at"))) \
        .groupBy("id").agg(F.min("body").alias("body"))
    messages = object_bodies(found).select("id", message_struct(F.col("v")).alias("message"))
    return first.join(messages, "id", "left")


def score_quantiles(stories: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Count of non-null scores and their approximate 50th, 90th and 99th percentiles (values of the input).

    ``percentile_approx`` keeps a mergeable summary per partition, so this is one pass with a tiny shuffle;
    its rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return stories.agg(F.count("score").alias("n"), q.alias("q")).select(
        "n", *[F.col("q")[i].cast("int").alias(name) for i, name in enumerate(("p50", "p90", "p99"))])


def score_history(polls: DataFrame, items: DataFrame, rechecks: DataFrame) -> DataFrame:
    """The score of a story at each fetch of its item, and its gain since the first fetch that gave one.

    A fetch that both tables hold counts as ``items`` has it. ``first_polled_at`` is the first time any list held the
    id, null if none did. Fetches whose body is not an object drop out.
    """
    fetches = items.select("id", "fetched_at", "body", F.lit(0).alias("source")) \
        .unionByName(rechecks.select("id", "fetched_at", "body", F.lit(1).alias("source"))) \
        .groupBy("id", "fetched_at").agg(F.min_by("body", "source").alias("body"))
    scores = object_bodies(fetches, keep=("id", "fetched_at")) \
        .select("id", "fetched_at", J.integer_or_default(F.col("v"), "score", 0, "bigint").alias("score"))
    first_polls = polls.select("polled_at", F.explode("ids").alias("id")).groupBy("id").agg(F.min("polled_at").alias("first_polled_at"))
    whole = Window.partitionBy("id").orderBy("fetched_at").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    gain = F.col("score") - F.first("score", ignorenulls=True).over(whole)
    return scores.join(first_polls, "id", "left").select("id", "fetched_at", "first_polled_at", "score", gain.alias("gain"))


# Reference SQL (DuckDB) over the landed ``story_polls`` table.
MERGE_STORY_IDS_SQL = """
SELECT DISTINCT id FROM (SELECT unnest(ids) AS id FROM story_polls WHERE list IN ('top', 'new', 'best'))
WHERE id IS NOT NULL
"""


def _typed(path: str, sql_type: str, json_types: str) -> str:
    return (f"CASE WHEN json_type(body, '{path}') IN ({json_types}) "
            f"THEN TRY_CAST(json_extract(body, '{path}') AS {sql_type}) END")


def _with_default(path: str, sql_type: str, json_types: str, default: str) -> str:
    return f"CASE WHEN json_type(body, '{path}') IS NULL THEN {default} ELSE {_typed(path, sql_type, json_types)} END"


_INT = "'BIGINT', 'UBIGINT'"
_STORY_COLUMNS = f"""
  {_typed('$.id', 'BIGINT', _INT)} AS id,
  CASE WHEN json_type(body, '$.title') = 'VARCHAR' THEN json_extract_string(body, '$.title') END AS title,
  {_with_default('$.score', 'INTEGER', _INT, '0')} AS score,
  {_with_default('$.descendants', 'INTEGER', _INT, '0')} AS comments,
  {_typed('$.time', 'BIGINT', _INT)} AS time,
  CASE WHEN json_type(body, '$.url') IS NULL THEN '' WHEN json_type(body, '$.url') = 'VARCHAR'
       THEN json_extract_string(body, '$.url') END AS url
"""

# Reference SQL (DuckDB) over the landed ``story_items`` (and ``story_polls``) tables.
NORMALIZE_STORY_ITEMS_SQL = f"""
WITH o AS (SELECT DISTINCT id, body FROM story_items WHERE json_valid(body)),
j AS (SELECT id, body FROM o WHERE json_type(body) = 'OBJECT')
SELECT id AS item_id, {_STORY_COLUMNS} FROM j
"""

COLLECT_STORIES_SQL = f"""
WITH ids AS (SELECT DISTINCT id FROM (SELECT unnest(ids) AS id FROM story_polls) WHERE id IS NOT NULL),
o AS (SELECT DISTINCT id, body FROM story_items WHERE id IN (SELECT id FROM ids) AND json_valid(body)),
j AS (SELECT id, body FROM o WHERE json_type(body) = 'OBJECT')
SELECT {_STORY_COLUMNS} FROM j
"""
