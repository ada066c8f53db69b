"""Declared schemas of the landed feeds and of the datasets the collectors write, and fixed word lists."""

from pyspark.sql import types as T

# Landed tables (one Parquet table per feed).
ARTICLES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("reactions", T.IntegerType()),
    T.StructField("comments", T.IntegerType()),
    T.StructField("published_at", T.StringType()),
    T.StructField("url", T.StringType()),
])

ARTICLE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("per_page", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

STORY_POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("list", T.StringType()),
    T.StructField("ids", T.ArrayType(T.LongType())),
])

STORY_ITEMS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

TOPIC_RECORDS = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

REPO_EVENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("actor", T.StructType([
        T.StructField("id", T.LongType()), T.StructField("login", T.StringType())])),
    T.StructField("repo", T.StructType([
        T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])),
    T.StructField("payload", T.StringType()),
    T.StructField("public", T.BooleanType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("archive_file", T.StringType()),
])

LANDED = {
    "articles": ARTICLES,
    "article_pages": ARTICLE_PAGES,
    "story_polls": STORY_POLLS,
    "story_items": STORY_ITEMS,
    "story_messages": TOPIC_RECORDS,
    "repo_events": REPO_EVENTS,
}

# Collected datasets (UTF-8 JSON Lines), also the schemas of the declared SQL tables.
STORIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("comments", T.IntegerType()),
    T.StructField("time", T.LongType()),
    T.StructField("url", T.StringType()),
])

STARS = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("repo", T.StringType()),
    T.StructField("created_at", T.StringType()),
])

# One parsed message of the story topic.
STORY_MESSAGE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("time", T.LongType()),
])

# Tags that name a kind of post rather than a technology; removed before the tag analysis.
STOP_TAGS = (
    "beginners", "career", "codenewbie", "devjournal", "discuss", "help", "news", "opensource",
    "productivity", "programming", "showdev", "todayilearned", "tutorial", "watercooler", "webdev",
    "writing",
)

# Seed tags of the console's study-together view.
CONSOLE_SEEDS = ("react", "typescript", "docker", "python", "node", "aws")

# The star event type in the repository-event archives.
STAR_EVENT = "WatchEvent"
