"""The story topic: publishing messages, subscribing from the earliest offset, parsing and archiving.

With a broker, messages go through Kafka (``kafka.bootstrap.servers``). Without one, a folder of
Parquet files holding the same ``value`` column stands in for the topic, read by a file stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions import json as J
from tagpulse.schemas import TOPIC_RECORDS
from tagpulse.streaming.runner import read_stream

TOPIC = "hn-stream"


def send(values: DataFrame, servers: str, topic: str = TOPIC) -> None:
    """Publish the ``value`` rows of one batch to Kafka, without keys. A batch repeated after a failure is sent again."""
    values.select("value").write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()


def read_topic(spark: SparkSession, servers: str | None = None, topic: str = TOPIC, folder: str | None = None,
               glob: str | None = None, starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to the topic from ``starting_offsets``: Kafka when ``servers`` is given, else a file stream."""
    if servers:
        return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return read_stream(spark, folder, TOPIC_RECORDS, glob=glob)


def message_columns(value: Column) -> list[Column]:
    """id, title, score and time from a message value; anything but a JSON object gives all nulls.

    A field of the wrong JSON type is null alone; unknown fields are ignored.
    """
    v = J.parse(value.cast("string"))
    v = F.when(J.kind(v) == "object", v)
    return [J.as_integer(J.field(v, "id"), "bigint").alias("id"),
            J.as_string(J.field(v, "title")).alias("title"),
            J.as_integer(J.field(v, "score"), "bigint").alias("score"),
            J.as_integer(J.field(v, "time"), "bigint").alias("time")]


def parse_story_messages(records: DataFrame) -> DataFrame:
    """Decode and parse every record; bad records are kept as all-null rows (written as ``{}``)."""
    return records.select(*message_columns(F.col("value")))


def quarantine_messages(records: DataFrame) -> DataFrame:
    """Records that are not clean story messages, each with one reason.

    ``null_value``; ``not_json`` when the text is not a JSON object; ``bad_field`` when id is absent, null
    or not an integer, or title is present but neither string nor null, or score or time is present but
    neither integer nor null.
    """
    v = J.parse(F.col("value").cast("string"))

    def kind_of(key: str) -> Column:
        return J.kind(J.field(v, key))

    def bad_number(key: str) -> Column:
        return kind_of(key).isNotNull() & ~kind_of(key).isin("integer", "null")

    bad_id = kind_of("id").isNull() | (kind_of("id") != "integer")
    bad_title = kind_of("title").isNotNull() & ~kind_of("title").isin("string", "null")
    reason = (F.when(F.col("value").isNull(), "null_value")
              .when(J.kind(v).isNull() | (J.kind(v) != "object"), "not_json")
              .when(bad_id | bad_title | bad_number("score") | bad_number("time"), "bad_field"))
    return records.select("partition", "offset", reason.alias("reason")).where(F.col("reason").isNotNull())
