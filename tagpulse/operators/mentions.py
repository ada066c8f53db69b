"""Technologies mentioned in free text: words that are tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def words(text: str | Column) -> Column:
    """The distinct words of a text in lower case: longest runs of letters and decimal digits of any script."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower))


def mention_counts(texts: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """``word`` and the sum of every measure over the texts (``text``) that hold it, each text once."""
    rows = texts.select(F.explode(words("text")).alias("word"), *[m.alias(name) for name, m in measures.items()])
    return rows.groupBy("word").agg(*[F.sum(name).alias(name) for name in measures])


def technology_trends(vocabulary: DataFrame, stories: DataFrame, stars: DataFrame) -> DataFrame:
    """Each tag of ``vocabulary`` (``tag, count``) with its use in articles, stories and starred repositories.

    A text mentions a tag when one of its words is the whole tag, whatever their case. ``stories`` counts stories whose
    title does and ``points`` adds up their scores; ``stars`` counts star events of repositories whose name does.
    """
    in_titles = mention_counts(stories.select(F.col("title").alias("text"), "score"),
                               {"stories": F.lit(1), "points": F.coalesce(F.col("score"), F.lit(0)).cast("long")})
    # A repository's name is read once, not for each of its stars.
    in_names = mention_counts(stars.groupBy(F.col("repo").alias("text")).agg(F.count("*").alias("n")), {"stars": F.col("n")})
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return vocabulary.withColumn("word", F.lower("tag")).join(in_titles, "word", "left").join(in_names, "word", "left") \
        .select("tag", F.col("count").alias("occurrences"), zero("stories"), zero("points"), zero("stars"))
