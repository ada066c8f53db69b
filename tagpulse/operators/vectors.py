"""Tag vectors: deterministic co-occurrence vectors, unit scaling, and the popular and seed subsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.vectors import l2_normalize
from tagpulse.operators.tags import popular_tags, rank_tags


def cooccurrence_vectors(vocabulary: DataFrame, pair_counts: DataFrame, dimensions: int = 50) -> DataFrame:
    """One vector per vocabulary tag: component k counts the lists it shares with the k-th dimension tag.

    Dimension tags are the first ``min(dimensions, |vocabulary|)`` vocabulary tags by count descending,
    then tag. Only pairs touching a dimension tag survive the (broadcast, at most ``dimensions`` rows)
    join, and each tag gathers at most ``dimensions`` entries, so no group grows with the data.
    """
    dims = rank_tags(vocabulary, dimensions, non_null=True).select(
        F.col("tag").alias("dim"), (F.col("rank") - 1).alias("k"))
    n_dims = dims.count()
    both_ways = pair_counts.select(F.col("tag_a").alias("tag"), F.col("tag_b").alias("dim"), "lists") \
        .unionByName(pair_counts.select(F.col("tag_b").alias("tag"), F.col("tag_a").alias("dim"), "lists"))
    entries = (both_ways.join(F.broadcast(dims), "dim")
               .groupBy("tag").agg(F.map_from_entries(F.collect_list(F.struct("k", "lists"))).alias("m")))
    comps = F.transform(F.sequence(F.lit(0), F.lit(n_dims - 1)),
                        lambda i: F.coalesce(F.element_at("m", i), F.lit(0)).cast("double"))
    vector = comps if n_dims > 0 else F.array().cast("array<double>")
    return vocabulary.select("tag").join(entries, "tag", "left").select("tag", vector.alias("vector"))


def normalize_vectors(vectors: DataFrame) -> DataFrame:
    """Each vector scaled to unit length; a zero vector stays all zeros."""
    return vectors.select("tag", l2_normalize(F.col("vector")).alias("vector"))


def restrict_to_popular(vectors: DataFrame, freq: DataFrame, n_popular: int = 100) -> DataFrame:
    """Vectors of the ``n_popular`` most frequent non-null tags; a popular tag without a vector is absent."""
    popular = popular_tags(freq, n_popular).select("tag")
    return vectors.join(F.broadcast(popular), "tag", "left_semi")


def known_seeds(freq: DataFrame, vectors: DataFrame, n_seeds: int = 40) -> DataFrame:
    """The first ``n_seeds`` non-null tags by popularity that have a vector, keeping their popularity rank.

    Skipped tags are not replaced, so ranks can have gaps. The candidate side is at most ``n_seeds`` rows.
    """
    candidates = rank_tags(freq, n_seeds, non_null=True).select("rank", "tag")
    return candidates.join(vectors.select("tag"), "tag", "left_semi").select("rank", "tag")


# Reference SQL (DuckDB) over the landed ``articles`` table: seeds are top-40 tags in the vocabulary.
KNOWN_SEEDS_SQL = """
WITH c AS (
  SELECT id, tags FROM (
    SELECT id, list_filter(tags, lambda x: x IS NULL OR lower(x) NOT IN ('beginners', 'career', 'codenewbie',
      'devjournal', 'discuss', 'help', 'news', 'opensource', 'productivity', 'programming', 'showdev',
      'todayilearned', 'tutorial', 'watercooler', 'webdev', 'writing')) AS tags
    FROM articles WHERE len(tags) >= 2) WHERE len(tags) >= 2),
f AS (SELECT tag, count(*) AS count FROM (SELECT unnest(tags) AS tag FROM c) WHERE tag IS NOT NULL GROUP BY tag),
r AS (SELECT CAST(row_number() OVER (ORDER BY count DESC, tag ASC) AS INTEGER) AS rank, tag, count FROM f)
SELECT rank, tag FROM r WHERE rank <= 40 AND count >= 5
"""
