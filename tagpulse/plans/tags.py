"""Tag analysis jobs over the landed article rows, with deterministic co-occurrence vectors.

The co-occurrence ("stand-in") vectors make neighbours, recommendations and categories reproducible;
the jobs in :mod:`tagpulse.plans.learned` run the same rules on learned embeddings.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import clusters as C
from tagpulse.operators import recommend as R
from tagpulse.operators import tags as T
from tagpulse.operators import vectors as V
from tagpulse.operators.ann import approx_neighbours
from tagpulse.operators.report import build_report, write_report
from tagpulse.session import cut_lineage, workspace
from tagpulse.sources.files import read_landed


def _articles(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "articles")


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return T.clean_tag_lists(_articles(spark, root))


def _freq(spark: SparkSession, root: str) -> DataFrame:
    return T.tag_frequency(_clean(spark, root))


def tag_lists(spark: SparkSession, root: str) -> DataFrame:
    """Article tag lists with at least two tags: the candidate training sentences."""
    return T.tag_lists(_articles(spark, root))


def clean_tag_lists(spark: SparkSession, root: str) -> DataFrame:
    """Tag lists without stop tags, keeping those still holding two or more tags."""
    return _clean(spark, root)


def tag_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """One row per tag occurrence in the cleaned lists."""
    return T.explode_tags(_clean(spark, root))


def clean_tag_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every tag in the cleaned lists."""
    return _freq(spark, root)


def trending_tags(spark: SparkSession, root: str, n: int = 30) -> DataFrame:
    """The ``n`` most frequent cleaned tags: the report's trend list."""
    return T.rank_tags(_freq(spark, root), n)


def tag_vocabulary(spark: SparkSession, root: str, min_count: int = 5) -> DataFrame:
    """Tags frequent enough to receive a vector."""
    return T.tag_vocabulary(_freq(spark, root), min_count)


def tag_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of cleaned lists containing each pair of tags."""
    return T.tag_pair_counts(_clean(spark, root))


def weekly_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned tag occurrences per UTC publication week."""
    return T.weekly_tag_counts(T.clean_tag_lists(_articles(spark, root), keep=("id", "published_at")))


def tag_trend_change(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Week-over-week change of the ``n`` most popular tags, to show which technologies rise and fall."""
    return T.weekly_change(cut_lineage(weekly_tag_counts(spark, root)), T.popular_tags(_freq(spark, root), n))


def approx_tag_heavy_hitters(spark: SparkSession, root: str, share: float = 0.001) -> DataFrame:
    """Raw tags holding at least ``share`` of all tag occurrences, with counts."""
    return T.heavy_hitters(_articles(spark, root), share)


def cooccurrence_vectors_of(clean: DataFrame, min_count: int = 5, dimensions: int = 50) -> DataFrame:
    """Co-occurrence vectors of the vocabulary of a table of cleaned lists, checkpointed.

    The vector table (one row per vocabulary tag) feeds several searches and joins; materializing it
    once keeps those from re-running the counting shuffles behind it.
    """
    freq = T.tag_frequency(clean)
    return cut_lineage(V.cooccurrence_vectors(T.tag_vocabulary(freq, min_count), T.tag_pair_counts(clean),
                                              dimensions))


def tag_cooccurrence_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Deterministic tag vectors: co-occurrence with the 50 most frequent vocabulary tags."""
    return cooccurrence_vectors_of(_clean(spark, root))


def l2_normalize_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The co-occurrence vectors scaled to unit length."""
    return V.normalize_vectors(tag_cooccurrence_vectors(spark, root))


def restrict_vectors_to_popular(spark: SparkSession, root: str, n_popular: int = 100) -> DataFrame:
    """Co-occurrence vectors of the ``n_popular`` most frequent tags."""
    clean = _clean(spark, root)
    return V.restrict_to_popular(cooccurrence_vectors_of(clean), T.tag_frequency(clean), n_popular)


def known_seeds(spark: SparkSession, root: str, n_seeds: int = 40) -> DataFrame:
    """The recommendation seeds: top tags that have a vector."""
    clean = _clean(spark, root)
    return V.known_seeds(T.tag_frequency(clean), cooccurrence_vectors_of(clean), n_seeds)


def similar_tags(spark: SparkSession, root: str, seeds: Iterable[str] | None = None, k: int = 8) -> DataFrame:
    """The ``k`` nearest tags of the console seeds over the whole vocabulary."""
    vectors = tag_cooccurrence_vectors(spark, root)
    seed_df = R.seed_table(spark, seeds) if seeds is not None else None
    return R.similar_tags(vectors, seed_df, k)


def all_tag_neighbours(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """The ``k`` nearest tags of every vocabulary tag."""
    return R.all_neighbours(tag_cooccurrence_vectors(spark, root), k)


def recommend_tags(spark: SparkSession, root: str) -> DataFrame:
    """Up to six popular near neighbours per seed, with rounded similarity."""
    clean = _clean(spark, root)
    return R.recommend_tags(cooccurrence_vectors_of(clean), T.tag_frequency(clean))


def study_guide(spark: SparkSession, root: str) -> DataFrame:
    """What to read for each recommendation: the articles on both technologies that drew most reactions."""
    articles = T.clean_tag_lists(read_landed(spark, root, "articles"), keep=("id", "title", "url", "reactions"))
    return R.study_guide(recommend_tags(spark, root), articles)


def _anchor_clusters(clean: DataFrame) -> DataFrame:
    freq = T.tag_frequency(clean)
    members = V.restrict_to_popular(cooccurrence_vectors_of(clean), freq)
    return C.anchor_clusters(members, freq)


def cluster_members(spark: SparkSession, root: str) -> DataFrame:
    """Member tags of each anchor category."""
    return C.cluster_members(_anchor_clusters(_clean(spark, root)))


def cluster_summary(spark: SparkSession, root: str) -> DataFrame:
    """One display line per anchor category."""
    return C.cluster_summary(_anchor_clusters(_clean(spark, root)))


def recommendations_for(spark: SparkSession, root: str, picks: Iterable[str] | None = None) -> DataFrame:
    """Every (picked) seed with its recommendations, including seeds that have none."""
    clean = _clean(spark, root)
    freq = T.tag_frequency(clean)
    vectors = cooccurrence_vectors_of(clean)
    return R.recommendations_for(R.recommend_tags(vectors, freq), V.known_seeds(freq, vectors), picks)


def cluster_popular_tags(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """K-means categories of the popular tags' unit-length co-occurrence vectors."""
    clean = _clean(spark, root)
    members = V.restrict_to_popular(cooccurrence_vectors_of(clean), T.tag_frequency(clean))
    return C.kmeans_clusters(V.normalize_vectors(members), k)


def export_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Trend, anchor categories and recommendations as one JSON document, written to ``out`` (overwritten)."""
    clean = _clean(spark, root)
    freq = T.tag_frequency(clean)
    vectors = cooccurrence_vectors_of(clean)
    members = V.restrict_to_popular(vectors, freq)
    report = build_report(T.rank_tags(freq, 30), C.anchor_clusters(members, freq),
                          R.recommend_tags(vectors, freq), V.known_seeds(freq, vectors))
    path = out or workspace(spark, "report")
    write_report(report, path)
    return spark.read.text(path).select(F.col("value").alias("report"))


def approx_tag_neighbours(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Approximate ``k`` nearest tags of every vocabulary tag (exact similarities, approximate membership)."""
    return approx_neighbours(tag_cooccurrence_vectors(spark, root), k)

