"""Labels for texts that carry no tags, learned from tagged titles.

A complement naive Bayes model over words: a title gets the label whose absence explains its words worst, so frequent
labels don't win by their frequency. Training is one round of counting: it takes all examples, and equal input
gives an equal model. Words share a fixed number of slots, which bounds the model whatever the vocabulary.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.operators.mentions import words

SLOTS = 1 << 16


def label_examples(titles: DataFrame, labels: list[str]) -> DataFrame:
    """``title`` and ``label``, the place of a label among ``labels``, for every label in the ``tags`` of a titled row."""
    place = F.array_position(F.array(*map(F.lit, labels)), F.col("tag")) - 1
    return titles.where("title IS NOT NULL").select("title", F.explode(F.array_distinct("tags")).alias("tag")) \
        .where(F.col("tag").isin(labels)).select("title", place.cast("double").alias("label"))


def label_titles(stories: DataFrame, examples: DataFrame, labels: list[str], smoothing: float = 0.1) -> DataFrame:
    """``id, title`` and the ``tag`` that suits the title best, for stories with a title; without examples it is null."""
    titled = stories.where("title IS NOT NULL").select("id", "title")
    if not labels or examples.isEmpty():
        return titled.withColumn("tag", F.lit(None).cast("string"))
    counted = HashingTF(inputCol="words", outputCol="features", numFeatures=SLOTS, binary=True)
    model = NaiveBayes(modelType="complement", smoothing=smoothing).fit(counted.transform(examples.withColumn("words", words("title"))))
    guessed = model.transform(counted.transform(titled.withColumn("words", words("title"))))
    return guessed.select("id", "title", F.element_at(F.array(*map(F.lit, labels)), F.col("prediction").cast("int") + 1).alias("tag"))
