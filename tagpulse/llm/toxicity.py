"""Toxic documents by comparing two language models, one of toxic and one of ordinary writing.

Both are Kneser-Ney models that spell a word letter by letter, each letter after all those before it in the word.
So they know whole expressions, and stems whatever ending follows. A word counts once for each different word
it has followed, which keeps copies of one document from speaking for it. What a class has rarely seen is
discounted and falls back on counts that both classes share, so rare expressions alone speak for neither.

Log-likelihoods are compared per word, and a document is judged by its most toxic one. That ratio needs one lookup: past
the longest beginning that either class has seen, both fall back on the same probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm import text as X
from tagpulse.llm.decontamination import WORD_BYTES
from tagpulse.session import workspace

#: What is taken from the count of an expression in its class, and from its shared count.
DISCOUNT, SHARED_DISCOUNT = 3.0, 0.75
#: How many different words a word follows in toxic and ordinary texts: in those that the first model learns from, and in all.
COUNTS = ("first_toxic", "first_ordinary", "toxic", "ordinary")
_END, _ROOT = np.uint64(0x5851F42D4C957F2D), np.uint64(1)


def beginnings(view: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all beginnings of every word, the last one marking its end, and where each word's keys start."""
    starts, ends = X.spans(WORD_BYTES[view])
    sizes = ends - starts + 1
    first = np.cumsum(sizes) - sizes
    length = np.arange(sizes.sum()) - np.repeat(first, sizes) + 1
    starts = np.repeat(starts, sizes)
    finished = length == np.repeat(sizes, sizes)
    keys = X.prefix_hashes(view, starts, starts + length - finished)
    keys[finished] = X.mix(keys[finished] + _END)
    return keys, first


class RatioTable:
    """What each known beginning adds to the log-ratio of toxic to ordinary likelihood of words that begin so.

    A key stands in the first free place from its slot on. There are twice as many slots as keys.
    """

    def __init__(self, keys: np.ndarray, ratios: np.ndarray, unknown: float):
        self.slots, self.unknown = np.uint64(2 * len(keys) + 1), unknown
        slot, steps = (keys % self.slots).astype(np.int64), np.arange(len(keys))
        order = np.argsort(slot)
        places = np.maximum.accumulate(slot[order] - steps) + steps
        size = max(int(self.slots), int(places.max(initial=0)) + 1) + 1
        self.keys, self.ratios = np.zeros(size, np.uint64), np.zeros(size, np.float32)
        self.keys[places], self.ratios[places] = keys[order], ratios[order]

    def worst_word(self, view: np.ndarray) -> float:
        """The largest ratio among a text's words; -1, which speaks for ordinary writing, without words."""
        worst = -1.0 if not WORD_BYTES[X.LOWER[view]].any() else -np.inf
        for some in X.stretches(view, WORD_BYTES):
            keys, first = beginnings(X.LOWER[some])
            if not len(first):
                continue
            places = (keys % self.slots).astype(np.int64)
            left = np.flatnonzero((self.keys[places] != keys) & (self.keys[places] != 0))
            while len(left):
                places[left] += 1
                found = self.keys[places[left]]
                left = left[(found != keys[left]) & (found != 0)]
            ratios = np.add.reduceat(np.where(self.keys[places] == keys, self.ratios[places], 0), first, dtype=np.float64)
            worst = max(worst, self.unknown + float(ratios.max()))
        return worst


def spelled(words: list[str], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All beginnings of some words, the root first: keys, keys of those one letter shorter, and summed ``counts``."""
    keys, first = beginnings(np.frombuffer(" ".join(words).encode(), np.uint8))
    sizes = np.diff(first, append=len(keys))
    shorter = np.concatenate([[_ROOT], keys])[:-1]
    shorter[first] = _ROOT
    nodes, place, at = np.unique(keys, return_index=True, return_inverse=True)
    sums = np.array([np.append(n.sum(), np.bincount(at, np.repeat(n, sizes), len(nodes))) for n in counts])
    return np.append(_ROOT, nodes), np.append(np.uint64(0), shorter[place]), sums


def _rest(facts: np.ndarray) -> np.ndarray:
    """The share of each class's count that was taken for words it has not seen."""
    return np.where(facts[:2] > 0, facts[2:4] / np.maximum(facts[:2], 1), 1.0)


def _unseen(facts: np.ndarray) -> np.ndarray:
    """The log-ratio for words that go on from a beginning in a way that neither class has seen."""
    rest = np.where(facts[4] > 0, _rest(facts), 1.0)
    return np.log(rest[0] / rest[1])


def ratios(own: np.ndarray, above: np.ndarray) -> np.ndarray:
    """What beginnings add to the ratio, from facts about them and about those one letter shorter; the root, above which is nothing, begins it.

    The facts are: toxic and ordinary count, what was taken from the counts of beginnings one letter longer, and how many these are.
    """
    shared = (np.maximum(own[:2].sum(0) - SHARED_DISCOUNT, 0) + SHARED_DISCOUNT * above[4] / 256) / np.maximum(above[:2].sum(0), 1)
    seen = np.where(above[:2] > 0, np.maximum(own[:2] - DISCOUNT, 0) / np.maximum(above[:2], 1), 0.0) + _rest(above) * shared
    root = above[4] == 0
    seen[:, root] = 1
    return np.log(seen[0] / seen[1]) + _unseen(own) - np.where(root, 0, _unseen(above))


def table_of(nodes: np.ndarray, added: np.ndarray) -> RatioTable:
    """Beginnings that both classes have seen no more than :data:`DISCOUNT` times may be missing: they add nothing."""
    return RatioTable(nodes[nodes != _ROOT], added[nodes != _ROOT], float(added[nodes == _ROOT].sum()))


def fit(words: list[str], toxic: np.ndarray, ordinary: np.ndarray) -> RatioTable:
    """Both models from a few ``words`` and the number of different words each follows in either class."""
    nodes, shorter, counts = spelled(words, [toxic, ordinary])
    order = np.argsort(nodes)
    parent = order[np.searchsorted(nodes, shorter[1:], sorter=order)]
    below = [np.bincount(parent, n[1:], len(nodes)) for n in (*np.minimum(counts, DISCOUNT), np.ones(len(nodes)))]
    own = np.vstack([counts, below])
    return table_of(nodes, ratios(own, np.hstack([np.zeros((5, 1)), own[:, parent]])))


def _followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of labelled texts with the hashes of the different words before them, for a stretch of texts at a time."""
    words: dict[int, bytes] = {}
    found, size = [], 0

    def rows() -> pa.RecordBatch:
        kind, word, before = map(np.concatenate, zip(*found))
        order = np.lexsort((before, word, kind))
        kind, word, before = kind[order], word[order], before[order]
        other = np.append(True, (kind[1:] != kind[:-1]) | (word[1:] != word[:-1]))
        new = other | np.append(True, before[1:] != before[:-1])
        kind, word, before, first = kind[new], word[new], before[new], np.flatnonzero(other[new])
        return pa.RecordBatch.from_arrays(
            [pa.array([words[h] for h in word[first].tolist()], pa.binary()).cast(pa.string()), pa.array(kind[first] // 2, pa.int32()), pa.array(kind[first] % 2 == 1),
             pa.ListArray.from_arrays(pa.array(np.append(first, len(word)), pa.int32()), pa.array(before.view(np.int64)))], names=["word", "toxic", "held", "before"])

    for batch in batches:
        for toxic, held, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), X.utf8_views(batch.column(2))):
            last = np.zeros(1, np.uint64)
            for some in X.stretches(text, WORD_BYTES):
                view = X.LOWER[some]
                starts, ends = X.spans(WORD_BYTES[view])
                hashes = X.span_hashes(view, starts, ends)
                for h, i in zip(*map(np.ndarray.tolist, np.unique(hashes, return_index=True))):
                    if h not in words:
                        words[h] = view[starts[i]:ends[i]].tobytes()
                before = np.concatenate([last, hashes])
                found.append((np.full(len(hashes), 2 * toxic + held, np.int8), hashes, before[:-1]))
                last, size = before[-1:], size + len(hashes)
            if size >= X.STRETCH:
                yield rows()
                words.clear()
                found.clear()
                size = 0
    if size:
        yield rows()


def _spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Beginnings of words that come in order, but those that only go on from one that is rare in both classes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        words = batch.column(0).to_pylist()
        nodes, shorter, counts = spelled(words, [column.to_numpy() for column in batch.columns[1:]])
        # Other batches may hold words that begin like the first or the last one here.
        ends = beginnings(np.frombuffer(f"{words[0]} {words[-1]}".encode(), np.uint8))[0]
        goes_on = np.isin(nodes, np.append(ends, _ROOT)) | (counts.max(0) > DISCOUNT)
        kept = np.isin(shorter, np.append(nodes[goes_on], np.uint64(0)))
        columns = [nodes[kept].view(np.int64), shorter[kept].view(np.int64), *counts[:, kept].astype(np.int64)]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["node", "shorter", *COUNTS])


@dataclass(frozen=True)
class ToxicityModel:
    """The ratios of words, and the line that turns a document's ratio into a probability."""
    table: Broadcast
    slope: float = 0.0
    offset: float = -10.0


def _with_ratio(docs: DataFrame, table: Broadcast, keep: tuple) -> DataFrame:
    return X.add_columns(docs, list(keep), lambda column: [pa.array([table.value.worst_word(v) for v in X.utf8_views(column)], pa.float64())], "ratio double")


def _line(ratios: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the mark on the ratio; examples of the rarer mark weigh more, though both marks don't weigh alike."""
    n = 1 / np.sqrt(np.where(toxic == 1, np.sum(toxic == 1), np.sum(toxic == 0)))
    n /= n.mean()
    weights, inputs = np.zeros(2), np.column_stack([ratios, np.ones(len(ratios))])
    pull = np.diag([1e-2, 1e-4])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        step = np.linalg.solve(inputs.T @ (inputs * (n * p * (1 - p))[:, None]) + pull, inputs.T @ (n * (toxic - p)) - pull @ weights)
        weights += np.clip(step, -5, 5)
    return float(weights[0]), float(weights[1])


def _fit_all(texts: DataFrame, home: str) -> Iterator[RatioTable]:
    """Two models of labelled texts, made one at a time: of those not ``held``, and of all. Datasets on the way are stored in ``home``."""
    spark = texts.sparkSession
    seen = texts.select("toxic", "held", "text").mapInArrow(_followed, "word string, toxic int, held boolean, before array<long>")
    contexts = seen.repartition("word").select("word", "toxic", "held", F.explode("before").alias("before")) \
        .groupBy("word", "toxic", "before").agg(F.bool_or(~F.col("held")).alias("first"))
    contexts.groupBy("word").agg(*[F.count_if((F.col("toxic") == kind) & (F.col("first") | F.lit(whole))).alias(name)
                                   for name, (whole, kind) in zip(COUNTS, [(False, 1), (False, 0), (True, 1), (True, 0)])]).write.parquet(f"{home}/words")
    ordered = spark.read.parquet(f"{home}/words").repartitionByRange("word").sortWithinPartitions("word")
    ordered.mapInArrow(_spell, f"node long, shorter long, {', '.join(f'{n} long' for n in COUNTS)}") \
        .groupBy("node", "shorter").agg(*[F.sum(n).alias(n) for n in COUNTS]).write.parquet(f"{home}/beginnings")
    nodes = spark.read.parquet(f"{home}/beginnings")
    below = nodes.groupBy(F.col("shorter").alias("node")).agg(
        F.count("*").alias("children"), *[F.sum(F.least(n, F.lit(int(DISCOUNT)))).alias(f"taken_{n}") for n in COUNTS])
    frequent = nodes.where((F.greatest(*COUNTS) > DISCOUNT) | (F.col("shorter") == 0)).join(below, "node", "left").na.fill(0)
    facts = [name for toxic, ordinary in (COUNTS[:2], COUNTS[2:]) for name in (toxic, ordinary, f"taken_{toxic}", f"taken_{ordinary}", "children")]
    own, above = (frequent.select(F.col("node").alias(key), *extra, F.array(*facts).alias(name)) for key, extra, name in (("node", ["shorter"], "own"), ("shorter", [], "above")))
    rows = own.join(above, "shorter", "left").select("node", "own", F.coalesce("above", F.array_repeat(F.lit(0).cast("long"), 10)).alias("above"))

    def add(own: pa.ListArray, above: pa.ListArray) -> list[pa.Array]:
        own, above = (column.flatten().to_numpy().reshape(-1, 10).T for column in (own, above))
        return [pa.array(ratios(own[i:i + 5], above[i:i + 5]), pa.float32()) for i in (0, 5)]

    found = X.to_numpy(X.add_columns(rows, ["node"], add, "first float, last float", ("own", "above")))
    return (table_of(found["node"].view(np.uint64), found[name]) for name in ("first", "last"))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from all labelled documents (``doc_id``, ``toxic`` 0 or 1); one that is labelled both ways counts as toxic.

    A first model of three quarters of them, by a hash of their id, tells on the last quarter which ratio means what
    probability. Without toxic or without ordinary examples every document scores near 0.
    """
    home = workspace(docs.sparkSession, "toxicity")
    marks = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    # Labels grow with the documents, so they are not sent to every task.
    docs.select("doc_id", "text").join(marks.hint("merge"), "doc_id").select("toxic", held.alias("held"), "text").write.parquet(f"{home}/texts")
    texts = docs.sparkSession.read.parquet(f"{home}/texts")
    first, last = map(docs.sparkSession.sparkContext.broadcast, _fit_all(texts, home))
    tried = X.to_numpy(_with_ratio(texts.where("held"), first, ("toxic",)))
    # It grows with the words of the corpus and would stay in the driver's memory.
    first.destroy()
    if len(set(tried["toxic"].tolist())) < 2:
        return ToxicityModel(last)
    return ToxicityModel(last, *_line(tried["ratio"], tried["toxic"]))


def toxicity(docs: DataFrame, model: ToxicityModel, keep: tuple = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row with ``score``, the probability that its whole text is toxic.

    Null texts and texts without words score as ordinary writing; repeated rows score alike.
    """
    score = 1 / (1 + F.exp(-(F.lit(model.slope) * F.col("ratio") + F.lit(model.offset))))
    return _with_ratio(docs, model.table, keep).withColumn("score", score).drop("ratio")
