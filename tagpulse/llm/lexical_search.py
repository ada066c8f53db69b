"""Ranked lexical search: the best documents for each of many queries, by their shared terms.

Of every document only the counts of query terms are stored. Each task then groups its documents by the set of a
query's terms that they hold, as bits of a mask. A mask bounds the score of all documents that share it, so
masks are taken from the highest bound down, and the search ends where no bound reaches the scores found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.llm import text as X
from tagpulse.session import workspace

#: Queries whose terms travel to the tasks at once.
QUERIES = 5_000
#: Documents that are scored at once, before the next bound is looked at.
STEP = 64
#: Bytes of terms, once ASCII letters are in lower case: letters, digits and all beyond ASCII.
TERM_BYTES = np.zeros(256, bool)
TERM_BYTES[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def term_hashes(view: np.ndarray) -> np.ndarray:
    """Hashes of the terms of a text, repeats included."""
    view = X.LOWER[view]
    return X.span_hashes(view, *X.spans(TERM_BYTES[view]))


@dataclass(frozen=True)
class Queries:
    """The distinct ``terms`` of some queries, and for each query its id, the places of its terms and their counts."""
    terms: np.ndarray
    ids: list
    places: list[np.ndarray]
    counts: list[np.ndarray]


def _read_queries(queries: DataFrame) -> Queries:
    table = queries.toArrow()
    found = [np.unique(term_hashes(view), return_counts=True) for view in X.utf8_views(table["text"])]
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *(t for t, _ in found)]))
    return Queries(terms, table["item_id"].to_pylist(), [np.searchsorted(terms, t) for t, _ in found], [n for _, n in found])


def _postings(docs: DataFrame, queries: Queries) -> DataFrame:
    """For each document with terms: their number ``n``, and which query terms (``terms``) it holds how often (``times``)."""
    shared = docs.sparkSession.sparkContext.broadcast(queries.terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, terms, times = [], [], []
            for view in X.utf8_views(batch.column(1)):
                hashes = term_hashes(view)
                places = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
                held, n = np.unique(places[known[places] == hashes] if len(known) else places[:0], return_counts=True)
                sizes.append(len(hashes))
                terms.append(held)
                times.append(n)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), X.list_array(terms, pa.int32()), X.list_array(times, pa.int32())],
                                             names=["doc_id", "n", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInArrow(run, "doc_id long, n long, terms array<int>, times array<int>").where("n > 0")


class Documents:
    """Some documents' counts of query terms, by document and by term, and what each adds to a score per unit of weight."""

    def __init__(self, batch: pa.RecordBatch, n_terms: int, total: int, length: int):
        self.ids, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        self.ends = np.concatenate(([0], np.cumsum(batch.column(2).value_lengths().to_numpy())))
        self.terms, times = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
        owner = np.repeat(np.arange(len(n)), np.diff(self.ends))
        stretch = 75 + 25 * n * total // length
        self.parts = 1_000_000_000 * times // (1000 * times + 12 * stretch[owner])
        order = np.argsort(self.terms, kind="stable")
        self.holders, self.term_ends = owner[order], np.searchsorted(self.terms[order], np.arange(n_terms + 1))
        self.most = np.zeros(n_terms, np.int64)
        np.maximum.at(self.most, self.terms, self.parts)

    def masks(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct sets of the given terms that documents hold, a row of bits each, and the set of each document."""
        held = np.zeros((len(self.ids), -(-len(places) // 64) * 64), bool)
        for i, place in enumerate(places.tolist()):
            held[self.holders[self.term_ends[place]:self.term_ends[place + 1]], i] = True
        words = np.packbits(held, axis=1, bitorder="little").view(np.uint64)
        masks, group = np.unique(words[:, 0] if words.shape[1] == 1 else words, axis=0, return_inverse=True)
        bits = np.unpackbits(masks.reshape(len(masks), -1).view(np.uint8), axis=1, bitorder="little")[:, :len(places)]
        return bits, group.ravel()

    def scores(self, documents: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Scores of documents that hold query terms, given the weight of every term for one query."""
        sizes = self.ends[documents + 1] - self.ends[documents]
        begins = np.cumsum(sizes) - sizes
        own = np.repeat(self.ends[documents] - begins, sizes) + np.arange(sizes.sum())
        return np.add.reduceat(weights[self.terms[own]] * self.parts[own], begins)


def best_documents(documents: Documents, places: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """``best`` (ids and scores of the first ``k`` so far) after one query has searched some more documents."""
    bits, group = documents.masks(places)
    bounds = bits @ (weights[places] * documents.most[places])
    by_bound = np.argsort(-bounds[group], kind="stable")
    by_bound = by_bound[:np.count_nonzero(bounds[group] > 0)]
    for at in range(0, len(by_bound), STEP):
        some = by_bound[at:at + STEP]
        if len(best[0]) == k and bounds[group[some[0]]] < best[1][-1]:
            break
        scores = documents.scores(some, weights)
        ids, scores = np.concatenate([best[0], documents.ids[some]]), np.concatenate([best[1], scores])
        order = np.lexsort((ids, -scores))[:k]
        order = order[scores[order] > 0]
        best = ids[order], scores[order]
    return best


def _search(postings: DataFrame, queries: Queries, k: int) -> DataFrame:
    """The first ``k`` documents of every task for each query: ``item`` (its number), ``doc_id`` and ``score``."""
    sizes = postings.agg(F.count("*").alias("total"), F.coalesce(F.sum("n"), F.lit(1)).alias("length")).first()
    held = X.to_numpy(postings.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")))
    frequency = np.zeros(len(queries.terms), np.int64)
    frequency[held["term"]] = held["n"]
    weights = np.floor(1000 * np.log((2 * sizes["total"] + 2) / (2 * frequency + 1))).astype(np.int64)
    shared = postings.sparkSession.sparkContext.broadcast((queries.places, queries.counts, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, counts, weights = shared.value
        none, own = np.zeros(0, np.int64), np.zeros(len(weights), np.int64)
        best = [(none, none)] * len(places)
        for batch in batches:
            documents = Documents(batch, len(weights), sizes["total"], sizes["length"])
            for i, (terms, n) in enumerate(zip(places, counts)):
                own[terms] = n * weights[terms]
                best[i] = best_documents(documents, terms, own, best[i], k)
                own[terms] = 0
        items = np.repeat(np.arange(len(best)), np.array([len(ids) for ids, _ in best], np.int64))
        found = [np.concatenate([none, *(pair[i] for pair in best)]) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in (items, *found)], names=["item", "doc_id", "score"])

    return postings.where("doc_id IS NOT NULL").mapInArrow(run, "item long, doc_id long, score long")


def lexical_search(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents for each query: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of letters, digits and characters beyond ASCII, ASCII letters in lower case. A rare term weighs
    more; its repeats in a document add ever less, and less in longer documents; its repeats in the query
    count in full. Equal scores are ordered by ``doc_id``, and documents without a score are left out.

    Null and empty texts have no terms; queries without any give no row. Repeated document rows are documents of their
    own; those with a null id count for the weights but are never returned. Of queries that share an id the
    one with the smallest text counts. Other columns are ignored.
    """
    spark = docs.sparkSession
    kind = queries.schema["item_id"].dataType
    queries = queries.groupBy(F.col("item_id").cast("string").alias("item_id")).agg(F.min("text").alias("text"))
    parts, found = max(1, -(-queries.count() // QUERIES)), None
    for part in range(parts):
        some = _read_queries(queries.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part))
        home = workspace(spark, "postings")
        _postings(docs, some).write.parquet(home)
        names = spark.createDataFrame(list(enumerate(some.ids)), "item long, item_id string")
        best = _search(spark.read.parquet(home), some, k).join(names, "item").drop("item")
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select(F.col("item_id").cast(kind).alias("item_id"), "rank", "doc_id", "score")
