"""Near-duplicate documents by min-max hashing, with every link confirmed on the full shingle sets.

Under each hash permutation a document keeps both its smallest and its largest value, so half the
permutations give a signature of the usual length. Bands of the signature propose candidates; in each
band's bucket one document at a time is compared with all others until the bucket is one component or
every pair that could still matter has been compared, so no bucket is ever paired with itself.

Joins are merge joins: their sides grow with the documents, and a broadcast would hold each in the driver's memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm import text as X
from tagpulse.llm.graph import connected_components, in_few_tasks
from tagpulse.session import cut_lineage, workspace

#: Bands of a signature; permutations in a band, each giving a minimum and a maximum. Two documents with a
#: similarity of 0.8 share no band in about one case of 16,000.
BANDS, BAND_PERMUTATIONS = 32, 3
#: Bits of the table that tells which documents are worth a second look; a fixed size of 1 MiB.
FILTER_BITS = 1 << 23
#: Bits in the outline of a set, which tells how many shingles two sets cannot share.
OUTLINE_BITS = 2048

_RNG = np.random.default_rng(5)
_FACTORS = _RNG.integers(1, 2**63, (BANDS * BAND_PERMUTATIONS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RNG.integers(1, 2**63, (BANDS * BAND_PERMUTATIONS, 1), dtype=np.uint64)


def shingle_set(view: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; a text of fewer words is one shingle, no words give none."""
    view = X.LOWER[view]
    words = X.span_hashes(view, *X.spans(~X.SPACES[view]))
    if not len(words):
        return words
    hashes = np.sort(X.shingle_hashes(words, min(width, len(words))))
    return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]


def set_id(hashes: np.ndarray) -> int:
    """A signed 64-bit digest of a whole shingle set."""
    return int.from_bytes(hashlib.blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True)


def outline(hashes: np.ndarray) -> np.ndarray:
    """The hash slots that a set's shingles fill, as signed 64-bit words."""
    filled = np.zeros(OUTLINE_BITS, bool)
    filled[hashes % np.uint64(OUTLINE_BITS)] = True
    return np.packbits(filled).view(np.int64)


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """One key for each band, made of the extreme values under the band's permutations."""
    low = np.full(len(_FACTORS), 2**64 - 1, np.uint64)
    high = np.zeros(len(_FACTORS), np.uint64)
    for i in range(0, len(hashes), 2048):
        values = hashes[i:i + 2048] * _FACTORS + _SHIFTS
        np.minimum(low, values.min(1), out=low)
        np.maximum(high, values.max(1), out=high)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in np.hstack([low.reshape(BANDS, -1), high.reshape(BANDS, -1)]).T:
        keys = X.mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """For every row: ``doc_id``, ``n_shingles``, ``node`` (the digest of its set) and ``bands``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes, nodes, bands = [], [], []
            for view in X.utf8_views(batch.column(1)):
                hashes = shingle_set(view, width)
                node = set_id(hashes)
                if node not in known:
                    if len(known) >= 20_000:
                        known.clear()
                    known[node] = band_keys(hashes) if len(hashes) else np.zeros(0, np.int64)
                sizes.append(len(hashes))
                nodes.append(node)
                bands.append(known[node])
            ends = np.cumsum([0, *map(len, bands)]).astype(np.int32)
            keys = np.concatenate([np.zeros(0, np.int64), *bands])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(keys))],
                names=["doc_id", "n_shingles", "node", "bands"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, node long, bands array<long>")


def _sets_of(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """The full sets (``node``, ``items``, ``outline``) of the given nodes; a few others may be among them.

    The nodes travel as a bit table of fixed size: a chance hit there costs a row, never a result.
    """
    words = X.to_numpy(nodes.select(F.pmod("node", F.lit(FILTER_BITS)).alias("slot"))
                       .selectExpr("slot div 64 AS i", "shiftleft(1L, int(slot % 64)) AS bit")
                       .groupBy("i").agg(F.bit_or("bit").alias("bits")))
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[words["i"]] = words["bits"]
    wanted = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, seen = wanted.value, set()
        for batch in batches:
            nodes, sets, outlines = [], [], []

            def made() -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays(
                    [pa.array(nodes, pa.int64()), X.list_array(sets, pa.int64()), X.list_array(outlines, pa.int64())],
                    names=["node", "items", "outline"])

            for view in X.utf8_views(batch.column(0)):
                hashes = shingle_set(view, width)
                node = set_id(hashes)
                place = node % FILTER_BITS
                if node not in seen and int(bits[place // 64]) >> (place % 64) & 1:
                    seen.add(node)
                    nodes.append(node)
                    sets.append(hashes.view(np.int64))
                    outlines.append(outline(hashes))
                    if sum(map(len, sets[-64:])) > 1 << 17 or len(sets) >= 512:
                        yield made()
                        nodes, sets, outlines = [], [], []
            yield made()

    return docs.select("text").mapInArrow(run, "node long, items array<long>, outline array<long>").dropDuplicates(["node"])


def _linked(pairs: DataFrame, sets: DataFrame, percent: int, few: Callable) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("items").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("items").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return few(few(pairs).join(left, "a")).join(right, "b") \
        .where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    A document's set holds its distinct shingles of ``width`` words (ASCII letters in lower case, words
    split at ASCII white space). Documents are linked when their sets share at least ``percent`` per cent
    of their union; ``component_id`` is the smallest ``doc_id`` that links lead to, and ``kept`` marks that
    document. Null and empty texts have an empty set and stand alone. Rows that repeat get equal results;
    a null ``doc_id`` never names a component that has another, and alone it gives a null component, kept.
    Other columns are ignored. Sets are told apart by 64-bit digests.
    """
    spark = docs.sparkSession
    home = workspace(spark, "near-duplicates")
    signatures(docs, width).write.parquet(f"{home}/signatures")
    signed = spark.read.parquet(f"{home}/signatures")

    keys = signed.where("n_shingles > 0").dropDuplicates(["node"]) \
        .select("node", F.col("n_shingles").alias("n"), F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    meeting = cut_lineage(keys.join(shared.hint("merge"), "band").groupBy("node", "n").agg(
        F.sort_array(F.collect_list("band")).alias("bands"), F.sum("members").alias("met")))
    roots = meeting.select("node", F.col("node").alias("root"))
    size = meeting.count()
    few = lambda df: in_few_tasks(df, size * BANDS)
    meeting = few(meeting)
    if size:
        few(_sets_of(docs, roots, width)).write.parquet(f"{home}/sets")
        sets = spark.read.parquet(f"{home}/sets")
        meeting.select("node", "n", "bands").join(sets.select("node", "outline").hint("merge"), "node").transform(few).write.parquet(f"{home}/profiles")
        profiles = spark.read.parquet(f"{home}/profiles")
        buckets = _first_turn(meeting.select(F.explode("bands").alias("band"), "node", "met"))
        at_once = 4
        while True:
            links = cut_lineage(few(_linked(_candidates(few(buckets.join(profiles.hint("merge"), "node")), percent), sets, percent, few)))
            if not links.isEmpty():
                roots = _merged(roots, links, few)
            buckets = cut_lineage(few(_next_turn(few(buckets.where("NOT turn").select("band", "node").join(roots.hint("merge"), "node")), at_once, few)))
            at_once = 256
            if buckets.isEmpty():
                break
    nodes = signed.join(roots.hint("merge"), "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = nodes.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    component = F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id"))
    return nodes.join(names.hint("merge"), "root", "left").select("doc_id", "n_shingles", component.alias("component_id")) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _first_turn(buckets: DataFrame) -> DataFrame:
    """All buckets (``band``, ``node``, ``root``), where the document that meets most others has its ``turn``.

    Copies that were each changed in their own way are often closer to their common source than to each other.
    The source meets more of them than they do, so one turn links them all.
    """
    centres = buckets.groupBy("band").agg(F.max(F.struct("met", "node")).alias("centre"))
    return buckets.join(centres.hint("merge"), "band").select(
        "band", "node", F.col("node").alias("root"), (F.col("node") == F.col("centre.node")).alias("turn"))


def _candidates(buckets: DataFrame, percent: int) -> DataFrame:
    """Pairs of a document whose turn it is and any other in its bucket, unless they are connected already,
    meet in an earlier band too, or cannot be similar enough by their sizes and outlines.

    A slot that only one of two outlines fills stands for at least one shingle that the other set lacks, so
    copies that have drifted too far apart are ruled out without fetching their sets, and no link is lost.
    """
    other = buckets.select(*[F.col(c).alias(f"{c}_2") for c in buckets.columns])
    near = F.least("n", "n_2") * 100 >= F.greatest("n", "n_2") * percent
    once = ~F.col("turn_2") | (F.col("node") < F.col("node_2"))
    first = F.element_at(F.array_intersect("bands", "bands_2"), 1) == F.col("band")
    differing = F.aggregate(F.zip_with("outline", "outline_2", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda done, n: done + n)
    similar = (100 + percent) * differing <= (100 - percent) * (F.col("n") + F.col("n_2"))
    pairs = buckets.where("turn").join(
        other, (F.col("band") == F.col("band_2")) & (F.col("root") != F.col("root_2")) & near & once & first & similar)
    return pairs.select(F.col("node").alias("a"), F.col("node_2").alias("b"))


def _merged(roots: DataFrame, links: DataFrame, few: Callable) -> DataFrame:
    """``roots`` (``node``, ``root``) after joining the components that new links connect."""
    ends = [roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}")) for end in "ab"]
    edges = few(few(links.join(ends[0].hint("merge"), "a")).join(ends[1].hint("merge"), "b")).select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
    moved = connected_components(edges).select(F.col("node").alias("root"), F.col("root").alias("target"))
    return cut_lineage(few(roots.join(moved.hint("merge"), "root", "left").select("node", F.coalesce("target", "root").alias("root"))))


def _next_turn(buckets: DataFrame, at_once: int, few: Callable) -> DataFrame:
    """The buckets that still hold several components, with about ``at_once`` documents whose turn is next.

    Only documents outside the bucket's largest component need a turn: with all of them done, nothing
    in the bucket is left to find.
    """
    parts = buckets.groupBy("band", "root").agg(F.count("*").alias("size"))
    whole = few(parts).groupBy("band").agg(F.max(F.struct("size", "root")).alias("main"), F.sum("size").alias("rows")) \
        .select("band", F.col("main.root").alias("main"), (F.col("rows") - F.col("main.size")).alias("outside")).where("outside > 0")
    turn = (F.col("root") != F.col("main")) & (F.pmod(F.xxhash64("node", "outside"), F.col("outside")) < at_once)
    return buckets.join(whole.hint("merge"), "band").select("band", "node", "root", turn.alias("turn"))
