"""Hard negatives: for an anchor and each row like it, the best-scoring rows of other labels just below that score.

Scores are inner products. Giving every vector one more component that brings all to the same length turns a large
inner product into a small distance, so a cover tree can bound scores: each node knows how far the farthest
row below it is. A search goes down the most promising nodes first and skips those whose scores all lie
outside the windows it still has to fill; rows in the leaves that remain are scored exactly.

Rows are dealt into blocks and anchors into slots, both of bounded size; one task searches one block for one slot.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.session import cut_lineage

#: Most rows of a block and anchors of a slot.
BLOCK = 65_536
#: Rows that are scored without a further split, and how much smaller the radius is from one level to the next.
LEAF, SHRINK = 128, 1.3


def exact_floats(*vectors: np.ndarray) -> np.dtype:
    """The fastest type in which inner products of whole-number vectors are exact."""
    largest = np.prod([float(np.abs(v).max(initial=0)) for v in vectors]) * max(v.shape[-1] for v in vectors)
    return np.dtype(np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64)


@dataclass
class Node:
    """Rows within ``radius`` of a centre: either children, with their centres and radii, or the members of a leaf."""
    members: np.ndarray
    children: list[Node]
    centers: np.ndarray | None = None
    radii: np.ndarray | None = None


class CoverTree:
    """Balls within balls over whole-number vectors, for searches by inner product."""

    def __init__(self, vectors: np.ndarray):
        squares = (vectors.astype(float) ** 2).sum(1)
        self.vectors, self.square = vectors, float(squares.max(initial=0))
        self.points = np.column_stack([vectors, np.sqrt(self.square - squares)]).astype(float)
        everything = np.arange(len(vectors))
        self.root = Node(everything, [])
        pending = [(self.root, 0, self._distances(everything, 0))] if len(vectors) else []
        while pending:
            pending += self._split(*pending.pop())

    def _distances(self, members: np.ndarray, center: int) -> np.ndarray:
        return np.sqrt(np.maximum(2 * self.square - 2 * self.points[members] @ self.points[center], 0))

    def _split(self, node: Node, center: int, near: np.ndarray) -> list[tuple[Node, int, np.ndarray]]:
        """Cover a node's members by smaller balls, each around the member farthest from all centres before it.

        Members that lie too far from each other to share balls stay a leaf.
        """
        members, cover = node.members, near.max() / SHRINK
        if len(members) <= LEAF or cover < 1:
            return []
        centers, owner = [center], np.zeros(len(members), np.int64)
        while near.max() > cover:
            if len(centers) * 8 > len(members):
                return []
            centers.append(int(members[near.argmax()]))
            distances = self._distances(members, centers[-1])
            closer = distances < near
            near[closer], owner[closer] = distances[closer], len(centers) - 1
        inside = [np.flatnonzero(owner == i) for i in range(len(centers))]
        node.children = [Node(members[places], []) for places in inside]
        node.centers, node.radii = self.vectors[centers], np.array([near[places].max() for places in inside])
        return [(child, c, near[places]) for child, c, places in zip(node.children, centers, inside)]

    def search(self, query: np.ndarray, ids: np.ndarray, wanted: np.ndarray, windows: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window (lowest, highest score): ids and scores of its first ``k`` wanted rows, best and then smallest id first."""
        empty = np.zeros(0, np.int64)
        found, floors = [(empty, empty)] * len(windows), np.array([low for low, _ in windows], float)
        tops = np.array([high for _, high in windows], float)
        square = float((query.astype(float) ** 2).sum()) + self.square
        queue, turn = [(-np.inf, 0, -np.inf, self.root)], 0
        while queue:
            most, _, least, node = heapq.heappop(queue)
            if -most < floors.min():
                break
            if not ((-most >= floors) & (least <= tops)).any():
                continue
            if node.children:
                away = np.sqrt(np.maximum(square - 2.0 * (node.centers @ query), 0))
                # One more than the bound itself makes up for rounding.
                upper = (square - np.maximum(away - node.radii, 0) ** 2) / 2 + 1
                lower = (square - (away + node.radii) ** 2) / 2 - 1
                for child, u, low in zip(node.children, upper.tolist(), lower.tolist()):
                    turn += 1
                    heapq.heappush(queue, (-u, turn, low, child))
                continue
            members = node.members[wanted[node.members]]
            scores = (self.vectors[members] @ query).astype(np.int64)
            for i, (_, high) in enumerate(windows):
                new = np.flatnonzero((scores >= floors[i]) & (scores <= high))
                if len(new):
                    both = [np.concatenate(pair) for pair in zip(found[i], (ids[members[new]], scores[new]))]
                    best = np.lexsort((both[0], -both[1]))[:k]
                    found[i] = both[0][best], both[1][best]
                    if len(best) == k:
                        floors[i] = max(floors[i], found[i][1][-1])
        return found


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors of a list column as rows of a matrix; short ones end in zeros."""
    made = np.zeros((len(column), width), np.int64)
    sizes = column.combine_chunks().value_lengths().to_numpy()
    made[np.arange(width) < sizes[:, None]] = column.combine_chunks().flatten().to_numpy()
    return made


def _search_cells(rows: DataFrame, anchors: DataFrame, blocks: int, slots: int, find: Callable, schema: str) -> DataFrame:
    """``find(tree, ids, labels, anchor, query)`` for every anchor and block; it gives tuples of ``schema``."""
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            width = max(int(np.max(t["vector"].combine_chunks().value_lengths().to_numpy())) for t in (left, right))
            vectors, queries = _matrix(left["vector"], width), _matrix(right["vector"], width)
            kind = exact_floats(vectors, queries)
            tree, ids, labels = CoverTree(vectors.astype(kind)), left["id"].to_numpy(), left["label"].to_numpy()
            for anchor, query in zip(right.drop(["vector"]).to_pylist(), queries.astype(kind)):
                found += find(tree, ids, labels, anchor, query)
        names = [field.split()[0] for field in schema.split(", ")]
        columns = zip(*found) if found else [[]] * len(names)
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns)})

    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    left = rows.select("*", part("id", blocks).alias("block"), each(slots).alias("slot")).groupBy("block", "slot")
    renamed = [F.col(c).alias(c) for c in anchors.columns]
    right = anchors.select(*renamed, part("id", slots).alias("slot")).select("*", each(blocks).alias("block")).groupBy("block", "slot")
    return left.cogroup(right).applyInArrow(run, schema)


def _first(found: DataFrame, k: int, group: list[str], score: str, row: str) -> DataFrame:
    """The first ``k`` rows of every group by score, equal ones by id, numbered from 1."""
    order = Window.partitionBy(*group).orderBy(F.col(score).desc(), row)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """Hard negatives of the ``rows`` (``vec_id``, ``label``, ``vector`` of whole numbers) for which ``is_anchor`` holds.

    An anchor's positives are the ``positives`` best-scoring other rows of its label. For each of them, the first
    ``negatives`` rows of other labels follow that score at least ``percent`` per cent of the positive's score and no
    more than it. Gives ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Equal scores are ordered by id. Rows with a null id, label, vector or component take no part; of rows that
    share an id the smallest counts, by label and then vector; short vectors are read as ending in zeros. Other
    columns are ignored. Anchors without positives, and positives without negatives, give no row.
    """
    usable = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").where(~F.exists("vector", lambda x: x.isNull()))
    once = cut_lineage(usable.withColumn("anchor", F.coalesce(is_anchor, F.lit(False))).groupBy(F.col("vec_id").cast("long").alias("id"))
                       .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"), "anchor")).alias("r"))
                       .select("id", "r.*"))
    sizes = once.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors")).first()
    tasks = min(once.sparkSession.sparkContext.defaultParallelism, sizes["rows"] // 1024)
    blocks, slots = max(1, tasks, -(-sizes["rows"] // BLOCK)), max(1, -(-sizes["anchors"] // BLOCK))
    anchors, rows = once.where("anchor").drop("anchor"), once.drop("anchor")

    def alike(tree: CoverTree, ids: np.ndarray, labels: np.ndarray, anchor: dict, query: np.ndarray) -> list[tuple]:
        found = tree.search(query, ids, (labels == anchor["label"]) & (ids != anchor["id"]), [(-np.inf, np.inf)], positives)[0]
        return [(anchor["id"], i, score) for i, score in zip(*map(np.ndarray.tolist, found))]

    def below(tree: CoverTree, ids: np.ndarray, labels: np.ndarray, anchor: dict, query: np.ndarray) -> list[tuple]:
        windows = [(-(-percent * p["positive_score"] // 100), p["positive_score"]) for p in anchor["positives"]]
        found = tree.search(query, ids, labels != anchor["label"], windows, negatives)
        return [(anchor["id"], p["positive_id"], i, p["positive_score"], score)
                for p, own in zip(anchor["positives"], found) for i, score in zip(*map(np.ndarray.tolist, own))]

    near = _first(_search_cells(rows, anchors, blocks, slots, alike, "anchor_id long, positive_id long, positive_score long"),
                  positives, ["anchor_id"], "positive_score", "positive_id")
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = _search_cells(rows, anchors.join(near, "id"), blocks, slots, below,
                          "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return _first(found, negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id") \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
