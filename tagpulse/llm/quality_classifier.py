"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad, by its own features, those of the lines around it, and the label of its
neighbours. Forward-backward gives every line its probability of being good; their mean, weighted by line
length, is the quality of the document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm import text as X

_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>@^~=+{}[]\\_", b"|", b"!?", b".,;:"]
_MEMBERS = np.zeros((len(_KINDS), 256), bool)
for _row, _kind in zip(_MEMBERS, _KINDS):
    _row[list(_kind)] = True
#: Shares of six kinds of characters, length, word length, four marks of repetition; of the line and of both its neighbours; a constant.
FEATURES = 3 * (len(_KINDS) + 6) + 1


def line_features(view: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each line that has a word, and the lines' lengths in bytes."""
    starts, ends = X.spans(view != 10)
    word_starts, word_ends = X.spans(~X.SPACES[view])
    first = np.searchsorted(word_starts, starts)
    n_words = np.searchsorted(word_starts, ends) - first
    full = n_words > 0
    starts, ends, first, n_words = starts[full], ends[full], first[full], n_words[full]
    if not len(starts):
        return np.zeros((0, FEATURES), np.float32), np.zeros(0)
    sizes = (ends - starts).astype(float)
    words = X.span_hashes(view, word_starts, word_ends)
    same = np.concatenate([[0.0], words[1:] == words[:-1]])
    _, place, group, times = np.unique(words, return_index=True, return_inverse=True, return_counts=True)
    shingles = X.shingle_hashes(words, 3)
    _, window, repeats = np.unique(shingles, return_inverse=True, return_counts=True)
    again = np.concatenate([repeats[window] > 1, np.zeros(len(words) - len(shingles), bool)]).astype(float)
    lines = X.span_hashes(view, starts, ends)
    _, earliest, which = np.unique(lines, return_index=True, return_inverse=True)
    sums = lambda values, begins: np.add.reduceat(values, begins)
    bounds = np.ravel(np.column_stack([starts, np.minimum(ends, len(view) - 1)]))
    shares = [np.add.reduceat(members[view].astype(np.int64), bounds)[::2] / sizes for members in _MEMBERS]
    own = np.column_stack([*shares, np.log1p(sizes) / 5, np.minimum(sizes / n_words, 40) / 10, sums(same, first) / n_words,
                           sums(again, first) / n_words, sums((place[group] == np.arange(len(words))).astype(float), first) / n_words,
                           earliest[which] < np.arange(len(lines))])
    edge = np.zeros((1, own.shape[1]))
    return np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge]), np.ones((len(own), 1))]).astype(np.float32), sizes


def marginals(evidence: np.ndarray, sizes: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of every line being good, and expected transitions, for chains laid end to end.

    ``evidence`` holds log-odds by line, ``sizes`` the lines of each chain, ``transitions`` 2 x 2 scores.
    """
    step, odds = np.exp(transitions), np.exp(np.clip(evidence, -30, 30))
    emitted = np.column_stack([1 / (1 + odds), odds / (1 + odds)])
    order = np.argsort(-sizes, kind="stable")
    begins, lengths = (np.cumsum(sizes) - sizes)[order], sizes[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    ahead, behind = np.ones((len(evidence), 2)), np.ones((len(evidence), 2))
    for t, n in enumerate(active):
        at = begins[:n] + t
        p = emitted[at] * (ahead[at - 1] @ step if t else 1)
        ahead[at] = p / p.sum(1, keepdims=True)
    expected = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = begins[:active[t]] + t
        after = emitted[at] * behind[at]
        p = after @ step.T
        behind[at - 1] = p / p.sum(1, keepdims=True)
        pairs = ahead[at - 1][:, :, None] * step * after[:, None, :]
        expected += (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)
    p = ahead * behind
    return p[:, 1] / p.sum(1), expected


@dataclass
class QualityModel:
    weights: np.ndarray
    transitions: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def qualities(self, features: list[np.ndarray], sizes: list[np.ndarray]) -> np.ndarray:
        """Length-weighted mean probability of good lines for each document; 0 without lines."""
        lines = np.array(list(map(len, sizes)), np.int64)
        good, _ = marginals(np.concatenate([np.zeros((0, FEATURES), np.float32), *features]) @ self.weights, lines, self.transitions)
        lengths = np.concatenate([np.zeros(0), *sizes])
        total = np.concatenate([np.zeros((1, 2)), np.cumsum(np.column_stack([good * lengths, lengths]), 0)])
        ends = np.cumsum(lines)
        both = total[ends] - total[ends - lines]
        return both[:, 0] / np.maximum(both[:, 1], 1e-9)

    def score(self, quality: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * quality + self.offset, -30, 30)))


def fit(features: list[np.ndarray], sizes: list[np.ndarray], labels: np.ndarray, steps: int = 200) -> QualityModel:
    """Maximize the likelihood of every line bearing its document's label, then map document means to probabilities."""
    lines = np.array(list(map(len, features)), np.int64)
    x, y = np.concatenate(features), np.repeat(labels, lines).astype(float)
    weight = np.repeat(1 / np.maximum(lines, 1), lines)
    ends = np.cumsum(lines)
    inner = np.ones(len(y), bool)
    inner[(ends - lines)[lines > 0]] = False
    seen = np.diag([np.count_nonzero(inner & (y == 0)), np.count_nonzero(inner & (y == 1))]).astype(float)
    model = QualityModel(np.zeros(FEATURES), np.zeros((2, 2)))
    values = [model.weights, model.transitions]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        good, expected = marginals(x @ model.weights, lines, model.transitions)
        grads = [x.T @ ((y - good) * weight) / len(lines) - 1e-4 * model.weights, (seen - expected) / max(1, inner.sum()) - 1e-1 * model.transitions]
        for value, grad, mean, square in zip(values, grads, means, squares):
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad * grad - square)
            value += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    quality, line = np.column_stack([model.qualities(features, sizes), np.ones(len(labels))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(quality @ line, -30, 30)))
        pull = np.diag([1e-2, 1e-4])
        line += np.clip(np.linalg.solve(quality.T @ (quality * (p * (1 - p))[:, None]) + pull, quality.T @ (labels - p) - pull @ line), -5, 5)
    model.slope, model.offset = float(line[0]), float(line[1])
    return model


def _packed_features(column: pa.Array) -> list[pa.Array]:
    rows = [line_features(view) for view in X.utf8_views(column)]
    return [pa.array([f.tobytes() for f, _ in rows], pa.binary()), pa.array([s.tobytes() for _, s in rows], pa.binary())]


def train(docs: DataFrame, labels: DataFrame, per_label: int = 1500) -> QualityModel:
    """Learn from at most ``per_label`` documents of either ``quality`` (``doc_id``, 0 or 1), picked by a hash of their id.

    Without examples of both kinds the model scores every text 0.5.
    """
    marks = labels.where("doc_id IS NOT NULL").select("doc_id", "quality")
    some = [marks.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for q in (0, 1)]
    picked = F.broadcast(some[0].unionByName(some[1]).dropDuplicates(["doc_id"]))
    rows = X.add_columns(docs.select("doc_id", "text").join(picked, "doc_id"), ["doc_id", "quality"], _packed_features, "features binary, sizes binary") \
        .orderBy("doc_id", "features").collect()
    targets = np.array([row.quality for row in rows], float)
    if len(set(targets.tolist())) < 2:
        return QualityModel(np.zeros(FEATURES), np.zeros((2, 2)), 0.0, 0.0)
    return fit([np.frombuffer(row.features, np.float32).reshape(-1, FEATURES) for row in rows], [np.frombuffer(row.sizes) for row in rows], targets)


def quality(docs: DataFrame, model: QualityModel, keep: tuple = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row with ``score``, the probability that its whole text is of good quality.

    Null texts and texts without words score as if all their lines were bad; repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(column: pa.Array) -> list[pa.Array]:
        views, scores = X.utf8_views(column), [np.zeros(0)]
        for i in range(0, len(views), 500):
            rows = [line_features(view) for view in views[i:i + 500]]
            scores.append(shared.value.score(shared.value.qualities([f for f, _ in rows], [s for _, s in rows])))
        return [pa.array(np.concatenate(scores), pa.float64())]

    return X.add_columns(docs, list(keep), score, "score double")
