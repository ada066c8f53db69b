"""Language identification by a small bidirectional recurrent network over bytes.

Gated recurrent units read fixed windows of the UTF-8 text forwards and backwards and give every byte position a
probability for each language; a document's are the means over its positions. The network is trained in
NumPy by backpropagation through time, on text pieces from a bounded sample for each language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm import text as X

#: Positions of a window, units in each direction, and windows that are computed together.
WINDOW, UNITS, TOGETHER = 64, 8, 1024


def _forward(codes: np.ndarray, inputs: np.ndarray, turn: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States (positions x units x windows) after each position of ``codes`` (positions x windows).

    Arrays keep the windows last, so that every operation runs over long rows. ``trace`` gets what the way back needs.
    """
    units = turn.shape[1]
    states = np.empty((len(codes), units, codes.shape[1]), np.float32)
    state = np.zeros_like(states[0])
    half = np.float32(0.5)
    for t, code in enumerate(codes):
        own, past = inputs.take(code, 1, mode="clip"), turn @ state
        gates = own[:2 * units]
        gates += past[:2 * units]
        gates *= half
        np.tanh(gates, out=gates)
        gates *= half
        gates += half
        keep, reset, new = gates[:units], gates[units:], own[2 * units:]
        new += reset * past[2 * units:]
        np.tanh(new, out=new)
        if trace is not None:
            trace.append((state, keep, reset, new, past[2 * units:]))
        after = np.subtract(state, new, out=states[t])
        after *= keep
        after += new
        state = after
    return states


def _backward(codes: np.ndarray, turn: np.ndarray, trace: list, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input table and of the recurrent weights, given those of every state."""
    grad_turn, own = np.zeros_like(turn), np.empty((turn.shape[0], *codes.shape), np.float32)
    carried = np.zeros_like(errors[0])
    for t in range(len(codes) - 1, -1, -1):
        state, keep, reset, new, past = trace[t]
        error = errors[t] + carried
        to_new = error * (1 - keep) * (1 - new * new)
        to_keep = error * (state - new) * keep * (1 - keep)
        to_reset = to_new * past * reset * (1 - reset)
        own[:, t] = np.vstack([to_keep, to_reset, to_new])
        back = np.vstack([to_keep, to_reset, to_new * reset])
        grad_turn += back @ state.T
        carried = error * keep + turn.T @ back
    flat = codes.ravel()
    return np.stack([np.bincount(flat, row.ravel(), 256) for row in own]).astype(np.float32), grad_turn


@dataclass
class LanguageModel:
    """Weights of both directions and of the output, and the languages in the order of the outputs."""
    languages: list[str]
    weights: list[np.ndarray]

    def positions(self, codes: np.ndarray, traces: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """States of both directions, and language probabilities (positions x languages x windows)."""
        inputs, turn, inputs_back, turn_back, out, bias = self.weights
        ahead = _forward(codes, inputs, turn, traces[0])
        back = _forward(codes[::-1], inputs_back, turn_back, traces[1])[::-1]
        scores = out[:, :UNITS] @ ahead
        scores += out[:, UNITS:] @ back
        scores += bias[:, None]
        scores -= scores.max(1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(1, keepdims=True)
        return ahead, back, scores


def fit(pieces: list[bytes], languages: list[str], steps: int = 400, batch: int = 256, seed: int = 3) -> LanguageModel:
    """Train on text pieces and their languages; equal input gives an equal model."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    index = {name: i for i, name in enumerate(names)}
    rows = [(piece[i:i + WINDOW], index[name]) for piece, name in zip(pieces, languages) for i in range(0, max(1, len(piece) - WINDOW // 2), WINDOW)]
    codes = np.frombuffer(b"".join(row.ljust(WINDOW, b"\0") for row, _ in rows), np.uint8).reshape(len(rows), WINDOW)
    answers = np.array([answer for _, answer in rows])
    draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    model = LanguageModel(names, [draw(3 * UNITS, 256), draw(3 * UNITS, UNITS), draw(3 * UNITS, 256), draw(3 * UNITS, UNITS),
                                  draw(len(names), 2 * UNITS), draw(len(names))])
    means = [np.zeros_like(w) for w in model.weights]
    squares = [np.zeros_like(w) for w in model.weights]
    for step in range(1, steps + 1):
        some = rng.integers(0, len(codes), batch)
        x, traces = np.ascontiguousarray(codes[some].T), ([], [])
        ahead, back, errors = model.positions(x, traces)
        errors[:, answers[some], np.arange(batch)] -= 1
        errors *= (x != 0)[:, None, :] / np.float32(max(1, np.count_nonzero(x)))
        to_states = model.weights[4].T @ errors
        grads = [*_backward(x, model.weights[1], traces[0], to_states[:, :UNITS]),
                 *_backward(x[::-1], model.weights[3], traces[1], to_states[::-1, UNITS:]),
                 np.einsum("tlw,tuw->lu", errors, np.concatenate([ahead, back], 1), optimize=True), errors.sum((0, 2))]
        for weight, grad, mean, square in zip(model.weights, grads, means, squares):
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad * grad - square)
            rate = 0.02 * (1 - 0.9 * step / steps)
            weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def train(docs: DataFrame, per_language: int = 1000, piece: int = 512) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``per_language`` rows for each language, a piece of ``piece`` characters of each."""
    known = docs.where("lang IS NOT NULL AND length(trim(text)) > 0")
    counts = {row.lang: row["count"] for row in known.groupBy("lang").count().collect()}
    place = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - piece, F.lit(1))).cast("int") + 1
    sample = known.sampleBy("lang", {lang: min(1.0, per_language / n) for lang, n in counts.items()}, seed=7) \
        .select("lang", F.substring("text", place, F.lit(piece)).cast("binary").alias("piece")).orderBy("lang", "piece").collect()
    return fit([bytes(row.piece) for row in sample], [row.lang for row in sample]) if sample else LanguageModel([], [])


def document_probabilities(views: list[np.ndarray], model: LanguageModel) -> np.ndarray:
    """Mean probability of each language over all byte positions of each text; zeros for an empty text."""
    sizes = np.array(list(map(len, views)), np.int64)
    windows = -(-sizes // WINDOW)
    ends = np.cumsum(windows)
    codes = np.zeros((int(windows.sum()), WINDOW), np.uint8)
    flat = codes.reshape(-1)
    for view, begin in zip(views, ((ends - windows) * WINDOW).tolist()):
        flat[begin:begin + len(view)] = view
    total = np.zeros((len(codes) + 1, len(model.languages)))
    for i in range(0, len(codes), TOGETHER):
        some = np.ascontiguousarray(codes[i:i + TOGETHER].T)
        p = model.positions(some)[2]
        p *= (some != 0)[:, None, :]
        total[i + 1:i + 1 + some.shape[1]] = p.sum(0).T
    total = np.cumsum(total, 0)
    return (total[ends] - total[ends - windows]) / np.maximum(1, sizes)[:, None]


def has_letter(view: np.ndarray) -> bool:
    """Whether a text has a letter of any script."""
    folded = view[:4096] | 32
    return bool(((folded >= 97) & (folded <= 122)).any()) or any(c.isalpha() for c in view.tobytes().decode("utf-8", "replace"))


def identify(docs: DataFrame, model: LanguageModel, keep: tuple = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row with ``lang_pred`` and its ``score``, the mean probability over the whole text.

    Null texts and texts without a letter are ``und`` with score 0, and so is everything if the model has
    seen no language; repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(column: pa.Array) -> list[pa.Array]:
        model, names, scores = shared.value, [], []
        views = X.utf8_views(column)
        for i in range(0, len(views), 256):
            some = views[i:i + 256]
            for view, p in zip(some, document_probabilities(some, model) if model.languages else np.zeros((len(some), 1))):
                sure = bool(model.languages) and has_letter(view)
                names.append(model.languages[int(p.argmax())] if sure else "und")
                scores.append(min(1.0, float(p.max())) if sure else 0.0)
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    return X.add_columns(docs, list(keep), label, "lang_pred string, score double")
