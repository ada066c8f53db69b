"""SentencePiece BPE without replaying merges over the text: every prefix of a word has one possible last token.

A sequence of tokens is what merging gives exactly when each neighbouring pair of them is: no merge across
the border between the two would have come before the merges inside them. So for each position of a word an
automaton lists the pieces that end there, and the one that is compatible with the last token of the prefix
before it is this prefix's last token. Reading the table from the end of the word backwards gives its ids.

Pieces never hold a space behind another character, and many characters are in no longer piece at all. So texts
fall apart into words, with the spaces before them, and characters that stand alone.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

from tagpulse.llm import text as X

SPACE = "▁"
#: Characters of a text that are cut into words at once; characters of words, and pairs of tokens, that a task remembers.
STRETCH, REMEMBERED, BORDERS = 1_000_000, 8_000_000, 500_000
_BORDER = re.compile(f"[^{SPACE}]{SPACE}")
#: Kinds of a vocabulary entry in the model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


def _replace_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary: ``pieces`` by id, their ``kinds`` and ``scores``, and the ids put around every text."""
    pieces: tuple[str, ...]
    kinds: tuple[int, ...]
    scores: tuple[float, ...]
    begin: int
    end: int


def read_model(spark: SparkSession, path: str) -> PieceModel:
    """The vocabulary of a SentencePiece BPE model file, which must leave texts as they are but for a space put first."""
    if "://" in path:
        data = bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])
    else:
        with open(path, "rb") as file:
            data = file.read()
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(data)
    rules, spec = proto.normalizer_spec, proto.trainer_spec
    if spec.model_type != spec.BPE or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
        raise ValueError(f"{path} is not a BPE model that keeps texts as they are")
    model = PieceModel(*zip(*((p.piece, p.type, p.score) for p in proto.pieces)), begin=spec.bos_id, end=spec.eos_id)
    normal = {p for p, kind in zip(model.pieces, model.kinds) if kind == NORMAL}
    if set(model.kinds) != {NORMAL, UNKNOWN, CONTROL, BYTE} or any(SPACE in p.lstrip(SPACE) for p in normal) or not set("".join(normal)) <= normal:
        raise ValueError(f"{path} has pieces with inner spaces, with characters that are no pieces, or of a kind that is not supported")
    return model


def merge_steps(text: str, scores: dict[str, float]) -> tuple[list[str], list[tuple[float, str, str]]]:
    """What merging makes of ``text`` alone, and each merge on the way: its score, and the first and last part after it.

    The pair with the highest score merges first, of equal ones the leftmost.
    """
    parts, steps = list(text), []
    while True:
        best = max((scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))) if len(parts) > 1 else (-np.inf, 0)
        if best[0] == -np.inf:
            return parts, steps
        i = -best[1]
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
        steps.append((best[0], parts[0], parts[-1]))


class PrefixTables:
    """Encodes words by the last token of each of their prefixes."""

    def __init__(self, model: PieceModel):
        self.scores = {p: s for p, kind, s in zip(model.pieces, model.kinds, model.scores) if kind == NORMAL}
        self.lengths = list(map(len, model.pieces))
        joined = re.escape("".join(sorted({c for p in self.scores if len(p) > 1 for c in p} - {SPACE})))
        self.words = re.compile(f"{SPACE}+[{joined}]*|[{joined}]+|." if joined else f"{SPACE}+|.", re.DOTALL).findall
        self.bytes = {int(p[1:-1], 16): i for i, (p, kind) in enumerate(zip(model.pieces, model.kinds)) if kind == BYTE}
        self.steps, self.ends = {}, {}
        self.automaton = ahocorasick.Automaton()
        for i, (piece, kind) in enumerate(zip(model.pieces, model.kinds)):
            if kind == NORMAL:
                parts, steps = merge_steps(piece, self.scores)
                if len(parts) == 1:
                    self.steps[i], self.ends[i] = steps, (piece[0], piece[-1])
                    self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.borders: dict[int, bool] = {}

    def compatible(self, a: int, b: int) -> bool:
        """Whether merging the joined text of two tokens gives these two again.

        The merges inside both are replayed in the order of their scores; the border holds if at no
        time the parts that touch there are the best pair to merge.
        """
        left, right = self.steps[a], self.steps[b]
        touching, i, j = [self.ends[a][1], self.ends[b][0]], 0, 0
        while True:
            across = self.scores.get(touching[0] + touching[1], -np.inf)
            in_left = left[i][0] if i < len(left) else -np.inf
            in_right = right[j][0] if j < len(right) else -np.inf
            if across > in_left and across >= in_right:
                return False
            if i == len(left) and j == len(right):
                return True
            if in_left >= in_right:
                touching[0] = left[i][2]
                i += 1
            else:
                touching[1] = right[j][1]
                j += 1

    def encode(self, word: str) -> bytes:
        """Ids of a word as 32-bit integers; a character that is no piece is spelt in bytes."""
        last, borders, n = [-1] * (len(word) + 1), self.borders, len(self.lengths)
        for end, (token, length) in self.automaton.iter(word):
            end += 1
            if last[end] < 0:
                before = last[end - length]
                if before >= 0:
                    border = before * n + token
                    if border not in borders:
                        if len(borders) >= BORDERS:
                            borders.clear()
                        borders[border] = self.compatible(before, token)
                    if not borders[border]:
                        continue
                last[end] = token
        ids, at = array("i"), len(word)
        while at:
            token = last[at]
            if token < 0:
                ids.extend(self.bytes[b] for b in reversed(word[at - 1].encode()))
                at -= 1
            else:
                ids.append(token)
                at -= self.lengths[token]
        ids.reverse()
        return ids.tobytes()


class _Words(dict):
    """Ids of the words seen lately; others are encoded when they are asked for.

    When the table is full a new one begins, which takes over the words of the old one that still occur.
    """

    def __init__(self, tables: PrefixTables):
        super().__init__()
        self.tables, self.size, self.old = tables, 0, {}

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = self.old.get(word) or self.tables.encode(word)
        self.size += len(word) + 16
        return ids

    def encode(self, text: str) -> bytes:
        ids = []
        for stretch in _stretches(SPACE + text.replace(" ", SPACE) if text else ""):
            ids.append(b"".join(map(self.__getitem__, self.tables.words(stretch))))
            if self.size > REMEMBERED:
                self.old, self.size = dict(self), 0
                self.clear()
        return b"".join(ids)


def _stretches(text: str) -> Iterator[str]:
    """``text`` in stretches of some length, cut where a word begins."""
    start = 0
    while len(text) - start > STRETCH:
        border = _BORDER.search(text, start + STRETCH)
        if border is None:
            break
        yield text[start:border.start() + 1]
        start = border.start() + 1
    yield text[start:]


def encode(docs: DataFrame, model: PieceModel, keep: tuple = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row with ``ids``, the token ids of the whole text between begin and end id.

    Null and empty texts have these two ids alone; repeated rows are encoded alike. A task needs about 20
    bytes of memory for each character of its longest text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    state: dict = {}

    def run(column: pa.Array) -> list[pa.Array]:
        if not state:
            state["words"] = _Words(PrefixTables(shared.value))
        begin, end = (array("i", [i]).tobytes() for i in (shared.value.begin, shared.value.end))
        rows = [np.frombuffer(begin + state["words"].encode(value.as_py() or "") + end, np.int32) for value in column]
        return [X.list_array(rows, pa.int32())]

    return X.add_columns(docs, list(keep), run, "ids array<int>")


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its ``ids`` stand for; null or no ids give an empty text.

    Control ids are invisible, the space put before a text is taken away again, and bytes that are not
    UTF-8 each become a replacement character.
    """
    surfaces = []
    for piece, kind in zip(model.pieces, model.kinds):
        special = {CONTROL: b"", UNKNOWN: " ⁇ ".encode()}
        surfaces.append(special[kind] if kind in special else bytes([int(piece[1:-1], 16)]) if kind == BYTE else piece.replace(SPACE, " ").encode())
    lengths = np.array(list(map(len, surfaces)), np.int64)
    spaced = np.array([kind == NORMAL and piece.startswith(SPACE) for piece, kind in zip(model.pieces, model.kinds)])
    shared = encoded.sparkSession.sparkContext.broadcast((lengths, np.cumsum(lengths) - lengths, np.frombuffer(b"".join(surfaces), np.uint8), spaced))

    def run(column: pa.Array) -> list[pa.Array]:
        # Python workers do not share what the driver has registered.
        codecs.register_error("replace_each_byte", _replace_byte)
        lengths, starts, data, spaced = shared.value
        texts = []
        for value in column:
            ids = value.values.to_numpy() if value.is_valid else np.zeros(0, np.int32)
            own = []
            for i in range(0, len(ids), STRETCH):
                some = ids[i:i + STRETCH]
                n = lengths[some]
                own.append(data[np.repeat(starts[some] - np.cumsum(n) + n, n) + np.arange(n.sum())].tobytes())
            visible = ids[:64][lengths[ids[:64]] > 0]
            first = int(len(visible) and spaced[visible[0]])
            texts.append(b"".join(own)[first:].decode("utf-8", "replace_each_byte"))
        return [pa.array(texts, pa.large_string()).cast(pa.string())]

    return X.add_columns(encoded, encoded.columns, run, "decoded string", ("ids",))


def model_file(folder: str | None = None) -> str:
    """The piece model in ``folder``, which defaults to the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
