"""Byte-level BPE over a corpus: every distinct word is encoded once, wherever it occurs.

Texts are cut into pre-tokens; of each chunk of documents, the distinct words travel to the task that owns
them by hash, together with the positions where they stand. That task encodes each of its words once
for all chunks and sends the ids back, where they are put in place. Decoding looks ids up in the token table.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm import text as X

#: How the rank files' public tokenizers cut a text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a chunk, except that a longer document is not divided.
CHUNK = 11_000_000

_MOVED = "chunk long, part long, words binary, ids binary, gaps binary, doc_ids array<long>, sizes array<long>"


def read_ranks(spark, path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file; a vocabulary has some tens of thousands."""
    if "://" in path:
        lines = [row.value.encode().split() for row in spark.read.text(path).collect()]
    else:
        with open(path, "rb") as file:
            lines = [line.split() for line in file]
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def _pack(array: np.ndarray) -> bytes:
    """An array of numbers, compressed: a byte for each, and those of 255 and more again in full."""
    large = array >= 255
    return _fields(_planes(np.where(large, 255, array)), _planes(array[large]))


def _unpack(data: bytes) -> np.ndarray:
    small, large = map(_from_planes, _split(data))
    small[small == 255] = large
    return small


def _planes(array: np.ndarray) -> bytes:
    """An array in the smallest unsigned type that holds it, byte planes apart, compressed."""
    kind = np.min_scalar_type(int(array.max()) if len(array) else 0)
    planes = np.ascontiguousarray(array.astype(kind)).view(np.uint8).reshape(len(array), kind.itemsize).T.tobytes()
    return b"%c" % kind.itemsize + len(array).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _from_planes(data: bytes) -> np.ndarray:
    width, n = data[0], int.from_bytes(data[1:9], "little")
    planes = np.frombuffer(pa.decompress(data[9:], width * n, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(f"<u{width}").ravel().astype(np.int64)


def _fields(*parts: bytes) -> bytes:
    return b"".join(len(part).to_bytes(8, "little") + part for part in parts)


def _split(data: bytes) -> list[bytes]:
    parts, at = [], 0
    while at < len(data):
        size = int.from_bytes(data[at:at + 8], "little")
        parts.append(data[at + 8:at + 8 + size])
        at += 8 + size
    return parts


def _rows(*rows: dict) -> pa.RecordBatch:
    kinds = {"chunk": pa.int64(), "part": pa.int64(), "words": pa.binary(), "ids": pa.binary(), "gaps": pa.binary(),
             "doc_ids": pa.list_(pa.int64()), "sizes": pa.list_(pa.int64())}
    return pa.RecordBatch.from_arrays([pa.array([row.get(k) for row in rows], kind) for k, kind in kinds.items()], names=list(kinds))


def _words_of_chunks(parts: int):
    """Cut texts into pre-tokens; for each chunk, give a row for every word owner and one for the documents."""
    def chunk_rows(number: int, doc_ids: list, sizes: list[int], words: dict[int, str], hashes: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        tokens = np.concatenate([np.zeros(0, np.uint64), *hashes])
        hashes.clear()
        distinct, order, times = np.unique(tokens, return_inverse=True, return_counts=True)
        order = order.astype(np.int32)
        owner = (distinct % np.uint64(parts)).astype(np.int32)
        texts = [words.pop(h).encode() for h in distinct.tolist()]
        counts = times.tolist()
        # Frequent words get small numbers and rare ones stand in order, which compresses best.
        by_owner = np.array(sorted(range(len(texts)), key=lambda i: (-counts[i], texts[i])), np.int32)
        by_owner = by_owner[np.argsort(owner[by_owner], kind="stable")]
        ends = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=parts))))
        inside = np.empty(len(distinct), np.int32)
        inside[by_owner] = np.arange(len(distinct)) - np.repeat(ends[:-1], np.diff(ends))
        token_owner = owner[order]
        token_order = np.argsort(token_owner, kind="stable")
        token_ends = np.concatenate(([0], np.cumsum(np.bincount(token_owner, minlength=parts))))
        for part in range(parts):
            places = token_order[token_ends[part]:token_ends[part + 1]]
            if len(places):
                own = [texts[i] for i in by_owner[ends[part]:ends[part + 1]].tolist()]
                text = b"".join(own)
                packed = _fields(_pack(np.array(list(map(len, own)))), len(text).to_bytes(8, "little"), pa.compress(text, "zstd", asbytes=True))
                gaps = _fields(_pack(np.diff(places, prepend=0)), _pack(inside[order[places]]))
                yield _rows({"chunk": number, "part": part, "words": packed, "gaps": gaps})
        yield _rows({"chunk": number, "part": parts + number % parts, "doc_ids": doc_ids, "sizes": sizes})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, length = TaskContext.get().partitionId() << 32, 0
        doc_ids, sizes, words, hashes = [], [], {}, []
        for batch in batches:
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = value.as_py() or ""
                points, cuts = X.pre_tokens(text)
                found = X.span_hashes(points, cuts[:-1], cuts[1:])
                first = cuts.tolist()
                for i, h in enumerate(found.tolist()):
                    if h not in words:
                        words[h] = text[first[i]:first[i + 1]]
                doc_ids.append(doc_id)
                sizes.append(len(found))
                hashes.append(found)
                length += len(text)
                if length >= CHUNK:
                    yield from chunk_rows(number, doc_ids, sizes, words, hashes)
                    number, length = number + 1, 0
                    doc_ids, sizes, words, hashes = [], [], {}, []
        if doc_ids:
            yield from chunk_rows(number, doc_ids, sizes, words, hashes)

    return run


def _encode_words(ranks):
    """Encode each distinct word of one owner once, for all chunks that hold it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        known: dict[bytes, list[int]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["words"] is None:
                    yield _rows(row)
                    continue
                lengths, size, text = _split(row["words"])
                text, ids, at = pa.decompress(text, int.from_bytes(size, "little"), "zstd", asbytes=True), [], 0
                for length in _unpack(lengths).tolist():
                    word = text[at:at + length]
                    at += length
                    if word not in known:
                        known[word] = encoding.encode_ordinary(word.decode())
                    ids.append(known[word])
                packed = _fields(_pack(np.array(list(map(len, ids)))), _pack(np.array([i for word in ids for i in word])))
                yield _rows({"chunk": row["chunk"], "ids": packed, "gaps": row["gaps"]})

    return run


def _reassemble(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the ids of a chunk's words in place and give one row for each of its documents."""
    parts, doc_ids, sizes = [], [], []
    for batch in batches:
        for row in batch.to_pylist():
            if row["ids"] is None:
                doc_ids, sizes = row["doc_ids"], row["sizes"]
            else:
                (lengths, ids), (gaps, words) = map(lambda data: map(_unpack, _split(data)), (row["ids"], row["gaps"]))
                parts.append((np.cumsum(gaps, dtype=np.int32), *(a.astype(np.int32) for a in (words, lengths, ids))))
    counts = np.zeros(sum(sizes), np.int64)
    for places, words, lengths, _ in parts:
        counts[places] = lengths[words]
    starts = np.concatenate(([0], np.cumsum(counts)))
    tokens = np.empty(starts[-1], np.int32)
    for places, words, lengths, ids in parts:
        own = lengths[words]
        step = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
        tokens[np.repeat(starts[places], own) + step] = ids[np.repeat((np.cumsum(lengths) - lengths)[words], own) + step]
    ends = starts[np.concatenate(([0], np.cumsum(sizes)))].astype(np.int64)
    for i in range(0, len(doc_ids), 1000):
        some = ends[i:i + 1001]
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc_ids[i:i + 1000], pa.int64()),
             pa.ListArray.from_arrays(pa.array(some - some[0], pa.int32()), pa.array(tokens[some[0]:some[-1]]))], names=["doc_id", "ids"])


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole text, for every row.

    Ids are those of the plain rank-file tokenizer, special strings being ordinary text. Null and
    empty texts have no tokens; repeated rows are encoded alike; other columns are ignored.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = spark.sparkContext.broadcast(ranks)
    words = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_words_of_chunks(parts), _MOVED)
    encoded = words.repartition(parts, "part").mapInArrow(_encode_words(shared), _MOVED)
    return encoded.select("chunk", "ids", "gaps", "doc_ids", "sizes").groupBy("chunk").applyInArrow(_reassemble, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``ids`` stand for; no ids give no bytes."""
    size = max(ranks.values(), default=-1) + 1
    table = [b""] * size
    for token, rank in ranks.items():
        table[rank] = token
    lengths = np.array(list(map(len, table)), np.int64)
    shared = encoded.sparkSession.sparkContext.broadcast((lengths, np.cumsum(lengths) - lengths, np.frombuffer(b"".join(table), np.uint8)))

    def look_up(column: pa.Array) -> list[pa.Array]:
        lengths, starts, data = shared.value
        column = column.fill_null([]) if column.null_count else column
        ids, sizes = column.flatten().to_numpy(), np.diff(column.offsets.to_numpy())
        ends = np.concatenate(([0], np.cumsum(sizes)))
        texts = []
        for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
            own = ids[a:b]
            n = lengths[own]
            texts.append(data[np.repeat(starts[own] - np.cumsum(n) + n, n) + np.arange(n.sum())].tobytes())
        return [pa.array(texts, pa.binary())]

    return X.add_columns(encoded, encoded.columns, look_up, "decoded binary", ("ids",))


def rank_file(folder: str | None = None) -> str:
    """The English rank file in ``folder``, which defaults to the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
