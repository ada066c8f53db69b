"""Finding benchmark passages in training documents by a prefix-filtered set join.

A benchmark item is a set of windows of consecutive words, a window a set of short shingles. A document
can only hold a window if it holds all its shingles, so one of them is enough to find every candidate: the
one that is rarest in the corpus. Candidates that would start before the document or end after it are
dropped, the others compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm import text as X
from tagpulse.session import cut_lineage

#: ASCII digits and letters, and every byte of other characters.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[48:58] = WORD_BYTES[65:91] = WORD_BYTES[97:123] = WORD_BYTES[128:] = True
SHINGLE = 3
#: Pairs of an item and a window that are sent to the tasks at once; further pairs take another pass.
BLOCK = 100_000
_SLOTS = 1 << 20


def word_hashes(view: np.ndarray) -> np.ndarray:
    """Hashes of a text's words, ASCII letters in lower case."""
    view = X.LOWER[view]
    return X.span_hashes(view, *X.spans(WORD_BYTES[view]))


def item_windows(items: DataFrame, width: int) -> DataFrame:
    """Distinct windows (``item_id``, ``words``: hashes) of each item; a shorter item is one window, one without words has none."""
    def cut(column: pa.Array) -> list[pa.Array]:
        rows = []
        for view in X.utf8_views(column):
            words = word_hashes(view).view(np.int64)
            size = min(width, len(words))
            rows.append([words[i:i + size].tolist() for i in range(len(words) - size + 1)] if size else [])
        return [pa.array(rows, pa.list_(pa.list_(pa.int64())))]

    cuts = X.add_columns(items.select(F.col("item_id").cast("string").alias("item_id"), "text"), ["item_id"], cut, "windows array<array<bigint>>")
    return cuts.where("item_id IS NOT NULL").select("item_id", F.explode("windows").alias("words")).distinct()


class WindowIndex:
    """The windows of one block, looked up by the rarest shingle of each."""

    def __init__(self, item_ids: list[str], windows: list[list[int]], width: int):
        lengths = np.array([len(w) for w in windows])
        words = np.zeros((len(windows), width), np.int64)
        for row, window in zip(words, windows):
            row[:len(window)] = window
        keys = np.column_stack([lengths, words])
        keys, group = np.unique(keys, axis=0, return_inverse=True)
        self.lengths, self.words = keys[:, 0], np.ascontiguousarray(keys[:, 1:]).view(np.uint64)
        order = np.argsort(group.ravel(), kind="stable")
        self.items = np.array(item_ids, object)[order]
        self.item_ends = np.concatenate(([0], np.cumsum(np.bincount(group.ravel()))))
        found = []
        for length in np.unique(self.lengths).tolist():
            rows = np.flatnonzero(self.lengths == length)
            size = min(SHINGLE, length)
            for offset in range(length - size + 1):
                hashes = np.array([X.shingle_hashes(self.words[r, offset:offset + size], size)[0] for r in rows.tolist()], np.uint64)
                found.append(np.column_stack([hashes, rows.astype(np.uint64), np.full(len(rows), offset, np.uint64)]))
        self.table = np.concatenate(found)
        self.sizes = np.unique(np.minimum(self.lengths, SHINGLE)).tolist()
        self.index()

    def index(self) -> None:
        """Sort the shingles for lookup; a bit for each hash slot rules most others out."""
        self.table = self.table[np.argsort(self.table[:, 0], kind="stable")]
        self.hashes = np.ascontiguousarray(self.table[:, 0])
        self.slots = np.zeros(_SLOTS, bool)
        self.slots[self.hashes % np.uint64(_SLOTS)] = True

    def keep_rarest(self, counts: dict[int, int]) -> None:
        """Keep the one shingle of each window that the fewest documents hold."""
        seen = np.array([counts.get(h, 0) for h in self.hashes.view(np.int64).tolist()], np.int64)
        order = np.lexsort((self.hashes, seen, self.table[:, 1]))
        _, first = np.unique(self.table[order, 1], return_index=True)
        self.table = self.table[order[first]]
        self.index()

    def matches(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of shingles in a document, with the first of their rows in the table."""
        for size in self.sizes:
            hashes = X.shingle_hashes(words, size)
            at = np.flatnonzero(self.slots[hashes % np.uint64(_SLOTS)])
            rows = np.searchsorted(self.hashes, hashes[at])
            exact = self.hashes[np.minimum(rows, len(self.hashes) - 1)] == hashes[at]
            yield at[exact], rows[exact]

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all windows that a document holds, and which windows they are."""
        starts, windows = [], []
        for at, rows in self.matches(words):
            times = np.searchsorted(self.hashes, self.hashes[rows], "right") - rows
            at, rows = np.repeat(at, times), np.repeat(rows, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            window = self.table[rows, 1].astype(np.int64)
            start = at - self.table[rows, 2].astype(np.int64)
            fits = (start >= 0) & (start + self.lengths[window] <= len(words))
            start, window = start[fits], window[fits]
            for i in range(self.words.shape[1]):
                inside = i < self.lengths[window]
                same = ~inside | (words[np.minimum(start + i, len(words) - 1)] == self.words[window, i])
                start, window = start[same], window[same]
            starts.append(start)
            windows.append(window)
        return np.concatenate(starts), np.concatenate(windows)


def _document_counts(docs: DataFrame, index) -> dict[int, int]:
    """In how many documents each shingle of a block stands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(index.value.hashes), np.int64)
        for batch in batches:
            for view in X.utf8_views(batch.column(0)):
                for _, rows in index.value.matches(word_hashes(view)):
                    counts[np.unique(rows)] += 1
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(index.value.hashes[some].view(np.int64)), pa.array(counts[some])], names=["h", "n"])

    found = X.to_numpy(docs.select("text").mapInArrow(run, "h long, n long").groupBy("h").agg(F.sum("n").alias("n")))
    return dict(zip(found["h"].tolist(), found["n"].tolist()))


def benchmark_hits(docs: DataFrame, items: DataFrame, width: int = 10, keep: tuple = ("doc_id",), block: int = BLOCK) -> DataFrame:
    """Where documents hold windows of ``width`` consecutive words of benchmark items.

    Returns the ``keep`` columns of every row with ``n_words``, ``hit_words`` (sorted positions of the words
    inside any such window) and ``item_ids`` (sorted distinct items found). Null and empty texts have no
    words and no hits; repeated rows get equal results; items without words or id match nothing. The benchmark
    is sent to the tasks in blocks of about ``block`` windows, one pass over the documents for each.
    """
    windows = cut_lineage(item_windows(items, width))
    blocks = max(1, -(-windows.count() // block))
    out = docs.select(*keep, "text", F.lit(0).cast("long").alias("n_words"),
                      F.array().cast("array<int>").alias("hit_words"), F.array().cast("array<string>").alias("item_ids"))
    for number in range(blocks):
        pairs = X.to_numpy(windows.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == number))
        if len(pairs["item_id"]):
            index = WindowIndex(pairs["item_id"].tolist(), [list(w) for w in pairs["words"]], width)
            shared = docs.sparkSession.sparkContext.broadcast(index)
            index.keep_rarest(_document_counts(docs, shared))
            prefixes = docs.sparkSession.sparkContext.broadcast(index)
        else:
            prefixes = docs.sparkSession.sparkContext.broadcast(None)
        last = [] if number == blocks - 1 else ["text"]
        out = X.add_columns(out, [*keep, *last], _finder(prefixes), "n_words long, hit_words array<int>, item_ids array<string>",
                            ("text", "hit_words", "item_ids"))
    return out


def _finder(shared):
    def find(texts: pa.Array, hits: pa.Array, items: pa.Array) -> list[pa.Array]:
        index, sizes, all_hits, all_items = shared.value, [], [], []
        for view, old_hits, old_items in zip(X.utf8_views(texts), hits.to_pylist(), items.to_pylist()):
            words = word_hashes(view)
            sizes.append(len(words))
            starts, windows = index.find(words) if index is not None and len(words) else (np.zeros(0, np.int64),) * 2
            if len(starts):
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, starts, 1)
                np.add.at(change, starts + index.lengths[windows], -1)
                old_hits = np.union1d(np.flatnonzero(np.cumsum(change[:-1])), np.array(old_hits, np.int64))
                old_items = sorted(set(old_items).union(*(index.items[index.item_ends[w]:index.item_ends[w + 1]] for w in np.unique(windows))))
            all_hits.append(np.asarray(old_hits, np.int32))
            all_items.append(old_items)
        return [pa.array(sizes, pa.int64()), X.list_array(all_hits, pa.int32()), pa.array(all_items, pa.list_(pa.string()))]

    return find
