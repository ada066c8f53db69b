"""Array kernels shared by the text operators: words, hashes of spans, and byte-level pre-tokens.

Arrow batches hand over whole column buffers, so the functions here work on NumPy views of one document
at a time and never build a Python string for each word.
"""

from __future__ import annotations

import hashlib
import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = {"forward": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}
_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)

#: Longest span that running sums hash, and how many values they run over at once.
LONG_SPAN, STRETCH = 64, 1 << 20

#: ASCII white space: a space and the code points 9 to 13.
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
#: A-Z mapped to a-z, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def utf8_views(column: pa.Array) -> list[np.ndarray]:
    """One array of UTF-8 bytes for each row of a string column; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    empty = data[:0]
    valid = column.is_valid().to_pylist()
    return [data[a:b] if ok else empty for a, b, ok in zip(ends[:-1].tolist(), ends[1:].tolist(), valid)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash base and of its inverse, modulo 2**64."""
    if len(_POWERS["forward"]) <= n:
        size = 1 << max(16, int(n).bit_length())
        inverse = np.uint64(pow(int(_BASE), -1, 2**64))
        for name, base in (("forward", _BASE), ("inverse", inverse)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["forward"], _POWERS["inverse"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``values``; equal contents hash alike wherever they stand.

    Spans are in order and don't overlap. Short ones are hashed together by running sums, over a stretch of
    ``values`` at a time. Long ones, where such sums collide for regular contents, have a digest each.
    """
    made = np.zeros(len(starts), np.uint64)
    long = ends - starts > LONG_SPAN
    for i in np.flatnonzero(long).tolist():
        digest = hashlib.blake2b(values[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        made[i] = int.from_bytes(digest, "little")
    short = np.flatnonzero(~long)
    at = 0
    while at < len(short):
        first = int(starts[short[at]])
        until = int(np.searchsorted(starts[short], first + STRETCH, "left"))
        some = short[at:until]
        made[some] = _short_hashes(values[first:int(ends[some[-1]])], starts[some] - first, ends[some] - first)
        at = until
    return made


def _short_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    forward, inverse = _powers(len(values))
    terms = _VALUES[values] if values.dtype == np.uint8 else mix(values.astype(np.uint64) + _BASE)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(terms * forward[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64) * _BASE)


def prefix_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of some bytes, in one pass however much the spans overlap."""
    forward, inverse = _powers(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(_VALUES[values] * forward[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + _BASE)


def stretches(view: np.ndarray, inside: np.ndarray) -> Iterator[np.ndarray]:
    """A text in stretches of some length, cut only at bytes that are not ``inside`` a word."""
    start = 0
    while len(view) - start > STRETCH:
        end = start + STRETCH
        while end < len(view) and not (outside := np.flatnonzero(~inside[LOWER[view[end:end + STRETCH]]]))[:1].size:
            end += STRETCH
        end = end + int(outside[0]) if end < len(view) else len(view)
        yield view[start:end]
        start = end
    yield view[start:]


def spans(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive word hashes."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = mix(total * _BASE + words[i:i + n])
    return total


@lru_cache(1)
def _classes() -> np.ndarray:
    """For every code point: 1 letter, 2 number, 3 white space, 0 anything else."""
    kinds = np.zeros(sys.maxunicode + 1, np.uint8)
    for i in range(sys.maxunicode + 1):
        major = unicodedata.category(chr(i))[0]
        kinds[i] = 1 if major == "L" else 2 if major == "N" else 0
    kinds[[*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = 3
    return kinds


#: English endings that the byte-level split pattern cuts off after an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


def pre_tokens(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Code points of a text, and where its pre-tokens start, with the text's length at the end.

    Cuts as the byte-level pattern does: runs of letters, of numbers or of other characters, each with
    the single space before it; white space otherwise stands alone, its last character apart from
    the rest when a word follows; the endings of ``don't``, ``we've`` and the like are their own pre-tokens.
    """
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    n = len(points)
    if not n:
        return points, np.zeros(1, np.int64)
    kinds = _classes()[points]
    cut = np.ones(n + 1, bool)
    cut[1:n] = kinds[1:] != kinds[:-1]
    after_space = np.flatnonzero((kinds[1:] != 3) & (kinds[:-1] == 3)) + 1
    cut[after_space - 1] = True
    cut[after_space[points[after_space - 1] == 32]] = False
    for i in np.flatnonzero(points[:-1] == 39).tolist():
        if cut[i] and cut[i + 1] and kinds[i + 1] == 1:
            for ending in ENDINGS:
                if text.startswith(ending, i + 1):
                    cut[i + 1] = False
                    cut[i + 1 + len(ending)] = True
                    break
    return points, np.flatnonzero(cut)


def add_columns(docs: DataFrame, keep: list[str], compute: Callable[..., list], fields: str, read: tuple = ("text",)) -> DataFrame:
    """The ``keep`` columns of every row and those that ``compute`` makes from the ``read`` columns of an Arrow batch."""
    inputs = docs.select(*[F.col(c).alias(f"keep_{i}") for i, c in enumerate(keep)], *[F.col(c).alias(f"read_{i}") for i, c in enumerate(read)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns
            made = compute(*columns[len(keep):])
            yield pa.RecordBatch.from_arrays(columns[:len(keep)] + made, names=[str(i) for i in range(len(keep) + len(made))])

    kept = T.StructType([T.StructField(c, docs.schema[c].dataType) for c in keep])
    return inputs.mapInArrow(run, T.StructType(kept.fields + T.StructType.fromDDL(fields).fields))


def to_numpy(table: DataFrame) -> dict[str, np.ndarray]:
    """The columns of a small table, brought to the driver as Arrow buffers and never as a Python object for each value."""
    found = table.toArrow()
    return {name: found[name].to_numpy() for name in found.column_names}


def list_array(rows: list, kind: pa.DataType) -> pa.Array:
    """A list column from one NumPy array for each row."""
    ends = np.cumsum([0, *map(len, rows)])
    values = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))
