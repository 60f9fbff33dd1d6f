"""Vectorised text helpers for tasks that work on Arrow batches.

A batch of texts is handled as one byte array plus offsets, so that splitting
and hashing words costs a few numpy passes instead of a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

#: Bytes of text handled at once.  A longer text is handled alone.  The arrays
#: made for a slice take up to a hundred times its size.
SLICE_BYTES = 500_000

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = np.random.default_rng(7).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of ``column``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(lo, hi - lo)


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets of each; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each longest run of true bytes; runs end with their text."""
    if not len(inside):
        return (np.zeros(0, np.int64),) * 3
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = np.flatnonzero(np.diff(offsets) > 0)
    first[offsets[full]] |= inside[offsets[full]]
    last[offsets[full + 1] - 1] |= inside[offsets[full + 1] - 1]
    start = np.flatnonzero(first)
    return start, np.flatnonzero(last) + 1, np.searchsorted(offsets, start, "right") - 1


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse."""
    if n > SLICE_BYTES + 1:  # not kept, as a worker outlives its task
        return _accumulate(n)
    return _slice_powers()


def _accumulate(n: int) -> tuple[np.ndarray, np.ndarray]:
    factors = np.array([[_BASE], [_INVERSE]]).repeat(n, 1)
    factors[:, 0] = 1
    up, down = np.multiply.accumulate(factors, axis=1)
    return up, down


@cache
def _slice_powers() -> tuple[np.ndarray, np.ndarray]:
    return _accumulate(SLICE_BYTES + 1)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of data[start:end] for every span; equal bytes have equal hashes."""
    up, down = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64) * _STEP[0])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of every ``size`` consecutive words; of the whole
    sequence if it is shorter, none if it is empty."""
    n = len(words)
    width = min(size, n)
    if not n:
        return words
    total = np.full(n - width + 1, width, np.uint64)
    for k in range(width):
        total += words[k : n - width + 1 + k] * _STEP[k % len(_STEP)]
    return np.unique(mix(total))


def quoted(columns: list[str]) -> list[str]:
    """Column names as ``select`` takes them, whatever characters they have."""
    return ["`" + c.replace("`", "``") + "`" for c in columns]


def result_schema(docs: DataFrame, kept: list[str], made: str) -> StructType:
    """The types of the ``kept`` columns of ``docs``, then those of the DDL text ``made``."""
    own = {f.name: f for f in docs.schema.fields}
    return StructType([*(own[c] for c in kept), *DataType.fromDDL(made).fields])


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``df`` has a column called so."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name
