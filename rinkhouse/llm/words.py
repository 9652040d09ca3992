"""Words of whole texts as hash arrays, computed on Arrow buffers without a Python object per word.

A word is a run of bytes other than space and 0x09-0x0D.  Its 64-bit hash is a
polynomial over random byte values, so the hashes of all words of many texts
come from one prefix sum; hashes of windows of words come from a second one.
Two different windows share a hash with probability 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_BYTE, _WORD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD95)
_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_GAP = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

#: Bytes of text handled at once; longer texts form a slice of their own.
SLICE_BYTES = 1 << 20
#: Texts in one Arrow batch.
BATCH_ROWS = 2000


def _power(base: np.uint64, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of an odd base modulo 2**64, and those of its inverse."""
    kept = _powers.get(int(base))
    if kept is None or len(kept[0]) <= n:
        size = max(n, SLICE_BYTES) + 1
        pair = []
        for b in (int(base), pow(int(base), -1, 2**64)):
            row = np.full(size, b, np.uint64)
            row[0] = 1
            pair.append(np.multiply.accumulate(row))
        kept = (pair[0], pair[1])
        if size <= 4 * SLICE_BYTES:
            _powers[int(base)] = kept
    return kept


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _spans(values: np.ndarray, base: np.uint64, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair, equal wherever the content is equal."""
    up, down = _power(base, len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes data[start:end] of each pair."""
    return _spans(_VALUES[data], _BYTE, start, end)


@dataclass
class Words:
    """Words of consecutive rows: row i has the words first[i]:first[i + 1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """Row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def window_hashes(self, start: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Hash of the ``length`` words from each word ``start``."""
        return _spans(self.hashes, _WORD, start, start + length)

    def window_starts(self, length: int) -> np.ndarray:
        """Words that begin a window of ``length`` words within their row."""
        i = np.arange(len(self.hashes))
        return i[i + length <= np.repeat(self.first[1:], self.counts)]

    def text(self, keep: np.ndarray, row: int) -> bytes:
        """The kept words of a row, joined by one space; ``keep`` has a flag for each of its words."""
        a, b = self.first[row], self.first[row + 1]
        return b" ".join(
            self.data[s:e].tobytes() for s, e in zip(self.start[a:b][keep], self.end[a:b][keep], strict=True)
        )


def small_batches(spark: SparkSession) -> None:
    """Hand Python workers ``BATCH_ROWS`` texts at once, which keeps their memory low next to the executor's heap."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; null counts as empty."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    at = at.astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), at


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into row ranges of about ``limit`` bytes: first row, end row, bytes, offsets from 0."""
    if not len(column):
        return
    data, at = text_bytes(column)
    a = 0
    while a < len(column):
        b = max(a + 1, int(np.searchsorted(at, at[a] + limit, "right")) - 1)
        yield a, b, data[at[a] : at[b]], at[a : b + 1] - at[a]
        a = b


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Words of the rows cut from ``data`` by ``offsets``; ``lower`` folds A-Z first."""
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_GAP[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    hashes = span_hashes(data, start, end)
    return Words(data, start, end, hashes, np.searchsorted(start, offsets))


def group_starts(*sorted_columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts."""
    new = np.zeros(len(sorted_columns[0]), bool)
    new[:1] = True
    for column in sorted_columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)
