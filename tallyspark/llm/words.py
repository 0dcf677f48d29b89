"""Vectorised word splitting and hashing over Arrow text columns.

A task receives Arrow batches whose text column is one UTF-8 buffer plus row offsets.  The
functions here work on that buffer with numpy, a bounded run of rows at a time, so no Python
string is made per word and memory follows the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Bytes of text handled at once; a longer text is handled alone.
BLOCK_BYTES = 1 << 17

#: Texts handed to a Python worker at once.
BATCH_TEXTS = 1000
_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"

#: A-Z become a-z; every other byte, UTF-8 continuation bytes included, stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that white space (space and tab to carriage return) separates.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, *range(9, 14)]] = False

#: Bytes of words made of ASCII letters, digits and every character beyond ASCII.
LETTER_OR_DIGIT = np.zeros(256, dtype=bool)
LETTER_OR_DIGIT[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS: dict[str, np.ndarray] = {}


def small_batches(spark: SparkSession) -> None:
    """Let the session hand at most ``BATCH_TEXTS`` rows at once to Python workers.

    Rows of text are thousands of times larger than rows of numbers, for which Spark's default of 10,000 is
    made.  Both sides of the transfer hold a whole batch, and keep the memory for later stages.
    """
    if not 0 < int(spark.conf.get(_BATCH_CONF)) <= BATCH_TEXTS:
        spark.conf.set(_BATCH_CONF, str(BATCH_TEXTS))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if not _POWERS or len(_POWERS["up"]) < n:
        size = 1 << max(16, (n - 1).bit_length())
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, byte offset of each row and the end, bytes) for runs of rows; NULL is empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if n == 0:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        end = min(max(end, row + 1), n)
        yield row, offsets[row:end + 1] - offsets[row], data[offsets[row]:offsets[end]]
        row = end


class Words:
    """The words of a run of texts: byte positions, and the first word of each row."""

    def __init__(self, offsets: np.ndarray, data: np.ndarray, word_bytes: np.ndarray):
        self.offsets, self.data = offsets, LOWER[data]
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = word_bytes[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True  # a word never runs on into the next row
        self.starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        self.ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        self.first = np.searchsorted(self.starts, offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """Words per row."""
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each lower-cased word; equal words have equal hashes everywhere."""
        up, down = _powers(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * up[:len(self.data)], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * down[self.starts])


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each run of ``size`` words inside a row; a shorter row that has words is one run.

    Returns the hashes in text order and, as for words, the first one of each row.
    """
    counts = np.diff(first)
    windows = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begins = np.concatenate(([0], np.cumsum(windows)))
    weights = mix(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    padded = np.concatenate((words, np.zeros(size, dtype=np.uint64)))
    at = np.arange(begins[-1]) + np.repeat(first[:-1] - begins[:-1], windows)
    total = np.zeros(len(at), dtype=np.uint64)
    length = np.repeat(np.minimum(counts, size), windows)
    for k in range(size):
        part = padded[at + k] * weights[k]
        if k:
            part[length <= k] = 0
        total += part
    return mix(total + length.astype(np.uint64)), begins
