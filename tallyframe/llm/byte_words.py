"""Words of many texts at once, straight from Arrow's UTF-8 buffers.

Python workers get texts as Arrow arrays.  Splitting and hashing them with
NumPy over the whole buffer costs a few nanoseconds per byte and creates no
Python string.  A word is a run of ASCII letters and digits and of non-ASCII
characters, with A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 19
BATCH_ROWS = 1000
BATCH_BYTES = 8 << 20

_BYTES = np.arange(256)
IS_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
IS_WORD = IS_UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57)) | (_BYTES >= 128)
LOWER = np.where(IS_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class _Cache(dict):
    """Starts empty in every task instead of travelling with it."""

    def __reduce__(self):
        return _Cache, ()


_powers = _Cache()


def limit_batches(spark: SparkSession) -> None:
    """Send whole texts to Python a thousand rows or 8 MB at a time, unless the session sets less.

    Spark's own limits suit short values; with texts its buffers would take much of an executor.
    """
    rows, size = (f"spark.sql.execution.arrow.{name}" for name in ("maxRecordsPerBatch", "maxBytesPerBatch"))
    if not 0 < int(spark.conf.get(rows)) <= BATCH_ROWS:
        spark.conf.set(rows, BATCH_ROWS)
    if spark.conf.get(size) in ("67108864b", "-1b"):
        spark.conf.set(size, BATCH_BYTES)


class Words(NamedTuple):
    """``first[i]:first[i + 1]`` are text ``i``'s words; ``start``/``end`` are byte positions."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and each text's bounds in them; null counts as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of at most ``size`` bytes each, or of one longer text."""
    _, bounds = utf8(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        yield texts.slice(at, to - at)
        at = to


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(name: str, base: int, n: int) -> np.ndarray:
    if len(_powers.get(name, ())) < max(n, 1):
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers[name][:n]


class SpanHasher:
    """64-bit hashes of any byte spans of one buffer, equal for equal bytes."""

    def __init__(self, data: np.ndarray):
        terms = (data.astype(np.uint64) + np.uint64(1)) * _power("up", _BASE, len(data))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        self._down = _power("down", _INVERSE, len(data) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])


def words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Where the words of all texts lie."""
    inside = IS_WORD[data]
    before = np.concatenate([[False], inside[:-1]])
    filled = bounds[:-1][bounds[:-1] < bounds[1:]]
    before[filled] = False
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    after[bounds[1:][bounds[:-1] < bounds[1:]] - 1] = False
    start = np.flatnonzero(inside & ~before[:len(data)])
    end = np.flatnonzero(inside & ~after) + 1
    return Words(np.searchsorted(start, bounds), start, end)


def hashed_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """The words of all texts and a 64-bit hash of each."""
    data, bounds = utf8(texts)
    found = words(data, bounds)
    return found, SpanHasher(LOWER[data])(found.start, found.end)


def count_words(text: Column) -> Column:
    """The number of words of ``text``; null has none."""
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.concatenate([np.diff(words(*utf8(chunk)).first) for chunk in chunks(batch)] or [[]]), pa.int64())

    return F.arrow_udf(count, "bigint").asNondeterministic()(text)
