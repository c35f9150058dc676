"""Whole texts as numpy arrays, for tasks that scan or hash every word.

Spark hands a task its rows in Arrow batches.  ``map_texts`` walks a batch in
slices of a few megabytes of whole texts, so a task's memory depends on the
slice and the longest text, not on the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 21
#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
SEPARATORS = (32, 9, 10, 11, 12, 13)
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[list(SEPARATORS)] = False
#: Letters of ASCII and every byte of a longer UTF-8 character.
LETTER = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])
#: A-Z to a-z, other bytes unchanged.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def slices(texts: pa.Array, limit: int = SLICE_BYTES
           ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts: first row, end row, their UTF-8 bytes, and the
    offset of each text in these bytes.  A null text is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, at, data = texts.buffers()
    at = np.frombuffer(at, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    a = 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(at, at[a] + limit, "right")) - 1)
        yield a, b, data[at[a]:at[b]], at[a:b + 1] - at[a]
        a = b


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = NOT_SPACE
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each maximal run of ``inside`` bytes."""
    inside = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    joined = inside[:-1] & inside[1:] & ~edge[1:-1]  # byte i + 1 goes on with the word of byte i
    starts = np.flatnonzero(inside & ~np.concatenate(([False], joined))[:len(data)])
    ends = np.flatnonzero(inside & ~np.concatenate((joined, [False]))[:len(data)]) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each byte range, read eight bytes at a time."""
    lanes = np.ndarray(len(data) + 1, "<u8", np.concatenate((data, np.zeros(8, np.uint8))), strides=(1,))
    left = ends - starts
    h = mix(left.astype(np.uint64) + np.array([seed], np.uint64))
    live, at = np.flatnonzero(left > 0), starts
    done = 0
    while live.size:
        lane = lanes[at[live] + done] & _LOW_BYTES[np.minimum(left[live] - done, 8)]
        h[live] = mix((h[live] ^ lane) * np.uint64(0x9E3779B97F4A7C15))
        done += 8
        live = live[left[live] > done]
    return h


def map_texts(docs: DataFrame, scan: Callable[..., Iterator[list]], schema: str) -> DataFrame:
    """Apply ``scan(rows, data, offsets)`` to slices of whole texts.

    The last column of ``docs`` is the text; ``rows`` is the Arrow batch of
    the slice.  ``scan`` yields lists of columns in the order of ``schema``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in slices(batch.column(batch.num_columns - 1)):
                for columns in scan(batch.slice(a, b - a), data, offsets):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)
    names = [part.strip().split(" ")[0] for part in schema.split(", ")]
    return docs.mapInArrow(run, schema)


class WordRuns:
    """Hashes of runs of consecutive words, each in constant time.

    Built from word hashes; a run's hash depends on its words and their order
    only.  ``raw`` values can be joined: see ``without``.
    """
    BASE = 0x2545F4914F6CDD1D

    def __init__(self, word_hashes: np.ndarray) -> None:
        n = len(word_hashes) + 1
        self._up = _powers(self.BASE, n)
        self._down = _powers(pow(self.BASE, -1, 1 << 64), n)
        self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(word_hashes * self._up[:-1])))

    def raw(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._sums[end] - self._sums[first]) * self._down[first]

    def __call__(self, first: np.ndarray, end: np.ndarray, salt: int = 0) -> np.ndarray:
        return mix(self.raw(first, end) + (end - first + (salt << 40)).astype(np.uint64))

    def without(self, first: np.ndarray, end: np.ndarray, word: np.ndarray, salt: int = 0) -> np.ndarray:
        """The hash of the run with one of its words left out."""
        rest = self.raw(word + 1, end) * self._up[word - first]
        return mix(self.raw(first, word) + rest + (end - first - 1 + (salt << 40)).astype(np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def row_key(id_col: str, text_col: str) -> Column:
    """What tells rows apart in joins back to their texts: the id and a hash
    of the text.  Null ids match each other, and rows that repeat an id and
    its text count as one; rows that share an id only stay apart."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_hash"))


def filter_texts(docs: DataFrame, text_col: str, keep: Callable[[np.ndarray, np.ndarray], np.ndarray]
                 ) -> DataFrame:
    """The rows of ``docs`` for whose text ``keep(data, offsets)`` is true."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in slices(batch.column(at)):
                yield batch.slice(a, b - a).filter(pa.array(keep(data, offsets)))
    return docs.mapInArrow(run, docs.schema)
