"""Splitting whole Arrow batches of text into words at once, with NumPy instead of a loop over rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: The bytes that end a word: space and the control characters from tab to carriage return.
BLANK = np.zeros(256, bool)
BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Texts are worked on in groups of about this many bytes, which bounds a task's memory.
GROUP_BYTES = 4 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def unused(frame: DataFrame, name: str) -> str:
    """A column name like ``name`` that the DataFrame doesn't have."""
    taken = {x.lower() for x in frame.columns}
    while name in taken:
        name += "_"
    return name


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def groups(texts: pa.Array, size: int = GROUP_BYTES) -> Iterator[slice]:
    """Consecutive ranges of rows whose texts hold about ``size`` bytes, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
        yield slice(at, stop)
        at = stop


def in_groups(work: Callable[..., pa.Array], *columns: pa.Array) -> pa.Array:
    """``work`` on the columns, the first of which holds the texts, a bounded group of rows at a time."""
    done = [work(*(c[rows] for c in columns)) for rows in groups(columns[0])]
    return pa.concat_arrays(done) if done else work(*columns)


class Words:
    """The words of a column of texts: ``data[start[i]:end[i]]`` is word i and ``doc[i]`` its row.

    A null text has no words.
    """

    def __init__(self, texts: pa.Array, blank: np.ndarray = BLANK):
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        _, offsets, raw = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        self.data = np.frombuffer(raw or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]
        self.rows = len(texts)
        self.blank = blank
        inside = ~blank[self.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = self.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(inside))]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.doc = np.searchsorted(self.offsets, self.start, "right") - 1
        #: Words before each row, and in all.
        self.first = np.searchsorted(self.start, self.offsets)

    def __len__(self) -> int:
        return len(self.start)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of every word's bytes."""
        size = self.end - self.start
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
        h = mix(size.astype(np.uint64) * _ODD + np.uint64(seed))
        left, at, todo = size, self.start, slice(None)
        while len(left):
            keep = np.minimum(left, 8).astype(np.uint64) * np.uint64(8)
            part = eight[at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - keep))
            h[todo] = mix((h[todo] ^ part) * _ODD)
            more = np.flatnonzero(left > 8)
            todo = more if isinstance(todo, slice) else todo[more]
            left, at = left[more] - 8, at[more] + 8
        return h

    def joined(self) -> tuple[bytes, np.ndarray]:
        """All words, each followed by one space, and where each begins (and the end of the last)."""
        keep = ~self.blank[self.data]
        size = self.end - self.start
        begin = np.concatenate([[0], np.cumsum(size + 1)])
        out = np.full(begin[-1], 0x20, np.uint8)
        room = np.ones(begin[-1], bool)
        room[begin[1:] - 1] = False
        out[room] = self.data[keep]
        return out.tobytes(), begin


def window_hashes(h: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of ``h[i:i + n]`` for every i at which n values are left."""
    if len(h) < n:
        return np.zeros(0, np.uint64)
    out, done, part, size = None, 0, h, 1
    while True:
        if n & size:
            if out is None:
                out = part
            else:
                rest = part[done:]
                out = mix(out[: len(rest)] * _ODD + rest)
            done += size
        if done == n:
            return out[: len(h) - n + 1]
        part, size = mix(part[:-size] * _ODD + part[size:]), 2 * size


def window_minima(h: np.ndarray, n: int) -> np.ndarray:
    """The smallest of ``h[i:i + n]`` for every i at which n values are left."""
    size = 1
    while 2 * size <= n:
        h, size = np.minimum(h[:-size], h[size:]), 2 * size
    return np.minimum(h[: len(h) - (n - size)], h[n - size :]) if n > size else h
