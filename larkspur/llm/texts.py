"""Vectorised reading of UTF-8 text inside Spark tasks.

Functions here work on the bytes of many texts at once (an Arrow string
column): they find words, and give words, lines and word windows 64-bit keys,
without creating a Python string per text. Words are runs of bytes other than
space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Continuation bytes do not start a code point.
POINT = (np.arange(256) & 0xC0) != 0x80
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, and 5 modulo 8: its powers run through 2**62 values
_VALUES = np.random.default_rng(20).integers(1 << 20, 1 << 63, 256, dtype=np.uint64)
_FOLDED_VALUES = _VALUES.copy()
_FOLDED_VALUES[65:91] = _VALUES[97:123]


class _Powers(dict):
    """Powers of the hash base computed so far; travels to tasks empty."""

    def __reduce__(self):
        return _Powers, ()


_POWERS = _Powers()


class Texts(NamedTuple):
    """Text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """How many bytes of each text are marked."""
        total = np.concatenate(([0], np.cumsum(marks)))
        return np.diff(total[self.offsets])


class Spans(NamedTuple):
    """Spans of bytes; those of text i are bounds[i]:bounds[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def utf8(column: pa.Array) -> Texts:
    """The bytes of a string column; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return Texts(np.empty(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def chunks(texts: Texts, most: int = CHUNK_BYTES) -> Iterator[tuple[slice, Texts]]:
    """Consecutive texts of about ``most`` bytes together; a longer text stands alone, whole."""
    at, rows = 0, len(texts.offsets) - 1
    while at < rows:
        to = max(at + 1, int(np.searchsorted(texts.offsets, texts.offsets[at] + most, "right")) - 1)
        offsets = texts.offsets[at : to + 1]
        yield slice(at, to), Texts(texts.data[offsets[0] : offsets[-1]], offsets - offsets[0])
        at = to


def words(texts: Texts) -> Spans:
    inside = ~SPACE[texts.data]
    edge = np.zeros(len(inside) + 1, bool)
    edge[texts.offsets] = True
    joined = inside[1:] & inside[:-1] & ~edge[1:-1]
    start = inside.copy()
    start[1:] &= ~joined
    end = inside.copy()
    end[:-1] &= ~joined
    start = np.flatnonzero(start)
    return Spans(start, np.flatnonzero(end) + 1, np.searchsorted(start, texts.offsets))


def lines(texts: Texts) -> Spans:
    """Lines as a split at line feeds gives them; an empty text has one empty line."""
    breaks = np.flatnonzero(texts.data == 10)
    start = np.sort(np.concatenate((texts.offsets[:-1], breaks + 1)), kind="stable")
    end = np.sort(np.concatenate((breaks, texts.offsets[1:])), kind="stable")
    counts = np.diff(np.searchsorted(breaks, texts.offsets)) + 1
    return Spans(start, end, np.concatenate(([0], np.cumsum(counts))))


def mix(key: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys."""
    key = (key ^ (key >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    key = (key ^ (key >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return key ^ (key >> np.uint64(32))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_POWERS.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            run = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
            run[0] = 1
            _POWERS[name] = np.cumprod(run, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


def keys(texts: Texts, spans: Spans, fold: bool = False) -> np.ndarray:
    """A 64-bit key of the bytes of each span; ``fold`` takes A-Z as a-z."""
    up, down = _powers(len(texts.data) + 1)
    sums = np.zeros(len(texts.data) + 1, np.uint64)
    np.cumsum((_FOLDED_VALUES if fold else _VALUES)[texts.data] * up[: len(texts.data)], out=sums[1:])
    return mix((sums[spans.end] - sums[spans.start]) * down[spans.start])


def windows(key: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all windows of ``width`` consecutive words of one text, and each window's first word."""
    if len(key) < width:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(len(key) - width + 1, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + key[k : k + len(total)]
    last = np.repeat(bounds[1:], np.diff(bounds))[: len(total)]
    first = np.flatnonzero(np.arange(len(total)) + width <= last)
    return mix(total[first]), first


def repeats(group: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries have an equal (group, key) elsewhere, and which have one before them."""
    order = np.lexsort((key, group))
    same = (key[order][1:] == key[order][:-1]) & (group[order][1:] == group[order][:-1])
    shared, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    shared[order[1:]] = same
    later[order[1:]] = same
    shared[order[:-1]] |= same
    return shared, later
