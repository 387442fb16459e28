"""Tokens, hashes and window anchors of Arrow text columns, computed with numpy.

Texts are read as UTF-8 bytes straight from the Arrow buffers. A word is a run of
bytes other than space and 0x09-0x0D. All hashes are 64-bit and depend on the
content alone, so every executor computes the same value for the same words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)
_POSITION_BITS = np.uint64(28)
_POSITION = np.uint64((1 << 28) - 1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = {BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, kept between calls."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 18), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def running(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hash`` gets the hash of any span of ``values``."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """Hashes of the spans between ``start`` and ``end``, equal for equal content anywhere."""
    return mix((prefix[end] - prefix[start]) * powers(_INVERSE, len(prefix))[start])


def window_hash(values: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` consecutive values."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    return span_hash(running(values), slice(0, n), slice(width, width + n))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and the offset at which each text begins; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = 1 << 19) -> Iterator[tuple[int, int]]:
    """Cut texts into runs of whole texts of about ``limit`` bytes, a longer text by itself."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield i, min(j, n)
        i = j


class Tokens(NamedTuple):
    """Token values of several texts in a row; text i has values[offsets[i]:offsets[i + 1]]."""

    values: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None


def byte_tokens(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    """One token for each byte."""
    return Tokens(_BYTE[data], offsets)


def word_tokens(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Tokens:
    """One token for each word; with ``lower``, A-Z count as a-z."""
    solid = ~_SPACE[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = solid
    before[offsets] = False  # a text ends any word
    first = np.flatnonzero(solid & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = solid
    after[offsets] = False
    last = np.flatnonzero(solid & ~after[1:]) + 1
    prefix = running(_BYTE[_LOWER[data] if lower else data])
    return Tokens(span_hash(prefix, first, last), np.searchsorted(first, offsets), first, last)


def ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers first[i], first[i] + 1, ... of ``count[i]`` each, one range after the other."""
    total = int(count.sum())
    return np.arange(total) + np.repeat(first - (np.cumsum(count) - count), count)


class Anchors(NamedTuple):
    """Runs of consecutive windows that share the same anchor.

    Windows ``first`` to ``last`` of text ``text`` all contain the anchor, which
    begins at ``at`` and has the hash ``hash``. Positions count from the text's
    first token.
    """

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    at: np.ndarray
    hash: np.ndarray


def anchors(tokens: Tokens, window: int, gram: int) -> Anchors:
    """Pick in every window of ``window`` tokens the ``gram`` tokens with the least hash.

    The choice depends on the window's content alone (the last of equal ones
    counts), so equal windows in any two texts have equal anchors at the same place.
    """
    count = np.maximum(0, np.diff(tokens.offsets) - window + 1)
    if not count.sum():
        none = np.zeros(0, np.int64)
        return Anchors(none, none, none, none, np.zeros(0, np.uint64))
    grams = window_hash(tokens.values, gram)
    least = (grams & ~_POSITION) | (_POSITION - (np.arange(len(grams), dtype=np.uint64) & _POSITION))
    wide, width = 1, window - gram + 1
    while wide < width:
        step = min(wide, width - wide)
        least = np.minimum(least[:-step], least[step:])
        wide += step
    start = ranges(tokens.offsets[:-1], count)
    at = (_POSITION - (least[start] & _POSITION)).astype(np.int64)
    new = np.ones(len(at), bool)
    new[1:] = at[1:] != at[:-1]
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(at)) - 1
    text = np.searchsorted(tokens.offsets, start[begin], "right") - 1
    base = tokens.offsets[text]
    return Anchors(text, start[begin] - base, start[end] - base, at[begin] - base, grams[at[begin]])
