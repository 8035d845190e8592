"""Words and word shingles of whole blocks of texts, hashed with numpy.

A block is the UTF-8 bytes of many texts laid end to end, as Arrow stores
a string column, with the offsets where the texts start.  Nothing here loops
over characters or words in Python, so a task hashes tens of megabytes of text a
second.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WHITE = b" \t\n\x0b\x0c\r"

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_PIECE = 1 << 20


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit value for each lower-cased byte, and whether the byte belongs to a word."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    inside = np.ones(256, bool)
    inside[list(WHITE)] = False
    return values, inside


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that close inputs give unrelated outputs."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the base and of its inverse modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    with np.errstate(over="ignore"):
        up = np.full(n + 1, _BASE, np.uint64)
        down = np.full(n + 1, inverse, np.uint64)
        up[0] = down[0] = 1
        return np.multiply.accumulate(up), np.multiply.accumulate(down)


_VALUES, _INSIDE = _tables()
_UP = _DOWN = np.ones(1, np.uint64)


def text_block(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string column; null texts count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(raw: np.ndarray, offsets: np.ndarray, inside: np.ndarray = _INSIDE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z lower-cased) in order, and the number of words in each text.

    ``inside`` says for every byte value whether it belongs to a word.
    Texts are taken in groups of about a megabyte, so memory stays flat.
    """
    global _UP, _DOWN
    n_texts = len(offsets) - 1
    hashes, counts = [], np.zeros(n_texts, np.int64)
    first = 0
    while first < n_texts:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _PIECE, "right")) - 1)
        start, end = int(offsets[first]), int(offsets[last])
        size = end - start
        if len(_UP) <= size:
            _UP, _DOWN = _powers(max(size, _PIECE))
        part = raw[start:end]
        word = inside[part]
        cut = np.zeros(size + 1, bool)
        cut[offsets[first : last + 1] - start] = True
        before = np.concatenate(([False], word[:-1])) if size else word
        after = np.concatenate((word[1:], [False])) if size else word
        begins = np.flatnonzero(word & (~before | cut[:size]))
        ends = np.flatnonzero(word & (~after | cut[1:])) + 1
        with np.errstate(over="ignore"):
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(_VALUES[part] * _UP[:size], out=sums[1:])
            hashes.append(mix((sums[ends] - sums[begins]) * _DOWN[begins] + (ends - begins).astype(np.uint64)))
        counts[first:last] = np.diff(np.searchsorted(begins, offsets[first : last + 1] - start))
        first = last
    return (np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)), counts


def shingle_sets(hashes: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``width`` words of each text, sorted within the text, and the size of each set.

    A text of fewer words has its whole sequence as the one shingle; a text without words has none.
    """
    starts = np.concatenate(([0], np.cumsum(counts)))
    n = len(hashes)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(counts), np.int64)
    with np.errstate(over="ignore"):
        rolled = np.zeros(n, np.uint64)
        for j in range(width):
            factor = np.uint64(pow(_BASE, j + 1, 1 << 64))
            rolled[: n - j] += hashes[j:] * factor if j < n else 0
        rolled = mix(rolled)
        out = np.empty(n, np.uint64)
        sizes = np.zeros(len(counts), np.int64)
        at = 0
        for i, c in enumerate(counts.tolist()):
            s = int(starts[i])
            if c >= width:
                one = rolled[s : s + c - width + 1].copy()
                one.sort()
                if len(one) > 1:
                    one = one[np.concatenate(([True], one[1:] != one[:-1]))]
            elif c:
                whole = np.uint64(c)
                for j in range(c):
                    whole = whole * np.uint64(_BASE) + hashes[s + j]
                one = mix(np.array([whole], np.uint64))
            else:
                continue
            out[at : at + len(one)] = one
            sizes[i] = len(one)
            at += len(one)
    return out[:at], sizes
