"""Words of a text column as numpy arrays: hashes, positions and windows of words.

A word is a longest run of bytes other than blank, tab, line feed, vertical tab, form feed
and carriage return. The functions read Arrow's own buffers, so no Python string is made
for a word, and a whole batch of documents is hashed at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_SIGN = np.array([code < 128 and not chr(code).isalnum() for code in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_TAIL = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """``hashes``, ``start`` and ``end`` (byte positions in ``data``) have an entry for each
    word; row r owns the words ``first[r]`` to ``first[r + 1]``."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    data: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers over the whole 64-bit range, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def stable_order(order: np.ndarray, key: np.ndarray) -> np.ndarray:
    """``order``, sorted by ``key``; where keys are equal it stays as it is. The keys are integers and not
    negative: numpy sorts 16 bits of them at a time without comparisons, several times faster."""
    for shift in range(0, int(key.max(initial=0)).bit_length(), 16):
        order = order[np.argsort((key >> key.dtype.type(shift)).astype(np.uint16)[order], kind="stable")]
    return order


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows behind one another, and the position where each row begins
    (with the end as last entry). A missing text has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def _word_edges(data: np.ndarray, at: np.ndarray, parting: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of the bytes that begin a word, and of those that end one."""
    inside = ~parting[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = at[(at > 0) & (at < len(data))]
    begins[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    return begins, ends


def count_words(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Number of words in each row."""
    data, at = text_bytes(column)
    return np.diff(np.searchsorted(np.flatnonzero(_word_edges(data, at, _SPACE)[0]), at))


def split_words(column: pa.Array | pa.ChunkedArray, lower: bool = False, letters: bool = False) -> Words:
    """All words of all rows. ``lower`` maps A-Z to a-z first; with ``letters``, ASCII signs
    part words as white space does."""
    data, at = text_bytes(column)
    if lower:
        data = _LOWER[data]
    begins, ends = _word_edges(data, at, _SIGN if letters else _SPACE)
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(hash_spans(data, start, end), start, end, np.searchsorted(start, at), data)


def plain_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``text_bytes``, with A-Z lower-cased and each run of white space as one blank."""
    data, at = text_bytes(column)
    space = _SPACE[data]
    kept = ~space
    kept[1:] |= ~space[:-1]
    return np.where(space, np.uint8(32), _LOWER[data])[kept], np.r_[0, np.cumsum(kept)][at]


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one integer; zeros follow the end."""
    return np.ndarray(len(data) + 1, np.dtype("<u8"), np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, eight bytes at a time for all spans together."""
    eights = eight_bytes(data)
    length = end - start
    out = length.astype(np.uint64)
    left, at = np.arange(len(start)), 0
    while len(left):
        piece = eights[start[left] + at] & _TAIL[np.minimum(length[left] - at, 8)]
        out[left] = mix((out[left] + _STEP) * np.uint64(3) ^ piece)
        at += 8
        left = left[length[left] > at]
    return out


def window_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``width`` consecutive words of one row, and the index of the
    run's first word."""
    n = len(words.hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.full(n, width, np.uint64)
    for k in range(width):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words.hashes[k:k + n]
    row = words.row
    at = np.flatnonzero(row[:n] == row[width - 1:])
    return mix(out[at]), at
