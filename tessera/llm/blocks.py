"""Corpus-wide counts for blocks of documents, exchanged as packed arrays.

Documents are dealt into blocks of a few megabytes. A block sends each distinct 64-bit key
it holds (a word, an n-gram, a window of words) once, with a value; all blocks' values of a
key are then reduced, and a block gets back only the keys whose corpus-wide value differs
from its own. A key that a third of all documents share is one entry per block, so no key
makes a task large. Keys travel as binary arrays split by key range: never more rows than
keys, and far fewer while the corpus is small. A task takes many blocks or key ranges, one after
another, so the number of tasks is the session's setting.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import text_bytes

BLOCK_BYTES = 6 << 20
REPLY = "block int, part int, keys binary, values binary"


def count_blocks(docs: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES) -> int:
    """Number of blocks so that one holds about ``block_bytes`` of text."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return 2 + math.ceil(total / block_bytes)


def in_blocks(docs: DataFrame, blocks: int, key: str = "doc_id") -> DataFrame:
    """``docs`` with a column ``block``, the rows of a block in one partition."""
    return docs.withColumn("block", F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")).repartition("block")


def distinct(keys: np.ndarray, values: np.ndarray, reduce: np.ufunc) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct ``keys`` with their reduced ``values``."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys)
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], reduce.reduceat(values, first, axis=0)


def packed(values: np.ndarray, cut: np.ndarray) -> pa.Array:
    """A binary column whose row r holds the bytes of ``values[cut[r]:cut[r + 1]]``."""
    width = values.itemsize * math.prod(values.shape[1:])
    offsets = (cut * width).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cut) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def send(block: int, parts: int, keys: np.ndarray, values: np.ndarray) -> pa.Table:
    """Rows for ``settle``: sorted distinct keys of one block, split over ``parts`` key ranges."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else np.zeros(0, np.int64)
    cut = np.r_[first, len(keys)]
    return pa.table({
        "block": pa.array(np.full(len(first), block, np.int32)), "part": pa.array(part[first].astype(np.int32)),
        "keys": packed(keys, cut), "values": packed(values, cut),
    })


def unpack(column: pa.ChunkedArray, dtype: np.dtype, width: int = 1) -> np.ndarray:
    flat = text_bytes(column)[0].view(dtype)
    return flat.reshape(-1, width) if width > 1 else flat


def settle(sent: DataFrame, reduce: np.ufunc, dtype: type, width: int = 1) -> DataFrame:
    """Reduce the values of each key over all blocks; return to each block the keys whose
    value changed by it."""

    def solve(table: pa.Table) -> pa.Table:
        data, at = text_bytes(table["keys"])
        keys, values = data.view(np.uint64), unpack(table["values"], dtype, width)
        order = np.argsort(keys)
        low = keys[order]
        first = np.flatnonzero(np.r_[True, low[1:] != low[:-1]])
        settled = np.empty_like(values)
        settled[order] = np.repeat(reduce.reduceat(values[order], first, axis=0), np.diff(np.r_[first, len(low)]), axis=0)
        news = settled != values if width == 1 else (settled != values).any(axis=1)
        cut = np.r_[0, np.cumsum(news)][at // 8]
        return pa.table({"block": table["block"], "part": table["part"], "keys": packed(keys[news], cut),
                         "values": packed(settled[news], cut)})

    return sent.groupBy("part").applyInArrow(solve, REPLY)


def add_up(sent: DataFrame) -> DataFrame:
    """Add the counts of each key over all blocks. A block gets back one row for each row it sent:
    ``keys`` is that row's first key, ``values`` what the other blocks add to the count of each of
    its keys. Most keys are those of one block, so these rows are mostly zeros and compress well."""

    def solve(table: pa.Table) -> pa.Table:
        data, at = text_bytes(table["keys"])
        keys, counts, at = data.view(np.uint64), unpack(table["values"], np.int64), at // 8
        order = np.argsort(keys)
        first = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]])
        others = np.empty_like(counts)
        others[order] = np.repeat(np.add.reduceat(counts[order], first), np.diff(np.r_[first, len(keys)]))
        return pa.table({"block": table["block"], "part": table["part"], "keys": packed(keys[at[:-1]], np.arange(len(at))),
                         "values": packed(others - counts, at)})

    return sent.groupBy("part").applyInArrow(solve, REPLY)


def add_others(keys: np.ndarray, counts: np.ndarray, replies: pa.Table) -> None:
    """Add to a block's ``counts`` what ``add_up`` returned for its sorted distinct ``keys``.
    Replies that begin with another key belong to other keys of the block."""
    if not len(keys) or not replies.num_rows:
        return
    begins = unpack(replies["keys"], np.uint64)
    start = np.minimum(np.searchsorted(keys, begins), len(keys) - 1)
    others, at = text_bytes(replies["values"])
    others, at = others.view(np.int64), at // 8
    for row in np.flatnonzero(keys[start] == begins).tolist():
        counts[start[row]:start[row] + at[row + 1] - at[row]] += others[at[row]:at[row + 1]]


def apply_news(keys: np.ndarray, values: np.ndarray, replies: pa.Table, dtype: type, width: int = 1) -> np.ndarray:
    """A block's own ``values``, replaced where the corpus-wide ones differ."""
    values = values.copy()
    values[np.searchsorted(keys, unpack(replies["keys"], np.uint64))] = unpack(replies["values"], dtype, width)
    return values


def block_of(table: pa.Table) -> int:
    return table["block"][0].as_py()


def over_batches(function: Callable[[pa.RecordBatch], pa.Table]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow``: apply ``function`` to slices of about a block's size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(1, batch.num_rows * BLOCK_BYTES // max(batch.nbytes, 1))
            for at in range(0, batch.num_rows, rows):
                yield from function(batch.slice(at, rows)).to_batches()

    return run
