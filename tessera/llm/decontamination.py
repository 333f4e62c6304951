"""Find passages of benchmark items in documents, with a few characters changed.

Q-gram lemma: an item of m bytes that occurs with at most k edits still shares m + 1 - (k + 1) q
of its q-grams with the text, all on neighbouring diagonals (text position less item
position). Shared 8-grams are counted in overlapping bands of diagonals; only bands that
reach the bound are aligned. Short items would match ordinary text by chance that way, so
they are looked up as they are, between word boundaries.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.blocks import over_batches
from tessera.llm.words import eight_bytes, hash_spans, plain_bytes
from tessera.session import table_path

Q = 8
BYTES_PER_EDIT = 16
SHORTEST = 32  # items with fewer bytes have to occur unchanged, as whole words
OUTSIDE = 255  # stands around a text; no UTF-8 text holds this byte
CHUNK_BYTES = 1 << 20  # text of the items that are searched for at a time
MATCHES = "doc_id long, item_id long, edits long, passage_end long"

_IN_WORD = np.array([code > 127 or chr(code).isalnum() for code in range(256)])


class _Items(NamedTuple):
    ids: np.ndarray
    data: np.ndarray
    first: np.ndarray
    grams: np.ndarray  # sorted, each with the item and the position it stands at
    gram_item: np.ndarray
    gram_at: np.ndarray
    seen: np.ndarray  # a bit for each hash of a gram

    @property
    def edits(self) -> np.ndarray:
        return np.diff(self.first) // BYTES_PER_EDIT


class _ShortItems(NamedTuple):
    ids: np.ndarray
    hashes: np.ndarray  # sorted
    lengths: np.ndarray  # those that occur
    seen: np.ndarray  # a bit for each hash of an item's first bytes


def _spread(grams: np.ndarray) -> np.ndarray:
    return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)).astype(np.int64)


def _index(ids: list[int], texts: list[str]) -> _Items:
    data, first = plain_bytes(pa.array(texts, pa.string()))
    item = np.repeat(np.arange(len(ids)), np.diff(first))
    whole = np.flatnonzero(np.arange(len(data)) + Q <= first[item + 1])
    grams = eight_bytes(data)[whole]
    order = np.argsort(grams)
    seen = np.zeros(1 << 22, bool)
    seen[_spread(grams)] = True
    return _Items(np.array(ids), data, first, grams[order], item[whole][order], (whole - first[item[whole]])[order], seen)


def _heads(eights: np.ndarray, length: int) -> np.ndarray:
    """The first bytes of texts of ``length`` bytes, up to eight, from what stands at their beginning."""
    return _spread(eights & np.uint64((1 << 8 * min(length, 8)) - 1))


def _index_short(ids: list[int], texts: list[str]) -> _ShortItems:
    data, first = plain_bytes(pa.array(texts, pa.string()))
    hashes, eights, lengths = hash_spans(data, first[:-1], first[1:]), eight_bytes(data)[first[:-1]], np.diff(first)
    seen = np.zeros(1 << 22, bool)
    for length in np.unique(lengths):
        seen[_heads(eights[lengths == length], int(length))] = True
    order = np.argsort(hashes)
    return _ShortItems(np.array(ids)[order], hashes[order], np.unique(lengths), seen)


def _align(item: np.ndarray, text: np.ndarray, width: int) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a part of ``text``, over ``width`` diagonals, and
    where that part ends. The part may begin on any of the diagonals."""
    step = np.arange(width)
    cost = np.zeros(width, np.int64)
    for i, byte in enumerate(item):
        best = cost + (text[i:i + width] != byte)
        best[:-1] = np.minimum(best[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(best - step) + step
    at = int(cost.argmin())
    return int(cost[at]), len(item) + at


def _search(batch: pa.RecordBatch, items: _Items) -> pa.Table:
    data, first = plain_bytes(batch["text"])
    grams = eight_bytes(data)[:-1]
    at = np.flatnonzero(items.seen[_spread(grams)])
    low, high = np.searchsorted(items.grams, grams[at]), np.searchsorted(items.grams, grams[at], "right")
    at, low, times = at[high > low], low[high > low], (high - low)[high > low]
    entry = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
    at = np.repeat(at, times)
    edits, length = items.edits, np.diff(items.first)
    band = int(edits.max()) + 1
    item, diagonal = items.gram_item[entry], at - items.gram_at[entry] + len(items.data)
    # A band takes in two strides, so each run of ``band`` diagonals lies within one.
    key = item * (1 << 40) + diagonal // band
    key, shared = np.unique(np.r_[key, key - 1], return_counts=True)
    item = key >> 40
    likely = shared >= length[item] + 1 - (edits[item] + 1) * Q
    found: dict[tuple[int, int], tuple[int, int]] = {}
    for item, start in zip(item[likely].tolist(), ((key & (1 << 40) - 1) * band - len(items.data))[likely].tolist(), strict=True):
        pattern = items.data[items.first[item]:items.first[item + 1]]
        stop = start + len(pattern) + 2 * band
        # Grams of neighbouring texts may count together, so each text in reach is compared alone.
        for doc in range(max(int(np.searchsorted(first, start, "right")) - 1, 0), min(int(np.searchsorted(first, stop)), len(first) - 1)):
            begin, end = max(start, int(first[doc])), min(stop, int(first[doc + 1]))
            if begin >= end:
                continue
            text = np.full(stop - start, OUTSIDE, np.uint8)
            text[begin - start:end - start] = data[begin:end]
            cost, last = _align(pattern, text, 2 * band)
            if cost <= edits[item]:
                match = cost, min(start + last, end)
                found[doc, item] = min(found.get((doc, item), match), match)
    docs = np.array([doc for doc, _ in found], np.int64)
    return pa.table({
        "doc_id": batch["doc_id"].take(pa.array(docs)), "item_id": pa.array(items.ids[[item for _, item in found]].astype(np.int64)),
        "edits": pa.array([cost for cost, _ in found.values()], pa.int64()),
        "passage_end": pa.array([end - first[doc] for (doc, _), (_, end) in found.items()], pa.int64()),
    })


def _search_short(batch: pa.RecordBatch, items: _ShortItems) -> pa.Table:
    data, first = plain_bytes(batch["text"])
    inside = _IN_WORD[data]
    edge = np.r_[True, ~(inside[1:] & inside[:-1]), True][:len(data) + 1]
    edge[first] = True
    start = np.flatnonzero(edge[:-1])
    eights = eight_bytes(data)[start]
    spans = []
    for length in items.lengths.tolist():
        at = start[items.seen[_heads(eights, length)]]
        at = at[at + length <= len(data)]
        at = at[edge[at + length]]
        spans.append(np.column_stack([at, at + length]))
    start, end = np.concatenate(spans).T
    doc = np.searchsorted(first, start, "right") - 1
    whole = end <= first[doc + 1]
    start, end, doc = start[whole], end[whole], doc[whole]
    hashes = hash_spans(data, start, end)
    low = np.searchsorted(items.hashes, hashes)
    times = np.searchsorted(items.hashes, hashes, "right") - low
    # The first place of each item in a document; an item's places are in order.
    there = np.flatnonzero(times)
    there = there[np.sort(np.unique(np.column_stack([doc[there], low[there]]), axis=0, return_index=True)[1])]
    times = times[there]
    item = np.repeat(low[there] - np.cumsum(times) + times, times) + np.arange(times.sum())
    there = np.repeat(there, times)
    return pa.table({
        "doc_id": batch["doc_id"].take(pa.array(doc[there])), "item_id": pa.array(items.ids[item].astype(np.int64)),
        "edits": pa.array(np.zeros(len(there), np.int64)), "passage_end": pa.array(end[there] - first[doc[there]]),
    })


def find_benchmark_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Each document that holds a whole item (``item_id, text``), with at most one byte in 16
    changed, added or left out.

    Returns ``doc_id, item_id, edits, passage_end``: the best occurrence (of equally good ones that
    which ends first) and where it ends in the document's UTF-8 bytes. For both sides A-Z are lower-cased and a run of white space is
    one blank, with none around an item. Items of under 32 bytes have to occur unchanged and
    may not begin or end inside a word (of letters and digits); as these can be everyday
    phrases, it is for the caller to say which matches count against a document. Items without
    text or id are not searched for; documents without text or ``doc_id`` match nothing;
    repeated rows match each time. The items are taken in chunks of bounded size, each held
    against all documents.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.trim(F.regexp_replace("text", r"\s+", " ")).alias("text"))
    items = items.where("item_id is not null and text <> ''")
    chunks = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / CHUNK_BYTES)
    found = docs.sparkSession.createDataFrame([], MATCHES)
    for chunk in range(chunks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(chunks)) == chunk).collect()  # about CHUNK_BYTES
        short = [r for r in rows if len(r.text.encode()) < SHORTEST]
        long = [r for r in rows if len(r.text.encode()) >= SHORTEST]
        for some, index, search in ((long, _index, _search), (short, _index_short, _search_short)):
            if some:
                indexed = index([r.item_id for r in some], [r.text for r in some])
                found = found.union(docs.mapInArrow(over_batches(partial(search, items=indexed)), MATCHES))
    return found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return find_benchmark_passages(spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "benchmark")))
