"""Cut passages out of documents that an earlier document already has.

A window is ``WINDOW`` consecutive words. Any two equal windows share an anchor: positions
modulo 7 that lie in the difference cover {1, 2, 4} meet at some common offset below 7, so
hashing only the 7-word runs that begin at such positions finds every repeat with 3/7 of
the hashes. Where an anchor is shared by two documents, the windows around it are compared
in full length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import blocks
from tessera.llm.words import Words, split_words, window_hashes
from tessera.session import table_path

WINDOW = 13
PERIOD = 7
COVER = (1, 2, 4)
RESULT = "doc_id long, n_words long, n_removed long, kept_text string"


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and word index of each anchor."""
    keys, at = window_hashes(words, window - PERIOD + 1)
    aligned = np.isin((at - words.first[words.row[at]]) % PERIOD, COVER)
    return keys[aligned], at[aligned]


def _anchor_counts(keys: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct anchors with 1 if one document of the block has it, 2 if more have."""
    low, least = blocks.distinct(keys, doc, np.minimum)
    _, most = blocks.distinct(keys, doc, np.maximum)
    return low, 1 + (least != most).astype(np.uint32)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove each word that lies in a window which a document with a smaller ``doc_id`` also
    has. Windows are judged on the input texts, not on what is left of them.

    Returns ``doc_id, n_words, n_removed, kept_text`` per row of ``docs``; kept words are
    joined by one blank. Rows without ``doc_id`` are left out. A missing, empty or short text
    has no window and keeps its words; rows that repeat a ``doc_id`` don't cut one another.
    ``window`` must be at least 7. Other columns of ``docs`` are ignored.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    n = blocks.count_blocks(docs)
    dealt = blocks.in_blocks(docs, n)

    def find_anchors(table: pa.Table) -> pa.Table:
        words = split_words(table["text"])
        keys, at = _anchors(words, window)
        return blocks.send(blocks.block_of(table), n, *_anchor_counts(keys, table["doc_id"].to_numpy()[words.row[at]]))

    def extend_anchors(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows:
            return blocks.send(0, n, np.zeros(0, np.uint64), np.zeros(0, np.int64))
        words, doc = split_words(table["text"]), table["doc_id"].to_numpy()
        keys, at = _anchors(words, window)
        own, counts = _anchor_counts(keys, doc[words.row[at]])
        shared = blocks.apply_news(own, counts, replies, np.uint32) > 1
        hit = np.zeros(len(words.hashes) + 1, np.int64)
        hit[at[shared[np.searchsorted(own, keys)]] + 1] = 1
        hit = np.cumsum(hit)
        keys, at = window_hashes(words, window)
        near = hit[at + PERIOD] > hit[at]
        return blocks.send(blocks.block_of(table), n, *blocks.distinct(keys[near], doc[words.row[at[near]]], np.minimum))

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        words, doc = split_words(table["text"]), table["doc_id"].to_numpy()
        keys, at = window_hashes(words, window)
        owner = doc[words.row[at]]
        own, least = blocks.distinct(keys, owner, np.minimum)
        least = blocks.apply_news(own, least, replies, np.int64)
        late = at[least[np.searchsorted(own, keys)] < owner]
        edge = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(edge, late, 1)
        np.add.at(edge, late + window, -1)
        gone = np.cumsum(edge)[:-1] > 0
        data, texts = words.data.tobytes(), []
        for a, b in zip(words.first, words.first[1:]):
            kept = a + np.flatnonzero(~gone[a:b])
            texts.append(b" ".join([data[s:e] for s, e in zip(words.start[kept].tolist(), words.end[kept].tolist())]))
        removed = np.diff(np.r_[0, np.cumsum(gone)][words.first])
        return pa.table({"doc_id": pa.array(doc), "n_words": pa.array(np.diff(words.first)), "n_removed": pa.array(removed),
                         "kept_text": pa.array(texts, pa.binary()).cast(pa.string())})

    anchors = blocks.settle(dealt.groupBy("block").applyInArrow(find_anchors, blocks.REPLY), np.add, np.uint32)
    windows = dealt.groupBy("block").cogroup(anchors.groupBy("block")).applyInArrow(extend_anchors, blocks.REPLY)
    earlier = blocks.settle(windows, np.minimum, np.int64)
    return dealt.groupBy("block").cogroup(earlier.groupBy("block")).applyInArrow(cut, RESULT)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of words removed as repeats and the SHA-256 of the rest."""
    kept = remove_repeated_passages(spark.read.parquet(table_path(data_dir, "documents")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
