"""A quality classifier with learned vectors for words and parts of words.

Features are the words of a text as they stand, pairs of neighbours and the character n-grams
of each word with its edges. Each has a learned vector in a hashed table. The mean of a text's
vectors goes through one linear layer and a softmax. Stochastic gradient descent learns both.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.blocks import over_batches
from tessera.llm.words import Words, eight_bytes, mix, split_words
from tessera.session import table_path

FEATURES = 1 << 17  # rows of the table; the last one stands for the end of a text
SIZE = 8  # numbers in a vector
NGRAMS = (3, 4)  # bytes, edges included
SAMPLE = 6000  # labelled documents that the model learns from, at most (about: chosen by a hash)
PASSES = 5
RATE = 0.5
GOOD = 0.5

_END = FEATURES - 1


class Features(NamedTuple):
    """Feature numbers of the distinct words, the words of each row and the pairs of each row."""

    of_word: np.ndarray  # features of all distinct words behind one another
    first: np.ndarray  # where each distinct word's features begin, and the end
    word: np.ndarray  # the distinct word at each place of the texts
    pair: np.ndarray  # the feature of each pair of neighbours
    pair_row: np.ndarray
    row_first: np.ndarray  # where each row's words begin, and the end


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(_END)).astype(np.int64)


def _with_edges(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the chosen words, each between ``<`` and ``>``, and where each begins."""
    length = words.end[chosen] - words.start[chosen] + 2
    at = np.r_[0, np.cumsum(length)]
    source = np.arange(at[-1]) + np.repeat(words.start[chosen] - 1 - at[:-1], length)
    data = words.data[np.clip(source, 0, max(len(words.data) - 1, 0))] if len(chosen) else np.zeros(0, np.uint8)
    data[at[:-1]], data[at[1:] - 1] = ord("<"), ord(">")
    return data, at


def find_features(texts: pa.Array | pa.ChunkedArray) -> Features:
    words = split_words(texts)
    known, chosen, word = np.unique(words.hashes, return_index=True, return_inverse=True)
    data, at = _with_edges(words, chosen)
    owner = np.repeat(np.arange(len(known)), np.diff(at))
    eights = eight_bytes(data)
    slots, owners = [_slots(mix(known))], [np.arange(len(known))]
    for n in NGRAMS:
        begin = np.flatnonzero(np.arange(len(data)) + n <= at[owner + 1])
        slots.append(_slots(mix((eights[begin] & np.uint64((1 << 8 * n) - 1)) + np.uint64(n << 56))))
        owners.append(owner[begin])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    # A pair is known by the difference of its words, so all words that follow themselves share a feature.
    row = words.row
    beside = np.flatnonzero(row[1:] == row[:-1])
    pair = _slots(mix(words.hashes[beside + 1] - words.hashes[beside]))
    return Features(np.concatenate(slots)[order], np.searchsorted(owner[order], np.arange(len(known) + 1)), word, pair, row[beside], words.first)


def _counts(texts: pa.Array | pa.ChunkedArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text its distinct features and their shares of all its features."""
    found, out = find_features(texts), []
    pair_first = np.searchsorted(found.pair_row, np.arange(len(texts) + 1))
    size = np.diff(found.first)
    for row in range(len(texts)):
        word, times = np.unique(found.word[found.row_first[row]:found.row_first[row + 1]], return_counts=True)
        of_words = [found.of_word[found.first[w]:found.first[w + 1]] for w in word]
        pairs = found.pair[pair_first[row]:pair_first[row + 1]]
        slots = np.concatenate([*of_words, pairs, [_END]]).astype(np.int64)
        weight = np.r_[np.repeat(times, size[word]), np.ones(len(pairs) + 1)]
        used, place = np.unique(slots, return_inverse=True)
        out.append((used.astype(np.int32), (np.bincount(place, weight) / weight.sum()).astype(np.float32)))
    return out


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Learn from all rows of the partition; returns each feature's share in the log odds."""
    rows: list[tuple[int, int, np.ndarray, np.ndarray]] = []
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            part = batch.slice(at, 200)
            rows += [(doc_id, label, *found) for doc_id, label, found in
                     zip(part["doc_id"].to_pylist(), part["label"].to_pylist(), _counts(part["text"]), strict=True)]
    rows.sort(key=lambda row: row[:2])
    rng = np.random.default_rng(13)
    vectors = rng.uniform(-1 / SIZE, 1 / SIZE, (FEATURES, SIZE))
    output = np.zeros((2, SIZE))
    steps, step = PASSES * len(rows), 0
    for _ in range(PASSES):
        for i in rng.permutation(len(rows)):
            _, label, used, share = rows[i]
            rate = RATE * (1 - step / steps)
            mean = share @ vectors[used]
            odds = np.exp(output @ mean - (output @ mean).max())
            error = odds / odds.sum() - np.eye(2)[label]
            back = error @ output
            output -= rate * np.outer(error, mean)
            # Each vector has a small share in the mean; without the root, long texts would hardly move any.
            vectors[used] -= (rate * len(used) ** 0.5) * share[:, None] * back
            step += 1
    # Between two classes the softmax depends only on the difference of the outputs, and that is
    # linear in the mean: one number a feature says the same as its vector.
    yield pa.record_batch({"feature": pa.array(np.arange(FEATURES)), "odds": pa.array(vectors @ (output[1] - output[0]))})


def train(docs: DataFrame, labels: DataFrame, learn_from: Column) -> np.ndarray:
    """The log odds of good quality that each feature stands for, learnt from the rows of
    ``labels (doc_id, quality)`` where ``learn_from`` holds. Of more than SAMPLE such rows, a part
    of about that size is chosen by a hash of ``doc_id``. Rows without ``doc_id`` or with another
    label than 0 and 1 don't count. Without any, every text scores one half."""
    known = labels.where(learn_from).where("doc_id is not null and quality in (0, 1)").select(
        F.col("doc_id").alias("label_id"), F.col("quality").cast("int").alias("label")).distinct()
    share = SAMPLE / max(known.count(), SAMPLE)
    sample = known.where(F.pmod(F.xxhash64("label_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # At most about SAMPLE rows of two numbers, hence the broadcast.
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(sample), F.col("doc_id") == F.col("label_id")).drop("label_id")
    learnt = rows.repartition(1).mapInArrow(_learn, "feature long, odds double").toArrow()  # at most FEATURES rows
    odds = np.zeros(FEATURES)
    odds[learnt["feature"].to_numpy()] = learnt["odds"].to_numpy()
    return odds


def _score(batch: pa.RecordBatch, odds: np.ndarray) -> pa.Table:
    found = find_features(batch["text"])
    size = np.diff(found.first)
    of_word = np.diff(np.r_[0, np.cumsum(odds[found.of_word])][found.first])
    sums = np.diff(np.r_[0, np.cumsum(of_word[found.word])][found.row_first]) + np.bincount(found.pair_row, odds[found.pair], batch.num_rows)
    count = np.diff(np.r_[0, np.cumsum(size[found.word])][found.row_first]) + np.bincount(found.pair_row, minlength=batch.num_rows)
    score = 1 / (1 + np.exp(-np.clip((sums + odds[_END]) / (count + 1), -30, 30)))
    return pa.Table.from_batches([batch]).append_column("score", pa.array(score))


def score_quality(docs: DataFrame, odds: np.ndarray) -> DataFrame:
    """``docs`` with all its columns and ``score``, the probability that a text is of good quality.
    Missing and empty texts get that of a text without words. A column named ``score`` is replaced."""
    docs = docs.drop("score")
    return docs.mapInArrow(over_batches(partial(_score, odds=odds)), docs.withColumn("score", F.lit(0.0)).schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents by a model that learns from two thirds of the ids."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    third = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    odds = train(docs, spark.read.parquet(table_path(data_dir, "labels")), third != 1)
    return score_quality(docs, odds).select(
        "doc_id", (third == 1).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
