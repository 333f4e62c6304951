"""A toxicity classifier: logistic regression over hashed words, learnt by FTRL-proximal.

Features are the words of a text, pairs of neighbours and pairs with one word between them,
each present or not. Every weight has its own learning rate, and the L1 term leaves most
weights at zero, so the model is small enough to go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.blocks import over_batches
from tessera.llm.words import mix, split_words
from tessera.session import table_path

FEATURES = 1 << 20
SAMPLE = 8000  # labelled documents that the model learns from, at most (about: chosen by a hash)
PASSES = 5
RATE, SMOOTH, L1, L2 = 2.0, 1.0, 5.0, 0.0
REJECT = 0.3


def _features(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts behind one another, and where each text begins."""
    words = split_words(texts, lower=True, letters=True)
    row, hashes = words.row, words.hashes
    parts, rows = [hashes], [row]
    for gap in (1, 2):
        same = row[gap:] == row[:-gap]
        parts.append(mix(hashes[:-gap] * np.uint64(2 * gap + 1) + hashes[gap:])[same])
        rows.append(row[gap:][same])
    both = np.unique(np.concatenate(rows) * FEATURES + (np.concatenate(parts) % np.uint64(FEATURES)).astype(np.int64))
    return both % FEATURES, np.searchsorted(both, np.arange(len(words.first)) * FEATURES)


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """FTRL-proximal over all rows of the partition, in the order of their ids."""
    texts: list[np.ndarray] = []
    labels: list[int] = []
    ids: list[int] = []
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            part = batch.slice(at, 200)
            features, first = _features(part["text"])
            texts += np.split(features.astype(np.int32), first[1:-1])
            labels += part["label"].to_pylist()
            ids += part["doc_id"].to_pylist()
    z, n = np.zeros(FEATURES), np.zeros(FEATURES)
    order = sorted(range(len(ids)), key=lambda i: (hash((ids[i], 1)), labels[i]))
    bias = _Bias()
    for _ in range(PASSES):
        for i in order:
            at = texts[i]
            weight = _weights(z[at], n[at])
            error = 1 / (1 + np.exp(-np.clip(weight.sum() + bias.weight, -30, 30))) - labels[i]
            z[at] += error - (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / RATE * weight
            n[at] += error * error
            bias.learn(error)
    weight = _weights(z, n)
    used = np.flatnonzero(weight)
    yield pa.record_batch({"feature": pa.array(np.r_[-1, used]), "weight": pa.array(np.r_[bias.weight, weight[used]])})


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.where(np.abs(z) <= L1, 0, (np.sign(z) * L1 - z) / ((SMOOTH + np.sqrt(n)) / RATE + L2))


class _Bias:
    """The constant term, without L1."""

    def __init__(self) -> None:
        self.weight, self.squares = 0.0, 0.0

    def learn(self, error: float) -> None:
        self.squares += error * error
        self.weight -= RATE * error / (SMOOTH + self.squares**0.5)


def train(docs: DataFrame, labels: DataFrame, learn_from: Column) -> np.ndarray:
    """Weights of all features and, last, the constant term, from the rows of ``labels
    (doc_id, toxic)`` where ``learn_from`` holds. Of more than SAMPLE such rows, a part of about
    that size is chosen by a hash of ``doc_id``. Without any, every text scores one half."""
    known = labels.where(learn_from).where("doc_id is not null and toxic in (0, 1)").select(
        F.col("doc_id").alias("label_id"), F.col("toxic").cast("int").alias("label")).distinct()
    share = SAMPLE / max(known.count(), SAMPLE)
    sample = known.where(F.pmod(F.xxhash64("label_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # At most about SAMPLE rows of two numbers, hence the broadcast.
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(sample), F.col("doc_id") == F.col("label_id")).drop("label_id")
    weights = np.zeros(FEATURES + 1)
    for feature, weight in rows.repartition(1).mapInArrow(_learn, "feature long, weight double").collect():  # at most FEATURES rows
        weights[feature] = weight
    return weights


def _score(batch: pa.RecordBatch, features: np.ndarray, weights: np.ndarray) -> pa.Table:
    found, first = _features(batch["text"])
    at = np.minimum(np.searchsorted(features, found), len(features) - 1)
    sums = np.r_[0, np.cumsum(np.where(features[at] == found, weights[at], 0))]
    score = 1 / (1 + np.exp(-np.clip(np.diff(sums[first]) + weights[-1], -30, 30)))
    return pa.Table.from_batches([batch]).append_column("score", pa.array(score))


def score_toxicity(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with all its columns and ``score``, the probability that a text is toxic. Missing
    and empty texts get that of a text without words. A column named ``score`` is replaced."""
    docs = docs.drop("score")
    used = np.r_[np.flatnonzero(weights[:-1]), FEATURES]
    run = over_batches(partial(_score, features=used, weights=weights[used]))
    return docs.mapInArrow(run, docs.withColumn("score", F.lit(0.0)).schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents by a model that learns from three quarters of the ids."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    quarter = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    weights = train(docs, spark.read.parquet(table_path(data_dir, "labels")), quarter != 2)
    return score_toxicity(docs, weights).select(
        "doc_id", (quarter == 2).alias("held_out"), "score", (F.col("score") >= REJECT).cast("int").alias("predicted"))
