"""Score documents with a smoothed n-gram model held as a weighted backoff automaton.

The corpus-wide n-gram counts are never gathered in one place: each block of documents gets
the counts of the n-grams that occur in it, builds the part of the automaton it can reach, and
takes its documents through it from left to right, all of them one word further at a time. Contexts are states. An arc carries the
log-probability of a word after its context; a failure arc leads to the next shorter context
and carries the weight left for words not seen after the longer one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import blocks
from tessera.llm.words import mix, split_words
from tessera.session import table_path

ORDER = 2
LEFT, FALL = 0.9, 0.1  # a context seen c times leaves 0.9 / c^0.1 to the next shorter one
ADDED = 0.1  # count added to each word of the base distribution, and to the unknown word
END = np.uint64(0x2545F4914F6CDD1D)
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens (lower-cased words, then one end per text), and where texts begin."""
    words = split_words(texts, lower=True)
    rows = len(words.first) - 1
    first = words.first + np.arange(rows + 1)
    tokens = np.full(first[-1], END)
    tokens[np.arange(len(words.hashes)) + words.row] = words.hashes
    return tokens, first


def _grams(tokens: np.ndarray, first: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Key and position of the last token of each n-gram of ``order`` tokens of one text."""
    at = np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first))
    at = np.flatnonzero(at >= order - 1)
    keys = np.full(len(at), order, np.uint64)
    for k in range(order - 1, -1, -1):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + tokens[at - k])
    return keys, at


class _Level:
    """The distinct n-grams of one length in a block and their training counts."""

    def __init__(self, table: pa.Table, tokens: np.ndarray, first: np.ndarray, order: int):
        grams, self.at = _grams(tokens, first, order)
        learnt = np.repeat(~table["held_out"].to_numpy(), np.diff(first))[self.at]
        self.keys, self.counts = blocks.distinct(grams, learnt.astype(np.int64), np.add)
        self.index = np.full(len(tokens), -1)
        self.index[self.at] = np.searchsorted(self.keys, grams)


def _failure_weight(count: np.ndarray) -> np.ndarray:
    """What a context leaves to the next shorter one; less, the more often it was seen."""
    return LEFT * np.maximum(count, 1.0) ** -FALL


class Automaton:
    """The model for the n-grams of a block. State 0 is the empty context and has an arc for
    every word; the other states are the contexts seen in training."""

    def __init__(self, levels: list[_Level], train_tokens: float, vocabulary: float):
        self.words = len(levels[0].keys)
        arcs, weights, targets = [], [], []
        left, back = [np.ones(1)], [np.zeros(1, np.int64)]
        states = 1
        for k, level in enumerate(levels, 1):
            at = np.zeros(len(level.keys), np.int64)
            at[level.index[level.at]] = level.at  # one place of each n-gram
            if k == 1:
                chance = (level.counts + ADDED) / (train_tokens + ADDED * (vocabulary + 1))
                source, target, known = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64), np.ones(len(at), bool)
            else:
                below = levels[k - 2]
                context, suffix = below.index[at - 1], below.index[at]
                seen, weight = below.counts[context], _failure_weight(below.counts[context])
                chance = np.where(seen > 0, (1 - weight) * level.counts / np.maximum(seen, 1) + weight * chance[suffix], chance[suffix])
                source, target, known = state[context], state[suffix], level.counts > 0
            state = target.copy()
            if k < len(levels):
                new = level.counts > 0
                state[new] = states + np.arange(new.sum())
                states += int(new.sum())
                left.append(_failure_weight(level.counts[new]))
                back.append(target[new])
            arcs.append((source * self.words + levels[0].index[at])[known])
            weights.append(np.log10(chance[known]))
            targets.append(state[known])
        order = np.argsort(np.concatenate(arcs))
        self.arcs, self.weights, self.targets = (np.concatenate(x)[order] for x in (arcs, weights, targets))
        self.left, self.back = np.log10(np.concatenate(left)), np.concatenate(back)

    def walk(self, text: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log-probability of each text: one pass over its words that carries the state."""
        length = np.diff(first)
        rows = np.argsort(-length)
        running = np.searchsorted(-length[rows], -np.arange(length.max(initial=0)))  # texts with a word left
        state, score = np.zeros(len(rows), np.int64), np.zeros(len(rows))
        for step, n in enumerate(running.tolist()):
            here = np.arange(n)
            word = text[first[rows[:n]] + step]
            while len(here):
                arc = state[here] * self.words + word[here]
                at = np.minimum(np.searchsorted(self.arcs, arc), len(self.arcs) - 1)
                there = self.arcs[at] == arc
                score[here[there]] += self.weights[at[there]]
                state[here[there]] = self.targets[at[there]]
                here = here[~there]
                score[here] += self.left[state[here]]
                state[here] = self.back[state[here]]
        out = np.empty(len(rows))
        out[rows] = score
        return out


def _training_size(docs: DataFrame, parts: int) -> tuple[int, int]:
    """Number of training tokens, and of different ones."""

    def count(batch: pa.RecordBatch) -> pa.Table:
        tokens = _tokens(pa.chunked_array([batch["text"]]))[0]
        return blocks.send(0, parts, *blocks.distinct(tokens, np.ones(len(tokens), np.int64), np.add))

    def total(table: pa.Table) -> pa.Table:
        keys, counts = blocks.unpack(table["keys"], np.uint64), blocks.unpack(table["values"], np.int64)
        return pa.table({"tokens": [int(counts.sum())], "words": [len(np.unique(keys))]})

    sent = docs.where("not held_out").select("text").mapInArrow(blocks.over_batches(count), blocks.REPLY)
    sums = sent.groupBy("part").applyInArrow(total, "tokens long, words long").agg(F.sum("tokens"), F.sum("words")).first()
    return sums[0] or 0, sums[1] or 0


def score_documents(docs: DataFrame, held_out: Column, order: int = ORDER) -> DataFrame:
    """Score each text by an n-gram model learnt from the rows where ``held_out`` is not true.

    Tokens are the lower-cased words of a text and one end. ``score`` is the model's log10
    probability of the text, ``base_score`` that of single words with ``ADDED`` added to each
    count; ``n_known`` counts tokens that occur in training. Rows without ``doc_id`` are left
    out; a missing text counts as empty, which is its end alone. Repeated rows count each
    time. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out")).where("doc_id is not null")
    n = blocks.count_blocks(docs)
    dealt = blocks.in_blocks(docs, n)
    train_tokens, vocabulary = _training_size(docs, n)

    def levels_of(table: pa.Table) -> tuple[np.ndarray, list[_Level]]:
        tokens, first = _tokens(table["text"])
        return first, [_Level(table, tokens, first, k) for k in range(1, order + 1)]

    def ask(table: pa.Table) -> pa.Table:
        sent = [blocks.send(blocks.block_of(table), n, level.keys, level.counts) for level in levels_of(table)[1]]
        return pa.concat_tables(sent)

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        first, levels = levels_of(table)
        for level in levels:
            blocks.add_others(level.keys, level.counts, replies)
        text = levels[0].index
        known = levels[0].counts[text]
        base = np.log10((known + ADDED) / (train_tokens + ADDED * (vocabulary + 1)))
        return pa.table({
            "doc_id": table["doc_id"], "held_out": table["held_out"], "n_tokens": pa.array(np.diff(first)),
            "n_known": pa.array(np.add.reduceat(known > 0, first[:-1], dtype=np.int64)),
            "train_tokens": pa.array(np.full(table.num_rows, train_tokens)),
            "base_score": pa.array(np.add.reduceat(base, first[:-1])),
            "score": pa.array(Automaton(levels, train_tokens, vocabulary).walk(text, first)),
        })

    counts = blocks.add_up(dealt.groupBy("block").applyInArrow(ask, blocks.REPLY))
    return dealt.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(score, SCORES)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of nine tenths of them; the rest are held out by id."""
    tenth = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10
    return score_documents(spark.read.parquet(table_path(data_dir, "documents")), tenth == 0)
