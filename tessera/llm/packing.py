"""Pack tokenized documents into training sequences of a fixed length without padding.

The lengths of a block's documents form a histogram. Shallow combinations of lengths that
fill a sequence are enumerated, and non-negative least squares gives how often to repeat
each so that together they use up the histogram. Counts are rounded down; the documents
left over are cut to fill the gaps, then packed greedily one after another, and the last
incomplete stretch is cut into sequences whose lengths are powers of two.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tessera.llm import blocks
from tessera.llm.words import text_bytes
from tessera.session import table_path

LENGTH = 4096
CLASSES = 64  # document lengths are told apart in steps of LENGTH / CLASSES
DEPTH = 4  # most documents in a combination
END = 2
WORDS_KEPT = 300_000  # different words whose ids a task remembers; bounds its memory
BLOCK_BYTES = 16 << 20
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class _WordIds(dict):
    """Token ids of words, as bytes. Each different word is tokenized once.

    White space always parts tokens, so a text's ids are those of its words. Words go through
    the tokenizer's own normalizer, split pattern, byte alphabet and model one by one, which
    gives the same ids as a call for the whole word at a fraction of the time; tokenizers
    built otherwise get that call.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        stages = (json.loads(tokenizer_json).get("pre_tokenizer") or {}).get("pretokenizers", [{}])
        self.split = None
        if [s.get("type") for s in stages] == ["Split", "ByteLevel"] and stages[0]["behavior"] == "Removed" and stages[0]["invert"]:
            self.split = regex.compile(stages[0]["pattern"]["Regex"])
            self.alphabet = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
            self.special = regex.compile("|".join(regex.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or "(?!)")
            self.parts: dict[str, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if self.split is None or self.special.search(text):
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        else:
            ids = b"".join([self.parts.get(p) or self.part(p) for p in self.split.findall(self.tokenizer.normalizer.normalize_str(text))])
        if len(self) >= WORDS_KEPT:  # bounds the memory; words that recur come back
            self.clear()
        self[word] = ids
        return ids

    def part(self, part: str) -> bytes:
        if len(self.parts) >= WORDS_KEPT:
            self.parts.clear()
        mapped = self.alphabet.pre_tokenize_str(part)[0][0]
        ids = self.parts[part] = np.array([t.id for t in self.tokenizer.model.tokenize(mapped)], "<u4").tobytes()
        return ids

    def encode(self, text: bytes) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, text.split())), "<u4")


def _combinations(total: int, depth: int, most: int) -> list[tuple[int, ...]]:
    """All ways to write ``total`` as a sum of at most ``depth`` numbers up to ``most``."""
    if total == 0:
        return [()]
    if depth == 0 or most * depth < total:
        return []
    return [(first, *rest) for first in range(min(most, total), 0, -1) for rest in _combinations(total - first, depth - 1, first)]


def _repeat_counts(uses: np.ndarray, histogram: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative x with the least squared error of ``uses @ x`` against ``histogram``; all
    entries are non-negative, so multiplicative updates stay so and never raise the error."""
    x = np.full(uses.shape[1], histogram.sum() / uses.sum())
    aim = uses.T @ histogram
    for _ in range(steps):
        x *= aim / np.maximum(uses.T @ (uses @ x), 1e-9)
    return x


_SHAPES = _combinations(CLASSES, DEPTH, CLASSES)
_USES = np.array([np.bincount(shape, minlength=CLASSES + 1)[1:] for shape in _SHAPES], float).T


def plan_sequences(lengths: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces ``(document, start, length)`` that hold each token once. All are
    LENGTH long, but for a few last ones whose lengths are powers of two."""
    full = [[(int(d), k * LENGTH, LENGTH)] for d in np.flatnonzero(lengths >= LENGTH) for k in range(lengths[d] // LENGTH)]
    rest = lengths % LENGTH
    step = LENGTH // CLASSES
    sizes = -(-rest // step)
    members = [[(int(d), int(lengths[d] - rest[d]), int(rest[d])) for d in np.flatnonzero(sizes == c)] for c in range(1, CLASSES + 1)]
    counts = _repeat_counts(_USES, np.array([len(m) for m in members], float)) if any(members) else np.zeros(len(_SHAPES))
    packed = []
    for shape in np.argsort(-counts, kind="stable"):
        for _ in range(int(counts[shape])):
            classes = _SHAPES[shape]
            if all(len(members[c - 1]) >= classes.count(c) for c in classes):
                packed.append([members[c - 1].pop() for c in classes])
    left = [piece for group in members for piece in group]
    gaps = sorted(packed, key=lambda s: sum(p[2] for p in s))
    # Leftovers fill the gaps, the widest first; if they run out, the fullest sequences are given up for the others.
    done = 0
    while done < len(gaps):
        room = LENGTH - sum(p[2] for p in gaps[done])
        while room and (left or len(gaps) > done + 1):
            if not left:
                left = gaps.pop()
            doc, start, length = left.pop()
            taken = min(room, length)
            gaps[done].append((doc, start, taken))
            room -= taken
            if taken < length:
                left.append((doc, start + taken, length - taken))
        if room:
            left += gaps.pop()
        done += 1
    tail: list[tuple[int, int, int]] = []
    tokens = sum(p[2] for p in left)
    sequences = full + gaps
    for doc, start, length in sorted(left, key=lambda p: -p[2]):
        while length:
            size = LENGTH if tokens >= LENGTH else 1 << (tokens.bit_length() - 1)
            taken = min(length, size - sum(p[2] for p in tail))
            tail.append((doc, start, taken))
            start, length = start + taken, length - taken
            if sum(p[2] for p in tail) == size:
                sequences.append(tail)
                tail, tokens = [], tokens - size
    return sequences


def _pack(table: pa.Table, encode: Callable[[bytes], np.ndarray]) -> pa.Table:
    data, at = text_bytes(table["text"])
    data = data.tobytes()
    ids = [np.r_[encode(data[a:b]), np.uint32(END)].astype("<u4") for a, b in zip(at, at[1:])]
    names = table["doc_id"].to_pylist()
    block = blocks.block_of(table) << 32
    rows = [(names[doc], start, length, ids[doc][start:start + length].tobytes(), len(ids[doc]), block + number, offset)
            for number, sequence in enumerate(plan_sequences(np.array([len(i) for i in ids])))
            for (doc, start, length), offset in zip(sequence, np.cumsum([0, *[p[2] for p in sequence]]).tolist(), strict=False)]
    types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
    return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)],
                    names=[field.split()[0] for field in PIECES.split(", ")])


class _Lazy:
    """Builds the tokenizer when a task first needs it, and keeps it for the task's blocks."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer_json, self.words = tokenizer_json, None

    def __call__(self) -> _WordIds:
        self.words = self.words or _WordIds(self.tokenizer_json)
        return self.words


def pack_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Tokenize all texts, end each with token 2 and pack them into sequences of 4096 tokens.

    Returns a row per piece of a document: its first token's place in the document
    (``start``), its ``length`` and ``ids`` (32-bit little-endian), the document's
    ``doc_tokens``, and its ``sequence_id`` and ``offset`` there. Every token lies in exactly one
    piece. ``tokenizer_json`` is the text of a ``tokenizers`` file. Missing and empty texts are
    their end token alone; rows without ``doc_id`` keep none; repeated rows are packed each.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    n = blocks.count_blocks(docs, block_bytes=BLOCK_BYTES)
    # A task gets many blocks, as the session's settings say, and tokenizes a word once for all of them.
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).cast("int")).repartition("block")
    words = _Lazy(tokenizer_json)

    def pack(table: pa.Table) -> pa.Table:
        return _pack(table, words().encode)

    return dealt.groupBy("block").applyInArrow(pack, PIECES)


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The text of a tokenizer file in ``folder``, or in the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed, with a CRC-32 in place of each piece's ids."""
    pieces = pack_documents(spark.read.parquet(table_path(data_dir, "documents")), read_tokenizer(tokenizer_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
