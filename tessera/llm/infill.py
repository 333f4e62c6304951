"""Rearrange documents so that a model learns to fill in a missing middle.

A document is described by pieces: spans of two buffers that never change, the texts of a
batch and the marks ``<P>``, ``<S>`` and ``<M>``. Two cuts split the one piece of a document
into prefix, middle and suffix, an arrangement is an order of pieces, and the inverse order
gives the text back. Outputs are hashed piece by piece.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.blocks import over_batches
from tessera.llm.words import text_bytes
from tessera.session import table_path

MARKS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
ORDERS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
PLAIN_PERCENT, SPM_PERCENT = 10, 20  # documents left as they are; of the others, those that begin with the suffix
ADDED = T.StructType([
    T.StructField("n", T.LongType()), T.StructField("form", T.StringType()),
    T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()),
    T.StructField("output", T.StringType()), T.StructField("output_sha256", T.StringType()),
])

_LETTER = np.array([chr(code).isalpha() and code < 128 for code in range(256)])
_MARK_LETTER = np.isin(np.arange(256), [mark[1] for mark in MARKS.values()])
_MARK_BUFFER = b"".join(MARKS.values())
_MARK_AT = {name: 3 * i for i, name in enumerate(MARKS)}


def _draws(ids: list, seed: int) -> np.ndarray:
    """Four 32-bit numbers for each id, from the hash of seed and id."""
    digests = [hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()[:16] for doc_id in ids]
    return np.frombuffer(b"".join(digests), ">u4").reshape(-1, 4).astype(np.int64)


def _holds_mark(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Rows whose text holds one of the marks itself."""
    hit = np.flatnonzero((data[:-2] == ord("<")) & _MARK_LETTER[data[1:-1]] & (data[2:] == ord(">"))) if len(data) > 2 else np.zeros(0, int)
    row = np.searchsorted(at, hit, side="right") - 1
    found = np.zeros(len(at) - 1, bool)
    found[row[hit + 3 <= at[row + 1]]] = True
    return found


def _pieces(form: str, cuts: list[int]) -> list[tuple[int, int, int]]:
    """Buffer (0: texts, 1: marks), start and end of each piece of the output."""
    if form == "plain":
        return [(0, cuts[0], cuts[3])]
    spans = {"prefix": (0, cuts[0], cuts[1]), "middle": (0, cuts[1], cuts[2]), "suffix": (0, cuts[2], cuts[3])}
    return [piece for name in ORDERS[form] for piece in ((1, _MARK_AT[name], _MARK_AT[name] + 3), spans[name])]


def _arrange(batch: pa.RecordBatch, seed: int) -> pa.Table:
    data, at = text_bytes(batch["text"])
    leads = (data & 0xC0) != 0x80
    goes_on = _LETTER[data]
    goes_on[1:] &= _LETTER[data[:-1]]
    goes_on[at[:-1][at[:-1] < len(data)]] = False
    starts = np.flatnonzero(leads & ~goes_on)
    first = np.searchsorted(starts, at)
    n = np.diff(first)

    ids = batch["doc_id"].to_pylist()
    draws = _draws(ids, seed)
    units = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    edges = np.r_[starts, len(data)]
    cuts = np.column_stack([at[:-1], edges[first[:-1, None] + units], at[1:]])
    missing = np.array([doc_id is None for doc_id in ids], bool)
    plain = (n == 0) | _holds_mark(data, at) | (draws[:, 2] % 100 >= 100 - PLAIN_PERCENT) | missing
    forms = np.where(plain, "plain", np.where(draws[:, 3] % 100 < SPM_PERCENT, "spm", "psm")).tolist()

    buffers = (memoryview(data), memoryview(_MARK_BUFFER))
    outputs, hashes = [], []
    for form, cut in zip(forms, cuts.tolist(), strict=True):
        spans = [buffers[buffer][start:end] for buffer, start, end in _pieces(form, cut)]
        digest = hashlib.sha256()
        for span in spans:
            digest.update(span)
        outputs.append(b"".join(spans))
        hashes.append(digest.hexdigest())
    chars = np.diff(np.r_[0, np.cumsum(leads)][cuts], axis=1)
    added = [pa.array(n), pa.array(forms, pa.string()), pa.array(chars[:, 0], mask=plain), pa.array(chars[:, 1], mask=plain),
             pa.array(outputs, pa.binary()).cast(pa.string()), pa.array(hashes, pa.string())]
    table = pa.Table.from_batches([batch])
    for field, column in zip(ADDED, added, strict=True):
        table = table.append_column(field.name, column)
    return table


def arrange_documents(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``docs (doc_id, text)`` with all other columns and the text arranged for infilling.

    Cuts lie between units: runs of ASCII letters, and single other code points. ``n`` is the
    number of units, ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain`` (unchanged, a tenth), ``prefix_chars`` and ``middle_chars`` count code points,
    ``output`` is the arranged text. Cuts and form depend on ``doc_id`` and ``seed`` alone,
    so repeated ids are cut alike if their texts are alike. Missing and empty texts, texts that
    hold a mark and rows without ``doc_id`` stay plain. Columns named like the new ones are replaced.
    """
    docs = docs.drop(*ADDED.names)
    return docs.mapInArrow(over_batches(partial(_arrange, seed=seed)), T.StructType([*docs.schema, *ADDED]))


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``arrange_documents`` arranged, from its output and form."""
    parts = F.split(output, "<[PSM]>", -1)  # the first part, before the first mark, is empty
    text = output
    for name, order in ORDERS.items():
        inverse = [order.index(part) + 1 for part in ("prefix", "middle", "suffix")]
        text = F.when(form == name, F.concat(*[parts[i] for i in inverse])).otherwise(text)
    return text


def infill_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents arranged for infilling, as hashes of the outputs and of the texts restored from them."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return arrange_documents(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
