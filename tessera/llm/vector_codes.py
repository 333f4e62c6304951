"""Compress vectors to one byte per part, with whole numbers only.

Components are scaled and floored. A vector is cut into equal parts, and each part is replaced
by the number of the nearest entry in its position's codebook. For the search, parts and
entries go through a Walsh-Hadamard transform, which multiplies every squared distance by the
same power of two. Its coefficients are taken in order of their sign changes, where the first
ones tend to differ most, and an entry drops out as soon as its sum passes the distance of a
known one. All sums are integers, so results don't depend on how rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import run_dir, table_path

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
ROWS = 4096  # vectors compared at a time
LABEL_SHARES = 32  # a label's rows are joined with its total in so many groups

_HEX = np.array([f"{code:02x}" for code in range(256)], "S2")


def _butterfly(parts: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of the last axis, whose length is a power of two."""
    step = 1
    while step < parts.shape[-1]:
        pairs = parts.reshape(*parts.shape[:-1], -1, 2, step)
        parts = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], axis=-2).reshape(parts.shape)
        step *= 2
    return parts


@cache
def _by_sign_changes(width: int) -> np.ndarray:
    rows = _butterfly(np.eye(width, dtype=np.int64))
    return np.argsort((rows[:, 1:] != rows[:, :-1]).sum(axis=1))


def transform(parts: np.ndarray) -> np.ndarray:
    """Coefficients of the parts along the last axis, which is filled up with zeros to a power of two."""
    width = 1 << (parts.shape[-1] - 1).bit_length()
    filled = np.zeros((*parts.shape[:-1], width), np.int64)
    filled[..., :parts.shape[-1]] = parts
    return _butterfly(filled)[..., _by_sign_changes(width)]


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of coefficients the nearest entry, the first of equally near ones, and its
    squared distance times the number of coefficients."""
    sums = (rows[:, :1] - entries[:, 0]) ** 2
    likely = sums.argmin(axis=1)
    bound = ((rows - entries[likely]) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= bound[:, None])
    left = sums[row, entry]
    for k in range(1, rows.shape[1]):
        left = left + (rows[row, k] - entries[entry, k]) ** 2
        stays = left <= bound[row]
        row, entry, left = row[stays], entry[stays], left[stays]
    least = np.minimum.reduceat(left, np.searchsorted(row, np.arange(len(rows))))
    hit = np.flatnonzero(left == least[row])
    first = hit[np.searchsorted(row[hit], np.arange(len(rows)))]
    return entry[first], least


def _in_parts(column: pa.Array, parts: int, width: int) -> np.ndarray:
    """Vectors as an array (row, part, position); shorter ones are filled up with zeros."""
    length = column.value_lengths().to_numpy().astype(np.int64)
    out = np.zeros((len(column), parts * width), np.int64)
    row = np.repeat(np.arange(len(column)), length)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)] = column.flatten().to_numpy()
    return out.reshape(len(column), parts, width)


def _assign(column: pa.Array, books: np.ndarray, coefficients: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts, their entries and their squared distances."""
    vectors = _in_parts(column, len(books), books.shape[2])
    moved = transform(vectors)
    found = [nearest(moved[:, part], coefficients[part]) for part in range(len(books))]
    codes, distances = (np.column_stack(columns) for columns in zip(*found, strict=True))
    return vectors, codes, distances // moved.shape[2]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def _sum_parts(books: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow``: per entry, number and componentwise sum of the parts nearest to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = books.shape
        coefficients = transform(books)
        totals = np.zeros((parts * entries, width), np.int64)
        counts = np.zeros(parts * entries, np.int64)
        for batch in _slices(batches):
            vectors, codes, _ = _assign(batch["whole"], books, coefficients)
            slot = (codes + np.arange(parts) * entries).ravel()
            counts += np.bincount(slot, minlength=len(counts))
            order = np.argsort(slot, kind="stable")
            used, first = np.unique(slot[order], return_index=True)
            totals[used] += np.add.reduceat(vectors.reshape(-1, width)[order], first, axis=0)
        used = np.flatnonzero(counts)
        yield pa.record_batch({
            "slot": pa.array(np.repeat(used, width)), "position": pa.array(np.tile(np.arange(width), len(used))),
            "total": pa.array(totals[used].ravel()), "n": pa.array(np.repeat(counts[used], width))})

    return run


def _encode(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    coefficients = transform(books)
    for batch in _slices(batches):
        _, codes, distances = _assign(batch["whole"], books, coefficients)
        text = _HEX[codes].view(f"S{2 * len(books)}").ravel()
        columns = {name: batch[name] for name in batch.schema.names if name != "whole"}
        yield pa.record_batch(columns | {"code": pa.array(text, pa.binary()).cast(pa.string()), "error": pa.array(distances.sum(axis=1))})


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors (vec_id, embedding)``, and the codebooks (part, entry, position).

    Each component x counts as floor(scale * x). The codebooks start as the vectors with the
    smallest ``vec_id`` (equal ids: the smaller vector first) and are moved ``rounds`` times to the
    floored mean of the parts nearest to them. The result has all columns but the vector, and
    ``code`` (two hexadecimal digits a part) and ``error``, the squared distance between the whole
    numbers and their entries; columns with these names are replaced. Vectors that are missing or hold
    missing or non-finite components are left out. Shorter vectors, and lengths that don't divide
    into ``parts``, are filled up with zeros. With fewer vectors than ``entries``, the codebooks
    are as short; without any, they are empty. ``entries`` is at most 256. Sums are exact while
    scaled components stay under 2^30 / (length of a part).
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte for each part: use 1 to 256 entries")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    kept = vectors.drop("code", "error").where(F.col("embedding").isNotNull() & finite)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    kept = kept.select(*[name for name in kept.columns if name != "embedding"], whole.alias("whole"))

    longest = kept.agg(F.max(F.size("whole"))).first()[0] or 0
    first = kept.select("vec_id", "whole").orderBy("vec_id", "whole").limit(entries).toArrow()  # at most 256 rows
    books = _in_parts(first["whole"].combine_chunks(), parts, max(1, -(-longest // parts))).transpose(1, 0, 2).copy()
    if first.num_rows:
        for _ in range(rounds):
            sums = kept.select("whole").mapInArrow(_sum_parts(books), "slot long, position long, total long, n long")
            means = sums.groupBy("slot", "position").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()  # one row a component
            slot, position, total, n = (means[name].to_numpy() for name in means.column_names)
            books.reshape(-1, books.shape[2])[slot, position] = total // n
    other = [field for field in kept.schema if field.name != "whole"]
    schema = T.StructType([*other, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    return kept.mapInArrow(partial(_encode, books=books), schema), books


def with_group_total(rows: DataFrame, group: str, value: str, total: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over rows of equal ``group``, missing ones together.
    A group's rows are spread over LABEL_SHARES keys, so a frequent one fills no task."""
    share = F.pmod(F.xxhash64("vec_id"), F.lit(LABEL_SHARES)).cast("int")
    sums = rows.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias(total))
    sums = sums.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(LABEL_SHARES - 1))))
    return (rows.withColumn("_of", share).join(sums, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_of") == F.col("_share")))
            .drop("_of", "_group", "_share"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings with their errors, the errors' sum per label and a hash of the codebooks."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).select("vec_id", "label", "embedding")
    codes, books = compress_vectors(vectors)
    folder = run_dir(spark, "vector_codes")
    codes.write.parquet(folder)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = with_group_total(spark.read.parquet(folder), "label", "error", "label_error")
    return coded.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
