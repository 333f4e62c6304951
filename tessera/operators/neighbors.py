"""Exact k-nearest-neighbour join on dense vectors.

Candidates are grouped around pivots, at most a few hundred of their own vectors, and by their distance
to the pivot. A query's k-th distance to a sample of the candidates bounds the distances that still
matter. By the triangle inequality, a group whose vectors all lie farther from a pivot, or nearer to it,
than the query by more than that bound can't hold a neighbour.

Queries and candidates are packed once into blocks of bounded size, vectors of one group together, and
stored. A task reads one block of each from there, so vectors are shuffled once, however many blocks
they meet; pairs of blocks without a common group are left out. Blocks are compared with numpy matrix
products, and only candidates within the bound, at most a local top-k per query, leave a task.

Distances come from ||a||^2 + ||b||^2 - 2 a.b for ranking; the short-listed candidates are
re-scored exactly as sum((a - b)^2) so ties break on the candidate id deterministically.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.partitioning import spread_count
from tessera.session import checkpoint_dir

NEIGHBOR_SCHEMA = "query_id long, rank int, cand_id long, distance double"
PIVOTS, RINGS = 256, 4  # there are at most PIVOTS * RINGS groups, whatever the number of candidates
SAMPLE = 1024  # candidates that every task knows, the pivots among them
PART = 256  # queries compared at a time
BLOCK_SCHEMA = "ids binary, vectors binary, bounds binary, groups array<int>"


class Groups:
    """Where the groups of candidates lie: group ``pivot * RINGS + ring`` has the vectors nearest to
    that pivot whose distance to it is between two quartiles of such distances in the sample."""

    def __init__(self, sample: np.ndarray, pivots: int):
        self.sample, self.pivots = sample, sample[:pivots]
        near = self._distances(sample).min(axis=1)
        self.edges = np.quantile(near, np.arange(1, RINGS) / RINGS)
        self.sizes = np.zeros(len(self.pivots) * RINGS, np.int64)

    def _distances(self, vectors: np.ndarray) -> np.ndarray:
        return np.stack([np.sqrt(((vectors - p) ** 2).sum(axis=1)) for p in self.pivots], axis=1)

    def _matrix(self, vectors: pa.Array) -> np.ndarray:
        flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
        return flat.reshape(len(vectors), self.pivots.shape[1])

    def _gaps(self, away: np.ndarray) -> np.ndarray:
        """The least distance that a query so far from the pivots can have to each group."""
        inner, outer = np.r_[0, self.edges], np.r_[self.edges, np.inf]
        away = away[:, :, None]
        return np.maximum(np.maximum(inner - away, away - outer), 0).reshape(len(away), -1)

    def home(self, vectors: pa.Array) -> pa.Array:
        """The group each candidate belongs to."""
        away = self._distances(self._matrix(vectors))
        pivot = away.argmin(axis=1)
        ring = np.searchsorted(self.edges, away.min(axis=1), side="right")
        return pa.array((pivot * RINGS + ring).astype(np.int32))

    def bound(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """A distance within which each vector has k candidates, or infinity."""
        if len(self.sample) < k:
            return np.full(len(vectors), np.inf)
        squares = (vectors ** 2).sum(axis=1)[:, None] + (self.sample ** 2).sum(axis=1) - 2 * vectors @ self.sample.T
        kth = self.sample[np.argpartition(squares, k - 1, axis=1)[:, :k]]  # exact distances to k of them
        return np.sqrt(((kth - vectors[:, None]) ** 2).sum(axis=2)).max(axis=1)

    def reached(self, vectors: pa.Array, k: pa.Array) -> pa.Array:
        """All groups that may hold one of the k nearest candidates of each query."""
        if not len(vectors):
            return pa.array([], pa.list_(pa.int32()))
        queries = self._matrix(vectors)
        bound = self.bound(queries, k[0].as_py())[:, None]
        hit = (self._gaps(self._distances(queries)) <= bound + 1e-9 * (bound + self.edges[-1])) & (self.sizes > 0)
        offsets = np.r_[0, np.cumsum(hit.sum(axis=1))].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.nonzero(hit)[1].astype(np.int32)))


def _packed(vectors: np.ndarray) -> bytes:
    """The vectors in the smallest of three number types that keeps every value."""
    for kind in (np.uint8, np.float32):
        with np.errstate(invalid="ignore", over="ignore"):
            small = vectors.astype(kind)
        if (small == vectors).all():
            return small.tobytes()
    return vectors.astype(np.float64).tobytes()


def _unpacked(data: bytes, rows: int, width: int) -> np.ndarray:
    kind = {1: np.uint8, 4: np.float32, 8: np.float64}[len(data) // max(rows * width, 1) or 1]
    return np.frombuffer(data, kind).reshape(rows, width).astype(np.float64)


def _pack(groups: Groups, k: int | None, block_rows: int):
    """Blocks of the vectors of a task. With ``k`` they are queries, which know their bounds and the groups they reach."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, block_rows):
                part = batch.slice(start, block_rows)
                vectors, bounds, met = groups._matrix(part["v"]), np.empty(0), part["group"].unique().to_pylist()
                if k is not None:
                    pieces = [vectors[at:at + PART] for at in range(0, len(vectors), PART)]
                    bounds = np.concatenate([groups.bound(piece, k) for piece in pieces])
                    met = groups.reached(part["v"], pa.array([k])).flatten().unique().to_pylist()
                yield pa.record_batch({
                    "ids": pa.array([part["id"].to_numpy().tobytes()]), "vectors": pa.array([_packed(vectors)]),
                    "bounds": pa.array([bounds.tobytes()]), "groups": pa.array([met], pa.list_(pa.int32()))})
    return run


def _nearest(queries: np.ndarray, bounds: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query row, candidate id and squared distance of the k nearest candidates of each query that are within its bound."""
    own, norms = (queries ** 2).sum(axis=1)[:, None], (vectors ** 2).sum(axis=1)
    squares = own + norms - 2 * queries @ vectors.T
    rounding = 1e-11 * (own + norms.max())
    reach = bounds[:, None] ** 2
    if k < len(ids):
        reach = np.minimum(reach, np.partition(squares, k - 1, axis=1)[:, k - 1:k])
    row, col = np.nonzero(squares <= reach + 2 * rounding)  # with all that tie with the last one
    exact = np.empty(len(row))
    for at in range(0, len(row), 4096):
        part = slice(at, at + 4096)
        exact[part] = ((vectors[col[part]] - queries[row[part]]) ** 2).sum(axis=1)
    order = np.lexsort((ids[col], exact, row))
    row, col, exact = row[order], col[order], exact[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], ids[col[kept]], exact[kept]


def _local_top_k(k: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(batch.num_rows):
                q_ids, bounds, c_ids = (np.frombuffer(batch[name][pair].as_py(), kind) for name, kind in (
                    ("q_ids", np.int64), ("q_bounds", np.float64), ("c_ids", np.int64)))
                queries = _unpacked(batch["q_vectors"][pair].as_py(), len(q_ids), width)
                vectors = _unpacked(batch["c_vectors"][pair].as_py(), len(c_ids), width)
                for at in range(0, len(q_ids), PART):
                    part = slice(at, at + PART)
                    row, found, exact = _nearest(queries[part], bounds[part], vectors, c_ids, k)
                    yield pa.record_batch({"query_id": q_ids[part][row], "cand_id": found, "sq_distance": exact})
    return run


def candidate_groups(candidates: DataFrame, id_col: str, vec_col: str, block_rows: int) -> Groups | None:
    """Sample and group sizes of ``candidates``; None if there are none."""
    first = candidates.orderBy(F.xxhash64(id_col), id_col).select(vec_col).limit(SAMPLE).collect()
    if not first:
        return None
    pivots = math.ceil(candidates.count() / (block_rows * RINGS))  # groups smaller than a block don't pay
    groups = Groups(np.array([row[0] for row in first], float), min(pivots, PIVOTS))
    home = F.arrow_udf(groups.home, "int")
    for row in candidates.groupBy(home(vec_col).alias("group")).count().collect():  # at most PIVOTS * RINGS rows
        groups.sizes[row["group"]] = row["count"]
    return groups


def _stored_blocks(vectors: DataFrame, id_col: str, vec_col: str, groups: Groups, k: int | None, block_rows: int, blocks: int) -> DataFrame:
    """The vectors in about ``blocks`` blocks, one in a partition, in the checkpoint folder."""
    placed = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vec_col).alias("v"), F.arrow_udf(groups.home, "int")(vec_col).alias("group"))
    dealt = placed.repartitionByRange(blocks, "group", F.xxhash64("id"))
    prefix = "c_" if k is None else "q_"
    packed = dealt.mapInArrow(_pack(groups, k, block_rows), BLOCK_SCHEMA)
    return packed.toDF(*[prefix + name for name in packed.columns]).checkpoint()


def knn_join(queries: DataFrame, candidates: DataFrame, k: int, id_col: str = "vec_id",
             vec_col: str = "pixels", block_rows: int = 4096) -> DataFrame:
    """Rows (query_id, rank 1..k, cand_id, distance) by Euclidean distance, ties to the smaller id.

    All vectors must have the same length. With fewer than k candidates, all of them are returned.
    """
    spark = queries.sparkSession
    checkpoint_dir(spark)
    groups = candidate_groups(candidates, id_col, vec_col, block_rows)
    if groups is None:
        return spark.createDataFrame([], NEIGHBOR_SCHEMA)
    held = int(groups.sizes.sum())
    # Few candidates still make work for all cores.
    blocks = max(math.ceil(held / block_rows), min(spread_count(spark), math.ceil(held / 128)))
    chunks = max(1, math.ceil(queries.count() / block_rows))
    asked = _stored_blocks(queries, id_col, vec_col, groups, k, block_rows, chunks)
    known = _stored_blocks(candidates, id_col, vec_col, groups, None, block_rows, blocks)
    # This join reads its two sides where they are stored: a task for each pair of blocks.
    pairs = asked.join(known.hint("shuffle_replicate_nl"), F.arrays_overlap("q_groups", "c_groups"))
    local = pairs.select("q_ids", "q_vectors", "q_bounds", "c_ids", "c_vectors").mapInArrow(
        _local_top_k(k, groups.pivots.shape[1]), "query_id long, cand_id long, sq_distance double")
    best = Window.partitionBy("query_id").orderBy("sq_distance", "cand_id")
    ranked = local.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int"), "cand_id", F.sqrt("sq_distance").alias("distance"))
