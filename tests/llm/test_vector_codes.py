import hashlib
import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from tessera.llm.vector_codes import compress_vectors, nearest, transform, vector_codes


def expected(rows, parts=16, entries=64, rounds=2):
    """Codes, errors and codebooks with plain loops; rows are (id, vector)."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def assign():
        return {i: [min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))
                    for part, book in zip(vector, books)] for i, vector in cut.items()}

    for _ in range(rounds):
        members = defaultdict(list)
        for i, found in assign().items():
            for p, (_, k) in enumerate(found):
                members[p, k].append(cut[i][p])
        for (p, k), group in members.items():
            books[p][k] = [sum(column) // len(group) for column in zip(*group)]
    found = assign()
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_vectors(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = spark.read.parquet(os.path.join(data_dir, "embeddings.parquet")).collect()
    codes, books = expected([(r.vec_id, r.embedding) for r in rows])
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    labels = {r.vec_id: r.label for r in rows}
    totals = defaultdict(int)
    for i, (_, error) in codes.items():
        totals[labels[i]] += error
    got = {r.vec_id: tuple(r)[1:] for r in vector_codes(spark, data_dir).collect()}
    assert got == {i: (code, error, totals[labels[i]], digest) for i, (code, error) in codes.items()}


def test_transform_scales_distances():
    parts = np.random.default_rng(2).integers(-300, 300, (40, 5))
    moved = transform(parts)
    assert moved.shape == (40, 8) and (moved[:, 0] == parts.sum(axis=1)).all()
    true = ((parts[:, None] - parts[None]) ** 2).sum(axis=2)
    assert (((moved[:, None] - moved[None]) ** 2).sum(axis=2) == 8 * true).all()
    entries = np.r_[parts[20:], parts[20:]]  # each entry twice: the first one counts
    entry, distance = nearest(moved, transform(entries))
    assert (entry == true[:, 20:].argmin(axis=1)).all() and (distance == 8 * true[:, 20:].min(axis=1)).all()


def test_odd_rows(spark):
    rng = random.Random(3)
    vectors = [(i, [rng.gauss(0, 1) for _ in range(6)], "x", i % 3) for i in range(50)]
    odd = [(100, None, "", 1), (101, [1.0, None, 0.0], "", 1), (102, [float("nan")], "", 1), (103, [float("-inf")] * 6, "", 1)]
    schema = "vec_id long, embedding array<double>, code string, label int"
    codes, books = compress_vectors(spark.createDataFrame(vectors + odd, schema), parts=3, entries=8)
    plain, plain_books = expected([v[:2] for v in vectors], 3, 8)
    assert codes.columns == ["vec_id", "label", "code", "error"]
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == plain and books.tolist() == plain_books
    short = [(1, [0.5], "", 0), (1, [0.5], "", 0), (None, [], "", 0), (2, [0.5, 0.0, 0.0, 0.0], "", 0)]
    codes, books = compress_vectors(spark.createDataFrame(short, schema), parts=3)
    assert books.shape == (3, 4, 2) and {r.error for r in codes.collect()} == {0}
    codes, books = compress_vectors(spark.createDataFrame(odd, schema))
    assert codes.collect() == [] and books.size == 0
