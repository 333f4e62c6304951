import math
import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tessera.llm.quality import FEATURES, document_quality, find_features, score_quality, train


def test_held_out_accuracy(spark, sf01):
    scored = document_quality(spark, sf01)
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet"))
    rows = scored.where("held_out").join(labels, "doc_id").select("quality", "predicted").collect()
    assert scored.count() == 1000
    assert {r.quality for r in rows} == {0, 1}
    assert sum(r.quality == r.predicted for r in rows) >= 0.97 * len(rows)


def test_features_and_scores_follow_the_words(spark):
    """Each text's score is the mean of the odds of its own features, whatever else is in the batch."""
    texts = ["one two two two", "", "two", "  \n", "ß €uro two", "one two"]
    together = find_features(pa.array(texts))
    odds = np.random.default_rng(4).normal(size=FEATURES)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.score for r in score_quality(docs, odds).collect()}
    for i, text in enumerate(texts):
        words = text.split()
        alone = {w: find_features(pa.array([w])).of_word for w in words}
        # a word itself, and each run of three and four bytes of the word between its edges
        assert all(len(alone[w]) == 1 + sum(max(0, len(w.encode()) + 2 - n + 1) for n in (3, 4)) for w in words)
        slots = [slot for w in words for slot in alone[w]] + find_features(pa.array([text])).pair.tolist() + [FEATURES - 1]
        assert len(slots) == sum(len(alone[w]) for w in words) + max(len(words) - 1, 0) + 1
        assert math.isclose(got[i], 1 / (1 + math.exp(-np.mean(odds[slots]))), rel_tol=1e-9)
    pairs = together.pair[together.pair_row == 0]
    assert pairs[1] == pairs[2] != pairs[0]  # a repeated word has one feature, whatever the word


def test_learns_parts_of_words_and_odd_rows(spark):
    rng = random.Random(1)

    def text(i):  # made-up words; those of poor texts end in "zz" and never come twice
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) + ("zz" if i % 4 == 0 else "") for _ in range(30))

    rows = [(i, text(i), "s", 1) for i in range(400)]
    rows += [(1000, None, None, 1), (1001, "", "s", 1), (None, text(0), "s", 1), (1002, text(0) * 2000, "s", None), (5, rows[5][1], "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string, label int")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)] + [(7, None), (None, 1), (9, 1)], "doc_id long, quality int")
    scored = score_quality(docs, train(docs, labels, F.lit(True)))
    got = {r.doc_id: r.score for r in scored.collect()}
    assert scored.columns == ["doc_id", "text", "label", "score"] and scored.count() == len(rows)
    assert all((got[i] >= 0.5) == (i % 4 > 0) for i in range(400))
    assert got[1000] == got[1001] and max(got[None], got[1002]) < 0.5
    empty = score_quality(docs, train(docs, labels.limit(0), F.lit(True)))
    assert {r.score for r in empty.collect()} == {0.5}
    assert score_quality(docs.limit(0), train(docs.limit(0), labels, F.lit(True))).collect() == []
