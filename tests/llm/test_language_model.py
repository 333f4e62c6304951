import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import language_model
from tessera.llm.language_model import FALL, LEFT, score_documents

SCHEMA = "doc_id long, text string, held_out string"


def tokens(text):
    return [w.lower() for w in (text or "").encode().split()] + [None]


def brute_force(rows, order):
    grams = Counter()
    for doc, text, _ in rows:
        if doc % 5:
            t = tokens(text)
            for k in range(1, order + 1):
                for i in range(len(t) - k + 1):
                    g = tuple(t[i:i + k])
                    grams[g] += 1
    known = [g for g in grams if len(g) == 1]
    total = sum(grams[g] for g in known)

    def p(context, word):
        if not context:
            return (grams[(word,)] + 0.1) / (total + 0.1 * (len(known) + 1))
        lower = p(context[1:], word)
        if not grams[context]:
            return lower
        left = LEFT * grams[context] ** -FALL
        return (1 - left) * grams[(*context, word)] / grams[context] + left * lower

    out = {}
    for doc, text, _ in rows:
        t = tokens(text)
        out[doc] = (len(t), sum(grams[(w,)] > 0 for w in t), total, sum(math.log10(p((), w)) for w in t),
                    sum(math.log10(p(tuple(t[max(0, i - order + 1):i]), w)) for i, w in enumerate(t)))
    vocabulary = [g[0] for g in known]
    for context in [(), *[(w,) for w in vocabulary if w is not None][:5]]:
        assert sum(p(context, w) for w in [*vocabulary, b"never seen"]) == pytest.approx(1)
    return out


@pytest.mark.parametrize("order", [2, 3])
def test_equals_brute_force(spark, order):
    rng = random.Random(order)
    rows = [(0, None, ""), (1, "", ""), (2, " \n", None)]
    rows += [(d, " ".join(rng.choice(["The", "the", "cat", "sat", "on", "mat", "é", str(rng.randint(0, 300))])
                          for _ in range(rng.randint(1, 60))), "") for d in range(3, 120)]
    got = score_documents(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 5 == 0, order).collect()
    want = brute_force(rows, order)
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) == pytest.approx(want[r.doc_id])
        assert r.held_out == (r.doc_id % 5 == 0)


def test_empty_table_and_missing_ids(spark):
    assert score_documents(spark.createDataFrame([], SCHEMA), F.lit(False)).collect() == []
    rows = [(None, "a b", ""), (4, "a b", ""), (4, "a b", "")]
    got = score_documents(spark.createDataFrame(rows, SCHEMA), F.lit(None).cast("boolean")).collect()
    assert [(r.doc_id, r.train_tokens) for r in got] == [(4, 6), (4, 6)]


def test_automaton_has_states_and_failure_arcs():
    table = pa.table({"text": ["a b a c", "a d"], "held_out": [False, True]})
    tokens, first = language_model._tokens(table["text"])
    levels = [language_model._Level(table, tokens, first, k) for k in (1, 2, 3)]
    automaton = language_model.Automaton(levels, 5, 4)
    assert len(automaton.back) == 1 + 4 + 4  # no context, a b c end, ab ba ac c-end
    assert len(automaton.arcs) == 5 + 4 + 3  # d has an arc from the empty context alone
    assert (automaton.back[1:5] == 0).all() and set(automaton.back[5:]) <= {1, 2, 3, 4}
    assert np.isfinite(automaton.walk(levels[0].index, first)).all()
