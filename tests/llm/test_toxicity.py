import os
import random

from pyspark.sql import functions as F

from tessera.llm.toxicity import document_toxicity, score_toxicity, train


def test_held_out_accuracy(spark, sf01):
    scored = document_toxicity(spark, sf01)
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet"))
    rows = scored.where("held_out").join(labels, "doc_id").select("toxic", "predicted").collect()
    assert scored.count() == 1000
    assert sum(r.toxic == r.predicted for r in rows) >= 0.93 * len(rows)


def test_learns_words_and_odd_rows(spark):
    rng = random.Random(1)
    # Made-up texts; "grumble" stands for an insult.
    texts = [(i, " ".join(rng.choice("abcdefghij") + str(rng.randint(0, 9)) for _ in range(40)) + (" Grumble!" if i % 5 == 0 else ""), "s", 1)
             for i in range(400)]
    texts += [(1000, None, None, 1), (1001, "", "s", 1), (None, "grumble", "s", 1), (1002, "grumble " * 20_000, "s", None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, score string, label int")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)] + [(7, None), (None, 1), (9, 0), (9, 0)], "doc_id long, toxic int")
    scored = score_toxicity(docs, train(docs, labels, F.lit(True)))
    got = {r.doc_id: r.score for r in scored.collect()}
    assert scored.columns == ["doc_id", "text", "label", "score"]
    assert all((got[i] >= 0.3) == (i % 5 == 0) for i in range(400))
    assert got[1000] == got[1001] < 0.3 <= min(got[None], got[1002])
    empty = score_toxicity(docs, train(docs, labels.limit(0), F.lit(True)))
    assert {r.score for r in empty.collect()} == {0.5}
    assert score_toxicity(docs.limit(0), train(docs.limit(0), labels, F.lit(True))).collect() == []
