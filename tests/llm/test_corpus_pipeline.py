"""Each stage of the pipeline on a small made-up table with clashing columns and odd rows."""

import random

import pytest

import corpus_pipeline as pipeline


def words(seed, n=40):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(5)) for _ in range(n))


ITEM = "which of these made-up questions is long enough to count against a document"


@pytest.fixture
def data_dir(spark, tmp_path):
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, ITEM), (2, "the"), (3, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def ids(df):
    return sorted(r.doc_id for r in df.collect())


def test_stages_keep_clean_documents_and_columns(spark, data_dir):
    schema = "doc_id long, text string, score string, gone int, lines_removed int, source string"
    # "grumble" stands for an insult.
    rng = random.Random(1)
    common = [[rng.choice("abcdefghij") + str(rng.randint(0, 9)) for _ in range(40)] for _ in range(200)]
    toxic = [(i, " ".join(common[i]) + (" grumble" if i % 5 == 0 else ""), "s", 7, 8, "x") for i in range(200)]
    docs = spark.createDataFrame([*toxic, (None, "a", "s", 7, 8, "x"), (900, None, "s", 7, 8, "x")], schema)
    kept = pipeline.drop_toxic(spark, docs, data_dir)
    assert ids(kept) == [i for i in range(200) if i % 5] + [900]

    line = words(1000, 12)
    rows = [(1, f"{words(1)}\n{line}"), (2, f"{line}\n{words(2)}"), (3, line), (4, ""), (5, None)]
    docs = spark.createDataFrame([(i, t, "s", 7, 8, "x") for i, t in rows], schema)
    shorter = pipeline.drop_repeated_lines(spark, docs, data_dir)
    assert {r.doc_id: (r.text or "").split() for r in shorter.collect()} == {
        1: f"{words(1)} {line}".split(), 2: words(2).split(), 4: [], 5: []}

    rows = [(1, words(1, 200)), (2, words(1, 200) + " more"), (3, words(3)), (4, ""), (5, "")]
    docs = spark.createDataFrame([(i, t, "s", 7, 8, "x") for i, t in rows], schema)
    single = pipeline.drop_near_duplicates(spark, docs, data_dir)
    assert ids(single) == [1, 3, 4, 5]

    rows = [(1, f"{words(1)} {ITEM.upper()}"), (2, f"the {words(2)} the"), (3, "the"), (4, None)]
    docs = spark.createDataFrame([(i, t, "s", 7, 8, "x") for i, t in rows], schema)
    clean = pipeline.drop_contaminated(spark, docs, data_dir)
    assert ids(clean) == [2, 3, 4]

    for stage in (kept, shorter, single, clean):
        assert stage.columns == docs.columns
        assert {tuple(r)[2:] for r in stage.collect()} == {("s", 7, 8, "x")}
    assert sum(r.length for r in pipeline.pack(spark, clean, data_dir).collect()) > len(rows)
