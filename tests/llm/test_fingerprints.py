import random
from collections import Counter

from tessera.llm.fingerprints import fingerprint_documents


def similarity(a, b):
    a, b = Counter(a.split()), Counter(b.split())
    return sum((a & b).values()) / max(sum((a | b).values()), 1)


def test_collisions_follow_the_similarity(spark):
    rng = random.Random(8)
    texts = {}
    for i in range(0, 400, 2):
        words = [rng.choice("abcdefghijklmnopqrst") * rng.randint(1, 3) for _ in range(120)]
        texts[i] = " ".join(words)
        texts[i + 1] = " ".join(words[:rng.randint(0, 120)] + [str(rng.random()) for _ in range(60)])
    rows = [(i, t, "x") for i, t in texts.items()]
    got = {r.doc_id: r for r in fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()}
    assert len(got) == len(texts)
    pairs = []
    for i, text in texts.items():
        following = texts[(i - 1) % 400]
        half = len(text) // 2
        assert got[i].edited_text == text[:len(text) - half] + following[:half]
        pairs += [(got[i].near_next, similarity(text, following)), (got[i].near_edited, similarity(text, got[i].edited_text))]
    assert abs(sum(near - true for near, true in pairs)) / len(pairs) < 0.02
    assert sum((near - true) ** 2 for near, true in pairs) / len(pairs) < 0.012


def test_odd_rows(spark):
    rows = [(5, "same text é", ""), (3, "same text é", ""), (9, None, ""), (8, " \n", ""), (1, "x", ""), (1, "y", ""), (None, "z", "")]
    got = {r.doc_id: r for r in fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string, n_chars string")).collect()}
    assert sorted(got) == [1, 3, 5, 8, 9]
    assert got[5].fingerprint == got[3].fingerprint != "" and got[5].near_next == 1
    assert (got[9].near_next, got[9].near_edited, got[8].near_next, got[1].edited_text) == (1, 1, 0, "x")
    assert fingerprint_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    assert fingerprint_documents(spark.createDataFrame([(1, "ab")], "doc_id long, text string")).first().edited_text == "aa"
