import random

from tessera.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, block string"


def brute_force(rows, window):
    words = {r[0]: (r[1] or "").encode().split() for r in rows}
    first = {}
    for doc, w in words.items():
        for i in range(len(w) - window + 1):
            key = tuple(w[i:i + window])
            first[key] = min(first.get(key, doc), doc)
    out = {}
    for doc, w in words.items():
        gone = set()
        for i in range(len(w) - window + 1):
            if first[tuple(w[i:i + window])] < doc:
                gone.update(range(i, i + window))
        out[doc] = (len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode())
    return out


def test_equals_brute_force(spark):
    rng = random.Random(3)
    shared = [[rng.choice("abcdefgh") * rng.randint(1, 12) for _ in range(40)] for _ in range(5)]
    rows = [(0, None, "x"), (1, "", "x"), (2, " \n\t ", None), (3, "one word", "x")]
    for doc in range(4, 160):
        words = []
        for _ in range(rng.randint(1, 5)):
            part = rng.choice(shared)
            a = rng.randint(0, 30)
            words += part[a:a + rng.randint(1, 30)] + [str(rng.random()) for _ in range(rng.randint(0, 9))]
        rows.append((doc, rng.choice([" ", "\n", " \t "]).join(words), "x"))
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == brute_force(rows, 13)
    assert sum(r.n_removed for r in got) > 500


def test_odd_rows(spark):
    text = " ".join(map(str, range(20)))
    rows = [(None, text, ""), (7, text, ""), (7, text, ""), (9, text + " end", ""), (8, "long" * 50_000, "")]
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.n_removed) for r in got) == [(7, 0), (7, 0), (8, 0), (9, 20)]
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
