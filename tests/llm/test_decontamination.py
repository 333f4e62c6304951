import random
import re

from tessera.llm.decontamination import find_benchmark_passages

DOCS, ITEMS = "doc_id long, text string, item_id string", "item_id long, text string, doc_id string"


def fewest_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[j - 1] + 1))
        row = new
    return min(row)


def test_equals_brute_force(spark):
    rng = random.Random(4)

    def prose(n):
        return " ".join(rng.choice(["the", "thion", "er", "and", "ounder", "stéa", "bleing"]) for _ in range(n))

    items = [(i, prose(rng.randint(8, 40)), "") for i in range(12)]
    docs = []
    for doc in range(60):
        passage = list(rng.choice(items)[1])
        for _ in range(rng.choice([0, 1, 3, 8, 14])):
            at = rng.randrange(len(passage))
            passage[at:at + 1] = rng.choice(["", "x", passage[at] + "y"])
        docs.append((doc, f"{prose(rng.randint(0, 9))}\n {''.join(passage).upper() if doc % 2 else ''.join(passage)} {prose(4)}", ""))
    got = find_benchmark_passages(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    plain = lambda text: b" ".join(text.encode().lower().split())
    want = {}
    for doc, text, _ in docs:
        for item, passage, _ in items:
            edits = fewest_edits(plain(passage), plain(text.replace("É", "é") if doc % 2 else text))
            if edits <= len(plain(passage)) // 16:
                want[doc, item] = edits
    exact = {k: v for k, v in want.items() if k[0] % 2 == 0}
    assert {(r.doc_id, r.item_id): r.edits for r in got if r.doc_id % 2 == 0} == exact
    assert len(exact) > 10 and any(exact.values())


def test_odd_rows(spark):
    item = "a passage of a benchmark that is long enough to be looked for"
    docs = [(None, item, ""), (1, None, ""), (2, "", ""), (3, item, None), (3, item, ""), (4, item[:-20], ""), (5, "z" * 90_000 + item, "")]
    items = [(7, item, ""), (7, item, ""), (8, None, ""), (None, item, ""), (9, "short", ""), (10, "", "")]
    docs_df, items_df = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)
    got = sorted((r.doc_id, r.item_id, r.edits, r.passage_end) for r in find_benchmark_passages(docs_df, items_df).collect())
    assert sorted(set(got)) == [(3, 7, 0, len(item)), (5, 7, 0, 90_000 + len(item))]
    assert find_benchmark_passages(docs_df, items_df.limit(0)).collect() == []
    assert find_benchmark_passages(docs_df.limit(0), items_df).collect() == []


def test_texts_of_a_batch_dont_mix(spark):
    """Items short of their first or last letter at a text's edge, beside a text that has the letter."""
    item = "every text stands for itself, whatever text comes before or after it"
    texts = ["e", item[1:], item[0], item[:-1], "t and more", item[:40], item[40:], "", item[:-2], "it", item]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS).coalesce(1)
    found = find_benchmark_passages(docs, spark.createDataFrame([(1, item, "")], ITEMS)).collect()
    assert sorted((r.doc_id, r.edits, r.passage_end) for r in found) == [(1, 1, 67), (3, 1, 67), (8, 2, 66), (10, 0, 68)]


def test_short_items(spark):
    rng = random.Random(6)
    words = ["Is", "is", "it", "a", "2+2", "4?", "(no)", "né", "island", "\n", "what", "continental"]
    items = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(1, 5))), "") for i in range(80)]
    items = [x for x in items if 0 < len(" ".join(x[1].split()).encode()) < 32] + [(100, " it\n", ""), (101, "it", ""), (102, "?", "")]
    docs = [(i, rng.choice([" ", "  ", "", "-"]).join(rng.choice(words) for _ in range(rng.randint(0, 40))), "") for i in range(200)]
    want = set()
    for doc, text, _ in docs:
        text = re.sub(rb"\s+", b" ", text.encode()).lower()
        for item, passage, _ in items:
            passage = b" ".join(passage.encode().lower().split())
            inside = rb"[0-9a-z\x80-\xff]"
            before, after = (rb"(?<!%s)" % inside if re.match(inside, passage) else b""), (rb"(?!%s)" % inside if re.match(inside, passage[-1:]) else b"")
            found = re.search(before + re.escape(passage) + after, text)
            if found:
                want.add((doc, item, 0, found.end()))
    got = find_benchmark_passages(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert len(want) > 500
    assert sorted((r.doc_id, r.item_id, r.edits, r.passage_end) for r in got) == sorted(want)
