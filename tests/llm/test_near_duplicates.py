import random

from tessera.llm.near_duplicates import near_duplicate_groups
from tessera.operators.components import connected_components

SCHEMA = "doc_id long, text string, n_shingles string, component_id string"


def shingles(text):
    words = [w.lower() for w in (text or "").encode().split()]
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def components(nodes, linked):
    name = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            if name[a] != name[b]:
                name[a] = name[b] = min(name[a], name[b])
                changed = True
    return name


def test_equals_brute_force(spark):
    rng = random.Random(11)
    rows = [(0, None), (1, ""), (2, " \n"), (3, "Few words"), (4, "few  words"), (5, "few"), (6, "few"), (7, "a b c d e")]
    for family in range(12):
        text = [f"w{rng.randint(0, 900)}" for _ in range(rng.choice([6, 30, 90, 300]))]
        for _ in range(rng.choice([1, 2, 30])):
            copy = list(text)
            for _ in range(rng.randint(0, max(1, len(text) // 14))):
                copy[rng.randrange(len(copy))] = f"x{rng.randint(0, 9)}"
            rows.append((len(rows) + family % 3 * 1000, " ".join(copy)))
    sets = {doc: shingles(text) for doc, text in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])]
    want = components(sets, linked)
    got = near_duplicate_groups(spark.createDataFrame([(d, t, "", "") for d, t in rows], SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {d: (len(s), want[d]) for d, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert 0 < len({r.component_id for r in got}) < len(rows)


def test_odd_rows(spark):
    text = "the same text of some words"
    rows = [(None, text, "", ""), (5, text, "", ""), (5, text, "", ""), (6, text, "", ""), (9, "x" * 100_000, "", "")]
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(5, 5), (5, 5), (6, 5), (9, 9)]
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_long_chains(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(60)] + [(100 + rng.randint(0, 40), 100 + rng.randint(0, 40)) for _ in range(30)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    nodes = {n for a, b in links if a != b for n in (a, b)}
    want = components({n for link in links for n in link}, links)
    assert sorted((r.node, r.component) for r in got) == sorted((n, want[n]) for n in nodes)
