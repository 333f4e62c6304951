import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tessera.llm.packing import LENGTH, pack_documents, plan_sequences, read_tokenizer


def check(pieces):
    """Each token of each document in one piece; sequences gapless and full or a power of two."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for group, key in ((by_doc, "start"), (by_sequence, "offset")):
        for rows in group.values():
            at = 0
            for r in sorted(rows, key=lambda r: r[key]):
                assert r[key] == at and r.length > 0
                at += r.length
            assert at == rows[0].doc_tokens if key == "start" else at <= LENGTH and at & (at - 1) == 0
    return {doc: np.frombuffer(b"".join(p.ids for p in sorted(rows, key=lambda p: p.start)), "<u4").tolist() for doc, rows in by_doc.items()}


def test_all_documents(spark, sf01):
    tokenizer_json = read_tokenizer(os.environ["TOKENIZER_DIR"])
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    ids = check(pack_documents(docs, tokenizer_json).collect())
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rows = docs.collect()
    assert ids == {r.doc_id: [*e.ids, 2] for r, e in zip(rows, tokenizer.encode_batch([r.text for r in rows], add_special_tokens=False), strict=True)}


def test_odd_texts(spark):
    texts = [None, "", " \n", "don't it's", "É à ΑΣ İ", "a<|endoftext|>b", "日本 \x1c   x y", "12ab $$!", "w" * 30_000, "the same", "the same " * 9000]
    tokenizer_json = read_tokenizer(os.environ["TOKENIZER_DIR"])
    schema = "doc_id long, text string, start string, block string"
    ids = check(pack_documents(spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], schema), tokenizer_json).collect())
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert ids == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    twice = pack_documents(spark.createDataFrame([(1, "a", "", ""), (1, "a", "", ""), (None, "a", "", "")], schema), tokenizer_json).collect()
    assert sum(p.length for p in twice) == 6
    assert pack_documents(spark.createDataFrame([], schema), tokenizer_json).collect() == []


def test_most_documents_stay_whole():
    lengths = np.random.default_rng(1).lognormal(6, 1, 3000).astype(int) + 1
    sequences = plan_sequences(lengths)
    assert sum(n for s in sequences for _, _, n in s) == lengths.sum()
    assert len({d for s in sequences for d, _, n in s if n == lengths[d]}) > 0.85 * len(lengths)
