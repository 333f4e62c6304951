import hashlib
import os
import re

from pyspark.sql import functions as F

from tessera.llm.infill import arrange_documents, infill_documents, restored_text


def expected(doc_id, text):
    """Plain form of the rule, with a regular expression and string slices."""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90 or doc_id is None:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_all_documents(spark, sf01):
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf01, "documents.parquet")).collect()}
    rows = infill_documents(spark, sf01).collect()
    assert len(rows) == len(texts)
    for r in rows:
        *facts, output = expected(r.doc_id, texts[r.doc_id])
        assert tuple(r) == (r.doc_id, *facts, sha256(output), sha256(texts[r.doc_id] or ""))
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_odd_texts(spark):
    # Made-up texts: marks, halves of marks at every edge, wide characters, long runs.
    parts = [None, "", " ", "a", "<", ">", "<P", "P>", "S><", "<M> x", "a<S>b", "é", "日本語 text", "\U0001f600!", "ab\r\n\tcd", "x" * 50_000, "é z" * 30_000]
    rows = [(i, text, "other", i) for i, text in enumerate(parts * 12)] + [(3, "twice", "", 0), (3, "twice", "", 0), (None, "no id", "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, Output long")
    arranged = arrange_documents(docs)
    assert arranged.columns == ["doc_id", "text", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"]
    got = arranged.withColumn("back", restored_text(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, r.text)
        assert r.output_sha256 == sha256(r.output) and r.back == (r.text or "")
    assert arrange_documents(docs.limit(0)).collect() == []
