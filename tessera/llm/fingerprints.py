"""Fingerprints of documents by consistent weighted sampling, in Spark expressions alone.

A text is a set of words weighted by their counts. Each of 32 slots samples one word with one
level of its weight: gamma-distributed values drawn from a hash of word and slot decide, so two
texts sample the same with a probability equal to their generalised Jaccard similarity, the
sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ordering import with_neighbors
from tessera.session import table_path

GROUPS, SLOTS = 4, 8  # slots are sampled in groups, which keeps the generated code small
WORD_BREAK = r"[ \t\n\x0B\f\r]+"


def _uniform(hashed: Column, bit: int) -> Column:
    return (F.shiftrightunsigned(hashed, bit).bitwiseAND(F.lit(0xFFFFFFFF)).cast("double") + 0.5) * 2.0**-32


def _sample(slot: int) -> Column:
    """The least sampling value of all words; equal values mean the same word and level."""
    first = F.xxhash64("word", "slots", F.lit(slot))
    second = F.xxhash64(first)
    step = -F.ln(_uniform(first, 0) * _uniform(first, 32))  # gamma(2, 1), as is exp(draw)
    draw = F.ln(-F.ln(_uniform(second, 0) * _uniform(second, 32)))
    shift = _uniform(F.xxhash64(second), 0)
    level = F.floor(F.col("weight") / step + shift).cast("double") - shift
    return F.min(draw - step * (level + 1.0)).alias(f"slot{slot}")


def fingerprints(texts: DataFrame, key: list[str]) -> DataFrame:
    """``key`` and ``fingerprint`` (four hexadecimal digits a slot) for each row of ``texts``, whose
    ``key`` must be unique. Texts without words have no row."""
    words = texts.select(*key, F.explode(F.split("text", WORD_BREAK)).alias("word")).where("word <> ''")
    counts = words.select(*key, F.xxhash64("word").alias("word")).groupBy(*key, "word").agg(F.ln(F.count("*").cast("double")).alias("weight"))
    grouped = counts.withColumn("slots", F.explode(F.sequence(F.lit(0), F.lit(GROUPS - 1))))
    sampled = grouped.groupBy(*key, "slots").agg(*[_sample(slot) for slot in range(SLOTS)])
    digits = F.concat(*[F.lpad(F.hex(F.xxhash64(f"slot{slot}").bitwiseAND(F.lit(0xFFFF))), 4, "0") for slot in range(SLOTS)])
    parts = sampled.select(*key, F.struct("slots", digits.alias("digits")).alias("part"))
    return parts.groupBy(*key).agg(F.array_join(F.transform(F.array_sort(F.collect_list("part")), lambda p: p["digits"]), "").alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal slots of two fingerprints. Two empty ones are alike, one is like no other."""
    slots = GROUPS * SLOTS
    same = F.lit(0)
    for slot in range(slots):
        same = same + (F.substring(a, 4 * slot + 1, 4) == F.substring(b, 4 * slot + 1, 4)).cast("int")
    return F.when((a == "") | (b == ""), (a == b).cast("double")).otherwise(same / F.lit(float(slots)))


def fingerprint_documents(docs: DataFrame, edited: Column | None = None) -> DataFrame:
    """Fingerprint each text, an edited copy of it and the next document's text.

    The next document has the next smaller ``doc_id`` (after the smallest comes the largest). The
    edited text has its last half replaced by as many characters from the start of the next
    document. Returns ``doc_id, n_chars, edited_text, fingerprint, edited_fingerprint,
    near_edited, near_next``. ``edited``, an expression over ``edited_text``, takes that column's
    place: a digest, say, is made where the text is, which then needn't be kept. A missing text is empty; texts without words have an empty
    fingerprint. Rows without ``doc_id`` are left out; of rows that repeat a ``doc_id``, the
    first text in order counts. Other columns are ignored.
    """
    docs = docs.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min(F.coalesce("text", F.lit(""))).alias("text"))
    sizes = docs.select("doc_id", F.length("text").alias("size"), F.lit(0).alias("all"))
    placed = with_neighbors(sizes, "all", "doc_id", ["doc_id", "size"])
    ends = placed.agg(F.min_by(F.struct("doc_id", "size"), "doc_id").alias("low"))
    # Whose next document this is, and how many characters that one takes from it.
    taker = placed.crossJoin(ends).select(
        F.col("doc_id").alias("next_id"), F.coalesce("_next_doc_id", "low.doc_id").alias("doc_id"),
        F.floor(F.coalesce("_next_size", "low.size") / 2).cast("int").alias("taken"))
    starts = docs.withColumnRenamed("doc_id", "next_id").join(taker, "next_id").select("doc_id", "taken", F.expr("substring(text, 1, taken)").alias("start"))
    both = docs.join(starts, "doc_id").withColumn("n_chars", F.length("text").cast("long"))
    both = both.withColumn("edited_text", F.expr("concat(substring(text, 1, cast(n_chars as int) - taken), start)"))
    versions = both.select("doc_id", F.explode(F.array(
        F.struct(F.lit(False).alias("edited"), "text"), F.struct(F.lit(True).alias("edited"), F.col("edited_text").alias("text")))).alias("version"))
    printed = fingerprints(versions.select("doc_id", "version.*"), ["doc_id", "edited"]).groupBy("doc_id").agg(
        F.max(F.when(~F.col("edited"), F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(F.col("edited"), F.col("fingerprint"))).alias("edited_fingerprint"))
    # Both sides read the same exchange of texts, and only what is returned of a text goes on from here.
    kept = both.select("doc_id", "n_chars", (F.col("edited_text") if edited is None else edited).alias("edited_text"))
    found = kept.join(printed, "doc_id", "left").na.fill("", ["fingerprint", "edited_fingerprint"]).checkpoint()
    following = found.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    following = taker.select("doc_id", "next_id").join(following, "next_id").drop("next_id")
    found = found.join(following, "doc_id")
    return found.select("doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint",
                        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and their edited copies."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return fingerprint_documents(docs, F.sha2("edited_text", 256)).withColumnRenamed("edited_text", "edited_sha256")
