"""Clean a document collection and pack it for training, one stage after another.

Each stage takes the documents that the stage before it left and returns those to go on with;
``run`` writes every result as Parquet and reads it again, so a stage that fails can be
repeated from its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import SHORTEST, find_benchmark_passages
from tessera.llm.near_duplicates import near_duplicate_groups
from tessera.llm.packing import pack_documents, read_tokenizer
from tessera.llm.repeated_lines import remove_repeated_lines
from tessera.llm.toxicity import REJECT, score_toxicity, train
from tessera.session import run_dir, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier learnt from ``labels`` doesn't reject.

    Rows without ``doc_id`` can't be followed through the stages and are left out here. Missing and
    empty texts pass as texts without words; repeated rows are judged each.
    """
    weights = train(docs, spark.read.parquet(table_path(data_dir, "labels")), F.lit(True))
    # A table's own column ``score`` is set aside under another name.
    known = docs.where("doc_id is not null").withColumnsRenamed({"score": "_own_score"})
    clean = score_toxicity(known, weights).where(F.col("score") < REJECT).drop("score")
    return clean.withColumnsRenamed({"_own_score": "score"}).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without lines that nearly repeat an earlier one; those that lose all their
    text go. Texts that were missing or empty before stay; of a table's own columns only ``n_chars``,
    where there is one, follows the shorter text."""
    own = {name: f"_own_{name}" for name in ("gone", "lines_removed")}
    shorter = remove_repeated_lines(docs.withColumnsRenamed(own))
    shorter = shorter.where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S")).drop("lines_removed")
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return shorter.withColumnsRenamed({there: name for name, there in own.items()}).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id. Texts without words
    are like no other and stay."""
    others = near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item of at least SHORTEST bytes. Shorter items can be
    everyday phrases, so a match with them says nothing about a document."""
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    telling = F.octet_length(F.trim(F.regexp_replace("text", r"\s+", " "))) >= SHORTEST
    found = find_benchmark_passages(docs, items.where(telling))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of the documents, as pieces with their ids. An empty text is its end token."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the packed pieces."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
