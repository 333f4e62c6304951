"""Wiki dump -> link graph -> PageRank.

Pages are parsed batch by batch inside Spark tasks; links are extracted with a regular expression;
the graph is a pair of tables ``nodes(title)`` and ``edges(src, dst)``. PageRank runs a
fixed number of damped steps as joins and aggregations, with the edges cached once
(co-partitioned with the ranks) and the rank lineage checkpointed every few steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.partitioning import widen
from tessera.session import checkpoint_dir, run_dir
from tessera.sources.files import read_wiki_dump
from tessera.sources.sinks import write_adjacency, write_report, write_wiki_dump
from tessera.sources.tables import read_wiki

# A link is [[ + the shortest run without a line break ending at the first | or ]].
LINK_PATTERN = r"\[\[(.*?)(\||\]\])"
DAMPING = 0.85
STEPS = 8
REPORT_FACTOR = 5.0


def normalize_title(c: str | Column) -> Column:
    """Strip leading/trailing code points <= 32, then spaces become underscores; case is kept."""
    c = F.col(c) if isinstance(c, str) else c
    stripped = F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    return F.translate(stripped, " ", "_")


def _first_text(root: ElementTree.Element, name: str) -> str | None:
    """Text of the first element of that name, in any namespace."""
    found = root.find(".//{*}" + name)
    return None if found is None else "".join(found.itertext())


def _read_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        titles, texts = [], []
        for page in batch["page_xml"].to_pylist():
            try:
                root = ElementTree.fromstring(page or "")
            except ElementTree.ParseError:
                root = ElementTree.Element("")
            found = (_first_text(root, "title"), _first_text(root, "text")) if root.tag.rpartition("}")[2] == "page" else (None, None)
            title, text = (None, None) if None in found else found
            titles.append(title)
            texts.append(text)
        yield pa.record_batch([batch["page_id"], pa.array(titles, pa.string()), pa.array(texts, pa.string())], names=["page_id", "title", "text"])


def read_records(raw: DataFrame) -> DataFrame:
    """(page_id, title, text) of all ``page_xml`` records: the first title and the first text element
    anywhere inside the page. Both are null for a record that isn't a well-formed page with both."""
    return widen(raw).select("page_id", "page_xml").mapInArrow(_read_elements, "page_id long, title string, text string")


def parse_pages(raw: DataFrame) -> DataFrame:
    """The records of ``read_records`` that have a title and a text."""
    return read_records(raw).where("title is not null")


def _write_pages(records: DataFrame, out: str) -> DataFrame:
    """Write the read records and the number of skipped ones; returns the pages."""
    records.write.mode("errorifexists").parquet(out + "/pages")
    written = records.sparkSession.read.parquet(out + "/pages")
    written.where("title is null").agg(F.count(F.lit(1)).alias("skipped")).write.mode("errorifexists").json(out + "/skipped")
    return written.where("title is not null")


def wiki_page_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed pages; the number of skipped records is written beside them."""
    return _write_pages(read_records(read_wiki(spark, data_dir)), run_dir(spark, "wiki_page_parse"))


def wiki_dump_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles and texts read from a dump file, which is first written from the pages' records."""
    out = run_dir(spark, "wiki_dump_ingest")
    write_wiki_dump(read_wiki(spark, data_dir), out + "/dump")
    records = read_wiki_dump(spark, out + "/dump").withColumn("page_id", F.lit(None).cast("long"))
    return _write_pages(read_records(records), out).select("title", "text")


def page_links(pages: DataFrame) -> DataFrame:
    """(page_id, src, dst) per link occurrence, and (page_id, src, null) for a page without links."""
    links = pages.select("page_id", normalize_title("title").alias("src"),
                         F.explode_outer(F.regexp_extract_all("text", F.lit(LINK_PATTERN), 1)).alias("_raw"))
    return links.select("page_id", "src", normalize_title("_raw").alias("dst"))


def extract_links(pages: DataFrame) -> DataFrame:
    """One row per link occurrence with normalised source and target titles."""
    return page_links(pages).where(F.col("dst").isNotNull() & (F.col("dst") != ""))


def graph(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): distinct normalised titles, and distinct non-self links to existing nodes.

    The page texts are parsed once into a compact link table (titles only), which is
    checkpointed and then read for both the nodes and the edges.
    """
    checkpoint_dir(pages.sparkSession)
    links = page_links(pages).select("src", "dst").checkpoint(eager=True)
    nodes = links.select(F.col("src").alias("title")).distinct()
    kept = links.where(F.col("dst").isNotNull() & (F.col("dst") != "") & (F.col("src") != F.col("dst")))
    edges = kept.distinct().join(nodes.withColumnRenamed("title", "dst"), "dst", "left_semi").select("src", "dst")
    return nodes, edges


def wiki_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return graph(parse_pages(read_wiki(spark, data_dir)))


def wiki_link_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per wiki link occurrence with normalised source and target titles."""
    return extract_links(parse_pages(read_wiki(spark, data_dir)))


def wiki_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct links between existing pages, without self-links."""
    return wiki_graph(spark, data_dir)[1]


def wiki_node_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of nodes of the link graph (distinct normalised titles), the N of the ranking."""
    nodes, _ = wiki_graph(spark, data_dir)
    return nodes.agg(F.count(F.lit(1)).alias("n_nodes"))


def adjacency(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    per_src = edges.groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("targets"))
    empty = F.array().cast("array<string>")
    return (nodes.join(per_src.withColumnRenamed("src", "title"), "title", "left")
            .select("title", F.coalesce("targets", empty).alias("targets")))


def wiki_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole link job: dump -> adjacency table and text lines (title, then its targets)."""
    adj = adjacency(*wiki_graph(spark, data_dir))
    out = run_dir(spark, "wiki_adjacency")
    adj.write.mode("errorifexists").parquet(out + "/adjacency.parquet")
    written = spark.read.parquet(out + "/adjacency.parquet")
    write_adjacency(written, out + "/graph")
    return written


# --------------------------------------------------------------------------- PageRank

def pagerank_ranks(nodes: DataFrame, edges: DataFrame, steps: int = STEPS, damping: float = DAMPING,
                   checkpoint_every: int = 4) -> tuple[dict[int, DataFrame], int]:
    """Ranks after each step, r'(v) = (1 - d)/N + d * sum r(u)/out(u); sinks pass nothing on.

    Returns ({step: ranks}, N). Edges carry their source's out-degree and are cached,
    hash-partitioned on the source like the ranks, so each step shuffles only the
    per-target partial sums.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    n = nodes.count()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    weighted = (edges.join(out_deg, "src").withColumnRenamed("src", "title")
                .repartition(parts, "title").persist())
    nodes = nodes.repartition(parts, "title").persist()
    ranks = nodes.withColumn("rank", F.lit(1.0 / n) if n else F.lit(0.0))
    history = {}
    for step in range(1, steps + 1):
        votes = (ranks.join(weighted, "title")
                 .groupBy(F.col("dst").alias("title"))
                 .agg(F.sum(F.col("rank") / F.col("_out")).alias("_in")))
        ranks = nodes.join(votes, "title", "left").select(
            "title", (F.lit((1 - damping) / max(n, 1)) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank"))
        if step % checkpoint_every == 0 or step == steps or step == 1:
            ranks = ranks.checkpoint(eager=True)
        history[step] = ranks
    weighted.unpersist()
    nodes.unpersist()
    return history, n


def pagerank_first_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks after one damped step from uniform ranks."""
    history, _ = pagerank_ranks(*wiki_graph(spark, data_dir), steps=1)
    return history[1]


def wiki_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks after exactly eight damped steps; sink rank is not redistributed."""
    history, _ = pagerank_ranks(*wiki_graph(spark, data_dir))
    return history[STEPS]


def rank_report(ranks: DataFrame, n: int, factor: float = REPORT_FACTOR) -> DataFrame:
    return ranks.where(F.col("rank") > F.lit(factor / n) if n else F.lit(False))


def pagerank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages above five times the uniform rank after steps 1 and 8, written as ordered reports."""
    history, n = pagerank_ranks(*wiki_graph(spark, data_dir))
    out = run_dir(spark, "pagerank_report")
    spark.createDataFrame([(n,)], "n_nodes long").coalesce(1).write.mode("errorifexists").csv(out + "/num_nodes")
    order = [F.desc("rank"), F.asc("title")]
    reports = []
    for step in (1, STEPS):
        rep = rank_report(history[step], n).select(F.lit(step).alias("step"), "title", "rank")
        write_report(rep.select("title", "rank"), out + f"/iter{step}", order)
        reports.append(rep)
    return reports[0].unionByName(reports[1])


def wiki_missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles that links ask for and no page has, with the number of pages that ask."""
    checkpoint_dir(spark)
    links = page_links(parse_pages(read_wiki(spark, data_dir))).select("src", "dst").distinct().checkpoint()
    wanted = links.where("dst <> ''").join(links.select(F.col("src").alias("dst")).distinct(), "dst", "left_anti")
    return wanted.groupBy(F.col("dst").alias("title")).agg(F.count(F.lit(1)).alias("n_pages"))


# --------------------------------------------------------------------------- search

RESULTS = 10
WORD = r"[\p{L}\p{Nd}]+"


def search_index(pages: DataFrame, ranks: DataFrame, results: int = RESULTS) -> DataFrame:
    """(word, place, title, rank): for each word the highest-ranked pages that hold it.

    Words are runs of letters and digits in lower case. Pages with one normalised title count
    as one. Each task keeps only its best pages of a word, so words that most pages hold stay small.
    """
    words = F.regexp_extract_all(F.concat_ws(" ", "title", "text"), F.lit(WORD), 0)
    held = pages.select(normalize_title("title").alias("title"), F.explode(F.array_distinct(F.transform(words, F.lower))).alias("word"))
    # A title's words come together on the exchange that removes its repeats, and its rank joins there.
    ranked = held.distinct().join(ranks, "title")
    best = Window.partitionBy("word").orderBy(F.round("rank", 12).desc(), "title")
    return ranked.withColumn("place", F.row_number().over(best)).where(F.col("place") <= results).select("word", "place", "title", "rank")


def wiki_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-ranked pages for every word of the wiki, written in the order of the words."""
    pages = parse_pages(read_wiki(spark, data_dir))
    history, _ = pagerank_ranks(*graph(pages))
    out = run_dir(spark, "wiki_search_index") + "/words"
    index = search_index(pages, history[STEPS])
    # Files hold ranges of words, so a look-up reads the one whose range fits.
    index.repartitionByRange("word").sortWithinPartitions("word", "place").write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
