"""Group near-duplicate documents by MinHash, confirmed on their full sets of shingles.

One permutation gives the whole signature: a document's shingles fall into bins, the least
hash of a bin is its sample, and an empty bin borrows from a filled one by a fixed random
preference, which keeps the chance of equal bins at the similarity for any number of
shingles. Documents that agree in a band of bins share a bucket. In a bucket only the links
to its smallest document are tested, so tests grow with the documents and not with their
pairs. Buckets that still hold several components afterwards are searched again, so that no
link between two members is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.blocks import over_batches
from tessera.llm.words import mix, split_words, stable_order, text_bytes, window_hashes
from tessera.operators.components import connected_components
from tessera.session import checkpoint_dir, table_path

SHINGLE = 5
SIMILARITY = 0.75
BANDS, ROWS = 64, 6  # two documents at the least similarity meet in no band once in 280,000 cases
BINS = BANDS * ROWS
LIKELY = 0.6  # signatures of a linked pair agree in fewer bins once in 10^10 cases
STAR = 256  # members tested in one group
TILE = 1 << 18  # shingles of a family's part
SIGNATURES = "doc_id long, n_shingles long, set_low long, set_high long, signature binary"

_PREFERENCE = np.argsort(np.random.default_rng(20).random((BINS, BINS)), axis=1).astype(np.int16)
np.fill_diagonal(_PREFERENCE, -1)


def shingles(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text's five-word shingles, in order, and their texts' row
    numbers; a shorter text is one shingle."""
    words = split_words(texts, lower=True)
    row = words.row
    hashes, at = window_hashes(words, SHINGLE)
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    whole = np.zeros(len(short), np.uint64)
    for k in range(SHINGLE - 1):
        there = counts[short] > k
        whole[there] = mix(whole[there] + np.uint64(k + 1) + words.hashes[words.first[short[there]] + k])
    hashes, row = np.r_[hashes, whole], np.r_[row[at], short]
    order = stable_order(np.argsort(hashes), row)
    hashes, row = hashes[order], row[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])][:len(hashes)]
    return hashes[new], row[new]


def shingle_sets(texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """An array of distinct shingle hashes for each text."""
    hashes, row = shingles(texts)
    return np.split(hashes, np.searchsorted(row, np.arange(1, len(texts)))) if len(texts) else []


def signature(hashes: np.ndarray) -> np.ndarray:
    """One byte for each bin of a set that isn't empty."""
    bins = ((hashes >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, bins[1:] != bins[:-1]])  # hashes are sorted, so bins are too
    least = mix(hashes[first])
    return (least[_PREFERENCE[:, bins[first]].argmin(axis=1)] if len(first) < BINS else least).astype(np.uint8)


def _sign(batch: pa.RecordBatch) -> pa.Table:
    sets = shingle_sets(batch["text"])
    return pa.table({
        "doc_id": batch["doc_id"], "n_shingles": pa.array(map(len, sets), pa.int64()),
        "set_low": pa.array([int(s.sum().view(np.int64)) for s in sets], pa.int64()),
        "set_high": pa.array([int(mix(s).sum().view(np.int64)) for s in sets], pa.int64()),
        "signature": pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary()),
    })


def _bands(batch: pa.RecordBatch) -> pa.Table:
    """A row for each document and band; the band's number and bytes name the bucket."""
    wide = np.zeros((batch.num_rows, BANDS, 8), np.uint8)
    wide[:, :, :ROWS] = text_bytes(batch["signature"])[0].reshape(-1, BANDS, ROWS)
    wide[:, :, 6] = np.arange(BANDS)
    return pa.table({"bucket": pa.array(wide.reshape(-1).view(np.int64)), "doc": pa.array(np.repeat(batch["doc"].to_numpy(), BANDS))})


def alike(a: np.ndarray, b: np.ndarray) -> bool:
    both = np.concatenate([a, b])
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= round(100 * SIMILARITY) * (len(both) - common)


def _confirm(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of ``pairs (a, b)`` whose full shingle sets are similar enough. The pairs of a
    common ``a`` are tested together, in groups of bounded size."""
    sizes = pairs.groupBy("a").agg(F.ceil(F.count("*") / STAR).cast("int").alias("groups"))
    members = pairs.join(sizes, "a").select("a", F.pmod(F.xxhash64("b"), "groups").cast("int").alias("part"), F.col("b").alias("doc_id"))
    centres = sizes.select("a", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("part"), F.col("a").alias("doc_id"))

    def test(table: pa.Table) -> pa.Table:
        ids, sets = table["doc_id"].to_pylist(), shingle_sets(table["text"])
        centre = table["a"][0].as_py()
        middle = sets[ids.index(centre)]
        linked = [i for i, s in zip(ids, sets, strict=True) if i != centre and alike(middle, s)]
        return pa.table({"a": pa.array([centre] * len(linked), pa.int64()), "b": pa.array(linked, pa.int64())})

    return members.union(centres).join(docs, "doc_id").groupBy("a", "part").applyInArrow(test, "a long, b long")


def in_tiles(members: DataFrame, group: str, member: str, weight: str, most: int) -> DataFrame:
    """Deal each group into parts of about ``most`` in ``weight``, and let part i meet each part
    j >= i in a tile of its own (``i, j``). ``side`` is 1 for the members of part j, if that is
    another part. Any two members meet in one tile, and no tile grows with its group."""
    parts = members.groupBy(group).agg(F.ceil(F.sum(weight) / most).cast("int").alias("parts"))
    dealt = members.join(parts, group).withColumn("own", F.pmod(F.xxhash64(member), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.select(*members.columns, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                        (F.col("own") > F.col("other")).cast("int").alias("side"))


def common_tokens(tokens: np.ndarray, row: np.ndarray, rows: int) -> Callable[[int], np.ndarray]:
    """A function that counts the tokens which one row's set shares with each row's."""
    code = np.unique(tokens, return_inverse=True)[1]
    cut = np.searchsorted(row, np.arange(rows + 1))
    there = np.zeros(len(code), np.int32)

    def count(i: int) -> np.ndarray:
        own = code[cut[i]:cut[i + 1]]
        there[own] = 1
        total = np.r_[0, np.cumsum(there[code])]
        there[own] = 0
        return total[cut[1:]] - total[cut[:-1]]

    return count


def _rivals(table: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Members outside a tile's largest component, each with those of other components it meets here."""
    component, side = np.unique(table["component"].to_numpy(), return_inverse=True)[1], table["side"].to_numpy()
    for i in np.flatnonzero(component != np.bincount(component).argmax()):
        yield i, np.flatnonzero((component != component[i]) & ((side != side[i]) | (side.max() == 0)))


def _joined(doc: np.ndarray, found: Iterator[tuple[int, np.ndarray]]) -> pa.Table:
    """Links that connect what ``found`` connects, at most one for each document."""
    first = np.arange(len(doc))
    for i, others in found:
        met = np.unique(first[np.r_[i, others]])
        if len(met) > 1:
            first[np.isin(first, met)] = met[0]
    moved = np.flatnonzero(first != np.arange(len(doc)))
    return pa.table({"a": pa.array(doc[first[moved]]), "b": pa.array(doc[moved])})


def _join_close(table: pa.Table) -> pa.Table:
    """Connect documents of different components that have close signatures."""
    signs = text_bytes(table["signature"])[0].reshape(-1, BINS)
    close = ((i, others[(signs[others] == signs[i]).sum(axis=1) >= LIKELY * BINS]) for i, others in _rivals(table))
    return _joined(table["doc"].to_numpy(), close)


def _join_alike(table: pa.Table) -> pa.Table:
    """Connect documents of different components whose full sets are similar enough."""
    tokens, row = shingles(table["text"])
    size, common = np.bincount(row, minlength=table.num_rows), common_tokens(tokens, row, table.num_rows)

    def linked() -> Iterator[tuple[int, np.ndarray]]:
        for i, others in _rivals(table):
            both = common(i)[others]
            yield i, others[100 * both >= round(100 * SIMILARITY) * (size[i] + size[others] - both)]

    return _joined(table["doc"].to_numpy(), linked())


def _missed_links(buckets: DataFrame, classes: DataFrame, links: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between members of a bucket that aren't linked to the same document so far.

    Close signatures first tell which documents may be linked at all; these form families,
    and full sets are compared within a family. Both steps return connections and no pairs, so
    that a large group of copies with few links makes no more rows than it has members.
    """
    centre = links.groupBy(F.col("b").alias("doc")).agg(F.min("a").alias("component"))
    known = classes.join(centre, "doc", "left").select(
        "doc", "n_shingles", "signature", F.coalesce("component", "doc").alias("component"), F.lit(1).alias("one"))
    placed = buckets.where("n > 2").select("bucket", "doc").join(known.drop("signature", "n_shingles"), "doc")
    tiles = in_tiles(placed, "bucket", "doc", "one", 1000).join(known.select("doc", "signature"), "doc")
    families = connected_components(tiles.groupBy("bucket", "i", "j").applyInArrow(_join_close, "a long, b long"))
    members = families.select(F.col("node").alias("doc"), F.col("component").alias("family")).join(known.drop("signature", "one"), "doc")
    tiles = in_tiles(members, "family", "doc", "n_shingles", TILE).join(docs.withColumnRenamed("doc_id", "doc"), "doc")
    return tiles.groupBy("family", "i", "j").applyInArrow(_join_alike, "a long, b long")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Link documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or
    more, and name each group of linked documents by its smallest ``doc_id``.

    Returns ``doc_id, n_shingles, component_id, kept`` per row; one document of a group is
    kept. Words are lower-cased (A-Z). Missing and blank texts have no shingle and are linked
    with nothing. Rows without ``doc_id`` are left out; rows that repeat a ``doc_id`` count as
    one document. Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    signed = docs.mapInArrow(over_batches(_sign), SIGNATURES).checkpoint()
    same = ["n_shingles", "set_low", "set_high"]
    classes = signed.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("doc"), F.first("signature").alias("signature")).checkpoint()
    buckets = classes.select("doc", "signature").mapInArrow(over_batches(_bands), "bucket long, doc long")
    stars = buckets.groupBy("bucket").agg(F.min("doc").alias("a"), F.count("*").alias("n")).where("n > 1")
    buckets = buckets.join(stars, "bucket").checkpoint()  # without those of a single document
    pairs = buckets.where("doc <> a").select("a", F.col("doc").alias("b")).distinct().checkpoint()
    links = _confirm(pairs, docs).checkpoint()
    named = connected_components(links.union(_missed_links(buckets, classes, links, docs)))
    named = classes.join(named, F.col("doc") == F.col("node"), "left").select(*same, F.coalesce("component", "doc").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return signed.drop("signature").join(named, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(spark.read.parquet(table_path(data_dir, "documents")))
