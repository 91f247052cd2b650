"""Near-duplicate documents by one-permutation MinHash, with links confirmed on whole shingle sets.

1. Each document's distinct word shingles are hashed once. Their hashes fall
   into BINS equal ranges, and the least hash of each range is the signature;
   an empty range takes the value of another one, picked by a hash that all
   documents share (optimal densification).
2. Documents with equal shingle sets form a class, represented by its
   smallest id. Only representatives are compared.
3. Signatures are cut into bands. Representatives that agree in a band share
   a bucket, and each bucket proposes its members' links to one centre only,
   so the number of candidates follows the number of rows.
4. Candidates are confirmed on their whole shingle sets. Where a bucket's
   members are then still in several components, the centre did not speak for
   all of them: these documents are joined exactly on their rarest shingles.
   So a link is missed only if two documents share no bucket; for a
   similarity of 0.8, that is one pair in 190,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picsift.llm.components import components
from picsift.llm.staging import staged, table
from picsift.llm.text_arrays import mix, range_hashes, shingle_sets, slices

#: 40 bands of six: unlike documents rarely share a bucket, however many there are.
BINS = 240
BAND_ROWS = 6

_bin_edges = np.arange(BINS, dtype=np.uint64) * np.uint64(2**64 // BINS)


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The densified signature of each non-empty sorted set of hashes."""
    found = np.zeros((len(sets), BINS), np.uint64)
    full = np.zeros((len(sets), BINS), bool)
    for i, hashes in enumerate(sets):
        at = np.searchsorted(hashes, _bin_edges)
        full[i] = np.diff(at, append=len(hashes)) > 0
        found[i, full[i]] = hashes[at[full[i]]]
    values, open_bins, attempt = found.copy(), ~full, 0
    while open_bins.any():
        attempt += 1
        donors = (mix(np.arange(BINS, dtype=np.uint64) + np.uint64(attempt * BINS)) % np.uint64(BINS)).astype(int)
        filled = open_bins & full[:, donors]
        values[filled] = found[:, donors][filled]
        open_bins &= ~filled
    return values


def _band_hashes(signatures: np.ndarray) -> np.ndarray:
    """One hash for each band; it covers the band's number, so bands don't share buckets."""
    numbered = mix(signatures + np.arange(BINS, dtype=np.uint64))
    starts = np.arange(0, numbered.size, BAND_ROWS)
    return range_hashes(numbered.ravel(), starts, starts + BAND_ROWS).view(np.int64)


def _sign(n_words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = list(shingle_sets(part["text"], n_words))
            sizes = np.array([len(s) for s in sets])
            bands = _band_hashes(_signatures([s for s in sets if len(s)])) if sizes.any() else np.zeros(0, np.int64)
            ends = np.concatenate(([0], np.cumsum((sizes > 0) * (BINS // BAND_ROWS))))
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"],
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bands)),
                ],
                ["doc_id", "n_shingles", "sum_a", "sum_b", "bands"],
            )

    return sign


def _list_shingles(n_words: int):
    def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = list(shingle_sets(part["text"], n_words))
            ends = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
            values = np.concatenate(sets).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))],
                ["doc_id", "shingles"],
            )

    return list_shingles


def _shingles_of(ids: DataFrame, texts: DataFrame, n_words: int) -> DataFrame:
    """``doc_id, shingles`` of the texts whose doc_id is in ``ids``."""
    listed = texts.join(ids, "doc_id", "left_semi").mapInArrow(
        _list_shingles(n_words), "doc_id long, shingles array<long>"
    )
    return staged(listed, "shingles")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets have an intersection of at least ``percent`` of their union."""
    joined = pairs.join(sets.toDF("a", "shingles_a"), "a").join(sets.toDF("b", "shingles_b"), "b")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - F.col("shared")
    return joined.withColumn("shared", shared).where(100 * F.col("shared") >= percent * union).select("a", "b")


def _rare_shingle_pairs(sets: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Every pair of documents in different components that can be similar enough, by prefix filtering.

    With each set in one common order, rare shingles first, two similar sets
    must share a shingle so early that enough others can follow it in both.
    Edited copies differ in rare shingles, so few pairs pass.
    """
    rows = sets.select("doc_id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    counts = rows.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    early = (
        rows.join(counts, "shingle")
        .groupBy("doc_id", "size")
        .agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("common"))
        .withColumn("alone", F.col("size") - F.size("common"))
        # A set as large needs 2t / (1 + t) of its shingles in common, a larger one t of its own.
        .withColumn("reach", F.expr(f"size - cast(ceil(size * {percent}D / 100 - 1e-9) as int) + 1 - alone"))
        .where("reach > 0")
        .select("doc_id", "size", "alone", F.posexplode(F.expr("slice(common, 1, reach)")))
        .join(labels, "doc_id")
        .select("doc_id", "component", "size", F.expr("size - alone - pos").alias("left"), "col.shingle")
    )
    early = staged(early, "early_shingles")
    # The smaller set of a pair needs more of its shingles to follow. Pages of one template that
    # are just too different fail this by themselves, so they never meet.
    x = early.where(f"{100 + percent} * left >= {2 * percent} * size").alias("x")
    y = early.alias("y")
    return (
        x.join(y, "shingle")
        .where("(x.size, x.doc_id) < (y.size, y.doc_id) and x.component != y.component")
        .where(f"{100 + percent} * least(x.left, y.left) >= {percent} * (x.size + y.size)")
        .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
        .distinct()
    )


def _bucket_links(rows: DataFrame, texts: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Confirmed links that join all similar documents that share a bucket; ``rows``: doc_id, bucket."""
    spans = rows.groupBy("bucket").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last"))
    rows = staged(rows.join(spans.where("centre != last"), "bucket"), "buckets")
    from_first = rows.where("centre != doc_id").select(F.col("centre").alias("a"), F.col("doc_id").alias("b"))
    from_last = rows.where("last != doc_id").select("doc_id", "last")
    pairs = staged(from_first.union(from_last).distinct(), "stars")
    sets = _shingles_of(rows.select("doc_id").distinct(), texts, n_words)
    links = staged(_confirmed(pairs, sets, percent), "star_links")

    reached = components(links).toDF("doc_id", "component")
    rows = rows.join(reached, "doc_id", "left").select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    spans = rows.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
    # Up to three members have all met.
    open_buckets = spans.where("low != high and n > 3").select("bucket")
    labels = staged(rows.join(open_buckets, "bucket").select("doc_id", "component").distinct(), "open")
    more = _rare_shingle_pairs(sets.join(labels, "doc_id", "left_semi"), labels, percent)
    return links.union(_confirmed(more, sets, percent))


def near_duplicates(documents: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``documents`` (doc_id, text).

    Words are runs without ASCII white space, A-Z read as a-z. Two documents
    are linked when the Jaccard similarity of their sets of ``n_words``-word
    shingles is at least ``percent`` hundredths; ``component_id`` is the
    smallest doc_id that links reach, and ``kept`` marks the document that
    has it. A text of fewer words has one shingle, all its words. Null and
    blank texts have none and stay alone. Rows that repeat a doc_id are one
    document, and all of them come back; a row without doc_id comes back
    with a null component, kept. Other columns are ignored.
    """
    texts = documents.select("doc_id", "text")
    signed = staged(
        texts.mapInArrow(
            _sign(n_words), "doc_id long, n_shingles long, sum_a long, sum_b long, bands array<long>"
        ),
        "signatures",
    )
    same_set = ["n_shingles", "sum_a", "sum_b"]
    known = signed.where("doc_id is not null and n_shingles > 0")
    classes = known.groupBy(same_set).agg(F.min("doc_id").alias("first_id"))
    copies = known.select("doc_id", *same_set).join(classes, same_set).select("first_id", "doc_id")
    links = copies.where("first_id != doc_id")

    firsts = known.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    found = _bucket_links(firsts.select("doc_id", F.explode("bands").alias("bucket")), texts, n_words, percent)
    reached = components(links.union(found)).toDF("doc_id", "component_id")
    component = F.coalesce("component_id", "doc_id")
    return (
        signed.select("doc_id", "n_shingles")
        .join(reached, "doc_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.expr("doc_id is null or doc_id = component_id"))
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table by two-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), n_words=2)
