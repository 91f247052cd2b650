"""Drop lines that repeat across many documents, such as menus, licence headers and boilerplate.

Lines are normalised, hashed and exploded; the hashes found in enough
documents are joined back to the documents that hold them, and each text is
put together again from the lines left, in their order. Only hashes are
shuffled by line; a line that a large share of the documents holds is counted
in each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picsift.llm.staging import staged, table
from picsift.llm.text_arrays import fold, slices, spelled_hashes, text_bytes, word_ranges


def line_keys(texts: pa.Array, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of each line's key, whether the key is long enough, and the index of each text's first line.

    A line's key is the line without ASCII white space at its ends, A-Z read as a-z.
    """
    data, offsets = text_bytes(texts)
    breaks = np.flatnonzero(data == ord("\n"))
    starts = np.sort(np.concatenate((offsets[:-1], breaks + 1)))
    ends = np.sort(np.concatenate((breaks, offsets[1:])))
    first = np.arange(len(offsets)) + np.searchsorted(breaks, offsets)
    word_starts, word_ends, _ = word_ranges(data, offsets)
    low, high = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
    written = np.flatnonzero(low < high)
    key_starts, key_ends = word_starts[low[written]], word_ends[high[written] - 1]
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    keys, long_enough = np.zeros(len(starts), np.int64), np.zeros(len(starts), bool)
    keys[written] = spelled_hashes(fold(data), key_starts, key_ends).view(np.int64)
    long_enough[written] = points[key_ends] - points[key_starts] >= min_chars
    return keys, long_enough, first


def _distinct_keys(min_chars: int):
    def distinct_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            keys, long_enough, first = line_keys(part["text"], min_chars)
            own = [np.unique(keys[a:b][long_enough[a:b]]) for a, b in zip(first, first[1:])]
            ends = np.concatenate(([0], np.cumsum([len(x) for x in own])))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(own)))],
                ["doc_id", "keys"],
            )

    return distinct_keys


def _without(min_chars: int):
    @F.arrow_udf("struct<text: string, n_dropped: long>")
    def without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        new_texts, counts = [], []
        for text, keys in zip(texts, dropped):
            if not text.is_valid or not keys.is_valid:
                new_texts.append(None)
                counts.append(None)
                continue
            own, long_enough, _ = line_keys(pa.array([text], pa.string()), min_chars)
            keep = ~(long_enough & np.isin(own, keys.values.to_numpy()))
            lines = text.as_py().split("\n")
            new_texts.append("\n".join(lines[i] for i in np.flatnonzero(keep)))
            counts.append(len(lines) - int(keep.sum()))
        return pa.StructArray.from_arrays([pa.array(new_texts, pa.string()), pa.array(counts, pa.int64())], ["text", "n_dropped"])

    return without


def drop_repeated_lines(documents: DataFrame, min_documents: int = 3, min_chars: int = 20) -> DataFrame:
    """All rows and columns of ``documents``, ``text`` without repeated lines, with ``n_dropped``.

    A line whose key (see ``line_keys``) has at least ``min_chars`` code
    points and occurs under at least ``min_documents`` different doc_ids stays
    only in the largest of them. All other lines stay, joined by line feeds;
    a text without dropped lines, null included, stays as it is. Rows that
    repeat a doc_id are one document; rows without doc_id don't count and
    stay unchanged. A column ``n_dropped`` of the input is replaced.
    """
    lines = staged(
        documents.where("doc_id is not null and text is not null")
        .select("doc_id", "text")
        .mapInArrow(_distinct_keys(min_chars), "doc_id long, keys array<long>"),
        "line_keys",
    ).select("doc_id", F.explode("keys").alias("key"))
    frequent = lines.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents).select("key")
    # Dealt out by document too, so that no task has to hold all rows of one line, and the join may split them.
    held = staged(lines.join(frequent, "key").repartition("key", "doc_id").distinct(), "frequent_lines")
    keepers = (
        held.groupBy("key")
        .agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
        .where(F.col("n") >= min_documents)
        .select("key", "keeper")
    )
    dropped = held.join(keepers, "key").where("doc_id != keeper").groupBy("doc_id").agg(F.collect_list("key").alias("keys"))

    joined = documents.drop("n_dropped").alias("d").join(dropped.alias("r"), F.expr("d.doc_id = r.doc_id"), "left")
    # Texts that stay as they are don't go through Python.
    changed = _without(min_chars)(F.expr("case when r.keys is not null then d.text end"), "r.keys")
    joined = joined.select("d.*", changed.alias("__changed"))
    return joined.withColumns(
        {
            "text": F.coalesce("__changed.text", "text"),
            "n_dropped": F.coalesce("__changed.n_dropped", F.lit(0).cast("long")),
        }
    ).drop("__changed")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What line deduplication leaves of each document: line counts and a digest of the text."""
    documents = table(spark, folder, "documents").select(
        "doc_id", "text", (F.regexp_count(F.coalesce("text", F.lit("")), F.lit("\n")) + 1).cast("long").alias("n_lines")
    )
    return drop_repeated_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
