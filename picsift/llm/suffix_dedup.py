"""Find passages that several documents share, with a sparse suffix array spread over the cluster.

Only the suffixes that begin at minimisers are kept: positions picked by the
text around them, so that equal passages keep the same ones. They are range
partitioned and sorted by their first words, then by document. A passage that
a large share of the documents holds is thus spread over many tasks. Each
suffix is compared with its neighbours of other documents only. Where more
than two begin alike, all windows of the least length around them are sorted
too, and each is compared with an equal one. Every match is extended to both
sides in the two whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from picsift.llm.staging import staged, table
from picsift.llm.text_arrays import fold, range_hashes, slices, text_bytes, word_hashes, word_ranges

#: Words of the shortest passage that is reported.
MIN_WORDS = 50
#: A minimiser is the least hash of GRAM words among SPAN neighbouring ones.
GRAM, SPAN = 8, 24
#: A shared passage has a minimiser among its first SPAN words, so this many of its words follow there.
PREFIX = MIN_WORDS - SPAN + 1

_SUFFIXES = "prefix long, next long, doc_id long, place int"


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each minimiser: hashes of the words from there on and of those behind them."""
    for part in slices(batches, "text"):
        words, first = word_hashes(part["text"])
        starts = np.arange(len(words))
        grams = range_hashes(words, starts, np.minimum(starts + GRAM, len(words)))
        text_end = np.repeat(first[1:], np.diff(first))
        if len(grams) < SPAN:
            continue
        least = np.lib.stride_tricks.sliding_window_view(grams, SPAN).argmin(axis=1)
        inside = starts[: len(least)] + SPAN + GRAM - 1 <= text_end[: len(least)]
        places = np.unique((starts[: len(least)] + least)[inside])
        places = places[places + PREFIX <= text_end[places]]
        rest_end = np.minimum(places + PREFIX + SPAN, text_end[places])
        row = np.searchsorted(first, places, side="right") - 1
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(range_hashes(words, places, places + PREFIX).view(np.int64)),
                pa.array(range_hashes(words, places + PREFIX, rest_end).view(np.int64)),
                part["doc_id"].take(pa.array(row)),
                pa.array(places - first[row], pa.int32()),
            ],
            ["prefix", "next", "doc_id", "place"],
        )


_PAIRS = "a long, b long, place_a int, place_b int, edge long"
_PAIR_NAMES = ["a", "b", "place_a", "place_b", "edge"]
_PAIR_TYPES = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64()]
#: Equal windows of two documents that follow one another are named by the word whose place divides by this.
_STEP = 32


def _sorted_rows(batches: Iterator[pa.RecordBatch], names: list[str]) -> list[np.ndarray]:
    """The columns of a whole partition; no columns if it has no rows."""
    parts = [batch for batch in batches if batch.num_rows]
    rows = pa.Table.from_batches(parts) if parts else None
    return [rows[name].to_numpy() for name in names] if rows else []


def _bounds(*columns: np.ndarray) -> np.ndarray:
    """Where the runs of rows with equal values start, and the number of rows."""
    change = np.any([np.diff(column) != 0 for column in columns], axis=0)
    return np.concatenate(([0], np.flatnonzero(change) + 1, [len(columns[0])]))


def _beside(key: np.ndarray, doc: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row with the last one of the run before and the first one of the run behind, if key is equal and doc isn't."""
    run = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    every = np.arange(len(doc))
    pairs = []
    for other in (bounds[run] - 1, bounds[run + 1]):
        ok = (other >= 0) & (other < len(doc))
        i, j = every[ok], other[ok]
        ok = (key[i] == key[j]) & (doc[i] != doc[j])
        pairs.append(np.stack([i[ok], j[ok]]))
    i, j = np.concatenate(pairs, axis=1)
    return np.where(doc[i] < doc[j], i, j), np.where(doc[i] < doc[j], j, i)


def _pair_rows(*columns) -> pa.RecordBatch:
    n = max(len(column) for column in columns if column is not None)
    arrays = [pa.nulls(n, t) if c is None else pa.array(c, t) for c, t in zip(columns, _PAIR_TYPES)]
    return pa.RecordBatch.from_arrays(arrays, _PAIR_NAMES)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of each suffix with the nearest one of another document before and after it that has the same prefix.

    Where more than two suffixes have a prefix, others than the nearest can
    share more. These suffixes are returned too, alone, and so are those whose
    prefix can go on in the next partitions.
    """
    columns = _sorted_rows(batches, ["prefix", "next", "doc_id", "place"])
    if not columns:
        return
    prefix, after, doc, place = columns
    i, j = _beside(prefix, doc, _bounds(prefix, after, doc))
    yield _pair_rows(doc[i], doc[j], place[i], place[j], None)
    groups = _bounds(prefix)
    sizes = np.diff(groups)
    crowded = (sizes > 2) & (np.minimum.reduceat(doc, groups[:-1]) != np.maximum.reduceat(doc, groups[:-1]))
    crowded[[0, -1]] = True
    crowded = np.repeat(crowded, sizes)
    yield _pair_rows(doc[crowded], None, place[crowded], None, None)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each window of MIN_WORDS words that has one of the text's ``places`` among its first SPAN words."""
    for part in slices(batches, "text"):
        words, first = word_hashes(part["text"])
        places = part["places"]
        row = np.repeat(np.arange(part.num_rows), np.diff(places.offsets.to_numpy()))
        found = first[row] + places.flatten().to_numpy()
        starts = (found[:, None] - np.arange(SPAN)).ravel()
        row = np.repeat(row, SPAN)
        ok = (starts >= first[row]) & (starts + MIN_WORDS <= first[row + 1])
        starts = np.unique(starts[ok])
        row = np.searchsorted(first, starts, side="right") - 1
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(range_hashes(words, starts, starts + MIN_WORDS).view(np.int64)),
                part["doc_id"].take(pa.array(row)),
                pa.array(starts - first[row], pa.int32()),
            ],
            ["window", "doc_id", "place"],
        )


def _equal_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of each window with an equal one of the documents before and after its own.

    The windows of the partition's first and last document are returned too,
    alone, to be compared with the next partitions'.
    """
    columns = _sorted_rows(batches, ["window", "doc_id", "place"])
    if not columns:
        return
    window, doc, place = columns
    bounds = _bounds(window, doc)
    i, j = _beside(window, doc, bounds)
    within = -place[i] % _STEP
    pairs = pa.Table.from_batches([_pair_rows(doc[i], doc[j], place[i] + within, place[j] + within, None)])
    yield from pairs.group_by(_PAIR_NAMES).aggregate([]).select(_PAIR_NAMES).to_batches()
    ends = np.unique(np.concatenate([np.arange(bounds[1]), np.arange(bounds[-2], len(doc))]))
    yield _pair_rows(doc[ends], None, place[ends], None, window[ends])


def _across_partitions(edges: DataFrame) -> DataFrame:
    """Pairs of equal windows that lie in two partitions; there are two documents per partition."""
    in_order = Window.partitionBy("edge").orderBy("x")
    runs = edges.groupBy("edge", F.col("a").alias("x")).agg(F.min("place_a").alias("place_x"))
    near = F.struct("x", "place_x")
    both_sides = F.array(F.lag(near).over(in_order), F.lead(near).over(in_order))
    beside = runs.select("edge", F.col("x").alias("a"), both_sides.alias("others")).select("edge", "a", F.explode("others").alias("other"))
    return (
        edges.join(beside.where("other is not null"), ["edge", "a"])
        .selectExpr("a as x", "place_a as place_x", "other.x as y", "other.place_x as place_y")
        .selectExpr(
            "least(x, y) as a", "greatest(x, y) as b", "if(x < y, place_x, place_y) as place_a", "if(x < y, place_y, place_x) as place_b"
        )
    )


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first and end code point of each word."""
    data, offsets = text_bytes(pa.array([text], pa.string()))
    starts, ends, _ = word_ranges(data, offsets)
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return range_hashes(fold(data), starts, ends), points[starts], points[ends]


def _extend(min_words: int):
    def matches(row: dict) -> Iterator[tuple]:
        (x, x_start, x_end), (y, y_start, y_end) = _words(row["text_a"]), _words(row["text_b"])
        done: dict[int, int] = {}
        for place, shift in sorted((p["place_a"], p["shift"]) for p in row["places"]):
            if place < done.get(shift, 0) or place >= len(x) or not 0 <= place - shift < len(y):
                continue
            low, high = max(0, shift), min(len(x), len(y) + shift)
            differ = np.flatnonzero(x[low:high] != y[low - shift : high - shift]) + low
            k = np.searchsorted(differ, place)
            start = differ[k - 1] + 1 if k else low
            end = differ[k] if k < len(differ) else high
            done[shift] = end + 1
            if end - start >= min_words:
                there = start - shift, end - shift
                yield row["a"], row["b"], x_start[start], x_end[end - 1], end - start
                yield row["b"], row["a"], y_start[there[0]], y_end[there[1] - 1], end - start

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                found = [match for row in batch.slice(k, 256).to_pylist() for match in matches(row)]
                columns = zip(*found) if found else [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "other_id", "start", "end", "n_words"])

    return extend


def shared_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, other_id, start, end, n_words`` of passages that ``documents`` (doc_id, text) share.

    A passage is a run of at least ``min_words`` (MIN_WORDS or more) words
    that two documents have in common and that can't be extended; white space
    and the case of A-Z don't matter. ``start`` and ``end`` are its code points
    in ``doc_id``, end exclusive. Each run of MIN_WORDS words that a document
    has in common with any other lies in a passage that is reported for it;
    the passage names at least one document that holds it, not all of them.
    Rows that repeat a doc_id are one document. Null and short texts and rows
    without doc_id share nothing.
    """
    texts = documents.select("doc_id", "text").where("doc_id is not null and text is not null")
    order = ["prefix", "next", "doc_id", "place"]
    sorted_suffixes = texts.mapInArrow(_suffixes, _SUFFIXES).repartitionByRange(*order).sortWithinPartitions(*order)
    compared = staged(sorted_suffixes.mapInArrow(_neighbours, _PAIRS), "neighbours")
    involved = compared.selectExpr(
        "explode(array(a, b)) as doc_id", "if(b is null, place_a, null) as place"
    )
    involved = involved.where("doc_id is not null").groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    texts = staged(texts.join(involved, "doc_id"), "passage_texts")

    windows = texts.where("size(places) > 0").mapInArrow(_windows, "window long, doc_id long, place int")
    windows = windows.repartitionByRange("window", "doc_id").sortWithinPartitions("window", "doc_id", "place")
    equal = staged(windows.mapInArrow(_equal_windows, _PAIRS), "equal_windows")
    pairs = (
        compared.union(equal)
        .where("b is not null")
        .select("a", "b", "place_a", "place_b")
        .union(_across_partitions(equal.where("b is null")))
        .groupBy("a", "b")
        .agg(F.collect_set(F.struct("place_a", F.expr("place_a - place_b as shift"))).alias("places"))
    )
    texts = texts.drop("places")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.mapInArrow(_extend(min_words), "doc_id long, other_id long, start long, end long, n_words long").distinct()


def passages_across_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shared passages of the whole ``documents`` table."""
    return shared_passages(table(spark, folder, "documents"))
