"""Read JSON arrays of objects in parallel, however large one file is.

Spark splits a text file among tasks when a known character ends its rows.
A '}' ends every object, so the text is cut there, in any layout.  A '}'
within a string ends nothing, and one of an inner object doesn't end the
record; the quotes and braces before it tell.  So a first pass sums these up
for each split, and a second one, which knows how each split begins, puts
the records together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ESCAPED = re.compile(r"\\.", re.DOTALL)
_SUMMARY = "path string, start long, in_string boolean, change long, least long, ends_in_string boolean"
_RECORD = "path string, opened_in long, start long, record string"


def _read_on(piece: str, in_string: bool) -> tuple[int, bool]:
    """How many objects ``piece`` opens, and whether the '}' behind it is within a string."""
    parts = _ESCAPED.sub("", piece).split('"')
    return "".join(parts[in_string::2]).count("{"), in_string ^ (len(parts) % 2 == 0)


def _splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], Iterator[str]]]:
    """Path and first byte of each split with its pieces in order."""
    rows = (row for b in batches for row in zip(*(b[name].to_pylist() for name in ("path", "start", "value"))))
    for split, of_split in groupby(rows, key=lambda row: row[:2]):
        yield split, (row[2] for row in of_split)


def _in_batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, 1000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types)], names)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How each split changes the depth of objects, if it begins outside a string and if within one."""

    def rows():
        for split, pieces in _splits(batches):
            ways = [[False, 0, 0, False], [True, 0, 0, True]]
            for piece in pieces:
                for way in ways:
                    opened, way[3] = _read_on(piece, way[3])
                    way[1] += opened - (not way[3])
                    way[2] = min(way[1:3])
            yield from ((*split, *way) for way in ways)

    types = [pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.bool_()]
    return _in_batches(rows(), ["path", "start", "in_string", "change", "least", "ends_in_string"], types)


def _beginnings(summaries: list) -> dict[tuple[str, int], tuple[int, bool, int | None]]:
    """For each split: the depth at its start, whether that is within a string, and where its open record began."""
    ways = {(s.path, s.start, s.in_string): s for s in summaries}
    found = {}
    for path, splits in groupby(sorted({(s.path, s.start) for s in summaries}), key=lambda split: split[0]):
        depth, in_string, opened_in = 0, False, None
        for _, start in splits:
            found[path, start] = depth, in_string, opened_in
            way = ways[path, start, in_string]
            if depth == 0 or depth + way.least <= 0:
                opened_in = start
            depth, in_string = depth + way.change, way.ends_in_string
            opened_in = opened_in if depth else None
    return found


def _records(beginnings: dict[tuple[str, int], tuple[int, bool, int | None]]):
    """Each record's text; ``opened_in`` is set for parts of records that lie in several splits."""

    def rows(batches):
        for (path, start), pieces in _splits(batches):
            depth, in_string, opened_in = beginnings[path, start]
            parts: list[str] = []
            for piece in pieces:
                opened, in_string = _read_on(piece, in_string)
                if depth == 0:
                    if not opened:
                        continue
                    piece = piece[piece.index("{") :]
                parts.append(piece + "}")
                depth += opened - (not in_string)
                if depth == 0:
                    yield path, opened_in, start, "".join(parts)
                    parts, opened_in = [], None
            if parts:
                yield path, start if opened_in is None else opened_in, start, "".join(parts)

    types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
    return lambda batches: _in_batches(rows(batches), ["path", "opened_in", "start", "record"], types)


def json_array_records(spark: SparkSession, path: str) -> DataFrame:
    """``record``: the text of each object in the JSON arrays (UTF-8) at ``path``, a file or a folder of files."""
    where = [F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start")]
    pieces = spark.read.option("lineSep", "}").text(path).select(*where, "value")
    beginnings = _beginnings(pieces.mapInArrow(_summaries, _SUMMARY).collect())
    records = pieces.mapInArrow(_records(beginnings), _RECORD).where("opened_in is null").select("record")
    cut = {at for (_, start), (_, _, opened_in) in beginnings.items() if opened_in is not None for at in (start, opened_in)}
    if not cut:
        return records
    parts = pieces.where(F.col("start").isin(*cut)).mapInArrow(_records(beginnings), _RECORD).where("opened_in is not null")
    in_order = F.sort_array(F.collect_list(F.struct("start", "record")))
    joined = parts.groupBy("path", "opened_in").agg(F.array_join(in_order["record"], "").alias("record"))
    return records.unionByName(joined.select("record"))
