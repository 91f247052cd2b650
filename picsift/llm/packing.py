"""Pack tokenized documents into training sequences by harmonic classes.

Class k holds pieces of at most capacity / k tokens, and its sequences are
closed at k pieces. So a piece's place depends on its own length and its
class's count only, and each task packs what it reads, with no exchange. A
document is cut where that saves padding: into whole sequences first, then
into pieces that fill their class's share exactly, until the rest nearly does.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picsift.llm.byte_bpe_codec import vocabulary_of
from picsift.llm.staging import table
from picsift.llm.text_arrays import slices

CAPACITY = 1024
#: Pieces may leave this part of their share empty; smaller gaps aren't worth another cut.
MAX_GAP = 1 / 16
#: The class of the shortest pieces.
LAST_CLASS = 64
END_ID = 0
#: tiktoken can't split white space of about a million characters; from this length on, another encoder does.
LONG_BLANK = 100_000
#: How texts are split before their bytes are merged; it belongs to the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def _encoding(ranks_file: str) -> tiktoken.Encoding:
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def cut_lengths(n_tokens: int) -> list[int]:
    """The lengths of a document's pieces, in reading order."""
    lengths = [CAPACITY] * (n_tokens // CAPACITY)
    rest = n_tokens % CAPACITY
    while rest:
        k = min(CAPACITY // rest, LAST_CLASS)
        gap = CAPACITY // k - rest
        piece = rest if k == LAST_CLASS or gap <= MAX_GAP * rest else CAPACITY // (k + 1)
        lengths.append(piece)
        rest -= piece
    return lengths


class _Packer:
    """The open sequence of each class; a piece is a list that ends with its length."""

    def __init__(self, first_id: int):
        self.next_id = first_id
        self.open: dict[int, list[list]] = {}

    def add(self, piece: list) -> list[list]:
        """Put a piece into its class; returns the rows of the sequence that it completes."""
        k = min(CAPACITY // piece[-1], LAST_CLASS)
        pieces = self.open.setdefault(k, [])
        pieces.append(piece)
        return self._close(self.open.pop(k)) if len(pieces) == k else []

    def _close(self, pieces: list[list]) -> list[list]:
        rows, offset = [], 0
        for piece in pieces:
            rows.append([*piece, self.next_id, offset])
            offset += piece[-1]
        self.next_id += 1
        return rows

    def finish(self) -> list[list]:
        """Merge the sequences still open, the fullest first, each into the first with room."""
        merged: list[list] = []
        for pieces in sorted(self.open.values(), key=lambda ps: -sum(p[-1] for p in ps)):
            size = sum(p[-1] for p in pieces)
            home = next((m for m in merged if m[0] + size <= CAPACITY), None)
            if home is None:
                merged.append([size, list(pieces)])
            else:
                home[0] += size
                home[1] += pieces
        self.open = {}
        return [row for _, pieces in merged for row in self._close(pieces)]


SCHEMA = "doc_id long, doc_tokens long, ids binary, start long, length long, sequence_id long, offset long"
_TYPES = [pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
_NAMES = ["doc_id", "doc_tokens", "ids", "start", "length", "sequence_id", "offset"]


def _pack(ranks_file: str):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_usual = _encoding(ranks_file).encode_ordinary

        def encode(text: str) -> list[int]:
            if len(text) < LONG_BLANK or all(len(blank[0]) < LONG_BLANK for blank in re.finditer(r"\s+", text)):
                return encode_usual(text)
            return np.frombuffer(vocabulary_of(os.path.splitext(ranks_file)[0] + ".json").encode(text), "<u4").tolist()

        packer = _Packer(TaskContext.get().partitionId() << 40)

        def batch(rows: list[list]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[]] * len(_NAMES)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)], _NAMES)

        for part in slices(batches, "text"):
            rows = []
            for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"]):
                ids = np.array([*encode(text.as_py() or ""), END_ID], "<u4")
                start = 0
                for length in cut_lengths(len(ids)):
                    rows += packer.add([doc_id, len(ids), ids[start : start + length].tobytes(), start, length])
                    start += length
            yield batch(rows)
        yield batch(packer.finish())

    return pack


def pack_documents(documents: DataFrame, ranks_file: str) -> DataFrame:
    """One row per piece of a document (doc_id, text) in a sequence of at most CAPACITY tokens.

    ``ranks_file`` is a byte-level BPE vocabulary in tiktoken's format, at a
    path that all workers have; the same vocabulary in the tokenizers format
    lies beside it, with the ending .json. Each document is its token ids and END_ID, so
    null and empty texts are one token. ``start`` counts the ids before the
    piece in its document, ``offset`` those in its sequence, ``ids`` holds the
    piece's ids as little-endian 32-bit integers, and ``doc_tokens`` is the
    document's length. Every row is packed, repeated rows and rows without
    doc_id too. Strings of special tokens in a text are ordinary text.
    """
    return documents.select("doc_id", "text").mapInArrow(_pack(ranks_file), SCHEMA)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of the whole ``documents`` table, each with a checksum of its ids.

    The vocabulary is read from the folder in TOKENIZER_DIR.
    """
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = pack_documents(table(spark, folder, "documents"), ranks_file)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
