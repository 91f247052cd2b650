"""Align two tokenizers' tokens: which tokens of one cover the same text as which of the other, and how often.

Both token sequences are intervals over the same bytes. All intervals are
sorted by where they start while the furthest end so far is kept; where a
start reaches it, both tokenizers have a boundary and a new group begins. The
tokens that overlap within a group are linked, each of the one side with each
of the other.

Counts of linked id pairs over all documents show which tokens correspond,
for instance to carry embeddings or probabilities over to another vocabulary.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picsift.llm import byte_bpe_codec, sentencepiece_codec
from picsift.llm.staging import staged, table
from picsift.llm.text_arrays import join_ranges, slices, text_bytes

#: Links of a group up to which its tokens are paired one by one; larger groups pair their different ids.
SMALL_GROUP = 64
#: Text that is aligned at once.
SLICE_BYTES = 1 << 18
#: Pairs that are counted most often are joined by broadcast; there can't be more of them than this.
MAX_FREQUENT = 100_000

ALIGNED = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long,"
    " pairs array<struct<a: int, b: int, links: long>>, groups string"
)


def coalesce(a_starts: np.ndarray, a_ends: np.ndarray, b_starts: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """The group of each interval, those of A first, counted from 0 in the order of their text."""
    starts, ends = np.concatenate([a_starts, b_starts]), np.concatenate([a_ends, b_ends])
    side = np.repeat([0, 1], [len(a_starts), len(b_starts)])
    order = np.lexsort((side, starts))
    furthest = np.maximum.accumulate(ends[order])
    begins = np.ones(len(order), bool)
    begins[1:] = starts[order][1:] >= furthest[:-1]
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(begins) - 1
    return groups


def group_links(a_ids: np.ndarray, a_groups: np.ndarray, b_ids: np.ndarray, b_groups: np.ndarray, n_groups: int):
    """Linked ids: arrays of group, A id, B id and how many links they stand for.

    Groups are numbered as in ``coalesce``, so each side's are sorted.
    """
    n_a, n_b = np.bincount(a_groups, minlength=n_groups), np.bincount(b_groups, minlength=n_groups)
    b_first = np.cumsum(n_b) - n_b
    small = np.flatnonzero((n_a * n_b <= SMALL_GROUP)[a_groups])
    partners = n_b[a_groups[small]]
    found = [
        (
            np.repeat(a_groups[small], partners), np.repeat(a_ids[small], partners),
            join_ranges(b_ids, b_first[a_groups[small]], partners), np.ones(partners.sum(), np.int64),
        )
    ]
    a_first = np.cumsum(n_a) - n_a
    for group in np.flatnonzero(n_a * n_b > SMALL_GROUP):
        a, a_times = np.unique(a_ids[a_first[group] : a_first[group] + n_a[group]], return_counts=True)
        b, b_times = np.unique(b_ids[b_first[group] : b_first[group] + n_b[group]], return_counts=True)
        found.append(
            (np.full(len(a) * len(b), group), np.repeat(a, len(b)), np.tile(b, len(a)), np.outer(a_times, b_times).ravel())
        )
    return [np.concatenate(columns) for columns in zip(*found)]


@cache
def _stated_ids(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal ids below n followed by ',', then by '|', by ';' and by nothing: all bytes, and where each starts."""
    texts = [f"{i}{end}".encode() for end in (",", "|", ";", "") for i in range(n)]
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def state_groups(ids: np.ndarray, sides: np.ndarray, groups: np.ndarray, docs: np.ndarray, n_docs: int) -> list[bytes]:
    """Each document's groups as text: ``a1,a2|b1;a3|b2``. Tokens are sorted by group and side."""
    if not len(ids):
        return [b""] * n_docs
    end = np.full(len(ids), 3)
    end[:-1] = np.where(groups[1:] == groups[:-1], sides[1:] != sides[:-1], 2)
    end[:-1][docs[1:] != docs[:-1]] = 3
    n = int(ids.max()) + 1
    data, offsets = _stated_ids(1 << n.bit_length())
    which = end * (1 << n.bit_length()) + ids
    lengths = offsets[which + 1] - offsets[which]
    text = join_ranges(data, offsets[which], lengths).tobytes()
    cuts = np.cumsum(np.bincount(docs, lengths, n_docs).astype(np.int64)).tolist()
    return [text[a:b] for a, b in zip([0, *cuts], cuts)]


@cache
def _pieces(model_file: str):
    """A SentencePiece model's vocabulary, and a function for ``encode_texts`` that has the library encode new words."""
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    vocabulary = sentencepiece_codec.Vocabulary.load(model_file)
    space = [vocabulary.id_of[b" "]]

    def segment(_, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, list[bytes]]]:
        # Each word begins with a space, which the library adds to all but empty texts.
        words = [data[start:end].tobytes().decode() for start, end in zip((starts + 1).tolist(), ends.tolist())]
        encoded = library.encode(words, num_threads=1)
        yield np.arange(len(words)), [np.array(ids or space, np.int32).tobytes() for ids in encoded]

    return vocabulary, segment


def _covers(data: np.ndarray, offsets: np.ndarray, token_data: np.ndarray, token_offsets: np.ndarray) -> np.ndarray:
    """Which documents' tokens spell exactly their text."""
    spans = zip(offsets, offsets[1:], token_offsets, token_offsets[1:])
    return np.array([b - a == d - c and np.array_equal(data[a:b], token_data[c:d]) for a, b, c, d in spans], bool)


def _spans(lengths: np.ndarray, docs: np.ndarray, doc_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where tokens start and end in the bytes of all documents; each document's tokens cover it."""
    ends = np.cumsum(lengths)
    first = np.searchsorted(docs, docs)
    starts = ends - lengths
    starts = starts - starts[first] + doc_starts[docs]
    return starts, starts + lengths


def align_texts(texts: pa.Array, byte_file: str, piece_file: str) -> dict[str, list | pa.Array]:
    """The alignment of each text; the keys are columns of ALIGNED."""
    a_vocabulary, (b_vocabulary, segment) = byte_bpe_codec.vocabulary_of(byte_file), _pieces(piece_file)
    n_docs = len(texts)
    texts = pc.fill_null(texts, "")
    spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
    data, offsets = text_bytes(spaced)

    encoded = [a_vocabulary.encode(text) for text in spaced.to_pylist()]
    a_ids = np.frombuffer(b"".join(encoded), "<u4").astype(np.int64)
    a_offsets = np.cumsum([0, *(len(ids) // 4 for ids in encoded)])
    a_data, a_at = a_vocabulary.token_bytes(a_ids)
    b_ids, b_offsets = sentencepiece_codec.encode_texts(b_vocabulary, texts, segment)
    b_ids = b_ids.astype(np.int64)
    b_at = np.concatenate(([0], np.cumsum(b_vocabulary.lengths[b_ids])))
    b_starts = np.cumsum(b_vocabulary.lengths) - b_vocabulary.lengths
    b_data = join_ranges(np.frombuffer(b"".join(b_vocabulary.pieces), np.uint8), b_starts[b_ids], b_vocabulary.lengths[b_ids])
    covered = _covers(data, offsets, a_data, a_at[a_offsets]) & _covers(data, offsets, b_data, b_at[b_offsets])

    a_docs, b_docs = np.repeat(np.arange(n_docs), np.diff(a_offsets)), np.repeat(np.arange(n_docs), np.diff(b_offsets))
    a_kept, b_kept = covered[a_docs], covered[b_docs]
    a_lengths, b_lengths = np.diff(a_at)[a_kept], np.diff(b_at)[b_kept]
    a_ids, a_docs, b_ids, b_docs = a_ids[a_kept], a_docs[a_kept], b_ids[b_kept], b_docs[b_kept]
    groups = coalesce(*_spans(a_lengths, a_docs, offsets), *_spans(b_lengths, b_docs, offsets))
    a_groups, b_groups = groups[: len(a_ids)], groups[len(a_ids) :]
    n_groups = int(groups.max(initial=-1)) + 1
    doc_of_group = np.zeros(n_groups, np.int64)
    doc_of_group[a_groups] = a_docs

    group, a, b, links = group_links(a_ids, a_groups, b_ids, b_groups, n_groups)
    size_a, size_b = len(a_vocabulary.tokens), len(b_vocabulary.pieces)
    pairs, which = np.unique((doc_of_group[group] * size_a + a) * size_b + b, return_inverse=True)
    pair_links = np.bincount(which, links, len(pairs)).astype(np.int64)
    pair_docs = pairs // (size_a * size_b)
    structs = pa.StructArray.from_arrays(
        [pa.array(pairs // size_b % size_a, pa.int32()), pa.array(pairs % size_b, pa.int32()), pa.array(pair_links)], ["a", "b", "links"]
    )
    sides = np.repeat([0, 1], [len(a_ids), len(b_ids)])
    order = np.argsort(groups * 2 + sides, kind="stable")
    stated = state_groups(
        np.concatenate([a_ids, b_ids])[order], sides[order], groups[order], np.concatenate([a_docs, b_docs])[order], n_docs
    )
    count = lambda docs: pa.array(np.bincount(docs, minlength=n_docs), pa.int64())
    return {
        "n_a": count(a_docs),
        "n_b": count(b_docs),
        "n_groups": count(doc_of_group),
        "n_links": pa.array(np.bincount(pair_docs, pair_links, n_docs).astype(np.int64)),
        "pairs": pa.ListArray.from_arrays(pa.array(np.searchsorted(pair_docs, np.arange(n_docs + 1)), pa.int32()), structs),
        "groups": pa.array(stated, pa.binary()).cast(pa.string()),
    }


def align_documents(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """One row per document (doc_id, text) with its alignment; the columns are those of ALIGNED.

    A is the byte-level BPE vocabulary ``byte_file`` over the text with a
    space before it, B the SentencePiece model ``piece_file``, which adds that
    space itself. ``groups`` states the ids of each group in order, and
    ``pairs`` the different linked ids with their number of links. Texts that
    are null or empty, or that either tokenizer doesn't spell exactly, have no
    tokens. ``row`` is a number of its own for each row, so rows without
    doc_id and repeated ones stay apart. Other columns are ignored.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for part in slices(batches, "text", SLICE_BYTES):
            columns = align_texts(part["text"], byte_file, piece_file)
            rows = pa.array(range(row, row + len(part)), pa.int64())
            row += len(part)
            yield pa.RecordBatch.from_pydict({"row": rows, "doc_id": part["doc_id"].cast(pa.int64()), **columns})

    return documents.select("doc_id", "text").mapInArrow(align, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, n, is_best``: how many documents link two ids, and whether none of a's partners has more."""
    counts = aligned.select(F.inline("pairs")).groupBy("a", "b").agg(F.count("*").alias("n"))
    counts = staged(counts, "pair_counts")
    # As many rows as A's vocabulary has tokens.
    most = F.broadcast(counts.groupBy("a").agg(F.max("n").alias("most")))
    return counts.join(most, "a").select("a", "b", "n", (F.col("n") == F.col("most")).alias("is_best"))


def scored_alignments(aligned: DataFrame) -> DataFrame:
    """``row, n_best, count_sum``: the links whose ids are best partners over all documents, and the sum of all links' counts.

    ``aligned`` is a stored result of ``align_documents``. Rows without links are missing.
    """
    pairs = aligned.select("row", F.inline("pairs"))
    counts = staged(pair_counts(aligned), "scored_pairs")
    total = counts.agg(F.sum("n")).first()[0] or 0
    # Counts over this part of their sum belong to at most MAX_FREQUENT pairs; all others have few rows each.
    is_frequent = F.col("n") > total // MAX_FREQUENT
    frequent = F.broadcast(counts.where(is_frequent))
    rare = pairs.join(frequent.select("a", "b"), ["a", "b"], "left_anti").join(counts.where(~is_frequent), ["a", "b"])
    scored = pairs.join(frequent, ["a", "b"]).unionByName(rare)
    return scored.groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("links") * F.col("n")).alias("count_sum"),
    )


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The alignment of each document of the whole ``documents`` table, with its groups as a digest.

    The vocabularies are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.
    """
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = align_documents(table(spark, folder, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = staged(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    none = F.lit(0).cast("long")
    return aligned.join(scored_alignments(aligned), "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256",
    )
