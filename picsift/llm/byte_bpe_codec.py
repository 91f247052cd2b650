"""Encode and decode text with a byte-level BPE vocabulary in linear time.

Merging pairs one by one is not needed to get BPE's tokens: of all ways to
cut a word into tokens, only one has no neighbours that would have been merged
across their boundary. It is found from left to right. An Aho-Corasick pass
gives the longest token at each byte; a token is taken if it is compatible
with the one before it, else the next shorter one is tried, and where none is
left the token before is taken back. No boundary is given up twice.

Decoding looks up each id's bytes in one array by an offset table.

The ids equal those of the tokenizers library for vocabularies of its BPE
kind with the byte-level split and no normaliser. Strings of special tokens
are ordinary text.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable
from functools import cache, cached_property
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from picsift.llm.staging import table
from picsift.llm.text_arrays import forget_some, join_ranges

#: How texts are split before their bytes are merged.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Texts of more characters are split word by word, so that no list holds all their words.
LONG_TEXT = 1 << 20
#: Different words, and pairs of tokens, that a worker remembers.
MAX_KNOWN = 200_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary files: its own if it is printable, else the next from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return [chr(byte) if byte in printable else chr(0x100 + others.index(byte)) for byte in range(256)]


class _NewLetter(Exception):
    """A word has a character that is newer than the library's character classes may be."""


class _Words(dict):
    """The ids of each word met so far, as bytes of unsigned 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        if not word.isascii() and any(unicodedata.category(c) == "Cn" for c in word):
            raise _NewLetter
        ids = self[word] = self.vocabulary.word_ids(word)
        return ids


class Vocabulary:
    """Tokens by id, which two tokens each is merged from, and the rank of that merge (-1 for single bytes)."""

    def __init__(self, vocabulary_file: str):
        self.file = vocabulary_file
        with open(vocabulary_file, encoding="utf-8") as text:
            stated = json.load(text)
        splitter = stated["pre_tokenizer"] or {}
        if stated["normalizer"] or splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"] or not splitter["use_regex"]:
            raise ValueError("only vocabularies with the plain byte-level split are supported")
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        ids = stated["model"]["vocab"]
        special = {token["id"]: token["content"].encode() for token in stated["added_tokens"]}
        n = 1 + max(*ids.values(), *special)
        self.tokens = [special.get(i, b"") for i in range(n)]
        for token, i in ids.items():
            if i not in special:
                self.tokens[i] = bytes(map(byte_of.__getitem__, token))
        self.lengths = [len(token) for token in self.tokens]
        self.left, self.right, self.rank = [-1] * n, [-1] * n, [-1] * n
        self.joined: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(stated["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            i = ids[left + right]
            self.joined[ids[left], ids[right]] = i
            if self.rank[i] < 0:
                self.left[i], self.right[i], self.rank[i] = ids[left], ids[right], rank
        plain = [i for i in ids.values() if i not in special]
        self.id_of = {self.tokens[i]: i for i in plain if self._is_merged_to_itself(i)}
        self._compatible: dict[int, bool] = {}
        self.words = _Words(self)

    def _never_join(self, a: int, b: int, before: float = float("inf")) -> bool:
        """Whether no merge ranked under ``before`` crosses the boundary of two neighbours.

        Merges are undone from the last one back. What touches at the boundary
        then would have joined if that merge came first: by a lower rank, or
        by the same rank further left.
        """
        rank = self.rank
        while True:
            joined = self.joined.get((a, b))
            if joined is not None and rank[joined] < before:
                return False
            if rank[a] > rank[b]:
                before, a = rank[a], self.right[a]
            elif rank[b] >= 0:
                before, b = rank[b] + 1, self.left[b]
            else:
                return True

    def _is_merged_to_itself(self, i: int) -> bool:
        return self.rank[i] < 0 or self._never_join(self.left[i], self.right[i], self.rank[i])

    def compatible(self, a: int, b: int) -> bool:
        """Whether token b can stand right after token a; the table of pairs is filled as they are met."""
        pair = a << 32 | b
        known = self._compatible.get(pair)
        if known is None:
            if len(self._compatible) >= MAX_KNOWN:
                self._compatible.clear()
            known = self._compatible[pair] = self._never_join(a, b)
        return known

    @cached_property
    def shorter(self) -> list[int]:
        """The longest token that each token begins with, itself excluded; -1 if there is none."""
        found = [-1] * len(self.tokens)
        for token, i in self.id_of.items():
            starts = (self.id_of.get(token[:end], -1) for end in range(len(token) - 1, 0, -1))
            found[i] = next((start for start in starts if start >= 0), -1)
        return found

    @cached_property
    def _endings(self) -> ahocorasick.Automaton:
        """Finds tokens in reversed text, so that those which end at a byte there start at it in the text."""
        automaton = ahocorasick.Automaton()
        for token, i in self.id_of.items():
            automaton.add_word(token[::-1].decode("latin-1"), i)
        automaton.make_automaton()
        return automaton

    def longest_tokens(self, word: bytes) -> list[int]:
        """The longest token that starts at each byte."""
        found, seen = [-1] * len(word), -1
        for end, i in self._endings.iter(word[::-1].decode("latin-1")):
            if end != seen:  # of the tokens that end here, the longest comes first
                found[-1 - end], seen = i, end
        return found

    def merge(self, word: bytes) -> list[int]:
        """The token ids of one word."""
        whole = self.id_of.get(word)
        if whole is not None:
            return [whole]
        longest, lengths, shorter, compatible = self.longest_tokens(word), self.lengths, self.shorter, self.compatible
        size = len(word)
        given_up = bytearray(size + 1)
        ids: list[int] = []
        at, token = 0, longest[0]
        while at < size:
            end = at + lengths[token]
            if not given_up[end] and (not ids or compatible(ids[-1], token)):
                ids.append(token)
                at = end
                token = longest[at] if at < size else -1
            elif shorter[token] >= 0:
                token = shorter[token]
            else:
                given_up[at] = True
                token = ids.pop()
                at -= lengths[token]
        return ids

    def word_ids(self, word: str) -> bytes:
        ids = self.merge(word.encode())
        return pack(f"<{len(ids)}I", *ids)

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_file(self.file)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        forget_some(self.words, MAX_KNOWN)
        words: Iterable[str]
        words = SPLIT.findall(text) if len(text) <= LONG_TEXT else (match[0] for match in SPLIT.finditer(text))
        try:
            return b"".join(map(self.words.__getitem__, words))
        except _NewLetter:
            spans = self.library.pre_tokenizer.pre_tokenize_str(text)
            return b"".join(self.word_ids(text[start:end]) for _, (start, end) in spans)

    @cached_property
    def bytes_and_offsets(self) -> tuple[np.ndarray, np.ndarray]:
        """All tokens' bytes in a row, and where those of each id start."""
        return np.frombuffer(b"".join(self.tokens), np.uint8), np.cumsum([0, *self.lengths])

    def token_bytes(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids in a row, and where each id's start (with their number at last)."""
        data, offsets = self.bytes_and_offsets
        lengths = offsets[ids + 1] - offsets[ids]
        return join_ranges(data, offsets[ids], lengths), np.concatenate(([0], np.cumsum(lengths)))


@cache
def vocabulary_of(vocabulary_file: str) -> Vocabulary:
    """The vocabulary of a file, read once per worker process."""
    return Vocabulary(vocabulary_file)


def _encode_all(texts: pa.Array, vocabulary_file: str) -> pa.Array:
    vocabulary = vocabulary_of(vocabulary_file)
    return pa.array([vocabulary.encode(text.as_py() or "") for text in texts], pa.binary())


def _decode_all(column: pa.Array, vocabulary_file: str) -> pa.Array:
    vocabulary = vocabulary_of(vocabulary_file)
    texts = []
    for ids in column:
        ids = ids.as_py()
        data = None if ids is None else vocabulary.token_bytes(np.frombuffer(ids, "<u4").astype(np.int64))[0]
        texts.append(None if data is None else data.tobytes().decode("utf-8", "replace"))
    return pa.array(texts, pa.string())


def encoder(vocabulary_file: str):
    """A function from a text column to its ids.

    The ids are binary, little-endian unsigned 32-bit integers; null and
    empty texts have none. The file must lie at the same path on all workers.
    """
    return F.arrow_udf(lambda texts: _encode_all(texts, vocabulary_file), T.BinaryType())


def decoder(vocabulary_file: str):
    """A function from a column of ids, as ``encoder`` gives them, to their text.

    Null gives null. Bytes that are no UTF-8 give U+FFFD, and special tokens their names.
    """
    return F.arrow_udf(lambda ids: _decode_all(ids, vocabulary_file), T.StringType())


def round_trip(vocabulary_file: str):
    """A function from a text column to ``ids`` and the ``text`` decoded from them, made in one pass."""

    def both(texts: pa.Array) -> pa.Array:
        ids = _encode_all(texts, vocabulary_file)
        return pa.StructArray.from_arrays([ids, _decode_all(ids, vocabulary_file)], ["ids", "text"])

    # So marked, a query that uses several fields runs it once.
    return F.arrow_udf(both, "ids binary, text string").asNondeterministic()


def encode_documents(documents: DataFrame, vocabulary_file: str) -> DataFrame:
    """``documents`` with a column ``token_ids``, the ids of ``text``; a column of that name is replaced.

    Every row stays, repeated ones too; null and empty texts have no ids.
    """
    return documents.withColumn("token_ids", encoder(vocabulary_file)("text"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's ids, and of the text decoded from them, for the whole ``documents`` table.

    The vocabulary is ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR.
    """
    vocabulary_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = table(spark, folder, "documents").select("doc_id", round_trip(vocabulary_file)("text").alias("coded"))
    return coded.select(
        "doc_id",
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.text", 256).alias("decoded_sha256"),
    )
