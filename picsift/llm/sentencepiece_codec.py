"""Encode and decode text with a SentencePiece BPE model, many words at a time.

A BPE segmentation is the only one in which each piece could follow the one
before it: merged on their own, the two never join across their boundary.
So the best segmentation of a word is found from left to right. For each
position, the pieces that end there are looked up by the hash of their text,
the longest one that fits the piece before it is kept, and a back pointer
leads to that piece. Words of equal length take each step together, as numpy
arrays, and each different word of a slice of text is segmented once.

The ids equal those of the sentencepiece library for models that don't
normalise text.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from picsift.llm.staging import table
from picsift.llm.text_arrays import byte_values, forget_some, join_ranges, mix, range_sums, shifted, text_bytes

#: Stands for a space in pieces.
SPACE_MARK = "▁"
#: Words of more characters are rare; they are merged one by one.
MAX_BATCHED = 24
SLICE_BYTES = 4 << 20
#: Words that are segmented together.
MAX_TOGETHER = 16384
#: Different words that a worker remembers the ids of.
MAX_KNOWN = 200_000

#: Pairs of pieces whose test a worker remembers: two to this power.
ANSWER_BITS = 20

_START, _UNKNOWN = -1, -2


@dataclass
class Vocabulary:
    """A model's pieces as arrays by id. Pieces that text can't give (control, bytes) have no ``key``."""

    pieces: list[bytes]
    scores: np.ndarray
    is_plain: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        if model.encode("a  b ", out_type=str)[0] != SPACE_MARK + "a" or model.decode(model.encode("a  b ")) != "a  b ":
            raise ValueError("only models that keep white space and mark the start of a text are supported")
        names = [model.id_to_piece(i) for i in ids]
        byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        pieces = [name.replace(SPACE_MARK, " ").encode() for name in names]
        for byte, i in enumerate(byte_ids):
            pieces[i] = bytes([byte])
        plain = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in ids]
        if any(b" " in piece.lstrip(b" ") for piece, is_plain in zip(pieces, plain) if is_plain):
            raise ValueError("pieces that reach into the next word are not supported")
        return cls(pieces, np.array([model.get_score(i) for i in ids], np.float32), np.array(plain), byte_ids)

    @cached_property
    def id_of(self) -> dict[bytes, int]:
        return {piece: i for i, piece in enumerate(self.pieces) if self.is_plain[i]}

    def merge(self, word: str) -> tuple[list[int], tuple[int, int]]:
        """The ids of one word by merging its characters, best piece first, and the last merge's two ids."""
        parts: list[bytes | None] = [c.encode() for c in word]
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        queue: list[tuple[float, int, int, bytes]] = []
        last = (_START, _START)

        def propose(left: int, right: int) -> None:
            if left >= 0 and right >= 0:
                joined = parts[left] + parts[right]
                if (i := self.id_of.get(joined)) is not None:
                    heapq.heappush(queue, (-float(self.scores[i]), left, right, joined))

        for left in range(len(parts) - 1):
            propose(left, left + 1)
        while queue:
            _, left, right, joined = heapq.heappop(queue)
            if parts[left] is None or parts[right] is None or after[left] != right or parts[left] + parts[right] != joined:
                continue
            last = (self.id_of.get(parts[left], _UNKNOWN), self.id_of.get(parts[right], _UNKNOWN))
            parts[left], parts[right], after[left] = joined, None, after[right]
            if after[left] >= 0:
                before[after[left]] = left
            propose(before[left], left)
            propose(left, after[left])
        ids: list[int] = []
        for part in filter(None, parts):
            i = self.id_of.get(part)
            ids += [i] if i is not None else self.byte_ids[list(part)].tolist()
        return ids, last

    @cached_property
    def halves(self) -> np.ndarray:
        """The two ids that each piece is merged from; _START for single characters.

        A piece that its own text isn't merged to can't occur; it gets _UNKNOWN.
        """
        found = np.full((len(self.pieces), 2), _UNKNOWN, np.int32)
        for piece, i in self.id_of.items():
            ids, last = self.merge(piece.decode())
            if ids == [i]:
                found[i] = last
        return found

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.array([len(piece) for piece in self.pieces])

    @cached_property
    def sums(self) -> np.ndarray:
        """The polynomial sum of each piece's bytes."""
        ends = np.cumsum(self.lengths)
        return range_sums(byte_values(np.frombuffer(b"".join(self.pieces), np.uint8)), ends - self.lengths, ends)

    @cached_property
    def keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted keys of the plain pieces, their ids, and which leading bits of a key occur at all."""
        ids = np.flatnonzero(self.is_plain)
        ids = ids[np.argsort(self.sums[ids])]
        occurs = np.zeros(1 << 20, bool)
        occurs[self.sums[ids] >> np.uint64(44)] = True
        return self.sums[ids], ids.astype(np.int32), occurs

    @cached_property
    def longest(self) -> int:
        """Characters of the longest piece."""
        return max(len(piece.decode()) for piece in self.id_of)

    def prepared(self) -> Vocabulary:
        """Compute all tables once, before the vocabulary is sent to the workers."""
        assert all(x is not None for x in (self.halves, self.lengths, self.sums, self.keys, self.longest))
        return self

    def find(self, sums: np.ndarray) -> np.ndarray:
        """The id of the piece with each polynomial sum, or _UNKNOWN."""
        keys, ids, occurs = self.keys
        found = np.full(len(sums), _UNKNOWN, np.int32)
        maybe = np.flatnonzero(occurs[sums >> np.uint64(44)])
        at = np.minimum(np.searchsorted(keys, sums[maybe]), len(keys) - 1)
        hit = keys[at] == sums[maybe]
        found[maybe[hit]] = ids[at[hit]]
        return found

    @cached_property
    def _answers(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of pieces that were tested, each at a place given by its hash, and the answers."""
        return np.full(1 << ANSWER_BITS, -1, np.int64), np.zeros(1 << ANSWER_BITS, bool)

    def can_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether two pieces, merged side by side, never join across their boundary; what isn't a piece never joins."""
        pairs, answers = self._answers
        fits = np.ones(len(left), bool)
        rows = np.flatnonzero((left >= 0) & (right >= 0))
        pair = left[rows].astype(np.int64) << 32 | right[rows]
        place = (mix(pair.view(np.uint64)) >> np.uint64(64 - ANSWER_BITS)).view(np.int64)
        fits[rows] = answers[place]
        new = np.flatnonzero(pairs[place] != pair)
        if len(new):
            tested, which = np.unique(pair[new], return_inverse=True)
            answer = self._never_join((tested >> 32).astype(np.int32), tested.astype(np.int32))[which]
            pairs[place[new]], answers[place[new]] = pair[new], answer
            fits[rows[new]] = answer
        return fits

    def _never_join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each two pieces stay apart when their text is merged.

        Time is run backwards: of the two pieces at the boundary, the one
        merged later is split, and what then touched could have joined if that
        had been the better merge. Of equal merges the left one comes first.
        """
        fits = np.ones(len(left), bool)
        rows, x, y = np.arange(len(left)), left, right
        limit = np.full(len(rows), -np.inf, np.float32)
        left_first = np.zeros(len(rows), bool)
        while len(rows):
            joined = self.find(self.sums[x] + shifted(self.sums[y], self.lengths[x], int(self.lengths.max())))
            score = np.where(joined >= 0, self.scores[joined], -np.inf)
            joins = (joined >= 0) & ((score > limit) | ((score == limit) & ~left_first))
            fits[rows[joins]] = False
            x_made, y_made = self.halves[x, 0] != _START, self.halves[y, 0] != _START
            go_on = ~joins & (x_made | y_made)
            rows, x, y, x_made, y_made = rows[go_on], x[go_on], y[go_on], x_made[go_on], y_made[go_on]
            left_first = x_made & (~y_made | (self.scores[x] < self.scores[y]))
            limit = np.where(left_first, self.scores[x], self.scores[y])
            x, y = np.where(left_first, self.halves[x, 1], x), np.where(left_first, y, self.halves[y, 0])
            known = (x >= 0) & (y >= 0)
            rows, x, y, limit, left_first = rows[known], x[known], y[known], limit[known], left_first[known]
        return fits

    def segment(self, data: np.ndarray, marks: np.ndarray) -> list[bytes]:
        """The ids, as bytes of 32-bit integers, of equally long words; marks: byte positions of their characters and ends."""
        n, length = marks.shape[0], marks.shape[1] - 1
        values = byte_values(data)
        last = np.full((n, length + 1), _START, np.int32)
        back = np.zeros((n, length + 1), np.int32)
        spans = [(a, b) for b in range(1, length + 1) for a in range(max(0, b - self.longest), b)]
        starts, ends = (np.array(x) for x in zip(*spans))
        ids = self.find(range_sums(values, marks[:, starts].ravel(), marks[:, ends].ravel())).reshape(n, -1)
        ids[(ids >= 0) & (self.halves[ids, 0] == _UNKNOWN)] = _UNKNOWN
        column = {span: k for k, span in enumerate(spans)}
        for end in range(1, length + 1):
            open_rows = np.arange(n)
            for start in range(max(0, end - self.longest), end):
                piece = ids[open_rows, column[start, end]]
                tried = np.flatnonzero((piece >= 0) | (start == end - 1))
                rows, piece = open_rows[tried], piece[tried]
                fits = self.can_follow(last[rows, start], piece)
                last[rows[fits], end], back[rows[fits], end] = piece[fits], start
                open_rows = np.delete(open_rows, tried[fits])
                if not len(open_rows):
                    break
        return self._trace(data, marks, last, back)

    def _trace(self, data: np.ndarray, marks: np.ndarray, last: np.ndarray, back: np.ndarray) -> list[bytes]:
        """Follow the back pointers of all words together; a character without a piece gives its bytes' ids."""
        rows, at = np.arange(len(last)), np.full(len(last), last.shape[1] - 1)
        steps = []
        while at.any():
            steps.append(last[rows, at])
            at = back[rows, at]
        ids = np.stack(steps[::-1], axis=1)
        ends = np.cumsum((ids != _START).sum(axis=1)) * 4
        flat = ids[ids != _START].tobytes()
        found = [flat[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]
        for row in np.flatnonzero((ids == _UNKNOWN).any(axis=1)):
            found[row] = np.array(self._with_bytes(data, marks[row], last[row], back[row]), np.int32).tobytes()
        return found

    def _with_bytes(self, data: np.ndarray, marks: np.ndarray, last: np.ndarray, back: np.ndarray) -> list[int]:
        at, ids = len(last) - 1, []
        while at:
            start = back[at]
            ids += [last[at]] if last[at] >= 0 else self.byte_ids[data[marks[start] : marks[at]]].tolist()[::-1]
            at = start
        return ids[::-1]


_known: dict[int, bytes] = {}


def segment_words(vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """The ids of the words data[start:end], as bytes: groups of positions in ``starts`` and their words' ids."""
    characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    from_char = np.searchsorted(characters, starts)
    n_chars = np.searchsorted(characters, ends) - from_char
    for length in np.unique(n_chars):
        group = np.flatnonzero(n_chars == length)
        if length > MAX_BATCHED:
            words = (data[a:b].tobytes().decode() for a, b in zip(starts[group], ends[group]))
            yield group, [np.array(vocabulary.merge(word)[0], np.int32).tobytes() for word in words]
            continue
        for few in (group[at : at + MAX_TOGETHER] for at in range(0, len(group), MAX_TOGETHER)):
            marks = characters[from_char[few][:, None] + np.arange(length + 1)]
            # Only the words' own bytes, so that each group takes time for its own size.
            sizes = marks[:, -1] - marks[:, 0]
            own = join_ranges(data, marks[:, 0], sizes)
            yield few, vocabulary.segment(own, marks - marks[:, :1] + (np.cumsum(sizes) - sizes)[:, None])


def encode_texts(vocabulary: Vocabulary, texts: pa.Array, segment=segment_words) -> tuple[np.ndarray, np.ndarray]:
    """All texts' ids in a row, and where each text's ids start and the last ones end; null and empty texts have none.

    ``segment`` gives the ids of words that weren't met before, as ``segment_words`` does.
    """
    texts = pc.replace_substring(pc.fill_null(texts, ""), SPACE_MARK, " ")
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
    data, offsets = text_bytes(texts)
    spaces = data == ord(" ")
    starts_word = spaces.copy()
    starts_word[1:] &= ~spaces[:-1]
    starts_word[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(starts_word)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    words, first, which = np.unique(range_sums(byte_values(data), starts, ends), return_index=True, return_inverse=True)

    forget_some(_known, MAX_KNOWN)
    keys = words.tolist()
    new = np.array([i for i, key in enumerate(keys) if key not in _known], np.int64)
    for group, ids in segment(vocabulary, data, starts[first[new]], ends[first[new]]):
        _known.update(zip((keys[i] for i in new[group]), ids))

    by_word = [_known[key] for key in keys]
    sizes = np.array([len(ids) // 4 for ids in by_word], np.int64)
    flat = np.frombuffer(b"".join(by_word), np.int32)
    ids = join_ranges(flat, (np.cumsum(sizes) - sizes)[which], sizes[which])
    ends_of_words = np.concatenate(([0], np.cumsum(sizes[which])))
    return ids, ends_of_words[np.searchsorted(starts, offsets)]


def decode_ids(vocabulary: Vocabulary, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """The UTF-8 text of each run of ids; control pieces have none."""
    lengths = np.where(vocabulary.is_plain, vocabulary.lengths, 0)
    lengths[vocabulary.byte_ids] = 1
    starts = np.cumsum(vocabulary.lengths) - vocabulary.lengths
    data = join_ranges(np.frombuffer(b"".join(vocabulary.pieces), np.uint8), starts[ids], lengths[ids]).tobytes()
    at = np.concatenate(([0], np.cumsum(lengths[ids])))[offsets]
    return [data[a:b].removeprefix(b" ") for a, b in zip(at, at[1:])]


def _parts(array: pa.Array, sizes: np.ndarray, limit: int) -> Iterator[pa.Array]:
    """The array in slices whose sizes sum up to about ``limit``."""
    cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1), len(array)]
    return (array.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def _encode_all(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    lists = []
    for part in _parts(texts, np.asarray(pc.fill_null(pc.binary_length(texts), 0)), SLICE_BYTES):
        ids, offsets = encode_texts(vocabulary, part)
        lists.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)))
    return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))


def _decode_all(vocabulary: Vocabulary, lists: pa.Array) -> pa.Array:
    texts: list[str | None] = []
    for part in _parts(lists, np.asarray(pc.fill_null(pc.list_value_length(lists), 0)), SLICE_BYTES // 2):
        filled = pc.if_else(part.is_valid(), part, pa.scalar([], part.type))
        offsets = np.asarray(filled.offsets) - filled.offsets[0].as_py()
        decoded = decode_ids(vocabulary, np.asarray(filled.flatten()), offsets)
        texts += [text.decode("utf-8", "replace") if ok else None for text, ok in zip(decoded, part.is_valid().to_pylist())]
    return pa.array(texts, pa.string())


def encoder(spark: SparkSession, vocabulary: Vocabulary):
    """A function from a text column to its ids (array of int); null and empty texts have none."""
    shared = spark.sparkContext.broadcast(vocabulary.prepared())
    return F.arrow_udf(lambda texts: _encode_all(shared.value, texts), T.ArrayType(T.IntegerType()))


def decoder(spark: SparkSession, vocabulary: Vocabulary):
    """A function from a column of ids to its text; null gives null, and bytes that are no UTF-8 give U+FFFD."""
    shared = spark.sparkContext.broadcast(vocabulary.prepared())
    return F.arrow_udf(lambda lists: _decode_all(shared.value, lists), T.StringType())


def round_trip(spark: SparkSession, vocabulary: Vocabulary):
    """A function from a text column to ``ids`` and the ``text`` decoded from them, made in one pass."""
    shared = spark.sparkContext.broadcast(vocabulary.prepared())

    def both(texts: pa.Array) -> pa.Array:
        ids = _encode_all(shared.value, texts)
        return pa.StructArray.from_arrays([ids, _decode_all(shared.value, ids)], ["ids", "text"])

    # So marked, a query that uses several fields runs it once.
    return F.arrow_udf(both, "ids array<int>, text string").asNondeterministic()


def encoded_documents(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """The ids of each row of the whole ``documents`` table, and a digest of the text decoded from them.

    The model is ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR unless another is given.
    """
    vocabulary = Vocabulary.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    coded = table(spark, folder, "documents").select("doc_id", round_trip(spark, vocabulary)("text").alias("coded"))
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        "coded.ids",
        F.sha2("coded.text", 256).alias("decoded_sha256"),
    )
