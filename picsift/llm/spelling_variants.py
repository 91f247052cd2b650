"""Group spelling variants: words of a corpus that are one edit apart, each tied to its more frequent form.

Words are compared in sorted lists. For each word, the words behind it are
scanned in order while a band of the edit-distance matrix is kept, one row per
letter. A word that shares its first letters with the one before it reuses
their rows, and as soon as every entry of a row exceeds one edit, all words
that share those letters are skipped. All words of a list take each step
together, as numpy arrays.

Each list holds words that agree but for a few neighbouring letters: two words
one edit apart differ at one place, so they meet in the list that leaves out
that place, and in no other. So lists stay short however large the vocabulary,
and no word is compared with all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from picsift.llm.staging import staged

#: A word is a run of these letters.
LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
MIN_LENGTH = 5
MIN_COUNT = 3
#: A form is at least this many times as frequent as its variant.
MIN_RATIO = 2
#: Neighbouring letters that a list leaves open: this many, or this part of a long word.
OPEN_LETTERS = 3
OPEN_PART = 8
#: Letters, with padding, of the lists that are scanned at once.
SCAN_LETTERS = 1 << 20

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TOO_FAR = 2


def document_words(documents: DataFrame) -> DataFrame:
    """``doc_id, word`` for each word in ``text``, A-Z in lower case, repeated ones too; null and empty texts have none."""
    words = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(LETTERS), F.lit(0))
    return documents.select("doc_id", F.explode(words).alias("word"))


def next_smaller(values: np.ndarray) -> np.ndarray:
    """For each position, the next one with a smaller value; the last position, which must be smallest, has itself."""
    after, stack = [0] * len(values), []
    numbers = values.tolist()
    for at in range(len(numbers) - 1, -1, -1):
        while stack and numbers[stack[-1]] >= numbers[at]:
            stack.pop()
        after[at] = stack[-1] if stack else at
        stack.append(at)
    return np.array(after)


def near_pairs(words: list[str], firsts: np.ndarray, skip_shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs one edit apart within lists of different words sorted by code points.

    ``firsts`` are the positions where the lists start. Pairs that share
    ``skip_shared`` first letters or more, a number per word, are left out.
    """
    n, lengths = len(words), np.array([len(word) for word in words])
    width = int(lengths.max())
    letters = np.zeros((n, width + 2), np.uint32)
    letters[:, :width] = np.array(words, f"U{width}").view(np.uint32).reshape(n, width)
    shared = np.full(n + 1, -1)
    shared[1:n] = np.argmin(letters[1:] == letters[:-1], axis=1)
    shared[firsts] = -1
    after = next_smaller(shared)

    def skip(at: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """The first position from ``at`` on that shares fewer letters than ``limit`` with the one before it."""
        while True:
            held = np.flatnonzero(shared[at] >= limit)
            if not len(held):
                return at
            at[held] = after[at[held]]

    # rows[w, d]: edits between the first d letters of the word scanned and the first d - 1, d and d + 1 of w.
    rows = np.empty((n, width + 1, 3), np.uint8)
    rows[:] = [1, 0, 1]
    rows[:, 0, 0] = _TOO_FAR
    word = np.arange(n)
    at = skip(word + 1, skip_shared)
    found = [(word[:0], word[:0])]
    left = shared[at] >= 0
    word, at = word[left], at[left]
    depth = shared[at]
    while len(word):
        ended = depth == lengths[at]
        end = np.flatnonzero(ended)
        column = lengths[word[end]] - depth[end] + 1
        fits = (column >= 0) & (column <= 2)
        end, column = end[fits], column[fits]
        near = end[rows[word[end], depth[end], column] == 1]
        found.append((word[near], at[near]))

        on = np.flatnonzero(~ended)
        w, d = word[on], depth[on]
        letter = letters[at[on], d]
        before = rows[w, d]
        row = np.empty_like(before)
        row[:, 0] = np.minimum(before[:, 0] + (letters[w, d - 1] != letter), before[:, 1] + 1)
        row[:, 1] = np.minimum(before[:, 1] + (letters[w, d] != letter), np.minimum(before[:, 2], row[:, 0]) + 1)
        row[:, 2] = np.minimum(before[:, 2] + (letters[w, d + 1] != letter), row[:, 1] + 1)
        np.minimum(row, _TOO_FAR, out=row)
        depth[on] = d + 1
        rows[w, d + 1] = row

        # After a word's end nothing is skipped; too far from w, all words with the letters read so far are.
        limit = np.full(len(word), width + 1)
        limit[on] = depth[on]
        ended[on] = row.min(axis=1) == _TOO_FAR
        moved = np.flatnonzero(ended)
        at[moved] = skip(at[moved] + 1, limit[moved])
        depth[moved] = shared[at[moved]]
        left = depth >= 0
        if not left.all():
            word, at, depth = word[left], at[left], depth[left]
    return np.concatenate([w for w, _ in found]), np.concatenate([a for _, a in found])


def _lists(counts: DataFrame) -> DataFrame:
    """Each word in the lists where words one edit apart meet.

    ``m`` is the length of the shorter word of a pair, and ``start`` where its
    open letters begin; the list is known by all others.
    """
    length = F.length("word")
    rows = counts.select("word", "n", F.explode(F.array(length - 1, length)).alias("m")).where("m > 0")
    rows = rows.withColumn("open", F.greatest(F.lit(OPEN_LETTERS), F.ceil(F.col("m") / OPEN_PART).cast("int")))
    rows = rows.withColumn("start", F.explode(F.sequence(F.lit(0), F.col("m") - 1, F.col("open"))))
    behind = F.greatest(F.col("m") - F.col("start") - F.col("open"), F.lit(0))
    rest = F.concat(F.substring("word", F.lit(1), F.col("start")), F.lit(" "), F.right("word", behind))
    return rows.withColumn("list", F.xxhash64("m", "start", rest))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The near pairs of sorted lists; lists may reach over batches."""

    def pairs(part: pa.Table) -> pa.RecordBatch:
        part = part.combine_chunks()
        words, n, m = part["word"].to_pylist(), part["n"].to_numpy(), part["m"].to_numpy()
        lists = part["list"].to_numpy()
        firsts = np.flatnonzero(np.diff(lists, prepend=lists[0] - 1))
        limit = part["start"].to_numpy() + part["open"].to_numpy()
        a, b = near_pairs(words, firsts, np.where(limit < m, limit, len(max(words, key=len)) + 1))
        lengths = np.array([len(word) for word in words])
        own = np.minimum(lengths[a], lengths[b]) == m[a]  # two longer words meet in lists of their own
        a, b = np.concatenate([a[own], b[own]]), np.concatenate([b[own], a[own]])
        column = part["word"].chunk(0)
        return pa.RecordBatch.from_arrays([column.take(pa.array(a)), column.take(pa.array(b)), pa.array(n[b])], ["word", "near", "n"])

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.num_rows * batch["m"][-1].as_py()
        if size < SCAN_LETTERS:
            continue
        part = pa.Table.from_batches(held)
        lists = part["list"].to_numpy()
        cut = int(np.flatnonzero(lists != lists[-1])[-1]) + 1 if lists[0] != lists[-1] else 0
        if cut:
            yield pairs(part.slice(0, cut))
        held = part.slice(cut).combine_chunks().to_batches()
        size = sum(rest.num_rows * rest["m"][-1].as_py() for rest in held)
    if held:
        yield pairs(pa.Table.from_batches(held))


def near_words(counts: DataFrame) -> DataFrame:
    """``word, near, n`` for each ordered pair of words one edit apart; n is that of ``near``.

    ``counts`` has each word once, with its count ``n``; nulls and empty words have no pairs.
    """
    lists = _lists(counts.where("word <> ''")).repartition("list").sortWithinPartitions("m", "list", "word")
    return lists.select("word", F.col("n").cast("long").alias("n"), "m", "start", "open", "list").mapInArrow(
        _scan, "word string, near string, n long"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where each word's chain of forms ends. Each step doubles the length followed."""
    roots = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = roots.join(further, "root", "left")
        followed = staged(followed.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if followed.where("moved").isEmpty():
            return followed.select("word", "root")
        roots = followed.select("word", "root")


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """One row per frequent word of ``words`` (a row per occurrence, in column ``word``).

    Returns ``word``; ``form``, the most frequent word one edit away if it is
    at least MIN_RATIO times as frequent, else null (ties: the first in
    code-point order); ``root``, where following the forms ends, the word
    itself without a form; ``n``, its occurrences; ``n_near``, how many words
    are one edit away; and ``form_n``, the form's occurrences. Only words of
    ``min_length`` letters and ``min_count`` occurrences count. Null words and
    other columns are ignored.
    """
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    counts = staged(counts.where(F.col("n") >= min_count), "words")
    best: Column = F.min(F.struct((-F.col("n")).alias("minus_n"), "near"))
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    counted = counts.join(near, "word", "left")
    has_form = -F.col("best.minus_n") >= MIN_RATIO * F.col("n")
    forms = staged(
        counted.select(
            "word", F.when(has_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(has_form, -F.col("best.minus_n")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(forms.where("form is not null"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
