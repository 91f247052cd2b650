"""Near-duplicate groups against a comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random

from picsift.llm import minhash_dedup

SCHEMA = "doc_id long, text string, n_shingles string"


def shingles(text: str | None, n: int) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, min(len(words), 1))))


def groups(sets: dict[int, frozenset], percent: int) -> dict[int, int]:
    least = {i: i for i in sets}

    def root(i):
        while least[i] != i:
            i = least[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = root(i), root(j)
                least[max(x, y)] = min(x, y)
    return {i: root(i) for i in sets}


def edited(source: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        words[source.randrange(len(words))] = f"x{source.randrange(10**6)}"
    return words


def test_groups_of_edited_copies(spark):
    source = random.Random(4)
    texts = []
    for _ in range(25):
        base = [f"w{source.randrange(300)}" for _ in range(source.choice([3, 12, 40, 90]))]
        texts += [" ".join(edited(source, base, source.randrange(1 + len(base) // 9))) for _ in range(16)]
    texts += ["", " \n", None, "one", "ONE", "one two", "é É", texts[0].upper()]
    ids = random.Random(5).sample(range(10_000), len(texts))
    rows = [(i, text, "x") for i, text in zip(ids, texts)]
    frame = spark.createDataFrame([*rows, rows[0], (None, texts[0], None)], SCHEMA)
    got = minhash_dedup.near_duplicates(frame.repartition(4), n_words=2).collect()
    sets = {i: shingles(text, 2) for i, text, _ in rows}
    want = groups(sets, 80)
    assert 100 < len({w for w in want.values()}) < len(rows) - 100
    assert len(got) == len(rows) + 2
    for row in got:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), want[row.doc_id])
            assert row.kept == (row.doc_id == row.component_id)


def test_empty_table(spark):
    assert minhash_dedup.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
