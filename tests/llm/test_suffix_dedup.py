"""Shared passages against a search through all pairs of texts. All texts are made up for the test."""

from __future__ import annotations

import random

from picsift.llm import suffix_dedup

SCHEMA = "doc_id long, text string, start string"


def words(seed: int, n: int) -> list[str]:
    source = random.Random(seed)
    return ["".join(source.choices("abcdé", k=4)) for _ in range(n)]


def longest_run(x: list[str], y: list[str]) -> int:
    best, before = 0, [0] * (len(y) + 1)
    for a in x:
        row = [0] * (len(y) + 1)
        for j, b in enumerate(y):
            if a == b:
                row[j + 1] = before[j] + 1
        best, before = max(best, *row), row
    return best


def test_passages(spark):
    source = random.Random(1)
    passages = [words(100 + i, n) for i, n in enumerate((50, 51, 60, 49, 90))]
    texts = {}
    for i in range(60):
        text = words(i, source.randint(0, 150))
        for _ in range(source.choice([0, 1, 1, 2])):
            at = source.randint(0, len(text))
            text[at:at] = source.choice(passages)
        texts[i] = text
    rows = [(i, source.choice([" ", "\n", "  "]).join(text).replace("a", source.choice("aA")), "x") for i, text in texts.items()]
    rows += [rows[7], (70, None, None), (71, "", None), (None, rows[3][1], None)]
    got = suffix_dedup.shared_passages(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()

    by_id = {i: text for i, text, _ in rows if i is not None}
    for r in got:
        passage = by_id[r.doc_id][r.start : r.end].lower().split()
        assert len(passage) == r.n_words >= 50
        assert " ".join(passage) in " ".join(by_id[r.other_id].lower().split())
    sharing = {i for i in texts for j in texts if i != j and longest_run(texts[i], texts[j]) >= 50}
    assert {r.doc_id for r in got} == sharing


def test_passages_around_a_part_that_many_documents_share(spark):
    common, texts = words(1, 45), {}
    for i in range(200):
        texts[i] = words(1000 + i, 40) + common + words(2000 + i, 40)
    sharing = set()
    for k in range(20):
        before, after = words(3000 + k, k % 6), words(4000 + k, 5 - k % 6)
        for i in (300 + k, 400 + k):
            texts[i] = words(5000 + i, 40) + before + common + after + words(6000 + i, 40)
            sharing.add((i, 700 + 2 * k - i, 50))
    frame = spark.createDataFrame([(i, " ".join(text), "x") for i, text in texts.items()], SCHEMA)
    got = suffix_dedup.shared_passages(frame.repartition(3)).collect()
    assert {(r.doc_id, r.other_id, r.n_words) for r in got} == sharing


def test_empty_table(spark):
    assert suffix_dedup.shared_passages(spark.createDataFrame([], SCHEMA)).count() == 0
