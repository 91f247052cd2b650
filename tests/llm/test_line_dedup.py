"""Repeated lines against a plain count. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pyarrow as pa

from picsift.llm import line_dedup

SCHEMA = "doc_id long, text string, n_dropped string"
SPACES = " \t\r\v\f"


def test_lines_of_random_texts(spark):
    source = random.Random(2)
    lines = ["", "short", "é" * 19, "É" * 20, "a line of twenty chars", "A LINE of twenty chars \t", "\vanother line, repeated often", "x" * 500]
    texts = {i: "\n".join(source.choices([*lines, f"only in this text: number {i}"], k=source.randrange(9))) for i in range(60)}
    texts[60] = None
    rows = [(i, text, "x") for i, text in texts.items()]
    frame = spark.createDataFrame([*rows, rows[3], (None, "a line of twenty chars", None)], SCHEMA)
    got = line_dedup.drop_repeated_lines(frame.repartition(4)).collect()

    def key(line):
        line = line.strip(SPACES)
        return "".join(c.lower() if c.isascii() else c for c in line)

    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    assert len(got) == len(rows) + 2
    for row in got:
        if row.doc_id is None or row.doc_id == 60:
            assert row.n_dropped == 0 and row.text == (None if row.doc_id else "a line of twenty chars")
            continue
        own = texts[row.doc_id].split("\n")
        kept = [x for x in own if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == row.doc_id]
        assert (row.text, row.n_dropped) == ("\n".join(kept), len(own) - len(kept))


def test_empty_table(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_lines_of_two_letters_differ():
    """Made-up lines that polynomial hashes modulo powers of two can't tell apart."""
    line = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    keys, _, _ = line_dedup.line_keys(pa.array([line, line.translate(str.maketrans("ab", "ba")), line.upper()]), 20)
    assert keys[0] != keys[1] and keys[0] == keys[2]
