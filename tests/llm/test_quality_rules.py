"""Text statistics against plain counts, and verdicts on clean and odd texts. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from picsift.llm import quality_rules

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def prose(source: random.Random, n: int) -> str:
    return " ".join("".join(source.choices("aeinrstoué", k=source.randint(2, 8))) for _ in range(n))


def test_counts_and_verdicts(spark):
    source = random.Random(6)
    texts = [prose(source, source.randint(50, 300)) for _ in range(500)]
    clean = len(texts)
    texts += [re.sub(" ", " ### ", prose(source, 80)) for _ in range(20)]
    failed = len(texts)
    texts += [None, "", " \n\v\f\r\t", "a b c", "a b a b a b", "\n".join(["the same line again"] * 30), "a b c " * 2000]
    texts += [" ".join(source.choices("ab\n", k=n)) for n in range(40)]
    rows = [(i, t, source.choice(["en", None]), source.choice(["a", "b", None]), "x") for i, t in enumerate(texts)]
    frame = spark.createDataFrame([*rows, (None, texts[0], "en", "a", "x"), rows[1]], SCHEMA)
    got = quality_rules.quality_verdicts(frame.repartition(4)).collect()
    assert len(got) == len(rows) + 2
    for row in got:
        text = texts[row.doc_id or 0]
        want = counts(text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (want[0] < 50 or 2 * want[4] > want[0])
        assert row.kept == ((row.doc_id or 0) < clean), text
        assert row.base_failed == ((row.doc_id or 0) >= failed)


def test_junk_with_a_third_of_a_cell_is_rejected_at_each_size(spark):
    source = random.Random(7)
    copied = re.sub(" ", " ### ", prose(source, 80))
    rows = []
    for name, clean in (("small", 20), ("large", 400)):
        rows += [(1, prose(source, source.randint(50, 300)), "en", name, "x") for _ in range(clean)]
        rows += [(0, copied, "en", name, "x")] * (clean // 2)
    # Texts of another source in which these signs are usual.
    rows += [(1, re.sub(" ", " ### ", prose(source, source.randint(60, 90))), "en", "signs", "x") for _ in range(60)]
    got = quality_rules.quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [row for row in got if row.kept != bool(row.doc_id)] == []


def test_the_same_junk_goes_from_small_and_large_sources(spark):
    source = random.Random(9)
    junk = lambda: re.sub(" ", " ### ", prose(source, source.randint(60, 90)))
    rows = [(0, junk(), "en", "tiny", "x") for _ in range(5)] + [(0, junk(), "en", "large", "x") for _ in range(5)]
    rows += [(1, prose(source, source.randint(50, 300)), "en", "large", "x") for _ in range(495)]
    rows += [(1, prose(source, source.randint(50, 300)), "en", f"s{i % 60}", "x") for i in range(200)]
    got = quality_rules.quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [row for row in got if row.kept != bool(row.doc_id)] == []


def test_repetition_alone_can_reject(spark):
    source = random.Random(8)
    texts = [prose(source, source.randint(50, 300)) for _ in range(200)]
    again, once = prose(source, 45), prose(source, 110)
    few = prose(source, 4)
    texts += [f"{few} {once} {few}", f"{again} {once} {again}"]
    rows = [(i, text, "en", "a", "x") for i, text in enumerate(texts)]
    got = quality_rules.quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(row.doc_id, row.base_failed) for row in got if not row.kept] == [(201, False)]


def test_empty_table(spark):
    assert quality_rules.quality_verdicts(spark.createDataFrame([], SCHEMA)).count() == 0
