"""Near words are those that a comparison of all pairs finds, and forms and roots follow from them."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from picsift.llm import spelling_variants as variants


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    edits = {a[:i] + b[i] + a[i + (len(a) == len(b)) :] for i in range(len(b))}
    return b in edits


def expected(words: list[str], min_length: int, min_count: int) -> set[tuple]:
    counts = {w: n for w, n in Counter(words).items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sets(st.text(alphabet="abé", min_size=1, max_size=6), min_size=1, max_size=30), min_size=1, max_size=4))
def test_scan_finds_each_near_pair_once(lists):
    lists = [sorted(words) for words in lists]
    words = [word for own in lists for word in own]
    firsts = np.cumsum([0, *map(len, lists)])[:-1]
    a, b = variants.near_pairs(words, firsts, np.full(len(words), 99))
    wanted = [
        (first + i, first + j)
        for first, own in zip(firsts, lists)
        for i in range(len(own)) for j in range(i + 1, len(own)) if one_edit_apart(own[i], own[j])
    ]
    assert sorted(zip(a.tolist(), b.tolist())) == wanted


def test_variants_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(variants, "SCAN_LETTERS", 500)
    draw = random.Random(5)
    words = ["".join(draw.choices("abn", k=draw.choice([1, 4, 5, 6]))) for _ in range(3000)]
    stem = "".join(draw.choices("xyz", k=90))
    words += [stem] * 9 + [stem[:40] + stem[41:]] * 4 + [stem[:80] + "q" + stem[81:]] * 4 + ["y" + stem] * 2
    words += ["colour"] * 40 + ["color"] * 20 + ["colr"] * 3 + ["coloré"] * 9
    table = spark.createDataFrame([(w, 1) for w in words] + [(None, 1), ("", 1)], "word string, n int").repartition(5)
    for min_length, min_count in ((5, 3), (1, 1)):
        got = variants.spelling_variants(table, min_length, min_count)
        assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        rows = [tuple(r) for r in got.collect()]
        assert len(rows) == len(set(rows))
        wanted = expected(words + [""] * (min_length < 1), min_length, min_count)
        assert set(rows) == wanted


def test_words_of_documents(spark):
    texts = [(1, "It's a CAFÉ, naïve; ÀB_c2d"), (1, "x x"), (2, None), (3, ""), (4, "— 12"), (None, "No")]
    got = variants.document_words(spark.createDataFrame(texts, "doc_id long, text string"))
    assert sorted(got.collect(), key=repr) == sorted(
        [(1, "it"), (1, "s"), (1, "a"), (1, "cafÉ"), (1, "naïve"), (1, "Àb"), (1, "c"), (1, "d"), (1, "x"), (1, "x"), (None, "no")],
        key=repr,
    )


def test_empty_table(spark):
    assert variants.spelling_variants(spark.createDataFrame([], "word string")).collect() == []
