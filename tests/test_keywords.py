"""Many keywords against a plain search. All texts are made up for the tests."""

from __future__ import annotations

import random

from picsift.functions.urls import FEW_KEYWORDS, contains_any


def test_many_keywords_equal_a_plain_search(spark):
    source = random.Random(3)
    word = lambda most: "".join(source.choices("ab.é*\\ \n😀", k=source.randint(1, most)))
    texts = [None, "", *(word(12) for _ in range(300))]
    frame = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i int, text string")
    for keywords in ([word(5) + word(3) for _ in range(FEW_KEYWORDS + 20)], ["no such word"] * 200, ["", *map(str, range(200))]):
        got = {r.i for r in frame.where(contains_any("text", keywords)).collect()}
        assert got == {i for i, text in enumerate(texts) if text is not None and any(k in text for k in keywords)}
