"""The stages keep columns and clean documents, and hand their results on. All texts are made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np

import corpus_pipeline
from picsift.llm import packing


def prose(seed: int, n_words: int = 120) -> str:
    words = random.Random(seed)
    return " ".join("".join(words.choices("aeiounrstlm", k=words.randint(2, 8))) for _ in range(n_words))


def test_stages(spark, tmp_path):
    menu = "Home | About us | Contact | Imprint and terms"
    token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"
    rows = [(i, prose(i), "en", "a", 1, "x") for i in range(30)]
    rows += [(40 + i, f"{prose(40 + i)}\n{menu}", "en", "a", 1, None) for i in range(4)]
    rows += [(50, prose(3) + " more words", "en", "a", 1, None), (51, f"{prose(51)} token = {token}", None, None, None, None)]
    rows += [(60, "too short", "en", "a", 1, None), (61, None, "en", "a", 1, None), (None, prose(62), "en", "a", 1, None)]
    rows += [(63, prose(63), "en", "a", 1, None)] * 2
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string")
    documents.write.parquet(f"{tmp_path}/documents.parquet")

    docs, kept = documents, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.schema.names == documents.schema.names
        kept[name] = {r.doc_id: r for r in docs.collect()}
    assert set(kept["quality_rules"]) == {r[0] for r in rows} - {60, 61}
    assert set(kept["line_dedup"]) == set(kept["quality_rules"])
    assert [menu in kept["line_dedup"][40 + i].text for i in range(4)] == [False, False, False, True]
    assert set(kept["near_duplicates"]) == set(kept["line_dedup"]) - {50}
    last = kept["secret_scan"][51]
    assert last.text == f"{prose(51)} token = [SECRET]" and last.n_chars == len(last.text)

    pieces = corpus_pipeline.run(spark, str(tmp_path)).where("doc_id = 51").orderBy("start").collect()
    ids = np.frombuffer(b"".join(p.ids for p in pieces), "<u4")


    encoding = packing._encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    assert encoding.decode(ids[:-1].tolist()) == last.text and ids[-1] == packing.END_ID


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
