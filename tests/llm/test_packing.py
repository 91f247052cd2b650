"""Packing keeps every token once and leaves little padding."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from picsift.llm import packing


@given(st.integers(1, 20_000))
def test_cuts_cover_the_document(n):
    lengths = packing.cut_lengths(n)
    assert sum(lengths) == n
    assert all(0 < x <= packing.CAPACITY for x in lengths)
    assert len(lengths) <= n // packing.CAPACITY + 5


def test_pieces_join_to_the_documents_and_fill_sequences(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = [None, "", "a", "Élan vital!  \n\n\tx  y" * 50, "word " * 3000, "<|endoftext|>", "　 1234567"]
    texts += [f"{i} " * (i * 7 % 400) for i in range(300)]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(4, texts[4], "x"), (None, "no id", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string").coalesce(2)
    pieces = packing.pack_documents(documents, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()

    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        copies = 2 if i == 4 else 1
        own = sorted(by_doc[i], key=lambda p: p.start)[::copies]
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids
        assert {p.doc_tokens for p in own} == {len(ids)}
    assert sum(p.length for p in by_doc[None]) == by_doc[None][0].doc_tokens
    for own in by_sequence.values():
        end = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= packing.CAPACITY
    assert sum(p.length for p in pieces) > 0.9 * packing.CAPACITY * len(by_sequence)


def test_very_long_runs(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = ["a " + blank * 1_000_000 + " b" for blank in (" ", "\t", "x")]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack_documents(documents, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_empty_table_gives_no_pieces(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert packing.pack_documents(documents, ranks).count() == 0
