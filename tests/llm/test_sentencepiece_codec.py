"""The codec gives the ids and texts of the sentencepiece library."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from picsift.llm import sentencepiece_codec as codec

ODD = [
    None, "", " ", "a", "  two  spaces \n\t end ", "aaaaaaaaaaaaaaa aaaa", "𝒳▁x ▁ <0x0A> <s> </s> <unk>", "x" * 3000 + " " * 40,
    "\n" * 50, "1234567890 !!!! --- ----", "user_name = \"foo(bar)[0]\"", "Ünïcödé ﬁ ① 日本語",
]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return codec.Vocabulary.load(model_file).prepared()


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def lists(vocabulary, texts):
    ids, offsets = codec.encode_texts(vocabulary, pa.array(texts, pa.string()))
    return [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])], ids, offsets


def test_odd_texts(vocabulary, library):
    found, ids, offsets = lists(vocabulary, ODD)
    assert found == [library.encode(text or "") for text in ODD]
    assert [t.decode() for t in codec.decode_ids(vocabulary, ids, offsets)] == [(t or "").replace("▁", " ") for t in ODD]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("aabehinrstt  .,-_=0é\n"), max_size=60), min_size=1, max_size=8))
def test_random_texts(vocabulary, library, texts):
    assert lists(vocabulary, texts)[0] == [library.encode(text) for text in texts]


def test_pieces_are_whole_words_of_their_own(vocabulary):
    ids = np.flatnonzero(vocabulary.is_plain)
    assert all(vocabulary.merge(vocabulary.pieces[i].decode())[0] == [i] for i in ids[::97])


def test_columns_and_job(spark, tmp_path, model_file, library):
    rows = [(i, text, i) for i, text in enumerate(ODD)] + [(3, "a", None), (None, "b", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    got = codec.encoded_documents(spark, str(tmp_path), model_file).collect()
    assert sorted((r.doc_id or -1, r.ids) for r in got) == sorted((i or -1, library.encode(t or "")) for i, t, _ in rows)
    vocabulary = codec.Vocabulary.load(model_file)
    encode, decode = codec.encoder(spark, vocabulary), codec.decoder(spark, vocabulary)
    texts = [r[0] for r in documents.select(decode(encode("text"))).collect()]
    assert sorted(texts) == sorted((t or "").replace("▁", " ") for _, t, _ in rows)
    assert documents.limit(0).select(encode("text")).count() == 0
