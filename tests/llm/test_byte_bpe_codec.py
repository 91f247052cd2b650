"""The codec gives the ids and texts of the tokenizers library."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from picsift.llm import byte_bpe_codec as codec

ODD = [
    None, "", " ", "a", "  two  spaces \n\t end ", "I'll they've 'tis <|endoftext|>", "𝒳▁ \x00\x1c\x85 　x",
    "Ünïcödé ﬁ ① 日本語 ٣٤", "꟎\U000323b0 \U0001df81", "1234567890 !!!! --- ----",
]


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary(vocabulary_file):
    return codec.Vocabulary(vocabulary_file)


@pytest.fixture(scope="module")
def library(vocabulary_file):
    tokenizer = Tokenizer.from_file(vocabulary_file)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def ids_of(vocabulary, text):
    return np.frombuffer(vocabulary.encode(text or ""), "<u4").tolist()


def test_odd_texts(vocabulary, library):
    assert [ids_of(vocabulary, text) for text in ODD] == [library(text) for text in ODD]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from("aabehinrstt  .,-_=0é'\n"), st.characters(codec="utf-8")), max_size=80))
def test_random_texts(vocabulary, library, text):
    assert ids_of(vocabulary, text) == library(text)


@pytest.mark.parametrize("text", [" ", "\t", "a", "ab", "ha ha", "="])
def test_very_long_texts(vocabulary, library, text):
    text = text * (1_200_000 // len(text)) + "."
    assert ids_of(vocabulary, text) == library(text)


def test_every_token_is_found_in_its_own_text(vocabulary):
    """A token's bytes are merged to it when the pairs are merged one by one, best rank first."""
    for token, i in list(vocabulary.id_of.items())[::53]:
        parts = [vocabulary.id_of[bytes([byte])] for byte in token]
        while len(parts) > 1:
            joined = [vocabulary.joined.get(pair) for pair in zip(parts, parts[1:])]
            at = min(range(len(joined)), key=lambda k: (joined[k] is None, vocabulary.rank[joined[k] or 0]))
            if joined[at] is None:
                break
            parts[at : at + 2] = [joined[at]]
        assert parts == [i] == vocabulary.merge(token)


def test_columns_and_job(spark, tmp_path, vocabulary_file, library):
    rows = [(i, text, i) for i, text in enumerate(ODD)] + [(3, "a", None), (None, "b", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, token_ids int")
    encoded = codec.encode_documents(documents, vocabulary_file)
    assert encoded.columns == documents.columns
    assert sorted(np.frombuffer(r[0], "<u4").tolist() for r in encoded.select("token_ids").collect()) == sorted(
        library(text) for _, text, _ in rows
    )
    assert codec.encode_documents(documents.limit(0), vocabulary_file).count() == 0

    documents.write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda data: hashlib.sha256(data).hexdigest()
    wanted = [
        (i, len(library(text)), digest(np.array(library(text), "<u4").tobytes()), digest((text or "").encode()))
        for i, text, _ in rows
    ]
    got = [tuple(r) for r in codec.encoded_documents(spark, str(tmp_path)).collect()]
    assert sorted(got, key=repr) == sorted(wanted, key=repr)


def test_decoding_odd_ids(spark, vocabulary_file):
    lists = [None, [], [50256], [int(codec.vocabulary_of(vocabulary_file).id_of[b"\xff"])]]
    ids = [(i, None if ids is None else np.array(ids, "<u4").tobytes()) for i, ids in enumerate(lists)]
    decode = codec.decoder(vocabulary_file)
    got = spark.createDataFrame(ids, "i int, ids binary").select("i", decode("ids")).collect()
    assert [text for _, text in sorted(got)] == [None, "", "<|endoftext|>", "�"]
