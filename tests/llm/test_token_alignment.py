"""Alignments equal those found boundary by boundary from the two libraries' own tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from picsift.llm import byte_bpe_codec, token_alignment

ODD = [
    None, "", " ", "a", "  two  spaces \n\t end ", "I'll <|endoftext|> </s> <0x0A>", "not ▁ spelt", "日本語 ١٢ 𝒳é \x00",
    "x" * 700 + "yz" * 300, "=-" * 400 + " end", "Antidisestablishmentarianism, counterrevolutionaries!",
]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def expected(texts: list[str | None], byte_file: str, piece_file: str) -> list[tuple]:
    a_library, b_library = Tokenizer.from_file(byte_file), sentencepiece.SentencePieceProcessor(model_file=piece_file)
    a_library.encode_special_tokens = True
    byte_of = {letter: byte for byte, letter in enumerate(byte_bpe_codec.byte_letters())}

    def b_bytes(piece: str) -> bytes:
        return bytes([int(piece[3:5], 16)]) if piece.startswith("<0x") and len(piece) == 6 else piece.replace("▁", " ").encode()

    documents = []
    for text in texts:
        a = a_library.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_library.encode(text) if text else []
        a_tokens = [bytes(byte_of[c] for c in a_library.id_to_token(i)) for i in a]
        b_tokens = [b_bytes(b_library.id_to_piece(i)) for i in b]
        if not text or not b"".join(a_tokens) == b"".join(b_tokens) == (" " + text).encode():
            documents.append([])
            continue
        a_ends, b_ends = np.cumsum([*map(len, a_tokens)]).tolist(), np.cumsum([*map(len, b_tokens)]).tolist()
        groups, start = [], 0
        for cut in sorted(set(a_ends) & set(b_ends)):
            groups.append(
                ([i for i, end in zip(a, a_ends) if start < end <= cut], [i for i, end in zip(b, b_ends) if start < end <= cut])
            )
            start = cut
        documents.append(groups)
    links = [[(x, y) for a, b in groups for x in a for y in b] for groups in documents]
    counts = Counter(pair for own in links for pair in set(own))
    most = Counter()
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    rows = []
    for groups, own in zip(documents, links):
        stated = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        rows.append(
            (
                sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(own),
                sum(counts[pair] == most[pair[0]] for pair in own), sum(counts[pair] for pair in own),
                hashlib.sha256(stated.encode()).hexdigest() if groups else "",
            )
        )
    return rows


def test_alignments_equal_a_search_by_boundaries(spark, tmp_path, monkeypatch, files):
    draw = random.Random(2)
    words = ["tokenization", "naïve", "re-entry", "3.14159", "Zürich", "ab", "\n\n", "the", "des", "Größe", "xqzjk", "  "]
    texts = ODD + [" ".join(draw.choices(words, k=draw.randrange(1, 60))) for _ in range(80)]
    rows = [(i, text, i) for i, text in enumerate(texts)] + [(12, texts[12], None), (None, texts[13], 0)]
    spark.createDataFrame(rows, "doc_id long, text string, row int").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    wanted = sorted(((i, *r) for (i, _, _), r in zip(rows, expected([text for _, text, _ in rows], *files))), key=repr)
    for most in (token_alignment.MAX_FREQUENT, 20):
        monkeypatch.setattr(token_alignment, "MAX_FREQUENT", most)
        got = token_alignment.aligned_documents(spark, str(tmp_path))
        assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
        assert sorted(map(tuple, got.collect()), key=repr) == wanted


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert token_alignment.aligned_documents(spark, str(tmp_path)).collect() == []
