"""The network learns from both sides. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from math import log

import numpy as np
import pytest

from picsift.llm import lm_scoring


def chain(seed: int, n: int) -> str:
    """Words that mostly follow from the one before."""
    source, word, words = random.Random(seed), 0, []
    for _ in range(n):
        word = (word * 7 + 3) % 40 if source.random() < 0.8 else source.randrange(40)
        words.append(f"w{word}")
    return " ".join(words)


def test_unseen_text_is_predicted_better_than_by_word_counts(spark):
    texts = [chain(i, 400) for i in range(300)]
    train = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    model = lm_scoring.train(train)
    unseen = chain(1000, 2000)
    mixed = unseen.split()
    random.Random(1).shuffle(mixed)
    rows = [(1, unseen, "x"), (2, " ".join(mixed), "x"), (3, None, "x"), (4, " \n", None), (None, "w1", None), (1, unseen, "x")]
    got = lm_scoring.score_documents(spark.createDataFrame(rows, "doc_id long, text string, n_words string"), model).collect()
    by_id = {r.doc_id: r for r in got}
    assert len(got) == 6 and by_id[1].n_words == 2000
    counts = Counter(" ".join(texts).split())
    alone = sum(log(counts[w] / counts.total()) for w in unseen.split()) / 2000
    assert by_id[1].mean_log_likelihood > alone + 0.7
    assert by_id[2].mean_log_likelihood < alone
    assert (by_id[3].n_words, by_id[3].log_likelihood, by_id[3].mean_log_likelihood) == (0, 0.0, None)
    assert by_id[4].mean_log_likelihood is None


@pytest.mark.parametrize("common_share", [lm_scoring.COMMON_SHARE, 1.0])
def test_words_of_a_group_differ_by_their_counts(spark, monkeypatch, common_share):
    monkeypatch.setattr(lm_scoring, "COMMON_SHARE", common_share)
    frequent = " ".join(f"f{i}" for i in range(lm_scoring.FREQUENT_WORDS))
    texts = [frequent] * 30 + ["f1 walking f2"] * 20 + ["f1 wolking f2"] * 4
    model = lm_scoring.train(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = [(i, f"f1 {word} f2 {word}") for i, word in enumerate(["walking", "wolking", "welking"])]
    got = lm_scoring.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    walking, wolking, welking = (r.log_likelihood for r in sorted(got, key=lambda r: r.doc_id))
    assert walking - wolking == pytest.approx(2 * log(5))
    assert wolking - welking == pytest.approx(2 * log(4))


def test_probabilities_sum_to_one():
    network = lm_scoring._Network(lm_scoring.initial_weights())
    tokens = np.array([[5, 9, word, 7, 1000] for word in range(lm_scoring.EDGE)]).ravel()
    found = network.log_probabilities(tokens, np.arange(lm_scoring.EDGE) * 5 + 2)
    assert abs(np.exp(found).sum() - 1) < 1e-3


def test_empty_table(spark):
    assert lm_scoring.score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
