"""Score documents by the pseudo-likelihood of their words under a small bidirectional network.

The network sees the WINDOW words on both sides of a word, and predicts the
word itself. It is trained on every document of the corpus: in each round,
all tasks start from the same weights and learn from the documents they read,
and their weights are averaged in groups until one set is left, so the driver
only ever holds one. A document's score is the sum of the log-probabilities
of all its words, each given its neighbours.

The network predicts frequent words as themselves, others as one of as many
groups by their last letters. A grouped word's probability is its group's
times the word's share of the group in the corpus. The output is factored
into classes and members, so a word costs two small softmaxes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picsift.llm.staging import staged, table
from picsift.llm.text_arrays import fold, mix, range_hashes, slices, spelled_hashes, text_bytes, word_ranges

#: Words on each side.
WINDOW = 2
CLASSES = MEMBERS = 32
FREQUENT_WORDS = GROUPS = CLASSES * MEMBERS // 2
#: Stands beside a text's first and last words.
EDGE = CLASSES * MEMBERS
#: Grouped words with at least this share of the corpus are looked up in each task, others are joined.
COMMON_SHARE = 5e-6
HIDDEN = 16
ROUNDS = 2
RATE = 0.1
BATCH_WORDS = 8192
#: Sets of weights that one task averages.
AVERAGED_AT_ONCE = 32
SEED = 5

Weights = dict[str, np.ndarray]
_SHAPES = {
    "context": (2 * WINDOW, EDGE + 1, HIDDEN),
    "context_bias": (HIDDEN,),
    "class": (HIDDEN, CLASSES),
    "class_bias": (CLASSES,),
    "member": (HIDDEN, MEMBERS),
    "member_bias": (CLASSES, MEMBERS),
}


class Model(NamedTuple):
    """What is learned from a corpus; hashes stand for words."""

    weights: bytes
    #: The frequent words, sorted, and their tokens.
    frequent: np.ndarray
    order: np.ndarray
    #: The common grouped words, sorted, and the logarithms of their counts.
    common: np.ndarray
    log_counts: np.ndarray
    #: Logarithm of each group's count, with one for words that the corpus doesn't have.
    log_totals: np.ndarray
    #: ``word, log_count`` of all other words that occur more than once.
    others: DataFrame


def initial_weights() -> Weights:
    random = np.random.default_rng(SEED)
    return {
        name: np.zeros(shape, np.float32) if "bias" in name else (0.1 * random.standard_normal(shape)).astype(np.float32)
        for name, shape in _SHAPES.items()
    }


def _packed(weights: Weights) -> bytes:
    return np.concatenate([weights[name].ravel() for name in _SHAPES]).astype(np.float32).tobytes()


def _unpacked(data: bytes) -> Weights:
    ends = np.cumsum([np.prod(shape) for shape in _SHAPES.values()])
    parts = np.split(np.frombuffer(data, np.float32).copy(), ends[:-1])
    return {name: part.reshape(shape) for (name, shape), part in zip(_SHAPES.items(), parts)}


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending group of each word, and the index of each text's first word."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_ranges(data, offsets)
    values = fold(data)
    endings = range_hashes(values, np.maximum(starts, ends - 3), ends) % np.uint64(GROUPS)
    return spelled_hashes(values, starts, ends).view(np.int64), endings.astype(np.int64), first


def _find(words: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word is in the sorted ``known``, and whether it is there."""
    if not len(known):
        return np.zeros(len(words), int), np.zeros(len(words), bool)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return at, known[at] == words


def _tokens(texts: pa.Array, frequent: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' tokens with WINDOW edges before, between and behind them, each token's text (-1: edge), and the words."""
    hashes, endings, first = _words(texts)
    at, known = _find(hashes, frequent)
    tokens = np.where(known, order[at] if len(order) else 0, FREQUENT_WORDS + endings)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    spread = np.arange(len(tokens)) + WINDOW * (text + 1)
    size = len(tokens) + WINDOW * (len(texts) + 1)
    all_tokens, all_texts = np.full(size, EDGE), np.full(size, -1)
    all_tokens[spread], all_texts[spread] = tokens, text
    return all_tokens, all_texts, hashes


def _softmax(x: np.ndarray) -> np.ndarray:
    """Over the first axis; numpy reduces that one fastest."""
    x -= x.max(axis=0)
    np.exp(x, out=x)
    x /= x.sum(axis=0)
    return x


class _Network:
    def __init__(self, weights: Weights):
        self.weights = weights
        self.seen = {name: np.full(w.shape, 1e-4, np.float32) for name, w in weights.items()}

    def log_probabilities(self, tokens: np.ndarray, places: np.ndarray, learn: bool = False) -> np.ndarray | None:
        """Of the tokens at ``places``, each given its neighbours; or the weights take a step towards them."""
        w, columns = self.weights, np.arange(len(places))
        shifts = [s for s in range(-WINDOW, WINDOW + 1) if s]
        around = [tokens[places + s] for s in shifts]
        hidden = w["context"][0].take(around[0], axis=0)
        for k, ids in enumerate(around[1:], 1):
            hidden += w["context"][k].take(ids, axis=0)
        hidden += w["context_bias"]
        np.tanh(hidden, out=hidden)
        of_class, member = np.divmod(tokens[places], MEMBERS)
        classes = _softmax(w["class"].T @ hidden.T + w["class_bias"][:, None])
        members = w["member"].T @ hidden.T
        # Whole rows are copied much faster than columns.
        members += w["member_bias"].take(of_class, axis=0).T
        members = _softmax(members)
        if not learn:
            return np.log(classes[of_class, columns] * members[member, columns] + 1e-30)
        classes[of_class, columns] -= 1
        members[member, columns] -= 1
        back = (classes.T @ w["class"].T + members.T @ w["member"].T) * (1 - hidden * hidden)
        is_class = (np.arange(CLASSES, dtype=np.int8)[:, None] == of_class.astype(np.int8)).astype(np.float32)
        # One count for each slot of the hidden layer: the same words, weighted by that slot's error.
        errors = np.ascontiguousarray(back.T, np.float64)
        context = [np.stack([np.bincount(ids, slot, EDGE + 1) for slot in errors], axis=1) for ids in around]
        self._step("context", np.stack(context))
        self._step("context_bias", back.sum(axis=0))
        self._step("class", (classes @ hidden).T)
        self._step("class_bias", classes.sum(axis=1))
        self._step("member", (members @ hidden).T)
        self._step("member_bias", is_class @ members.T)
        return None

    def _step(self, name: str, gradient: np.ndarray) -> None:
        """A step that is smaller for weights that moved much already (Adagrad)."""
        gradient = gradient.astype(np.float32)
        self.seen[name] += gradient * gradient
        self.weights[name] -= RATE * gradient / np.sqrt(self.seen[name])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        hashes, endings, _ = _words(part["text"])
        words, at, counts = np.unique(hashes, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(endings[at]), pa.array(counts)], ["word", "ending", "n"])


def _learn(weights: bytes, frequent: np.ndarray, order: np.ndarray):
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, n = _Network(_unpacked(weights)), 0
        for part in slices(batches, "text"):
            tokens, texts, _ = _tokens(part["text"], frequent, order)
            places = np.flatnonzero(texts >= 0)
            n += len(places)
            for k in range(0, len(places), BATCH_WORDS):
                network.log_probabilities(tokens, places[k : k + BATCH_WORDS], learn=True)
        if n:
            columns = [[TaskContext.get().partitionId()], [float(n)], [_packed(network.weights)]]
            types = [pa.int64(), pa.float64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["task", "n", "weights"])

    return learn


def _average(rows: pa.Table) -> pa.Table:
    """One set of weights from several, by the words that they learned from."""
    rows = rows.sort_by("task")
    shares = np.asarray(rows["n"]) / np.sum(rows["n"])
    mean = sum(share * np.frombuffer(w.as_py(), np.float32) for share, w in zip(shares, rows["weights"]))
    task = rows["task"][0].as_py() // AVERAGED_AT_ONCE
    return pa.table({"task": [task], "n": [float(np.sum(rows["n"]))], "weights": [mean.astype(np.float32).tobytes()]})


_PARTS = "row long, doc_id long, n_words long, log_likelihood double, word long, n long"


def _score(weights: bytes, frequent: np.ndarray, order: np.ndarray, common: np.ndarray, log_counts: np.ndarray, log_totals: np.ndarray):
    names = ["row", "doc_id", "n_words", "log_likelihood", "word", "n"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, and one for each of its words whose count is still to be joined."""
        network, next_row = _Network(_unpacked(weights)), TaskContext.get().partitionId() << 40
        for part in slices(batches, "text"):
            size = part.num_rows
            tokens, texts, words = _tokens(part["text"], frequent, order)
            places = np.flatnonzero(texts >= 0)
            chunks = [network.log_probabilities(tokens, places[k : k + BATCH_WORDS]) for k in range(0, len(places), BATCH_WORDS)]
            found = np.concatenate([np.zeros(0), *chunks])
            texts, groups = texts[places], tokens[places] - FREQUENT_WORDS
            counts = np.bincount(texts, minlength=size)
            grouped = np.flatnonzero(groups >= 0)
            at, known = _find(words[grouped], common)
            found[grouped] -= log_totals[groups[grouped]]
            found[grouped[known]] += log_counts[at[known]]
            sums = np.bincount(texts, found, size).astype(float)
            rows = np.arange(next_row, next_row + size)
            next_row += size
            # No word is to be joined to these rows; a hash deals them out evenly.
            spread = mix(rows.astype(np.uint64)).view(np.int64)
            columns = [pa.array(rows), part["doc_id"], pa.array(counts), pa.array(sums), pa.array(spread), pa.array(np.zeros(size, int))]
            yield pa.RecordBatch.from_arrays(columns, names)
            others = grouped[~known]
            rare = pa.table({"row": rows[texts[others]], "word": words[others]}).group_by(["row", "word"]).aggregate([([], "count_all")])
            nothing, zeros = pa.nulls(len(rare), pa.int64()), pa.array(np.zeros(len(rare)))
            yield from pa.table([rare["row"], nothing, nothing, zeros, rare["word"], rare["count_all"]], names).to_batches()

    return score


def train(documents: DataFrame) -> Model:
    """Counts of all words and the network's weights, from all texts of ``documents``."""
    texts = documents.select("text").where("text is not null")
    counts = texts.mapInArrow(_count_words, "word long, ending long, n long")
    counts = staged(counts.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "word_counts")
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect()
    words = np.array([row.word for row in top], np.int64)
    frequent, order = np.sort(words), np.argsort(words)
    totals = np.ones(GROUPS)
    for row in counts.groupBy("ending").agg(F.sum("n").alias("n")).collect():
        totals[row.ending] += row.n
    least = max(COMMON_SHARE * (totals.sum() - GROUPS), 2)
    for row in top:
        totals[row.ending] -= row.n
    common = counts.where(F.col("n") >= least).select("word", "n").toArrow().sort_by("word")
    common = common.filter(pa.array(~_find(common["word"].to_numpy(), frequent)[1]))
    others = counts.where((F.col("n") > 1) & (F.col("n") < least)).select("word", F.ln("n").alias("log_count"))
    weights = _packed(initial_weights())
    schema = "task long, n double, weights binary"
    for _ in range(ROUNDS):
        learned = staged(texts.mapInArrow(_learn(weights, frequent, order), schema), "learned_weights")
        while learned.count() > 1:
            groups = learned.groupBy(F.floor(F.col("task") / AVERAGED_AT_ONCE))
            learned = staged(groups.applyInArrow(_average, schema), "averaged_weights")
        row = learned.first()
        weights = row.weights if row else weights
    return Model(bytes(weights), frequent, order, common["word"].to_numpy(), np.log(common["n"].to_numpy()), np.log(totals), others)


def score_documents(documents: DataFrame, model: Model | None = None) -> DataFrame:
    """``doc_id, n_words, log_likelihood, mean_log_likelihood`` for each row of ``documents`` (doc_id, text).

    Without a ``model`` (see ``train``), one is trained on the same documents.
    A word that the model's corpus doesn't have counts as if it occurred once.
    Null and blank texts have no words, a sum of 0 and a null mean. Repeated
    rows and rows without doc_id are scored like others.
    """
    *known, others = model or train(documents)
    parts = documents.select("doc_id", "text").mapInArrow(_score(*known), _PARTS)
    scored = (
        parts.join(others, "word", "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_words").alias("n_words"),
            F.sum(F.expr("log_likelihood + n * coalesce(log_count, 0)")).alias("log_likelihood"),
        )
        .drop("row")
    )
    return scored.withColumn("mean_log_likelihood", F.expr("log_likelihood / nullif(n_words, 0)"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the whole ``documents`` table under a network trained on it."""
    return score_documents(table(spark, folder, "documents"))
