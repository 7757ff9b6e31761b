"""Score toxicity with a bag-of-subwords classifier (Joulin et al., "Bag of Tricks", 2017).

A text is represented by the mean embedding of its words' character n-grams, which a linear softmax
layer maps to a score. The embeddings and softmax layer are trained jointly. A misspelled insult
shares most of its n-grams with the word seen in training, so it gets a similar embedding.

Labeled toxic texts are scarce relative to the million candidate n-gram features, so only n-grams
whose frequency differs significantly between the classes get an embedding. The rest count as zero.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.arrays import slice_texts_by_bytes
from ordermart.llm.characters import CharacterStream, accumulate_run_totals
from ordermart.llm.corpus import sample_labelled_documents, sanitized_text

THRESHOLD = 0.7
SAMPLE_ROWS = 6000
SAMPLE_BYTES = 24 * 2**20

SUBWORD_LENGTHS = range(3, 7)
HASH_BITS = 20
MAX_SUBWORDS = 2048
EMBEDDING_DIM = 16

# Critical value of the G-test (likelihood-ratio test) of class independence at p = 0.001.
MIN_G_STATISTIC = 10.8

_TRAINING_STEPS = 800
_BATCH_ROWS = 128
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 3e-4

# Fraction of subwords dropped at each training step, to simulate misspellings.
_DROPOUT = 0.3

# Scale means per 100 n-grams to keep the embeddings of rare words near unit norm.
_MEAN_SCALE = 100

# Smooth every mean with this many zero vectors, so a chance match cannot flag a very short text.
_NEUTRAL_NGRAMS = 200


@dataclass(frozen=True)
class ToxicityModel:
    """An embedding in `vectors` for each hash in `subwords`, plus a clean/toxic softmax layer."""

    subwords: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        # Mean pooling and the logits are both linear, so each embedding reduces to a scalar weight.
        ngram_weights = np.zeros(2**HASH_BITS, np.float32)
        ngram_weights[self.subwords] = self.vectors @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        sums = np.zeros(len(texts))
        counts = np.zeros(len(texts), np.int64)
        for rows in slice_texts_by_bytes(texts, 2**22):
            stream = CharacterStream(texts[rows].to_pylist())
            for start, hashes in _iter_subwords(stream):
                accumulate_run_totals(
                    sums[rows],
                    stream.borders,
                    start,
                    sum(map(ngram_weights.take, hashes)),
                )
                ngram_counts = sum(
                    (ngram_hashes > 0).view(np.uint8) for ngram_hashes in hashes
                )
                accumulate_run_totals(counts[rows], stream.borders, start, ngram_counts)
        logits = (
            _MEAN_SCALE * sums / (counts + _NEUTRAL_NGRAMS)
            + self.bias[1]
            - self.bias[0]
        )
        return (1 + np.tanh(logits / 2)) / 2


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train on a bounded, class-balanced sample of the documents with a `toxic` value in `labels`.

    Null labels are ignored and texts are deduplicated. With no labels, every score is 0.5.
    """
    binary_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("label")
    )
    sample = sample_labelled_documents(
        documents, binary_labels, sample_rows, sample_bytes
    )
    examples = dict(
        zip(sample["text"].to_pylist(), sample["label"].to_pylist(), strict=True)
    )
    return fit_toxicity(list(examples), np.array(list(examples.values()), int))


def fit_toxicity(texts: list[str], is_toxic: np.ndarray) -> ToxicityModel:
    """Minimize cross-entropy on 0/1 labels, using class-balanced mini-batches and a fixed seed."""
    subwords = _select_subword_features(texts, is_toxic)
    features = _compute_subword_frequencies(texts, subwords)
    rng = np.random.default_rng(0)
    embeddings = np.zeros((len(subwords), EMBEDDING_DIM), np.float32)
    weights = rng.normal(0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    optimizer = _AdamOptimizer(embeddings, weights, bias)
    sample_weights = 1 / np.bincount(is_toxic)[is_toxic]
    for step in range(_TRAINING_STEPS if texts else 0):
        rows = rng.choice(
            len(texts), _BATCH_ROWS, p=sample_weights / sample_weights.sum()
        )
        batch = features[rows] * (rng.random(len(subwords)) >= _DROPOUT)
        mean_embeddings = batch @ embeddings
        logit_grads = _softmax(mean_embeddings @ weights + bias)
        logit_grads[np.arange(_BATCH_ROWS), is_toxic[rows]] -= 1
        logit_grads /= _BATCH_ROWS
        optimizer.descend(
            _LEARNING_RATE * (1 - step / _TRAINING_STEPS),
            batch.T @ logit_grads @ weights.T + _WEIGHT_DECAY * embeddings,
            mean_embeddings.T @ logit_grads + _WEIGHT_DECAY * weights,
            logit_grads.sum(axis=0),
        )
    return ToxicityModel(subwords, embeddings, weights, bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a toxicity `score` from 0 to 1 for each row's full `text`.

    Null and empty texts score the same as text with no selected subwords. Duplicate rows are
    preserved.
    """
    return documents.select("doc_id", _score_text(model).alias("score"))


def remove_toxic_documents(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose `text` scores below `threshold`, preserving all columns."""
    return documents.filter(_score_text(model) < threshold)


def _score_text(model: ToxicityModel) -> Column:
    @F.arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return predict_toxicity(sanitized_text())


def _iter_subwords(stream: CharacterStream) -> Iterator[tuple[int, list[np.ndarray]]]:
    # Treat digits as word characters, since they replace letters in obfuscated words.
    return stream.subwords(SUBWORD_LENGTHS, HASH_BITS, categories="LMN")


def _iter_subword_hashes(text: str) -> Iterator[np.ndarray]:
    return (
        np.concatenate(hashes) for _, hashes in _iter_subwords(CharacterStream([text]))
    )


def _select_subword_features(texts: list[str], is_toxic: np.ndarray) -> np.ndarray:
    """Use the G-test to select the subword hashes whose presence depends most on the class."""
    doc_freq = np.zeros((2, 2**HASH_BITS), np.int32)
    last_seen_row = np.full(2**HASH_BITS, -1, np.int32)
    for row, text in enumerate(texts):
        for hashes in _iter_subword_hashes(text):
            new_hashes = hashes[(last_seen_row[hashes] != row) & (hashes > 0)]
            doc_freq[is_toxic[row]][new_hashes] += 1
            last_seen_row[new_hashes] = row

    candidates = np.flatnonzero(doc_freq.sum(axis=0) > 1)
    class_sizes = np.bincount(is_toxic, minlength=2)[:, None]
    g_statistics = np.zeros(len(candidates))
    for observed in (doc_freq[:, candidates], class_sizes - doc_freq[:, candidates]):
        expected = class_sizes * observed.sum(axis=0) / max(len(texts), 1)
        ratio = np.divide(
            observed, expected, out=np.ones(observed.shape), where=observed > 0
        )
        g_statistics += 2 * (observed * np.log(ratio)).sum(axis=0)
    top_indices = np.argsort(-g_statistics, kind="stable")[:MAX_SUBWORDS]
    return candidates[top_indices[g_statistics[top_indices] >= MIN_G_STATISTIC]]


def _compute_subword_frequencies(texts: list[str], subwords: np.ndarray) -> np.ndarray:
    """Return each text's subword counts, normalized by its smoothed total n-gram count."""
    oov_index = len(subwords)
    padding_index = len(subwords) + 1
    hash_to_index = np.full(2**HASH_BITS, oov_index, np.int32)
    hash_to_index[subwords], hash_to_index[0] = np.arange(len(subwords)), padding_index
    counts = np.zeros((len(texts), padding_index + 1), np.float32)
    for row, text in enumerate(texts):
        for hashes in _iter_subword_hashes(text):
            counts[row] += np.bincount(
                hash_to_index[hashes], minlength=padding_index + 1
            )
    counts *= _MEAN_SCALE / (
        counts[:, :padding_index].sum(axis=1, keepdims=True) + _NEUTRAL_NGRAMS
    )
    return counts[:, :oov_index]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class _AdamOptimizer:
    """In-place Adam variant with one step size per array, so frequent features get more weight."""

    def __init__(self, *parameters: np.ndarray) -> None:
        self._parameters = parameters
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [0.0] * len(parameters)

    def descend(self, learning_rate: float, *gradients: np.ndarray) -> None:
        for i, (param, gradient) in enumerate(
            zip(self._parameters, gradients, strict=True)
        ):
            self._means[i] += 0.1 * (gradient - self._means[i])
            mean_square = float(np.vdot(gradient, gradient)) / max(gradient.size, 1)
            self._squares[i] += 0.01 * (mean_square - self._squares[i])
            param -= learning_rate / (self._squares[i] ** 0.5 + 1e-12) * self._means[i]
