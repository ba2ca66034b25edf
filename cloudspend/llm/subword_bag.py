"""A fastText-style classifier: averaged character n-gram embeddings with a linear softmax layer.

This is the model of Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016), with
the subwords of Bojanowski et al. (2017). An out-of-vocabulary word, such as a misspelled insult,
still shares most of its n-grams, and hence their embeddings, with words seen in training.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np

from cloudspend.llm.learning import Adam, softmax

NGRAM_SIZES = range(3, 7)
BUCKET_BITS = 22
EMBEDDING_DIM = 8

# An n-gram gets an embedding if it is over LEAST_LIFT times as frequent in the positive class, with
# a G-test statistic of at least LEAST_EVIDENCE. The rest keep the zero vector, so that their noise
# does not mask the few predictive words.
LEAST_EVIDENCE, LEAST_LIFT = 3.0, 2.0

STEPS = 500
BATCH_TEXTS = 256
LEARNING_RATE = 0.03
SPARSITY = 0.05

# The penalty on an embedding tapers off below this norm, so weak features still affect ranking.
SMALL_NORM = 0.05

# Predictive n-grams are rare, so n-gram frequencies are scaled to per mille.
PER_MILLE = 1000

# Shorter texts are averaged as if zero-padded, so a single n-gram cannot dominate the prediction.
MIN_NGRAMS = 2000

# A positive text stays positive when benign text is added. Training therefore scales positive
# examples by a random factor down to this value, so the model also detects a few predictive words
# in a long text.
MIN_STRENGTH = 0.1

CHARS_AT_ONCE = 1 << 18

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SubwordBag:
    """Model parameters: selected n-gram hash ``buckets``, their ``embeddings``, and softmax layer."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probability(self, text: str) -> float:
        """Return the probability of label 1. Text with no letters or digits is scored by the bias."""
        rows, freqs = _build_ngram_bag(text, self._row_of)
        return float(
            softmax(freqs @ self.embeddings[rows] @ self.weights + self.bias)[1]
        )

    @cached_property
    def _row_of(self) -> np.ndarray:
        return _build_bucket_index(self.buckets)


def train_subword_bag(
    texts: Sequence[str], labels: Sequence[int], seed: int = 0
) -> SubwordBag:
    """Jointly fit the embeddings and softmax layer to binary labels by mini-batch gradient descent.

    A group lasso penalty, weaker for n-grams with a higher G-test score, shrinks uninformative
    embeddings toward zero. The empty string is always included as a negative example.
    """
    texts, labels = ["", *texts], np.array([0, *labels])
    buckets, g_scores = _select_predictive_buckets(texts, labels)
    bucket_index = _build_bucket_index(buckets)
    bags = [_build_ngram_bag(text, bucket_index) for text in texts]
    rng = np.random.default_rng(seed)
    model = SubwordBag(
        buckets,
        embeddings=np.zeros((len(buckets), EMBEDDING_DIM)),
        weights=rng.normal(0, 1 / EMBEDDING_DIM, (EMBEDDING_DIM, 2)),
        bias=np.log(np.bincount(labels, minlength=2) + 0.1),
    )
    penalty = SPARSITY * LEAST_EVIDENCE / g_scores[:, None]
    optimizer = Adam([model.embeddings, model.weights, model.bias])
    for step in range(STEPS):
        batch = rng.permutation(len(bags))[:BATCH_TEXTS]
        scales = np.where(labels[batch], rng.uniform(MIN_STRENGTH, 1, len(batch)), 1)
        scaled_bags = [
            (bags[i][0], bags[i][1] * scale) for i, scale in zip(batch, scales)
        ]
        gradients = _compute_gradients(model, scaled_bags, labels[batch])
        norms = np.linalg.norm(model.embeddings, axis=1, keepdims=True)
        gradients[0] += penalty * model.embeddings / (norms + SMALL_NORM)
        optimizer.step(gradients, LEARNING_RATE * (1 - step / STEPS))
    return model


def hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield chunks of n-gram hash buckets for all lower-cased words, including word boundaries."""
    padded = f" {text.lower()} "
    for start in range(0, len(padded), CHARS_AT_ONCE):
        chunk = padded[start : start + CHARS_AT_ONCE + NGRAM_SIZES[-1] - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        is_word_char = _build_word_char_mask()[code_points]
        symbols = np.where(is_word_char, code_points, 0x20).astype(np.uint64)
        hashes = (symbols[:-1] * _HASH_MULTIPLIER + symbols[1:]) * _HASH_MULTIPLIER
        within_word = np.ones(len(hashes), bool)
        ngram_hashes = []
        for size in NGRAM_SIZES:
            hashes = (hashes[:-1] + symbols[size - 1 :]) * _HASH_MULTIPLIER
            within_word = within_word[:-1] & is_word_char[size - 2 : -1]
            ngram_hashes.append(np.compress(within_word[:CHARS_AT_ONCE], hashes))
        yield (np.concatenate(ngram_hashes) >> np.uint64(64 - BUCKET_BITS)).view(
            np.int64
        )


@cache
def _build_word_char_mask() -> np.ndarray:
    return np.char.isalnum(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def _build_bucket_index(buckets: np.ndarray) -> np.ndarray:
    bucket_index = np.full(1 << BUCKET_BITS, -1, np.min_scalar_type(-len(buckets) - 1))
    bucket_index[buckets] = np.arange(len(buckets))
    return bucket_index


def _build_ngram_bag(
    text: str, bucket_index: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding row indices of a text's n-grams and their per-mille frequencies."""
    rows, n_ngrams = [], 0
    for buckets in hash_ngrams(text):
        chunk_rows = bucket_index.take(buckets)
        rows.append(chunk_rows[chunk_rows >= 0])
        n_ngrams += len(buckets)
    unique_rows, counts = np.unique(np.concatenate(rows), return_counts=True)
    return unique_rows, counts.astype(np.float32) * (
        PER_MILLE / max(n_ngrams, MIN_NGRAMS)
    )


def _select_predictive_buckets(
    texts: Sequence[str], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets significantly more frequent in the positive class, and their G-test scores.

    Words are deduplicated within each text, so a stem with many inflections has more weight than a
    single repeated word.
    """
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for text, label in zip(texts, labels):
        for buckets in hash_ngrams(" ".join(set(text.lower().split()))):
            np.add.at(counts[label], buckets, np.int32(1))
    buckets = np.flatnonzero(counts[1] > 1)
    observed = counts[:, buckets]
    exposure = (counts.sum(axis=1) + 1) * [1, LEAST_LIFT]
    expected = np.outer(exposure / exposure.sum(), observed.sum(axis=0))
    g_scores = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(axis=0)
    is_predictive = (g_scores >= LEAST_EVIDENCE) & (observed[1] > expected[1])
    return buckets[is_predictive], g_scores[is_predictive]


def _compute_gradients(
    model: SubwordBag, bags: list[tuple], labels: np.ndarray
) -> list[np.ndarray]:
    """Return the gradients of the mean cross-entropy loss for the embeddings, weights and bias."""
    rows, freqs = (np.concatenate(parts) for parts in zip(*bags))
    bag_ids = np.repeat(np.arange(len(bags)), [len(bag_rows) for bag_rows, _ in bags])
    means = _sum_by_group(bag_ids, freqs[:, None] * model.embeddings[rows], len(bags))
    errors = (softmax(means @ model.weights + model.bias) - np.eye(2)[labels]) / len(
        bags
    )
    ngram_grads = freqs[:, None] * (errors @ model.weights.T)[bag_ids]
    return [
        _sum_by_group(rows, ngram_grads, len(model.buckets)),
        means.T @ errors,
        errors.sum(axis=0),
    ]


def _sum_by_group(groups: np.ndarray, vectors: np.ndarray, n_groups: int) -> np.ndarray:
    sums = [np.bincount(groups, column, n_groups) for column in vectors.T]
    return np.stack(sums, axis=1, dtype=np.float64)
