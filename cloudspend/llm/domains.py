"""A softmax classifier that predicts domain probabilities from a text's byte bigrams."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudspend.llm.corpus import select_texts
from cloudspend.llm.learning import Adam, softmax, collect_training_sample

MAX_EXAMPLES, MAX_BYTES = 5_000, 16 << 20

FEATURE_BITS = 10
STEPS, LEARNING_RATE, RIDGE = 200, 0.5, 1e-6

_HASH_MULTIPLIER = np.uint16(40503)


@dataclass(frozen=True)
class DomainClassifier:
    """A linear model with one ``weights`` column and one ``bias`` term per domain."""

    domains: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def posteriors(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of each domain for each UTF-8 text."""
        return softmax(
            (_extract_features(texts) @ self.weights + self.bias).astype(np.float64)
        )


def fit_domain_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_BYTES,
) -> DomainClassifier:
    """Train a classifier on the ``doc_id`` and ``domain`` in ``labels``, skipping null domains.

    The training sample is limited to ``max_examples`` distinct texts and ``max_bytes`` in total.
    With no examples, the classifier has the single domain ``unknown``.
    """
    examples = labels.select("doc_id", F.col("domain").cast("string").alias("label"))
    texts, label_names = collect_training_sample(
        select_texts(documents), examples, max_examples, max_bytes
    )
    domains, class_ids = np.unique(label_names or ["unknown"], return_inverse=True)
    features = _extract_features([text.encode() for text in texts or [""]])
    feature_means = features.mean(axis=0)
    features -= feature_means
    targets = np.eye(len(domains), dtype=np.float32)[class_ids]
    weights = np.zeros((features.shape[1], len(domains)), np.float32)
    bias = np.log(targets.mean(axis=0))
    optimizer = Adam([weights, bias])
    for step in range(STEPS):
        errors = (softmax(features @ weights + bias) - targets) / len(targets)
        gradients = [features.T @ errors + RIDGE * weights, errors.sum(axis=0)]
        optimizer.step(gradients, LEARNING_RATE * (1 - step / STEPS))
    return DomainClassifier(domains.tolist(), weights, bias - feature_means @ weights)


def _extract_features(texts: Sequence[bytes]) -> np.ndarray:
    """Return square roots of hashed byte-bigram frequencies: unit norm regardless of length."""
    counts = np.zeros((len(texts), 1 << FEATURE_BITS), np.float32)
    for row, text in zip(counts, texts):
        byte_values = np.frombuffer(text, np.uint8).astype(np.uint16)
        bigram_hashes = (
            byte_values[:-1] << 8 | byte_values[1:]
        ) * _HASH_MULTIPLIER >> (16 - FEATURE_BITS)
        row[:] = np.bincount(bigram_hashes, minlength=len(row)) / max(
            len(bigram_hashes), 1
        )
    return np.sqrt(counts, out=counts)
