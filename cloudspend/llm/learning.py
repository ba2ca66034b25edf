"""Shared utilities for the small classifiers: bounded training samples, softmax and Adam."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def collect_training_sample(
    texts: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> tuple[list[str], list]:
    """Collect up to ``max_examples`` full texts, totaling at most ``max_bytes``, and their labels.

    ``labels`` has ``doc_id`` and ``label`` columns; null labels are skipped. Examples are selected
    in text-hash order, so the sample does not depend on partitioning. Duplicate texts count once
    and take their maximum label. Texts larger than a tenth of ``max_bytes`` are excluded from the
    sample.
    """
    sizes = texts.select(
        "doc_id",
        F.xxhash64("text").alias("lot"),
        F.octet_length("text").alias("n_bytes"),
    )
    labelled = sizes.filter(F.col("n_bytes") <= max_bytes // 10).join(
        labels.dropna(), "doc_id"
    )
    deduplicated_df = labelled.groupBy("lot", "n_bytes").agg(
        F.min("doc_id").alias("doc_id"), F.max("label").alias("label")
    )
    cumulative_bytes = F.sum("n_bytes").over(Window.orderBy("lot"))
    candidates = (
        deduplicated_df.orderBy("lot")
        .limit(max_examples)
        .withColumn("bytes_so_far", cumulative_bytes)
    )
    sample = candidates.filter(F.col("bytes_so_far") <= max_bytes).select(
        "doc_id", "lot", "label"
    )
    examples = (
        texts.join(F.broadcast(sample), "doc_id")
        .select("lot", "text", "label")
        .collect()
    )
    examples.sort()
    return [row.text for row in examples], [row.label for row in examples]


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with default decay rates. Updates arrays in place."""

    def __init__(self, parameters: list[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        """Apply one update to each parameter from its gradient."""
        self._steps += 1
        bias_corrected_rate = (
            learning_rate * np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
