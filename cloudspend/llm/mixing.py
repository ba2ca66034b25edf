"""Sampling a corpus to target domain weights when domain membership is probabilistic.

A document with t tokens, posteriors p and sampling rate r contributes an expected r * t * p tokens
to the domains. Rates are fitted by least squares so that these totals meet the targets, using an
accelerated projected gradient method (Beck and Teboulle, 2009). Each step is one aggregation over
all documents that returns one number per domain.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloudspend.llm.corpus import select_texts
from cloudspend.llm.domains import DomainClassifier
from cloudspend.llm.steps import map_batches, stored_steps
from cloudspend.llm.tokenizing import to_byte_buffer, encoder_for, broadcast_tokenizer
from cloudspend.storage.scratch import materialize

# Fitting stops when every domain is within this fraction of the budget of its target, or when a
# step changes no domain's total by more than a tenth of that.
TOLERANCE = 5e-4
MAX_STEPS = 100

# Number of steps between checkpoints. In between, rates are recomputed, which is cheaper.
CHECKPOINT_INTERVAL = 6


def sample_domain_mixture(
    documents: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    budget_share: float,
    max_rate: float = 1.0,
    seed: int = 0,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Sample ``budget_share`` of the corpus's tokens to match the target domain ``weights``.

    Returns ``doc_id``, ``n_tokens``, ``posteriors`` (in the order of the classifier's domains), the
    most likely ``domain``, the ``rate`` from 0 to ``max_rate``, and ``copies``: the rate rounded up
    or down by a hash of the id. Domains without a weight have a target of 0. Weights of domains
    unknown to the classifier are redistributed to the others; if all are unknown, all rates are
    equal. Infeasible targets are approximated as closely as the rate bounds allow.

    Null and empty texts have no tokens and do not affect the fit, long texts are not truncated,
    and equal texts get equal rates. Rows with a null id are dropped, rows are deduplicated by id,
    other columns are ignored, and empty input produces empty output.
    """
    if min(budget_share, max_rate, *weights.values()) < 0:
        raise ValueError("weights, budget_share and max_rate must not be negative")
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_file)
    annotated_df = map_batches(
        select_texts(documents, "binary"),
        partial(_annotate_batch, classifier, tokenizer),
        "doc_id long, n_tokens long, posteriors array<double>",
    )
    weight_vector = np.array(
        [weights.get(domain, 0.0) for domain in classifier.domains], float
    )
    top_domain_index = F.array_position("posteriors", F.array_max("posteriors")).cast(
        "int"
    )
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(f"mixing {seed}"), "doc_id"), 32) / 2**32
    )
    return fit_sampling_rates(
        annotated_df, weight_vector, budget_share, max_rate
    ).withColumns(
        {
            "domain": F.element_at(F.lit(classifier.domains), top_domain_index),
            "copies": F.floor(F.col("rate") + uniform_draw),
        }
    )


def fit_sampling_rates(
    annotated_df: DataFrame, weights: np.ndarray, budget_share: float, max_rate: float
) -> DataFrame:
    """Add a ``rate`` to rows of ``doc_id``, ``n_tokens`` and ``posteriors`` (one per weight).

    Each domain's squared error is divided by its available tokens, and each document's step by its
    token count. A step size of 1 then never overshoots, and rates are not biased by length.
    """
    columns = ["doc_id", "n_tokens", "posteriors"]
    initial_rate = F.lit(float(min(budget_share, max_rate)))
    with stored_steps(annotated_df.sparkSession) as stage:
        state = stage(
            annotated_df.select(
                *columns, initial_rate.alias("rate"), initial_rate.alias("previous")
            )
        )
        available_tokens = _compute_expected_tokens(state, F.lit(1.0), len(weights))
        budget = budget_share * available_tokens.sum()
        totals = prev_totals = available_tokens * min(budget_share, max_rate)
        targets = budget * weights / weights.sum() if weights.any() else totals
        for step in range(MAX_STEPS):
            targets_met = np.abs(totals - targets).max() <= TOLERANCE * budget
            has_converged = (
                step and np.abs(totals - prev_totals).max() <= TOLERANCE * budget / 10
            )
            if targets_met or has_converged:
                break
            momentum = step / (step + 3)
            residuals = totals + momentum * (totals - prev_totals) - targets
            state = _projected_gradient_step(
                state, residuals / np.maximum(available_tokens, 1.0), momentum, max_rate
            )
            if (step + 1) % CHECKPOINT_INTERVAL == 0:
                state = stage(state)
            totals, prev_totals = (
                _compute_expected_tokens(state, F.col("rate"), len(weights)),
                totals,
            )
        return materialize(state.select(*columns, "rate"))


def _projected_gradient_step(
    state: DataFrame, residuals: np.ndarray, momentum: float, max_rate: float
) -> DataFrame:
    """Extrapolate the rates, take a gradient step from there, and clip to [0, ``max_rate``]."""
    rate = F.col("rate")
    posteriors = F.col("posteriors")
    gradient = sum(
        posteriors[i] * residual for i, residual in enumerate(residuals.tolist())
    )
    updated_rate = rate + momentum * (rate - F.col("previous")) - gradient
    projected_rate = F.least(
        F.greatest(updated_rate, F.lit(0.0)), F.lit(float(max_rate))
    )
    return state.withColumns({"rate": projected_rate, "previous": rate})


def _compute_expected_tokens(
    state: DataFrame, rate: Column, n_domains: int
) -> np.ndarray:
    sampled = state.select("posteriors", (rate * F.col("n_tokens")).alias("tokens"))
    totals = (F.sum(F.col("tokens") * F.col("posteriors")[i]) for i in range(n_domains))
    return np.array([total or 0.0 for total in sampled.agg(*totals).first()])


def _annotate_batch(
    classifier: DomainClassifier, tokenizer: Broadcast, batch: pa.RecordBatch
) -> pa.RecordBatch:
    encoder = encoder_for(tokenizer.value)
    _, bounds = encoder.encode(*to_byte_buffer(batch["text"]))
    posteriors = classifier.posteriors(batch["text"].to_pylist())
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(bounds),
            "posteriors": list(posteriors),
        }
    )
