"""Tests for domain mixing: fitted sampling rates and classifier accuracy on held-out documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cloudspend.llm import queries, recipe
from cloudspend.llm.corpus import read_documents, read_labels
from cloudspend.llm.domains import fit_domain_classifier
from cloudspend.llm.mixing import fit_sampling_rates, sample_domain_mixture
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    collect_by_id,
    corpus,
    generate_text,
)

MEMBERS_SCHEMA = "doc_id long, n_tokens long, posteriors array<double>"
LABELS_SCHEMA = "doc_id long, domain string"


def expected_tokens(rows, weight_col: str = "rate") -> np.ndarray:
    return sum(
        row[weight_col] * row.n_tokens * np.array(row.posteriors) for row in rows
    )


@pytest.fixture(scope="module")
def two_alphabets(spark):
    texts = [
        (n, generate_text(n, 40, "abcdef" if n % 4 else "uvwxyz")) for n in range(400)
    ]
    labels = spark.createDataFrame(
        [(n, "early" if n % 4 else "late") for n in range(40)], LABELS_SCHEMA
    )
    documents = corpus(spark, texts)
    return documents, fit_domain_classifier(documents, labels)


def test_rates_meet_targets_under_soft_membership(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(0, 900, 500)
    posteriors = rng.dirichlet([1.5, 0.6, 0.4], 500)
    membership_df = spark.createDataFrame(
        zip(range(500), token_counts.tolist(), posteriors.tolist()), MEMBERS_SCHEMA
    )
    rows = fit_sampling_rates(
        membership_df, np.array([4.0, 3.0, 3.0]), 0.4, 1.0
    ).collect()
    shares = expected_tokens(rows) / (0.4 * token_counts.sum())
    assert shares == pytest.approx([0.4, 0.3, 0.3], abs=0.002)
    assert min(row.rate for row in rows) >= 0 and max(row.rate for row in rows) == 1


def test_unreachable_target_is_sampled_at_max_rate(spark):
    membership_df = spark.createDataFrame(
        [(1, 900, [1.0, 0.0]), (2, 100, [0.0, 1.0])], MEMBERS_SCHEMA
    )
    rows = collect_by_id(
        fit_sampling_rates(membership_df, np.array([1.0, 1.0]), 0.9, 2.0)
    )
    assert [rows[1].rate, rows[2].rate] == pytest.approx([0.5, 2.0])


def test_rare_domain_is_upsampled_and_copies_match_rates(two_alphabets, tokenizer):
    rows = sample_domain_mixture(
        *two_alphabets, {"early": 1, "late": 1, "absent": 5}, 1.0, max_rate=4
    ).collect()
    assert all(row.domain == ("early" if row.doc_id % 4 else "late") for row in rows)
    assert all(abs(row.copies - row.rate) < 1 for row in rows)
    target_tokens = sum(row.n_tokens for row in rows) / 2
    assert expected_tokens(rows) == pytest.approx(
        [target_tokens, target_tokens], rel=0.002
    )
    assert expected_tokens(rows, "copies") == pytest.approx(
        [target_tokens, target_tokens], rel=0.1
    )


def test_query_matches_recipe_domain_weights(spark, sample_dir, tokenizer):
    rows = queries.domain_mixture(spark, sample_dir).collect()
    domains = sorted({row.domain for row in rows})
    weights = np.array([recipe.DOMAIN_WEIGHTS[domain] for domain in domains])
    shares = expected_tokens(rows) / (
        recipe.BUDGET_SHARE * sum(row.n_tokens for row in rows)
    )
    assert shares == pytest.approx(weights / weights.sum(), abs=0.001)


def test_classifier_predicts_language_of_held_out_documents(spark, sample_dir):
    high_quality_df = read_labels(spark, sample_dir).filter("quality = 1")
    documents = read_documents(spark, sample_dir).join(high_quality_df, "doc_id")
    labels = documents.filter(~recipe.is_held_out()).withColumn("domain", F.col("lang"))
    classifier = fit_domain_classifier(documents, labels)
    held_out = documents.filter(recipe.is_held_out()).collect()
    predictions = classifier.posteriors([row.text.encode() for row in held_out]).argmax(
        axis=1
    )
    assert (
        np.mean(
            np.array(classifier.domains)[predictions] == [row.lang for row in held_out]
        )
        > 0.97
    )


def test_edge_case_rows(spark, two_alphabets, tokenizer):
    rows = collect_by_id(
        sample_domain_mixture(
            corpus(spark, EDGE_CASE_ROWS), two_alphabets[1], {"early": 1}, 0.5
        )
    )
    assert {doc_id: row.n_tokens for doc_id, row in rows.items()} == {
        doc_id: len(tokenizer.encode(text))
        for doc_id, text in EDGE_CASE_DOCUMENTS.items()
    }
    assert (
        all(0 <= row.rate <= 1 for row in rows.values())
        and rows[10].rate == rows[11].rate
    )


def test_rates_are_uniform_without_labels(spark, tokenizer):
    documents = corpus(spark, [(1, "one"), (2, None), (3, "three words here")])
    classifier = fit_domain_classifier(
        documents, spark.createDataFrame([(1, None)], LABELS_SCHEMA)
    )
    assert [
        row.rate
        for row in sample_domain_mixture(
            documents, classifier, {"en": 1}, 0.5
        ).collect()
    ] == [0.5] * 3


def test_empty_corpus(spark, two_alphabets, tokenizer):
    assert (
        sample_domain_mixture(
            corpus(spark, []), two_alphabets[1], {"early": 1}, 0.5
        ).collect()
        == []
    )
