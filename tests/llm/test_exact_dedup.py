"""Tests that block-based exact deduplication matches grouping by normalized text."""

import random
import re
from collections import defaultdict

import pytest

from cloudspend.llm import exact_dedup, queries
from tests.comparing import assert_results_equal
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    collect_by_id,
    corpus,
    run_reference_sql,
)


def assert_grouped_by_text(result, texts: dict[int, str]) -> None:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(doc_id)
    assert {doc_id: tuple(row) for doc_id, row in collect_by_id(result).items()} == {
        doc_id: (doc_id, min(ids), len(ids), doc_id == min(ids))
        for ids in groups.values()
        for doc_id in ids
    }


def test_query_matches_reference_sql(spark, sample_dir, without_python):
    expected = run_reference_sql("exact_duplicates", sample_dir)
    assert_results_equal(queries.exact_duplicates(spark, sample_dir), expected)


def test_edge_case_rows(spark):
    result = exact_dedup.exact_duplicates(
        corpus(spark, EDGE_CASE_ROWS), block_chars=50_000
    )
    assert_grouped_by_text(result, EDGE_CASE_DOCUMENTS)


def test_empty_corpus(spark):
    assert exact_dedup.exact_duplicates(corpus(spark, [])).collect() == []


@pytest.mark.parametrize("run_bits", [1, exact_dedup.RUN_BITS])
def test_handles_prefixes_permutations_skew_and_hash_collisions(
    spark, monkeypatch, run_bits
):
    monkeypatch.setattr(exact_dedup, "RUN_BITS", run_bits)
    rng = random.Random(0)
    texts = ["".join(rng.choices("a😀", k=rng.randrange(11))) for _ in range(2000)]
    texts += ["aa😀😀aa😀"] * 1000
    result = exact_dedup.exact_duplicates(
        corpus(spark, enumerate(texts)), block_chars=2
    )
    assert_grouped_by_text(result, dict(enumerate(texts)))
