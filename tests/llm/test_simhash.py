"""Test SimHash grouping against a brute-force comparison of all fingerprint pairs."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from cloudspend.llm import queries, simhash
from cloudspend.llm.steps import stored_steps
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    collect_by_id,
    corpus,
    read_texts,
)


def compute_reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def compute_reference_groups(texts: dict[int, str]) -> dict[int, tuple[int, int]]:
    fingerprints = {
        doc_id: compute_reference_simhash(text) for doc_id, text in texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(texts, 2):
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 2:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return {doc_id: (fingerprints[doc_id], min(groups[doc_id])) for doc_id in texts}


def test_simhash_query_matches_brute_force(spark, sample_dir):
    rows = collect_by_id(queries.simhash_groups(spark, sample_dir))
    assert {
        doc_id: (row.fingerprint, row.component_id) for doc_id, row in rows.items()
    } == {
        doc_id: (f"{fingerprint:016x}", component_id)
        for doc_id, (fingerprint, component_id) in compute_reference_groups(
            read_texts(sample_dir)
        ).items()
    }


def test_edge_case_rows(spark):
    rows = collect_by_id(simhash.group_near_duplicates(corpus(spark, EDGE_CASE_ROWS)))
    actual = {
        doc_id: (row.fingerprint % 2**64, row.component_id)
        for doc_id, row in rows.items()
    }
    assert actual == compute_reference_groups(EDGE_CASE_DOCUMENTS)


def test_empty_corpus(spark):
    assert simhash.group_near_duplicates(corpus(spark, [])).collect() == []


@pytest.mark.parametrize("max_distance, bucket_rows", [(0, 1), (2, 8), (3, 64)])
def test_splitting_oversized_buckets_preserves_all_pairs(
    spark, max_distance, bucket_rows
):
    rng = random.Random(0)
    flipped_bits = (rng.sample(range(64), rng.randrange(4)) for _ in range(400))
    masks = {sum(1 << bit for bit in bits) for bits in flipped_bits}
    fingerprints = [(0x0123456789ABCDEF ^ mask) - 2**63 for mask in masks]
    nodes_df = spark.createDataFrame(
        enumerate(fingerprints), "node long, fingerprint long"
    )
    with stored_steps(spark) as stage:
        pairs = (
            simhash.find_similar_pairs(nodes_df, max_distance, bucket_rows, stage)
            .distinct()
            .collect()
        )
    assert set(map(tuple, pairs)) == {
        (left, right)
        for left, right in combinations(range(len(fingerprints)), 2)
        if ((fingerprints[left] ^ fingerprints[right]) % 2**64).bit_count()
        <= max_distance
    }
