"""Tests for I-Match lexicons and signatures, using plain Python term sets as the reference."""

from collections import Counter, defaultdict
from math import ceil, log
from random import Random
from statistics import mean

import pytest
import regex
from pyspark.sql import Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cloudspend.llm.corpus import read_documents
from cloudspend.llm.fingerprints import (
    IDF_BAND,
    TERM_PATTERN,
    format_signatures,
    build_lexicon,
    estimate_similarity,
    signatures,
)
from cloudspend.storage.scratch import materialize
from tests.explaining import get_query_plan
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    collect_by_id,
    corpus,
    generate_text,
    read_texts,
)

ALL_TERMS_RANGE = (0.0, 99.0)


def partition(keys_by_id: dict[int, object]) -> set[frozenset]:
    groups = defaultdict(set)
    for doc_id, key in keys_by_id.items():
        groups[key].add(doc_id)
    return set(map(frozenset, groups.values()))


def compute_term_ids(text: str) -> frozenset[int]:
    hashes = (
        xxh64_intdigest(term.encode(), 42)
        for term in regex.findall(TERM_PATTERN, text.lower())
    )
    return frozenset((value + 2**63) % 2**64 - 2**63 for value in hashes)


def compute_similarity_to_first(spark, texts: list[str], lexicon) -> list[float]:
    signatures_df = materialize(signatures(corpus(spark, enumerate(texts)), lexicon))
    first_df = signatures_df.filter("doc_id = 0").select(
        F.col("signatures").alias("first")
    )
    similarity_df = signatures_df.crossJoin(first_df).select(
        "doc_id", estimate_similarity(F.col("first"), F.col("signatures"))
    )
    return [value for _, value in sorted(similarity_df.collect())[1:]]


def test_first_signature_identifies_terms_in_idf_band(
    spark, sample_dir, without_python
):
    terms_by_id = {
        doc_id: compute_term_ids(text)
        for doc_id, text in read_texts(sample_dir).items()
    }
    min_idf, max_idf = IDF_BAND

    def compute_idfs(term_sets: set[frozenset]) -> dict[int, float]:
        doc_freqs = Counter(term for terms in term_sets for term in terms)
        return {term: log(len(term_sets) / count) for term, count in doc_freqs.items()}

    corpus_idfs = compute_idfs(set(terms_by_id.values()))
    frequent = {term for term, idf in corpus_idfs.items() if idf < min_idf}
    filtered_idfs = compute_idfs(
        {
            terms
            for terms in terms_by_id.values()
            if 2 * len(terms & frequent) <= len(terms)
        }
    )
    common = {term for term in frequent if filtered_idfs.get(term, min_idf) < min_idf}
    in_band = {term for term, idf in corpus_idfs.items() if idf <= max_idf} - common

    def select_signature_terms(terms: frozenset) -> frozenset:
        n_missing = max(
            0, ceil(max(min(16, len(terms) / 2), len(terms) / 4)) - len(terms & in_band)
        )
        fallback_terms = sorted(terms - in_band - common) + sorted(terms & common)
        return (terms & in_band).union(fallback_terms[:n_missing])

    documents = read_documents(spark, sample_dir)
    lexicon = build_lexicon(documents)
    assert dict(lexicon.collect()) == {
        term: term in in_band for term in in_band | common
    }
    rows = collect_by_id(materialize(signatures(documents, lexicon)))
    assert partition(
        {doc_id: row.signatures[0] for doc_id, row in rows.items()}
    ) == partition(
        {doc_id: select_signature_terms(terms) for doc_id, terms in terms_by_id.items()}
    )


@pytest.mark.parametrize("n_replaced", [0, 1, 20])
def test_fingerprints_stay_discriminative_when_a_third_of_rows_are_duplicates(
    spark, n_replaced
):
    unrelated = [generate_text(seed, 300, "qrstuvwxyz") for seed in range(80)]
    words = generate_text(100, 300).split()
    duplicates = [
        " ".join(words[n_replaced:] + text.split()[:n_replaced])
        for text in unrelated[:40]
    ]
    # A single estimate is noisy, so each edited text keeps a different random half of the words.
    rng = Random(0)
    half_overlaps = [
        " ".join(rng.sample(words, 150) + text.split()[:150]) for text in unrelated[:40]
    ]
    lexicon = build_lexicon(corpus(spark, enumerate(unrelated + duplicates)))
    similarities = compute_similarity_to_first(
        spark, [" ".join(words), *duplicates, *half_overlaps, *unrelated, ""], lexicon
    )
    assert min(similarities[:40]) > 0.6
    assert mean(similarities[40:80]) == pytest.approx(1 / 3, abs=0.2)
    assert set(similarities[80:]) == {0}


def test_duplicates_do_not_change_lexicon(spark):
    texts = [generate_text(seed, 30) for seed in range(20)]
    unique_df, duplicated_df = (
        corpus(spark, enumerate(variant)) for variant in (texts, texts + texts[:1] * 10)
    )
    assert sorted(build_lexicon(duplicated_df).collect()) == sorted(
        build_lexicon(unique_df).collect()
    )


def test_texts_with_too_few_in_band_terms_get_distinct_signatures(spark):
    texts = [f"the of pair{n // 2} only{n} {generate_text(n, 10)}" for n in range(40)]
    lexicon = build_lexicon(corpus(spark, enumerate(texts)), (log(10), log(30)))
    sparse_texts = ["", "the", "of", "the only1", "the only2", "never seen"]
    sparse_texts += ["pair1 only3 only4 only5", "pair1 only6 only7 only8"]
    rows = collect_by_id(signatures(corpus(spark, enumerate(sparse_texts)), lexicon))
    assert len({row.signatures[0] for row in rows.values()}) == len(sparse_texts)


def test_signatures_ignore_order_case_repeats_and_out_of_lexicon_terms(spark):
    lexicon = build_lexicon(corpus(spark, [(1, "red green blue")]), ALL_TERMS_RANGE)
    texts = ["red green", "Green, unheard-of RED red!", "red blue"]
    rows = collect_by_id(signatures(corpus(spark, enumerate(texts)), lexicon))
    assert rows[0].signatures == rows[1].signatures != rows[2].signatures


def test_similarity_approximates_jaccard_index(spark):
    # A single estimate is noisy, so average over many texts for each edit count.
    edit_counts, texts = (0, 1, 20, 100, 200), []
    for seed in range(40):
        words, replacements = (
            generate_text(seed, 200).split(),
            generate_text(seed, 200, "qrstuvwxyz").split(),
        )
        texts += [
            (1000 * seed + n, " ".join(words[n:] + replacements[:n]))
            for n in edit_counts
        ]
    documents = corpus(spark, texts)
    signatures_df = signatures(documents, build_lexicon(documents, ALL_TERMS_RANGE))
    seed_window = Window.partitionBy(F.expr("doc_id div 1000")).orderBy("doc_id")
    similarity_df = signatures_df.withColumn(
        "original", F.first("signatures").over(seed_window)
    ).select(
        F.col("doc_id") % 1000,
        estimate_similarity(F.col("original"), F.col("signatures")),
    )
    means = dict(
        similarity_df.toDF("replaced", "alike")
        .groupBy("replaced")
        .avg("alike")
        .collect()
    )
    assert means == pytest.approx(
        {n: (200 - n) / (200 + n) for n in edit_counts}, abs=0.06
    )
    assert (means[0], means[200]) == (1, 0)


def test_large_lexicon_skips_broadcast_and_gives_same_signatures(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    documents = corpus(
        spark, [(doc_id, generate_text(doc_id, 30)) for doc_id in range(20)]
    )
    lexicon = build_lexicon(documents)
    broadcast_df = signatures(documents, lexicon)
    monkeypatch.setattr("cloudspend.llm.fingerprints.BROADCAST_TERMS", 10)
    shuffled_df = signatures(documents, lexicon)
    assert "Broadcast" in get_query_plan(
        broadcast_df
    ) and "Broadcast" not in get_query_plan(shuffled_df)
    assert collect_by_id(shuffled_df) == collect_by_id(broadcast_df)


def test_edge_case_rows(spark):
    documents = corpus(spark, EDGE_CASE_ROWS)
    signatures_df = signatures(documents, build_lexicon(documents, ALL_TERMS_RANGE))
    sig_col = F.col("signatures")
    formatted_df = signatures_df.select(
        "doc_id",
        format_signatures(sig_col).alias("text"),
        estimate_similarity(sig_col, sig_col).alias("alike"),
    )
    rows = collect_by_id(formatted_df)
    assert partition({doc_id: row.text for doc_id, row in rows.items()}) == partition(
        {
            doc_id: frozenset(regex.findall(TERM_PATTERN, text))
            for doc_id, text in EDGE_CASE_DOCUMENTS.items()
        }
    )
    assert set(rows[0].text) == {":"} and {row.alike for row in rows.values()} == {1}


def test_empty_corpus(spark):
    documents = corpus(spark, [])
    assert signatures(documents, build_lexicon(documents)).collect() == []
