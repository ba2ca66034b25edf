"""Test the toxicity model on held-out documents, unseen misspellings and edge cases."""

import zlib
from pathlib import Path

import numpy as np
import pytest

from cloudspend.llm import queries, subword_bag
from cloudspend.llm.corpus import read_labels, select_texts
from cloudspend.llm.learning import collect_training_sample
from cloudspend.llm.toxicity import THRESHOLD, fit_toxicity_model, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    collect_by_id,
    corpus,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, toxic int"

# A made-up insult used only in tests.
TOXIC_WORD = "zorblaxist"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (n, generate_text(n, 50) + (f" {TOXIC_WORD}!" if n % 5 == 0 else ""))
        for n in range(300)
    ]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(300)),
        (1, None),
        (None, 1),
        (2, 0),
        (999, 1),
    ]
    return fit_toxicity_model(
        corpus(spark, texts), spark.createDataFrame(labels, LABELS_SCHEMA)
    )


def test_toxicity_query_detects_held_out_toxic_documents(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    scores_df = queries.toxicity_scores(spark, data_dir)
    rows = scores_df.join(read_labels(spark, data_dir), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert np.mean([row.predicted for row in held_out if row.toxic]) > 0.9
    assert np.mean([row.predicted for row in held_out if not row.toxic]) < 0.01


@pytest.mark.parametrize(
    "spelling", ["ZORBLAXIST", "zorblaxistt", "zzorblaxist", "zorblaxxist"]
)
def test_generalizes_to_unseen_spellings(model, spelling):
    clean_text = generate_text(1000, 30)
    assert (
        model.probability(clean_text)
        < THRESHOLD
        < model.probability(f"{clean_text} {spelling}")
    )


def test_detects_toxic_word_despite_benign_padding(model):
    assert model.probability(f"{generate_text(1000, 150)} {TOXIC_WORD}") > THRESHOLD


def test_detects_toxicity_at_end_of_long_text(model):
    assert (
        model.probability(generate_text(1000, 100_000) + f" {TOXIC_WORD}" * 3000)
        > THRESHOLD
    )


def test_chunking_does_not_drop_or_duplicate_ngrams(monkeypatch):
    text = "A wörd, or: two-three sesquipedalian 𝒳ords"
    unchunked_hashes = np.concatenate(list(subword_bag.hash_ngrams(text)))
    words = ["a", "wörd", "or", "two", "three", "sesquipedalian", "𝒳ords"]
    assert len(unchunked_hashes) == sum(
        max(len(word) + 3 - n, 0) for word in words for n in range(3, 7)
    )
    monkeypatch.setattr(subword_bag, "CHARS_AT_ONCE", 7)
    assert sorted(np.concatenate(list(subword_bag.hash_ngrams(text)))) == sorted(
        unchunked_hashes
    )


def test_edge_case_rows(spark, model):
    rows = collect_by_id(
        score_toxicity(corpus(spark, [*EDGE_CASE_ROWS, (200, TOXIC_WORD)]), model)
    )
    assert rows.pop(200).predicted == 1
    assert {doc_id: row[1:] for doc_id, row in rows.items()} == {
        doc_id: (pytest.approx(model.probability(text)), 0)
        for doc_id, text in EDGE_CASE_DOCUMENTS.items()
    }


def test_model_fit_without_labels_predicts_non_toxic(spark):
    documents_df = corpus(spark, [(1, TOXIC_WORD), (2, None)])
    untrained_model = fit_toxicity_model(
        documents_df, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert [
        row.predicted for row in score_toxicity(documents_df, untrained_model).collect()
    ] == [0, 0]


def test_empty_corpus(spark, model):
    assert score_toxicity(corpus(spark, []), model).collect() == []


def test_training_sample_respects_size_limits_and_deduplicates(spark):
    texts_df = select_texts(corpus(spark, [(n, f"{n % 50:010}") for n in range(200)]))
    labels_df = spark.range(200).selectExpr("id AS doc_id", "int(id >= 150) AS label")
    all_texts, labels = collect_training_sample(texts_df, labels_df, 100, 10_000)
    assert len(set(all_texts)) == len(all_texts) == sum(labels) == 50
    assert collect_training_sample(texts_df, labels_df, 20, 10_000)[0] == all_texts[:20]
    assert (
        collect_training_sample(texts_df.repartition(7), labels_df, 100, 125)[0]
        == all_texts[:12]
    )
