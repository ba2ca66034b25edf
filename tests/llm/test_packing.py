"""Tests for sequence packing: token id round trips, capacity limits and best-fit selection."""

import math
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cloudspend.llm import queries
from cloudspend.llm.packing import (
    PACKING_RULES,
    RESOURCE_WEIGHTS,
    SequenceCapacity,
    assemble_sequences,
    best_fit,
    split_into_pieces,
    pack_pieces,
)
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, EDGE_CASE_ROWS, corpus, read_texts


def get_sequence_lengths(placements, capacity: SequenceCapacity) -> list[list[int]]:
    """Return the piece lengths in each sequence, given (sequence, offset, length) rows.

    Also assert that every sequence is contiguous and within ``capacity``.
    """
    sequences = defaultdict(list)
    for sequence, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence])
        sequences[sequence].append(length)
    for lengths in sequences.values():
        assert sum(lengths) <= capacity.tokens and len(lengths) <= capacity.pieces
        assert (
            sum(length**2 for length in lengths) <= capacity.attention_cost
            or len(lengths) == 1
        )
    return list(sequences.values())


def split_into_chunks(texts: dict[int, str], tokenizer) -> list[tuple]:
    pieces = []
    for doc_id, text in sorted(texts.items()):
        ids = np.array([*tokenizer.encode(text).ids, 0], "<u4")
        lengths = [(len(ids) - 1) % 2048 + 1, *[2048] * ((len(ids) - 1) // 2048)]
        for piece, (end, length) in enumerate(zip(accumulate(lengths), lengths)):
            pieces.append(
                (doc_id, piece, end - length, length, ids[end - length : end].tobytes())
            )
    return pieces


def test_query_packs_all_tokens_with_near_optimal_sequence_count(
    spark, sample_dir, tokenizer
):
    rows = sorted(queries.packed_sequences(spark, sample_dir).collect())
    expected = split_into_chunks(read_texts(sample_dir), tokenizer)
    assert [row[:5] for row in rows] == [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    ]
    placements = [(row.sequence_id, row.offset, row.length) for row in rows]
    sequences = get_sequence_lengths(placements, SequenceCapacity())
    assert len(sequences) <= 1.005 * math.ceil(sum(map(sum, sequences)) / 2048)


def test_edge_case_rows_pack_across_shards_regardless_of_partitioning(spark, tokenizer):
    pieces = split_into_pieces(corpus(spark, EDGE_CASE_ROWS))
    packed = pack_pieces(pieces, shard_pieces=40)
    rows = sorted(packed.collect())
    assert [row[:5] for row in rows] == split_into_chunks(
        EDGE_CASE_DOCUMENTS, tokenizer
    )
    get_sequence_lengths(
        [(row.sequence_id, row.offset, row.length) for row in rows], SequenceCapacity()
    )
    assert sorted(pack_pieces(packed.repartition(5), shard_pieces=40).collect()) == rows


def test_empty_texts_fill_whole_sequences(spark, tokenizer):
    packed = pack_pieces(split_into_pieces(corpus(spark, enumerate([None, ""] * 2048))))
    assert [
        row["count"] for row in packed.groupBy("sequence_id").count().collect()
    ] == [2048] * 2


@pytest.mark.parametrize(
    ("lengths", "fewest"), [([1] * 4000, 2), ([1000] * 4000, 2000)]
)
def test_underfilled_sequences_are_merged_across_shards(spark, lengths, fewest):
    input_rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    pieces = spark.createDataFrame(input_rows, "doc_id long, piece int, length long")
    rows = sorted(pack_pieces(pieces, shard_pieces=250).collect())
    assert [row[:3] for row in rows] == input_rows
    placements = [(row.sequence_id, row.offset, row.length) for row in rows]
    assert len(get_sequence_lengths(placements, SequenceCapacity())) == fewest


def test_only_documents_over_max_tokens_are_split(spark, tokenizer):
    documents = corpus(spark, [(n, " a" * (n - 1)) for n in (4, 5, 8)])
    rows = split_into_pieces(documents, max_tokens=4).drop("ids").collect()
    assert sorted(rows) == [
        (4, 0, 0, 4),
        (5, 0, 0, 1),
        (5, 1, 1, 4),
        (8, 0, 0, 4),
        (8, 1, 4, 4),
    ]


def test_sequences_decode_to_original_documents(spark, tokenizer):
    documents = corpus(
        spark, [(1, "one"), (2, "two three four five"), (3, "six seven")]
    )
    rows = assemble_sequences(
        pack_pieces(split_into_pieces(documents), SequenceCapacity(tokens=5))
    ).collect()
    decoded = [
        (tokenizer.decode(np.frombuffer(row.ids, "<u4")), *row[2:])
        for row in sorted(rows)
    ]
    # The separator token id decodes to an exclamation mark.
    assert decoded == [
        ("two three four five!", [2], [5]),
        ("six seven!one!", [3, 1], [3, 2]),
    ]


def test_empty_corpus(spark, tokenizer):
    assert pack_pieces(split_into_pieces(corpus(spark, []))).collect() == []


@settings(deadline=None)
@given(st.lists(st.integers(1, 16), min_size=1), st.sampled_from(PACKING_RULES))
def test_best_fit_respects_all_capacity_limits(lengths, rule):
    capacity = SequenceCapacity(tokens=16, pieces=3, attention_cost=100)
    get_sequence_lengths(
        zip(*best_fit(np.array(lengths), capacity, rule, RESOURCE_WEIGHTS), lengths),
        capacity,
    )


@pytest.mark.parametrize("rule", PACKING_RULES)
def test_resource_weights_determine_best_fit_sequence(rule):
    def get_last_piece_sequence(weights: tuple[float, float, float]) -> int:
        capacity = SequenceCapacity(tokens=20, pieces=3, attention_cost=400)
        return best_fit(np.array([18, 8, 8, 1]), capacity, rule, weights)[0][-1]

    assert [
        get_last_piece_sequence(weights)
        for weights in [(1, 0, 0), (0, 1, 0), (0, 0, 1)]
    ] == [0, 1, 0]
