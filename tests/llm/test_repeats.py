"""Test word- and byte-level substring deduplication against brute-force window counting."""

import random
from collections import Counter
from collections.abc import Sequence
from hashlib import sha256
from itertools import compress, groupby
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cloudspend.llm import queries, repeats, substring_dedup
from cloudspend.llm.substring_dedup import remove_repeated_words
from cloudspend.llm.suffix_dedup import remove_repeated_bytes
from cloudspend.llm.suffix_sorting import sort_strings
from tests.comparing import assert_results_equal
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    collect_by_id,
    corpus,
    generate_text,
    run_reference_sql,
    read_texts,
)


def remove_repeats_brute_force(
    texts: dict[int, Sequence], window: int
) -> dict[int, tuple[int, list, list]]:
    """Return each text's length, removed spans and remaining tokens."""

    def hash_windows(text: Sequence) -> list[int]:
        return [
            hash(text[start : start + window])
            for start in range(len(text) - window + 1)
        ]

    counts = Counter(
        window_hash for text in texts.values() for window_hash in hash_windows(text)
    )
    results = {}
    for doc_id, text in texts.items():
        keep_mask = np.ones(len(text), bool)
        for start, window_hash in enumerate(hash_windows(text)):
            if counts[window_hash] > 1:
                keep_mask[start : start + window] = False
        runs = [
            list(run)
            for is_kept, run in groupby(range(len(text)), keep_mask.item)
            if not is_kept
        ]
        removed = [(run[0], run[-1] + 1) for run in runs]
        results[doc_id] = len(text), removed, list(compress(text, keep_mask))
    return results


def assert_words_removed(result_df, texts: dict[int, str], window: int) -> None:
    words = {doc_id: tuple(text.encode().split()) for doc_id, text in texts.items()}
    assert {doc_id: row[1:] for doc_id, row in collect_by_id(result_df).items()} == {
        doc_id: (length, removed, b" ".join(remaining).decode())
        for doc_id, (length, removed, remaining) in remove_repeats_brute_force(
            words, window
        ).items()
    }


def assert_bytes_removed(result_df, texts: dict[int, str], window: int) -> None:
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    assert {doc_id: row[1:] for doc_id, row in collect_by_id(result_df).items()} == {
        doc_id: (length, removed, bytes(remaining))
        for doc_id, (length, removed, remaining) in remove_repeats_brute_force(
            encoded, window
        ).items()
    }


def generate_overlapping_texts(
    symbols: Sequence[str], separator: str
) -> dict[int, str]:
    """Generate texts over a small alphabet that share passages of varying length.

    One passage appears in a third of the texts.
    """
    rng = random.Random(0)
    passages = [rng.choices(symbols, k=length) for length in range(5, 45)]
    texts = []
    for doc_id in range(240):
        shared = (
            passages[8] if doc_id % 3 == 0 else rng.choice(passages)[rng.randrange(4) :]
        )
        prefix, suffix = (rng.choices(symbols, k=rng.randrange(25)) for _ in range(2))
        texts.append(
            separator.join([*prefix, *shared * rng.choice([1, 1, 3]), *suffix])
        )
    return dict(enumerate(texts))


def word_lengths(text: bytes) -> np.ndarray:
    return np.array([len(word) for word in text.split()], np.uint64)


def test_repeated_words_query_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql("repeated_words", sample_dir)
    assert_results_equal(queries.repeated_words(spark, sample_dir), expected)


def test_repeated_bytes_query_matches_brute_force(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.001"))
    encoded = {doc_id: text.encode() for doc_id, text in read_texts(data_dir).items()}
    rows = collect_by_id(queries.repeated_bytes(spark, data_dir))
    assert any(row.n_spans > 1 for row in rows.values())
    assert {doc_id: row[1:] for doc_id, row in rows.items()} == {
        doc_id: (
            length,
            length - len(remaining),
            len(removed),
            sha256(bytes(remaining)).hexdigest(),
        )
        for doc_id, (length, removed, remaining) in remove_repeats_brute_force(
            encoded, 400
        ).items()
    }


def test_repeated_bytes_query_uses_byte_length_not_word_count(spark, tmp_path):
    # Both synthetic repeats have 80 words, but one is 399 bytes long and the other 400.
    short, long = (" ".join(f"{letter}{i:03}" for i in range(80)) for letter in "ab")
    texts = [f"<{short}>", f"[{short}]", f"<{long}.>", f"[{long}.]"]
    corpus(spark, enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.repeated_bytes(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(row.n_bytes, row.n_removed) for row in rows] == [(401, 0)] * 2 + [
        (402, 400)
    ] * 2


@pytest.mark.parametrize("window", [2, 9, 16])
def test_branching_and_cyclic_word_paths(spark, window):
    texts = generate_overlapping_texts(["a", "b", "A", "ö"], " ")
    assert_words_removed(
        remove_repeated_words(corpus(spark, texts.items()), window), texts, window
    )


def test_hash_collisions_do_not_remove_distinct_words(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_word_hashes", word_lengths)
    texts = {1: "a bb ccc dddd", 2: "e ff ggg hhhh", 3: "a bb ccc dddd"}
    assert_words_removed(
        remove_repeated_words(corpus(spark, texts.items()), 3), texts, 3
    )


@pytest.mark.parametrize(
    "window, bucket_suffixes", [(1, 5), (12, 10_000), (14, 120), (25, 60)]
)
def test_byte_repeats_across_bucket_boundaries(spark, window, bucket_suffixes):
    texts = generate_overlapping_texts(["a", "b", "\x00", "ö"], "")
    result_df = remove_repeated_bytes(
        corpus(spark, texts.items()), window, bucket_suffixes
    )
    assert_bytes_removed(result_df, texts, window)


def test_repeat_requires_full_window_within_one_document(spark):
    words = generate_text(0, 35).split()
    texts = [" ".join(part) for part in (words, words[:34], words[:20], words[20:])]
    result_df = remove_repeated_words(corpus(spark, enumerate(texts)))
    assert [row.removed for row in result_df.collect()] == [[]] * 4


def test_detects_repeats_in_long_walks_split_at_different_offsets(spark):
    words = generate_text(0, 3 * substring_dedup.EDGES_PER_WALK).split()
    texts = {1: " ".join(words), 2: " ".join(words[1000:]), 3: " ".join(words[:-1000])}
    assert_words_removed(remove_repeated_words(corpus(spark, texts.items())), texts, 35)


def test_edge_case_rows(spark):
    assert (
        len(max(EDGE_CASE_DOCUMENTS.values(), key=len)) > 2 * repeats.WINDOWS_PER_CHUNK
    )
    documents_df = corpus(
        spark, [*EDGE_CASE_ROWS, (200, generate_text(2, 120_000)[250_000:280_000])]
    )
    texts = {**EDGE_CASE_DOCUMENTS, 200: generate_text(2, 120_000)[250_000:280_000]}
    assert_words_removed(remove_repeated_words(documents_df), texts, 35)
    assert_bytes_removed(remove_repeated_bytes(documents_df), texts, 400)


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_empty_corpus(spark, remove):
    assert remove(corpus(spark, [])).collect() == []


@given(
    st.lists(
        st.text("a\xff", max_size=20).map(lambda text: text.encode("latin-1")),
        min_size=1,
    )
)
def test_multikey_quicksort_sorts_and_finds_common_prefixes(strings):
    order, lcp_lengths = sort_strings(strings)
    sorted_strings = [strings[index] for index in order]
    assert sorted_strings == sorted(strings)
    for previous, current, length in zip(
        sorted_strings, sorted_strings[1:], lcp_lengths[1:]
    ):
        assert previous[:length] == current[:length]
        assert previous == current or previous[: length + 1] != current[: length + 1]
