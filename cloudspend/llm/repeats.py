"""Candidate filtering and span removal helpers shared by word- and byte-level deduplication.

A text is a sequence of symbols (words or bytes), and a window is a fixed-length run of symbols.
Shuffling every window would move many times the corpus size. Instead each window selects an anchor,
its minimizer: the position with the smallest hash (Roberts et al., 2004). Adjacent windows usually
share an anchor. Identical windows select the same offset, so a window can only be a duplicate if
the ``core`` symbols at its anchor also occur at another anchor. This filter prunes most of a corpus
with no false negatives.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cloudspend.llm.steps import flat_map, filter_duplicate_keys
from cloudspend.storage.scratch import Stage

SPANS_TYPE = "array<struct<start: long, end: long>>"

# Number of symbols hashed to rank a position during anchor selection.
RANKED_SYMBOLS = 8

WINDOWS_PER_CHUNK = 1 << 18

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

SymbolEncoder = Callable[[bytes], np.ndarray]
Span = tuple[int, int]


def with_candidate_windows(
    texts: DataFrame, symbols_of: SymbolEncoder, window: int, core: int, stage: Stage
) -> DataFrame:
    """Return texts with candidate duplicate windows, adding each run's ``starts`` and ``ends``."""
    cores_by_document = flat_map(
        texts,
        partial(_hash_cores, symbols_of, window, core),
        "doc_id long, core array<long>, start array<int>, end array<int>",
    )
    cores = stage(
        cores_by_document.select(
            "doc_id", F.inline(F.arrays_zip("core", "start", "end"))
        )
    )
    return texts.join(
        stage(_merge_spans(filter_duplicate_keys(cores, ["core"], stage))), "doc_id"
    )


def with_merged_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add the ``starts`` and ``ends`` of each text's merged spans, empty if it has none."""
    bounds = {name: F.coalesce(name, F.array()) for name in ("starts", "ends")}
    return texts.join(_merge_spans(spans), "doc_id", "left").withColumns(bounds)


def find_anchors(symbols: np.ndarray, window: int, core: int) -> Iterator[np.ndarray]:
    """Yield three-row arrays: anchors, and the start and end of each anchor's run of windows."""
    for offset in range(0, len(symbols) - window + 1, WINDOWS_PER_CHUNK):
        chunk = symbols[offset : offset + WINDOWS_PER_CHUNK + window - 1]
        ranks = compute_rolling_hashes(chunk, min(core, RANKED_SYMBOLS))[
            : len(chunk) - core + 1
        ]
        # Pack the position into the low bits, so the minimum gives the argmin (leftmost on ties).
        ranks = ranks & np.uint64(0xFFFFFFFF00000000) | np.arange(
            len(ranks), dtype=np.uint64
        )
        anchors = _reduce_sliding_windows(ranks, window - core + 1, np.minimum).astype(
            np.int32
        )
        bounds = np.concatenate(
            [[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, [len(anchors)]]
        )
        yield offset + np.array(
            [anchors[bounds[:-1]], bounds[:-1], bounds[1:]], np.int32
        )


def between(spans: list[Span], length: int) -> Iterator[slice]:
    """Yield the slices of a sequence of the given length that ``spans`` do not cover."""
    position = 0
    for start, end in [*spans, (length, length)]:
        yield slice(position, start)
        position = end


def compute_rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of every sliding window of ``width`` symbols."""

    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            (left ^ left >> np.uint64(29)) * _HASH_MULTIPLIER + right
        ) * _HASH_MULTIPLIER

    return _reduce_sliding_windows(
        symbols.astype(np.uint64, copy=False), width, combine
    )


def _reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce every sliding window of ``width`` values, doubling the covered width in each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's adjacent or overlapping spans before collecting them into arrays."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    preceding_rows = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("start")
    max_prev_end = F.col("reached")

    def collect_at_gaps(value: Column) -> Column:
        return F.sort_array(
            F.collect_list(
                F.when(max_prev_end.isNull() | (start > max_prev_end), value)
            )
        )

    ends = F.array_append(collect_at_gaps(max_prev_end), F.max("end"))
    by_document = spans.withColumn(
        "reached", F.max("end").over(preceding_rows)
    ).groupBy("doc_id")
    return by_document.agg(collect_at_gaps(start).alias("starts"), ends.alias("ends"))


def _hash_cores(
    symbols_of: SymbolEncoder, window: int, core: int, doc_id: int, text: bytes
) -> Iterator[tuple]:
    symbols = symbols_of(text)
    for anchors, starts, ends in find_anchors(symbols, window, core):
        core_hashes = [
            xxh3_64_intdigest(symbols[pos : pos + core]) for pos in anchors.tolist()
        ]
        yield doc_id, np.array(core_hashes, np.uint64).view(np.int64), starts, ends
