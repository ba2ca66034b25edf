"""Byte-level substring deduplication using a distributed, sparse suffix array.

Only suffixes that start at a shared anchor are sorted; each represents all windows that selected
that anchor. Suffixes are range-partitioned into buckets by their leading bytes using sampled
splitters, each bucket is sorted by multikey quicksort, and windows are compared in sorted order.
Suffixes with a hot prefix span several buckets, so windows at a bucket boundary are compared across
buckets in two more passes:

1. They are reversed, repartitioned and sorted again, separating those that differ further left.
2. The few that lie at a boundary in both directions are compared directly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame

from cloudspend.llm import repeats
from cloudspend.llm.corpus import select_texts
from cloudspend.llm.steps import (
    flat_map,
    map_partitions,
    setting,
    stored_steps,
    filter_duplicate_keys,
)
from cloudspend.llm.suffix_sorting import compare_windows
from cloudspend.storage.scratch import materialize

WINDOW_BYTES = 400
SUFFIXES_PER_BUCKET = 20_000

# Range boundaries come from a sample collected on the driver. Suffixes are long keys, so the sample
# is a tenth of Spark's default size; at this setting bucket sizes vary by about 20%.
RANGE_SAMPLE_SETTING = ("spark.sql.execution.rangeExchange.sampleSizePerPartition", 10)

# Maximum number of contexts a task caches for map-side deduplication before the shuffle.
CONTEXT_CACHE_SIZE = 50_000

# Each row is either a duplicate span (start, end) or a suffix to compare (anchor, ahead, behind).
_SCHEMA = "doc_id long, start long, end long, anchor long, ahead binary, behind binary"


def remove_repeated_bytes(
    documents: DataFrame,
    window: int = WINDOW_BYTES,
    bucket_suffixes: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Remove every substring of ``window`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within one document; matches
    never cross document boundaries. Returns ``doc_id``, ``n_bytes``, the merged ``removed`` spans,
    and the ``kept`` bytes, which are binary because a span may end inside a multi-byte character.

    Null and empty texts have no bytes, texts shorter than a window are kept, and long texts are not
    truncated. Rows with a null id are dropped, rows with the same id count as one document rather
    than as duplicates, other columns are ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window must have at least one byte")
    texts = select_texts(documents, "binary")
    core = math.ceil(window / 4)
    with stored_steps(documents.sparkSession) as stage:
        candidates = repeats.with_candidate_windows(
            texts, _to_byte_array, window, core, stage
        )
        step_dfs = [
            stage(flat_map(candidates, _SuffixExtractor(window, core), _SCHEMA))
        ]
        for backwards in (False, True):
            suffixes = _select_suffixes(step_dfs[-1])
            n_buckets = max(1, math.ceil(suffixes.count() / bucket_suffixes))
            buckets = suffixes.repartitionByRange(
                n_buckets, "ahead", "doc_id", "anchor"
            )
            compare = partial(_compare_bucket, window, core, backwards)
            with setting(documents.sparkSession, *RANGE_SAMPLE_SETTING):
                step_dfs.append(stage(map_partitions(buckets, compare, _SCHEMA)))
        schema = "doc_id long, start long, end long, content binary"
        windows = stage(
            flat_map(
                _select_suffixes(step_dfs[-1]),
                partial(_generate_windows, window),
                schema,
            )
        )
        step_dfs.append(filter_duplicate_keys(windows, ["content"], stage))
        span_dfs = (df.select("doc_id", "start", "end").dropna() for df in step_dfs)
        spans = materialize(reduce(DataFrame.unionByName, span_dfs))
    schema = f"doc_id long, n_bytes long, removed {repeats.SPANS_TYPE}, kept binary"
    return flat_map(repeats.with_merged_spans(texts, spans), _remove_spans, schema)


@dataclass
class _SuffixExtractor:
    """Extracts the suffix at each anchor, with the context its windows cover in both directions.

    A context this task has already seen is an exact duplicate, so it is emitted as a span and does
    not need to be sorted again.
    """

    window: int
    core: int
    unreported: dict[bytes, list[tuple]] = field(default_factory=dict)

    def __call__(
        self, doc_id: int, text: bytes, starts: list, ends: list
    ) -> Iterator[tuple]:
        duplicate_spans = []
        for anchor, start, end in self._contexts(text, starts, ends):
            context = text[start:end]
            if context in self.unreported:
                yield from self.unreported[context]
                self.unreported[context] = []
                extends_previous = duplicate_spans and start <= duplicate_spans[-1][1]
                duplicate_spans.append(
                    (duplicate_spans.pop()[0] if extends_previous else start, end)
                )
                continue
            if len(self.unreported) >= CONTEXT_CACHE_SIZE:
                self.unreported.clear()
            self.unreported[context] = [_make_span_row(doc_id, start, end)]
            yield _make_suffix_row(
                doc_id, anchor, text[anchor:end], text[start:anchor][::-1]
            )
        yield from (
            _make_span_row(doc_id, start, end) for start, end in duplicate_spans
        )

    def _contexts(self, text: bytes, starts: list, ends: list) -> Iterator[list[int]]:
        """Yield each anchor in the candidate runs, with the span that its windows cover."""
        for start, end in zip(starts, ends):
            run = _to_byte_array(text)[start : end + self.window - 1]
            for anchors in repeats.find_anchors(run, self.window, self.core):
                yield from (
                    anchors.T + [start, start, start + self.window - 1]
                ).tolist()


def _compare_bucket(
    window: int, core: int, backwards: bool, *columns: list
) -> Iterator[tuple]:
    """Yield a bucket's duplicate spans, and its boundary suffixes reversed for the next pass."""
    doc_ids, anchors, ahead, behind = columns
    is_duplicate, at_boundary = compare_windows(ahead, behind, window)
    # All windows of a suffix contain its core, so any subset of them forms one contiguous span.
    for i, min_offset, max_offset in _find_marked_ranges(is_duplicate):
        if backwards:
            min_offset, max_offset = (
                window - core - max_offset,
                window - core - min_offset,
            )
        yield _make_span_row(
            doc_ids[i], anchors[i] - max_offset, anchors[i] - min_offset + window
        )
    for i, min_offset, max_offset in _find_marked_ranges(at_boundary):
        reversed_ahead = ahead[i][:core][::-1] + behind[i][:max_offset]
        reversed_behind = ahead[i][core : window - min_offset]
        yield _make_suffix_row(doc_ids[i], anchors[i], reversed_ahead, reversed_behind)


def _find_marked_ranges(mask: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Return (column, first true row, last true row) for each ``mask`` column with a true value."""
    columns = np.flatnonzero(mask.any(axis=0))
    column_masks = mask.T[columns]
    last_rows = len(mask) - 1 - column_masks[:, ::-1].argmax(axis=1)
    return zip(
        columns.tolist(), column_masks.argmax(axis=1).tolist(), last_rows.tolist()
    )


def _generate_windows(
    window: int, doc_id: int, anchor: int, ahead: bytes, behind: bytes
) -> Iterator[tuple]:
    context = behind[::-1] + ahead
    offset = anchor - len(behind)
    for start in range(len(context) - window + 1):
        yield doc_id, offset + start, offset + start + window, context[
            start : start + window
        ]


def _remove_spans(
    doc_id: int, text: bytes, starts: list[int], ends: list[int]
) -> Iterator[tuple]:
    removed = list(zip(starts, ends))
    kept_bytes = b"".join(text[gap] for gap in repeats.between(removed, len(text)))
    yield doc_id, len(text), removed, kept_bytes


def _to_byte_array(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8)


def _make_span_row(doc_id: int, start: int, end: int) -> tuple:
    return doc_id, start, end, None, None, None


def _make_suffix_row(doc_id: int, anchor: int, ahead: bytes, behind: bytes) -> tuple:
    return doc_id, None, None, anchor, ahead, behind


def _select_suffixes(df: DataFrame) -> DataFrame:
    return df.filter("anchor IS NOT NULL").select("doc_id", "anchor", "ahead", "behind")
