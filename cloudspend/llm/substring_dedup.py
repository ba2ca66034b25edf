"""Word-level substring deduplication using De Bruijn graph compaction.

Each window of k words is an edge from the node of its first k - 1 words to the node of its last
k - 1, and a text is a walk through this graph. Walks that share a passage converge at a junction,
follow one non-branching path, and diverge at another junction. Joining the walks with the junctions
and splitting them there compacts each such path into one row per occurrence. A path is duplicated
either in full or not at all. Nodes are hashes and may collide, so the words at each occurrence's
source offsets are compared before anything is removed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cloudspend.llm import repeats
from cloudspend.llm.corpus import select_texts
from cloudspend.llm.steps import flat_map, stored_steps, filter_duplicate_keys
from cloudspend.storage.scratch import materialize

WINDOW_WORDS = 35

# Longer walks are split to bound row size. This only adds a junction to all walks through that node.
EDGES_PER_WALK = 4096

_WALK_KEY = ["doc_id", "origin"]
_PATH_KEY = ["from_node", "to_node", "n_edges"]


def remove_repeated_words(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within one document. Words are
    split on ASCII whitespace and compared without normalization. Returns ``doc_id``, ``n_words``,
    the ``removed`` spans of word indices, and ``kept``, the remaining words joined by single spaces.

    Null and empty texts have no words, texts shorter than a window are kept, and long texts are not
    truncated. Rows with a null id are dropped, rows with the same id count as one document rather
    than as duplicates, other columns are ignored, and empty input produces empty output.
    """
    if window < 2:
        raise ValueError("a window must have at least two words")
    texts = select_texts(documents, "binary")
    with stored_steps(documents.sparkSession) as stage:
        candidates = repeats.with_candidate_windows(
            texts, _word_hashes, window, window // 3 + 1, stage
        )
        schema = "doc_id long, origin int, words string, nodes array<long>"
        build_walks = partial(_build_walks, _word_hashes, window)
        walks = stage(flat_map(candidates, build_walks, schema))
        paths = stage(_compact_paths(walks, stage(_find_junctions(walks))))
        digests = stage(
            _hash_path_occurrences(
                filter_duplicate_keys(paths, _PATH_KEY, stage), walks, window
            )
        )
        spans = materialize(
            filter_duplicate_keys(digests, ["digest"], stage).drop("digest")
        )
    schema = f"doc_id long, n_words long, removed {repeats.SPANS_TYPE}, kept string"
    return flat_map(repeats.with_merged_spans(texts, spans), _remove_spans, schema)


def _word_hashes(text: bytes) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)


def _build_walks(
    hashes_of: repeats.SymbolEncoder,
    window: int,
    doc_id: int,
    text: bytes,
    starts: list,
    ends: list,
) -> Iterator[tuple]:
    """Yield the start word offset, words and node hashes of each run of candidate edges."""
    words = text.split()
    for start, end in zip(starts, ends):
        for offset in range(start, end, EDGES_PER_WALK):
            passage = b" ".join(
                words[offset : min(end, offset + EDGES_PER_WALK) + window - 1]
            )
            nodes = repeats.compute_rolling_hashes(hashes_of(passage), window - 1)
            yield doc_id, offset, passage, nodes.view(np.int64)


def _explode_walk_nodes(walks: DataFrame) -> DataFrame:
    return walks.select(
        *_WALK_KEY, "nodes", F.posexplode("nodes").alias("step", "node")
    )


def _find_junctions(walks: DataFrame) -> DataFrame:
    """Return the nodes visited more than once where walks branch, merge, start or end."""
    prev_node = F.get("nodes", F.col("step") - 1)
    next_node = F.get("nodes", F.col("step") + 1)
    sentinel = F.lit(0).cast("long")
    edge_hash = F.when(prev_node.isNull() | next_node.isNull(), sentinel).otherwise(
        F.xxhash64(prev_node, next_node)
    )
    visits = _explode_walk_nodes(walks).select("node", edge_hash.alias("way"))
    is_branch_or_end = (F.min("way") != F.max("way")) | (F.min("way") == sentinel)
    nodes = visits.groupBy("node").agg(
        ((F.count("*") > 1) & is_branch_or_end).alias("is_junction")
    )
    return nodes.filter("is_junction").select("node")


def _compact_paths(walks: DataFrame, junctions: DataFrame) -> DataFrame:
    """Return one row for each walk segment between consecutive junctions."""
    junction_visits = (
        _explode_walk_nodes(walks).drop("nodes").join(junctions, "node", "left_semi")
    )
    walk_window = Window.partitionBy(*_WALK_KEY).orderBy("step")
    segments = junction_visits.select(
        *_WALK_KEY,
        "step",
        F.col("node").alias("from_node"),
        F.lead("node").over(walk_window).alias("to_node"),
        (F.lead("step").over(walk_window) - F.col("step")).alias("n_edges"),
    )
    return segments.dropna(subset="n_edges")


def _hash_path_occurrences(
    paths: DataFrame, walks: DataFrame, window: int
) -> DataFrame:
    """Return the source span of each path occurrence and the SHA-256 digest of its words."""

    def hash_path(path: Column) -> Column:
        start = F.col("origin") + path.step
        n_words = path.n_edges + window - 1
        # Inside a lambda, slice() would copy the whole walk for each of its paths.
        indices = F.sequence(path.step, path.step + n_words - 1)
        passage = F.array_join(
            F.transform(indices, lambda index: F.get("words", index)), " "
        )
        digest = F.unhex(F.sha2(passage, 256)).alias("digest")
        return F.struct(start.alias("start"), (start + n_words).alias("end"), digest)

    by_walk = paths.groupBy(*_WALK_KEY).agg(
        F.collect_list(F.struct("step", "n_edges")).alias("paths")
    )
    tokenized_walks = walks.join(by_walk, _WALK_KEY).withColumn(
        "words", F.split("words", " ")
    )
    return tokenized_walks.select("doc_id", F.inline(F.transform("paths", hash_path)))


def _remove_spans(
    doc_id: int, text: bytes, starts: list[int], ends: list[int]
) -> Iterator[tuple]:
    words = text.split()
    removed = list(zip(starts, ends))
    kept_words = chain.from_iterable(
        words[gap] for gap in repeats.between(removed, len(words))
    )
    yield doc_id, len(words), removed, b" ".join(kept_words)
