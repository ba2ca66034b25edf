"""Near-duplicate detection with 64-bit SimHash fingerprints and pigeonhole blocking.

Two fingerprints that differ in at most d bits agree on at least one of any d + 1 disjoint bit
blocks. Fingerprints are therefore self-joined on each block, and candidate pairs are verified by
Hamming distance. The same argument applies to the bits outside the block, so an oversized bucket is
split by blocks of its remaining bits instead of being joined. Join keys thus grow longer with the
corpus size and within large near-duplicate clusters. Buckets still oversized after a few splits use
a salted (tiled) join. No matching pair is missed.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cloudspend.llm.corpus import select_texts
from cloudspend.llm.steps import flat_map, stored_steps
from cloudspend.operators.graphs import connected_components
from cloudspend.storage.scratch import Stage, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Buckets with more than BUCKET_ROWS fingerprints are split further, as long as no fingerprint is
# replicated to more than MAX_COPIES buckets. At a distance of 2 this allows 51-bit keys.
BUCKET_ROWS, MAX_COPIES = 256, 100

SHINGLES_PER_CHUNK = 1 << 15

_BUCKET_KEY = ["mask", "key"]


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Returns ``doc_id``, ``fingerprint`` (a signed long) and ``component_id``, the component's
    smallest id. Texts without words, including nulls, have fingerprint zero and are matched like
    any other. Long texts are not truncated. Rows with a null id are dropped, rows with the same id
    are deduplicated, other columns are ignored, and empty input produces empty output.
    """
    with stored_steps(documents.sparkSession) as stage:
        doc_fingerprints = stage(fingerprints(documents, shingle_words))
        # Deduplicate fingerprints first, so that exact copies never generate pairs.
        distinct = stage(
            doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        )
        components = connected_components(
            find_similar_pairs(distinct, max_distance, bucket_rows, stage)
        )
        labels = distinct.join(components, "node", "left").select(
            "fingerprint", F.coalesce("component", "node").alias("component_id")
        )
        labelled = doc_fingerprints.join(labels, "fingerprint")
        return materialize(labelled.select("doc_id", "fingerprint", "component_id"))


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Compute each document's ``fingerprint``: the bits set in over half its XXH64 shingle hashes.

    ASCII letters are lower-cased, and every occurrence of a shingle counts. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    return flat_map(
        select_texts(documents, "binary"),
        partial(_compute_fingerprint, shingle_words),
        "doc_id long, fingerprint long",
    )


def find_similar_pairs(
    nodes: DataFrame, max_distance: int, bucket_rows: int, stage: Stage
) -> DataFrame:
    """Return (``node``, ``other``) pairs whose fingerprints differ in at most ``max_distance`` bits.

    ``nodes`` has a ``node`` and a unique ``fingerprint``. A pair is emitted once per shared bucket.
    """
    pair_dfs = []
    masks = [0]
    replication_factor = max_distance + 1
    members = nodes.withColumn("mask", F.lit(0).cast("long"))
    while masks:
        keyed = _split_buckets(members, masks, max_distance + 1)
        tile_counts = keyed.groupBy(*_BUCKET_KEY).agg(
            F.ceil(F.count("*") / bucket_rows).alias("n_tiles")
        )
        hot_keys = stage(tile_counts.filter(F.col("n_tiles") > 1))
        small_buckets = keyed.join(hot_keys, _BUCKET_KEY, "left_anti")
        pair_dfs.append(
            _join_and_verify_pairs(
                small_buckets, small_buckets, _BUCKET_KEY, max_distance
            )
        )
        replication_factor *= max_distance + 1
        if replication_factor > MAX_COPIES:
            pair_dfs.append(
                _find_pairs_by_tile(keyed.join(hot_keys, _BUCKET_KEY), max_distance)
            )
            break
        # Safe to collect: the replication factor bounds the number of masks, regardless of the data.
        if masks := [row.mask for row in hot_keys.select("mask").distinct().collect()]:
            members = stage(keyed.join(hot_keys, _BUCKET_KEY, "left_semi"))
    return reduce(DataFrame.unionByName, pair_dfs)


def _compute_fingerprint(
    shingle_words: int, doc_id: int, text: bytes
) -> Iterator[tuple[int, int]]:
    words = text.lower().split()
    shifted = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    yield doc_id, np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _split_buckets(members: DataFrame, masks: list[int], n_blocks: int) -> DataFrame:
    """Replicate each row once per block of the bits not yet in its ``mask``."""
    child_masks = [
        F.lit([mask | block for block in _split_free_bits(mask, n_blocks)])
        for mask in masks
    ]
    row_masks = F.element_at(
        F.array(*child_masks), F.array_position(F.lit(masks), F.col("mask")).cast("int")
    )
    replicated = members.withColumn("mask", F.explode(row_masks.cast("array<long>")))
    return replicated.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _split_free_bits(mask: int, n_blocks: int) -> list[int]:
    bit_values = [*(1 << position for position in range(63)), -(1 << 63)]
    free_bits = [value for value in bit_values if not mask & value]
    return [sum(free_bits[block::n_blocks]) for block in range(n_blocks)]


def _find_pairs_by_tile(keyed: DataFrame, max_distance: int) -> DataFrame:
    """Self-join buckets across tasks by salting one side into ``n_tiles`` and replicating the other."""
    salted = keyed.withColumn("tile", F.pmod(F.xxhash64("node"), F.col("n_tiles")))
    replicated = keyed.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1))
    )
    return _join_and_verify_pairs(
        salted, replicated, [*_BUCKET_KEY, "tile"], max_distance
    )


def _join_and_verify_pairs(
    left: DataFrame, right: DataFrame, join_keys: list, max_distance: int
) -> DataFrame:
    candidates = right.select(
        *join_keys, F.col("node").alias("other"), F.col("fingerprint").alias("theirs")
    )
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("theirs")))
    is_match = (F.col("node") < F.col("other")) & (distance <= max_distance)
    return left.join(candidates, join_keys).filter(is_match).select("node", "other")
