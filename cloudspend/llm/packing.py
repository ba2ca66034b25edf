"""Packing tokenized documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, document pieces, and attention cost (the sum of its
pieces' squared lengths). Pieces are placed longest first. Each is assigned to the tightest-fitting
sequence that has room in all three dimensions (after Panigrahy et al., "Heuristics for Vector
Bin Packing", 2011).
"""

import math
from collections.abc import Callable
from dataclasses import astuple, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudspend.llm.corpus import select_texts
from cloudspend.llm.steps import add_package_to_worker_path, map_batches
from cloudspend.llm.tokenizing import (
    to_binary_array,
    to_byte_buffer,
    encoder_for,
    broadcast_tokenizer,
)
from cloudspend.storage.scratch import materialize

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0

# A fit is scored by the weighted norm of the residual capacity, or its dot product with the demand.
PACKING_RULES = ("residual_norm", "dot_product")

# Weights for tokens, pieces and attention cost. Tokens dominate, as they are nearly always binding.
RESOURCE_WEIGHTS = (1.0, 0.001, 0.001)

# Approximate shard size. Shards are random, so each follows the corpus's length distribution.
PIECES_PER_SHARD = 16_384

# Number of shards whose underfilled sequences are merged in each pass, until one shard remains.
POOLED_SHARDS = 4

_PLACEMENT_SCHEMA = (
    "shard long, doc_id long, piece long, length long, sequence_id long, offset long"
)


@dataclass(frozen=True)
class SequenceCapacity:
    """Resource limits for a single sequence."""

    tokens: int = SEQUENCE_TOKENS
    pieces: int = SEQUENCE_TOKENS
    attention_cost: int = SEQUENCE_TOKENS**2


def split_into_pieces(
    documents: DataFrame,
    max_tokens: int = SEQUENCE_TOKENS,
    separator_id: int = SEPARATOR_ID,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each text, append the separator, and split into pieces of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``, packed as
    little-endian unsigned 32-bit integers. Only a document's first piece can be shorter than
    ``max_tokens``. A null or empty text yields only the separator. Rows with a null id are dropped,
    rows are deduplicated by id, other columns are ignored, and empty input produces empty output.
    """
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_file)
    return map_batches(
        select_texts(documents),
        partial(_split_batch, tokenizer, max_tokens, separator_id),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    rule: str = PACKING_RULES[0],
    weights: tuple[float, float, float] = RESOURCE_WEIGHTS,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, overwriting existing values.

    ``pieces`` has a ``length`` for each distinct ``doc_id`` and ``piece``; its other columns are
    preserved and never sent to Python workers. A piece that exceeds a capacity by itself gets its
    own sequence. Ties are broken by smaller id and earlier sequence, so the result does not depend
    on partitioning. Empty input produces empty output.

    Shards are packed independently. Later passes repack their underfilled sequences together, and
    never increase the number of sequences.
    """
    if rule not in PACKING_RULES:
        raise ValueError(f"rule must be one of {PACKING_RULES}, not {rule!r}")
    materialized_df = materialize(pieces.drop("sequence_id", "offset"))
    n_shards = max(1, math.ceil(materialized_df.count() / shard_pieces))
    shard = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_shards))
    lengths = materialized_df.select(
        shard.alias("shard"),
        *(F.col(name).cast("long") for name in ("doc_id", "piece", "length")),
    )

    pack_fn = partial(best_fit, capacity=capacity, rule=rule, weights=weights)

    def pack_shard(table: pa.Table) -> pa.Table:
        tie_breakers = [("doc_id", "ascending"), ("piece", "ascending")]
        table = table.sort_by([("length", "descending"), *tie_breakers])
        piece_lengths = table["length"].to_numpy()
        if "sequence_id" in table.column_names:
            sequence_ids, offsets = _repack(table, pack_fn)
        else:
            sequences, offsets = pack_fn(piece_lengths)
            sequence_ids = sequences * n_shards + table["shard"].to_numpy()
        needs_repack = _mask_underfilled_sequences(
            sequence_ids, piece_lengths, capacity, shard_pieces
        )
        next_shard = pa.array(
            table["shard"].to_numpy() // POOLED_SHARDS, mask=~needs_repack
        )
        columns = [
            next_shard,
            table["doc_id"],
            table["piece"],
            piece_lengths,
            sequence_ids,
            offsets,
        ]
        return pa.table(
            columns, ["shard", "doc_id", "piece", "length", "sequence_id", "offset"]
        )

    add_package_to_worker_path(pieces.sparkSession)
    placements = lengths.groupBy("shard").applyInArrow(pack_shard, _PLACEMENT_SCHEMA)
    finalized_dfs, n_remaining_shards = [], n_shards
    while n_remaining_shards > 1:
        placements = materialize(placements)
        finalized_dfs.append(placements.filter(F.col("shard").isNull()))
        placements = (
            placements.dropna(subset="shard")
            .groupBy("shard")
            .applyInArrow(pack_shard, _PLACEMENT_SCHEMA)
        )
        n_remaining_shards = math.ceil(n_remaining_shards / POOLED_SHARDS)
    placements = reduce(DataFrame.unionByName, finalized_dfs, placements)
    return materialized_df.join(placements.drop("shard", "length"), ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids``, ``doc_ids`` and ``lengths``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
    )


def best_fit(
    lengths: np.ndarray,
    capacity: SequenceCapacity,
    rule: str,
    weights: tuple[float, float, float],
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order, and return each piece's sequence index and offset."""
    limits = np.array(astuple(capacity))
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1)
    scale = (np.array(weights) / limits) ** 2
    residuals = np.tile(limits[:, None], len(lengths))
    sequences = np.zeros_like(lengths)
    offsets = np.zeros_like(lengths)
    n_open = 0
    for piece, demand in enumerate(demands):
        candidates = np.flatnonzero(residuals[0, :n_open] >= demand[0])
        remaining = residuals[:, candidates] - demand[:, None]
        scores = (
            scale @ remaining**2
            if rule == "residual_norm"
            else (scale * demand) @ remaining
        )
        fits = (remaining[1] >= 0) & (remaining[2] >= 0)
        if fits.any():
            best_sequence = candidates[np.where(fits, scores, np.inf).argmin()]
        else:
            best_sequence, n_open = n_open, n_open + 1
        sequences[piece], offsets[piece] = (
            best_sequence,
            capacity.tokens - residuals[0, best_sequence],
        )
        residuals[:, best_sequence] -= demand
    return sequences, offsets


def _rank_sequences_by_fill(
    sequence_ids: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct sequence ids, emptiest first, and the rank of each piece's sequence."""
    ids, inverse = np.unique(sequence_ids, return_inverse=True)
    order = np.argsort(np.bincount(inverse, lengths), kind="stable")
    return ids[order], np.argsort(order)[inverse]


def _mask_underfilled_sequences(
    sequence_ids: np.ndarray,
    lengths: np.ndarray,
    capacity: SequenceCapacity,
    max_pieces: int,
) -> np.ndarray:
    """Flag up to about ``max_pieces`` pieces in underfilled sequences, emptiest sequences first."""
    _, ranks = _rank_sequences_by_fill(sequence_ids, lengths)
    counts = np.bincount(ranks)
    is_underfilled = (np.bincount(ranks, lengths) < capacity.tokens) & (
        counts < capacity.pieces
    )
    return (
        is_underfilled & (np.cumsum(counts * is_underfilled) - counts < max_pieces)
    )[ranks]


def _repack(table: pa.Table, pack_fn: Callable) -> tuple[np.ndarray, np.ndarray]:
    """Return new sequence ids and offsets for already packed pieces, sorted longest first.

    Best fit can do worse on more pieces, so it is tried on all sequences, then on the emptier half,
    and so on. An attempt is accepted unless it needs more sequences. Existing ids are reused.
    """
    lengths, sequence_ids, offsets = (
        table[name].to_numpy().copy() for name in ("length", "sequence_id", "offset")
    )
    n_candidates = len(np.unique(sequence_ids))
    while n_candidates > 1:
        ids, ranks = _rank_sequences_by_fill(sequence_ids, lengths)
        is_candidate = ranks < n_candidates
        sequences, new_offsets = pack_fn(lengths[is_candidate])
        if sequences.max() <= ranks[is_candidate].max():
            sequence_ids[is_candidate], offsets[is_candidate] = (
                ids[sequences],
                new_offsets,
            )
        n_candidates = math.ceil(n_candidates / 2)
    return sequence_ids, offsets


def _split_batch(
    tokenizer: Broadcast, max_tokens: int, separator_id: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    encoder = encoder_for(tokenizer.value)
    ids, bounds = encoder.encode(*to_byte_buffer(batch["text"]))
    ids = np.insert(ids, bounds[1:], separator_id)
    n_ids = np.diff(bounds) + 1
    n_pieces = -(-n_ids // max_tokens)
    doc_index = np.repeat(np.arange(batch.num_rows), n_pieces)
    piece_index = (
        np.arange(len(doc_index)) - (np.cumsum(n_pieces) - n_pieces)[doc_index]
    )
    end = n_ids[doc_index] - (n_pieces[doc_index] - 1 - piece_index) * max_tokens
    start = np.maximum(end - max_tokens, 0)
    piece_bounds = np.concatenate([[0], np.cumsum(end - start)])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": to_binary_array(ids, piece_bounds).cast(pa.binary()),
        }
    )
