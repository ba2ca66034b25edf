"""Encode full texts with a byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file."""

import json
import os
import re
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

ID_TYPE = np.dtype("<u4")

# Byte-level pre-tokenization pattern. The standard pattern also splits off the last whitespace
# character before a word. That is done separately, since a lookahead overflows on very long runs.
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
_WHITESPACE = r"[^\S\x1c-\x1f]"
_BEFORE_LAST_WHITESPACE = re.compile(
    rf"(?<={_WHITESPACE})(?={_WHITESPACE}(?!{_WHITESPACE}|\Z))"
)

# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]

# The vocabulary maps these bytes to themselves and all others to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Validate and broadcast a tokenizer file, defaulting to the one in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = file.read_text(encoding="utf-8")
    if not _is_plain_byte_level(json.loads(definition)):
        raise ValueError(
            f"{file} is not a byte-level BPE tokenizer that leaves texts unchanged"
        )
    return spark.sparkContext.broadcast(definition)


class Encoder:
    """BPE encoder that produces the same ids as ``tokenizers`` at about a tenth of the cost.

    Merges run in ``tiktoken``. Tokens never cross the boundary before a word's leading space, so
    each distinct word is encoded only once per batch. Special token strings are treated as ordinary
    text, so a document cannot inject a special token.
    """

    def __init__(self, definition: str):
        vocab = _build_vocab(json.loads(definition))
        self._encoding = tiktoken.Encoding(
            "byte-level",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=vocab,
            special_tokens={},
        )
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._token_bytes[list(vocab.values())] = [len(token) for token in vocab]

    def encode(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the UTF-8 texts delimited by ``bounds``, returning ids and per-text id offsets."""
        is_boundary = _mark_word_starts(data)
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_bounds).dictionary_encode()
        ids, id_bounds = to_byte_buffer(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_bounds[np.searchsorted(word_bounds, bounds)] // ID_TYPE.itemsize,
        )

    def byte_bounds(self, ids: np.ndarray) -> np.ndarray:
        """Return the start byte offset of each token, followed by the end offset of the last."""
        return np.concatenate([[0], np.cumsum(self._token_bytes[ids])])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's packed ids, batching words that a leading space already delimits."""
        data, bounds = to_byte_buffer(words)
        encoded = [
            self._encoding.encode_to_numpy(chunk, disallowed_special=())
            for start, end in pairwise(
                bounds[~_mark_word_starts(data)[bounds] | (bounds == 0)]
            )
            for chunk in _BEFORE_LAST_WHITESPACE.split(
                data[start:end].tobytes().decode()
            )
        ]
        ids = np.concatenate([np.empty(0, ID_TYPE), *encoded])
        return to_binary_array(ids, np.searchsorted(self.byte_bounds(ids), bounds))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for ``definition``, cached per worker and reused across tasks."""
    return Encoder(definition)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and each value's offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap the slices of ``values`` delimited by ``bounds`` as a zero-copy Arrow binary array."""
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def _mark_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces followed by a byte that cannot start a whitespace character.

    The mask has one extra element for the end offset.
    """
    spaces = np.flatnonzero(data[:-1] == 0x20)
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[spaces] = np.isin(
        data[spaces + 1], _WHITESPACE_LEAD_BYTES, invert=True
    )
    return is_word_start


def _build_vocab(config: dict) -> dict[bytes, int]:
    unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_decoder = {0x100 + i: byte for i, byte in enumerate(unprintable)}
    special_tokens = {token["content"] for token in config["added_tokens"]}
    return {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in config["model"]["vocab"].items()
        if token not in special_tokens
    }


def _is_plain_byte_level(config: dict) -> bool:
    """Check for standard byte-level pre-tokenization, no normalizer and merges in id order."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or "merges" not in model
        or config["normalizer"]
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return (
        pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(token["special"] for token in config["added_tokens"])
        and merged_ids == sorted(merged_ids)
    )
