"""Count the tokens in each field or section of a document.

Encoding sections separately gives counts that do not sum to the document total, because tokens can
cross section boundaries. Instead, each document is encoded once in full, token spans are joined to
section spans by character offset, and an allocation rule assigns the tokens that cross a boundary.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloudspend.llm.corpus import deduplicate_by_id
from cloudspend.llm.steps import map_batches
from cloudspend.llm.tokenizing import to_byte_buffer, encoder_for, broadcast_tokenizer

# A token that crosses a boundary is assigned to the section it overlaps most (ties go to the
# first), assigned to the section it starts in, or split in proportion to character overlap.
ALLOCATION_RULES = ("largest_overlap", "first_character", "proportional")

SCHEMA = (
    "doc_id long, section long, start long, end long, "
    "n_tokens double, n_crossing long, document_tokens long"
)


def split_paragraphs(text_col: str = "text") -> Column:
    """Split text into one section per line, keeping trailing whitespace."""
    return F.regexp_extract_all(text_col, F.lit(r"[^\n]+\s*|\s+"), 0)


def split_sentences(text_col: str = "text") -> Column:
    """Split text at line breaks and sentence-ending punctuation, keeping trailing whitespace."""
    return F.regexp_extract_all(text_col, F.lit(r"[^.!?\n]+[.!?]*\s*|[.!?\n]+\s*"), 0)


def sections_from_columns(*columns: str, separator: str = "\n") -> Column:
    """Build one section per column, appending ``separator`` to all but the last.

    Null values count as empty sections.
    """
    return F.array(
        *(F.concat(column, F.lit(separator)) for column in columns[:-1]), columns[-1]
    )


def count_tokens(
    documents: DataFrame,
    sections: Column,
    rule: str = ALLOCATION_RULES[0],
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Count tokens per section. ``sections`` is an array of strings that concatenate to the text.

    Returns one row per section with its zero-based index, ``start`` and ``end`` in code points,
    ``n_tokens`` (which sums to ``document_tokens``) and ``n_crossing`` (the number of tokens shared
    with other sections). Null sections are treated as empty, and a document with no sections gets
    one empty section. Long texts are not truncated. Rows are deduplicated by id, null ids are
    dropped, extra columns are ignored, and empty input gives empty output. No text is shuffled.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {ALLOCATION_RULES}, not {rule!r}")
    non_null_sections = F.transform(
        sections, lambda section: F.coalesce(section, F.lit(""))
    )
    sectioned_df = documents.select(
        F.col("doc_id").cast("long"), non_null_sections.alias("parts")
    )
    parts_or_default = F.when(F.size("parts") > 0, F.col("parts")).otherwise(
        F.lit([""])
    )
    deduplicated_df = deduplicate_by_id(
        sectioned_df.withColumn("parts", parts_or_default), "parts"
    )
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_file)
    return map_batches(deduplicated_df, partial(_count_batch, tokenizer, rule), SCHEMA)


def allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, section_bounds: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Join token spans to sections and return total and crossing token counts per section."""
    n_sections = len(section_bounds) - 1
    start_section = np.searchsorted(section_bounds, starts, "right") - 1
    is_crossing = ends > section_bounds[start_section + 1]
    n_contained = np.bincount(start_section[~is_crossing], minlength=n_sections)

    starts = starts[is_crossing]
    ends = ends[is_crossing]
    start_section = start_section[is_crossing]
    n_spanned = np.searchsorted(section_bounds, ends) - start_section
    pair_offsets = np.cumsum(n_spanned) - n_spanned
    token_idx = np.repeat(np.arange(len(start_section)), n_spanned)
    section_idx = (
        start_section[token_idx] + np.arange(len(token_idx)) - pair_offsets[token_idx]
    )
    overlap = np.minimum(ends[token_idx], section_bounds[section_idx + 1]) - np.maximum(
        starts[token_idx], section_bounds[section_idx]
    )
    if rule == "proportional":
        allocated = np.bincount(
            section_idx, overlap / (ends - starts)[token_idx], n_sections
        )
    elif rule == "first_character":
        allocated = np.bincount(start_section, minlength=n_sections)
    else:
        overlap_order = np.lexsort((-overlap, token_idx))
        allocated = np.bincount(
            section_idx[overlap_order][pair_offsets], minlength=n_sections
        )
    return (n_contained + allocated).astype(float), np.bincount(
        section_idx[overlap > 0], None, n_sections
    )


def _count_batch(
    tokenizer: Broadcast, rule: str, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Count tokens per section, concatenating the batch so one interval join covers all of it."""
    encoder = encoder_for(tokenizer.value)
    data, section_byte_bounds = to_byte_buffer(batch["parts"].flatten())
    n_sections = batch["parts"].value_lengths().to_numpy()
    first_section = np.concatenate([[0], np.cumsum(n_sections)])
    ids, doc_token_bounds = encoder.encode(data, section_byte_bounds[first_section])

    # A token that covers only part of a multi-byte character spans the whole character.
    char_offsets = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
    token_byte_bounds = encoder.byte_bounds(ids)
    section_bounds = char_offsets[section_byte_bounds]
    starts = char_offsets[token_byte_bounds[:-1] + 1] - 1
    ends = char_offsets[token_byte_bounds[1:]]
    n_tokens, n_crossing = allocate_tokens(starts, ends, section_bounds, rule)

    doc_idx = np.repeat(np.arange(batch.num_rows), n_sections)
    doc_start = section_bounds[first_section[doc_idx]]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "section": np.arange(len(doc_idx)) - first_section[doc_idx],
            "start": section_bounds[:-1] - doc_start,
            "end": section_bounds[1:] - doc_start,
            "n_tokens": n_tokens,
            "n_crossing": n_crossing,
            "document_tokens": np.diff(doc_token_bounds)[doc_idx],
        }
    )
