"""Preparing a text corpus for language-model training: filtering, deduplicating, mixing, packing.

Operators take a DataFrame with an integer ``doc_id`` and a ``text``, and share these edge cases:

- Null text is treated as empty, and text is never truncated.
- Rows with a null id cannot be referenced and are dropped.
- Rows are deduplicated by id, keeping the lexicographically greatest text.
- Other columns are ignored regardless of name, and empty input produces empty output.

Lineage is truncated by writing Parquet tables to shared storage, so executor loss is tolerated.
"""
