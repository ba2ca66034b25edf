"""Tests every corpus query on a dataset in which all columns except ``doc_id`` are null."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cloudspend.catalog import get_topic_queries

QUERIES = get_topic_queries("llm")


@pytest.fixture(scope="module")
def blank_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("blank")
    doc_ids = [1, 2, 2, None]
    for name, columns, dtype in [
        ("documents", ["text", "lang", "source", "quality", "toxic"], pa.string()),
        ("labels", ["quality", "toxic", "lang", "text"], pa.int32()),
    ]:
        table = pa.table(
            {"doc_id": doc_ids, **dict.fromkeys(columns, pa.nulls(len(doc_ids), dtype))}
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_returns_one_row_without_nulls_per_blank_document(
    spark, tokenizer_dir, blank_dir, name
):
    rows = QUERIES[name](spark, blank_dir).collect()
    assert sorted(row.doc_id for row in rows) == [1, 2]
    assert not any(None in row for row in map(tuple, rows))
