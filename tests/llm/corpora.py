"""Small test corpora, as DataFrames and as plain Python values."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cloudspend.specs import load_spec_sql

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    *"count name value start end kept score rate piece length row rank fingerprint".split(),
    *"label domain keep_id term path parts offset n_tokens predicted".split(),
    "odd.name",
)


def generate_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\r\n \x0b\x0c",
    "a",
    "Zwölf 𝒳 😀 Boxkämpfer \x00 ",
    "same  text\n",
    "same text ",
    "x " * 700,
    "=" * 3000,
    generate_text(1, 90),
    generate_text(1, 90),
    generate_text(2, 120_000),
]

# Adds a null id, a duplicate row, an id with conflicting texts, and the min and max int64 ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id"),
    (100, generate_text(3, 90)),
    (100, generate_text(3, 90)),
    (101, "first version"),
    (101, "second version"),
    (-(2**63), "lowest id"),
    (2**63 - 1, "highest id"),
]

EDGE_CASE_DOCUMENTS = {
    doc_id: text or "" for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
}


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) pairs, adding ``CLASHING_COLUMNS``."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {name: F.lit(None).cast("string") for name in CLASHING_COLUMNS}
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def read_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(Path(data_dir, "documents.parquet")).to_pydict()
    return {doc_id: text or "" for doc_id, text in zip(table["doc_id"], table["text"])}


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        return pa.table(conn.sql(load_spec_sql(name)))
