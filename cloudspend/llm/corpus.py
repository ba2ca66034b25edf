"""Corpus readers, and the null and duplicate-id handling shared by all operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Word delimiters: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text`` and any metadata columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels for a subset of documents: ``doc_id``, plus 0/1 ``quality`` and ``toxic``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def deduplicate_by_id(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Drop rows with a null id, and keep the row with the greatest ``text_col`` for each id.

    Ids are checked for duplicates first, so texts are shuffled only when necessary.
    """
    non_null_df = documents.filter(F.col("doc_id").isNotNull())
    if non_null_df.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return non_null_df
    row = F.struct("*")
    ranked = non_null_df.select(
        "doc_id", row.alias("row"), F.struct(text_col, F.to_json(row)).alias("rank")
    )
    return (
        ranked.groupBy("doc_id")
        .agg(F.max_by("row", "rank").alias("row"))
        .select("row.*")
    )


def select_texts(documents: DataFrame, text_type: str = "string") -> DataFrame:
    """Select a non-null ``doc_id`` and ``text`` per document. Type ``binary`` gives UTF-8 bytes."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = documents.select(F.col("doc_id").cast("long"), text.alias("text"))
    return deduplicate_by_id(texts).withColumn("text", F.col("text").cast(text_type))


def filter_documents_by_id(documents: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return the deduplicated documents whose id is in ``selected_df``, with all their columns."""
    deduplicated_df = deduplicate_by_id(documents).alias("kept")
    ids = selected_df.select("doc_id").alias("chosen")
    return deduplicated_df.join(
        ids, F.col("kept.doc_id") == F.col("chosen.doc_id"), "left_semi"
    )
