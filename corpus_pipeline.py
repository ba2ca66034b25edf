"""From raw documents to training sequences: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output, and the data directory, whose
labelled documents are used to train the classifiers. Every stage but the last returns a subset of
its input rows, unchanged and one per id. Edge-case rows are handled as described in
``cloudspend.llm``, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudspend.llm import packing, recipe
from cloudspend.llm.corpus import filter_documents_by_id, read_documents
from cloudspend.llm.exact_dedup import exact_duplicates
from cloudspend.llm.simhash import group_near_duplicates
from cloudspend.llm.steps import stored_steps
from cloudspend.llm.toxicity import remove_toxic_documents
from cloudspend.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model. Null and empty texts count as non-toxic."""
    return remove_toxic_documents(docs, recipe.train_toxicity_model(spark, sf_dir))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest id. Null counts as empty."""
    return filter_documents_by_id(docs, exact_duplicates(docs).filter("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each SimHash group. Texts without words form a single group."""
    groups = group_near_duplicates(docs)
    return filter_documents_by_id(
        docs, groups.filter(F.col("doc_id") == F.col("component_id"))
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample documents to match the target domain mix. Empty texts are sampled like any other."""
    mixture = recipe.build_domain_mixture(spark, docs, sf_dir)
    return filter_documents_by_id(docs, mixture.filter(F.col("copies") > 0))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces and pack them into sequences.

    Return each piece with its token ids, their checksum, and its sequence id and offset.
    An empty text produces one token.
    """
    pieces = packing.split_into_pieces(docs)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with stored_steps(spark) as materialize_step:
        for _, filter_stage in filter_stages:
            docs = materialize_step(filter_stage(spark, docs, sf_dir))
        # Packing materializes its pieces, so its result outlives this block's intermediate tables.
        return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline and write its result as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output_dir", help="must not exist yet")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
