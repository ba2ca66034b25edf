"""Queries that apply each operator to a data directory's corpus. Texts are reported as digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudspend.llm import (
    exact_dedup,
    packing,
    recipe,
    secret_scans,
    simhash,
    token_counts,
)
from cloudspend.llm.corpus import read_documents, select_texts
from cloudspend.llm.substring_dedup import remove_repeated_words
from cloudspend.llm.suffix_dedup import remove_repeated_bytes
from cloudspend.llm.toxicity import score_toxicity
from cloudspend.storage.scratch import make_scratch_path


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    scores = score_toxicity(
        read_documents(spark, data_dir), recipe.train_toxicity_model(spark, data_dir)
    )
    return scores.select(
        "doc_id", recipe.is_held_out().alias("held_out"), "score", "predicted"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by whitespace-normalized text and mark the one to keep in each group."""
    documents = read_documents(spark, data_dir)
    digest = F.sha2(exact_dedup.normalize_whitespace(F.col("text")), 256)
    digests = select_texts(documents).select("doc_id", digest.alias("text_sha256"))
    return exact_dedup.exact_duplicates(documents).join(digests, "doc_id")


def sentence_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of a document's tokens fall in each sentence."""
    return token_counts.count_tokens(
        read_documents(spark, data_dir), token_counts.split_sentences()
    )


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's domain probabilities and its sampling rate for the target mixture."""
    return recipe.build_domain_mixture(spark, read_documents(spark, data_dir), data_dir)


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Locate secrets in each document. Given an existing ledger, the scan is incremental."""
    ledger = secret_scans.Ledger.open(
        spark, ledger_dir or make_scratch_path(spark, "ledger")
    )
    scanned = secret_scans.scan_for_secrets(
        select_texts(read_documents(spark, data_dir)), ledger
    )
    base_kinds = [rule.kind for rule in secret_scans.BASE_RULES]
    return scanned.select(
        "doc_id",
        *(
            F.size(_filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_format_findings(_filter_findings(*base_kinds)), 256).alias(
            "base_sha256"
        ),
        _format_findings(F.col("findings")).alias("spans"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word spans and summarize what remains of each document."""
    deduplicated_df = remove_repeated_words(read_documents(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "n_words", _count_removed(), F.sha2("kept", 256).alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.group_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document piece a position in a 2,048-token training sequence."""
    pieces = packing.split_into_pieces(read_documents(spark, data_dir))
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and summarize what remains of each document."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        _count_removed(),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _filter_findings(*kinds: str) -> Column:
    return F.filter("findings", lambda finding: finding.kind.isin(*kinds))


def _format_findings(findings: Column) -> Column:
    spans = F.transform(
        findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(spans, ",")


def _count_removed() -> Column:
    total = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return total.alias("n_removed")
