"""Corpus recipe that configures the generic operators, shared by the queries and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudspend.llm.corpus import read_documents, read_labels
from cloudspend.llm.domains import fit_domain_classifier
from cloudspend.llm.mixing import sample_domain_mixture
from cloudspend.llm.subword_bag import SubwordBag
from cloudspend.llm.toxicity import fit_toxicity_model

# Target fractions of the sampled tokens: high-quality text by language, plus a little of the rest.
LANGUAGE_WEIGHTS = {"en": 0.54, "de": 0.16, "fr": 0.16, "es": 0.10}
DOMAIN_WEIGHTS = {**LANGUAGE_WEIGHTS, "other_language": 0.02, "low_quality": 0.02}

# Token budget of the mixture, as a fraction of the corpus's tokens.
BUDGET_SHARE = 0.7


def is_held_out() -> Column:
    """Return whether a row is in the 25% holdout split of ids, used to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def train_toxicity_model(spark: SparkSession, data_dir: str) -> SubwordBag:
    """Train the toxicity model on the labelled documents in ``data_dir``, excluding the holdout."""
    labels = read_labels(spark, data_dir).filter(~is_held_out())
    return fit_toxicity_model(read_documents(spark, data_dir), labels)


def build_domain_mixture(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Sample documents without replacement to match ``DOMAIN_WEIGHTS``.

    A source contains several languages and quality levels, so sampling uses each document's
    predicted domain. The classifier is trained on the labelled documents in ``data_dir``, where the
    domain of a high-quality document is its language.
    """
    corpus = read_documents(spark, data_dir)
    quality_labels = read_labels(spark, data_dir).select("doc_id", "quality")
    lang, quality = F.col("lang"), F.col("quality")
    domain = (
        F.when(quality == 0, "low_quality")
        .when((quality == 1) & lang.isin(*LANGUAGE_WEIGHTS), lang)
        .when((quality == 1) & lang.isNotNull(), "other_language")
    )
    labels = quality_labels.join(corpus.select("doc_id", "lang"), "doc_id").withColumn(
        "domain", domain
    )
    return sample_domain_mixture(
        documents, fit_domain_classifier(corpus, labels), DOMAIN_WEIGHTS, BUDGET_SHARE
    )
