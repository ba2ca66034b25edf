"""Score documents for toxicity with a bag-of-subwords classifier trained on labeled documents."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudspend.llm import subword_bag
from cloudspend.llm.corpus import deduplicate_by_id, select_texts
from cloudspend.llm.learning import collect_training_sample
from cloudspend.llm.steps import add_package_to_worker_path
from cloudspend.llm.subword_bag import SubwordBag

MAX_EXAMPLES, MAX_BYTES = 10_000, 16 << 20
THRESHOLD = 0.3


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_BYTES,
) -> SubwordBag:
    """Train a text-only classifier on the ``toxic`` flag that ``labels`` gives each ``doc_id``.

    The training sample is capped at ``max_examples`` distinct texts and ``max_bytes``. Null labels
    are ignored, and a duplicated text is toxic if any copy is labeled toxic. With no positive
    examples, the model predicts every text as non-toxic.
    """
    labels_df = labels.select(
        "doc_id", F.col("toxic").cast("boolean").cast("int").alias("label")
    )
    texts, targets = collect_training_sample(
        select_texts(documents), labels_df, max_examples, max_bytes
    )
    return subword_bag.train_subword_bag(texts, targets)


def score_toxicity(
    documents: DataFrame, model: SubwordBag, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each document's ``score`` in [0, 1] and ``predicted`` (1 if score >= threshold).

    Null and empty texts score the same as a text with no informative words. Long texts are not
    truncated, and identical texts get identical scores. Rows are deduplicated by id, null ids are
    dropped, extra columns are ignored, and empty input gives empty output. No text is shuffled.
    """
    scores = select_texts(documents).select(
        "doc_id", _build_score_column(documents.sparkSession, model)
    )
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def remove_toxic_documents(
    documents: DataFrame, model: SubwordBag, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents scoring below ``threshold``, deduplicated by id, with all columns."""
    return deduplicate_by_id(documents).filter(
        _build_score_column(documents.sparkSession, model) < threshold
    )


def _build_score_column(spark: SparkSession, model: SubwordBag) -> Column:
    add_package_to_worker_path(spark)
    # Safe to broadcast: the model size is bounded by the number of hash buckets.
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        scores = [
            broadcast_model.value.probability(text.as_py() or "") for text in texts
        ]
        return pa.array(scores, pa.float64())

    return toxicity(F.col("text").cast("string")).alias("score")
