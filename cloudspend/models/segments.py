"""Cluster accounts by service mix, using k-means on sparse vectors over all services."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cloudspend.functions.columns import null_safe_join
from cloudspend.operators.ranking import with_group_aggregates
from cloudspend.operators.reports import total_cost
from cloudspend.storage.scratch import materialize

MAX_STEPS = 100
SEED = 7


def segment_accounts(silver: DataFrame, k: int) -> DataFrame:
    """Return a ``segment`` in [0, k) and centroid distance for each linked account with spend."""
    profiles = materialize(_build_spend_profiles(silver))
    return _with_centroid_distances(
        profiles, materialize(_cluster_profiles(profiles, k))
    )


def _build_spend_profiles(silver: DataFrame) -> DataFrame:
    """Compute each service's ``share`` of each linked account's spend."""
    service_spend = (
        silver.filter(F.col("linked_account").isNotNull() & (F.col("amount") > 0))
        .groupBy("linked_account", "service")
        .agg(F.sum("amount").alias("amount"))
    )
    share = F.col("amount") / F.col("total_cost_usd")
    return with_group_aggregates(
        service_spend, ["linked_account"], total_cost()
    ).withColumn("share", share)


def _cluster_profiles(profiles: DataFrame, k: int) -> DataFrame:
    if k == 1 or profiles.isEmpty():
        return (
            profiles.select("linked_account").distinct().withColumn("segment", F.lit(0))
        )
    # Serialize to JSON so that a null service also gets a StringIndexer label.
    labeled_df = profiles.withColumn("name", F.to_json(F.array("service")))
    indexer = StringIndexer(inputCol="name", outputCol="place").fit(labeled_df)
    shares = F.sort_array(F.collect_list(F.struct("place", "share")))
    vector = _build_sparse_vector(len(indexer.labels), shares["place"], shares["share"])
    by_account = indexer.transform(labeled_df).groupBy("linked_account")
    vectors = materialize(by_account.agg(vector.alias("features")))
    model = KMeans(k=k, seed=SEED, maxIter=MAX_STEPS, predictionCol="segment").fit(
        vectors
    )
    return model.transform(vectors).select("linked_account", "segment")


def _build_sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector by parsing its fields from JSON, as no SQL function constructs one."""
    fields = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        indices.cast("array<int>").alias("indices"),
        values.alias("values"),
    )
    return F.from_json(F.to_json(F.array(fields)), ArrayType(VectorUDT()))[0]


def _with_centroid_distances(profiles: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute each account's Euclidean distance to its segment's centroid.

    Only the services an account uses are joined. The rest contribute the centroid's squared norm
    minus its squared norm over the used services. That subtraction uses decimals to stay exact.
    """
    with_sizes = with_group_aggregates(
        assignments, ["segment"], F.count("*").alias("accounts")
    )
    assigned = profiles.join(with_sizes, "linked_account")
    share, mean = F.col("share"), F.col("mean")
    centroids = materialize(
        assigned.groupBy("segment", "service").agg(
            F.sum(share / F.col("accounts")).alias("mean")
        )
    )
    squared_norm = F.sum((mean**2).cast("decimal(26,24)"))
    with_norms = with_group_aggregates(
        centroids, ["segment"], squared_norm.alias("whole_length")
    )
    unused_squared_norm = (F.max("whole_length") - squared_norm).cast("double")
    return (
        null_safe_join(assigned, with_norms, ["segment", "service"])
        .groupBy("linked_account", "total_cost_usd", "segment")
        .agg(F.sqrt(F.sum((share - mean) ** 2) + unused_squared_norm).alias("distance"))
    )
