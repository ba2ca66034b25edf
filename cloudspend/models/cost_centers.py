"""Suggest cost centers for resources with a naive Bayes classifier trained on tagged resources.

The features are a resource's name tokens, linked accounts and other tags. The model is a table of
(feature, center) weights applied with a join, so it does not need to fit on one machine.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloudspend.functions.columns import null_safe_join
from cloudspend.functions.dates import utc_midnight
from cloudspend.functions.money import safe_divide
from cloudspend.functions.tags import COST_CENTER_KEY, cost_center, filter_valid_tags
from cloudspend.operators.ranking import with_group_aggregates
from cloudspend.operators.usage import filter_chargeable
from cloudspend.storage.scratch import materialize

# Additive smoothing: pseudo-count per feature, distributed across centers by their priors.
SMOOTHING = 3


def suggest_cost_centers(lines: DataFrame, split_date: date) -> DataFrame:
    """Return a ``predicted_center`` and ``confidence`` for each untagged or new resource.

    The model is trained on tagged resources with a charge before ``split_date``. A newer resource's
    ``tagged_center`` is returned for comparison only and is never used by the model.
    """
    # No need to deduplicate lines first: duplicates do not affect a min, max or distinct set.
    observations = materialize(
        filter_chargeable(lines)
        .filter(F.col("resource_id").isNotNull())
        .withColumn("cost_center", cost_center())
        .groupBy("resource_id", _extract_charge_features().alias("traits"))
        .agg(
            F.min("usage_ts").alias("first_used"),
            F.max(_timestamped_cost_center()).alias("latest"),
        )
    )
    tagged_center = F.max("latest")["cost_center"]
    is_train = tagged_center.isNotNull() & (
        F.min("first_used") < utc_midnight(F.lit(split_date))
    )
    resources = materialize(
        observations.groupBy("resource_id").agg(
            tagged_center.alias("center"), is_train.alias("teaches")
        )
    )
    train_df = resources.filter("teaches")
    inference_df = resources.filter("NOT teaches").select(
        "resource_id", F.col("center").alias("tagged_center")
    )
    features = observations.select(
        "resource_id",
        F.explode(F.concat(_extract_name_features(), "traits")).alias("feature"),
    ).distinct()

    priors = materialize(
        train_df.groupBy("center").agg(
            F.count("*").alias("members"),
            (F.count("*") / train_df.agg(F.count("*")).scalar()).alias("prior"),
        )
    )
    weights = materialize(
        _compute_feature_weights(features.join(train_df, "resource_id"), priors)
    )
    inference_features = features.join(inference_df, "resource_id", "left_semi")
    predictions = _predict_top_cost_center(
        inference_df, inference_features, weights, priors
    )
    return inference_df.join(predictions, "resource_id", "left").fillna(
        0.0, "confidence"
    )


def _timestamped_cost_center() -> Column:
    return F.when(
        F.col("cost_center").isNotNull(), F.struct("usage_ts", "line_id", "cost_center")
    )


def _extract_name_features() -> Column:
    words = F.regexp_extract_all(F.lower("resource_id"), F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.transform(words, lambda word: F.concat(F.lit("name:"), word))


def _extract_charge_features() -> Column:
    """Extract a charge's linked account and tags, excluding any spelling of the cost center tag."""

    def is_feature_tag(tag: Column) -> Column:
        return F.translate(F.lower(tag["key"]), " _-", "") != COST_CENTER_KEY.lower()

    tags = F.transform(
        F.filter(filter_valid_tags("tags"), is_feature_tag),
        lambda tag: F.concat(F.lit("tag:"), tag["key"], F.lit("="), tag["value"]),
    )
    account = F.concat(F.lit("account:"), F.coalesce("linked_account", "account_id"))
    return F.array_append(F.coalesce(tags, F.array()), account)


def _compute_feature_weights(
    labeled_features: DataFrame, priors: DataFrame
) -> DataFrame:
    """Compute the log-odds increase for each positively associated (feature, center) pair.

    A pair is kept if the feature is more frequent in that center than overall, and the difference
    is significant under the Bayesian information criterion. A feature can have weights for any
    number of centers, but features used equally by all centers are dropped and add no join rows.
    """
    counts = with_group_aggregates(
        labeled_features.groupBy("feature", "center").count(),
        ["feature"],
        F.sum("count").alias("bearers"),
    )
    count = F.col("count")
    feature_total = F.col("bearers")
    prior = F.col("prior")
    odds = safe_divide(
        count + SMOOTHING * prior, feature_total - count + SMOOTHING * (1 - prior)
    )
    center_size = F.col("members")
    expected = feature_total * prior
    deviance = _deviance(count, expected) + _deviance(
        center_size - count, center_size - expected
    )
    return (
        null_safe_join(counts, priors, ["center"])
        .filter(deviance > F.log1p(center_size))
        .select("feature", "center", F.log(odds * (1 - prior) / prior).alias("weight"))
        .filter(F.col("weight") > 0)
    )


def _deviance(observed: Column, expected: Column) -> Column:
    return F.when(
        observed > 0, 2 * observed * F.log(safe_divide(observed, expected))
    ).otherwise(0.0)


def _predict_top_cost_center(
    resources: DataFrame, features: DataFrame, weights: DataFrame, priors: DataFrame
) -> DataFrame:
    """Return each resource's highest-scoring center and its normalized probability.

    A center with no matching features is scored on its prior alone. Among those, only the most
    common center can rank first, so it is the only one added as a candidate for every resource.
    """
    most_common_center = priors.agg(
        F.max(F.struct("prior", "center"))["center"]
    ).scalar()
    candidates = (
        features.join(weights, "feature")
        .select("resource_id", "center", "weight")
        .unionByName(
            resources.select(
                "resource_id",
                most_common_center.alias("center"),
                F.lit(0.0).alias("weight"),
            )
        )
        .groupBy("resource_id", "center")
        .agg(F.sum("weight").alias("evidence"))
    )
    score = F.log("prior") + F.col("evidence")
    shifted_score = score - F.max(score).over(Window.partitionBy("resource_id"))
    return (
        candidates.join(priors, "center")
        .withColumn("behind", shifted_score)
        .groupBy("resource_id")
        .agg(
            F.max(F.struct("behind", "center"))["center"].alias("predicted_center"),
            (1 / F.sum(F.exp("behind"))).alias("confidence"),
        )
    )
