"""Predict the final amount of a cost from its first estimate.

Data pulled right after a cost date covers only part of that day, and the fraction varies by
service. A correction factor is therefore fitted per service and estimate age.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cloudspend.audits.settlement import match_estimates_to_finals
from cloudspend.functions.columns import null_safe_join
from cloudspend.functions.dates import utc_day
from cloudspend.schemas import COST_KEY
from cloudspend.storage.scratch import materialize

# Estimates pulled at least this many days after the cost date share one age bucket.
SETTLED_AGE_DAYS = 3
# Minimum number of training examples required to use a factor.
MIN_EXAMPLES = 3
# Factors are binned by rounding log(1 + factor) to this many decimals.
FACTOR_DECIMALS = 3


def predict_final_amounts(bronze: DataFrame, split_date: date) -> DataFrame:
    """Return estimated costs on or after ``split_date`` with a ``predicted_amount``.

    Factors are fitted on earlier costs. A service with too few examples falls back to the factor
    across all services, then to 1.
    """
    age = F.datediff(utc_day("estimated_at"), "time_period_start")
    costs = materialize(
        match_estimates_to_finals(bronze.filter(F.col("amount") >= 0)).withColumn(
            "age", F.least(F.greatest(age, F.lit(0)), F.lit(SETTLED_AGE_DAYS))
        )
    )
    is_train = F.col("time_period_start") < F.lit(split_date)
    train_df = costs.filter(is_train & (F.col("first_estimate") > 0)).dropna(
        subset="final_amount"
    )
    factor_bin = F.round(
        F.log1p(F.col("final_amount") / F.col("first_estimate")), FACTOR_DECIMALS
    )
    histogram = train_df.groupBy("age", "service", factor_bin.alias("step")).agg(
        F.sum("first_estimate").alias("estimated"),
        F.sum("final_amount").alias("settled"),
        F.count("*").alias("examples"),
    )
    factors = materialize(_compute_median_factors(histogram))
    service_factors = factors.filter("by_service").select(
        "age", "service", F.col("factor").alias("own")
    )
    fallback_factors = factors.filter("NOT by_service").select(
        "age", F.col("factor").alias("common")
    )

    inference_df = null_safe_join(
        costs.filter(~is_train), service_factors, ["age", "service"], "left"
    )
    predicted = F.col("first_estimate") * F.coalesce("own", "common", F.lit(1.0))
    # Safe to broadcast: one fallback factor per age, so at most SETTLED_AGE_DAYS + 1 rows.
    return inference_df.join(F.broadcast(fallback_factors), "age", "left").select(
        *COST_KEY, "first_estimate", "final_amount", predicted.alias("predicted_amount")
    )


def _compute_median_factors(histogram: DataFrame) -> DataFrame:
    """Compute the median factor per age and per (age, service), weighted by estimated amount.

    The weighted median minimizes the absolute error of the predicted amounts. The window runs over
    histogram bins rather than individual cost rows.
    """
    group_cols = ["age", "service", "by_service"]
    bins = histogram.groupingSets(
        [["age", "service", "step"], ["age", "step"]], "age", "service", "step"
    ).agg(
        (F.grouping("service") == 0).alias("by_service"),
        *[
            F.sum(column).alias(column)
            for column in ("estimated", "settled", "examples")
        ],
    )
    group_window = Window.partitionBy(*group_cols)
    weight = F.sum("estimated")
    reaches_median = (
        weight.over(group_window.orderBy("step")) >= weight.over(group_window) / 2
    )
    upper_bins = F.when(F.col("past_half"), F.col("step"))
    factor = F.min_by(F.col("settled") / F.col("estimated"), upper_bins)
    return (
        bins.withColumn("past_half", reaches_median)
        .groupBy(*group_cols)
        .agg(factor.alias("factor"), F.sum("examples").alias("examples"))
        .filter(F.col("examples") >= MIN_EXAMPLES)
    )
