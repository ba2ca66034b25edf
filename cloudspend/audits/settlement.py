"""Cost settlement audits: estimate drift and arrival delay."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cloudspend.functions.dates import utc_day
from cloudspend.functions.money import to_decimal
from cloudspend.operators.cleaning import filter_valid_keys, with_year_and_month
from cloudspend.operators.gates import accepted
from cloudspend.schemas import COST_KEY, MONTH_KEY


def match_estimates_to_finals(bronze: DataFrame) -> DataFrame:
    """Return ``first_estimate``, ``estimated_at`` and ``final_amount`` per estimated cost key.

    The first estimate is the earliest amount with ``estimated`` set to 'True'. The final amount is
    the latest with 'False', or null if there is none yet. Ties are broken by the larger amount.
    """
    amount = F.col("amount")
    estimated_flag = F.col("estimated")
    first_estimate = F.min(
        F.when(
            estimated_flag == "True",
            F.struct("ingested_at", (-amount).alias("negated")),
        )
    )
    latest_final = F.max(
        F.when(estimated_flag == "False", F.struct("ingested_at", "amount"))
    )
    return (
        filter_valid_keys(bronze.filter(amount.isNotNull()))
        .groupBy(*COST_KEY)
        .agg(
            (-first_estimate["negated"]).alias("first_estimate"),
            first_estimate["ingested_at"].alias("estimated_at"),
            latest_final["amount"].alias("final_amount"),
        )
        .filter(F.col("first_estimate").isNotNull())
    )


def compute_drift_by_service(bronze: DataFrame) -> DataFrame:
    """Compare first estimates with final amounts per service and month, for keys that have both."""
    estimate = to_decimal("first_estimate")
    final = to_decimal("final_amount")
    return (
        with_year_and_month(match_estimates_to_finals(bronze))
        .filter(F.col("final_amount").isNotNull())
        .groupBy("service", *MONTH_KEY)
        .agg(
            F.count("*").alias("key_count"),
            F.count_if(estimate != final).alias("changed_keys"),
            F.sum(estimate).cast("double").alias("estimated_total"),
            F.sum(final).cast("double").alias("final_total"),
            F.sum(F.abs(final - estimate)).cast("double").alias("absolute_drift"),
        )
    )


def compute_delay_distribution(bronze: DataFrame) -> DataFrame:
    """Compute each OU's distribution of days until valid costs arrive and reach their latest amount."""
    amount_versions = (
        filter_valid_keys(bronze)
        .groupBy(*COST_KEY, "amount")
        .agg(F.min("ingested_at").alias("oldest"), F.max("ingested_at").alias("newest"))
    )
    latest_version = F.max(F.struct("newest", "amount", "oldest"))
    milestones = amount_versions.groupBy(*COST_KEY).agg(
        latest_version["amount"].alias("amount"),
        F.min("oldest").alias("first_seen"),
        latest_version["oldest"].alias("final_seen"),
    )
    delay_days = F.datediff(utc_day("seen_at"), "time_period_start").alias("delay_days")
    delay_counts = (
        accepted(milestones)
        .unpivot(
            ["ou", "time_period_start"],
            ["first_seen", "final_seen"],
            "milestone",
            "seen_at",
        )
        .groupBy("ou", "milestone", delay_days)
        .agg(F.count("*").alias("key_count"))
    )
    # Window partitions stay small: one row per distinct delay, regardless of the OU's row count.
    milestone_window = Window.partitionBy("ou", "milestone")
    total_keys = F.sum("key_count")
    return delay_counts.withColumn(
        "cumulative_share",
        total_keys.over(milestone_window.orderBy("delay_days"))
        / total_keys.over(milestone_window),
    )
