"""Detect and deduplicate charges that are reported by multiple registry entries.

A payer account's responses include its member accounts' costs, and an account may be registered
under two OUs. Silver then contains duplicates of a charge, and the reports sum all of them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudspend.functions.columns import null_safe_join
from cloudspend.functions.money import exact_sum_as_double
from cloudspend.operators.cleaning import AMOUNT_DEDUP_ORDER, get_max_per_key
from cloudspend.schemas import DIMENSIONS, ACCOUNT_KEY, MONTH_KEY

CHARGE_KEY = ("time_period_start", *DIMENSIONS)
BILL_KEY = ("linked_account", *MONTH_KEY)


def find_double_counted_costs(silver: DataFrame) -> DataFrame:
    """Count duplicated charges and sum their excess cost per linked account and month.

    The excess is the sum of all copies of a charge except the largest. Duplicates are found by
    aggregation rather than a pairwise self-join, so the work stays linear in the number of copies.
    """
    linked_charges = silver.filter(F.col("linked_account").isNotNull())
    sort_key = F.struct("amount", *ACCOUNT_KEY)
    duplicates = (
        linked_charges.groupBy(*CHARGE_KEY)
        .agg(F.count("*").alias("copies"), F.max(sort_key).alias("greatest"))
        .filter(F.col("copies") > 1)
    )
    is_greatest = sort_key == F.col("greatest")
    excess_amount = F.when(~is_greatest, F.col("amount"))
    return (
        null_safe_join(linked_charges, duplicates, CHARGE_KEY)
        .groupBy(*BILL_KEY)
        .agg(
            F.count_if(is_greatest).alias("doubled_charges"),
            F.count_distinct(*ACCOUNT_KEY).alias("entry_count"),
            exact_sum_as_double("amount").alias("reported_cost"),
            exact_sum_as_double(excess_amount).alias("excess_cost"),
        )
    )


def deduplicate_charges(silver: DataFrame) -> DataFrame:
    """Keep the latest amount per charge, and per registry entry if ``linked_account`` is null."""
    fallback_key = F.when(F.col("linked_account").isNull(), F.struct(*ACCOUNT_KEY))
    dedup_key = [*CHARGE_KEY, *MONTH_KEY, "seen_by"]
    return get_max_per_key(
        silver.withColumn("seen_by", fallback_key), dedup_key, AMOUNT_DEDUP_ORDER
    )


def build_consolidated_bills(silver: DataFrame) -> DataFrame:
    """Aggregate deduplicated charges into a monthly bill for each linked account."""
    return (
        deduplicate_charges(silver)
        .groupBy(*BILL_KEY)
        .agg(
            F.sum("amount").alias("total_cost_usd"),
            F.count("*").alias("charge_count"),
            F.count_distinct("service").alias("service_count"),
        )
    )
