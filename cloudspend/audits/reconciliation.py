"""Reconcile raw records and line items with the published totals."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloudspend.functions.columns import null_safe_join
from cloudspend.functions.money import (
    to_decimal,
    exact_sum,
    exact_sum_as_double,
    overflow_amount,
    coalesce_zero,
)
from cloudspend.operators.cleaning import (
    AMOUNT_DEDUP_ORDER,
    filter_valid_keys,
    survivors,
    with_year_and_month,
    with_typed_periods,
)
from cloudspend.operators.gates import (
    QUALITY_RULES_WITH_CREDITS,
    accepted,
    passes_rules,
)
from cloudspend.operators.usage import deduplicate_lines, usage_day
from cloudspend.periods import DateWindow
from cloudspend.schemas import COST_KEY, MONTH_KEY


def reconcile_layers(bronze: DataFrame) -> DataFrame:
    """Total the superseded, rejected and published bronze rows and amounts per OU and month.

    Superseded values are each key's total minus the record kept by deduplication, which avoids
    ranking the rows.
    """
    overflow = overflow_amount("amount")
    in_range_amount = F.col("amount") - overflow
    key_totals = (
        with_typed_periods(bronze)
        .groupBy(*COST_KEY)
        .agg(
            F.count("*").alias("key_rows"),
            exact_sum(in_range_amount).alias("key_amount"),
            F.sum(overflow).alias("key_huge"),
            F.max(F.struct(*AMOUNT_DEDUP_ORDER))["amount"].alias("amount"),
        )
    )
    is_published = F.coalesce(passes_rules(), F.lit(False))
    superseded_sum = F.sum(
        F.col("key_amount") - F.coalesce(to_decimal(in_range_amount), F.lit(0))
    )
    return (
        with_year_and_month(key_totals)
        .groupBy("ou", *MONTH_KEY)
        .agg(
            F.sum("key_rows").alias("bronze_rows"),
            F.sum(F.col("key_rows") - 1).alias("superseded_rows"),
            F.count_if(~is_published).alias("rejected_rows"),
            F.count_if(is_published).alias("silver_rows"),
            (coalesce_zero(superseded_sum) + F.sum(F.col("key_huge") - overflow)).alias(
                "superseded_amount"
            ),
            _sum_amount_where(~is_published).alias("rejected_amount"),
            _sum_amount_where(is_published).alias("silver_amount"),
        )
    )


def compute_dedup_sensitivity(bronze: DataFrame) -> DataFrame:
    """Compute the published total per OU and month, and its bounds under any deduplication order.

    Any system that keeps one arbitrary record per cost key and then applies the same quality gates
    reports a total between ``lowest_cost`` and ``highest_cost``. A total outside that range cannot
    be explained by deduplication.
    """
    billed_amount = (
        F.when(passes_rules(), F.col("amount")).otherwise(0.0).alias("billed")
    )
    key_bounds = (
        filter_valid_keys(bronze)
        .groupBy(*COST_KEY)
        .agg(
            F.min(billed_amount).alias("lowest_cost"),
            F.max(F.struct("ingested_at", billed_amount))["billed"].alias(
                "published_cost"
            ),
            F.max(billed_amount).alias("highest_cost"),
        )
    )
    cost_columns = ("lowest_cost", "published_cost", "highest_cost")
    return (
        with_year_and_month(key_bounds)
        .groupBy("ou", *MONTH_KEY)
        .agg(
            F.count("*").alias("key_count"),
            F.count_if(F.col("lowest_cost") < F.col("highest_cost")).alias(
                "contested_keys"
            ),
            *[exact_sum_as_double(column).alias(column) for column in cost_columns],
        )
    )


def compute_net_costs(bronze: DataFrame) -> DataFrame:
    """Sum gross, net and estimated cost per OU, month and currency, plus credits the gates drop."""
    is_charge = F.col("amount") >= 0
    return (
        accepted(survivors(bronze), QUALITY_RULES_WITH_CREDITS)
        .groupBy("ou", *MONTH_KEY, "unit")
        .agg(
            _sum_amount_where(is_charge).alias("gross_cost"),
            _sum_amount_where(~is_charge).alias("credits"),
            coalesce_zero(exact_sum_as_double("amount")).alias("net_cost"),
            _sum_amount_where(is_charge & (F.col("estimated") == "True")).alias(
                "estimated_cost"
            ),
        )
    )


def reconcile_with_line_items(
    silver: DataFrame,
    line_items: DataFrame,
    window: DateWindow,
    tolerance: float = 0.01,
) -> DataFrame:
    """Compare pulled costs with net line item totals per account pair, day and service.

    Not every linked account exports line items, so only account pairs with line items in the
    window are compared.
    """
    account_pair = ["account_id", "linked_account"]
    group_key = [*account_pair, "cost_date", "service"]
    valid_lines = line_items.filter(window.holds_time("usage_ts")).dropna(
        subset=["amount", "linked_account"]
    )
    line_totals = (
        deduplicate_lines(valid_lines, *account_pair, usage_day(), "service")
        .groupBy(*group_key)
        .agg(exact_sum("amount").alias("line_cost"))
    )
    pulled_totals = (
        silver.filter(window.holds_day("time_period_start"))
        .withColumnRenamed("time_period_start", "cost_date")
        .groupBy(*group_key)
        .agg(exact_sum("amount").alias("pulled_cost"))
    )
    pulled_cost = F.max("pulled_cost")
    line_cost = F.max("line_cost")
    status = (
        F.when(line_cost.isNull(), "only_pulled")
        .when(pulled_cost.isNull(), "only_lines")
        .when(F.abs(pulled_cost - line_cost) <= Decimal(str(tolerance)), "match")
        .otherwise("differs")
    )
    return (
        null_safe_join(
            pulled_totals, line_totals.select(*account_pair).distinct(), account_pair
        )
        .unionByName(line_totals, allowMissingColumns=True)
        .groupBy(*group_key)
        .agg(
            pulled_cost.cast("double").alias("pulled_cost"),
            line_cost.cast("double").alias("line_cost"),
            status.alias("status"),
        )
    )


def _sum_amount_where(condition: Column) -> Column:
    return coalesce_zero(exact_sum_as_double(F.when(condition, F.col("amount"))))
