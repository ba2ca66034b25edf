"""Spend breakdowns by organization level and cost dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudspend.functions.columns import null_safe_join
from cloudspend.functions.money import exact_sum, safe_divide
from cloudspend.operators.ranking import top_k_by_cost
from cloudspend.operators.reports import DAILY_KEY, total_cost
from cloudspend.schemas import DIMENSIONS, ACCOUNT_KEY, MONTH_KEY

ROLLUP_LEVELS = {
    "total": (),
    "ou": ("ou",),
    "account": ACCOUNT_KEY,
    "service": (*ACCOUNT_KEY, "service"),
}
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def compute_cost_rollups(silver: DataFrame) -> DataFrame:
    """Aggregate monthly spend at each of the ``ROLLUP_LEVELS``, with exact distinct counts.

    Four grouping sets and two distinct counts expand the input twelvefold, so it is pre-aggregated
    across days and regions.
    """
    rollup_cols = ROLLUP_LEVELS["service"]
    monthly = silver.groupBy(
        *MONTH_KEY, *rollup_cols, "linked_account", "usage_type"
    ).agg(F.sum("amount").alias("amount"))
    level_index = len(rollup_cols) - sum(F.grouping(column) for column in rollup_cols)
    return (
        monthly.groupingSets(
            [[*MONTH_KEY, *level] for level in ROLLUP_LEVELS.values()],
            *MONTH_KEY,
            *rollup_cols,
        )
        .agg(
            F.get(F.lit(list(ROLLUP_LEVELS)), level_index).alias("level"),
            total_cost(),
            F.count_distinct("linked_account").alias("linked_account_count"),
            F.count_distinct("usage_type").alias("usage_type_count"),
        )
        .select(
            *MONTH_KEY,
            "level",
            *rollup_cols,
            "total_cost_usd",
            "linked_account_count",
            "usage_type_count",
        )
    )


def get_top_services(silver: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` services by cost per OU, account and month, with their spend share."""
    group_cols = [*ACCOUNT_KEY, *MONTH_KEY]
    service_costs = silver.groupBy(*group_cols, "service").agg(
        exact_sum("amount").alias("cost")
    )
    totals = service_costs.groupBy(*group_cols).agg(F.sum("cost").alias("group_cost"))
    return null_safe_join(
        top_k_by_cost(service_costs, group_cols, "service", k), totals, group_cols
    ).select(
        *group_cols,
        "cost_rank",
        "service",
        F.col("cost").cast("double").alias("total_cost_usd"),
        safe_divide("cost", "group_cost").alias("cost_share"),
    )


def build_dimension_catalog(silver: DataFrame) -> DataFrame:
    """List each dimension value with its total spend, account count and first and last day."""
    combinations = silver.groupBy("account_id", *DIMENSIONS).agg(
        F.min("time_period_start").alias("first_day"),
        F.max("time_period_start").alias("last_day"),
        F.sum("amount").alias("amount"),
    )
    id_cols = ["account_id", "first_day", "last_day", "amount"]
    return (
        combinations.unpivot(id_cols, list(DIMENSIONS), "dimension", "dimension_value")
        .groupBy("dimension", "dimension_value")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.count_distinct("account_id").alias("account_count"),
            total_cost(),
        )
    )


def compute_daily_cost_quantiles(silver: DataFrame) -> DataFrame:
    """Compute approximate quantiles of daily account spend per service and month.

    Quantile sketches are built per task and merged, which avoids sorting a high-volume service.
    """
    approx_quantiles = F.percentile_approx(
        "amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        silver.groupBy(*DAILY_KEY)
        .agg(F.sum("amount").alias("amount"))
        .groupBy("service", *MONTH_KEY)
        .agg(
            F.count("*").alias("account_days"),
            F.max("amount").alias("max_cost"),
            *[
                approx_quantiles[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ],
        )
    )
