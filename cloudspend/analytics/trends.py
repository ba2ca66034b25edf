"""Spend trends over time.

Costs are aggregated by day or month before applying window functions, so each window partition has
one row per period regardless of how many records the account has.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cloudspend.functions.dates import year_and_month
from cloudspend.functions.money import to_decimal, exact_sum, safe_divide
from cloudspend.functions.statistics import twice_median
from cloudspend.schemas import ACCOUNT_KEY

SERVICE_SERIES_KEY = (*ACCOUNT_KEY, "service")


def aggregate_daily_costs(silver: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``daily_cost`` per group and ``cost_date``, omitting dates with no rows."""
    cost_date = F.col("time_period_start").alias("cost_date")
    return silver.groupBy(*group_cols, cost_date).agg(
        F.sum("amount").alias("daily_cost")
    )


def compute_month_over_month(silver: DataFrame) -> DataFrame:
    """Compute month-over-month spend per OU, account and service, up to the latest billed month.

    Each monthly total is exploded into its own month and the next, so stopped services still get
    a row.
    """
    monthly = silver.groupBy(
        *SERVICE_SERIES_KEY, F.trunc("time_period_start", "month").alias("billed")
    ).agg(exact_sum("amount").alias("cost"))
    latest_month = monthly.agg(F.max("billed")).scalar()
    is_billed_month = F.col("shown") == F.col("billed")
    comparison = (
        monthly.withColumn(
            "shown", F.explode(F.array("billed", F.add_months("billed", 1)))
        )
        .filter(F.col("shown") <= latest_month)
        .groupBy(*SERVICE_SERIES_KEY, "shown")
        .agg(
            F.max(F.when(is_billed_month, F.col("cost"))).alias("current"),
            F.max(F.when(~is_billed_month, F.col("cost"))).alias("previous"),
        )
    )
    current, previous = (
        F.coalesce(column, to_decimal(F.lit(0))) for column in ("current", "previous")
    )
    movement = (
        F.when(F.col("previous").isNull(), "new")
        .when(F.col("current").isNull(), "stopped")
        .otherwise("continuing")
    )
    return comparison.select(
        *SERVICE_SERIES_KEY,
        *year_and_month("shown"),
        current.cast("double").alias("total_cost_usd"),
        previous.cast("double").alias("previous_cost"),
        (current - previous).cast("double").alias("cost_change"),
        safe_divide(current - previous, previous).alias("change_ratio"),
        movement.alias("movement"),
    )


def compute_running_spend(silver: DataFrame) -> DataFrame:
    """Compute daily cost, month-to-date total, 7-day average and projection per OU and account."""
    account_window = Window.partitionBy(*ACCOUNT_KEY).orderBy(F.unix_date("cost_date"))
    month_window = account_window.partitionBy(
        *ACCOUNT_KEY, F.trunc("cost_date", "month")
    )
    days_left = F.datediff(F.last_day("cost_date"), "cost_date")
    return (
        aggregate_daily_costs(silver, *ACCOUNT_KEY)
        # Apply the coarser window first so that the monthly window can reuse its shuffle.
        .withColumn(
            "average_7d",
            F.sum("daily_cost").over(account_window.rangeBetween(-6, 0)) / 7,
        )
        .withColumn("month_to_date", F.sum("daily_cost").over(month_window))
        .select(
            *ACCOUNT_KEY,
            "cost_date",
            "daily_cost",
            "month_to_date",
            "average_7d",
            (F.col("month_to_date") + F.col("average_7d") * days_left).alias(
                "projected_month"
            ),
        )
    )


def detect_cost_spikes(
    silver: DataFrame,
    lookback_days: int = 28,
    factor: float = 3,
    min_excess: float = 10,
    min_history_days: int = 7,
) -> DataFrame:
    """Detect daily costs that spike above the trailing median, per OU, account and service.

    A spike must exceed ``factor`` times the median and be at least ``min_excess`` above the median.
    The lookback window must contain at least ``min_history_days`` days with data; days without
    rows are excluded from the median.
    """
    factor = Decimal(str(factor))
    min_excess = Decimal(str(min_excess))
    cost_date = F.col("time_period_start").alias("cost_date")
    daily_costs = silver.groupBy(*SERVICE_SERIES_KEY, cost_date).agg(
        exact_sum("amount").alias("cost")
    )
    series_window = Window.partitionBy(*SERVICE_SERIES_KEY).orderBy(
        F.unix_date("cost_date")
    )
    history = F.collect_list("cost").over(
        series_window.rangeBetween(-lookback_days, -1)
    )

    cost = F.col("cost")
    history_days = F.size("history")
    doubled_median = twice_median("history")
    return (
        daily_costs.withColumn("history", history)
        .filter((history_days >= min_history_days) & (cost >= min_excess))
        .withColumn("history", F.sort_array("history"))
        .filter(
            (2 * cost > doubled_median * factor)
            & (2 * cost - doubled_median >= 2 * min_excess)
        )
        .select(
            *SERVICE_SERIES_KEY,
            "cost_date",
            cost.cast("double").alias("daily_cost"),
            (doubled_median.cast("double") / 2).alias("baseline"),
            history_days.alias("history_days"),
        )
    )
