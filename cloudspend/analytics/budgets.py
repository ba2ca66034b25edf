"""Actual and projected spend compared with budgets."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudspend.functions.money import to_decimal, exact_sum
from cloudspend.periods import DateWindow, month_start
from cloudspend.schemas import MONTH_KEY

# Number of trailing days averaged to project spend for the rest of the month.
RECENT_DAYS = 7


def compute_budget_status(
    silver: DataFrame, budgets: DataFrame, end: date
) -> DataFrame:
    """Compute budget, spend and projected spend per OU and month, up to ``end`` (exclusive).

    A budget is the sum of its deduplicated items. ``status`` is ``no_budget``, ``over``,
    ``at_risk`` (only the projection exceeds the budget), or ``within``.
    """
    costs = silver.filter(F.col("time_period_start") < end)
    is_recent = DateWindow.days_before(end, RECENT_DAYS).holds_day("time_period_start")
    budget_items = budgets.filter(
        F.make_date("year", "month", F.lit(1)) <= end
    ).distinct()
    # Trailing days may fall in the previous month, so assign them to the month being projected.
    current_month = {"year": F.lit(end.year), "month": F.lit(end.month)}
    recent_costs = costs.filter(is_recent).withColumns(current_month)
    amounts = (
        costs.select("ou", *MONTH_KEY, "amount", F.lit("spent").alias("kind"))
        .union(budget_items.select("ou", *MONTH_KEY, "amount", F.lit("budget")))
        .union(recent_costs.select("ou", *MONTH_KEY, "amount", F.lit("recent")))
    )
    budget, spend, recent_spend = (
        exact_sum(F.when(F.col("kind") == kind, F.col("amount")).otherwise(default))
        for kind, default in (("budget", None), ("spent", 0), ("recent", 0))
    )
    # Scale the projection by RECENT_DAYS to avoid division and keep the budget comparison exact.
    days_left = DateWindow(end, month_start(end, 1)).days
    scaled_projection = RECENT_DAYS * spend + days_left * recent_spend
    status = (
        F.when(budget.isNull(), "no_budget")
        .when(spend > budget, "over")
        .when(scaled_projection > RECENT_DAYS * budget, "at_risk")
        .otherwise("within")
    )
    monthly_status = amounts.groupBy("ou", *MONTH_KEY).agg(
        budget.cast("double").alias("budget"),
        spend.cast("double").alias("month_to_date"),
        to_decimal(budget - spend).cast("double").alias("remaining"),
        (scaled_projection.cast("double") / RECENT_DAYS).alias("projected_month"),
        status.alias("status"),
        F.bool_or(F.col("kind") != "recent").alias("has_own_rows"),
    )
    return monthly_status.filter("has_own_rows").drop("has_own_rows")
