"""Utilization, amortization, coverage and recommendations for reservations and savings plans."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloudspend.functions.columns import null_safe_join
from cloudspend.functions.dates import date_range_array, year_and_month
from cloudspend.functions.money import to_decimal, exact_sum, coalesce_zero, safe_divide
from cloudspend.operators.usage import select_distinct_charges, usage_day, usage_month
from cloudspend.periods import DateWindow
from cloudspend.schemas import MONTH_KEY

RESERVATION = "reservation"
SAVINGS_PLAN = "savings_plan"


def utilization(
    commitments: DataFrame, usage_lines: DataFrame, window: DateWindow
) -> DataFrame:
    """Compute the monthly utilization of each commitment within the date window.

    Usage is capped at the daily committed amount, so overage on one day does not offset unused
    commitment on another.
    """
    committed_lines = usage_lines.filter(
        window.holds_time("usage_ts") & F.col("commitment_id").isNotNull()
    )
    daily_demand = (
        select_distinct_charges(committed_lines, "commitment_id", usage_day())
        .groupBy("commitment_id", "cost_date")
        .agg(exact_sum("amount").alias("demand"))
    )
    committed_amount = exact_sum("daily_amount")
    used_amount = exact_sum(
        F.least(F.coalesce("demand", F.lit(0)), to_decimal("daily_amount"))
    )
    return (
        _explode_commitment_days(commitments, window)
        .join(daily_demand, ["commitment_id", "cost_date"], "left")
        .groupBy("commitment_id", *year_and_month("cost_date"), "account_id", "kind")
        .agg(
            F.count("*").cast("int").alias("active_days"),
            committed_amount.cast("double").alias("committed_amount"),
            used_amount.cast("double").alias("used_amount"),
            (committed_amount - used_amount).cast("double").alias("unused_amount"),
            safe_divide(used_amount, committed_amount).alias("utilization"),
        )
    )


def amortize_commitments(
    commitments: DataFrame, usage_lines: DataFrame, window: DateWindow
) -> DataFrame:
    """Compute the effective monthly cost per linked account, with commitments amortized by usage.

    A commitment's daily amount is allocated to accounts in proportion to their usage that day.
    Overage counts as on-demand cost, and any unused amount is charged to the purchasing account.
    Effective costs therefore sum to the cost of all commitments plus all on-demand spend.
    """
    commitment_day_key = ["commitment_id", "cost_date"]
    lines_in_window = usage_lines.filter(window.holds_time("usage_ts"))
    account_usage = (
        select_distinct_charges(
            lines_in_window, "linked_account", "commitment_id", usage_day()
        )
        .groupBy("linked_account", *commitment_day_key)
        .agg(exact_sum("amount").alias("use"))
    )
    daily_demand = account_usage.groupBy(*commitment_day_key).agg(
        exact_sum("use").alias("demand")
    )
    committed_amount = F.greatest(to_decimal("daily_amount"), F.lit(0))
    used_amount = F.least(F.coalesce("demand", F.lit(0)), committed_amount)
    commitment_days = null_safe_join(
        _explode_commitment_days(commitments, window),
        daily_demand,
        commitment_day_key,
        "left",
    )
    covered_shares = commitment_days.select(
        *commitment_day_key, safe_divide(used_amount, "demand").alias("paid_share")
    )
    usage_costs = null_safe_join(
        account_usage, covered_shares, commitment_day_key, "left"
    ).select(
        "linked_account",
        "cost_date",
        (F.col("use") * (1 - coalesce_zero("paid_share"))).alias("on_demand_cost"),
        (F.col("use") * coalesce_zero("paid_share")).alias("committed_cost"),
    )
    purchasing_account = F.col("account_id").alias("linked_account")
    unused_costs = commitment_days.select(
        purchasing_account,
        "cost_date",
        (committed_amount - used_amount).alias("unused_cost"),
    )
    cost_cols = ("on_demand_cost", "committed_cost", "unused_cost")
    return (
        usage_costs.unionByName(unused_costs, allowMissingColumns=True)
        .groupBy("linked_account", *year_and_month("cost_date"))
        .agg(*[coalesce_zero(F.sum(column)).alias(column) for column in cost_cols])
        .withColumn("effective_cost", sum(map(F.col, cost_cols)))
    )


def coverage(commitments: DataFrame, usage_lines: DataFrame) -> DataFrame:
    """Split monthly spend per OU and service into reserved, savings plan and on-demand cost.

    Charges are aggregated before the join to avoid skew from the many null commitment IDs.
    """
    group_cols = ["ou", "service", *MONTH_KEY]
    costs_by_commitment = (
        select_distinct_charges(
            usage_lines, "ou", "service", *usage_month(), "commitment_id"
        )
        .groupBy(*group_cols, "commitment_id")
        .agg(F.sum("amount").alias("amount"))
    )
    commitment_kinds = commitments.select("commitment_id", "kind")
    is_committed = F.col("kind").isin(RESERVATION, SAVINGS_PLAN).eqNullSafe(True)

    def sum_cost_where(condition: Column) -> Column:
        return coalesce_zero(F.sum(F.when(condition, F.col("amount"))))

    return (
        null_safe_join(costs_by_commitment, commitment_kinds, ["commitment_id"], "left")
        .groupBy(*group_cols)
        .agg(
            sum_cost_where(F.col("kind") == RESERVATION).alias("reserved_cost"),
            sum_cost_where(F.col("kind") == SAVINGS_PLAN).alias("savings_plan_cost"),
            sum_cost_where(~is_committed).alias("on_demand_cost"),
            safe_divide(sum_cost_where(is_committed), F.sum("amount")).alias(
                "coverage"
            ),
        )
    )


def recommend_commitments(
    usage_lines: DataFrame, window: DateWindow, discount: float
) -> DataFrame:
    """Find the daily commitment that would have maximized savings per linked account and service.

    Each additional unit of commitment costs ``1 - discount`` every day and saves 1 on days when
    on-demand cost reaches that level. It is profitable while the fraction of such days exceeds
    ``1 - discount``. The optimal level is therefore the daily cost at a fixed rank, so no search
    over candidate levels is needed.
    """
    if not 0 <= discount <= 1:
        raise ValueError(f"a discount lies between 0 and 1, not at {discount}")
    break_even_days = (1 - Decimal(str(discount))) * window.days
    group_cols = ["linked_account", "service"]
    on_demand_lines = usage_lines.filter(
        window.holds_time("usage_ts") & F.col("commitment_id").isNull()
    )
    recommendations = (
        select_distinct_charges(
            on_demand_lines.dropna(subset=group_cols), *group_cols, usage_day()
        )
        .groupBy(*group_cols, "cost_date")
        .agg(exact_sum("amount").alias("cost"))
        .groupBy(*group_cols)
        .agg(
            F.sum("cost").cast("double").alias("on_demand_cost"),
            # The array size is bounded by the number of days in the window.
            F.sort_array(F.collect_list("cost"), asc=False).alias("days"),
        )
        .withColumn("level", F.get("days", int(break_even_days)))
        .filter(F.col("level") > 0)
    )
    level, zero = F.col("level"), to_decimal(F.lit(0))
    covered_cost = F.aggregate(
        "days", zero, lambda acc, cost: to_decimal(acc + F.least(cost, level))
    )
    return recommendations.select(
        *group_cols,
        "on_demand_cost",
        level.cast("double").alias("daily_level"),
        (covered_cost - level * break_even_days).cast("double").alias("saving"),
    )


def _explode_commitment_days(commitments: DataFrame, window: DateWindow) -> DataFrame:
    """Explode each commitment into one row per ``cost_date`` in both its term and the window."""
    start = F.greatest("start_date", F.lit(window.start))
    end = F.least("end_date", F.lit(window.end))
    return commitments.withColumn("cost_date", F.explode(date_range_array(start, end)))
