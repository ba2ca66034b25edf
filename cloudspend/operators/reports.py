"""The three gold-layer spend reports.

Totals sum amounts regardless of unit and include estimates. A charge visible to two registry
entries is double-counted; ``audits.overlap`` measures this and provides a consolidated bill.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloudspend.schemas import ACCOUNT_KEY, MONTH_KEY

DAILY_KEY = (*ACCOUNT_KEY, "linked_account", "time_period_start", "service", *MONTH_KEY)


def total_cost() -> Column:
    """Return the sum of ``amount``, aliased as ``total_cost_usd``."""
    return F.sum("amount").alias("total_cost_usd")


def daily_service_costs(silver: DataFrame) -> DataFrame:
    """Sum cost by OU, account, linked account, day and service, across regions and usage types.

    A service has few usage types, so ``collect_set`` is used to avoid the second shuffle of a
    distinct count.
    """
    usage_type_count = (
        F.size(F.collect_set("usage_type")).cast("bigint").alias("usage_type_count")
    )
    return silver.groupBy(*DAILY_KEY).agg(total_cost(), usage_type_count)


def monthly_costs(costs: DataFrame, by: Sequence[str] = ("ou",)) -> DataFrame:
    """Sum cost per month and ``by`` group, with exact distinct counts of accounts and services.

    Spark expands the input threefold for two distinct counts, so costs are pre-aggregated by
    account and service. This also spreads a skewed OU across all tasks.
    """
    return (
        costs.groupBy(*by, *MONTH_KEY, "account_id", "service")
        .agg(F.sum("amount").alias("amount"))
        .groupBy(*by, *MONTH_KEY)
        .agg(
            total_cost(),
            F.count_distinct("account_id").alias("account_count"),
            F.count_distinct("service").alias("service_count"),
        )
    )


def service_costs(silver: DataFrame) -> DataFrame:
    """Sum cost by service across all OUs and days. Null services are grouped into one row."""
    return silver.groupBy("service").agg(total_cost())


def sort_daily_report(report_df: DataFrame) -> DataFrame:
    """Sort the daily report by day, account key and service. Stored tables do not preserve order."""
    return report_df.orderBy(
        "time_period_start", *ACCOUNT_KEY, "service", "linked_account"
    )


def sort_monthly_report(report_df: DataFrame) -> DataFrame:
    """Sort the monthly report by month, then OU."""
    return report_df.orderBy(*MONTH_KEY, "ou")


def sort_services_report(report_df: DataFrame) -> DataFrame:
    """Sort the services report by descending cost, then service name."""
    return report_df.orderBy(F.desc("total_cost_usd"), F.asc_nulls_last("service"))
