"""Entry points for running spend analytics queries on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cloudspend import defaults
from cloudspend.analytics import (
    breakdowns,
    budgets,
    chargeback,
    commitments,
    currencies,
    organization,
    resources,
    trends,
)
from cloudspend.periods import DateWindow
from cloudspend.sources.inputs import InputSource, Inputs
from cloudspend.sources.registry import build_membership_intervals
from cloudspend.storage import tables
from cloudspend.storage.warehouse import Warehouse


def spend_rollup(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return monthly spend with subtotals by organization, OU, account and service."""
    return breakdowns.compute_cost_rollups(Inputs.of(spark, data).silver())


def top_services_per_account(
    spark: SparkSession, data: InputSource, k: int = 5
) -> DataFrame:
    """Return the top ``k`` services by cost per account and month, with their spend share."""
    return breakdowns.get_top_services(Inputs.of(spark, data).silver(), k)


def dimension_values(spark: SparkSession, data: InputSource) -> DataFrame:
    """List each cost dimension value with its spend, account count and first and last day."""
    return breakdowns.build_dimension_catalog(Inputs.of(spark, data).silver())


def approx_cost_quantiles(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return approximate quantiles of daily account spend per service and month."""
    return breakdowns.compute_daily_cost_quantiles(Inputs.of(spark, data).silver())


def month_over_month(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the month-over-month change in spend per account and service."""
    return trends.compute_month_over_month(Inputs.of(spark, data).silver())


def account_spend_trend(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return daily spend per account with month-to-date total, 7-day average and projection."""
    return trends.compute_running_spend(Inputs.of(spark, data).silver())


def cost_spikes(
    spark: SparkSession,
    data: InputSource,
    lookback_days: int = 28,
    factor: float = 3.0,
    least_excess: float = 10.0,
) -> DataFrame:
    """Find days when an account's spend on a service spikes above its trailing median."""
    return trends.detect_cost_spikes(
        Inputs.of(spark, data).silver(), lookback_days, factor, least_excess
    )


def budget_status(
    spark: SparkSession, data: InputSource, end: date | None = None
) -> DataFrame:
    """Compare each OU's month-to-date and projected spend with its budget."""
    inputs = Inputs.of(spark, data)
    end = end or defaults.days_ago(4)
    return budgets.compute_budget_status(
        inputs.silver(DateWindow(date.min, end)), inputs.budgets, end
    )


def converted_monthly_cost(
    spark: SparkSession, data: InputSource, namespace: str | None = None
) -> DataFrame:
    """Publish the monthly report with costs converted to USD at daily exchange rates."""
    inputs = Inputs.of(spark, data)
    report = currencies.convert_costs_to_usd(
        inputs.full_silver(), inputs.exchange_rates
    )
    return Warehouse.open(spark, namespace).replace(
        tables.CONVERTED_MONTHLY_COST, report
    )


def ou_reattribution(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return monthly cost by the OU that each account belonged to on the cost day."""
    inputs = Inputs.of(spark, data)
    memberships = build_membership_intervals(inputs.registry_versions)
    return organization.attribute_costs_to_historical_ou(inputs.silver(), memberships)


def ou_tree_rollup(spark: SparkSession, data: InputSource) -> DataFrame:
    """Roll up monthly spend through every level of the OU hierarchy."""
    inputs = Inputs.of(spark, data)
    return organization.roll_up_ou_costs(inputs.silver(), inputs.org_units)


def billing_families(spark: SparkSession, data: InputSource) -> DataFrame:
    """Group accounts connected by billing relationships, directly or through payer changes."""
    return organization.find_billing_families(Inputs.of(spark, data).silver())


def top_resources(spark: SparkSession, data: InputSource, k: int = 10) -> DataFrame:
    """Return the top ``k`` resources by cost per OU and month."""
    return resources.get_top_resources(Inputs.of(spark, data).usage_lines, k)


def resource_lifetimes(
    spark: SparkSession, data: InputSource, idle_days: int = 7
) -> DataFrame:
    """Return the first day, last day and total cost of each resource's active periods."""
    return resources.compute_active_periods(
        Inputs.of(spark, data).usage_lines, idle_days
    )


def approx_active_resources(spark: SparkSession, data: InputSource) -> DataFrame:
    """Estimate daily and rolling 30-day distinct counts of billed resources per OU."""
    return resources.estimate_active_resources(Inputs.of(spark, data).usage_lines)


def price_volume_variance(spark: SparkSession, data: InputSource) -> DataFrame:
    """Decompose month-over-month cost changes into volume and price factors."""
    return resources.compute_price_volume_factors(Inputs.of(spark, data).usage_lines)


def unit_price_outliers(
    spark: SparkSession, data: InputSource, least_markup: float = 0.25
) -> DataFrame:
    """Find accounts paying well above the cross-region peer unit price for the same product."""
    return resources.find_unit_price_outliers(
        Inputs.of(spark, data).usage_lines, least_markup
    )


def monthly_by_cost_center(
    spark: SparkSession, data: InputSource, namespace: str | None = None
) -> DataFrame:
    """Publish monthly cost by the CostCenter tag."""
    report = chargeback.aggregate_by_cost_center(Inputs.of(spark, data).usage_lines)
    return Warehouse.open(spark, namespace).replace(
        tables.MONTHLY_BY_COST_CENTER, report
    )


def tag_coverage(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the share of each OU's monthly spend covered by each tag key."""
    return chargeback.compute_tag_coverage(Inputs.of(spark, data).usage_lines)


def untagged_cost_allocation(spark: SparkSession, data: InputSource) -> DataFrame:
    """Charge back all spend, allocating untagged cost across each account's cost centers."""
    return chargeback.allocate_untagged_costs(Inputs.of(spark, data).usage_lines)


def cost_center_backfill(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return monthly cost by cost center after backfilling each resource's untagged days."""
    return chargeback.backfill_cost_centers(Inputs.of(spark, data).usage_lines)


def commitment_utilization(
    spark: SparkSession,
    data: InputSource,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return the monthly used and unused amounts of each reservation and savings plan."""
    inputs = Inputs.of(spark, data)
    window = defaults.resolve_recent_months_window(start, end, 2)
    return commitments.utilization(inputs.commitments, inputs.usage_lines, window)


def amortized_cost(
    spark: SparkSession,
    data: InputSource,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return each account's effective monthly cost, with commitments amortized by usage."""
    inputs = Inputs.of(spark, data)
    window = defaults.resolve_recent_months_window(start, end, 2)
    return commitments.amortize_commitments(
        inputs.commitments, inputs.usage_lines, window
    )


def commitment_coverage(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the share of each service's monthly spend covered by commitments."""
    inputs = Inputs.of(spark, data)
    return commitments.coverage(inputs.commitments, inputs.usage_lines)


def commitment_recommendation(
    spark: SparkSession,
    data: InputSource,
    end: date | None = None,
    days: int = 30,
    discount: float = 0.28,
) -> DataFrame:
    """Find the daily commitment that would have maximized savings per account and service."""
    window = DateWindow.days_before(end or defaults.days_ago(2), days)
    return commitments.recommend_commitments(
        Inputs.of(spark, data).usage_lines, window, discount
    )
