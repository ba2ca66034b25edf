"""Audit queries over the cost data in a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cloudspend import defaults
from cloudspend.audits import coverage, overlap, reconciliation, settlement, spelling
from cloudspend.periods import DateWindow, month_start
from cloudspend.sources.inputs import InputSource, Inputs


def layer_reconciliation(spark: SparkSession, data: InputSource) -> DataFrame:
    """Break down bronze row counts and amounts into superseded, rejected and published."""
    return reconciliation.reconcile_layers(Inputs.of(spark, data).cost_records)


def survivor_sensitivity(spark: SparkSession, data: InputSource) -> DataFrame:
    """Measure how much each monthly total depends on which record deduplication keeps."""
    return reconciliation.compute_dedup_sensitivity(Inputs.of(spark, data).cost_records)


def net_cost_by_unit(spark: SparkSession, data: InputSource) -> DataFrame:
    """Report monthly gross cost, credits, net cost and unsettled estimates by currency."""
    return reconciliation.compute_net_costs(Inputs.of(spark, data).history())


def usage_reconciliation(
    spark: SparkSession, data: InputSource, month: date | None = None
) -> DataFrame:
    """Reconcile a month's pulled daily costs with the underlying line items."""
    inputs = Inputs.of(spark, data)
    window = DateWindow.month_of(month or defaults.months_ago(1))
    return reconciliation.reconcile_with_line_items(
        inputs.silver(window), inputs.usage_lines, window
    )


def double_count_audit(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find costs that are double-counted because multiple registry entries report them."""
    return overlap.find_double_counted_costs(Inputs.of(spark, data).silver())


def consolidated_monthly_cost(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute each linked account's monthly bill from deduplicated charges."""
    return overlap.build_consolidated_bills(Inputs.of(spark, data).silver())


def estimate_drift(spark: SparkSession, data: InputSource) -> DataFrame:
    """Measure the drift between first estimates and final amounts, per service and month."""
    return settlement.compute_drift_by_service(Inputs.of(spark, data).history())


def arrival_delay(spark: SparkSession, data: InputSource) -> DataFrame:
    """Measure how many days costs take to arrive and settle, to help size the lookback window."""
    return settlement.compute_delay_distribution(Inputs.of(spark, data).cost_records)


def missing_day_gaps(
    spark: SparkSession, data: InputSource, end: date | None = None
) -> DataFrame:
    """List each registered account's date ranges without costs, as windows to re-pull."""
    inputs = Inputs.of(spark, data)
    return coverage.find_date_gaps(
        inputs.silver(), inputs.registry(), end or defaults.days_ago(4)
    )


def requested_days(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count each account's requested days that had costs, had no costs, or went unanswered."""
    inputs = Inputs.of(spark, data)
    return coverage.summarize_request_outcomes(inputs.fetch_windows, inputs.cost_pages)


def repull_plan(
    spark: SparkSession,
    data: InputSource,
    start: date | None = None,
    end: date | None = None,
    bridge_days: int = 3,
) -> DataFrame:
    """Plan the requests needed to backfill missing days and settle estimates in closed months."""
    inputs = Inputs.of(spark, data)
    window = defaults.resolve_recent_months_window(
        start, end or defaults.days_ago(4), 11
    )
    silver = inputs.full_silver()
    registry = inputs.registry()
    return coverage.build_repull_requests(
        silver, registry, window, month_start(window.end), bridge_days
    )


def registry_coverage(
    spark: SparkSession, data: InputSource, fresh_since: date | None = None
) -> DataFrame:
    """Flag accounts that are unregistered, registered under the wrong OU, or have stale costs."""
    inputs = Inputs.of(spark, data)
    fresh_since = fresh_since or defaults.days_ago(5)
    return coverage.audit_registry_coverage(
        inputs.org_accounts, inputs.registry(), inputs.cost_records, fresh_since
    )


def spelling_variants(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find services, regions and usage types that the reports split across multiple spellings."""
    return spelling.find_spelling_variants(Inputs.of(spark, data).silver())
