"""Queries that clean and report on the bronze history in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cloudspend import defaults
from cloudspend.operators import cleaning, gates, history, reports, usage
from cloudspend.periods import DateWindow, month_start
from cloudspend.sources.inputs import InputSource, Inputs
from cloudspend.storage import tables
from cloudspend.storage.warehouse import Warehouse


def typed_periods(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return bronze records with the period start and end parsed as dates."""
    return cleaning.with_typed_periods(Inputs.of(spark, data).cost_records)


def calendar_columns(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return typed bronze records with the year and month of the period start."""
    return cleaning.with_year_and_month(typed_periods(spark, data))


def dedup_cost_key(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the latest record per cost key, before validation."""
    return cleaning.survivors(Inputs.of(spark, data).history())


def gate_valid_amount(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return deduplicated records with a non-negative amount."""
    return _filter_by_gate(spark, data, "valid_amount")


def gate_valid_account(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return deduplicated records with a non-null account ID."""
    return _filter_by_gate(spark, data, "valid_account")


def gate_valid_period(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return deduplicated records with a valid period start date."""
    return _filter_by_gate(spark, data, "valid_period")


def silver_records(
    spark: SparkSession, data: InputSource, namespace: str | None = None
) -> DataFrame:
    """Write the typed, deduplicated and validated bronze history to the silver table."""
    silver_df = Inputs.of(spark, data).full_silver()
    return Warehouse.open(spark, namespace).replace(tables.SILVER, silver_df)


def silver_quarantine(
    spark: SparkSession, data: InputSource, namespace: str | None = None
) -> DataFrame:
    """Write rejected records to the quarantine table, along with the rules they fail."""
    rejected_df = gates.get_rejected_rows(
        dedup_cost_key(spark, data), Inputs.of(spark, data).gates()
    )
    return Warehouse.open(spark, namespace).replace(tables.QUARANTINE, rejected_df)


def gate_metrics(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count passing and failing records per OU and quality rule."""
    inputs = Inputs.of(spark, data)
    return gates.count_rule_results(inputs.survivors(), "ou", gates=inputs.gates())


def daily_by_service(
    spark: SparkSession, data: InputSource, namespace: str | None = None
) -> DataFrame:
    """Publish daily cost by OU, account, linked account and service."""
    report_df = reports.daily_service_costs(Inputs.of(spark, data).silver())
    stored_df = Warehouse.open(spark, namespace).replace(
        tables.DAILY_BY_SERVICE, report_df
    )
    return reports.sort_daily_report(stored_df)


def monthly_by_ou(
    spark: SparkSession, data: InputSource, namespace: str | None = None
) -> DataFrame:
    """Publish monthly cost by OU."""
    report_df = reports.monthly_costs(Inputs.of(spark, data).silver())
    stored_df = Warehouse.open(spark, namespace).replace(
        tables.MONTHLY_BY_OU, report_df
    )
    return reports.sort_monthly_report(stored_df)


def top_services(
    spark: SparkSession, data: InputSource, namespace: str | None = None
) -> DataFrame:
    """Publish total cost by service and return it in descending order of cost."""
    report_df = reports.service_costs(Inputs.of(spark, data).silver())
    stored_df = Warehouse.open(spark, namespace).replace(tables.TOP_SERVICES, report_df)
    return reports.sort_services_report(stored_df)


def top_services_last_month(
    spark: SparkSession, data: InputSource, today: date | None = None
) -> DataFrame:
    """Return all services in descending order of cost for the last full calendar month."""
    last_month = DateWindow.month_of(month_start(today or defaults.today(), -1))
    silver_df = Inputs.of(spark, data).silver(last_month)
    return reports.sort_services_report(reports.service_costs(silver_df))


def daily_cost_by_dimensions(spark: SparkSession, data: InputSource) -> DataFrame:
    """Aggregate usage lines to the daily grain of the cost service."""
    return usage.aggregate_daily_line_costs(Inputs.of(spark, data).usage_lines)


def bronze_compaction(
    spark: SparkSession, data: InputSource, namespace: str | None = None
) -> DataFrame:
    """Write the bronze history with retries and unchanged re-fetches deduplicated."""
    compacted_df = history.compact_by_account(Inputs.of(spark, data).history())
    return Warehouse.open(spark, namespace).replace(
        tables.COMPACTED_BRONZE, compacted_df
    )


def cost_history(
    spark: SparkSession, data: InputSource, namespace: str | None = None
) -> DataFrame:
    """Write every version of each daily cost as an audit trail of corrections."""
    versions_df = history.build_cost_history(Inputs.of(spark, data).cost_records)
    return Warehouse.open(spark, namespace).replace(tables.COST_HISTORY, versions_df)


def monthly_report_as_of(
    spark: SparkSession, data: InputSource, today: date | None = None, months: int = 5
) -> DataFrame:
    """Return the monthly report as of the first day of each of the last ``months`` months."""
    cutoffs = [
        month_start(today or defaults.today(), -offset) for offset in range(months)
    ]
    return history.compute_monthly_costs_as_of(
        Inputs.of(spark, data).cost_records, cutoffs
    )


def silver_change_feed(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the silver changes from the saved pages, for systems that booked the old amounts."""
    inputs = Inputs.of(spark, data)
    return history.compute_cost_changes(inputs.cost_records, inputs.new_records())


def _filter_by_gate(spark: SparkSession, data: InputSource, gate: str) -> DataFrame:
    return gates.accepted(
        dedup_cost_key(spark, data), {gate: gates.QUALITY_RULES[gate]}
    )
