"""Queries that replay an input table through a streaming job and return the job's output table.

Each replay starts from empty tables in a new namespace in the shared directory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cloudspend.sources.inputs import InputSource, Inputs
from cloudspend.storage import tables
from cloudspend.storage.warehouse import Warehouse
from cloudspend.streaming import charges, freshness, health, layers
from cloudspend.streaming.feeds import replay


def bronze_incremental(spark: SparkSession, data: InputSource) -> DataFrame:
    """Append incoming pages to the bronze table, exactly once across restarts."""
    inputs = Inputs.of(spark, data)
    warehouse = Warehouse.open(spark)
    job = partial(layers.start_bronze, warehouse, registry=inputs.registry())
    replay(inputs.cost_pages, "fetched_at", job)
    return warehouse.read(tables.STREAMED_BRONZE)


def stream_silver_upsert(spark: SparkSession, data: InputSource) -> DataFrame:
    """Upsert incoming bronze records into the silver table and update its quarantine table."""
    inputs = Inputs.of(spark, data)
    warehouse = Warehouse.open(spark, layout="month")
    replay(inputs.cost_records, "ingested_at", partial(layers.start_silver, warehouse))
    return warehouse.read(tables.SILVER)


def stream_monthly_by_ou(spark: SparkSession, data: InputSource) -> DataFrame:
    """Update the monthly report incrementally, retracting amounts superseded by corrections."""
    inputs = Inputs.of(spark, data)
    warehouse = Warehouse.open(spark)
    replay(
        inputs.cost_records,
        "ingested_at",
        partial(layers.start_monthly_report, warehouse),
    )
    return warehouse.read(tables.LIVE_MONTHLY_BY_OU)


def stream_daily_usage_cost(spark: SparkSession, data: InputSource) -> DataFrame:
    """Aggregate charges into daily cost per account and service, reporting late arrivals."""
    inputs = Inputs.of(spark, data)
    warehouse = Warehouse.open(spark)
    replay(
        inputs.usage_lines,
        "delivered_at",
        partial(charges.start_daily_usage, warehouse),
    )
    return warehouse.read(tables.DAILY_USAGE_COST)


def stream_overrun_alerts(spark: SparkSession, data: InputSource) -> DataFrame:
    """Alert once per month when an account's charges exceed its previous month's total cost."""
    inputs = Inputs.of(spark, data)
    warehouse = Warehouse.open(spark)
    limits = charges.compute_previous_month_costs(inputs.silver())
    job = partial(charges.start_overrun_alerts, warehouse, limits=limits)
    replay(inputs.usage_lines, "delivered_at", job)
    return warehouse.read(tables.OVERRUN_ALERTS)


def stream_account_health(spark: SparkSession, data: InputSource) -> DataFrame:
    """Track the number of consecutive failed fetches per account."""
    inputs = Inputs.of(spark, data)
    warehouse = Warehouse.open(spark)
    replay(
        inputs.cost_pages, "fetched_at", partial(health.start_account_health, warehouse)
    )
    return warehouse.read(tables.ACCOUNT_HEALTH)


def stream_delivery_freshness(spark: SparkSession, data: InputSource) -> DataFrame:
    """Monitor the daily delivery volume and lag of each account's export."""
    inputs = Inputs.of(spark, data)
    warehouse = Warehouse.open(spark)
    replay(
        inputs.usage_lines,
        "delivered_at",
        partial(freshness.start_freshness, warehouse),
    )
    return warehouse.read(tables.DELIVERY_FRESHNESS)
