"""Queries over the account registry and saved response pages in a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudspend import defaults
from cloudspend.periods import DateWindow
from cloudspend.plans.ingest import store_registry, store_status
from cloudspend.schemas import DIMENSIONS
from cloudspend.session import run_concurrently
from cloudspend.sources import fetches, pages, profiling, registry
from cloudspend.sources.inputs import InputSource, Inputs
from cloudspend.storage import tables
from cloudspend.storage.warehouse import Warehouse

GROUP_SOURCE_COLUMNS = (*fetches.PAGE, "time_period_start")


def account_registry(
    spark: SparkSession, data: InputSource, namespace: str | None = None
) -> DataFrame:
    """Store the current accounts by OU, and report deployments with a malformed document."""
    versions_df = Inputs.of(spark, data).registry_versions
    return store_registry(Warehouse.open(spark, namespace), versions_df)


def registry_history(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the OU membership history, showing when each account joined, left or moved."""
    return registry.build_membership_intervals(Inputs.of(spark, data).registry_versions)


def cost_page_scan(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return each fetch's pagination progress and whether it is complete."""
    return fetches.fetch_outcomes(Inputs.of(spark, data).cost_pages)


def ingest_status(
    spark: SparkSession, data: InputSource, namespace: str | None = None
) -> DataFrame:
    """Store the status of the latest fetch for each registered account."""
    inputs = Inputs.of(spark, data)
    accounts_df = registry.get_registered_accounts(inputs.registry_versions)
    return store_status(
        Warehouse.open(spark, namespace), inputs.cost_pages, accounts_df
    )


def page_quarantine(
    spark: SparkSession, data: InputSource, namespace: str | None = None
) -> DataFrame:
    """Quarantine failed requests and malformed responses with their bodies; return the errors."""
    errors_df = fetches.page_faults(Inputs.of(spark, data).cost_pages)
    return (
        Warehouse.open(spark, namespace)
        .replace(tables.PAGE_ERRORS, errors_df)
        .drop("body")
    )


def response_schema_drift(spark: SparkSession, data: InputSource) -> DataFrame:
    """Profile response fields per day to detect added or removed fields."""
    return profiling.profile_json_fields(Inputs.of(spark, data).cost_pages)


def bronze_records(
    spark: SparkSession, data: InputSource, namespace: str | None = None
) -> DataFrame:
    """Overwrite the bronze table with records parsed from the pages of all registered accounts."""
    inputs = Inputs.of(spark, data)
    warehouse = Warehouse.open(spark, namespace)
    accounts_df = store_registry(warehouse, inputs.registry_versions)
    run_concurrently(
        spark,
        lambda: store_status(warehouse, inputs.cost_pages, accounts_df),
        lambda: warehouse.replace(
            tables.BRONZE, pages.pages_to_cost_records(inputs.cost_pages, accounts_df)
        ),
    )
    return warehouse.read(tables.BRONZE)


def flatten_responses(spark: SparkSession, data: InputSource) -> DataFrame:
    """Flatten valid pages into one row per period and group, with the group as JSON to inspect."""
    group_json = F.to_json("group", {"ignoreNullFields": "false"}).alias("group_json")
    return _load_response_groups(spark, data).select(
        *GROUP_SOURCE_COLUMNS, "time_period_end", group_json
    )


def decode_dimensions(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return each group's four dimensions and its original key count."""
    key_count = F.array_size("group.Keys").alias("key_count")
    dimensions_df = pages.with_dimensions(_load_response_groups(spark, data))
    return dimensions_df.select(*GROUP_SOURCE_COLUMNS, key_count, *DIMENSIONS)


def extract_metric(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return each group's parsed amount, unit and raw amount string."""
    amount_text = F.col(f"group.Metrics.{pages.METRIC}.Amount").alias("amount_text")
    metrics_df = pages.with_metric(_load_response_groups(spark, data))
    return metrics_df.select(*GROUP_SOURCE_COLUMNS, amount_text, "amount", "unit")


def stamp_provenance(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return each group's ``estimated`` flag and ingestion timestamp."""
    provenance_df = pages.with_provenance(_load_response_groups(spark, data))
    return provenance_df.select(
        "account_id", "page_no", "time_period_start", "estimated", "ingested_at"
    )


def attribute_ou(spark: SparkSession, data: InputSource) -> DataFrame:
    """Attribute each saved page to every OU that lists its account."""
    inputs = Inputs.of(spark, data)
    attributed_df = pages.with_registered_ou(inputs.cost_pages, inputs.registry())
    return attributed_df.select("ou", *fetches.PAGE, "error")


def date_window(
    spark: SparkSession, data: InputSource, today: date | None = None
) -> DataFrame:
    """Filter raw records to the default month-to-date window."""
    history_df = Inputs.of(spark, data).cost_records
    return pages.filter_to_window(
        history_df, DateWindow.month_to_date(today or defaults.today())
    )


def union_account_feeds(spark: SparkSession, data: InputSource) -> DataFrame:
    """Union the raw history with records from the saved pages, without deduplicating."""
    inputs = Inputs.of(spark, data)
    return pages.union_feeds(inputs.cost_records, inputs.new_records())


def _load_response_groups(spark: SparkSession, data: InputSource) -> DataFrame:
    return pages.explode_response_groups(Inputs.of(spark, data).cost_pages)
