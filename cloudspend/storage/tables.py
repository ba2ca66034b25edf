"""Schema, medallion layer and partitioning of every table that the jobs write."""

from dataclasses import dataclass, replace

from cloudspend import schemas
from cloudspend.functions.money import MONEY_TYPE
from cloudspend.schemas import (
    COST_KEY,
    ACCOUNT_KEY,
    FETCH_KEY,
    MONTH_KEY,
    Schema,
    select_fields,
)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. ``quality`` is the medallion layer: bronze, silver or gold."""

    name: str
    comment: str
    quality: str
    schema: Schema
    partition_by: tuple[str, ...] = ()
    # Sort order within each file of a partition, which lets readers skip row groups.
    sort_by: tuple[str, ...] = ()
    # Whether to rebalance by partition columns before writing. Disable if the job already does so.
    rebalance: bool = True


# Core bronze, silver and gold tables.

BRONZE = Table(
    "bronze",
    "Cost records as they were pulled, repeats and faults included",
    "bronze",
    schemas.BRONZE,
    partition_by=ACCOUNT_KEY,
    sort_by=(*ACCOUNT_KEY, "time_period_start"),
)
SILVER = Table(
    "silver",
    "The newest record of each daily cost, typed and past the quality gates",
    "silver",
    schemas.SILVER,
    partition_by=ACCOUNT_KEY,
    sort_by=(*ACCOUNT_KEY, "time_period_start"),
)
QUARANTINE = Table(
    "silver_quarantine",
    "The newest record of each daily cost that fails a quality gate",
    "silver",
    schemas.SILVER | {"failed_rules": "string"},
    partition_by=("ou",),
)
DAILY_BY_SERVICE = Table(
    "daily_by_service",
    "Cost per day, OU, account, linked account and service",
    "gold",
    select_fields(
        schemas.SILVER,
        *ACCOUNT_KEY,
        "linked_account",
        "time_period_start",
        "service",
        *MONTH_KEY
    )
    | {"total_cost_usd": "double", "usage_type_count": "bigint"},
)
MONTHLY_BY_OU = Table(
    "monthly_by_ou",
    "Cost per month and OU",
    "gold",
    select_fields(schemas.SILVER, "ou", *MONTH_KEY)
    | {
        "total_cost_usd": "double",
        "account_count": "bigint",
        "service_count": "bigint",
    },
)
TOP_SERVICES = Table(
    "top_services",
    "Cost per service over all OUs and all loaded days",
    "gold",
    {"service": "string", "total_cost_usd": "double"},
)
REPORTS = (DAILY_BY_SERVICE, MONTHLY_BY_OU, TOP_SERVICES)

# Partitioning options for the silver and quarantine tables. A merge rewrites every partition with
# a change: an account's full history when partitioned by account, or only the open months when
# partitioned by month. "account-month" suits a few large accounts. "pooled" suits very many small
# ones, because it also avoids a bronze partition per account.
LAYOUTS = {
    "account": {},
    "month": {SILVER.name: MONTH_KEY, QUARANTINE.name: MONTH_KEY},
    "account-month": {
        SILVER.name: (*ACCOUNT_KEY, *MONTH_KEY),
        QUARANTINE.name: ("ou", *MONTH_KEY),
    },
    "pooled": {
        BRONZE.name: ("ou",),
        SILVER.name: MONTH_KEY,
        QUARANTINE.name: MONTH_KEY,
    },
}

SETTINGS = Table(
    "settings",
    "The quality gates in force and the day before which detail has expired, as one JSON object",
    "silver",
    {"settings": "string"},
)

# Archives of data removed from the active tables.

ARCHIVE = Table(
    "bronze_archive",
    "Raw records of expired days",
    "bronze",
    schemas.BRONZE | {"source_file": "string"},
    # Files written by the same task share a name, so this does not create a partition per account.
    partition_by=("source_file",),
    sort_by=BRONZE.sort_by,
)
HANDOVER = replace(
    ARCHIVE, name="bronze_handover", comment="Raw records of accounts that left"
)
SUPERSEDED = replace(
    ARCHIVE, name="bronze_superseded", comment="Raw records replaced by a reload"
)
EXPIRED_COSTS = Table(
    "expired_costs",
    "The clean costs of expired days, per month, account and service",
    "silver",
    select_fields(schemas.SILVER, *ACCOUNT_KEY, "service", *MONTH_KEY, "amount"),
    partition_by=MONTH_KEY,
)

# Ingestion metadata and monitoring tables.

REGISTRY = Table(
    "account_registry",
    "The accounts to query, by OU",
    "silver",
    {"ou": "string", "account_id": "string", "role_arn": "string"},
)
REGISTRY_FAULTS = Table(
    "registry_faults",
    "Deployments whose current registry document is malformed",
    "bronze",
    schemas.REGISTRY_VERSIONS,
)
INGEST_STATUS = Table(
    "ingest_status",
    "How the latest fetch of each registered account went",
    "bronze",
    {
        "ou": "string",
        "account_id": "string",
        "fetched_at": "timestamp",
        "good_pages": "bigint",
        "bad_pages": "bigint",
        "record_count": "bigint",
        "status": "string",
        "first_error": "string",
    },
)
PAGE_ERRORS = Table(
    "page_errors",
    "Failed requests and damaged responses, with their bodies",
    "bronze",
    select_fields(schemas.COST_PAGES, *FETCH_KEY, "page_no")
    | {
        "reason": "string",
        "occurrences": "bigint",
        "error": "string",
        "body": "string",
    },
)
LOAD_LOG = Table(
    "load_log",
    "The steps that each append to the raw table has finished",
    "bronze",
    {"load_id": "string", "step": "string", "logged_at": "timestamp"},
)
LOAD_BASELINES = Table(
    "load_baselines",
    "Raw rows of the fetches of a load that were stored before the load began",
    "bronze",
    schemas.BRONZE | {"load_id": "string"},
    partition_by=("load_id",),
)

# Other derived tables.

COMPACTED_BRONZE = replace(
    BRONZE,
    name="bronze_compacted",
    comment="Cost records with retries and unchanged re-pulls folded together",
    schema=schemas.BRONZE | {"first_ingested_at": "timestamp", "copies": "bigint"},
    rebalance=False,
)
COST_HISTORY = Table(
    "cost_history",
    "Every version of each daily cost, with the time in which it was valid",
    "silver",
    select_fields(schemas.SILVER, *COST_KEY)
    | {
        "version_no": "int",
        "amount": "double",
        "estimated": "string",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
    },
)
MONTHLY_BY_COST_CENTER = Table(
    "monthly_by_cost_center",
    "Cost per month and cost center tag",
    "gold",
    {"cost_center": "string"}
    | select_fields(
        MONTHLY_BY_OU.schema,
        *MONTH_KEY,
        "total_cost_usd",
        "account_count",
        "service_count"
    ),
)
CONVERTED_MONTHLY_COST = Table(
    "converted_monthly_cost",
    "Cost per month and OU, converted to dollars at the rate of each cost day",
    "gold",
    select_fields(MONTHLY_BY_OU.schema, "ou", *MONTH_KEY, "total_cost_usd")
    | {
        "unconverted_rows": "bigint",
        "unconverted_amount": "double",
        "reported_cost": "double",
    }
    | select_fields(MONTHLY_BY_OU.schema, "account_count", "service_count"),
)
CLOSE_LEDGER = Table(
    "close_ledger",
    "What each close of a month has booked",
    "gold",
    {"close_date": "date"}
    | select_fields(schemas.SILVER, *ACCOUNT_KEY, "service", *MONTH_KEY)
    | {"entry_type": "string", "posted_amount": MONEY_TYPE, "balance": MONEY_TYPE},
    partition_by=("close_date",),
)

# Tables updated incrementally by streaming jobs. New data covers recent dates, so they are
# partitioned by time and a micro-batch leaves historical partitions untouched.

STREAMED_BRONZE = replace(
    BRONZE, name="bronze_streamed", comment="Cost records, appended as their pages land"
)
LIVE_DAILY_BY_SERVICE = replace(
    DAILY_BY_SERVICE,
    name="live_daily_by_service",
    partition_by=MONTH_KEY,
    sort_by=("time_period_start", *ACCOUNT_KEY),
)
LIVE_MONTHLY_BY_OU = replace(
    MONTHLY_BY_OU, name="live_monthly_by_ou", partition_by=MONTH_KEY
)
LATEST_AMOUNTS = Table(
    "latest_amounts",
    "The newest amount of each daily cost, valid or not, behind the live monthly report",
    "silver",
    select_fields(schemas.SILVER, *COST_KEY, "amount", "ingested_at", *MONTH_KEY),
    partition_by=(*MONTH_KEY, "time_period_start"),
)
LATEST_DAILY_SUMS = replace(
    LATEST_AMOUNTS,
    name="latest_daily_sums",
    comment="The valid newest amounts, summed per day, OU, account and service",
    schema=select_fields(
        schemas.SILVER,
        *ACCOUNT_KEY,
        "time_period_start",
        "service",
        "amount",
        *MONTH_KEY
    ),
)
DAILY_USAGE_COST = Table(
    "daily_usage_cost",
    "Charges per day, account and service, and how many of them came late",
    "gold",
    {
        "ou": "string",
        "account_id": "string",
        "cost_date": "date",
        "service": "string",
        "total_cost_usd": "double",
        "line_count": "bigint",
        "late_cost": "double",
        "late_lines": "bigint",
    },
    partition_by=("cost_date",),
)
DAILY_USAGE_LEDGER = Table(
    "daily_usage_ledger",
    "Each charge behind the daily usage cost, once",
    "silver",
    select_fields(schemas.USAGE_LINES, "line_id", *ACCOUNT_KEY, "service", "amount")
    | {"late": "boolean", "cost_date": "date"},
    partition_by=("cost_date",),
)
OVERRUN_ALERTS = Table(
    "overrun_alerts",
    "When the charges of an account passed its whole cost of the month before",
    "gold",
    select_fields(schemas.SILVER, "linked_account", *MONTH_KEY)
    | {"previous_cost": "double", "alert_at": "timestamp", "cost_at_alert": "double"},
    partition_by=MONTH_KEY,
)
OVERRUN_LEDGER = Table(
    "overrun_ledger",
    "Each charge behind the overrun alerts, once",
    "silver",
    select_fields(
        schemas.USAGE_LINES, "line_id", "linked_account", "amount", "delivered_at"
    )
    | select_fields(schemas.SILVER, *MONTH_KEY)
    | {"delivery_date": "date"},
    partition_by=("delivery_date",),
)
OVERRUN_DAILY_SUMS = Table(
    "overrun_daily_sums",
    "The charges of each account and month, summed per day of their delivery",
    "silver",
    select_fields(OVERRUN_LEDGER.schema, "linked_account", *MONTH_KEY, "delivery_date")
    | {"amount": MONEY_TYPE},
    partition_by=MONTH_KEY,
)
ACCOUNT_HEALTH = Table(
    "account_health",
    "Fetches, failures and the current failure streak of each account",
    "gold",
    {
        "account_id": "string",
        "fetch_count": "bigint",
        "failed_fetches": "bigint",
        "last_fetch_at": "timestamp",
        "last_success_at": "timestamp",
        "failure_streak": "bigint",
    },
)
DAILY_HEALTH = Table(
    "daily_account_health",
    "The health of each account as the fetches of one day alone show it",
    "silver",
    ACCOUNT_HEALTH.schema | {"fetch_date": "date"},
    partition_by=("fetch_date",),
)
FETCH_LEDGER = Table(
    "fetch_ledger",
    "For each batch and fetch, whether the batch held a bad page of the fetch",
    "silver",
    select_fields(schemas.COST_PAGES, *FETCH_KEY)
    | {"failed": "boolean", "fetch_date": "date"},
    partition_by=("fetch_date",),
)
DELIVERY_FRESHNESS = Table(
    "delivery_freshness",
    "The usage lines that each account delivered per day, and how old they were",
    "gold",
    {
        "ou": "string",
        "account_id": "string",
        "delivery_date": "date",
        "delivered_rows": "bigint",
        "oldest_usage_ts": "timestamp",
        "newest_usage_ts": "timestamp",
        "longest_delay_hours": "double",
    },
    partition_by=("delivery_date",),
)
BATCH_DELIVERIES = Table(
    "batch_deliveries",
    "What each batch of the stream adds to the delivery freshness",
    "silver",
    DELIVERY_FRESHNESS.schema | {"batch_no": "bigint"},
    partition_by=("delivery_date", "batch_no"),
)
