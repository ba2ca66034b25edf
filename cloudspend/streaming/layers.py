"""Streaming jobs that maintain the bronze table, the silver table and the monthly report."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cloudspend.operators.cleaning import (
    AMOUNT_DEDUP_ORDER,
    filter_valid_keys,
    get_max_per_key,
    with_year_and_month,
)
from cloudspend.operators.gates import accepted
from cloudspend.operators.reports import monthly_costs
from cloudspend.plans.updates import merge_into_silver
from cloudspend.schemas import BRONZE, COST_KEY, COST_PAGES, ACCOUNT_KEY, MONTH_KEY
from cloudspend.session import tune_shuffle_partitions
from cloudspend.sources.pages import pages_to_cost_records
from cloudspend.storage import tables
from cloudspend.storage.partitions import build_pruning_filter
from cloudspend.storage.scratch import staging
from cloudspend.storage.settings import load_active_gates
from cloudspend.storage.warehouse import Warehouse
from cloudspend.streaming.feeds import FileStreamSource


def start_bronze(
    warehouse: Warehouse, feed: FileStreamSource, registry: DataFrame
) -> StreamingQuery:
    """Append cost records from incoming pages to ``bronze_streamed``, exactly once.

    Readers see only the files committed to the file sink's metadata log. Files added by a batch
    job would be invisible, so the stream writes to a dedicated table.
    """
    table = tables.STREAMED_BRONZE
    records = pages_to_cost_records(feed.read(warehouse.spark, COST_PAGES), registry)
    writer = feed.writer(records.hint("rebalance", *table.partition_by)).format(
        "parquet"
    )
    return writer.partitionBy(*table.partition_by).toTable(warehouse.name(table))


def start_silver(warehouse: Warehouse, feed: FileStreamSource) -> StreamingQuery:
    """Merge incoming bronze records into the silver, quarantine and published report tables."""
    records = feed.read(warehouse.spark, BRONZE)
    return feed.for_each_batch(records, partial(merge_into_silver, warehouse))


def start_monthly_report(
    warehouse: Warehouse, feed: FileStreamSource
) -> StreamingQuery:
    """Maintain ``live_monthly_by_ou`` from incoming bronze records that have an account and a date.

    Quality rules can reference a record's cost key and amount; its other columns are dropped. Rule
    changes apply only to the days that appear in later batches.
    """
    records = with_year_and_month(filter_valid_keys(feed.read(warehouse.spark, BRONZE)))
    amounts = records.select(*tables.LATEST_AMOUNTS.schema)
    return feed.for_each_batch(amounts, partial(_update_monthly_report, warehouse))


def _update_monthly_report(warehouse: Warehouse, batch: DataFrame) -> None:
    """Upsert the latest amounts, then recompute the affected daily sums and monthly totals.

    A correction must retract an amount and possibly an account or a service, which running sums
    cannot do. Invalid amounts are also stored so that older records do not overwrite them.
    """
    latest_table = tables.LATEST_AMOUNTS
    with staging(warehouse.spark) as stage:
        affected_days = stage(batch.select(*latest_table.partition_by).distinct())
        tune_shuffle_partitions(
            warehouse.read(latest_table)
            .filter(build_pruning_filter(affected_days))
            .unionByName(batch)
        )
        combined_amounts = warehouse.read_matching(
            latest_table, affected_days
        ).unionByName(batch)
        latest_amounts = with_year_and_month(
            get_max_per_key(combined_amounts, COST_KEY, AMOUNT_DEDUP_ORDER)
        )
        warehouse.replace_partitions(latest_table, latest_amounts)

        valid_amounts = accepted(
            warehouse.read_matching(latest_table, affected_days),
            load_active_gates(warehouse),
        )
        daily_sums = valid_amounts.groupBy(
            *affected_days.columns, *ACCOUNT_KEY, "service"
        ).agg(F.sum("amount").alias("amount"))
        warehouse.replace_matching(
            tables.LATEST_DAILY_SUMS, affected_days, stage(daily_sums)
        )

        affected_months = affected_days.select(*MONTH_KEY).distinct()
        report = stage(
            monthly_costs(
                warehouse.read_matching(tables.LATEST_DAILY_SUMS, affected_months)
            )
        )
        warehouse.replace_matching(tables.LIVE_MONTHLY_BY_OU, affected_months, report)
