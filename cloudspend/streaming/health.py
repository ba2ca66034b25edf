"""Per-account fetch health metrics, computed from a stream of API response pages."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cloudspend.functions.dates import utc_day
from cloudspend.operators.ranking import with_group_aggregates
from cloudspend.schemas import COST_PAGES, FETCH_KEY
from cloudspend.sources.pages import with_response
from cloudspend.storage import tables
from cloudspend.storage.scratch import staging
from cloudspend.storage.warehouse import Warehouse
from cloudspend.streaming.feeds import FileStreamSource


def start_account_health(
    warehouse: Warehouse, feed: FileStreamSource
) -> StreamingQuery:
    """Start the stream that maintains ``account_health``: total and consecutive fetch failures.

    A late-arriving bad page turns an earlier success into a failure, so running counters are not
    enough. A ledger stores one small row per fetch instead. Each batch re-aggregates its affected
    days from the ledger, and those daily summaries are rolled up per account.
    """
    page_statuses = with_response(feed.read(warehouse.spark, COST_PAGES)).select(
        *FETCH_KEY,
        F.col("response").isNull().alias("failed"),
        utc_day("fetched_at").alias("fetch_date"),
    )
    return feed.for_each_batch(page_statuses, partial(_update_health, warehouse))


def _update_health(warehouse: Warehouse, batch: DataFrame) -> None:
    with staging(warehouse.spark) as stage:
        fetches = stage(_aggregate_fetch_status(batch))
        warehouse.append(tables.FETCH_LEDGER, fetches)
        affected_days = fetches.select("fetch_date").distinct()
        fetch_health = _fetches_to_health(
            _aggregate_fetch_status(
                warehouse.read_matching(tables.FETCH_LEDGER, affected_days)
            )
        )
        daily_health = _merge_health_periods(fetch_health, ["account_id", "fetch_date"])
        warehouse.replace_partitions(tables.DAILY_HEALTH, daily_health)
    account_health = _merge_health_periods(
        warehouse.read(tables.DAILY_HEALTH), ["account_id"]
    )
    warehouse.replace(tables.ACCOUNT_HEALTH, account_health)


def _aggregate_fetch_status(statuses: DataFrame) -> DataFrame:
    """Mark a fetch as failed if any of its rows is marked failed. Duplicate rows have no effect."""
    return statuses.groupBy("fetch_date", *FETCH_KEY).agg(
        F.bool_or("failed").alias("failed")
    )


def _fetches_to_health(fetches: DataFrame) -> DataFrame:
    """Add the health metric columns for each individual fetch."""
    failure_count = F.col("failed").cast("bigint")
    return fetches.withColumns(
        {
            "fetch_count": F.lit(1),
            "failed_fetches": failure_count,
            "last_fetch_at": F.col("fetched_at"),
            "last_success_at": F.when(~F.col("failed"), F.col("fetched_at")),
            "failure_streak": failure_count,
        }
    )


def _merge_health_periods(periods: DataFrame, group_cols: list[str]) -> DataFrame:
    """Aggregate health metrics across periods.

    Failure streaks are summed from the period of the last success onward.
    """
    last_success = F.max("last_success_at")
    in_current_streak = F.col("success").isNull() | (
        F.col("last_fetch_at") >= F.col("success")
    )
    return (
        with_group_aggregates(periods, group_cols, last_success.alias("success"))
        .groupBy(*group_cols)
        .agg(
            F.sum("fetch_count").alias("fetch_count"),
            F.sum("failed_fetches").alias("failed_fetches"),
            F.max("last_fetch_at").alias("last_fetch_at"),
            last_success.alias("last_success_at"),
            F.sum(F.when(in_current_streak, F.col("failure_streak"))).alias(
                "failure_streak"
            ),
        )
    )
