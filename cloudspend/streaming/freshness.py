"""Data freshness metrics for each account's usage export, computed from streamed usage lines."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cloudspend.functions.dates import hours_between, utc_day
from cloudspend.schemas import ACCOUNT_KEY, USAGE_LINES
from cloudspend.storage import tables
from cloudspend.storage.scratch import staging
from cloudspend.storage.warehouse import Warehouse
from cloudspend.streaming.feeds import FileStreamSource


def start_freshness(warehouse: Warehouse, feed: FileStreamSource) -> StreamingQuery:
    """Start the stream that maintains ``delivery_freshness``: metrics per account and UTC day.

    A missing day, or one whose latest usage timestamp is stale, indicates a stalled export. The
    metrics describe the feed rather than spend, so duplicates, credits and invalid lines are all
    counted, however late they arrive.
    """
    line_metrics = feed.read(warehouse.spark, USAGE_LINES).select(
        *ACCOUNT_KEY,
        utc_day("delivered_at").alias("delivery_date"),
        F.lit(1).alias("delivered_rows"),
        F.col("usage_ts").alias("oldest_usage_ts"),
        F.col("usage_ts").alias("newest_usage_ts"),
        hours_between("usage_ts", "delivered_at").alias("longest_delay_hours"),
    )
    return (
        feed.writer(line_metrics)
        .foreachBatch(partial(_update_freshness, warehouse))
        .start()
    )


def _update_freshness(warehouse: Warehouse, batch: DataFrame, batch_no: int) -> None:
    """Store the batch's metrics, then re-aggregate the affected days.

    Metrics are partitioned by batch number, so a retried batch overwrites its earlier output.
    """
    with staging(warehouse.spark) as stage:
        batch_metrics = stage(_aggregate_daily_freshness(batch))
        metrics_with_batch_no = batch_metrics.withColumn("batch_no", F.lit(batch_no))
        warehouse.replace_partitions(tables.BATCH_DELIVERIES, metrics_with_batch_no)
        affected_days = batch_metrics.select("delivery_date").distinct()
        partial_metrics = warehouse.read_matching(
            tables.BATCH_DELIVERIES, affected_days
        )
        warehouse.replace_partitions(
            tables.DELIVERY_FRESHNESS, _aggregate_daily_freshness(partial_metrics)
        )


def _aggregate_daily_freshness(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy(*ACCOUNT_KEY, "delivery_date").agg(
        F.sum("delivered_rows").alias("delivered_rows"),
        F.min("oldest_usage_ts").alias("oldest_usage_ts"),
        F.max("newest_usage_ts").alias("newest_usage_ts"),
        F.max("longest_delay_hours").alias("longest_delay_hours"),
    )
