"""Queries that run a batch job end to end on a data directory and return the stored results.

Each query writes to ``namespace``, or to a new namespace in shared storage if none is given.
"""

import uuid
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudspend import defaults
from cloudspend.functions.dates import parse_day, utc_midnight, year_and_month
from cloudspend.functions.money import exact_sum_as_double, coalesce_zero
from cloudspend.operators import reports
from cloudspend.operators.gates import QUALITY_RULES_WITH_CREDITS
from cloudspend.operators.usage import lines_to_cost_records
from cloudspend.periods import DateWindow, month_start
from cloudspend.plans import closing
from cloudspend.schemas import ACCOUNT_KEY, MONTH_KEY
from cloudspend.session import run_concurrently
from cloudspend.sources.inputs import InputSource, Inputs
from cloudspend.sources.registry import build_membership_intervals
from cloudspend.storage import tables
from cloudspend.storage.scratch import staging
from cloudspend.storage.warehouse import Warehouse


def partitioned_roundtrip(
    spark: SparkSession, data: InputSource, namespace: str | None = None
) -> DataFrame:
    """Load the raw history into the partitioned bronze table and summarize each partition."""
    history_df = Inputs.of(spark, data).cost_records
    stored_df = Warehouse.open(spark, namespace).replace(tables.BRONZE, history_df)
    return stored_df.groupBy(*ACCOUNT_KEY).agg(
        F.count("*").alias("row_count"),
        exact_sum_as_double("amount").alias("total_amount"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def month_close_ledger(
    spark: SparkSession,
    data: InputSource,
    today: date | None = None,
    close_day: int = 5,
    closes: int = 5,
    namespace: str | None = None,
) -> DataFrame:
    """Run the latest monthly closes in order and return their ledger postings and adjustments."""
    bronze_df = Inputs.of(spark, data).history()
    warehouse = Warehouse.open(spark, namespace)
    close_delay = timedelta(close_day - 1)
    anchor_date = (today or defaults.today()) - close_delay
    close_dates = [
        month_start(anchor_date, offset) + close_delay
        for offset in range(1 - closes, 1)
    ]
    closing.close_month(warehouse, bronze_df, *close_dates)
    amount_casts = {
        column: F.col(column).cast("double") for column in ("posted_amount", "balance")
    }
    return warehouse.read(tables.CLOSE_LEDGER).withColumns(amount_casts)


def _sum_or_zero(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).alias(column)


def _summarize_silver_by_month(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.read(tables.SILVER)
        .groupBy(*ACCOUNT_KEY, *MONTH_KEY)
        .agg(
            F.count("*").alias("row_count"),
            reports.total_cost(),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )
