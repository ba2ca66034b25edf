"""Month-end close for finance, recorded in a ledger whose posted entries are immutable."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloudspend.functions.dates import utc_midnight
from cloudspend.functions.money import to_decimal, exact_sum
from cloudspend.operators.cleaning import (
    TIE_BREAKERS,
    build_clean_records,
    filter_by_period_start,
)
from cloudspend.operators.gates import QualityRules
from cloudspend.periods import DateWindow, month_start
from cloudspend.schemas import ACCOUNT_KEY, MONTH_KEY
from cloudspend.storage import tables
from cloudspend.storage.scratch import staging
from cloudspend.storage.settings import load_active_gates
from cloudspend.storage.warehouse import Warehouse

POSTING_KEY = (*ACCOUNT_KEY, "service", *MONTH_KEY)
# Each close date in a pass over the history widens the shuffled rows, so long series are batched.
CLOSES_PER_PASS = 6


def close_month(warehouse: Warehouse, bronze_df: DataFrame, *close_dates: date) -> None:
    """Post the costs of all months before each close date's month, as of 00:00 UTC on that date.

    Each posting is the delta from what earlier closes booked: a ``close`` for the month that just
    ended, an ``adjustment`` for older months. Dates on or before the ledger's latest close are
    skipped. Multiple dates are closed oldest first, deduplicating ``bronze_df`` once per batch.
    """
    ledger_df = warehouse.read(tables.CLOSE_LEDGER)
    gates = load_active_gates(warehouse)
    pending_dates = sorted(
        {
            day
            for day in close_dates
            if ledger_df.filter(F.col("close_date") >= day).isEmpty()
        }
    )
    for offset in range(0, len(pending_dates), CLOSES_PER_PASS):
        batch_dates = pending_dates[offset : offset + CLOSES_PER_PASS]
        with staging(warehouse.spark) as stage:
            costs_df = stage(_aggregate_costs_by_close(bronze_df, gates, batch_dates))
            for close_date in batch_dates:
                _post_ledger_entries(warehouse, costs_df, close_date)


def _aggregate_costs_by_close(
    bronze_df: DataFrame, gates: QualityRules, close_dates: Sequence[date]
) -> DataFrame:
    """Sum silver costs by posting key and the range of close dates they apply to, ``[since, until)``."""
    cutoffs = [utc_midnight(F.lit(day)) for day in close_dates]
    cost_date = F.col("time_period_start")

    def first_eligible_close(timestamp_column: str) -> Column:
        eligible_closes = (
            F.when(
                (F.col(timestamp_column) < cutoff) & (cost_date < month_start(day)), day
            )
            for day, cutoff in zip(close_dates, cutoffs)
        )
        return F.coalesce(*eligible_closes, F.lit(date.max))

    ingested_df = bronze_df.filter(F.col("ingested_at") < cutoffs[-1])
    prior_months_df = filter_by_period_start(
        ingested_df, DateWindow(date.min, month_start(close_dates[-1]))
    )
    rules_sql = " ".join(gates.values()).lower()
    unused_columns = [column for column in TIE_BREAKERS if column not in rules_sql]
    return (
        build_clean_records(prior_months_df, gates, cutoffs, without=unused_columns)
        .dropna(subset=["amount", *MONTH_KEY])
        .withColumn("since", first_eligible_close("ingested_at"))
        .withColumn("until", first_eligible_close("superseded_at"))
        .filter(F.col("since") < F.col("until"))
        .groupBy(*POSTING_KEY, "since", "until")
        .agg(exact_sum("amount").alias("cost"))
    )


def _post_ledger_entries(
    warehouse: Warehouse, costs_df: DataFrame, close_date: date
) -> None:
    """Write the delta between the costs effective at ``close_date`` and the amounts already posted."""
    ledger_df = warehouse.read(tables.CLOSE_LEDGER)
    zero = to_decimal(F.lit(0))
    effective_df = costs_df.filter(
        (F.col("since") <= close_date) & (F.col("until") > close_date)
    )
    incurred_df = effective_df.select(*POSTING_KEY, "cost", zero.alias("booked"))
    combined_df = incurred_df.union(
        ledger_df.select(*POSTING_KEY, zero, "posted_amount")
    )
    balances_df = combined_df.groupBy(*POSTING_KEY).agg(
        to_decimal(exact_sum("cost") - exact_sum("booked")).alias("posted_amount"),
        exact_sum("cost").alias("balance"),
    )
    is_previous_month = F.make_date("year", "month", F.lit(1)) == month_start(
        close_date, -1
    )
    postings_df = balances_df.filter(F.col("posted_amount") != 0).withColumns(
        {
            "close_date": F.lit(close_date),
            "entry_type": F.when(is_previous_month, "close").otherwise("adjustment"),
        }
    )
    warehouse.replace_partitions(tables.CLOSE_LEDGER, postings_df)
