"""Streaming daily usage costs and overrun alerts, computed from individual charges.

Each job keeps a deduplicated ledger of the charges it has processed. Duplicate lines are identical
in all columns and share a partition, so a batch checks only its own partitions for duplicates.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cloudspend.audits.overlap import BILL_KEY, deduplicate_charges
from cloudspend.functions.columns import null_safe_join
from cloudspend.functions.dates import hours_between, utc_day, year_and_month
from cloudspend.functions.money import to_decimal, exact_sum, coalesce_zero
from cloudspend.operators.reports import total_cost
from cloudspend.operators.usage import filter_chargeable, usage_day, usage_month
from cloudspend.schemas import ACCOUNT_KEY, USAGE_LINES
from cloudspend.session import tune_shuffle_partitions
from cloudspend.storage import tables
from cloudspend.storage.scratch import Stage, materialize, staging
from cloudspend.storage.warehouse import Warehouse
from cloudspend.streaming.feeds import FileStreamSource

# An alert's timestamp is narrowed down within its day using time slots of 2**bits microseconds:
# first about a quarter of a second, then a single microsecond.
SLOT_BITS = (18, 0)

_BILL_DAY_KEY = (*BILL_KEY, "delivery_date")


def start_daily_usage(
    warehouse: Warehouse, feed: FileStreamSource, late_after_hours: int = 48
) -> StreamingQuery:
    """Start the stream that maintains ``daily_usage_cost``.

    Late-arriving charges are included in the totals and also reported separately.
    """
    warehouse.recover(tables.DAILY_USAGE_LEDGER)
    is_late = (hours_between("usage_ts", "delivered_at") > late_after_hours).alias(
        "late"
    )
    usage_lines = filter_chargeable(feed.read(warehouse.spark, USAGE_LINES))
    charges = usage_lines.select(
        "line_id", *ACCOUNT_KEY, "service", "amount", is_late, usage_day()
    )
    return feed.for_each_batch(charges, partial(_update_daily_usage, warehouse))


def start_overrun_alerts(
    warehouse: Warehouse, feed: FileStreamSource, limits: DataFrame
) -> StreamingQuery:
    """Start the stream that maintains ``overrun_alerts``: one row per account and month over limit.

    ``limits`` is the output of ``compute_previous_month_costs`` and is static while the job runs.
    """
    warehouse.recover(tables.OVERRUN_LEDGER)
    usage_lines = filter_chargeable(feed.read(warehouse.spark, USAGE_LINES)).dropna(
        subset="linked_account"
    )
    charges = usage_lines.select(
        "line_id", "linked_account", "amount", "delivered_at", *usage_month()
    )
    process_batch = partial(_update_alerts, warehouse, limits)
    return feed.for_each_batch(_with_delivery_date(charges), process_batch)


def compute_previous_month_costs(silver: DataFrame) -> DataFrame:
    """Materialize the previous month's deduplicated cost for each linked account and month."""
    next_month = year_and_month(F.add_months("time_period_start", 1))
    return materialize(
        deduplicate_charges(silver.filter(F.col("linked_account").isNotNull()))
        .groupBy("linked_account", *next_month)
        .agg(exact_sum("amount").alias("previous_cost"))
    )


def detect_overruns(charges: DataFrame, limits: DataFrame) -> DataFrame:
    """Compute in batch mode the alerts that the streaming job would produce for these charges."""
    dated_charges = _with_delivery_date(charges)
    overrun_days = _find_overrun_days(_aggregate_daily_charges(dated_charges), limits)
    return _find_overrun_deliveries(
        null_safe_join(dated_charges, overrun_days, _BILL_DAY_KEY, "left_semi"),
        overrun_days,
    )


def _with_delivery_date(charges: DataFrame) -> DataFrame:
    delivered_charges = charges.dropna(subset="delivered_at")
    return delivered_charges.withColumn("delivery_date", utc_day("delivered_at"))


def _aggregate_daily_charges(charges: DataFrame) -> DataFrame:
    return charges.groupBy(*_BILL_DAY_KEY).agg(exact_sum("amount").alias("amount"))


def _find_overrun_days(daily_sums: DataFrame, limits: DataFrame) -> DataFrame:
    """Return the ``delivery_date`` each bill first exceeds its limit and the total ``before`` it."""
    slots = daily_sums.withColumnsRenamed({"delivery_date": "slot", "amount": "step"})
    overrun_slots = _find_overrun_slots(
        null_safe_join(slots, limits, BILL_KEY).withColumn(
            "before", to_decimal(F.lit(0))
        )
    )
    return overrun_slots.withColumnRenamed("slot", "delivery_date")


def _find_overrun_deliveries(charges: DataFrame, overrun_days: DataFrame) -> DataFrame:
    """Find the delivery at which each bill exceeds ``previous_cost``, given that day's charges.

    Amounts are non-negative, so the running total crosses the limit only once. Each iteration
    aggregates by time slot and subdivides only the slot that crosses it. This avoids sorting all
    of an account's deliveries, even if they arrive in a single burst.
    """
    deliveries = charges.groupBy(
        *BILL_KEY, F.unix_micros("delivered_at").alias("micros")
    ).agg(exact_sum("amount").alias("amount"))
    overrun_slots = overrun_days
    in_overrun_slot = None
    for bits in SLOT_BITS:
        slot = F.shiftright("micros", bits)
        overrun_slots = _find_overrun_slots(
            null_safe_join(deliveries, overrun_slots, BILL_KEY, also=in_overrun_slot)
            .groupBy(*BILL_KEY, "previous_cost", "before", slot.alias("slot"))
            .agg(exact_sum("amount").alias("step"))
        )
        in_overrun_slot = slot == F.col("slot")
    return overrun_slots.select(
        *BILL_KEY,
        F.col("previous_cost").cast("double"),
        F.timestamp_micros("slot").alias("alert_at"),
        (F.col("before") + F.col("step")).cast("double").alias("cost_at_alert"),
    )


def _find_overrun_slots(slots: DataFrame) -> DataFrame:
    """Return the slot in which each bill's running total crosses the limit.

    ``step`` is the slot's amount and ``before`` is the running total preceding it.
    """
    prior_total = F.col("before")
    slot_amount = F.col("step")
    limit = F.col("previous_cost")
    running_total = to_decimal(
        F.sum(slot_amount).over(Window.partitionBy(*BILL_KEY).orderBy("slot"))
    )
    return slots.withColumn(
        "before", to_decimal(prior_total + running_total - slot_amount)
    ).filter((prior_total <= limit) & (prior_total + slot_amount > limit))


def _deduplicate_charges(batch: DataFrame, stage: Stage) -> DataFrame:
    """Deduplicate and stage a micro-batch.

    The batch has its own Spark session, so shuffle partitions are tuned before and after staging.
    """
    return tune_shuffle_partitions(stage(tune_shuffle_partitions(batch).distinct()))


def _append_new_charges(
    warehouse: Warehouse, ledger: tables.Table, charges: DataFrame
) -> None:
    """Append the charges that are not already in the ledger."""
    existing_charges = warehouse.read_matching(
        ledger, charges.select("line_id", *ledger.partition_by)
    )
    warehouse.append(ledger, charges.join(existing_charges, "line_id", "left_anti"))


def _update_daily_usage(warehouse: Warehouse, batch: DataFrame) -> None:
    with staging(warehouse.spark) as stage:
        charges = _deduplicate_charges(batch, stage)
        _append_new_charges(warehouse, tables.DAILY_USAGE_LEDGER, charges)
        affected_days = charges.select("cost_date").distinct()
        daily_totals = (
            warehouse.read_matching(tables.DAILY_USAGE_LEDGER, affected_days)
            .groupBy(*ACCOUNT_KEY, "cost_date", "service")
            .agg(
                total_cost(),
                F.count("*").alias("line_count"),
                coalesce_zero(F.sum(F.when(F.col("late"), F.col("amount")))).alias(
                    "late_cost"
                ),
                F.count_if("late").alias("late_lines"),
            )
        )
        warehouse.replace_partitions(tables.DAILY_USAGE_COST, daily_totals)


def _update_alerts(warehouse: Warehouse, limits: DataFrame, batch: DataFrame) -> None:
    """Update the overrun alerts from a micro-batch.

    Ledger reads are limited to the batch's delivery dates and the dates of affected alerts.
    """
    with staging(warehouse.spark) as stage:
        charges = _deduplicate_charges(batch, stage)
        _append_new_charges(warehouse, tables.OVERRUN_LEDGER, charges)
        affected_days = stage(charges.select(*_BILL_DAY_KEY).distinct())
        updated_sums = stage(
            _aggregate_daily_charges(
                warehouse.read_matching(tables.OVERRUN_LEDGER, affected_days)
            )
        )
        warehouse.replace_matching(
            tables.OVERRUN_DAILY_SUMS, affected_days, updated_sums
        )

        affected_bills = affected_days.groupBy(*BILL_KEY).agg(
            F.min("delivery_date").alias("first_touched")
        )
        daily_sums = warehouse.read_matching(
            tables.OVERRUN_DAILY_SUMS, affected_bills.select(*BILL_KEY)
        )
        overrun_days = _find_overrun_days(
            daily_sums, null_safe_join(limits, affected_bills, BILL_KEY)
        )
        # An alert can change only if the batch has charges delivered on or before the alert's date.
        affected_overruns = stage(
            overrun_days.filter(F.col("first_touched") <= F.col("delivery_date"))
        )
        overrun_day_charges = warehouse.read_matching(
            tables.OVERRUN_LEDGER, affected_overruns.select(*_BILL_DAY_KEY)
        )
        alerts = stage(_find_overrun_deliveries(overrun_day_charges, affected_overruns))
        warehouse.replace_matching(
            tables.OVERRUN_ALERTS, affected_overruns.select(*BILL_KEY), alerts
        )
