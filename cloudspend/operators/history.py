"""Bronze history operators: versioning, point-in-time reports, change capture and compaction."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloudspend.functions.columns import null_safe_join
from cloudspend.functions.dates import utc_midnight
from cloudspend.operators.cleaning import (
    AMOUNT_DEDUP_ORDER,
    DEDUP_ORDER,
    filter_valid_keys,
    with_year_and_month,
)
from cloudspend.operators.gates import accepted, passes_rules
from cloudspend.operators.reports import monthly_costs
from cloudspend.operators.spans import build_value_intervals
from cloudspend.schemas import BRONZE, COST_KEY, ACCOUNT_KEY
from cloudspend.session import MAX_SHUFFLE_PARTITIONS, SHUFFLE_PARTITIONS_SETTING
from cloudspend.storage.partitions import build_pruning_filter
from cloudspend.storage.scratch import materialize, staging

# The payload of a bronze record: every column except the ingestion timestamp.
CONTENT_COLUMNS = tuple(column for column in BRONZE if column != "ingested_at")
# A task that aggregates and writes holds its records in two hash tables and a sort buffer, so it gets
# far fewer than a scan task. This also leaves headroom for accounts that hash to the same partition.
RECORDS_PER_WRITER = 100_000


def compact(bronze_df: DataFrame) -> DataFrame:
    """Deduplicate records that differ only in ``ingested_at``. The silver result is unchanged.

    The output can be compacted again, including together with new records whose
    ``first_ingested_at`` and ``copies`` are null.
    """
    first_seen = F.col("ingested_at")
    copies = F.lit(1)
    if "copies" in bronze_df.columns:
        first_seen = F.coalesce("first_ingested_at", first_seen)
        copies = F.coalesce("copies", copies)
    return bronze_df.groupBy(*CONTENT_COLUMNS).agg(
        F.max("ingested_at").alias("ingested_at"),
        F.min(first_seen).alias("first_ingested_at"),
        F.sum(copies).alias("copies"),
    )


def compact_by_account(bronze_df: DataFrame) -> DataFrame:
    """Apply ``compact`` and cluster rows by account for a partitioned write. Triggers Spark jobs.

    Small accounts are shuffled once, to the task that both compacts and writes them. Accounts that
    would fill over half a task are compacted first and then rebalanced across writers, so no skewed
    account or record overloads a task. If most records are duplicates, all accounts are compacted
    first, since shuffling the deduplicated rows twice can be cheaper.
    """
    spark = bronze_df.sparkSession
    approx_distinct = F.approx_count_distinct(
        F.xxhash64(*CONTENT_COLUMNS), rsd=0.2
    ).alias("folded")
    with staging(spark) as stage:
        sizes_df = stage(
            bronze_df.groupBy(*ACCOUNT_KEY).agg(
                F.count("*").alias("records"), approx_distinct
            )
        )
        total_rows = sizes_df.agg(F.sum("records")).first()[0] or 0
        min_writers = min(
            math.ceil(total_rows / RECORDS_PER_WRITER), MAX_SHUFFLE_PARTITIONS
        )
        num_writers = max(min_writers, int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)))
        is_large = F.col("records") > total_rows / num_writers / 2
        in_large_account = build_pruning_filter(
            sizes_df.filter(is_large).select(*ACCOUNT_KEY)
        )
        small_rows, small_distinct_rows = (
            sizes_df.filter(~is_large).agg(F.sum("records"), F.sum("folded")).first()
        )
    if not small_rows or small_rows > 2 * small_distinct_rows:
        return compact(bronze_df).hint("rebalance", *ACCOUNT_KEY)
    small_df = bronze_df.filter(~in_large_account.eqNullSafe(True)).repartition(
        num_writers, *ACCOUNT_KEY
    )
    return compact(small_df).union(
        compact(bronze_df.filter(in_large_account)).hint("rebalance", *ACCOUNT_KEY)
    )


def build_cost_history(bronze_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each cost's amount and estimated flag.

    Null and negative amounts are kept as versions because they explain why a cost left silver.
    """
    value_columns = ["amount", "estimated"]
    intervals_df = build_value_intervals(
        filter_valid_keys(bronze_df),
        COST_KEY,
        "ingested_at",
        value_columns,
        DEDUP_ORDER,
    )
    version_no = F.col("span_no").alias("version_no")
    return intervals_df.select(
        *COST_KEY, version_no, *value_columns, "valid_from", "valid_to"
    )


def compute_monthly_costs_as_of(
    bronze_df: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Compute the monthly report as of 00:00 UTC on each cutoff date.

    The history is read and shuffled once: one aggregate finds each key's latest record per cutoff.
    """
    if not cutoffs:
        raise ValueError("at least one cutoff date is needed")

    def ingested_before(cutoff: date) -> Column:
        return F.col("ingested_at") < utc_midnight(F.lit(cutoff))

    def snapshot_as_of(cutoff: date) -> Column:
        latest = F.max(F.when(ingested_before(cutoff), F.struct(*AMOUNT_DEDUP_ORDER)))
        return F.struct(
            F.lit(cutoff).alias("as_of_date"), latest["amount"].alias("amount")
        )

    snapshots_df = (
        filter_valid_keys(bronze_df.filter(ingested_before(max(cutoffs))))
        .groupBy(*COST_KEY)
        .agg(F.array(*map(snapshot_as_of, sorted(set(cutoffs)))).alias("states"))
        .select(*COST_KEY, F.inline("states"))
    )
    return monthly_costs(
        with_year_and_month(accepted(snapshots_df)), by=("as_of_date", "ou")
    )


def compute_cost_changes(history_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Compute the silver inserts, updates and deletes from adding ``incoming_df`` to ``history_df``.

    Only history for the account keys and days in the incoming records is deduplicated, and one
    aggregate yields both the old and new state. A newer ``ingested_at`` alone is not a change.
    """
    incoming_df = materialize(filter_valid_keys(incoming_df))
    account_days_df = materialize(
        incoming_df.select(*ACCOUNT_KEY, "time_period_start").distinct()
    )
    affected_df = null_safe_join(
        filter_valid_keys(history_df),
        account_days_df,
        account_days_df.columns,
        "left_semi",
    )
    combined_df = affected_df.withColumn("is_new", F.lit(False)).unionByName(
        incoming_df.withColumn("is_new", F.lit(True))
    )

    def silver_state(condition: Column) -> Column:
        latest = F.max(
            F.when(condition, F.struct(*DEDUP_ORDER, passes_rules().alias("accepted")))
        )
        fields = [
            latest[column].alias(column) for column in ("amount", "unit", "estimated")
        ]
        return F.when(latest["accepted"], F.struct(*fields))

    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        combined_df.groupBy(*COST_KEY)
        .agg(
            silver_state(~F.col("is_new")).alias("old"),
            silver_state(F.lit(True)).alias("new"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            *COST_KEY,
            change_type.alias("change_type"),
            old["amount"].alias("old_amount"),
            new["amount"].alias("new_amount"),
            old["estimated"].alias("old_estimated"),
            new["estimated"].alias("new_estimated"),
        )
    )
