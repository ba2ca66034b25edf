"""Deduplicate usage lines (individual charges) and aggregate them to the cost service's daily grain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloudspend.functions.dates import utc_day, year_and_month
from cloudspend.functions.money import exact_sum_as_double
from cloudspend.schemas import BRONZE, COST_KEY, DIMENSIONS, ACCOUNT_KEY


def usage_day(name: str = "cost_date") -> Column:
    """Return the UTC date of ``usage_ts``, aliased as ``name``."""
    return utc_day("usage_ts").alias(name)


def usage_month() -> tuple[Column, Column]:
    """Return the ``year`` and ``month`` columns of the UTC usage date."""
    return year_and_month(utc_day("usage_ts"))


def deduplicate_lines(lines_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``line_id``, ``amount`` and the given columns, and drop duplicate lines.

    Duplicates match in every column, so it is safe to deduplicate after the projection. Only the
    required columns are shuffled, and duplicates within a task are dropped map-side.
    """
    return lines_df.select("line_id", "amount", *columns).distinct()


def filter_chargeable(lines_df: DataFrame) -> DataFrame:
    """Return the lines that count as spend: those with a usage timestamp and a non-negative amount."""
    return lines_df.filter(F.col("usage_ts").isNotNull() & (F.col("amount") >= 0))


def select_distinct_charges(lines_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``line_id``, ``amount`` and the given columns from deduplicated chargeable lines."""
    return deduplicate_lines(filter_chargeable(lines_df), *columns)


def aggregate_daily_line_costs(lines_df: DataFrame) -> DataFrame:
    """Compute the net amount and line count per cost key and unit, including credits."""
    return (
        deduplicate_lines(
            lines_df, *ACCOUNT_KEY, usage_day("time_period_start"), *DIMENSIONS, "unit"
        )
        .withColumn("time_period_end", F.date_add("time_period_start", 1))
        .groupBy(
            *ACCOUNT_KEY, "time_period_start", "time_period_end", *DIMENSIONS, "unit"
        )
        .agg(
            exact_sum_as_double("amount").alias("amount"),
            F.count("*").alias("line_count"),
        )
    )


def lines_to_cost_records(lines_df: DataFrame) -> DataFrame:
    """Aggregate usage lines into exactly one bronze record per cost key, with the net amount.

    Lines that share a cost key are separate charges. They must be summed here, across all units,
    or downstream deduplication would treat them as retries. The unit is null if the lines' units differ.
    """
    columns = [
        *ACCOUNT_KEY,
        usage_day("time_period_start"),
        *DIMENSIONS,
        "unit",
        "delivered_at",
    ]
    start = F.col("time_period_start")
    return (
        deduplicate_lines(lines_df, *columns)
        .groupBy(*COST_KEY)
        .agg(
            exact_sum_as_double("amount").alias("amount"),
            F.when(F.min("unit") == F.max("unit"), F.min("unit")).alias("unit"),
            F.max("delivered_at").alias("ingested_at"),
        )
        .withColumns(
            {
                "time_period_start": start.cast("string"),
                "time_period_end": F.date_add(start, 1).cast("string"),
                "estimated": F.lit("False"),
            }
        )
        .select(*BRONZE)
    )
