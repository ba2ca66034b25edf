"""Currency conversion to USD using daily exchange rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cloudspend.functions.columns import null_safe_join
from cloudspend.functions.money import coalesce_zero
from cloudspend.schemas import ACCOUNT_MONTH_KEY, MONTH_KEY
from cloudspend.storage.scratch import materialize

BASE_CURRENCY = "USD"


def convert_costs_to_usd(silver: DataFrame, rates: DataFrame) -> DataFrame:
    """Build the monthly report in USD, counting and summing costs without a rate separately.

    Costs are pre-aggregated by currency and day (by month for USD). This avoids skew on the
    dominant currency and reduces the number of rows joined to the rates.
    """
    rate_date = F.when(
        F.col("unit") != BASE_CURRENCY, F.col("time_period_start")
    ).alias("day")
    subtotals = materialize(
        silver.groupBy(*ACCOUNT_MONTH_KEY, "service", "unit", rate_date).agg(
            F.sum("amount").alias("amount"), F.count("*").alias("row_count")
        )
    )
    rate = F.when(F.col("unit") == BASE_CURRENCY, 1.0).otherwise(F.col("usd_per_unit"))
    amount = F.col("amount")
    is_missing_rate = rate.isNull()
    return (
        null_safe_join(
            subtotals,
            _get_effective_rates(subtotals.select("unit", "day"), rates),
            ["unit", "day"],
            "left",
        )
        .groupBy("ou", *MONTH_KEY)
        .agg(
            coalesce_zero(F.sum(amount * rate)).alias("total_cost_usd"),
            F.sum(F.when(is_missing_rate, F.col("row_count")).otherwise(0)).alias(
                "unconverted_rows"
            ),
            coalesce_zero(F.sum(F.when(is_missing_rate, amount))).alias(
                "unconverted_amount"
            ),
            F.sum(amount).alias("reported_cost"),
            F.count_distinct("account_id").alias("account_count"),
            F.count_distinct("service").alias("service_count"),
        )
    )


def _get_effective_rates(currency_days: DataFrame, rates: DataFrame) -> DataFrame:
    """Forward-fill the latest positive exchange rate for each currency and day.

    If a day has several rates, use the most recently published, breaking ties by the highest rate.
    Each window partition has only one row per day for its currency.
    """
    rate_timeline = rates.filter(F.col("usd_per_unit") > 0).unionByName(
        currency_days, allowMissingColumns=True
    )
    latest_rate = F.max(F.struct("published_at", "usd_per_unit"))["usd_per_unit"]
    running_window = Window.partitionBy("unit").orderBy("day")
    filled_rate = F.last("usd_per_unit", ignorenulls=True).over(running_window)
    daily_rates = rate_timeline.groupBy("unit", "day").agg(
        latest_rate.alias("usd_per_unit")
    )
    return daily_rates.withColumn("usd_per_unit", filled_rate)
