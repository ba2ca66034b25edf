"""Resource, quantity and unit price analytics over usage line items."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cloudspend.functions.dates import utc_midnight, year_and_month
from cloudspend.functions.money import exact_sum, safe_divide
from cloudspend.operators.ranking import top_k_by_cost, with_group_aggregates
from cloudspend.operators.reports import total_cost
from cloudspend.operators.usage import select_distinct_charges, usage_day, usage_month
from cloudspend.schemas import MONTH_KEY

# Each HyperLogLog sketch has 2**14 registers, giving a standard error of 0.8%.
SKETCH_PRECISION = 14
# Matches the optional region code prefix of a usage type, e.g. "AB1-" in "AB1-ReadUnits".
REGION_PREFIX_PATTERN = r"^[A-Z]{2,4}[0-9]-"


def get_top_resources(usage_lines: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` resources by cost per OU and month, with their active day counts."""
    group_cols = ["ou", *MONTH_KEY]
    resource_lines = usage_lines.filter(F.col("resource_id").isNotNull())
    # Count distinct days with a day-of-month bitmask to avoid an extra shuffle.
    active_days = F.bit_count(F.bit_or(F.expr("shiftleft(1L, day(cost_date))")))
    resource_costs = (
        select_distinct_charges(resource_lines, "ou", usage_day(), "resource_id")
        .groupBy("ou", *year_and_month("cost_date"), "resource_id")
        .agg(
            exact_sum("amount").alias("cost"),
            active_days.cast("bigint").alias("active_days"),
        )
    )
    total_cost_usd = F.col("cost").cast("double").alias("total_cost_usd")
    return top_k_by_cost(resource_costs, group_cols, "resource_id", k).select(
        *group_cols, "cost_rank", "resource_id", total_cost_usd, "active_days"
    )


def compute_active_periods(usage_lines: DataFrame, idle_days: int) -> DataFrame:
    """Sessionize each resource's charges; a period ends after ``idle_days`` without a charge."""
    resource_lines = usage_lines.filter(F.col("resource_id").isNotNull())
    session_window = F.session_window(
        utc_midnight("cost_date"), f"{24 * idle_days} hours"
    )
    return (
        select_distinct_charges(resource_lines, "resource_id", usage_day())
        .groupBy("resource_id", "cost_date")
        .agg(F.sum("amount").alias("amount"))
        .groupBy("resource_id", session_window)
        .agg(
            F.min("cost_date").alias("first_day"),
            F.max("cost_date").alias("last_day"),
            F.count("*").alias("active_days"),
            total_cost(),
        )
        .drop("session_window")
    )


def estimate_active_resources(usage_lines: DataFrame) -> DataFrame:
    """Estimate daily and rolling 30-day distinct counts of billed resources per OU.

    Each day is aggregated into a HyperLogLog sketch, and the rolling count merges those sketches.
    """
    # Hash the IDs because the sketch would otherwise ignore empty strings.
    resource_hash = F.when(F.col("resource_id").isNotNull(), F.xxhash64("resource_id"))
    daily_sketches = (
        select_distinct_charges(
            usage_lines, "ou", usage_day(), resource_hash.alias("resource")
        )
        .groupBy("ou", "cost_date")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("resource", SKETCH_PRECISION).alias("sketch"),
        )
    )
    rolling_window = (
        Window.partitionBy("ou").orderBy(F.unix_date("cost_date")).rangeBetween(-29, 0)
    )
    return daily_sketches.select(
        "ou",
        "cost_date",
        "line_count",
        F.hll_sketch_estimate("sketch").alias("resources_day"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(rolling_window)).alias(
            "resources_30d"
        ),
    )


def compute_price_volume_factors(usage_lines: DataFrame) -> DataFrame:
    """Decompose each usage type's month-over-month cost change into volume and price factors.

    The factors satisfy ``cost = previous_cost * volume_factor * price_factor``. Only charges with
    a positive quantity are included.
    """
    product_key = ["ou", "service", "usage_type"]
    monthly = (
        select_distinct_charges(
            usage_lines.filter(F.col("quantity") > 0),
            *product_key,
            *usage_month(),
            "quantity",
        )
        .groupBy(*product_key, *MONTH_KEY)
        .agg(F.sum("amount").alias("cost"), F.sum("quantity").alias("quantity"))
        .withColumn("unit_price", safe_divide("cost", "quantity"))
        .withColumn("month_no", F.col("year") * 12 + F.col("month"))
    )
    product_window = Window.partitionBy(*product_key).orderBy("month_no")
    previous_row = F.lag(F.struct("month_no", "cost", "quantity", "unit_price")).over(
        product_window
    )
    return (
        monthly.withColumn("before", previous_row)
        .filter(F.col("before.month_no") == F.col("month_no") - 1)
        .select(
            *product_key,
            *MONTH_KEY,
            "cost",
            F.col("before.cost").alias("previous_cost"),
            "quantity",
            "unit_price",
            safe_divide("quantity", "before.quantity").alias("volume_factor"),
            safe_divide("unit_price", "before.unit_price").alias("price_factor"),
        )
    )


def find_unit_price_outliers(usage_lines: DataFrame, least_markup: float) -> DataFrame:
    """Find accounts whose unit price exceeds their peers' by more than ``least_markup``.

    The peer price is the quantity-weighted average over all other (linked account, region) pairs
    with the same service, usage type, month and currency. This detects both expensive regions and
    missed discounts. ``premium`` is the amount the account would have saved at the peer price.
    """
    account_region_key = ["linked_account", "region"]
    peer_group_key = ["service", "product", "unit", *MONTH_KEY]
    product = F.regexp_replace("usage_type", REGION_PREFIX_PATTERN, "").alias("product")
    metered_lines = usage_lines.filter(F.col("quantity") > 0).dropna(
        subset=["linked_account", "usage_type"]
    )
    account_costs = with_group_aggregates(
        select_distinct_charges(
            metered_lines,
            *account_region_key,
            "service",
            product,
            "unit",
            *usage_month(),
            "quantity",
        )
        .groupBy(*account_region_key, *peer_group_key)
        .agg(
            exact_sum("amount").alias("cost"), exact_sum("quantity").alias("quantity")
        ),
        peer_group_key,
        exact_sum("cost").alias("all_cost"),
        exact_sum("quantity").alias("all_quantity"),
        (F.count("*") - 1).alias("peer_count"),
    )
    cost, quantity = F.col("cost"), F.col("quantity")
    unit_price = safe_divide(cost, quantity)
    peer_price = safe_divide(F.col("all_cost") - cost, F.col("all_quantity") - quantity)
    return account_costs.filter(unit_price > (1 + least_markup) * peer_price).select(
        *account_region_key,
        *peer_group_key,
        "peer_count",
        unit_price.alias("unit_price"),
        peer_price.alias("peer_price"),
        ((unit_price - peer_price) * quantity).alias("premium"),
    )
