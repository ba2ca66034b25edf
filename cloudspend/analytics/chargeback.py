"""Tag-based chargeback to cost centers and tag coverage reporting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cloudspend.functions.columns import null_safe_join
from cloudspend.functions.dates import year_and_month
from cloudspend.functions.money import coalesce_zero, safe_divide
from cloudspend.functions.tags import cost_center, filter_valid_tags
from cloudspend.operators.ranking import with_group_aggregates
from cloudspend.operators.reports import monthly_costs
from cloudspend.operators.usage import select_distinct_charges, usage_day, usage_month
from cloudspend.schemas import MONTH_KEY


def aggregate_by_cost_center(usage_lines: DataFrame) -> DataFrame:
    """Aggregate monthly cost per cost center, grouping untagged charges under null."""
    charges = select_distinct_charges(
        usage_lines, cost_center(), *usage_month(), "account_id", "service"
    )
    return monthly_costs(charges, by=["cost_center"])


def compute_tag_coverage(usage_lines: DataFrame) -> DataFrame:
    """Compute tagged spend and distinct value and resource counts per OU, month and tag key."""
    group_cols = ["ou", *MONTH_KEY]
    # Resource tags rarely change, so pre-aggregating leaves far fewer arrays to explode.
    resource_costs = (
        select_distinct_charges(
            usage_lines,
            "ou",
            *usage_month(),
            "resource_id",
            filter_valid_tags("tags").alias("tags"),
        )
        .groupBy(*group_cols, "resource_id", "tags")
        .agg(F.sum("amount").alias("amount"))
    )
    totals = resource_costs.groupBy(*group_cols).agg(
        F.sum("amount").alias("group_cost")
    )
    is_first_occurrence = (
        F.array_position("tags.key", F.col("tag.key")) == F.col("place") + 1
    )
    tag_stats = (
        # A non-outer explode would push a filter into the scan, preventing its reuse for totals.
        resource_costs.select("*", F.posexplode_outer("tags").alias("place", "tag"))
        .filter(F.col("tag").isNotNull())
        .groupBy(*group_cols, F.col("tag.key").alias("tag_key"))
        .agg(
            F.sum(F.when(is_first_occurrence, F.col("amount"))).alias("tagged_cost"),
            F.count_distinct("tag.value").alias("value_count"),
            F.count_distinct("resource_id").alias("resource_count"),
        )
    )
    cost_share = safe_divide("tagged_cost", "group_cost").alias("cost_share")
    return null_safe_join(tag_stats, totals, group_cols).select(
        *group_cols,
        "tag_key",
        "tagged_cost",
        cost_share,
        "value_count",
        "resource_count",
    )


def allocate_untagged_costs(usage_lines: DataFrame) -> DataFrame:
    """Allocate each account's untagged monthly cost to cost centers in proportion to direct cost.

    If an account has no direct cost, its untagged cost stays under the null cost center, so its
    rows always sum to its total charges.
    """
    group_cols = ["account_id", *MONTH_KEY]
    cost = F.col("cost")
    is_tagged = F.col("cost_center").isNotNull()
    center_costs = with_group_aggregates(
        select_distinct_charges(
            usage_lines, "account_id", *usage_month(), cost_center()
        )
        .groupBy(*group_cols, "cost_center")
        .agg(F.sum("amount").alias("cost")),
        group_cols,
        coalesce_zero(F.sum(F.when(is_tagged, cost))).alias("all_direct"),
        coalesce_zero(F.sum(F.when(~is_tagged, cost))).alias("untagged"),
    )
    direct_cost = coalesce_zero(F.when(is_tagged, cost))
    prorated_cost = coalesce_zero(F.col("untagged") * safe_divide(cost, "all_direct"))
    allocated_cost = F.when(is_tagged, prorated_cost).otherwise(cost)
    return center_costs.filter(
        is_tagged | ((F.col("all_direct") == 0) & (cost > 0))
    ).select(
        *group_cols,
        "cost_center",
        direct_cost.alias("direct_cost"),
        allocated_cost.alias("allocated_cost"),
        (direct_cost + allocated_cost).alias("total_cost_usd"),
    )


def backfill_cost_centers(usage_lines: DataFrame) -> DataFrame:
    """Aggregate monthly cost per cost center after filling in each resource's missing tags.

    Tags are often added weeks after a resource is created. A resource's cost center for a day comes
    from its latest tagged charge that day. Untagged charges use the same day's value, falling back
    to a forward fill and then a backward fill. Any remaining charges keep a null cost center.
    """
    center_col = F.col("cost_center")
    amount = F.col("amount")
    charges = select_distinct_charges(
        usage_lines, "resource_id", "usage_ts", cost_center()
    )
    daily_center_costs = charges.groupBy("resource_id", usage_day(), "cost_center").agg(
        F.sum(amount).alias("amount"), F.max("usage_ts").alias("seen_at")
    )
    is_tagged_resource = center_col.isNotNull() & F.col("resource_id").isNotNull()
    resource_days = daily_center_costs.groupBy("resource_id", "cost_date").agg(
        F.max(F.when(is_tagged_resource, F.struct("seen_at", center_col)))[
            "cost_center"
        ].alias("cost_center"),
        F.sum(F.when(center_col.isNull(), amount)).alias("untagged_cost"),
    )
    # Each window partition has only one row per day for its resource.
    running_window = Window.partitionBy("resource_id").orderBy("cost_date")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    filled_center = F.coalesce(
        F.last(center_col, True).over(running_window),
        F.first(center_col, True).over(full_window),
    )
    untagged_costs = resource_days.withColumn("cost_center", filled_center)
    tagged_costs = daily_center_costs.withColumn(
        "tagged_cost", F.when(center_col.isNotNull(), amount)
    )
    cost_cols = ["tagged_cost", "untagged_cost"]
    return (
        tagged_costs.unionByName(untagged_costs, allowMissingColumns=True)
        .dropna("all", subset=cost_cols)
        .groupBy("cost_center", *year_and_month("cost_date"))
        .agg(*[coalesce_zero(F.sum(column)).alias(column) for column in cost_cols])
        .withColumn("total_cost_usd", sum(map(F.col, cost_cols)))
    )
