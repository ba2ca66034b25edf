"""Spend by historical OU membership, OU hierarchy and billing relationship."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudspend.functions.dates import utc_day, utc_midnight
from cloudspend.functions.money import coalesce_zero
from cloudspend.operators.cleaning import (
    AMOUNT_DEDUP_ORDER,
    get_max_per_key,
    with_year_and_month,
)
from cloudspend.operators.graphs import find_ancestors, connected_components
from cloudspend.operators.ranking import with_group_aggregates
from cloudspend.operators.reports import total_cost
from cloudspend.schemas import DIMENSIONS, MONTH_KEY
from cloudspend.storage.scratch import materialize


def attribute_costs_to_historical_ou(
    silver: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Aggregate monthly cost by each account's OU as of the start of the cost day (null if none).

    Costs ingested under multiple OUs are deduplicated, keeping the latest amount. Overlapping
    memberships are resolved by latest ``valid_from``, then smallest OU. The range join receives one
    row per account and day, and only memberships that span a UTC midnight, so the number of days
    bounds both sides.
    """
    account_day_key = ["account_id", "time_period_start"]
    daily_costs = (
        get_max_per_key(silver, [*account_day_key, *DIMENSIONS], AMOUNT_DEDUP_ORDER)
        .groupBy(*account_day_key)
        .agg(F.sum("amount").alias("amount"))
    )
    valid_from = F.col("valid_from")
    valid_to = F.col("valid_to")
    day_before = utc_day(F.timestamp_micros(F.unix_micros(valid_from) - 1))
    spanning_midnight = memberships.filter(
        valid_to.isNull() | (utc_midnight(F.date_add(day_before, 1)) < valid_to)
    )
    intervals = spanning_midnight.select(
        F.col("account_id").alias("member"), "ou", valid_from, valid_to
    ).distinct()

    day_start = utc_midnight("time_period_start")
    is_active = (valid_from <= day_start) & (valid_to.isNull() | (day_start < valid_to))
    sort_key = F.struct((-F.unix_micros(valid_from)).alias("age"), "ou")
    attributed_costs = (
        daily_costs.join(
            intervals, (F.col("account_id") == F.col("member")) & is_active, "left"
        )
        .groupBy(*account_day_key)
        .agg(F.min(sort_key)["ou"].alias("ou"), F.max("amount").alias("amount"))
    )
    account_count = F.count_distinct("account_id").alias("account_count")
    return (
        with_year_and_month(attributed_costs)
        .groupBy("ou", *MONTH_KEY)
        .agg(total_cost(), account_count)
    )


def roll_up_ou_costs(silver: DataFrame, org_units: DataFrame) -> DataFrame:
    """Compute each OU's direct and subtree monthly spend, counting OUs in a cycle only once."""
    monthly = materialize(
        silver.groupBy(F.col("ou").alias("node"), *MONTH_KEY, "account_id").agg(
            F.sum("amount").alias("amount")
        )
    )
    ancestors = find_ancestors(
        monthly.select("node"), org_units.select("ou", "parent_ou")
    )
    own_amount = F.when(F.col("node") == F.col("ancestor"), F.col("amount"))
    return (
        monthly.join(ancestors, "node")
        .groupBy(F.col("ancestor").alias("ou"), *MONTH_KEY)
        .agg(
            coalesce_zero(F.sum(own_amount)).alias("own_cost"),
            F.sum("amount").alias("subtree_cost"),
            F.count_distinct("account_id").alias("account_count"),
        )
    )


def find_billing_families(silver: DataFrame) -> DataFrame:
    """Assign each account to a billing family, a connected component of the payer-member graph.

    The family ID is its smallest account ID, and its cost is the total billed to its accounts.
    """
    edge_cols = ["account_id", "linked_account"]
    edges = materialize(silver.groupBy(*edge_cols).agg(F.sum("amount").alias("amount")))
    linked_accounts = edges.select(F.col("linked_account").alias("account_id")).dropna()
    accounts = (
        edges.select("account_id", "amount")
        .unionByName(linked_accounts, allowMissingColumns=True)
        .groupBy("account_id")
        .agg(F.sum("amount").alias("amount"))
    )
    components = connected_components(edges.select(*edge_cols)).toDF(
        "account_id", "family_id"
    )
    labeled_accounts = accounts.join(components, "account_id", "left").withColumn(
        "family_id", F.coalesce("family_id", "account_id")
    )
    family_size = F.count("*").alias("family_size")
    family_cost = F.sum("amount").alias("family_cost")
    return with_group_aggregates(
        labeled_accounts, ["family_id"], family_size, family_cost
    ).drop("amount")
