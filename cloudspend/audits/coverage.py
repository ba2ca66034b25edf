"""Coverage audits: missing dates, the requests to backfill them, and uncovered accounts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cloudspend.functions.dates import date_range_array, parse_day, utc_midnight
from cloudspend.periods import DateWindow
from cloudspend.schemas import ACCOUNT_KEY, FETCH_KEY
from cloudspend.sources.fetches import fetch_outcomes
from cloudspend.sources.pages import decode_pages, explode_response_groups
from cloudspend.storage.scratch import materialize, staging


def find_date_gaps(silver: DataFrame, registry: DataFrame, end: date) -> DataFrame:
    """Find date ranges without costs between each registry entry's first cost date and ``end``.

    Each gap is a window ``[gap_start, gap_end)`` to re-pull. Gaps are derived by comparing each
    existing date with the next one, which avoids generating a date spine.
    """
    day = F.col("time_period_start")
    cost_days = silver.filter(day < F.lit(end)).select(*ACCOUNT_KEY, day).distinct()
    next_day = F.coalesce(
        F.lead(day).over(Window.partitionBy(*ACCOUNT_KEY).orderBy(day)), F.lit(end)
    )
    gaps = (
        cost_days.select(
            *ACCOUNT_KEY,
            F.date_add(day, 1).alias("gap_start"),
            next_day.alias("gap_end"),
        )
        .withColumn("missing_days", F.datediff("gap_end", "gap_start"))
        .filter(F.col("missing_days") > 0)
    )
    return gaps.join(registry.select(*ACCOUNT_KEY), list(ACCOUNT_KEY))


def summarize_request_outcomes(fetch_windows: DataFrame, pages: DataFrame) -> DataFrame:
    """Count each account's requested days by outcome: with costs, without costs or unanswered.

    A day with no record in any page counts as having no costs if a complete fetch requested it.
    Otherwise it is unanswered, and only unanswered days need to be re-pulled.
    """
    with staging(pages.sparkSession) as stage:
        responses = stage(decode_pages(pages))
        requested_days = fetch_windows.join(
            fetch_outcomes(responses), list(FETCH_KEY), "left"
        ).select(
            "account_id",
            F.explode(
                date_range_array(F.col("window_start"), F.col("window_end"))
            ).alias("day"),
            F.col("outcome").eqNullSafe("complete").alias("answered"),
        )
        received_days = explode_response_groups(responses).select(
            "account_id",
            parse_day("time_period_start").alias("day"),
            F.lit(True).alias("sent"),
        )
        daily_outcomes = (
            requested_days.unionByName(received_days, allowMissingColumns=True)
            .groupBy("account_id", "day")
            .agg(
                F.bool_or("answered").alias("answered"),
                (F.count("sent") > 0).alias("sent"),
            )
            .dropna(subset="answered")
        )
        is_unanswered = ~F.col("sent") & ~F.col("answered")
        return materialize(
            daily_outcomes.groupBy("account_id").agg(
                F.count_if("sent").alias("days_with_costs"),
                F.count_if(~F.col("sent") & F.col("answered")).alias(
                    "days_without_costs"
                ),
                F.count_if(is_unanswered).alias("unanswered_days"),
                F.min(F.when(is_unanswered, F.col("day"))).alias(
                    "first_unanswered_day"
                ),
            )
        )


def build_repull_requests(
    silver: DataFrame,
    registry: DataFrame,
    window: DateWindow,
    settlement_cutoff: date,
    bridge_days: int = 3,
) -> DataFrame:
    """Build ``fetch_pages`` requests for the missing and unsettled days in the window.

    A day is missing if a registry entry has no costs for it, starting at the entry's first cost
    date, or across the whole window if the entry has no costs at all. A day is unsettled if it is
    before ``settlement_cutoff`` and has only estimates. Every API call is billed, so ranges up to
    ``bridge_days`` days apart are merged into one request. Rows per account are bounded by the
    number of days in the window.
    """
    day = F.col("time_period_start")
    loaded_days = silver.groupBy(*ACCOUNT_KEY, day).agg(
        F.bool_or(F.col("estimated").eqNullSafe("False")).alias("final")
    )
    first_days = loaded_days.groupBy(*ACCOUNT_KEY).agg(F.min(day).alias("first_day"))
    expected_days = date_range_array(
        F.greatest("first_day", F.lit(window.start)), F.lit(window.end)
    )
    is_missing = F.col("final").isNull()
    days_to_pull = (
        registry.join(first_days, list(ACCOUNT_KEY), "left")
        .withColumn("time_period_start", F.explode(expected_days))
        .join(loaded_days, [*ACCOUNT_KEY, "time_period_start"], "left")
        .filter(is_missing | (~F.col("final") & (day < F.lit(settlement_cutoff))))
        .groupBy("account_id", day)
        .agg(
            F.min("role_arn").alias("role_arn"), F.bool_or(is_missing).alias("missing")
        )
    )
    request_window = F.session_window(
        utc_midnight(day), f"{24 * (bridge_days + 1)} hours"
    )
    return (
        days_to_pull.groupBy("account_id", request_window)
        .agg(
            F.min("role_arn").alias("role_arn"),
            F.min(day).alias("pull_start"),
            F.date_add(F.max(day), 1).alias("pull_end"),
            F.count_if("missing").alias("missing_days"),
            F.count_if(~F.col("missing")).alias("unsettled_days"),
        )
        .drop("session_window")
    )


def audit_registry_coverage(
    org_accounts: DataFrame, registry: DataFrame, bronze: DataFrame, fresh_since: date
) -> DataFrame:
    """Label each account in the organization or the registry with the first matching finding.

    unknown: registered, but not in the organization. via_payer: not registered, but its costs are
    pulled through a payer account. uncovered: not registered and no fresh costs. stale: registered,
    but no fresh costs. misfiled: registered under a different OU than in the organization.
    Otherwise ok.
    """
    listed_accounts = org_accounts.select(
        "account_id",
        F.col("ou").alias("org_ou"),
        F.col("status").alias("org_status"),
        F.lit(True).alias("listed"),
    )
    registered_accounts = registry.groupBy("account_id").agg(
        F.count("*").alias("ous"), F.min("ou").alias("registered_ou")
    )
    last_ingested = (
        bronze.select(F.explode(F.array("account_id", "linked_account")), "ingested_at")
        .toDF("account_id", "ingested_at")
        .groupBy("account_id")
        .agg(F.max("ingested_at").alias("last_ingested_at"))
    )
    ou_count = F.coalesce("ous", F.lit(0))
    is_fresh = (
        F.col("last_ingested_at") >= utc_midnight(F.lit(fresh_since))
    ).eqNullSafe(True)
    finding = (
        F.when(F.col("listed").isNull(), "unknown")
        .when((ou_count == 0) & is_fresh, "via_payer")
        .when(ou_count == 0, "uncovered")
        .when(~is_fresh, "stale")
        .when(
            (ou_count > 1) | ~F.col("org_ou").eqNullSafe(F.col("registered_ou")),
            "misfiled",
        )
        .otherwise("ok")
    )
    return (
        listed_accounts.join(registered_accounts, "account_id", "full")
        .join(last_ingested, "account_id", "left")
        .select(
            "account_id",
            "org_ou",
            "org_status",
            ou_count.alias("registered_ous"),
            "last_ingested_at",
            finding.alias("finding"),
        )
    )
