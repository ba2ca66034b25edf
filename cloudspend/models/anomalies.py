"""Detect spend anomalies and attribute them to dimension values.

Spend is monitored at three scopes: OU, account and service within an account. A large aggregate can
mask an incident in one component, while a small increase across many shows only in the aggregate.

A series' expected daily cost is its recent level, extrapolated along its trend and multiplied by a
weekday factor. All three are rolling medians, so they are robust to a single incident. Only prior
days are used, so later costs never change an earlier result.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cloudspend.analytics.trends import aggregate_daily_costs
from cloudspend.functions.columns import null_safe_join
from cloudspend.functions.money import coalesce_zero, safe_divide
from cloudspend.functions.statistics import twice_median
from cloudspend.operators.ranking import top_k_by_cost
from cloudspend.schemas import DIMENSIONS
from cloudspend.storage.scratch import materialize

# Lookback window for each model component.
SEASONALITY_DAYS = 56
LEVEL_DAYS = 14
TREND_DAYS = 28
NOISE_DAYS = 28
# Root cause analysis compares against the same weekdays in this many prior weeks.
BASELINE_WEEKS = 4
# Lower bound on the weekday factor, as a fraction of an average day's cost.
MIN_FACTOR = 0.05
# A series needs this many prior days with an expected cost before a day can be flagged.
WARM_UP_DAYS = 14
# Noise is this quantile of the recent absolute residuals. It is well above the median so that
# recurring weekly spikes count as noise rather than incidents.
NOISE_QUANTILE = 0.85
# Lower bound on noise, as a fraction of the expected cost.
MIN_NOISE = 0.05

# Key columns that do not apply to a coarser ``scope`` are null.
SERIES_KEY = ("scope", "ou", "watched_account", "watched_service")
INCIDENT_KEY = (*SERIES_KEY, "incident_start")
ROOT_CAUSE_DIMENSIONS = ("account_id", *DIMENSIONS)


def explain_incidents(
    silver: DataFrame, threshold: float = 3, min_excess: float = 25, max_causes: int = 3
) -> DataFrame:
    """Return each incident with the top ``max_causes`` values per dimension by cost increase.

    An incident is a run of consecutive days on which a series exceeds its expected cost by at least
    ``threshold`` times its noise and by at least ``min_excess``. ``cause_share`` is a value's share
    of all increases in its dimension; near 1, that value alone explains the incident. If no value
    increased, the incident has one row with null cause columns. ``silver`` is scanned twice.
    """
    if threshold <= 0 or min_excess <= 0:
        raise ValueError("the threshold and the least excess must be above 0")
    costs = _explode_scopes(silver)
    anomalous_days = materialize(
        _detect_anomalous_days(
            aggregate_daily_costs(costs, *SERIES_KEY), threshold, min_excess
        )
    )
    incidents = anomalous_days.groupBy(*INCIDENT_KEY).agg(
        F.date_add(F.max("cost_date"), 1).alias("incident_end"),
        F.sum("daily_cost").alias("actual_cost"),
        F.sum("expected").alias("expected_cost"),
        F.max("score").alias("peak_score"),
    )
    return null_safe_join(
        incidents,
        _rank_root_causes(costs, anomalous_days, max_causes),
        INCIDENT_KEY,
        "left",
    )


def _explode_scopes(silver: DataFrame) -> DataFrame:
    scopes = (
        "'ou', NULL, NULL, 'account', account_id, NULL, 'service', account_id, service"
    )
    scope_cols = F.expr(f"stack(3, {scopes})").alias(
        "scope", "watched_account", "watched_service"
    )
    return silver.select("*", scope_cols)


def _detect_anomalous_days(
    daily: DataFrame, threshold: float, min_excess: float
) -> DataFrame:
    """Return all incident days. Each window partition holds one row per day of a series."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(F.unix_date("cost_date"))
    weekday_window = series_window.partitionBy(*SERIES_KEY, F.weekday("cost_date"))
    cost = F.col("daily_cost")
    expected = F.col("expected")
    adjusted = F.col("adjusted")
    seasonal_ratio = safe_divide(
        cost, F.avg(cost).over(series_window.rangeBetween(-6, 0))
    )
    weekday_factor = F.greatest(F.coalesce("pattern", F.lit(1.0)), F.lit(MIN_FACTOR))
    # The level estimates the midpoint of its window, so extrapolate from there to the current day.
    projected = (
        F.col("level") + coalesce_zero("slope") * (LEVEL_DAYS + 1) / 2
    ) * weekday_factor

    # Prune early: most series never reach min_excess, so they cannot have an incident.
    with_peak = daily.withColumn(
        "peak", F.max(cost).over(Window.partitionBy(*SERIES_KEY))
    )
    df = _fill_missing_days(
        with_peak.filter(F.col("peak") >= min_excess), series_window
    )
    df = df.withColumn("share", seasonal_ratio)
    df = _with_rolling_median(
        df, "pattern", F.col("share"), weekday_window, SEASONALITY_DAYS
    )
    df = df.withColumn("adjusted", cost / weekday_factor)
    df = df.withColumn("rise", (adjusted - F.lag(adjusted, 7).over(series_window)) / 7)
    df = _with_rolling_median(df, "level", adjusted, series_window, LEVEL_DAYS)
    df = _with_rolling_median(df, "slope", F.col("rise"), series_window, TREND_DAYS)
    df = df.withColumn("expected", F.when(projected < 0, 0.0).otherwise(projected))
    df = df.withColumn(
        "misses",
        _collect_prior_values(F.abs(cost - expected), series_window, NOISE_DAYS),
    )

    residual_quantile = F.get(
        "misses", (NOISE_QUANTILE * F.array_size("misses")).cast("int")
    )
    noise = F.greatest(
        residual_quantile, MIN_NOISE * expected, F.lit(min_excess / threshold)
    )
    is_warmed_up = F.count(expected).over(series_window) > WARM_UP_DAYS
    is_consecutive = F.datediff(
        "cost_date", F.lag("cost_date").over(series_window)
    ).eqNullSafe(1)
    return (
        df.withColumns(
            {"score": safe_divide(cost - expected, noise), "warm": is_warmed_up}
        )
        .filter(F.col("warm") & (F.col("score") >= threshold))
        .withColumn("opened", F.when(~is_consecutive, F.col("cost_date")))
        .withColumn("incident_start", F.max("opened").over(series_window))
        .select(*INCIDENT_KEY, "cost_date", cost, expected, "score")
    )


def _fill_missing_days(daily: DataFrame, window: WindowSpec) -> DataFrame:
    """Fill the gap before each observed day with zero-cost rows, up to the longest lookback."""
    gap_days = F.coalesce(
        F.datediff("cost_date", F.lag("cost_date").over(window)) - 1, F.lit(0)
    )
    return (
        daily.withColumn("idle", F.least(gap_days, F.lit(SEASONALITY_DAYS)))
        .withColumn("back", F.explode(F.sequence(F.lit(0), "idle")))
        .select(
            *SERIES_KEY,
            F.date_sub("cost_date", "back").alias("cost_date"),
            F.when(F.col("back") == 0, F.col("daily_cost"))
            .otherwise(0.0)
            .alias("daily_cost"),
        )
    )


def _collect_prior_values(
    value: Column, window: WindowSpec, lookback_days: int
) -> Column:
    """Collect the values from the previous ``lookback_days`` days into a sorted array."""
    return F.sort_array(
        F.collect_list(value).over(window.rangeBetween(-lookback_days, -1))
    )


def _with_rolling_median(
    df: DataFrame,
    output_col: str,
    value: Column,
    window: WindowSpec,
    lookback_days: int,
) -> DataFrame:
    with_values = df.withColumn(
        output_col, _collect_prior_values(value, window, lookback_days)
    )
    return with_values.withColumn(output_col, twice_median(output_col) / 2)


def _rank_root_causes(
    costs: DataFrame, anomalous_days: DataFrame, max_causes: int
) -> DataFrame:
    """Rank dimension values by their cost increase over the same weekdays before an incident.

    The baseline is the median of those weeks, so an earlier incident does not inflate it. A cost
    row matches its own incident and the baselines of incidents in the following weeks, so the join
    fan-out is at most BASELINE_WEEKS + 1.
    """
    weeks_back = F.col("weeks_back")
    comparison_days = anomalous_days.withColumn(
        "weeks_back", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_WEEKS)))
    ).select(
        *INCIDENT_KEY,
        F.date_sub("cost_date", 7 * weeks_back).alias("time_period_start"),
        weeks_back,
    )
    incident_cost, *prior_costs = (
        coalesce_zero(F.sum(F.when(weeks_back == week, F.col("cost"))))
        for week in range(BASELINE_WEEKS + 1)
    )
    baseline_cost = twice_median(F.sort_array(F.array(*prior_costs))) / 2
    group_cols = [*INCIDENT_KEY, "dimension"]
    increases = materialize(
        null_safe_join(costs, comparison_days, [*SERIES_KEY, "time_period_start"])
        .groupBy(*INCIDENT_KEY, weeks_back, *ROOT_CAUSE_DIMENSIONS)
        .agg(F.sum("amount").alias("cost"))
        .unpivot(
            [*INCIDENT_KEY, "weeks_back", "cost"],
            list(ROOT_CAUSE_DIMENSIONS),
            "dimension",
            "dimension_value",
        )
        .groupBy(*group_cols, "dimension_value")
        .agg((incident_cost - baseline_cost).alias("cost"))
        .filter(F.col("cost") >= 0.01)
    )
    totals = increases.groupBy(*group_cols).agg(F.sum("cost").alias("all_increases"))
    return null_safe_join(
        top_k_by_cost(increases, group_cols, "dimension_value", max_causes),
        totals,
        group_cols,
    ).select(
        *group_cols,
        F.col("cost_rank").alias("cause_rank"),
        "dimension_value",
        F.col("cost").alias("cost_increase"),
        safe_divide("cost", "all_increases").alias("cause_share"),
    )
