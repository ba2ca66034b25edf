"""Forecast each account's daily spend as a robust recent level times a weekday factor.

Spend tends to have level shifts and spikes rather than a linear trend, so the model uses medians
and does not extrapolate a slope. Prediction intervals come from a backtest: the same model is run
one horizon earlier, and its errors are scaled by each account's noise and pooled across accounts.
"""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloudspend.analytics.trends import aggregate_daily_costs
from cloudspend.functions.money import coalesce_zero, safe_divide
from cloudspend.periods import DateWindow
from cloudspend.schemas import ACCOUNT_KEY
from cloudspend.storage.scratch import materialize

# Default lookback for fitting weekday factors.
HISTORY_DAYS = 56
# Only accounts with costs in this lookback are forecast. It is also used to estimate noise.
RECENT_DAYS = 28
# An account with no rows in this many days is assumed to have been removed or moved.
INACTIVE_DAYS = 4
# The level is the mean of the medians over these lookbacks.
LEVEL_DAYS = (5, 7, 14)
# Weekday factors are shrunk towards 1 by a prior equivalent to this many flat weeks.
FLAT_WEEKS = 3
# Lower bound on noise, as a fraction of the level.
MIN_NOISE = 0.05
# A backtest on few accounts is unreliable, so its margin is blended with a prior that assumes
# Laplace-distributed errors. The prior has the weight of this many observed errors.
PRIOR_ERROR_COUNT = 500


def get_required_window(
    origin: date, horizon: int, history_days: int = HISTORY_DAYS
) -> DateWindow:
    """Return the range of cost dates that ``forecast`` reads."""
    return DateWindow(
        origin - timedelta(horizon + history_days), origin + timedelta(horizon)
    )


def forecast(
    silver: DataFrame,
    origin: date,
    horizon: int = 28,
    coverage: float = 0.8,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Return the forecast, prediction interval and actual cost per account and day from ``origin``.

    The model is fitted on the ``history_days`` before the origin. A longer history gives more stable
    weekday factors, while a shorter one adapts faster. Missing days are treated as zero cost.
    """
    backtest_origin = origin - timedelta(horizon)
    daily = aggregate_daily_costs(silver, *ACCOUNT_KEY)
    date_spine = _build_date_spine(
        daily, [origin, backtest_origin], horizon, history_days
    )
    predictions = materialize(_predict(date_spine))

    scaled_error = safe_divide(F.abs(F.col("cost") - F.col("forecast")), "noise")
    backtest_weight = F.count(scaled_error) / (
        F.count(scaled_error) + PRIOR_ERROR_COUNT
    )
    prior_quantile = -math.log(1 - coverage)
    corrections = (
        predictions.filter(F.col("origin") == F.lit(backtest_origin))
        .groupBy("week")
        .agg(
            (
                backtest_weight
                * (F.percentile_approx(scaled_error, coverage) - prior_quantile)
            ).alias("correction")
        )
    )
    margin = (prior_quantile + coalesce_zero("correction")) * F.col("noise")
    return (
        predictions.filter(F.col("origin") == F.lit(origin))
        # Safe to broadcast: one row per week of the horizon.
        .join(F.broadcast(corrections), "week", "left").select(
            *ACCOUNT_KEY,
            F.date_add("origin", "day").alias("cost_date"),
            F.col("cost").alias("actual_cost"),
            "forecast",
            F.greatest(F.col("forecast") - margin, F.lit(0.0)).alias("lower_bound"),
            (F.col("forecast") + margin).alias("upper_bound"),
        )
    )


def _build_date_spine(
    daily: DataFrame, origins: list[date], horizon: int, history_days: int
) -> DataFrame:
    """Build one row per account, origin and day, from the first observed day through the horizon.

    ``day`` is the offset from the origin.
    """
    day = F.col("day")
    return (
        daily.withColumn("origin", F.explode(F.lit(origins)))
        .withColumn("day", F.datediff("cost_date", "origin"))
        .filter(day.between(-history_days, horizon - 1))
        .groupBy(*ACCOUNT_KEY, "origin")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(day, "daily_cost"))).alias(
                "costs"
            ),
            F.min(day).alias("first_day"),
            F.max(F.when(day < 0, day)).alias("last_day"),
        )
        .filter(F.col("last_day") >= -RECENT_DAYS)
        .withColumn("day", F.explode(F.sequence("first_day", F.lit(horizon - 1))))
        .select(
            *ACCOUNT_KEY,
            "origin",
            day,
            "last_day",
            coalesce_zero(F.col("costs")[day]).alias("cost"),
        )
    )


def _predict(date_spine: DataFrame) -> DataFrame:
    """Compute ``forecast`` and ``noise`` from each origin onward. No window requires a shuffle."""
    day, cost = F.col("day"), F.col("cost")
    series_window = Window.partitionBy(*ACCOUNT_KEY, "origin")
    week_window = Window.partitionBy(*ACCOUNT_KEY, "origin", "week")
    weekday_window = Window.partitionBy(*ACCOUNT_KEY, "origin", F.pmod(day, F.lit(7)))

    def within_lookback(days: int, value: Column) -> Column:
        return F.when(day.between(-days, -1), value)

    n_weeks = F.count("share").over(weekday_window)
    median_share = coalesce_zero(F.median("share").over(weekday_window))
    adjusted = cost / F.col("factor")
    medians = [
        F.median(within_lookback(days, adjusted)).over(series_window)
        for days in LEVEL_DAYS
    ]
    level = sum(medians) / len(medians)
    deviation = F.avg(
        within_lookback(RECENT_DAYS, F.abs(adjusted - F.col("level")))
    ).over(series_window)
    return (
        date_spine.withColumn("week", F.floor(day / 7))
        .withColumn(
            "share", F.when(day < 0, safe_divide(cost, F.avg(cost).over(week_window)))
        )
        .withColumn(
            "factor", (n_weeks * median_share + FLAT_WEEKS) / (n_weeks + FLAT_WEEKS)
        )
        .withColumn(
            "level", F.when(F.col("last_day") >= -INACTIVE_DAYS, level).otherwise(0.0)
        )
        .withColumn("noise", (deviation + MIN_NOISE * F.col("level")) * F.col("factor"))
        .withColumn("forecast", F.col("level") * F.col("factor"))
        .filter(day >= 0)
        .select(*ACCOUNT_KEY, "origin", day, "week", cost, "forecast", "noise")
    )
