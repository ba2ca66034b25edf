"""Top-k per group and shares of group totals, without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloudspend.functions.columns import null_safe_join


def top_k_by_cost(
    costs_df: DataFrame, group_by: Sequence[str], tie_breaker: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group by ``cost``, numbered by ``cost_rank``.

    Ties are ordered by ascending ``tie_breaker``, nulls last. Spark also applies the limit before
    the shuffle if ``k`` is at most spark.sql.optimizer.windowGroupLimitThreshold.
    """
    rank_window = Window.partitionBy(*group_by).orderBy(
        F.desc("cost"), F.asc_nulls_last(tie_breaker)
    )
    ranked_df = costs_df.withColumn("cost_rank", F.row_number().over(rank_window))
    return ranked_df.filter(F.col("cost_rank") <= k)


def with_group_aggregates(
    df: DataFrame, group_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Join group aggregates onto each row. Unlike a window, a join can split a skewed group."""
    return null_safe_join(df, df.groupBy(*group_by).agg(*aggregates), group_by)
