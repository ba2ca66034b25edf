"""Helpers for null-safe joins and for arguments that accept a Column or a column name."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, plus the optional extra condition ``also``.

    Pass the larger DataFrame as ``left``; its key columns are kept. A null-safe join adds its own
    shuffle on both sides, even after an aggregation on the same keys. That plan lets adaptive query
    execution split skewed partitions, or broadcast ``right`` if it turns out small at runtime.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    conditions += [] if also is None else [also]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
