"""Medians over sliding windows, which Spark's built-in median does not support."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def twice_median(sorted_values: Column | str) -> Column:
    """Return the sum of the two middle elements of a sorted array, or null if it is empty.

    Unlike the median itself, this needs no division and so stays exact for decimals.
    """
    size = F.array_size(sorted_values)
    return F.get(sorted_values, F.shiftright(size - 1, 1)) + F.get(
        sorted_values, F.shiftright(size, 1)
    )
