"""Helpers for capturing the physical plans of queries and their intermediate writes."""

import io
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from threading import Lock
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter

_STDOUT_LOCK = Lock()


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


@contextmanager
def written_plans(mode: str = "simple") -> Iterator[list[str]]:
    """Capture the query plan of each DataFrame written inside the ``with`` block."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan_and_init(writer, df):
        plans.append(get_query_plan(df, mode))
        original_init(writer, df)

    with mock.patch.object(DataFrameWriter, "__init__", capture_plan_and_init):
        yield plans
