"""Shared operator helpers for staging results, finding duplicate keys and mapping Arrow batches."""

import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import chain
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cloudspend.storage.scratch import Stage, staging

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Approximate limit on the input Python processes at a time, regardless of Spark's Arrow batch size.
MAX_SLICE_BYTES = 2 << 20

RowGenerator = Callable[..., Iterable[tuple]]


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Stage]:
    """Stage intermediate results in the shared directory for the duration of the ``with`` block.

    A materialized step no longer needs its shuffle files, so eager shuffle cleanup is enabled. Peak
    disk usage is then that of the largest step rather than the sum of all steps.
    """
    with setting(spark, SHUFFLE_CLEANUP_SETTING, True), staging(spark) as stage:
        yield stage


@contextmanager
def setting(spark: SparkSession, key: str, value: bool | int) -> Iterator[None]:
    """Override a session config value for the duration of the ``with`` block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def filter_duplicate_keys(df: DataFrame, key: list[str], stage: Stage) -> DataFrame:
    """Return the rows whose key occurs more than once. ``df`` is read twice, so materialize it first.

    Key counts are partially aggregated before the shuffle. Materializing the result leaves a plain
    join whose skewed partitions AQE can split.
    """
    duplicate_keys = stage(
        df.groupBy(*key).count().where(F.col("count") > 1).select(*key)
    )
    return df.join(duplicate_keys, key, "left_semi")


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Recursively halve batches until each has at most ``MAX_SLICE_BYTES`` or a single row."""
    for batch in batches:
        if batch.nbytes > MAX_SLICE_BYTES and batch.num_rows > 1:
            half = batch.num_rows // 2
            yield from slice_batches([batch.slice(0, half), batch.slice(half)])
        elif batch.num_rows:
            yield batch


def map_batches(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply ``func``, which maps one Arrow batch to another, to each size-limited slice of ``df``."""
    add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(lambda batches: map(func, slice_batches(batches)), schema)


def flat_map(df: DataFrame, func: RowGenerator, schema: str) -> DataFrame:
    """Apply ``func`` to each row's values and return the tuples it yields, using Arrow batches."""

    def apply_to_rows(*columns: list) -> Iterator[tuple]:
        return chain.from_iterable(map(func, *columns))

    return map_batches(df, _wrap_column_function(apply_to_rows, schema), schema)


def map_partitions(df: DataFrame, func: RowGenerator, schema: str) -> DataFrame:
    """Apply ``func`` to the columns of each non-empty partition and return the tuples it yields."""
    apply_to_table = _wrap_column_function(func, schema)

    def apply_to_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            yield apply_to_table(pa.Table.from_batches(batches))

    add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(apply_to_partition, schema)


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the package's root to the workers' ``PYTHONPATH``, as needed to run from a checkout."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    existing_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*existing_paths, root]))


def _wrap_column_function(func: RowGenerator, schema: str) -> Callable:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(table: pa.RecordBatch | pa.Table) -> pa.RecordBatch:
        results = func(*(column.to_pylist() for column in table.columns))
        return pa.record_batch(
            list(zip(*results)) or [[]] * len(arrow_schema), schema=arrow_schema
        )

    return apply
