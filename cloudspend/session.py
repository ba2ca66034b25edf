"""Spark session setup for the CLI and tests, partition tuning, and concurrent job execution."""

import math
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# These settings do not affect results. AQE handles skewed join keys and skewed partitions.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # A single micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site adds several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
# Minimum number of scan partitions, unless spark.sql.files.minPartitionNum is set.
SCAN_PARALLELISM_SETTING = "spark.sql.leafNodeDefaultParallelism"

# File scan defaults, applied unless the session overrides them. They do not affect results.
SCAN_DEFAULTS = {
    # A cost record takes about 11 bytes in Parquet and 200 in a sort, so Spark's default of 128 MB
    # would need over 2 GB of memory per task.
    MAX_PARTITION_BYTES_SETTING: "16m",
    # With Spark's default of 4 MB, a 16 MB partition would hold only four files, however small.
    "spark.sql.files.openCostInBytes": "128k",
    # By default, file listing launches one task per table partition, up to 10,000.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# Spark tracks one shuffle block per map/reduce task pair, so above this limit spilling is cheaper.
MAX_SHUFFLE_PARTITIONS = 50_000

# Sorting this many cost records takes about 400 MB. A 16 MB partition usually has fewer.
RECORDS_PER_TASK = 2_000_000
# Each split decodes its source partition again. Sized for 128 MB row groups; larger ones may spill.
MAX_PARTITION_SPLITS = 8


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; the master and sizing come from spark-submit or ``settings``."""
    builder = SparkSession.builder.appName("cloudspend")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def apply_scan_defaults(spark: SparkSession) -> None:
    """Apply any unset ``SCAN_DEFAULTS``. They are not restored, since DataFrames are lazy."""
    for key, value in SCAN_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def tune_task_sizes(scan_df: DataFrame) -> DataFrame:
    """Tune the session to keep scan and post-shuffle tasks small, and return ``scan_df``.

    The session's maximum partition size may be too large for cost data. Spark then distributes
    files by core count, so the data sorted per task grows with the input. This leaves that limit
    unchanged and raises scan parallelism for the rest of the session instead. ``scan_df`` must not
    contain a shuffle, because counting its partitions would execute it.
    """
    conf = scan_df.sparkSession.conf
    current_size = conf.get(MAX_PARTITION_BYTES_SETTING)
    target_size = SCAN_DEFAULTS[MAX_PARTITION_BYTES_SETTING]
    if current_size != target_size:
        conf.set(MAX_PARTITION_BYTES_SETTING, target_size)
        try:
            target_partitions = _count_scan_partitions(scan_df)
        finally:
            conf.set(MAX_PARTITION_BYTES_SETTING, current_size)
        if target_partitions > _count_scan_partitions(scan_df):
            conf.set(SCAN_PARALLELISM_SETTING, target_partitions)
    return tune_shuffle_partitions(scan_df)


def tune_shuffle_partitions(scan_df: DataFrame) -> DataFrame:
    """Ensure at least one shuffle partition per scan task, and return ``scan_df``.

    With a fixed partition count, the data sorted per task after a shuffle grows with the input: AQE
    coalesces small partitions but never splits those of an aggregation. The count is only ever
    increased and is not restored, since DataFrames are lazy. ``scan_df`` must not contain a
    shuffle, because counting its partitions would execute it.
    """
    _increase_shuffle_partitions(scan_df.sparkSession, scan_df.rdd.getNumPartitions())
    return scan_df


def split_large_partitions(scan_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Split ``scan_df`` so that each task processes at most about ``RECORDS_PER_TASK`` rows.

    A byte limit cannot bound task size because a Parquet row group is read whole, so this counts
    rows, which triggers a job. If any partition is too large, every partition is read by several
    tasks that each keep one hash bucket of ``key``. This adds no shuffle, and rows with the same
    key can still be aggregated map-side.
    """
    total_rows = scan_df.count()
    max_partition_rows = (
        _count_max_partition_rows(scan_df)
        if total_rows > RECORDS_PER_TASK
        else total_rows
    )
    if max_partition_rows <= RECORDS_PER_TASK:
        return scan_df
    _increase_shuffle_partitions(
        scan_df.sparkSession, math.ceil(total_rows / RECORDS_PER_TASK)
    )
    num_buckets = min(
        math.ceil(max_partition_rows / RECORDS_PER_TASK), MAX_PARTITION_SPLITS
    )
    bucket = F.pmod(F.xxhash64(*key), num_buckets)
    return reduce(
        DataFrame.union,
        (scan_df.filter(bucket == bucket_id) for bucket_id in range(num_buckets)),
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave cores idle.

    Waits for all steps, then returns their results or raises the first failure. Each step inherits
    the caller's job group, so cancelling the caller also cancels the steps.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def _increase_shuffle_partitions(spark: SparkSession, tasks: int) -> None:
    target_partitions = min(tasks, MAX_SHUFFLE_PARTITIONS)
    if target_partitions > int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)):
        spark.conf.set(SHUFFLE_PARTITIONS_SETTING, target_partitions)


def _count_max_partition_rows(scan_df: DataFrame) -> int:
    return (
        scan_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )


def _count_scan_partitions(scan_df: DataFrame) -> int:
    """Count partitions on a fresh copy, since a DataFrame caches its initial partitioning."""
    return scan_df.select("*").rdd.getNumPartitions()
