"""Store intermediate results in a shared scratch directory so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SCRATCH_DIR_SETTING = "spark.checkpoint.dir"

# Writes a DataFrame to the scratch directory and returns the reloaded copy.
Stage = Callable[[DataFrame], DataFrame]


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all nodes. It must be configured unless in local mode."""
    configured_dir = spark.conf.get(SCRATCH_DIR_SETTING, None)
    if configured_dir:
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SCRATCH_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cloudspend-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/cloudspend-{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage, for results that are returned to a caller.

    Unlike a checkpoint, the Parquet copy supports pruning and has accurate size statistics for
    broadcast decisions. Like a checkpoint, it remains until the scratch directory is cleared.
    """
    return _write_and_reload(
        df.sparkSession, df, make_scratch_path(df.sparkSession, "result")
    )


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder in the scratch directory and delete it on exit."""
    folder = make_scratch_path(spark, purpose)
    # PySpark has no file system API, and the folder may be on any Hadoop-compatible file system.
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``materialize`` whose copies are deleted on exit."""
    with scratch_folder(spark, "staging") as folder:
        yield lambda df: _write_and_reload(spark, df, f"{folder}/{uuid.uuid4().hex}")


def _write_and_reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
