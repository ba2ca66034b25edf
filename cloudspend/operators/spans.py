"""Convert timestamped observations into validity intervals (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cloudspend.functions.columns import null_safe_join
from cloudspend.operators.cleaning import get_max_per_key
from cloudspend.storage.scratch import materialize

# Keys with more rows than this are treated as skewed and range-partitioned by time across tasks.
MAX_ROWS_PER_KEY = 50_000


def build_value_intervals(
    df: DataFrame,
    keys: Sequence[str],
    at: str,
    values: Sequence[str],
    precedence: Sequence[str] | None = None,
    max_rows_per_key: int = MAX_ROWS_PER_KEY,
) -> DataFrame:
    """Return one row per key and consecutive run of equal ``values``, ordered by timestamp ``at``.

    Rows with the same key and timestamp are deduplicated to the highest by ``precedence``, which
    must include ``values`` and defaults to them. The result has the keys, a 1-based ``span_no``,
    the precedence columns of the run's first row, ``valid_from``, and ``valid_to``, which is null
    for the last run.

    A first pass over the key columns counts rows per key. Regular keys then need a single shuffle,
    while skewed keys take extra stages so that no task processes an entire key.
    """
    precedence = precedence or values
    df = df.select(*keys, F.col(at).alias("valid_from"), *precedence)
    columns = [*keys, "span_no", *precedence, "valid_from", "valid_to"]

    def deduplicate_observations(subset_df: DataFrame) -> DataFrame:
        deduped_df = get_max_per_key(subset_df, [*keys, "valid_from"], precedence)
        return deduped_df.withColumn("_value", F.struct(*values))

    def build_key_intervals(subset_df: DataFrame) -> DataFrame:
        return _build_group_intervals(
            deduplicate_observations(subset_df.repartition(*keys)), keys
        ).select(*columns)

    hashed_df = df.withColumn("_key", F.xxhash64(*keys))
    skewed_keys_df = materialize(
        hashed_df.groupBy("_key").count().filter(F.col("count") > max_rows_per_key)
    )
    if skewed_keys_df.isEmpty():
        return build_key_intervals(df)
    regular_df = hashed_df.join(skewed_keys_df, "_key", "left_anti")
    skewed_df = deduplicate_observations(
        hashed_df.join(skewed_keys_df, "_key", "left_semi")
    )
    return build_key_intervals(regular_df).unionByName(
        _build_skewed_key_intervals(skewed_df, keys).select(*columns)
    )


def _build_group_intervals(
    observations_df: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    time_window = Window.partitionBy(*group_by).orderBy("valid_from")
    value_changed = ~F.col("_value").eqNullSafe(F.lag("_value").over(time_window))
    starts_df = observations_df.withColumn("_opens", value_changed).filter("_opens")
    return starts_df.withColumns(
        {
            "span_no": F.row_number().over(time_window),
            "valid_to": F.lead("valid_from").over(time_window),
        }
    )


def _build_skewed_key_intervals(
    observations_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build intervals per time slice for skewed keys, then merge using one summary row per slice.

    A slice's first interval is merged into the previous slice's last interval if their values match.
    """
    slice_key = [*keys, "_slice"]
    partitioned_df = observations_df.repartitionByRange(*keys, "valid_from")
    intervals_df = materialize(
        _build_group_intervals(
            partitioned_df.withColumn("_slice", F.spark_partition_id()), slice_key
        )
    )
    slices_df = intervals_df.groupBy(*slice_key).agg(
        F.count("*").alias("_spans"),
        F.min(F.struct("valid_from", "valid_to", "_value")).alias("_first"),
        F.max_by("_value", "valid_from").alias("_last_value"),
    )

    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    following_window = slice_window.orderBy(F.desc("_slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    continues_previous = F.col("_first._value").eqNullSafe(
        F.lag("_last_value").over(slice_window)
    )
    first_new_start = F.when(F.col("_continues"), F.col("_first.valid_to"))
    running_count = F.sum(F.col("_spans") - F.col("_continues").cast("int")).over(
        slice_window
    )
    boundaries_df = slices_df.withColumn("_continues", continues_previous).select(
        *slice_key,
        "_continues",
        (running_count - F.col("_spans")).alias("_shift"),
        F.min(first_new_start.otherwise(F.col("_first.valid_from")))
        .over(following_window)
        .alias("_next_opened"),
    )
    return (
        null_safe_join(intervals_df, materialize(boundaries_df), slice_key)
        .filter(~F.col("_continues") | (F.col("span_no") > 1))
        .withColumn("span_no", (F.col("span_no") + F.col("_shift")).cast("int"))
        .withColumn("valid_to", F.coalesce("valid_to", "_next_opened"))
    )
