"""Small-file compaction to keep reads fast. Every append adds a file to each partition it writes."""

from pyspark.sql import functions as F

from cloudspend.storage import tables
from cloudspend.storage.scratch import staging
from cloudspend.storage.warehouse import Warehouse

APPEND_ONLY_TABLES = (
    tables.BRONZE,
    tables.DAILY_USAGE_LEDGER,
    tables.OVERRUN_LEDGER,
    tables.FETCH_LEDGER,
)
SMALL_FILE_BYTES = 8 * 2**20


def compact_small_files(
    warehouse: Warehouse, table: tables.Table, max_files: int = 30
) -> None:
    """Rewrite partitions with more than ``max_files`` small files, leaving the data unchanged."""
    if not warehouse.exists(table):
        return
    partition_columns = warehouse.partitioning(table)
    small_files_df = warehouse.read(table).filter(
        F.col("_metadata.file_size") < SMALL_FILE_BYTES
    )
    file_counts_df = small_files_df.groupBy(*partition_columns).agg(
        F.count_distinct("_metadata.file_name").alias("files")
    )
    with staging(warehouse.spark) as stage:
        fragmented_df = stage(
            file_counts_df.filter(F.col("files") > max_files).select(*partition_columns)
        )
        warehouse.replace_partitions(
            table, warehouse.read_matching(table, fragmented_df)
        )
