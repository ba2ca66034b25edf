"""A namespace of managed Parquet tables in a Spark catalog."""

from __future__ import annotations

import json
import logging
import re
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudspend.functions.columns import null_safe_join
from cloudspend.schemas import to_ddl
from cloudspend.session import apply_scan_defaults
from cloudspend.storage import partitions
from cloudspend.storage.partitions import sql_text
from cloudspend.storage.scratch import make_scratch_path, staging
from cloudspend.storage.tables import LAYOUTS, Table

log = logging.getLogger(__name__)

SESSION_CATALOG = "spark_catalog"

# Table property that stores the partition columns and marks the table as created by this library.
# Tables without it are never read, written or dropped.
PARTITIONING_PROPERTY = "cloudspend.partitioning"

# Suffixes of the staging and backup tables used while a report table is replaced.
NEXT, FORMER = "__next", "__former"


class Warehouse:
    """Creates, reads and writes tables. A table that was never written reads as empty.

    New data is staged and committed only after all tasks succeed, using dynamic partition overwrite
    for partitioned tables and a rename for unpartitioned ones. Lost executors and failed jobs
    therefore leave existing rows intact. Concurrent writers to the same table are not supported.

    ``namespace`` is ``schema`` or ``catalog.schema``. ``layout`` is a key of ``tables.LAYOUTS``. It
    applies only to new tables; existing tables keep their partitioning.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        location: str | None = None,
        layout: str = "account",
    ):
        match = re.fullmatch(r"(?:(\w+)\.)?(\w+)", namespace, re.ASCII)
        if not match:
            raise ValueError(
                f"{namespace!r} is neither a schema nor a catalog and a schema"
            )
        apply_scan_defaults(spark)
        self.spark = spark
        self.namespace = namespace
        self._catalog = match[1] or SESSION_CATALOG
        self._schema = match[2]
        self._layout = LAYOUTS[layout]
        self._properties: dict[str, dict[str, str]] = {}
        location_clause = f"LOCATION {sql_text(location)}" if location else ""
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS `{self._catalog}`.`{self._schema}` {location_clause}"
        )

    @classmethod
    def open(
        cls, spark: SparkSession, namespace: str | None = None, layout: str = "account"
    ) -> Warehouse:
        """Open ``namespace`` or, if omitted, create an empty one in shared scratch storage."""
        location = None if namespace else make_scratch_path(spark, "warehouse")
        return cls(
            spark, namespace or f"cloudspend_{uuid.uuid4().hex}", location, layout
        )

    def exists(self, table: Table) -> bool:
        """Return whether the table exists, without listing files or partitions."""
        if table.name in self._properties or self._holds(table.name):
            return True
        if self._holds(table.name + FORMER):
            log.warning("restoring %s, whose replacement stopped halfway", table.name)
            self._rename(table.name + FORMER, table.name)
            return True
        return False

    def name(self, table: Table) -> str:
        """Return the fully qualified table name, creating the table if it does not exist."""
        self.properties(table)
        return self._qualified(table.name)

    def properties(self, table: Table) -> dict[str, str]:
        """Return the table properties stored in the catalog."""
        if table.name not in self._properties:
            if self.exists(table):
                self.spark.catalog.refreshTable(self._qualified(table.name))
            else:
                partition_cols = self._layout.get(table.name, table.partition_by)
                properties = {
                    "quality": table.quality,
                    PARTITIONING_PROPERTY: json.dumps(partition_cols),
                }
                self._create(table, table.name, properties)
            self._properties[table.name] = self._own_properties(table.name)
        return self._properties[table.name]

    def partitioning(self, table: Table) -> list[str]:
        """Return the partition columns of the stored table."""
        return json.loads(self.properties(table)[PARTITIONING_PROPERTY])

    def read(self, table: Table) -> DataFrame:
        """Read the table in declared column order; the catalog puts partition columns last."""
        return self.spark.table(self.name(table)).select(*table.schema)

    def read_matching(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Read the rows that match ``keys_df`` on all of its columns, with a null-safe semi join."""
        existing_df = self.read(table)
        if partition_cols := [
            column for column in self.partitioning(table) if column in keys_df.columns
        ]:
            existing_df = existing_df.filter(
                partitions.build_pruning_filter(keys_df.select(*partition_cols))
            )
        return null_safe_join(existing_df, keys_df, keys_df.columns, "left_semi")

    def is_empty(self, table: Table) -> bool:
        """Return whether the table is missing or has no rows."""
        return not self.exists(table) or self.read(table).isEmpty()

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows. Call ``recover`` before resuming after a possibly interrupted append."""
        self._insert(table, df, overwrite=False)

    def recover(self, table: Table) -> None:
        """Register partitions that an interrupted append wrote but did not add to the catalog."""
        if self._catalog == SESSION_CATALOG:
            self.spark.catalog.recoverPartitions(self.name(table))

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the entire table with ``df`` and return the stored result.

        ``df`` is evaluated once and may read from the target table.
        """
        if not self.exists(table):
            self._insert(table, df, overwrite=True)
        elif self._catalog != SESSION_CATALOG:
            df.select(*table.schema).writeTo(self.name(table)).overwrite(F.lit(True))
        elif self.partitioning(table):
            self._overwrite_and_sweep(table, df)
        else:
            self._write_aside_and_swap(table, df)
        return self.read(table)

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._insert(table, df, overwrite=True)

    def replace_matching(
        self,
        table: Table,
        keys_df: DataFrame,
        df: DataFrame,
        condition: Column | None = None,
    ) -> None:
        """Delete the rows that match ``keys_df`` and satisfy ``condition``, and insert ``df``.

        Only partitions present in ``keys_df`` are rewritten. It must include the table's partition
        columns and cover every row of ``df``. Both DataFrames are evaluated more than once.
        """
        partition_cols = self.partitioning(table)
        if not partition_cols or not set(partition_cols) <= set(keys_df.columns):
            raise ValueError(
                f"{keys_df.columns} do not identify partitions of {table.name}"
            )
        affected_partitions = keys_df.select(*partition_cols)
        new_df = df.select(*table.schema)
        if condition is None and len(keys_df.columns) == len(partition_cols):
            self.refill(table, affected_partitions, new_df)
            return

        def read_retained_rows(partitions_df: DataFrame) -> DataFrame:
            existing_df = partitions.filter_to_partitions(
                self.read(table), partitions_df
            )
            return null_safe_join(
                existing_df, keys_df, keys_df.columns, "left_anti", condition
            )

        with staging(self.spark) as stage:
            # Only partitions with no new rows can become empty, so only those are read twice.
            empty_partitions = stage(
                partitions.find_empty_partitions(affected_partitions, new_df)
            )
            if not empty_partitions.isEmpty():
                empty_partitions = stage(
                    partitions.find_empty_partitions(
                        empty_partitions, read_retained_rows(empty_partitions)
                    )
                )
            self._insert(
                table,
                new_df.unionByName(read_retained_rows(affected_partitions)),
                overwrite=True,
            )
            self.drop_partitions(table, empty_partitions)

    def refill(
        self, table: Table, affected_partitions: DataFrame, df: DataFrame
    ) -> None:
        """Overwrite ``affected_partitions`` with ``df`` and drop any that are left empty."""
        with staging(self.spark) as stage:
            empty_partitions = stage(
                partitions.find_empty_partitions(affected_partitions, df)
            )
            self._insert(table, df, overwrite=True)
            self.drop_partitions(table, empty_partitions)

    def drop_partitions(self, table: Table, partitions_df: DataFrame) -> None:
        """Drop the given partitions and their data."""
        for statement in partitions.generate_drop_statements(
            self.name(table), partitions_df
        ):
            self.spark.sql(statement)

    def _overwrite_and_sweep(self, table: Table, df: DataFrame) -> None:
        """Overwrite a partitioned table and drop its stale partitions.

        Existing partitions come from the catalog, so no old files are listed or opened.
        """
        partition_cols = self.partitioning(table)
        existing_partitions = partitions.list_catalog_partitions(
            self.spark, self.name(table), partition_cols
        )
        typed_cols = (
            F.col(column).cast(table.schema[column]) for column in partition_cols
        )
        with staging(self.spark) as stage:
            self.refill(
                table,
                existing_partitions.select(*typed_cols),
                stage(df.select(*table.schema)),
            )

    def _write_aside_and_swap(self, table: Table, df: DataFrame) -> None:
        """Write to a staging table and swap it in by renaming.

        A direct overwrite is unsafe because Spark truncates an unpartitioned table before writing.
        """
        self._drop(table.name + NEXT)
        self._create(table, table.name + NEXT, self.properties(table))
        self._insert(table, df, overwrite=False, suffix=NEXT)
        self._drop(table.name + FORMER)
        self._rename(table.name, table.name + FORMER)
        self._rename(table.name + NEXT, table.name)
        self._drop(table.name + FORMER)
        self.spark.catalog.refreshTable(self.name(table))

    def _qualified(self, name: str) -> str:
        return f"`{self._catalog}`.`{self._schema}`.{name}"

    def _holds(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(name))

    def _own_properties(self, name: str) -> dict[str, str]:
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self._qualified(name)}").collect()
        )
        if PARTITIONING_PROPERTY not in properties:
            raise RuntimeError(
                f"{self._qualified(name)} was not created by this library"
            )
        return properties

    def _create(self, table: Table, name: str, properties: dict[str, str]) -> None:
        partition_cols = json.loads(properties[PARTITIONING_PROPERTY])
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
        )
        property_pairs = (
            f"{sql_text(key)} = {sql_text(value)}" for key, value in properties.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._qualified(name)} ({to_ddl(table.schema)}) "
            f"USING parquet OPTIONS (partitionOverwriteMode 'dynamic') {partition_clause} "
            f"COMMENT {sql_text(table.comment)} TBLPROPERTIES ({', '.join(property_pairs)})"
        )

    def _rename(self, name: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self._qualified(name)} RENAME TO `{self._schema}`.{new_name}"
        )

    def _drop(self, name: str) -> None:
        if self._holds(name) and self._own_properties(name):
            self.spark.sql(f"DROP TABLE {self._qualified(name)}")

    def _insert(
        self, table: Table, df: DataFrame, overwrite: bool, suffix: str = ""
    ) -> None:
        partition_cols = self.partitioning(table)
        name = self.name(table) + suffix
        df = df.select(
            *(column for column in table.schema if column not in partition_cols),
            *partition_cols,
        )
        if partition_cols:
            if table.rebalance:
                # Write one file per small partition and split skewed partitions across tasks.
                df = df.hint("rebalance", *partition_cols)
            df = df.sortWithinPartitions(
                *dict.fromkeys([*partition_cols, *table.sort_by])
            )
        start_time = time.monotonic()
        if overwrite and self._catalog != SESSION_CATALOG:
            # Other catalogs ignore the table's partitionOverwriteMode, so request it on the writer.
            df.writeTo(name).overwritePartitions()
        else:
            df.write.insertInto(name, overwrite=overwrite)
        log.info(
            "wrote %s.%s in %.1f s",
            self.namespace,
            table.name,
            time.monotonic() - start_time,
        )
