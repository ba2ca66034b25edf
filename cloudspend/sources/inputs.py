"""Input tables for queries, read from a data folder and optionally a warehouse."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cloudspend import schemas
from cloudspend.operators.cleaning import (
    build_clean_amounts,
    build_clean_records,
    filter_by_period_start,
    deduplicate_amounts,
)
from cloudspend.operators.gates import QUALITY_RULES, QualityRules
from cloudspend.periods import DateWindow
from cloudspend.session import (
    tune_task_sizes,
    split_large_partitions,
    apply_scan_defaults,
)
from cloudspend.sources.pages import pages_to_cost_records
from cloudspend.sources.registry import get_registered_accounts
from cloudspend.storage import tables
from cloudspend.storage.scratch import materialize
from cloudspend.storage.settings import load_active_gates
from cloudspend.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Inputs:
    """Input tables in a folder, each stored as a file or subfolder named ``<table>.<file_format>``.

    Supported formats are ``parquet``, ``orc`` and ``json`` (JSON Lines). Each table is read with an
    explicit schema.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"

    @staticmethod
    def of(spark: SparkSession, data: InputSource) -> Inputs:
        """Return an existing ``Inputs`` unchanged, or create one from a Parquet folder path."""
        return data if isinstance(data, Inputs) else Inputs(spark, data)

    @property
    def cost_records(self) -> DataFrame:
        """Raw cost history, with one row per pull, cost date and dimension combination."""
        return tune_task_sizes(self._read("cost_records", schemas.BRONZE))

    @property
    def cost_pages(self) -> DataFrame:
        """Saved responses and failed requests not yet ingested into the raw history."""
        return self._read("cost_pages", schemas.COST_PAGES)

    @property
    def fetch_windows(self) -> DataFrame:
        """The date range requested by each fetch, with an exclusive end date."""
        return self._read("fetch_windows", schemas.FETCH_WINDOWS)

    @property
    def registry_versions(self) -> DataFrame:
        """All versions of each deployment's registry document."""
        return self._read("registry_versions", schemas.REGISTRY_VERSIONS)

    @property
    def usage_lines(self) -> DataFrame:
        """Usage line items. Rows with the same ``line_id`` are duplicates."""
        return self._read("usage_lines", schemas.USAGE_LINES)

    @property
    def commitments(self) -> DataFrame:
        """Reservations and savings plans."""
        return self._read("commitments", schemas.COMMITMENTS)

    @property
    def org_accounts(self) -> DataFrame:
        """The organization's own account list."""
        return self._read("org_accounts", schemas.ORG_ACCOUNTS)

    @property
    def org_units(self) -> DataFrame:
        """The OU hierarchy: each OU and its parent."""
        return self._read("org_units", schemas.ORG_UNITS)

    @property
    def budgets(self) -> DataFrame:
        """Monthly budget line items per OU. Rows with the same ``budget_id`` are duplicates."""
        return self._read("budgets", schemas.BUDGETS)

    @property
    def exchange_rates(self) -> DataFrame:
        """Daily exchange rates in dollars per currency unit, including corrections."""
        return self._read("exchange_rates", schemas.EXCHANGE_RATES)

    def gates(self) -> QualityRules:
        """Return the data quality rules used to build ``silver``."""
        return QUALITY_RULES

    def registry(self) -> DataFrame:
        """Return the current registry, materialized to give joins accurate size statistics."""
        return materialize(get_registered_accounts(self.registry_versions))

    def new_records(self) -> DataFrame:
        """Return raw cost records parsed from the saved pages of registered accounts."""
        return pages_to_cost_records(self.cost_pages, self.registry())

    def history(self, window: DateWindow | None = None) -> DataFrame:
        """Return the raw history, optionally filtered to ``window``.

        Partitions are sized so that each task can sort or aggregate in memory.
        """
        records_df = (
            filter_by_period_start(self.cost_records, window)
            if window
            else self.cost_records
        )
        return split_large_partitions(records_df, schemas.COST_KEY)

    def survivors(self) -> DataFrame:
        """Return the latest record per cost key before validation, with the columns to validate."""
        return deduplicate_amounts(self.history())

    def silver(self, window: DateWindow | None = None) -> DataFrame:
        """Return the silver table's keys and amounts, optionally filtered to ``window``."""
        return build_clean_amounts(self.history(window))

    def full_silver(self) -> DataFrame:
        """Return the silver table with all columns."""
        return build_clean_records(self.history())

    def path(self, table_name: str) -> str:
        """Return the path of the given table."""
        return f"{self.folder}/{table_name}.{self.file_format}"

    def _read(self, table_name: str, schema: schemas.Schema) -> DataFrame:
        apply_scan_defaults(self.spark)
        reader = self.spark.read.option("mode", "FAILFAST")
        return reader.load(
            self.path(table_name), self.file_format, schemas.to_ddl(schema)
        )


@dataclass(frozen=True, kw_only=True)
class StoredInputs(Inputs):
    """Inputs that read costs, quality rules and the registry from a warehouse.

    This avoids repeating deduplication in every query. Other tables are still read from the folder.
    """

    warehouse: Warehouse

    @property
    def cost_records(self) -> DataFrame:
        return tune_task_sizes(self._stored(tables.BRONZE))

    def gates(self) -> QualityRules:
        return load_active_gates(self.warehouse)

    def registry(self) -> DataFrame:
        table_exists = self.warehouse.exists(tables.REGISTRY)
        return (
            self.warehouse.read(tables.REGISTRY) if table_exists else super().registry()
        )

    def survivors(self) -> DataFrame:
        return self.full_silver().unionByName(
            self._stored(tables.QUARANTINE).drop("failed_rules")
        )

    def silver(self, window: DateWindow | None = None) -> DataFrame:
        amounts_df = self._stored(tables.SILVER).drop(
            "time_period_end", "unit", "estimated"
        )
        filtered_df = (
            amounts_df.filter(window.holds_day("time_period_start"))
            if window
            else amounts_df
        )
        return tune_task_sizes(filtered_df)

    def full_silver(self) -> DataFrame:
        return tune_task_sizes(self._stored(tables.SILVER))

    def _stored(self, table: tables.Table) -> DataFrame:
        if not self.warehouse.exists(table):
            raise LookupError(
                f"the namespace {self.warehouse.namespace} has no {table.name} table"
            )
        return self.warehouse.read(table)


# A query's data source: a data folder path or an Inputs instance.
InputSource = str | Inputs
