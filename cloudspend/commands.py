"""Handlers for the scheduled commands. Each orchestrates library jobs against one warehouse."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cloudspend.audits.coverage import build_repull_requests
from cloudspend.operators.gates import QualityRules
from cloudspend.periods import DateWindow, month_start
from cloudspend.plans import (
    appends,
    closing,
    ingest,
    refresh,
    removals,
    updates,
    upkeep,
)
from cloudspend.sources.inputs import Inputs
from cloudspend.sources.pages import decode_pages, pages_to_cost_records
from cloudspend.sources.registry import build_membership_intervals, read_documents
from cloudspend.sources.remote import build_window_requests
from cloudspend.sources.sdk import assume_role
from cloudspend.storage import tables
from cloudspend.storage.scratch import materialize, staging
from cloudspend.storage.settings import load_active_gates
from cloudspend.storage.warehouse import Warehouse
from cloudspend.streaming import charges, freshness, health, layers
from cloudspend.streaming.feeds import FileStreamSource

STREAMS = (
    "bronze",
    "silver",
    "monthly-report",
    "daily-usage",
    "overrun-alerts",
    "account-health",
    "delivery-freshness",
)


@dataclass(frozen=True)
class Commands:
    """CLI command handlers. ``registry_files`` overrides the registry versions with JSON files."""

    inputs: Inputs
    warehouse: Warehouse
    registry_files: str | None = None

    def run(
        self, window: DateWindow, external_id: str | None, concurrency: int | None
    ) -> None:
        """Pull the date window from the cost API and run a full refresh of every layer."""
        self.pull(window, False, external_id, concurrency)
        self.refresh(window, force=False)

    def pull(
        self,
        window: DateWindow,
        gaps_only: bool,
        external_id: str | None,
        concurrency: int | None,
    ) -> None:
        """Pull the date window from the cost API and append the pages to the data folder."""
        if gaps_only:
            silver = self.warehouse.read(tables.SILVER)
            requests = build_repull_requests(
                silver, self._registry(), window, month_start(window.end)
            )
        else:
            requests = build_window_requests(self._registry(), window)
        pages_path = self.inputs.path("cost_pages")
        ingest.pull_to_folder(
            pages_path, requests, assume_role(external_id), concurrency
        )

    def refresh(self, window: DateWindow, force: bool) -> None:
        """Overwrite bronze, silver and the reports with the pulled records for the date window."""
        versions = self._versions()
        pages = self.inputs.cost_pages
        refresh.refresh(self.warehouse, versions, pages, window, force)

    def append(self, load_id: str) -> None:
        """Append the pages to bronze (idempotent per load ID) and rebuild silver and the reports."""
        with self._records() as records:
            appends.append_and_refresh(self.warehouse, load_id, records)

    def merge(self, load_id: str) -> None:
        """Append the pages to bronze (idempotent per load ID) and merge into silver and the reports."""
        self._publish_once()
        with self._records() as records:
            appends.append_and_merge(self.warehouse, load_id, records)

    def increment(self, load_id: str) -> None:
        """Run merge, and from now on also maintain a daily report partitioned by month."""
        if not self.warehouse.exists(tables.LIVE_DAILY_BY_SERVICE):
            updates.start_daily_report(self.warehouse)
        self.merge(load_id)

    def reload(self, window: DateWindow) -> None:
        """Overwrite the date window in every layer for accounts with a complete fetch."""
        self._publish_once()
        updates.reload_window(
            self.warehouse, self.inputs.cost_pages, self._registry(), window
        )

    def backfill(self, window: DateWindow) -> None:
        """Backfill the date window for newly registered accounts only."""
        self._publish_once()
        updates.backfill_accounts(
            self.warehouse, self.inputs.cost_pages, self._registry(), window
        )

    def seed(self) -> None:
        """Rebuild bronze, silver and the reports from previously pulled raw records."""
        refresh.rebuild(self.warehouse, self.inputs.cost_records)

    def regate(self, changes: QualityRules) -> None:
        """Update the quality gates and apply them to stored records and all future runs."""
        gates = {**load_active_gates(self.warehouse), **dict(changes)}
        self._publish_once()
        updates.apply_gates(
            self.warehouse, {name: sql for name, sql in gates.items() if sql}
        )

    def offboard(self) -> None:
        """Delete accounts that have left the registry and the organization from every layer."""
        memberships = build_membership_intervals(self.inputs.registry_versions)
        removals.offboard(
            self.warehouse, removals.leavers(memberships, self.inputs.org_accounts)
        )

    def expire(self, keep_from: date) -> None:
        """Archive bronze records before the retention cutoff and roll up their silver costs by month."""
        removals.expire(self.warehouse, keep_from)

    def close(self, close_date: date) -> None:
        """Post the month that has ended, and adjustments to earlier months, to the ledger."""
        closing.close_month(
            self.warehouse, self.warehouse.read(tables.BRONZE), close_date
        )

    def compact(self, most_files: int) -> None:
        """Compact the small files that appends create in bronze and the streaming ledger tables."""
        for table in upkeep.APPEND_ONLY_TABLES:
            upkeep.compact_small_files(self.warehouse, table, most_files)

    def stream(
        self, job: str, landing: str, checkpoint: str, interval: str | None
    ) -> None:
        """Run a streaming job that updates a table from Parquet files in a landing folder."""
        self._start(
            job, FileStreamSource(landing, checkpoint, interval)
        ).awaitTermination()

    def _start(self, job: str, source: FileStreamSource) -> StreamingQuery:
        match job:
            case "bronze":
                # Snapshot the registry, since batch jobs overwrite it while the stream is running.
                return layers.start_bronze(
                    self.warehouse, source, materialize(self._registry())
                )
            case "silver":
                self._publish_once()
                return layers.start_silver(self.warehouse, source)
            case "monthly-report":
                return layers.start_monthly_report(self.warehouse, source)
            case "daily-usage":
                return charges.start_daily_usage(self.warehouse, source)
            case "overrun-alerts":
                limits = charges.compute_previous_month_costs(
                    self.warehouse.read(tables.SILVER)
                )
                return charges.start_overrun_alerts(self.warehouse, source, limits)
            case "account-health":
                return health.start_account_health(self.warehouse, source)
            case "delivery-freshness":
                return freshness.start_freshness(self.warehouse, source)
        raise ValueError(f"{job!r} is none of the streams {STREAMS}")

    def _versions(self) -> DataFrame:
        if self.registry_files:
            return read_documents(self.inputs.spark, self.registry_files)
        return self.inputs.registry_versions

    def _registry(self) -> DataFrame:
        return ingest.store_registry(self.warehouse, self._versions())

    @contextmanager
    def _records(self) -> Iterator[DataFrame]:
        """Parse the pages once, store the account status and yield the raw cost records."""
        with staging(self.warehouse.spark) as stage:
            registry = self._registry()
            responses = stage(decode_pages(self.inputs.cost_pages))
            ingest.store_status(self.warehouse, responses, registry)
            yield pages_to_cost_records(responses, registry)

    def _publish_once(self) -> None:
        """Publish the reports if missing. Once they exist, every change to silver updates them."""
        if not self.warehouse.exists(tables.DAILY_BY_SERVICE):
            refresh.publish_reports(self.warehouse)
