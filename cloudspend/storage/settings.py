"""Warehouse-level settings, persisted alongside the tables because they apply to all later runs."""

import json
from datetime import date

from pyspark.sql import functions as F

from cloudspend.operators.gates import QUALITY_RULES, QualityRules
from cloudspend.storage import tables
from cloudspend.storage.warehouse import Warehouse


def load_active_gates(warehouse: Warehouse) -> QualityRules:
    """Return the most recently stored quality rules, falling back to the defaults."""
    return _read(warehouse).get("gates", QUALITY_RULES)


def store_gates(warehouse: Warehouse, rules: QualityRules) -> None:
    """Persist the quality rules that later runs use to validate records."""
    _update_settings(warehouse, gates=dict(rules))


def expired_before(warehouse: Warehouse) -> date | None:
    """Return the retention cutoff, if any. Reports use monthly aggregates for earlier dates."""
    cutoff = _read(warehouse).get("expired_before")
    return cutoff and date.fromisoformat(cutoff)


def store_expiry(warehouse: Warehouse, cutoff: date | None) -> None:
    """Persist the retention cutoff, or clear it with ``None`` to ignore the monthly aggregates."""
    _update_settings(warehouse, expired_before=cutoff and cutoff.isoformat())


def _read(warehouse: Warehouse) -> dict:
    row = warehouse.exists(tables.SETTINGS) and warehouse.read(tables.SETTINGS).first()
    return json.loads(row.settings) if row else {}


def _update_settings(warehouse: Warehouse, **updates: object) -> None:
    json_col = F.lit(json.dumps(_read(warehouse) | updates)).alias("settings")
    warehouse.replace(
        tables.SETTINGS, warehouse.spark.range(1, numPartitions=1).select(json_col)
    )
