"""Fault injection helpers that fail a job at a specific write."""

from itertools import count
from unittest import mock

from cloudspend.storage.tables import Table
from cloudspend.storage.warehouse import Warehouse


class InjectedFailure(Exception):
    pass


def fail_during_write(table: Table, partial_rows: int = 0, successful_writes: int = 0):
    """Return a context manager that makes writes to ``table`` fail.

    The first ``successful_writes`` writes complete. Each later one inserts up to ``partial_rows``
    rows and then raises ``InjectedFailure``.
    """
    original_insert = Warehouse._insert
    write_counter = count()

    def failing_insert(warehouse, target, df, **kwargs):
        if target != table or next(write_counter) < successful_writes:
            return original_insert(warehouse, target, df, **kwargs)
        if partial_rows:
            original_insert(warehouse, target, df.limit(partial_rows), **kwargs)
        raise InjectedFailure(f"stopped while writing {table.name}")

    return mock.patch.object(Warehouse, "_insert", failing_insert)


def fail_before_catalog_update(table: Table):
    """Return a context manager that fails appends to ``table`` before the catalog update.

    The data files are still committed.
    """
    original_insert = Warehouse._insert

    def failing_insert(warehouse, target, df, **kwargs):
        if target != table:
            return original_insert(warehouse, target, df, **kwargs)
        namespace = warehouse.spark.catalog.getDatabase(warehouse.namespace)
        writer = df.write.mode("append").partitionBy(warehouse.partitioning(table))
        writer.parquet(f"{namespace.locationUri}/{table.name}")
        raise InjectedFailure(f"stopped while writing {table.name}")

    return mock.patch.object(Warehouse, "_insert", failing_insert)
