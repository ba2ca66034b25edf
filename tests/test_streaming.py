"""Tests that streaming jobs match batch results regardless of order, batching and restarts."""

import random
from dataclasses import replace
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cloudspend.operators.cleaning import build_clean_amounts
from cloudspend.sources.inputs import Inputs
from cloudspend.specs import load_spec_sql
from cloudspend.storage import tables
from cloudspend.streaming import charges, freshness, health, layers
from cloudspend.streaming.feeds import FileStreamSource
from tests.building import (
    ANN,
    at,
    body,
    bronze,
    group,
    line,
    make_usage_lines_df,
    page,
    pages,
    record,
    registry,
    values,
)
from tests.comparing import assert_results_equal, run_sql
from tests.crashing import fail_before_catalog_update, fail_during_write

# Maps each SQL spec name to (source table, job start function, target table).
JOBS = {
    "stream_silver_upsert": ("cost_records", layers.start_silver, tables.SILVER),
    "silver_quarantine": ("cost_records", layers.start_silver, tables.QUARANTINE),
    "monthly_by_ou": (
        "cost_records",
        layers.start_monthly_report,
        tables.LIVE_MONTHLY_BY_OU,
    ),
    "stream_daily_usage_cost": (
        "usage_lines",
        charges.start_daily_usage,
        tables.DAILY_USAGE_COST,
    ),
    "stream_overrun_alerts": (
        "usage_lines",
        charges.start_overrun_alerts,
        tables.OVERRUN_ALERTS,
    ),
    "stream_account_health": (
        "cost_pages",
        health.start_account_health,
        tables.ACCOUNT_HEALTH,
    ),
    "stream_delivery_freshness": (
        "usage_lines",
        freshness.start_freshness,
        tables.DELIVERY_FRESHNESS,
    ),
}


@pytest.fixture
def feed(tmp_path) -> FileStreamSource:
    (tmp_path / "landing").mkdir()
    return FileStreamSource(str(tmp_path / "landing"), str(tmp_path / "checkpoint"))


def write_random_batches(data_dir: str, table_name: str, source: FileStreamSource):
    """Write the rows to the landing directory in three random batches, yielding after each."""
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet")
    shuffled_indices = random.Random(0).sample(range(rows.num_rows), rows.num_rows)
    for batch_index in range(3):
        pq.write_table(
            rows.take(shuffled_indices[batch_index::3]),
            f"{source.landing}/wave-{batch_index}.parquet",
        )
        yield batch_index


@pytest.mark.parametrize("name", JOBS)
def test_matches_spec_with_out_of_order_input_and_mid_batch_failure(
    spark, warehouse, feed, messy_dir, name
):
    source_table, start_job, target_table = JOBS[name]
    if start_job is charges.start_overrun_alerts:
        start_job = partial(
            start_job,
            limits=charges.compute_previous_month_costs(
                Inputs(spark, messy_dir).silver()
            ),
        )
    for batch_index in write_random_batches(messy_dir, source_table, feed):
        if batch_index == 1:
            expect_failure = pytest.raises(
                StreamingQueryException, match="stopped while"
            )
            with fail_during_write(target_table), expect_failure:
                start_job(warehouse, feed).awaitTermination()
        else:
            start_job(warehouse, feed).awaitTermination()
    assert_results_equal(
        warehouse.read(target_table), run_sql(load_spec_sql(name), messy_dir)
    )


def test_bronze_is_append_only_and_includes_each_batch(
    spark, warehouse, feed, messy_dir
):
    registry_df = Inputs(spark, messy_dir).registry()
    previous_files = set()
    for _ in write_random_batches(messy_dir, "cost_pages", feed):
        for _ in range(2):
            layers.start_bronze(warehouse, feed, registry_df).awaitTermination()
        current_files = set(warehouse.read(tables.STREAMED_BRONZE).inputFiles())
        assert previous_files < current_files
        previous_files = current_files
    expected = run_sql(load_spec_sql("bronze_records"), messy_dir)
    assert_results_equal(warehouse.read(tables.STREAMED_BRONZE), expected)


def test_month_without_costs_is_removed_from_live_report(spark, warehouse, feed):
    updates = [
        record(5),
        record(None, pulled="2024-03-09"),
        record(7, pulled="2024-03-05"),
    ]
    query = layers.start_monthly_report(warehouse, replace(feed, interval="0 seconds"))
    totals = []
    try:
        for update in updates:
            bronze(spark, update).write.mode("append").parquet(feed.landing)
            query.processAllAvailable()
            totals.append(
                values(warehouse.read(tables.LIVE_MONTHLY_BY_OU), "total_cost_usd")
            )
    finally:
        query.stop()
    assert totals == [[5], [], []]


def test_late_charge_updates_alert_without_duplicating_it(spark, warehouse, feed):
    limits_df = charges.compute_previous_month_costs(
        build_clean_amounts(bronze(spark, record(0.3, "2024-02-10")))
    )
    batches = [
        [line(1, 0.1, "2024-03-05T10:00"), line(2, 0.2, "2024-03-05T10:20")],
        [
            line(1, 0.1, "2024-03-05T10:00"),
            *(line(n, 1, "2024-03-05T10:40") for n in (3, 4)),
        ],
        [line(5, 0.05, "2024-03-01")],
    ]
    alerts = []
    for batch in batches:
        make_usage_lines_df(spark, *batch).write.mode("append").parquet(feed.landing)
        charges.start_overrun_alerts(warehouse, feed, limits_df).awaitTermination()
        alerts.append(
            values(warehouse.read(tables.OVERRUN_ALERTS), "alert_at", "cost_at_alert")
        )
    assert alerts == [
        [],
        [(at("2024-03-05T10:40"), 2.3)],
        [(at("2024-03-05T10:20"), 0.35)],
    ]


def test_charge_is_counted_once_after_failed_ledger_catalog_update(
    spark, warehouse, feed
):
    make_usage_lines_df(spark, line(1, 5)).write.mode("append").parquet(feed.landing)
    with fail_before_catalog_update(tables.DAILY_USAGE_LEDGER):
        with pytest.raises(StreamingQueryException, match="stopped while"):
            charges.start_daily_usage(warehouse, feed).awaitTermination()
    charges.start_daily_usage(warehouse, feed).awaitTermination()
    assert values(warehouse.read(tables.DAILY_USAGE_COST), "total_cost_usd") == [5]


def test_freshness_counts_late_arriving_lines(spark, warehouse, feed):
    def make_delivered_line(line_id: int, used_at: str, delivered_at: str) -> dict:
        return line(line_id, used=used_at, delivered_at=at(delivered_at))

    batches = [
        [
            make_delivered_line(1, "2024-03-01", "2024-03-02T06:00"),
            make_delivered_line(3, "2024-03-09", "2024-03-10"),
        ],
        [make_delivered_line(3, "2024-03-09", "2024-03-10")],
        [make_delivered_line(2, "2024-02-01", "2024-03-02T23:59")],
    ]
    for batch in batches:
        make_usage_lines_df(spark, *batch).coalesce(1).write.mode("append").parquet(
            feed.landing
        )
    query = freshness.start_freshness(warehouse, replace(feed, max_bytes_per_batch=1))
    query.awaitTermination()
    freshness_df = warehouse.read(tables.DELIVERY_FRESHNESS)
    assert values(
        freshness_df, "oldest_usage_ts", "newest_usage_ts", "delivered_rows"
    ) == [
        (at("2024-02-01"), at("2024-03-01"), 2),
        (at("2024-03-09"), at("2024-03-09"), 2),
    ]
    assert query.lastProgress.batchId == 2


def test_silver_can_stream_from_streamed_bronze_table(spark, warehouse, feed, tmp_path):
    location = spark.catalog.getDatabase(warehouse.namespace).locationUri
    bronze_source = FileStreamSource(
        f"{location}/{tables.STREAMED_BRONZE.name}", str(tmp_path / "second")
    )
    for amount, day in (("5", "2024-03-02"), ("7", "2024-03-03")):
        pages_df = pages(spark, page(body(group(amount)), fetched=day))
        pages_df.write.mode("append").parquet(feed.landing)
        layers.start_bronze(
            warehouse, feed, registry(spark, **{"a/b c": [ANN]})
        ).awaitTermination()
        layers.start_silver(warehouse, bronze_source).awaitTermination()
    silver_df = warehouse.read(tables.SILVER)
    assert values(silver_df, "ou", "account_id", "amount") == [("a/b c", ANN, 7)]
