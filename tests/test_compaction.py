"""Test that compaction shuffles small accounts once and avoids skew from large accounts or hot keys."""

import re

import pytest

from cloudspend.operators import history
from cloudspend.operators.queries import bronze_compaction
from cloudspend.specs import load_spec_sql
from tests.building import ANN, BOB, bronze, record
from tests.comparing import assert_results_equal, run_sql
from tests.explaining import get_query_plan, written_plans
from tests.messy import write_tables


@pytest.fixture(autouse=True)
def eight_writers(settings) -> None:
    """Pin the shuffle partition count, which earlier queries may have increased."""
    settings({"spark.sql.shuffle.partitions": 8})


def costs(count: int, **overrides) -> list[dict]:
    return [record(amount, **overrides) for amount in range(count)]


def make_small_account_records(count: int) -> list[dict]:
    return [record(account_id=str(i)) for i in range(count)]


def get_shuffle_origins(plan: str) -> list[str]:
    """Return the shuffle origin of each Exchange in the plan."""
    return re.findall(r"Exchange .*\), (ENSURE|REBALANCE|REPARTITION)_", plan)


def test_small_accounts_are_shuffled_once_into_one_file_each(
    spark, warehouse, tmp_path
):
    records = [
        *make_small_account_records(99),
        *costs(2),
        record(1, pulled="2024-03-09"),
    ]
    input_dir = write_tables(tmp_path, {"cost_records": records})
    for _ in range(2):
        with written_plans() as plans:
            stored_df = bronze_compaction(spark, input_dir, warehouse.namespace)
        assert get_shuffle_origins(
            "".join(plan for plan in plans if "ingested_at" in plan)
        ) == ["REPARTITION"]
        assert len(stored_df.inputFiles()) == 100
        assert_results_equal(
            stored_df, run_sql(load_spec_sql("bronze_compaction"), input_dir)
        )


@pytest.mark.parametrize("large", [ANN, None, "", "it's"])
def test_deduplicates_edge_case_records_in_large_and_small_accounts(spark, large):
    records = costs(300, account_id=large)
    for account in (ANN, None, "", "it's"):
        records += [record(None, day=None, account_id=account, service=None)] * 2
        records += costs(5, account_id=account) + costs(2, account_id=account, ou=None)
    raw_df = bronze(spark, *records)
    compacted_df = history.compact_by_account(raw_df)
    assert get_shuffle_origins(get_query_plan(compacted_df)) == [
        "REPARTITION",
        "REBALANCE",
        "ENSURE",
    ]
    assert_results_equal(compacted_df, history.compact(raw_df))


def test_large_account_is_written_by_multiple_tasks(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    input_dir = write_tables(
        tmp_path, {"cost_records": costs(9999) + costs(9, account_id=BOB)}
    )
    files = bronze_compaction(spark, input_dir).inputFiles()
    assert (
        sum(ANN in file for file in files) > 1
        and sum(BOB in file for file in files) == 1
    )


def test_writer_count_scales_with_record_count(spark, monkeypatch):
    monkeypatch.setattr(history, "RECORDS_PER_WRITER", 2)
    raw_df = bronze(spark, *make_small_account_records(500))
    assert ", 250), REPARTITION" in get_query_plan(history.compact_by_account(raw_df))


def test_heavily_duplicated_history_is_deduplicated_before_shuffle(spark):
    raw_df = bronze(spark, *costs(3) * 10)
    compacted_df = history.compact_by_account(raw_df)
    assert get_shuffle_origins(get_query_plan(compacted_df)) == ["REBALANCE", "ENSURE"]
    assert_results_equal(compacted_df, history.compact(raw_df))


def test_empty_history_returns_empty_result(spark, empty_dir):
    assert bronze_compaction(spark, empty_dir).isEmpty()
