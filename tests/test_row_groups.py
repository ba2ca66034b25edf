"""Tests for splitting large Parquet row groups, which Spark always reads whole, across tasks."""

import re
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudspend import session
from cloudspend.catalog import get_all_queries
from cloudspend.schemas import BRONZE
from cloudspend.sources.inputs import Inputs
from cloudspend.specs import has_spec, load_spec_sql
from tests.building import record, values
from tests.comparing import assert_results_equal, run_sql
from tests.explaining import get_query_plan, written_plans
from tests.messy import to_arrow_table

QUERIES = get_all_queries()
AGGREGATING_QUERIES = [
    "bronze_compaction",
    "daily_by_service",
    "silver_records",
    "month_close_ledger",
    "double_count_audit",
    "final_amount_estimate",
    "estimate_drift",
    "gate_metrics",
    "dedup_cost_key",
    "net_cost_by_unit",
    "spelling_variants",
    "spend_rollup",
    "top_services_per_account",
]
NUM_SPLITS = 3


def get_partition_sizes(df: DataFrame) -> list[int]:
    return values(df.groupBy(F.spark_partition_id()).count(), "count")


def shares_kept(plan: str) -> set[int | None]:
    """Return the hash bucket each cost_records scan filters on, or None if it keeps all buckets."""
    nodes = re.findall(r"(?:Filter|FileScan) .*", plan)
    scan_parents = [
        node
        for node, child in pairwise(["", *nodes])
        if "cost_records.parquet" in child
    ]
    matches = [
        re.match(rf"Filter .*xxhash64.*, {NUM_SPLITS}\) = (\d)", node)
        for node in scan_parents
    ]
    return {match and int(match[1]) for match in matches}


@pytest.mark.parametrize("name", AGGREGATING_QUERIES)
def test_large_row_group_is_split_before_aggregation(
    spark, messy_dir, monkeypatch, name
):
    spark, query = spark.newSession(), QUERIES[name]
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    expected = (
        run_sql(load_spec_sql(name), messy_dir)
        if has_spec(name)
        else query(spark, messy_dir)
    )
    num_rows = (
        pq.read_metadata(Path(messy_dir, "cost_records.parquet")).row_group(0).num_rows
    )
    monkeypatch.setattr(
        session, "RECORDS_PER_TASK", num_rows // NUM_SPLITS + 1, raising=False
    )
    with written_plans() as plans:
        result_df = query(spark, messy_dir)
    assert set().union(*map(shares_kept, [*plans, get_query_plan(result_df)])) == set(
        range(NUM_SPLITS)
    )
    assert_results_equal(result_df, expected)


def test_row_group_with_millions_of_records_is_split_across_tasks(spark, tmp_path):
    unique_records = to_arrow_table(
        [record(usage_type=str(i)) for i in range(5_000)], BRONZE
    )
    all_records = pa.concat_tables([unique_records] * 500)
    pq.write_table(
        all_records, tmp_path / "cost_records.parquet", row_group_size=len(all_records)
    )
    inputs = Inputs(spark.newSession(), str(tmp_path))
    inputs.spark.conf.set("spark.sql.files.minPartitionNum", 1)
    inputs.spark.conf.set("spark.sql.shuffle.partitions", 1)
    assert get_partition_sizes(inputs.cost_records) == [len(all_records)]
    history_df = inputs.history()
    sizes = get_partition_sizes(history_df)
    assert sum(sizes) == len(all_records) and max(sizes) <= session.RECORDS_PER_TASK
    assert history_df.select(
        "usage_type", F.spark_partition_id()
    ).distinct().count() == len(unique_records)
    assert inputs.spark.conf.get("spark.sql.shuffle.partitions") == "2"


def test_no_records_are_lost_when_partition_splits_are_capped(
    spark, messy_dir, monkeypatch
):
    inputs = Inputs(spark.newSession(), messy_dir)
    monkeypatch.setattr(session, "RECORDS_PER_TASK", inputs.cost_records.count() // 20)
    assert len(get_partition_sizes(inputs.history())) == session.MAX_PARTITION_SPLITS
    assert_results_equal(inputs.history(), inputs.cost_records)


def test_small_partitions_are_scanned_once_regardless_of_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "RECORDS_PER_TASK", 10)
    table_dir = tmp_path / "cost_records.parquet"
    table_dir.mkdir()
    for i in range(4):
        pq.write_table(
            to_arrow_table([record()] * 10, BRONZE), table_dir / f"{i}.parquet"
        )
    inputs = Inputs(spark.newSession(), str(tmp_path))
    inputs.spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    assert get_partition_sizes(inputs.history()) == [10] * 4
    assert get_query_plan(inputs.history()).count("FileScan") == 1
