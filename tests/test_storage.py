"""Tests for warehouse tables, partitions and scratch storage."""

from datetime import date
from itertools import product
from pathlib import Path
from unittest import mock
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cloudspend.schemas import BRONZE, ACCOUNT_KEY
from cloudspend.storage import partitions, tables
from cloudspend.storage.scratch import materialize, get_scratch_dir, staging
from cloudspend.storage.warehouse import FORMER, PARTITIONING_PROPERTY, Warehouse
from tests.building import ANN, BOB, bronze, make_df, record, values
from tests.comparing import assert_results_equal

EDGE_CASE_OUS = ["007", "labs", "Labs", "a/b", "r&d ", "it's", "帳票", "null", "*"]
EDGE_CASE_OUS += ["c++", "a=b%2F", "${x}", "back\\slash"]


def local_path(uri: str) -> Path:
    return Path(unquote(urlparse(uri).path))


def test_edge_case_partition_values_round_trip_and_can_be_dropped(spark, warehouse):
    partition_values = product(EDGE_CASE_OUS, (ANN, None))
    raw_df = bronze(
        spark, *(record(ou=ou, account_id=account) for ou, account in partition_values)
    )
    warehouse.replace(tables.BRONZE, raw_df)
    stored_df = warehouse.replace(tables.BRONZE, raw_df)
    assert_results_equal(stored_df, raw_df)
    assert_results_equal(
        warehouse.read_matching(tables.BRONZE, raw_df.select(*ACCOUNT_KEY)), raw_df
    )
    old_files = [local_path(uri) for uri in stored_df.inputFiles()]
    assert all(file.exists() for file in old_files)

    assert values(warehouse.replace(tables.BRONZE, bronze(spark, record())), "ou") == [
        "shop"
    ]
    assert spark.sql(f"SHOW PARTITIONS {warehouse.name(tables.BRONZE)}").count() == 1
    assert not any(file.exists() for file in old_files)


@pytest.mark.parametrize("days", [0, 2, 20])
def test_null_partition_is_matched_in_short_and_long_key_lists(spark, warehouse, days):
    table = tables.DAILY_USAGE_COST
    dates = [None, *(date(2024, 3, day) for day in range(1, 31))]
    rows = [{"cost_date": day, "line_count": i} for i, day in enumerate(dates)]
    warehouse.replace(table, make_df(spark, table.schema, rows))
    keys_df = make_df(spark, table.schema, rows[: days + 1]).select("cost_date")
    assert values(warehouse.read_matching(table, keys_df), "line_count") == list(
        range(days + 1)
    )
    warehouse.replace_matching(table, keys_df, make_df(spark, table.schema, []))
    assert values(warehouse.read(table), "line_count") == list(range(days + 1, 31))


def test_replace_with_empty_input_preserves_schema(spark, warehouse):
    warehouse.replace(tables.BRONZE, bronze(spark, record()))
    empty_df = warehouse.replace(tables.BRONZE, bronze(spark))
    assert empty_df.dtypes == list(BRONZE.items())
    assert empty_df.count() == 0 and warehouse.is_empty(tables.BRONZE)


def test_replace_matching_rewrites_only_affected_partitions(spark, warehouse):
    old_rows = [record(1), record(2, service=None), record(3, account_id=None)]
    old_rows += [record(4, account_id=BOB)]
    old_files = set(
        warehouse.replace(tables.BRONZE, bronze(spark, *old_rows)).inputFiles()
    )
    keys_df = bronze(spark, old_rows[1], old_rows[2]).select(*ACCOUNT_KEY, "service")
    assert values(warehouse.read_matching(tables.BRONZE, keys_df), "amount") == [2, 3]

    warehouse.replace_matching(
        tables.BRONZE, keys_df, bronze(spark, record(5, service=None))
    )
    stored_df = warehouse.read(tables.BRONZE)
    assert values(stored_df, "amount") == [1, 4, 5]
    assert [BOB in file for file in old_files & set(stored_df.inputFiles())] == [True]


@pytest.mark.parametrize(
    "table", [tables.BRONZE, *tables.REPORTS], ids=lambda table: table.name
)
def test_failed_write_preserves_existing_rows(spark, warehouse, table):
    old_df, new_df = (
        make_df(spark, table.schema, [{"ou": name, "service": name}]) for name in "ab"
    )
    warehouse.replace(table, old_df)
    failing_df = materialize(new_df).filter(F.raise_error("disk on fire").isNull())
    with pytest.raises(Exception, match="disk on fire"):
        warehouse.replace(table, failing_df)
    assert_results_equal(warehouse.read(table), old_df)
    assert_results_equal(warehouse.replace(table, new_df), new_df)
    assert [entry.name for entry in spark.catalog.listTables(warehouse.namespace)] == [
        table.name
    ]


def test_replace_interrupted_between_renames_is_rolled_back(spark, warehouse):
    table = tables.TOP_SERVICES
    warehouse.replace(table, make_df(spark, table.schema, [{"service": "compute"}]))
    spark.sql(f"ALTER TABLE {warehouse.name(table)} RENAME TO {table.name}{FORMER}")
    assert values(Warehouse(spark, warehouse.namespace).read(table), "service") == [
        "compute"
    ]


def test_replacing_non_empty_table_evaluates_input_once(spark, warehouse):
    evaluations = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda ou: evaluations.add(1) or ou)
    stored_df = warehouse.replace(
        tables.BRONZE, bronze(spark, record(1), record(2, account_id=BOB))
    )
    replaced_df = warehouse.replace(
        tables.BRONZE, stored_df.withColumn("ou", counting_udf("ou"))
    )
    assert values(replaced_df, "amount") == [1, 2] and evaluations.value == 2


def test_range_filter_prunes_months_across_year_boundary(spark):
    months_df = spark.createDataFrame(
        product((2023, 2024), range(1, 13)), "year int, month int"
    )
    affected_df = months_df.filter("(year, month) IN ((2023, 12), (2024, 1))")
    assert values(months_df.filter(partitions.build_range_filter(affected_df))) == [
        (2023, 12),
        (2024, 1),
    ]


def test_files_are_sorted_by_day(spark, warehouse):
    days = [f"2024-03-{day:02}" for day in (9, 2, 30, 1, 17)]
    stored_df = warehouse.replace(
        tables.BRONZE, bronze(spark, *(record(day=day) for day in days))
    )
    [file] = stored_df.inputFiles()
    assert pq.ParquetFile(local_path(file)).read()[
        "time_period_start"
    ].to_pylist() == sorted(days)


def test_replace_rejects_table_not_created_by_library(spark, warehouse):
    spark.range(3).write.saveAsTable(f"{warehouse.namespace}.bronze")
    with pytest.raises(RuntimeError, match="not created by this library"):
        warehouse.replace(tables.BRONZE, bronze(spark))
    assert spark.table(f"{warehouse.namespace}.bronze").count() == 3


def test_namespace_must_be_schema_with_optional_catalog(spark):
    Warehouse(spark, "spark_catalog.costs").replace(
        tables.BRONZE, bronze(spark, record(1))
    )
    assert values(Warehouse(spark, "costs").read(tables.BRONZE), "amount") == [1]
    for namespace in ("a.b.costs", "costs; SELECT 1", ""):
        with pytest.raises(ValueError):
            Warehouse(spark, namespace)


def test_custom_catalog_uses_qualified_names_and_dynamic_partition_overwrite():
    mock_spark, mock_df = mock.Mock(), mock.Mock()
    mock_spark.sql.return_value.collect.return_value = [(PARTITIONING_PROPERTY, "[]")]
    Warehouse(mock_spark, "billing.costs").replace_partitions(tables.SILVER, mock_df)
    assert (
        "NAMESPACE IF NOT EXISTS `billing`.`costs`"
        in mock_spark.sql.call_args_list[0].args[0]
    )
    expected_call = mock.call.writeTo("`billing`.`costs`.silver").overwritePartitions()
    assert mock_df.select.return_value.mock_calls == expected_call.call_list()


def test_staging_cleans_up_only_its_own_directory(spark):
    materialized_df = materialize(spark.range(3))
    with staging(spark) as stage:
        file = local_path(stage(spark.range(3)).inputFiles()[0])
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.parents[1].exists()
    assert materialized_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(mock_spark)
