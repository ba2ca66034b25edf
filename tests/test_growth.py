"""Test that directory counts, table scans and per-task input stay bounded as the data grows."""

import re
from datetime import date
from pathlib import Path
from random import Random

import pytest

from cloudspend.catalog import get_all_queries
from cloudspend.operators.cleaning import (
    build_clean_records,
    with_year_and_month,
    with_typed_periods,
)
from cloudspend.operators.reports import daily_service_costs
from cloudspend.schemas import BRONZE, ACCOUNT_KEY
from cloudspend.session import SCAN_DEFAULTS
from cloudspend.sources.inputs import Inputs, StoredInputs
from cloudspend.specs import has_spec, load_spec_sql
from cloudspend.storage import partitions, tables
from cloudspend.storage.warehouse import Warehouse
from cloudspend.streaming import charges, layers
from cloudspend.streaming.feeds import FileStreamSource
from tests.building import (
    ANN,
    BOB,
    CAT,
    body,
    bronze,
    document,
    group,
    line,
    make_usage_lines_df,
    page,
    pages,
    record,
    registry,
    values,
    versions,
)
from tests.comparing import assert_results_equal, run_sql
from tests.crashing import InjectedFailure
from tests.explaining import get_query_plan, written_plans
from tests.messy import write_tables
from tests.test_storage import local_path

QUERIES = get_all_queries()
SMALL_ACCOUNTS = [
    record(month - 2, f"2024-{month:02}-01", account_id=f"{i:012}")
    for i in range(25)
    for month in range(1, 13)
]
HISTORY_SCAN_QUERIES = [
    "stream_silver_upsert",
    "month_close_ledger",
    "stream_monthly_by_ou",
    "bronze_compaction",
    "daily_by_service",
    "double_count_audit",
    "final_amount_estimate",
    "gate_metrics",
    "spelling_variants",
    "spend_rollup",
    "stream_overrun_alerts",
    "top_services",
    "top_services_per_account",
]
HISTORY_SHUFFLE_QUERIES = [
    "month_close_ledger",
    "stream_monthly_by_ou",
    "daily_by_service",
    "double_count_audit",
    "final_amount_estimate",
    "gate_metrics",
    "spelling_variants",
    "bronze_compaction",
    "spend_rollup",
    "top_services",
    "top_services_per_account",
    "stream_overrun_alerts",
]
HISTORY_AGGREGATE_QUERIES = [
    "bronze_compaction",
    "daily_by_service",
    "double_count_audit",
    "final_amount_estimate",
    "gate_metrics",
    "spelling_variants",
    "spend_rollup",
    "top_services",
    "top_services_per_account",
]


def corrupt_file(uri: str) -> None:
    # Simulate corruption so that any attempt to read the file fails.
    local_path(uri).write_text("no Parquet file")


def get_shuffle_partition_counts(*plans: str) -> set[int]:
    counts = re.findall(
        r"Exchange (?:hash|range)partitioning\(.*, (\d+)\), [A-Z]", "".join(plans)
    )
    return set(map(int, counts))


@pytest.fixture
def small_accounts_dir(spark, tmp_path) -> str:
    rows_by_table = {
        "cost_records": SMALL_ACCOUNTS,
        "cost_pages": [page(body(group("4")))],
        "registry_versions": versions(spark, document(shop=[ANN]))
        .toArrow()
        .to_pylist(),
    }
    return write_tables(tmp_path, rows_by_table)


@pytest.fixture(scope="module")
def bulky_dir(tmp_path_factory) -> str:
    """Write about 40 MB of raw history, with random usage types to prevent compression."""
    rng = Random(0)
    records = [record(usage_type=rng.randbytes(2000).hex()) for _ in range(10_000)]
    return write_tables(tmp_path_factory.mktemp("bulky"), {"cost_records": records})


@pytest.fixture
def busy_session(spark):
    """Return a new session that does not create extra input splits to use idle cores."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    return session


@pytest.fixture
def narrow_session(busy_session, messy_dir):
    """Return a session with one shuffle partition that reads the messy history in four splits."""
    file_size = Path(messy_dir, "cost_records.parquet").stat().st_size
    busy_session.conf.set("spark.sql.files.maxPartitionBytes", file_size // 4 + 1)
    busy_session.conf.set("spark.sql.shuffle.partitions", 1)
    return busy_session


@pytest.fixture
def coarse_session(spark):
    """Return a new session that plans for a single core and allows 128 MB input splits."""
    session = spark.newSession()
    session.conf.set("spark.sql.leafNodeDefaultParallelism", 1)
    session.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    session.conf.set("spark.sql.shuffle.partitions", 1)
    return session


def test_replace_matching_scans_retained_rows_once(spark, warehouse):
    warehouse.replace(
        tables.BRONZE, bronze(spark, record(1), record(2, service="storage"))
    )
    new_df = bronze(spark, record(3))
    with written_plans() as plans:
        warehouse.replace_matching(
            tables.BRONZE, new_df.select(*ACCOUNT_KEY, "service"), new_df
        )
    assert sum(f"{warehouse.namespace}.bronze" in plan for plan in plans) == 1
    assert values(warehouse.read(tables.BRONZE), "amount") == [2, 3]


def test_replace_does_not_read_existing_files(spark, warehouse):
    old_df = warehouse.replace(
        tables.BRONZE, bronze(spark, record(1), record(2, account_id=BOB))
    )
    for file in old_df.inputFiles():
        corrupt_file(file)
    assert values(
        warehouse.replace(tables.BRONZE, bronze(spark, record(3))), "amount"
    ) == [3]


def test_empty_string_partition_is_not_dropped_as_stale(spark, warehouse):
    for amount in (1, 2):
        stored_df = warehouse.replace(
            tables.BRONZE, bronze(spark, record(amount, account_id=""))
        )
        assert values(stored_df, "amount") == [amount]


def test_daily_report_uses_one_shuffle(spark):
    raw_df = bronze(
        spark, record(1), record(2, region="south"), record(4, usage_type=None)
    )
    report_df = daily_service_costs(with_year_and_month(with_typed_periods(raw_df)))
    assert get_query_plan(report_df).count("Exchange") == 1
    assert values(report_df, "total_cost_usd", "usage_type_count") == [(7, 1)]


@pytest.mark.parametrize("name", HISTORY_SCAN_QUERIES)
def test_history_is_scanned_in_small_splits(busy_session, bulky_dir, monkeypatch, name):
    original_getter = Inputs.cost_records.fget
    task_counts = []

    def count_tasks_and_stop(inputs):
        task_counts.append(original_getter(inputs).rdd.getNumPartitions())
        raise InjectedFailure

    monkeypatch.setattr(Inputs, "cost_records", property(count_tasks_and_stop))
    with pytest.raises(InjectedFailure):
        QUERIES[name](busy_session, bulky_dir)
    assert task_counts == [3]


def test_respects_user_configured_split_size(busy_session, bulky_dir):
    busy_session.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    assert Inputs(busy_session, bulky_dir).cost_records.rdd.getNumPartitions() == 1


def test_history_uses_small_splits_without_lowering_max_partition_bytes(
    coarse_session, bulky_dir
):
    inputs = Inputs(coarse_session, bulky_dir)
    [num_tasks] = {inputs.cost_records.rdd.getNumPartitions() for _ in range(3)}
    # Three equal splits, plus one for any remaining bytes.
    assert num_tasks == 3 + bool(Path(inputs.path("cost_records")).stat().st_size % 3)
    assert coarse_session.conf.get("spark.sql.files.maxPartitionBytes") == "128m"


def test_small_history_adds_no_scan_tasks(coarse_session, messy_dir):
    assert Inputs(coarse_session, messy_dir).cost_records.rdd.getNumPartitions() == 1
    assert coarse_session.conf.get("spark.sql.leafNodeDefaultParallelism") == "1"


@pytest.mark.parametrize("name", HISTORY_AGGREGATE_QUERIES)
def test_tasks_stay_small_with_large_max_partition_bytes(
    coarse_session, messy_dir, monkeypatch, name
):
    file_size = Path(messy_dir, "cost_records.parquet").stat().st_size
    monkeypatch.setitem(
        SCAN_DEFAULTS, "spark.sql.files.maxPartitionBytes", str(file_size // 4 + 1)
    )
    with written_plans() as plans:
        result = QUERIES[name](coarse_session, messy_dir)
    assert min(get_shuffle_partition_counts(*plans, get_query_plan(result))) >= 4
    if has_spec(name):
        assert_results_equal(result, run_sql(load_spec_sql(name), messy_dir))


def test_micro_batch_is_scanned_in_small_splits(
    spark, busy_session, bulky_dir, tmp_path
):
    source = FileStreamSource(str(tmp_path / "landing"), str(tmp_path / "checkpoint"))
    task_counts = []
    Inputs(spark, bulky_dir).cost_records.coalesce(1).write.parquet(source.landing)
    stream_df = source.read(Warehouse.open(busy_session).spark, BRONZE)
    query = source.for_each_batch(
        stream_df, lambda batch: task_counts.append(batch.rdd.getNumPartitions())
    )
    query.awaitTermination()
    assert task_counts == [3]


@pytest.mark.parametrize("name", HISTORY_SHUFFLE_QUERIES)
def test_shuffle_partitions_scale_with_history_splits(narrow_session, messy_dir, name):
    with written_plans() as plans:
        result = QUERIES[name](narrow_session, messy_dir)
    assert min(get_shuffle_partition_counts(*plans, get_query_plan(result))) >= 4
    if has_spec(name):
        assert_results_equal(result, run_sql(load_spec_sql(name), messy_dir))


@pytest.mark.parametrize(
    "table, read",
    [
        (tables.BRONZE, StoredInputs.cost_records.fget),
        (tables.SILVER, StoredInputs.silver),
        (tables.SILVER, StoredInputs.full_silver),
    ],
)
def test_shuffle_partitions_scale_with_stored_table(
    narrow_session, empty_dir, table, read
):
    warehouse = Warehouse.open(narrow_session)
    raw_df = bronze(
        narrow_session, *(record(account_id=account) for account in (ANN, BOB, CAT))
    )
    warehouse.replace(
        table, raw_df if table is tables.BRONZE else build_clean_records(raw_df)
    )
    stored_df = read(StoredInputs(narrow_session, empty_dir, warehouse=warehouse))
    assert get_shuffle_partition_counts(get_query_plan(stored_df.distinct())) == {3}


@pytest.mark.parametrize(
    "setting, chosen",
    [("shuffle.partitions", 9), ("adaptive.coalescePartitions.initialPartitionNum", 2)],
)
def test_user_can_increase_or_pin_shuffle_partitions(
    narrow_session, messy_dir, setting, chosen
):
    narrow_session.conf.set(f"spark.sql.{setting}", chosen)
    assert get_shuffle_partition_counts(
        get_query_plan(Inputs(narrow_session, messy_dir).silver())
    ) == {chosen}


def test_streaming_shuffle_partitions_scale_with_corrected_days(
    spark, busy_session, tmp_path
):
    source = FileStreamSource(str(tmp_path / "landing"), str(tmp_path / "checkpoint"))
    days = ["2024-03-01", "2024-03-02", "2024-03-03"]
    warehouse = Warehouse.open(busy_session)
    existing_df = bronze(busy_session, *(record(1, day) for day in days))
    warehouse.replace(tables.LATEST_AMOUNTS, build_clean_records(existing_df))
    bronze(spark, *(record(2, day) for day in days)).coalesce(1).write.parquet(
        source.landing
    )
    busy_session.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    busy_session.conf.set("spark.sql.shuffle.partitions", 1)
    with written_plans() as plans:
        layers.start_monthly_report(warehouse, source).awaitTermination()
    assert get_shuffle_partition_counts(
        *(plan for plan in plans if "partial_max(struct" in plan)
    ) == {4}
    assert values(warehouse.read(tables.LIVE_MONTHLY_BY_OU), "total_cost_usd") == [6]


def test_streaming_shuffle_partitions_scale_with_charge_batch_size(
    spark, busy_session, tmp_path
):
    source = FileStreamSource(str(tmp_path / "landing"), str(tmp_path / "checkpoint"))
    for line_id in range(3):
        make_usage_lines_df(spark, line(line_id)).coalesce(1).write.mode(
            "append"
        ).parquet(source.landing)
    limits_df = charges.compute_previous_month_costs(
        build_clean_records(bronze(busy_session, record(2, "2024-02-01")))
    )
    busy_session.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    busy_session.conf.set("spark.sql.shuffle.partitions", 1)
    warehouse = Warehouse.open(busy_session)
    with written_plans() as plans:
        charges.start_overrun_alerts(warehouse, source, limits_df).awaitTermination()
    assert get_shuffle_partition_counts(plans[0]) == {3}
    assert values(warehouse.read(tables.OVERRUN_ALERTS), "cost_at_alert") == [3]


def test_read_matching_prunes_partitions_between_requested_keys(spark, warehouse):
    raw_df = bronze(
        spark, record(1), record(2, account_id=BOB), record(3, account_id=CAT)
    )
    [pruned_file] = [
        file
        for file in warehouse.replace(tables.BRONZE, raw_df).inputFiles()
        if BOB in file
    ]
    corrupt_file(pruned_file)
    keys_df = raw_df.filter("amount != 2").select(*ACCOUNT_KEY)
    assert values(warehouse.read_matching(tables.BRONZE, keys_df), "amount") == [1, 3]


def test_read_matching_returns_all_matches_above_partition_filter_limit(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(partitions, "PARTITIONS_PER_FILTER", 1)
    raw_df = bronze(
        spark, *(record(account_id=account) for account in (ANN, BOB, CAT, None))
    )
    warehouse.replace(tables.BRONZE, raw_df)
    assert_results_equal(
        warehouse.read_matching(tables.BRONZE, raw_df.select(*ACCOUNT_KEY)), raw_df
    )


def test_multiple_month_closes_deduplicate_history_once(spark, settings, messy_dir):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    with written_plans() as plans:
        ledger_df = QUERIES["month_close_ledger"](spark, messy_dir)
    [plan] = [plan for plan in plans if "cost_records.parquet" in plan]
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 2
    assert not re.search("ReadSchema: .*(time_period_end|unit|estimated)", plan)
    assert_results_equal(
        ledger_df, run_sql(load_spec_sql("month_close_ledger"), messy_dir)
    )
