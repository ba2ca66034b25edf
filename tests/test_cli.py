"""End-to-end CLI tests, from argument parsing to the stored tables."""

import csv

import pyarrow.parquet as pq
import pytest

from cloudspend import defaults
from cloudspend.catalog import get_all_queries
from cloudspend.cli import main
from cloudspend.schemas import BRONZE
from cloudspend.sources.inputs import Inputs
from cloudspend.storage import tables
from tests.building import ANN, BOB, body, document, group, page, record, values
from tests.messy import SERVICES, to_arrow_table, write_tables


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(get_all_queries()) <= set(capsys.readouterr().out.split())


def test_query_accepts_parameters_as_options(spark, messy_dir, tmp_path):
    output = str(tmp_path / "result")
    main(["query", "top_resources", messy_dir, "--k", "2", "--output", output])
    assert set(values(spark.read.parquet(output), "cost_rank")) == {1, 2}


def test_csv_output_preserves_unusual_service_names(spark, messy_dir, tmp_path):
    output = tmp_path / "result"
    main(
        ["query", "top_services", messy_dir, "--format", "csv", "--output", str(output)]
    )
    parts = [
        csv.DictReader(file.read_text("utf-8").splitlines())
        for file in output.glob("*.csv")
    ]
    assert {row["service"] for part in parts for row in part} == set(SERVICES) - {None}


def test_reports_reconcile_with_silver_across_commands(
    spark, warehouse, tmp_path_factory
):
    namespace = ("--namespace", warehouse.namespace)

    def get_reconciled_total() -> float:
        reports = filter(
            warehouse.exists, [*tables.REPORTS, tables.LIVE_DAILY_BY_SERVICE]
        )
        [total] = {
            sum(values(warehouse.read(table), "total_cost_usd")) for table in reports
        }
        assert total == sum(values(warehouse.read(tables.SILVER), "amount"))
        return total

    def run(
        command: str, accounts: list[str], cost_pages: list[dict], *options: str
    ) -> float:
        input_dir = tmp_path_factory.mktemp(command)
        (input_dir / "registry.json").write_text(document(shop=accounts))
        common_args = [*namespace, "--registry", str(input_dir / "registry.json")]
        main(
            [
                command,
                write_tables(input_dir, {"cost_pages": cost_pages}),
                *common_args,
                *options,
            ]
        )
        return get_reconciled_total()

    def make_page(pull_day: int, amount: str, day: int = 1, account: str = ANN) -> dict:
        return page(
            body(group(amount), day=f"2024-03-0{day}"),
            1,
            account,
            f"2024-03-{pull_day:02}",
        )

    march = ("--start", "2024-03-01", "--end", "2024-04-01")
    today = ("--today", "2024-03-03")
    both = [ANN, BOB]
    assert run("refresh", [ANN], [make_page(2, "1"), make_page(3, "9", 3)], *today) == 1
    assert (
        run("increment", [ANN], [make_page(4, "2", day=2)], "--load-id", "4 March") == 3
    )
    assert run("merge", [ANN], [make_page(5, "4")], "--load-id", "5 March") == 6
    assert (
        run(
            "backfill",
            both,
            [make_page(6, "9"), make_page(6, "8", account=BOB)],
            *march,
        )
        == 14
    )

    files_before = set(warehouse.read(tables.BRONZE).inputFiles())
    main(["compact", *namespace, "--most-files", "2"])
    files_after = set(warehouse.read(tables.BRONZE).inputFiles())
    assert (len(files_before), len(files_after), len(files_before & files_after)) == (
        4,
        2,
        1,
    )
    assert values(warehouse.read(tables.BRONZE), "amount") == [1, 2, 4, 8]

    assert run("reload", both, [make_page(7, "16")], *march) == 24
    main(
        [
            "regate",
            *namespace,
            "--gate",
            "modest=amount <= 8",
            "--gate",
            "valid_amount=",
        ]
    )
    assert get_reconciled_total() == 8
    # A rebuild must not restore rows that the reload replaced or reset the quality gates.
    assert run("append", both, [make_page(8, "-3", day=3)], "--load-id", "8 March") == 5
    assert (
        run(
            "increment",
            both,
            [make_page(9, "32", 4), make_page(9, "7")],
            "--load-id",
            "9",
        )
        == 12
    )

    main(["close", *namespace, "--close-date", "2024-04-05"])
    assert sum(values(warehouse.read(tables.CLOSE_LEDGER), "posted_amount")) == 12


def test_run_command_pulls_and_publishes_queryable_tables(
    spark, warehouse, tmp_path, monkeypatch
):
    # Stub the cost API to return costs for the first day of the requested window.
    response = body(group("5"), group("-1", ["refund"]), day="START")
    monkeypatch.setattr(
        "cloudspend.commands.assume_role",
        lambda external_id: lambda *account: lambda start, *args: response.replace(
            "START", start
        ),
    )
    (tmp_path / "registry.json").write_text(document(shop=[ANN]))
    namespace = f"spark_catalog.{warehouse.namespace}"
    common_args = ["--namespace", namespace, "--registry", f"{tmp_path}/registry.json"]
    main(["run", str(tmp_path), *common_args])
    report = warehouse.read(tables.DAILY_BY_SERVICE)
    assert values(report, "time_period_start", "total_cost_usd") == [
        (defaults.months_ago(0), 5)
    ]

    def run_query(name: str):
        output = f"{tmp_path}/{name}"
        main(
            ["query", name, str(tmp_path), "--warehouse", namespace, "--output", output]
        )
        return spark.read.parquet(output)

    metrics = values(
        run_query("gate_metrics"), "rule_name", "passed_rows", "failed_rows"
    )
    assert ("valid_amount", 1, 1) in metrics
    assert values(run_query("top_services")) == [("compute", 5)]
    assert run_query("cost_spikes").isEmpty()


def test_gaps_only_pull_requests_only_missing_ranges(
    spark, warehouse, tmp_path, monkeypatch
):
    # Stub the cost API to echo the requested date window.
    def connect(account_id, role_arn):
        return lambda start, end, token: f"{start} to {end}"

    monkeypatch.setattr("cloudspend.commands.assume_role", lambda external_id: connect)
    history = [
        record(day=f"2024-03-{day:02}") for day in range(2, 31) if day not in (5, 6, 9)
    ]
    history += [record(day="2024-03-31", estimated="True"), record(day="2024-04-01")]
    (tmp_path / "registry.json").write_text(document(shop=[ANN, BOB]))
    common_args = [
        "--namespace",
        warehouse.namespace,
        "--registry",
        str(tmp_path / "registry.json"),
    ]
    main(["seed", write_tables(tmp_path, {"cost_records": history}), *common_args])

    inputs = Inputs(spark, str(tmp_path / "today"))
    window_args = ["--start", "2024-03-01", "--today", "2024-04-02"]
    main(["pull", inputs.folder, "--gaps-only", *window_args, *common_args])
    assert values(inputs.cost_pages, "account_id", "body") == [
        (ANN, "2024-03-05 to 2024-03-10"),
        (ANN, "2024-03-31 to 2024-04-01"),
        (BOB, "2024-03-01 to 2024-04-02"),
    ]


def test_stream_processes_available_files_and_stops(warehouse, empty_dir, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    pq.write_table(
        to_arrow_table([record(5), record(5)], BRONZE), landing / "first.parquet"
    )
    source_args = [
        "--landing",
        str(landing),
        "--checkpoint",
        str(tmp_path / "checkpoint"),
    ]
    main(
        [
            "stream",
            empty_dir,
            "silver",
            "--namespace",
            warehouse.namespace,
            *source_args,
        ]
    )
    assert values(warehouse.read(tables.SILVER), "amount") == [5]
