"""Test the silver table and reports on records with hand-computed expected results."""

from datetime import date

import pytest

from cloudspend.operators import queries, reports
from cloudspend.operators.cleaning import build_clean_records, survivors
from cloudspend.operators.gates import (
    QUALITY_RULES,
    count_rule_results,
    get_rejected_rows,
)
from cloudspend.operators.history import (
    compact,
    compute_cost_changes,
    build_cost_history,
    compute_monthly_costs_as_of,
)
from cloudspend.operators.usage import lines_to_cost_records
from cloudspend.sources.inputs import Inputs
from cloudspend.specs import load_spec_sql
from tests.building import (
    ANN,
    BOB,
    CAT,
    at,
    bronze,
    line,
    make_usage_lines_df,
    record,
    values,
)
from tests.comparing import assert_results_equal, run_sql


@pytest.fixture(scope="module")
def raw(spark):
    return bronze(
        spark,
        record(10, "2024-01-31", "2024-03-02", estimated="True"),
        record(8, "2024-01-31", "2024-03-03"),
        record(8, "2024-01-31", "2024-03-03"),
        record(3, "2024-01-31", usage_type=None),
        record(5, "2024-02-29", account_id=BOB, service=None),
        record(0, "2024-02-29", account_id=BOB, service="storage"),
        record(7, "2023-12-31", "2024-03-02", ou="test"),
        record(-7, "2023-12-31", "2024-03-03", ou="test"),
        record(None, "2024-01-01", ou="test"),
        record(4, "2024-01-01", ou="test", account_id=None),
        record(-1, "2024-02-30", ou="lab"),
        record(
            5, "2023-12-31", ou="lab", account_id=CAT, service="storage", unit="EUR"
        ),
    )


def test_quality_rules_apply_only_to_latest_record(raw):
    assert values(build_clean_records(raw), "amount") == [0, 3, 5, 5, 8]
    assert values(get_rejected_rows(survivors(raw)), "amount", "failed_rules") == [
        (None, "valid_amount"),
        (-7, "valid_amount"),
        (-1, "valid_amount,valid_period"),
        (4, "valid_account"),
    ]


def test_quality_rules_are_configurable(raw):
    rules = {
        **QUALITY_RULES,
        "valid_amount": "amount IS NOT NULL",
        "in_dollars": "unit = 'USD'",
    }
    assert values(build_clean_records(raw, rules), "amount") == [-7, 0, 3, 5, 8]
    counts_df = count_rule_results(survivors(raw), gates=rules)
    assert set(values(counts_df, "passed_rows", "failed_rows")) == {(8, 1)}


def test_daily_monthly_and_service_reports(raw):
    silver_df = build_clean_records(raw)
    daily_df = reports.daily_service_costs(silver_df)
    assert values(
        daily_df, "account_id", "service", "total_cost_usd", "usage_type_count"
    ) == [
        (ANN, "compute", 11, 1),
        (BOB, None, 5, 1),
        (BOB, "storage", 0, 1),
        (CAT, "storage", 5, 1),
    ]
    assert reports.sort_monthly_report(reports.monthly_costs(silver_df)).collect() == [
        ("lab", 2023, 12, 5, 1, 1),
        ("shop", 2024, 1, 11, 1, 1),
        ("shop", 2024, 2, 5, 1, 1),
    ]
    assert reports.sort_services_report(reports.service_costs(silver_df)).collect() == [
        ("compute", 11),
        ("storage", 5),
        (None, 5),
    ]


@pytest.mark.parametrize(
    "name",
    ["daily_by_service", "monthly_by_ou", "top_services", "top_services_last_month"],
)
def test_report_row_order_matches_spec_sql(spark, sample_dir, name):
    actual = getattr(queries, name)(spark, sample_dir)
    expected = run_sql(load_spec_sql(name), sample_dir)
    assert (
        actual.drop("total_cost_usd").toArrow().to_pylist()
        == expected.drop_columns("total_cost_usd").to_pylist()
    )


def test_dedup_breaks_ties_by_greatest_amount_period_end_unit_and_estimated(spark):
    preferred_record = record(
        2, time_period_end="2024-03-02", unit="USD", estimated="True"
    )
    lower_ranked_overrides = [
        {"amount": None},
        {"amount": 1.0, "time_period_end": "2024-03-09"},
        {"time_period_end": "unknown", "unit": "usd"},
        {"unit": None},
        {"estimated": "False"},
    ]
    tied_df = bronze(
        spark,
        *(preferred_record | override for override in lower_ranked_overrides),
        preferred_record,
    )
    assert_results_equal(survivors(tied_df), survivors(bronze(spark, preferred_record)))


def test_usage_lines_with_same_key_are_netted_not_deduplicated(spark):
    usage_df = make_usage_lines_df(
        spark,
        *[line(1, 0.3)] * 2,
        line(2, -0.1),
        line(3, -0.2, unit="EUR"),
        line(4, 2, service="storage"),
        line(5, 2, service="storage"),
        line(6, -1, service="refund"),
    )
    assert values(
        build_clean_records(lines_to_cost_records(usage_df)),
        "service",
        "amount",
        "unit",
    ) == [
        ("compute", 0, None),
        ("storage", 4, "USD"),
    ]


def test_compaction_preserves_clean_records_and_is_incremental(spark, messy_dir):
    history_df = Inputs(spark, messy_dir).cost_records
    assert_results_equal(
        build_clean_records(compact(history_df)), build_clean_records(history_df)
    )
    early_df = history_df.filter("day(ingested_at) < 9")
    late_df = history_df.filter("day(ingested_at) >= 9")
    incremental_df = compact(
        compact(early_df).unionByName(late_df, allowMissingColumns=True)
    )
    assert_results_equal(incremental_df, compact(history_df))


def test_reverting_to_previous_amount_creates_new_version(spark):
    amounts = [1, 1, None, None, 1]
    rows = [
        record(amount, pulled=f"2024-03-0{day}")
        for day, amount in enumerate(amounts, 1)
    ]
    assert values(
        build_cost_history(bronze(spark, *rows)), "version_no", "amount", "valid_to"
    ) == [
        (1, 1, at("2024-03-03")),
        (2, None, at("2024-03-05")),
        (3, 1, None),
    ]


def test_as_of_report_ignores_later_corrections(spark):
    amounts = {"2024-03-02": 5, "2024-04-01": 6, "2024-05-09": -1}
    rows = [record(amount, pulled=day) for day, amount in amounts.items()]
    cutoffs = [date(2024, month, 1) for month in (3, 4, 5, 6)]
    snapshots_df = compute_monthly_costs_as_of(bronze(spark, *rows), cutoffs)
    assert values(snapshots_df, "as_of_date", "total_cost_usd") == [
        (cutoffs[1], 5),
        (cutoffs[2], 6),
    ]


def test_change_feed_excludes_no_op_changes(spark):
    history_df = bronze(
        spark, *(record(1, service=name) for name in ("same", "up", "gone", "old"))
    )
    new_amounts = {"same": 1, "up": 2, "gone": None, "new": 3, "never": -1}
    incoming_df = bronze(
        spark,
        *(
            record(amount, pulled="2024-04-01", service=name)
            for name, amount in new_amounts.items()
        ),
        record(9, pulled="2024-03-01", service="old"),
    )
    changes_df = compute_cost_changes(history_df, incoming_df)
    assert values(changes_df, "service", "change_type", "old_amount", "new_amount") == [
        ("gone", "delete", 1, None),
        ("new", "insert", None, 3),
        ("up", "update", 1, 2),
    ]
