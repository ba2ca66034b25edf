"""Test parsing and validation of API response pages. Malformed bodies and errors are synthetic."""

from datetime import date

import pytest

from cloudspend.periods import DateWindow
from cloudspend.sources.inputs import Inputs
from cloudspend.sources.pages import pages_to_cost_records, filter_to_window
from tests.building import (
    ANN,
    BOB,
    CAT,
    at,
    body,
    bronze,
    group,
    page,
    pages,
    record,
    registry,
    values,
)
from tests.comparing import assert_results_equal


def test_keys_are_positional_and_invalid_amount_does_not_affect_other_rows(spark):
    response = body(
        group("abc", ["a"]), group("10.25", "bcdef"), group("0", []), Estimated=True
    )
    records_df = pages_to_cost_records(
        pages(spark, page(response)), registry(spark, shop=[ANN])
    )
    assert values(
        records_df, "service", "region", "usage_type", "linked_account", "amount"
    ) == [
        (None, None, None, None, 0),
        ("a", None, None, None, None),
        ("b", "c", "d", "e", 10.25),
    ]
    assert set(values(records_df, "estimated", "ingested_at")) == {
        ("True", at("2024-04-13"))
    }


def test_emits_one_record_per_registered_ou_and_page_copy(spark):
    pages_df = pages(
        spark,
        page(body(group())),
        page(body(group())),
        page(body(group()), account=BOB),
    )
    records_df = pages_to_cost_records(
        pages_df, registry(spark, shop=[ANN, CAT], lab=[ANN])
    )
    assert values(records_df, "ou", "account_id", "estimated") == [
        *[("lab", ANN, "False")] * 2,
        *[("shop", ANN, "False")] * 2,
    ]


def test_page_size_does_not_affect_records(spark):
    groups = [group(str(i), [f"service {i}"]) for i in range(6)]
    registry_df = registry(spark, shop=[ANN])
    small_pages = [
        page(body(cost_group, token="more"), i)
        for i, cost_group in enumerate(groups, 1)
    ]
    assert_results_equal(
        pages_to_cost_records(pages(spark, *small_pages), registry_df),
        pages_to_cost_records(pages(spark, page(body(*groups))), registry_df),
    )


def test_window_filter_keeps_unparseable_dates_for_quality_gates(spark):
    days = ["2024-03-31", "2024-04-01", "2024-04-14", "2024-04-15", "2024-02-30", None]
    raw_df = bronze(spark, *(record(day=day) for day in days))
    filtered_df = filter_to_window(raw_df, DateWindow.month_to_date(date(2024, 4, 15)))
    assert values(filtered_df, "time_period_start") == [
        None,
        "2024-02-30",
        "2024-04-01",
        "2024-04-14",
    ]


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_reads_pages_from_other_file_formats(spark, messy_dir, tmp_path, file_format):
    pages_df = Inputs(spark, messy_dir).cost_pages
    inputs = Inputs(spark, str(tmp_path), file_format)
    pages_df.write.save(inputs.path("cost_pages"), file_format)
    assert_results_equal(inputs.cost_pages, pages_df)
