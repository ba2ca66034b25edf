"""Test analytics and audits on small inputs with hand-computed expected results."""

from datetime import date

import pytest

from cloudspend.analytics import (
    chargeback,
    commitments,
    organization,
    resources,
    trends,
)
from cloudspend.audits import overlap, reconciliation, spelling
from cloudspend.operators.cleaning import build_clean_amounts
from cloudspend.periods import DateWindow
from cloudspend.schemas import COMMITMENTS
from cloudspend.sources.registry import build_membership_intervals
from tests.building import (
    ANN,
    BOB,
    CAT,
    bronze,
    document,
    make_df,
    line,
    make_usage_lines_df,
    record,
    values,
    versions,
)

MARCH = DateWindow.month_of(date(2024, 3, 1))


def silver(spark, *records: dict):
    return build_clean_amounts(bronze(spark, *records))


def make_cost_center_tags(cost_center: str) -> list[dict]:
    return [{"key": "CostCenter", "value": cost_center}]


@pytest.fixture
def plan_and_use(spark):
    """Return a three-day commitment of 10 per day and its usage: overage on day 1, none on day 3."""
    terms = {
        "start_date": date(2024, 3, 1),
        "end_date": date(2024, 3, 4),
        "daily_amount": 10.0,
    }
    commitments_df = make_df(
        spark, COMMITMENTS, [terms | {"commitment_id": 1, "account_id": CAT}]
    )
    return commitments_df, make_usage_lines_df(
        spark,
        line(1, 15, commitment_id=1),
        line(2, 5, commitment_id=1, linked_account=BOB),
        line(3, 4, "2024-03-02", commitment_id=1),
        line(4, 100, "2024-03-04", commitment_id=1),
    )


def test_overage_does_not_offset_unused_commitment_on_other_days(plan_and_use):
    utilization_df = commitments.utilization(*plan_and_use, MARCH)
    assert values(utilization_df, "active_days", "used_amount", "unused_amount") == [
        (3, 14, 16)
    ]


def test_amortization_charges_usage_to_consumers_and_unused_amount_to_owner(
    plan_and_use,
):
    assert values(
        commitments.amortize_commitments(*plan_and_use, MARCH).drop("year", "month")
    ) == [
        (ANN, 107.5, 11.5, 0, 119),
        (BOB, 2.5, 2.5, 0, 5),
        (CAT, 0, 0, 16, 16),
    ]


def test_recommends_smallest_commitment_when_savings_tie(spark):
    usage_df = make_usage_lines_df(
        spark, *(line(day, 10 * day, f"2024-03-0{day}") for day in range(1, 5))
    )
    recommendations_df = commitments.recommend_commitments(
        usage_df, DateWindow.days_before(date(2024, 3, 5), 4), 0.5
    )
    assert values(recommendations_df, "daily_level", "saving") == [(20, 30)]


def test_untagged_cost_is_allocated_pro_rata_or_left_unallocated(spark):
    rows = [
        line(1, 1, tags=make_cost_center_tags("a")),
        line(2, 3, tags=make_cost_center_tags("b")),
        line(3, 8),
    ]
    allocations_df = chargeback.allocate_untagged_costs(
        make_usage_lines_df(spark, *rows, line(4, 5, account_id=BOB))
    )
    assert values(allocations_df, "cost_center", "allocated_cost") == [
        (None, 5),
        ("a", 2),
        ("b", 6),
    ]


def test_missing_cost_centers_are_forward_filled_then_backfilled(spark):
    tags_by_day = [
        None,
        make_cost_center_tags("a"),
        None,
        make_cost_center_tags("b"),
        [],
    ]
    rows = [
        line(day, 2**day, f"2024-03-0{day}", resource_id="vm", tags=tags)
        for day, tags in enumerate(tags_by_day, 1)
    ]
    rows_without_resource_id = [
        line(8, 100, tags=make_cost_center_tags("c")),
        line(9, 200),
    ]
    costs_df = chargeback.backfill_cost_centers(
        make_usage_lines_df(spark, *rows, *rows_without_resource_id)
    )
    assert values(costs_df, "cost_center", "tagged_cost", "untagged_cost") == [
        (None, 0, 200),
        ("a", 4, 2 + 8),
        ("b", 16, 32),
        ("c", 100, 0),
    ]


def test_new_active_period_starts_at_exact_idle_threshold(spark):
    rows = [line(day, used=f"2024-03-{day:02}", resource_id="vm") for day in (1, 8, 16)]
    periods_df = resources.compute_active_periods(
        make_usage_lines_df(spark, *rows), idle_days=7
    )
    assert values(periods_df, "first_day", "active_days") == [
        (date(2024, 3, 1), 2),
        (date(2024, 3, 16), 1),
    ]


def test_peer_price_spans_regions_and_excludes_own_purchases(spark):
    usage_df = make_usage_lines_df(
        spark,
        line(1, 30, quantity=10, usage_type="AB1-box", region="dear"),
        line(2, 10, quantity=10, usage_type="CD2-box", region="cheap"),
        line(3, 30, quantity=30, usage_type="box", linked_account=BOB),
    )
    outliers_df = resources.find_unit_price_outliers(usage_df, least_markup=0.25)
    assert values(outliers_df, "region", "peer_count", "peer_price", "premium") == [
        ("dear", 2, 1, 20)
    ]


def test_spike_requires_history_and_both_relative_and_absolute_thresholds(spark):
    costs_by_service = {"spike": (5, 15.1), "just triple": (5, 15), "small": (1, 10.9)}
    rows = [
        record(latest if day == 8 else baseline, f"2024-03-0{day}", service=service)
        for service, (baseline, latest) in costs_by_service.items()
        for day in range(1, 9)
    ]
    assert values(
        trends.detect_cost_spikes(silver(spark, *rows)), "service", "baseline"
    ) == [("spike", 5)]
    assert trends.detect_cost_spikes(silver(spark, *rows[1:])).isEmpty()


def test_moved_account_costs_are_attributed_to_ou_as_of_usage_date(spark):
    memberships_df = build_membership_intervals(
        versions(spark, document(shop=[ANN]), document(lab=[ANN]))
    )
    amounts_by_day = {"2023-12-31": 1, "2024-01-01": 2, "2024-01-02": 4}
    rows = [
        record(amount, day, ou=ou)
        for day, amount in amounts_by_day.items()
        for ou in ("shop", "lab")
    ]
    costs_df = organization.attribute_costs_to_historical_ou(
        silver(spark, *rows), memberships_df
    )
    assert values(costs_df, "ou", "total_cost_usd") == [
        (None, 1),
        ("lab", 4),
        ("shop", 2),
    ]


def test_charge_reported_by_payer_and_member_is_billed_once(spark):
    payer_record = record(4, pulled="2024-03-09", account_id=BOB, linked_account=ANN)
    costs_df = silver(spark, record(5), payer_record, record(1, service="seen once"))
    assert values(
        overlap.find_double_counted_costs(costs_df), "reported_cost", "excess_cost"
    ) == [(9, 4)]
    assert values(
        overlap.build_consolidated_bills(costs_df), "total_cost_usd", "charge_count"
    ) == [(5, 2)]


def test_dedup_sensitivity_counts_rejected_records_as_zero(spark):
    amounts = {"2024-03-02": -1, "2024-03-03": 9, "2024-03-04": 5}
    rows = [record(amount, pulled=day) for day, amount in amounts.items()]
    sensitivity_df = reconciliation.compute_dedup_sensitivity(
        bronze(spark, *rows, record(100, service="steady"))
    )
    assert values(sensitivity_df.drop("ou", "year", "month")) == [(2, 1, 100, 105, 109)]


def test_spelling_variants_differ_only_in_case_and_whitespace(spark):
    costs = {"Big Disk": 5, " big  disk": 1, "BigDisk": 9, None: 1}
    silver_df = silver(
        spark, *(record(amount, service=name) for name, amount in costs.items())
    )
    assert values(
        spelling.find_spelling_variants(silver_df), "usual_spelling", "total_cost_usd"
    ) == [
        ("Big Disk", 1),
        ("Big Disk", 5),
    ]
