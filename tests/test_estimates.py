"""Test approximate aggregates against exact results, and models against held-out data."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cloudspend.analytics import queries as analytics
from cloudspend.analytics.resources import estimate_active_resources
from cloudspend.models import queries as models
from cloudspend.models.accruals import predict_final_amounts
from cloudspend.models.anomalies import SERIES_KEY, explain_incidents
from cloudspend.models.cost_centers import suggest_cost_centers
from cloudspend.models.forecast import forecast
from cloudspend.models.segments import segment_accounts
from cloudspend.operators.cleaning import build_clean_amounts
from cloudspend.sources.inputs import Inputs
from tests.building import ANN, BOB, bronze, line, make_usage_lines_df, record, values
from tests.comparing import assert_results_equal, run_sql
from tests.messy import write_tables

MARCH = date(2024, 3, 1)


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_resource_estimates_are_close_to_exact_counts(spark, data_dir):
    charges = run_sql(
        "SELECT ou, cost_date, resource_id FROM {{charges}}", data_dir
    ).to_pandas()
    estimates = analytics.approx_active_resources(spark, data_dir).collect()
    assert len(estimates) == len(charges.groupby(["ou", "cost_date"]))
    for row in estimates:
        start = row.cost_date - timedelta(29)
        recent = charges[
            (charges.ou == row.ou) & charges.cost_date.between(start, row.cost_date)
        ]
        same_day = recent[recent.cost_date == row.cost_date]
        assert row.line_count == len(same_day)
        assert row.resources_day == pytest.approx(
            same_day.resource_id.nunique(), rel=0.05, abs=2
        )
        assert row.resources_30d == pytest.approx(
            recent.resource_id.nunique(), rel=0.05, abs=2
        )


def test_resource_estimates_handle_high_and_zero_cardinality(spark):
    large_df = (
        make_usage_lines_df(
            spark,
            line(0),
            line(100_000, used="2024-03-30"),
            line(200_000, used="2024-03-31"),
        )
        .withColumn("number", F.explode(F.sequence(F.lit(1), F.lit(80_000))))
        .withColumn(
            "resource_id", (F.col("line_id") / 2.5 + F.col("number")).cast("string")
        )
        .withColumn("line_id", F.col("line_id") + F.col("number"))
        .drop("number")
    )
    small_df = make_usage_lines_df(
        spark, line(-1, used="2024-06-01"), line(-2, used="2024-06-02", resource_id="")
    )
    estimates = (
        estimate_active_resources(large_df.union(small_df))
        .orderBy("cost_date")
        .toPandas()
    )
    assert list(estimates.resources_day) == pytest.approx(
        [80_000] * 3 + [0, 1], rel=0.05
    )
    expected_30d = [80_000, 120_000, 120_000, 0, 1]
    assert list(estimates.resources_30d) == pytest.approx(expected_30d, rel=0.05)


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    sql = """SELECT service, year, month, list(total_cost_usd ORDER BY total_cost_usd) AS costs
             FROM {{daily_by_service}} GROUP BY ALL"""
    exact = {
        tuple(row.values())[:3]: row["costs"]
        for row in run_sql(sql, data_dir).to_pylist()
    }
    for row in analytics.approx_cost_quantiles(spark, data_dir).collect():
        costs = exact.pop(row[:3])
        assert (row.account_days, row.max_cost) == (
            len(costs),
            pytest.approx(costs[-1]),
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            low = costs[max(math.floor((quantile - 0.01) * len(costs)), 1) - 1]
            high = costs[min(math.ceil((quantile + 0.01) * len(costs)), len(costs)) - 1]
            assert low - 1e-9 <= estimate <= high + 1e-9
    assert not exact


def test_forecast_covers_each_active_account_and_day(spark, data_dir):
    sql = """
        WITH daily AS {{account_spend_trend}},
        wanted AS (
            SELECT ou, account_id, DATE '2024-03-01' + unnest(range(28))::INT AS cost_date
            FROM (SELECT DISTINCT ou, account_id FROM daily
                  WHERE cost_date BETWEEN DATE '2024-02-02' AND DATE '2024-02-29'))
        SELECT ou, account_id, cost_date, coalesce(daily_cost, 0) AS actual_cost
        FROM wanted LEFT JOIN daily USING (ou, account_id, cost_date)"""
    result = models.cost_forecast(spark, data_dir)
    assert_results_equal(result.select(result.columns[:4]), run_sql(sql, data_dir))
    for row in result.collect():
        assert 0 <= row.lower_bound <= row.forecast <= row.upper_bound < math.inf


def test_forecast_beats_seasonal_naive_baseline_with_calibrated_interval(
    spark, sample_dir
):
    daily = run_sql("SELECT * FROM {{account_spend_trend}}", sample_dir).to_pylist()
    costs = {
        (row["ou"], row["account_id"], row["cost_date"]): row["daily_cost"]
        for row in daily
    }
    result = models.cost_forecast(spark, sample_dir).toPandas()
    baseline = [
        costs.get((ou, account, MARCH + timedelta((day - MARCH).days % 7 - 7)), 0)
        for ou, account, day in zip(result.ou, result.account_id, result.cost_date)
    ]
    actual = result.actual_cost
    assert (actual - result.forecast).abs().sum() < (actual - baseline).abs().sum()
    assert 0.7 <= actual.between(result.lower_bound, result.upper_bound).mean() <= 0.9


def test_forecast_does_not_leak_future_data(spark, sample_dir):
    silver_df = Inputs(spark, sample_dir).silver()
    past_df = silver_df.where(F.col("time_period_start") < F.lit(MARCH))
    assert_results_equal(
        *(forecast(df, MARCH).drop("actual_cost") for df in (silver_df, past_df))
    )


def test_accruals_cover_each_open_estimate(spark, data_dir):
    sql = """
        SELECT ou, account_id, time_period_start, service, region, usage_type, linked_account,
               first(amount ORDER BY ingested_at, amount DESC)
                   FILTER (estimated = 'True') AS first_estimate,
               first(amount ORDER BY ingested_at DESC, amount DESC)
                   FILTER (estimated = 'False') AS final_amount
        FROM {{typed_periods}}
        WHERE account_id IS NOT NULL AND time_period_start >= DATE '2024-03-01' AND amount >= 0
        GROUP BY ALL HAVING first_estimate IS NOT NULL"""
    result = models.final_amount_estimate(spark, data_dir)
    assert_results_equal(result.drop("predicted_amount"), run_sql(sql, data_dir))
    assert all(0 <= amount < math.inf for amount in values(result, "predicted_amount"))


def test_accruals_halve_error_without_target_leakage(spark, sample_dir):
    history_df = Inputs(spark, sample_dir).cost_records
    result = predict_final_amounts(history_df, MARCH)
    labeled = result.dropna(subset="final_amount").toPandas()
    predictions = labeled[["predicted_amount", "first_estimate"]]
    errors = predictions.sub(labeled.final_amount, axis=0).abs().sum()
    assert errors.predicted_amount < errors.first_estimate / 2

    masked_df = history_df.where(
        "estimated = 'True' OR time_period_start < '2024-03-01'"
    )
    assert_results_equal(
        predict_final_amounts(masked_df, MARCH).drop("final_amount"),
        result.drop("final_amount"),
    )


def test_cost_center_suggestions_beat_majority_class_baseline(spark, sample_dir):
    sql = """
        SELECT resource_id,
               last(cost_center ORDER BY usage_ts, line_id)
                   FILTER (cost_center IS NOT NULL) AS tagged_center,
               tagged_center IS NOT NULL AND min(cost_date) < DATE '2024-03-15' AS teaches
        FROM {{charges}} WHERE resource_id IS NOT NULL GROUP BY resource_id"""
    result = models.cost_center_inference(spark, sample_dir)
    inference_set = run_sql(
        f"SELECT * EXCLUDE teaches FROM ({sql}) WHERE NOT teaches", sample_dir
    )
    assert_results_equal(result.select("resource_id", "tagged_center"), inference_set)

    train_labels = (
        run_sql(f"SELECT * FROM ({sql}) WHERE teaches", sample_dir)
        .to_pandas()
        .tagged_center
    )
    result = result.toPandas()
    assert (
        result.predicted_center.isin(train_labels).all()
        and result.confidence.between(0, 1).all()
    )
    tagged = result.dropna(subset="tagged_center")
    is_correct = tagged.predicted_center == tagged.tagged_center
    assert (
        is_correct.mean()
        > (tagged.tagged_center == train_labels.mode()[0]).mean() + 0.2
    )
    assert tagged.confidence.mean() == pytest.approx(is_correct.mean(), abs=0.15)


def test_cost_center_tag_is_excluded_from_features(spark):
    def make_line(line_id, name, center, used_at):
        tag_keys = ("CostCenter", "costcenter", "COST_CENTER")
        tags = [{"key": key, "value": center} for key in tag_keys]
        return line(line_id, used=used_at, resource_id=name, tags=tags)

    train = [make_line(n, f"web-{n}", "sales", "2024-02-01") for n in range(5)]
    train += [make_line(n, f"gpu-{n}", "science", "2024-02-01") for n in range(5, 9)]
    holdout = [make_line(20, "gpu-new", "sales", "2024-03-01")]
    holdout += [make_line(21, "", "science", "2024-03-01")]
    assert values(
        suggest_cost_centers(make_usage_lines_df(spark, *train, *holdout), MARCH).drop(
            "confidence"
        )
    ) == [
        ("", "science", "sales"),
        ("gpu-new", "sales", "science"),
    ]
    untrained_df = suggest_cost_centers(make_usage_lines_df(spark, *holdout), MARCH)
    assert values(untrained_df, "predicted_center", "confidence") == [(None, 0)] * 2


def test_suggests_cost_center_from_same_account_with_many_centers(spark):
    def make_line(line_id: int, account: int, used_at: str, *centers: str) -> dict:
        tags = [{"key": "CostCenter", "value": center} for center in centers]
        name = f"vm-{line_id}"
        return line(
            line_id,
            used=used_at,
            resource_id=name,
            linked_account=str(account),
            tags=tags,
        )

    train = [
        make_line(n, n % 6, "2024-02-01", f"{n % 6}/{n // 6}") for n in range(6 * 40)
    ]
    holdout = [make_line(1000 + account, account, "2024-03-01") for account in range(6)]
    suggestions_df = suggest_cost_centers(
        make_usage_lines_df(spark, *train, *holdout), MARCH
    )
    predictions = values(suggestions_df, "resource_id", "predicted_center")
    assert [center[0] for _, center in predictions] == list("012345")


@pytest.fixture(scope="module")
def many_services_dir(tmp_path_factory) -> str:
    """Write five account groups, each with 200 services of its own and one dominant service."""
    records = [
        record(
            1 if index else 50,
            account_id=f"{account:012}",
            service=f"{account % 5} {index}",
        )
        for account in range(100)
        for index in (0, *range(account // 5 + 1, 200, 20))
    ]
    return write_tables(tmp_path_factory.mktemp("services"), {"cost_records": records})


@pytest.mark.parametrize(
    "data_dir", ["sample_dir", "messy_dir", "many_services_dir"], indirect=True
)
def test_segments_are_compact_with_exact_centroid_distances(spark, data_dir):
    sql = """SELECT linked_account, coalesce('=' || service, 'null') AS service, sum(amount) AS cost
             FROM {{silver_records}} WHERE linked_account IS NOT NULL GROUP BY ALL"""
    costs = (
        run_sql(sql, data_dir).to_pandas().set_index(["linked_account", "service"]).cost
    )
    costs = (
        costs.unstack(fill_value=0).loc[lambda pdf: pdf.sum(axis=1) > 0].sort_index()
    )
    profiles = costs.div(costs.sum(axis=1), axis=0)
    result = segment_accounts(Inputs(spark, data_dir).silver(), 5).toPandas()
    result = result.set_index("linked_account").sort_index()

    assert (
        list(result.index) == list(profiles.index)
        and result.segment.between(0, 4).all()
    )
    np.testing.assert_allclose(result.total_cost_usd, costs.sum(axis=1))
    centroids = profiles.groupby(result.segment).mean()
    assigned_dist = np.linalg.norm(
        profiles.values - centroids.loc[result.segment].values, axis=1
    )
    nearest_dist = np.linalg.norm(
        profiles.values[:, None] - centroids.values, axis=2
    ).min(axis=1)
    np.testing.assert_allclose(result.distance, assigned_dist, atol=1e-9)
    assert np.mean(assigned_dist <= nearest_dist + 1e-9) >= 0.99
    assert (assigned_dist**2).sum() <= 0.9 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()


def test_detects_and_explains_injected_incident_despite_seasonality_and_trend(spark):
    rng, records = random.Random(1), []
    for i, day in enumerate(pd.date_range("2024-01-01", "2024-03-31").date):
        for account in (ANN, BOB):
            for service in ("compute", "storage", None):
                amount = (
                    (100 + i)
                    * (0.3 if day.weekday() >= 5 else 1)
                    * rng.uniform(0.95, 1.05)
                )
                records.append(
                    record(amount, str(day), account_id=account, service=service)
                )
    # A weekend spike is anomalous even if it costs no more than a typical weekday.
    root_cause = {
        "account_id": BOB,
        "service": "storage",
        "region": None,
        "usage_type": "egress",
    }
    records += [record(400, day, **root_cause) for day in ("2024-03-09", "2024-03-10")]

    incidents = explain_incidents(build_clean_amounts(bronze(spark, *records))).where(
        "cause_rank = 1"
    )
    incidents = incidents.collect()
    assert {(row.incident_start, row.incident_end) for row in incidents} == {
        (date(2024, 3, 9), date(2024, 3, 11))
    }
    causes = {row.dimension: row.dimension_value for row in incidents}
    assert causes == root_cause | {"linked_account": BOB}
    assert all(row.cause_share > 0.9 for row in incidents)
    assert incidents[0].actual_cost - incidents[0].expected_cost == pytest.approx(
        800, rel=0.1
    )


def test_earlier_spike_does_not_mask_causes_of_later_spike(spark):
    spikes = {date(2024, 3, 5): 10_000, date(2024, 3, 19): 1_000}
    days = pd.date_range("2024-01-01", "2024-03-31").date
    costs_df = build_clean_amounts(
        bronze(spark, *(record(spikes.get(day, 100), str(day)) for day in days))
    )
    incidents_df = explain_incidents(costs_df).where(
        "scope = 'account' AND dimension = 'service'"
    )
    assert values(
        incidents_df, "incident_start", "dimension_value", "cost_increase"
    ) == [(day, "compute", amount - 100) for day, amount in spikes.items()]


def test_ignores_recurring_bursts_but_flags_much_larger_one(spark):
    days = pd.date_range("2024-01-01", "2024-03-31", freq="3D").date
    records = [record(2000 if day == days[-2] else 100, str(day)) for day in days]
    incidents_df = explain_incidents(build_clean_amounts(bronze(spark, *records)))
    assert set(values(incidents_df, "incident_start")) == {days[-2]}


def test_each_scope_detects_incident_missed_by_other_scopes(spark):
    small_accounts = [f"{i:012}" for i in range(10, 30)]
    baseline = {("shop", ANN): 10_000, ("shop", BOB): 10} | {
        ("lab", account): 5 for account in small_accounts
    }
    days = pd.date_range("2024-02-01", "2024-03-05").date
    records = [
        record(amount, str(day), ou=ou, account_id=account)
        for (ou, account), amount in baseline.items()
        for day in days
    ]
    records += [record(100, account_id=BOB, service="mining")]
    records += [
        record(100 if day == MARCH else 1, str(day), service="mail") for day in days
    ]
    records += [
        record(5, ou="lab", account_id=account, service="logs")
        for account in small_accounts
    ]
    incidents_df = explain_incidents(build_clean_amounts(bronze(spark, *records)))
    assert values(
        incidents_df.where("dimension = 'service'"), *SERIES_KEY, "dimension_value"
    ) == [
        ("account", "shop", BOB, None, "mining"),
        ("ou", "lab", None, None, "logs"),
        ("service", "shop", ANN, "mail", "mail"),
    ]
