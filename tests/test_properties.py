"""Property-based tests of invariants, using generated records and deliberately malformed JSON."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cloudspend.functions.documents import with_document
from cloudspend.operators.cleaning import build_clean_records, survivors
from cloudspend.operators.gates import get_rejected_rows
from cloudspend.operators.history import compute_cost_changes
from cloudspend.operators.reports import (
    daily_service_costs,
    monthly_costs,
    service_costs,
)
from cloudspend.schemas import BRONZE
from tests.building import ANN, bronze, make_df, record, values
from tests.comparing import assert_results_equal
from tests.messy import AMOUNTS

REPORTS = (daily_service_costs, monthly_costs, service_costs)

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)

raw_records = st.lists(
    st.builds(
        record,
        amount=st.sampled_from(AMOUNTS),
        day=st.sampled_from(["2024-02-29", "2024-03-01", "2024-02-30", None]),
        pulled=st.sampled_from(["2024-03-02", "2024-03-03"]),
        account_id=st.sampled_from([ANN, ANN, None]),
        service=st.sampled_from(["compute", "Compute", None]),
        unit=st.sampled_from(["USD", None]),
    ),
    min_size=20,
    max_size=60,
)
json_values = st.recursive(
    st.none() | st.booleans() | st.floats(-1e30, 1e30) | st.text('a"\\é}'),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text("ab"), inner, max_size=3),
    max_leaves=6,
)


def total(df, column: str) -> float:
    return sum(amount or 0 for amount in values(df, column))


@few_examples
@given(raw_records)
def test_deduplication_is_idempotent_and_ignores_order_and_duplicates(spark, records):
    latest_df = survivors(bronze(spark, *records))
    assert_results_equal(
        survivors(bronze(spark, *reversed(records), *records[::2])), latest_df
    )
    bronze_columns = [
        F.col(column).cast(sql_type) for column, sql_type in BRONZE.items()
    ]
    assert_results_equal(survivors(latest_df.select(bronze_columns)), latest_df)


@few_examples
@given(raw_records)
def test_each_deduplicated_record_is_quarantined_or_counted_in_every_report(
    spark, records
):
    raw_df = bronze(spark, *records)
    silver_df = build_clean_records(raw_df)
    assert_results_equal(
        silver_df.union(get_rejected_rows(survivors(raw_df)).drop("failed_rules")),
        survivors(raw_df),
    )
    totals = [total(report(silver_df), "total_cost_usd") for report in REPORTS]
    assert totals == pytest.approx([total(silver_df, "amount")] * len(REPORTS))


@few_examples
@given(raw_records, raw_records)
def test_change_feed_reconciles_old_and_new_totals(spark, old_records, new_records):
    history_df = bronze(spark, *old_records)
    incoming_df = bronze(spark, *new_records)
    changes_df = compute_cost_changes(history_df, incoming_df)
    running_total = total(build_clean_records(history_df), "amount")
    running_total += total(changes_df, "new_amount") - total(changes_df, "old_amount")
    assert running_total == pytest.approx(
        total(build_clean_records(history_df.union(incoming_df)), "amount")
    )


@few_examples
@given(json_values)
def test_with_document_accepts_same_objects_as_json_loads(spark, value):
    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    full_json = json.dumps({"a": value, "b": [0, {}]}, ensure_ascii=False)
    mutations = {
        full_json[:pos] + inserted + full_json[pos + num_removed :]
        for pos in range(len(full_json) + 1)
        for inserted in ["", *"{}[],:\"'\\/0-e. \n"]
        for num_removed in (0, 1)
    }
    df = make_df(spark, {"text": "string"}, [{"text": text} for text in mutations])
    parsed_df = with_document(df, "value", F.col("text"), "struct<other: string>")
    assert values(parsed_df.dropna(subset="value"), "text") == sorted(
        filter(is_json_object, mutations)
    )
