"""Edge-case tests for column expressions and date windows."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from cloudspend.functions.dates import parse_day, utc_day
from cloudspend.functions.documents import with_document
from cloudspend.functions.money import exact_sum, parse_amount
from cloudspend.functions.tags import cost_center
from cloudspend.periods import DateWindow, month_start
from cloudspend.schemas import USAGE_LINES
from tests.building import at, make_df
from tests.messy import BAD_BODIES, BAD_DAYS


def evaluate(spark, column_fn, inputs, sql_type="string"):
    df = make_df(spark, {"given": sql_type}, [{"given": value} for value in inputs])
    return [row[0] for row in df.select(column_fn("given")).collect()]


def test_parse_day_accepts_only_valid_iso_dates(spark):
    invalid = [
        *BAD_DAYS,
        "2023-02-29",
        "15.03.2024",
        "2024-03-01\n",
        "+2024-03-01",
        "2024-03-1T",
    ]
    assert evaluate(spark, parse_day, invalid) == [None] * len(invalid)
    assert evaluate(spark, parse_day, ["2024-02-29", "0001-01-01", "9999-12-31"]) == [
        date(2024, 2, 29),
        date.min,
        date.max,
    ]


def test_parse_amount_accepts_only_finite_decimal_numbers(spark):
    valid = {"10.25": 10.25, "0": 0, "-2": -2, "+.5": 0.5, "7.": 7, "1.5E-3": 0.0015}
    invalid = [
        None,
        "",
        "n/a",
        "1,5",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        ".",
        "1e",
    ]
    assert evaluate(spark, parse_amount, valid) == list(valid.values())
    assert evaluate(spark, parse_amount, invalid) == [None] * len(invalid)


def test_day_boundary_is_midnight_utc(spark):
    timestamps = [
        at("2024-02-29T23:59:59.999999"),
        at("2024-03-01"),
        at("1969-12-31T23:59:59.5"),
    ]
    assert evaluate(spark, utc_day, timestamps, "timestamp") == [
        date(2024, 2, 29),
        date(2024, 3, 1),
        date(1969, 12, 31),
    ]
    march = DateWindow.month_of(date(2024, 3, 9))
    assert evaluate(spark, march.holds_time, timestamps, "timestamp") == [
        False,
        True,
        False,
    ]


def test_exact_sum_avoids_floating_point_error(spark):
    assert evaluate(spark, exact_sum, [0.3, -0.1, -0.2, None], "double") == [0]


def test_cost_center_returns_first_non_empty_tag_with_exact_key(spark):
    pairs = [
        ("costcenter", "x"),
        ("CostCenter", ""),
        ("CostCenter", "a"),
        ("CostCenter", "b"),
    ]
    tags = [{"key": key, "value": value} for key, value in pairs]
    result = evaluate(
        spark, cost_center, [tags, tags[:2], [None], [], None], USAGE_LINES["tags"]
    )
    assert result == ["a", None, None, None, None]


def test_with_document_requires_exactly_one_json_object(spark):
    # The malformed inputs are synthetic and include every truncation of a valid document.
    full_json = '{"a": [{"b": "}\\""}], "other": {"x": [1, 2]}}'
    valid = [full_json, "{}", f" \n{full_json}\t"]
    malformed = [
        *BAD_BODIES,
        *(full_json[:end] for end in range(len(full_json))),
        '{"other": NaN}',
        "{}}}",
    ]
    df = make_df(
        spark, {"text": "string"}, [{"text": text} for text in valid + malformed]
    )
    parsed_df = with_document(
        df, "value", F.col("text"), "struct<a: array<struct<b: string>>>"
    )
    assert [row.text for row in parsed_df.collect() if row.value is not None] == valid
    assert parsed_df.first().value.a[0].b == '}"'


def test_windows_are_half_open_and_may_be_empty():
    assert DateWindow.month_to_date(date(2024, 4, 15)).days == 14
    assert DateWindow.month_to_date(date(2024, 4, 1)).days == 0
    assert DateWindow.month_of(date(2024, 2, 10)).days == 29
    assert month_start(date(2024, 1, 31), -1) == date(2023, 12, 1)
    with pytest.raises(ValueError, match="after its end"):
        DateWindow(date(2024, 4, 2), date(2024, 4, 1))
