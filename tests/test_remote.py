"""Tests for fetching paginated API responses. All services, roles and credentials are fake."""

import json
import sys
from datetime import date
from unittest import mock

import pytest
from pyspark.sql import functions as F

from cloudspend.periods import DateWindow
from cloudspend.sources.pages import pages_to_cost_records
from cloudspend.sources.remote import RetryPolicy, fetch_pages, build_window_requests
from cloudspend.sources.sdk import assume_role
from tests.building import ANN, body, group, registry, values

MARCH = DateWindow.month_of(date(2024, 3, 1))


def service(responses: dict[str, dict[str | None, list]]):
    """Stub the API: replay each account and page token's responses in order, repeating the last."""

    def connect(account_id, role_arn):
        assert role_arn == f"role-{account_id}"
        if account_id not in responses:
            raise PermissionError("no such role")

        def fetch(start, end, token):
            assert (start, end) == ("2024-03-01", "2024-04-01")
            queue = responses[account_id][token]
            response = queue.pop(0) if len(queue) > 1 else queue[0]
            if isinstance(response, Exception):
                raise response
            return response

        return fetch

    return connect


@pytest.mark.parametrize(
    "code, raised", [("AccessDenied", PermissionError), ("Busy", KeyError)]
)
def test_sdk_distinguishes_permanent_from_retryable_errors(monkeypatch, code, raised):
    mock_boto3, error = mock.Mock(), KeyError(code)
    error.response = {"Error": {"Code": code}}
    mock_boto3.Session.return_value.client.return_value.assume_role.side_effect = error
    monkeypatch.setitem(sys.modules, "boto3", mock_boto3)
    with pytest.raises(raised, match=code):
        assume_role()(ANN, "some role")


def test_accounts_are_fetched_in_parallel(spark):
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    requests_df = build_window_requests(
        registry(spark, shop=list(map(str, range(200)))), MARCH
    )
    pages_df = fetch_pages(requests_df, service({}), num_tasks, RetryPolicy(1))
    assert (
        len(set(values(pages_df.select(F.spark_partition_id().alias("task")))))
        == num_tasks
    )


def test_sdk_requests_daily_costs_grouped_by_four_dimensions(monkeypatch):
    mock_boto3 = mock.Mock()
    client = mock_boto3.Session.return_value.client.return_value
    client.assume_role.return_value = {
        "Credentials": {
            "AccessKeyId": "id",
            "SecretAccessKey": "key",
            "SessionToken": "token",
        }
    }
    client.get_cost_and_usage.return_value = {"ResultsByTime": []}
    monkeypatch.setitem(sys.modules, "boto3", mock_boto3)

    fetch = assume_role("shared word")(ANN, "some role")
    assert json.loads(fetch("2024-03-01", "2024-04-01", None)) == {"ResultsByTime": []}
    fetch("2024-03-01", "2024-04-01", "page 2")

    role_kwargs = client.assume_role.call_args.kwargs
    assert (role_kwargs["RoleArn"], role_kwargs["ExternalId"]) == (
        "some role",
        "shared word",
    )
    assert mock_boto3.Session.call_args.args == ("id", "key", "token")
    first_request, second_request = (
        call.kwargs for call in client.get_cost_and_usage.call_args_list
    )
    assert (
        second_request == first_request | {"NextPageToken": "page 2"} != first_request
    )
    assert first_request["TimePeriod"] == {"Start": "2024-03-01", "End": "2024-04-01"}
    assert [dimension["Key"] for dimension in first_request["GroupBy"]] == [
        "SERVICE",
        "REGION",
        "USAGE_TYPE",
        "LINKED_ACCOUNT",
    ]
