"""AWS Cost Explorer connector. Requires the optional boto3 dependency."""

import json
import sys
from collections.abc import Callable

from pyspark import cloudpickle

from cloudspend.schemas import DIMENSIONS
from cloudspend.sources.pages import METRIC
from cloudspend.sources.remote import Connect, Fetch

# The API region and request grain: one metric at daily granularity, grouped by the four
# dimensions. The API expects uppercase dimension names.
SERVICE_REGION = "us-east-1"
BASE_REQUEST_PARAMS = {
    "Granularity": "DAILY",
    "Metrics": [METRIC],
    "GroupBy": [
        {"Type": "DIMENSION", "Key": dimension.upper()} for dimension in DIMENSIONS
    ],
}

# Maps non-retryable API error codes to the exception type to raise.
NON_RETRYABLE_ERRORS = {
    "AccessDenied": PermissionError,
    "AccessDeniedException": PermissionError,
    "ValidationError": ValueError,
    "ValidationException": ValueError,
}

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def assume_role(external_id: str | None = None) -> Connect:
    """Return a connector that assumes each account's role using the executor's credentials."""
    external_id_params = {"ExternalId": external_id} if external_id else {}

    def connect(account_id: str, role_arn: str) -> Fetch:
        try:
            import boto3
        except ImportError as exc:
            raise RuntimeError("pulling costs needs boto3 on the executors") from exc

        sts_client = boto3.Session(region_name=SERVICE_REGION).client("sts")
        role_params = {
            "RoleArn": role_arn,
            "RoleSessionName": f"cloudspend-{account_id}",
            **external_id_params,
        }
        credentials = _call_api(sts_client.assume_role, role_params)["Credentials"]
        session_args = (
            credentials["AccessKeyId"],
            credentials["SecretAccessKey"],
            credentials["SessionToken"],
        )
        ce_client = boto3.Session(*session_args, region_name=SERVICE_REGION).client(
            "ce"
        )

        def fetch(start: str, end: str, token: str | None) -> str:
            request = BASE_REQUEST_PARAMS | {"TimePeriod": {"Start": start, "End": end}}
            request |= {"NextPageToken": token} if token else {}
            return json.dumps(
                _call_api(ce_client.get_cost_and_usage, request), default=str
            )

        return fetch

    return connect


def _call_api(operation: Callable[..., dict], params: dict) -> dict:
    try:
        return operation(**params)
    except Exception as exc:
        error_code = (getattr(exc, "response", None) or {}).get("Error", {}).get("Code")
        if error_code in NON_RETRYABLE_ERRORS:
            raise NON_RETRYABLE_ERRORS[error_code](str(exc)) from exc
        raise
