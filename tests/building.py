"""Builders for small test inputs. All accounts, roles and responses are synthetic."""

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from cloudspend import schemas
from tests.messy import to_arrow_table

ANN = "000000000001"
BOB = "000000000002"
CAT = "000000000003"


def at(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp).replace(tzinfo=timezone.utc)


def make_df(spark: SparkSession, schema: schemas.Schema, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema))


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, or as scalars for a single column. Timestamps are UTC."""
    table = df.select(*(columns or df.columns)).toArrow()
    tuples = [tuple(row.values()) for row in table.to_pylist()]
    tuples.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in tuples] if table.num_columns == 1 else tuples


def record(
    amount: float | None = 1.0, day="2024-03-01", pulled="2024-03-03", **changes
) -> dict:
    return {
        "ou": "shop",
        "account_id": ANN,
        "time_period_start": day,
        "time_period_end": None,
        "service": "compute",
        "region": "north",
        "usage_type": "box",
        "linked_account": changes.get("account_id", ANN),
        "amount": amount,
        "unit": "USD",
        "estimated": "False",
        "ingested_at": at(pulled),
    } | changes


def bronze(spark: SparkSession, *records: dict) -> DataFrame:
    return make_df(spark, schemas.BRONZE, list(records))


def line(
    line_id: int, amount: float | None = 1.0, used="2024-03-01", **changes
) -> dict:
    return {
        "line_id": line_id,
        "ou": "shop",
        "account_id": ANN,
        "usage_ts": at(used),
        "service": "compute",
        "linked_account": ANN,
        "amount": amount,
        "unit": "USD",
        "delivered_at": at(used),
    } | changes


def make_usage_lines_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.USAGE_LINES, list(rows))


def group(amount: str | None = "1", keys=("compute", "north", "box", ANN)) -> dict:
    return {
        "Keys": list(keys),
        "Metrics": {"UnblendedCost": {"Amount": amount, "Unit": "USD"}},
    }


def body(
    *groups: dict, day="2024-03-01", token: str | None = None, **period_fields
) -> str:
    periods = [
        {"TimePeriod": {"Start": day, "End": day}, "Groups": groups, **period_fields}
    ]
    return json.dumps({"ResultsByTime": periods, "NextPageToken": token})


def page(
    payload: str | None, page_no=1, account=ANN, fetched="2024-04-13", error=None
) -> dict:
    return {
        "account_id": account,
        "page_no": page_no,
        "fetched_at": at(fetched),
        "body": payload,
        "error": error,
    }


def pages(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.COST_PAGES, list(rows))


def registry(spark: SparkSession, **accounts_by_ou: list[str]) -> DataFrame:
    entries = [
        {"ou": ou, "account_id": account, "role_arn": f"role-{account}"}
        for ou, accounts in accounts_by_ou.items()
        for account in accounts
    ]
    return make_df(
        spark, dict.fromkeys(["ou", "account_id", "role_arn"], "string"), entries
    )


def document(**accounts_by_ou: list[str]) -> str:
    role_map = {
        ou: dict.fromkeys(accounts, "role") for ou, accounts in accounts_by_ou.items()
    }
    return json.dumps(role_map)


def versions(
    spark: SparkSession, *role_maps: str | None, deployment_id: int = 1
) -> DataFrame:
    """Build registry versions for one deployment, applied on consecutive days from 1 January."""
    rows = [
        {
            "version_id": 100 * deployment_id + day,
            "deployment_id": deployment_id,
            "applied_at": at(f"2024-01-{day:02}"),
            "role_map": role_map,
        }
        for day, role_map in enumerate(role_maps, 1)
    ]
    return make_df(spark, schemas.REGISTRY_VERSIONS, rows)
