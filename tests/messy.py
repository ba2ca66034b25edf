"""Generate small synthetic input tables that are as dirty as their schemas allow.

Values are sampled from short lists to produce duplicate keys, ties and nulls across columns.
"""

import json
import random
from datetime import date, datetime, time, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cloudspend import schemas

SCHEMAS = {
    "cost_records": schemas.BRONZE,
    "cost_pages": schemas.COST_PAGES,
    "registry_versions": schemas.REGISTRY_VERSIONS,
    "usage_lines": schemas.USAGE_LINES,
    "commitments": schemas.COMMITMENTS,
    "org_accounts": schemas.ORG_ACCOUNTS,
    "org_units": schemas.ORG_UNITS,
    "budgets": schemas.BUDGETS,
    "exchange_rates": schemas.EXCHANGE_RATES,
    "fetch_windows": schemas.FETCH_WINDOWS,
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    schemas.USAGE_LINES["tags"]: pa.list_(
        pa.struct({"key": pa.string(), "value": pa.string()})
    ),
}

OUS = ["labs", "Labs", "007", "r&d / it's 100% "]
ACCOUNTS = [f"{number:012}" for number in range(1, 10)]
SERVICES = [
    "compute",
    "compute",
    "compute",
    "Compute",
    "compute ",
    "",
    '帳票 "x"',
    "😀",
    "～",
    None,
]
AMOUNTS = [0.0, 0.1, 0.2, 0.3, 0.3, 1.0, 1.01, 2.5, 1e-10, 47.0, -0.1, -3.0, None]
UNITS = ["USD", "USD", "usd", "EUR", None]
BOUNDARY_DAYS = [
    "2023-12-31",
    "2024-01-01",
    "2024-02-29",
    "2024-03-01",
    "2024-04-01",
    "2024-04-15",
]
HIGH_VOLUME_FETCH_DAYS = [date(2024, 3, 1), date(2024, 4, 14)]
BAD_DAYS = [None, "", "2024-02-30", "2024-3-1", "2024-03"]
BAD_DAYS += ["2024-03-01 ", "2024-03-01T00", "0000-01-01"]
AMOUNT_TEXTS = ["0", "0.1", "2.5", "+3", ".5", "7.", "1.5E-3", "-2"]
AMOUNT_TEXTS += ["1e999", "NaN", "1,5", "1d", "", None]
BAD_BODIES = [
    None,
    "",
    "null",
    "[{}]",
    '"text"',
    "<html>502</html>",
    '{"ResultsByTime": [',
    '{"ResultsByTime": [],}',
    "{'ResultsByTime': []}",
    '{"ResultsByTime": []} x',
    '{"ResultsByTime": []}}',
    "{}{}",
    '{},"more":{}',
]
BAD_DOCUMENTS = [
    None,
    "",
    "[]",
    '{"labs": null}',
    '{"labs": "{}"}',
    '{"labs": {"000000000001": 5}}',
    '{"labs": {"000000000001": null}}',
    '{"labs": {"000000000001": "role"},}',
    '{"labs": {"000000000001": "role"}} {}',
]


def generate_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _RandomDataGenerator(seed)
    return {
        "cost_records": generator.with_copies(
            [generator.record() for _ in range(6000)]
        ),
        "cost_pages": generator.with_copies(generator.pages()),
        "registry_versions": generator.versions(),
        "usage_lines": generator.with_copies(
            [generator.line(line_id) for line_id in range(4000)]
        ),
        "commitments": [
            generator.commitment(commitment_id) for commitment_id in range(8)
        ],
        "org_accounts": [generator.org_account(account) for account in ACCOUNTS[1:]],
        "org_units": [
            {"ou": "labs", "parent_ou": "Labs"},
            {"ou": "Labs", "parent_ou": "loop"},
            {"ou": "loop", "parent_ou": "labs"},
            {"ou": "007", "parent_ou": "level 0"},
            *({"ou": f"level {n}", "parent_ou": f"level {n + 1}"} for n in range(5)),
            {"ou": "unused", "parent_ou": None},
        ],
        "budgets": generator.with_copies(
            [generator.budget(budget_id) for budget_id in range(50)]
        ),
        "exchange_rates": generator.with_copies([generator.rate() for _ in range(60)]),
        "fetch_windows": generator.with_copies(generator.windows()),
    }


def write_tables(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet; those missing from `rows_by_table` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def to_arrow_table(rows: list[dict], schema: schemas.Schema) -> pa.Table:
    fields = {column: ARROW_TYPES[sql_type] for column, sql_type in schema.items()}
    return pa.Table.from_pylist(rows, pa.schema(fields))


class _RandomDataGenerator(random.Random):
    def day(self) -> date:
        """Return a random date, biased toward window boundaries."""
        if self.random() < 0.5:
            return date.fromisoformat(self.choice(BOUNDARY_DAYS))
        return date(2024, 2, 10) + timedelta(self.randrange(66))

    def day_text(self) -> str | None:
        return self.choice(BAD_DAYS) if self.random() < 0.05 else self.day().isoformat()

    def instant(self, day: date) -> datetime:
        """Return a timestamp at midnight UTC, one microsecond either side, or hours later."""
        offset_micros = self.choice([0, 0, -1, 1, 3_600_000_000, 13 * 3_600_000_000])
        return datetime.combine(day, time(), timezone.utc) + timedelta(
            microseconds=offset_micros
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def dimensions(self, account: str | None) -> dict:
        member_account = ACCOUNTS[int(account or 0) // 3 + 6]
        return {
            "service": self.choice(SERVICES),
            "region": self.choice(["north"] * 5 + [None]),
            "usage_type": self.choice(["box"] * 4 + ["", None]),
            "linked_account": self.choice([account, account, member_account, None]),
        }

    def record(self) -> dict:
        account = self.choice([ACCOUNTS[0]] * 6 + ACCOUNTS[1:4] + [None])
        return {
            "ou": self.choice([OUS[0], OUS[0], OUS[int(account or 0) % len(OUS)]]),
            "account_id": account,
            "time_period_start": self.day_text(),
            "time_period_end": self.day_text(),
            **self.dimensions(account),
            "amount": self.choice(AMOUNTS),
            "unit": self.choice(UNITS),
            "estimated": self.choice(["True", "True", "False", "False", "true", None]),
            "ingested_at": self.instant(
                self.choice([*HIGH_VOLUME_FETCH_DAYS, self.day()])
            ),
        }

    def pages(self) -> list[dict]:
        return [
            {
                "account_id": account,
                "page_no": page_no,
                "fetched_at": datetime(2024, 4, day, tzinfo=timezone.utc),
                "body": self.body(account, last=page_no >= 3),
                "error": self.choice([None] * 20 + ["", "Throttled"]),
            }
            for account in ACCOUNTS[:7]
            for day in (13, 14, 15)
            for page_no in (0, 1, 2, 3, 2**31 - 1)
            if self.random() < (0.9 if 1 <= page_no <= 3 else 0.2)
        ]

    def body(self, account: str, last: bool) -> str | None:
        if self.random() < 0.15:
            return self.choice(BAD_BODIES)
        response = {
            "ResultsByTime": [self.period(account) for _ in range(self.randrange(8))],
            "NextPageToken": (
                self.choice([None, ""]) if last else f"token {self.random()}"
            ),
        }
        return json.dumps(self.thinned(response), indent=self.choice([None, 1]))

    def period(self, account: str) -> dict:
        period = {
            "TimePeriod": self.thinned(
                {"Start": self.day_text(), "End": self.day_text()}
            ),
            "Estimated": self.random() < 0.5,
            "Groups": [self.group(account) for _ in range(self.randrange(8))],
        }
        return self.thinned(period)

    def group(self, account: str) -> dict:
        keys = [*self.dimensions(account).values(), "extra"][
            : self.choice([4, 4, 4, 5, 2, 0])
        ]
        metric = self.thinned(
            {"Amount": self.choice(AMOUNT_TEXTS), "Unit": self.choice(UNITS)}
        )
        return self.thinned(
            {"Keys": keys, "Metrics": self.thinned({"UnblendedCost": metric})}
        )

    def thinned(self, fields: dict) -> dict:
        """Simulate schema drift by randomly dropping or nulling fields and adding an unknown one."""
        retained_fields = {
            key: value for key, value in fields.items() if self.random() > 0.03
        }
        null_fields = {key: None for key in retained_fields if self.random() < 0.03}
        return retained_fields | null_fields | {"Unknown": [1, {"Amount": 2}]}

    def versions(self) -> list[dict]:
        versions = [
            {
                "deployment_id": self.randrange(4),
                "applied_at": self.instant(self.day()),
                "role_map": (
                    self.choice(BAD_DOCUMENTS)
                    if self.random() < 0.25
                    else self.document()
                ),
            }
            for _ in range(60)
        ]
        duplicate_keys_json = (
            '{"labs": {"000000000007": "gone"}, "labs": {"000000000001": "b", "000000000001": "c",'
            ' "000000000002": "r", "000000000005": "r", "000000000009": "r"}}'
        )
        applied_at = self.instant(self.day())
        versions.append(
            {
                "deployment_id": 9,
                "applied_at": applied_at,
                "role_map": duplicate_keys_json,
            }
        )
        return [
            version | {"version_id": version_id}
            for version_id, version in enumerate(versions)
        ]

    def document(self) -> str:
        role_map = {
            ou: {
                account: self.choice("abc")
                for account in ACCOUNTS[:6]
                if self.random() < 0.25
            }
            for ou in OUS
            if self.random() < 0.6
        }
        return json.dumps(role_map, indent=self.choice([None, 2]))

    def line(self, line_id: int) -> dict:
        account = self.choice([ACCOUNTS[0]] * 30 + ACCOUNTS[1:5])
        usage_ts = self.instant(self.day())
        tags = [
            {
                "key": self.choice(
                    ["CostCenter", "CostCenter", "costcenter", "Team", "", None]
                ),
                "value": self.choice(["a", "b", "B", "", None]),
            }
            for _ in range(self.randrange(4))
        ]
        return {
            "line_id": line_id,
            "ou": self.choice([OUS[0], OUS[int(account) % len(OUS)]]),
            "account_id": account,
            "usage_ts": self.choice([usage_ts] * 20 + [None]),
            **self.dimensions(account),
            "amount": self.choice(AMOUNTS),
            "unit": self.choice(UNITS),
            "quantity": self.choice([1.0, 2.5, 40.0, 0.0, -1.0, None]),
            "resource_id": self.choice([f"vm-{self.randrange(40)}"] * 8 + ["", None]),
            "commitment_id": self.choice([None] * 4 + [self.randrange(10)]),
            "tags": self.choice([tags] * 8 + [[None, *tags], None]),
            "delivered_at": self.instant(
                usage_ts.date() + timedelta(self.choice([1, 2, 2, 30]))
            ),
        }

    def commitment(self, commitment_id: int) -> dict:
        start = self.day()
        return {
            "commitment_id": commitment_id,
            "account_id": self.choice(ACCOUNTS),
            "kind": self.choice(["reservation", "savings_plan"] * 2 + ["voucher"]),
            "service": self.choice(SERVICES),
            "start_date": start,
            "end_date": start + timedelta(self.choice([-3, 0, 20, 60, 365, 365])),
            "daily_amount": self.choice([0.0, 0.3, 5.0, 5.0, -1.0]),
        }

    def org_account(self, account: str) -> dict:
        return {
            "account_id": account,
            "account_name": self.choice(["shop", None]),
            "ou": self.choice([*OUS, OUS[0], None]),
            "status": self.choice(["ACTIVE", "SUSPENDED"]),
            "joined_at": self.instant(self.day()),
        }

    def budget(self, budget_id: int) -> dict:
        return {
            "budget_id": budget_id,
            "ou": self.choice([*OUS, "unused"]),
            "year": 2024,
            "month": self.randint(1, 5),
            "amount": self.choice([None, 0.0, -5.0, 0.1, 40.0, 900.0]),
        }

    def rate(self) -> dict:
        day = self.day() + timedelta(self.randrange(2))
        return {
            "unit": self.choice(["EUR", "EUR", "eur", "usd", "USD"]),
            "day": day,
            "usd_per_unit": self.choice([None, 0.0, -1.0, 0.9, 1.1, 1.25]),
            "published_at": self.instant(day),
        }

    def windows(self) -> list[dict]:
        return [
            {
                "account_id": account,
                "fetched_at": datetime(2024, 4, day, tzinfo=timezone.utc),
                "window_start": self.day(),
                "window_end": self.day(),
            }
            for account in ACCOUNTS[1:]
            for day in (13, 14, 15)
        ]
