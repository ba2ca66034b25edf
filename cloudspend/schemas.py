"""Keys and schemas shared by the jobs. Schemas are always explicit, never inferred."""

# Ordered mapping of column names to SQL types.
Schema = dict[str, str]

# Identifies a registry entry: the queried account and the organizational unit (OU) it belongs to.
ACCOUNT_KEY = ("ou", "account_id")
# The cost service's group-by dimensions, in the order their values appear in a response.
DIMENSIONS = ("service", "region", "usage_type", "linked_account")
# Identifies one daily cost across all fetches that report it. Key comparison is null-safe.
COST_KEY = (*ACCOUNT_KEY, "time_period_start", *DIMENSIONS)
# Identifies one paginated fetch attempt for an account's costs.
FETCH_KEY = ("account_id", "fetched_at")
MONTH_KEY = ("year", "month")
# The grain at which stored costs are compared and overwritten.
ACCOUNT_MONTH_KEY = (*ACCOUNT_KEY, *MONTH_KEY)

BRONZE: Schema = {
    "ou": "string",
    "account_id": "string",
    "time_period_start": "string",
    "time_period_end": "string",
    "service": "string",
    "region": "string",
    "usage_type": "string",
    "linked_account": "string",
    "amount": "double",
    "unit": "string",
    "estimated": "string",
    "ingested_at": "timestamp",
}

SILVER: Schema = BRONZE | {
    "time_period_start": "date",
    "time_period_end": "date",
    "year": "int",
    "month": "int",
}

COST_PAGES: Schema = {
    "account_id": "string",
    "page_no": "int",
    "fetched_at": "timestamp",
    "body": "string",
    "error": "string",
}

FETCH_WINDOWS: Schema = {
    "account_id": "string",
    "fetched_at": "timestamp",
    "window_start": "date",
    "window_end": "date",
}

REGISTRY_VERSIONS: Schema = {
    "version_id": "bigint",
    "deployment_id": "bigint",
    "applied_at": "timestamp",
    "role_map": "string",
}

USAGE_LINES: Schema = {
    "line_id": "bigint",
    "ou": "string",
    "account_id": "string",
    "usage_ts": "timestamp",
    "service": "string",
    "region": "string",
    "usage_type": "string",
    "linked_account": "string",
    "amount": "double",
    "unit": "string",
    "quantity": "double",
    "resource_id": "string",
    "commitment_id": "bigint",
    "tags": "array<struct<key: string, value: string>>",
    "delivered_at": "timestamp",
}

COMMITMENTS: Schema = {
    "commitment_id": "bigint",
    "account_id": "string",
    "kind": "string",
    "service": "string",
    "start_date": "date",
    "end_date": "date",
    "daily_amount": "double",
}

ORG_ACCOUNTS: Schema = {
    "account_id": "string",
    "account_name": "string",
    "ou": "string",
    "status": "string",
    "joined_at": "timestamp",
}

ORG_UNITS: Schema = {"ou": "string", "parent_ou": "string"}

BUDGETS: Schema = {
    "budget_id": "bigint",
    "ou": "string",
    "year": "int",
    "month": "int",
    "amount": "double",
}

EXCHANGE_RATES: Schema = {
    "unit": "string",
    "day": "date",
    "usd_per_unit": "double",
    "published_at": "timestamp",
}


def select_fields(schema: Schema, *columns: str) -> Schema:
    """Return a schema with only the given columns, in the given order."""
    return {column: schema[column] for column in columns}


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for DataFrame readers and CREATE TABLE."""
    return ", ".join(f"`{column}` {sql_type}" for column, sql_type in schema.items())
