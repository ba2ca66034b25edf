"""Fetch response pages from the cost service for many accounts in parallel.

Requests run on the executors. A retried task repeats its requests, so write the pages once, as
``plans.ingest.pull_to_folder`` does, and have all downstream steps read the saved copy.
"""

import json
import random
import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import count, islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cloudspend.periods import DateWindow
from cloudspend.schemas import COST_PAGES, to_ddl

# (start, end, continuation token or None) -> the JSON body of one page. Dates are yyyy-MM-dd.
Fetch = Callable[[str, str, str | None], str]
# (account_id, role_arn) -> a Fetch that is authorized for the account.
Connect = Callable[[str, str], Fetch]

PAGES_PER_BATCH = 64

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings for requests. ``PermissionError`` and ``ValueError`` are never retried.

    Uses exponential backoff: the delay doubles after each attempt, with +/-50% jitter so that tasks
    throttled together do not retry at the same time.
    """

    attempts: int = 3
    first_pause_seconds: float = 1.0


def build_window_requests(registry: DataFrame, window: DateWindow) -> DataFrame:
    """Build one request per registered account for the whole window, deduplicated across OUs."""
    accounts_df = registry.groupBy("account_id").agg(
        F.min("role_arn").alias("role_arn")
    )
    return accounts_df.withColumns(
        {"pull_start": F.lit(window.start), "pull_end": F.lit(window.end)}
    )


def fetch_pages(
    requests_df: DataFrame,
    connect: Connect,
    concurrency: int | None = None,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Call the cost service and return one row per response page or failed page request.

    Each (account_id, role_arn, pull_start, pull_end) in ``requests_df`` is one fetch. A failure
    stops only that fetch and keeps its earlier pages. At most ``concurrency`` calls are in flight,
    by default one per core. Token pagination is sequential, so a fetch streams through one task.
    """
    schema = StructType.fromDDL(to_ddl(COST_PAGES))
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (
            page
            for batch in batches
            for request in batch.to_pylist()
            for page in _paginate(
                request, _make_retrying_fetch(connect, request, retry)
            )
        )
        while chunk := list(islice(pages, PAGES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    num_partitions = (
        concurrency or requests_df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        requests_df.select("account_id", "role_arn", "pull_start", "pull_end")
        .where(F.col("pull_start") < F.col("pull_end"))
        # Hash account_id, or Spark would reuse an earlier shuffle and coalesce it to one task.
        .repartition(num_partitions, F.xxhash64("account_id"))
        .mapInArrow(fetch_partition, schema)
    )


def _paginate(request: dict, fetch: Fetch) -> Iterator[dict]:
    fetched_at = datetime.now(timezone.utc)
    start = request["pull_start"].isoformat()
    end = request["pull_end"].isoformat()
    token, seen_tokens = None, set()
    for page_no in count(1):
        page = {
            "account_id": request["account_id"],
            "page_no": page_no,
            "fetched_at": fetched_at,
        }
        try:
            if token in seen_tokens:
                raise RuntimeError("the service repeated a continuation token")
            body = fetch(start, end, token)
        except Exception as exc:
            yield page | {"error": f"{type(exc).__name__}: {exc}"}
            return
        yield page | {"body": body}
        seen_tokens.add(token)
        if not (token := _parse_next_token(body)):
            return


def _parse_next_token(body: str) -> str | None:
    """Return the continuation token, if any. Malformed bodies give None and are flagged on read."""
    try:
        token = json.loads(body)["NextPageToken"]
    except (ValueError, TypeError, KeyError):
        return None
    return token if isinstance(token, str) else None


def _make_retrying_fetch(connect: Connect, request: dict, retry: RetryPolicy) -> Fetch:
    """Return a Fetch that reconnects on each retry, which also refreshes expired credentials."""
    connection = None

    def fetch(start: str, end: str, token: str | None) -> str:
        nonlocal connection
        for attempt in count(1):
            try:
                connection = connection or connect(
                    request["account_id"], request["role_arn"]
                )
                return connection(start, end, token)
            except Exception as exc:
                connection = None
                if attempt >= retry.attempts or isinstance(
                    exc, (PermissionError, ValueError)
                ):
                    raise
                backoff_seconds = retry.first_pause_seconds * 2 ** (attempt - 1)
                time.sleep(backoff_seconds * random.SystemRandom().uniform(0.5, 1.5))

    return fetch
