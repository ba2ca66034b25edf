"""Profile the fields present in responses, including those missing from the response schema.

Spark's JSON functions require a schema or parse one level at a time, but here both the fields and
their depth are unknown. Each body is therefore traversed map-side in Python, and only the counts
are shuffled.
"""

import json
import sys
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cloudspend.functions.dates import utc_day
from cloudspend.sources.fetches import PAGE

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
}

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def profile_json_fields(pages_df: DataFrame) -> DataFrame:
    """Count occurrences and pages per UTC fetch date, field path and JSON type.

    Paths use dot notation, with ``[]`` for array elements. Only valid pages are counted, duplicates
    count once, and ``page_share`` is the fraction of that day's valid pages.
    """
    schema = (
        "account_id string, fetched_at timestamp, page_no int, "
        "path string, json_type string, occurrences bigint"
    )
    successful_df = pages_df.filter(F.col("error").isNull()).select(*PAGE, "body")
    field_counts_df = (
        successful_df.mapInArrow(_count_fields, schema)
        .distinct()
        .groupBy(utc_day("fetched_at").alias("pull_date"), "path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"), F.count("*").alias("page_count")
        )
    )
    # The null path is the document root, which appears in every valid page.
    valid_page_count = F.max("page_count").over(Window.partitionBy("pull_date"))
    return field_counts_df.withColumn(
        "page_share", F.col("page_count") / valid_page_count
    ).dropna(subset="path")


def _count_fields(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [
            (row_index, path, json_type, occurrences)
            for row_index, body in enumerate(batch["body"])
            for (path, json_type), occurrences in Counter(
                _iter_json_fields(body.as_py())
            ).items()
        ]
        if counts:
            row_indices, *columns = map(pa.array, zip(*counts))
            key_columns = batch.select(PAGE).take(row_indices).columns
            yield pa.record_batch(
                [*key_columns, *columns], [*PAGE, "path", "json_type", "occurrences"]
            )


def _iter_json_fields(body: str | None) -> Iterator[tuple[str | None, str]]:
    """Yield each value's path and type, or nothing if the body is not one complete JSON object."""
    try:
        # NaN and Infinity are not valid JSON; parse_constant=int rejects them.
        document = json.loads(body or "", parse_int=float, parse_constant=int)
    except (ValueError, RecursionError):
        return
    stack = [(None, document)] if isinstance(document, dict) else []
    while stack:
        path, value = stack.pop()
        yield path, JSON_TYPES.get(type(value), "null")
        if isinstance(value, list):
            stack += [(f"{path}[]", element) for element in value]
        elif isinstance(value, dict):
            prefix = "" if path is None else f"{path}."
            stack += [
                (prefix + _sanitize_surrogates(name), child)
                for name, child in value.items()
            ]


def _sanitize_surrogates(name: str) -> str:
    """Replace unpaired surrogates, which JSON allows but UTF-8 cannot encode."""
    return name if name.isascii() else name.encode(errors="replace").decode()
