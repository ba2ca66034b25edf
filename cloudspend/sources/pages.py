"""Parse saved response pages into raw cost records.

A page is valid if its request succeeded and its body is a single complete JSON object. An invalid
page or amount never causes other records to be dropped.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloudspend.functions.dates import parse_day
from cloudspend.functions.documents import with_document
from cloudspend.functions.money import parse_amount
from cloudspend.periods import DateWindow
from cloudspend.schemas import BRONZE, DIMENSIONS, FETCH_KEY

# The requested cost metric and the response fields to parse.
METRIC = "UnblendedCost"
RESPONSE_SCHEMA = f"""struct<
    ResultsByTime: array<struct<
        TimePeriod: struct<Start: string, End: string>,
        Estimated: boolean,
        Groups: array<struct<
            Keys: array<string>,
            Metrics: struct<{METRIC}: struct<Amount: string, Unit: string>>>>>>,
    NextPageToken: string>"""


def with_response(pages_df: DataFrame) -> DataFrame:
    """Add the parsed body as ``response`` if absent. It is null exactly when a page is invalid."""
    if "response" in pages_df.columns:
        return pages_df
    body = F.when(F.col("error").isNull(), F.col("body"))
    return with_document(pages_df, "response", body, RESPONSE_SCHEMA)


def decode_pages(pages_df: DataFrame) -> DataFrame:
    """Replace ``body`` with the parsed ``response``. Storing the result avoids reparsing."""
    return with_response(pages_df).drop("body")


def parse_group_amount(group: Column) -> Column:
    """Parse a response group's amount, returning null if it is missing or not a finite number."""
    return parse_amount(group["Metrics"][METRIC]["Amount"])


def explode_response_groups(pages_df: DataFrame) -> DataFrame:
    """Explode valid pages into one row per period and ``group``, including the period's fields."""
    page_key = [*FETCH_KEY, "page_no"]
    periods_df = with_response(pages_df).select(
        *page_key, F.explode("response.ResultsByTime").alias("period")
    )
    return periods_df.select(
        *page_key,
        F.col("period.TimePeriod.Start").alias("time_period_start"),
        F.col("period.TimePeriod.End").alias("time_period_end"),
        F.col("period.Estimated").alias("period_estimated"),
        F.col("period.Groups").alias("group"),
    ).withColumn("group", F.explode("group"))


def with_dimensions(groups_df: DataFrame) -> DataFrame:
    """Map group keys to dimension columns by position. Missing keys are null; extras are ignored."""
    return groups_df.withColumns(
        {
            dimension: F.get("group.Keys", index)
            for index, dimension in enumerate(DIMENSIONS)
        }
    )


def with_metric(groups_df: DataFrame) -> DataFrame:
    """Add each group's ``amount`` and ``unit``."""
    group = F.col("group")
    return groups_df.withColumns(
        {"amount": parse_group_amount(group), "unit": group["Metrics"][METRIC]["Unit"]}
    )


def with_provenance(groups_df: DataFrame) -> DataFrame:
    """Add ``estimated`` and ``ingested_at``, using the fetch time to keep replays deterministic."""
    estimated = F.when(F.col("period_estimated"), "True").otherwise("False")
    return groups_df.withColumns(
        {"estimated": estimated, "ingested_at": F.col("fetched_at")}
    )


def with_registered_ou(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Join each row to every OU that lists its account, dropping unregistered accounts."""
    return df.join(registry.select("account_id", "ou"), "account_id")


def pages_to_cost_records(pages_df: DataFrame, registry: DataFrame) -> DataFrame:
    """Convert pages to raw cost records for registered accounts. ``pages_df`` may be streaming."""
    records_df = with_provenance(
        with_metric(with_dimensions(explode_response_groups(pages_df)))
    )
    return with_registered_ou(records_df, registry).select(*BRONZE)


def filter_to_window(records_df: DataFrame, window: DateWindow) -> DataFrame:
    """Filter raw records to ``window``, keeping unparseable dates for quality checks to report."""
    in_window = window.holds_day(parse_day("time_period_start"))
    return records_df.filter(F.coalesce(in_window, F.lit(True)))


def union_feeds(*feed_dfs: DataFrame) -> DataFrame:
    """Union the raw records of multiple feeds without deduplicating."""
    return reduce(
        DataFrame.unionByName, (feed_df.select(*BRONZE) for feed_df in feed_dfs)
    )
