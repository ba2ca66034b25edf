"""Bronze-to-silver transformations: cast types, deduplicate, then apply the quality rules.

The order matters. Only the latest record per cost key is validated, so an invalid correction
removes the cost instead of falling back to an older valid record.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloudspend.functions.dates import parse_day, year_and_month
from cloudspend.operators.gates import QUALITY_RULES, QualityRules, accepted
from cloudspend.periods import DateWindow
from cloudspend.schemas import COST_KEY, SILVER

# Deduplication keeps the record that sorts highest on these columns per cost key. Nulls sort lowest.
DEDUP_ORDER = ("ingested_at", "amount", "time_period_end", "unit", "estimated")
# This prefix is enough to determine the deduplicated amount.
AMOUNT_DEDUP_ORDER = DEDUP_ORDER[:2]
# The remaining columns only break ties between records with the same amount.
TIE_BREAKERS = DEDUP_ORDER[2:]


def filter_by_period_start(bronze_df: DataFrame, window: DateWindow) -> DataFrame:
    """Filter bronze records to those that can produce a silver row dated within the window.

    Valid ISO dates sort lexicographically, so the bounds are compared as strings to allow
    predicate pushdown.
    """
    start = F.col("time_period_start")
    return bronze_df.filter(
        (start >= window.start.isoformat()) & (start < window.end.isoformat())
    )


def with_typed_periods(bronze_df: DataFrame) -> DataFrame:
    """Parse the period start and end as dates. Invalid dates become null."""
    return bronze_df.withColumns(
        {
            column: parse_day(column)
            for column in ("time_period_start", "time_period_end")
        }
    )


def with_year_and_month(typed_df: DataFrame) -> DataFrame:
    """Add ``year`` and ``month`` columns derived from the period start."""
    return typed_df.select("*", *year_and_month("time_period_start"))


def filter_valid_keys(bronze_df: DataFrame) -> DataFrame:
    """Return typed records with an account and a start date. Other keys can never pass validation."""
    return with_typed_periods(bronze_df).filter(
        F.col("account_id").isNotNull() & F.col("time_period_start").isNotNull()
    )


def get_max_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    cutoffs: Sequence[Column] = (),
) -> DataFrame:
    """Return the ``keys`` and ``order_by`` columns of the highest-sorting row per key.

    Uses an aggregate instead of a window, so each task shuffles at most one row per key regardless
    of the number of duplicates.

    ``cutoffs`` are ascending values of the first ``order_by`` column. If given, the highest row
    before each cutoff is kept, and ``superseded_at`` holds that column's value in the next kept row.
    """
    grouped = df.groupBy(*keys)
    sort_key = F.struct(*order_by)
    if not cutoffs:
        return grouped.agg(F.max(sort_key).alias("_greatest")).select(
            *keys, "_greatest.*"
        )
    before_cutoff = [F.lit(False), *(F.col(order_by[0]) < cutoff for cutoff in cutoffs)]
    period_maxima = [
        F.max(F.when(curr & ~prev, sort_key)) for prev, curr in pairwise(before_cutoff)
    ]
    next_row = F.get("_kept", F.col("_place") + 1)
    return (
        grouped.agg(F.array_compact(F.array(*period_maxima)).alias("_kept"))
        .select("*", F.posexplode("_kept").alias("_place", "_greatest"))
        .select(*keys, "_greatest.*", next_row[order_by[0]].alias("superseded_at"))
    )


def survivors(
    bronze_df: DataFrame, cutoffs: Sequence[Column] = (), without: Sequence[str] = ()
) -> DataFrame:
    """Return the latest record per cost key in the silver schema, before validation."""
    order_by = [column for column in DEDUP_ORDER if column not in without]
    latest_df = get_max_per_key(
        with_typed_periods(bronze_df), COST_KEY, order_by, cutoffs
    )
    columns = [*SILVER, "superseded_at"] if cutoffs else SILVER
    return with_year_and_month(latest_df).select(
        *(column for column in columns if column not in without)
    )


def build_clean_records(
    bronze_df: DataFrame,
    gates: QualityRules = QUALITY_RULES,
    cutoffs: Sequence[Column] = (),
    without: Sequence[str] = (),
) -> DataFrame:
    """Build the silver table from the deduplicated records that pass the quality rules.

    With ``cutoffs`` (ascending timestamps), return every row that was current at any cutoff. A row
    is current at cutoffs after its ``ingested_at``, up to and including its ``superseded_at``, if set.
    ``without`` lists ``TIE_BREAKERS`` to prune because neither the rules nor the caller need them.
    """
    return accepted(survivors(bronze_df, cutoffs, without), gates)


def deduplicate_amounts(bronze_df: DataFrame) -> DataFrame:
    """Deduplicate like ``survivors``, without reading the period end, unit or estimated flag."""
    return with_year_and_month(
        get_max_per_key(with_typed_periods(bronze_df), COST_KEY, AMOUNT_DEDUP_ORDER)
    )


def build_clean_amounts(bronze_df: DataFrame) -> DataFrame:
    """Build only the silver columns that reports need from bronze records."""
    return accepted(deduplicate_amounts(bronze_df))
