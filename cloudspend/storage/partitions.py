"""Helpers for limiting reads and writes to the affected partitions of a catalog table.

A partition set is a DataFrame containing only the partition columns. It may contain duplicates.
"""

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudspend.functions.columns import null_safe_join
from cloudspend.schemas import MONTH_KEY

# The catalog's placeholder for a null partition value.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
PARTITIONS_PER_STATEMENT = 200
# Maximum number of partitions to list in an IN filter. Larger sets use a range filter.
PARTITIONS_PER_FILTER = 10_000


def list_catalog_partitions(
    spark: SparkSession, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Return a table's current partition values as strings, without listing or reading files."""
    # Partition paths such as ou=a%2Fb/account_id=1 are URL-encoded, except that + is literal.
    partition_spec = F.expr("str_to_map(replace(partition, '+', '%2B'), '/', '=')")

    def decode_value(column: str) -> Column:
        return F.nullif(
            F.url_decode(partition_spec[column]), F.lit(NULL_PARTITION_VALUE)
        ).alias(column)

    return spark.sql(f"SHOW PARTITIONS {table_name}").select(
        *map(decode_value, columns)
    )


def find_empty_partitions(partitions_df: DataFrame, df: DataFrame) -> DataFrame:
    """Return the partitions that have no rows in ``df``. Empty strings are treated as null."""
    columns = partitions_df.columns
    flagged_df = partitions_df.withColumn("filled", F.lit(False))
    flagged_df = flagged_df.union(df.select(*columns).withColumn("filled", F.lit(True)))
    status_df = (
        flagged_df.replace("", None)
        .groupBy(*columns)
        .agg(F.bool_or("filled").alias("filled"))
    )
    return status_df.filter("NOT filled").drop("filled")


def build_range_filter(partitions_df: DataFrame) -> Column:
    """Build a literal min/max predicate covering all given partitions, for partition pruning.

    Bounds each column, plus year and month combined, since the set may cross a year boundary.
    """
    range_exprs = [F.expr(expr) for expr in _get_range_expressions(partitions_df)]
    bounds = partitions_df.agg(
        *(
            F.struct(F.min(expr), F.max(expr), F.bool_or(expr.isNull()))
            for expr in range_exprs
        )
    ).first()
    predicates = (
        expr.between(min_value, max_value) | (expr.isNull() & F.lit(bool(has_null)))
        for expr, (min_value, max_value, has_null) in zip(range_exprs, bounds)
    )
    return reduce(and_, predicates)


def build_pruning_filter(partitions_df: DataFrame) -> Column:
    """Like ``build_range_filter``, but use IN lists for small sets to also prune the gaps."""
    range_exprs = _get_range_expressions(partitions_df)
    distinct_df = partitions_df.selectExpr(*range_exprs).distinct()
    partition_rows = _cast_to_strings(distinct_df).take(PARTITIONS_PER_FILTER + 1)
    if len(partition_rows) > PARTITIONS_PER_FILTER:
        return build_range_filter(partitions_df)

    def build_in_predicate(
        expr: str, dtype: str, values: Sequence[str | None]
    ) -> Column:
        literals = (
            f"CAST({sql_text(value)} AS {dtype})" for value in dict.fromkeys(values)
        )
        in_predicate = F.expr(f"{expr} IN ({', '.join(literals)})")
        return in_predicate | (F.expr(expr).isNull() & F.lit(None in values))

    dtypes = [dtype for _, dtype in distinct_df.dtypes]
    return reduce(
        and_,
        map(build_in_predicate, range_exprs, dtypes, zip(*partition_rows)),
        F.lit(bool(partition_rows)),
    )


def filter_to_partitions(table_df: DataFrame, partitions_df: DataFrame) -> DataFrame:
    """Return the rows of ``table_df`` that belong to the given partitions."""
    pruned_df = table_df.filter(build_pruning_filter(partitions_df))
    return null_safe_join(
        pruned_df, partitions_df.distinct(), partitions_df.columns, "left_semi"
    )


def generate_drop_statements(
    table_name: str, partitions_df: DataFrame
) -> Iterator[str]:
    """Yield SQL statements that drop the partitions, in batches sized for the metastore."""

    def format_partition_clause(values: Sequence[str | None]) -> str:
        pairs = zip(partitions_df.columns, map(sql_text, values))
        return f"PARTITION ({', '.join(map(' = '.join, pairs))})"

    clauses = map(
        format_partition_clause, _cast_to_strings(partitions_df).toLocalIterator()
    )
    while batch := list(islice(clauses, PARTITIONS_PER_STATEMENT)):
        yield f"ALTER TABLE {table_name} DROP IF EXISTS {', '.join(batch)}"


def sql_text(text: str | None) -> str:
    """Quote text as a SQL literal. Braces are escaped to prevent ``${...}`` substitution."""
    return "NULL" if text is None else "'" + re.sub(r"(['\\{])", r"\\\1", text) + "'"


def _get_range_expressions(partitions_df: DataFrame) -> list[str]:
    has_month_key = set(MONTH_KEY) <= set(partitions_df.columns)
    return (
        [*partitions_df.columns, "12 * year + month"]
        if has_month_key
        else partitions_df.columns
    )


def _cast_to_strings(df: DataFrame) -> DataFrame:
    return df.select(*(F.col(column).cast("string") for column in df.columns))
