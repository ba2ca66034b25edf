"""Detect likely spelling variants of dimension values, which the reports group separately."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudspend.functions.money import exact_sum
from cloudspend.operators.ranking import with_group_aggregates

NAMED_DIMENSIONS = ["service", "region", "usage_type"]
WHITESPACE_PATTERN = r"[\s\p{Z}]+"


def find_spelling_variants(silver: DataFrame) -> DataFrame:
    """Return dimension values that differ only in case or whitespace, with their total costs.

    ``usual_spelling`` is the variant with the highest cost, and the canonical value to map the
    others to.
    """
    normalized = F.lower(F.trim(F.regexp_replace("spelling", WHITESPACE_PATTERN, " ")))
    spelling_costs = (
        silver.groupBy(*NAMED_DIMENSIONS)
        .agg(exact_sum("amount").alias("cost"))
        .unpivot("cost", NAMED_DIMENSIONS, "dimension", "spelling")
        .dropna(subset="spelling")
        .groupBy("dimension", "spelling")
        .agg(F.sum("cost").alias("cost"))
        .withColumn("folded", normalized)
    )
    canonical_spelling = F.min_by(
        "spelling", F.struct(-F.col("cost"), "spelling")
    ).alias("usual_spelling")
    spelling_count = F.count("*").alias("spelling_count")
    total_cost = F.col("cost").cast("double").alias("total_cost_usd")
    return (
        with_group_aggregates(
            spelling_costs, ["dimension", "folded"], canonical_spelling, spelling_count
        )
        .filter(F.col("spelling_count") > 1)
        .select("dimension", "spelling", "usual_spelling", "spelling_count", total_cost)
    )
