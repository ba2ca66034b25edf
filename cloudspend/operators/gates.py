"""Named data quality rules (gates). A row passes only if the predicate is true, so null fails."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QualityRules = Mapping[str, str]

# Silver table rules, mapping each rule name to the SQL predicate that a row must satisfy.
QUALITY_RULES: QualityRules = {
    "valid_amount": "amount IS NOT NULL AND amount >= 0",
    "valid_account": "account_id IS NOT NULL",
    "valid_period": "time_period_start IS NOT NULL",
}
# Variant for net costs that also allows negative amounts (credits and refunds).
QUALITY_RULES_WITH_CREDITS: QualityRules = {
    **QUALITY_RULES,
    "valid_amount": "amount IS NOT NULL",
}


def passes_rules(gates: QualityRules = QUALITY_RULES) -> Column:
    """Return a predicate that is true if a row passes every rule, and false or null otherwise."""
    return reduce(and_, map(F.expr, gates.values()), F.lit(True))


def failed_rules(gates: QualityRules = QUALITY_RULES) -> Column:
    """Return the comma-separated names of the rules that a row fails, in definition order."""
    failed_names = [
        F.when(_fails_rule(F.expr(predicate)), name)
        for name, predicate in gates.items()
    ]
    return F.concat_ws(",", *failed_names)


def accepted(df: DataFrame, gates: QualityRules = QUALITY_RULES) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.filter(passes_rules(gates))


def get_rejected_rows(df: DataFrame, gates: QualityRules = QUALITY_RULES) -> DataFrame:
    """Return the rows that ``accepted`` drops, with a ``failed_rules`` column."""
    return df.filter(_fails_rule(passes_rules(gates))).withColumn(
        "failed_rules", failed_rules(gates)
    )


def count_rule_results(
    df: DataFrame, *by: str, gates: QualityRules = QUALITY_RULES
) -> DataFrame:
    """Count passing and failing rows per group and rule, evaluating all rules in a single pass."""
    failure_counts = [
        F.count_if(_fails_rule(F.expr(rule))).alias(name)
        for name, rule in gates.items()
    ]
    total_rows = F.col("judged_rows")
    failed_rows = F.col("failed_rows")
    return (
        df.groupBy(*by)
        .agg(F.count("*").alias("judged_rows"), *failure_counts)
        .unpivot([*by, "judged_rows"], None, "rule_name", "failed_rows")
        .select(
            *by,
            "rule_name",
            (total_rows - failed_rows).alias("passed_rows"),
            failed_rows,
            (failed_rows / total_rows).alias("failed_share"),
        )
    )


def _fails_rule(condition: Column) -> Column:
    return ~F.coalesce(condition, F.lit(False))
