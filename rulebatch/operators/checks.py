"""Checks for not-null, maximum length and unique key constraints, which Parquet doesn't enforce."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulebatch.functions.money import sum_or_zero

# Maps each rule name to a predicate that is true for rows that violate the rule.
Rules = Mapping[str, Column]


def not_null(columns: Iterable[str]) -> dict[str, Column]:
    """Build a ``<column>_missing`` rule for each column."""
    return {f"{name}_missing": F.isnull(name) for name in columns}


def max_widths(widths: Mapping[str, int]) -> dict[str, Column]:
    """Build a ``<column>_too_long`` rule for each column, with widths measured in characters."""
    return {
        f"{name}_too_long": F.length(name) > width for name, width in widths.items()
    }


def violates_any(rules: Rules) -> Column:
    """Return a predicate that is true for rows that violate at least one rule."""
    return reduce(or_, rules.values(), F.lit(False))


def check_constraints(rows: DataFrame, rules: Rules, keys: Sequence[str]) -> DataFrame:
    """Return ``rule``, ``checked_rows`` and ``violations`` for each rule, in a single pass.

    An additional ``key_repeated`` rule counts duplicate rows beyond the first for each key,
    ignoring keys that contain nulls.
    """
    counts_by_key = rows.groupBy(*keys).agg(
        F.count("*").alias("copies"),
        *(F.count_if(is_violated).alias(name) for name, is_violated in rules.items()),
    )
    key_not_null = reduce(and_, map(F.isnotnull, keys))
    rule_names = [*rules, "key_repeated"]
    totals = counts_by_key.withColumn(
        "key_repeated", F.when(key_not_null, F.col("copies") - 1)
    ).agg(
        sum_or_zero("copies", "bigint").alias("checked_rows"),
        *(sum_or_zero(name, "bigint").alias(name) for name in rule_names),
    )
    report = totals.unpivot("checked_rows", rule_names, "rule", "violations")
    return report.select("rule", "checked_rows", "violations")


def lookup_error(match_count: Column) -> Column:
    """Return the error code for a lookup that requires exactly one match, or null on success."""
    return F.when(match_count == 0, "no_match").when(match_count > 1, "several_matches")
