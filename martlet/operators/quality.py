"""General data-quality operators: profiles, duplicate groups and ordered rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame, cols: list[str], prefix: str = "null_") -> DataFrame:
    """One row: the NULL count of each column and the total row count."""
    return df.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"{prefix}{c}") for c in cols],
        F.count(F.lit(1)).alias("total_rows"),
    )


def duplicate_groups(df: DataFrame, keys: list[str], count_col: str = "occurrences") -> DataFrame:
    """Key combinations that occur more than once; NULLs group together."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
    )


def first_matching_rule(rules: list[tuple[Column, Column]]) -> Column:
    """The reason of the first rule whose condition holds, else NULL.

    ``rules`` is an ordered list of (condition, reason) pairs; a row is
    rejected once, by the earliest rule it breaks.
    """
    expr = None
    for cond, reason in rules:
        expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)
    return expr
