"""Cube-style helpers: hierarchy levels, top-N per group and shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rollup_levels(
    df: DataFrame,
    levels: list[tuple[str, str]],
    measures: list[Column],
    top_level: str = "all",
) -> DataFrame:
    """``rollup`` over a hierarchy, labelled with the level of each row.

    ``levels`` lists (column, level name) from the top of the hierarchy down.
    A row at a level has the columns down to it filled and NULL below, and a
    real NULL member is told apart from a subtotal by ``grouping_id``.
    """
    cols = [c for c, _ in levels]
    grouped = df.rollup(*cols).agg(*measures, F.grouping_id(*cols).alias("_gid"))
    n = len(cols)
    label = F.when(F.col("_gid") == (1 << n) - 1, F.lit(top_level))
    for depth, (_, name) in enumerate(levels, start=1):
        gid = (1 << (n - depth)) - 1
        label = label.when(F.col("_gid") == gid, F.lit(name))
    return grouped.withColumn("level", label).drop("_gid")


def top_n_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered from 1.

    ``row_number`` filtered to ``n`` lets Spark keep only ``n`` rows per group
    in each task before the shuffle, so a group's size never reaches one task.
    """
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)


def share_percent(count: Column, total: Column) -> Column:
    """100 * count / total as decimal(5,2), rounded half away from zero."""
    exact = F.try_divide(count.cast("decimal(20,0)") * F.lit(100), total.cast("decimal(20,0)"))
    return F.round(exact, 2).cast("decimal(5,2)")


def money_sum(col: str, alias: str | None = None) -> Column:
    """Sum of a decimal money column as decimal(38,2)."""
    return F.sum(col).cast("decimal(38,2)").alias(alias or col)
