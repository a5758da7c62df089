"""Stable surrogate keys.

A dimension or fact numbers its new rows after the highest key it already
holds, in ascending order of the business key, so the result equals
``max(sk) + row_number() over (order by business key)``.

A global ``row_number`` would pull every row into one task. Instead the key
range is cut at approximate quantiles of the first key column into ranges of
at most about ``RANGE_ROWS`` rows, so the rows that one task sorts do not grow
with the table. A row's range is a pure function of its key (a binary search
over the cut points, done by Spark ML's ``Bucketizer`` inside generated code),
so every read of the input agrees on it. Each range is one partition: there a
window numbers its rows, and the range's offset is the number of rows in the
ranges before it; only one row per range is brought together. Because ranges,
positions and offsets depend on the keys only, a recomputed task after an
executor loss produces the same numbers.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

MAX_RANGES = 8192
# Rows that one task sorts at most, and at least where there are enough tasks to share them.
RANGE_ROWS, LEAST_ROWS = 1_000_000, 50_000
_QUANTILE_ACCURACY = 10000


def _range_count(df: DataFrame, rows: int) -> int:
    """Ranges for ``rows`` rows: one for each core, fewer for small tables and more for large ones.

    A fact is written by range and month, so needless ranges would mean many small files.
    """
    wanted = df.sparkSession.sparkContext.defaultParallelism
    return max(1, min(MAX_RANGES, max(min(wanted, rows // LEAST_ROWS), -(-rows // RANGE_ROWS))))


def _boundaries(df: DataFrame, col: str) -> list[float]:
    """Distinct approximate quantiles cutting ``col`` into ranges of about equal size."""
    if not isinstance(df.schema[col].dataType, NumericType):
        return []
    ranges = _range_count(df, df.count())
    if ranges <= 1:
        return []
    probabilities = [i / ranges for i in range(1, ranges)]
    row = df.agg(F.percentile_approx(col, probabilities, _QUANTILE_ACCURACY).alias("q")).first()
    return sorted({float(v) for v in (row["q"] or []) if v is not None})


def _with_range(df: DataFrame, col: str, bounds: list[float]) -> DataFrame:
    """Add ``_range``: the range holding ``col``, from 1; NULL keys get 0 and sort first."""
    if not bounds:
        return df.withColumn("_range", F.when(F.col(col).isNull(), F.lit(0)).otherwise(F.lit(1)))
    bucketizer = Bucketizer(
        splits=[float("-inf"), *bounds, float("inf")], inputCol="_key", outputCol="_bucket",
        handleInvalid="keep",
    )
    keyed = bucketizer.transform(df.withColumn("_key", F.col(col).cast("double")))
    return keyed.withColumn("_range", F.coalesce(F.col("_bucket").cast("int") + 1, F.lit(0))).drop("_key", "_bucket")


def _by_range(with_range: DataFrame, bounds: list[float]) -> DataFrame:
    """The rows with each range in a partition of its own, NULL keys in the first."""
    return with_range.repartitionById(len(bounds) + 2, F.col("_range"))


def assign_surrogate_keys(
    df: DataFrame,
    order_by: list[str],
    sk_col: str,
    start_after: int = 0,
) -> DataFrame:
    """Add ``sk_col`` = ``start_after`` + rank of the row by ``order_by``, from 1.

    ``order_by`` columns sort ascending with NULLs first. Rows tied on all of
    them get distinct consecutive keys in an unspecified order.
    """
    bounds = _boundaries(df, order_by[0])
    with_range = _with_range(df, order_by[0], bounds)
    sizes = with_range.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    position = F.row_number().over(
        Window.partitionBy("_range").orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    )
    ranked = _by_range(with_range, bounds).withColumn("_pos", position)
    # One row per range: the broadcast is bounded by MAX_RANGES + 1 rows.
    keyed = ranked.join(F.broadcast(offsets), "_range")
    return keyed.select(
        (F.lit(start_after) + F.col("_offset") + F.col("_pos")).cast("long").alias(sk_col),
        *[F.col(c) for c in df.columns],
    )


def rank_with_total(df: DataFrame, order_by: list[str], value: str, rank_col: str, before_col: str) -> DataFrame:
    """Add the rank of each row by ``order_by``, from 1, and the sum of ``value`` over all better ranks.

    Like :func:`assign_surrogate_keys` it works range by range; only one row for each range is brought together.
    """
    bounds = _boundaries(df, order_by[0])
    with_range = _with_range(df, order_by[0], bounds)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = with_range.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_sum")).select(
        "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_ranks"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_total"))
    inside = Window.partitionBy("_range").orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    before = F.coalesce(F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = _by_range(with_range, bounds).withColumns({"_pos": F.row_number().over(inside), "_before": before})
    return ranked.join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_ranks") + F.col("_pos")).cast("long").alias(rank_col),
        (F.col("_total") + F.col("_before")).alias(before_col))


def max_key(df: DataFrame | None, sk_col: str) -> int:
    """Highest surrogate key held by a table (0 when empty or absent)."""
    if df is None:
        return 0
    value = df.agg(F.max(sk_col)).first()[0]
    return int(value) if value is not None else 0
