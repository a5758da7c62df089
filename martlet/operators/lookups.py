"""Business-key to surrogate-key lookups.

A lookup is a left join that carries a match marker, so one pass gives both the
resolved rows and the misses. Strict lookups fail the load on any miss; the
check runs on the materialised result before anything is published (a lazily
raised error could be pruned away by the optimizer when nobody reads the key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class UnresolvedKeyError(RuntimeError):
    """A strict lookup found rows whose business key is not in the dimension."""


def lookup(
    df: DataFrame,
    dim: DataFrame,
    on: dict[str, str],
    take: dict[str, str],
    marker: str,
) -> DataFrame:
    """Left-join ``dim`` on ``on`` (left column -> dim column).

    ``take`` maps dimension columns to output names. ``marker`` is true where
    the row found a dimension member. The dimension must be unique on its key.
    """
    right = dim.select(
        *[F.col(d).alias(f"_lk_{i}") for i, d in enumerate(on.values())],
        *[F.col(d).alias(out) for d, out in take.items()],
        F.lit(True).alias(marker),
    )
    cond = None
    for i, left_col in enumerate(on):
        term = df[left_col] == right[f"_lk_{i}"]
        cond = term if cond is None else cond & term
    joined = df.join(right, cond, "left")
    return joined.drop(*[f"_lk_{i}" for i in range(len(on))]).withColumn(
        marker, F.coalesce(F.col(marker), F.lit(False))
    )


def all_resolved(markers: list[str]) -> Column:
    cond = F.lit(True)
    for m in markers:
        cond = cond & F.col(m)
    return cond


def count_unresolved(df: DataFrame, markers: list[str]) -> dict[str, int]:
    """Number of rows missing each marker, in one pass."""
    row = df.agg(*[F.count_if(~F.col(m)).alias(m) for m in markers]).first()
    return {m: int(row[m]) for m in markers}


def require_resolved(df: DataFrame, markers: list[str], what: str) -> None:
    """Raise :class:`UnresolvedKeyError` if any row misses a strict lookup."""
    misses = {m: n for m, n in count_unresolved(df, markers).items() if n}
    if misses:
        raise UnresolvedKeyError(f"{what}: unresolved keys {misses}")


def split_matched(df: DataFrame, markers: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows that resolved every lookup, and the rest."""
    ok = all_resolved(markers)
    return df.where(ok), df.where(~ok)


def current_members(
    dim: DataFrame,
    key: str,
    sk: str,
    end_col: str = "end_date",
    open_only: bool = True,
) -> DataFrame:
    """One surrogate key per business key of a versioned dimension.

    The lowest key among open versions (``end_col`` NULL) wins. With
    ``open_only=False`` a key with no open version falls back to its lowest
    closed version. The result is one row per business key, so facts that look
    it up never fan out.
    """
    open_sk = F.min(F.when(F.col(end_col).isNull(), F.col(sk)))
    picked = open_sk if open_only else F.coalesce(open_sk, F.min(sk))
    out = dim.groupBy(key).agg(picked.alias(sk))
    return out.where(F.col(sk).isNotNull()) if open_only else out


def new_rows_only(df: DataFrame, target: DataFrame | None, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose key is not yet in ``target``."""
    if target is None:
        return df
    return df.join(target.select(*keys), keys, "left_anti")
