"""Dimension loads: insert-only, slowly changing type 1 and type 2.

Each load takes the current dimension (None before the first load) and the
incoming source rows and returns the next version of the dimension. No load
deletes a member, and existing surrogate keys never change: new members are
numbered after the highest key, in business-key order.

Comparisons are NULL-safe (NULL equals NULL and differs from any value) and
exact, so case and blanks count as changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions.dates import ts_literal
from martlet.operators.keys import assign_surrogate_keys, max_key
from martlet.operators.lookups import new_rows_only


def differs(left: Column, right: Column) -> Column:
    """NULL-safe inequality."""
    return ~left.eqNullSafe(right)


def any_differs(cols: list[str], old_prefix: str) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | differs(F.col(c), F.col(f"{old_prefix}{c}"))
    return cond


def load_insert_only(
    dim: DataFrame | None, source: DataFrame, keys: list[str], sk_col: str
) -> DataFrame:
    """Add members whose key is new; changes to loaded members are ignored."""
    start = max_key(dim, sk_col)
    added = assign_surrogate_keys(new_rows_only(source, dim, keys), keys, sk_col, start)
    if dim is None:
        return added
    return dim.unionByName(added.select(*dim.columns))


def load_scd1(
    dim: DataFrame | None,
    source: DataFrame,
    keys: list[str],
    tracked: list[str],
    sk_col: str,
) -> DataFrame:
    """Insert new keys and overwrite changed ``tracked`` columns in place.

    Columns that are neither keys nor tracked keep the value they were first
    loaded with (insert-only attributes).
    """
    if dim is None:
        return assign_surrogate_keys(source, keys, sk_col)
    incoming = source.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in tracked],
                             F.lit(True).alias("_seen"))
    joined = dim.join(incoming, keys, "left")
    updated = joined.select(*[
        F.when(F.col("_seen"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
        if c in tracked else F.col(c)
        for c in dim.columns
    ])
    added = assign_surrogate_keys(
        new_rows_only(source, dim, keys), keys, sk_col, max_key(dim, sk_col)
    )
    return updated.unionByName(added.select(*dim.columns))


def classify_versioned(
    dim: DataFrame,
    source: DataFrame,
    keys: list[str],
    type1: list[str],
    type2: list[str],
    sk_col: str,
    end_col: str,
    against_open: Column | None = None,
) -> DataFrame:
    """Source rows with ``_exists``, ``_has_open``, ``type1_changed`` and ``type2_changed``.

    Both kinds of change compare with the newest version of the key. Rows that
    meet ``against_open`` compare with its open version instead, if it has one.
    """
    values, is_open = F.struct(*type1, *type2), F.col(end_col).isNull()
    known = dim.groupBy(*keys).agg(
        F.max_by(values, sk_col).alias("_newest"),
        F.max_by(values, F.when(is_open, F.col(sk_col))).alias("_open"),
        F.max(is_open).alias("_has_open"),
        F.lit(True).alias("_exists"),
    )
    other = F.lit(None) if against_open is None else F.when(against_open, F.col("_open"))
    joined = source.join(known, keys, "left").withColumn("_compared", F.coalesce(other, F.col("_newest")))
    joined = joined.withColumns({f"_old_{c}": F.col("_compared")[c] for c in type1 + type2})
    exists = F.coalesce(F.col("_exists"), F.lit(False))
    return joined.select(
        *source.columns,
        exists.alias("_exists"),
        F.coalesce(F.col("_has_open"), F.lit(False)).alias("_has_open"),
        (exists & any_differs(type1, "_old_")).alias("type1_changed"),
        (exists & any_differs(type2, "_old_")).alias("type2_changed"),
    )


def load_scd2(
    dim: DataFrame | None,
    source: DataFrame,
    keys: list[str],
    type1: list[str],
    type2: list[str],
    sk_col: str,
    as_of: dt.datetime,
    status_col: str = "status_id",
    active_status: int = 1,
    start_col: str = "start_date",
    end_col: str = "end_date",
) -> DataFrame:
    """Versioned load keyed on ``keys`` with type 1 and type 2 columns.

    * A type 1 change overwrites those columns on every version of the key.
    * An active row that differs from its key's open version closes that version
      at ``as_of`` and inserts a new open one; both changes may apply together.
    * An inactive row is inserted already closed, but only when it differs
      from the key's newest version, so reloading the same source adds nothing.
    * An active row whose key has no open version gets a new open version.
    * New keys load as in a first load. Inserted rows are numbered after the
      highest existing key in ``keys`` order.

    ``source`` must hold one row per key and every dimension column except
    ``sk_col``, ``start_col`` and ``end_col``.
    """
    as_of_ts = ts_literal(as_of)
    active = F.col(status_col) == F.lit(active_status)

    def versions(rows: DataFrame) -> DataFrame:
        return rows.withColumn(start_col, F.lit(as_of.date())).withColumn(
            end_col, F.when(active, F.lit(None).cast("timestamp_ntz")).otherwise(as_of_ts)
        )

    if dim is None:
        return assign_surrogate_keys(versions(source), keys, sk_col)

    changes = classify_versioned(dim, source, keys, type1, type2, sk_col, end_col, against_open=active)
    t1, t2 = F.col("type1_changed"), F.col("type2_changed")
    exists, has_open = F.col("_exists"), F.col("_has_open")

    closing = active & t2 & has_open
    updates = changes.where(exists & (t1 | closing)).select(
        *keys, *[F.col(c).alias(f"_new_{c}") for c in type1],
        t1.alias("_t1"), closing.alias("_close"),
    )
    joined = dim.join(updates, keys, "left")
    rewritten = joined.select(*[
        F.when(F.col("_t1"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in type1
        else F.when(F.col("_close") & F.col(end_col).isNull(), as_of_ts).otherwise(F.col(end_col)).alias(c)
        if c == end_col
        else F.col(c)
        for c in dim.columns
    ])

    inserting = ~exists | (active & (t2 | ~has_open)) | (~active & t2)
    inserts = versions(changes.where(inserting).select(*source.columns))
    added = assign_surrogate_keys(inserts, keys, sk_col, max_key(dim, sk_col))
    return rewritten.unionByName(added.select(*dim.columns))


def load_scd2_single_version(
    dim: DataFrame | None,
    source: DataFrame,
    key: str,
    type1: list[str],
    type2: list[str],
    sk_col: str,
    as_of: dt.datetime,
    status_col: str = "status_id",
    closed_status: int = 2,
    start_col: str = "start_date",
    end_col: str = "end_date",
) -> DataFrame:
    """Versioned load keyed on one column with one current version per key.

    A type 2 change wins over a type 1 change: the current version is closed
    at ``as_of`` with ``status_col`` set to ``closed_status`` and a new current
    version carries all incoming values. A type 1 change alone overwrites the
    current version only; closed versions keep their history.
    """
    as_of_ts = ts_literal(as_of)

    def versions(rows: DataFrame) -> DataFrame:
        return rows.withColumn(start_col, F.lit(as_of.date())).withColumn(
            end_col, F.lit(None).cast("timestamp_ntz")
        )

    if dim is None:
        return assign_surrogate_keys(versions(source), [key], sk_col)

    current = dim.where(F.col(end_col).isNull())
    old = current.select(key, *[F.col(c).alias(f"_old_{c}") for c in type1 + type2],
                         F.lit(True).alias("_exists"))
    changes = source.join(old, key, "left").select(
        *source.columns,
        F.coalesce(F.col("_exists"), F.lit(False)).alias("_exists"),
        any_differs(type1, "_old_").alias("_t1"),
        any_differs(type2, "_old_").alias("_t2"),
    )
    exists, t1, t2 = F.col("_exists"), F.col("_t1"), F.col("_t2")
    updates = changes.where(exists & (t1 | t2)).select(
        key, *[F.col(c).alias(f"_new_{c}") for c in type1], t2.alias("_close"),
    )
    joined = dim.join(updates, key, "left")
    is_current = F.col(end_col).isNull() & F.col("_close").isNotNull()
    closing = is_current & F.col("_close")
    overwriting = is_current & ~F.col("_close")
    rewritten = joined.select(*[
        F.when(overwriting, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in type1
        else F.when(closing, as_of_ts).otherwise(F.col(c)).alias(c) if c == end_col
        else F.when(closing, F.lit(closed_status)).otherwise(F.col(c)).alias(c) if c == status_col
        else F.col(c)
        for c in dim.columns
    ])
    inserts = versions(changes.where(~exists | t2).select(*source.columns))
    added = assign_surrogate_keys(inserts, [key], sk_col, max_key(dim, sk_col))
    return rewritten.unionByName(added.select(*dim.columns))
