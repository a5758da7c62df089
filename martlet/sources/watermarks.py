"""Load high-water marks: one ``(table_name, last_load_date)`` row per table.

A mark only ever moves forward, and it is stored only after the load it
describes has been published, so a failed or interrupted load is simply
repeated from the old mark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.sources.schemas import WATERMARK_SCHEMA


def seed_marks(spark: SparkSession, tables: tuple[str, ...], seed: dt.datetime) -> DataFrame:
    """A mark table with every table at ``seed``."""
    return spark.createDataFrame([(t, seed) for t in tables], WATERMARK_SCHEMA)


def read_mark(marks: DataFrame, table: str) -> dt.datetime | None:
    """The mark of one table (a single small row), or None when it has none."""
    row = marks.where(F.col("table_name") == table).agg(F.max("last_load_date")).first()
    return row[0]


def advance_marks(marks: DataFrame, candidates: DataFrame) -> DataFrame:
    """Move marks forward to ``candidates`` (table_name, candidate); never backward.

    A NULL candidate, or a table without one, keeps its mark.
    """
    proposed = candidates.groupBy("table_name").agg(F.max("candidate").alias("_candidate"))
    joined = marks.join(F.broadcast(proposed), "table_name", "left")
    return joined.select(
        "table_name",
        F.greatest(F.col("last_load_date"), F.coalesce(F.col("_candidate"), F.col("last_load_date")))
        .cast("timestamp_ntz").alias("last_load_date"),
    )


def extract_after_mark(df: DataFrame, marks: DataFrame, table: str, date_col: str) -> DataFrame:
    """Rows of ``df`` whose ``date_col`` (a date, taken at 00:00:00) is strictly after the mark.

    The mark is read once and the filter is a literal on the date column, so
    it reaches the Parquet scan.
    """
    mark = read_mark(marks, table)
    if mark is None:
        return df
    return df.where(F.col(date_col) > F.lit(mark.date()))
