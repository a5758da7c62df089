"""Suggest the original of text that lost characters, from intact values of the same column.

In damaged text each ``??`` stands for one lost character. A value of length m
with w lost characters is cut by position into w + 1 pieces; at least one piece
is intact. An index of the intact values by column, length, piece and text then
finds all candidates with an equality join, and only these are matched in full.
Values are reduced to distinct ones first, so a name held by a third of all
rows is one entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.text import text_defect
from martlet.plans.stewardship import TEXT_COLUMNS
from martlet.sources.reader import Sources

LOST = "￿"  # a code point that is never a character stands for each lost one
COLUMN = ["table_name", "column_name"]


def _pieces(text: Column, length: Column, lost: Column) -> Column:
    """(piece, part) for each of the lost + 1 pieces of a text, cut by position."""
    def piece(n: Column) -> Column:
        start = F.floor(n * length / (lost + 1)).cast("int")
        end = F.floor((n + 1) * length / (lost + 1)).cast("int")
        return F.struct(n.alias("piece"), F.substring(text, start + 1, end - start).alias("part"))

    return F.transform(F.sequence(F.lit(0), lost), piece)


def _like(value: Column) -> Column:
    """The damaged value as a LIKE pattern that takes any one character for each lost one."""
    for special in ("!", "%", "_"):
        value = F.replace(value, F.lit(special), F.lit("!" + special))
    return F.replace(value, F.lit("??"), F.lit("_"))


def suggestions(values: DataFrame) -> DataFrame:
    """Repairs for the damaged ones among ``values`` (table_name, column_name, value).

    One row for each damaged value: the rows that hold it, the number of
    distinct intact values it may have been, and the one most rows hold (ties:
    the first in code-point order), or NULL.
    """
    held = values.where("value is not null").groupBy(*COLUMN, "value").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "defect", text_defect(F.col("value")))
    marked = F.replace("value", F.lit("??"), F.lit(LOST))
    damaged = held.where("defect = 'corrupt'").select(
        *COLUMN, "value", F.col("rows").alias("damaged_rows"), marked.alias("marked"), F.length(marked).alias("length"),
        (F.length("value") - F.length(marked)).alias("lost"))
    # The longest intact piece: the most telling one.
    whole = F.filter(_pieces(F.col("marked"), F.col("length"), F.col("lost")), lambda p: ~p["part"].contains(LOST))
    best = F.array_sort(whole, lambda a, b: F.coalesce(
        F.nullif(F.length(b["part"]) - F.length(a["part"]), F.lit(0)), a["piece"] - b["piece"]))[0]
    wanted = damaged.withColumn("best", best).select("*", "best.piece", "best.part").drop("best", "marked")

    intact = held.where("defect is null").select(
        *COLUMN, F.col("value").alias("candidate"), "rows", F.length("value").alias("length"))
    # One entry for each number of lost characters that occurs at this length.
    shapes = wanted.select(*COLUMN, "length", "lost", "piece").distinct()
    index = intact.join(shapes, [*COLUMN, "length"]).select(
        *COLUMN, "length", "lost", "candidate", "rows", "piece",
        _pieces(F.col("candidate"), F.col("length"), F.col("lost"))[F.col("piece")]["part"].alias("part"))
    found = wanted.join(index, [*COLUMN, "length", "lost", "piece", "part"]).where(
        F.like("candidate", _like(F.col("value")), F.lit("!")))
    chosen = found.groupBy(*COLUMN, "value").agg(
        F.count(F.lit(1)).alias("candidates"), F.min(F.struct(-F.col("rows"), "candidate"))["candidate"].alias("suggestion"))
    return damaged.select(*COLUMN, "value", "damaged_rows").join(chosen, [*COLUMN, "value"], "left").select(
        *COLUMN, "value", "damaged_rows", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"), "suggestion")


def suggest_text_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggestions for every damaged name, title and address text of the sources."""
    src, values = Sources(spark, source_dir), None
    for table, column in TEXT_COLUMNS:
        part = src.table(table).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col(column).alias("value"))
        values = part if values is None else values.unionByName(part)
    return suggestions(values)
