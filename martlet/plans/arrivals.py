"""Find the order lines that a fact does not hold yet, without shuffling the old ones.

Late orders may be dated any day, so a high-water mark alone would miss their
lines. Line ids are compared as bitmaps instead: one bit for each line, in
blocks of 32,768 ids, combined in every task before the exchange. Only blocks
where the source has ids that are not yet known are read as rows. Lines whose
order has not arrived are remembered as waiting, so that they do not mark
their blocks as new every night, and come back once their order exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.sources.store import TableStore

WAITING = "order_line_waiting"
BLOCK = F.bitmap_bucket_number


def _bitmaps(ids: DataFrame) -> DataFrame:
    return ids.groupBy(BLOCK("line_id").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("line_id")).alias("bits"))


def new_blocks(source: DataFrame, known: DataFrame) -> DataFrame:
    """Blocks of line ids where ``source`` holds ids that ``known`` lacks."""
    old = _bitmaps(known)
    both = _bitmaps(source).unionByName(old).groupBy("block").agg(F.bitmap_or_agg("bits").alias("bits"))
    held = old.select("block", F.bitmap_count("bits").alias("held"))
    return both.join(held, "block", "left").where(
        F.bitmap_count("bits") > F.coalesce("held", F.lit(0))).select("block")


def unseen_lines(store: TableStore, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """The rows of ``lines`` that are not in the stored fact; the load calls :func:`keep_waiting`."""
    fact, waiting = store.read("fact_orders"), store.read(WAITING)
    if fact is None or waiting is None:
        return lines if fact is None else lines.join(fact.select("line_id"), "line_id", "left_anti")
    ids = fact.select("line_id")
    # Both lists are stored, so their true size decides whether the lines are exchanged or only read.
    blocks = store.write("order_line_new_blocks", new_blocks(
        lines.select("line_id"), ids.unionByName(waiting.select("line_id"))))
    released = store.write("order_line_released", waiting.join(orders.select("order_id"), "order_id", "left_semi").select("line_id"))
    loaded = ids.join(blocks, BLOCK("line_id") == F.col("block"), "left_semi")
    fresh = lines.join(blocks, BLOCK("line_id") == F.col("block"), "left_semi").join(loaded, "line_id", "left_anti")
    return fresh.unionByName(lines.join(released, "line_id", "left_semi")).distinct()


def keep_waiting(store: TableStore, without_order: DataFrame, orders: DataFrame) -> None:
    """Remember the lines ``without_order``, and those that waited before and whose order is still missing."""
    ids, waiting = without_order.select("line_id", "order_id"), store.read(WAITING)
    if waiting is not None:
        ids = ids.unionByName(waiting.join(orders.select("order_id"), "order_id", "left_anti").select("line_id", "order_id"))
    store.write(WAITING, ids.distinct())
