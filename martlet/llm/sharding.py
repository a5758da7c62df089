"""Balanced shards by histogram sort.

Rows are ordered by a 62-bit key and cut into shards of nearly equal bytes.
The cutting keys are found by probing: every round lays equally spaced probes
into the key intervals that still hold a wanted cut, counts the exact bytes
and rows below each probe across all partitions, and narrows the intervals. It
stops when each cut is within the tolerance, or between two neighbouring keys.
Only then are rows exchanged, once, to number them within their shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from martlet.llm.tables import read_table, saved

PROBES = 256               # counted in each open key interval and round
TOLERANCE = 0.001          # allowed error of a cut, as a share of a mean shard
ROWS_PER_RANGE = 50_000    # mean rows that one task numbers at once
OVERHEAD_BYTES = 16        # counted for each row besides its text


def order_key(*cols: Column) -> Column:
    """A key from 0 to 2**62 - 1 that spreads rows evenly, whatever their values."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 2)


def _interval(key: Column, lows: list[int]) -> Column:
    """Number of the interval that holds ``key``: how many of the sorted ``lows`` are not above it, less one."""
    return F.size(F.filter(F.array(*(F.lit(x).cast("long") for x in lows)), lambda low: low <= key)) - 1


def find_cuts(rows: DataFrame, shards: int, key: str = "key", size: str = "size",
              tolerance: float = TOLERANCE) -> list[int]:
    """Ascending keys, one fewer than ``shards``; shard i holds the keys from cut i - 1 up to, not including, cut i.

    Keys are longs from 0 to 2**62 - 1. Rows with equal keys stay together.
    """
    total, top = rows.agg(F.sum(size), F.max(key)).first()
    if not total:
        return [0] * (shards - 1)
    allowed = tolerance * total / shards
    wanted = {i: total * i / shards for i in range(1, shards)}
    cuts: dict[int, int] = {}
    open_at = {i: (0, top + 1, 0) for i in wanted}  # cut -> interval, and the bytes below it
    while open_at:
        spans = sorted(set(open_at.values()))
        steps = [-(-(high - low) // PROBES) for low, high, _ in spans]
        number = _interval(F.col(key), [low for low, _, _ in spans])
        at = lambda values, i: F.element_at(F.array(*(F.lit(x).cast("long") for x in values)), i + 1)
        held = (rows.where(F.col(key) >= spans[0][0]).withColumn("_span", number)
                .where(F.col(key) < at([high for _, high, _ in spans], F.col("_span"))))
        offset = F.col(key) - at([low for low, _, _ in spans], F.col("_span"))
        counted = (held.withColumn("_cell", offset - F.pmod(offset, at(steps, F.col("_span"))))
                   .groupBy("_span", "_cell").agg(F.sum(size).alias("bytes")).collect())
        by_span: dict[int, dict[int, int]] = {}
        for row in counted:
            by_span.setdefault(row["_span"], {})[row["_cell"]] = row["bytes"]
        still = {}
        for i, (low, high, below) in open_at.items():
            k = spans.index((low, high, below))
            for cell in sorted(by_span[k]):
                inside = by_span[k][cell]
                if below + inside >= wanted[i]:
                    break
                below += inside
            start, end = low + cell, min(high, low + cell + steps[k])
            if wanted[i] - below <= allowed:
                cuts[i] = start
            elif below + inside - wanted[i] <= allowed:
                cuts[i] = end
            elif end - start == 1:
                cuts[i] = start if wanted[i] - below < below + inside - wanted[i] else end
            else:
                still[i] = (start, end, below)
        open_at = still
    return [cuts[i] for i in range(1, shards)]


def assign_shards(rows: DataFrame, shards: int, key: str = "key", size: str = "size") -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot``, gapless from 0 in each shard in order of the key."""
    cuts = find_cuts(rows, shards, key, size)
    count, top = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(key), F.lit(0))).first()
    parts = max(1, -(-count // (shards * ROWS_PER_RANGE)))
    lows, highs = [0, *cuts], [*cuts, top + 1]
    steps = [max(1, -(-(high - low) // parts)) for low, high in zip(lows, highs)]
    at = lambda values: F.element_at(F.array(*(F.lit(x).cast("long") for x in values)), F.col("shard") + 1)
    placed = rows.withColumn("shard", _interval(F.col(key), lows).cast("int"))
    inside = F.col(key) - at(lows)
    placed = placed.withColumn("_part", ((inside - F.pmod(inside, at(steps))) / at(steps)).cast("long"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n"))
               .select("shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    numbered = placed.withColumn("_at", F.row_number().over(Window.partitionBy("shard", "_part").orderBy(key)))
    return (numbered.join(offsets, ["shard", "_part"])
            .withColumn("slot", F.col("_before") + F.col("_at") - 1)
            .drop("_part", "_at", "_before"))


def shard_documents(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row, in shuffled order, with near equal bytes in each shard.

    The size is the text's UTF-8 bytes (none for null) plus 16. Repeated rows
    and rows without an id are placed independently. A shard stays empty if
    there are fewer rows than shards.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = saved(docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(body) + OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"), F.monotonically_increasing_id().alias("row"),
    ))
    keyed = rows.withColumn("key", order_key(F.col("doc_id"), F.col("row")))
    return assign_shards(keyed, shards).select("doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(docs: DataFrame, path: str, shards: int, doc_id: str = "doc_id") -> None:
    """Write ``docs``, whose ids are unique, as Parquet under ``path``, one folder for each shard."""
    places = shard_documents(docs, shards, doc_id).select(F.col("doc_id").alias("_id"), "shard", "slot")
    docs.join(places, docs[doc_id] == F.col("_id")).drop("_id").write.partitionBy("shard").parquet(path)


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    placed = shard_documents(read_table(spark, folder, "documents"), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
