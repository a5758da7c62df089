"""Access to the corpus tables and small helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table of a folder of ``<name>.parquet`` exports."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read back.

    The copy cuts the lineage and survives the loss of executors, and its rows
    no longer carry the partitioning of the plan that made them.
    """
    spark = df.sparkSession
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name shared storage")
    path = f"{base.rstrip('/')}/corpus/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def return_memory() -> None:
    """Give freed memory back to the system.

    A Python worker is kept for later tasks and would otherwise keep what its largest one took, beside its successors.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def lean(work: Callable[..., pa.Table], *inputs: pa.Table) -> pa.Table:
    """``work(*inputs)``, after which only its result takes memory."""
    result = work(*inputs)
    return_memory()
    return result


def split_by_id(rows: DataFrame, ids: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` may be among ``ids``, and those whose ``key`` surely is not.

    ``ids`` sets one bit for each hashed id, in a bitmap of one byte for each
    id, so the other rows can be told apart where they are and need not move
    to a join. ``ids`` is read twice.
    """
    place = F.pmod(F.xxhash64(key), F.lit(8 * ids.count() + 1))
    bit = F.bitmap_bit_position(place)
    marks = ids.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = rows.join(F.broadcast(marks), F.bitmap_bucket_number(place) == F.col("_bucket"), "left").withColumn(
        "_marked", F.col(key).isNotNull() & F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False)))
    return marked.where("_marked").select(*rows.columns), marked.where("not _marked").select(*rows.columns)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the id's text falls in ``fold`` of ``folds``; a null id counts as an empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds == fold


def with_safe_names(docs: DataFrame, known: tuple[str, ...], operate: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``operate(docs)``, which returns all columns of ``docs``, whatever the columns are called that it does not know.

    Those have other names meanwhile, so that dots in a name or a name that
    ``operate`` uses itself do no harm.
    """
    safe = [c if c in known else f"column_{i}" for i, c in enumerate(docs.columns)]
    return operate(docs.toDF(*safe)).select(*safe).toDF(*docs.columns)
