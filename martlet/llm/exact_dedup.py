"""Exact deduplication by a tree merge of digest runs.

Every text is reduced to one digest row. Rows start in many small runs; in
each round, runs whose numbers differ in the next bits meet and are merged:
rows of one text become one row that keeps the smallest id and the number of
copies. After the last round a single logical run, itself spread over all
partitions by digest, holds each text once. A group of copies shrinks in every
round before it is exchanged, so even a third of all rows being one text never
meets in one task. Only digests move; texts stay where they are read.

Texts are equal when they match after each run of ASCII white space becomes
one blank. A match is verified by SHA-256, a second 64-bit hash and the length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.tables import read_table

RUN_BITS = 8      # 256 runs at the start
ROUND_BITS = 4    # 16 runs merge into one in each round


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one blank; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text_sha256, check, size): one row for each document."""
    clean = docs.select(F.col(doc_id).alias("doc_id"), normalised(F.col(text)).alias("body"))
    return clean.select(
        "doc_id", F.sha2("body", 256).alias("text_sha256"),
        F.xxhash64("body").alias("check"), F.octet_length("body").alias("size"),
    )


def merge_runs(rows: DataFrame) -> DataFrame:
    """(text_sha256, check, size, keep_id, group_size) for each distinct text of ``digests`` rows."""
    same = ["text_sha256", "check", "size"]
    runs = rows.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << RUN_BITS)).alias("run"), *same,
        F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
    )
    for bits in range(0, RUN_BITS + 1, ROUND_BITS):
        if bits:
            runs = runs.withColumn("run", F.shiftright("run", ROUND_BITS))
        runs = runs.groupBy("run", *same).agg(
            F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    return runs.drop("run")


def find_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document with the document that stays for its text.

    Returns doc_id, keep_id (smallest id of the equal texts), group_size, kept
    and text_sha256. Null and blank-free empty texts are equal to each other.
    A row with a null id stays only if no equal text has an id. Rows repeated
    with the same id are all marked kept; they count in group_size.
    """
    rows = digests(docs, doc_id, text)
    groups = merge_runs(rows).where("group_size > 1")
    found = rows.join(groups, ["text_sha256", "check", "size"], "left")
    return found.select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text: the row with the smallest id, with all its columns.

    Of rows repeated with the same id and text, one stays.
    """
    marked = docs.withColumn("_sha256", F.sha2(normalised(F.col(text)), 256))
    groups = merge_runs(digests(docs, doc_id, text)).where("group_size > 1").select(
        F.col("text_sha256").alias("_sha256"), F.col("keep_id").alias("_keep_id"), F.lit(True).alias("_grouped"))
    found = marked.join(groups, "_sha256", "left")
    alone = found.where("_grouped is null")
    first = found.where("_grouped").where(F.col(doc_id).eqNullSafe(F.col("_keep_id"))).dropDuplicates(["_sha256"])
    return alone.unionByName(first).select(*(F.col(f"`{c}`") for c in docs.columns))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return find_copies(read_table(spark, folder, "documents"))
