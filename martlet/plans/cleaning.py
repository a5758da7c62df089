"""Cleaning the order-status event log.

Six rules run in a fixed order and the first one a row breaks supplies its
single reject reason:

1. order id, status or status time is NULL;
2. the order does not exist;
3. the status is not one of the six known codes;
4. the status time is before the order date;
5. the status time is after the run's ``as_of``;
6. the same (order, status, time) already occurs with a lower history id.

Rows delivered twice (same history id) are one event: one copy is decided by
the rules and every further copy is a duplicate.

The log moves once, to its orders, and is decided there. A large group of copies
is one event from then on, and adaptive execution splits an order that holds
much of the log.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.functions.dates import midnight, ts_literal
from martlet.functions.status import is_known_status
from martlet.functions.text import date_text, timestamp_text
from martlet.operators.exchanges import enough_tasks
from martlet.operators.quality import first_matching_rule
from martlet.plans.common import DEFAULT_AS_OF, scratch_store
from martlet.sources.reader import Sources
from martlet.sources.store import COMPRESSION, TableStore, path_exists

HISTORY_COLUMNS = ["history_id", "order_id", "status_id", "status_date"]

# Reject reasons written to the quarantine, one per rule, in rule order.
REASON_NULL = "NULL value in critical column"
REASON_ORPHAN = "Orphaned: order_id not found in cust_order"
REASON_INVALID_STATUS = "Invalid status_id: not in order_status table"
REASON_FUTURE = "Future status_date: recorded beyond today"
REASON_DUPLICATE = "Duplicate row: same order_id + status_id + status_date"


def temporal_reason(status_date, order_date):
    """Reason of rule 4, quoting the status time and the order date."""
    return F.concat(
        F.lit("Temporal violation: status_date ("),
        timestamp_text(status_date),
        F.lit(") is before order_date ("),
        date_text(order_date),
        F.lit(")"),
    )


class CleaningCheckFailed(RuntimeError):
    """Clean and rejected rows do not add up to the input."""


# Copies of one event are counted and listed again in chunks of this many, so that no long list is ever held.
COPY_CHUNK = 100_000
TRIPLE = ["order_id", "status_id", "status_date"]


def _each_copy(events: DataFrame) -> DataFrame:
    """One labelled row for each of an event's ``_copies``; all but the first are duplicates."""
    n, start = F.col("_copies"), F.col("_chunk") * COPY_CHUNK + 1
    chunks = events.withColumn("_chunk", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((n - 1) / COPY_CHUNK).cast("long"))))
    copies = chunks.withColumn("_copy", F.explode(F.sequence(start, F.least(start + (COPY_CHUNK - 1), n))))
    return copies.select(*HISTORY_COLUMNS, F.when(F.col("_copy") > 1, F.lit(REASON_DUPLICATE)).otherwise(
        F.col("reject_reason")).alias("reject_reason"))


def label_events(history: DataFrame, orders: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every event-log row with ``reject_reason`` (NULL for a clean row).

    The log meets the orders first. From then on all events of an order are in
    one place, so everything else is decided there and the log moves once:
    copies are identical rows and become one event with its number of copies,
    and each (order, status, time) finds its lowest history id. Should an order
    hold much of the log, adaptive execution splits the join and deals the
    events out by status and time as well.
    """
    complete = F.col("order_id").isNotNull() & F.col("status_id").isNotNull() & F.col("status_date").isNotNull()
    copies = F.count(F.lit(1)).alias("_copies")
    order_dates = orders.select("order_id", "order_date", F.lit(True).alias("_order_found"))
    events = history.where(complete).join(order_dates, "order_id", "left").groupBy(
        *HISTORY_COLUMNS, "order_date", "_order_found").agg(copies)
    reason = first_matching_rule([
        (F.col("_order_found").isNull(), F.lit(REASON_ORPHAN)),
        (~is_known_status(F.col("status_id")), F.lit(REASON_INVALID_STATUS)),
        (F.col("status_date") < midnight("order_date"),
         temporal_reason(F.col("status_date"), F.col("order_date"))),
        (F.col("status_date") > ts_literal(as_of), F.lit(REASON_FUTURE)),
        (F.col("history_id") > F.col("_first_id"), F.lit(REASON_DUPLICATE)),
    ])
    decided = events.withColumn("_first_id", F.min("history_id").over(Window.partitionBy(*TRIPLE))).select(
        *HISTORY_COLUMNS, "_copies", reason.alias("reject_reason"))
    incomplete = history.where(~complete).groupBy(*HISTORY_COLUMNS).agg(copies).withColumn("reject_reason", F.lit(REASON_NULL))
    return _each_copy(decided).unionByName(_each_copy(incomplete))


def clean_rows(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.col("reject_reason").isNull()).select(*HISTORY_COLUMNS)


def rejected_rows(labelled: DataFrame, as_of: dt.datetime) -> DataFrame:
    return labelled.where(F.col("reject_reason").isNotNull()).select(
        *HISTORY_COLUMNS, "reject_reason", ts_literal(as_of).alias("quarantine_date")
    )


def backup_table(df: DataFrame, location: str) -> DataFrame:
    """Copy ``df`` to a location that must not exist yet; never overwrite a backup."""
    if path_exists(df.sparkSession, location):
        raise FileExistsError(f"backup location already exists: {location}")
    df.write.mode("errorifexists").option("compression", COMPRESSION).parquet(location)
    return df.sparkSession.read.parquet(location)


def run_cleaning(
    store: TableStore, history: DataFrame, orders: DataFrame, as_of: dt.datetime
) -> tuple[DataFrame, DataFrame]:
    """The cleaning job: back up, decide, write quarantine and clean log, check.

    The raw log is copied to a new backup before anything else. The decided
    rows are computed once and kept while both outputs are written; both are
    published only after clean plus rejected rows are shown to equal the input
    rows.
    """
    with enough_tasks(store.spark, orders.count()):
        return _run_cleaning(store, history, orders, as_of)


def _run_cleaning(
    store: TableStore, history: DataFrame, orders: DataFrame, as_of: dt.datetime
) -> tuple[DataFrame, DataFrame]:
    backup = backup_table(
        history, f"{store.root}/backups/order_history/{as_of:%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    labelled = label_events(backup, orders, as_of).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        versions = {"order_history_quarantine": store.stage("order_history_quarantine", rejected_rows(labelled, as_of)),
                    "order_history_clean": store.stage("order_history_clean", clean_rows(labelled))}
        rejected, kept = (store.read_segment(table, version).count() for table, version in versions.items())
        total = backup.count()
        if rejected + kept != total:
            raise CleaningCheckFailed(
                f"{kept} clean + {rejected} rejected rows != {total} input rows"
            )
        for table, version in versions.items():
            store.publish(table, version)
        quarantine, clean = (store.read(table) for table in versions)
    finally:
        labelled.unpersist()
    return clean, quarantine


def clean_order_history(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The event log after cleaning: rows that pass all six rules, unchanged."""
    src = Sources(spark, source_dir)
    clean, _ = run_cleaning(scratch_store(spark, "cleaning"), src.order_history, src.cust_order, as_of)
    return clean


def quarantine_order_history(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rejected event-log rows, each with one reason and the quarantine time."""
    src = Sources(spark, source_dir)
    _, quarantine = run_cleaning(scratch_store(spark, "cleaning"), src.order_history, src.cust_order, as_of)
    return quarantine


def backup_order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """A new backup copy of the raw event log, read back from where it was written."""
    src = Sources(spark, source_dir)
    store = scratch_store(spark, "backup")
    return backup_table(src.order_history, f"{store.root}/backups/order_history")
