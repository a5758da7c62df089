"""Read-only diagnostics of the raw event log (checks 2A-2L).

Each diagnostic is a DataFrame over the raw log, before any cleaning, so a data
steward can see what the cleaning rules will remove and what they only report.
``audit_order_history`` runs all twelve and reports how many rows each finds.

Set differences are anti joins, never ``NOT IN``: one NULL order id in the log
must not empty a report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.functions.dates import day_diff, midnight, ts_literal
from martlet.functions.status import (
    DELIVERED, IN_PROGRESS, PENDING, RECEIVED, is_known_status, status_label,
)
from martlet.operators.cubes import share_percent
from martlet.operators.quality import duplicate_groups, null_profile
from martlet.plans.common import DEFAULT_AS_OF
from martlet.sources.reader import Sources

HISTORY_COLUMNS = ["history_id", "order_id", "status_id", "status_date"]
CRITICAL_COLUMNS = ["order_id", "status_id", "status_date"]
EXEMPT_FROM_REGRESSION = (5, 6)  # Cancelled and Returned may follow any status
STUCK_AFTER_DAYS = 30


def null_counts(history: DataFrame) -> DataFrame:
    """2A: NULLs per critical column and the total row count."""
    return null_profile(history, CRITICAL_COLUMNS)


def orphan_events(history: DataFrame, orders: DataFrame) -> DataFrame:
    """2B: events whose order does not exist (a NULL order id matches nothing)."""
    return history.join(orders.select("order_id"), "order_id", "left_anti").select(*HISTORY_COLUMNS)


def invalid_status_events(history: DataFrame) -> DataFrame:
    """2C: events whose status is NULL or not one of the known codes."""
    status = F.col("status_id")
    return history.where(status.isNull() | ~is_known_status(status)).select(*HISTORY_COLUMNS)


def temporal_violations(history: DataFrame, orders: DataFrame) -> DataFrame:
    """2D: events dated before their order, with the signed calendar-day difference."""
    joined = history.join(orders.select("order_id", "order_date"), "order_id")
    return joined.where(F.col("status_date") < midnight("order_date")).select(
        "history_id", "order_id", "order_date", "status_date",
        day_diff(F.col("order_date"), F.col("status_date")).alias("day_diff"),
    )


def future_events(history: DataFrame, as_of: dt.datetime) -> DataFrame:
    """2E: events dated after the run time."""
    return history.where(F.col("status_date") > ts_literal(as_of)).select(*HISTORY_COLUMNS)


def duplicate_events(history: DataFrame) -> DataFrame:
    """2F: (order, status, time) combinations occurring more than once."""
    return duplicate_groups(history, CRITICAL_COLUMNS)


def orders_without_history(orders: DataFrame, history: DataFrame) -> DataFrame:
    """2G: orders with no event at all."""
    events = history.where(F.col("order_id").isNotNull()).select("order_id")
    return orders.join(events, "order_id", "left_anti").select("order_id", "order_date", "customer_id")


def status_regressions(history: DataFrame) -> DataFrame:
    """2H: events whose status is lower than the one recorded just before it.

    Events of an order are ordered by time (NULL first), then history id.
    Cancelled and Returned may follow anything. Copies of an event sit next
    to each other, so only the first copy can regress: the pass runs over
    distinct events (copies combined map-side) and reports each regressing
    event once.

    The distinct events are range-partitioned on (order, time, id), so even
    an order holding a large share of the log spans several tasks; ``lag``
    runs inside each range, and the first row of a range takes the last row
    of the previous non-empty range from a table with one row per range. The
    ranges are checkpointed once so both reads agree on them.
    """
    from martlet.operators.graph import ensure_checkpoint_dir

    events = history.where(F.col("order_id").isNotNull()).select(*HISTORY_COLUMNS).distinct()
    ensure_checkpoint_dir(events)
    order = [F.col("order_id"), F.col("status_date").asc_nulls_first(), F.col("history_id")]
    ranged = events.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    w = Window.partitionBy("_range").orderBy(*order)
    seq = ranged.select(
        "_range", "order_id", "status_id", "status_date",
        F.row_number().over(w).alias("_pos"),
        F.lag("order_id").over(w).alias("_prev_order"),
        F.lag("status_id").over(w).alias("prev_status_id"),
        F.lag("status_date").over(w).alias("prev_status_date"),
    )
    position = F.struct("order_id", F.col("status_date").isNotNull(), "status_date", "history_id")
    lasts = ranged.groupBy("_range").agg(
        F.max_by(F.struct("order_id", "status_id", "status_date"), position).alias("_last")
    )
    before = Window.orderBy("_range")
    carried = lasts.select(
        "_range",
        F.lag(F.col("_last.order_id")).over(before).alias("_carry_order"),
        F.lag(F.col("_last.status_id")).over(before).alias("_carry_status"),
        F.lag(F.col("_last.status_date")).over(before).alias("_carry_date"),
    )
    first_rows = F.col("_pos") == 1
    # One row per range: the broadcast is bounded by the number of ranges.
    joined = seq.join(F.broadcast(carried), "_range", "left")
    prev_order = F.when(first_rows, F.col("_carry_order")).otherwise(F.col("_prev_order"))
    prev_status = F.when(first_rows, F.col("_carry_status")).otherwise(F.col("prev_status_id"))
    prev_date = F.when(first_rows, F.col("_carry_date")).otherwise(F.col("prev_status_date"))
    linked = joined.select(
        "order_id", "status_id", "status_date",
        F.when(prev_order == F.col("order_id"), prev_status).alias("prev_status_id"),
        F.when(prev_order == F.col("order_id"), prev_date).alias("prev_status_date"),
        (prev_order == F.col("order_id")).alias("_has_prev"),
    )
    return linked.where(
        F.coalesce(F.col("_has_prev"), F.lit(False))
        & (F.col("status_id") < F.col("prev_status_id"))
        & ~F.col("status_id").isin(*EXEMPT_FROM_REGRESSION)
    ).drop("_has_prev")


def skipped_statuses(history: DataFrame) -> DataFrame:
    """2I: delivered orders with neither a Pending Delivery nor an In Progress event."""
    status = F.col("status_id")
    flags = history.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max(status == DELIVERED).alias("_delivered"),
        F.max(status.isin(PENDING, IN_PROGRESS)).alias("_middle"),
    )
    return flags.where(F.col("_delivered") & ~F.coalesce(F.col("_middle"), F.lit(False))).select("order_id")


def stuck_orders(history: DataFrame, as_of: dt.datetime, days: int = STUCK_AFTER_DAYS) -> DataFrame:
    """2J: Order Received events older than ``days`` of orders that never moved on.

    An order has moved on when any event has a status above 1, known or not.
    Sorted by days stuck, longest first.
    """
    keyed = history.where(F.col("order_id").isNotNull())
    moved_on = keyed.where(F.col("status_id") > RECEIVED).select("order_id").distinct()
    received = keyed.where(
        (F.col("status_id") == RECEIVED) & F.col("status_date").isNotNull()
    ).join(moved_on, "order_id", "left_anti")
    out = received.select(
        "order_id",
        F.col("status_date").alias("received_date"),
        F.datediff(F.lit(as_of.date()), F.to_date("status_date")).alias("days_stuck"),
    ).where(F.col("days_stuck") > days)
    return out.orderBy(F.col("days_stuck").desc())


def status_distribution(history: DataFrame) -> DataFrame:
    """2K: events and their percentage per known status, largest first."""
    counts = history.where(is_known_status(F.col("status_id"))).groupBy("status_id").agg(
        F.count(F.lit(1)).alias("total_records")
    )
    total = F.sum("total_records").over(Window.partitionBy(F.lit(1)))
    return counts.select(
        status_label(F.col("status_id")).alias("status_value"),
        "total_records",
        share_percent(F.col("total_records"), total).alias("percentage"),
    ).orderBy(F.col("total_records").desc(), "status_value")


def funnel_integrity(history: DataFrame) -> DataFrame:
    """2L: distinct orders, those with an Order Received event, and the gap."""
    per_order = history.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max(F.col("status_id") == RECEIVED).alias("_received")
    )
    return per_order.agg(
        F.count(F.lit(1)).alias("total_unique_orders"),
        F.count_if(F.coalesce(F.col("_received"), F.lit(False))).alias("orders_with_step1"),
    ).withColumn("orders_missing_step1", F.col("total_unique_orders") - F.col("orders_with_step1"))


# The twelve checks in report order: (check id, check name).
CHECKS = (
    ("2A", "dq_null_profile"),
    ("2B", "dq_orphan_events"),
    ("2C", "dq_invalid_status"),
    ("2D", "dq_temporal_violations"),
    ("2E", "dq_future_dates"),
    ("2F", "dq_duplicate_groups"),
    ("2G", "dq_orders_without_history"),
    ("2H", "dq_status_regressions"),
    ("2I", "dq_skipped_statuses"),
    ("2J", "dq_stuck_orders"),
    ("2K", "dq_status_distribution"),
    ("2L", "dq_funnel_integrity"),
)


def audit(history: DataFrame, orders: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per check with the number of rows it finds, as one Spark job."""
    def counted(check_id: str, df: DataFrame, measure=None) -> DataFrame:
        name = dict(CHECKS)[check_id]
        agg = F.count(F.lit(1)) if measure is None else measure
        return df.agg(agg.cast("long").alias("offending")).select(
            F.lit(check_id).alias("check_id"), F.lit(name).alias("check_name"), "offending"
        )

    any_null = F.col("order_id").isNull() | F.col("status_id").isNull() | F.col("status_date").isNull()
    parts = [
        counted("2A", history.where(any_null)),
        counted("2B", orphan_events(history, orders)),
        counted("2C", invalid_status_events(history)),
        counted("2D", temporal_violations(history, orders)),
        counted("2E", future_events(history, as_of)),
        counted("2F", duplicate_events(history)),
        counted("2G", orders_without_history(orders, history)),
        counted("2H", status_regressions(history)),
        counted("2I", skipped_statuses(history)),
        counted("2J", stuck_orders(history, as_of).select("order_id")),
        counted("2K", status_distribution(history).select("status_value")),
        counted("2L", funnel_integrity(history), F.first("orders_missing_step1")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    src = Sources(spark, source_dir)
    return src.order_history, src.cust_order


def audit_order_history(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Run the twelve diagnostics and report the rows each one finds."""
    history, orders = _inputs(spark, source_dir)
    return audit(history, orders, as_of)


def dq_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    history, _ = _inputs(spark, source_dir)
    return null_counts(history)


def dq_orphan_events(spark: SparkSession, source_dir: str) -> DataFrame:
    history, orders = _inputs(spark, source_dir)
    return orphan_events(history, orders)


def dq_invalid_status(spark: SparkSession, source_dir: str) -> DataFrame:
    history, _ = _inputs(spark, source_dir)
    return invalid_status_events(history)


def dq_temporal_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    history, orders = _inputs(spark, source_dir)
    return temporal_violations(history, orders)


def dq_future_dates(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    history, _ = _inputs(spark, source_dir)
    return future_events(history, as_of)


def dq_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    history, _ = _inputs(spark, source_dir)
    return duplicate_events(history)


def dq_orders_without_history(spark: SparkSession, source_dir: str) -> DataFrame:
    history, orders = _inputs(spark, source_dir)
    return orders_without_history(orders, history)


def dq_status_regressions(spark: SparkSession, source_dir: str) -> DataFrame:
    history, _ = _inputs(spark, source_dir)
    return status_regressions(history)


def dq_skipped_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    history, _ = _inputs(spark, source_dir)
    return skipped_statuses(history)


def dq_stuck_orders(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    history, _ = _inputs(spark, source_dir)
    return stuck_orders(history, as_of)


def dq_status_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    history, _ = _inputs(spark, source_dir)
    return status_distribution(history)


def dq_funnel_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    history, _ = _inputs(spark, source_dir)
    return funnel_integrity(history)
