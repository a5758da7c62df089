"""The two facts: order lines (sales) and the one-row-per-order lifecycle.

``fact_orders`` grows by appending: each load takes the orders after the
cust_order high-water mark, resolves every key strictly and appends the lines
whose ``line_id`` is not loaded yet. Keys that are properties of the order
(customer, shipping method, date) are resolved once per order, before the
order meets its lines, so a customer with a huge share of orders skews only
the smaller join. A miss fails the load before anything is published and
the mark stays where it was.

``fact_order_history`` is an accumulating snapshot: every run restages all
orders from the clean event log and upserts them by ``order_id``; orders
loaded before keep their surrogate key and first history id.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions.dates import date_key, date_key_or_sentinel, day_diff, key_to_date, ts_literal
from martlet.functions.status import (
    CANCELLED, DELIVERED, IN_PROGRESS, PENDING, RECEIVED, RETURNED, status_label,
)
from martlet.operators.exchanges import enough_tasks
from martlet.operators.keys import assign_surrogate_keys, max_key
from martlet.operators.lookups import current_members, lookup, require_resolved
from martlet.plans.arrivals import keep_waiting
from martlet.sources.schemas import FACT_ORDER_HISTORY_COLUMNS, FACT_ORDERS_COLUMNS
from martlet.sources.store import TableStore


@dataclass(frozen=True)
class Calendar:
    """The date dimension and the span of real days it covers."""

    df: DataFrame
    start: dt.date
    end: dt.date

    def keys(self) -> DataFrame:
        """One row per calendar key; its size is bounded by the span."""
        return F.broadcast(self.df.select("date_sk"))

    def covers(self, day: Column) -> Column:
        """True when ``day`` (a date) is a calendar row."""
        return day.between(F.lit(self.start), F.lit(self.end))


# ------------------------------------------------------------- sales fact

def order_keys(
    orders: DataFrame,
    dim_customer: DataFrame,
    dim_shipping: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Orders with customer_sk, shipping_sk and date_sk, and a marker per lookup.

    The customer is the lowest surrogate key among the customer's open versions.
    """
    current = current_members(dim_customer, "customer_id", "customer_sk", open_only=True)
    keyed = lookup(orders, current, {"customer_id": "customer_id"}, {"customer_sk": "customer_sk"},
                   "_customer_found")
    keyed = lookup(keyed, F.broadcast(dim_shipping), {"shipping_method_id": "method_id"},
                   {"shipping_sk": "shipping_sk"}, "_shipping_found")
    keyed = keyed.withColumn("date_sk", date_key(F.col("order_date")))
    keyed = lookup(keyed, calendar.keys(), {"date_sk": "date_sk"}, {}, "_date_found")
    return keyed


ORDER_MARKERS = ["_customer_found", "_shipping_found", "_date_found"]
LINE_MARKERS = ["_book_found", *ORDER_MARKERS]
HAS_ORDER = "_order_found"


def resolve_lines(
    lines: DataFrame,
    keyed_orders: DataFrame,
    dim_book: DataFrame,
    keep_repeats: bool = False,
    inner: bool = True,
) -> DataFrame:
    """Order lines with every key resolved.

    With ``inner`` lines without an order are dropped; otherwise they stay with
    unresolved order keys. Identical repeated lines count once unless
    ``keep_repeats``.
    """
    order_cols = keyed_orders.select(
        "order_id", "customer_sk", "shipping_sk", "date_sk", *ORDER_MARKERS, F.lit(True).alias(HAS_ORDER)
    )
    joined = lines.join(order_cols, "order_id", "inner" if inner else "left")
    if not inner:
        joined = joined.fillna(False, subset=[*ORDER_MARKERS, HAS_ORDER])
    if not keep_repeats:
        joined = joined.dropDuplicates(["order_id", "line_id"])
    return lookup(joined, dim_book, {"book_id": "book_id"}, {"book_sk": "book_sk"}, "_book_found")


def fact_rows(
    resolved: DataFrame, start_after: int, order_by: str = "line_id", loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Numbered fact rows in the fact's column order, with the run that loads them and the month partition.

    ``total_revenue = price * quantity`` is added last, so that it does not move with the rows that are numbered.
    """
    numbered = assign_surrogate_keys(resolved, [order_by], "order_line_sk", start_after).withColumn(
        "total_revenue", (F.col("price") * F.col("quantity")).cast("decimal(16,2)"))
    run = F.lit(None).cast("timestamp_ntz") if loaded_at is None else ts_literal(loaded_at)
    return numbered.select(*FACT_ORDERS_COLUMNS, run.alias("loaded_at"), key_month_partition(F.col("date_sk")))


def key_month_partition(date_sk: Column) -> Column:
    """yyyymm of a date key: the folder a fact row is stored under."""
    return F.floor(date_sk / 100).cast("int").alias("order_month")


def read_fact_orders(store: TableStore) -> DataFrame | None:
    fact = store.read("fact_orders")
    return None if fact is None else fact.select(*FACT_ORDERS_COLUMNS)


def orders_after(orders: DataFrame, mark: dt.datetime, lookback_days: int | None) -> DataFrame:
    """Orders after the mark; with a look-back, orders dated on or after mark - look-back.

    An order date counts as 00:00:00 of that day, so "strictly after a mark"
    means a date after the mark's date. The bound is a literal, so Parquet
    skips row groups and partitions outside it.
    """
    if lookback_days is None:
        return orders.where(F.col("order_date") > F.lit(mark.date()))
    first_day = mark.date() - dt.timedelta(days=lookback_days)
    return orders.where(F.col("order_date") >= F.lit(first_day))


def load_fact_orders(
    store: TableStore,
    lines: DataFrame,
    orders: DataFrame,
    dim_book: DataFrame,
    dim_customer: DataFrame,
    dim_shipping: DataFrame,
    calendar: Calendar,
    mark: dt.datetime,
    lookback_days: int | None = None,
    loaded_at: dt.datetime | None = None,
    all_unseen: bool = False,
) -> DataFrame:
    """Append the unseen lines of orders after ``mark``; return the loaded batch.

    ``loaded_at`` names the run on every row. With ``all_unseen`` the caller
    warrants that no line is loaded yet: the stored fact is not read, and
    lines whose order is missing are remembered as waiting.

    Nothing is published when any key fails to resolve: the call raises
    :class:`UnresolvedKeyError` and the table stays as it was.
    """
    stored = store.read("fact_orders")
    existing = None if stored is None else stored.select(*FACT_ORDERS_COLUMNS)
    # Lines without an order show only against all orders, so the mark is then applied to the joined lines.
    window = orders if all_unseen else orders_after(orders, mark, lookback_days)
    keyed = order_keys(window, dim_customer, dim_shipping, calendar)
    resolved = resolve_lines(lines, keyed, dim_book, inner=not all_unseen)
    if stored is not None and not all_unseen:
        # A loaded line carries its order's date, so only the months of the
        # window can hold it; the partition filter skips all older folders.
        first_day = mark.date() - dt.timedelta(days=lookback_days or 0)
        first_key = first_day.year * 10000 + first_day.month * 100 + first_day.day
        loaded = stored.where(
            (F.col("order_month") >= F.lit(first_key // 100)) & (F.col("date_sk") >= F.lit(first_key))
        ).select("line_id")
        resolved = resolved.join(loaded, "line_id", "left_anti")
    with enough_tasks(store.spark, orders.count()):
        resolved = resolved.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            due = resolved.where(HAS_ORDER)
            if all_unseen:
                first_day = mark.date() - dt.timedelta(days=lookback_days or 0)
                after = F.col("date_sk") > date_key(F.lit(first_day))
                due = due.where(after if lookback_days is None else after | (F.col("date_sk") == date_key(F.lit(first_day))))
            require_resolved(due, LINE_MARKERS, "fact_orders")
            batch = fact_rows(due, store.newest_max("fact_orders", "order_line_sk") or 0,
                              loaded_at=loaded_at)
            version = store.stage("fact_orders", batch, partition_by=["order_month"])
            store.publish("fact_orders", version, "append")
            if all_unseen:
                keep_waiting(store, resolved.where(~F.col(HAS_ORDER)), orders)
        finally:
            resolved.unpersist()
    return store.read_segment("fact_orders", version).select(*FACT_ORDERS_COLUMNS)


def rebuild_fact_orders(
    store: TableStore,
    lines: DataFrame,
    orders: DataFrame,
    dim_book: DataFrame,
    dim_customer: DataFrame,
    dim_shipping: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Full rebuild: every line, repeats included, with no watermark.

    A line whose order is missing cannot resolve its customer, shipping method
    or date, so it fails the whole rebuild and the old table stays published.
    """
    keyed = order_keys(orders, dim_customer, dim_shipping, calendar)
    resolved = resolve_lines(lines, keyed, dim_book, keep_repeats=True, inner=False)
    with enough_tasks(store.spark, orders.count()):
        resolved = resolved.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            require_resolved(resolved, LINE_MARKERS, "fact_orders rebuild")
            written = store.write("fact_orders", fact_rows(resolved, 0), partition_by=["order_month"])
        finally:
            resolved.unpersist()
    return written.select(*FACT_ORDERS_COLUMNS)


def line_versions(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Each stored line with the run that loaded it and the customer version it was sold to."""
    version = dim_customer.select("customer_sk", "customer_id", "address_id", "city")
    return fact.join(version, "customer_sk").select(
        "line_id", "order_id", "loaded_at", "customer_id", "address_id", "city", "total_revenue")


# --------------------------------------------------------- lifecycle fact

STAGE_COLUMNS = {
    RECEIVED: "order_received_date",
    PENDING: "pending_delivery_date",
    IN_PROGRESS: "in_progress_date",
    DELIVERED: "delivered_date",
    CANCELLED: "cancelled_date",
    RETURNED: "returned_date",
}

STAGE_KEYS = {
    "order_received_date": "order_received_sk",
    "pending_delivery_date": "pending_delivery_sk",
    "in_progress_date": "in_progress_sk",
    "delivered_date": "delivered_sk",
    "cancelled_date": "cancelled_sk",
    "returned_date": "returned_sk",
}


def stage_lifecycle(clean: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per order with clean events: the latest time of each status.

    ``history_id`` is the highest id among status-1 events, ``current_status``
    the label of the highest status code present (not of the latest event),
    and ``is_cancelled`` 1 when any Cancelled event exists. Events are reduced
    per order before they meet the order table.
    """
    status = F.col("status_id")
    per_order = clean.groupBy("order_id").agg(
        F.max(F.when(status == RECEIVED, F.col("history_id"))).alias("history_id"),
        *[F.max(F.when(status == code, F.col("status_date"))).alias(name)
          for code, name in STAGE_COLUMNS.items()],
        F.max(status).alias("_top_status"),
        F.max(F.when(status == CANCELLED, F.lit(1))).alias("_cancelled"),
    )
    staged = per_order.join(orders.select("order_id", "customer_id", "shipping_method_id"), "order_id")
    return staged.select(
        "order_id", "customer_id", "shipping_method_id", "history_id", *STAGE_COLUMNS.values(),
        status_label(F.col("_top_status")).alias("current_status"),
        F.coalesce(F.col("_cancelled"), F.lit(0)).cast("int").alias("is_cancelled"),
    )


def lifecycle_durations(staged: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Calendar-day stage durations; 0 when a stage is missing, negatives kept.

    The whole order runs from received to the first of delivered, cancelled
    and returned that exists, else to ``as_of``'s date.
    """
    def gap(start: str, end: str) -> Column:
        return F.coalesce(day_diff(F.col(start), F.col(end)), F.lit(0))

    finish = F.coalesce(
        F.to_date("delivered_date"), F.to_date("cancelled_date"), F.to_date("returned_date"),
        F.lit(as_of.date()),
    )
    return staged.select(
        "*",
        gap("order_received_date", "pending_delivery_date").alias("days_pending"),
        gap("pending_delivery_date", "in_progress_date").alias("days_to_ship"),
        gap("in_progress_date", "delivered_date").alias("days_to_deliver"),
        F.datediff(finish, F.to_date("order_received_date")).alias("total_order_days"),
    )


def lifecycle_rows(
    staged: DataFrame,
    dim_customer: DataFrame,
    dim_shipping: DataFrame,
    calendar: Calendar,
    as_of: dt.datetime,
) -> tuple[DataFrame, DataFrame]:
    """Resolved lifecycle rows (without ``history_sk``) and the rejected orders.

    An order without a received date, or with a stage date outside the
    calendar, is rejected. The customer is the lowest open version, else the
    lowest closed one.
    """
    in_calendar = F.lit(True)
    for name in STAGE_COLUMNS.values():
        day = F.to_date(F.col(name))
        in_calendar = in_calendar & (day.isNull() | calendar.covers(day))
    reason = (
        F.when(F.col("order_received_date").isNull(), F.lit("No Order Received date"))
        .when(~in_calendar, F.lit("Stage date outside the calendar"))
    )
    decided = staged.withColumn("reject_reason", reason)
    rejects = decided.where(F.col("reject_reason").isNotNull())
    ok = decided.where(F.col("reject_reason").isNull()).drop("reject_reason")

    members = current_members(dim_customer, "customer_id", "customer_sk", open_only=False)
    keyed = lookup(ok, members, {"customer_id": "customer_id"}, {"customer_sk": "customer_sk"},
                   "_customer_found")
    keyed = lookup(keyed, F.broadcast(dim_shipping), {"shipping_method_id": "method_id"},
                   {"shipping_sk": "shipping_sk"}, "_shipping_found")
    timed = lifecycle_durations(keyed, as_of)
    rows = timed.select(
        "history_id", "order_id", "customer_sk", "shipping_sk",
        *[date_key_or_sentinel(F.col(name)).alias(key) for name, key in STAGE_KEYS.items()],
        "days_pending", "days_to_ship", "days_to_deliver", "total_order_days",
        "is_cancelled", "current_status", "_customer_found", "_shipping_found",
    )
    return rows, rejects


def upsert_lifecycle(existing: DataFrame | None, rows: DataFrame, keep_history_id: bool = True) -> DataFrame:
    """Insert new orders and overwrite the changing columns of loaded ones.

    Loaded orders keep ``history_sk`` and, unless ``keep_history_id`` is off,
    ``history_id``; new orders are numbered after the highest key by
    ``order_id``; orders absent from ``rows`` stay as they were.
    """
    if existing is None:
        return assign_surrogate_keys(rows, ["order_id"], "history_sk").select(*FACT_ORDER_HISTORY_COLUMNS)
    old_keys = existing.select("order_id", F.col("history_sk").alias("_old_sk"),
                               F.col("history_id").alias("_old_history_id"))
    joined = rows.join(old_keys, "order_id", "left")
    kept = joined.where(F.col("_old_sk").isNotNull()).select(*[
        F.col("_old_sk").alias(c) if c == "history_sk"
        else F.col("_old_history_id").alias(c) if c == "history_id" and keep_history_id
        else F.col(c)
        for c in FACT_ORDER_HISTORY_COLUMNS
    ])
    fresh = joined.where(F.col("_old_sk").isNull()).drop("_old_sk", "_old_history_id")
    added = assign_surrogate_keys(fresh, ["order_id"], "history_sk", max_key(existing, "history_sk"))
    untouched = existing.join(rows.select("order_id"), "order_id", "left_anti")
    return (
        kept.unionByName(added.select(*FACT_ORDER_HISTORY_COLUMNS))
        .unionByName(untouched.select(*FACT_ORDER_HISTORY_COLUMNS))
    )


def load_fact_order_history(
    store: TableStore,
    staged: DataFrame,
    dim_customer: DataFrame,
    dim_shipping: DataFrame,
    calendar: Calendar,
    as_of: dt.datetime,
) -> tuple[DataFrame, DataFrame]:
    """Upsert the lifecycle snapshot; return (fact, rejected orders).

    Fails with :class:`UnresolvedKeyError` before publishing when a customer
    or shipping method does not resolve. The new version is written next to
    the one being read, never over it. Orders are staged once for both tables.
    """
    staged = staged.persist(StorageLevel.MEMORY_AND_DISK)
    rows, rejects = lifecycle_rows(staged, dim_customer, dim_shipping, calendar, as_of)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        require_resolved(rows, ["_customer_found", "_shipping_found"], "fact_order_history")
        merged = upsert_lifecycle(store.read("fact_order_history"),
                                  rows.drop("_customer_found", "_shipping_found"))
        fact = store.write("fact_order_history", merged)
        rejected = store.write("fact_order_history_rejects", rejects)
    finally:
        rows.unpersist()
        staged.unpersist()
    return fact, rejected


def pivot_by_label(clean: DataFrame) -> DataFrame:
    """One row per order, one date column per status label in code order.

    Each column holds the latest calendar date of that order's events with the
    label; codes outside the list never add a column.
    """
    labels = {
        "order_received": RECEIVED, "pending_delivery": PENDING,
        "delivery_in_progress": IN_PROGRESS, "delivered": DELIVERED,
        "cancelled": CANCELLED, "returned": RETURNED,
    }
    pivoted = (
        clean.groupBy("order_id")
        .pivot("status_id", list(labels.values()))
        .agg(F.max(F.to_date("status_date")))
    )
    return pivoted.select(
        "order_id", *[F.col(f"`{code}`").alias(name) for name, code in labels.items()]
    )

