"""Fact-load jobs run on their own against the dimensions of a published mart.

Each job writes its fact into a fresh store (the fact starts empty) and
returns the table as read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from martlet.operators.lookups import UnresolvedKeyError
from martlet.plans.common import DEFAULT_AS_OF, WATERMARK_SEED, scratch_store
from martlet.plans.facts import (
    load_fact_order_history as upsert_fact_order_history,
    load_fact_orders as append_fact_orders,
    pivot_by_label as pivot_labels,
    rebuild_fact_orders,
    stage_lifecycle,
)
from martlet.plans.mart import Mart, published_mart, resume_after_stop
from martlet.sources.reader import Sources
from martlet.sources.store import TableStore


def sales_load(
    store: TableStore, mart: Mart, src: Sources, mark: dt.datetime, lookback_days: int | None = None,
) -> DataFrame:
    """Append one incremental batch of the sales fact into ``store``."""
    return append_fact_orders(
        store, src.order_line, src.cust_order, mart.dim_book, mart.dim_customer,
        mart.dim_shipping_method, mart.calendar(), mark, lookback_days,
    )


def load_fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact after one incremental load from the seed mark into an empty table."""
    mart, src = published_mart(spark, source_dir), Sources(spark, source_dir)
    store = scratch_store(spark, "fact")
    return sales_load(store, mart, src, WATERMARK_SEED)


def rebuild_repaired(store: TableStore, mart: Mart, src: Sources) -> DataFrame:
    """Rebuild the sales fact from every source line, repeats included.

    Lines without an order fail the first attempt, which leaves the old fact
    as it was; the rebuild is then made from the lines whose order exists.
    """
    dims = (mart.dim_book, mart.dim_customer, mart.dim_shipping_method, mart.calendar())
    try:
        return rebuild_fact_orders(store, src.order_line, src.cust_order, *dims)
    except UnresolvedKeyError:
        repaired = src.order_line.join(src.cust_order.select("order_id"), "order_id", "left_semi")
        return rebuild_fact_orders(store, repaired, src.cust_order, *dims)


def load_fact_orders_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact after a full rebuild over an incrementally loaded one, with every repeated line."""
    mart, src = published_mart(spark, source_dir), Sources(spark, source_dir)
    store = scratch_store(spark, "fact")
    sales_load(store, mart, src, WATERMARK_SEED)
    return rebuild_repaired(store, mart, src)


def stage_order_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order with clean events: stage times, current status, cancelled flag."""
    mart, src = published_mart(spark, source_dir), Sources(spark, source_dir)
    return stage_lifecycle(mart.order_history_clean, src.cust_order)


def pivot_by_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean log pivoted to one date column per status label."""
    mart = published_mart(spark, source_dir)
    return mart.answer("pivot_by_label", lambda: pivot_labels(mart.order_history_clean))


def load_fact_order_history(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The lifecycle fact after one load into an empty table."""
    mart, src = published_mart(spark, source_dir), Sources(spark, source_dir)
    store = scratch_store(spark, "fact")
    fact, _ = upsert_fact_order_history(
        store, stage_lifecycle(mart.order_history_clean, src.cust_order), mart.dim_customer,
        mart.dim_shipping_method, mart.calendar(), as_of,
    )
    return fact


def advance_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mark table after the facts of a refresh have been published."""
    return published_mart(spark, source_dir).etl_watermark


def resume_refresh_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stop a refresh after the dimensions and bridge, rerun it, report table counts."""
    return resume_after_stop(spark, source_dir, stop_after="bridge")
