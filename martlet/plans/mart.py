"""The nightly refresh of the whole mart, and access to a published mart.

Order of work, each step writing its tables as new published versions:

1. back up and clean the event log (quarantine + clean log);
2. calendar, country, language, shipping method and author, side by side;
3. book and customer, which look up language and country, side by side;
4. the book-author bridge, which looks up book and author;
5. the sales fact and the lifecycle fact, side by side;
6. the high-water marks, last.

Steps within one line have no order among them and run as concurrent Spark
jobs submitted from separate threads.

Every step is idempotent against the mart as it stands: dimension loads
compare with what is loaded, the sales fact appends only unseen lines and
the lifecycle fact is an upsert. A run that stops anywhere can therefore be
started again with the same inputs and ends with exactly the mart one
uninterrupted run gives. Marks are stored only after the facts are
published, so a stop never skips data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators.exchanges import enough_tasks
from martlet.plans.arrivals import unseen_lines
from martlet.plans.calendar import build_dim_date, span_for_orders
from martlet.plans.cleaning import run_cleaning
from martlet.plans.common import DEFAULT_AS_OF, WATERMARK_SEED, WATERMARK_TABLES, scratch_store
from martlet.plans.dimensions import (
    write_author, write_book, write_bridge, write_country, write_customer, write_language,
    write_shipping,
)
from martlet.plans.facts import (
    Calendar, load_fact_order_history, load_fact_orders, stage_lifecycle,
)
from martlet.sources.reader import Sources, source_path
from martlet.sources.schemas import FACT_ORDER_HISTORY_COLUMNS, FACT_ORDERS_COLUMNS, SOURCE_TABLES
from martlet.sources.store import TableStore, files_state
from martlet.sources.watermarks import advance_marks, read_mark, seed_marks

# Tables a refresh publishes, in the order it writes them.
MART_TABLES = (
    "order_history_quarantine", "dim_date", "dim_country", "dim_language",
    "dim_shipping_method", "dim_author", "dim_book", "dim_customer", "author_book",
    "fact_orders", "fact_order_history", "etl_watermark",
)

STEPS = ("cleaning", "dimensions", "bridge", "fact_orders", "fact_order_history", "watermarks")

# Append segments of the sales fact kept before a refresh folds them into one version.
MAX_FACT_SEGMENTS = 30


class RunStopped(RuntimeError):
    """Raised when a run is asked to stop after a step."""


@dataclass
class Mart:
    """Read access to the published tables of one mart.

    Published versions never change, so each table is read (and its files
    listed) once per ``Mart`` and the DataFrame is reused by every report.
    """

    store: TableStore
    _frames: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            df = self.store.read(name)
            if df is None:
                raise LookupError(f"table {name} has not been published in {self.store.root}")
            self._frames[name] = df
        return self._frames[name]

    @property
    def fact_orders(self) -> DataFrame:
        return self.table("fact_orders").select(*FACT_ORDERS_COLUMNS)

    @property
    def fact_orders_by_month(self) -> DataFrame:
        """The sales fact with its storage month, for partition pruning."""
        return self.table("fact_orders")

    @property
    def fact_order_history(self) -> DataFrame:
        return self.table("fact_order_history").select(*FACT_ORDER_HISTORY_COLUMNS)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("dim_") or name in ("author_book", "etl_watermark", "order_history_clean",
                                              "order_history_quarantine"):
            return self.table(name)
        raise AttributeError(name)

    def answer(self, name: str, question: Callable[[], DataFrame]) -> DataFrame:
        """The rows of ``question``, worked out with enough tasks for this mart's orders and kept in a store of their own."""
        with enough_tasks(self.store.spark, self.fact_order_history.count()):
            return scratch_store(self.store.spark, "answers").write(name, question())

    def calendar(self) -> Calendar:
        if "_calendar" not in self._frames:
            dim = self.table("dim_date")
            row = dim.where(F.col("year") > 1900).agg(F.min("date"), F.max("date")).first()
            self._frames["_calendar"] = Calendar(dim, row[0], row[1])
        return self._frames["_calendar"]


def together(*steps):
    """Run independent steps as concurrent Spark jobs; return their results in order.

    Steps that read the same inputs and write different tables have no order
    among them, so the cluster can schedule their stages side by side. The
    first failure is raised after every step has finished.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        wait(futures)
    return [f.result() for f in futures]


def current_marks(store: TableStore) -> DataFrame:
    marks = store.read("etl_watermark")
    if marks is None:
        marks = seed_marks(store.spark, WATERMARK_TABLES, WATERMARK_SEED)
    return marks


def refresh(
    store: TableStore,
    src: Sources,
    as_of: dt.datetime = DEFAULT_AS_OF,
    stop_after: str | None = None,
) -> Mart:
    """Run the whole job into ``store``; ``stop_after`` names a step to stop after."""
    with enough_tasks(store.spark, src.cust_order.count()):
        return _refresh(store, src, as_of, stop_after)


def _refresh(store: TableStore, src: Sources, as_of: dt.datetime, stop_after: str | None) -> Mart:
    spark = store.spark

    def done(step: str) -> None:
        if stop_after == step:
            raise RunStopped(f"stopped after {step}")

    clean, _ = run_cleaning(store, src.order_history, src.cust_order, as_of)
    done("cleaning")

    start, end = span_for_orders(src.cust_order, as_of)
    first = together(
        lambda: store.write("dim_date", build_dim_date(spark, start, end)),
        lambda: write_country(store, src),
        lambda: write_language(store, src),
        lambda: write_shipping(store, src),
        lambda: write_author(store, src),
    )
    dim_date, dim_country, dim_language, dim_shipping, dim_author = first
    calendar = Calendar(dim_date, start, end)
    (dim_book, _), dim_customer = together(
        lambda: write_book(store, src, dim_language),
        lambda: write_customer(store, src, dim_country, as_of),
    )
    done("dimensions")

    write_bridge(store, src, dim_book, dim_author)
    done("bridge")

    marks = current_marks(store)
    order_mark = read_mark(marks, "cust_order") or WATERMARK_SEED

    def sales() -> None:
        # From the seed on: orders that arrive late, for any earlier day, load with the next run.
        lines = unseen_lines(store, src.order_line, src.cust_order)
        load_fact_orders(store, lines, src.cust_order, dim_book, dim_customer, dim_shipping,
                         calendar, WATERMARK_SEED, loaded_at=as_of, all_unseen=True)
        store.compact("fact_orders", MAX_FACT_SEGMENTS, partition_by=["order_month"])

    def lifecycle() -> None:
        staged = stage_lifecycle(clean, src.cust_order)
        load_fact_order_history(store, staged, dim_customer, dim_shipping, calendar, as_of)

    if stop_after == "fact_orders":
        sales()
        done("fact_orders")
    together(sales, lifecycle)
    done("fact_order_history")

    store.write("etl_watermark", advance_marks(marks, mark_candidates(store, clean, order_mark)))
    done("watermarks")
    return Mart(store)


def mark_candidates(store: TableStore, clean: DataFrame, order_mark: dt.datetime) -> DataFrame:
    """New mark values: newest loaded order date, newest clean event time.

    The order candidate is read from the published fact (only the months
    since the old mark), so it is right even when the fact was published by
    an earlier, interrupted run.
    """
    month = order_mark.year * 100 + order_mark.month
    fact = store.read("fact_orders").where(F.col("order_month") >= F.lit(month))
    newest_order = fact.agg(F.max("date_sk").alias("_k")).select(
        F.lit("cust_order").alias("table_name"),
        F.make_date(F.floor(F.col("_k") / 10000).cast("int"), (F.floor(F.col("_k") / 100) % 100).cast("int"),
                    (F.col("_k") % 100).cast("int")).cast("timestamp_ntz").alias("candidate"),
    )
    newest_event = clean.agg(F.max("status_date").alias("candidate")).select(
        F.lit("order_history").alias("table_name"), "candidate"
    )
    return newest_order.unionByName(newest_event)


def table_counts(store: TableStore, tables: tuple[str, ...] = MART_TABLES) -> DataFrame:
    """One row per table with its published row count, computed in one job."""
    parts = [
        store.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in tables
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


_PUBLISHED: dict[tuple, str] = {}
_MARTS: dict[str, Mart] = {}


def _mart_key(spark: SparkSession, source_dir: str, as_of: dt.datetime) -> tuple:
    files = tuple(files_state(spark, source_path(source_dir, table)) for table in SOURCE_TABLES)
    return spark.sparkContext.applicationId, source_dir.rstrip("/"), as_of, files


def published_mart(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> Mart:
    """The mart refreshed from ``source_dir`` at ``as_of`` in this application.

    Reports read the published tables, as they would in production; the mart
    is built by one refresh the first time it is asked for, and again once the
    source files have changed.
    """
    key = _mart_key(spark, source_dir, as_of)
    root = _PUBLISHED.get(key)
    if root is not None and root in _MARTS:
        return _MARTS[root]
    if root is not None:
        store = TableStore(spark, root)
        if all(store.exists(t) for t in MART_TABLES):
            return _MARTS.setdefault(root, Mart(store))
    store = scratch_store(spark, "mart")
    mart = refresh(store, Sources(spark, source_dir), as_of)
    _PUBLISHED[key] = store.root
    return _MARTS.setdefault(store.root, mart)


# ------------------------------------------------------------- jobs

def refresh_mart(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One run from an empty mart; the row count of each written table."""
    store = scratch_store(spark, "mart")
    refresh(store, Sources(spark, source_dir), as_of)
    _PUBLISHED[_mart_key(spark, source_dir, as_of)] = store.root
    return table_counts(store)


def resume_after_stop(
    spark: SparkSession, source_dir: str, stop_after: str, as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run, stop after ``stop_after``, run again with the same inputs; report counts."""
    store = scratch_store(spark, "mart")
    src = Sources(spark, source_dir)
    try:
        refresh(store, src, as_of, stop_after=stop_after)
    except RunStopped:
        pass
    refresh(store, src, as_of)
    return table_counts(store)
