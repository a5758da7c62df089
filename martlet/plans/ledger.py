"""Account for every source row after a refresh: loaded into the mart, or left out for one stated reason.

The outcomes are worked out from the source tables alone and then compared
with the tables as the refresh wrote them, so a row that the mart lost or
invented shows as a difference and nothing is published.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.status import RECEIVED
from martlet.operators.exchanges import enough_tasks
from martlet.plans import cleaning
from martlet.plans.mart import Mart, published_mart
from martlet.sources.reader import Sources

LOADED = "loaded"
# The mart table that holds the loaded rows of each source table.
TARGETS = {
    "order_history": "order_history_clean", "order_line": "fact_orders", "cust_order": "fact_order_history",
    "book": "dim_book", "book_author": "author_book", "customer_address": "dim_customer",
}
# The cleaning rules in their order, by the reason that the quarantine states.
RULES = (
    cleaning.REASON_NULL, cleaning.REASON_ORPHAN, cleaning.REASON_INVALID_STATUS, "Temporal violation",
    cleaning.REASON_FUTURE, cleaning.REASON_DUPLICATE,
)


def cleaning_rule(reason: str) -> Column:
    """The number of the cleaning rule that a column of reject reasons states."""
    return F.coalesce(*(F.when(F.col(reason).startswith(text), n) for n, text in enumerate(RULES, 1)))


class RowsUnaccounted(RuntimeError):
    """Source rows and mart rows do not add up."""


def _known(df: DataFrame, parent: DataFrame, key: str, marker: str) -> DataFrame:
    """``df`` with a marker that is NULL where ``parent`` lacks the key."""
    return df.join(parent.select(key, F.lit(True).alias(marker)), key, "left")


def _counted(rows: DataFrame, outcome: Column) -> DataFrame:
    """(outcome, source_rows) of rows that each stand for ``n`` copies, of which one is loaded."""
    spread = rows.select(F.explode(F.when(outcome == LOADED, F.array(
        F.struct(F.lit(LOADED).alias("outcome"), F.lit(1).cast("long").alias("n")),
        F.struct(F.lit("repeated").alias("outcome"), (F.col("n") - 1).alias("n")))).otherwise(
        F.array(F.struct(outcome.alias("outcome"), F.col("n"))))).alias("o"))
    return spread.groupBy("o.outcome").agg(F.sum("o.n").alias("source_rows")).where("source_rows > 0")


def row_outcomes(src: Sources, mart: Mart) -> DataFrame:
    """(source_table, outcome, source_rows): the first outcome that applies to each row of six source tables.

    The quarantine of the refresh states why events were rejected; everything
    else follows from the sources. Copies are counted before they meet another table.
    """
    one = F.count(F.lit(1)).alias("n")
    rule = F.concat(F.lit("rule "), cleaning_rule("reject_reason").cast("string"))
    rejected = mart.order_history_quarantine.groupBy(rule.alias("outcome")).agg(one)
    others = src.order_history.agg(one).unionByName(rejected.select((-F.col("n")).alias("n"))).agg(F.sum("n").alias("n"))
    events = rejected.unionByName(others.select(F.lit(LOADED).alias("outcome"), "n"))

    lines = _known(src.order_line.groupBy("line_id", "order_id").agg(one), src.cust_order, "order_id", "order")
    received = mart.order_history_clean.groupBy("order_id").agg(F.max(F.col("status_id") == RECEIVED).alias("received"))
    orders = src.cust_order.select("order_id", F.lit(1).cast("long").alias("n")).join(received, "order_id", "left")
    books = _known(src.book.select("language_id", "book_id"), src.book_language, "language_id", "language")
    pairs = _known(_known(src.book_author.groupBy("book_id", "author_id").agg(one), books.where("language"), "book_id", "book"),
                   src.author, "author_id", "author")
    links = _known(_known(src.customer_address, src.shopper, "customer_id", "customer"), src.address, "address_id", "address")

    def first(**missing: str) -> Column:
        """The outcome of the first NULL marker, else loaded."""
        return F.coalesce(*(F.when(F.col(marker).isNull(), why) for marker, why in missing.items()), F.lit(LOADED))

    single = F.lit(1).cast("long").alias("n")
    parts = {
        "order_history": events.select("outcome", F.col("n").alias("source_rows")).where("source_rows > 0"),
        "order_line": _counted(lines, first(order="no order")),
        "cust_order": _counted(orders, F.when(F.col("received").isNull(), "no clean event").when(
            ~F.col("received"), "no received date").otherwise(LOADED)),
        "book": _counted(books.select("*", single), first(language="unknown language")),
        "book_author": _counted(pairs, first(book="unknown book", author="unknown author")),
        "customer_address": _counted(links.select("*", single), first(customer="unknown customer", address="unknown address")),
    }
    out = None
    for table, part in parts.items():
        named = part.select(F.lit(table).alias("source_table"), "outcome", F.col("source_rows").cast("long").alias("source_rows"))
        out = named if out is None else out.unionByName(named)
    return out


def write_ledger(src: Sources, mart: Mart) -> DataFrame:
    """Publish the ledger in the mart; raise :class:`RowsUnaccounted` if it disagrees with the source or mart tables."""
    store = mart.store
    with enough_tasks(store.spark, src.cust_order.count()):
        version = store.stage("source_row_ledger", row_outcomes(src, mart).repartition(1))
    staged = store.read_segment("source_row_ledger", version)
    total, loaded = {}, {}
    for row in staged.collect():  # a few outcomes for each of six tables
        total[row["source_table"]] = total.get(row["source_table"], 0) + row["source_rows"]
        if row["outcome"] == LOADED:
            loaded[row["source_table"]] = row["source_rows"]
    wrong = []
    for table, target in TARGETS.items():
        for what, expected, found in (("source", src.table(table).count(), total.get(table, 0)),
                                      (target, mart.table(target).count(), loaded.get(table, 0))):
            if expected != found:
                wrong.append(f"{table}: {found} rows accounted for, {expected} in {what}")
    if wrong:
        raise RowsUnaccounted("; ".join(wrong))
    store.publish("source_row_ledger", version)
    return staged


def account_for_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many rows of each source table a refresh loaded, and why it left out the others."""
    return write_ledger(Sources(spark, source_dir), published_mart(spark, source_dir))
