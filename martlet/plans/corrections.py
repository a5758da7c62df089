"""Later changes to data that is already loaded: corrected lines, released events and merged records.

Loaded rows are never edited in place. A changed order line gets a correction
next to its fact row; a quarantined event that has become valid joins the clean
log; records entered more than once become one, and their removal is kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.dates import ts_literal
from martlet.functions.text import fold_case, isbn_key, trim_blanks
from martlet.operators.exchanges import enough_tasks
from martlet.operators.transforms import conditional_split, conform_to_schema, delete_by_key
from martlet.plans import cleaning
from martlet.plans.common import scratch_store
from martlet.plans.ledger import cleaning_rule
from martlet.sources.reader import Sources
from martlet.sources.schemas import CORRECTION_SCHEMA
from martlet.sources.store import TableStore

# ------------------------------------------------------------ order lines

CORRECTIONS = "fact_orders_corrections"
LINE_KEYS = ["order_id", "book_sk", "customer_sk", "shipping_sk", "date_sk"]


def correct_fact_orders(store: TableStore, lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Append one correction for each loaded line that differs from the source; return the new corrections.

    A line's current figures are its fact row plus all earlier corrections, so
    a second run over the same source adds nothing. Lines that the fact does
    not hold are left to the next load.
    """
    fact, earlier = store.read("fact_orders"), store.read(CORRECTIONS)
    figures = ["quantity", "total_revenue"]
    current = fact.select("line_id", *LINE_KEYS, *figures, F.lit(False).alias("gone"))
    if earlier is not None:
        changes = earlier.groupBy("line_id").agg(
            F.sum("quantity_change").alias("q"), F.sum("revenue_change").alias("r"),
            F.max_by(F.col("change") == "removed", "corrected_at").alias("gone"))
        current = current.drop("gone").join(changes, "line_id", "left").select(
            "line_id", *LINE_KEYS, (F.col("quantity") + F.coalesce("q", F.lit(0))).alias("quantity"),
            (F.col("total_revenue") + F.coalesce("r", F.lit(0))).alias("total_revenue"), F.coalesce("gone", F.lit(False)).alias("gone"))
    source = lines.select("line_id", F.col("quantity").alias("new_quantity"), (F.col("price") * F.col("quantity")).alias("new_revenue"),
                          F.lit(True).alias("found")).distinct()
    compared = current.join(source, "line_id", "left").fillna(0, ["new_quantity", "new_revenue"])
    differs = (F.col("new_quantity") != F.col("quantity")) | (F.col("new_revenue") != F.col("total_revenue"))
    routed = conditional_split(compared, [
        ("removed", F.col("found").isNull() & (differs | ~F.col("gone"))), ("changed", F.col("found") & differs)],
        default="same", route_col="change").where("change != 'same'")
    found = routed.withColumns({
        "quantity_change": F.col("new_quantity") - F.col("quantity"), "revenue_change": F.col("new_revenue") - F.col("total_revenue")})
    with enough_tasks(store.spark, fact.count()):  # there are at least as many lines as orders
        version = store.stage(CORRECTIONS, conform_to_schema(found, CORRECTION_SCHEMA, {"corrected_at": ts_literal(as_of)}))
    store.publish(CORRECTIONS, version, "append")
    return store.read_segment(CORRECTIONS, version)


# ------------------------------------------------------------ events

RELEASED = "order_history_released"


def release_quarantined(store: TableStore, orders: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Judge the quarantined events again; move those that no rule rejects now into the clean log.

    Returns each quarantined row with the rule that rejected it and the rule
    that does now (NULL: released). An event is compared with the clean events
    of the same order, status and time, so the rest of the log is not judged
    again. Of identical copies one is judged; the others stay duplicates.
    """
    columns = cleaning.HISTORY_COLUMNS
    clean, quarantine = store.read("order_history_clean"), store.read("order_history_quarantine")
    twins = clean.join(quarantine.select(*cleaning.TRIPLE).distinct(), cleaning.TRIPLE, "left_semi")
    again = cleaning.label_events(quarantine.select(*columns).unionByName(twins.select(*columns)), orders, as_of)
    reason, both = F.col("reject_reason"), quarantine.select(*columns, "reject_reason", F.lit(1).alias("run")).unionByName(
        again.select(*columns, "reject_reason", F.lit(2).alias("run")))
    own = F.when(reason != cleaning.REASON_DUPLICATE, reason)  # the reason of the copy that is judged
    events = both.groupBy(*columns).agg(
        F.count_if(F.col("run") == 1).alias("rows"), F.max(F.when(F.col("run") == 1, own)).alias("before"),
        F.max(F.when(F.col("run") == 2, own)).alias("after"),
        F.max((F.col("run") == 2) & reason.isNull()).alias("valid")).where("rows > 0")
    duplicate = F.lit(cleaning.REASON_DUPLICATE)
    judged = F.struct(F.col("before"), F.when(~F.col("valid"), F.coalesce("after", duplicate)).alias("after"))
    copies = F.array_repeat(F.struct(duplicate.alias("before"), duplicate.alias("after")),
                            (F.col("rows") - F.col("before").isNotNull().cast("int")).cast("int"))
    rows = events.select(*columns, F.explode(F.when(
        F.col("before").isNotNull(), F.concat(F.array(judged), copies)).otherwise(copies)).alias("r")).select(*columns, "r.*").persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        released = rows.where("after is null").select(*columns)
        kept = rows.where("after is not null").select(
            *columns, F.col("after").alias("reject_reason"), ts_literal(as_of).alias("quarantine_date"))
        record = rows.select(*columns, cleaning_rule("before").alias("rule_before"), cleaning_rule("after").alias("rule_after"),
                             ts_literal(as_of).alias("judged_at"))
        tables = {"order_history_clean": clean.select(*columns).unionByName(released), "order_history_quarantine": kept,
                  RELEASED: record}
        versions = {table: store.stage(table, df) for table, df in tables.items()}
    finally:
        rows.unpersist()
    for table, version in versions.items():
        store.publish(table, version, "append" if table == RELEASED else "replace")
    return store.read_segment(RELEASED, versions[RELEASED]).drop("judged_at")


# ------------------------------------------------------------ records entered more than once

# Tables with duplicates: id and matching key; and the columns elsewhere that name their records.
def _text_key(column: str) -> Column:
    key = fold_case(trim_blanks(F.col(column)))
    return F.when((key != "") & ~key.contains("??"), key)


MERGED = {
    "country": ("country_id", lambda: _text_key("country_name"), [("address", "country_id")]),
    "author": ("author_id", lambda: _text_key("author_name"), [("book_author", "author_id")]),
    "book": ("book_id", lambda: isbn_key(F.col("isbn13")), [("book_author", "book_id"), ("order_line", "book_id")]),
    "shopper": ("customer_id", lambda: _text_key("email"), [("customer_address", "customer_id"), ("cust_order", "customer_id")]),
}


class RemovedRecordNamed(RuntimeError):
    """A merged table still names a record that was removed."""


def merge_duplicates(store: TableStore, src: Sources) -> DataFrame:
    """Write the sources with each group of duplicate records merged into its lowest id; return the removed records.

    All tables are staged first and published only if none of them names a
    removed record. Repeated links that merging leaves become one, active if any was.
    """
    removed, tables, counts = {}, {}, []
    for table, (key, match, references) in MERGED.items():
        keyed = src.table(table).select(F.col(key).alias("removed_id"), match().alias("match")).where("match is not null")
        first = keyed.groupBy("match").agg(F.min("removed_id").alias("surviving_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
        removed[table] = store.write(f"removed_{table}", keyed.join(first, "match").where(
            "removed_id > surviving_id").select("removed_id", "surviving_id"))
        gone = removed[table].withColumnRenamed("removed_id", key)
        tables[table] = delete_by_key(src.table(table), gone, [key])
        named = None
        for child, column in references:
            before = tables.get(child, src.table(child))
            uses = src.table(child).groupBy(F.col(column).alias("removed_id")).agg(F.count(F.lit(1)).alias("n"))
            named = uses if named is None else named.unionByName(uses)
            tables[child] = before.join(gone.withColumnRenamed(key, column), column, "left").select(
                *(F.coalesce("surviving_id", column).alias(c) if c == column else F.col(c) for c in before.columns))
        relinked = removed[table].join(named, "removed_id", "left").groupBy("removed_id", "surviving_id").agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("relinked_rows"))
        counts.append(relinked.select(F.lit(table).alias("table_name"), "removed_id", "surviving_id", "relinked_rows"))
    tables["book_author"] = tables["book_author"].distinct()
    tables["customer_address"] = tables["customer_address"].groupBy("customer_id", "address_id").agg(
        F.min("status_id").alias("status_id"))  # 1 active, 2 inactive
    versions = {table: store.stage(table, df) for table, df in tables.items()}
    for table, (key, _, references) in MERGED.items():
        for child, column in references:
            rows = store.read_segment(child, versions[child])
            if not rows.join(removed[table], rows[column] == F.col("removed_id"), "left_semi").isEmpty():
                raise RemovedRecordNamed(f"{child}.{column} names removed records of {table}")
    for table, version in versions.items():
        store.publish(table, version)
    report = counts[0]
    for part in counts[1:]:
        report = report.unionByName(part)
    return store.write("removed_records", report)


def merge_duplicate_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Countries, authors, books and shoppers entered more than once, with the record that replaces each."""
    return merge_duplicates(scratch_store(spark, "merged"), Sources(spark, source_dir))
