"""Source stewardship: checks and matching that run before anything is published.

* ``flag_corrupt_text``: damaged text in name columns, fed to a quarantine;
* ``validate_constraints``: key, not-null and reference violations;
* ``check_declared_lengths``: text longer than the operational schema allows;
* ``ingest_source_tables``: land the raw files as typed tables, strictly;
* ``duplicate_customer_candidates`` / ``duplicate_books_by_isbn``: records
  entered more than once, by a normalised key;
* ``customer_entity_resolution``: shoppers grouped into real customers through
  shared e-mails and addresses, transitively.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.dates import ts_literal
from martlet.functions.text import email_key, isbn_key, text_defect
from martlet.operators.graph import connected_components
from martlet.operators.transforms import convert_types
from martlet.plans.common import DEFAULT_AS_OF, scratch_store
from martlet.sources.reader import Sources, read_table, source_path
from martlet.sources.schemas import DECLARED_LENGTHS, SOURCE_SCHEMAS, SOURCE_TABLES

# Name columns checked for damaged text: (table, column).
TEXT_COLUMNS = (
    ("country", "country_name"),
    ("author", "author_name"),
    ("book", "title"),
    ("book", "publisher_name"),
    ("shopper", "first_name"),
    ("shopper", "last_name"),
    ("address", "street_name"),
    ("address", "city"),
)

# Primary keys: (constraint table, key columns).
PRIMARY_KEYS = (
    ("author", ["author_id"]),
    ("book", ["book_id"]),
    ("shopper", ["customer_id"]),
    ("address", ["address_id"]),
    ("cust_order", ["order_id"]),
    ("order_line", ["line_id"]),
    ("order_history", ["history_id"]),
    ("book_author", ["book_id", "author_id"]),
    ("customer_address", ["customer_id", "address_id"]),
)

# References: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("book", "language_id", "book_language", "language_id"),
    ("book_author", "book_id", "book", "book_id"),
    ("book_author", "author_id", "author", "author_id"),
    ("address", "country_id", "country", "country_id"),
    ("customer_address", "customer_id", "shopper", "customer_id"),
    ("customer_address", "address_id", "address", "address_id"),
    ("cust_order", "customer_id", "shopper", "customer_id"),
    ("cust_order", "shipping_method_id", "shipping_method", "method_id"),
    ("order_line", "order_id", "cust_order", "order_id"),
    ("order_line", "book_id", "book", "book_id"),
    ("order_history", "order_id", "cust_order", "order_id"),
)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def corrupt_text(src: Sources) -> DataFrame:
    """One row per damaged non-NULL value with its first defect."""
    parts = []
    for table, column in TEXT_COLUMNS:
        df = src.table(table)
        first = df.columns[0]
        parts.append(df.select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col(first).cast("long").alias("row_id"), F.col(column).alias("value"),
            text_defect(F.col(column)).alias("reason"),
        ).where(F.col("reason").isNotNull()))
    return _union(parts)


def constraint_violations(src: Sources) -> DataFrame:
    """Violations per key, not-null and reference constraint, zeros included."""
    parts = []
    for table, keys in PRIMARY_KEYS:
        df = src.table(table)
        parts.append(df.agg(
            (F.count(F.lit(1)) - F.count_distinct(*[F.col(k) for k in keys])).alias("violations")
        ).select(F.lit(f"pk_{table}").alias("constraint_name"), "violations"))
    history = src.order_history
    parts.append(history.agg(F.count_if(
        F.col("order_id").isNull() | F.col("status_id").isNull() | F.col("status_date").isNull()
    ).alias("violations")).select(F.lit("nn_order_history").alias("constraint_name"), "violations"))
    for child, col, parent, parent_col in FOREIGN_KEYS:
        orphans = src.table(child).where(F.col(col).isNotNull()).join(
            src.table(parent).select(F.col(parent_col).alias(col)), col, "left_anti"
        )
        parts.append(orphans.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(f"fk_{child}_{col}").alias("constraint_name"), "violations"
        ))
    return _union(parts).select("constraint_name", F.col("violations").cast("long"))


def declared_length_report(src: Sources) -> DataFrame:
    """Longest value (in characters) and overflow count per declared text column."""
    parts = []
    for table, column, limit in DECLARED_LENGTHS:
        size = F.length(F.col(column))
        parts.append(src.table(table).agg(
            F.max(size).cast("int").alias("max_length"), F.count_if(size > limit).alias("over_limit")
        ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                 "max_length", F.col("over_limit").cast("long")))
    return _union(parts)


def cast_to_declared(src: Sources, table: str) -> DataFrame:
    """A source table whose text columns are checked against their declared lengths."""
    return convert_types(src.table(table), {}, {c: limit for t, c, limit in DECLARED_LENGTHS if t == table})


def shopper_email_groups(shopper: DataFrame) -> DataFrame:
    """Shoppers whose e-mail key is shared with another shopper."""
    keyed = shopper.select("customer_id", email_key(F.col("email")).alias("email_key")).where(
        F.col("email_key").isNotNull()
    )
    sizes = keyed.groupBy("email_key").agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") > 1)
    return keyed.join(sizes, "email_key").select("customer_id", "email_key", "group_size")


def isbn_groups(book: DataFrame) -> DataFrame:
    """Books whose normalised ISBN is shared with another book."""
    keyed = book.select("book_id", isbn_key(F.col("isbn13")).alias("isbn_key"), "title").where(
        F.col("isbn_key").isNotNull()
    )
    sizes = keyed.groupBy("isbn_key").agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") > 1)
    return keyed.join(sizes, "isbn_key").select("book_id", "isbn_key", "group_size", "title")


def customer_entities(shopper: DataFrame, customer_address: DataFrame) -> DataFrame:
    """Each shopper's entity: the smallest customer id linked to it, and the entity size."""
    nodes = shopper.select(F.col("customer_id").alias("node")).distinct()
    by_email = shopper.select(
        F.col("customer_id").alias("node"), F.concat(F.lit("e:"), email_key(F.col("email"))).alias("group")
    ).where(F.col("group").isNotNull())
    by_address = customer_address.join(shopper.select("customer_id"), "customer_id", "left_semi").select(
        F.col("customer_id").alias("node"), F.concat(F.lit("a:"), F.col("address_id").cast("string")).alias("group")
    )
    components = connected_components(nodes, by_email.unionByName(by_address))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("entity_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("entity_id"), "entity_size"
    )


# ------------------------------------------------------------ jobs

def flag_corrupt_text(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Damaged name values, written to the text quarantine with their reason."""
    flagged = corrupt_text(Sources(spark, source_dir))
    store = scratch_store(spark, "stewardship")
    store.write("text_quarantine", flagged.withColumn("quarantine_date", ts_literal(as_of)))
    return store.read("text_quarantine").drop("quarantine_date")


def validate_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations per source constraint."""
    return constraint_violations(Sources(spark, source_dir))


def check_declared_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Longest value and overflow count per declared text column."""
    return declared_length_report(Sources(spark, source_dir))


def ingest_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the twelve sources as typed tables; report the rows read per table.

    Every file is checked against its declaration before the first table is
    written, so a mismatch lands nothing.
    """
    frames = {t: read_table(spark, source_path(source_dir, t), SOURCE_SCHEMAS[t]) for t in SOURCE_TABLES}
    store = scratch_store(spark, "landing")
    parts = []
    for table, df in frames.items():
        landed = store.write(table, df)
        parts.append(landed.agg(F.count(F.lit(1)).alias("rows_read")).select(
            F.lit(table).alias("table_name"), "rows_read"
        ))
    return _union(parts)


def duplicate_customer_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shoppers sharing an e-mail after trimming blanks and ignoring case."""
    return shopper_email_groups(Sources(spark, source_dir).shopper)


def duplicate_books_by_isbn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Books sharing an ISBN after removing hyphens and blanks."""
    return isbn_groups(Sources(spark, source_dir).book)


def customer_entity_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shoppers grouped into real customers through shared e-mails and addresses."""
    src = Sources(spark, source_dir)
    return customer_entities(src.shopper, src.customer_address)
