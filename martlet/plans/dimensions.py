"""The bookstore's dimensions and the book-author bridge.

* country and author: slowly changing type 1 on the name;
* language and shipping method: insert-only (a changed cost is ignored);
* book: type 1 on title, ISBN, pages and publication date, while publisher and
  language keep the values they were first loaded with;
* customer: versioned per (customer, address), type 1 on names and e-mail,
  type 2 on the street address;
* author_book: the many-to-many bridge, insert-only on the pair.

Every function takes the current dimension (None before the first load) and
returns the next version; the ``load_*`` jobs run a first load into a fresh
store, write the table and return it as read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.functions.text import null_default
from martlet.operators.dimensions import (
    classify_versioned, load_insert_only, load_scd1, load_scd2, load_scd2_single_version,
)
from martlet.operators.lookups import lookup, require_resolved, split_matched
from martlet.operators.transforms import convert_types
from martlet.plans.common import DEFAULT_AS_OF, scratch_store
from martlet.sources.reader import Sources
from martlet.sources.schemas import DIM_CUSTOMER_COLUMNS
from martlet.sources.store import TableStore

UNKNOWN = "Unknown"
CUSTOMER_KEYS = ["customer_id", "address_id"]
CUSTOMER_TYPE1 = ["first_name", "last_name", "email"]
CUSTOMER_TYPE2 = ["street_number", "street_name", "city"]
BOOK_TYPE1 = ["title", "isbn13", "num_pages", "publication_date"]
ACTIVE = 1

# Declared lengths, in characters, of the variant customer table's text columns.
FLAGGED_CUSTOMER_LENGTHS = {"first_name": 255, "last_name": 255, "email": 255, "city": 100}


def country_dimension(dim: DataFrame | None, country: DataFrame) -> DataFrame:
    rows = country.select("country_id", "country_name")
    return load_scd1(dim, rows, ["country_id"], ["country_name"], "country_sk").select(
        "country_sk", "country_id", "country_name"
    )


def language_dimension(dim: DataFrame | None, book_language: DataFrame) -> DataFrame:
    rows = book_language.select("language_id", "language_code", "language_name")
    return load_insert_only(dim, rows, ["language_id"], "language_sk").select(
        "language_sk", "language_id", "language_code", "language_name"
    )


def shipping_dimension(dim: DataFrame | None, shipping_method: DataFrame) -> DataFrame:
    rows = shipping_method.select("method_id", "method_name", "cost")
    return load_insert_only(dim, rows, ["method_id"], "shipping_sk").select(
        "shipping_sk", "method_id", "method_name", "cost"
    )


def author_dimension(dim: DataFrame | None, author: DataFrame) -> DataFrame:
    """Authors by id; a missing name becomes 'Unknown', other text is kept exactly."""
    rows = author.select("author_id", null_default(F.col("author_name"), UNKNOWN).alias("author_name"))
    return load_scd1(dim, rows, ["author_id"], ["author_name"], "author_sk").select(
        "author_sk", "author_id", "author_name"
    )


def book_rows(book: DataFrame, dim_language: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Books with their language surrogate key, and the books whose language is unknown."""
    resolved = lookup(book, dim_language, {"language_id": "language_id"},
                      {"language_sk": "language_sk"}, "_language_found")
    ok, missing = split_matched(resolved, ["_language_found"])
    cols = ["book_id", "title", "isbn13", "language_sk", "num_pages", "publication_date", "publisher_name"]
    return ok.select(*cols), missing.select(*book.columns)


def book_dimension(
    dim: DataFrame | None, book: DataFrame, dim_language: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Next book dimension and the books rejected for an unknown language."""
    rows, rejects = book_rows(book, dim_language)
    out = load_scd1(dim, rows, ["book_id"], BOOK_TYPE1, "book_sk").select(
        "book_sk", "book_id", "title", "isbn13", "language_sk", "num_pages",
        "publication_date", "publisher_name",
    )
    return out, rejects


def customer_rows(
    shopper: DataFrame,
    customer_address: DataFrame,
    address: DataFrame,
    dim_country: DataFrame,
    active_only: bool = False,
) -> DataFrame:
    """One row per (customer, address) link found in all three tables, with country_sk.

    A country id missing from the country dimension fails the load.
    """
    links = customer_address.select(*CUSTOMER_KEYS, "status_id")
    if active_only:
        links = links.where(F.col("status_id") == ACTIVE)
    joined = (
        links.join(shopper.select("customer_id", *CUSTOMER_TYPE1), "customer_id")
        .join(address.select("address_id", *CUSTOMER_TYPE2, "country_id"), "address_id")
    )
    resolved = lookup(joined, dim_country, {"country_id": "country_id"},
                      {"country_sk": "country_sk"}, "_country_found")
    return resolved.select(
        "customer_id", *CUSTOMER_TYPE1, "address_id", *CUSTOMER_TYPE2, "country_sk", "status_id",
        "_country_found",
    )


def customer_dimension(
    dim: DataFrame | None,
    rows: DataFrame,
    as_of: dt.datetime,
) -> DataFrame:
    """Next versioned customer dimension from resolved customer rows."""
    source = rows.drop("_country_found")
    return load_scd2(
        dim, source, CUSTOMER_KEYS, CUSTOMER_TYPE1, CUSTOMER_TYPE2, "customer_sk", as_of
    ).select(*DIM_CUSTOMER_COLUMNS)


def customer_changes(dim: DataFrame, rows: DataFrame) -> DataFrame:
    """Label incoming customer rows 'new', 'changed' or 'unchanged' against the dimension.

    ``type1_changed``: a name or the e-mail differs from the pair's values;
    ``type2_changed``: the street address differs from the pair's newest
    version. Both are false for new pairs; comparisons are NULL-safe and exact.
    """
    flags = classify_versioned(
        dim, rows.drop("_country_found"), CUSTOMER_KEYS, CUSTOMER_TYPE1, CUSTOMER_TYPE2,
        "customer_sk", "end_date",
    )
    t1, t2 = F.col("type1_changed"), F.col("type2_changed")
    return flags.select(
        *CUSTOMER_KEYS,
        F.when(~F.col("_exists"), F.lit("new")).when(t1 | t2, F.lit("changed"))
        .otherwise(F.lit("unchanged")).alias("change"),
        t1.alias("type1_changed"), t2.alias("type2_changed"),
    )


def one_address_per_customer(rows: DataFrame) -> DataFrame:
    """Reduce customer rows to one per customer: the lowest active address, else the lowest."""
    w = Window.partitionBy("customer_id").orderBy(
        (F.col("status_id") != ACTIVE).cast("int"), F.col("address_id")
    )
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def customer_dimension_by_customer(
    dim: DataFrame | None, rows: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """Customer dimension keyed on the customer alone, one current version each.

    An address change wins over a name change: the current version is closed
    with status 2 and a new version carries every incoming value. A name or
    e-mail change alone overwrites the current version only.
    """
    source = one_address_per_customer(rows.drop("_country_found"))
    return load_scd2_single_version(
        dim, source, "customer_id", CUSTOMER_TYPE1, ["address_id", *CUSTOMER_TYPE2, "country_sk"],
        "customer_sk", as_of,
    ).select(*DIM_CUSTOMER_COLUMNS)


def bridge_rows(
    book_author: DataFrame, dim_book: DataFrame, dim_author: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Resolved (book_sk, author_sk) pairs, and the link rows that do not resolve."""
    with_book = lookup(book_author, dim_book, {"book_id": "book_id"}, {"book_sk": "book_sk"}, "_book_found")
    both = lookup(with_book, dim_author, {"author_id": "author_id"}, {"author_sk": "author_sk"},
                  "_author_found")
    ok, missing = split_matched(both, ["_book_found", "_author_found"])
    return ok.select("book_sk", "author_sk").distinct(), missing.select(*book_author.columns)


def author_book_bridge(
    bridge: DataFrame | None, book_author: DataFrame, dim_book: DataFrame, dim_author: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Next bridge (existing pairs plus unseen resolved pairs) and the rejects."""
    pairs, rejects = bridge_rows(book_author, dim_book, dim_author)
    if bridge is None:
        return pairs, rejects
    unseen = pairs.join(bridge, ["book_sk", "author_sk"], "left_anti")
    return bridge.unionByName(unseen), rejects


# ---------------------------------------------------------------- table jobs

def write_country(store: TableStore, src: Sources) -> DataFrame:
    return store.write("dim_country", country_dimension(store.read("dim_country"), src.country))


def write_language(store: TableStore, src: Sources) -> DataFrame:
    return store.write("dim_language", language_dimension(store.read("dim_language"), src.book_language))


def write_shipping(store: TableStore, src: Sources) -> DataFrame:
    return store.write(
        "dim_shipping_method", shipping_dimension(store.read("dim_shipping_method"), src.shipping_method)
    )


def write_author(store: TableStore, src: Sources) -> DataFrame:
    return store.write("dim_author", author_dimension(store.read("dim_author"), src.author))


def write_book(store: TableStore, src: Sources, dim_language: DataFrame) -> tuple[DataFrame, DataFrame]:
    dim, rejects = book_dimension(store.read("dim_book"), src.book, dim_language)
    written = store.write("dim_book", dim)
    return written, store.write("dim_book_rejects", rejects)


def write_customer(
    store: TableStore, src: Sources, dim_country: DataFrame, as_of: dt.datetime
) -> DataFrame:
    rows = customer_rows(src.shopper, src.customer_address, src.address, dim_country).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        require_resolved(rows, ["_country_found"], "dim_customer country")
        return store.write("dim_customer", customer_dimension(store.read("dim_customer"), rows, as_of))
    finally:
        rows.unpersist()


def write_flagged_customer(
    store: TableStore, src: Sources, dim_country: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """Load the variant customer dimension: active links only, its open versions flagged current.

    Changes apply as in :func:`customer_dimension`. A text longer than its
    column in this table, or an unknown country, fails the load before it writes.
    """
    rows = customer_rows(src.shopper, src.customer_address, src.address, dim_country, active_only=True).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        require_resolved(rows, ["_country_found"], "dim_customer_flagged country")
        checked = convert_types(rows.drop("_country_found"), {}, FLAGGED_CUSTOMER_LENGTHS)
        old = store.read("dim_customer_flagged")
        dim = load_scd2(None if old is None else old.drop("is_current"), checked, CUSTOMER_KEYS,
                        CUSTOMER_TYPE1, CUSTOMER_TYPE2, "customer_sk", as_of)
        return store.write("dim_customer_flagged", dim.select(
            "customer_sk", "customer_id", *CUSTOMER_TYPE1, "address_id", *CUSTOMER_TYPE2, "country_sk", "start_date",
            "end_date", F.col("end_date").isNull().alias("is_current")))
    finally:
        rows.unpersist()


def write_bridge(
    store: TableStore, src: Sources, dim_book: DataFrame, dim_author: DataFrame
) -> tuple[DataFrame, DataFrame]:
    bridge, rejects = author_book_bridge(store.read("author_book"), src.book_author, dim_book, dim_author)
    written = store.write("author_book", bridge)
    return written, store.write("author_book_rejects", rejects)


# ---------------------------------------------------------------- first loads

def load_dim_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load of the country dimension."""
    return write_country(scratch_store(spark, "dim"), Sources(spark, source_dir))


def load_dim_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load of the book-language dimension."""
    return write_language(scratch_store(spark, "dim"), Sources(spark, source_dir))


def load_dim_shipping_method(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load of the shipping-method dimension."""
    return write_shipping(scratch_store(spark, "dim"), Sources(spark, source_dir))


def load_dim_author(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load of the author dimension."""
    return write_author(scratch_store(spark, "dim"), Sources(spark, source_dir))


def load_dim_book(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load of the book dimension, languages resolved to surrogate keys."""
    store, src = scratch_store(spark, "dim"), Sources(spark, source_dir)
    dim, _ = write_book(store, src, write_language(store, src))
    return dim


def load_dim_customer(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """First load of the versioned customer dimension."""
    store, src = scratch_store(spark, "dim"), Sources(spark, source_dir)
    return write_customer(store, src, write_country(store, src), as_of)


def load_author_book_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load of the book-author bridge."""
    store, src = scratch_store(spark, "dim"), Sources(spark, source_dir)
    dim_book, _ = write_book(store, src, write_language(store, src))
    bridge, _ = write_bridge(store, src, dim_book, write_author(store, src))
    return bridge


def load_dim_customer_flagged(
    spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Variant customer dimension: active links only, each row flagged current."""
    store, src = scratch_store(spark, "dim"), Sources(spark, source_dir)
    return write_flagged_customer(store, src, write_country(store, src), as_of)
