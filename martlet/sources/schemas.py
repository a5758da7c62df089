"""Declared schemas of the source tables and of the mart tables.

Every source is read against these declarations and never inferred. String
columns also carry the maximum length that the operational database declares
for them; ``check_declared_lengths`` reports values beyond it.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "country": _schema(("country_id", _L), ("country_name", _S)),
    "book_language": _schema(("language_id", _L), ("language_code", _S), ("language_name", _S)),
    "shipping_method": _schema(("method_id", _L), ("method_name", _S), ("cost", _MONEY)),
    "author": _schema(("author_id", _L), ("author_name", _S)),
    "book": _schema(
        ("book_id", _L), ("title", _S), ("isbn13", _S), ("language_id", _L),
        ("num_pages", _I), ("publication_date", _D), ("publisher_name", _S),
    ),
    "book_author": _schema(("book_id", _L), ("author_id", _L)),
    "shopper": _schema(("customer_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S)),
    "address": _schema(
        ("address_id", _L), ("street_number", _S), ("street_name", _S), ("city", _S), ("country_id", _L),
    ),
    "customer_address": _schema(("customer_id", _L), ("address_id", _L), ("status_id", _I)),
    "cust_order": _schema(
        ("order_id", _L), ("order_date", _D), ("customer_id", _L), ("shipping_method_id", _L),
    ),
    "order_line": _schema(
        ("line_id", _L), ("order_id", _L), ("book_id", _L), ("price", _MONEY), ("quantity", _I),
    ),
    "order_history": _schema(
        ("history_id", _L), ("order_id", _L), ("status_id", _I), ("status_date", _TS),
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

# Maximum lengths, in characters, that the operational database declares for
# the text columns: (table, column, limit).
DECLARED_LENGTHS: tuple[tuple[str, str, int], ...] = (
    ("country", "country_name", 200),
    ("book_language", "language_code", 8),
    ("book_language", "language_name", 50),
    ("shipping_method", "method_name", 100),
    ("author", "author_name", 400),
    ("book", "title", 400),
    ("book", "isbn13", 13),
    ("book", "publisher_name", 1000),
    ("shopper", "first_name", 200),
    ("shopper", "last_name", 200),
    ("shopper", "email", 350),
    ("address", "street_number", 10),
    ("address", "street_name", 200),
    ("address", "city", 100),
)

QUARANTINE_SCHEMA = _schema(
    ("history_id", _L), ("order_id", _L), ("status_id", _I), ("status_date", _TS),
    ("reject_reason", _S), ("quarantine_date", _TS),
)

WATERMARK_SCHEMA = _schema(("table_name", _S), ("last_load_date", _TS))

CORRECTION_SCHEMA = _schema(
    ("line_id", _L), ("order_id", _L), ("book_sk", _L), ("customer_sk", _L), ("shipping_sk", _L), ("date_sk", _I),
    ("change", _S), ("quantity_change", _I), ("revenue_change", T.DecimalType(16, 2)), ("corrected_at", _TS),
)

FACT_ORDERS_COLUMNS = (
    "order_line_sk", "order_id", "line_id", "book_sk", "customer_sk", "shipping_sk",
    "date_sk", "price", "quantity", "total_revenue",
)

FACT_ORDER_HISTORY_COLUMNS = (
    "history_sk", "history_id", "order_id", "customer_sk", "shipping_sk",
    "order_received_sk", "pending_delivery_sk", "in_progress_sk", "delivered_sk",
    "cancelled_sk", "returned_sk", "days_pending", "days_to_ship", "days_to_deliver",
    "total_order_days", "is_cancelled", "current_status",
)

DIM_CUSTOMER_COLUMNS = (
    "customer_sk", "customer_id", "first_name", "last_name", "email", "address_id",
    "street_number", "street_name", "city", "country_sk", "status_id", "start_date", "end_date",
)
