"""Cube-style questions over the published mart.

Every report reduces the fact first, to the grain of the dimensions it needs
(a book, a customer version, a day, a shipping method), and only then joins
those dimensions, so the large fact never fans out through a join and a hot
key (a bestseller, a corporate customer) is pre-aggregated map-side before
any shuffle. Dimension joins carry no broadcast hints: the planner broadcasts
a dimension when its measured size is under the broadcast threshold and
falls back to a shuffle join otherwise; only the calendar, whose size is
bounded by its span, is broadcast explicitly.

Money stays decimal; counts are counts, never sums of identifiers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.dates import key_month, key_to_date, key_year, real_key
from martlet.operators.cubes import money_sum, rollup_levels, share_percent, top_n_per_group
from martlet.plans.common import DEFAULT_AS_OF, scratch_store
from martlet.plans.mart import Mart, published_mart
from martlet.sources.store import TableStore

UNKNOWN = "Unknown"
EXACT_BUYERS = 2000
ROLE_KEYS = (
    ("received", "order_received_sk"),
    ("pending", "pending_delivery_sk"),
    ("in_progress", "in_progress_sk"),
    ("delivered", "delivered_sk"),
    ("cancelled", "cancelled_sk"),
    ("returned", "returned_sk"),
)


def _sales_measures() -> list[Column]:
    return [
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("quantity").alias("quantity"),
        F.count(F.lit(1)).alias("line_count"),
    ]


def _resum(names: list[str]) -> list[Column]:
    return [F.sum(n).alias(n) for n in names]


def _customer_geo(dim_customer: DataFrame) -> DataFrame:
    return dim_customer.select("customer_sk", "customer_id", "country_sk", "city")


# ------------------------------------------------------------ sales cube

def sales_by_year_method(fact: DataFrame, dim_shipping: DataFrame) -> DataFrame:
    """Price, quantity and revenue sums and line counts by order year and method."""
    reduced = fact.groupBy(key_year("date_sk").alias("year"), "shipping_sk").agg(
        F.sum("price").alias("total_price"), *_sales_measures()
    )
    named = reduced.join(dim_shipping.select("shipping_sk", "method_name"), "shipping_sk")
    return named.groupBy("year", "method_name").agg(
        money_sum("total_price"), F.sum("quantity").cast("long").alias("quantity"),
        money_sum("total_revenue"), F.sum("line_count").cast("long").alias("line_count"),
    )


def calendar_rollup(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue and units at year, quarter (of its year), month (of its year) and day."""
    by_day = fact.groupBy("date_sk").agg(
        F.sum("total_revenue").alias("total_revenue"), F.sum("quantity").alias("quantity")
    )
    days = by_day.join(F.broadcast(dim_date.select("date_sk", "year", "quarter", "month", "date")), "date_sk")
    out = rollup_levels(
        days,
        [("year", "year"), ("quarter", "quarter"), ("month", "month"), ("date", "date")],
        [money_sum("total_revenue"), F.sum("quantity").cast("long").alias("quantity")],
    )
    return out.select("level", "year", "quarter", "month", "date", "total_revenue", "quantity")


def geography(fact: DataFrame, dim_customer: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Revenue and units by country, city within country and customer version."""
    by_customer = fact.groupBy("customer_sk").agg(
        F.sum("total_revenue").alias("total_revenue"), F.sum("quantity").alias("quantity")
    )
    placed = by_customer.join(_customer_geo(dim_customer), "customer_sk")
    out = rollup_levels(
        placed,
        [("country_sk", "country"), ("city", "city"), ("customer_sk", "customer")],
        [money_sum("total_revenue"), F.sum("quantity").cast("long").alias("quantity")],
    )
    names = dim_country.select("country_sk", "country_name")
    return out.join(names, "country_sk", "left").select(
        "level", "country_sk", "country_name", "city", "customer_sk", "total_revenue", "quantity"
    )


def country_city_revenue(fact: DataFrame, dim_customer: DataFrame, dim_country: DataFrame) -> DataFrame:
    """City revenue ranked within its country, country subtotals and the grand total."""
    by_customer = fact.groupBy("customer_sk").agg(F.sum("total_revenue").alias("total_revenue"))
    placed = by_customer.join(_customer_geo(dim_customer), "customer_sk")
    out = rollup_levels(
        placed, [("country_sk", "country"), ("city", "city")], [money_sum("total_revenue")]
    )
    cities = top_n_per_group(
        out.where(F.col("level") == "city"), ["country_sk"],
        [F.col("total_revenue").desc(), F.col("city").asc_nulls_last()], n=2**31 - 1, rank_col="city_rank",
    )
    others = out.where(F.col("level") != "city").withColumn("city_rank", F.lit(None).cast("int"))
    names = dim_country.select("country_sk", "country_name")
    return cities.unionByName(others).join(names, "country_sk", "left").select(
        "level", "country_sk", "country_name", "city", "total_revenue", "city_rank"
    )


def title_by_method(
    fact_by_month: DataFrame, dim_book: DataFrame, dim_shipping: DataFrame, year: int
) -> DataFrame:
    """Title x shipping method for one order year, with an 'all' member on each side.

    Books with an equal title are one member. The year filter also prunes the
    fact's month folders.
    """
    sliced = fact_by_month.where(
        F.col("order_month").between(year * 100 + 1, year * 100 + 12)
        & F.col("date_sk").between(year * 10000 + 101, year * 10000 + 1231)
    )
    reduced = sliced.groupBy("book_sk", "shipping_sk").agg(
        F.sum("total_revenue").alias("total_revenue"), F.sum("quantity").alias("quantity")
    )
    named = reduced.join(dim_book.select("book_sk", "title"), "book_sk").join(
        dim_shipping.select("shipping_sk", "method_name"), "shipping_sk"
    )
    crossed = named.cube("title", "method_name").agg(
        money_sum("total_revenue"), F.sum("quantity").cast("long").alias("quantity"),
        F.grouping("title").alias("_gt"), F.grouping("method_name").alias("_gm"),
    )
    return crossed.select(
        "title", "method_name", (F.col("_gt") == 1).alias("all_titles"),
        (F.col("_gm") == 1).alias("all_methods"), "total_revenue", "quantity",
    )


def sales_by_book(fact: DataFrame) -> DataFrame:
    return fact.groupBy("book_sk").agg(*_sales_measures())


def author_sales(fact: DataFrame, bridge: DataFrame, dim_author: DataFrame) -> DataFrame:
    """Sales by author name through the bridge, plus a row of plain totals.

    A line counts once for each distinct author name of its book, with its
    full amount; the total row (``author_name`` NULL, ``is_total`` true)
    counts every line once, including books without an author. The bridge is
    reduced to distinct (book, name) pairs before it meets the per-book sums,
    so author rows never double count and are never rolled up.
    """
    by_book = sales_by_book(fact)
    names = bridge.join(dim_author.select("author_sk", "author_name"), "author_sk").select(
        "book_sk", "author_name"
    ).distinct()
    authors = names.join(by_book, "book_sk").groupBy("author_name").agg(
        *_resum(["total_revenue", "quantity", "line_count"])
    ).withColumn("is_total", F.lit(False))
    total = fact.agg(*_sales_measures()).select(
        F.lit(None).cast("string").alias("author_name"), "total_revenue", "quantity", "line_count",
        F.lit(True).alias("is_total"),
    )
    return authors.unionByName(total).select(
        "author_name", "is_total", F.col("total_revenue").cast("decimal(38,2)").alias("total_revenue"),
        F.col("quantity").cast("long").alias("quantity"), F.col("line_count").cast("long").alias("line_count"),
    )


def authors_filter_total(
    fact: DataFrame, bridge: DataFrame, dim_author: DataFrame, names: list[str]
) -> DataFrame:
    """Totals over lines whose book has any of the named authors, each line once.

    The filter is a semi join on the books of those authors, so a book with
    two selected co-authors is still counted a single time.
    """
    books = bridge.join(dim_author.where(F.col("author_name").isin(*names)).select("author_sk"),
                        "author_sk", "left_semi").select("book_sk")
    return fact.join(books, "book_sk", "left_semi").agg(
        money_sum("total_revenue"), F.sum("quantity").cast("long").alias("quantity"),
        F.count(F.lit(1)).alias("line_count"),
    )


def bridge_counts(bridge: DataFrame, dim_author: DataFrame) -> DataFrame:
    """Book-author pairs per author surrogate key."""
    counts = bridge.groupBy("author_sk").agg(F.count(F.lit(1)).alias("book_count"))
    return counts.join(dim_author.select("author_sk", "author_name"), "author_sk").select(
        "author_sk", "author_name", "book_count"
    )


def publisher_sales(fact: DataFrame, dim_book: DataFrame) -> DataFrame:
    """Revenue by publisher; books without one count under 'Unknown'."""
    by_book = sales_by_book(fact)
    named = by_book.join(dim_book.select("book_sk", "publisher_name"), "book_sk").withColumn(
        "publisher", F.coalesce(F.col("publisher_name"), F.lit(UNKNOWN))
    )
    return named.groupBy("publisher").agg(
        money_sum("total_revenue"), F.sum("quantity").cast("long").alias("quantity"),
        F.sum("line_count").cast("long").alias("line_count"),
    )


def top_books_per_month(fact: DataFrame, dim_book: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` books with the most units in each (year, month)."""
    units = fact.groupBy(key_year("date_sk").alias("year"), key_month("date_sk").alias("month"), "book_sk").agg(
        F.sum("quantity").cast("long").alias("units")
    )
    named = units.join(dim_book.select("book_sk", "book_id", "title"), "book_sk")
    top = top_n_per_group(named, ["year", "month"], [F.col("units").desc(), F.col("book_id").asc()], n)
    return top.select("year", "month", "rank", "book_id", "title", "units")


def _author_revenue(by_book: DataFrame, bridge: DataFrame, group: list[str]) -> DataFrame:
    return by_book.join(bridge, "book_sk").groupBy(*group, "author_sk").agg(
        F.sum("total_revenue").alias("total_revenue")
    )


def top_authors(fact: DataFrame, bridge: DataFrame, dim_author: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` authors (by id) with the highest revenue; co-authors get full amounts."""
    revenue = _author_revenue(fact.groupBy("book_sk").agg(F.sum("total_revenue").alias("total_revenue")),
                              bridge, [])
    named = revenue.join(dim_author.select("author_sk", "author_id", "author_name"), "author_sk")
    best = named.orderBy(F.col("total_revenue").desc(), F.col("author_id").asc()).limit(n)
    ranked = top_n_per_group(best, [], [F.col("total_revenue").desc(), F.col("author_id").asc()], n)
    return ranked.select("rank", "author_id", "author_name",
                         F.col("total_revenue").cast("decimal(38,2)").alias("total_revenue"))


def _sales_by_country(fact: DataFrame, dim_customer: DataFrame, keys: list[str]) -> DataFrame:
    """Revenue by country and ``keys``: reduced per customer version first."""
    reduced = fact.groupBy("customer_sk", *keys).agg(F.sum("total_revenue").alias("total_revenue"))
    placed = reduced.join(dim_customer.select("customer_sk", "country_sk"), "customer_sk")
    return placed.groupBy("country_sk", *keys).agg(F.sum("total_revenue").alias("total_revenue"))


def top_authors_per_country(
    fact: DataFrame, dim_customer: DataFrame, bridge: DataFrame, dim_author: DataFrame,
    dim_country: DataFrame, n: int = 3,
) -> DataFrame:
    by_book = _sales_by_country(fact, dim_customer, ["book_sk"])
    revenue = _author_revenue(by_book, bridge, ["country_sk"])
    named = revenue.join(dim_author.select("author_sk", "author_id", "author_name"), "author_sk")
    top = top_n_per_group(named, ["country_sk"], [F.col("total_revenue").desc(), F.col("author_id").asc()], n)
    return top.join(dim_country.select("country_sk", "country_name"), "country_sk", "left").select(
        "country_sk", "country_name", "rank", "author_id", "author_name",
        F.col("total_revenue").cast("decimal(38,2)").alias("total_revenue"),
    )


def top_languages_per_country(
    fact: DataFrame, dim_customer: DataFrame, dim_book: DataFrame, dim_language: DataFrame,
    dim_country: DataFrame, n: int = 3,
) -> DataFrame:
    by_book = _sales_by_country(fact, dim_customer, ["book_sk"])
    lang = by_book.join(dim_book.select("book_sk", "language_sk"), "book_sk").join(
        dim_language.select("language_sk", "language_id", "language_name"), "language_sk"
    )
    revenue = lang.groupBy("country_sk", "language_id", "language_name").agg(
        F.sum("total_revenue").alias("total_revenue")
    )
    top = top_n_per_group(revenue, ["country_sk"], [F.col("total_revenue").desc(), F.col("language_id").asc()], n)
    return top.join(dim_country.select("country_sk", "country_name"), "country_sk", "left").select(
        "country_sk", "country_name", "rank", "language_id", "language_name",
        F.col("total_revenue").cast("decimal(38,2)").alias("total_revenue"),
    )


def method_usage(fact: DataFrame, dim_shipping: DataFrame) -> DataFrame:
    """Distinct orders per shipping method and their share of all orders, most used first.

    An order has one shipping method, so the per-method counts add up to the
    number of distinct orders in the fact.
    """
    orders = fact.select("order_id", "shipping_sk").distinct()
    counts = orders.groupBy("shipping_sk").agg(F.count(F.lit(1)).alias("order_count"))
    named = counts.join(dim_shipping.select("shipping_sk", "method_name"), "shipping_sk")
    per_name = named.groupBy("method_name").agg(F.sum("order_count").cast("long").alias("order_count"))
    total = F.sum("order_count").over(Window.partitionBy(F.lit(1)))
    return per_name.select(
        "method_name", "order_count", share_percent(F.col("order_count"), total).alias("share")
    ).orderBy(F.col("order_count").desc(), "method_name")


def _returned_flag(fact: DataFrame, fact_history: DataFrame) -> DataFrame:
    returned = fact_history.where(F.col("current_status") == "Returned").select(
        "order_id", F.lit(True).alias("_returned")
    )
    return fact.join(returned, "order_id", "left").withColumn(
        "_returned", F.coalesce(F.col("_returned"), F.lit(False))
    )


def returned_by_book(fact: DataFrame, fact_history: DataFrame, dim_book: DataFrame) -> DataFrame:
    """Per book: revenue of lines whose order was returned, next to all its revenue."""
    flagged = _returned_flag(fact, fact_history)
    by_book = flagged.groupBy("book_sk").agg(
        F.count_if(F.col("_returned")).alias("returned_lines"),
        F.sum(F.when(F.col("_returned"), F.col("total_revenue"))).alias("returned_revenue"),
        F.sum("total_revenue").alias("total_revenue"),
    ).where(F.col("returned_lines") > 0)
    named = by_book.join(dim_book.select("book_sk", "book_id", "title"), "book_sk")
    return named.select(
        "book_id", "title", "returned_lines",
        F.col("returned_revenue").cast("decimal(38,2)").alias("returned_revenue"),
        F.col("total_revenue").cast("decimal(38,2)").alias("total_revenue"),
        F.when(F.col("total_revenue") != 0,
               F.col("returned_revenue").cast("double") / F.col("total_revenue").cast("double"))
        .alias("return_share"),
    )


def approx_buyers(fact: DataFrame, dim_customer: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buying customers per customer country and order year.

    HyperLogLog sketches merge map-side, so no group is ever gathered whole;
    ``rsd`` 0.01 keeps large estimates well inside 5% of the exact count. In a
    small group one buyer too many is already more than that, so groups of up
    to about ``EXACT_BUYERS`` are counted exactly.
    """
    pairs = fact.select("customer_sk", key_year("date_sk").alias("year")).distinct()
    placed = pairs.join(dim_customer.select("customer_sk", "customer_id", "country_sk"), "customer_sk")
    group = ["country_sk", "year"]
    estimates = placed.groupBy(*group).agg(F.approx_count_distinct("customer_id", rsd).alias("_estimate"))
    small = estimates.where(F.col("_estimate") <= EXACT_BUYERS).select(*group)
    exact = placed.join(small, group, "left_semi").groupBy(*group).agg(F.count_distinct("customer_id").alias("_exact"))
    return estimates.join(exact, group, "left").select(
        *group, F.coalesce("_exact", "_estimate").cast("double").alias("approx_buyers"))


def monthly_summaries(fact: DataFrame, dim_customer: DataFrame) -> dict[str, DataFrame]:
    """Summary rows at the grains month x customer country and month x shipping method."""
    base = fact.groupBy(key_year("date_sk").alias("year"), key_month("date_sk").alias("month"),
                        "customer_sk", "shipping_sk").agg(*_sales_measures())
    placed = base.join(dim_customer.select("customer_sk", "country_sk"), "customer_sk")
    measures = [money_sum("total_revenue"), F.sum("quantity").cast("long").alias("quantity"),
                F.sum("line_count").cast("long").alias("line_count")]
    by_country = placed.groupBy("year", "month", "country_sk").agg(*measures).select(
        F.lit("month_country").alias("grain"), "year", "month", "country_sk",
        F.lit(None).cast("long").alias("shipping_sk"), "total_revenue", "quantity", "line_count",
    )
    by_method = placed.groupBy("year", "month", "shipping_sk").agg(*measures).select(
        F.lit("month_method").alias("grain"), "year", "month", F.lit(None).cast("long").alias("country_sk"),
        "shipping_sk", "total_revenue", "quantity", "line_count",
    )
    return {"month_country": by_country, "month_method": by_method}


def write_summaries(store: TableStore, summaries: dict[str, DataFrame]) -> DataFrame:
    """Write one summary table per grain, partitioned by year; return them together."""
    out = None
    for grain, df in summaries.items():
        written = store.write(f"summary_{grain}", df, partition_by=["year"]).select(
            "grain", "year", "month", "country_sk", "shipping_sk", "total_revenue", "quantity", "line_count"
        )
        out = written if out is None else out.unionByName(written)
    return out


def language_year_sales(fact: DataFrame, dim_book: DataFrame, dim_language: DataFrame) -> DataFrame:
    """Revenue, units and lines per book language and order year."""
    reduced = fact.groupBy("book_sk", key_year("date_sk").alias("year")).agg(*_sales_measures())
    named = reduced.join(dim_book.select("book_sk", "language_sk"), "book_sk").join(
        dim_language.select("language_sk", "language_id", "language_name"), "language_sk"
    )
    return named.groupBy("language_id", "language_name", "year").agg(
        money_sum("total_revenue"), F.sum("quantity").cast("long").alias("quantity"),
        F.sum("line_count").cast("long").alias("line_count"),
    )


def author_year_sales(fact: DataFrame, bridge: DataFrame, dim_author: DataFrame) -> DataFrame:
    """Many-to-many author revenue per order year, with each year's plain total.

    As in :func:`author_sales`, a line counts once per distinct author name of
    its book; the total row of a year (``author_name`` NULL, ``is_total``
    true) counts each of the year's lines once.
    """
    by_book = fact.groupBy("book_sk", key_year("date_sk").alias("year")).agg(*_sales_measures())
    names = bridge.join(dim_author.select("author_sk", "author_name"), "author_sk").select(
        "book_sk", "author_name"
    ).distinct()
    authors = names.join(by_book, "book_sk").groupBy("author_name", "year").agg(
        *_resum(["total_revenue", "quantity", "line_count"])
    ).withColumn("is_total", F.lit(False))
    totals = by_book.groupBy("year").agg(*_resum(["total_revenue", "quantity", "line_count"])).select(
        F.lit(None).cast("string").alias("author_name"), "year", "total_revenue", "quantity", "line_count",
        F.lit(True).alias("is_total"),
    )
    return authors.unionByName(totals).select(
        "author_name", "year", "is_total", F.col("total_revenue").cast("decimal(38,2)").alias("total_revenue"),
        F.col("quantity").cast("long").alias("quantity"), F.col("line_count").cast("long").alias("line_count"),
    )


def entity_sales(fact: DataFrame, dim_customer: DataFrame, entities: DataFrame) -> DataFrame:
    """Revenue and orders per real customer (entity of linked shopper records)."""
    by_customer = fact.groupBy("customer_sk").agg(
        F.sum("total_revenue").alias("total_revenue"), F.count(F.lit(1)).alias("line_count")
    )
    orders = fact.select("customer_sk", "order_id").distinct()
    placed = (
        by_customer.join(dim_customer.select("customer_sk", "customer_id"), "customer_sk")
        .join(entities.select("customer_id", "entity_id", "entity_size"), "customer_id")
    )
    order_counts = (
        orders.join(dim_customer.select("customer_sk", "customer_id"), "customer_sk")
        .join(entities.select("customer_id", "entity_id"), "customer_id")
        .groupBy("entity_id").agg(F.count_distinct("order_id").alias("orders"))
    )
    per_entity = placed.groupBy("entity_id", "entity_size").agg(
        money_sum("total_revenue"), F.sum("line_count").cast("long").alias("line_count"),
        F.count_distinct("customer_id").alias("buying_records"),
    )
    return per_entity.join(order_counts, "entity_id").select(
        "entity_id", "entity_size", "buying_records", "orders", "line_count", "total_revenue"
    )


# -------------------------------------------------------- lifecycle cube

def lifecycle_by_status(fact_history: DataFrame) -> DataFrame:
    return fact_history.groupBy("current_status").agg(
        F.count(F.lit(1)).alias("order_count"),
        *[F.sum(c).cast("long").alias(c) for c in ("days_pending", "days_to_ship", "days_to_deliver",
                                                    "total_order_days")],
        F.sum("is_cancelled").cast("long").alias("cancelled"),
    )


def lifecycle_by_role_month(fact_history: DataFrame) -> DataFrame:
    """Lifecycle measures by (role, year, month) under each of the six date roles."""
    stacked = fact_history.select(
        F.explode(F.array(*[
            F.struct(F.lit(role).alias("role"), F.col(key).alias("key")) for role, key in ROLE_KEYS
        ])).alias("_r"),
        "days_to_deliver", "total_order_days", "is_cancelled",
    )
    keyed = stacked.select(
        F.col("_r.role").alias("role"), key_year(F.col("_r.key")).alias("year"),
        key_month(F.col("_r.key")).alias("month"), "days_to_deliver", "total_order_days", "is_cancelled",
    )
    return keyed.groupBy("role", "year", "month").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("days_to_deliver").cast("long").alias("days_to_deliver"),
        F.sum("total_order_days").cast("long").alias("total_order_days"),
        F.sum("is_cancelled").cast("long").alias("cancelled"),
    )


def cancelled_orders_drillthrough(
    fact_history: DataFrame, dim_customer: DataFrame, dim_country: DataFrame, dim_shipping: DataFrame,
    year: int, status: str = "Cancelled",
) -> DataFrame:
    """The orders behind one cube cell (status x received year), with their context."""
    cell = fact_history.where(
        (F.col("current_status") == status)
        & F.col("order_received_sk").between(year * 10000 + 101, year * 10000 + 1231)
    )
    joined = (
        cell.join(dim_customer.select("customer_sk", "customer_id", "first_name", "last_name", "city",
                                      "country_sk"), "customer_sk", "left")
        .join(dim_country.select("country_sk", "country_name"), "country_sk", "left")
        .join(dim_shipping.select("shipping_sk", "method_name"), "shipping_sk", "left")
    )
    return joined.select(
        "order_id", "history_id", "customer_id", "first_name", "last_name", "city", "country_name",
        "method_name", key_to_date("order_received_sk").alias("received_date"),
        key_to_date("cancelled_sk").alias("cancelled_date"), "total_order_days",
    )


def _stage_stats(fact_history: DataFrame, value: str, start_key: str, end_key: str) -> DataFrame:
    counted = fact_history.where(real_key(start_key) & real_key(end_key))
    return counted.groupBy("shipping_sk").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(value).alias("_sum"), F.max(value).alias("_max")
    )


def stage_time_by_method(
    fact_history: DataFrame, dim_shipping: DataFrame, value: str, start_key: str, end_key: str,
) -> DataFrame:
    """Orders, mean and maximum of one stage duration per method, over orders with both stages."""
    stats = _stage_stats(fact_history, value, start_key, end_key)
    named = stats.join(dim_shipping.select("shipping_sk", "method_name"), "shipping_sk")
    per_name = named.groupBy("method_name").agg(
        F.sum("orders").cast("long").alias("orders"), F.sum("_sum").alias("_sum"), F.max("_max").alias("_max")
    )
    return per_name.select(
        "method_name", "orders", (F.col("_sum").cast("double") / F.col("orders")).alias(f"avg_{value}"),
        F.col("_max").cast("int").alias(f"max_{value}"),
    )


def delays_by_method(fact_history: DataFrame, dim_shipping: DataFrame) -> DataFrame:
    """Each method's mean ship and delivery days next to the means over all methods."""
    ship_ok = real_key("pending_delivery_sk") & real_key("in_progress_sk")
    deliver_ok = real_key("in_progress_sk") & real_key("delivered_sk")
    stats = fact_history.groupBy("shipping_sk").agg(
        F.count_if(ship_ok).alias("_ship_n"),
        F.sum(F.when(ship_ok, F.col("days_to_ship"))).alias("_ship_sum"),
        F.count_if(deliver_ok).alias("_del_n"),
        F.sum(F.when(deliver_ok, F.col("days_to_deliver"))).alias("_del_sum"),
    )
    named = stats.join(dim_shipping.select("shipping_sk", "method_name"), "shipping_sk")
    per_name = named.groupBy("method_name").agg(*_resum(["_ship_n", "_ship_sum", "_del_n", "_del_sum"])).where(
        (F.col("_ship_n") > 0) | (F.col("_del_n") > 0)
    )
    everyone = Window.partitionBy(F.lit(1))

    def mean(total: Column, count: Column) -> Column:
        return F.when(count > 0, total.cast("double") / count)

    avg_deliver = mean(F.col("_del_sum"), F.col("_del_n"))
    overall_deliver = mean(F.sum("_del_sum").over(everyone), F.sum("_del_n").over(everyone))
    return per_name.select(
        "method_name",
        mean(F.col("_ship_sum"), F.col("_ship_n")).alias("avg_days_to_ship"),
        avg_deliver.alias("avg_days_to_deliver"),
        mean(F.sum("_ship_sum").over(everyone), F.sum("_ship_n").over(everyone)).alias("overall_days_to_ship"),
        overall_deliver.alias("overall_days_to_deliver"),
        (avg_deliver - overall_deliver).alias("delivery_delay"),
    )


# Age bands of open orders, in days since their latest event: (label, first day, last day).
AGE_BANDS = (("0-7", 0, 7), ("8-30", 8, 30), ("31-90", 31, 90), ("91+", 91, None))
OPEN_STATUSES = ("Order Received", "Pending Delivery", "Delivery In Progress")


def open_order_ageing(
    fact_history: DataFrame, dim_shipping: DataFrame, as_of: dt.datetime,
) -> DataFrame:
    """Orders still open at ``as_of`` per shipping method and age band.

    An order is open while its current status is received, pending or in
    progress; its age is the calendar days from its latest real stage date
    to ``as_of``'s date.
    """
    stage_dates = [
        F.when(real_key(key), key_to_date(key)) for key in
        ("order_received_sk", "pending_delivery_sk", "in_progress_sk", "delivered_sk", "cancelled_sk", "returned_sk")
    ]
    open_orders = fact_history.where(F.col("current_status").isin(*OPEN_STATUSES)).select(
        "shipping_sk", F.datediff(F.lit(as_of.date()), F.greatest(*stage_dates)).alias("_age")
    )
    band = None
    for label, lo, hi in AGE_BANDS:
        cond = F.col("_age") >= lo if hi is None else F.col("_age").between(lo, hi)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    banded = open_orders.withColumn("age_band", band.otherwise(F.lit("future")))
    counts = banded.groupBy("shipping_sk", "age_band").agg(
        F.count(F.lit(1)).alias("open_orders"), F.max("_age").alias("oldest_days")
    )
    named = counts.join(dim_shipping.select("shipping_sk", "method_name"), "shipping_sk")
    return named.groupBy("method_name", "age_band").agg(
        F.sum("open_orders").cast("long").alias("open_orders"), F.max("oldest_days").cast("int").alias("oldest_days")
    )


def cancellations_by_year(fact_history: DataFrame) -> DataFrame:
    by_year = fact_history.groupBy(key_year("order_received_sk").alias("year")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("is_cancelled").cast("long").alias("cancelled")
    )
    return by_year.withColumn("cancellation_rate", F.col("cancelled").cast("double") / F.col("orders"))


def delivery_by_country(fact_history: DataFrame, dim_customer: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Delivered orders per customer country with mean delivery and whole-order days."""
    delivered = fact_history.where(real_key("delivered_sk"))
    timed = real_key("in_progress_sk")
    by_customer = delivered.groupBy("customer_sk").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(timed).alias("_del_n"),
        F.sum(F.when(timed, F.col("days_to_deliver"))).alias("_del_sum"),
        F.sum("total_order_days").alias("_total_sum"),
    )
    placed = by_customer.join(dim_customer.select("customer_sk", "country_sk"), "customer_sk")
    per_country = placed.groupBy("country_sk").agg(*_resum(["_n", "_del_n", "_del_sum", "_total_sum"]))
    named = per_country.join(dim_country.select("country_sk", "country_name"), "country_sk", "left")
    return named.select(
        "country_sk", "country_name", F.col("_n").cast("long").alias("delivered_orders"),
        F.when(F.col("_del_n") > 0, F.col("_del_sum").cast("double") / F.col("_del_n")).alias("avg_days_to_deliver"),
        (F.col("_total_sum").cast("double") / F.col("_n")).alias("avg_total_order_days"),
    )


def delivery_percentiles(fact_history: DataFrame, dim_shipping: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per method.

    With ``accuracy`` A the rank error is at most orders / A, far inside 1%.
    """
    timed = fact_history.where(real_key("in_progress_sk") & real_key("delivered_sk"))
    named = timed.join(dim_shipping.select("shipping_sk", "method_name"), "shipping_sk")
    stats = named.groupBy("method_name").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("days_to_deliver", [0.5, 0.9], accuracy).alias("_q"),
    )
    return stats.select(
        "method_name", "orders", F.col("_q")[0].cast("int").alias("p50_days"),
        F.col("_q")[1].cast("int").alias("p90_days"),
    )


def drill_across(
    fact: DataFrame, fact_history: DataFrame, dim_customer: DataFrame, dim_country: DataFrame,
) -> DataFrame:
    """Revenue next to lifecycle orders and cancellations per customer country and year.

    Each fact is aggregated on its own to (country, year); the two results
    meet in a full outer join, so a pair present in one fact still shows.
    """
    customers = dim_customer.select("customer_sk", "country_sk")
    sales = (
        fact.groupBy("customer_sk", key_year("date_sk").alias("year"))
        .agg(F.sum("total_revenue").alias("total_revenue"))
        .join(customers, "customer_sk")
        .groupBy("country_sk", "year").agg(money_sum("total_revenue"))
    )
    life = (
        fact_history.groupBy("customer_sk", key_year("order_received_sk").alias("year"))
        .agg(F.count(F.lit(1)).alias("lifecycle_orders"), F.sum("is_cancelled").alias("cancelled"))
        .join(customers, "customer_sk")
        .groupBy("country_sk", "year").agg(*_resum(["lifecycle_orders", "cancelled"]))
    )
    both = sales.join(life, ["country_sk", "year"], "full")
    named = both.join(dim_country.select("country_sk", "country_name"), "country_sk", "left")
    orders = F.coalesce(F.col("lifecycle_orders"), F.lit(0)).cast("long")
    cancelled = F.coalesce(F.col("cancelled"), F.lit(0)).cast("long")
    return named.select(
        "country_sk", "country_name", "year", "total_revenue", orders.alias("lifecycle_orders"),
        cancelled.alias("cancelled"),
        F.when(orders > 0, cancelled.cast("double") / orders).alias("cancellation_rate"),
    )


# ------------------------------------------------------------ jobs

def _mart(spark, source_dir) -> Mart:
    return published_mart(spark, source_dir)


def sales_measures(spark, source_dir: str) -> DataFrame:
    """Sales measures by order year and shipping method."""
    m = _mart(spark, source_dir)
    return sales_by_year_method(m.fact_orders, m.dim_shipping_method)


def lifecycle_measures(spark, source_dir: str) -> DataFrame:
    """Lifecycle measures by current status."""
    return lifecycle_by_status(_mart(spark, source_dir).fact_order_history)


def date_hierarchy_rollup(spark, source_dir: str) -> DataFrame:
    """Revenue and units at every calendar level plus the grand total."""
    m = _mart(spark, source_dir)
    return calendar_rollup(m.fact_orders, m.dim_date)


def geography_rollup(spark, source_dir: str) -> DataFrame:
    """Revenue and units by country, city and customer version with subtotals."""
    m = _mart(spark, source_dir)
    return geography(m.fact_orders, m.dim_customer, m.dim_country)


def revenue_by_country_city(spark, source_dir: str) -> DataFrame:
    """City revenue ranked within each country, country subtotals and grand total."""
    m = _mart(spark, source_dir)
    return country_city_revenue(m.fact_orders, m.dim_customer, m.dim_country)


def slice_and_dice(spark, source_dir: str, year: int = 2024) -> DataFrame:
    """Book title x shipping method for one order year, with 'all' members."""
    m = _mart(spark, source_dir)
    return title_by_method(m.fact_orders_by_month, m.dim_book, m.dim_shipping_method, year)


def many_to_many_measures(spark, source_dir: str) -> DataFrame:
    """Sales by author name through the bridge, plus the plain totals."""
    m = _mart(spark, source_dir)
    return author_sales(m.fact_orders, m.author_book, m.dim_author)


def bridge_count(spark, source_dir: str) -> DataFrame:
    """Book-author pairs per author."""
    m = _mart(spark, source_dir)
    return bridge_counts(m.author_book, m.dim_author)


def unknown_member(spark, source_dir: str) -> DataFrame:
    """Revenue by publisher with an 'Unknown' member for books without one."""
    m = _mart(spark, source_dir)
    return publisher_sales(m.fact_orders, m.dim_book)


def top_books_by_period(spark, source_dir: str, n: int = 5) -> DataFrame:
    """The books selling the most units in each calendar month."""
    m = _mart(spark, source_dir)
    return top_books_per_month(m.fact_orders, m.dim_book, n)


def top_authors_by_revenue(spark, source_dir: str, n: int = 10) -> DataFrame:
    """The authors whose books earn the most revenue."""
    m = _mart(spark, source_dir)
    return top_authors(m.fact_orders, m.author_book, m.dim_author, n)


def top_authors_by_country(spark, source_dir: str, n: int = 3) -> DataFrame:
    """The highest-revenue authors in each customer country."""
    m = _mart(spark, source_dir)
    return top_authors_per_country(m.fact_orders, m.dim_customer, m.author_book, m.dim_author,
                                   m.dim_country, n)


def top_languages_by_country(spark, source_dir: str, n: int = 3) -> DataFrame:
    """The book languages earning the most revenue in each customer country."""
    m = _mart(spark, source_dir)
    return top_languages_per_country(m.fact_orders, m.dim_customer, m.dim_book, m.dim_language,
                                     m.dim_country, n)


def shipping_method_usage(spark, source_dir: str) -> DataFrame:
    """Distinct orders per shipping method and their share."""
    m = _mart(spark, source_dir)
    return method_usage(m.fact_orders, m.dim_shipping_method)


def returned_revenue_by_book(spark, source_dir: str) -> DataFrame:
    """Revenue per book from orders later returned, next to its total revenue."""
    m = _mart(spark, source_dir)
    return m.answer("returned_revenue", lambda: returned_by_book(m.fact_orders, m.fact_order_history, m.dim_book))


def approx_distinct_buyers_by_country(spark, source_dir: str) -> DataFrame:
    """Approximate distinct buyers per customer country and year."""
    m = _mart(spark, source_dir)
    return approx_buyers(m.fact_orders, m.dim_customer)


def materialize_aggregates(spark, source_dir: str) -> DataFrame:
    """Summary tables at month x country and month x method, written and read back."""
    m = _mart(spark, source_dir)
    return write_summaries(scratch_store(spark, "summaries"), monthly_summaries(m.fact_orders, m.dim_customer))


def revenue_by_language_and_year(spark, source_dir: str) -> DataFrame:
    """Revenue and units per book language and order year."""
    m = _mart(spark, source_dir)
    return language_year_sales(m.fact_orders, m.dim_book, m.dim_language)


def author_sales_by_year(spark, source_dir: str) -> DataFrame:
    """Author revenue per order year through the bridge, with yearly totals."""
    m = _mart(spark, source_dir)
    return author_year_sales(m.fact_orders, m.author_book, m.dim_author)


def revenue_by_customer_entity(spark, source_dir: str) -> DataFrame:
    """Revenue per real customer, after linking shopper records entered more than once."""
    from martlet.plans.stewardship import customer_entities
    from martlet.sources.reader import Sources

    m, src = _mart(spark, source_dir), Sources(spark, source_dir)
    return entity_sales(m.fact_orders, m.dim_customer, customer_entities(src.shopper, src.customer_address))


def role_playing_dates(spark, source_dir: str) -> DataFrame:
    """Lifecycle measures by month under each date role."""
    return lifecycle_by_role_month(_mart(spark, source_dir).fact_order_history)


def order_drillthrough(spark, source_dir: str, year: int = 2024) -> DataFrame:
    """The cancelled orders received in one year, with customer, place and method."""
    m = _mart(spark, source_dir)
    return cancelled_orders_drillthrough(m.fact_order_history, m.dim_customer, m.dim_country,
                                         m.dim_shipping_method, year)


def stuck_order_ageing(spark, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Orders still open at the run time, by shipping method and days since their latest event."""
    m = _mart(spark, source_dir)
    return open_order_ageing(m.fact_order_history, m.dim_shipping_method, as_of)


def text_quarantine_summary(spark, source_dir: str) -> DataFrame:
    """Damaged-text flags per table, column and reason."""
    from martlet.plans.stewardship import corrupt_text
    from martlet.sources.reader import Sources

    flagged = corrupt_text(Sources(spark, source_dir))
    return flagged.groupBy("table_name", "column_name", "reason").agg(
        F.count(F.lit(1)).alias("flagged_values"), F.count_distinct("value").alias("distinct_values")
    )


def pending_time(spark, source_dir: str) -> DataFrame:
    """Average and longest days from received to pending delivery, per method."""
    m = _mart(spark, source_dir)
    return stage_time_by_method(m.fact_order_history, m.dim_shipping_method, "days_pending",
                                "order_received_sk", "pending_delivery_sk")


def time_to_ship(spark, source_dir: str) -> DataFrame:
    """Average and longest days from pending delivery to in progress, per method."""
    m = _mart(spark, source_dir)
    return stage_time_by_method(m.fact_order_history, m.dim_shipping_method, "days_to_ship",
                                "pending_delivery_sk", "in_progress_sk")


def shipping_delays(spark, source_dir: str) -> DataFrame:
    """Each method's ship and delivery days against the average over all methods."""
    m = _mart(spark, source_dir)
    return delays_by_method(m.fact_order_history, m.dim_shipping_method)


def cancellations(spark, source_dir: str) -> DataFrame:
    """Cancelled orders and cancellation rate by received year."""
    return cancellations_by_year(_mart(spark, source_dir).fact_order_history)


def delivery_time_by_country(spark, source_dir: str) -> DataFrame:
    """Average delivery and whole-order time of delivered orders per country."""
    m = _mart(spark, source_dir)
    return delivery_by_country(m.fact_order_history, m.dim_customer, m.dim_country)


def delivery_time_percentiles(spark, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per method."""
    m = _mart(spark, source_dir)
    return delivery_percentiles(m.fact_order_history, m.dim_shipping_method)


def drill_across_country_year(spark, source_dir: str) -> DataFrame:
    """Revenue next to lifecycle orders and cancellations per country and year."""
    m = _mart(spark, source_dir)
    return drill_across(m.fact_orders, m.fact_order_history, m.dim_customer, m.dim_country)

