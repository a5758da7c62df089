"""Hand-made dimension, fact and cube cases, each with the answer worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martlet.operators.lookups import UnresolvedKeyError, current_members
from martlet.plans import dimensions as dims
from martlet.plans import reports
from martlet.plans.calendar import build_dim_date
from martlet.plans.facts import Calendar, load_fact_orders, read_fact_orders
from martlet.sources.schemas import SOURCE_SCHEMAS
from martlet.sources.store import TableStore
from martlet.functions.text import text_defect

T1 = dt.datetime(2025, 12, 1)
T2 = dt.datetime(2026, 1, 1)
CUSTOMER_ROW = "customer_id long, first_name string, last_name string, email string, address_id long, " \
               "street_number string, street_name string, city string, country_sk long, status_id int"


def rows(spark, data):
    # Made up for the test: shoppers at invented addresses.
    return spark.createDataFrame(data, CUSTOMER_ROW)


def by_sk(df):
    return {r["customer_sk"]: r.asDict() for r in df.collect()}


def test_type1_change_rewrites_every_version(spark):
    first = dims.customer_dimension(None, rows(spark, [(1, "Ann", "Lee", "a@x", 10, "1", "Main", "Oslo", 1, 1)]), T1)
    moved = dims.customer_dimension(first, rows(spark, [(1, "Ann", "Lee", "a@x", 10, "1", "Main", "Bergen", 1, 1)]), T2)
    renamed = dims.customer_dimension(moved, rows(spark, [(1, "Ann", "Lee", "b@x", 10, "1", "Main", "Bergen", 1, 1)]),
                                      T2 + dt.timedelta(days=1))
    got = by_sk(renamed)
    assert len(got) == 2
    assert {v["email"] for v in got.values()} == {"b@x"}


def test_type2_change_closes_the_open_version(spark):
    first = dims.customer_dimension(None, rows(spark, [(1, "Ann", "Lee", "a@x", 10, "1", "Main", "Oslo", 1, 1),
                                                       (2, "Bo", "Ek", "b@x", 20, "2", "Side", "Rome", 1, 1)]), T1)
    second = dims.customer_dimension(first, rows(spark, [(1, "Ann", "Lee", "a@x", 10, "1", "Main", "Bergen", 1, 1),
                                                         (2, "Bo", "Ek", "b@x", 20, "2", "Side", "Rome", 1, 1)]), T2)
    got = by_sk(second)
    assert got[1]["end_date"] == T2 and got[1]["city"] == "Oslo"
    assert got[3]["city"] == "Bergen" and got[3]["end_date"] is None and got[3]["start_date"] == T2.date()
    assert got[2]["end_date"] is None


def test_both_changes_apply_together(spark):
    first = dims.customer_dimension(None, rows(spark, [(1, "Ann", "Lee", "a@x", 10, "1", "Main", "Oslo", 1, 1)]), T1)
    second = dims.customer_dimension(first, rows(spark, [(1, "Ann", "Lee", "new@x", 10, "1", "Main", "Bergen", 1, 1)]), T2)
    got = by_sk(second)
    assert len(got) == 2 and {v["email"] for v in got.values()} == {"new@x"}
    assert got[1]["end_date"] == T2 and got[2]["end_date"] is None


def test_inactive_address_loaded_twice_is_one_closed_row(spark):
    source = rows(spark, [(1, "Ann", "Lee", "a@x", 11, "9", "Old", "Oslo", 1, 2)])
    first = dims.customer_dimension(None, source, T1)
    second = dims.customer_dimension(first, source, T2)
    got = by_sk(second)
    assert len(got) == 1 and got[1]["end_date"] == T1


def test_active_rows_compare_with_the_open_version(spark):
    def load(dim, city, status, when):
        return dims.customer_dimension(
            dim, rows(spark, [(1, "Ann", "Lee", "a@x", 10, "1", "Main", city, 1, status)]), when)

    T3 = T2 + dt.timedelta(days=1)
    second = load(load(None, "Oslo", 1, T1), "Bergen", 2, T2)
    same = by_sk(load(second, "Oslo", 1, T3))
    assert {sk: (v["city"], v["end_date"]) for sk, v in same.items()} == {1: ("Oslo", None), 2: ("Bergen", T2)}
    moved = by_sk(load(second, "Bergen", 1, T3))
    assert {sk: (v["city"], v["end_date"]) for sk, v in moved.items()} == {
        1: ("Oslo", T3), 2: ("Bergen", T2), 3: ("Bergen", None)}


def test_reloading_the_same_source_changes_nothing(spark):
    source = rows(spark, [(1, "Ann", "Lee", "a@x", 10, "1", "Main", "Oslo", 1, 1),
                          (1, "Ann", "Lee", "a@x", 11, None, "Old", "Oslo", 1, 2),
                          (2, None, "Ek", None, 20, "", "Side", None, 2, 1)])
    first = dims.customer_dimension(None, source, T1)
    second = dims.customer_dimension(first, source, T2)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_null_to_value_is_a_change_and_insert_only_columns_stay(spark):
    language = spark.createDataFrame([(1, 101, "eng", "English")], "language_sk long, language_id long, "
                                     "language_code string, language_name string")
    schema = SOURCE_SCHEMAS["book"]
    a = spark.createDataFrame([(5, "T", None, 101, 100, dt.date(2000, 1, 1), "Pub")], schema)
    b = spark.createDataFrame([(5, "T", "9790000000000", 101, 100, dt.date(2000, 1, 1), "Other Pub")], schema)
    first, _ = dims.book_dimension(None, a, language)
    second, _ = dims.book_dimension(first, b, language)
    row = second.first()
    assert row["isbn13"] == "9790000000000" and row["publisher_name"] == "Pub" and row["language_sk"] == 1


def test_insert_only_shipping_ignores_a_new_cost(spark):
    schema = SOURCE_SCHEMAS["shipping_method"]
    a = spark.createDataFrame([(1, "Standard", Decimal("5.90"))], schema)
    b = spark.createDataFrame([(1, "Standard", Decimal("6.90")), (2, "Express", Decimal("9.90"))], schema)
    second = dims.shipping_dimension(dims.shipping_dimension(None, a), b)
    got = {r["method_id"]: (r["shipping_sk"], r["cost"]) for r in second.collect()}
    assert got == {1: (1, Decimal("5.90")), 2: (2, Decimal("9.90"))}


def test_two_open_addresses_resolve_to_the_lower_key(spark):
    dim = spark.createDataFrame(
        [(7, 1, None), (8, 1, None), (6, 1, dt.datetime(2025, 1, 1)), (9, 2, dt.datetime(2025, 1, 1))],
        "customer_sk long, customer_id long, end_date timestamp_ntz",
    )
    open_only = {r["customer_id"]: r["customer_sk"] for r in current_members(dim, "customer_id", "customer_sk").collect()}
    fallback = {r["customer_id"]: r["customer_sk"]
                for r in current_members(dim, "customer_id", "customer_sk", open_only=False).collect()}
    assert open_only == {1: 7} and fallback == {1: 7, 2: 9}


@pytest.fixture()
def sales_setup(spark, tmp_path):
    calendar = Calendar(build_dim_date(spark, dt.date(2024, 1, 1), dt.date(2024, 12, 31)),
                        dt.date(2024, 1, 1), dt.date(2024, 12, 31))
    dim_book = spark.createDataFrame([(1, 100), (2, 200)], "book_sk long, book_id long")
    dim_customer = spark.createDataFrame([(1, 50, None)], "customer_sk long, customer_id long, end_date timestamp_ntz")
    dim_shipping = spark.createDataFrame([(1, 1)], "shipping_sk long, method_id long")
    # Made up for the test: two orders with three lines.
    orders = spark.createDataFrame([(1, dt.date(2024, 3, 1), 50, 1), (2, dt.date(2024, 3, 2), 50, 1)],
                                   SOURCE_SCHEMAS["cust_order"])
    lines = spark.createDataFrame(
        [(11, 1, 100, Decimal("10.00"), 2), (12, 1, 200, Decimal("5.50"), 1), (21, 2, 100, Decimal("1.25"), 4)],
        SOURCE_SCHEMAS["order_line"],
    )
    return TableStore(spark, str(tmp_path)), lines, orders, dim_book, dim_customer, dim_shipping, calendar


def test_strict_miss_fails_and_publishes_nothing(spark, sales_setup):
    store, lines, orders, dim_book, dim_customer, dim_shipping, calendar = sales_setup
    unknown_book = lines.unionByName(spark.createDataFrame([(13, 1, 999, Decimal("1.00"), 1)], lines.schema))
    with pytest.raises(UnresolvedKeyError):
        load_fact_orders(store, unknown_book, orders, dim_book, dim_customer, dim_shipping, calendar,
                         dt.datetime(2000, 1, 1))
    assert read_fact_orders(store) is None


def test_same_day_arrival_is_loaded_exactly_once(spark, sales_setup):
    store, lines, orders, dim_book, dim_customer, dim_shipping, calendar = sales_setup
    load_fact_orders(store, lines, orders, dim_book, dim_customer, dim_shipping, calendar, dt.datetime(2000, 1, 1))
    mark = dt.datetime(2024, 3, 2)
    late_order = orders.unionByName(spark.createDataFrame([(3, dt.date(2024, 3, 2), 50, 1)], orders.schema))
    late_line = lines.unionByName(spark.createDataFrame([(31, 3, 200, Decimal("2.00"), 1)], lines.schema))
    load_fact_orders(store, late_line, late_order, dim_book, dim_customer, dim_shipping, calendar, mark, 3)
    fact = read_fact_orders(store)
    assert sorted(r["line_id"] for r in fact.collect()) == [11, 12, 21, 31]
    assert sorted(r["order_line_sk"] for r in fact.collect()) == [1, 2, 3, 4]
    assert fact.agg(F.sum("total_revenue")).first()[0] == Decimal("32.50")


def test_many_to_many_credits_each_author_fully(spark):
    fact = spark.createDataFrame(
        [(1, Decimal("10.00"), 1), (2, Decimal("5.00"), 1), (3, Decimal("2.00"), 1)],
        "book_sk long, total_revenue decimal(16,2), quantity int",
    )
    bridge = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "book_sk long, author_sk long")
    authors = spark.createDataFrame([(1, "A"), (2, "B")], "author_sk long, author_name string")
    got = {(r["author_name"], r["is_total"]): r["total_revenue"]
           for r in reports.author_sales(fact, bridge, authors).collect()}
    assert got == {("A", False): Decimal("15.00"), ("B", False): Decimal("10.00"), (None, True): Decimal("17.00")}
    assert reports.authors_filter_total(fact, bridge, authors, ["A", "B"]).first()["total_revenue"] == Decimal("15.00")


def test_composite_members_stay_apart(spark):
    dim_date = build_dim_date(spark, dt.date(2023, 1, 1), dt.date(2024, 12, 31))
    fact = spark.createDataFrame([(20230115, Decimal("1.00"), 1), (20240115, Decimal("2.00"), 1)],
                                 "date_sk int, total_revenue decimal(16,2), quantity int")
    months = reports.calendar_rollup(fact, dim_date).where(F.col("level") == "month").collect()
    assert sorted((r["year"], r["month"], r["total_revenue"]) for r in months) == [
        (2023, 1, Decimal("1.00")), (2024, 1, Decimal("2.00"))]
    sales = spark.createDataFrame([(1, Decimal("3.00"), 1), (2, Decimal("4.00"), 1)],
                                  "customer_sk long, total_revenue decimal(16,2), quantity int")
    customers = spark.createDataFrame([(1, 1, 1, "Paris"), (2, 2, 2, "Paris")],
                                      "customer_sk long, customer_id long, country_sk long, city string")
    countries = spark.createDataFrame([(1, "France"), (2, "Texas")], "country_sk long, country_name string")
    cities = reports.geography(sales, customers, countries).where(F.col("level") == "city").collect()
    assert sorted((r["country_sk"], r["city"]) for r in cities) == [(1, "Paris"), (2, "Paris")]


def test_letters_of_all_scripts_are_not_mixed_script(spark):
    # Made up for the test: the last name hides a Cyrillic letter.
    df = spark.createDataFrame([("Hawai\u02bbi",), ("5 \u00b5m",), ("M\u043eskva",)], "v string")
    assert [r["d"] for r in df.select(text_defect(F.col("v")).alias("d")).collect()] == [None, None, "mixed_script"]


def test_text_defects(spark):
    # Made up for the test: deliberately damaged names.
    values = ["??", "", "  ", "Alexей", "Émile", None, "Plain"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r["d"] for r in df.select(text_defect(F.col("v")).alias("d")).collect()]
    assert got == ["corrupt", "empty", "empty", "mixed_script", None, None, None]


def test_customer_keyed_variant_lets_an_address_change_win(spark):
    first = dims.customer_dimension_by_customer(
        None, rows(spark, [(1, "Ann", "Lee", "a@x", 10, "1", "Main", "Oslo", 1, 1),
                           (1, "Ann", "Lee", "a@x", 12, "5", "Far", "Rome", 1, 2)]), T1)
    assert [(r["address_id"], r["end_date"]) for r in first.collect()] == [(10, None)]
    moved = dims.customer_dimension_by_customer(
        first, rows(spark, [(1, "Ann", "Lee", "b@x", 11, "2", "High", "Bergen", 1, 1)]), T2)
    got = by_sk(moved)
    assert got[1]["end_date"] == T2 and got[1]["status_id"] == 2 and got[1]["email"] == "a@x"
    assert got[2]["address_id"] == 11 and got[2]["email"] == "b@x" and got[2]["end_date"] is None
    renamed = dims.customer_dimension_by_customer(
        moved, rows(spark, [(1, "Ann", "Berg", "b@x", 11, "2", "High", "Bergen", 1, 1)]), T2 + dt.timedelta(days=1))
    got = by_sk(renamed)
    assert len(got) == 2 and got[2]["last_name"] == "Berg" and got[1]["last_name"] == "Lee"
