"""A small event log followed into the lifecycle fact and its reports, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from martlet.plans import reports
from martlet.plans.calendar import build_dim_date
from martlet.plans.facts import Calendar, load_fact_order_history, stage_lifecycle
from martlet.sources.schemas import SOURCE_SCHEMAS
from martlet.sources.store import TableStore

AS_OF = dt.datetime(2026, 1, 1)
NONE = 19000101  # date key of a stage that was never reached

# Made up for the test: one delivered, one cancelled, one returned and one open order, as (order, status, day).
EVENTS = [
    (1, 1, "2025-01-01"), (1, 2, "2025-01-03"), (1, 3, "2025-01-04"), (1, 4, "2025-01-09"), (1, 4, "2025-01-10"),
    (2, 1, "2025-02-01"), (2, 5, "2025-02-05"),
    (3, 1, "2025-03-01"), (3, 2, "2025-03-02"), (3, 3, "2025-03-05"), (3, 4, "2025-03-07"), (3, 6, "2025-03-20"),
    (4, 1, "2025-12-20"), (4, 2, "2025-12-22"),
]
ORDERS = [(1, 50, 1), (2, 60, 1), (3, 50, 2), (4, 60, 2)]  # order, customer, shipping method


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory):
    events = spark.createDataFrame(
        [(n, order, status, dt.datetime.fromisoformat(day)) for n, (order, status, day) in enumerate(EVENTS, 1)],
        SOURCE_SCHEMAS["order_history"])
    orders = spark.createDataFrame([(o, dt.date(2025, 1, 1), c, m) for o, c, m in ORDERS],
                                   SOURCE_SCHEMAS["cust_order"])
    customers = spark.createDataFrame(
        [(1, 50, "Ann", "Lee", "Oslo", 1, None), (2, 60, "Bo", "Ek", "Rome", 2, None)],
        "customer_sk long, customer_id long, first_name string, last_name string, city string, country_sk long, "
        "end_date timestamp_ntz")
    countries = spark.createDataFrame([(1, "Norway"), (2, "Italy")], "country_sk long, country_name string")
    shipping = spark.createDataFrame([(1, 1, "Standard"), (2, 2, "Express")],
                                     "shipping_sk long, method_id long, method_name string")
    first, last = dt.date(2025, 1, 1), dt.date(2026, 12, 31)
    fact, _ = load_fact_order_history(
        TableStore(spark, str(tmp_path_factory.mktemp("lifecycle"))), stage_lifecycle(events, orders), customers,
        shipping, Calendar(build_dim_date(spark, first, last), first, last), AS_OF)
    return fact, customers, countries, shipping


def table(df) -> set[tuple]:
    return {tuple(row) for row in df.collect()}


def test_a_load_stages_its_orders_once(spark, world, tmp_path):
    _, customers, _, shipping = world
    staged = stage_lifecycle(
        spark.createDataFrame([(n, n, 1 + n % 2, dt.datetime(2025, 1, 2)) for n in range(1, 5)], SOURCE_SCHEMAS["order_history"]),
        spark.createDataFrame([(n, dt.date(2025, 1, 1), 50, 1) for n in range(1, 5)], SOURCE_SCHEMAS["cust_order"]))
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    first, last = dt.date(2025, 1, 1), dt.date(2025, 12, 31)
    fact, rejects = load_fact_order_history(
        TableStore(spark, str(tmp_path)), staged.mapInArrow(counted, staged.schema), customers, shipping,
        Calendar(build_dim_date(spark, first, last), first, last), AS_OF)
    assert (fact.count(), rejects.count(), seen.value) == (2, 2, 4)


def test_fact_rows(world):
    fact = world[0]
    assert table(fact.drop("history_id", "history_sk")) == {
        (1, 1, 1, 20250101, 20250103, 20250104, 20250110, NONE, NONE, 2, 1, 6, 9, 0, "Delivered"),
        (2, 2, 1, 20250201, NONE, NONE, NONE, 20250205, NONE, 0, 0, 0, 4, 1, "Cancelled"),
        (3, 1, 2, 20250301, 20250302, 20250305, 20250307, NONE, 20250320, 1, 3, 2, 6, 0, "Returned"),
        (4, 2, 2, 20251220, 20251222, NONE, NONE, NONE, NONE, 2, 0, 0, 12, 0, "Pending Delivery"),
    }
    assert table(fact.select("history_sk", "order_id", "history_id")) == {(1, 1, 1), (2, 2, 6), (3, 3, 8), (4, 4, 13)}


def test_measures_by_status_and_date_role(world):
    assert table(reports.lifecycle_by_status(world[0])) == {
        ("Delivered", 1, 2, 1, 6, 9, 0), ("Cancelled", 1, 0, 0, 0, 4, 1), ("Returned", 1, 1, 3, 2, 6, 0),
        ("Pending Delivery", 1, 2, 0, 0, 12, 0)}
    by_role = reports.lifecycle_by_role_month(world[0]).where("year = 2025 and month = 3")
    assert sorted(row["order_count"] for row in by_role.collect()) == [1] * 5
    assert table(reports.cancellations_by_year(world[0])) == {(2025, 4, 1, 0.25)}


def test_stage_times_and_delays_by_method(world):
    fact, _, _, shipping = world
    pending = reports.stage_time_by_method(fact, shipping, "days_pending", "order_received_sk", "pending_delivery_sk")
    assert table(pending) == {("Standard", 1, 2.0, 2), ("Express", 2, 1.5, 2)}
    ship = reports.stage_time_by_method(fact, shipping, "days_to_ship", "pending_delivery_sk", "in_progress_sk")
    assert table(ship) == {("Standard", 1, 1.0, 1), ("Express", 1, 3.0, 3)}
    assert table(reports.delays_by_method(fact, shipping)) == {
        ("Standard", 1.0, 6.0, 2.0, 4.0, 2.0), ("Express", 3.0, 2.0, 2.0, 4.0, -2.0)}
    assert table(reports.open_order_ageing(fact, shipping, AS_OF)) == {("Express", "8-30", 1, 10)}


def test_orders_behind_a_cell_and_countries(world):
    fact, customers, countries, shipping = world
    assert table(reports.cancelled_orders_drillthrough(fact, customers, countries, shipping, 2025)) == {
        (2, 6, 60, "Bo", "Ek", "Rome", "Italy", "Standard", dt.date(2025, 2, 1), dt.date(2025, 2, 5), 4)}
    assert table(reports.delivery_by_country(fact, customers, countries)) == {(1, "Norway", 2, 4.0, 7.5)}


def test_returned_revenue_and_drill_across(spark, world):
    fact, customers, countries, _ = world
    sales = spark.createDataFrame(
        [(1, 1, 1, 20250101, Decimal("10.00")), (3, 1, 1, 20250301, Decimal("30.00")), (2, 2, 2, 20240201, Decimal("5.00"))],
        "order_id long, book_sk long, customer_sk long, date_sk int, total_revenue decimal(16,2)")
    books = spark.createDataFrame([(1, 100, "A"), (2, 200, "B")], "book_sk long, book_id long, title string")
    assert table(reports.returned_by_book(sales, fact, books)) == {
        (100, "A", 1, Decimal("30.00"), Decimal("40.00"), 0.75)}
    both = reports.drill_across(sales, fact, customers, countries).select(
        "country_name", "year", "total_revenue", "lifecycle_orders", "cancelled")
    assert table(both) == {("Norway", 2025, Decimal("40.00"), 2, 0), ("Italy", 2024, Decimal("5.00"), 0, 0),
                           ("Italy", 2025, None, 2, 1)}
