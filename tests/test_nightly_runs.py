"""Two nights and a full rebuild of the made-up bookshop, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from bookshop import TABLES, day, rows, sources
from martlet.plans import arrivals
from martlet.plans.facts import line_versions
from martlet.plans.loads import rebuild_repaired
from martlet.plans.mart import MART_TABLES, refresh
from martlet.sources.store import TableStore

FIRST, SECOND = dt.datetime(2024, 2, 1), dt.datetime(2026, 1, 1)
D = Decimal


@pytest.fixture(scope="module")
def nights(spark, tmp_path_factory):
    """Order 2 arrives late; address 1 moves to Oslo between the nights; one new line joins a loaded order."""
    store = TableStore(spark, str(tmp_path_factory.mktemp("nights")))
    early = [o for o in TABLES["cust_order"] if o[1] < FIRST.date() and o[0] != 2]
    refresh(store, sources(spark, cust_order=early), FIRST)
    moved = [(1, "1", "Main", "Oslo", 10), *TABLES["address"][1:]]
    second = sources(spark, address=moved, order_line=[*TABLES["order_line"], (10, 1, 3, D("5.00"), 1)])
    return store, second, refresh(store, second, SECOND)


def test_lines_keep_their_night_and_customer_version(nights):
    _, _, mart = nights
    assert rows(line_versions(mart.table("fact_orders"), mart.dim_customer)) == [
        (1, 1, FIRST, 1, 1, "Bergen", D("10.00")), (10, 1, SECOND, 1, 1, "Oslo", D("5.00")),
        (2, 1, FIRST, 1, 1, "Bergen", D("40.00")), (3, 2, SECOND, 1, 1, "Oslo", D("30.00")),
        (4, 3, FIRST, 2, 2, "Roma", D("20.00")), (5, 3, FIRST, 2, 2, "Roma", D("7.00")),
        (6, 4, SECOND, 3, 3, "Roma", D("10.00")), (7, 4, SECOND, 3, 3, "Roma", D("20.00")), (8, 5, SECOND, 2, 2, "Roma", D("0.00"))]


def test_repeating_the_second_night_changes_nothing(nights):
    store, second, _ = nights
    before = {table: rows(store.read(table)) for table in MART_TABLES}
    refresh(store, second, SECOND)
    assert {table: rows(store.read(table)) for table in MART_TABLES} == before


def test_only_blocks_with_new_lines_are_read(spark, nights):
    store, second, _ = nights
    assert rows(store.read(arrivals.WAITING)) == [(9, 77)]
    refresh(store, second, SECOND)
    assert store.read("order_line_new_blocks").count() == 0
    known = spark.range(1, 100_000).toDF("line_id")
    more = known.union(spark.createDataFrame([(100_000,), (200_000,), (5,)], "line_id long"))
    assert rows(arrivals.new_blocks(more, known)) == [(4,), (7,)]


def test_rebuild_takes_every_repeat_of_the_repaired_source(spark, bookshop, tmp_path):
    store = TableStore(spark, str(tmp_path))
    fact = rebuild_repaired(store, bookshop, sources(spark))
    found = [(r["order_line_sk"], r["line_id"], r["total_revenue"]) for r in fact.orderBy("order_line_sk").collect()]
    assert found == [(1, 1, D(10)), (2, 2, D(40)), (3, 3, D(30)), (4, 4, D(20)), (5, 5, D(7)), (6, 5, D(7)), (7, 6, D(10)),
                     (8, 7, D(20)), (9, 8, D(0))]
    assert fact.where(fact.date_sk == int(day("2024-01-05").strftime("%Y%m%d"))).count() == 4
