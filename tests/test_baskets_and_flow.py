"""Pairs, recommendations and order flow, on the made-up bookshop and small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from bookshop import day, rows
from martlet.plans import order_flow
from martlet.plans.facts import stage_lifecycle
from martlet.sources.store import TableStore


def test_status_paths(bookshop):
    found = rows(order_flow.status_paths(bookshop.order_history_clean))
    assert found == [
        ("1", 1, Decimal("20.00"), 0.0), ("1>2>1", 1, Decimal("20.00"), 1.0), ("1>2>4", 1, Decimal("20.00"), 5.0),
        ("1>5", 1, Decimal("20.00"), 1.0), ("4", 1, Decimal("20.00"), 0.0)]


def test_backlog_follows_every_order(spark, bookshop):
    as_of = dt.datetime(2025, 2, 3)
    found = {(r[0], r[1]): tuple(r)[2:] for r in order_flow.daily_backlog(bookshop.order_history_clean, as_of).collect()}
    assert len(found) == 6 * ((as_of.date() - day("2023-11-30")).days + 1)
    assert found[day("2023-11-30"), 1] == (1, 1, 0) and found[day("2023-12-01"), 1] == (0, 0, 1)
    assert found[day("2023-12-01"), 2] == (1, 1, 0) and found[day("2023-12-04"), 2] == (1, 0, 0)
    # Order 4 is pending again at the moment it is received again: the higher status counts.
    assert found[day("2024-03-02"), 2] == (1, 1, 0) and found[day("2024-03-02"), 1] == (0, 0, 1)
    orders = spark.createDataFrame([(o, 1, 1) for o in range(1, 7)], "order_id long, customer_id long, shipping_method_id long")
    standing = stage_lifecycle(bookshop.order_history_clean, orders).groupBy("current_status").count()
    assert sorted(r["count"] for r in standing.collect()) == sorted(found[as_of.date(), s][0] for s in range(1, 7) if found[as_of.date(), s][0])


def test_delivery_estimates(spark, tmp_path):
    """Made-up deliveries: method 1 takes 2 days in country 1 and 6 in country 2, method 2 takes 9 in a rare country."""
    draw = random.Random(8)
    fact, order = [], 0
    for year in (2024, 2025):
        for method, customer, usual, n in ((1, 1, 2, 300), (1, 2, 6, 300), (2, 3, 9, 20), (3, 1, 4, 5 * (year == 2025))):
            for _ in range(n):
                order, received = order + 1, dt.date(year, 1, 1) + dt.timedelta(days=draw.randrange(200))
                delivered = received + dt.timedelta(days=usual + draw.choice([0, 0, 0, 0, 1]))
                fact.append((order, customer, method, int(received.strftime("%Y%m%d")), int(delivered.strftime("%Y%m%d"))))
    fact = spark.createDataFrame(fact, "order_id long, customer_sk long, shipping_sk long, order_received_sk int, delivered_sk int")
    people = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "customer_sk long, country_sk long")
    store = TableStore(spark, str(tmp_path))
    found = order_flow.estimate_new_orders(store, fact, people, dt.date(2025, 1, 1))
    joined = {(r["shipping_sk"], r["customer_sk"]): (r["expected_days"], r["latest_days"])
              for r in found.join(fact, "order_id").collect()}
    assert found.count() == 625 and joined[1, 1] == (2.0, 3.0) and joined[1, 2] == (6.0, 7.0) and joined[2, 3][0] == 9.0
    assert joined[3, 1][1] >= joined[3, 1][0] >= 2.0  # a new method takes the estimate of all orders
    report = store.read("delivery_model_report").first()
    assert report["delivered"] == 625 and report["mean_error"] < report["mean_error_of_median"] and report["share_in_time"] > 0.9
