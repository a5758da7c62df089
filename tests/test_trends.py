"""Sales over time on the made-up bookshop, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from bookshop import day, rows
from martlet.plans.calendar import build_dim_date, span_for_orders

D = Decimal


def test_calendar_holds_the_sentinel_day_once(spark):
    orders = spark.createDataFrame([(dt.date(1900, 1, 1),), (dt.date(1900, 5, 5),)], "order_date date")
    days = build_dim_date(spark, *span_for_orders(orders, dt.datetime(1901, 1, 1)))
    assert days.count() == days.select("date_sk").distinct().count() == 730
    short = build_dim_date(spark, dt.date(2023, 1, 1), dt.date(2024, 12, 31))
    assert short.count() == 732 and short.where("date_sk = 19000101").count() == 1
    # 1 January 2023 is a Sunday: the next one opens the second week.
    weeks = {r["date_sk"]: (r["day_of_week"], r["week_of_year"], r["week_of_month"]) for r in short.collect()}
    assert weeks[20230101] == (1, 1, 1) and weeks[20230107] == (7, 1, 1) and weeks[20230108] == (1, 2, 2)
    assert weeks[20240106] == (7, 1, 1) and weeks[20240107] == (1, 2, 2)
