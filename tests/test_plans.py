"""Physical plans: filters reach the scan, no Python in the hot path, bounded top-N."""

from __future__ import annotations

import datetime as dt

import pytest

from martlet.plans import audit, reports
from martlet.plans.facts import orders_after
from martlet.plans.mart import published_mart
from martlet.sources.reader import Sources


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def mart(spark, small):
    return published_mart(spark, small)


def test_watermark_filter_reaches_the_scan(spark, small):
    plan = plan_of(orders_after(Sources(spark, small).cust_order, dt.datetime(2024, 6, 30), None))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThan(order_date,2024-06-30)]" in plan


def test_year_slice_prunes_fact_folders(mart):
    plan = plan_of(reports.title_by_method(mart.fact_orders_by_month, mart.dim_book, mart.dim_shipping_method, 2024))
    assert "PartitionFilters: [isnotnull(order_month" in plan


def test_top_n_keeps_n_rows_per_group_before_the_shuffle(mart):
    plan = plan_of(reports.top_books_per_month(mart.fact_orders, mart.dim_book, 5))
    assert "WindowGroupLimit" in plan


def test_reports_run_without_python_udfs(spark, small, mart):
    frames = [
        reports.author_sales(mart.fact_orders, mart.author_book, mart.dim_author),
        reports.geography(mart.fact_orders, mart.dim_customer, mart.dim_country),
        reports.delays_by_method(mart.fact_order_history, mart.dim_shipping_method),
        audit.audit(Sources(spark, small).order_history, Sources(spark, small).cust_order, dt.datetime(2026, 1, 1)),
    ]
    for df in frames:
        plan = plan_of(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scans_read_only_the_columns_they_need(mart):
    plan = plan_of(reports.cancellations_by_year(mart.fact_order_history))
    assert "ReadSchema: struct<order_received_sk:int,is_cancelled:int>" in plan
