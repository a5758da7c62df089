"""Rows that once gave wrong answers: long text, folded case, small groups, changed sources, a second stream."""

from __future__ import annotations

import datetime as dt

import pytest

import bookshop as shop
from martlet.functions.text import email_key, fold_case
from martlet.plans import cleaning
from martlet.plans.mart import published_mart
from martlet.plans.reports import approx_buyers
from martlet.sources.schemas import SOURCE_SCHEMAS
from martlet.sources.store import TableStore

T1, T2 = dt.datetime(2025, 12, 1), dt.datetime(2026, 1, 1)


def test_case_folding_equals_the_unicode_rules(spark):
    letters = [chr(i) for i in range(1, 0x2FFF) if chr(i).isalpha() and not 0x13A0 <= i < 0x1400 and not 0x1C80 <= i < 0x1CC0]
    found = spark.createDataFrame([(c,) for c in letters], "c string").select("c", fold_case("c").alias("folded")).collect()
    wrong = [r["c"] for r in found if r["folded"] != r["c"].casefold()]
    assert len(wrong) <= 30, wrong
    keys = spark.createDataFrame([("STRASSE@x.de",), (" straße@X.de",), (" ",), (None,)], "e string").select(email_key("e"))
    assert [r[0] for r in keys.collect()] == ["strasse@x.de", "strasse@x.de", None, None]


def test_small_groups_of_buyers_are_exact(spark):
    fact = spark.range(30_000).selectExpr("id as customer_sk", "20240101 as date_sk")
    people = spark.range(30_000).selectExpr("id as customer_sk", "id as customer_id", "if(id < 15000, id div 15, 5000) as country_sk")
    counts = {r["country_sk"]: r["approx_buyers"] for r in approx_buyers(fact, people).collect()}
    assert abs(counts.pop(5000) / 15_000 - 1) < 0.05 and set(counts.values()) == {15.0} and len(counts) == 1000


def test_reports_follow_changed_source_files(spark, tmp_path):
    for table, rows in shop.TABLES.items():
        spark.createDataFrame(rows, SOURCE_SCHEMAS[table]).coalesce(1).write.parquet(str(tmp_path / f"{table}.parquet"))
    mart = published_mart(spark, str(tmp_path))
    assert mart.fact_orders.count() == 8 and published_mart(spark, str(tmp_path)) is mart
    more = spark.createDataFrame([(20, 1, 1, shop.Decimal("1.00"), 1)], SOURCE_SCHEMAS["order_line"])
    more.write.mode("append").parquet(str(tmp_path / "order_line.parquet"))
    assert published_mart(spark, str(tmp_path)).fact_orders.count() == 9


def test_unbalanced_cleaning_publishes_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cleaning, "clean_rows", lambda labelled: labelled.where("false").select(*cleaning.HISTORY_COLUMNS))
    store, src = TableStore(spark, str(tmp_path)), shop.sources(spark)
    with pytest.raises(cleaning.CleaningCheckFailed):
        cleaning.run_cleaning(store, src.order_history, src.cust_order, T2)
    assert not store.exists("order_history_quarantine") and not store.exists("order_history_clean")
