"""Corrections, released events and merged records of the made-up bookshop, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import bookshop as shop
from martlet.plans import cleaning, corrections
from martlet.sources.store import TableStore

D = Decimal
NOW, LATER = dt.datetime(2025, 6, 1), dt.datetime(2100, 1, 1)


def test_corrections_bring_the_fact_in_line_once(spark, bookshop, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write("fact_orders", bookshop.fact_orders)
    lines = [line for line in shop.TABLES["order_line"] if line[0] not in (1, 6)]
    lines = [(2, 1, 2, D("20.00"), 1) if line[0] == 2 else (8, 5, 2, D("0.00"), 7) if line[0] == 8 else line for line in lines]
    changed = shop.sources(spark, order_line=lines).order_line
    found = corrections.correct_fact_orders(store, changed, NOW)
    assert shop.rows(found.select("line_id", "order_id", "change", "quantity_change", "revenue_change")) == [
        (1, 1, "removed", -1, D("-10.00")), (2, 1, "changed", -1, D("-20.00")), (6, 4, "removed", -1, D("-10.00")),
        (8, 5, "changed", 1, D("0.00"))]
    assert found.where("book_sk is null or customer_sk is null or date_sk is null").count() == 0
    assert corrections.correct_fact_orders(store, changed, LATER).count() == 0
    back = corrections.correct_fact_orders(store, shop.sources(spark).order_line, LATER)
    assert {(r["line_id"], r["change"], r["quantity_change"]) for r in back.collect()} == {
        (1, "changed", 1), (2, "changed", 1), (6, "changed", 1), (8, "changed", -1)}
    assert shop.rows(store.read("fact_orders")) == shop.rows(bookshop.fact_orders)


def test_released_events_equal_one_later_cleaning(spark, tmp_path):
    src, store = shop.sources(spark), TableStore(spark, str(tmp_path))
    early = src.cust_order.where("order_id not in (2, 3)")
    cleaning.run_cleaning(store, src.order_history, early, NOW)
    found = shop.rows(corrections.release_quarantined(store, src.cust_order, LATER).select("history_id", "rule_before", "rule_after"))
    # Order 2 (events 4, 5 and a copy of 5) and order 3 (event 6) have arrived; 15 lies in the past by now.
    assert found == sorted([(4, 2, None), (5, 2, None), (5, 6, 6), (6, 2, None), (11, 1, 1), (12, 2, 2), (13, 3, 3), (14, 4, 4),
                            (15, 5, None), (16, 6, 6)], key=repr)
    labelled = cleaning.label_events(src.order_history, src.cust_order, LATER)
    assert shop.rows(store.read("order_history_clean")) == shop.rows(cleaning.clean_rows(labelled))
    assert shop.rows(store.read("order_history_quarantine")) == shop.rows(cleaning.rejected_rows(labelled, LATER))
    corrections.release_quarantined(store, src.cust_order, LATER)
    assert shop.rows(store.read("order_history_clean")) == shop.rows(cleaning.clean_rows(labelled))


def test_merged_records(spark, tmp_path):
    book = [(6, "Fjords again", "978-0000000001", 1, 100, None, "North"), *shop.TABLES["book"]]
    lines = [*shop.TABLES["order_line"], (30, 2, 6, D("1.00"), 1), (30, 2, 6, D("1.00"), 1)]
    damaged = [*shop.TABLES["author"], (5, "A??a"), (6, "A??a"), (7, "bo lind ")]
    src, store = shop.sources(spark, book=book, order_line=lines, author=damaged), TableStore(spark, str(tmp_path))
    assert shop.rows(corrections.merge_duplicates(store, src)) == [
        ("author", 3, 1, 1), ("author", 7, 2, 0), ("book", 6, 1, 2), ("country", 30, 20, 1), ("shopper", 3, 1, 2)]
    read = store.read
    assert shop.rows(read("address").select("address_id", "country_id")) == [(1, 10), (2, 20), (3, 20)]
    # Kim's second record brought an active link to address 3, where the first had an inactive one.
    assert shop.rows(read("customer_address")) == [(1, 1, 1), (1, 3, 1), (1, 9, 1), (2, 2, 1), (9, 1, 1)]
    assert read("book_author").count() == 7 and read("cust_order").where("customer_id = 3").count() == 0
    assert read("order_line").count() == len(lines) and read("order_line").where("book_id = 1").count() == 6
    again = src.__class__(spark, "", {t: read(t) or src.table(t) for t in shop.TABLES if t != "order_history"})
    assert corrections.merge_duplicates(TableStore(spark, str(tmp_path / "again")), again).count() == 0
