"""Row accounts of the made-up bookshop and repairs of made-up damaged text, worked out by hand."""

from __future__ import annotations

import random
import re

import pytest

import bookshop as shop
from martlet.plans import ledger, text_repairs


def test_every_source_row_has_one_outcome(spark, bookshop):
    found = shop.rows(ledger.write_ledger(shop.sources(spark), bookshop))
    assert found == [
        ("book", "loaded", 4), ("book", "unknown language", 1),
        ("book_author", "loaded", 5), ("book_author", "repeated", 1), ("book_author", "unknown author", 1),
        ("book_author", "unknown book", 2),
        ("cust_order", "loaded", 4), ("cust_order", "no clean event", 1), ("cust_order", "no received date", 1),
        ("customer_address", "loaded", 4), ("customer_address", "unknown address", 1), ("customer_address", "unknown customer", 1),
        ("order_history", "loaded", 10), ("order_history", "rule 1", 1), ("order_history", "rule 2", 1),
        ("order_history", "rule 3", 1), ("order_history", "rule 4", 1), ("order_history", "rule 5", 1),
        ("order_history", "rule 6", 2),
        ("order_line", "loaded", 8), ("order_line", "no order", 1), ("order_line", "repeated", 1),
    ]
    assert shop.rows(bookshop.store.read("source_row_ledger")) == found


def test_a_difference_publishes_nothing(spark, bookshop):
    before = bookshop.store.current_version("source_row_ledger")
    fewer = shop.sources(spark, order_line=shop.TABLES["order_line"][1:])
    with pytest.raises(ledger.RowsUnaccounted, match="order_line: 7 rows accounted for, 8 in fact_orders"):
        ledger.write_ledger(fewer, bookshop)
    assert bookshop.store.current_version("source_row_ledger") == before


def suggested(spark, values):
    df = spark.createDataFrame([("author", "author_name", v) for v in values], "table_name string, column_name string, value string")
    return {r["value"]: tuple(r)[3:] for r in text_repairs.suggestions(df).collect()}


def test_suggestions(spark):
    found = suggested(spark, [
        "José", "Jos??", "Jos??", "Rosa", "Rose", "Rose", "Ros??", "??????", "Ab", "Abc", "Zoë", "100%", "1??0%", "??_x", "a_x",
        "abx", "What?", "Wh????", "Wha??", "Nobody??", "jos??", "???", "x?", "Joseх", None, "", "José"])
    assert found == {
        "Jos??": (2, 1, "José"), "Ros??": (1, 2, "Rose"), "??????": (1, 4, "Abc"), "1??0%": (1, 1, "100%"), "??_x": (1, 1, "a_x"),
        "Wh????": (1, 0, None), "Wha??": (1, 0, None), "Nobody??": (1, 0, None), "jos??": (1, 0, None), "???": (1, 1, "x?")}


def test_suggestions_equal_a_search_of_all_pairs(spark):
    draw = random.Random(2)
    values = ["".join(draw.choice("abc?") for _ in range(draw.randint(1, 7))) for _ in range(600)]
    found = suggested(spark, values)
    intact = {v for v in values if "??" not in v}
    assert found.keys() == set(values) - intact
    for value, (rows, candidates, suggestion) in found.items():
        pattern = re.compile(".".join(map(re.escape, value.split("??"))))
        matches = sorted((-values.count(v), v) for v in intact if pattern.fullmatch(v))
        assert (rows, candidates, suggestion) == (values.count(value), len(matches), matches[0][1] if matches else None)
