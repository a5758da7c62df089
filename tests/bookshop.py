"""A made-up bookshop of a few rows, small enough to work out every answer by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from martlet.sources.reader import Sources
from martlet.sources.schemas import SOURCE_SCHEMAS

day = dt.date.fromisoformat
moment = dt.datetime.fromisoformat

TABLES = {
    "country": [(10, "Norway"), (20, "Italy"), (30, "Italy")],
    "book_language": [(1, "eng", "English")],
    "shipping_method": [(1, "Standard", Decimal("5.00")), (2, "Express", Decimal("9.00"))],
    "author": [(1, "Ada Holm"), (2, "Bo Lind"), (3, "Ada Holm"), (4, None)],
    "book": [  # 4 has no author, 5 an unknown language
        (1, "Fjords", "9780000000001", 1, 100, None, "North"), (2, "Rivers", None, 1, 200, None, "North"),
        (3, "Fjords", None, 1, 300, None, None), (4, "Lakes", None, 1, 50, None, "South"),
        (5, "Lost", None, 9, 10, None, None),
    ],
    # Pair (1, 1) twice; one pair names a missing book, one a missing author, one the book that is not loaded.
    "book_author": [(1, 1), (1, 1), (1, 2), (2, 1), (2, 3), (3, 4), (99, 1), (1, 99), (5, 1)],
    "shopper": [(1, "Kim", "Berg", "kim@example.org"), (2, "Lo", "Dahl", None), (3, "Kim", "Berg", " KIM@example.org")],
    "address": [(1, "1", "Main", "Bergen", 10), (2, "2", "Via", "Roma", 20), (3, "3", "Via", "Roma", 30)],
    "customer_address": [(1, 1, 1), (2, 2, 1), (3, 3, 1), (1, 3, 2), (9, 1, 1), (1, 9, 1)],
    "cust_order": [
        (1, day("2023-11-30"), 1, 1), (2, day("2024-01-05"), 1, 1), (3, day("2024-01-05"), 2, 2),
        (4, day("2024-02-29"), 3, 1), (5, day("2025-01-31"), 2, 1), (6, day("2025-01-31"), 2, 1),
    ],
    "order_line": [  # line 5 is delivered twice, line 9 has no order
        (1, 1, 1, Decimal("10.00"), 1), (2, 1, 2, Decimal("20.00"), 2), (3, 2, 1, Decimal("10.00"), 3),
        (4, 3, 3, Decimal("5.00"), 4), (5, 3, 4, Decimal("7.00"), 1), (5, 3, 4, Decimal("7.00"), 1),
        (6, 4, 1, Decimal("10.00"), 1), (7, 4, 2, Decimal("20.00"), 1), (8, 5, 2, Decimal("0.00"), 6),
        (9, 77, 1, Decimal("10.00"), 1),
    ],
    "order_history": [
        (1, 1, 1, moment("2023-11-30 09:00")), (2, 1, 2, moment("2023-12-01 10:00")), (3, 1, 4, moment("2023-12-05 12:00")),
        (4, 2, 1, moment("2024-01-05 08:00")), (5, 2, 5, moment("2024-01-06 08:00")), (5, 2, 5, moment("2024-01-06 08:00")),
        (6, 3, 4, moment("2024-01-09 08:00")), (7, 4, 1, moment("2024-03-01 23:00")), (8, 4, 2, moment("2024-03-02 01:00")),
        (9, 4, 1, moment("2024-03-02 01:00")), (10, 5, 1, moment("2025-02-01 00:00")),
        (11, None, 1, moment("2024-01-01 00:00")), (12, 88, 1, moment("2024-01-01 00:00")),
        (13, 1, 9, moment("2024-01-01 00:00")), (14, 1, 1, moment("2020-01-01 00:00")),
        (15, 1, 4, moment("2099-01-01 00:00")), (16, 1, 1, moment("2023-11-30 09:00")),
    ],
}


def sources(spark, **changed) -> Sources:
    """The bookshop's source tables; keyword arguments replace the rows of a table."""
    return Sources(spark, "", {name: spark.createDataFrame(rows, SOURCE_SCHEMAS[name])
                               for name, rows in (TABLES | changed).items()})


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)
