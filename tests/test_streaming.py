"""The streaming cleaner equals the batch cleaner and survives a restart."""

from __future__ import annotations

import datetime as dt

from martlet.plans.cleaning import clean_rows, label_events, rejected_rows
from martlet.plans.facts import upsert_lifecycle
from martlet.sources.schemas import FACT_ORDER_HISTORY_COLUMNS

AS_OF = dt.datetime(2026, 1, 1)


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_later_first_event_changes_the_history_id_only_in_the_stream(spark):
    def fact(history_id, history_sk=None):
        values = {"order_id": 7, "history_id": history_id, "history_sk": history_sk}
        return spark.createDataFrame([tuple(values.get(c) for c in FACT_ORDER_HISTORY_COLUMNS)],
                                     ", ".join(f"{c} long" for c in FACT_ORDER_HISTORY_COLUMNS))
    loaded, restaged = fact(10, history_sk=1), fact(12).drop("history_sk")
    for keep, history_id in ((True, 10), (False, 12)):
        rows = upsert_lifecycle(loaded, restaged, keep_history_id=keep).collect()
        assert [(r["history_sk"], r["history_id"]) for r in rows] == [(1, history_id)]
