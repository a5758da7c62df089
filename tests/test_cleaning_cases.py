"""Hand-made event logs that exercise each cleaning rule and each diagnostic."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martlet.plans import audit, cleaning
from martlet.plans.facts import lifecycle_durations, stage_lifecycle
from martlet.sources.schemas import SOURCE_SCHEMAS

AS_OF = dt.datetime(2026, 1, 31)
D = dt.date
T = dt.datetime

# Made up for the test: seven orders and an event log with one row per rule.
ORDERS = [
    (1, D(2026, 1, 1), 10, 1), (2, D(2026, 1, 1), 10, 1), (3, D(2025, 12, 14), 10, 1),
    (4, D(2025, 12, 1), 10, 1), (5, D(2026, 1, 5), 10, 1), (6, D(2026, 1, 5), 10, 1),
    (7, D(2026, 1, 10), 10, 1),
]
EVENTS = [
    (1, 1, 1, T(2026, 1, 1, 23, 50)),
    (2, 1, 2, T(2026, 1, 2, 0, 10)),
    (3, 1, 3, T(2026, 1, 4, 9, 0)),
    (4, 1, 4, T(2026, 1, 7, 9, 0)),
    (5, 1, 4, T(2026, 1, 7, 9, 0)),
    (6, 2, 1, T(2026, 1, 1, 10, 0)),
    (7, 2, 5, T(2026, 1, 3, 10, 0)),
    (8, 3, 1, T(2020, 12, 14, 0, 0)),
    (9, 4, 1, T(2025, 12, 1, 8, 0)),
    (10, 5, 1, T(2026, 1, 5, 8, 0)),
    (11, 5, 4, T(2026, 1, 8, 8, 0)),
    (12, 6, 1, T(2026, 1, 5, 8, 0)),
    (13, 6, 3, T(2026, 1, 6, 8, 0)),
    (14, 6, 2, T(2026, 1, 7, 8, 0)),
    (15, None, 2, T(2026, 1, 2, 0, 0)),
    (16, 99, 9, T(2026, 1, 2, 0, 0)),
    (17, 2, 9, T(2026, 1, 2, 0, 0)),
    (18, 2, 6, T(2099, 1, 1, 0, 0)),
]


@pytest.fixture(scope="module")
def log(spark):
    return (
        spark.createDataFrame(EVENTS, SOURCE_SCHEMAS["order_history"]),
        spark.createDataFrame(ORDERS, SOURCE_SCHEMAS["cust_order"]),
    )


def test_each_row_gets_the_first_rule_it_breaks(log):
    history, orders = log
    reasons = {r["history_id"]: r["reject_reason"]
               for r in cleaning.label_events(history, orders, AS_OF).collect()}
    assert reasons[5] == cleaning.REASON_DUPLICATE
    assert reasons[8] == "Temporal violation: status_date (2020-12-14 00:00:00) is before order_date (2025-12-14)"
    assert reasons[15] == cleaning.REASON_NULL
    assert reasons[16] == cleaning.REASON_ORPHAN
    assert reasons[17] == cleaning.REASON_INVALID_STATUS
    assert reasons[18] == cleaning.REASON_FUTURE
    assert {h for h, r in reasons.items() if r is None} == {1, 2, 3, 4, 6, 7, 9, 10, 11, 12, 13, 14}


def test_copies_of_one_event_are_decided_once(spark, log):
    history, orders = log
    # A whole row delivered twice, and a NULL-order row delivered twice.
    doubled = history.unionByName(history.where(F.col("history_id").isin(1, 15)))
    labelled = cleaning.label_events(doubled, orders, AS_OF)
    by_id = {}
    for row in labelled.collect():
        by_id.setdefault(row["history_id"], []).append(row["reject_reason"])
    assert sorted(by_id[1], key=str) == sorted([None, cleaning.REASON_DUPLICATE], key=str)
    assert sorted(by_id[15]) == sorted([cleaning.REASON_NULL, cleaning.REASON_DUPLICATE])


def test_clean_plus_rejected_is_the_input(spark, log, tmp_path):
    from martlet.sources.store import TableStore

    history, orders = log
    clean, quarantine = cleaning.run_cleaning(TableStore(spark, str(tmp_path)), history, orders, AS_OF)
    assert clean.count() + quarantine.count() == history.count()
    assert quarantine.where(F.col("quarantine_date") != F.lit(AS_OF).cast("timestamp_ntz")).count() == 0
    again, rejected_again = cleaning.run_cleaning(TableStore(spark, str(tmp_path / "again")), clean, orders, AS_OF)
    assert rejected_again.count() == 0 and again.count() == clean.count()


def test_backup_never_overwrites(spark, log, tmp_path):
    history, _ = log
    target = str(tmp_path / "backup")
    assert cleaning.backup_table(history, target).count() == len(EVENTS)
    with pytest.raises(FileExistsError):
        cleaning.backup_table(history, target)


def test_diagnostics_on_the_hand_made_log(log):
    history, orders = log
    stuck = audit.stuck_orders(history, AS_OF).collect()
    # On the raw log, the back-dated receipt of order 3 counts as stuck too.
    assert [(r["order_id"], r["days_stuck"]) for r in stuck] == [(3, 1874), (4, 61)]
    assert [r["order_id"] for r in audit.skipped_statuses(history).collect()] == [5]
    regressions = audit.status_regressions(history).collect()
    assert [(r["order_id"], r["status_id"], r["prev_status_id"]) for r in regressions] == [(6, 2, 3)]
    temporal = audit.temporal_violations(history, orders).collect()
    assert [(r["history_id"], r["day_diff"]) for r in temporal] == [(8, -1826)]
    assert [r["order_id"] for r in audit.orders_without_history(orders, history).collect()] == [7]
    funnel = audit.funnel_integrity(history).first()
    assert (funnel["total_unique_orders"], funnel["orders_with_step1"]) == (7, 6)


def test_lifecycle_of_the_clean_log(log):
    history, orders = log
    clean = cleaning.clean_rows(cleaning.label_events(history, orders, AS_OF))
    staged = lifecycle_durations(stage_lifecycle(clean, orders), AS_OF)
    got = {
        r["order_id"]: (r["days_pending"], r["days_to_ship"], r["days_to_deliver"], r["total_order_days"],
                        r["current_status"], r["is_cancelled"])
        for r in staged.collect()
    }
    assert got == {
        1: (1, 2, 3, 6, "Delivered", 0),
        2: (0, 0, 0, 2, "Cancelled", 1),
        4: (0, 0, 0, 61, "Order Received", 0),
        5: (0, 0, 0, 3, "Delivered", 0),
        6: (2, -1, 0, 26, "Delivery In Progress", 0),
    }


def test_many_copies_of_one_event_are_spread_in_chunks(spark, log, monkeypatch):
    history, orders = log
    monkeypatch.setattr(cleaning, "COPY_CHUNK", 3)
    # Made up for the test: one event delivered eleven times, another four times.
    copies = history.where(F.col("history_id") == 2)
    for _ in range(10):
        history = history.unionByName(copies)
    for _ in range(3):
        history = history.unionByName(history.where(F.col("history_id") == 15).limit(1))
    labelled = cleaning.label_events(history, orders, AS_OF)
    two = [r["reject_reason"] for r in labelled.where(F.col("history_id") == 2).collect()]
    assert len(two) == 11 and two.count(None) == 1 and two.count(cleaning.REASON_DUPLICATE) == 10
    fifteen = [r["reject_reason"] for r in labelled.where(F.col("history_id") == 15).collect()]
    assert sorted(fifteen) == sorted([cleaning.REASON_NULL] + [cleaning.REASON_DUPLICATE] * 3)
    assert labelled.count() == history.count()


def test_the_log_moves_once_to_be_cleaned(spark, log):
    history, orders = log
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        plan = cleaning.label_events(history, orders, AS_OF)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(name, before)
    # The log, the orders, and the few events with a NULL.
    assert plan.count("Exchange hashpartitioning") == 3


def test_an_order_with_most_of_the_log_is_cleaned_alike(spark, log):
    from martlet.operators import exchanges

    history, orders = log
    # Made up for the test: one order id that does not exist has nearly all events, each of them three times.
    hot = spark.range(30_000).select(
        (F.col("id") % 10_000 + 1000).alias("history_id"), F.lit(-1).cast("long").alias("order_id"), F.lit(1).alias("status_id"),
        F.timestamp_seconds(F.col("id") % 10_000).cast(history.schema["status_date"].dataType).alias("status_date"))
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", exchanges.SPLIT: "true"}
    before = {name: spark.conf.get(name, None) for name in small}
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        labelled = cleaning.label_events(history.unionByName(hot.repartition(8)), orders, AS_OF)
        found = {r["reject_reason"]: r["count"] for r in labelled.where("order_id = -1").groupBy("reject_reason").count().collect()}
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert found == {cleaning.REASON_ORPHAN: 10_000, cleaning.REASON_DUPLICATE: 20_000}


def test_regressions_across_ranges_of_one_hot_order(spark):
    import random

    rng = random.Random(3)
    # Made up for the test: one order with many events and a few small ones.
    rows, hid = [], 0
    for order, n in ((1, 2000), (2, 5), (3, 7)):
        for _ in range(n):
            hid += 1
            day = None if rng.random() < 0.01 else T(2024, 1, 1) + dt.timedelta(minutes=rng.randrange(5000))
            rows.append((hid, order, rng.randrange(1, 7), day))
    history = spark.createDataFrame(rows, SOURCE_SCHEMAS["order_history"])
    expected = []
    for order in (1, 2, 3):
        seq = sorted((r for r in rows if r[1] == order),
                     key=lambda r: (r[3] is not None, r[3] or T(1, 1, 1), r[0]))
        for prev, cur in zip(seq, seq[1:]):
            if cur[2] < prev[2] and cur[2] not in (5, 6):
                expected.append((cur[1], cur[2], cur[3], prev[2], prev[3]))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = [tuple(r) for r in audit.status_regressions(history).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert sorted(got, key=str) == sorted(expected, key=str)
