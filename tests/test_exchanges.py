"""Loads and reports ask for as many tasks as their orders need, and leave the session as it was."""

import pytest

from bookshop import sources
from martlet.operators import exchanges
from martlet.plans import corrections, ledger, mart
from martlet.plans.common import DEFAULT_AS_OF, scratch_store
from martlet.sources.store import TableStore


@pytest.fixture
def settings(spark):
    read = lambda: (spark.conf.get(exchanges.PARTITIONS), spark.conf.get(exchanges.MERGED, None))
    before = read()
    yield read
    assert read() == before


def test_loads_side_by_side_share_the_larger_number(spark, settings):
    before = settings()
    with exchanges.enough_tasks(spark, 50 * exchanges.TASK_ORDERS):
        with exchanges.enough_tasks(spark, 90 * exchanges.TASK_ORDERS):
            assert settings() == ("90", exchanges.TASK_BYTES)
        with exchanges.enough_tasks(spark, 1):
            assert settings() == ("90", exchanges.TASK_BYTES)
    with exchanges.enough_tasks(spark, 1):
        assert settings() == before


def _settings_while_staging(monkeypatch, settings, table):
    """The settings under which ``table`` is written, with a task for every order."""
    seen, stage = [], TableStore.stage
    monkeypatch.setattr(exchanges, "TASK_ORDERS", 1)
    monkeypatch.setattr(TableStore, "stage", lambda self, name, *a, **k: (
        seen.append(settings()[0]) if name == table else None, stage(self, name, *a, **k))[1])
    return seen


def test_corrections_have_enough_tasks(spark, settings, monkeypatch):
    src = sources(spark)
    built = mart.refresh(scratch_store(spark, "mart"), src)
    seen = _settings_while_staging(monkeypatch, settings, corrections.CORRECTIONS)
    corrections.correct_fact_orders(built.store, src.order_line, DEFAULT_AS_OF)
    assert seen == [str(max(8, built.fact_orders.count()))]


def test_the_ledger_has_enough_tasks(spark, settings, monkeypatch):
    src = sources(spark)
    built = mart.refresh(scratch_store(spark, "mart"), src)
    seen = _settings_while_staging(monkeypatch, settings, "source_row_ledger")
    ledger.write_ledger(src, built)
    assert seen == [str(max(8, src.cust_order.count()))]
