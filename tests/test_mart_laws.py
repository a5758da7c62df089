"""Laws of the whole job: idempotent reruns, resumable stops, totals that add up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import oracle
from martlet.plans import mart as mart_job
from martlet.plans import reports
from martlet.plans.common import WATERMARK_SEED
from martlet.plans.facts import load_fact_orders, read_fact_orders
from martlet.sources.reader import Sources
from martlet.sources.store import TableStore


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def built(spark, small, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("mart")))
    mart = mart_job.refresh(store, Sources(spark, small))
    return store, mart


def test_second_run_changes_no_table(spark, small, built):
    store, _ = built
    before = {t: store.read(t).cache() for t in mart_job.MART_TABLES}
    for df in before.values():
        df.count()
    mart_job.refresh(store, Sources(spark, small))
    for table, df in before.items():
        assert same_rows(df, store.read(table)), table


def test_stop_and_rerun_gives_the_one_run_mart(spark, small, built, tmp_path):
    store, _ = built
    for step in ("cleaning", "bridge", "fact_orders"):
        resumed = TableStore(spark, str(tmp_path / step))
        with pytest.raises(mart_job.RunStopped):
            mart_job.refresh(resumed, Sources(spark, small), stop_after=step)
        mart_job.refresh(resumed, Sources(spark, small))
        for table in mart_job.MART_TABLES:
            assert same_rows(store.read(table), resumed.read(table)), (step, table)


def test_counts_and_marks(spark, small, built):
    store, mart = built
    counts = {r["table_name"]: r["row_count"] for r in mart_job.table_counts(store).collect()}
    assert set(counts) == set(mart_job.MART_TABLES)
    con = oracle.duck(small)
    assert counts["fact_orders"] == con.execute(
        "SELECT count(DISTINCT line_id) FROM order_line l JOIN cust_order o USING (order_id)").fetchone()[0]
    marks = {r["table_name"]: r["last_load_date"] for r in mart.etl_watermark.collect()}
    assert marks["customer"] == WATERMARK_SEED and marks["cust_order"] > WATERMARK_SEED


def test_revenue_and_many_to_many_totals(spark, small, built):
    _, mart = built
    con = oracle.duck(small)
    source = con.execute("SELECT sum(price * quantity) FROM (SELECT DISTINCT l.* FROM order_line l "
                         "JOIN cust_order o USING (order_id))").fetchone()[0]
    assert mart.fact_orders.agg(F.sum("total_revenue")).first()[0] == source
    total = reports.author_sales(mart.fact_orders, mart.author_book, mart.dim_author).where("is_total").first()
    assert total["total_revenue"] == source


def test_at_most_one_open_version_per_pair(built):
    _, mart = built
    open_versions = mart.dim_customer.where(F.col("end_date").isNull()).groupBy("customer_id", "address_id").count()
    assert open_versions.where(F.col("count") > 1).count() == 0


def test_two_incremental_loads_equal_one_full_load(spark, small, built, tmp_path):
    _, mart = built
    src = Sources(spark, small)
    dims = (mart.dim_book, mart.dim_customer, mart.dim_shipping_method, mart.calendar())
    split = TableStore(spark, str(tmp_path / "split"))
    early = src.cust_order.where(F.col("order_date") < F.lit(dt.date(2023, 1, 1)))
    first = load_fact_orders(split, src.order_line, early, *dims, WATERMARK_SEED)
    mark = dt.datetime.strptime(str(first.agg(F.max("date_sk")).first()[0]), "%Y%m%d")
    load_fact_orders(split, src.order_line, src.cust_order, *dims, mark, 90)
    whole = mart.fact_orders
    cols = [c for c in whole.columns if c != "order_line_sk"]
    assert same_rows(read_fact_orders(split).select(*cols), whole.select(*cols))
    assert read_fact_orders(split).select("line_id").distinct().count() == whole.count()


def test_approximations_stay_within_their_bounds(spark, small, built):
    _, mart = built
    approx = reports.approx_buyers(mart.fact_orders, mart.dim_customer)
    exact = (mart.fact_orders.join(mart.dim_customer.select("customer_sk", "customer_id", "country_sk"), "customer_sk")
             .groupBy("country_sk", F.floor(F.col("date_sk") / 10000).cast("int").alias("year"))
             .agg(F.count_distinct("customer_id").alias("exact")))
    both = approx.join(exact, ["country_sk", "year"], "full").collect()
    assert all(r["approx_buyers"] is not None and r["exact"] is not None for r in both)
    assert all(abs(r["approx_buyers"] - r["exact"]) <= 0.05 * r["exact"] for r in both)
    fact = mart.fact_order_history
    for row in reports.delivery_percentiles(fact, mart.dim_shipping_method).collect():
        sk = mart.dim_shipping_method.where(F.col("method_name") == row["method_name"]).first()["shipping_sk"]
        values = sorted(r[0] for r in fact.where(
            (F.col("shipping_sk") == sk) & (F.col("in_progress_sk") != 19000101) & (F.col("delivered_sk") != 19000101)
        ).select("days_to_deliver").collect())
        assert len(values) == row["orders"]
        for q, got in ((0.5, row["p50_days"]), (0.9, row["p90_days"])):
            target = q * len(values)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1.0, 0.01 * len(values))


def test_compaction_keeps_rows_and_folds_segments(spark, small, built, tmp_path):
    _, mart = built
    store = TableStore(spark, str(tmp_path / "compact"))
    fact = mart.fact_orders.withColumn("order_month", F.floor(F.col("date_sk") / 100).cast("int"))
    for year in (2021, 2022, 2023):
        store.append("fact_orders", fact.where(F.floor(F.col("date_sk") / 10000) == year), ["order_month"])
    assert not store.compact("fact_orders", 3, ["order_month"])
    assert store.compact("fact_orders", 2, ["order_month"])
    assert len(store.live_segments("fact_orders")) == 1
    assert same_rows(store.read("fact_orders"), fact.where(F.floor(F.col("date_sk") / 10000) <= 2023))


def test_concurrent_steps_return_in_order_and_surface_failures():
    import time

    finished = []

    def slow():
        time.sleep(0.2)
        finished.append("slow")
        return "a"

    def broken():
        raise RuntimeError("step failed")

    assert mart_job.together(slow, lambda: "b") == ["a", "b"]
    finished.clear()
    with pytest.raises(RuntimeError, match="step failed"):
        mart_job.together(broken, slow)
    assert finished == ["slow"]
