"""How orders move through their statuses: routes, daily backlogs and expected delivery."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.functions.dates import date_key, day_diff, key_to_date, real_key
from martlet.functions.status import VALID_STATUSES
from martlet.operators.cubes import share_percent
from martlet.plans.common import DEFAULT_AS_OF, scratch_store
from martlet.plans.mart import published_mart
from martlet.sources.store import TableStore


def status_paths(clean: DataFrame) -> DataFrame:
    """Each sequence of statuses that orders went through, with its orders, their share and mean calendar days.

    An order's events are first joined to short texts by the hour and then to
    the whole path, so an order that holds much of the log is sorted in many
    tasks and meets in one only as these texts.
    """
    def joined(key: str) -> Column:
        in_order = F.array_sort(F.collect_list(F.struct(key, "id", "path")))
        return F.array_join(F.transform(in_order, lambda e: e["path"]), ">").alias("path")

    events = clean.select("order_id", F.date_trunc("hour", "status_date").alias("hour"), F.col("status_date").alias("time"),
                          F.col("history_id").alias("id"), F.col("status_id").cast("string").alias("path"))
    hours = events.groupBy("order_id", "hour").agg(
        joined("time"), F.lit(0).alias("id"), F.min("time").alias("first"), F.max("time").alias("last"))
    orders = hours.groupBy("order_id").agg(joined("hour"), day_diff(F.min("first"), F.max("last")).alias("days"))
    counts = orders.groupBy("path").agg(F.count(F.lit(1)).alias("orders"), F.avg("days").alias("avg_days"))
    total = clean.agg(F.count_distinct("order_id").alias("n")).scalar()
    return counts.select("path", "orders", share_percent(F.col("orders"), total).alias("share"), "avg_days")


def daily_backlog(clean: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Orders standing at each status at the end of every day, and how many came and went that day.

    An order stands at the highest status it has reached. The first day of
    each status gives all its moves, so no order's events are ever sorted; the
    running sums go over days and statuses only.
    """
    day = F.to_date("status_date")
    first = clean.groupBy("order_id").agg(
        *(F.min(F.when(F.col("status_id") == s, day)).alias(f"s{s}") for s in VALID_STATUSES))
    stays = []
    for place, status in enumerate(VALID_STATUSES):
        higher = [F.col(f"s{s}") for s in VALID_STATUSES[place + 1:]]
        leaves = F.least(*higher) if len(higher) > 1 else higher[0] if higher else F.lit(None).cast("date")
        since = F.col(f"s{status}")
        stays.append(F.when(since.isNotNull() & (leaves.isNull() | (since < leaves)), F.struct(
            F.lit(status).alias("status_id"), since.alias("since"), leaves.alias("until"))))
    moves = first.select(F.explode(F.array_compact(F.array(*stays))).alias("m")).select("m.*")
    came = moves.groupBy("status_id", F.col("since").alias("snapshot_date")).agg(F.count(F.lit(1)).alias("entered"))
    went = moves.where("until is not null").groupBy("status_id", F.col("until").alias("snapshot_date")).agg(
        F.count(F.lit(1)).alias("departed"))
    days = clean.agg(F.min(day).alias("first")).where("first is not null").select(
        F.explode(F.sequence("first", F.lit(as_of.date()))).alias("snapshot_date"),
        F.array(*map(F.lit, VALID_STATUSES)).alias("s")).select("snapshot_date", F.explode("s").alias("status_id"))
    dense = days.join(came, ["snapshot_date", "status_id"], "left").join(went, ["snapshot_date", "status_id"], "left").fillna(
        0, ["entered", "departed"])
    so_far = Window.partitionBy("status_id").orderBy("snapshot_date")
    return dense.select("snapshot_date", "status_id", F.sum(F.col("entered") - F.col("departed")).over(so_far).alias("orders"),
                        "entered", "departed")


# Delivery estimates: groups with fewer deliveries than this lean on the next wider one.
ENOUGH_DELIVERIES = 200
IN_TIME = 0.91


def _placed(fact_history: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Orders with what is known when they are placed, and their delivery days if delivered."""
    received, delivered = key_to_date("order_received_sk"), key_to_date("delivered_sk")
    return fact_history.where(real_key("order_received_sk")).join(
        dim_customer.select("customer_sk", "country_sk"), "customer_sk").select(
        "order_id", "shipping_sk", "country_sk", "order_received_sk", "delivered_sk",
        F.when(real_key("delivered_sk"), F.datediff(delivered, received)).alias("days"))


def learn_delivery_days(fact_history: DataFrame, dim_customer: DataFrame, before: dt.date) -> DataFrame:
    """(shipping_sk, country_sk, deliveries, expected_days, latest_days) from orders delivered before a day.

    One row for each method and country with enough deliveries, for each
    method, and for all orders together (both keys NULL). Percentile sketches
    merge map-side, so no group is gathered.
    """
    known = _placed(fact_history, dim_customer).where(
        F.col("days").isNotNull() & (F.col("delivered_sk") < date_key(F.lit(before))))
    levels = known.rollup("shipping_sk", "country_sk").agg(
        F.count(F.lit(1)).alias("deliveries"), F.percentile_approx("days", [0.5, IN_TIME]).alias("q"),
        F.grouping_id("shipping_sk", "country_sk").alias("level"))
    return levels.where((F.col("level") > 0) | (F.col("deliveries") >= ENOUGH_DELIVERIES)).select(
        "shipping_sk", "country_sk", "deliveries", F.greatest(F.col("q")[0], F.lit(0)).cast("double").alias("expected_days"),
        F.greatest(F.col("q")[1], F.lit(0)).cast("double").alias("latest_days"))


def estimate_days(orders: DataFrame, model: DataFrame) -> DataFrame:
    """``orders`` (shipping_sk, country_sk) with the estimate of the narrowest group that the model knows."""
    def level(where: str, *keys: str) -> DataFrame:
        return model.where(where).select(*keys, F.struct("expected_days", "latest_days").alias(f"by_{len(keys)}"))

    found = orders.join(level("country_sk is not null", "shipping_sk", "country_sk"), ["shipping_sk", "country_sk"], "left").join(
        level("shipping_sk is not null and country_sk is null", "shipping_sk"), "shipping_sk", "left")
    best = F.coalesce("by_2", "by_1", level("shipping_sk is null").scalar())
    return found.select(*orders.columns, best["expected_days"].alias("expected_days"), best["latest_days"].alias("latest_days"))


def delivery_report(estimated: DataFrame, model: DataFrame) -> DataFrame:
    """One row: delivered orders, mean error of the estimates and of each method's median, and the share in time."""
    methods = model.where("country_sk is null and shipping_sk is not null").select("shipping_sk", F.col("expected_days").alias("usual"))
    known = estimated.where("days is not null").join(methods, "shipping_sk", "left")
    return known.agg(
        F.count(F.lit(1)).alias("delivered"), F.avg(F.abs(F.col("days") - F.col("expected_days"))).alias("mean_error"),
        F.avg(F.abs(F.col("days") - F.coalesce("usual", "expected_days"))).alias("mean_error_of_median"),
        F.avg((F.col("days") <= F.col("latest_days")).cast("int")).alias("share_in_time"))


def estimate_new_orders(
    store: TableStore, fact_history: DataFrame, dim_customer: DataFrame, before: dt.date,
) -> DataFrame:
    """Estimates for orders received from ``before`` on; publishes the model and a report of its errors."""
    model = store.write("delivery_model", learn_delivery_days(fact_history, dim_customer, before))
    placed = _placed(fact_history, dim_customer).where(F.col("order_received_sk") >= date_key(F.lit(before)))
    estimated = estimate_days(placed, model)
    store.write("delivery_model_report", delivery_report(estimated, model))
    return estimated.select("order_id", "expected_days", "latest_days")


# ------------------------------------------------------------ jobs

def order_status_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which routes orders take through the statuses, how common each is and how long it takes."""
    return status_paths(published_mart(spark, source_dir).order_history_clean)


def order_backlog_by_day(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Orders at each status at the end of every day, with those that came and went."""
    return daily_backlog(published_mart(spark, source_dir, as_of).order_history_clean, as_of)


def estimate_delivery_days(spark: SparkSession, source_dir: str, before: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Expected and latest delivery days of every order placed from ``before`` on, learned from earlier deliveries."""
    mart = published_mart(spark, source_dir)
    return estimate_new_orders(scratch_store(spark, "delivery"), mart.fact_order_history, mart.dim_customer, before)
