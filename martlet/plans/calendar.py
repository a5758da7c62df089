"""The date dimension.

One row per day of a span plus the sentinel row 1900-01-01 (key 19000101) that
stands for "not reached". The span is known on the driver before any job
runs, so the calendar's size is bounded by arithmetic and it can always be
broadcast to the facts that look it up.

Weeks start on Sunday (weekday 1) and the week holding 1 January is week 1 of
its year; a month's weeks are counted the same way. Holidays are an input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.dates import SENTINEL_DATE, date_key
from martlet.plans.common import DEFAULT_AS_OF, scratch_store
from martlet.sources.reader import Sources

# A calendar this long is still only a few MB, so broadcasting it is safe.
MAX_CALENDAR_DAYS = 200 * 366


def calendar_days(start: dt.date, end: dt.date) -> int:
    """Rows of a calendar from ``start`` to ``end`` inclusive, sentinel excluded."""
    return (end - start).days + 1


def _sunday_weekday(d):
    return F.dayofweek(d)  # Spark counts Sunday as 1


def _week_number(d, first_of_period):
    """Week of ``d`` in weeks starting Sunday, the first day's week being 1."""
    offset = F.dayofweek(first_of_period) - 1
    return (F.floor((F.datediff(d, first_of_period) + offset) / 7) + 1).cast("int")


def _suffix(day):
    return (
        F.when(day.isin(11, 12, 13), F.lit("th"))
        .when(day % 10 == 1, F.lit("st"))
        .when(day % 10 == 2, F.lit("nd"))
        .when(day % 10 == 3, F.lit("rd"))
        .otherwise(F.lit("th"))
    )


def build_dim_date(
    spark: SparkSession,
    start: dt.date,
    end: dt.date,
    holidays: DataFrame | None = None,
) -> DataFrame:
    """Calendar rows from ``start`` to ``end`` plus the sentinel day, unless the span holds it.

    ``holidays`` is an optional DataFrame of (date, holiday_name).
    """
    days = calendar_days(start, end)
    if days <= 0 or days > MAX_CALENDAR_DAYS:
        raise ValueError(f"calendar span of {days} days is out of range")
    real = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
    sentinel = spark.range(0 if start <= SENTINEL_DATE <= end else 1).select(F.lit(SENTINEL_DATE).alias("date"))
    d = F.col("date")
    year_start = F.trunc(d, "year")
    month_start = F.trunc(d, "month")
    cal = real.unionByName(sentinel).select(
        date_key(d).alias("date_sk"),
        d.alias("date"),
        F.dayofmonth(d).alias("day"),
        _sunday_weekday(d).alias("day_of_week"),
        (F.floor((F.dayofmonth(d) - 1) / 7) + 1).cast("int").alias("dow_in_month"),
        F.dayofyear(d).alias("day_of_year"),
        _week_number(d, year_start).alias("week_of_year"),
        _week_number(d, month_start).alias("week_of_month"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        _suffix(F.dayofmonth(d)).alias("day_suffix"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.date_format(d, "MM/dd/yyyy").alias("standard_date"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )
    if holidays is None:
        return cal.withColumn("holiday_name", F.lit(None).cast("string")).withColumn(
            "is_holiday", F.lit(False)
        )
    named = holidays.groupBy("date").agg(F.min("holiday_name").alias("holiday_name"))
    return cal.join(F.broadcast(named), "date", "left").withColumn(
        "is_holiday", F.col("holiday_name").isNotNull()
    ).select(*cal.columns, "holiday_name", "is_holiday")


def span_for_orders(orders: DataFrame, as_of: dt.datetime) -> tuple[dt.date, dt.date]:
    """A calendar span covering every order date and every day up to ``as_of``.

    It runs from 1 January of the earliest order year to 31 December of the
    later of the last order year and the ``as_of`` year.
    """
    row = orders.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).first()
    lo = row["lo"] or as_of.date()
    hi = max(row["hi"] or as_of.date(), as_of.date())
    return dt.date(lo.year, 1, 1), dt.date(hi.year, 12, 31)


def build_calendar(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The calendar over the years of all orders and of ``as_of``, written and read back."""
    days = build_dim_date(spark, *span_for_orders(Sources(spark, source_dir).cust_order, as_of))
    return scratch_store(spark, "dim").write("dim_date", days).select(
        "date_sk", "date", "day", "day_suffix", "day_of_week", "day_name", "dow_in_month", "day_of_year", "week_of_year",
        "week_of_month", "month", "month_name", "quarter", "quarter_name", "year", "standard_date", "is_weekend",
        "is_holiday", "holiday_name",
    )
