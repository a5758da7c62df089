"""Surrogate keys and connected components against brute-force answers."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martlet.operators import keys
from martlet.operators.graph import connected_components
from martlet.operators.keys import assign_surrogate_keys


@settings(max_examples=5, deadline=None)
@given(keys=st.lists(st.integers(min_value=-(2**62), max_value=2**62), min_size=0, max_size=400, unique=True),
       start=st.integers(min_value=0, max_value=10**6))
def test_keys_equal_a_global_row_number(spark, keys, start):
    df = spark.createDataFrame([(k, str(k)) for k in keys], "k long, v string")
    got = {r["k"]: r["sk"] for r in assign_surrogate_keys(df, ["k"], "sk", start).collect()}
    assert got == {k: start + i + 1 for i, k in enumerate(sorted(keys))}


def test_keys_with_ties_nulls_and_two_columns(spark):
    rows = [(None, 1), (1, 2), (1, 1), (3, None), (2, 5), (2, 5)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = assign_surrogate_keys(df, ["a", "b"], "sk").orderBy("sk").collect()
    assert [r["sk"] for r in got] == [1, 2, 3, 4, 5, 6]
    assert [(r["a"], r["b"]) for r in got] == [(None, 1), (1, 1), (1, 2), (2, 5), (2, 5), (3, None)]


def test_keys_do_not_depend_on_partitioning(spark):
    base = spark.range(0, 5000).select(((F.col("id") * 7919) % 100003).alias("k"))
    one = {r["k"]: r["sk"] for r in assign_surrogate_keys(base.coalesce(1), ["k"], "sk").collect()}
    many = {r["k"]: r["sk"] for r in assign_surrogate_keys(base.repartition(13), ["k"], "sk").collect()}
    assert one == many


def test_no_task_numbers_more_rows_than_a_range_holds(spark, monkeypatch):
    monkeypatch.setattr(keys, "RANGE_ROWS", 1000)
    df = spark.range(0, 40_000).select(((F.col("id") * 7919) % 100_003).alias("k"))
    numbered = assign_surrogate_keys(df, ["k"], "sk")
    sizes = [r["count"] for r in numbered.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 40_000 and max(sizes) <= 1100
    assert numbered.agg(F.max("sk")).first()[0] == 40_000


def test_more_shuffle_partitions_do_not_mean_more_ranges(spark, monkeypatch):
    monkeypatch.setattr(keys, "LEAST_ROWS", 10)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "500")
    try:
        bounds = keys._boundaries(spark.range(20_000).toDF("k"), "k")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert 0 < len(bounds) + 1 <= max(2, spark.sparkContext.defaultParallelism)


def _union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = {}
    for node, group in links:
        by_group.setdefault(group, []).append(node)
    for members in by_group.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = list(range(1, 301))
    links = [(n, f"g{rng.randrange(120)}") for n in nodes for _ in range(rng.randrange(3))]
    # A long chain, which needs many propagation rounds without label jumping.
    links += [(n, f"chain{n}") for n in range(400, 460)] + [(n + 1, f"chain{n}") for n in range(400, 459)]
    nodes += list(range(400, 461))
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"),
        spark.createDataFrame(links, "node long, group string"),
    )
    assert {r["node"]: r["component"] for r in got.collect()} == _union_find(nodes, links)


def test_sentinel_dates(spark):
    import datetime as dt

    from martlet.functions.dates import date_key_or_sentinel, date_or_sentinel, day_diff

    times = spark.createDataFrame([(dt.datetime(2026, 1, 1, 23, 50), dt.datetime(2026, 1, 2, 0, 10)), (None, None)],
                                  "a timestamp_ntz, b timestamp_ntz")
    got = times.select(date_or_sentinel("a").alias("d"), date_key_or_sentinel("a").alias("k"),
                       day_diff("a", "b").alias("n")).collect()
    assert [(r["d"], r["k"], r["n"]) for r in got] == [
        (dt.date(2026, 1, 1), 20260101, 1), (dt.date(1900, 1, 1), 19000101, None)]
