"""Connected components of links between rows."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.tables import saved


def roots_within(n: int, a: np.ndarray, b: np.ndarray, roots: np.ndarray | None = None) -> np.ndarray:
    """For n nodes of one task linked by (a, b), the smallest node of each one's component."""
    roots = np.arange(n) if roots is None else roots
    while True:
        x, y = roots[a], roots[b]
        apart = x != y
        if not apart.any():
            return roots
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (roots != roots[roots]).any():
            roots = roots[roots]


def _to_roots(parents: DataFrame) -> DataFrame:
    """(node, parent) with every parent replaced by the end of its chain; chains halve in each round."""
    while True:
        onward = parents.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
        stepped = saved(parents.join(onward, "parent", "left").select(
            "node", F.coalesce("next", "parent").alias("parent"), F.col("next").isNotNull().alias("moved")))
        parents = stepped.select("node", "parent")
        if stepped.where("moved").isEmpty():
            return parents


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node reachable from it.

    Each round hangs every node on its smallest neighbour and replaces nodes
    by the roots of the trees that this makes, so the links shrink until none
    is left. Minima are combined before they are exchanged, so a node may have
    any number of links. Every round is written to shared storage.
    """
    apart = lambda a, b: (F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    left, hung = saved(links.where("a != b").select(*apart("a", "b")).distinct()), []
    while not left.isEmpty():
        trees = _to_roots(left.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent")))
        hung.append(trees)
        ends = (left.join(trees.select(F.col("node").alias("a"), F.col("parent").alias("x")), "a")
                .join(trees.select(F.col("node").alias("b"), F.col("parent").alias("y")), "b", "left")
                .select("x", F.coalesce("y", "b").alias("y")))
        left = saved(ends.where("x != y").select(*apart("x", "y")).distinct())
    if not hung:
        return links.sparkSession.createDataFrame([], "node long, component long")
    roots = _to_roots(reduce(DataFrame.unionByName, hung))
    return roots.unionByName(roots.select(F.col("parent").alias("node"), "parent").distinct()).withColumnRenamed(
        "parent", "component")
