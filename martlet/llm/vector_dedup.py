"""Near-duplicate embeddings through an inverted multi-index.

Unit vectors are cut in two halves with a codebook each; the pair of nearest
code words names one cell of a product grid. To find a vector's neighbours, the
cells are visited in order of their distance from the vector, the sum of one
distance from each codebook; only as many code words of each half are combined
as that many cells can need. How many cells to visit is measured: neighbours
made at exactly the wanted similarity must lie in the visited cells with the
target recall. Vectors that meet in a cell are compared exactly. The codebooks
grow with the table, as long as smaller cells save more than further visits cost.

Equal vectors count as one while searching. A crowded cell is split into blocks
that are compared in separate tasks. Sums and spanning links leave a
comparison, never all pairs of a cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.components import connected, roots_within
from martlet.llm.tables import read_table, saved

SIMILARITY = 0.93
CODE_WORDS = 6        # in each half's codebook at first; doubled while that pays
MOVE = 500            # comparisons that take as long as bringing a vector to one more cell
SAMPLE = 10_000       # vectors that the codebooks are fitted on
RECALL = 0.985        # of neighbours at the lowest wanted similarity
BLOCK = 2_000         # vectors of a cell compared in one task


def _nearest(x: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Squared distance of each row from each code word."""
    return (x * x).sum(1)[:, None] - 2 * x @ words.T + (words * words).sum(1)


def _codebook(x: np.ndarray, size: int, random: np.random.Generator) -> np.ndarray:
    """k-means centres; fewer than ``size`` if there are fewer distinct rows."""
    x = np.unique(x, axis=0)
    words = x[random.choice(len(x), min(size, len(x)), replace=False)]
    for _ in range(15):
        near = _nearest(x, words).argmin(1)
        words = np.stack([x[near == k].mean(0) if (near == k).any() else words[k] for k in range(len(words))])
    return words


class MultiIndex:
    """Two codebooks of ``size`` words and the number of cells to visit for each vector."""

    def __init__(self, sample: np.ndarray, size: int, similarity: float = SIMILARITY, recall: float = RECALL):
        random = np.random.default_rng(7)
        self.half = sample.shape[1] // 2
        self.books = [_codebook(x, size, random) for x in self._halves(sample)]
        self.cells = len(self.books[0]) * len(self.books[1])
        vectors = sample[:2000]
        aside = random.standard_normal(vectors.shape)
        aside -= (aside * vectors).sum(1)[:, None] * vectors
        aside /= np.maximum(np.linalg.norm(aside, axis=1)[:, None], 1e-12)
        near = self._distances(similarity * vectors + np.sqrt(1 - similarity**2) * aside)
        first, second = self._distances(vectors)
        homes = np.take_along_axis(first, near[0].argmin(1)[:, None], 1) + np.take_along_axis(second, near[1].argmin(1)[:, None], 1)
        second = np.sort(second, 1)
        rank = np.sort([np.searchsorted(s, home - f).sum() for f, s, home in zip(first, second, homes)])
        self.visits = min(self.cells, int(rank[min(len(rank) - 1, int(np.ceil(recall * len(rank))))]) + 1)

    def _halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return x[:, :self.half], x[:, self.half:]

    def _distances(self, x: np.ndarray) -> list[np.ndarray]:
        return [_nearest(half, book) for half, book in zip(self._halves(x), self.books)]

    def nearest_cells(self, x: np.ndarray) -> np.ndarray:
        """The cells that each row visits, nearest first.

        The cell of the i-th and the j-th nearest code word has i * j cells that
        are as near, itself included, so only pairs with i * j <= visits are looked at.
        """
        first, second = self._distances(x)
        near_first, near_second = (d.argsort(1, kind="stable")[:, :self.visits] for d in (first, second))
        i, j = np.nonzero(np.outer(np.arange(near_first.shape[1]) + 1, np.arange(near_second.shape[1]) + 1) <= self.visits)
        away = np.take_along_axis(first, near_first, 1)[:, i] + np.take_along_axis(second, near_second, 1)[:, j]
        best = away.argsort(1, kind="stable")[:, :self.visits]
        return np.take_along_axis(near_first, i[best], 1) * len(self.books[1]) + np.take_along_axis(near_second, j[best], 1)


def fit_index(sample: np.ndarray, crowd: float, similarity: float = SIMILARITY) -> MultiIndex:
    """The index with the least work for each vector, when one shares its label with ``crowd`` others on average."""
    work = lambda index: index.visits * (MOVE + crowd / index.cells)
    best, size = MultiIndex(sample, CODE_WORDS, similarity), CODE_WORDS * 2
    while size <= len(sample) / 20:
        larger = MultiIndex(sample, size, similarity)
        if work(larger) >= work(best):
            break
        best, size = larger, size * 2
    return best


def _vectors(column: pa.Array) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return rows.reshape(len(column), -1) if len(column) else np.empty((0, 1))


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1)[:, None]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite component, not all zero."""
    infinite = F.lit(float("inf"))
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _compare(similarity: float):
    def compare(homes: pa.Table, visits: pa.Table) -> pa.Table:
        """(vec_id, root, n_links) for the vectors of one block that are linked in it.

        Two vectors that visit each other meet twice, and each meeting counts for
        the visitor; if only one visits the other, their meeting counts for both.
        """
        if not len(homes) or not len(visits):
            return pa.table({"vec_id": pa.array([], pa.int64()), "root": pa.array([], pa.int64()), "n_links": pa.array([], pa.int64())})
        (a, n_a), (b, n_b) = ((t.column("vec_id").to_numpy(), t.column("copies").to_numpy()) for t in (homes, visits))
        x, y = (_unit(_vectors(pa.concat_arrays(t.column("vector").chunks))) for t in (homes, visits))
        near = (x @ y.T >= similarity) & (a[:, None] != b)
        cell, of_visitor = np.unique(visits.column("home").to_numpy(), return_inverse=True)
        visited = _vectors(pa.concat_arrays(homes.column("cells").chunks)).astype(np.int64)
        place = np.minimum(np.searchsorted(cell, visited), len(cell) - 1)
        returned = np.zeros((len(a), len(cell)), bool)
        row, column = np.nonzero(cell[place] == visited)
        returned[row, place[row, column]] = True
        once = near & ~returned[:, of_visitor]
        nodes, node = np.unique(np.concatenate([a, b]), return_inverse=True)
        links = np.zeros(len(nodes), np.int64)
        np.add.at(links, node, np.concatenate([once @ n_b, near.T @ n_a]))
        i, j = np.nonzero(near)
        roots = roots_within(len(nodes), node[:len(a)][i], node[len(a):][j])
        linked = np.unique(np.concatenate([node[:len(a)][near.any(1)], node[len(a):][near.any(0)]]))
        return pa.table({"vec_id": nodes[linked], "root": nodes[roots[linked]], "n_links": links[linked]})
    return compare


def count_links(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(vec_id, root, n_links) rows of linked vectors: parts of their number of links, and smaller vectors they are joined to.

    vectors: distinct (vec_id, vector, label, copies) rows that are ``usable``
    and have a label; all have the same number of components. Two vectors are
    linked if their labels are equal and their cosine is at least ``similarity``.
    """
    labels = vectors.groupBy("label").agg(F.count(F.lit(1)).cast("double").alias("n"))
    rows, squares = labels.agg(F.sum("n"), F.sum(F.col("n") * F.col("n"))).first()
    counted = "vec_id long, root long, n_links long"
    rate = min(1.0, SAMPLE / (rows or 1))
    draw = F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1 << 30)) < int(rate * (1 << 30))
    sample = vectors.where(draw).select("vector").toArrow().column(0)
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], counted)
    index = fit_index(_unit(_vectors(pa.concat_arrays(sample.chunks))), squares / rows, similarity)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector with the cells that it visits; the first is its own."""
        for batch in batches:
            for first in range(0, batch.num_rows, 4000):
                part = batch.slice(first, 4000)
                cells = index.nearest_cells(_unit(_vectors(part.column("vector"))))
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1]), pa.array(cells.ravel().astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*part.schema.names, "cells"])

    columns = ["vec_id", "vector", "label", "copies"]
    types = dict(vectors.dtypes)
    placed = saved(vectors.select(*columns).mapInArrow(visit, ", ".join(f"{c} {types[c]}" for c in columns) + ", cells array<int>"))
    home = F.element_at("cells", 1)
    homes = placed.select(*columns, "cells", home.alias("cell"))
    visits = placed.select(*columns, home.alias("home"), F.explode("cells").alias("cell"))
    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    sizes = saved(homes.groupBy("label", "cell").agg(F.count(F.lit(1)).alias("n_homes")).join(
        visits.groupBy("label", "cell").agg(F.count(F.lit(1)).alias("n_visits")), ["label", "cell"])
        .select("label", "cell", blocks("n_homes").alias("rows"), blocks("n_visits").alias("cols")))

    keys = ["label", "cell", "rows_block", "cols_block"]

    def dealt(rows: DataFrame, extra: str, own: str, other: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return (rows.join(sizes, ["label", "cell"])
                .withColumn(f"{own}_block", F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int"))
                .withColumn(f"{other}_block", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select(*(F.col(c).alias(c) for c in ("vec_id", "vector", "copies", extra, *keys))))

    return (dealt(homes, "cells", "rows", "cols").groupBy(*keys)
            .cogroup(dealt(visits, "home", "cols", "rows").groupBy(*keys)).applyInArrow(_compare(similarity), counted))


def find_near_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every (vec_id, vector, label) row.

    Vectors without a direction or without a label link with nothing. Rows
    repeated with the same id are different vectors with one name.
    """
    good = vectors.where(usable(F.col("vector")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    groups = saved(good.groupBy("label", "vector").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("n")))
    counted = saved(count_links(groups.select(F.col("first").alias("vec_id"), "vector", "label", F.col("n").alias("copies")), similarity))
    linked = counted.groupBy(F.col("vec_id").alias("first")).agg(F.sum("n_links").alias("others"))
    joined = connected(counted.where("root != vec_id").select(F.col("root").alias("a"), F.col("vec_id").alias("b")))
    classes = groups.join(linked, "first", "left").join(joined.withColumnRenamed("node", "first"), "first", "left").select(
        "label", "vector", (F.coalesce("others", F.lit(0)) + F.col("n") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"))
    found = good.join(saved(classes.where("n_links > 0")), ["label", "vector"], "left").unionByName(
        vectors.where(~(usable(F.col("vector")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())),
        allowMissingColumns=True)
    component = F.coalesce("component_id", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with the number of its near duplicates and their group."""
    vectors = read_table(spark, folder, "embeddings").withColumnRenamed("embedding", "vector")
    return find_near_vectors(vectors.select("vec_id", "vector", "label"))
