"""Set similarity join on word shingles by chosen paths.

A document is the set of its hashed runs of five words. In every run of the
join, sets are split recursively: a set goes on with the few shingles whose
hash, seeded by the path so far, falls below a limit that shrinks with the size
of the set. Sets that share most of their shingles choose common paths; others
part quickly. Small groups that share a path are compared by short sketches, so
large ones are split once more first. Runs are repeated until a pair at the
wanted similarity is found with the target recall.

Sets that seem similar are joined to clusters, and within a cluster every pair
is counted exactly. Only sums and spanning links leave a comparison, never all
pairs of a group. Equal sets count as one while searching, and crowded groups
are compared block by block in separate tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.components import connected, roots_within
from martlet.llm.tables import read_table, saved
from martlet.llm.words import U64, Words, mix, run_hashes, text_slices

SHINGLE = 5
SIMILARITY = 0.8
CHOSEN = 1.6          # mean number of shingles by which a set goes on
RECALL = 0.999        # of pairs at the lowest wanted similarity
SMALL = 64            # groups up to this size are compared after two splits, larger ones after three
BINS = 128            # bytes of a sketch
BLOCK = 500           # sets of one cluster or group compared in one task with as many others
FULL = 1_000          # shingles from which on a set counts as more than one when a cluster is cut into blocks
_TOKEN_BITS = 44


def runs_needed(similarity: float, recall: float) -> int:
    """Runs until a pair of this similarity is found, at worst one set within the other: those share the fewest paths."""
    common = CHOSEN * similarity
    found = 1.0
    for _ in range(3):
        found = 1 - math.exp(-common * found)
    return math.ceil(math.log(1 - recall) / math.log(1 - found))


class ShingleSets:
    """Distinct shingles of some texts: ``tokens[at[i]:at[i + 1]]``, ascending, are those of text i.

    A text of fewer than five words has one shingle of all its words.
    """

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        n = np.diff(words.first)
        shingles = np.where(n > 0, np.maximum(n - SHINGLE + 1, 1), 0)
        text = np.repeat(np.arange(len(n)), shingles)
        start = np.arange(len(text)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + words.first[:-1][text]
        tokens = run_hashes(words.hashes(), start, np.minimum(start + SHINGLE, words.first[1:][text]))
        keys = np.unique(text.astype(U64) << U64(_TOKEN_BITS) | tokens >> U64(64 - _TOKEN_BITS))
        self.text = (keys >> U64(_TOKEN_BITS)).astype(np.int64)
        self.tokens = keys & U64((1 << _TOKEN_BITS) - 1)
        self.at = np.searchsorted(self.text, np.arange(len(n) + 1))
        self.sizes = np.diff(self.at)

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Two 64-bit sums that identify each set."""
        def sums(values: np.ndarray) -> np.ndarray:
            total = np.concatenate([np.zeros(1, U64), np.cumsum(values, dtype=U64)])
            return (total[self.at[1:]] - total[self.at[:-1]]).view(np.int64)
        return sums(mix(self.tokens)), sums(mix(self.tokens ^ U64(0x5851F42D4C957F2D)))

    def sketches(self) -> np.ndarray:
        """A byte of the smallest shingle in each of BINS ranges of shingles; 0 for an empty range."""
        sketch = np.zeros((len(self.sizes), BINS), np.uint8)
        place = self.text * BINS + (self.tokens >> U64(_TOKEN_BITS - 7)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        sketch.ravel()[place[first]] = mix(self.tokens[first]) % U64(255) + U64(1)
        return sketch

    def _split(self, text: np.ndarray, path: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longer paths that the given paths of the given texts go on with."""
        n = self.sizes[text]
        token = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(self.at[text], n)
        drawn = mix(self.tokens[token] ^ np.repeat(path, n))
        limit = np.minimum(CHOSEN / np.maximum(n, 1), 1 - 1e-12) * 2.0**64
        chosen = drawn <= np.repeat(limit.astype(U64), n)
        return np.repeat(text, n)[chosen], mix(drawn[chosen])

    def paths(self, runs: int) -> tuple[np.ndarray, np.ndarray]:
        """(text, path) after two splits, with even numbers, and after three, with odd ones."""
        found = []
        for run in range(runs):
            text = np.flatnonzero(self.sizes)
            path = np.full(len(text), mix(np.array([run + 1], U64))[0])
            for split in range(3):
                text, path = self._split(text, path)
                if split:
                    found.append((text, path & ~U64(1) | U64(split - 1)))
        text, path = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(text, kind="stable")
        return text[order], path[order]


def _describe(runs: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = ShingleSets(part.column("text"))
                text, path = sets.paths(runs)
                ends = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), *(pa.array(x) for x in sets.digests()), pa.array(sets.sizes),
                    pa.array([x.tobytes() for x in sets.sketches()], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(path.view(np.int64)))],
                    names=["doc_id", "set_a", "set_b", "size", "sketch", "paths"])
    return describe


def _similar_sketches(table: pa.Table) -> pa.Table:
    """(a, b): links that join the sets of each group whose sketches agree well enough."""
    key = np.rec.fromarrays([table.column(c).to_numpy() for c in ("path", "low", "high")])
    order = np.argsort(key, kind="stable")
    group = np.cumsum(np.concatenate([[0], (key[order][1:] != key[order][:-1])]))
    ids = table.column("doc_id").to_numpy()[order]
    sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, BINS)[order]
    nodes, node = np.unique(ids, return_inverse=True)
    roots, left, step = None, np.arange(len(ids) - 1), 1
    while len(left):
        left = left[left + step < len(ids)]
        left = left[group[left] == group[left + step]]
        for some in np.array_split(left, len(left) // 50_000 + 1):
            some = some[node[some] != node[some + step]] if roots is None else some[
                roots[node[some]] != roots[node[some + step]]]
            x, y = sketch[some], sketch[some + step]
            filled = np.maximum(((x | y) > 0).sum(1), 1)
            near = ((x == y) & (x > 0)).sum(1) / filled >= SIMILARITY - 1.6 / np.sqrt(filled)
            roots = roots_within(len(nodes), node[some[near]], node[some[near] + step], roots)
        step += 1
    linked = np.flatnonzero(roots != np.arange(len(nodes))) if roots is not None else np.empty(0, int)
    return pa.table({"a": nodes[roots[linked]] if len(linked) else pa.array([], pa.int64()),
                     "b": nodes[linked] if len(linked) else pa.array([], pa.int64())})


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common tokens of each two sets."""
    tokens, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    shared = seen[column] > 1
    row, column = row[shared], (np.cumsum(seen > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        a, b = np.searchsorted(column, [first, first + 2048])
        held = np.zeros((len(sets), 2048), np.float32)
        held[row[a:b], column[a:b] - first] = 1
        common += held @ held.T
    return common


def _count_links(table: pa.Table) -> pa.Table:
    """(doc_id, root, n_links) for each set of each cluster block: exact links within the block, and what they join."""
    order = np.lexsort([table.column(c).to_numpy() for c in ("high", "low", "cluster")])
    table = table.take(order)
    keys = np.stack([table.column(c).to_numpy().astype(np.int64) for c in ("cluster", "low", "high")], 1)
    ids, copies, own = (table.column(c).to_numpy() for c in ("doc_id", "copies", "own"))
    edges = np.concatenate([[0], np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1, [len(ids)]])
    roots, links = ids.copy(), np.zeros(len(ids), np.int64)
    for a, b in zip(edges[:-1], edges[1:]):
        found = ShingleSets(pa.concat_arrays(table.column("text").slice(a, b - a).chunks))
        common = _overlaps(np.split(found.tokens, found.at[1:-1]))
        near = common >= SIMILARITY * (found.sizes[:, None] + found.sizes - common) - 1e-3
        np.fill_diagonal(near, False)
        if keys[a, 1] != keys[a, 2]:
            near &= own[a:b, None] != own[a:b]
        links[a:b] = near @ copies[a:b]
        x, y = np.nonzero(near)
        roots[a:b] = ids[a:b][roots_within(b - a, x, y)]
    return pa.table({"doc_id": ids, "root": roots, "n_links": links})


def _in_blocks(rows: DataFrame, key: str, size: str, rows_per_task: int, weight: Column | int = 1) -> DataFrame:
    """Rows of each ``key`` dealt to pairs of blocks (low, high), and to ``part``, which tasks take together.

    size: the weight of all rows of the key; weight: as how many rows one counts.
    """
    blocks = F.ceil(F.col(size) / BLOCK).cast("int")
    dealt = (rows.withColumn("_blocks", blocks)
             .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("_blocks")).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
             .withColumn("low", F.least("own", "_other")).withColumn("high", F.greatest("own", "_other")))
    parts = max(1, int(rows.agg(F.sum(blocks * weight)).first()[0] or 0) // rows_per_task)  # each row goes to all blocks
    return dealt.withColumn("part", F.pmod(F.xxhash64(key, "low", "high"), F.lit(parts))).drop("_blocks", "_other", size)


def find_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, class_id, n_links, kept) for every document.

    n_links: other documents whose shingles have a Jaccard similarity of 0.8
    or more; class_id: the smallest id reachable by such links; kept: whether
    that is the document itself. Null texts and texts without a word link with
    nothing, and neither do rows without an id. Repeated rows are copies.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sets = saved(rows.mapInArrow(
        _describe(runs_needed(SIMILARITY, RECALL)),
        "doc_id long, set_a long, set_b long, size long, sketch binary, paths array<long>"))
    same = ["set_a", "set_b", "size"]
    distinct = saved(sets.where("size > 0 and doc_id is not null").groupBy(*same).agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")))
    leaders = sets.join(distinct.select(*same, F.col("first").alias("doc_id"), "copies"), [*same, "doc_id"]).dropDuplicates(["doc_id"])

    paths = leaders.select("doc_id", F.explode(F.array_distinct("paths")).alias("path"))
    crowds = paths.groupBy("path").agg(F.count(F.lit(1)).alias("n")).where("n > 1").where(f"path % 2 != 0 or n <= {SMALL}")
    met = saved(paths.join(crowds, "path"))
    sketched = _in_blocks(met, "path", "n", 20_000).join(leaders.select("doc_id", "sketch"), "doc_id")
    likely = saved(sketched.groupBy("part").applyInArrow(_similar_sketches, "a long, b long"))
    clusters = connected(likely).withColumnRenamed("component", "cluster").withColumnRenamed("node", "doc_id")
    clusters = saved(clusters.join(distinct.select(
        F.col("first").alias("doc_id"), "copies", F.greatest(F.lit(1.0), F.col("size") / FULL).alias("weight")), "doc_id"))
    members = saved(clusters.join(clusters.groupBy("cluster").agg(F.sum("weight").alias("n")), "cluster"))
    texts = saved(rows.join(members.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    counted = saved(_in_blocks(members, "cluster", "n", 500, F.col("weight")).join(texts, "doc_id").groupBy("part").applyInArrow(
        _count_links, "doc_id long, root long, n_links long"))

    groups = connected(counted.where("root != doc_id").select(F.col("root").alias("a"), F.col("doc_id").alias("b")))
    links = counted.groupBy("doc_id").agg(F.sum("n_links").alias("others"))
    classes = (distinct.withColumnRenamed("first", "doc_id").join(links, "doc_id", "left")
               .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .select(*same, F.coalesce("component", "doc_id").alias("class_id"),
                       (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    found = sets.select("doc_id", *same).join(saved(classes.where("n_links > 0")), same, "left")
    named = F.col("doc_id").isNotNull()
    return found.select(
        "doc_id", F.when(named, F.coalesce("class_id", "doc_id")).alias("class_id"),
        F.when(named, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        F.col("doc_id").eqNullSafe(F.coalesce("class_id", "doc_id")).alias("kept"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near copies."""
    return find_similar(read_table(spark, folder, "documents"))
