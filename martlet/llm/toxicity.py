"""Toxicity severity by cumulative-link ordinal regression.

Every document is a sparse vector of hashed words and word beginnings, so that
inflected and compounded insults share features with their stems. One weight
vector gives each document a single toxicity value f; ordered thresholds turn
it into grades: P(grade >= k) = sigmoid(f - threshold k). The expected severity
is the sum of these probabilities. The model is fitted on a bounded sample of
labelled documents and applied to each document where it is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.tables import read_table
from martlet.llm.words import U64, Words, text_slices

BITS = 18                # 2**18 hashed features
STEMS = (4, 5)           # word beginnings in bytes that are features besides whole words
SAMPLE = 5_000           # labelled documents to learn from, at most this many on average
STEPS = 150
RATE = 2.0               # below the inverse of the loss's largest curvature, as texts have length 1
PENALTY = 3e-5
REACHED = 0.4            # a grade counts as reached from this probability on


def severity_grade(toxic: Column, quality: Column) -> Column:
    """0 for not toxic, 1 for toxic, 2 for toxic and of poor quality; null without a toxicity label."""
    return F.when(toxic == 0, 0).when(toxic == 1, F.when(quality == 0, 2).otherwise(1))


class SparseRows:
    """Feature counts of some texts: features[i] occurs counts[i] times in text rows[i]."""

    def __init__(self, texts: pa.Array):
        words = Words(texts, lower=True)
        hashes = [words.hashes(), *(words.prefix_hashes(n) * U64(2 * n + 1) for n in STEMS)]
        feature = np.concatenate(hashes) >> U64(64 - BITS)
        pairs, self.counts = np.unique(np.tile(words.text, len(hashes)).astype(np.int64) << BITS
                                       | feature.astype(np.int64), return_counts=True)
        self.rows, self.features, self.n = pairs >> BITS, pairs & ((1 << BITS) - 1), len(texts)
        self.n_words = np.diff(words.first)


def _values(rows: np.ndarray, features: np.ndarray, counts: np.ndarray, n: int, rarity: np.ndarray) -> np.ndarray:
    """Damped counts weighted by rarity, each text scaled to length 1."""
    x = np.sqrt(counts) * rarity[features]
    return x / np.sqrt(np.bincount(rows, x * x, minlength=n))[rows]


class OrdinalModel:
    """Weights shared by all grades and one threshold for each grade above the lowest."""

    def __init__(self, grades: list[int], rows: np.ndarray, features: np.ndarray, counts: np.ndarray):
        size, n = 1 << BITS, len(grades)
        self.levels = sorted(set(grades))
        y = np.searchsorted(self.levels, grades)
        seen = np.bincount(features, minlength=size)
        self.rarity = np.where(seen > 1, np.log((n + 1) / (seen + 1)) + 0.01, 0.0)  # a feature of one text tells nothing
        self.weights = np.zeros(size)
        tops = len(self.levels) - 1
        self.thresholds = np.arange(tops, dtype=float)
        if tops < 1:
            return
        used = self.rarity[features] > 0
        rows, features, counts = rows[used], features[used], counts[used]
        x = _values(rows, features, counts, n, self.rarity)
        share = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y == 0).sum())  # toxic or not weigh the same
        ahead_w, ahead_t = self.weights, self.thresholds
        for step in range(STEPS):  # Nesterov's accelerated gradient over the whole sample
            f = np.bincount(rows, ahead_w[features] * x, minlength=n)
            edges = np.concatenate([[-np.inf], ahead_t, [np.inf]])
            low, high = _sigmoid(f - edges[y]), _sigmoid(f - edges[y + 1])
            chance = np.maximum(low - high, 1e-9)
            to_w = PENALTY * ahead_w - np.bincount(features, x * ((1 - low - high) * share)[rows], minlength=size)
            slope_low, slope_high = low * (1 - low) / chance * share, high * (1 - high) / chance * share
            to_t = np.array([slope_low[y == k + 1].sum() - slope_high[y == k].sum() for k in range(tops)])
            w, t = ahead_w - RATE * to_w, np.maximum.accumulate(ahead_t - RATE * to_t + 1e-6 * np.arange(tops))
            ahead_w = w + step / (step + 3) * (w - self.weights)
            ahead_t = np.maximum.accumulate(t + step / (step + 3) * (t - self.thresholds))
            self.weights, self.thresholds = w, t

    def at_least(self, texts: pa.Array) -> np.ndarray:
        """P(grade >= k) for each text and each grade above the lowest; 0 for texts without a word."""
        found = SparseRows(texts)
        x = _values(found.rows, found.features, found.counts, found.n, self.rarity)
        f = np.bincount(found.rows, self.weights[found.features] * x, minlength=found.n)
        return _sigmoid(f[:, None] - self.thresholds) * (found.n_words > 0)[:, None]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text of (grade, text) by its features and their counts."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            found = SparseRows(part.column("text"))
            at = np.searchsorted(found.rows, np.arange(found.n + 1))
            packed = [[column[a:b].astype(np.int32).tobytes() for a, b in zip(at[:-1], at[1:])]
                      for column in (found.features, found.counts)]
            yield pa.RecordBatch.from_arrays(
                [part.column("grade"), *(pa.array(x, pa.binary()) for x in packed)], names=["grade", "features", "counts"])


def learn_severity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> OrdinalModel:
    """A model from (doc_id, text) rows and (doc_id, toxic, quality) rows."""
    graded = labels.select("doc_id", severity_grade(F.col("toxic"), F.col("quality")).alias("grade")).where(
        "grade is not null and doc_id is not null").dropDuplicates(["doc_id"])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("learn")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = graded.where(draw < F.lit(sample / max(1, graded.count())))
    rows = (docs.select("doc_id", "text").join(drawn, "doc_id").select("grade", "text")
            .mapInArrow(_features, "grade int, features binary, counts binary").collect())
    features = np.frombuffer(b"".join(r["features"] for r in rows), np.int32)
    counts = np.frombuffer(b"".join(r["counts"] for r in rows), np.int32)
    index = np.repeat(np.arange(len(rows)), [len(r["features"]) // 4 for r in rows])
    return OrdinalModel([r["grade"] for r in rows], index, features, counts)


def score_severity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """(doc_id, severity, grade, toxic) of (doc_id, text) rows.

    severity: the expected grade; grade: the highest grade reached with
    a probability of REACHED or more; toxic: whether that is above 0. Null texts, texts without
    a word, and all texts if only one grade is known, get severity 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2**18 weights and rarities: 4 MB at any size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                levels, reached = np.array(shared.value.levels or [0]), shared.value.at_least(part.column("text"))
                grade = levels[(reached >= REACHED).sum(1)]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(reached @ np.diff(levels).astype(float)),
                    pa.array(grade.astype(np.int32)), pa.array(grade > 0)],
                    names=["doc_id", "severity", "grade", "toxic"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, severity double, grade int, toxic boolean")


def document_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its expected toxicity severity."""
    docs = read_table(spark, folder, "documents")
    return score_severity(docs, learn_severity(docs, read_table(spark, folder, "labels")))
