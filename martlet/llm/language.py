"""Language identification in two levels: first the family, then the language.

Texts are described by the frequencies of their hashed byte trigrams. Linear
support vector machines, one for each pair of families and one for each pair
of languages within a family, are fitted on a bounded sample of labelled
documents; every document is then scored where it is read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.llm.linear import fit_margin
from martlet.llm.tables import in_fold, read_table
from martlet.llm.words import text_bytes, text_slices

BUCKETS = 1 << 12
SAMPLE = 2400          # labelled documents to learn from, shared evenly by the languages
UNKNOWN = "und"
#: Family of each language code; any other language is a family of its own.
FAMILIES = {
    "ca": "romance", "es": "romance", "fr": "romance", "it": "romance", "pt": "romance", "ro": "romance",
    "af": "germanic", "da": "germanic", "de": "germanic", "en": "germanic", "nl": "germanic", "no": "germanic",
    "sv": "germanic",
    "bg": "slavic", "cs": "slavic", "pl": "slavic", "ru": "slavic", "sk": "slavic", "uk": "slavic",
}
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of each byte trigram, index of its text)."""
    at, data = text_bytes(texts)
    low = _LOWER[data].astype(np.uint32)
    if len(low) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    code = (low[:-2] << 16 | low[1:-1] << 8 | low[2:]) * np.uint32(0x9E3779B1) >> np.uint32(32 - 12)
    n = np.maximum(np.diff(at) - 2, 0)
    text = np.repeat(np.arange(len(texts)), n)
    place = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(at[:-1], n)
    return code[place].astype(np.int64), text


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text of (lang, text) by its trigram frequencies, as 32-bit floats."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            code, text = _trigrams(part.column("text"))
            counts = np.bincount(text * BUCKETS + code, minlength=part.num_rows * BUCKETS)
            x = counts.reshape(-1, BUCKETS).astype(np.float32)
            x /= np.maximum(x.sum(1, keepdims=True), 1)
            yield pa.RecordBatch.from_arrays(
                [part.column("lang"), pa.array([row.tobytes() for row in x], pa.binary())], names=["lang", "x"])


class LanguageModel:
    """Machines for pairs of families and for pairs of languages within a family."""

    def __init__(self, langs: list[str], x: np.ndarray, families: dict[str, str] = FAMILIES):
        labels = np.array(langs)
        groups = np.array([families.get(lang, lang) for lang in langs])
        scale = 1 / np.sqrt(x.mean(0) + np.float32(1e-5)) if len(x) else np.ones(BUCKETS, np.float32)
        self.members = {g: sorted(set(labels[groups == g])) for g in sorted(set(groups))}
        self.weights, self.biases, self.pairs = [], [], {}
        x = x * scale
        self._fit(sorted(self.members), groups, x, scale)
        for names in self.members.values():
            self._fit(names, labels, x, scale)

    def _fit(self, names: list[str], labels: np.ndarray, x: np.ndarray, scale: np.ndarray) -> None:
        for a, b in combinations(names, 2):
            used = (labels == a) | (labels == b)
            w, bias = fit_margin(x[used], labels[used] == a)
            self.pairs[a, b] = len(self.weights)
            self.weights.append((w * scale).astype(np.float32))
            self.biases.append(bias)

    def _choose(self, names: list[str], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index of the name that wins most pairs, by mean probability; that mean)."""
        won = np.zeros((len(margins), len(names)))
        for (i, a), (j, b) in combinations(enumerate(names), 2):
            p = 1 / (1 + np.exp(-np.clip(2 * margins[:, self.pairs[a, b]], -30, 30)))
            won[:, i] += p
            won[:, j] += 1 - p
        won = won / (len(names) - 1) if len(names) > 1 else won + 1
        best = won.argmax(1)
        return best, won[np.arange(len(won)), best]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(language, score from 0 to 1) of each text."""
        code, text = _trigrams(texts)
        n = np.bincount(text, minlength=len(texts))
        margins = np.empty((len(texts), len(self.weights)))
        for m, (w, bias) in enumerate(zip(self.weights, self.biases)):
            margins[:, m] = np.bincount(text, w[code], minlength=len(texts)) / np.maximum(n, 1) + bias
        groups = sorted(self.members)
        family, family_score = self._choose(groups, margins)
        lang, score = np.empty(len(texts), object), np.zeros(len(texts))
        for i, group in enumerate(groups):
            rows = family == i
            best, within = self._choose(self.members[group], margins[rows])
            lang[rows] = np.array(self.members[group], object)[best]
            score[rows] = family_score[rows] * within
        return lang, score


def learn_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """A model from (doc_id, text, lang) rows; about ``sample`` of them are drawn by their id, evenly over languages."""
    counts = {r["lang"]: r["count"] for r in labelled.where("lang is not null").groupBy("lang").count().collect()}
    share = sample / max(1, len(counts))
    rate = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, share / n))) if counts else F.lit(None)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("learn")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    langs, x = [], np.empty((0, BUCKETS), np.float32)
    if counts:
        drawn = labelled.where("lang is not null").where(draw < F.element_at(rate, F.col("lang")))
        found = drawn.select("lang", "text").mapInArrow(_frequencies, "lang string, x binary").toArrow()
        langs = found.column("lang").to_pylist()
        x = np.empty((len(langs), BUCKETS), np.float32)
        for i, row in enumerate(found.column("x")):
            x[i] = np.frombuffer(row.as_buffer(), np.float32)
        del found
    return LanguageModel(langs, x)


def identify(docs: DataFrame, model: LanguageModel, keep: bool = False) -> DataFrame:
    """(doc_id, lang_pred, score) of rows with doc_id and text, or with ``keep`` all their columns and ``_lang_pred``, ``_score``.

    A text without a letter, a null text, or any text while the model knows
    no language gets ``und`` with score 0.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                readable = part.column("_readable").to_numpy(zero_copy_only=False) & bool(model.members)
                lang, score = (model.predict(part.column("text")) if model.members
                               else (np.full(part.num_rows, UNKNOWN, object), np.zeros(part.num_rows)))
                yield pa.RecordBatch.from_arrays([
                    *(part.column(c) for c in columns), pa.array(np.where(readable, lang, UNKNOWN), pa.string()),
                    pa.array(np.where(readable, score, 0.0))], names=[*columns, *made.names])

    columns = docs.columns if keep else ["doc_id"]
    mark = "_" if keep else ""
    made = T.StructType([T.StructField(f"{mark}lang_pred", T.StringType()), T.StructField(f"{mark}score", T.DoubleType())])
    rows = docs.select(*dict.fromkeys(["doc_id", "text", *columns]), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_readable"))
    return rows.mapInArrow(predict, T.StructType([*docs.select(*columns).schema, *made]))


def training_rows(docs: DataFrame) -> DataFrame:
    """The documents that language models may learn from; the others are held out."""
    return docs.where(~in_fold(F.col("doc_id"), 4, 2))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its predicted language; a quarter of the documents is never learned from."""
    docs = read_table(spark, folder, "documents")
    found = identify(docs, learn_languages(training_rows(docs)))
    return found.select("doc_id", in_fold(F.col("doc_id"), 4, 2).alias("held_out"), "lang_pred", "score")
