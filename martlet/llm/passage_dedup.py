"""Remove long passages that repeat across documents.

A passage repeats if its 50 words also stand in a document with a smaller id.
Windows of 50 words are compared by fingerprints, in two steps:

* The ten-word run with the smallest hash inside a window groups the windows.
  Neighbouring windows mostly share it, so a stretch of about twenty windows
  moves as a single row. Stretches of a group that agree in all their words
  repeat as a whole: all their documents but the smallest hold a repeat.
* Only groups whose stretches differ, at the edges of repeats, are compared
  again, window by window.

Only texts with such edges or with repeats are exchanged, to look up the edges
and to cut the repeats; all others stay where they are read. Partial minima are combined before each exchange, so a passage may
stand in any share of all documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.tables import read_table, saved, split_by_id
from martlet.llm.words import U64, Words, mix, run_hashes, text_slices

PASSAGE = 50      # words that make a repeat
PREFIX = 10       # words of the first split


def _stretches(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first suffix, last suffix, prefix position) of each stretch of suffixes with one prefix, as word indexes."""
    starts = np.arange(max(0, len(hashes) - PREFIX + 1))
    bits = U64(max(24, len(hashes).bit_length()))
    low = run_hashes(hashes, starts, starts + PREFIX) >> bits << bits | starts.astype(U64)
    span, covered = PASSAGE - PREFIX + 1, 1
    while covered < span and len(low):  # smallest hash of the next 2, 4, ... positions, then of all
        step = min(covered, span - covered)
        low = np.minimum(low[:-step], low[step:]) if len(low) > step else low[:0]
        covered += step
    fits = words.text[:len(low)] == words.text[PASSAGE - 1:]
    first = np.flatnonzero(fits)
    place = (low[first] & ((U64(1) << bits) - U64(1))).astype(np.int64)
    new = np.flatnonzero(np.diff(place, prepend=-1))
    last = first[np.append(new[1:], len(first)) - 1] if len(first) else first
    return first[new], last, place[new]


def _split_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = Words(part.column("text"))
            hashes = words.hashes()
            first, last, place = _stretches(words, hashes)
            text = words.text[first]
            node = mix(run_hashes(hashes, first, last + PASSAGE) + (place - first).astype(U64))
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").take(pa.array(text)),
                pa.array(run_hashes(hashes, place, place + PREFIX).view(np.int64)), pa.array(node.view(np.int64)),
                pa.array((first - words.first[text]).astype(np.int32)), pa.array((last - first + 1).astype(np.int32))],
                names=["doc_id", "prefix", "node", "start", "n"])


def _deepen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, node, start) for each suffix of the listed stretches; the node is its first 50 words."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = Words(part.column("text"))
            lists = part.column("stretches")
            stretch = lists.flatten()
            start, n = (stretch.field(i).to_numpy().astype(np.int64) for i in (0, 1))
            text = np.repeat(np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy()), n)
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - start, n)
            first = words.first[text] + at
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").take(pa.array(text)),
                pa.array(run_hashes(words.hashes(), first, first + PASSAGE).view(np.int64)), pa.array(at.astype(np.int32))],
                names=["doc_id", "node", "start"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, start, n): words start to start + n + 49 of a document also stand in one with a smaller id.

    docs: (doc_id, text) rows with an id.
    """
    stretches = saved(docs.mapInArrow(_split_suffixes, "doc_id long, prefix long, node long, start int, n int"))
    nodes = saved(stretches.groupBy("prefix", "node").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")))
    whole = stretches.join(nodes.where("first < last").drop("last"), ["prefix", "node"]).where("doc_id > first").select(
        "doc_id", "start", "n")

    branching = nodes.groupBy("prefix").agg(F.min("first").alias("a"), F.max("first").alias("b")).where("a < b")
    leaders = nodes.join(branching.select("prefix"), "prefix").select(
        "prefix", "node", F.col("first").alias("doc_id"))
    edges = saved(stretches.join(leaders, ["prefix", "node", "doc_id"]).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "n")).alias("stretches")))
    edged, _ = split_by_id(docs, edges, "doc_id")
    suffixes = saved(edged.join(edges, "doc_id").select("doc_id", "text", "stretches").mapInArrow(
        _deepen, "doc_id long, node long, start int"))
    deep = suffixes.groupBy("node").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    single = suffixes.join(deep.drop("last"), "node").where("doc_id > first").select("doc_id", "start", F.lit(1).alias("n"))
    return whole.unionByName(single)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept_texts, n_words, n_removed = [], [], []
        for text, repeats in zip(batch.column("text"), batch.column("repeats")):
            words = (text.as_py() or "").encode().split()
            kept = words
            if repeats.is_valid and len(repeats):
                change = np.zeros(len(words) + 1, np.int64)
                start, n = (repeats.values.field(i).to_numpy() for i in (0, 1))
                np.add.at(change, start, 1)
                np.add.at(change, start + n + PASSAGE - 1, -1)
                kept = [word for word, covered in zip(words, np.cumsum(change)) if not covered]
            kept_texts.append(b" ".join(kept).decode())
            n_words.append(len(words))
            n_removed.append(len(words) - len(kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(kept_texts, pa.string()), pa.array(n_words, pa.int64()),
             pa.array(n_removed, pa.int64())], names=["doc_id", "kept_text", "n_words", "n_removed"])


def cut_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, kept_text, n_words, n_removed) for every document.

    A word goes if it lies in 50 consecutive words that also stand in a
    document with a smaller id; what stays is joined by single blanks. Null
    texts have no words. Rows without an id are kept whole and remove nothing;
    rows repeated with one id do not remove each other.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    repeats = saved(repeated_passages(rows.where("doc_id is not null")).groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "n")).alias("repeats")))
    touched, whole = split_by_id(rows, repeats, "doc_id")
    found = touched.join(repeats, "doc_id", "left").select("doc_id", "text", "repeats")
    return found.unionByName(whole, allowMissingColumns=True).mapInArrow(
        _cut, "doc_id long, kept_text string, n_words long, n_removed long")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word counts and the digest of what stays of it."""
    found = cut_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
