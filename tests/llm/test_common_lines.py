"""Shared-line removal against a brute-force version, on small invented rows."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martlet.llm import common_lines

BLANKS = " \t\n\x0b\f\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def brute_force(texts, min_documents, min_characters):
    where = defaultdict(set)
    for doc, text in texts:
        for line in (text or "").split("\n"):
            where[key(line)].add((doc, text))
    gone = {k for k, docs in where.items() if len(k) >= min_characters and len(docs) >= min_documents}
    found = []
    for doc, text in texts:
        lines = (text or "").split("\n")
        stay = [line for line in lines if key(line) not in gone]
        found.append((doc, "\n".join(stay), len(lines), len(lines) - len(stay)))
    return found


def as_sorted(rows):
    return sorted(map(tuple, rows), key=repr)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: common lines in other spellings, repeats inside a text, nulls, blanks and one long text."""
    draw = random.Random(5)
    common = ["Home | About", "All rights reserved", "é", "\xa0x", "menu"]
    rows = [None, "", "\n\n", " \t\r\n", "menu", "MENU \n menu\nown", "É\né", "\n".join(["menu"] * 500)]
    for i in range(60):
        lines = [f"line {draw.randrange(400)}" for _ in range(draw.randrange(8))]
        lines += [draw.choice(["", " ", "\t"]) + draw.choice([str.upper, str])(draw.choice(common)) for _ in range(3)]
        draw.shuffle(lines)
        rows.append("\n".join(lines))
    rows.append("\n".join(f"line {i % 3000}" for i in range(20_000)))
    return list(enumerate(rows)) + [(None, "menu\nno id"), (None, "menu\nno id"), (3, " \t\r\n"), (4, "another\nmenu")]


@pytest.mark.parametrize("min_documents,min_characters", [(10, 1), (2, 1), (3, 5), (1, 2)])
def test_equals_brute_force(spark, texts, min_documents, min_characters):
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("hash", F.lit("kept apart")).repartition(5)
    found = common_lines.drop_common_lines(docs, min_documents, min_characters).collect()
    assert as_sorted(found) == as_sorted(brute_force(texts, min_documents, min_characters))


def test_bitmaps_mark_the_lines_that_stay(spark):
    docs = spark.createDataFrame([(1, "a\nb\na\nc"), (2, "A"), (3, "c c")], "doc_id long, text string")
    found = {r["doc_id"]: r["keep"] for r in common_lines.keep_bitmaps(docs, min_documents=2).collect()}
    assert {i: np.unpackbits(np.frombuffer(zlib.decompress(k), np.uint8))[:4].tolist() for i, k in found.items()} == {
        1: [0, 1, 0, 1], 2: [0, 1, 1, 1]}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert common_lines.drop_common_lines(docs).count() == 0


def test_a_line_split_over_ranges_and_batches_is_counted_whole():
    """A common line cut at any place between two ranges goes from both, whatever the batches' sizes."""
    rows = [(1, 1, 0, 0, 0)] + [(2, 2, doc, 0, line) for doc in range(12) for line in range(2)] + [(3, 3, 0, 0, 1)]
    names = ["hash", "check", "doc_id", "version", "line"]

    def stream(part, size):
        batches = [pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in part[i:i + size]],
                                              schema=pa.schema([(n, pa.int64()) for n in names]))
                   for i in range(0, len(part), size)]
        return [r for b in common_lines._stream_common(10)(iter(batches)) for r in b.to_pylist()]

    for cut in range(1, len(rows), 2):
        for size in (1, 3, 100):
            out = stream(rows[:cut], size) + stream(rows[cut:], size)
            assert sum(r["hash"] == 2 for r in out) == 24
            assert sum(r["documents"] for r in out if r["hash"] == 2) >= 10
            assert not any(r["sure"] for r in out if r["hash"] != 2)
