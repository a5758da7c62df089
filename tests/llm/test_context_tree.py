"""Language-model scores against a plain recursive context tree, on small invented texts."""

from __future__ import annotations

import math
import os
import subprocess
import sys
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from martlet.llm import context_tree

TEXTS = {1: "the cat sat on the mat", 2: "The  cat\tate", 3: "the dog sat", 4: "", 5: "the cat the cat the cat", 6: "über"}


def coded(text):
    return b"\xff" * context_tree.DEPTH + b" ".join(text.lower().encode().split()) + b"\xff"


def kt(zeros, ones):
    total = zeros + ones
    return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.log(math.pi) - math.lgamma(total + 1)


def brute_force(texts, trained):
    """log10 probability of each text; a node is (context, the bits of the byte so far)."""
    depth, counts, children = context_tree.DEPTH, defaultdict(lambda: [0, 0]), defaultdict(set)
    steps = lambda data, i: [(f"{data[i]:08b}"[:k], int(f"{data[i]:08b}"[k])) for k in range(8)]
    for number, text in texts.items():
        data = coded(text)
        for i in range(depth, len(data)):
            for bits, bit in steps(data, i):
                for d in range(depth + 1):
                    counts[data[i - d:i], bits][bit] += number in trained
                    if d:
                        children[data[i - d + 1:i], bits].add(data[i - d:i])
    known = {}

    def mixed(context, bits):
        if (context, bits) not in known:
            own = kt(*counts[context, bits])
            if len(context) < depth:
                below = sum(mixed(longer, bits) for longer in children[context, bits])
                own = math.log((math.exp(own) + math.exp(below)) / 2)
            known[context, bits] = own
        return known[context, bits]

    scores = {}
    for number, text in texts.items():
        data, total = coded(text), 0.0
        for i in range(depth, len(data)):
            for bits, bit in steps(data, i):
                for d in range(depth, -1, -1):
                    zeros, ones = counts[data[i - d:i], bits]
                    own = (ones + 0.5) / (zeros + ones + 1)
                    share = 1 if d == depth else math.exp(kt(zeros, ones) - mixed(data[i - d:i], bits)) / 2
                    one = own if d == depth else share * own + (1 - share) * one
                total += math.log10(one if bit else 1 - one)
        scores[number] = total
    return scores


def test_scores_equal_a_recursive_tree(spark):
    rows = [(i, t, i not in (2, 6)) for i, t in TEXTS.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean")
    found = {r["doc_id"]: r["score"] for r in context_tree.score_texts(docs).collect()}
    assert found == pytest.approx(brute_force(TEXTS, {i for i, _, trained in rows if trained}))


def test_parts_of_a_common_context_add_up(monkeypatch):
    draw = np.random.default_rng(3)
    code = np.unique(draw.integers(0, 9, 3000) << 40 | draw.integers(0, 30, 3000) << 24 | 0x746800 | draw.integers(0, 99, 3000))
    grams, top = pa.table({"code": code, "n": draw.integers(0, 5, len(code))}), draw.random((2, 2, 1 << 16))
    whole = [context_tree._weigh(grams), context_tree._predict(top)(grams)]
    monkeypatch.setattr(context_tree, "PART", 100)
    assert len(context_tree._parts(code)) > 10
    for a, b in zip(whole, [context_tree._weigh(grams), context_tree._predict(top)(grams)]):
        assert all(np.allclose(x, y) for x, y in zip(a, b))


def test_a_worker_keeps_only_the_result():
    code = """
import os, sys
import numpy as np
import pyarrow as pa
from martlet.llm.tables import lean
def held():
    with open("/proc/self/statm") as f:
        return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20
def work():
    parts = [np.ones(12_000) for _ in range(3000)]  # 288 MB in small pieces; the last one stays
    return pa.table({"n": parts[-1]})
before = held()
result = lean(work)
print(held() - before)
"""
    found = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True, env={**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)})
    assert int(found.stdout) < 60


def test_saved_tables_are_stored_compactly(spark):
    from martlet.llm.tables import saved

    files = saved(spark.range(10).toDF("code")).inputFiles()
    assert files and all(".zstd." in name for name in files)
