"""Periodic runs against a brute-force search, on small invented texts."""

from __future__ import annotations

import hashlib
import random

import pytest

from martlet.llm import periodic_runs


def brute_force(words, min_words=24, min_periods=3):
    found = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(min_words, min_periods * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with runs inside runs, runs that touch, near misses, one word over and over, and odd ones."""
    draw = random.Random(7)
    new = lambda n, letters="abcdefgh": [draw.choice(letters) for _ in range(n)]
    rows = [None, "", " \n\t", "a", "a " * 23, "a\t" * 24, " ".join(["x", "y"] * 700)]
    for i in range(60):
        words = new(draw.randrange(30))
        for _ in range(draw.randrange(4)):
            block = new(draw.randint(1, 14), "abc")
            if draw.random() < 0.3:
                block = block * draw.randint(3, 9) + new(2)
            words += (block * draw.randint(2, 9))[:draw.randint(20, 200)] + new(draw.randrange(3))
        rows.append("  ".join(words))
    rows += [" ".join(new(40, "ab") * 3), " ".join(new(3000) * 4), " ".join(new(100, "a"))] + [" ".join(["b"] * 30)] * 2
    return dict(enumerate(rows))


@pytest.mark.parametrize("min_words,min_periods", [(24, 3), (4, 2), (10, 5)])
def test_runs_equal_brute_force(texts, min_words, min_periods):
    for text in texts.values():
        words = [ord(w) for w in (text or "").split()][:1500]
        assert periodic_runs.find_runs(words, min_words, min_periods) == brute_force(words, min_words, min_periods)


def test_documents_equal_brute_force(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: tuple(r)[1:] for r in periodic_runs.run_report(docs.repartition(3)).collect()}
    for i, text in texts.items():
        words = (text or "").split()
        runs = brute_force(words)
        gone = {k for start, n, period in runs for k in range(start + period, start + n)}
        top = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
        assert found[i] == (
            len(runs), *top, top[1] and 1000 * top[1] // top[2], digest("".join(f"{s},{n},{p}\n" for s, n, p in runs)),
            digest(" ".join(w for k, w in enumerate(words) if k not in gone))), i
    assert periodic_runs.collapse_runs(docs.where("false")).count() == 0
