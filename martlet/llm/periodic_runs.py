"""Find and collapse periodic runs: stretches of words that repeat over and over.

A run is a longest stretch whose words equal the words one period before them.
Runs are found word by word. The suffix automaton of a stretch holds every
sequence of words in it; its links, from a sequence to shorter endings, form a
tree. Each appended word opens the way from the new prefix up to the root and
gives all sequences on it the new end as their last one. Link-cut access keeps
the tree as paths with one last end each, held in splay trees, so that a whole
segment of the way is recoloured at once. If a segment last ended d words ago
and its longest sequence has at least d words, the last 2 d words are a square;
the sequence reaches back as far as the period does, so the square extends to
the run, which ends where the next word breaks the period.

Only stretches that could hold a run go through the automaton: in a run of at
least 24 words and 3 periods, every word lies in 16 words that occur once more
in the text. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.words import Words, run_hashes, text_slices


def _automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """(link, longest length, state of each prefix) of the suffix automaton; state 0 is the empty sequence."""
    moves: list[dict[int, int]] = [{}]
    link, length, prefixes = [-1], [0], []
    last = 0
    for n, word in enumerate(words, 1):
        state, at = len(link), last
        moves.append({})
        length.append(n)
        link.append(0)
        while at >= 0 and word not in moves[at]:
            moves[at][word] = state
            at = link[at]
        if at >= 0:
            target = moves[at][word]
            if length[target] > length[at] + 1:
                copy = len(link)
                moves.append(moves[target].copy())
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at >= 0 and moves[at].get(word) == target:
                    moves[at][word] = copy
                    at = link[at]
                target = copy
            link[state] = target
        prefixes.append(state)
        last = state
    return link, length, prefixes


class LastEnds:
    """Last end of every state's sequences, as paths of a link tree under link-cut access."""

    def __init__(self, link: list[int], length: list[int]):
        n = len(link) + 1  # node 0 stands for no node; state s is node s + 1
        self.up = [0, *(parent + 1 for parent in link)]
        self.low, self.high = [0] * n, [0] * n  # splay children: shorter and longer sequences of the path
        self.end = [-1] * n  # at the root of each splay tree
        self.length = [0, *length]

    def _rotate(self, x: int, y: int) -> None:
        up, low, high = self.up, self.low, self.high
        z = up[y]
        if low[z] == y:
            low[z] = x
        elif high[z] == y:
            high[z] = x
        else:
            self.end[x] = self.end[y]
        if low[y] == x:
            low[y] = child = high[x]
            high[x] = y
        else:
            high[y] = child = low[x]
            low[x] = y
        if child:
            up[child] = y
        up[y], up[x] = x, z

    def _splay(self, x: int) -> None:
        up, low, high = self.up, self.low, self.high
        while True:
            y = up[x]
            if not y or (low[y] != x and high[y] != x):
                return
            z = up[y]
            if z and (low[z] == y or high[z] == y):
                self._rotate(*((y, z) if (low[y] == x) == (low[z] == y) else (x, y)))
            self._rotate(x, up[x])

    def access(self, state: int, end: int) -> list[tuple[int, int]]:
        """Set ``end`` for a state and all above it; (last end, longest length) of each segment that had one."""
        found, x, below = [], state + 1, 0
        while x:
            self._splay(x)
            last = self.end[x]
            if last >= 0 and self.length[x]:
                found.append((last, self.length[x]))
            rest = self.high[x]
            if rest:
                self.end[rest] = last
            self.high[x] = below
            below = x
            top = x
            x = self.up[x]
        self.end[top] = end
        self._splay(state + 1)
        return found


def find_runs(words: list[int], min_words: int = 24, min_periods: int = 3) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every run of at least ``min_words`` words and ``min_periods`` periods."""
    link, length, prefixes = _automaton(words)
    ends, runs = LastEnds(link, length), []
    for end, state in enumerate(prefixes):
        for last, longest in ends.access(state, end):
            period = end - last
            size = longest + period
            if size >= min_words and size >= min_periods * period and (
                    end + 1 == len(words) or words[end + 1] != words[end + 1 - period]):
                runs.append((end - size + 1, size, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _repeated_stretches(hashes: np.ndarray, text: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Longest stretches of words that all lie in ``width`` words with a copy in the same text."""
    starts = np.arange(max(0, len(hashes) - width + 1))
    starts = starts[text[starts] == text[starts + width - 1]]
    keys = run_hashes(hashes, starts, starts + width) ^ (text[starts].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    change = np.zeros(len(hashes) + 1, np.int64)
    found = np.unique(starts[np.concatenate([order[same], order[same + 1]])])
    change[found] += 1
    np.subtract.at(change, found + width, 1)
    covered = np.concatenate([[0], (np.cumsum(change[:-1]) > 0).astype(np.int8), [0]])
    covered = np.diff(covered)
    edges = [np.flatnonzero(covered == 1), np.flatnonzero(covered == -1)]
    inner = np.flatnonzero(np.diff(text)) + 1  # two texts that meet are two stretches
    inner = inner[np.searchsorted(edges[0], inner) > np.searchsorted(edges[1], inner, side="right")]
    return list(zip(np.union1d(edges[0], inner).tolist(), np.union1d(edges[1], inner).tolist()))


def _collapse(min_words: int, min_periods: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    # The overlap of a run with its copy one period on is shortest for the longest period that min_words allows.
    width = max(1, min_words - min_words // min_periods)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = Words(part.column("text"))
                hashes = words.hashes()
                runs: list[list[tuple[int, int, int]]] = [[] for _ in range(part.num_rows)]
                for start, end in _repeated_stretches(hashes, words.text, width):
                    number = int(words.text[start])
                    first = start - int(words.first[number])
                    runs[number] += [(first + at, length, period) for at, length, period
                                     in find_runs(hashes[start:end].tolist(), min_words, min_periods)]
                kept = []
                for text, found in zip(part.column("text"), runs):
                    left = (text.as_py() or "").encode().split()
                    if found:
                        stays = np.ones(len(left), bool)
                        for start, length, period in found:
                            stays[start + period:start + length] = False
                        left = [left[i] for i in np.flatnonzero(stays)]
                    kept.append(b" ".join(left).decode())
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(np.diff(words.first)), pa.array(kept, pa.string()),
                    pa.array([[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs], kind)],
                    names=["doc_id", "n_words", "kept_text", "runs"])
    return collapse


def collapse_runs(
    docs: DataFrame, min_words: int = 24, min_periods: int = 3, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """(doc_id, n_words, kept_text, runs) for every document.

    ``runs`` lists start, length and smallest period of each run in words, by
    start and period. Words of a run after its first period go, also where
    runs overlap; what stays is joined by single blanks. Null texts have no
    words. Each row is judged by itself, so repeated or missing ids do no harm.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(_collapse(min_words, min_periods), (
        "doc_id long, n_words long, kept_text string, runs array<struct<start:long,length:long,period:long>>"))


def run_report(docs: DataFrame) -> DataFrame:
    """Number, longest-lasting run and digests of each document's runs and of what stays of it.

    The reported run has the greatest number of periods; ties go to the
    smallest start, then period.
    """
    found = collapse_runs(docs)
    # Lengths over periods are compared exactly, by cross multiplication.
    top = F.aggregate("runs", F.element_at("runs", 1), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.concat_ws("", F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))))
    return found.withColumn("top", F.when(F.size("runs") > 0, top)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(F.col("top.length") * 1000 / F.col("top.period")).cast("long").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("kept_text", 256).alias("collapsed_sha256"))
