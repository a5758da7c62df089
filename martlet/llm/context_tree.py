"""Language-model scores by context-tree weighting over bytes.

Every byte is coded as eight binary decisions. For each decision and each
context of 0 to 5 preceding bytes the model has a Krichevsky-Trofimov estimate,
and the estimates of all depths are mixed with the weights that they earned on
the training texts. A text is coded as its lower-cased words, each followed by
one byte: a blank, or the end mark after the last.

The model is as large as the corpus makes it, so it is never sent around whole.
Documents are dealt to blocks of a few megabytes and travel in compressed
bundles; each block lists the byte sequences and words that it contains, and
gets just their code lengths back. Next to the model's score stands that of a unigram word model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.tables import in_fold, lean, read_table, return_memory, saved
from martlet.llm.words import U64, Words, text_slices

DEPTH = 5                   # bytes of the longest context
BLOCK_BYTES = 16 << 20      # text of one block
MARK = 0xFF                 # before and after a text; never part of UTF-8
BUNDLE_BYTES = 16 << 20     # text that is bundled at once
SLICE = 1 << 19             # text that is coded at once
MERGED = 1 << 21            # listed items that are merged before more are listed
PART = 1 << 16              # byte sequences that are weighed at once
END_WORD = -1               # counted once for each text

# Counted items are byte sequences, with codes from 0, and words, with codes below 0.


def _coded(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(code of each coded byte with its context, index of its text)."""
    size = words.ends - words.starts + 1
    begun = np.concatenate([[0], np.cumsum(size)])
    body = np.maximum(begun[words.first[1:]] - begun[words.first[:-1]], 1)
    at = np.concatenate([[0], np.cumsum(body + DEPTH)])
    behind = begun[1:] - begun[words.first[:-1]][words.text] + at[:-1][words.text] + DEPTH - 1
    marks = np.append((at[:-1, None] + np.arange(DEPTH)).ravel(), at[1:] - 1)
    out, letter = np.full(at[-1] + 8, 0x20, np.uint8), np.ones(at[-1] + 8, bool)
    letter[behind] = letter[marks] = letter[at[-1]:] = False
    out[letter] = words.letters()
    out[marks] = MARK
    code = np.ndarray(at[-1], ">u8", out, strides=(1,)).astype(U64) >> U64(8 * (7 - DEPTH))
    whole = np.ones(at[-1], bool)  # the last places of a text reach into the next one
    whole[(at[1:, None] - 1 - np.arange(DEPTH)).ravel()] = False
    return code[whole].view(np.int64), np.repeat(np.arange(len(body)), body)


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    new = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    return np.flatnonzero(new)


def _summed(code: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes in order, each with the sum of its ``n``."""
    order = np.argsort(code)
    code = code[order]
    starts = _starts(code)
    return code[starts], np.add.reduceat(n[order], starts)


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, texts): the rows of each block as one compressed Arrow stream."""
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        for part in text_slices(batch, "text", BUNDLE_BYTES):
            block = part.column("block").to_numpy()
            order = np.argsort(block, kind="stable")
            rows = part.select(["doc_id", "text", "train"]).take(pa.array(order))
            starts = _starts(block[order])
            texts = []
            for start, end in zip(starts, np.append(starts[1:], len(order))):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
                    writer.write_batch(rows.slice(start, end - start))
                texts.append(sink.getvalue().to_pybytes())
            yield pa.RecordBatch.from_arrays([pa.array(block[order][starts]), pa.array(texts, pa.binary())], names=["block", "texts"])
            del rows, texts
            return_memory()


def _unbundled(block: pa.Table) -> Iterator[pa.RecordBatch]:
    """The rows of a block in slices of a bounded size."""
    for texts in block.column("texts"):
        for batch in pa.ipc.open_stream(texts.as_buffer()):
            yield from text_slices(batch, "text", SLICE)


def _word_codes(words: Words) -> np.ndarray:
    return (words.hashes() | U64(1 << 63)).view(np.int64)


def _list_items(block: pa.Table) -> pa.Table:
    """(block, code, n): the items of a block and how often its training texts have them."""
    found = []
    for part in _unbundled(block):
        if sum(len(code) for code, _ in found) > MERGED:
            found = [_summed(*(np.concatenate(column) for column in zip(*found)))]
        train = part.column("train").to_numpy(zero_copy_only=False).astype(np.int64)
        words = Words(part.column("text"), lower=True)
        code, text = _coded(words)
        marked = np.sort(code << 1 | train[text])  # a plain sort brings equal sequences together
        starts = _starts(marked >> 1)
        found += [(marked[starts] >> 1, np.add.reduceat(marked & 1, starts)), (np.array([END_WORD]), np.array([train.sum()]))]
        if len(words.text):
            found.append(_summed(_word_codes(words), train[words.text]))
    code, n = _summed(*(np.concatenate(column) for column in zip(*found)))
    return pa.table({"block": np.full(len(code), block.column("block")[0].as_py(), np.int64), "code": code, "n": n})


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0, by Stirling's series at x + 6."""
    y = x + 6
    below = np.log(x * (x + 1) * (x + 2) * (x + 3)) + np.log((x + 4) * (x + 5))
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - below


_SMALL = np.arange(1 << 12)  # most counts are small, so their logarithms are looked up
_AT_HALF, _AT_ONE = _log_gamma(_SMALL + 0.5), _log_gamma(_SMALL + 1.0)


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to these many zeros and ones."""
    def at(counts: np.ndarray, known: np.ndarray, more: float) -> np.ndarray:
        value, large = known[np.minimum(counts, len(known) - 1)], counts >= len(known)
        value[large] = _log_gamma(counts[large] + more)
        return value
    return at(zeros, _AT_HALF, 0.5) + at(ones, _AT_HALF, 0.5) - np.log(np.pi) - at(zeros + ones, _AT_ONE, 1.0)


def _decisions(byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(decision 1 to 255, bit taken) for each of the eight steps to a byte; one column for each step."""
    step = np.arange(8)
    return 1 << step | byte[:, None] >> (8 - step), byte[:, None] >> (7 - step) & 1


class _Level:
    """Counts of one context depth: for each context and decision.

    Once the sequences are sorted by context and last byte, those that reach a
    decision stand next to each other, so one sort serves all eight steps.
    """

    def __init__(self, context: np.ndarray, byte: np.ndarray, n: np.ndarray):
        key = context << 8 | byte
        order = np.argsort(key)
        key, n = key[order], n[order]
        self.which = np.empty((len(key), 8), np.int32)  # the decision that each sequence meets at each step
        first, keys, total, ones, size = [], [], [], [], 0
        for step in range(8):
            starts = np.flatnonzero(np.diff(key >> 8 - step, prepend=-1))
            self.which[order, step] = np.repeat(np.arange(size, size + len(starts), dtype=np.int32),
                                                np.diff(starts, append=len(key)))
            first.append(order[starts] * 8 + step)
            keys.append(key[starts] >> 8 << 8 | 1 << step | (key[starts] & 255) >> 8 - step)
            total.append(np.add.reduceat(n, starts))
            ones.append(np.add.reduceat(n * (key >> 7 - step & 1), starts))
            size += len(starts)
        self.first, self.keys, self.ones = (np.concatenate(part) for part in (first, keys, ones))
        self.zeros = np.concatenate(total) - self.ones
        self.estimate = self.mixed = _estimate(self.zeros, self.ones)

    def below(self, longer: _Level) -> np.ndarray:
        """For each decision, the sum of what the same decision has in the contexts one byte longer."""
        return np.bincount(self.which.ravel()[longer.first], longer.mixed, len(self.keys))

    def mix(self, below: np.ndarray) -> None:
        """Mix the own estimate with the product of the longer contexts' probabilities, half and half."""
        self.mixed = np.logaddexp(self.estimate, below) - np.log(2)

    def one(self) -> np.ndarray:
        return (self.ones + 0.5) / (self.zeros + self.ones + 1)

    def own_share(self) -> np.ndarray:
        return np.exp(np.minimum(self.estimate - np.log(2) - self.mixed, 0))


def _subtree(code: np.ndarray, n: np.ndarray) -> list[_Level]:
    """The levels of contexts of 3 to DEPTH bytes, shortest first; mixed from the longest up."""
    levels = [_Level(code >> 8 & (1 << 8 * depth) - 1, code & 255, n) for depth in range(3, DEPTH + 1)]
    for longer, level in zip(levels[:0:-1], levels[-2::-1]):
        level.mix(level.below(longer))
    return levels


def _parts(code: np.ndarray) -> list[np.ndarray]:
    """Indexes of the sequences in parts of about PART, never dividing a context of three bytes."""
    third = code >> 24 & 255
    order = np.argsort(third, kind="stable")
    starts = _starts(third[order])
    return np.split(order, starts[np.flatnonzero(np.diff(starts // PART, prepend=0))])


def _near(grams: pa.Table, predict: bool) -> tuple[_Level, np.ndarray, np.ndarray]:
    """The mixed level of the context of two bytes that all ``grams`` share, and each sequence's place in it.

    With ``predict`` also each sequence's eight probabilities of a one, mixed over the contexts from three bytes on.
    """
    code, n = grams.column("code").to_numpy(), grams.column("n").to_numpy()
    below, one = np.zeros(256), np.empty((len(code) if predict else 0, 8))
    for part in _parts(code):
        levels = _subtree(code[part], n[part])
        below += np.bincount(levels[0].keys & 255, levels[0].mixed, 256)
        if predict:
            deep = levels[-1].one()[levels[-1].which]
            for level in reversed(levels[:-1]):
                share = level.own_share()[level.which]
                deep = share * level.one()[level.which] + (1 - share) * deep
            one[part] = deep
    byte, which = np.unique(code & 255, return_inverse=True)
    pair = _Level(np.full(len(byte), code[0] >> 8 & 0xFFFF), byte, np.bincount(which, n).astype(np.int64))
    pair.mix(below[pair.keys & 255])
    return pair, which, one


def _weigh(grams: pa.Table) -> pa.Table:
    """(key, mixed): log probability below each context of two bytes, summed by last byte and decision later."""
    level, _, _ = _near(grams, predict=False)
    return pa.table({"key": level.keys & 0xFFFF, "mixed": level.mixed})


class _Top:
    """The contexts of no and of one byte; at most 256 times 256 entries."""

    def __init__(self, pairs: list, below: list):
        code, n = (np.array([r[i] for r in pairs], np.int64) for i in (0, 1))
        self.one_byte = _Level(code >> 8, code & 255, n)
        sums = np.zeros(1 << 16)
        for key, mixed in below:
            sums[key] = mixed
        self.one_byte.mix(sums[self.one_byte.keys])
        self.root = _Level(np.zeros_like(code), code & 255, n)
        self.root.mix(self.root.below(self.one_byte))
        self.table = np.full((2, 2, 1 << 16), 0.5)  # own share and probability of a one, by depth
        for level, row in ((self.root, self.table[0]), (self.one_byte, self.table[1])):
            row[:, level.keys] = level.own_share(), level.one()


def _predict(top: np.ndarray) -> Callable[[pa.Table], pa.Table]:
    def predict(grams: pa.Table) -> pa.Table:
        """(code, value): log10 probability of each sequence's last byte after the others."""
        code = grams.column("code").to_numpy()
        pair, which, deep = _near(grams, predict=True)
        pair_share, pair_own = pair.own_share()[pair.which], pair.one()[pair.which]
        value = np.empty(len(code))
        for start in range(0, len(code), PART):
            part = slice(start, start + PART)
            share, own, one = pair_share[which[part]], pair_own[which[part]], deep[part]
            one = share * own + (1 - share) * one
            node, bit = _decisions(code[part] & 255)
            for keys, (share, own) in (((code[part] >> 8 & 255)[:, None] << 8 | node, top[1]), (node, top[0])):
                one = share[keys] * own[keys] + (1 - share[keys]) * one
            value[part] = np.log10(np.where(bit == 1, one, 1 - one)).sum(1)
        return pa.table({"code": code, "value": value})
    return predict


def _score(unseen: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """``unseen`` is the value of a word that no training text has."""
    def score(docs: pa.Table, items: pa.Table) -> pa.Table:
        """Scores of a block's documents from the values of its items."""
        code, value = (items.column(c).to_numpy() for c in ("code", "value"))
        order = np.argsort(code)
        code, value = code[order], value[order]
        known, end = value > unseen + 0.1, np.searchsorted(code, END_WORD)
        out = []
        for large in _unbundled(docs):
            for part in pa.Table.from_batches([large]).to_batches(max_chunksize=1 << 16):  # so that 16 bits hold the index of a text
                words = Words(part.column("text"), lower=True)
                rows = part.num_rows
                sequence, text = _coded(words)
                met = np.sort(sequence.view(U64) << U64(16) | text.view(U64))  # so that each sequence is looked up once
                text, sequence = (met & U64(0xFFFF)).view(np.int64), (met >> U64(16)).view(np.int64)
                starts = _starts(sequence)
                each = value[np.searchsorted(code, sequence[starts])]
                total = np.bincount(text, np.repeat(each, np.diff(starts, append=len(text))), rows)
                different, which = np.unique(_word_codes(words), return_inverse=True)
                term = np.searchsorted(code, different)[which]
                out.append(pa.table({
                    "doc_id": part.column("doc_id"), "n_tokens": np.diff(words.first).astype(np.int64) + 1,
                    "n_known": np.bincount(words.text, known[term], rows).astype(np.int64) + int(known[end]),
                    "base_score": np.bincount(words.text, value[term], rows) + value[end], "score": total,
                    "n_bytes": np.bincount(text, minlength=rows).astype(np.int64)}))
        return pa.concat_tables(out)
    return score


def score_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score, n_bytes, train_tokens) of (doc_id, text, train) rows.

    The model learns from rows with ``train``. score and base_score are log10
    probabilities; -score / n_bytes is the code length for each byte in
    decimal digits. A null or empty text is the end mark alone. Without any
    training text, every decision has probability one half.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 4
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("train").cast("int").alias("train"),
                       F.pmod(F.xxhash64("doc_id", F.crc32("text")), F.lit(blocks)).alias("block"))
    bundles = rows.mapInArrow(_bundle, "block long, texts binary")
    listed = saved(bundles.groupBy("block").applyInArrow(lambda block: lean(_list_items, block), "block long, code long, n long"))
    counts = saved(listed.groupBy("code").agg(F.sum("n").alias("n")))
    tokens, distinct = counts.where("code < 0 and n > 0").agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()

    grams = counts.where("code >= 0").select("code", "n", F.expr("shiftright(code, 8) & 65535").alias("near"))
    below = grams.groupBy("near").applyInArrow(_weigh, "key long, mixed double").groupBy("key").agg(F.sum("mixed"))
    pairs = grams.groupBy(F.expr("code & 65535")).agg(F.sum("n"))
    if not counts.isEmpty():
        top = _Top(pairs.collect(), below.collect()).table
        coded = grams.groupBy("near").applyInArrow(_predict(top), "code long, value double")
    else:
        coded = grams.select("code", F.lit(0.0).alias("value"))
    total = max(tokens, 0) + 0.5 * (distinct + 1)
    chance = F.log10((F.col("n") + 0.5) / F.lit(total)).alias("value")
    values = saved(coded.unionByName(counts.where("code < 0").select("code", chance)))
    needed = listed.drop("n").join(values, "code")
    score = _score(float(np.log10(0.5 / total)))
    scored = bundles.groupBy("block").cogroup(
        needed.select(*(F.col(c).alias(c) for c in ("block", "code", "value"))).groupBy("block")).applyInArrow(
        lambda texts, items: lean(score, texts, items), "doc_id long, n_tokens long, n_known long, base_score double, score double, n_bytes long")
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its model score and the unigram baseline; a fifth of the documents is never learned from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_texts(docs.withColumn("train", ~in_fold(F.col("doc_id"), 5, 1)))
    return scored.select("doc_id", in_fold(F.col("doc_id"), 5, 1).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score", "n_bytes")
