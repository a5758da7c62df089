"""Pack tokenised documents into sequences of fixed length by harmonic classes.

A piece of length n is in class k when k such pieces, but not k + 1, fit into
one sequence; sequences of class k take exactly k pieces. Documents are first
cut so that little is left over: whole sequences come off first, and a rest in
a class where much room would stay empty gives up a piece of 1/(k+1) of the
capacity, which fills its own class. Every Spark task packs its documents by
itself and joins what its classes could not fill, so no rows are exchanged and
only one sequence for each task may end short.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.tables import read_table

CAPACITY = 1024
END_ID = 0
UNCUT_CLASS = 16      # pieces this small are not cut further: their sequences are at least 16/17 full
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


# How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoder(path: str) -> Callable[[str], list[int]]:
    """A function from a text to its ids, for a file of byte sequences and ranks; special tokens count as text."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={}).encode_ordinary


def cut_lengths(length: int, capacity: int) -> list[int]:
    """Lengths of the pieces that a document of ``length`` tokens is cut into, in order."""
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        k = capacity // rest
        piece = rest if k * rest == capacity or k >= UNCUT_CLASS else capacity // (k + 1)
        pieces.append(piece)
        rest -= piece
    return pieces


class _Packer:
    """Sequences of one task: fills class by class and keeps only unfilled sequences in memory."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.next_sequence = capacity, first_sequence
        self.open: dict[int, list[tuple]] = defaultdict(list)
        self.done: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        n, start = len(ids) // 4, 0
        for length in cut_lengths(n, self.capacity):
            k = self.capacity // length
            self.open[k].append((doc_id, start, length, ids[4 * start:4 * (start + length)], n))
            start += length
            if len(self.open[k]) == k:
                self._close(self.open.pop(k))

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.done.append((*piece, self.next_sequence, offset))
            offset += piece[2]
        self.next_sequence += 1

    def finish(self) -> None:
        """Join the unfilled classes, cutting pieces where a sequence is full."""
        group, room = [], self.capacity
        for doc_id, start, length, ids, n in (p for k in sorted(self.open) for p in self.open[k]):
            while length:
                taken = min(length, room)
                group.append((doc_id, start, taken, ids[:4 * taken], n))
                start, length, ids, room = start + taken, length - taken, ids[4 * taken:], room - taken
                if not room:
                    self._close(group)
                    group, room = [], self.capacity
        if group:
            self._close(group)
        self.open.clear()

    def take(self) -> pa.RecordBatch:
        rows, self.done = self.done, []
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        columns = zip(*rows) if rows else [[]] * len(types)
        names = [x.split()[0] for x in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names=names)


_encoders: dict[str, Callable[[str], list[int]]] = {}  # a Python worker runs many tasks and loads a file once


def _pack_partition(tokenizer: str, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _encoders:
            _encoders[tokenizer] = load_encoder(tokenizer)
        encode = _encoders[tokenizer]
        packer = _Packer(capacity, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    packer.add(doc_id, np.array([*encode(text.as_py() or ""), END_ID], "<u4").tobytes())
                yield packer.take()
        packer.finish()
        yield packer.take()
    return pack


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of all documents with their place in a sequence of at most ``capacity`` tokens.

    tokenizer: path of a byte-level BPE vocabulary as lines of a base64 byte
    sequence and its rank, readable on every executor. A document is its text's ids and one closing id 0; a
    null or empty text is the closing id alone. ``ids`` holds little-endian
    unsigned 32-bit integers. Rows with repeated or null ids are packed like
    others. Numbers of sequences follow the partitions of ``docs``, so read it
    from stored files rather than from a shuffle whose order may change.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(_pack_partition(tokenizer, capacity), PIECES)


def build_sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, n_tokens, ids, doc_ids): each sequence's ids joined in order, without padding."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids", "doc_id")))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), ordered.alias("_pieces")).select(
        "sequence_id", "n_tokens",
        F.aggregate("_pieces", F.lit(b""), lambda all_ids, piece: F.concat(all_ids, piece["ids"])).alias("ids"),
        F.col("_pieces.doc_id").alias("doc_ids"))


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
