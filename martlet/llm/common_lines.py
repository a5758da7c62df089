"""Remove lines that many documents share.

Every line becomes one small row: two hashes of its key, its document and its
number. The rows are range-partitioned by hash and document and sorted by hash,
document and position, so a task streams over each line's documents in order
and counts the first line of each. A line that stands in a third of all
documents spans many ranges and never meets in one task; only the first and the
last line of a range need the counts of their neighbours, at most two small
sums for each range.

The result for a document is a compressed bitmap of the lines that stay. Texts
are read once more to apply the bitmaps and take no part in the sort.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.tables import read_table, saved
from martlet.llm.words import Lines, text_slices

KEY = ["hash", "check"]
DOCUMENT = ["doc_id", "version"]


def _line_rows(min_characters: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                lines = Lines(part.column("text"))
                long = np.flatnonzero(lines.characters() >= min_characters)
                text = pa.array(lines.text[long])
                yield pa.RecordBatch.from_arrays([
                    pa.array(lines.hashes()[long].view(np.int64)), pa.array(lines.checks()[long].view(np.int32)),
                    part.column("doc_id").take(text), part.column("version").take(text),
                    pa.array((long - lines.first[lines.text[long]]).astype(np.int32))],
                    names=[*KEY, *DOCUMENT, "line"])
    return rows


def _changes(table: pa.Table, names: list[str]) -> np.ndarray:
    """Whether each row differs from the one before it in any of the columns; true for the first."""
    change = np.zeros(table.num_rows, bool)
    for name in names:
        column = table.column(name)
        values = column.fill_null(0).to_numpy()
        change[1:] |= values[1:] != values[:-1]
        if column.null_count:
            missing = column.is_null().to_numpy()
            change[1:] |= missing[1:] != missing[:-1]
    change[:1] = True
    return change


def _stream_common(min_documents: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of the lines that have enough documents, or may have them together with a neighbouring range.

    ``documents`` stands on one row of each such line and counts its documents
    in this range, up to ``min_documents``; ``sure`` tells whether they suffice.
    Rows held back for the next batch belong to fewer than ``min_documents`` documents.
    """
    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, common, first_line = None, None, True

        def rows(table: pa.Table, take: np.ndarray, documents: np.ndarray, sure: bool) -> list[pa.RecordBatch]:
            out = table.take(pa.array(np.flatnonzero(take)))
            out = out.append_column("documents", pa.array(documents[take].astype(np.int32)))
            return out.append_column("sure", pa.array(np.full(out.num_rows, sure))).to_batches()

        for batch in batches:
            table = pa.Table.from_batches([batch])
            if held is not None:
                table = pa.concat_tables([held, table]).combine_chunks()
            if not table.num_rows:
                continue
            starts = np.flatnonzero(_changes(table, KEY))
            sizes = np.diff(np.append(starts, table.num_rows))
            found = np.minimum(np.add.reduceat(_changes(table, KEY + DOCUMENT).astype(np.int64), starts), min_documents)
            counted = np.zeros(table.num_rows, np.int64)
            counted[starts] = found
            key = tuple(table.column(name)[0].as_py() for name in KEY)
            if common == key:  # the line that filled the end of the last batch goes on
                found[0], counted[0] = min_documents, 0
            enough = found >= min_documents
            yield from rows(table, np.repeat(enough, sizes), counted, True)
            if first_line and len(starts) > 1:
                if not enough[0]:
                    yield from rows(table, np.arange(table.num_rows) < sizes[0], counted, False)
                first_line = False
            key = tuple(table.column(name)[int(starts[-1])].as_py() for name in KEY)
            common, held = (key, None) if enough[-1] else (None, table.slice(int(starts[-1])))
            first_line &= not enough[-1]
        if held is not None:
            counted = np.zeros(held.num_rows, np.int64)
            counted[0] = _changes(held, KEY + DOCUMENT).sum()
            yield from rows(held, np.ones(held.num_rows, bool), counted, False)
    return stream


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for lines in batch.column("lines"):
            lines = lines.values.to_numpy()
            stays = np.ones(lines.max() // 8 * 8 + 8, bool)
            stays[lines] = False
            keep.append(zlib.compress(np.packbits(stays).tobytes()))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in DOCUMENT), pa.array(keep, pa.binary())], names=[*DOCUMENT, "keep"])


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, n_lines, n_dropped = [], [], []
        for text, keep in zip(batch.column("text"), batch.column("keep")):
            text = text.as_py() or ""
            lines, dropped = text.count("\n") + 1, 0
            if keep.is_valid:
                stays = np.unpackbits(np.frombuffer(zlib.decompress(keep.as_py()), np.uint8))[:lines]
                dropped = len(stays) - int(stays.sum())
                parts = text.split("\n")
                text = "\n".join([*(parts[i] for i in np.flatnonzero(stays)), *parts[len(stays):]])
            kept.append(text)
            n_lines.append(lines)
            n_dropped.append(dropped)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()),
             pa.array(n_dropped, pa.int64())], names=["doc_id", "kept_text", "n_lines", "n_dropped"])


def _documents(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc_id, version, text); the version tells different texts of one id apart."""
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.hash(F.col(text)).alias("version"),
                       F.col(text).alias("text"))


def keep_bitmaps(
    docs: DataFrame, min_documents: int = 10, min_characters: int = 1, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """(doc_id, version, keep) for every document that loses a line.

    ``keep`` is a zlib-compressed bitmap, first line first, highest bit first:
    1 for a line that stays. Lines after its end stay too. ``version`` is
    Spark's ``hash`` of the text.
    """
    rows = _documents(docs, doc_id, text).mapInArrow(
        _line_rows(min_characters), "hash long, check int, doc_id long, version int, line int")
    ranges = rows.repartitionByRange(*KEY, *DOCUMENT).sortWithinPartitions(*KEY, *DOCUMENT, "line")
    found = saved(ranges.mapInArrow(_stream_common(min_documents), (
        "hash long, check int, doc_id long, version int, line int, documents int, sure boolean")))
    # At most the first and the last line of each range are open, so both of these stay small.
    open_lines = found.where("not sure").select(*KEY).distinct()
    shared = found.where("documents > 0").join(F.broadcast(open_lines), KEY, "left_semi").groupBy(*KEY).agg(
        F.sum("documents").alias("documents")).where(F.col("documents") >= min_documents).select(*KEY)
    dropped = found.where("sure").unionByName(found.where("not sure").join(F.broadcast(shared), KEY, "left_semi"))
    lines = dropped.groupBy(*DOCUMENT).agg(F.collect_list("line").alias("lines"))
    return lines.mapInArrow(_bitmaps, "doc_id long, version int, keep binary")


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_characters: int = 1, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """(doc_id, kept_text, n_lines, n_dropped) for every document.

    Lines are equal if they match without white space at their ends and with
    A-Z in lower case. A line of at least ``min_characters`` code points that
    stands in at least ``min_documents`` documents goes from all of them;
    blank lines stay. A null text is one empty line. Rows repeated with one id
    and text count as one document, rows with one id and different texts as
    several, and rows without an id as one document for each text.
    """
    bitmaps = keep_bitmaps(docs, min_documents, min_characters, doc_id, text)
    rows, found = _documents(docs, doc_id, text).alias("d"), bitmaps.alias("b")
    same = F.col("d.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("d.version") == F.col("b.version"))
    return rows.join(found, same, "left").select("d.doc_id", "text", "keep").mapInArrow(
        _apply, "doc_id long, kept_text string, n_lines long, n_dropped long")


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's line counts and the digest of what stays of it."""
    found = drop_common_lines(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
