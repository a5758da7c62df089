"""Repair the order of roles in chat conversations at the least cost.

A sound conversation has turns with text, none repeated, each ending in a full
stop, question or exclamation mark; its roles are an optional system turn and
then user and assistant in turn, at least once, or it is empty. The repair is
an audit with one letter for each edit:

* K keeps a turn;
* R gives it the role user or assistant, at a cost of 1;
* D deletes it, at a cost of 2, which blank and repeated turns need;
* I inserts an empty turn of user or assistant, at a cost of 5.

A turn that is cut off costs 5 more unless it is deleted.

First, the least cost from every place of a conversation to its end is found
from the last turn back. The edits on cheapest ways link these places. Their
audits are ranked by prefix doubling: by the first letter, the first two, four
and so on, with a pointer from each place to the one that many edits on. Equal
ranks are equal audits, so each distinct audit is read once along the pointers.
Letters that leave one place lead to different places, so of several cheapest
audits the first in ASCII order is a matter of the least letter at each place.

Costs and audits need a few hundred bytes for each turn of a conversation but
not its text. The texts stream past the finished audits, sorted by conversation
and turn, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.tables import saved

ORDER = ["conv_id", "turn", "role", "text"]
RANKED_TURNS = 100_000  # turns of whole conversations that are ranked together

# Places in the sequence of roles that stay: none yet, after system, after user, after assistant.
ENDS_WELL = np.array([True, False, False, True])
FOLLOWING = np.array([2, 2, 3, 2])  # place after a turn of user or assistant, whichever may follow
ROLES = {2: "user", 3: "assistant"}
# Place after keeping a role with another initial, s, u or a; -1 if it may not stand there.
KEEPING = np.array([[-1, 1, 2, -1], [-1, -1, 2, -1], [-1, -1, -1, 3], [-1, -1, 2, -1]])
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
LETTERS = np.frombuffer(b" DIKR", np.uint8)
NEVER = 1 << 40


def _cheapest(initial: np.ndarray, fault: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
    """(first layer of each conversation, cost from every place, cost of its four edits).

    A conversation of n turns has n + 1 layers of four places; all
    conversations go back from their ends together.
    """
    first = starts + np.arange(len(starts))
    cost = np.full((len(initial) + len(starts), 4), NEVER)
    edits = np.full((len(cost), 4, 4), NEVER)  # D, I, K, R
    cost[first + sizes] = np.where(ENDS_WELL, 0, NEVER)
    for back in range(int(sizes.max()) + 1):
        open_ = np.flatnonzero(sizes >= back)
        layer = first[open_] + sizes[open_] - back
        if back:
            turn, after = starts[open_] + sizes[open_] - back, cost[layer + 1]
            stays = np.where(fault[turn] == 3, CUT_OFF, np.where(fault[turn] > 0, NEVER, 0))[:, None]
            kept = KEEPING.T[initial[turn]]
            edits[layer, :, 0] = DELETE + after
            edits[layer, :, 2] = stays + np.where(kept < 0, NEVER, np.take_along_axis(after, np.maximum(kept, 0), 1))
            edits[layer, :, 3] = stays + REROLE + after[:, FOLLOWING]
            cost[layer] = edits[layer].min(axis=2)
        for _ in range(2):  # no cheapest audit has three insertions in a row
            cost[layer] = np.minimum(cost[layer], INSERT + cost[layer][:, FOLLOWING])
        edits[layer, :, 1] = INSERT + cost[layer][:, FOLLOWING]
    return first, cost, edits


def _least_audits(initial: np.ndarray, fault: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
    """(cost, audit) of each conversation."""
    first, cost, edits = _cheapest(initial, fault, starts, sizes)
    best = edits == cost[:, :, None]
    letter = np.where(best.any(axis=2), best.argmax(axis=2) + 1, 0)
    last = first + sizes
    letter[last] = np.where(ENDS_WELL, 0, 2)
    layer, place = np.indices(letter.shape)
    kept = np.full(letter.shape, -1)
    turns = np.delete(np.arange(len(cost)), last)
    kept[turns] = KEEPING.T[initial]
    place = np.choose(letter, [place, place, FOLLOWING[place], np.maximum(kept, 0), FOLLOWING[place]])
    layer = layer + np.isin(letter, (1, 3, 4))
    letter, pointers = letter.ravel(), [(layer * 4 + place).ravel().astype(np.int32)]
    rank = letter
    while letter[pointers[-1][first * 4]].any():
        far = pointers[-1]
        rank = np.unique(rank.astype(np.int64) * len(rank) + rank[far], return_inverse=True)[1]
        pointers.append(far[far])
    known, same = np.unique(rank[first * 4], return_index=True, return_inverse=True)[1:]
    audits = []
    for node in first[known] * 4:
        path = np.array([node])
        for far in reversed(pointers):
            path = np.stack([path, far[path]], axis=1).ravel()
        audits.append(LETTERS[letter[path]].tobytes().decode().rstrip(" "))
    return cost[first, 0], [audits[i] for i in same]


def _review(table: pa.Table) -> pa.RecordBatch:
    """Faults, cost and audit of whole conversations, from their turns in order."""
    column = {name: table.column(name).combine_chunks() for name in table.column_names}
    conv, turn = column["conv_id"], column["turn"]
    ids, missing = conv.fill_null(0).to_numpy(), conv.is_null().to_numpy(zero_copy_only=False)
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (missing[1:] != missing[:-1])
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(ids)))
    group = np.repeat(np.arange(len(starts)), sizes)

    mark, initial = column["mark"].to_numpy(), column["initial"].to_numpy()
    order = np.lexsort((mark, group))
    again = np.zeros(len(ids), bool)
    again[order[1:]] = (mark[order[1:]] == mark[order[:-1]]) & (group[order[1:]] == group[order[:-1]])
    blank, cut = (column[name].to_numpy(zero_copy_only=False) for name in ("blank", "cut_off"))
    fault = np.where(blank, 1, np.where(again, 2, np.where(cut, 3, 0)))
    sound = np.isin(initial[:-1] * 4 + initial[1:], (1 * 4 + 2, 2 * 4 + 3, 3 * 4 + 2)) | new[1:]

    numbered = turn.is_valid().to_numpy(zero_copy_only=False)
    number = turn.fill_null(0).to_numpy()
    distinct = numbered.copy()
    distinct[1:] &= new[1:] | ~numbered[:-1] | (number[1:] != number[:-1])
    count = np.add.reduceat(numbered.astype(np.int64), starts)
    span = number[starts + sizes - 1] - number[np.minimum(starts + sizes - count, len(ids) - 1)] + 1

    def tally(flags: np.ndarray) -> pa.Array:
        return pa.array(np.bincount(group[len(group) - len(flags):], flags, len(starts)).astype(np.int64))

    cost, audits = _least_audits(initial, fault, starts, sizes)
    return pa.RecordBatch.from_arrays([
        conv.take(pa.array(starts)),
        pa.array(np.where(count > 0, span - np.add.reduceat(distinct.astype(np.int64), starts), 0)),
        tally(fault == 1), tally(fault == 2), tally(fault == 3), tally(~sound), pa.array(cost), pa.array(audits, pa.string()),
    ], names=["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def _reviews(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reviews of the conversations of a sorted partition; the last one of a batch waits for its other turns."""
    waiting = []
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= RANKED_TURNS:
            table = pa.Table.from_batches(waiting)
            conv = table.column("conv_id").to_pylist()
            cut = len(conv)
            while cut and conv[cut - 1] == conv[-1]:
                cut -= 1
            if cut:
                yield _review(table.slice(0, cut))
                waiting = table.slice(cut).to_batches()
    if waiting:
        yield _review(pa.Table.from_batches(waiting))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that result from each conversation's audit, which comes before its turns."""
    names = ["conv_id", "position", "role", "text", "edit"]
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                        ("edit", pa.string())])
    conv, audit, at, position, last = None, "", 0, 0, ""
    rows: list[tuple] = []

    def put(role: str | None, text: str, edit: str) -> None:
        nonlocal position, last
        role = role or ("assistant" if last[:1] == "u" else "user")
        rows.append((conv, position, role, text, edit))
        position, last = position + 1, role

    def insert() -> None:
        nonlocal at
        while audit[at:at + 1] == "I":
            put(None, "", "I")
            at += 1

    for batch in batches:
        for row in batch.to_pylist():
            if row["audit"] is not None:
                insert()
                conv, audit, at, position, last = row["conv_id"], row["audit"], 0, 0, ""
                continue
            insert()
            edit, at = audit[at], at + 1
            if edit != "D":
                put(row["role"] if edit == "K" else None, row["text"], edit)
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)
        rows.clear()
    insert()
    yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, digest = None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["position"] == 0:
                if digest:
                    done.append((conv, digest.hexdigest()))
                conv, digest = row["conv_id"], hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{row['role']}:{row['text']}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())],
                                         names=["conv_id", "repaired_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([conv], pa.int64()), pa.array([digest.hexdigest()])],
                                         names=["conv_id", "repaired_sha256"])


def _turns(turns: DataFrame) -> DataFrame:
    """The turns with null roles and texts as one blank, and a mark that equal turns share."""
    role, text = (F.coalesce(F.col(name), F.lit(" ")) for name in ("role", "text"))
    return turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
        text.alias("text"), F.xxhash64(role, text).alias("mark"))


def review_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the least cost of a repair and the audit.

    turns: conv_id, turn, role, text. Turns are taken by number, nulls first;
    turns with one number by role, then text. gaps: numbers missing between
    the lowest and the highest; blank, duplicate (role and text seen earlier)
    and truncated: turns by their first fault; illegal: neighbours whose roles
    do not begin with su, ua or au. Turns without a conversation id are one
    conversation.
    """
    blanks = " \t\n\x0b\f\r"
    end = F.right(F.rtrim("text", F.lit(blanks)), F.lit(1))
    initial = F.left("role", F.lit(1))
    facts = _turns(turns).select(
        *ORDER, "mark", (end == "").alias("blank"), (~end.isin(".", "!", "?")).alias("cut_off"),
        F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(0).alias("initial"))
    return facts.repartition("conv_id").sortWithinPartitions(*ORDER).drop("role", "text").mapInArrow(_reviews, (
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"))


def repair_conversations(turns: DataFrame, reviews: DataFrame) -> DataFrame:
    """(conv_id, position, role, text, edit): the turns that the audits of ``reviews`` leave, change or add."""
    audits = reviews.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"),
                            "audit", F.lit(0).alias("part"))
    rows = _turns(turns).drop("mark").select("*", F.lit(None).cast("string").alias("audit"), F.lit(1).alias("part"))
    return audits.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "part", *ORDER[1:]).select(
        "conv_id", "role", "text", "audit").mapInArrow(
        _edited, "conv_id long, position long, role string, text string, edit string")


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The review of every id in ``conversations`` with the digest of its repaired turns.

    The digest is SHA-256 over ``role:text`` of the repaired turns, one a line.
    A conversation without turns has no faults, no cost and an empty audit.
    """
    reviews = saved(review_conversations(turns))
    digests = repair_conversations(turns, reviews).mapInArrow(_digests, "conv_id long, repaired_sha256 string")
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct().alias("i")
    found = ids.join(reviews.alias("r"), F.col("i.conv_id").eqNullSafe(F.col("r.conv_id")), "left").join(
        digests.alias("d"), F.col("i.conv_id").eqNullSafe(F.col("d.conv_id")), "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select(
        "i.conv_id", *(F.coalesce(F.col(name), F.lit(0).cast("long")).alias(name) for name in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
