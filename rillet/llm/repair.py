"""Repair of conversations whose turns were lost, emptied, repeated, cut or given the wrong role.

A sound conversation has an optional system turn and then turns of the user and
the assistant in alternation, or no turns.  A grammar over edits says what each
turn may become: kept, given another role or deleted, with turns inserted
anywhere.  Interval parsing finds the cheapest edits: each span of turns has a
cell with the least (cost, edits) for every symbol it may stand for, and cells
of neighbouring spans are combined from short spans to long ones.

A symbol is a pair of what came before the span and what comes after it, and
every rule is "from p to r, then from r to q".  So one split of a span gives the
same cell as all splits, and the work grows with the length of a conversation,
not with its cube.  Long conversations are parsed in pieces in many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.common import small_batches, stored

# What each edit costs; a cut turn that stays costs more.
KEEP, REROLE, DELETE, INSERT, CUT = 0, 1, 2, 5, 5
# Places in a conversation: start, after the system turn, after a user's, after an assistant's.
MOVES = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
PLACES = range(4)
SOUND_ENDS = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
# Turns of a conversation that are parsed together before pieces are combined.
PIECE = 1024
FAULTS = ("blank", "duplicate", "truncated")
WHITE = " \t\n\v\f\r"

# The least (cost, edits) by (place before, place after).
Cell = dict[tuple[int, int], tuple[int, str]]


class Repaired(NamedTuple):
    conversations: DataFrame
    turns: DataFrame


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans together."""
    best: Cell = {}
    for (p, r), (cost, edits) in left.items():
        for (s, q), (more, others) in right.items():
            if r == s:
                found = (cost + more, edits + others)
                if (p, q) not in best or found < best[p, q]:
                    best[p, q] = found
    return best


def insertions() -> Cell:
    """The cell of no turns: every way to get on by insertions alone."""
    best: Cell = {(p, p): (0, "") for p in PLACES}
    step = best | {(p, q): (INSERT, "I") for (p, role), q in MOVES.items() if role in ROLES}
    while (longer := joined(best, step)) != best:
        best = longer
    return best


BETWEEN = insertions()


@lru_cache(64)
def turn_cell(role: str, fault: str) -> Cell:
    """The cell of one turn, with insertions around it."""
    cell: Cell = {(p, p): (DELETE, "D") for p in PLACES}
    if fault not in "bd":
        more = CUT if fault == "t" else 0
        for (p, to), q in MOVES.items():
            if to == role:
                cell[p, q] = (KEEP + more, "K")
            elif to in ROLES:
                cell[p, q] = (REROLE + more, "R")
    return joined(joined(BETWEEN, cell), BETWEEN)


def combined(cells: list[Cell]) -> Cell:
    """The cell of all spans in a row, from short spans to long ones."""
    while len(cells) > 1:
        pairs = [joined(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[len(pairs) * 2 :]
    return cells[0] if cells else BETWEEN


@lru_cache(10_000)
def short_cell(roles: str, faults: str) -> Cell:
    return combined([turn_cell(r, f) for r, f in zip(roles, faults)])


def span_cell(roles: str, faults: str) -> Cell:
    """The cell of turns given by their roles' and faults' initials.

    Most conversations are short and look like many others, so spans of eight
    turns are remembered.
    """
    return combined([short_cell(roles[i : i + 8], faults[i : i + 8]) for i in range(0, len(roles), 8)])


def cheapest(cell: Cell) -> tuple[int, str]:
    return min(cell[0, end] for end in SOUND_ENDS if (0, end) in cell)


CELLS = pa.list_(pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))


def repair(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> Repaired:
    """Find the faults of conversations and the cheapest edits that mend them.

    Turns are in the order of their number, nulls first; those with equal
    numbers, by role and text.  A null role or text counts as empty.

    ``conversations`` has a row for each conversation: ``gaps`` (missing turn
    numbers), turns that are ``blank``, ``duplicate`` (role and text seen
    before) or ``truncated`` (no closing mark), each by its first fault,
    ``illegal`` (neighbours whose roles can't follow each other), ``cost`` and
    ``audit``: the initials of the edits Keep, Rerole, Delete and Insert.

    ``turns`` has the repaired turns: the conversation, ``position`` from 1,
    ``edit``, ``role`` and ``text``.  Each conversation lies in one partition, in
    order.  An empty table gives empty results.
    """
    small_batches(turns.sparkSession)
    kind = turns.schema[conversation].dataType.simpleString()
    texts = (F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text")))
    rows = turns.select(F.col(conversation).alias("conv"), F.col(turn).cast("long").alias("turn"), *texts)
    # One order of all turns, stored once; the row number spreads a turn that is repeated very often.
    order = ["conv", "turn", "role", "text", "id"]
    rows = rows.withColumn("id", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(rows.withColumn("at", F.monotonically_increasing_id()).drop("id"), "turns")

    new = rows.groupBy("conv", "role", F.sha2("text", 256)).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = F.when(F.col("last") == "", "b").when(F.col("new").isNull(), "d").when(~F.col("last").isin(".", "!", "?"), "t").otherwise("-")
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("-")
    marks = rows.select("conv", "at", initial.alias("role"), last.alias("last")).join(new, "at", "left").select("conv", "at", "role", fault.alias("fault"))

    pieces = marks.groupBy("conv", F.shiftright("at", PIECE.bit_length() - 1).alias("piece")).agg(F.array_sort(F.collect_list(F.struct("at", "role", "fault"))).alias("marks"))
    pieces = pieces.select("conv", "piece", *(F.array_join(f"marks.{c}", "").alias(c) for c in ("role", "fault")))
    pieces = pieces.withColumn("cell", F.arrow_udf(parse_pieces, "array<struct<before: int, after: int, cost: long, edits: string>>")("role", "fault"))
    whole = pieces.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("piece", "role", "fault", "cell"))).alias("pieces"))
    best = F.arrow_udf(best_edits, "struct<cost: long, audit: string>")("pieces.cell")
    whole = whole.select("conv", *(F.array_join(f"pieces.{c}", "").alias(c) for c in ("role", "fault")), best.alias("best"))

    def count(column: str, what: str) -> Column:
        return F.length(column) - F.length(F.replace(column, F.lit(what), F.lit("")))

    illegal = F.length("role") - 1 - sum(count("role", pair) for pair in ("su", "ua", "au")) / 2
    found = whole.select(F.col("conv").alias("c"), *(count("fault", f[0]).cast("long").alias(f) for f in FAULTS), illegal.cast("long").alias("illegal"), "best.*")
    gaps = rows.groupBy("conv").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    found = stored(gaps.join(found, F.col("conv").eqNullSafe(F.col("c"))).drop("c"), "repairs")

    # Each conversation's edits go before its turns.
    plans = found.select("conv", F.lit(-1).cast("long").alias("at"), F.lit("").alias("role"), F.col("audit").alias("text"))
    lines = rows.select("conv", "at", "role", "text").union(plans).repartition("conv").sortWithinPartitions("conv", "at")
    mended = lines.mapInArrow(apply_edits, f"conv {kind}, position long, edit string, role string, text string")
    return Repaired(found.withColumnRenamed("conv", conversation), mended.withColumnRenamed("conv", conversation))


def parse_pieces(roles: pa.Array, faults: pa.Array) -> pa.Array:
    cells = [span_cell(r.as_py(), f.as_py()) for r, f in zip(roles, faults)]
    return pa.array([[{"before": p, "after": q, "cost": c, "edits": e} for (p, q), (c, e) in cell.items()] for cell in cells], CELLS)


def best_edits(conversations: pa.Array) -> pa.Array:
    """The cheapest edits of each conversation from the cells of its pieces."""
    found = []
    for pieces in conversations:
        cells = [{(c["before"], c["after"]): (c["cost"], c["edits"]) for c in cell} for cell in pieces.as_py()]
        cost, audit = cheapest(combined(cells))
        found.append({"cost": cost, "audit": audit})
    return pa.array(found, pa.struct([("cost", pa.int64()), ("audit", pa.string())]))


def apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite conversations, each of which starts with a row that holds its edits."""
    names = ["conv", "position", "edit", "role", "text"]
    conv, edits, at, place, position = None, "", 0, 0, 0
    out: list[tuple] = []

    def leave(edit: str, role: str, text: str) -> None:
        nonlocal place, position
        if edit != "K":
            role = next(ROLES[r] for p, r in MOVES if p == place and r in ROLES)
        place, position = MOVES[place, role[:1]], position + 1
        out.append((conv, position, edit, role, text))

    def insert() -> None:
        nonlocal at
        while edits[at : at + 1] == "I":
            leave("I", "", "")
            at += 1

    def batch(schema: pa.Schema) -> pa.RecordBatch:
        columns = list(zip(*out)) or [[]] * len(names)
        types = [schema.field(0).type, pa.int64(), pa.string(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    schema = None
    for rows in batches:
        schema = rows.schema
        for key, number, role, text in zip(*(c.to_pylist() for c in rows.columns)):
            insert()
            if number < 0:
                conv, edits, at, place, position = key, text, 0, 0, 0
                continue
            if edits[at] != "D":
                leave(edits[at], role, text)
            at += 1
        yield batch(schema)
        out.clear()
    insert()
    if out:
        yield batch(schema)


def transcript_digests(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation as lines of ``role:text``, read turn by turn.

    ``turns`` are those that ``repair`` returns: each conversation in one
    partition and in order.  A conversation without turns has no row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = key = kind = None
        for rows in batches:
            kind, found = rows.schema.field(0).type, []
            for conv, position, role, text in zip(*(c.to_pylist() for c in rows.columns)):
                if position == 1:
                    if digest:
                        found.append((key, digest.hexdigest()))
                    digest, key = hashlib.sha256(), conv
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield digests(found, kind)
        if digest:
            yield digests([(key, digest.hexdigest())], kind)

    def digests(found: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        keys, values = zip(*found) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(values, pa.string())], ["conv", "sha256"])

    kind = turns.schema[conversation].dataType.simpleString()
    return turns.select(conversation, "position", "role", "text").mapInArrow(run, f"conv {kind}, sha256 string").withColumnRenamed("conv", conversation)
