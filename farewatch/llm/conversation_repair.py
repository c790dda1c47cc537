"""Repairing the turn structure of conversations at the least cost.

A sound conversation is empty, or an optional system message followed by one or
more exchanges of a user and an assistant message. Rows may be kept, given another
role or deleted, and empty messages may be inserted. The cheapest edits follow from
a small state machine: each row is a min-plus transition between the states after
a system, user or assistant message. Equal rows that follow each other form a run,
which is crossed by the binary powers of its transition, kept for all conversations;
the single edits are unrolled from the choices behind those powers.

Conversations are cut into blocks of turns, so that none has to fit one task. Blocks
of a long conversation are first summed up as transitions of their own, which tell
in which state each block starts and ends.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
INSERT_COST, REROLE_COST, DELETE_COST, TRUNCATED_COST = 3, 3, 4, 3
# The message that an insertion or a new role adds in each state, and the state after it.
NEXT = ("user", AFTER_USER), ("user", AFTER_USER), ("assistant", AFTER_ASSISTANT), ("user", AFTER_USER)
KEEP = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
# Insertions that end a conversation well from each state.
CLOSING = "", "II", "I", ""
# A row's symbol is its role's initial or "-", a capital or "_" if the text is cut off, and "x" if it has to go.
MUST_GO, TRUNCATED = "x", dict(zip("SUA_", "sua-"))
BLANKS = " \t\n\x0b\x0c\r"
BLOCK_TURNS = 1 << 16
MEMO_LENGTH = 64
ROWS_AT_ONCE = 2000
REPAIRED = "block long, step long, turn long, role string, text string, fault string, action string, new_role string, cost long"
REPORT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)

# Per state, the cost of the cheapest edits that lead there and their place in alphabetical order; None if there are none.
Reached = tuple[tuple[int, int] | None, ...]


def _ranked(ways: list[tuple | None]) -> Reached:
    """Ways are a cost and what orders equally cheap edits. Edits of the same rows never begin with one another."""
    order = sorted({way[1:] for way in ways if way})
    return tuple(way and (way[0], order.index(way[1:])) for way in ways)


@lru_cache(None)
def row_edits(symbol: str) -> tuple[tuple[tuple[int, str] | None, ...], ...]:
    """From each state to each other: the cheapest edits of one row, insertions before it included."""
    role, extra = TRUNCATED.get(symbol, symbol), TRUNCATED_COST * (symbol in TRUNCATED)
    table = []
    for start in STATES:
        ways: list[list[tuple[int, str]]] = [[] for _ in STATES]
        ways[start].append((DELETE_COST, "D"))  # insertions come after deletions, which is first in the alphabet
        state = start
        for inserted in range(3 if symbol != MUST_GO else 0):
            cost, letters = inserted * INSERT_COST + extra, "I" * inserted
            if (state, role) in KEEP:
                ways[KEEP[state, role]].append((cost, letters + "K"))
            ways[NEXT[state][1]].append((cost + REROLE_COST, letters + "R"))
            state = NEXT[state][1]
        table.append(tuple(min(way, default=None) for way in ways))
    return tuple(table)


def advance(reached: Reached, table: tuple[Reached, ...]) -> tuple[Reached, tuple[int | None, ...]]:
    """Cross a transition; also tells from which state each state is reached."""
    ways = []
    for end in STATES:
        known = [(start, at, table[start][end]) for start, at in enumerate(reached) if at and table[start][end]]
        ways.append(min(((at[0] + step[0], at[1], step[1], start) for start, at, step in known), default=None))
    return _ranked([way and way[:3] for way in ways]), tuple(way and way[3] for way in ways)


@lru_cache(None)
def power(symbol: str, exponent: int) -> tuple[tuple[Reached, ...], tuple[tuple[int | None, ...], ...]]:
    """The transition of ``2 ** exponent`` equal rows, and the state half-way for each pair of states."""
    if not exponent:
        return tuple(map(_ranked, row_edits(symbol))), ()
    half = power(symbol, exponent - 1)[0]
    return tuple(zip(*(advance(row, half) for row in half)))


@lru_cache(1 << 12)
def unrolled(symbol: str, exponent: int, start: int, end: int) -> str:
    """The edits behind an entry of :func:`power`."""
    if not exponent:
        return row_edits(symbol)[start][end][1]
    middle = power(symbol, exponent)[1][start][end]
    return unrolled(symbol, exponent - 1, start, middle) + unrolled(symbol, exponent - 1, middle, end)


def _powers(symbols: str) -> list[tuple[str, int]]:
    runs = ((symbol, len(list(run))) for symbol, run in groupby(symbols))
    return [(symbol, k) for symbol, n in runs for k in range(n.bit_length()) if n >> k & 1]


def only(state: int) -> Reached:
    return tuple((0, 0) if state == s else None for s in STATES)


def cheapest_end(reached: Reached) -> int:
    """The state in which the cheapest sound conversation ends, before closing insertions."""
    closed = [(at[0] + INSERT_COST * len(CLOSING[s]), at[1], CLOSING[s], s) for s, at in enumerate(reached) if at]
    return min(closed)[3]


def crossing(symbols: str) -> tuple[Reached, ...]:
    """The transition of a whole block."""
    table = []
    for start in STATES:
        reached = only(start)
        for piece in _powers(symbols):
            reached, _ = advance(reached, power(*piece)[0])
        table.append(reached)
    return tuple(table)


def cheapest_edits(symbols: str, start: int = START, end: int | None = None) -> str:
    """The cheapest edits of rows, the alphabetically first of equals; closed at the end if ``end`` is not given."""
    reached, pieces, origins = only(start), _powers(symbols), []
    for piece in pieces:
        reached, origin = advance(reached, power(*piece)[0])
        origins.append(origin)
    state = cheapest_end(reached) if end is None else end
    edits = [CLOSING[state] if end is None else ""]
    for piece, origin in zip(reversed(pieces), reversed(origins)):
        edits.append(unrolled(*piece, origin[state], state))
        state = origin[state]
    return "".join(reversed(edits))


remembered_edits = lru_cache(1 << 16)(cheapest_edits)


def edited_rows(block: list[tuple], edits: str, state: int) -> Iterator[tuple]:
    """Apply edits to the rows of a block (as :func:`repair_conversations` orders them), starting in ``state``."""
    rows = iter(block)
    conv, number = block[0][:2]
    for step, action in enumerate(edits):
        next_role, next_state = NEXT[state]
        if action == "I":
            yield conv, number, step, None, None, "", None, action, next_role, INSERT_COST
            state = next_state
            continue
        _, _, symbol, _, _, turn, role, text, fault = next(rows)
        if action == "D":
            new_role, cost = None, DELETE_COST
        else:
            cost = TRUNCATED_COST * (symbol in TRUNCATED)
            if action == "K":
                new_role, state = role, KEEP[state, TRUNCATED.get(symbol, symbol)]
            else:
                new_role, state, cost = next_role, next_state, cost + REROLE_COST
        yield conv, number, step, turn, role, text, fault, action, new_role, cost


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))


def _map_rows(table: DataFrame, make: Callable[[Iterator[tuple]], Iterator[tuple]], fields: str) -> DataFrame:
    """Run ``make`` over the rows of each partition; its rows have the first column of ``table`` and then ``fields``."""
    schema = StructType([table.schema.fields[0], *StructType.fromDDL(fields)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = make(_rows(batches))
        while rows := list(islice(made, ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    return table.mapInArrow(run, schema)


def mark_faults(rows: DataFrame) -> DataFrame:
    """Add each row's first ``fault`` (``blank``, ``duplicate``, ``truncated`` or null) and its ``symbol``.

    Copies of a message are ordered on disk, so one that fills much of a conversation needs time, not memory.
    """
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    bare = F.rtrim("text", F.lit(BLANKS))
    fault = (
        F.when(bare == "", "blank")
        .when(F.col("seen") > 1, "duplicate")
        .when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
    symbol = (
        F.when(F.col("fault").isNull(), known)
        .when(F.col("fault") == "truncated", F.translate(known, "sua-", "SUA_"))
        .otherwise(MUST_GO)
    )
    return rows.withColumn("seen", seen).withColumn("fault", fault).withColumn("symbol", symbol).drop("seen")


def _in_order(rows: DataFrame) -> DataFrame:
    """The rows of each block together, by turn; role and text decide between rows of the same turn."""
    order = ["conv_id", "block", F.col("turn").asc_nulls_first(), "role", "text"]
    return rows.repartition("conv_id", "block").sortWithinPartitions(*order)


def _sum_up_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
    for (conv, block), group in groupby(rows, lambda row: row[:2]):
        table = crossing("".join(row[2] for row in group))
        yield conv, block, [number for reached in table for at in reached for number in at or (-1, -1)]


def _link_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv, group in groupby(rows, lambda row: row[0]):
        reached, blocks = only(START), []
        for _, block, numbers in group:
            steps = [None if cost < 0 else (cost, place) for cost, place in zip(numbers[::2], numbers[1::2])]
            reached, origin = advance(reached, tuple(tuple(steps[4 * s : 4 * s + 4]) for s in STATES))
            blocks.append((block, origin))
        state, end = cheapest_end(reached), None
        for block, origin in reversed(blocks):
            yield conv, block, origin[state], end
            state = end = origin[state]


def _repair_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
    for _, group in groupby(rows, lambda row: row[:2]):
        block = list(group)
        symbols, start, end = "".join(row[2] for row in block), block[0][3] or START, block[0][4]
        find = remembered_edits if len(symbols) <= MEMO_LENGTH else cheapest_edits
        yield from edited_rows(block, find(symbols, start, end), start)


def repair_conversations(rows: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Find the cheapest edits that make every conversation of ``rows`` (``conv_id``, ``turn``, ``role``, ``text``) sound.

    Blank messages and those whose role and text came earlier have to be deleted. Deleting
    costs 4, another role or an insertion 3, and keeping a message that does not end with
    ``.``, ``!`` or ``?`` costs 3 more. Of equally cheap edits, the alphabetically first
    are taken. Returns the rows and the inserted ones in their order (``block``, ``step``)
    with ``fault``, ``action`` (``K`` keep, ``R`` other role, ``D`` delete, ``I`` insert),
    ``new_role`` and ``cost``. Null roles and texts count as empty; rows without a turn
    come first; roles are told by their initials; other columns are ignored. A
    conversation is cut into blocks of ``block_turns`` turns, which changes no result.
    """
    rows = rows.select(
        "conv_id",
        F.coalesce(F.floor(F.col("turn") / block_turns), F.lit(-(1 << 62))).alias("block"),
        F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    spans = rows.groupBy(F.col("conv_id").alias("long_id")).agg(F.min("block").alias("low"), F.max("block").alias("high"))
    long_rows = rows.join(spans.where("low < high"), F.col("conv_id").eqNullSafe(F.col("long_id")), "left_semi")
    summed = _map_rows(
        _in_order(mark_faults(long_rows)).select("conv_id", "block", "symbol"), _sum_up_blocks, "block long, crossing array<long>"
    )
    ordered = summed.repartition("conv_id").sortWithinPartitions("conv_id", "block")
    states = _map_rows(ordered, _link_blocks, "long_block long, start int, end int").withColumnRenamed("conv_id", "long_id")
    same_block = F.col("conv_id").eqNullSafe(F.col("long_id")) & (F.col("block") == F.col("long_block"))
    marked = _in_order(mark_faults(rows).join(states, same_block, "left"))
    marked = marked.select("conv_id", "block", "symbol", "start", "end", "turn", "role", "text", "fault")
    return _map_rows(marked, _repair_blocks, REPAIRED)


def _report(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv, group in groupby(rows, lambda row: row[0]):
        faults, edits, repaired = Counter(), [], sha256()
        cost = illegal = turns = 0
        first = last = before = None
        mark = b""
        for _, turn, role, text, fault, action, new_role, step_cost in group:
            edits.append(action)
            cost += step_cost
            if new_role is not None:
                repaired.update(mark + f"{new_role}:{text}".encode())
                mark = b"\n"
            if action == "I":
                continue
            faults[fault] += 1
            illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
            before = role[:1]
            if turn is not None and turn != last:
                first, last, turns = turn if first is None else first, turn, turns + 1
        gaps = last - first + 1 - turns if turns else 0
        counts = faults["blank"], faults["duplicate"], faults["truncated"]
        yield conv, gaps, *counts, illegal, cost, "".join(edits), repaired.hexdigest()


def conversation_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`: what was wrong, and what its repair costs.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not follow each
    other, and ``audit`` lists the edits. ``repaired_sha256`` is the digest of the repaired
    messages as ``role:text`` lines. Texts are read one by one and never held together.
    """
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "block", "step")
    columns = ["conv_id", "turn", "role", "text", "fault", "action", "new_role", "cost"]
    return _map_rows(ordered.select(*columns), _report, REPORT)
