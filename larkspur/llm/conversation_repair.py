"""Repair of conversation structure at the least cost.

A well-formed conversation is an optional system turn, then pairs of a user
turn and an assistant turn. Every turn is written as a symbol, from its role
and its fault, and equal consecutive symbols form a run. The cost of what
follows a turn depends only on which role is due, so a symbol is a small
min-plus matrix between such states. A run of n turns is crossed by the
matrix's binary powers, which are computed once for each symbol. The edits of
the cheapest way are then read off from the front.

A conversation's symbols pass through one task, at one byte a turn, as its
list of edits does. Texts only stream past, in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
#: What stands before: nothing, the system turn, a user turn, an assistant turn. A user turn is due after all but the third.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
DUE = (USER, USER, ASSISTANT, USER)
#: Cost of ending in each state, with the turns that are missing inserted.
AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)
#: A turn that must go; other symbols are role initials, in capitals for truncated turns, and "-" or "=" for unknown roles.
GONE = "x"
SYMBOLS = {"s": "S", "u": "U", "a": "A", "-": "="}
FAULTS = ("blank", "duplicate", "truncated")
#: The edits of so many blocks, of up to so many turns each, are kept.
REMEMBERED_BLOCKS, REMEMBERED_TURNS = 10_000, 1024
SPACES = "\\t\\n\\x0B\\f\\r "

Costs = tuple[float, ...]


def edits(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn in a state: (edit, cost, next state)."""
    options = [(DELETE, DELETE_COST, state)]
    if symbol != GONE:
        cut = TRUNCATED_COST * (symbol in SYMBOLS.values())
        role, due = symbol.lower(), DUE[state]
        if role == "s" and state == NOTHING:
            options.append((KEEP, cut, SYSTEM))
        elif role == "ua"[due == ASSISTANT]:
            options.append((KEEP, cut, due))
        options.append((REROLE, REROLE_COST + cut, due))
    return options


def with_inserts(costs: list[float]) -> Costs:
    """The costs when turns may be inserted first."""
    pair = {s: min(costs[s], INSERT_COST + costs[DUE[s]]) for s in (USER, ASSISTANT)}
    return tuple(pair[s] if s in pair else min(costs[s], INSERT_COST + pair[USER]) for s in STATES)


class Repairer:
    """Finds the cheapest edits of run-length coded conversations; powers and the edits of short blocks are kept for the next ones."""

    def __init__(self) -> None:
        self.powers: dict[tuple[str, int], tuple[Costs, ...]] = {}
        self.blocks: dict[tuple[str, int, int, Costs], tuple[str, int]] = {}

    def power(self, symbol: str, doublings: int) -> tuple[Costs, ...]:
        """Min-plus matrix of 2**doublings equal turns: the least cost from each state (row) to each other (column)."""
        key = symbol, doublings
        if key not in self.powers:
            if doublings:
                half = self.power(symbol, doublings - 1)
                found = tuple(tuple(min(half[s][m] + half[m][t] for m in STATES) for t in STATES) for s in STATES)
            else:
                least = lambda s, t: min((cost for _, cost, to in edits(symbol, s) if to == t), default=float("inf"))
                found = tuple(zip(*(with_inserts([least(s, t) for s in STATES]) for t in STATES), strict=True))
            self.powers[key] = found
        return self.powers[key]

    def before(self, symbol: str, n: int, after: Costs) -> Costs:
        """The cost of all that follows, for each state before n equal turns, from that after them."""
        for k in range(n.bit_length()):
            if n >> k & 1:
                after = tuple(min(c + a for c, a in zip(row, after, strict=True)) for row in self.power(symbol, k))
        return after

    def unroll(self, symbol: str, n: int, state: int, after: Costs) -> tuple[str, int]:
        """The alphabetically first of the cheapest edits of n equal turns, and the state behind them."""
        least = min(after)
        after = tuple(c - least for c in after)
        key = symbol, n, state, after
        if key in self.blocks:
            return self.blocks[key]
        if n == 1:
            return self._one_turn(symbol, state, after)
        first = 1 << (n - 1).bit_length() - 1
        left, state = self.unroll(symbol, first, state, self.before(symbol, n - first, after))
        right, state = self.unroll(symbol, n - first, state, after)
        if n <= REMEMBERED_TURNS and len(self.blocks) < REMEMBERED_BLOCKS:
            self.blocks[key] = left + right, state
        return left + right, state

    def _one_turn(self, symbol: str, state: int, after: Costs) -> tuple[str, int]:
        here, written = self.before(symbol, 1, after), ""
        while True:
            ways = [(edit, to) for edit, cost, to in edits(symbol, state) if cost + after[to] == here[state]]
            if here[state] == INSERT_COST + here[DUE[state]]:
                ways.append((INSERT, DUE[state]))
            edit, state = min(ways)
            written += edit
            if edit != INSERT:
                return written, state

    def cheapest(self, runs: list[tuple[str, int]]) -> tuple[int, str]:
        """The least cost of repairing runs of symbols, and its edits in order; of equal ones, the alphabetically first."""
        after = [AT_END]
        for symbol, n in reversed(runs):
            after.append(self.before(symbol, n, after[-1]))
        state, written = NOTHING, []
        for (symbol, n), costs in zip(runs, after[-2::-1], strict=True):
            part, state = self.unroll(symbol, n, state, costs)
            written.append(part)
        return int(after[-1][NOTHING]), "".join(written) + INSERT * (AT_END[state] // INSERT_COST)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _stream(frame: DataFrame, rows: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], schema: str) -> DataFrame:
    """What ``rows`` makes of a frame's batches, written in batches of about a million characters."""
    kind = to_arrow_schema(StructType.fromDDL(schema))

    def batch(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), kind.types, strict=True)], schema=kind)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in rows(batches):
            held.append(row)
            size += 100 + sum(len(value) for value in row if isinstance(value, str))
            if size >= 1 << 20:
                yield batch(held)
                held, size = [], 0
        if held:
            yield batch(held)

    return frame.mapInArrow(write, schema)


def _marked(turns: DataFrame) -> DataFrame:
    """Turns with their first fault and their place among equal turns, nulls read as one space."""
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    turns = turns.select("conv_id", "turn", role, text)
    last = F.expr(f"right(rtrim('{SPACES}', text), 1)")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("turn"))
    fault = F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    return turns.withColumn("copy", seen).withColumn("fault", fault)


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "text", "copy")


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """One row per conversation from its turns' (conv_id, turn, initial, fault), in order."""
    repairer = Repairer()
    for conv_id, turns in groupby(_rows(batches), itemgetter(0)):
        faults, illegal, distinct = dict.fromkeys(FAULTS, 0), 0, 0
        low = high = previous = None
        runs: list[tuple[str, int]] = []
        for _, turn, initial, fault in turns:
            if turn is not None:
                low = turn if low is None else low
                distinct, high = distinct + (turn != high), turn
            if fault:
                faults[fault] += 1
            illegal += previous is not None and previous + initial not in ("su", "ua", "au")
            previous = initial
            symbol = initial if initial in ("s", "u", "a") else "-"
            symbol = GONE if fault in ("blank", "duplicate") else SYMBOLS[symbol] if fault else symbol
            if runs and runs[-1][0] == symbol:
                runs[-1] = symbol, runs[-1][1] + 1
            else:
                runs.append((symbol, 1))
        cost, audit = repairer.cheapest(runs)
        gaps = 0 if low is None else high - low + 1 - distinct
        yield conv_id, gaps, *faults.values(), illegal, cost, audit


def audit(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend it.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. A
    conversation's turns are taken by turn number, nulls first, then role and
    text. A null role or text counts as one space, and all turns without a
    conv_id as one conversation. A turn's first fault counts: ``blank``,
    ``duplicate`` (role and text were there before) or ``truncated`` (no
    sentence ends it).

    Edits are written by their initials. Keeping a turn (K) is free, another
    role (R) costs 1, deleting (D) 2, an inserted empty turn (I) 5, and a
    truncated turn that stays 5 more. Blank and duplicate turns must go. Roles
    are told apart by their first letter, and an unknown one cannot stay.

    Returns one row per conversation: conv_id, gaps (missing turn numbers),
    blank, duplicate, truncated, illegal (neighbouring turns whose roles may
    not follow each other), cost and audit. An empty table gives no rows.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    counts = ["gaps", *FAULTS, "illegal", "cost"]
    schema = f"conv_id {id_type}, {', '.join(f'{n} long' for n in counts)}, audit string"
    narrow = _in_order(_marked(turns)).select("conv_id", F.col("turn").cast("long").alias("turn"), F.left("role", F.lit(1)), "fault")
    return _stream(narrow, _audits, schema)


def _repaired(rows: Iterable[tuple]) -> Iterator[tuple[str, str, str]]:
    """Each repaired turn of a conversation as (edit, role, text), from its edits and its (role, text)."""
    (_, written, *_), state = next(rows), NOTHING
    for edit in written or "":
        role, text = (None, "") if edit == INSERT else next(rows)[2:4]
        if edit == DELETE:
            continue
        if edit == KEEP and state == NOTHING and role[0] == "s":
            state = SYSTEM
        else:
            state = DUE[state]
            role = role if edit == KEEP else ROLES["ua"[state == ASSISTANT]]
        yield edit, role, text
    for _ in rows:  # nothing is left but for conversations without edits
        pass


def _with_edits(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Rows (conv_id, audit, role, text) by conversation, its edits first and then its turns in order."""
    marked = _marked(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "text", "copy")
    heads = audits.select("conv_id", F.coalesce("audit", F.lit("")).alias("audit"))
    return _in_order(marked.unionByName(heads, True).withColumn("is_turn", F.col("audit").isNull()), "is_turn").select(
        "conv_id", "audit", "role", "text"
    )


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The mended conversations, turn by turn: conv_id, turn (from 0), role, text and edit."""
    id_type = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, turn long, role string, text string, edit string"

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
            for turn, (edit, role, text) in enumerate(_repaired(rows)):
                yield conv_id, turn, role, text, edit

    return _stream(_with_edits(turns, audits), mend, schema)


def repaired_digests(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """SHA-256 of each mended conversation, written role:text, a turn to a line: conv_id and repaired_sha256."""
    id_type = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, repaired_sha256 string"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
            total, mark = hashlib.sha256(), ""
            for _, role, text in _repaired(rows):
                total.update(f"{mark}{role}:{text}".encode())
                mark = "\n"
            yield conv_id, total.hexdigest()

    return _stream(_with_edits(turns, audits), digest, schema)
