"""Repair of the structure of conversations at the least cost.

A sound conversation may begin with a system turn; then user and assistant take
turns, and the assistant has the last word.  Turns without text or that repeat
an earlier one must go, turns that break off may stay at a price.  The cheapest
edits are found by dynamic programming over what the conversation holds so far:
nothing, a system turn, a user turn or an assistant turn last.

Only a turn's role and fault matter.  So a conversation is a string with one
symbol a turn, in which equal neighbours form runs.  A turn is a matrix of costs
from each state to each other one; matrices multiply with minimum in place of
the sum and sum in place of the product.  A run takes one power of its matrix,
made of cached powers of two.  The edits are then read off from the front.

Positions, repeated turns and symbols come from Spark, however long a
conversation is; one task sees no more of a conversation than its symbols, or
its turns as a stream.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from opslake.operators.ordered import join_null_safe, positions
from opslake.session import materialize

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn that user or assistant adds, by the state before.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Whether a conversation may end in a state.
SOUND = (True, False, False, True)
#: A symbol is a letter for each role (system, user, assistant, other) and fault.
FAULTS = FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
SYMBOLS = "ABCDEFGHIJKLMNOP"
SPACES = " \t\n\v\f\r"
BLOCK = 4096
FAR = 1 << 60
Matrix = tuple[tuple[int, ...], ...]


def _choices(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn: initial, cost and state after it."""
    role, fault = divmod(SYMBOLS.index(symbol), len(FAULTS))
    yield "D", 4, state
    if fault not in (BLANK, DUPLICATE):
        broken = 3 * (fault == TRUNCATED)
        if role + 1 == NEXT[state] or (role + 1, state) == (SYSTEM, NOTHING):
            yield "K", broken, role + 1
        yield "R", 3 + broken, NEXT[state]


def _times(a: Matrix, b: Matrix) -> Matrix:
    columns = list(zip(*b))
    return tuple(tuple(min(map(int.__add__, row, column)) for column in columns) for row in a)


def _insertions() -> Matrix:
    """Cost from each state to each other one by added turns only."""
    rows = []
    for state in range(4):
        row, cost = [FAR] * 4, 0
        while row[state] == FAR:
            row[state], state, cost = cost, NEXT[state], cost + 3
        rows.append(tuple(row))
    return tuple(rows)


@functools.cache
def _power(symbol: str, n: int) -> Matrix:
    """The costs of 2^n turns of one symbol, with turns added before each."""
    if n:
        half = _power(symbol, n - 1)
        return _times(half, half)
    edits = [[FAR] * 4 for _ in range(4)]
    for state in range(4):
        for _, cost, after in _choices(symbol, state):
            edits[state][after] = min(edits[state][after], cost)
    return _times(_insertions(), tuple(map(tuple, edits)))


def _before(symbol: str, count: int, after: Matrix) -> Matrix:
    """Costs to the end before a run, from those after it (as one column)."""
    for n in range(count.bit_length()):
        if count >> n & 1:
            after = _times(_power(symbol, n), after)
    return after


@functools.lru_cache(1 << 14)
def cheapest(symbols: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits, in order: Delete, Insert, Keep, Rerole.

    Of equally cheap edits, the initials that come first in the alphabet count.
    """
    runs = [(symbol, sum(1 for _ in same)) for symbol, same in itertools.groupby(symbols)]
    end = _times(_insertions(), tuple((0 if sound else FAR,) for sound in SOUND))
    costs = [end]  # after each run, the last first
    for symbol, count in reversed(runs):
        costs.append(_before(symbol, count, costs[-1]))
    state, edits, total = NOTHING, [], costs[-1][NOTHING][0]
    for symbol, count in runs:
        costs.pop()
        within = [costs[-1]]  # after each turn of the run, the last first
        for _ in range(count):
            within.append(_times(_power(symbol, 0), within[-1]))
        while len(within) > 1:
            now, after = within[-1], within[-2]
            options = [(initial, then, True) for initial, cost, then in _choices(symbol, state)
                       if cost + after[then][0] == now[state][0]]
            if 3 + now[NEXT[state]][0] == now[state][0]:
                options.append(("I", NEXT[state], False))
            initial, state, done = min(options)
            edits.append(initial)
            if done:
                within.pop()
    while not SOUND[state]:
        edits.append("I")
        state = NEXT[state]
    return total, "".join(edits)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults, breaks between roles, cost and edits of each conversation."""
    for batch in batches:
        out = []
        for symbols in batch.column(1).to_pylist():
            roles = "".join(["suao"[SYMBOLS.index(x) // len(FAULTS)] for x in symbols])
            sound = sum(x + y in ("su", "ua", "au") for x, y in zip(roles, roles[1:]))
            faults = [sum(map(symbols.count, SYMBOLS[fault::len(FAULTS)])) for fault in (BLANK, DUPLICATE, TRUNCATED)]
            out.append((*faults, max(0, len(symbols) - 1) - sound, *cheapest(symbols)))
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*out))] if out else [
            batch.column(0), *[pa.array([], pa.int64())] * 5, pa.array([], pa.string())],
            ["conversation", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def number_turns(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conversation``, ``turn``, ``role``, ``text`` and ``place`` of each turn.

    Places count from 1 by turn number; turns without a number come first, and
    turns of one number follow by role and text.  A null role or text is empty.
    """
    rows = turns.select(F.col(conversation_col).alias("conversation"), F.col(turn_col).alias("turn"),
                        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    return positions(rows, ["conversation"], [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], "place")


def plan(numbered: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits.

    ``numbered`` comes from :func:`number_turns`.  Returns ``conversation``,
    ``gaps`` (missing turn numbers), ``blank``, ``duplicate`` and ``truncated``
    turns (each counts for its first fault), ``illegal`` (neighbours whose roles
    may not follow each other), ``cost`` and ``audit``, the initials of the
    edits in order.
    """
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    content = F.struct(F.xxhash64("role", "text").alias("a"), F.xxhash64("text", "role").alias("b"))
    turns = materialize(numbered.select("conversation", "turn", "place", F.left("role", F.lit(1)).alias("initial"),
                                        last.alias("last"), content.alias("content")), "turns")
    first = turns.groupBy("conversation", "content").agg(F.min("place").alias("first"))
    fault = (F.when(F.col("last") == "", BLANK).when(F.col("place") > F.col("first"), DUPLICATE)
             .when(~F.col("last").isin(".", "!", "?"), TRUNCATED).otherwise(FINE))
    role = F.when(F.col("initial") == "s", 0).when(F.col("initial") == "u", 1).when(
        F.col("initial") == "a", 2).otherwise(3)
    marked = join_null_safe(turns, first, ["conversation", "content"]).select(
        "conversation", "place", F.substring(F.lit(SYMBOLS), role * len(FAULTS) + fault + 1, F.lit(1)).alias("symbol"))

    def joined(group, order: str, value: str):
        pairs = group.agg(F.sort_array(F.collect_list(F.struct(order, value))).alias("all"))
        return pairs.withColumn("symbols", F.array_join(f"all.{value}", "")).drop("all")

    blocks = joined(marked.groupBy("conversation", F.floor((F.col("place") - 1) / BLOCK).alias("block")), "place", "symbol")
    whole = joined(blocks.groupBy("conversation"), "block", "symbols")
    kind = turns.schema["conversation"].dataType.simpleString()
    found = whole.mapInArrow(_report, f"conversation {kind}, blank bigint, duplicate bigint, truncated bigint, "
                                      "illegal bigint, cost bigint, audit string")
    numbers = turns.groupBy("conversation", "turn").agg(F.lit(1).alias("one")).groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("bigint").alias("gaps"))
    return join_null_safe(numbers, found, ["conversation"])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns after the edits.  A row with place 0 brings a conversation's edits."""
    edits: Iterator[str] = iter("")
    state = place = 0
    for batch in batches:
        out: list[tuple] = []

        def add(role: str, text: str) -> None:
            nonlocal place
            place += 1
            out.append((row, place, role, text))

        def insertions() -> str:
            nonlocal state
            while (edit := next(edits, "")) == "I":
                state = NEXT[state]
                add(ROLES[state], "")
            return edit

        columns = [batch.column(i).to_pylist() for i in (1, 2, 3, 4)]
        for row, (at, role, text, more) in enumerate(zip(*columns)):
            if at == 0:
                edits, state, place = iter(text), NOTHING, 0
            else:
                edit = insertions()
                if edit == "K":
                    state = SYSTEM if role[0] == "s" else NEXT[state]
                    add(role, text)
                elif edit == "R":
                    state = NEXT[state]
                    add(ROLES[state], text)
            if not more:
                insertions()
        rows, *rest = zip(*out) if out else [()] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows, pa.int64())),
             *[pa.array(x, kind) for x, kind in zip(rest, (pa.int64(), pa.string(), pa.string()))]],
            ["conversation", "place", "role", "text"])


def apply(numbered: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conversation``, ``place``, ``role``, ``text``.

    All turns of a conversation come out of one task in order, and pass it as a
    stream.
    """
    turns = join_null_safe(numbered, numbered.groupBy("conversation").agg(F.max("place").alias("end")), ["conversation"])
    rows = turns.select("conversation", "place", "role", "text", (F.col("place") < F.col("end")).alias("more")).unionByName(
        plans.select("conversation", F.lit(0).cast("bigint").alias("place"), F.lit("").alias("role"),
                     F.col("audit").alias("text"), F.lit(True).alias("more")))
    kind = numbered.schema["conversation"].dataType.simpleString()
    return rows.repartition("conversation").sortWithinPartitions("conversation", "place").mapInArrow(
        _edited, f"conversation {kind}, place bigint, role string, text string")


def digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation that :func:`apply` returns, as lines ``role:text``.

    Such a checksum is made in order, so turns pass one task as a stream.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for new, place, role, text in zip(*[column.to_pylist() for column in batch.columns]):
                if place == 1:
                    if state:
                        done.append((key, state.hexdigest()))
                    key, state = new, hashlib.sha256(f"{role}:{text}".encode())
                else:
                    state.update(f"\n{role}:{text}".encode())
            yield rows(done)
        if state:
            yield rows([(key, state.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        keys, values = zip(*done) if done else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(keys, arrow), pa.array(values, pa.string())], ["conversation", "sha256"])

    arrow = to_arrow_type(repaired.schema["conversation"].dataType)
    kind = repaired.schema["conversation"].dataType.simpleString()
    return repaired.mapInArrow(run, f"conversation {kind}, sha256 string")
