"""Repair of damaged conversations by the cheapest edits.

A sound conversation is an optional system message followed by pairs of user and assistant
messages. Blank and repeated messages must go; a message that breaks off may stay at a price.
``plan_repairs`` finds the cheapest edits that make every conversation sound, and
``apply_repairs`` carries them out.

The edits are letters: D deletes a message (3), I inserts an empty one (2), K keeps one
(free), R gives one the role that its place needs (2); keeping a broken-off message adds 1.
They are found by iterative-deepening A*. A depth-first search tries the edits in letter
order within a bound on the total cost, and remembers which positions have failed with how
much left to spend. If it finds nothing, the bound rises to the least total it had to refuse.
So the first complete path is the cheapest, and of equally cheap ones the first in letter
order.

Long conversations are searched in chunks of a few messages, from every state that the
chunks before may end in to every state that may follow. That keeps each search small and
the whole effort in proportion to the number of messages.
"""

from __future__ import annotations

import os.path
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Messages searched at once.
CHUNK = 16

#: What may follow: each state maps role initials to the state after them.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: The role that an inserted or changed message gets in each state.
NEEDED = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
COMPLETE = (START, ASSISTANT)
#: Role initials of neighbours that may stand together.
PAIRS = ("su", "ua", "au")

DELETE, INSERT, RENAME, BROKEN_OFF = 3, 2, 2, 1
#: A state that costs more than this above the best one can never win: from any state, a few
#: edits (insert two messages, or insert one and delete a system message) do for any other.
MARGIN = DELETE + INSERT

#: Faults of a message, the first that applies: none, broken off, blank, repeated.
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)

#: Columns that fix the order of messages; ties within a turn are broken by role and text.
ORDER = ("turn", "role", "digest")

Message = tuple[str, int]


def _least_costs(messages: tuple[Message, ...]) -> list[int]:
    """A lower bound of the cost from each message on.

    Messages that must go cost a deletion, broken-off ones 1; every two neighbours among the
    rest whose roles cannot follow each other cost 1, as an edit mends two such places at most.
    """
    costs, later = [0], None
    for initial, fault in reversed(messages):
        cost = DELETE if fault >= BLANK else BROKEN_OFF * (fault == TRUNCATED)
        if fault < BLANK:
            cost += later is not None and initial + later not in PAIRS
            later = initial
        costs.append(costs[-1] + cost)
    return costs[::-1]


def _search(messages: tuple[Message, ...], least: list[int], entry: int, ends: tuple[int, ...], most: int) -> tuple[int, str] | None:
    """The cheapest edits from one state to one of ``ends``, costing ``most`` at most."""
    bound = least[0]
    while bound <= most:
        failed: dict[tuple[int, int], int] = {}
        refused = most + 1

        def deepen(at: int, state: int, left: int) -> str | None:
            nonlocal refused
            if at == len(messages) and state in ends:
                return ""
            if failed.get((at, state), -1) >= left:
                return None
            needed = FOLLOWS[state][NEEDED[state][0]]
            steps = [("I", INSERT, at, needed)]
            if at < len(messages):
                initial, fault = messages[at]
                steps.insert(0, ("D", DELETE, at + 1, state))
                if fault < BLANK:
                    if initial in FOLLOWS[state]:
                        steps.append(("K", BROKEN_OFF * fault, at + 1, FOLLOWS[state][initial]))
                    steps.append(("R", RENAME + BROKEN_OFF * fault, at + 1, needed))
            for letter, cost, then, reached in steps:
                over = cost + least[then] - left
                if over > 0:
                    refused = min(refused, bound + over)
                elif (rest := deepen(then, reached, left - cost)) is not None:
                    return letter + rest
            failed[at, state] = left
            return None

        if (edits := deepen(0, entry, bound)) is not None:
            return bound, edits
        bound = refused
    return None


@lru_cache(maxsize=100_000)
def chunk_edits(messages: tuple[Message, ...], entry: int) -> dict[int, tuple[int, str]]:
    """Cost and edits from a state to every state that is worth ending in."""
    least, anywhere = _least_costs(messages), tuple(FOLLOWS)
    best = _search(messages, least, entry, anywhere, DELETE * len(messages))
    found = {end: _search(messages, least, entry, (end,), best[0] + MARGIN) for end in anywhere}
    return {end: path for end, path in found.items() if path}


def cheapest_edits(messages: Iterable[Message]) -> tuple[int, str]:
    """Cost and letters of the edits that repair a conversation, given by role initial and fault."""
    done, paths = [], {START: (0, "")}
    stream, last = iter(messages), False
    while not last:
        chunk = tuple(m for _, m in zip(range(CHUNK), stream))
        last = len(chunk) < CHUNK
        reached: dict[int, tuple[int, str]] = {}
        for entry, (cost, edits) in paths.items():
            for end, (more, letters) in chunk_edits(chunk, entry).items():
                path = (cost + more, edits + letters)
                reached[end] = min(reached.get(end, path), path)
        best = min(reached.values())[0]
        paths = {end: path for end, path in reached.items() if path[0] <= best + MARGIN}
        shared = os.path.commonprefix([edits for _, edits in paths.values()])
        done.append(shared)
        paths = {end: (cost, edits[len(shared) :]) for end, (cost, edits) in paths.items()}
    cost, edits = min(path for end, path in paths.items() if end in COMPLETE)
    return cost, "".join(done) + edits


def _batches(rows: Iterator[tuple], columns: list[tuple[str, pa.DataType]]) -> Iterator[pa.RecordBatch]:
    for part in batched(rows, 1000):
        yield pa.record_batch([pa.array(c, t) for c, (_, t) in zip(zip(*part, strict=True), columns, strict=True)], [name for name, _ in columns])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


FIGURES = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _plan(rows: Iterator[tuple]) -> tuple:
    """The figures and edits of one conversation from its rows in order: id, turn, initial, fault."""
    faults, pairs, turns, first, latest, before = [0] * 4, 0, 0, None, None, None

    def messages() -> Iterator[Message]:
        nonlocal pairs, turns, first, latest, before
        for _, turn, initial, fault in rows:
            faults[fault] += 1
            pairs += before is not None and before + initial not in PAIRS
            before = initial
            if turn is not None and turn != latest:
                turns, latest, first = turns + 1, turn, turn if first is None else first
            yield initial, fault

    cost, edits = cheapest_edits(messages())
    gaps = latest - first + 1 - turns if turns else 0
    return gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], pairs, cost, edits


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    plans = ((conv_id, *_plan(rows)) for conv_id, rows in groupby(_rows(batches), itemgetter(0)))
    return _batches(plans, [("conv_id", pa.int64()), *((name, pa.int64()) for name in FIGURES), ("audit", pa.string())])


def _ordered(conversations: DataFrame) -> DataFrame:
    """Messages with missing roles and texts as one space, and a digest of the text."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    return conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), F.sha2(text, 256).alias("digest"), text.alias("text"))


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation (conv_id, turn, role, text) and what is wrong with it.

    Columns: conv_id; ``gaps``, turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` (role and text seen earlier) and ``truncated`` messages (not ended
    by a full stop, exclamation or question mark), each counted by its first fault; ``illegal``,
    neighbours whose roles cannot follow each other; ``cost`` and ``audit``, the letters of the
    edits. Messages are taken by turn, missing turns first; within a turn by role, then by a
    digest of the text. Missing roles and texts count as one space, and roles are told apart by
    their first letter. Other columns are ignored. An empty table gives an empty result.

    Texts are not shuffled, and a long conversation passes through its task message by message.
    """
    end = F.rtrim(F.col("text"), F.lit(" \t\n\x0b\x0c\r"))
    fault = F.when(end == "", BLANK).when(F.right(end, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn"))
    rows = _ordered(conversations).select("conv_id", *ORDER, fault.alias("fault"))
    rows = rows.withColumn("fault", F.when((copy > 1) & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault")))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER).select("conv_id", "turn", F.left("role", F.lit(1)), "fault")
    return rows.mapInArrow(_plans, f"conv_id long, {', '.join(f'{name} long' for name in FIGURES)}, audit string")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Messages after the edits, from rows of id, role, text and edits, each conversation's edits first."""

    def messages() -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
            state, position = START, 0
            for letter in next(rows)[3] or "":
                role, text = NEEDED[state], ""
                if letter != "I":
                    _, own, text, _ = next(rows)
                    if letter == "D":
                        continue
                    role = own if letter == "K" else role
                state = FOLLOWS[state][role[0]]
                yield conv_id, position, role, text
                position += 1

    return _batches(messages(), [("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def apply_repairs(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The messages of every conversation after the edits in ``plans`` (conv_id, audit).

    Columns: conv_id, position (from 0), role and text. Each conversation's messages follow
    one another in order within one partition. A conversation that loses all its messages
    has no rows; one without a plan has none either.
    """
    none = F.lit(None).cast("string")
    edits = plans.select("conv_id", F.lit(None).cast("long").alias("turn"), none.alias("role"), none.alias("digest"), none.alias("text"), "audit")
    rows = _ordered(conversations).withColumn("audit", none).unionByName(edits)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER).select("conv_id", "role", "text", "audit")
    return rows.mapInArrow(_repaired, "conv_id long, position long, role string, text string")
