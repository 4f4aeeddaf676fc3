"""Finding faults in conversations and repairing them with the fewest changes.

A good conversation is an optional system turn, then user and assistant turns
by turns. Which edits lead there at the lowest cost is a shortest path over
rows and four states. Costs to the end are worked out from the back, but kept
only at checkpoints; a walk from the front works each block between two
checkpoints out again and takes, of all edits that keep to the lowest cost,
the first in the alphabet.

The borders of stretches of rows are checkpoints too: a stretch is reduced to
its cost between any two states, the costs behind each stretch follow from
these alone, and then all stretches are walked at once. So a conversation may
be longer than a task could hold. Each row is one letter in all of this; texts
only move when the repaired turns are put together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from math import inf, isqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import saved

BLANKS = " \t\n\v\f\r"
STRETCH_BITS = 16  # a stretch has 2 ** 16 rows at most
REROLE, DELETE, INSERT = 2, 3, 2
START, SYSTEM, USER, ASSISTANT = range(4)  # states: what the repaired conversation ends with so far
FOLLOW = (USER, USER, ASSISTANT, USER)  # the turn that may come next, besides a system turn at the start
KEEP = ((START,), (START, SYSTEM, ASSISTANT), (USER,), ())  # where a system, user, assistant or other turn fits
NAMES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
#: A row's letter stands for its role's initial (s, u, a, other) and its fault: none, truncated, blank, duplicate.
LETTERS = "abcdefghijklmnop"
INITIALS = str.maketrans(LETTERS, "ssssuuuuaaaaoooo")
FINE, TRUNCATED, BLANK, DUPLICATE = range(4)
END = (0, 2 * INSERT, INSERT, 0)

Costs = tuple[float, ...]


class Repair(NamedTuple):
    """``report`` has a row for each conversation, ``turns`` one for each turn of the repaired conversations."""
    report: DataFrame
    turns: DataFrame


def costs_before(letter: str, after: Costs) -> Costs:
    """The lowest cost to the end from each state in front of a row, given those behind it."""
    role, fault = divmod(LETTERS.index(letter), 4)
    out = [DELETE + c for c in after]
    if fault <= TRUNCATED:
        for state, to in enumerate(FOLLOW):
            out[state] = min(out[state], REROLE + fault + after[to])
        for state in KEEP[role]:
            out[state] = min(out[state], fault + after[role + 1])
    return tuple(min(c, INSERT + out[FOLLOW[s]], 2 * INSERT + out[FOLLOW[FOLLOW[s]]]) for s, c in enumerate(out))


@lru_cache(100_000)
def crossing(rows: str) -> list[float]:
    """The lowest cost from each state in front of some rows to each state behind them, 16 in all."""
    out = []
    for end in range(4):
        costs: Costs = tuple(0 if s == end else inf for s in range(4))
        for letter in reversed(rows):
            costs = costs_before(letter, costs)
        out.append(costs)
    return [out[end][state] for state in range(4) for end in range(4)]


@lru_cache(100_000)
def cheapest_edits(rows: str, state: int, after: Costs) -> tuple[str, int, float]:
    """The first in the alphabet of the cheapest edits, the state behind them, and their cost.

    D deletes a row, I inserts a turn in front of it, K keeps it, R gives it another role.
    """
    block = isqrt(len(rows)) + 1
    marks, costs = {len(rows): after}, after
    for k in range(len(rows) - 1, -1, -1):
        costs = costs_before(rows[k], costs)
        if k % block == 0:
            marks[k] = costs
    edits, before = [], marks[0][state]
    for first in range(0, len(rows), block):
        to = min(first + block, len(rows))
        known = [marks[to]]
        for k in range(to - 1, first - 1, -1):
            known.append(costs_before(rows[k], known[-1]))
        for k in range(first, to):
            here, then = known[to - k], known[to - k - 1]
            role, fault = divmod(LETTERS.index(rows[k]), 4)
            while DELETE + then[state] != here[state] and INSERT + here[FOLLOW[state]] == here[state]:
                edits.append("I")
                state = FOLLOW[state]
            if DELETE + then[state] == here[state]:
                edits.append("D")
            elif state in KEEP[role] and fault + then[role + 1] == here[state]:
                edits.append("K")
                state = role + 1
            else:
                edits.append("R")
                state = FOLLOW[state]
    return "".join(edits), state, before - after[state]


def streamed(rows: DataFrame, step: Callable[[object, tuple | None, tuple], tuple], out: str, *order: object) -> DataFrame:
    """Pass each conversation's rows in order to ``step(state, row)``, which returns the next state and a row.

    The state is None at a conversation's first row. ``rows`` begin with
    ``conv_id``. Nothing but the state outlives a batch.
    """
    names = [part.split()[0] for part in out.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            found = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                state, new = step(state if row[0] == last else None, row)
                last = row[0]
                found.append(new)
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in found], schema)
    schema = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "int": pa.int32(), "array<double>": pa.list_(pa.float64())}[p.split()[1]])
                        for n, p in zip(names, out.split(", "))])
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order).mapInArrow(run, out)


def in_order(rows: DataFrame) -> DataFrame:
    """Every row without its text, numbered by ``place``; numbers rise within a conversation, without gaps in a partition."""
    full = F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    kind = F.when(full == "", BLANK).when(F.right(full, F.lit(1)).isin(".", "!", "?"), FINE).otherwise(TRUNCATED)
    slim = rows.select("conv_id", "turn", "role", "mark", kind.alias("kind"))
    return saved(slim.repartitionByRange("conv_id", "turn", "role", "mark").sortWithinPartitions("conv_id", "turn", "role", "mark")
                 .withColumn("place", F.monotonically_increasing_id()), "places")


def as_letters(ordered: DataFrame) -> DataFrame:
    """Stretches of each conversation: ``first`` place and ``rows``, a letter for each."""
    same = ["conv_id", "role", "mark"]
    repeated = ordered.where(F.col("kind") != BLANK).groupBy(*same).agg(F.min("place").alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n")
    fault = F.when(F.col("place") > F.col("earliest"), DUPLICATE).otherwise(F.col("kind"))
    role = F.coalesce(F.nullif(F.instr(F.lit("sua"), F.left("role", F.lit(1))) * F.sign(F.length("role")), F.lit(0)), F.lit(4)) - 1
    letter = F.substring(F.lit(LETTERS), (4 * role + fault + 1).cast("int"), F.lit(1))
    rows = ordered.join(repeated, same, "left").select("conv_id", "place", letter.alias("letter"))
    each = F.array_sort(F.collect_list(F.struct("place", "letter")))
    return rows.groupBy("conv_id", F.shiftright("place", STRETCH_BITS).alias("stretch")).agg(each.alias("r")).select(
        "conv_id", F.col("r")[0]["place"].alias("first"), F.array_join(F.col("r.letter"), "").alias("rows"))


def find_edits(stretches: DataFrame, id_type: str) -> DataFrame:
    """Append to each stretch the ``state`` in front of it, its ``edits``, their ``cost`` and ``illegal`` neighbours."""
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([crossing(r) for r in batch["rows"].to_pylist()], pa.list_(pa.float64()))],
                                             [*batch.schema.names, "crossing"])

    def backward(after: Costs | None, row: tuple) -> tuple:
        conv_id, first, rows, costs = row
        after = after or END
        return tuple(min(costs[4 * s + e] + after[e] for e in range(4)) for s in range(4)), (conv_id, first, rows, list(after))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[cheapest_edits(rows, s, tuple(after)) for s in range(4)] for rows, after in zip(batch["rows"].to_pylist(), batch["after"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["first"], batch["rows"], *[pa.array([[f[k] for f in four] for four in found], t) for k, t in enumerate(
                    (pa.list_(pa.string()), pa.list_(pa.int32()), pa.list_(pa.int64())))]],
                ["conv_id", "first", "rows", "edits", "ends", "costs"])

    def forward(before: tuple[int, str] | None, row: tuple) -> tuple:
        conv_id, first, rows, edits, ends, costs = row
        state, last = before or (START, "")
        roles = (last + rows).translate(INITIALS)
        illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))
        return (ends[state], rows[-1]), (conv_id, first, rows, state, edits[state], ends[state], costs[state], illegal)
    key = f"conv_id {id_type}, first long, rows string"
    reduced = stretches.mapInArrow(reduce, f"{key}, crossing array<double>")
    behind = streamed(reduced, backward, f"{key}, after array<double>", F.desc("first"))
    walked = behind.repartition("conv_id", "first").mapInArrow(walk, f"{key}, edits array<string>, ends array<int>, costs array<long>")
    return streamed(walked, forward, f"{key}, state int, edits string, end int, cost long, illegal int", "first")


def repaired_places(found: DataFrame, id_type: str) -> DataFrame:
    """One row for each turn of the repaired conversations: the row that it comes from, if any, and its new role, if any."""
    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv_id, first, rows, state, edits, end, closing in zip(*(c.to_pylist() for c in batch.columns)):
                at = first
                for k, edit in enumerate(edits + "I" * closing):
                    if edit == "K":
                        state = LETTERS.index(rows[at - first]) // 4 + 1
                    elif edit != "D":
                        state = FOLLOW[state]
                    if edit != "D":
                        out.append((conv_id, first, k, edit, None if edit == "I" else at, None if edit == "K" else NAMES[state]))
                    at += edit != "I"
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 6, types)], names)
    names = ["conv_id", "first", "step", "edit", "place", "new_role"]
    types = [pa.string() if id_type == "string" else pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.string()]
    return found.select("conv_id", "first", "rows", "state", "edits", "end", "closing").mapInArrow(
        turns, f"conv_id {id_type}, first long, step int, edit string, place long, new_role string")


def repair_conversations(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> Repair:
    """Count each conversation's faults and repair its turns at the lowest cost.

    Rows are taken by turn, nulls first, then by role and text. A row's first
    fault counts: blank, a duplicate of an earlier role and text, or truncated
    (no ``.``, ``!`` or ``?`` at the end). Blank rows and duplicates are
    deleted (3). Other rows are kept, given the role user or assistant (2) or
    deleted (3); turns without text may be put in anywhere (2); a truncated row
    that stays costs 1 more.

    ``report``: ``conv_id``, ``gaps`` (turn numbers missing between the first
    and the last), ``blank``, ``duplicate``, ``truncated``, ``illegal``
    (neighbours other than system-user, user-assistant, assistant-user),
    ``cost`` and ``audit``, a letter for each edit. ``turns``: ``conv_id``,
    ``first`` and ``step``, which order them, ``edit``, ``role`` and ``text``.

    A null text is blank, a null role is one that fits nowhere. Rows without a
    conversation are left out. An empty table gives two empty ones.
    """
    named = conversations.select(*[F.col(f"`{c}`").alias(n) for c, n in ((conv_id, "conv_id"), (turn, "turn"), (role, "role"), (text, "text"))])
    rows = named.where("conv_id is not null").withColumns({"role": F.coalesce("role", F.lit("")), "mark": F.unhex(F.sha2("text", 256))})
    id_type = "string" if rows.schema["conv_id"].dataType.simpleString() == "string" else "long"
    rows = rows.withColumn("conv_id", F.col("conv_id").cast(id_type))
    ordered = in_order(rows)
    found = find_edits(saved(as_letters(ordered), "stretches"), id_type)
    last = F.max("first").over(Window.partitionBy("conv_id")) == F.col("first")
    closing = F.when(last, F.when(F.col("end") == SYSTEM, 2).when(F.col("end") == USER, 1)).otherwise(0)
    found = saved(found.withColumn("closing", F.coalesce(closing, F.lit(0))), "edits")

    having = lambda fault: F.sum(F.length("rows") - F.length(F.translate("rows", LETTERS[fault::4], ""))).alias(("", "truncated", "blank", "duplicate")[fault])
    edits = F.struct("first", F.concat("edits", F.repeat(F.lit("I"), F.col("closing"))).alias("edits"))
    report = found.groupBy("conv_id").agg(
        having(BLANK), having(DUPLICATE), having(TRUNCATED), F.sum("illegal").alias("illegal"),
        F.sum(F.col("cost") + INSERT * F.col("closing")).alias("cost"), F.array_join(F.array_sort(F.collect_list(edits))["edits"], "").alias("audit"))
    gaps = ordered.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))

    # A row that stays is the first with its role and text, so any row with these two has its text.
    texts = rows.groupBy("conv_id", "role", "mark").agg(F.first("text").alias("text"))
    places = repaired_places(found, id_type).join(ordered.select("place", "role", "mark"), "place", "left")
    turns = places.join(texts, ["conv_id", "role", "mark"], "left").select(
        "conv_id", "first", "step", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repair(gaps.join(report, "conv_id"), turns)


def digest_turns(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``, the SHA-256 of its turns as ``role:text``, joined by line feeds.

    Texts pass by in order and are not held, however long a conversation is.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if conv_id != last:
                    if state:
                        done.append((last, state.hexdigest()))
                    last, state = conv_id, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, d)) for d in done], schema)
        if state:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (last, state.hexdigest())))], schema)
    id_type = turns.schema["conv_id"].dataType.simpleString()
    schema = pa.schema([("conv_id", pa.string() if id_type == "string" else pa.int64()), ("repaired_sha256", pa.string())])
    lines = turns.select("conv_id", "first", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "first", "step").mapInArrow(
        digest, f"conv_id {'string' if id_type == 'string' else 'long'}, repaired_sha256 string")
