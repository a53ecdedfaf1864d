"""Repair the structure of chats with the fewest edits.

A sound chat is empty or an optional system turn followed by pairs of a user and an
assistant turn. Every turn is kept, given another role or deleted, and empty user
or assistant turns may be inserted. Blank turns and turns whose role and text came
up earlier have to go; a turn that stops mid-sentence costs a little if it stays.

What a turn costs depends only on its role's initial and its fault, so one byte
stands for a turn. The cheapest way to finish from each state of the chat is
worked out backwards over these bytes. Only the costs at every square-root-of-n-th
turn are stored; walking forward, the costs in between are worked out again, one
block at a time. Among equally cheap repairs the one whose edits, written D, I, K
and R, sort first is taken.

Spark orders the turns, finds the faults and brings texts and edits together. A
task holds nine bytes for each turn of the chat at hand and never its texts.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby, islice
from math import isqrt
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.groups import stored
from tessera.llm.words import in_parts
from tessera.session import ship_package

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
FAULTS = ("", "blank", "duplicate", "truncated")
#: States of a repaired chat: nothing yet, after the system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The state after a turn that is inserted or given the role that fits.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
#: What ending in each state costs: a chat ends empty or after an assistant turn.
_END = (0, 2 * INSERT, INSERT, 0)
#: Rows that a task writes at a time.
_ROWS = 20_000


def _kept(state: int, initial: int) -> int | None:
    """The state after keeping a turn of this initial, or None where it doesn't fit."""
    if initial == 0:
        return _SYSTEM if state == _START else None
    return _NEXT[state] if _NEXT[state] == initial + 1 else None


@lru_cache(maxsize=None)
def _costs_before(turn: int, after: tuple[int, ...]) -> tuple[int, tuple[int, ...]]:
    """Costs of finishing from each state before ``turn``, given those after it.

    Costs are relative to the first state's, which is returned apart. Few different ones occur,
    as two states never differ by more than a few inserts.
    """
    initial, fault = divmod(turn, 4)
    costs = []
    for state in range(4):
        ways = [DELETE + after[state]]
        if FAULTS[fault] not in ("blank", "duplicate"):
            extra = TRUNCATED if FAULTS[fault] == "truncated" else 0
            ways.append(REROLE + extra + after[_NEXT[state]])
            kept = _kept(state, initial)
            if kept is not None:
                ways.append(extra + after[kept])
        costs.append(min(ways))
    for _ in range(3):  # inserts lead through at most three states
        costs = [min(cost, INSERT + costs[_NEXT[state]]) for state, cost in enumerate(costs)]
    return costs[0], tuple(cost - costs[0] for cost in costs)


@lru_cache(maxsize=None)
def _edits_at(turn: int, after: tuple[int, ...], state: int) -> tuple[tuple[tuple[str, str | None], ...], int]:
    """The first of the cheapest edits up to and with ``turn``, each with the role it sets, and the state after them."""
    base, before = _costs_before(turn, after)
    initial, fault = divmod(turn, 4)
    extra = TRUNCATED if FAULTS[fault] == "truncated" else 0
    edits = []
    while True:
        left = base + before[state]
        if left == DELETE + after[state]:
            return (*edits, ("D", None)), state
        if left == INSERT + base + before[_NEXT[state]]:
            state = _NEXT[state]
            edits.append(("I", _ROLES[state]))
            continue
        kept = _kept(state, initial)
        if kept is not None and left == extra + after[kept]:
            return (*edits, ("K", None)), kept
        state = _NEXT[state]
        return (*edits, ("R", _ROLES[state])), state


def cheapest_edits(turns: bytes) -> Iterator[tuple[int, str, str | None]]:
    """``(turn, edit, role)`` in order for the turns of one chat, coded ``4 * initial + fault``; inserts have turn -1."""
    block = isqrt(len(turns)) + 1
    after, checkpoints = _END, {}
    for i in range(len(turns) - 1, -1, -1):
        if (i + 1) % block == 0 or i + 1 == len(turns):
            checkpoints[i // block] = after
        after = _costs_before(turns[i], after)[1]
    state = _START
    for number in range(len(checkpoints)):
        first = number * block
        costs = [checkpoints.pop(number)]
        for turn in reversed(turns[first + 1 : first + block]):
            costs.append(_costs_before(turn, costs[-1])[1])
        for i, turn in enumerate(turns[first : first + block], first):
            edits, state = _edits_at(turn, costs.pop(), state)
            for edit, role in edits:
                yield -1 if edit == "I" else i, edit, role
    while state not in (_START, _ASSISTANT):
        state = _NEXT[state]
        yield -1, "I", _ROLES[state]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _edit_rows(turns: Iterator[tuple]) -> Iterator[tuple]:
    """``(chat, step, place, edit, fault, new role)`` for turns ``(chat, place, code)`` in order."""
    for chat, members in groupby(turns, key=itemgetter(0)):
        places, codes = array("q"), bytearray()
        for _, place, code in members:
            places.append(place)
            codes.append(code)
        last = places[0]
        for step, (i, edit, role) in enumerate(cheapest_edits(bytes(codes))):
            last = places[i] if i >= 0 else last
            yield chat, step, last if i >= 0 else ~last, edit, FAULTS[codes[i] % 4] if i >= 0 else "", role  # no turn has a negative place


def _report_rows(edits: Iterator[tuple]) -> Iterator[tuple]:
    """One row per chat for edits ``(chat, turn, edit, fault, old role, new role, text)`` in order."""
    for chat, members in groupby(edits, key=itemgetter(0)):
        counts = dict.fromkeys(FAULTS, 0)
        audit, digest, joint = bytearray(), sha256(), b""
        numbers, low, high = 0, None, None
        illegal, cost, before = 0, 0, None
        for _, turn, edit, fault, old_role, role, text in members:
            audit += edit.encode()
            if edit != "I":
                counts[fault] += 1
                illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
                before = old_role[:1]
                if turn is not None and turn != high:
                    numbers, low, high = numbers + 1, turn if low is None else low, turn
            cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
            if edit != "D":
                digest.update(joint + f"{role}:{text}".encode())
                joint = b"\n"
        gaps = high - low + 1 - numbers if numbers else 0
        yield chat, gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, audit.decode(), digest.hexdigest()


def _streamed(function, names: dict[str, pa.DataType], text: int | None = None):
    """``function`` over the rows of a task as a function for ``mapInArrow``; the first column is the chat's id.

    Rows are read and written some at a time, so that a task never holds a whole long chat.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema: list[pa.Schema] = []

        def seen() -> Iterator[pa.RecordBatch]:
            for batch in batches if text is None else in_parts(batches, text):
                schema[:] = [pa.schema([("conv_id", batch.schema.field(0).type), *names.items()])]
                yield batch

        rows = function(_rows(seen()))
        while part := list(islice(rows, _ROWS)):
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*part), schema[0].types)], schema=schema[0])

    return run


def _ordered(turns: DataFrame) -> DataFrame:
    """``turns``, stored with a ``place`` that rises in reading order, a hash of the text and its last visible sign."""
    filled = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1)).alias("last")
    ordered = (
        turns.select("conv_id", F.col("turn").cast("bigint"), *filled)
        # The start of a text keeps the order of whole texts, and splits a long chat whose turns have no number.
        .withColumn("_start", F.substring("text", 1, 64))
        .repartitionByRange("conv_id", "turn", "role", "_start")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "turn", "role", "text", F.sha2("text", 256).alias("hash"), last, F.monotonically_increasing_id().alias("place"))
    )
    return stored(ordered, "turns")


def _coded(ordered: DataFrame) -> DataFrame:
    """``(conv_id, place, code)``: the number that stands for each turn."""
    places = ordered.select("conv_id", "role", "hash", "place")
    firsts = places.groupBy("conv_id", "role", "hash").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("conv_id", "role", "hash")]
    repeated = places.alias("a").join(firsts.alias("b"), same).where("place > first").select("place", F.lit(True).alias("repeated"))
    faults = {"blank": F.col("last") == "", "duplicate": F.col("repeated"), "truncated": ~F.col("last").isin(".", "!", "?")}
    fault = F.coalesce(*[F.when(found, FAULTS.index(name)) for name, found in faults.items()], F.lit(0))
    initial = F.coalesce(*[F.when(F.col("role").startswith(c), i) for i, c in enumerate("sua")], F.lit(3))
    return ordered.join(repeated, "place", "left").select("conv_id", "place", (4 * initial + fault).alias("code"))


def edited_turns(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every chat of ``turns`` (conv_id, turn, role, text) sound.

    Returns ``(conv_id, step, edit, fault, turn, old_role, role, text)``, one row per
    edit in order of ``step``. ``edit`` is K, R, D or I; rows with a D are not part of
    the repaired chat, and inserted rows have an empty text and no old role.

    Turns are read by number, those without first; equal numbers by role and text.
    A missing role or text counts as one space, and rows without ``conv_id`` form one
    chat. Other columns are ignored, and an empty table gives an empty one.
    """
    ship_package(turns.sparkSession)
    ordered = _ordered(turns)
    coded = _coded(ordered).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    kind = turns.schema["conv_id"].dataType.simpleString()
    names = {"step": pa.int64(), "place": pa.int64(), "edit": pa.string(), "fault": pa.string(), "new_role": pa.string()}
    ddl = f"conv_id {kind}, step bigint, place bigint, edit string, fault string, new_role string"
    edits = coded.mapInArrow(_streamed(_edit_rows, names), ddl)
    return edits.join(ordered.select("place", "turn", F.col("role").alias("old_role"), "text"), "place", "left").select(
        "conv_id", "step", "edit", "fault", "turn", "old_role", F.coalesce("new_role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )


def repair_report(turns: DataFrame, chats: DataFrame | None = None) -> DataFrame:
    """What is wrong with each chat of ``turns`` and what its repair looks like.

    Returns per chat ``gaps`` (turn numbers missing between the first and the last),
    the numbers of ``blank``, ``duplicate`` and ``truncated`` turns and of ``illegal``
    neighbours, the ``cost`` of the repair, its edits as ``audit`` and the SHA-256 of the
    repaired ``role:text`` lines. ``chats`` (conv_id) may name chats that have lost all
    of their turns; they are sound as they are.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    counted = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    names = dict.fromkeys(counted, pa.int64()) | {"audit": pa.string(), "repaired_sha256": pa.string()}
    edits = edited_turns(turns).repartition("conv_id").sortWithinPartitions("conv_id", "step")
    ddl = f"conv_id {kind}, {', '.join(f'{c} bigint' for c in counted)}, audit string, repaired_sha256 string"
    found = edits.select("conv_id", "turn", "edit", "fault", "old_role", "role", "text").mapInArrow(_streamed(_report_rows, names, text=6), ddl)
    if chats is None:
        return found
    ids = chats.select("conv_id").distinct()
    empty = dict.fromkeys(counted, 0) | {"audit": "", "repaired_sha256": sha256().hexdigest()}
    joined = ids.alias("a").join(found.alias("b"), F.col("a.conv_id").eqNullSafe(F.col("b.conv_id")), "left")
    return joined.select("a.conv_id", *[F.coalesce(F.col(f"b.{c}"), F.lit(v)).alias(c) for c, v in empty.items()])
