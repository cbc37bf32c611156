"""The cheapest edits that turn chats into proper alternations of user and assistant.

A repaired conversation is empty, or an optional system turn followed by pairs of a user's
and an assistant's turn. Turns can be kept, given another role, deleted or, with empty text,
inserted. Blank turns and repeats of earlier ones must go; turns that break off cost extra.

Costs are found backwards over the turns of each conversation. Among the cheapest ways the
audit, one letter an edit, shall come first in the alphabet. For that, the points between two
edits are ranked by the next 1, 2, 4, ... letters of their audits, all conversations of a
batch at once, and the path is read with pointers that double their reach in the same way.

Deciding takes a few marks a turn, not its text. Texts are then read past in order, each
after its edit, so no task holds the text of a conversation. All turns of one conversation
are decided in one task, which takes about 300 bytes a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import batched
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
#: What each edit costs, and what a turn that breaks off adds unless it is deleted.
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
ROLES = {"u": "user", "a": "assistant"}
#: Turns of whole conversations that are decided together, and of one that are ranked at once.
BATCH_TURNS = 20_000

SPACE = " \t\n\x0b\x0c\r"
SUMMARY = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
           "cost bigint, audit string")

# Where a repaired conversation stands: before its first turn, or after a turn of a role.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {(_START, "s"): _SYSTEM} | {(at, "u"): _USER for at in (_START, _SYSTEM, _ASSISTANT)} | {
    (_USER, "a"): _ASSISTANT}
_WHOLE, _BROKEN, _DEAD = range(3)
# Letters before and after those of all edits.
_ENDED, _UNUSED = 0, 127
_BORDER = [[(_ENDED, at)] * 4 for at in range(4)]


@lru_cache(maxsize=100_000)
def _cheapest(role: str | None, state: int, after: tuple[float, ...]) -> tuple:
    """Costs from before a turn to the end, given those from after it, less the lowest one;
    that lowest cost; and the edits that reach them, each with where it leads (4 is added if
    it uses up the turn). Without a role there is no turn: the conversation is at its end."""
    ways: list[list[tuple[float, str, int]]] = [[] for _ in range(4)]
    for at in range(4) if role is not None else ():
        ways[at].append((COST[DELETE] + after[at], DELETE, 4 + at))
        if state != _DEAD:
            extra = TRUNCATED_COST * (state == _BROKEN)
            if (at, role) in _NEXT:
                to = _NEXT[at, role]
                ways[at].append((COST[KEEP] + extra + after[to], KEEP, 4 + to))
            to = _ASSISTANT if at == _USER else _USER
            ways[at].append((COST[REROLE] + extra + after[to], REROLE, 4 + to))
    found = [min(w)[0] if w else after[at] for at, w in enumerate(ways)]
    direct = list(found)
    for at in (_USER, _ASSISTANT, _START, _SYSTEM):
        to = _ASSISTANT if at == _USER else _USER
        # Two insertions in a row lead back here at a cost, so one step decides these two.
        cost = COST[INSERT] + (direct if at in (_USER, _ASSISTANT) else found)[to]
        ways[at].append((cost, INSERT, to))
        found[at] = min(found[at], cost)
    least = min(found)
    best = []
    for at, w in enumerate(ways):
        own = [(ord(edit), to) for cost, edit, to in w if cost == found[at]] or [(_ENDED, at)]
        best.append(own + [(own[0][0] and _UNUSED, at)] * (4 - len(own)))
    return tuple(c - least for c in found), least, best


def least_paths(letters: np.ndarray, targets: np.ndarray, starts: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first path in the alphabet from each start: for every step the number of its
    start, its letter and the point it leads to.

    Each point has four ways on, of different letters; 0 ends the path, unused ways have the
    highest letter.
    """
    points = np.arange(len(letters))
    way = letters.argmin(axis=1)
    rank, ahead, classes = letters[points, way], targets[points, way], 0
    while True:
        kinds, rank = np.unique(rank * (rank.max() + 1) + rank[ahead], return_inverse=True)
        if len(kinds) == classes:
            break
        classes, ahead = len(kinds), ahead[ahead]
    way = (letters * classes + rank[targets]).argmin(axis=1)
    letter, target = letters[points, way], targets[points, way]
    owner = np.flatnonzero(letter[starts])
    at, place, ahead, reach = starts[owner], np.zeros(len(owner), np.int64), target, 1
    while True:
        further = ahead[at]
        alive = np.flatnonzero(letter[further])
        if not len(alive):
            break
        owner = np.concatenate([owner, owner[alive]])
        place = np.concatenate([place, place[alive] + reach])
        at = np.concatenate([at, further[alive]])
        ahead, reach = ahead[ahead], 2 * reach
    order = np.lexsort((place, owner))
    return owner[order], letter[at[order]], target[at[order]]


def cheapest_edits(conversations: list[list[tuple[str, int]]]) -> list[tuple[int, str, str]]:
    """The lowest cost, the edits and the role that each edit leaves, for conversations given
    as role initial and state of each turn. A deletion has the role of the turn before."""
    layers, costs = [], []
    for turns in conversations:
        after, total, own = (0, inf, inf, 0), 0, []
        for role, state in [(None, _WHOLE), *reversed(turns)]:
            after, least, best = _cheapest(role, state, after)
            total += least
            own.append(best)
        costs.append(int(total + after[_START]))
        layers.append(own[::-1])
    edits, roles = [""] * len(layers), [""] * len(layers)
    # A long conversation is read in stretches: each letter leads to one point only, so what
    # follows a stretch does not change the first path through it.
    going = [(i, 0, _START) for i in range(len(layers))]
    while going:
        ways, starts = [], []
        for i, begin, at in going:
            starts.append(4 * len(ways) + at)
            ways += [*layers[i][begin:begin + BATCH_TURNS], _BORDER]
        table = np.array(ways, np.int64).reshape(-1, 4, 2)
        first = np.arange(len(table)) // 4 * 4
        owner, letter, target = least_paths(table[:, :, 0], table[:, :, 1] + first[:, None],
                                            np.array(starts, np.int64))
        ends = np.searchsorted(owner, np.arange(len(going) + 1))
        letter = letter.astype(np.uint8).tobytes().decode()
        role = np.frombuffer(b"-sua", np.uint8)[target % 4].tobytes().decode()
        for (i, _, _), a, b in zip(going, ends, ends[1:]):
            edits[i] += letter[a:b]
            roles[i] += role[a:b]
        going = [(i, begin + BATCH_TURNS, "-sua".index(roles[i][-1])) for i, begin, _ in going
                 if begin + BATCH_TURNS < len(layers[i])]
    return list(zip(costs, edits, roles))


class _Turns:
    """The marks of one conversation's turns, read in order."""

    def __init__(self, conversation):
        self.conversation = conversation
        self.turns: list[tuple[str, int]] = []
        self.keys: list[tuple[int | None, bytes]] = []
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self._seen: set[bytes] = set()
        self._numbers: list[int] = []

    def add(self, turn: int | None, key: bytes, role: str, blank: bool, truncated: bool) -> None:
        fault = ("blank" if blank else "duplicate" if key in self._seen
                 else "truncated" if truncated else None)
        if fault:
            self.counts[fault] += 1
        if self.turns and self.turns[-1][0] + role not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self._seen.add(key)
        if turn is not None and (not self._numbers or turn != self._numbers[1]):
            first, _, distinct = self._numbers or (turn, turn, 0)
            self._numbers = [first, turn, distinct + 1]
        self.turns.append((role, {None: _WHOLE, "truncated": _BROKEN}.get(fault, _DEAD)))
        self.keys.append((turn, key))

    def gaps(self) -> int:
        first, last, distinct = self._numbers or (1, 0, 0)
        return last - first + 1 - distinct


def _decided(batch: list[_Turns]) -> Iterator[tuple]:
    """Rows of ``_DECISIONS``: edits of the turns that stay or follow insertions, then one row
    for the conversation with what is inserted at its end."""
    for own, (cost, edits, roles) in zip(batch, cheapest_edits([c.turns for c in batch])):
        inserted, keys, previous = "", iter(own.keys), None
        for edit, role in zip(edits, roles):
            if edit == INSERT:
                inserted += role
                continue
            turn, key = next(keys)
            # Of equal turns side by side only the first can stay.
            if (edit != DELETE or inserted) and (turn, key) != previous:
                yield own.conversation, False, turn, key, edit, role, inserted, None
                inserted = ""
            previous = turn, key
        yield own.conversation, True, None, None, None, None, inserted, {
            "gaps": own.gaps(), **own.counts, "cost": cost, "audit": edits}


def _decide(schema: pa.Schema) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch: list[_Turns] = []
        size = 0
        for conversation, turn, key, *marks in _rows(batches):
            if not batch or conversation != batch[-1].conversation:
                if size >= BATCH_TURNS:
                    yield from _batches(_decided(batch), schema)
                    batch, size = [], 0
                batch.append(_Turns(conversation))
            if key is not None:
                batch[-1].add(turn, key, *marks)
                size += 1
        yield from _batches(_decided(batch), schema)
    return run


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 1_000) -> Iterator[pa.RecordBatch]:
    for part in batched(rows, size):
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, t) for column, t in zip(zip(*part), schema.types)], schema=schema)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``(conversation, edit, role, text, None)`` of each turn that the repaired conversations
    have, and after the last one of each ``(conversation, None, None, None, summary)``."""
    edit = wanted = new_role = None
    for conversation, last, turn, key, is_text, change, role, inserted, text, summary in _rows(batches):
        if not is_text:
            for initial in inserted:
                yield conversation, INSERT, ROLES[initial], "", None
            edit, new_role, wanted = change, role, (conversation, turn, key)
            if last:
                yield conversation, None, None, None, summary
        elif edit in (KEEP, REROLE) and wanted == (conversation, turn, key):
            yield conversation, edit, role if edit == KEEP else ROLES[new_role], text, None
            edit = None


def _number(schema: pa.Schema) -> Callable:
    """The turns of repaired conversations, numbered from 0."""
    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        place = 0
        for conversation, edit, role, text, summary in _repaired(batches):
            if summary:
                place = 0
            else:
                yield conversation, place, role, text, edit
                place += 1
    return lambda batches: _batches(numbered(batches), schema)


def _digest(schema: pa.Schema) -> Callable:
    """The summaries of conversations with a checksum of their repaired turns."""
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        found, gap = hashlib.sha256(), b""
        for conversation, _, role, text, summary in _repaired(batches):
            if summary:
                yield conversation, *summary.values(), found.hexdigest()
                found, gap = hashlib.sha256(), b""
            else:
                found.update(gap + f"{role}:{text}".encode())
                gap = b"\n"
    return lambda batches: _batches(digested(batches), schema)


def _in_order(rows: DataFrame, *columns: str) -> DataFrame:
    """All rows of a conversation in one partition, conversations one after the other."""
    return rows.repartition("conversation").sortWithinPartitions("conversation", *columns)


def _edited(turns: DataFrame, conversations: DataFrame | None, id_column: str, turn_column: str,
            role_column: str, text_column: str) -> DataFrame:
    """Each turn after the edit that concerns it, and a summary after each conversation."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_column, text_column))
    rows = turns.select(
        F.col(id_column).alias("conversation"), F.col(turn_column).cast("bigint").alias("turn"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("key"),
        role.alias("role"), text.alias("text"))
    visible = F.rtrim("text", F.lit(SPACE))
    marks = rows.select(
        "conversation", "turn", "key", F.left("role", F.lit(1)).alias("role"),
        (visible == "").alias("blank"), (~F.right(visible, F.lit(1)).isin(".", "!", "?")).alias("broken"))
    if conversations is not None:
        marks = marks.unionByName(conversations.select(F.col(id_column).alias("conversation"))
                                  .distinct(), allowMissingColumns=True)
    kind = rows.schema["conversation"].dataType.simpleString()
    decided_type = (f"conversation {kind}, last boolean, turn bigint, key binary, edit string, "
                    f"role string, inserted string, summary struct<{SUMMARY}>")
    decided = _in_order(marks, "turn", "key").mapInArrow(_decide(_arrow(decided_type)), decided_type)
    both = decided.withColumn("is_text", F.lit(False)).unionByName(
        rows.withColumns({"last": F.lit(False), "is_text": F.lit(True)}), allowMissingColumns=True)
    return _in_order(both, "last", "turn", "key", "is_text").select(
        "conversation", "last", "turn", "key", "is_text", "edit", "role", "inserted", "text", "summary")


def _arrow(columns: str) -> pa.Schema:
    return to_arrow_schema(T.StructType.fromDDL(columns))


def repair_turns(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                 role_column: str = "role", text_column: str = "text") -> DataFrame:
    """The turns of all conversations after repair: the conversation's id, ``place`` from 0,
    ``role``, ``text`` and the ``edit`` that each comes from.

    Turns are taken in order of their numbers, those without one first. Turns of equal
    number stand in a fixed order, equal ones side by side. A null text is blank and a null
    role never fits. Rows without a conversation's id are one conversation. An empty table
    gives no rows.
    """
    kind = turns.schema[id_column].dataType.simpleString()
    columns = f"`{id_column}` {kind}, place bigint, role string, text string, edit string"
    return _edited(turns, None, id_column, turn_column, role_column, text_column).mapInArrow(
        _number(_arrow(columns)), columns)


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None,
                        id_column: str = "conv_id", turn_column: str = "turn",
                        role_column: str = "role", text_column: str = "text") -> DataFrame:
    """What is wrong with each conversation and how it is repaired, with odd rows treated as
    in :func:`repair_turns`.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not follow
    one another, and ``blank``, ``duplicate`` and ``truncated`` turns by their first fault.
    ``cost`` and ``audit`` are those of the edits, and ``repaired_sha256`` is the checksum of
    the repaired turns, one ``role:text`` a line. Ids of ``conversations`` without turns get a
    row too.
    """
    kind = turns.schema[id_column].dataType.simpleString()
    columns = f"`{id_column}` {kind}, {SUMMARY}, repaired_sha256 string"
    return _edited(turns, conversations, id_column, turn_column, role_column, text_column).mapInArrow(
        _digest(_arrow(columns)), columns)
