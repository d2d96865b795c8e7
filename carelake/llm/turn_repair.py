"""Repairing the turns of conversations at the lowest cost, by branch and bound.

Roles must follow the pattern ``(system? (user assistant)+)?``, by their initials. A turn
may be kept, given the role of the speaker who is due (3), or deleted (4), and an
empty turn of that speaker may be inserted (3). Blank turns and repeated ones
must go; a turn that breaks off costs 3 unless it is deleted. Of the cheapest
repairs, the one whose edits read first in ASCII order is taken.

The search goes depth first with a stack of its own. It gives up a prefix when its cost plus what the
rest costs at least is no better than the best repair so far, or when a better prefix has reached
the same turn and speaker. When the stack is empty, the best repair is proved. The lower bounds look at
costs only, for each turn and speaker before it; which of the equally cheap repairs reads first is left to
the search. Weaker bounds, such as the faults that remain, take exponential time where speakers come in pairs.

Long conversations are searched in pieces of ``PIECE`` turns, keeping the best prefix
for each speaker who may come next. Turns are given out as soon as all these
prefixes agree on them, so a conversation of any length passes through a task as a stream.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby, islice
from math import inf
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIECE = 64

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
BREAK_COST = 3
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
REMOVED = (BLANK, DUPLICATE)

# Which initials may follow a turn's; the last one is that of the speaker who is due.
START = ""
FOLLOWS = {START: ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}
COMPLETE = (START, "a")
SPEAKERS = {"u": "user", "a": "assistant"}
# Any prefix can be turned into one that costs at most this much more and allows all that another one does:
# two inserted turns and a deleted one.
DETOUR = 2 * COST[INSERT] + COST[DELETE]

SPACE = r"\x20\x09-\x0D"


# Initial and fault of each turn.
Outline = tuple[tuple[str, str | None], ...]


class Path(NamedTuple):
    """Edits of a piece, from the prefix that ended with ``start``. Paths compare as repairs do."""

    cost: int
    rank: int  # of the prefix, by its edits
    edits: str
    start: str


def edit_cost(edit: str, fault: str | None) -> int:
    return COST[edit] + BREAK_COST * (fault == TRUNCATED and edit in (KEEP, REROLE))


def branches(turns: Outline, at: int, before: str, insert_last: bool) -> Iterator[tuple[str, int, str, int]]:
    """Edits possible at a turn after a speaker: edit, next turn, speaker and cost, in ASCII order."""
    due = FOLLOWS[before][-1]
    if at == len(turns):
        if insert_last:
            yield INSERT, at, due, COST[INSERT]
        return
    initial, fault = turns[at]
    yield DELETE, at + 1, before, COST[DELETE]
    yield INSERT, at, due, COST[INSERT]
    if fault not in REMOVED:
        if initial in FOLLOWS[before]:
            yield KEEP, at + 1, initial, edit_cost(KEEP, fault)
        yield REROLE, at + 1, due, edit_cost(REROLE, fault)


def lower_bounds(turns: Outline, ends: tuple[str, ...], insert_last: bool) -> list[dict[str, float]]:
    """What the turns from each one on cost at least, by the speaker before it."""
    bounds = [dict.fromkeys(FOLLOWS, inf) for _ in range(len(turns) + 1)]
    bounds[-1].update(dict.fromkeys(ends, 0))
    for at in reversed(range(len(turns) + 1)):
        for before in (*FOLLOWS, *FOLLOWS):  # twice, as two turns in a row may be inserted
            costs = [cost + bounds[to][after] for _, to, after, cost in branches(turns, at, before, insert_last)]
            bounds[at][before] = min(bounds[at][before], *costs, inf)
    return bounds


@lru_cache(maxsize=100_000)
def cheapest_path(turns: Outline, prefixes: tuple[tuple[str, int, int], ...], ends: tuple[str, ...],
                  insert_last: bool) -> Path | None:
    """The best way through ``turns`` to one of ``ends``.

    ``prefixes`` are the initial, cost and rank of what comes before. Turns are only
    inserted after the last one with ``insert_last``.
    """
    bounds = lower_bounds(turns, ends, insert_last)
    best: Path | None = None
    reached: dict[tuple[int, str], Path] = {}
    stack = [(0, initial, Path(cost, rank, "", initial)) for initial, cost, rank in prefixes]
    while stack:
        at, before, path = stack.pop()
        bound = path.cost + bounds[at][before]
        if bound == inf or (best and (bound, *path[1:]) >= best):
            continue
        if (at, before) in reached and reached[at, before] <= path:
            continue
        reached[at, before] = path
        if at == len(turns) and before in ends:
            best = path
            continue
        steps = [(to, after, Path(path.cost + cost, path.rank, path.edits + edit, path.start))
                 for edit, to, after, cost in branches(turns, at, before, insert_last)]
        # The most promising one is looked at first, of equal ones that which reads first.
        steps.sort(key=lambda step: step[2].cost + bounds[step[0]][step[1]])
        stack += reversed(steps)
    return best


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


def apply_edits(turns: Iterable[Turn], path: Path) -> Iterator[tuple]:
    """The turns and inserted ones with their edits; deleted ones stay as they were."""
    turns, before = iter(turns), path.start
    for edit in path.edits:
        turn = Turn(None, "", "", None) if edit == INSERT else next(turns)
        role = turn.role
        if edit in (INSERT, REROLE):
            before = FOLLOWS[before][-1]
            role = SPEAKERS[before]
        elif edit == KEEP:
            before = role[:1]
        yield turn.turn, role, turn.text, edit, edit_cost(edit, turn.fault), turn.fault, None if edit == INSERT else turn.role[:1]


def repair(turns: Iterator[Turn]) -> Iterator[tuple]:
    """All edits of one conversation in order."""
    prefixes: tuple[tuple[str, int, int], ...] = ((START, 0, 0),)
    held: list[tuple[list[Turn], dict[str, Path]]] = []  # pieces whose prefixes still differ
    piece = list(islice(turns, PIECE))
    while piece:
        following = list(islice(turns, PIECE))
        outline = tuple((t.role[:1], t.fault) for t in piece)
        if following:
            paths = {end: cheapest_path(outline, prefixes, (end,), False) for end in FOLLOWS}
            paths = {end: path for end, path in paths.items() if path}
            least = min(path.cost for path in paths.values())
            paths = {end: path for end, path in paths.items() if path.cost <= least + DETOUR}
            order = sorted(paths, key=lambda end: (paths[end].rank, paths[end].edits))
            prefixes = tuple((end, paths[end].cost - least, rank) for rank, end in enumerate(order))
        else:
            paths = {"end": cheapest_path(outline, prefixes, COMPLETE, True)}
        held.append((piece, paths))
        # Back through the pieces, to where all prefixes come from the same one.
        ends, decided = set(paths), len(held)
        while len(ends) > 1 and decided:
            decided -= 1
            ends = {held[decided][1][end].start for end in ends}
        end, chosen = ends.pop() if decided else START, []
        for done, found in reversed(held[:decided]):
            chosen.append((done, found[end]))
            end = found[end].start
        for done, path in reversed(chosen):
            yield from apply_edits(done, path)
        held = held[decided:]
        piece = following


REPAIRED = {"conv_id": pa.int64(), "place": pa.int64(), "turn": pa.int64(), "role": pa.string(), "text": pa.string(),
            "edit": pa.string(), "cost": pa.int64(), "fault": pa.string(), "initial": pa.string()}
SUMMARY = {"conv_id": pa.int64(), "gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(),
           "illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string()}


def _batches(rows: Iterator[tuple], fields: dict[str, pa.DataType], text: int | None = None) -> Iterator[pa.RecordBatch]:
    """Record batches of at most 10,000 rows and some megabytes of the column numbered ``text``."""
    out, size = [], 0
    for row in rows:
        out.append(row)
        size += len(row[text]) if text is not None else 0
        if len(out) == 10_000 or size > 4 << 20:
            yield _batch(out, fields)
            out, size = [], 0
    yield _batch(out, fields)


def _batch(rows: list[tuple], fields: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, fields.values(), strict=True)], names=list(fields))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, 1000).columns), strict=True)


def _ddl(fields: dict[str, pa.DataType]) -> str:
    return ", ".join(f"{name} {'long' if kind == pa.int64() else 'string'}" for name, kind in fields.items())


def repair_turns(conversations: DataFrame) -> DataFrame:
    """Every turn of ``conversations`` (``conv_id, turn, role, text``) with its edit, and the inserted ones.

    Returns ``conv_id, place, turn, role, text, edit, cost, fault, initial``. ``place`` numbers the edits of a
    conversation. ``edit`` is D, I, K or R; without the rows of D, role and text are the repaired
    conversation. ``fault`` is blank, duplicate (an earlier turn has the same role and text), truncated
    (the text does not end in ``.``, ``!`` or ``?``) or NULL; ``initial`` is that of the role before the repair.

    Turns are taken in the order of ``turn`` (NULL first, then by role and text). NULL roles and texts
    are empty; an empty role fits nowhere. Rows without a ``conv_id`` make up one conversation.
    """
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    fault = (F.when(~F.col("text").rlike(f"[^{SPACE}]"), BLANK).when(F.col("seen") > 1, DUPLICATE)
             .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), TRUNCATED))
    rows = (rows.repartition("conv_id").withColumn("seen", seen).withColumn("fault", fault).drop("seen")
            .sortWithinPartitions("conv_id", "turn", "role", "text"))

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, turns in groupby(_rows(batches), key=itemgetter(0)):
            for place, row in enumerate(repair(Turn(*row[1:]) for row in turns)):
                yield conv_id, place, *row

    return rows.mapInArrow(lambda batches: _batches(edits(batches), REPAIRED, 4), _ddl(REPAIRED))


def repair_summaries(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_turns``.

    Returns ``conv_id, gaps`` (numbers missing between the first and last turn), the turns that are ``blank, duplicate,
    truncated``, ``illegal`` (neighbours whose roles may not follow each other), ``cost, audit`` (all
    edits) and ``repaired_sha256`` (``role:text`` of the repaired turns, one per line).
    """

    def summary(conv_id: int | None, edits: Iterator[tuple]) -> tuple:
        faults, illegal, cost, audit = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0), 0, 0, []
        first = last = before = None
        numbers, repaired, line = 0, sha256(), ""
        for _, _, turn, role, text, edit, paid, fault, initial in edits:
            cost += paid
            audit.append(edit)
            if edit != DELETE:
                repaired.update(f"{line}{role}:{text}".encode())
                line = "\n"
            if edit == INSERT:
                continue
            if fault:
                faults[fault] += 1
            if before is not None:
                illegal += before == START or initial not in FOLLOWS.get(before, ())
            before = initial
            if turn is not None and turn != last:
                first, last, numbers = turn if first is None else first, turn, numbers + 1
        gaps = last - first + 1 - numbers if numbers else 0
        return conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), repaired.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_rows(batches), key=itemgetter(0))
        return _batches((summary(conv_id, edits) for conv_id, edits in groups), SUMMARY)

    rows = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place").select(*REPAIRED)
    return rows.mapInArrow(run, _ddl(SUMMARY))
