"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A repaired conversation has an optional system turn and then user and assistant turns by
turns. Turns can be kept, given another role, deleted or inserted, each at a cost. The ways to
do so form a lattice: how many turns are done, and which role came last. An auction finds the
cheapest way through: a path grows along the arc that is cheapest together with the price of
its end, and where that costs more than the price of the path's own end, that price rises and
the path shrinks by a step. The lattice is settled in blocks from its end, so the effort grows
with the length of a conversation and not with its square. All cheapest ways run along arcs
whose ends differ in price by just their cost; the one whose edits come first in the alphabet
is taken.

Edits are worked out from a few bytes per turn. The texts are then read once, in order, and
never held together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cost of each edit, and of a truncated turn that stays.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: Turns of the lattice that are settled at once.
BLOCK = 16
#: Role that came last: none, system, user or assistant. A new turn has the role that must follow.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = (USER, USER, ASSISTANT, USER)
ROLES = ("", "system", "user", "assistant")
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: What is wrong with a turn; a blank or repeated one must go.
SOUND, CUT_OFF, MUST_GO = range(3)

WHITE_SPACE = " \t\n\x0b\x0c\r"


def _arcs(role: int, fault: int, last: int) -> list[tuple[str, int, int, int]]:
    """Edits of a turn after a given role: name, turns done, role that is last then, cost."""
    found = [("D", 1, last, DELETE), ("I", 0, FOLLOWS[last], INSERT)]
    if fault != MUST_GO:
        extra = TRUNCATED if fault == CUT_OFF else 0
        if role == FOLLOWS[last] or (role == SYSTEM and last == NOTHING):
            found.append(("K", 1, role, KEEP + extra))
        found.append(("R", 1, FOLLOWS[last], REROLE + extra))
    return found


#: Arcs by turn code (three for each role) and last role. After the last turn one can only insert, or end.
ARCS = [[_arcs(role, fault, last) for last in range(4)] for role in range(4) for fault in range(3)]
AT_END = [[("I", 0, FOLLOWS[last], INSERT)] + [("", 1, 0, 0)] * (last in (NOTHING, ASSISTANT)) for last in range(4)]


def settle(turns: bytes) -> list[int]:
    """Prices of all places of the lattice; those of the four first places are the costs from there on.

    Place 4 * n + r is reached when n turns are done and role r came last. No price exceeds the
    cost of an arc plus the price of its end.
    """
    n = len(turns)
    prices = [0] * (4 * n + 8)
    end = n + 1
    while end > 0:
        start = max(0, end - BLOCK)
        prices[4 * start : 4 * end] = [min(prices[4 * end : 4 * end + 4])] * (4 * (end - start))
        for origin in range(4 * start, 4 * start + 4):
            path = [origin]
            while path[-1] < 4 * end:
                at = path[-1]
                turn, last = divmod(at, 4)
                best, ahead = 1 << 60, at
                for _, done, role, cost in ARCS[turns[turn]][last] if turn < n else AT_END[last]:
                    to = 4 * (turn + done) + role
                    if cost + prices[to] < best:
                        best, ahead = cost + prices[to], to
                if prices[at] < best:
                    prices[at] = best
                    if len(path) > 1:
                        path.pop()
                else:
                    path.append(ahead)
        end = start
    return prices


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Cost and initials of the cheapest edits; of several, those that come first in the alphabet."""
    n, prices = len(turns), settle(turns)

    def tight(at: int) -> Iterator[tuple[str, int]]:
        turn, last = divmod(at, 4)
        for name, done, role, cost in ARCS[turns[turn]][last] if turn < n else AT_END[last]:
            to = 4 * (turn + done) + role
            if prices[at] == cost + prices[to]:
                yield name, to

    leads = bytearray(4 * n + 8)  # whether tight arcs lead on to the end
    leads[4 * n + 4] = 1
    for turn in range(n, -1, -1):
        for _ in range(3):  # insertions stay at the same turn
            for at in range(4 * turn, 4 * turn + 4):
                leads[at] = leads[at] or any(leads[to] for _, to in tight(at))
    places, edits = {0}, []
    while 4 * n + 4 not in places:
        steps = [step for at in places for step in tight(at) if leads[step[1]]]
        first = min(name for name, _ in steps)
        places = {to for name, to in steps if name == first}
        edits.append(first)
    return prices[0], "".join(edits)


_cheapest = lru_cache(50_000)(cheapest_edits)


def _report(turns: Iterator[dict]) -> dict:
    """Faults of one conversation and its cheapest repair."""
    codes, seen, numbers = bytearray(), set(), set()
    counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
    before = None
    for turn in turns:
        if turn["turn"] is not None:
            numbers.add(turn["turn"])
        repeated = turn["key"] in seen
        seen.add(turn["key"])
        fault = "blank" if turn["blank"] else "duplicate" if repeated else "truncated" if turn["cut_off"] else None
        if fault:
            counts[fault] += 1
        role = INITIALS.get(turn["initial"], NOTHING)
        counts["illegal"] += before is not None and (before, role) not in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER))
        before = role
        codes.append(3 * role + (SOUND if fault is None else CUT_OFF if fault == "truncated" else MUST_GO))
    cost, audit = (_cheapest if len(codes) <= 64 else cheapest_edits)(bytes(codes))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return {"gaps": gaps, **counts, "cost": cost, "audit": audit}


_REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_FIELDS = [column.split()[0] for column in _REPORT.split(", ")[1:]]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
            yield from part.to_pylist()


def _batches(rows: Iterator[dict], columns: str) -> Iterator[pa.RecordBatch]:
    """Rows in Arrow batches; ``columns`` names their columns and types."""
    kinds = {"long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, columns.split(", "))])
    for part in batched(rows, 2_000):
        yield pa.RecordBatch.from_pylist(part, schema)


def _ordered(rows: DataFrame) -> DataFrame:
    """Rows of each conversation one after the other, by turn."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "key")


def _keyed(turns: DataFrame) -> DataFrame:
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), key.alias("key"))


def fault_reports(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation with turns, from a few bytes per turn.

    Returns conv_id and the columns that :func:`repair_reports` describes, but no digest.
    """
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    rows = _keyed(turns).select("conv_id", "turn", "role", "key", F.substring("role", 1, 1).alias("initial"), (end == "").alias("blank"), (~end.isin(".", "!", "?")).alias("cut_off"))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(({"conv_id": conv_id, **_report(own)} for conv_id, own in groupby(_rows(batches), lambda row: row["conv_id"])), _REPORT)

    return _ordered(rows).select("conv_id", "turn", "key", "initial", "blank", "cut_off").mapInArrow(report, _REPORT)


def edited(audit: str, turns: Iterator[dict]) -> Iterator[tuple[str, str]]:
    """Roles and texts of a conversation after its edits; ``turns`` are read one by one."""
    last = NOTHING
    for edit in audit:
        turn = None if edit == "I" else next(turns)
        if edit == "D":
            continue
        last = SYSTEM if edit == "K" and turn["role"][:1] == "s" else FOLLOWS[last]
        yield turn["role"] if edit == "K" else ROLES[last], turn["text"] if turn else ""


def _edited_conversations(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """The turns in order, with the report of each conversation in a row before them."""
    first = reports.select("conv_id", F.struct(*_FIELDS).alias("report"))
    rows = _keyed(turns).unionByName(first, allowMissingColumns=True).repartition("conv_id")
    return rows.sortWithinPartitions("conv_id", F.col("report").isNull(), F.col("turn").asc_nulls_first(), "role", "key").select("conv_id", "report", "role", "text")


def repair_reports(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with every conversation, its cheapest repair and a digest of the result.

    The first fault of a turn counts: ``blank`` (no text), ``duplicate`` (same role and text as an
    earlier one) or ``truncated`` (doesn't end with a full stop, exclamation or question mark).
    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles can't follow each
    other. ``audit`` has an initial for each edit (keep, rerole, delete, insert), ``cost`` their
    cost, and repaired_sha256 the digest of the repaired turns as lines ``role:text``.

    Turns go by ``turn``, those without a number first; a missing role or text counts as one
    space. ``conversations`` may list further conv_ids, which have nothing to repair. Turns
    without a conv_id are taken for one conversation.
    """
    reports = fault_reports(turns)
    if conversations is not None:
        listed = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct().unionByName(reports, allowMissingColumns=True)
        totals = [F.coalesce(F.max(f), F.lit("" if f == "audit" else 0)).alias(f) for f in _FIELDS]
        reports = listed.groupBy("conv_id").agg(*totals)
    schema = f"{_REPORT}, repaired_sha256 string"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def reports() -> Iterator[dict]:
            for conv_id, own in groupby(_rows(batches), lambda row: row["conv_id"]):
                report, seen, line = next(own)["report"], hashlib.sha256(), ""
                for role, text in edited(report["audit"], own):
                    seen.update(f"{line}{role}:{text}".encode())
                    line = "\n"
                yield {"conv_id": conv_id, **report, "repaired_sha256": seen.hexdigest()}

        return _batches(reports(), schema)

    return _edited_conversations(turns, reports).mapInArrow(digest, schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn (from 0 on), role and text of every turn."""
    schema = "conv_id long, turn long, role string, text string"

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_rows(batches), lambda row: row["conv_id"])
        rows = ({"conv_id": c, "turn": n, "role": role, "text": text} for c, own in conversations for n, (role, text) in enumerate(edited(next(own)["report"]["audit"], own)))
        return _batches(rows, schema)

    return _edited_conversations(turns, fault_reports(turns)).mapInArrow(repair, schema)
