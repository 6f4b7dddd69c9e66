"""Repair of chat conversations: faults, the cheapest edits, and the repaired turns.

A conversation is its rows by turn (nulls first, ties by role and text).  A row is
blank if its text has nothing but white space, a duplicate if an earlier row has
the same role and text, and truncated if its last character other than white
space does not end a sentence; the first of these counts.  ``audit_trail`` finds
the cheapest edits that leave no blank or repeated row and a well-formed dialogue.

Conversations are dealt to tasks whole and read one after another.  Those of more
than ``LONG_ROWS`` rows or ``LONG_BYTES`` of text are cut into pieces that lie in
several tasks.  Each piece is planned from every point at which the dialogue may
enter it; going through these plans, without texts, then picks the cheapest chain,
and each piece applies its own part of it.  The result does not depend on the cuts.

Null roles and texts count as one space, so they are blank or take a new role.  A
null conv_id is a conversation like any other.  Repeated rows are duplicates.  An
empty table gives no rows.  Columns beside conv_id, turn, role and text are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kestrel.llm import audit_trail as trail
from kestrel.llm.text import written
from kestrel.operators.relational import is_small

LONG_ROWS = 20_000
LONG_BYTES = 32 << 20
WHITESPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
#: Plans of short conversations that a task remembers, since most look alike.
REMEMBERED_PLANS = 50_000
OUTPUT_ROWS = 1_000

FAULT_NAMES = {trail.BLANK: "blank", trail.DUPLICATE: "duplicate", trail.TRUNCATED: "truncated"}
COUNTS = ("gaps", *FAULT_NAMES.values(), "illegal", "cost")
_TURNS = "turns array<struct<role: string, text: string>>"
_REPAIRED = "piece bigint, " + "".join(f"{c} bigint, " for c in COUNTS) + f"audit string, {_TURNS}"
_PIECES = (
    "part int, place int, initials string, faults string, first_turn bigint, last_turn bigint, "
    f"different_turns bigint, {_TURNS}"
)
_CHOICES = "part int, place int, begin int, piece bigint, audit string, " + ", ".join(
    f"{c} bigint" for c in COUNTS
)
_MOST = (1 << 63) - 1

Rows = list[tuple]  # (conv_id, turn, role, text, repeats an earlier turn)


def _fault(text: str, seen: bool) -> str:
    body = text.rstrip(WHITESPACE)
    if not body:
        return trail.BLANK
    if seen:
        return trail.DUPLICATE
    return trail.FINE if body[-1] in SENTENCE_ENDS else trail.TRUNCATED


def _illegal(initials: list[str]) -> int:
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def _gaps(turns: list[int]) -> int:
    return min(_MOST, max(turns) - min(turns) + 1 - len(set(turns))) if turns else 0


def _table(rows: list[dict], schema: StructType) -> Iterator[pa.RecordBatch]:
    yield from pa.Table.from_pylist(rows, to_arrow_schema(schema)).to_batches()


def _tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _in_batches(rows: Iterator[dict], schema: StructType) -> Iterator[pa.RecordBatch]:
    """Arrow batches of few rows each, and of few bytes of text."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(t["text"]) for t in row.get("turns", ()))
        if len(held) >= OUTPUT_ROWS or size >= LONG_BYTES:
            yield from _table(held, schema)
            held, size = [], 0
    if held:
        yield from _table(held, schema)


def _mapped(df: DataFrame, rows: Callable[[Iterator[tuple]], Iterator[dict]], added: str) -> DataFrame:
    """``rows`` applied to the tuples of each partition; conv_id keeps its type."""
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(added).fields])
    return df.mapInArrow(lambda batches: _in_batches(rows(_tuples(batches)), schema), schema)


def _repair_whole(rows: Iterator[tuple]) -> Iterator[dict]:
    """One repaired conversation after another, from rows in order."""
    plans: dict[tuple[str, ...], tuple[int, str]] = {}
    for conv_id, group in groupby(rows, itemgetter(0)):
        turns, said = [], []
        for _, turn, role, text in group:
            turns.append(turn)
            said.append((role, text))
        seen: set[tuple[str, str]] = set()
        faults = []
        for pair in said:
            faults.append(_fault(pair[1], pair in seen))
            seen.add(pair)
        initials = [role[:1] for role, _ in said]
        key = (*initials, "".join(faults))
        if (plan := plans.get(key)) is None:
            found = trail.cheapest_edits(initials, faults)
            plan = min(found[p] for p in trail.ENDS if p in found)
            if len(plans) < REMEMBERED_PLANS and len(said) <= 64:
                plans[key] = plan
        yield {
            "conv_id": conv_id,
            "piece": 0,
            "gaps": _gaps([t for t in turns if t is not None]),
            **{name: faults.count(f) for f, name in FAULT_NAMES.items()},
            "illegal": _illegal(initials),
            "cost": plan[0],
            "audit": plan[1],
            "turns": [{"role": r, "text": t} for r, t in trail.apply_edits(plan[1], said)],
        }


def _cut(rows: Iterator[tuple], long_rows: int, long_bytes: int) -> Iterator[dict]:
    """Pieces of long conversations, with what planning needs beside the texts."""
    part, place = TaskContext.get().partitionId(), 0
    held: Rows = []
    size, before = 0, None

    def piece() -> dict:
        turns = [r[1] for r in held if r[1] is not None]
        return {
            "conv_id": held[0][0],
            "part": part,
            "place": place,
            "initials": "".join(r[2][:1] or " " for r in held),
            "faults": "".join(_fault(r[3], r[4]) for r in held),
            "first_turn": turns[0] if turns else None,
            "last_turn": turns[-1] if turns else None,
            "different_turns": len(set(turns)),
            "turns": [{"role": r[2], "text": r[3]} for r in held],
        }

    for row in rows:
        if held and (row[0] != held[0][0] or len(held) >= long_rows or size >= long_bytes):
            yield piece()
            held, size, place = [], 0, place + 1
        held.append((*row[:4], row[4] or row[:4] == before))
        size += len(row[3])
        before = row[:4]
    if held:
        yield piece()


class _Chain:
    """The plans of one piece after those of the pieces before it."""

    def __init__(self, before: _Chain | None, begin: int, cost: int, edits: str) -> None:
        self.before, self.begin, self.edits = before, begin, edits
        self.piece_cost, self.cost = cost, cost + (before.cost if before else 0)

    def since(self, other: _Chain) -> tuple[str, str]:
        """The edits of both chains since they parted."""
        a, b, ours, theirs = self, other, [], []
        while a is not b:
            ours.append(a.edits)
            theirs.append(b.edits)
            a, b = a.before, b.before
        return "".join(reversed(ours)), "".join(reversed(theirs))

    def better(self, other: _Chain | None) -> bool:
        if other is None or self.cost != other.cost:
            return other is None or self.cost < other.cost
        ours, theirs = self.since(other)
        return ours < theirs


def _choose(rows: Iterator[tuple]) -> Iterator[dict]:
    """The cheapest chain of plans through the pieces of each conversation."""
    for conv_id, pieces in groupby(rows, itemgetter(0)):
        best: dict[int, _Chain | None] = {trail.START: None}
        found, last_initial = [], ""
        low = high = None
        different = 0
        for _, part, place, initials, faults, first_turn, last_turn, n_turns in pieces:
            after: dict[int, _Chain] = {}
            for begin, chain in best.items():
                for end, (cost, edits) in trail.cheapest_edits(initials, faults, begin).items():
                    new = _Chain(chain, begin, cost, edits)
                    if new.better(after.get(end)):
                        after[end] = new
            best = after
            if first_turn is not None:
                different += n_turns - (first_turn == high)
                low, high = first_turn if low is None else low, last_turn
            counts = {name: faults.count(f) for f, name in FAULT_NAMES.items()}
            counts["illegal"] = _illegal([*last_initial, *initials])
            last_initial = initials[-1]
            found.append({"conv_id": conv_id, "part": part, "place": place, "gaps": 0, **counts})
        found[0]["gaps"] = min(_MOST, high - low + 1 - different) if low is not None else 0
        chain = None
        for end in trail.ENDS:
            if end in best and best[end].better(chain):
                chain = best[end]
        for k in reversed(range(len(found))):
            found[k] |= {"begin": chain.begin, "piece": k}
            found[k] |= {"audit": chain.edits, "cost": chain.piece_cost}
            chain = chain.before
        yield from found


def _apply(rows: Iterator[tuple]) -> Iterator[dict]:
    for conv_id, begin, piece, *counts, audit, turns in rows:
        said = [(t["role"], t["text"]) for t in turns]
        repaired = [{"role": r, "text": t} for r, t in trail.apply_edits(audit, said, begin)]
        yield {
            "conv_id": conv_id,
            "piece": piece,
            **dict(zip(COUNTS, counts)),
            "audit": audit,
            "turns": repaired,
        }


def _in_order(rows: DataFrame) -> DataFrame:
    return rows.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def _repair_long(rows: DataFrame, long_rows: int, long_bytes: int) -> DataFrame:
    """Long conversations, in pieces; see the module's description."""
    turn = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    marked = rows.select("*", turn.alias("at"), F.md5("text").alias("digest"))
    repeated = (
        marked.groupBy("conv_id", "role", "digest")
        .agg(F.count("*").alias("n"), F.min("at").alias("first"))
        .where("n > 1")
        .select(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("digest").alias("d"), "first")
    )
    again = F.coalesce(F.col("at") > F.col("first"), F.lit(False))
    flagged = marked.join(
        repeated, _same(F.col("conv_id"), F.col("c")) & (F.col("role") == F.col("r")) & (F.col("digest") == F.col("d")), "left"
    ).select("conv_id", "turn", "role", "text", again.alias("again"))
    dealt = flagged.repartitionByRange("conv_id", F.col("turn").asc_nulls_first(), "role", F.left("text", F.lit(32)))
    cut = partial(_cut, long_rows=long_rows, long_bytes=long_bytes)
    pieces = written(_mapped(_in_order(dealt), cut, _PIECES), "conversation-pieces")
    plans = pieces.drop("turns").repartition("conv_id").sortWithinPartitions("conv_id", "part", "place")
    chosen = written(_mapped(plans, _choose, _CHOICES), "conversation-edits")
    both = pieces.select("part", "place", "turns").join(chosen, ["part", "place"])
    applied = _mapped(both.select("conv_id", "begin", "piece", *COUNTS, "audit", "turns"), _apply, _REPAIRED)
    return applied.withColumn("in_pieces", F.lit(True))


def _whole(rows: DataFrame) -> DataFrame:
    repaired = _mapped(_in_order(rows.repartition("conv_id")), _repair_whole, _REPAIRED)
    return repaired.withColumn("in_pieces", F.lit(False))


def repair(conversations: DataFrame, long_rows: int = LONG_ROWS, long_bytes: int = LONG_BYTES) -> DataFrame:
    """The repaired conversations: per piece of one its counts of faults, the
    edits made (``audit``) with their cost, and the repaired ``turns`` in order.

    Nearly all conversations are one piece.  Those with ``in_pieces`` are cut, and
    ``piece`` numbers their pieces from 0; a piece has at most ``long_rows`` rows and about
    ``long_bytes`` of text, or a single row.  ``gaps`` are turn numbers missing between the first and
    the last, ``illegal`` neighbours whose roles may not follow one another.
    """
    rows = conversations.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    size = F.sum(F.octet_length("text").cast("long"))
    sizes = rows.groupBy("conv_id").agg(F.count("*").alias("n"), size.alias("size"))
    long = sizes.where((F.col("n") > long_rows) | (F.col("size") > long_bytes)).select(F.col("conv_id").alias("c"))
    long = written(long, "long-conversations")
    if long.isEmpty():
        return _whole(rows)
    side = F.broadcast(long) if is_small(long) else long
    is_long = _same(F.col("conv_id"), F.col("c"))
    short = rows.join(side, is_long, "left_anti")
    return _whole(short).union(_repair_long(rows.join(side, is_long, "left_semi"), long_rows, long_bytes))


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """One row for each turn of ``repair``'s result: conv_id, piece, its position
    in the piece, role and text."""
    return repaired.select("conv_id", "piece", F.posexplode("turns").alias("position", "turn")).select(
        "conv_id", "piece", "position", "turn.role", "turn.text"
    )


def _digest_pieces(rows: Iterator[tuple]) -> Iterator[dict]:
    for conv_id, pieces in groupby(rows, itemgetter(0)):
        total, audit, counts = hashlib.sha256(), [], [0] * len(COUNTS)
        empty = True
        for _, _, *values, edits, written_out in pieces:
            audit.append(edits)
            counts = [a + b for a, b in zip(counts, values)]
            if written_out is not None:
                total.update(b"" if empty else b"\n")
                total.update(written_out.encode("utf-8"))
                empty = False
        yield {"conv_id": conv_id, **dict(zip(COUNTS, counts)), "audit": "".join(audit), "repaired_sha256": total.hexdigest()}


def repair_report(repaired: DataFrame) -> DataFrame:
    """Per conversation: the counts, edits and cost of ``repair``'s result, and a
    digest of its repaired ``role:text`` turns, joined by line breaks.

    The digest of a conversation in pieces is taken from one after another.
    """
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    text = F.array_join(lines, "\n")
    columns = ["conv_id", *COUNTS, "audit"]
    whole = repaired.where("not in_pieces").select(*columns, F.sha2(text, 256).alias("repaired_sha256"))
    shown = F.when(F.size("turns") > 0, text)
    rest = repaired.where("in_pieces").select("conv_id", "piece", *COUNTS, "audit", shown.alias("shown"))
    ordered = rest.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    kinds = ", ".join(f"{c} bigint" for c in COUNTS) + ", audit string, repaired_sha256 string"
    return whole.union(_mapped(ordered, _digest_pieces, kinds))
