"""Repair of conversations: the cheapest edits after which roles alternate as they should.

A sound conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn.  Roles count by their initial.  A turn can be kept (cost 0),
given the role user or assistant (2) or deleted (3); an empty user or assistant turn
can be inserted anywhere (2).  Blank turns and repeats of an earlier turn have to go,
and a turn that stops without a full stop, exclamation or question mark costs 1 more
unless it is deleted.

The cheapest edits come from weighted interval parsing.  The symbol [p, q] derives the
spans of turns that lead from role p to role q once repaired, and the grammar is in
Chomsky normal form: [p, q] is either one edited turn, closed under insertions on both
sides, or [p, r] [r, q].  Every cell keeps its least (cost, audit), the audit being the
initials of the edits.  A derivation passes some role r at every place, so each way to
split a span gives the same cell, and spans are built bottom-up by doubling lengths.
That also cuts a long conversation into spans parsed by different tasks.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkhouse.llm.words import small_batches
from rinkhouse.session import materialize

INSERT, RENAME, DELETE, TRUNCATED = 2, 2, 3, 1
#: Roles that a span starts or ends with: none yet, system, user, assistant.
ROLES = 4
_MOVES = {"s": ((0, 1),), "u": ((0, 2), (1, 2), (3, 2)), "a": ((2, 3),)}
_SOUND_END = (0, 3)
#: The initial of a turn's role (x for any other), one alphabet for each fault.
_SOUND, _CUT, _GONE = "suax", "SUAX", "1234"

Cell = tuple[int, str] | None
Span = tuple[Cell, ...]


def _span(*cells: tuple[int, int, int, str]) -> Span:
    """A span with the least (cost, audit) given for each (p, q)."""
    out: list[Cell] = [None] * ROLES**2
    for p, q, cost, audit in cells:
        if out[ROLES * p + q] is None or (cost, audit) < out[ROLES * p + q]:
            out[ROLES * p + q] = (cost, audit)
    return tuple(out)


def _joined(left: Span, right: Span) -> Span:
    """The cells of a span from those of its two parts.

    Among edits of the same turns at the same cost no audit is the start of another,
    so the least audits of the parts make up the least audit of the whole.
    """
    out: list[Cell] = [None] * ROLES**2
    for i, x in enumerate(left):
        if x is None:
            continue
        p, r = divmod(i, ROLES)
        for q in range(ROLES):
            y, best = right[ROLES * r + q], out[ROLES * p + q]
            if y is not None and (best is None or x[0] + y[0] <= best[0]):
                whole = (x[0] + y[0], x[1] + y[1])
                if best is None or whole < best:
                    out[ROLES * p + q] = whole
    return tuple(out)


@functools.cache
def _insertions() -> Span:
    """Any number of inserted turns, none included."""
    stay = [(p, p, 0, "") for p in range(ROLES)]
    once = _span(*stay, *((p, q, INSERT, "I") for role in "ua" for p, q in _MOVES[role]))
    closed = _joined(once, once)
    while closed != once:
        once, closed = closed, _joined(closed, closed)
    return closed


@functools.cache
def _turn(symbol: str) -> Span:
    """One turn under each of its edits, with insertions around it."""
    edits = [(p, p, DELETE, "D") for p in range(ROLES)]
    if symbol not in _GONE:
        more = TRUNCATED * (symbol in _CUT)
        edits += [(p, q, more, "K") for p, q in _MOVES.get(symbol.lower(), ())]
        edits += [(p, q, RENAME + more, "R") for role in "ua" for p, q in _MOVES[role]]
    return _joined(_joined(_insertions(), _span(*edits)), _insertions())


def _combined(spans: Sequence[Span]) -> Span:
    """Neighbouring spans joined, level by level."""
    while len(spans) > 1:
        pairs = [_joined(a, b) for a, b in zip(spans[::2], spans[1::2], strict=False)]
        spans = pairs + list(spans[len(pairs) * 2 :])
    return spans[0]


@functools.lru_cache(100_000)
def _short(symbols: str) -> Span:
    return _combined([_turn(s) for s in symbols])


def _parsed(symbols: str) -> Span:
    return _combined([_short(symbols[i : i + 8]) for i in range(0, len(symbols), 8)])


def _illegal(symbols: str) -> int:
    """Neighbouring turns whose roles don't follow each other."""
    roles = symbols.translate(str.maketrans(_CUT + _GONE, _SOUND * 2))
    return len(roles) - 1 - sum(roles[i : i + 2] in ("su", "ua", "au") for i in range(len(roles) - 1))


_ORDER = "turn long, role string, content string"
_SPAN = f"{_ORDER}, first string, last string, illegal long, costs array<long>, audits array<string>"


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation's turns in a batch, which holds them in order."""
    for batch in batches:
        ids, symbols, order = batch["conv_id"].to_pylist(), batch["symbols"].to_pylist(), batch.select(["turn", "role", "content"])
        starts = [i for i in range(len(ids)) if i == 0 or ids[i] != ids[i - 1]]
        rows = []
        for a, b in zip(starts, [*starts[1:], len(ids)], strict=True):
            text = "".join(symbols[a:b])
            cells = _parsed(text)
            rows.append((ids[a], text[0], text[-1], _illegal(text), [-1 if c is None else c[0] for c in cells], [c and c[1] for c in cells]))
        kept = order.take(pa.array(starts, pa.int64()))
        names = ["conv_id", "first", "last", "illegal", "costs", "audits"]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string())]
        columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
        yield pa.RecordBatch.from_arrays([columns[0], *kept.columns, *columns[1:]], ["conv_id", "turn", "role", "content", *names[1:]])


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and audit of every conversation from its spans in order."""
    for batch in batches:
        rows = []
        for spans in batch["spans"].to_pylist():
            cells = [tuple(None if c < 0 else (c, a) for c, a in zip(s["costs"], s["audits"], strict=True)) for s in spans]
            borders = sum(_illegal(a["last"] + b["first"]) for a, b in zip(spans, spans[1:], strict=False))
            whole = _combined(cells)
            rows.append((*min(whole[q] for q in _SOUND_END if whole[q] is not None), borders + sum(s["illegal"] for s in spans)))
        cost, audit, illegal = ([r[i] for r in rows] for i in range(3))
        arrays = [batch["conv_id"], pa.array(cost, pa.int64()), pa.array(audit, pa.string()), pa.array(illegal, pa.int64())]
        yield pa.RecordBatch.from_arrays(arrays, ["conv_id", "cost", "audit", "illegal"])


def _applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns, from rows that hold a conversation's audit and then its turns in order."""
    audit, at, turns, last, place = "", 0, 0, "", 0
    for batch in batches:
        out = []
        columns = (batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text"))
        for conv_id, edits, role, text in zip(*columns, strict=True):
            if edits is not None:
                audit, at, last, place = edits, 0, "", 0
                turns = len(edits) - edits.count("I")
                continue
            turns -= 1
            stop = at
            while audit[stop] == "I":
                stop += 1
            stop = stop + 1 if turns else len(audit)  # insertions at the end come with the last turn
            for edit in audit[at:stop]:
                if edit == "D":
                    continue
                given = role if edit == "K" else "assistant" if last == "u" else "user"
                place, last = place + 1, given[0]
                out.append((conv_id, place, edit, given, "" if edit == "I" else text))
            at = stop
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
        names = ["conv_id", "position", "edit", "role", "text"]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(types)], names)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's ``role:text`` lines, which come in order."""
    current, state = None, hashlib.sha256()

    def ended(rows: list[tuple[int, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "digest"])

    for batch in batches:
        rows = []
        for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text")), strict=True):
            if conv_id == current:
                state.update(b"\n")
            else:
                if current is not None:
                    rows.append((current, state.hexdigest()))
                current, state = conv_id, hashlib.sha256()
            state.update(f"{role}:{text}".encode())
        yield ended(rows)
    if current is not None:
        yield ended([(current, state.hexdigest())])


class ConversationRepair:
    """Faults, cheapest edits and repaired turns of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns follow their number, nulls first; those with the same number go by role, then
    by a hash of the text, and equal rows repeat each other.  A null role or text counts
    as one space.  Rows without a ``conv_id`` are left out, and so are other columns.
    A role that starts with none of s, u and a can't be kept.
    """

    def __init__(self, turns: DataFrame):
        small_batches(turns.sparkSession)
        blank = F.lit(" ")
        self.turns = turns.filter(F.col("conv_id").isNotNull()).select(
            F.col("conv_id").cast("long").alias("conv_id"),
            F.col("turn").cast("long").alias("turn"),
            F.coalesce(F.col("role").cast("string"), blank).alias("role"),
            F.coalesce(F.col("text").cast("string"), blank).alias("text"),
        )
        self.faults = materialize(self._faults())
        self.edits = materialize(self._parse())

    def _faults(self) -> DataFrame:
        """Different turns with their fault, and how often each occurs; equal rows are counted before they move."""
        end = F.right(F.rtrim(F.col("text"), F.lit(" \t\n\v\f\r")), F.lit(1))
        counted = self.turns.select("conv_id", "turn", "role", F.md5("text").alias("content"), (end == "").alias("blank"), end.rlike("[^.!?]").alias("cut"))
        counted = counted.groupBy(*counted.columns).agg(F.count("*").alias("n"))
        place = F.struct(F.col("turn").isNotNull(), "turn")
        first = counted.groupBy("conv_id", "role", "content").agg(F.min(place).alias("first"), F.count("*").alias("places"))
        seen = counted.join(first.filter("places > 1"), ["conv_id", "role", "content"], "left")
        return seen.withColumn("again", F.coalesce(F.col("first") != place, F.lit(False)) & ~F.col("blank")).drop("first", "places")

    def _parse(self) -> DataFrame:
        initial = F.substring("role", 1, 1)
        role = F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(4)
        gone = F.col("blank") | F.col("again")
        alphabet = F.when(gone, F.lit(_GONE)).when(F.col("cut"), F.lit(_CUT)).otherwise(F.lit(_SOUND))
        repeats = F.repeat(F.substring(F.lit(_GONE), role, F.lit(1)), (F.col("n") - 1).cast("int"))
        order = ["conv_id", "turn", "role", "content"]
        symbols = self.faults.select(*order, F.concat(F.substring(alphabet, role, F.lit(1)), repeats).alias("symbols"))
        spans = symbols.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_spans, f"conv_id long, {_SPAN}")
        span = F.struct(F.col("turn").isNotNull().alias("numbered"), *[c for c in spans.columns if c != "conv_id"])
        return spans.groupBy("conv_id").agg(F.sort_array(F.collect_list(span)).alias("spans")).mapInArrow(
            _edits, "conv_id long, cost long, audit string, illegal long"
        )

    def repaired(self) -> DataFrame:
        """The turns after the edits: conv_id, position (from 1), edit (K, R or I), role, text; in order within each task."""
        nothing = F.lit(None).cast("string")
        audits = self.edits.select("conv_id", "audit", F.lit(None).cast("long").alias("turn"), nothing.alias("role"), nothing.alias("text"), nothing.alias("content"))
        turns = self.turns.select("conv_id", nothing.alias("audit"), "turn", "role", "text", F.md5("text").alias("content"))
        rows = audits.union(turns).repartition("conv_id")
        ordered = rows.sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "content")
        return ordered.mapInArrow(_applied, "conv_id long, position long, edit string, role string, text string")

    def report(self) -> DataFrame:
        """One row for each conversation: gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256.

        ``gaps`` counts the numbers missing between the first and last turn, the next three
        the turns by their first fault, and ``illegal`` the neighbours whose roles don't
        follow each other.  The hash is of the repaired ``role:text`` lines.
        """
        more = F.col("n") - 1
        faults = self.faults.groupBy("conv_id").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
            F.sum(F.when(F.col("blank"), F.col("n")).otherwise(0)).alias("blank"),
            F.sum(F.when(F.col("blank"), 0).when(F.col("again"), F.col("n")).otherwise(more)).alias("duplicate"),
            F.count_if(~F.col("blank") & ~F.col("again") & F.col("cut")).alias("truncated"),
        )
        digests = self.repaired().mapInArrow(_digests, "conv_id long, digest string")
        found = faults.join(self.edits, "conv_id").join(digests, "conv_id", "left")
        digest = F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
        return found.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", digest)
