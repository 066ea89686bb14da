"""Repair of chat transcripts: blank, repeated and cut-off turns, and roles out of order.

A repaired conversation reads system (optional), then user and assistant in turn. Each turn is kept,
given another role or deleted, and missing turns are inserted empty, at the least total cost.

The best edits of a turn depend only on what follows it, so conversations that end alike share their
plans. Every conversation is written as a signature, one letter a turn for its role and fault.
Signatures are read from the end: a node of the automaton stands for one ending, whichever
conversations have it, and holds the cost still to pay and the best next edit for each state of the
role grammar. Conversations are spread over tasks by their reversed signatures, so endings meet in
one task, also where one signature belongs to a large share of all conversations.

Turns of a conversation stream through one task in order: memory holds a letter a turn, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.llm.storage import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

# Grammar states: nothing written yet, after system, after user, after assistant. A conversation may
# end in the first and the last.
START, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
WANTED = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
ENDING = ((0, 2 * INSERT_COST, INSERT_COST, 0), ("", INSERT, INSERT, ""))

# Signature letters: initial of the role (o: any other), upper case if the text is cut off; x: blank or repeated.
FAULTY = "x"

SOLID = r"[^\x20\x09-\x0D]"
STREAM_ROWS = 4096


def _faults(turns: DataFrame) -> DataFrame:
    """Turns with NULL roles and texts as one space, a digest, and the first fault of each."""
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    return rows.withColumn("digest", F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256)).withColumn(
        "fault", F.when(~F.col("text").rlike(SOLID), "blank").when(
            ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))


def _order() -> list:
    """Turns by number, those without one first; equal numbers by role and digest."""
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[pa.RecordBatch]]]:
    """Group sorted batches by their first column; each group is an iterator of slices."""
    def slices():
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for begin, end in zip(cuts, cuts[1:]):
                if end > begin:
                    yield keys[begin], batch.slice(begin, end - begin)
    for key, group in groupby(slices(), key=lambda part: part[0]):
        yield key, (part for _, part in group)


def _rows(names: list[str], types: list[pa.DataType], rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    """Pack rows into batches of bounded length."""
    schema = pa.schema(list(zip(names, types)))
    held = []
    for row in rows:
        held.append(row)
        if len(held) == STREAM_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], schema=schema)


LEGAL_PAIRS = {ord(first) * 256 + ord(second) for first, second in ("su", "ua", "au")}


def _describe(parts: Iterable[pa.RecordBatch]) -> tuple:
    """Signature, gaps in the turn numbers and number of illegal role pairs of one conversation."""
    letters, gaps, illegal = [], 0, 0
    last_turn = last_role = None
    for part in parts:
        letters.append("".join(part.column("letter").to_pylist()))
        turns = part.column("turn").drop_null().to_numpy()
        if last_turn is not None:
            turns = np.concatenate([[last_turn], turns])
        if len(turns):
            gaps += int(np.maximum(np.diff(turns) - 1, 0).sum())
            last_turn = turns[-1]
        roles = np.frombuffer("".join(part.column("initial").to_pylist()).encode(), np.uint8).astype(np.int64)
        if last_role is not None:
            roles = np.concatenate([[last_role], roles])
        illegal += int((~np.isin(roles[:-1] * 256 + roles[1:], list(LEGAL_PAIRS))).sum())
        last_role = roles[-1]
    return "".join(letters), gaps, illegal


def signatures(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, signature, gaps, illegal, blank, duplicate, truncated."""
    initial = F.substring("role", 1, 1)
    # Turns of a conversation are brought together once, for the search for repeats and for the stream.
    rows = _faults(turns).select(
        "conv_id", "turn", "role", "digest", "fault",
        F.when(initial.isin(*KEPT), initial).otherwise("o").alias("initial")).repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy(F.col("turn").asc_nulls_first()))
    fault = F.when(F.col("fault") == "blank", "blank").when(seen > 1, "duplicate").otherwise(F.col("fault"))
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), FAULTY)
              .when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial")))
    ordered = (rows.withColumn("fault", fault).withColumn("letter", letter)
               .sortWithinPartitions("conv_id", *_order()))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted = ("blank", "duplicate", "truncated")

        def found():
            for conv_id, parts in _conversations(batches):
                counts = dict.fromkeys(counted, 0)

                def tallied():
                    for part in parts:
                        for pair in part.column("fault").value_counts().to_pylist():
                            if pair["values"] is not None:
                                counts[pair["values"]] += pair["counts"]
                        yield part
                yield (conv_id, *_describe(tallied()), *(counts[name] for name in counted))
        yield from _rows(["conv_id", "signature", "gaps", "illegal", *counted],
                         [pa.int64(), pa.string(), *[pa.int64()] * 5], found())

    return (ordered.select(F.col("conv_id").cast("long"), "turn", "letter", "initial", "fault")
            .mapInArrow(describe, "conv_id long, signature string, gaps long, illegal long, "
                                  "blank long, duplicate long, truncated long"))


@cache
def _node(letter: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[str, ...]]:
    """Cost to go and best next edit at a turn, by grammar state, from the costs after that turn."""
    role, extra = letter.lower(), TRUNCATED_COST if letter.isupper() else 0
    options = []
    for state in range(4):
        edits = {DELETE: DELETE_COST + after[state]}
        if letter != FAULTY:
            edits[REROLE] = REROLE_COST + extra + after[WANTED[state]]
            if state in KEPT.get(role, ()):
                edits[KEEP] = extra + after[KEPT[role][state]]
        options.append(edits)
    costs = [min(edits.values()) for edits in options]
    for _ in range(2):  # at most a user and an assistant turn are worth inserting in a row
        costs = [min(cost, INSERT_COST + costs[WANTED[state]]) for state, cost in enumerate(costs)]
    for state, edits in enumerate(options):
        edits[INSERT] = INSERT_COST + costs[WANTED[state]]
    return tuple(costs), tuple(min(e for e, cost in edits.items() if cost == costs[state])
                               for state, edits in enumerate(options))


class Endings:
    """The automaton along one reversed signature. Signatures arrive sorted from their ends, so the next one
    shares the nodes of the common ending, and nodes off its path are never needed again."""

    def __init__(self):
        self.signature = ""
        self.path = [(0, *ENDING)]
        self.plan = (0, "")

    def best(self, signature: str) -> tuple[int, str]:
        """Cost and edits of the cheapest repair; among equally cheap ones, the first in ASCII order."""
        if signature == self.signature:
            return self.plan
        shared, end = 0, min(len(signature), len(self.signature))
        while shared < end and signature[-1 - shared] == self.signature[-1 - shared]:
            shared += 1
        del self.path[shared + 1 :]
        for letter in reversed(signature[: len(signature) - shared]):
            paid, after, _ = self.path[-1]
            costs, edits = _node(letter, after)
            # Costs are held relative to the least of them, so that few different nodes are worked out.
            self.path.append((paid + min(costs), tuple(cost - min(costs) for cost in costs), edits))
        self.signature = signature
        self.plan = self.path[-1][0] + self.path[-1][1][START], self._edits()
        return self.plan

    def _edits(self) -> str:
        left, state, audit = len(self.path) - 1, START, []
        while edit := self.path[left][2][state]:
            audit.append(edit)
            if edit in (INSERT, REROLE):
                state = WANTED[state]
            elif edit == KEEP:
                state = KEPT[self.signature[len(self.signature) - left].lower()][state]
            left -= edit != INSERT
        return "".join(audit)


def cheapest_edits(signed: DataFrame) -> DataFrame:
    """Add cost and audit (the edits in order, one letter each) to rows with a signature."""

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endings = Endings()
        for batch in batches:
            plans = [endings.best(signature) for signature in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([cost for cost, _ in plans], pa.int64()), pa.array([edits for _, edits in plans], pa.string())],
                names=[*batch.schema.names, "cost", "audit"])

    rest = [name for name in signed.columns if name != "signature"]
    ending = F.reverse("signature")
    rows = (signed.select(*rest, "signature").repartitionByRange(ending, "conv_id").sortWithinPartitions(ending, "conv_id"))
    return rows.mapInArrow(plan, rows.withColumn("cost", F.lit(0).cast("long")).withColumn("audit", F.lit("")).schema)


def _applied(parts: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, str, str]]:
    """Role, text and edit of the turns that a conversation has after its edits. Its first row holds the edits."""
    state, edits, place = START, "", 0
    for part in parts:
        for audit, role, text in zip(*(part.column(name).to_pylist() for name in ("audit", "role", "text")), strict=True):
            if audit is not None:
                edits = audit
                continue
            while edits[place] == INSERT:
                state, place = WANTED[state], place + 1
                yield ROLE[state], "", INSERT
            edit, place = edits[place], place + 1
            if edit == KEEP:
                state = KEPT[role[0]][state]
                yield role, text, KEEP
            elif edit == REROLE:
                state = WANTED[state]
                yield ROLE[state], text, REROLE
    for _ in edits[place:]:
        state = WANTED[state]
        yield ROLE[state], "", INSERT


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that remain or are new after the edits in `plans` (conv_id, audit).

    Returns conv_id, place (from 0), role, text, edit (K kept, R other role, I inserted). Each conversation lies
    in one partition, in order.
    """
    rows = _faults(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "text", "digest")
    plans = plans.select("conv_id", "audit").withColumns(
        {name: F.lit(None).cast(rows.schema[name].dataType) for name in ("turn", "role", "text", "digest")})
    ordered = (rows.unionByName(plans).repartition("conv_id")
               .sortWithinPartitions("conv_id", F.col("audit").desc_nulls_last(), *_order()))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _rows(["conv_id", "place", "role", "text", "edit"],
                         [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()],
                         ((conv_id, place, *turn) for conv_id, parts in _conversations(batches)
                          for place, turn in enumerate(_applied(parts))))

    return (ordered.select(F.col("conv_id").cast("long"), "audit", "role", "text")
            .mapInArrow(repair, "conv_id long, place long, role string, text string, edit string"))


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and SHA-256 (lower-case hex) of each transcript, its `role:text` joined by line breaks.

    Takes the result of `repaired_turns` as it comes: texts pass through a running digest in order.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for conv_id, parts in _conversations(batches):
                running, between = hashlib.sha256(), ""
                for part in parts:
                    for role, text in zip(part.column("role").to_pylist(), part.column("text").to_pylist(), strict=True):
                        running.update(f"{between}{role}:{text}".encode())
                        between = "\n"
                yield conv_id, running.hexdigest()
        yield from _rows(["conv_id", "repaired_sha256"], [pa.int64(), pa.string()], found())

    return repaired.select("conv_id", "role", "text").mapInArrow(digest, "conv_id long, repaired_sha256 string")


def repair_plans(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation in `turns` (conv_id, turn, role, text; other columns are ignored).

    One row per conversation: conv_id, gaps (missing turn numbers), illegal (neighbouring roles out of order),
    blank, duplicate and truncated (turns by their first fault), cost and audit (one letter an edit).
    NULL roles and texts count as one space; turns without a number come first; turns of one number are taken
    by role and digest of their text; rows without a conversation are left out. An empty table gives no rows.
    """
    return stored(cheapest_edits(stored(signatures(turns), "signatures")), "repairs").drop("signature")
