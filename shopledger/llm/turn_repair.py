"""Repair conversations whose turns are missing, damaged or in the wrong role.

A sound conversation alternates between user and assistant, starts with the
user, ends with the assistant, and may have a system turn before that.  Edits lead
there at the least cost: keep a turn (K), give it the role due (R), delete it
(D), insert an empty turn (I).

What a conversation costs depends only on its signature: one symbol a turn, for
its role and fault.  Conversations that end alike share the automaton nodes of that end.
So signatures are sorted from their last symbol backwards, spread over tasks by
ranges, and each node's cost-to-go and best next edit, in each state of the
grammar, are found once for all conversations of the range that pass through it.
A task holds one path of nodes at a time.  Among edits of equal cost, the audit
least in ASCII order wins.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.llm.common import stored, tidy

BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
#: Symbol of a turn that has to go.  Others are the role's initial, a capital if truncated.
MUST_GO = "-"
LEGAL_PAIRS = {"su", "ua", "au"}

#: States of the grammar: start, after the system turn, after a user turn, after
#: an assistant turn; with the role due in each and the state that it leads to.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
DUE = ("user", "user", "assistant", "user")
NEXT = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
REROLE = INSERT = UNREPAIRED = 3
DELETE = 4
#: After the last turn: what is still to insert in each state.
END_COSTS, END_EDITS = (0, 6, 3, 0), b" II "


def node(symbol: str, after: Iterable[int]) -> tuple[list[int], bytes]:
    """Cost-to-go and first edit, by grammar state, of the node that reads
    ``symbol`` and then costs ``after``."""
    after, role, extra = list(after), symbol.lower(), UNREPAIRED * symbol.isupper()
    found = []
    for state in range(4):
        options = [(DELETE + after[state], "D")]
        if symbol != MUST_GO:
            options.append((REROLE + extra + after[NEXT[state]], "R"))
            if role == DUE[state][0]:
                options.append((extra + after[NEXT[state]], "K"))
            elif role == "s" and state == START:
                options.append((extra + after[AFTER_SYSTEM], "K"))
        found.append(min(options))
    # Two insertions in a row lead back to the same state, except from the first two.
    for state in (AFTER_USER, AFTER_ASSISTANT), (START, AFTER_SYSTEM):
        inserted = [min(found[s], (INSERT + found[NEXT[s]][0], "I")) for s in state]
        for s, best in zip(state, inserted):
            found[s] = best
    return [cost for cost, _ in found], "".join(edit for _, edit in found).encode()


def step(state: int, edit: str, role: str) -> int:
    """The grammar state after an edit of a turn with this role."""
    if edit == "D":
        return state
    return AFTER_SYSTEM if edit == "K" and state == START and role[:1].lower() == "s" else NEXT[state]


class Automaton:
    """The nodes on the path of the signature read last, from its end."""

    def __init__(self) -> None:
        self.path, self.costs, self.edits = "", array("q", END_COSTS), bytearray(END_EDITS)

    def repair(self, backwards: str) -> tuple[int, str]:
        """Least cost and audit of a signature given from its end."""
        shared = len(commonprefix([self.path, backwards]))
        del self.costs[4 * shared + 4 :], self.edits[4 * shared + 4 :]
        for symbol in backwards[shared:]:
            costs, edits = node(symbol, self.costs[-4:])
            self.costs.extend(costs)
            self.edits.extend(edits)
        self.path = backwards
        at, state, audit = len(backwards), START, []
        while (edit := chr(self.edits[4 * at + state])) != " ":
            audit.append(edit)
            state = step(state, edit, backwards[at - 1] if at else "")
            at -= edit != "I"
        return self.costs[4 * len(backwards)], "".join(audit)


def by_conversation(work: Callable[[Iterator[tuple]], Iterator[tuple]], columns: list[tuple[str, pa.DataType]], size: int = 1000):
    """A function for ``mapInArrow`` that calls ``work`` with the rows of one
    conversation after the other, whose id is the first column, and returns the rows that it
    yields with the id before them.  Conversations may span batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([first.schema.field(0), *columns])
        rows = (row for batch in chain([first], batches) for row in zip(*(c.to_pylist() for c in batch.columns)))
        found = ((conv, *row) for conv, turns in groupby(rows, itemgetter(0)) for row in work(turns))
        while some := list(islice(found, size)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)

    return tidy(run)


def describe(turns: Iterator[tuple]) -> Iterator[tuple]:
    """Signature from the end, and counts, of the turns (id, turn, initial, fault)
    of one conversation in order.  A row without an initial is no turn."""
    signature, faults = [], [0] * 4
    illegal = distinct = 0
    before = first = last = None
    for _, turn, initial, fault in turns:
        if initial is None:
            continue
        faults[fault] += 1
        illegal += before is not None and before + initial not in LEGAL_PAIRS
        if turn is not None and turn != last:
            first = turn if first is None else first
            distinct, last = distinct + 1, turn
        signature.append(MUST_GO if fault in (BLANK, DUPLICATE) else initial.upper() if fault == TRUNCATED else initial)
        before = initial
    gaps = 0 if last is None else last - first + 1 - distinct
    yield "".join(reversed(signature)), gaps, *faults[1:], illegal


def find_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds cost and audit to conversations sorted by signature from the end."""
    automaton, known, found = Automaton(), None, None
    for batch in batches:
        edits = []
        for backwards in batch.column("backwards").to_pylist():
            if backwards != known:
                known, found = backwards, automaton.repair(backwards)
            edits.append(found)
        costs, audits = zip(*edits) if edits else ((), ())
        yield batch.append_column("cost", pa.array(costs, pa.int64())).append_column("audit", pa.array(audits, pa.string()))


def edited(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The (role, text) of a conversation's turns after the edits of its audit."""
    state = START
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit != "D":
            yield role if edit == "K" else DUE[state], text
        state = step(state, edit, role)


def repair_one(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Repaired turns from the rows (id, role, text, audit, ...) of a conversation, the audit's first."""
    audit = next(rows)[3]
    yield from ((i, *turn) for i, turn in enumerate(edited(audit, (row[1:3] for row in rows))))


def digest_one(rows: Iterator[tuple]) -> Iterator[tuple]:
    """What is known of a conversation, and the SHA-256 of its repaired ``role:text`` lines."""
    _, _, _, audit, *known = next(rows)
    digest, between = hashlib.sha256(), ""
    for role, text in edited(audit, (row[1:3] for row in rows)):
        digest.update(f"{between}{role}:{text}".encode())
        between = "\n"
    yield audit, *known, digest.hexdigest()


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")


def _turns(turns: DataFrame) -> DataFrame:
    """The turns' own columns without NULLs in role and text, and a digest of both."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat_ws("\0", role, text)))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), digest.alias("digest"))


def _id_type(turns: DataFrame) -> str:
    return f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"


def audit_conversations(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation of ``turns`` (conv_id, turn, role,
    text), and its cheapest repair.

    Gives the missing numbers between the first and last turn (gaps); blank,
    duplicate (role and text seen before) and truncated turns (no final . ! or ?), each
    turn by the first of these that it has; neighbours whose roles don't follow
    each other (illegal); the cost, and the audit: the initials of the edits in order.

    Turns come in the order of their numbers, NULL first; turns with
    the same number in an order that depends on role and text alone.  A NULL text is
    blank, a NULL role no valid one; turns with a NULL conv_id form one
    conversation.  Conversations in ``ids`` without turns get zeros and an empty
    audit.  A conversation is read in order by one task, which keeps a byte a turn.
    """
    initial = F.substring("role", 1, 1)
    rows = _turns(turns).select(
        "conv_id",
        "turn",
        "digest",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z").alias("ended"),
    )
    if ids is not None:
        rows = rows.unionByName(ids.select("conv_id").distinct(), allowMissingColumns=True)
    copies = Window.partitionBy("conv_id", "digest").orderBy(F.asc_nulls_first("turn"))
    fault = F.when(F.col("blank"), BLANK).when(F.col("copy") > 1, DUPLICATE).when(~F.col("ended"), TRUNCATED).otherwise(0)
    counts = ", ".join(f"{c} long" for c in COUNTS)
    described = (
        rows.repartition("conv_id")
        .withColumn("copy", F.row_number().over(copies))
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "digest")
        .select("conv_id", "turn", "initial", fault.alias("fault"))
        .mapInArrow(
            by_conversation(describe, [("backwards", pa.string()), *((c, pa.int64()) for c in COUNTS)]),
            f"{_id_type(turns)}, backwards string, {counts}",
        )
    )
    return (
        stored(described, "signatures")
        .repartitionByRange(F.left("backwards", F.lit(32)), "conv_id")
        .sortWithinPartitions("backwards")
        .mapInArrow(tidy(find_edits), f"{_id_type(turns)}, backwards string, {counts}, cost long, audit string")
        .drop("backwards")
    )


def _with_audits(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Each conversation's row of ``audits``, then its turns in order."""
    rows = _turns(turns).unionByName(audits, allowMissingColumns=True)
    order = ["conv_id", F.col("audit").isNull(), F.asc_nulls_first("turn"), "digest"]
    return rows.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "role", "text", "audit", "cost", *COUNTS)


def repair_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns (conv_id, position, role, text) by the result of
    :func:`audit_conversations` for the same turns.  Positions count from 0; inserted
    turns have an empty text."""
    columns = [("position", pa.int64()), ("role", pa.string()), ("text", pa.string())]
    return _with_audits(turns, audits).mapInArrow(
        by_conversation(repair_one, columns), f"{_id_type(turns)}, position long, role string, text string"
    )


def conversation_repairs(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """:func:`audit_conversations` with the SHA-256 of each repaired conversation,
    written as ``role:text`` lines (repaired_sha256)."""
    numbers = ("cost", *COUNTS)
    columns = [("audit", pa.string()), *((c, pa.int64()) for c in numbers), ("repaired_sha256", pa.string())]
    return _with_audits(turns, audit_conversations(turns, ids)).mapInArrow(
        by_conversation(digest_one, columns),
        f"{_id_type(turns)}, audit string, {', '.join(f'{c} long' for c in numbers)}, repaired_sha256 string",
    )
