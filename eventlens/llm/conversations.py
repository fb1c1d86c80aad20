"""Repair of conversations whose turns are missing, repeated, cut off or mislabelled.

A sound conversation has at most one system turn, then user and assistant in
turn, ending with the assistant.  Of all edits that lead there the cheapest
are chosen: a turn is kept (K), given another role (R, costs 2) or deleted
(D, 3), and a turn with an empty text is inserted (I, 2).  Blank and repeated
turns must go; a cut-off turn that stays costs 1.

A conversation's signature has one letter for each turn: its role, its faults.
Signatures are merged from the end: every distinct ending is one node of an
automaton.  For a node and a state of the grammar, the least cost and the best
edits of the rest are found once, for all conversations that end alike.
Signatures are sorted from the end and dealt out in ranges, so that endings
meet in one task and only the nodes of the last signature are held.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import stored

BLANKS = "\t\n\x0b\x0c\r "
MUST_GO = "X"

# States of the grammar: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
# The state that the turn wanted next leads to.
NEXT = (USER, USER, ASSISTANT, USER)
LETTER = {USER: "u", ASSISTANT: "a"}
ROLE = {USER: "user", ASSISTANT: "assistant"}
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1
NEVER = float("inf")


class Node(NamedTuple):
    """For each state the least cost of the rest, and its edits.

    Edits are linked: (letter, state they lead to, further edits) or None.
    """

    costs: tuple
    edits: tuple


def _node(options: list[dict]) -> Node:
    """The node whose states have ``options``: letter to (cost, state, further edits)."""
    costs = [min((o[0] for o in options[q].values()), default=NEVER) for q in range(4)]
    for _ in range(3):  # insertions lead from state to state, twice at most
        costs = [min(costs[q], INSERT + costs[NEXT[q]]) for q in range(4)]
    edits: list = [None] * 4
    for q in sorted(range(4), key=costs.__getitem__):  # an insertion leads to a cheaper state
        found = {letter: o for letter, o in options[q].items() if o[0] == costs[q]}
        if INSERT + costs[NEXT[q]] == costs[q]:
            found["I"] = (costs[q], NEXT[q], edits[NEXT[q]])
        letter = min(found)
        if letter:
            edits[q] = (letter, *found[letter][1:])
    return Node(tuple(costs), tuple(edits))


# Behind the last turn a conversation may end at the start or after the assistant.
END = _node([{"": (0, START, None)}, {}, {}, {"": (0, ASSISTANT, None)}])


def _before(turn: str, rest: Node) -> Node:
    """The node for a turn that is followed by ``rest``."""
    options = []
    for q in range(4):
        found = {"D": (DELETE + rest.costs[q], q, rest.edits[q])}
        if turn != MUST_GO:
            extra = CUT_OFF if turn.isupper() else 0
            wanted = NEXT[q]
            kept = SYSTEM if q == START and turn.lower() == "s" else wanted if turn.lower() == LETTER[wanted] else None
            if kept is not None:
                found["K"] = (extra + rest.costs[kept], kept, rest.edits[kept])
            found["R"] = (REROLE + extra + rest.costs[wanted], wanted, rest.edits[wanted])
        options.append(found)
    return _node(options)


def _written_out(edits: tuple | None) -> tuple[str, list[tuple[int, str | None]]]:
    """The edits' letters, and the turns that they leave: number (-1: new) and role, if not their own."""
    letters, turns, at = [], [], 0
    while edits is not None:
        letter, state, edits = edits
        letters.append(letter)
        if letter != "D":
            turns.append((-1 if letter == "I" else at, None if letter == "K" else ROLE[state]))
        at += letter != "I"
    return "".join(letters), turns


PLANS = pa.schema([("signature", pa.string()), ("cost", pa.int64()), ("audit", pa.string()),
                   ("turns", pa.list_(pa.struct([("at", pa.int32()), ("role", pa.string())])))])


def plan_repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cheapest edits for signatures written from the end and sorted."""
    nodes, last = [END], ""
    for batch in batches:
        rows = []
        for backwards in batch.column(0).to_pylist():
            shared = len(commonprefix([last, backwards]))
            del nodes[shared + 1:]
            for turn in backwards[shared:]:
                nodes.append(_before(turn, nodes[-1]))
            last = backwards
            rows.append((backwards[::-1], nodes[-1].costs[START], *_written_out(nodes[-1].edits[START])))
        yield pa.record_batch([pa.array(column, field.type) for column, field in
                               zip(zip(*rows) if rows else [[]] * 4, PLANS)], schema=PLANS)


def _turn(role: Column, text: Column) -> list[Column]:
    """The columns by which turns of one number are ordered, nulls read as a blank."""
    role = F.coalesce(role, F.lit(" "))
    return ["turn", role.alias("role"), F.md5(F.coalesce(text, F.lit(" "))).alias("digest")]


def checked(turns: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, signature) of every conversation.

    Counted are missing turn numbers, turns by their first fault, and
    neighbours whose roles must not follow each other.
    """
    text = F.rtrim(F.coalesce("text", F.lit(" ")), F.lit(BLANKS))
    rows = turns.select("conv_id", *_turn(F.col("role"), F.col("text")), (text == "").alias("empty"),
                        F.substring(text, -1, 1).isin(".", "!", "?").alias("ended")).repartition("conv_id")
    order = [F.col("turn").asc_nulls_first(), "role", "digest"]
    talk = Window.partitionBy("conv_id").orderBy(*order)
    said = Window.partitionBy("conv_id", "role", "digest").orderBy(*order)
    initial = F.substring("role", 1, 1)
    seen = rows.select(
        "*", (F.row_number().over(said) > 1).alias("again"), F.row_number().over(talk).alias("at"),
        F.concat(F.lag(initial).over(talk), initial).alias("pair"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(talk))).alias("new"))
    fault = (F.when(F.col("empty"), "blank").when(F.col("again"), "duplicate")
             .when(~F.col("ended"), "truncated").otherwise(""))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
              .when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter))
    count = lambda c: F.count_if(c).cast("bigint")
    return (seen.withColumn("fault", fault).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - count(F.col("new")), F.lit(0)).alias("gaps"),
        *[count(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")],
        count(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        F.array_join(F.sort_array(F.collect_list(F.struct("at", letter.alias("letter"))))["letter"], "")
        .alias("signature")))


def repaired(turns: DataFrame) -> DataFrame:
    """What ``checked`` finds, with cost, audit and the repaired turns, of every conversation.

    ``turns`` has the columns conv_id, turn, role and text.  Turns are ordered
    by number, nulls first; those of one number by role and text digest.  Null
    roles and texts read as one blank, a null conv_id is a conversation of its
    own, and other columns are ignored.  ``audit`` has the letters of the
    cheapest edits in order, the first in ASCII order if several cost the same.
    ``repaired`` lists (role, text).  One task holds all turns of one conversation.
    """
    found = stored(checked(turns), "conversations")
    backwards = found.select(F.reverse("signature").alias("backwards")).distinct()
    plans = stored(backwards.repartitionByRange("backwards").sortWithinPartitions("backwards").mapInArrow(
        plan_repairs, "signature string, cost bigint, audit string, turns array<struct<at int, role string>>"),
        "repairs")
    texts = turns.select("conv_id", *_turn(F.col("role"), F.col("text")), "text").groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "digest", "text"))).alias("old"))
    planned = found.join(plans, "signature").withColumnRenamed("conv_id", "of")
    old = lambda new: F.get("old", new["at"])
    turn = lambda new: F.struct(F.coalesce(new["role"], old(new)["role"]).alias("role"),
                                F.coalesce(old(new)["text"], F.lit("")).alias("text"))
    return texts.join(planned, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.transform("turns", turn).alias("repaired"))
