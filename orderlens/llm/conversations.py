"""Repair of damaged conversations with as few edits as possible.

A sound conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn.  Faulty turns are found in Spark; what remains of a conversation is one
character for each turn, and a search over these characters finds the cheapest edits.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.batches import mapped
from orderlens.llm.storage import written

WHITE = " \t\n\v\f\r"
ENDS = (".", "!", "?")
KEEP, RELABEL, DELETE, INSERT = "K", "R", "D", "I"
RELABEL_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

# What the repaired conversation ends with so far, and what may be inserted next.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
INITIAL = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLE = {USER: "user", ASSISTANT: "assistant"}


def _edits(turn: str, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) of all edits that use up ``turn``, in alphabetic order.

    A turn is its role's initial, or "o" for another role; as a capital if its text is
    truncated; "x" if it must go.
    """
    edits = [(DELETE, DELETE_COST, state)]
    if turn != "x":
        extra, role = TRUNCATED_COST * turn.isupper(), INITIAL.get(turn.lower())
        if role == NEXT[state] or role == SYSTEM and state == NOTHING:
            edits.append((KEEP, extra, role))
        edits.append((RELABEL, RELABEL_COST + extra, NEXT[state]))
    return edits


def _suffix_bounds(turns: str) -> list[list[int]]:
    """By turn and state: the least that the turns from there on can still cost."""
    bounds = [[0, 2 * INSERT_COST, INSERT_COST, 0]]
    for turn in reversed(turns):
        after = bounds[-1]
        least = [min(cost + after[to] for _, cost, to in _edits(turn, state)) for state in range(4)]
        for state in (USER, ASSISTANT, USER, SYSTEM, NOTHING):
            least[state] = min(least[state], INSERT_COST + least[NEXT[state]])
        bounds.append(least)
    return bounds[::-1]


@lru_cache(maxsize=10_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """(cost, edits) that make ``turns`` a sound conversation; of equal costs, the edits that
    come first in the alphabet.

    Depth-first branch and bound.  Of the open branches at a node, the one with the least
    bound goes first, then the one whose edit comes first in the alphabet.  So of two
    prefixes with one cost the better reaches a node first, and a later one that isn't
    cheaper is dominated.  Once a solution is known, branches that can't beat it are cut.
    """
    bounds = _suffix_bounds(turns)
    best, found = None, None
    reached: dict[tuple[int, int], int] = {}
    stack = [(0, NOTHING, 0, None)]  # turns used up, state, cost, edits as a chain (earlier edits, edit)
    while stack:
        at, state, cost, edits = stack.pop()
        if best is not None and cost + bounds[at][state] >= best or cost >= reached.get((at, state), cost + 1):
            continue
        reached[at, state] = cost
        if at == len(turns) and state in (NOTHING, ASSISTANT):
            best, found = cost, edits
            continue
        branches = [(INSERT, cost + INSERT_COST, at, NEXT[state])]
        if at < len(turns):
            branches += [(edit, cost + more, at + 1, to) for edit, more, to in _edits(turns[at], state)]
        branches.sort(key=lambda b: (b[1] + bounds[b[2]][b[3]], b[0]), reverse=True)
        stack += [(to_at, to, total, (edits, edit)) for edit, total, to_at, to in branches]
    audit = []
    while found:
        found, edit = found
        audit.append(edit)
    return best, "".join(reversed(audit))


def repaired_turns(turns: str, audit: str) -> list[dict]:
    """The turns that ``audit`` leaves: the place of each in ``turns`` (null if inserted), and
    its new role (null if kept)."""
    out, place, state = [], 0, NOTHING
    for edit in audit:
        place += edit != INSERT
        if edit == DELETE:
            continue
        state = INITIAL[turns[place - 1].lower()] if edit == KEEP else NEXT[state]
        out.append({"place": None if edit == INSERT else place, "role": None if edit == KEEP else ROLE[state]})
    return out


def find_faults(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, place, fault, legal) of every turn.

    Turns are in the order of ``turn`` (nulls first), then of role and text; ``place`` counts
    them from 1.  ``fault`` is the first that holds: blank, duplicate (role and text as in an
    earlier turn), truncated (doesn't end a sentence), or null.  ``legal`` tells whether the
    role may follow the one before (null for the first turn).  A null role or text counts as empty.
    """
    order = [F.asc_nulls_first("turn"), "role", "text"]
    rows = conversations.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    rows = rows.repartition("conv_id")  # all windows below then use one exchange
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    in_order = Window.partitionBy("conv_id").orderBy(*order)
    rest = F.rtrim("text", F.lit(WHITE))
    fault = (
        F.when(rest == "", "blank").when(F.col("again"), "duplicate").when(~F.right(rest, F.lit(1)).isin(*ENDS), "truncated")
    )
    initial = F.left("role", F.lit(1))
    pair = F.concat(F.lag(initial).over(in_order), initial)
    rows = rows.withColumn("again", again).withColumn("place", F.row_number().over(in_order))
    return rows.withColumn("fault", fault).withColumn("legal", pair.isin("su", "ua", "au")).drop("again")


def _symbol() -> Column:
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin(*INITIAL), initial).otherwise("o")
    return F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(summaries, turns): faults and cheapest edits by conversation, and the repaired turns.

    ``summaries`` has conv_id, gaps (numbers missing between the least and greatest turn),
    blank, duplicate, truncated, illegal (pairs of neighbours whose roles may not follow each
    other), cost and audit (the edits: K keep, R give another role, D delete, I insert).
    ``turns`` has conv_id, step, turn, role and text; inserted turns have no text and no
    number.  Only one character a turn meets in a search; texts stay in the table.
    """
    rows = written(find_faults(conversations), "conversation-turns")
    count = lambda condition: F.count_if(condition).cast("long")
    summed = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *(count(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")),
        count(~F.col("legal")).alias("illegal"),
        F.array_sort(F.collect_list(F.struct("place", _symbol().alias("symbol")))).getField("symbol").alias("symbols"),
    ).withColumn("symbols", F.array_join("symbols", ""))

    def solved(symbols: pa.Array) -> list[pa.Array]:
        all_turns = symbols.to_pylist()
        found = [cheapest_edits(turns) for turns in all_turns]
        left = [repaired_turns(turns, audit) for turns, (_, audit) in zip(all_turns, found)]
        kind = pa.list_(pa.struct([("place", pa.int32()), ("role", pa.string())]))
        return [pa.array([c for c, _ in found], pa.int64()), pa.array([a for _, a in found], pa.string()), pa.array(left, kind)]

    columns = {"cost": "long", "audit": "string", "left": "array<struct<place:int,role:string>>"}
    done = written(mapped(summed, "symbols", solved, columns), "conversation-edits")
    steps = done.select("conv_id", F.posexplode("left").alias("step", "new")).select("conv_id", "step", "new.*")
    old = rows.select(F.col("conv_id").alias("old_id"), F.col("place").alias("old_place"), "turn", F.col("role").alias("old_role"), "text")
    same = F.col("conv_id").eqNullSafe(F.col("old_id")) & (F.col("place") == F.col("old_place"))
    turns = steps.join(old, same, "left").select(
        "conv_id", "step", "turn", F.coalesce("role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return done.drop("left"), turns


def repair_report(conversations: DataFrame) -> DataFrame:
    """The summaries of repair() and, for each conversation, a digest of its repaired turns
    (``role:text``, one after another on lines of their own)."""
    summaries, turns = repair(conversations)
    line = F.concat_ws(":", "role", "text")
    lines = F.array_sort(F.collect_list(F.struct("step", line.alias("line")))).getField("line")
    digests = turns.groupBy(F.col("conv_id").alias("id")).agg(F.sha2(F.array_join(lines, "\n"), 256).alias("sha256"))
    digest = F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    return summaries.join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left").select(*summaries.columns, digest)
