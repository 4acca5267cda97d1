"""Repair of damaged conversations by the cheapest edits.

A sound conversation is empty, or has an optional system turn and then pairs of a user and an
assistant turn.  Turns can be kept, given another role, deleted, or inserted without text; each
edit has a cost, and turns that are blank or repeated must go.  Of the cheapest series of edits,
the first in ASCII order of its initials (Delete, Insert, Keep, Rerole) is applied.

It is found by iterative-deepening A*: a depth-first search in that order under a cost bound that
rises until a path is accepted.  A table remembers from which states a budget was too small.

Conversations are cut into blocks of ``BLOCK`` turns.  For all but the last block the search is
made from every state that the block may begin in to every state that it may leave behind, and the
cheapest chain of them is put together from costs alone.  So a conversation of any length is
searched by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import number_rows
from .frames import map_batches

BLOCK = 64
SPACE = " \t\n\x0b\f\r"
DELETE, INSERT, REROLE, KEEP_TRUNCATED = 2, 5, 1, 5

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
SOUND_END = (START, ASSISTANT)
# A turn's code is its role's initial, in upper case if the text is cut off; these must go:
GONE = "x"


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: str, start: int = START, goal: int | None = None) -> tuple[int, str] | None:
    """(cost, initials) of the cheapest edits of ``turns``, given by their codes.

    They lead from state ``start`` to ``goal``, ending with an edit of the last turn, or without a
    goal to a sound end.  None if no edits do.
    """
    if (goal == START < start) or (goal == SYSTEM and (start > SYSTEM or (start == START and "s" not in turns.lower()))):
        return None
    least = [0]
    for code in reversed(turns):
        least.append(least[-1] + (DELETE if code == GONE or code.isupper() else 0))
    least.reverse()
    too_small: dict[tuple[int, int], int] = {}
    path: list[str] = []

    def found(at: int, state: int, budget: int) -> bool:
        if budget < least[at] or budget <= too_small.get((at, state), -1):
            return False
        ended = at == len(turns)
        if ended and (state in SOUND_END if goal is None else state == goal):
            return True
        for edit, cost, step, after in _edits(turns[at : at + 1], state, ended and goal is not None):
            path.append(edit)
            if found(at + step, after, budget - cost):
                return True
            path.pop()
        too_small[at, state] = budget
        return False

    # Deleting every turn and inserting a pair is the most that any reachable goal can take.
    for bound in range(least[0], DELETE * len(turns) + 2 * INSERT + KEEP_TRUNCATED + 1):
        if found(0, start, bound):
            return bound, "".join(path)
    return None


def _edits(code: str, state: int, closed: bool) -> Iterator[tuple[str, int, int, int]]:
    """(initial, cost, turns used, state after) of the edits possible here, in ASCII order."""
    if code:
        yield "D", DELETE, 1, state
    if not closed:
        yield "I", INSERT, 0, NEXT[state]
    if code and code != GONE:
        extra = KEEP_TRUNCATED if code.isupper() else 0
        role = code.lower()
        if state == START and role == "s":
            yield "K", extra, 1, SYSTEM
        elif role == ("a" if state == USER else "u"):
            yield "K", extra, 1, NEXT[state]
        yield "R", REROLE + extra, 1, NEXT[state]


def _block_edits(batch: pa.RecordBatch) -> Iterator[dict]:
    out: dict[str, list] = {c: [] for c in ("row", "begin", "end", "cost", "rank", "edits")}
    for row, (codes, first, last) in enumerate(zip(*(batch[c].to_pylist() for c in ("codes", "first", "last")))):
        for begin in (START,) if first else range(4):
            ends = [(e, cheapest_edits(codes, begin, e)) for e in ((None,) if last else range(4))]
            ends = sorted(((edits, cost, e) for e, best in ends if best for cost, edits in [best]))
            for rank, (edits, cost, end) in enumerate(ends):
                for name, value in zip(out, (row, begin, end, cost, rank, edits)):
                    out[name].append(value)
    rows = pa.array(out.pop("row"), pa.int64())
    yield {c: batch[c].take(rows) for c in ("conversation", "block", "codes")} | out


def _best_chain(batch: pa.RecordBatch) -> Iterator[dict]:
    """The cheapest way through the blocks of each conversation.

    Among equal costs, the first block where ways differ decides: of two different series of edits
    of the same turns neither begins with the other.
    """
    out: dict[str, list] = {c: [] for c in ("row", "block", "begin", "rank")}
    for row, ways in enumerate(batch["ways"].to_pylist()):
        blocks: dict[int, list[dict]] = {}
        for way in ways:
            blocks.setdefault(way["block"], []).append(way)
        after: dict[int | None, int] = {None: 0}
        chosen: dict[tuple[int, int], dict] = {}
        for block in sorted(blocks, reverse=True):
            best: dict[int, tuple[int, int]] = {}
            for way in blocks[block]:
                if way["end"] in after:
                    key = (way["cost"] + after[way["end"]], way["rank"])
                    if way["begin"] not in best or key < best[way["begin"]]:
                        best[way["begin"]] = key
                        chosen[block, way["begin"]] = way
            after = {begin: cost for begin, (cost, _) in best.items()}
        state: int | None = START
        for block in sorted(blocks):
            way = chosen[block, state]
            for name, value in zip(out, (row, block, state, way["rank"])):
                out[name].append(value)
            state = way["end"]
    rows = pa.array(out.pop("row"), pa.int64())
    yield {"conversation": batch["conversation"].take(rows)} | out


def _applied(batch: pa.RecordBatch) -> Iterator[dict]:
    """One row per turn that is left: the turn it comes from, if any, and the role that it gets, if another."""
    out: dict[str, list] = {c: [] for c in ("row", "step", "position", "new_role")}
    for row, (block, codes, state, edits) in enumerate(zip(*(batch[c].to_pylist() for c in ("block", "codes", "begin", "edits")))):
        at = 0
        for step, edit in enumerate(edits):
            if edit != "D":
                place = None if edit == "I" else block * BLOCK + at
                role = None if edit == "K" else "assistant" if state == USER else "user"
                for name, value in zip(out, (row, step, place, role)):
                    out[name].append(value)
                state = SYSTEM if edit == "K" and state == START and codes[at] in "sS" else NEXT[state]
            at += edit != "I"
    rows = pa.array(out.pop("row"), pa.int64())
    yield {c: batch[c].take(rows) for c in ("conversation", "block")} | out


def _marked(turns: DataFrame, columns: list[str]) -> DataFrame:
    """Turns in order, with their first fault, their role's initial, and a code of both for the search."""
    names = ("conversation", "turn", "role", "text")
    chosen = [F.col(f"`{c}`").alias(n) for c, n in zip(columns, names)]
    rows = turns.select(*chosen).where("conversation is not null").withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text")})
    rows = number_rows(rows, ["conversation"], ["turn", "role", "text"])
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    rows = rows.withColumns({"last": last, "said": F.sha2(F.concat(F.char_length("role"), F.lit(":"), "role", "text"), 256)})
    earliest = rows.groupBy("conversation", "said").agg(F.min("position").alias("earliest"))
    fault = (
        F.when(F.col("last") == "", "blank")
        .when(F.col("position") > F.col("earliest"), "duplicate")
        .when(~F.col("last").isin(".", "!", "?"), "truncated")
    )
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    marked = rows.join(earliest, ["conversation", "said"]).withColumns({"fault": fault, "initial": initial}).withColumn("code", code)
    return marked.select(*names, "position", "fault", "initial", "code").checkpoint()


def _block_plans(marked: DataFrame) -> DataFrame:
    """(conversation, block, codes, begin, cost, edits): what is done to each block of turns."""
    key = f"conversation {marked.schema['conversation'].dataType.simpleString()}, block long"
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("position", "code"))), lambda x: x["code"])
    blocks = marked.groupBy("conversation", F.floor(F.col("position") / BLOCK).alias("block")).agg(F.array_join(in_order, "").alias("codes"))
    final = marked.groupBy("conversation").agg(F.floor(F.max("position") / BLOCK).alias("final"))
    blocks = blocks.join(final, "conversation").select(
        "conversation", "block", "codes", (F.col("block") == 0).alias("first"), (F.col("block") == F.col("final")).alias("last")
    )
    ways = map_batches(blocks, _block_edits, f"{key}, codes string, begin int, end int, cost long, rank int, edits string").checkpoint()
    chains = ways.groupBy("conversation").agg(F.collect_list(F.struct("block", "begin", "end", "cost", "rank")).alias("ways"))
    best = map_batches(chains, _best_chain, f"{key}, begin int, rank int")
    return ways.join(best, ["conversation", "block", "begin", "rank"]).drop("end", "rank").checkpoint()


def repair_conversations(
    turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """(repaired turns, report) of all conversations in ``turns``.

    Repaired turns are (conversation, block, step, role, text); ``block`` and ``step`` give their
    order.  The report has a row per conversation: how many turn numbers are missing between the
    first and the last (``gaps``), how many turns are ``blank``, ``duplicate`` or ``truncated``
    (each counts once, for the first that applies), how many neighbours are ``illegal`` (other than
    system-user, user-assistant or assistant-user), and the ``cost`` and initials (``audit``) of
    the edits.

    Turns are taken by number, NULLs first; equal numbers by role and text.  A NULL role or text
    is read as one space.  Rows without a conversation are left out.
    """
    marked = _marked(turns, [conversation_col, turn_col, role_col, text_col])
    plans = _block_plans(marked)

    kept = map_batches(
        plans.select("conversation", "block", "codes", "begin", "edits"), _applied,
        f"conversation {marked.schema['conversation'].dataType.simpleString()}, block long, step int, position long, new_role string",
    )
    repaired = kept.join(marked.select("conversation", "position", "role", "text"), ["conversation", "position"], "left").select(
        "conversation", "block", "step", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )

    before = marked.select("conversation", (F.col("position") + 1).alias("position"), F.col("initial").alias("before"))
    pair = F.concat("before", "initial")
    count = lambda condition: F.count(F.when(condition, 1))
    counted = marked.join(before, ["conversation", "position"], "left").groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *(count(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        count(~pair.isin("su", "ua", "au")).alias("illegal"),
    )
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("block", "edits"))), lambda x: x["edits"])
    edits = plans.groupBy("conversation").agg(F.sum("cost").alias("cost"), F.array_join(in_order, "").alias("audit"))
    return repaired, counted.join(edits, "conversation")
