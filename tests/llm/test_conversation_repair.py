"""Conversation repair against a plain shortest-path search, on made-up turns."""

import hashlib
import heapq
import random
import re

from qualitas.llm.conversation_repair import cheapest_edits, repair_conversations
from qualitas.llm.jobs import repaired_conversations


def best_repair(turns):
    """Cheapest edits of (role, fault) by trying all in order of (cost, initials), and the roles left."""
    queue = [(0, "", 0, "", ())]
    done = set()
    while queue:
        cost, edits, at, roles, left = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, left
        state = (at, roles[-1:] if roles != "s" else "s")
        if state in done:
            continue
        done.add(state)
        moves = [(5, "I", at, "u", None), (5, "I", at, "a", None)]
        if at < len(turns):
            role, fault = turns[at]
            moves.append((2, "D", at + 1, "", None))
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                moves += [(more, "K", at + 1, role[0], (at, role)), (1 + more, "R", at + 1, "u", (at, "user")), (1 + more, "R", at + 1, "a", (at, "assistant"))]
        for price, edit, then, new, source in moves:
            if re.fullmatch("(s?(ua)*u?)?", roles + new):
                kept = left if edit == "D" else left + (source or (None, {"u": "user", "a": "assistant"}[new]),)
                heapq.heappush(queue, (cost + price, edits + edit, then, roles + new, kept))


def made_up(seed, n):
    rng = random.Random(seed)
    return [
        (turn if rng.random() > 0.05 else None, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
         rng.choice(["Yes.", "No!", "cut off", "", " \t", None, f"Line {turn}?", f"line {turn} "]))
        for turn in rng.sample(range(n * 2), n)
    ]


def expected(rows):
    rows = sorted(((t, r or " ", x if x is not None else " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    marked, seen = [], set()
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        marked.append((role, fault))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    cost, edits, left = best_repair(marked)
    lines = [f"{role}:{'' if at is None else rows[at][2]}" for at, role in left]
    counts = [sum(f == kind for _, f in marked) for kind in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
    return (gaps, *counts, illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repair(shared_spark):
    made = {i: made_up(i, 1 + i % 12) for i in range(60)} | {100: made_up(100, 40), 101: made_up(101, 150)}
    rows = [(i, *r, "extra") for i, turns in made.items() for r in turns]
    messages = shared_spark.createDataFrame(rows + [(None, 1, "user", "?", "")], "conv_id long, turn long, role string, text string, block string")
    ids = shared_spark.createDataFrame([(i,) for i in (*made, 999)], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in repaired_conversations(ids, messages).collect()}
    empty = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {i: expected(turns) for i, turns in made.items()} | {999: empty}


def test_blocks_join_to_the_same_edits():
    turns = ["u", "a", "x", "U", "o", "s", "u", "a", "A"]
    whole = cheapest_edits("".join(turns))
    ways = {0: (0, "")}
    for at in range(0, 9, 3):
        part, last = "".join(turns[at : at + 3]), at == 6
        after = {}
        for begin, (cost, edits) in ways.items():
            for end in (None,) if last else range(4):
                if best := cheapest_edits(part, begin, end):
                    after[end] = min(after.get(end, (999, "")), (cost + best[0], edits + best[1]))
        ways = after
    assert ways[None] == whole


def test_no_turns(shared_spark):
    turns, report = repair_conversations(shared_spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert turns.count() == report.count() == 0
