"""Repaired conversations against a search over all edits, on made-up turns."""

import hashlib
import heapq
import random

from kpisentry.llm.conversation_repair import conversation_digests, repair_conversations

FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def searched(turns):
    """Cost, audit and repaired turns by trying all edits in order of cost, then of the alphabet."""
    seen, faults = set(), []
    for role, text in turns:
        end = text.rstrip(" \t\n\x0b\f\r")[-1:]
        faults.append(2 if not end or (role, text) in seen else int(end not in ".!?"))
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, audit, out
        if (i, last) in done:
            continue
        done.add((i, last))
        moves = [(5, "I", i, role, "") for role in ("user", "assistant")]
        if i < len(turns):
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, last, out))
            role, text = turns[i]
            if faults[i] < 2:
                moves += [(5 * faults[i] + (r != role), "K" if r == role else "R", i + 1, r, text) for r in {role, "user", "assistant"}]
        for extra, letter, place, role, text in moves:
            state = FOLLOWS.get((last, role[:1])) if role else last
            if state is not None:
                heapq.heappush(heap, (cost + extra, audit + letter, place, state, (*out, f"{role}:{text}")))


def test_repairs_match_a_search(spark):
    rng = random.Random(11)
    roles, texts = ["user", "assistant", "system", "other", "", None], ["Yes.", "No!", "Why?", "and then", " ", "", None, "né.\n"]
    rows = []
    for conv in range(150):
        for turn in range(rng.randrange(1, 12)):
            role = rng.choice(roles if rng.random() < 0.3 else roles[:2])
            text = rng.choice(texts) if rng.random() < 0.3 else f"Turn {rng.randrange(9)}."
            rows.append((conv if conv else None, turn, role, text, "own"))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(7)
    repair = repair_conversations(table)
    found = {r.conv_id: r for r in repair.conversations.collect()}
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repair.turns).collect()}
    repaired = {}
    for r in repair.turns.orderBy("place").collect():
        repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert len(found) == 150
    for conv, row in found.items():
        turns = [(" " if r is None else r, " " if t is None else t) for c, _, r, t, _ in rows if c == conv]
        cost, audit, out = searched(turns)
        assert (row.cost, row.audit, tuple(repaired.get(conv, []))) == (cost, audit, out), turns
        if out:
            assert digests[conv] == hashlib.sha256("\n".join(out).encode()).hexdigest()


def test_faults_are_counted(spark):
    turns = [(None, "user", "Hi."), (1, "user", "Hi."), (2, "assistant", "well"), (6, "assistant", " "), (6, "user", "So?")]
    rows = [(1, *t) for t in turns] + [(2, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r.asDict() for r in repair_conversations(table).conversations.collect()}
    assert found[1] == {"conv_id": 1, "gaps": 3, "blank": 1, "duplicate": 1, "truncated": 1, "illegal": 2, "cost": 7, "audit": "KDDDR"}
    assert found[2] == {"conv_id": 2, "gaps": 0, "blank": 1, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 2, "audit": "D"}


def test_one_long_conversation_and_none(spark):
    turns = spark.range(150_001).selectExpr(
        "1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text"
    )
    repair = repair_conversations(turns)
    row = repair.conversations.first()
    # The last user turn has no answer and goes.
    assert row.cost == 2 and row.audit.lstrip("K") == "D" and repair.turns.count() == 150_000
    empty = repair_conversations(turns.limit(0))
    assert empty.conversations.count() == empty.turns.count() == conversation_digests(empty.turns).count() == 0
