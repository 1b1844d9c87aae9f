"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Each turn may be kept, given another role or deleted,
and empty turns may be inserted; blank and repeated turns must go. The letters of
the edits in order (D, I, K, R) are the conversation's *audit*. Of all cheapest
audits the one that comes first in the alphabet is applied.

Edits form a graph: a node is a place between two turns and what the repaired
conversation holds so far, an arc is an edit. Costs to the end come from dynamic
programming. The arcs on cheapest paths then give every node a first letter and a
pointer; doubling the pointers ranks the nodes by their next 2, 4, 8, ... letters.
The ranks decide where several starts are equally cheap, and the doubled pointers
mark the nodes on the chosen path, all without walking along it.

Only one letter per turn is gathered for a conversation; its texts stay spread out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from kpisentry.llm.scratch import Scratch
from kpisentry.llm.words import text_buffer

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
_WHITE = " \t\n\x0b\f\r"
_BLOCK_BITS = 16
_STEPS = "steps array<struct<at: long, edit: string, role: string>>"

# What the repaired conversation holds so far. ``_NOTHING`` stays empty to the end; ``_DIALOGUE`` will not.
_NOTHING, _DIALOGUE, _SYSTEM, _USER, _ASSISTANT, _NEVER = range(6)
_ROLES = "sua"  # role initials; 3: any other, 4: no initial at all
# State after a user or assistant turn is added, and after a turn of each kind of role is kept.
_ADDED = np.array([_NEVER, _USER, _USER, _ASSISTANT, _USER, _NEVER])
_KEPT = np.full((6, 5), _NEVER)
_KEPT[_DIALOGUE, 0] = _SYSTEM
_KEPT[[_DIALOGUE, _SYSTEM, _ASSISTANT], 1] = _USER
_KEPT[_USER, 2] = _ASSISTANT
_KEPT[:, 4] = np.arange(6)
_LETTERS = np.array(list("-DIKR"))
_FAR = 1 << 60


def _step_costs(kinds: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cost to the end by deleting, keeping or reroling turns of these ``kinds``, given the costs after them."""
    role, fault = kinds // 3, kinds % 3
    extra = np.where(fault == 2, _FAR, fault * TRUNCATED)[:, None]
    kept = np.take_along_axis(following, _KEPT[:, role].T, 1) + extra
    return following + DELETE, np.minimum(kept, _FAR), np.minimum(following[:, _ADDED] + REROLE + extra, _FAR)


def _with_inserts(costs: np.ndarray) -> np.ndarray:
    for _ in range(3):
        costs = np.minimum(costs, costs[:, _ADDED] + INSERT)
    return np.minimum(costs, _FAR)


def costs_to_end(kinds: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Least cost from every place (one before each turn and one at the end of each conversation) and state."""
    ends = np.cumsum(sizes + 1) - 1
    costs = np.full((len(kinds) + len(sizes), 6), _FAR)
    costs[np.ix_(ends, [_NOTHING, _ASSISTANT])] = 0
    costs[ends] = _with_inserts(costs[ends])
    order = np.argsort(-sizes, kind="stable")
    longest = sizes[order]
    for back in range(1, int(sizes.max(initial=0)) + 1):
        some = order[: np.searchsorted(-longest, -back, "right")]
        place = ends[some] - back
        costs[place] = _with_inserts(np.minimum.reduce(_step_costs(kinds[place - some], costs[place + 1])))
    return costs


def cheapest_edits(kinds: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Edits of many conversations at once: cost of each, and per edit its conversation, the turn it
    applies to (counted over all conversations), its letter (1 to 4: D, I, K, R) and the state it leads to.

    ``kinds`` holds one number per turn: 3 * role (0 to 2: initial s, u, a; 3: another; 4: none) + fault (0: none,
    1: truncated, 2: must go).
    """
    if not len(sizes):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    costs = costs_to_end(kinds, sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    places, states = len(costs), np.arange(6)
    # The first letter in the alphabet among each node's cheapest arcs, and where it leads. No node has two of one letter.
    letter = np.zeros((places, 6), np.int64)
    target = np.repeat(np.arange(places)[:, None] * 6, 6, 1) + states
    inner = np.ones(places, bool)
    inner[ends] = False
    at = np.flatnonzero(inner)
    deleted, kept, reroled = _step_costs(kinds[at - owner[at]], costs[at + 1])
    kept_state = _KEPT[:, kinds[at - owner[at]] // 3].T
    for code, cost, to in ((4, reroled, _ADDED), (3, kept, kept_state)):
        best = (cost == costs[at]) & (cost < _FAR)
        letter[at] = np.where(best, code, letter[at])
        target[at] = np.where(best, (at[:, None] + 1) * 6 + to, target[at])
    best = (costs[:, _ADDED] + INSERT == costs) & (costs < _FAR)
    letter = np.where(best, 2, letter)
    target = np.where(best, np.arange(places)[:, None] * 6 + _ADDED, target)
    best = (deleted == costs[at]) & (deleted < _FAR)
    letter[at] = np.where(best, 1, letter[at])
    target[at] = np.where(best, (at[:, None] + 1) * 6 + states, target[at])

    first, pointer = letter.reshape(-1), target.reshape(-1)
    rank, left, after = first, (first > 0).astype(np.int64), pointer
    jumps = []
    while left[pointer].any():
        jumps.append(pointer)
        left = left + left[pointer]
        rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)[1]
        pointer = pointer[pointer]
    jumps.append(pointer)
    empty, dialogue = starts * 6 + _NOTHING, starts * 6 + _DIALOGUE
    cost = costs.reshape(-1)
    better = (cost[dialogue] < cost[empty]) | ((cost[dialogue] == cost[empty]) & (rank[dialogue] < rank[empty]))
    begin = np.where(better, dialogue, empty)
    path = begin
    for jump in jumps:
        path = np.unique(np.concatenate([path, jump[path]]))
    path = path[first[path] > 0]
    path = path[np.lexsort((-left[path], owner[path // 6]))]
    return cost[begin], owner[path // 6], path // 6 - owner[path // 6], first[path], after[path] % 6


def _solve(blocks: pa.Array) -> pa.Array:
    """Cost, audit, illegal neighbours and edits of conversations given as blocks of consecutive turns."""
    flat = blocks.flatten()
    letters, edges = text_buffer(pc.struct_field(flat, "kinds"))
    kinds, lengths = letters.astype(np.int64) - ord("a"), np.diff(edges)
    turn_ids = np.repeat(pc.struct_field(flat, "first").to_numpy() - edges[:-1], lengths) + np.arange(len(kinds))
    bounds = edges[np.concatenate([[0], np.cumsum(pc.list_value_length(blocks).to_numpy())])]
    sizes = np.diff(bounds)
    cost, owner, turn, letter, state = cheapest_edits(kinds, sizes)
    roles = kinds // 3
    legal = np.isin(roles[:-1] * 5 + roles[1:], [0 * 5 + 1, 1 * 5 + 2, 2 * 5 + 1])
    crossing = np.zeros(len(kinds) + 1, bool)
    crossing[bounds] = True
    illegal = np.concatenate([[0], np.cumsum(np.append(~legal & ~crossing[1:-1], False))]) if len(kinds) else np.zeros(1, np.int64)
    edits = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(sizes)))])
    audit = "".join(_LETTERS[letter])
    ids = np.append(turn_ids, -1)[np.minimum(turn, len(turn_ids))]
    role = pa.array(np.array(["", "", "", "user", "assistant", ""], object)[state], pa.string())
    steps = pa.StructArray.from_arrays([pa.array(ids), pa.array(list(audit), pa.string()), role], ["at", "edit", "role"])
    return pa.StructArray.from_arrays(
        [
            pa.array(cost),
            pa.array([audit[a:b] for a, b in zip(edits[:-1], edits[1:])], pa.string()),
            pa.array(illegal[bounds[1:]] - illegal[bounds[:-1]]),
            pa.ListArray.from_arrays(pa.array(edits.astype(np.int32)), steps),
        ],
        ["cost", "audit", "illegal", "steps"],
    )


@dataclass
class Repair:
    """``conversations``: one row each with counts of faults, cost and audit. ``turns``: the repaired turns
    (``conv_id``, ``place`` in order, ``role``, ``text``)."""

    conversations: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame, order: list[str] = ["turn"]) -> Repair:
    """Repair conversations given as ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns follow each other by the columns ``order`` (nulls first), then by role
    and text. A turn's first fault counts: *blank* (nothing but white space),
    *duplicate* (role and text seen earlier in the conversation), *truncated* (it
    does not end in ``.``, ``!`` or ``?``). Null roles and texts count as one
    space. ``gaps`` are numbers missing between the least and greatest turn, and
    ``illegal`` counts neighbours that are not system-user, user-assistant or
    assistant-user. Turns without a conversation id form one conversation; an
    empty table gives two empty ones. Other columns are ignored.
    """
    scratch = Scratch(turns.sparkSession, "conversations")
    filled = [F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    keys = [F.col(f"order.{c}").asc_nulls_first() for c in order]
    keys = [F.col("conv_id"), *keys, F.col("role"), F.xxhash64("text"), F.col("text")]
    rows = turns.select("conv_id", "turn", *filled, F.struct(*order).alias("order"))
    # Sorted parts of the whole table number the turns without a task per conversation.
    ordered = scratch.saved(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("order").withColumn("at", F.monotonically_increasing_id())
    )
    content = F.sha2(F.concat_ws("\n", F.length("role"), "role", "text"), 256)
    firsts = ordered.groupBy("conv_id", content.alias("content")).agg(F.min("at").alias("at"))
    visible, initial = F.rtrim("text", F.lit(_WHITE)), F.left("role", F.lit(1))
    known = F.instr(F.lit(_ROLES), initial)
    role_kind = F.when(initial == "", 4).when(known > 0, known - 1).otherwise(3)
    marks = ordered.select(
        "at",
        "conv_id",
        "turn",
        role_kind.alias("role_kind"),
        (visible == "").alias("blank"),
        F.right(visible, F.lit(1)).isin(".", "!", "?").alias("ends"),
    ).join(firsts.select("at", F.lit(True).alias("first")), "at", "left")
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(~F.col("ends"), "truncated")
    code = F.when(fault.isNull(), 0).when(fault == "truncated", 1).otherwise(2)
    marks = marks.select("at", "conv_id", "turn", fault.alias("fault"), F.char(ord("a") + 3 * F.col("role_kind") + code).alias("kind"))

    counts = marks.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
    )
    in_order = F.array_sort(F.collect_list(F.struct("at", "kind")))
    blocks = marks.groupBy("conv_id", F.shiftright("at", _BLOCK_BITS).alias("block")).agg(
        F.min("at").alias("first"), F.array_join(F.transform(in_order, lambda x: x.kind), "").alias("kinds")
    )
    solve = F.arrow_udf(_solve, f"cost long, audit string, illegal long, {_STEPS}")
    whole = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "kinds"))).alias("blocks"))
    solved = scratch.saved(whole.select("conv_id", solve("blocks").alias("found")).select("conv_id", "found.*"))
    same = counts["conv_id"].eqNullSafe(solved["conv_id"])
    conversations = counts.join(solved.drop("steps"), same).select(counts["*"], "illegal", "cost", "audit")

    steps = solved.select("conv_id", F.posexplode("steps").alias("place", "step")).select("conv_id", "place", "step.*")
    texts = ordered.select("at", F.col("role").alias("own_role"), "text")
    role = F.when(F.col("edit") == "K", F.col("own_role")).otherwise(F.col("role"))
    kept = steps.filter("edit in ('K', 'R')").join(texts, "at").select("conv_id", "place", role.alias("role"), "text")
    inserted = steps.filter("edit = 'I'").select("conv_id", "place", "role", F.lit("").alias("text"))
    return Repair(conversations, kept.unionByName(inserted))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``sha256`` (lowercase hex) of each conversation's ``role:text`` lines in order of ``place``, joined by newlines.

    The lines are hashed as they pass by, so no conversation has to fit into memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for conv, line in zip(batch.column("conv_id").to_pylist(), batch.column("line")):
                if state is None or conv != current:
                    done += [(current, state.hexdigest())] if state else []
                    current, state = conv, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(line.as_py().encode())
            yield rows(done)
        yield rows([(current, state.hexdigest())] if state else [])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        ids, digests = [d[0] for d in done], [d[1] for d in done]
        return pa.RecordBatch.from_pydict({"conv_id": pa.array(ids, kind), "sha256": pa.array(digests, pa.string())})

    schema = T.StructType([turns.schema["conv_id"], T.StructField("sha256", T.StringType())])
    kind = to_arrow_type(turns.schema["conv_id"].dataType)
    lines = turns.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place").mapInArrow(digest, schema)
