"""Repair of broken conversations at the least cost.

A sound conversation is an optional system message followed by pairs of a user and an assistant
message. Messages may be kept, deleted, given another role, or inserted. Costs are found by dynamic
programming over nodes (messages left, last role). Among the cheapest repairs the one whose audit
(the initials of its edits) sorts first is chosen by prefix doubling over the cheapest arcs: nodes are
ranked by audits of one letter, which settles every node, since edits of one node differ in their
letters; then each node's pointer is doubled to reach 2, 4, 8 and more edits ahead, and the repair is
read off the pointers.

All conversations of an Arrow batch are solved together in numpy. One task reads a whole conversation,
because its audit and digest are single values, but in constant-size facts per message; texts
only stream by.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spcflow.session import ship_package

DELETE_COST, CHANGE_COST, TRUNCATED_COST = 4, 3, 3
NOT_BLANK = r"[^\x20\x09-\x0D]"
#: Edits in the order of their initials; 0 ends an audit.
LETTERS = np.frombuffer(b"\0DIKR", np.uint8)
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
#: Last role of a repaired conversation: none, system, user, assistant; and the role to follow it.
NONE, SYSTEM, USER, ASSISTANT = range(4)
NEXT = np.array([USER, USER, ASSISTANT, USER])
#: Fewest insertions that complete a conversation after each last role.
COMPLETE = np.array([0, 2, 1, 0]) * CHANGE_COST
ENDLESS = 1 << 40


def cheapest_arcs(role: np.ndarray, must_go: np.ndarray, truncated: np.ndarray, starts: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(cost, letter, target) per node for conversations laid end to end.

    Conversation c holds the messages ``starts[c]`` to ``starts[c + 1]``, and has one place more, its
    end. Place p of it has the nodes ``4 * (p + c)`` to ``4 * (p + c) + 3``, one per last role.
    ``letter`` is the least edit that begins a cheapest repair, 0 where nothing is left to do. Edits
    of one node differ in their letters, so one letter decides between them.
    """
    lengths = np.diff(starts)
    order = np.argsort(-lengths, kind="stable")
    ends = (starts[1:] + np.arange(len(lengths)))[order]
    nodes = len(role) + len(lengths)
    cost = np.zeros((nodes, 4), np.int64)
    letter = np.zeros((nodes, 4), np.int8)
    target = np.arange(4 * nodes).reshape(nodes, 4)
    cost[ends] = COMPLETE
    letter[ends] = np.where(COMPLETE > 0, INSERT, 0)
    target[ends] = np.where(COMPLETE > 0, 4 * ends[:, None] + NEXT, target[ends])
    sorted_lengths = lengths[order]
    for back in range(1, int(sorted_lengths[0]) + 1 if len(order) else 1):
        live = np.searchsorted(-sorted_lengths, -back, side="right")
        place = ends[:live] - back
        row = place - order[:live]
        after = cost[place + 1]
        stay = np.where(must_go[row], ENDLESS, TRUNCATED_COST * truncated[row])[:, None]
        kept = role[row]
        # A system message can only open a conversation; other messages follow the role before.
        fits = (kept[:, None] == NEXT) | ((kept == SYSTEM)[:, None] & (np.arange(4) == NONE))
        choices = np.stack([
            DELETE_COST + after,
            np.full_like(after, ENDLESS),
            np.where(fits, stay + np.take_along_axis(after, kept[:, None] % 4, 1), ENDLESS),
            CHANGE_COST + stay + after[:, NEXT]])
        plain = choices.min(0)
        inserted = CHANGE_COST + plain[:, NEXT]
        choices[INSERT - 1] = CHANGE_COST + np.minimum(plain, inserted)[:, NEXT]
        cost[place] = choices.min(0)
        letter[place] = least = choices.argmin(0) + 1
        ahead = 4 * (place + 1)[:, None]
        target[place] = np.choose(least - 1, [
            ahead + np.arange(4), 4 * place[:, None] + NEXT, ahead + kept[:, None] % 4, ahead + NEXT])
    return cost.ravel(), letter.ravel(), target.ravel()


def least_audits(letter: np.ndarray, target: np.ndarray, first: np.ndarray) -> list[bytes]:
    """The audits of the repairs that start at the nodes ``first``, by prefix doubling.

    ``jumps[r]`` leads from each node past the next 2**r letters of its least audit; nodes without
    further edits point to themselves. The known nodes of a path, at distances that are multiples of
    2**(r + 1), give those between them, so a path of n edits takes log n steps to read.
    """
    jumps = [target]
    while (letter[jumps[-1][first]] > 0).any():
        jumps.append(jumps[-1][jumps[-1]])
    started = letter[first] > 0
    node, owner = first[started], np.flatnonzero(started)
    distance = np.zeros(len(node), np.int64)
    for r in reversed(range(len(jumps))):
        ahead = jumps[r][node]
        going = letter[ahead] > 0
        node = np.concatenate([node, ahead[going]])
        owner = np.concatenate([owner, owner[going]])
        distance = np.concatenate([distance, distance[going] + (1 << r)])
    letters = LETTERS[letter[node[np.lexsort((distance, owner))]]].tobytes()
    ends = np.cumsum(np.bincount(owner, minlength=len(first))).tolist()
    return [letters[a:b] for a, b in zip([0, *ends], ends)]


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of complete conversations from sorted batches whose ``_first`` marks their starts."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        firsts = np.flatnonzero(batch.column("_first").to_numpy(zero_copy_only=False))
        if len(firsts):
            done = [*waiting, batch.slice(0, int(firsts[-1]))]
            if sum(b.num_rows for b in done):
                yield pa.Table.from_batches(done)
            waiting = [batch.slice(int(firsts[-1]))]
        else:
            waiting.append(batch)
    if sum(b.num_rows for b in waiting):
        yield pa.Table.from_batches(waiting)


COUNTS = ("blank", "duplicate", "truncated", "illegal")


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for facts in _whole_conversations(batches):
        column = {c: facts.column(c).to_numpy() for c in ("_first", "_role", "_turns", *COUNTS)}
        starts = np.flatnonzero(column["_first"])
        cost, letter, target = cheapest_arcs(
            column["_role"].astype(np.int64), column["blank"] + column["duplicate"] > 0,
            column["truncated"].astype(np.int64), np.append(starts, facts.num_rows))
        begin = 4 * (starts + np.arange(len(starts)))
        sums = {c: np.add.reduceat(column[c].astype(np.int64), starts) for c in ("_turns", *COUNTS)}
        for rows in facts.select(["_key"]).take(pa.array(starts)).combine_chunks().to_batches():
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(sums["_turns"]), *(pa.array(sums[c]) for c in COUNTS),
                 pa.array(cost[begin]), pa.array(least_audits(letter, target, begin), pa.binary())],
                names=["_key", "gaps", *COUNTS, "cost", "audit"])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.DataType, list[tuple]]]:
    """The type of keys, and lists of edits (first of its conversation, key, edit, role, text), from
    batches in which a conversation's audit precedes its messages. Deleted messages are included."""
    names = {USER: "user", ASSISTANT: "assistant"}
    initials = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
    key, audit, at, last = None, b"", 0, NONE
    edits: list[tuple] = []

    def insert() -> None:
        nonlocal at, last
        while audit[at:at + 1] == b"I":
            last = int(NEXT[last])
            edits.append((at == 0, key, "I", names[last], ""))
            at += 1

    kind = pa.null()
    for batch in batches:
        kind = batch.schema.field("_key").type
        for new_key, plan, role, text in zip(*(batch.column(c).to_pylist() for c in (
                "_key", "audit", "_role", "_text")), strict=True):
            insert()
            if plan is not None:
                key, audit, at, last = new_key, plan, 0, NONE
                continue
            edit = chr(audit[at])
            if edit == "K":
                last = initials[role[0]]
            elif edit == "R":
                last = int(NEXT[last])
                role = names[last]
            edits.append((at == 0, key, edit, role, text))
            at += 1
        if edits:
            yield kind, edits
            edits = []
    insert()
    if edits:
        yield kind, edits


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits as rows, numbered within their conversation."""
    place = 0
    for kind, edits in _chunks(batches):
        places = []
        for first, *_ in edits:
            place = 1 if first else place + 1
            places.append(place)
        _, keys, names, roles, texts = zip(*edits, strict=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, kind), pa.array(places, pa.int64()), pa.array(names), pa.array(roles),
             pa.array(texts)], names=["_key", "place", "edit", "role", "text"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per conversation the SHA-256 of its repaired ``role:text`` lines."""
    open_key, running, lines = None, None, 0
    for kind, edits in _chunks(batches):
        keys, digests = [], []
        for first, key, edit, role, text in edits:
            if first:
                if running:
                    keys.append(open_key)
                    digests.append(running.hexdigest())
                open_key, running, lines = key, hashlib.sha256(), 0
            if edit != "D":
                running.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                lines += 1
        yield pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(digests, pa.string())],
                                         names=["_key", "repaired_sha256"])
    if running:
        yield pa.RecordBatch.from_arrays([pa.array([open_key], kind), pa.array([running.hexdigest()])],
                                         names=["_key", "repaired_sha256"])


def _ordered(messages: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """The columns that repairs need, with nulls in role and text as a space, and the columns that
    order a conversation: by turn, nulls first, then by role and a hash of the text."""
    named = messages.select(
        F.col(f"`{key}`").alias("_key"), F.col(f"`{turn}`").alias("_turn"),
        F.coalesce(F.col(f"`{role}`"), F.lit(" ")).alias("_role"),
        F.coalesce(F.col(f"`{text}`"), F.lit(" ")).alias("_text"))
    return named.withColumn("_hash", F.xxhash64("_role", "_text"))


def plan_repairs(messages: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """One row per conversation: ``key``, ``gaps`` (missing turn numbers), the numbers of ``blank``,
    ``duplicate``, ``truncated`` messages (each by its first fault) and of ``illegal`` neighbours,
    the least ``cost`` of a repair and its ``audit``.

    Roles count by their first letter. Nulls in role and text count as a space, null turns come
    first and leave no gap, and messages of one turn are ordered by role, then by a hash of their text;
    equal ones beyond the first are duplicates. No messages give no rows.
    """
    ship_package(messages.sparkSession)
    in_order = Window.partitionBy("_key").orderBy("_turn", "_role", "_hash")
    same = Window.partitionBy("_key", "_role", "_hash").orderBy("_place")
    last = F.right(F.btrim("_text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    narrow = _ordered(messages, key, turn, role, text).select(
        "_key", "_turn", "_role", "_hash", F.left("_role", F.lit(1)).alias("_initial"),
        last.alias("_last")).repartition("_key")
    blank = F.col("_last") == ""
    duplicate = ~blank & (F.col("_copy") > 1)
    pair = F.concat(F.lag("_initial").over(in_order), "_initial")
    gap = F.greatest(F.col("_turn") - F.lag("_turn").over(in_order) - 1, F.lit(0))
    placed = narrow.select("*", F.row_number().over(in_order).alias("_place"), pair.alias("_pair"),
                           F.coalesce(gap, F.lit(0)).cast("long").alias("_turns"))
    facts = placed.withColumn("_copy", F.row_number().over(same)).sortWithinPartitions(
        "_key", "_place").select(
        "_key", (F.col("_place") == 1).alias("_first"), "_turns",
        F.when(F.col("_initial") == "s", SYSTEM).when(F.col("_initial") == "u", USER)
        .when(F.col("_initial") == "a", ASSISTANT).otherwise(NONE).cast("byte").alias("_role"),
        blank.cast("byte").alias("blank"), duplicate.cast("byte").alias("duplicate"),
        (~blank & ~duplicate & ~F.col("_last").isin(".", "!", "?")).cast("byte").alias("truncated"),
        F.coalesce(~F.col("_pair").isin("su", "ua", "au"), F.lit(False)).cast("byte").alias("illegal"))
    kind = messages.schema[key].dataType.simpleString()
    longs = ", ".join(f"{c} long" for c in ("gaps", *COUNTS, "cost"))
    return facts.mapInArrow(_solve, f"_key {kind}, {longs}, audit binary").withColumn(
        "audit", F.col("audit").cast("string")).withColumnRenamed("_key", key)


def _with_plans(messages: DataFrame, plans: DataFrame, key: str, turn: str, role: str, text: str
                ) -> DataFrame:
    """Messages in order, each conversation led by its audit, so that tasks can repair it as they
    read."""
    rows = _ordered(messages, key, turn, role, text).withColumn("audit", F.lit(None).cast("binary"))
    audits = plans.select(F.col(f"`{key}`").alias("_key"), F.col("audit").cast("binary"))
    return (rows.unionByName(audits, allowMissingColumns=True).repartition("_key")
            .sortWithinPartitions("_key", F.col("audit").isNull(), "_turn", "_role", "_hash")
            .select("_key", "audit", "_role", "_text"))


def repaired_messages(messages: DataFrame, plans: DataFrame, key: str = "conv_id",
                      turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The edits of ``plans`` carried out: ``key``, ``place``, ``edit`` (D, I, K or R), ``role`` and
    ``text``. Rows whose edit is not D, by place, are the repaired conversation."""
    kind = messages.schema[key].dataType.simpleString()
    return _with_plans(messages, plans, key, turn, role, text).mapInArrow(
        _repaired, f"_key {kind}, place long, edit string, role string, text string"
    ).withColumnRenamed("_key", key)


def repair_digests(messages: DataFrame, plans: DataFrame, key: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """Per conversation ``repaired_sha256``, the SHA-256 of its repaired messages as lines
    ``role:text``."""
    kind = messages.schema[key].dataType.simpleString()
    return _with_plans(messages, plans, key, turn, role, text).mapInArrow(
        _digests, f"_key {kind}, repaired_sha256 string").withColumnRenamed("_key", key)
