"""Conversation repair on made-up chat turns; all messages here are invented for the tests."""

from __future__ import annotations

import hashlib

from spcflow.llm.conversations import plan_repairs, repair_digests, repaired_messages

SCHEMA = "conv_id string, turn long, role string, text string, audit int"


def _repair(spark, rows):
    messages = spark.createDataFrame([(*row, 0) for row in rows], SCHEMA)
    plans = plan_repairs(messages).cache()
    edited = repaired_messages(messages, plans).where("edit <> 'D'").orderBy("conv_id", "place")
    lines = {}
    for row in edited.collect():
        lines.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    digests = {r.conv_id: r.repaired_sha256 for r in repair_digests(messages, plans).collect()}
    assert digests == {key: hashlib.sha256("\n".join(lines.get(key, [])).encode()).hexdigest()
                       for key in digests}
    return {r.conv_id: r for r in plans.collect()}, lines


def test_faults_and_edits(spark):
    plans, lines = _repair(spark, [
        ("good", 0, "system", "Be brief."), ("good", 1, "user", "Hi?"), ("good", 2, "assistant", "Yes."),
        ("cut", 4, "user", "Why"), ("cut", 9, "assistant", "So."),
        ("twice", 0, "user", "A."), ("twice", 0, "user", "A."), ("twice", 1, "assistant", "B!"),
        ("blank", None, None, None), ("blank", 3, "", "x."),
        (None, 1, "user", "Alone."), ("late system", 0, "user", "A."), ("late system", 1, "system", "B.")])
    assert {key: (p.audit, p.cost) for key, p in plans.items()} == {
        "good": ("KKK", 0), "cut": ("KK", 3), "twice": ("KDK", 4), "blank": ("DD", 8),
        None: ("KI", 3), "late system": ("KR", 3)}
    assert (plans["cut"].gaps, plans["cut"].truncated, plans["blank"].blank) == (4, 1, 1)
    assert lines["late system"] == ["user:A.", "assistant:B."]
    assert "blank" not in lines


def test_long_conversation_spans_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        plans, lines = _repair(spark, [("long", i, ("user", "assistant")[i % 2], f"{i}.")
                                       for i in range(1001)] + [("next", 0, "user", "A.")])
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert plans["long"].audit == "K" * 1001 + "I"
    assert len(lines["long"]) == 1002 and plans["next"].audit == "KI"


def test_no_rows(spark):
    plans, lines = _repair(spark, [])
    assert not plans and not lines
