"""Faults and repairs of conversations, in one piece and in many."""

import hashlib

from tagstream.llm.conversation_repair import digests, repair

SCHEMA = "conv_id long, turn long, role string, text string, place string, edits int"


def mended(spark, rows):
    """The conversations, and their mended messages in order."""
    found, messages = repair(spark, spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA))
    told = {}
    for r in messages.orderBy("place", "nr").collect():
        told.setdefault(r.id, []).append((r.role, r.text))
    return {r.id: r for r in found.collect()}, told, digests(messages)


def test_faults_and_edits(spark):
    # Invented chat turns.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),
            (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 3, "assistant", "Two"), (2, None, None, None),
            (3, 5, "user", "Again?"), (3, 6, "user", "And this?"),
            (4, None, "tool", "\t\n"), (None, 1, "user", "Anyone?"), (None, 2, "user", "Anyone?")]
    found, told, sums = mended(spark, rows)
    show = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.edits) for k, r in found.items()}
    assert show == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 1, 2, 7, "DKDK"), 3: (0, 0, 0, 0, 1, 2, "KR"),
                    4: (0, 1, 0, 0, 0, 3, "D"), None: (0, 0, 1, 0, 1, 5, "KDI")}
    assert told == {1: [r[2:] for r in rows[:3]], 2: [("user", "One?"), ("assistant", "Two")],
                    3: [("user", "Again?"), ("assistant", "And this?")], None: [("user", "Anyone?"), ("assistant", "")]}
    assert {r.id: r.sha256 for r in sums.collect()} == {
        k: hashlib.sha256("\n".join(f"{r}:{t}" for r, t in v).encode()).hexdigest() for k, v in told.items()}


def test_long_conversations_in_pieces_give_the_same(spark):
    # Invented chat turns, some without a stop or with the wrong role.
    rows = [(7, i // 2 * 2 if i % 50 else None, ("user", "assistant", "system")[i % 2 if i % 11 else 2],
             f"Line {i % 400}" + "." * (i % 5 > 0)) for i in range(1500)]
    rows += [(i, k, ("user", "assistant")[k % 2], "x" * 30_000 + ".") for i in range(10, 14) for k in range(3)]
    whole = mended(spark, rows)[:2]
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "7")
    try:
        pieces = mended(spark, rows)[:2]
    finally:
        spark.conf.set(setting, before)
    assert whole == pieces
    assert whole[0][7].duplicate > 500 and len(whole[0]) == 5


def test_no_rows(spark):
    found, messages = repair(spark, spark.createDataFrame([], SCHEMA))
    assert found.count() == messages.count() == digests(messages).count() == 0
    assert "gaps" in found.columns
