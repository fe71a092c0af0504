"""Conversation repair against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re

from pyspark.sql import functions as F

from rookline.llm.conversations import conversation_faults, plan_repairs, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string"
SPACE = " \t\n\v\f\r"


def plain_repair(turns):
    """Faults, cost, edits and repaired turns, found by trying all edits in order of cost."""
    seen, faults = set(), []
    for role, text in turns:
        end = text.rstrip(SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, i, roles, out = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return [faults.count(f) for f in ("blank", "duplicate", "truncated")], cost, edits, list(out)
        if (i, roles[-1:]) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((i, roles[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, edits + "I", i, roles + role[0], (*out, (role, ""))))
        if i < len(turns):
            own, text = turns[i]
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, roles, out))
            if faults[i] not in ("blank", "duplicate"):
                more = 3 if faults[i] else 0
                if own[:1] in tuple("sua"):
                    heapq.heappush(heap, (cost + more, edits + "K", i + 1, roles + own[0], (*out, (own, text))))
                for role in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 3 + more, edits + "R", i + 1, roles + role[0], (*out, (role, text))))


def repaired(spark, rows, schema=SCHEMA):
    turns = spark.createDataFrame(rows, schema)
    plans = plan_repairs(conversation_faults(turns)).cache()
    texts = {}
    for r in repaired_turns(turns, plans).orderBy("conv_id", "position").collect():
        texts.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    return {r["conv_id"]: (r, texts.get(r["conv_id"], [])) for r in plans.collect()}


def test_random_conversations_are_repaired_at_least_cost(spark):
    draw = random.Random(3)
    given = {
        conv: [(draw.choice(["user", "user", "assistant", "assistant", "system", "tool", ""]), draw.choice(["Yes.", "No!", "cut", "", " \n", "Why? ", "and"])) for _ in range(draw.randint(1, 9))]
        for conv in range(400)
    }
    rows = [(conv, turn, role, text) for conv, turns in given.items() for turn, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    found = repaired(spark, rows)
    assert len(found) == len(given)
    for conv, turns in given.items():
        faults, cost, edits, out = plain_repair(turns)
        row, texts = found[conv]
        assert [row["blank"], row["duplicate"], row["truncated"]] == faults
        assert (row["cost"], row["audit"], texts) == (cost, edits, out), turns


def test_nulls_gaps_and_repeated_numbers(spark):
    rows = [
        (1, None, "user", "First."),
        (1, 3, "assistant", "Second."),
        (1, 3, "assistant", "Second."),
        (1, 7, None, "Third."),
        (2, None, "user", None),
        (None, 1, "user", "Belongs nowhere."),
    ]
    found = repaired(spark, rows)
    assert sorted(found) == [1, 2]
    row, texts = found[1]
    assert (row["gaps"], row["blank"], row["duplicate"], row["truncated"], row["illegal"]) == (3, 0, 1, 0, 2)
    assert (row["audit"], texts) == ("KKDD", [("user", "First."), ("assistant", "Second.")])
    row, texts = found[2]
    assert (row["gaps"], row["blank"], row["audit"], texts) == (0, 1, "D", [])


def test_long_conversation_and_extra_columns(spark):
    # Column names that the operator uses itself, and a conversation of 5,000 turns.
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.", "x", "y") for i in range(5_001)]
    row, texts = repaired(spark, rows, SCHEMA + ", audit string, conv string")[1]
    assert row["cost"] == 3 and row["audit"] == "K" * 5_001 + "I"
    assert texts[:2] == [("user", "Turn 0."), ("assistant", "Turn 1.")] and texts[-1] == ("assistant", "")


def test_empty_table(spark):
    assert repaired(spark, []) == {}


def test_one_signature_of_all_is_spread(spark):
    ids = spark.range(6_000).withColumnRenamed("id", "conv_id")
    turns = ids.selectExpr("*", "0L as turn", "'user' as role", "'Hi.' as text").union(ids.selectExpr("*", "1L", "'assistant'", "'Hello.'"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so few rows would else share a task
    try:
        plans = plan_repairs(conversation_faults(turns))
        sizes = [r["count"] for r in plans.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(sizes) == 6_000 and max(sizes) < 3_000
