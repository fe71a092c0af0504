"""Repair of conversations whose turns are missing, repeated, cut short or out of order.

A sound conversation is empty, or has an optional system turn and then pairs of a
user's and an assistant's turn. Each turn is written as one symbol for its role and
fault, so a conversation becomes a short signature. What a repair costs from some
turn on depends only on the rest of the signature. Signatures are therefore sorted
from their ends: conversations that end alike are neighbours and share the nodes of
one automaton, and the cheapest repairs are worked out once per node and state.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rookline.llm.texts import arrow_types

WHITE_SPACE = " \t\n\v\f\r"
ENDINGS = (".", "!", "?")

#: Costs of the edits; keeping a sound turn is free.
REROLE, DELETE, INSERT, COMPLETE = 3, 4, 3, 3
#: Where each role leads: from the start (0), after a system (1), a user (2) or an assistant (3) turn.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: Inserted turns that complete a conversation which ends in each state.
MISSING = ("", "II", "I", "")
#: Symbols: a blank or repeated turn; otherwise the role's initial, or OTHER, in upper case if cut short.
VOID, OTHER = "d", "x"
#: Characters that order texts; a hash orders those that begin alike.
TIE_CHARS = 40
#: Symbols at the end of a signature that decide which task works on it.
RANGE_SYMBOLS = 64


class Node(NamedTuple):
    """What the rest of a conversation costs from each state of the grammar.

    ``costs`` are relative to the cheapest. ``steps`` hold the edits up to and
    including the next turn, and the state after them. ``ranks`` order the states by the
    whole text of their edits.
    """

    costs: tuple[int, ...]
    ranks: tuple[int, ...]
    steps: tuple[tuple[str, int], ...]


END = Node(tuple(INSERT * len(m) for m in MISSING), tuple(sorted(set(MISSING)).index(m) for m in MISSING), ())


@cache
def node_before(symbol: str, costs: tuple[int, ...], ranks: tuple[int, ...]) -> tuple[int, Node]:
    """The node of a turn from that of the turn after it, and by how much its least cost is higher.

    Nodes are relative, so there are only a few, whatever the number of conversations.
    """

    def edits(state: int) -> Iterator[tuple[int, str, int]]:
        yield DELETE, "D", state
        if symbol != VOID:
            more = COMPLETE if symbol.isupper() else 0
            for role, to in NEXT[state].items():
                if role == symbol.lower():
                    yield more, "K", to
                if role in "ua":
                    yield REROLE + more, "R", to

    def inserts(state: int) -> Iterator[tuple[int, str, int]]:
        yield 0, "", state
        for i in (1, 2):  # two turns lead from any state to any other that can be reached
            state = next(to for role, to in NEXT[state].items() if role in "ua")
            yield INSERT * i, "I" * i, state

    best = []
    for start in range(len(NEXT)):
        options = ((a + b + costs[to], i + e, ranks[to], to) for a, i, mid in inserts(start) for b, e, to in edits(mid))
        best.append(min(options))
    least = min(b[0] for b in best)
    texts = sorted({b[1:3] for b in best})
    return least, Node(tuple(b[0] - least for b in best), tuple(texts.index(b[1:3]) for b in best), tuple((b[1], b[3]) for b in best))


class RepairPlanner:
    """Cheapest repairs of signatures; each shares the nodes of its end with the signature before it.

    Edits are the initials of keep, rerole, delete and insert. Among the cheapest, the
    first in alphabetical order is taken.
    """

    def __init__(self) -> None:
        self.last, self.path, self.total = "", [END], [0]

    def plan(self, signature: str) -> tuple[int, str]:
        """Cost and edits."""
        backwards = signature[::-1]
        shared = next((i for i, (a, b) in enumerate(zip(self.last, backwards)) if a != b), min(len(self.last), len(backwards)))
        del self.path[shared + 1 :], self.total[shared + 1 :]
        for symbol in backwards[shared:]:
            more, node = node_before(symbol, self.path[-1].costs, self.path[-1].ranks)
            self.path.append(node)
            self.total.append(self.total[-1] + more)
        self.last, state, edits = backwards, 0, []
        for node in self.path[:0:-1]:
            step, state = node.steps[state]
            edits.append(step)
        return self.total[-1] + self.path[-1].costs[0], "".join(edits) + MISSING[state]


def _clean(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """The four columns under fixed names. ``tie`` orders turns of one number and role by their texts."""
    rows = turns.where(F.col(conv).isNotNull()).select(
        F.col(conv).alias("conv"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text), F.lit(" ")).alias("text"),
    )
    return rows.withColumn("tie", F.struct(F.left("text", F.lit(TIE_CHARS)).alias("head"), F.xxhash64("text").alias("rest")))


def conversation_faults(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its ``signature`` and how often each fault occurs.

    Turns are taken by number, null first; those of one number by role and text. A turn counts
    once: as ``blank`` without any visible character, else as ``duplicate`` if role and
    text stood earlier in the conversation, else as ``truncated`` if it does not end in
    one of ``. ! ?``. ``illegal`` counts neighbours whose roles cannot follow each other,
    ``gaps`` the numbers missing between the smallest and the largest. A null role or
    text counts as one space. Rows without a conversation are left out.

    Texts stay where they are: only digests and symbols are shuffled.
    """
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    small = (
        _clean(turns, conv, turn, role, text)
        .select("conv", "turn", "role", "tie", F.sha2("text", 256).alias("digest"), end.alias("end"), F.left("role", F.lit(1)).alias("initial"))
        .repartition("conv")
    )
    seen = F.row_number().over(Window.partitionBy("conv", "role", "digest").orderBy(F.col("turn").asc_nulls_first())) > 1
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "role", "tie", "seen")
    fault = F.when(F.col("end") == "", "blank").when(F.col("seen"), "duplicate").when(~F.col("end").isin(*ENDINGS), "truncated")
    pair = F.concat(F.lag("initial").over(order), "initial")
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise(OTHER)
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), VOID).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    rows = small.withColumn("seen", seen).select(
        "conv",
        "turn",
        "initial",
        fault.alias("fault"),
        F.row_number().over(order).alias("at"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"),
        (~pair.isin("su", "ua", "au")).alias("illegal"),
    )
    count = lambda name: F.count_if(F.col("fault") == name).alias(name)
    found = rows.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
        count("blank"),
        count("duplicate"),
        count("truncated"),
        F.count_if("illegal").alias("illegal"),
        F.array_sort(F.collect_list(F.struct("at", symbol.alias("symbol")))).alias("symbols"),
    )
    return found.select(F.col("conv").alias(conv), "gaps", "blank", "duplicate", "truncated", "illegal", F.array_join("symbols.symbol", "").alias("signature"))


def plan_repairs(faults: DataFrame, conv: str = "conv_id") -> DataFrame:
    """``faults`` with the ``cost`` and ``audit`` of the cheapest repair of each signature.

    Signatures are cut into ranges by their ends, and then by conversation, so that even
    one signature shared by very many conversations is spread over tasks. A task keeps
    only the nodes of the signature it is at.
    """
    schema = StructType([*faults.schema.fields, StructField("cost", LongType()), StructField("audit", StringType())])
    place = faults.schema.names.index("signature")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planner = RepairPlanner()
        for batch in batches:
            found = [planner.plan(s) for s in batch.column(place).to_pylist()]
            columns = [pa.array([c for c, _ in found], pa.int64()), pa.array([a for _, a in found], pa.string())]
            yield pa.RecordBatch.from_arrays(batch.columns + columns, names=schema.names)

    end = F.reverse(F.right("signature", F.lit(RANGE_SYMBOLS)))
    return faults.repartitionByRange(end, F.col(conv)).sortWithinPartitions(F.reverse("signature")).mapInArrow(run, schema)


def repaired_turns(
    turns: DataFrame, plans: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The turns of every conversation after the edits in its ``audit``: ``conv``, ``position`` (from 1), ``edit``, ``role``, ``text``.

    Kept turns keep role and text, also those cut short; inserted ones are empty. All turns
    of a conversation stand in one partition in their order, and pass through a few at a time.
    """
    rows = _clean(turns, conv, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    nothing = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "role", "text", "tie")]
    joined = rows.union(plans.select(F.col(conv).alias("conv"), *nothing, "audit")).repartition("conv")
    # The plan of a conversation comes before its turns.
    joined = joined.sortWithinPartitions("conv", F.col("audit").asc_nulls_last(), F.col("turn").asc_nulls_first(), "role", "tie")
    schema = StructType(
        [
            StructField(conv, turns.schema[conv].dataType),
            StructField("position", LongType()),
            StructField("edit", StringType()),
            StructField("role", StringType()),
            StructField("text", StringType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = arrow_types(schema)
        of, edits, at, position, last = None, "", 0, 0, ""
        out: list[tuple] = []

        def emit(edit: str, role: str | None, text: str) -> None:
            nonlocal position, last
            position, last = position + 1, role or ("assistant" if last[:1] == "u" else "user")
            out.append((of, position, edit, last, text))

        def insert() -> None:
            nonlocal at
            while edits[at : at + 1] == "I":
                emit("I", None, "")
                at += 1

        def flush() -> pa.RecordBatch:
            columns = zip(*out) if out else [[]] * len(types)
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=schema.names)
            out.clear()
            return batch

        for batch in batches:
            for key, role, text, audit in zip(*(batch.column(c).to_pylist() for c in ("conv", "role", "text", "audit"))):
                if audit is not None:
                    insert()  # what the last conversation lacks at its end
                    of, edits, at, position, last = key, audit, 0, 0, ""
                    continue
                insert()
                if edits[at] != "D":
                    emit(edits[at], role if edits[at] == "K" else None, text)
                at += 1
            yield flush()
        insert()
        yield flush()

    return joined.mapInArrow(run, schema)
