"""Connected components of very large graphs by randomised contraction."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookline.sources import stored


def connected_components(edges: DataFrame, seed: int = 17) -> DataFrame:
    """Component of every node that an edge names.

    ``edges`` has two long columns, in any direction and with repeats; rows with
    a null end are ignored. Returns ``node`` and ``component``, the smallest node
    of its component.

    In each round every node joins the neighbour (or itself) that comes first in
    an order drawn for the round, and edges are rewritten between the joined
    nodes. The graph shrinks by a constant factor on average, so total work is in
    proportion to the edges and there is no limit on rounds. A round is a plain
    minimum per node, which pre-aggregates, so a node with very many edges is
    reduced inside every task.
    """
    spark = edges.sparkSession
    draw = random.Random(seed)
    a, b = edges.columns
    given = stored(
        edges.where(F.col(a).isNotNull() & F.col(b).isNotNull())
        .select(F.least(a, b).cast("long").alias("a"), F.greatest(a, b).cast("long").alias("b"))
        .distinct(),
        "edges",
    )
    alone = given.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("to"))
    left = given.where("a < b")
    steps = []
    while not left.isEmpty():
        order = F.lit(draw.getrandbits(63))
        ends = left.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        first = F.least(F.min(F.col("b").bitwiseXOR(order)), F.col("a").bitwiseXOR(order)).bitwiseXOR(order)
        joined = stored(ends.groupBy("a").agg(first.alias("to")).withColumnRenamed("a", "node"), "joined")
        steps.append(joined)
        left = stored(
            left.join(joined.select(F.col("node").alias("a"), F.col("to").alias("ta")), "a")
            .join(joined.select(F.col("node").alias("b"), F.col("to").alias("tb")), "b")
            .where(F.col("ta") != F.col("tb"))
            .select(F.least("ta", "tb").alias("a"), F.greatest("ta", "tb").alias("b"))
            .distinct(),
            "edges",
        )
    if not steps:
        return alone.select("node", F.col("to").alias("component"))
    labels = steps[0]
    for step in steps[1:]:
        labels = labels.join(step.select(F.col("node").alias("to"), F.col("to").alias("next")), "to", "left").select(
            "node", F.coalesce("next", "to").alias("to")
        )
    labels = stored(labels.union(alone.join(steps[0], "node", "left_anti")), "labels")
    smallest = stored(labels.groupBy("to").agg(F.min("node").alias("component")), "smallest")
    return labels.join(smallest, "to").select("node", "component")
