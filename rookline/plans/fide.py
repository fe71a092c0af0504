"""Official ratings estimated from online ratings, by cross-fitted least squares.

Players fall into groups by a hash of their name. The estimate of a player uses only
the known official ratings of the other groups, so no one's own rating reaches their
estimate. All that a fit needs are sums over the players of each group, which one
aggregate gives; only these few numbers come to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.functions import snapshot_time
from rookline.operators import asc, desc, pick_one
from rookline.plans.history import latest_snapshot_per_player
from rookline.schemas import TITLE_CODES
from rookline.sources import read_table, stored

GROUPS = 10
#: Ratings are taken relative to this value, which is also the estimate if nothing is known.
MIDDLE = 2200
#: Ratings outside of these bounds are faulty and count as missing.
LEAST, MOST = 100, 4000
#: Strength of the pull towards zero of every weight, in players.
RIDGE = 1.0

RATINGS = ["blitz_last", "rapid_last", "bullet_last"]


def _inputs() -> dict[str, Column]:
    """Whole numbers, so that sums are exact whatever their order."""
    usable = lambda c: F.coalesce(F.col(c).between(LEAST, MOST), F.lit(False))
    found = {"one": F.lit(1)}
    for c in RATINGS:
        found |= {c: F.when(usable(c), F.col(c) - MIDDLE).otherwise(0), f"no_{c}": (~usable(c)).cast("int")}
    return found | {f"is_{t}": F.coalesce(F.col("roster_title") == t, F.lit(False)).cast("int") for t in TITLE_CODES}


def fide_rating_estimate(stats: DataFrame) -> DataFrame:
    """Per username, ``known_fide`` of its newest snapshot, null if absent, and ``estimated_fide``, never null.

    A player without any online rating is estimated from the title of their roster.
    """
    timed = stats.select("username", "roster_title", "run_id", snapshot_time().alias("at"))
    titles = pick_one(timed, ["username"], [desc("at"), desc("run_id"), asc("roster_title")], ["roster_title"])
    inputs = _inputs()
    rows = latest_snapshot_per_player(stats).join(titles, "username")
    group = F.pmod(F.xxhash64("username"), F.lit(GROUPS)).cast("int")
    rows = stored(rows.select("username", F.col("fide").alias("known_fide"), group.alias("group"), *[c.cast("long").alias(n) for n, c in inputs.items()]), "fide-inputs")

    names = list(inputs)
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    known = rows.where(F.col("known_fide").between(LEAST, MOST))
    sums = [F.sum(F.col(names[i]) * F.col(names[j])) for i, j in pairs] + [F.sum(F.col(n) * (F.col("known_fide") - MIDDLE)) for n in names]
    squares, products = np.zeros((GROUPS, len(names), len(names))), np.zeros((GROUPS, len(names)))
    for found in known.groupBy("group").agg(*sums).collect():  # one row per group
        g, values = found[0], found[1:]
        for (i, j), value in zip(pairs, values):
            squares[g, i, j] = squares[g, j, i] = value
        products[g] = values[len(pairs) :]
    weights = []
    for g in range(GROUPS):
        others = [o for o in range(GROUPS) if o != g]
        weights.append(np.linalg.solve(squares[others].sum(axis=0) + RIDGE * np.eye(len(names)), products[others].sum(axis=0)))
    of_group = F.array(*[F.array(*map(F.lit, w.tolist())) for w in weights])[F.col("group")]
    estimate = sum((F.col(n) * F.col("weights")[i] for i, n in enumerate(names)), F.lit(float(MIDDLE)))
    return rows.withColumn("weights", of_group).select("username", "known_fide", estimate.alias("estimated_fide"))


def fide_rating_estimate_job(spark: SparkSession, root: str) -> DataFrame:
    return fide_rating_estimate(read_table(spark, root, "stats_snapshots"))
