"""Silver and gold as they stood at every step, a crawl run or a date, in one pass.

The silver row of a player only changes when a better one arrives. For one username,
the best row joins its newest stats to its best profile, and each of these is a
running best of its own. So both tables are first cut to the steps at which they
improve, then joined where these periods overlap, and the running best of the joined
rows gives every version of every silver row, with the steps between which it held.

Current versions are all that later steps need of earlier ones. Given as input
again, they continue the timeline without the history behind them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookline.operators import Order, asc, desc, order_key
from rookline.plans.crawl import effective_runs
from rookline.plans.gold import country_summary
from rookline.plans.silver import clean_profiles, flatten_stats, silver_order
from rookline.schemas import GOLD, GOLD_COLUMNS, PROFILE_OUTPUT_COLUMNS, SILVER_COLUMNS, STATS_OUTPUT_COLUMNS
from rookline.sources import read_table, scan_written, work_dir

FETCH_ORDER = ["_last_online_epoch", "_fetched_micros"]
PROFILE_ROW = [*PROFILE_OUTPUT_COLUMNS, *FETCH_ORDER, "at"]
SILVER_ROW = [*SILVER_COLUMNS, "snapshot_time", *FETCH_ORDER, "at"]
STATS_ROW = ["username", "snapshot_time", *STATS_OUTPUT_COLUMNS, "at"]


def best_so_far(rows: DataFrame, keys: Sequence[str], orders: Sequence[Order], columns: Sequence[str]) -> DataFrame:
    """Every row that was the best of its key when it came, from ``since`` until the step ``until``.

    Steps are in the column ``at``. Rows are reduced to one per key and step first, so a
    key with very many rows is spread over tasks and a window sees one row per step.
    ``until`` is null for the version that still holds.
    """
    best = F.min(F.struct(order_key(orders).alias("order"), F.struct(*columns).alias("row")))
    per_step = rows.groupBy(*keys, "at").agg(best.alias("best"))
    steps = Window.partitionBy(*keys).orderBy("at")
    before = F.min("best.order").over(steps.rowsBetween(Window.unboundedPreceding, -1))
    better = per_step.withColumn("before", before).where("before is null or best.order < before")
    return better.select(*keys, *[F.col(f"best.row.{c}") for c in columns], F.col("at").alias("since"), F.lead("at").over(steps).alias("until"))


def profile_versions(rows: DataFrame) -> DataFrame:
    """The best profile of every player and username over time; ``rows`` are clean profiles with ``at``."""
    orders = [desc(c) for c in FETCH_ORDER] + [asc(c) for c in PROFILE_OUTPUT_COLUMNS]
    columns = [c for c in PROFILE_ROW if c not in ("player_id", "username", "at")]
    return best_so_far(rows.where(F.col("username").isNotNull()), ["player_id", "username"], orders, columns)


def stats_versions(rows: DataFrame) -> DataFrame:
    """The newest stats of every username over time; ``rows`` are flat stats with ``at``."""
    orders = [desc("snapshot_time")] + [asc(c) for c in STATS_OUTPUT_COLUMNS]
    return best_so_far(rows.where(F.col("username").isNotNull()), ["username"], orders, [c for c in STATS_ROW if c not in ("username", "at")])


def silver_versions(profiles: DataFrame, stats: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """Every version of every silver row, from the results of ``profile_versions`` and ``stats_versions``.

    ``held`` are silver rows (``SILVER_ROW``) that held before the oldest of these.
    """
    p = profiles.withColumnsRenamed({"since": "_from", "until": "_to"})
    overlap = (F.col("_to").isNull() | (F.col("since") < F.col("_to"))) & (F.col("until").isNull() | (F.col("_from") < F.col("until")))
    joined = p.join(stats, "username").where(overlap).withColumn("at", F.greatest("_from", "since")).select(*SILVER_ROW)
    rows = joined if held is None else joined.union(held.select(*SILVER_ROW))
    return best_so_far(rows, ["player_id"], silver_order(), [c for c in SILVER_ROW if c not in ("player_id", "at")])


def silver_timeline(profiles: DataFrame, stats: DataFrame) -> DataFrame:
    """Silver versions from landed profiles and stats that carry their step in ``at``."""
    return silver_versions(profile_versions(clean_profiles(profiles, "at")), stats_versions(flatten_stats(stats, "at")))


def silver_at(versions: DataFrame, steps: Sequence) -> DataFrame:
    """The silver rows that held at each of ``steps``, which is named in ``at``."""
    if not steps:
        return versions.withColumn("at", F.col("since")).where("false").select("at", *SILVER_COLUMNS)
    holds = lambda step: (step >= F.col("since")) & (F.col("until").isNull() | (step < F.col("until")))
    return versions.select(F.explode(F.filter(F.array(*map(F.lit, steps)), holds)).alias("at"), *SILVER_COLUMNS)


def version_counts(versions: DataFrame) -> DataFrame:
    """Per step: players that came (``added``) and players whose silver row got other values (``changed``)."""
    row = F.struct(*SILVER_COLUMNS)
    before = F.lag(row).over(Window.partitionBy("player_id").orderBy("since"))
    counted = versions.select(F.col("since").alias("at"), row.alias("row"), before.alias("before"))
    return counted.groupBy("at").agg(
        F.count_if(F.col("before").isNull()).alias("added"), F.count_if(F.col("before").isNotNull() & (F.col("before") != F.col("row"))).alias("changed")
    )


def with_step(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows of the runs that count, with their run's date as ``at``."""
    return rows.join(runs.select("run_id", F.col("run_date").alias("at")), "run_id")


def extend_country_history(spark: SparkSession, tables: str, path: str, run_dates: Sequence | None = None) -> DataFrame:
    """Add country summaries of ``run_dates`` to the history under ``path``, partitioned by date.

    Without ``run_dates``, the dates that it lacks are added and the newest one is done
    anew, since its run may have gone on. Partitions of other dates are not touched. A date
    rests on the rows of runs that count up to it. Returns the whole history.
    """
    runs = effective_runs(read_table(spark, tables, "crawl_runs"))
    schema = country_history_schema()
    if run_dates is None:
        known = {r[0] for r in scan_written(spark, path, schema).select("run_date").distinct().collect()}
        every = sorted(r[0] for r in runs.select("run_date").collect())  # one small row per crawl
        run_dates = [d for d in every if d not in known or d == every[-1]]
    if run_dates:
        upto = runs.where(F.col("run_date") <= F.lit(max(run_dates)))
        versions = silver_timeline(*(with_step(read_table(spark, tables, t), upto) for t in ("profiles", "stats_snapshots")))
        found = country_summary(silver_at(versions, run_dates), "at").withColumnRenamed("at", "run_date")
        found.hint("rebalance", "run_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(path)
    return scan_written(spark, path, schema).select("run_date", *GOLD_COLUMNS)


def country_history_schema() -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in GOLD) + ", run_date date"


def country_summary_by_run_date(spark: SparkSession, root: str) -> DataFrame:
    """Country summary as of every run date, kept in a table that later calls extend."""
    return extend_country_history(spark, root, work_dir(spark, "country_history", root))


def country_leader_history(spark: SparkSession, root: str) -> DataFrame:
    """Leader of every country as of each crawl run, and whether another player led at the run before."""
    runs = sorted(r[0] for r in read_table(spark, root, "crawl_runs").select("run_id").collect())  # one small row per crawl
    rows = (read_table(spark, root, t).withColumn("at", F.col("run_id")) for t in ("profiles", "stats_snapshots"))
    leaders = country_summary(silver_at(silver_timeline(*rows), runs), "at")
    earlier = Window.partitionBy("country").orderBy("at")
    place = F.array_position(F.array(*map(F.lit, runs)), F.col("at"))
    # A country whose last player moved away has no leader until another comes.
    led_before = F.coalesce(F.lag("place").over(earlier) == F.col("place") - 1, F.lit(False))
    changed = ~led_before | ~F.lag("top_player_name").over(earlier).eqNullSafe(F.col("top_player_name"))
    leaders = leaders.withColumn("place", place)
    return leaders.select(F.col("at").alias("run_id"), "country", "top_player_name", "top_player_elo", changed.alias("changed"))
