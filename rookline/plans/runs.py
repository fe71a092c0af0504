"""Run-by-run jobs: silver extended by new runs, its log, differences between runs, and the daily refresh.

Between calls, silver is kept as three tables with one row per player or username: the
best profile of each player and username, the newest stats of each username, and the
silver rows. New runs are merged into the buckets of these that they touch, without
rereading the history behind them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rookline.plans.crawl import effective_runs
from rookline.plans.gold import country_summary, publish_gold
from rookline.plans.silver import clean_profiles, flatten_stats, players_silver
from rookline.plans.timeline import PROFILE_ROW, STATS_ROW, profile_versions, silver_versions, stats_versions, version_counts
from rookline.schemas import PROFILE, SILVER, SILVER_COLUMNS, STATS_SNAPSHOT
from rookline.sources import buckets_in, read_buckets, read_table, scan_json, scan_parquet, scan_written, work_dir, write_buckets, write_json_lines, write_parquet

LOG = "run_id long, inserted long, updated long, players long"
LANDED = "run_id long, run_date date"


def run_ids(profiles: DataFrame, stats: DataFrame) -> list[int]:
    """Every run_id occurring in either table, ascending (one small list of runs)."""
    rows = profiles.select("run_id").union(stats.select("run_id")).distinct().orderBy("run_id").collect()
    return [r[0] for r in rows if r[0] is not None]


def merge_runs(state: str | None, profiles: DataFrame, stats: DataFrame, path: str) -> DataFrame:
    """Write the state tables after ``profiles`` and ``stats`` (with ``at``) below ``path``; return silver versions since.

    ``state`` is the folder of the state before, None for none. Only the buckets of the
    usernames in the new rows, and of the players that bear them, are read and written anew;
    the versions are those of the players in these buckets. Rows of the state are the oldest
    versions. Merging rows that the state already holds changes nothing.
    """
    spark = profiles.sparkSession
    before = lambda name: None if state is None else f"{state}/{name}"
    rows = {"profiles": clean_profiles(profiles, "at").select(*PROFILE_ROW), "stats": flatten_stats(stats, "at").select(*STATS_ROW)}
    names = rows["profiles"].select("username").union(rows["stats"].select("username")).where("username is not null")
    touched = F.col("bucket").isin(buckets_in(names, ["username"]))
    written = {}
    for name, versions in (("profiles", profile_versions), ("stats", stats_versions)):
        held = read_buckets(spark, before(name), rows[name].schema, touched)
        write_parquet(versions(rows[name].union(held)), f"{path}/versions/{name}")
        written[name] = scan_parquet(spark, f"{path}/versions/{name}")
        write_buckets(still_held(written[name]), ["username"], f"{path}/{name}", before(name))
    players = F.col("bucket").isin(buckets_in(written["profiles"], ["player_id"]))
    found = silver_versions(written["profiles"], written["stats"])
    held = read_buckets(spark, before("silver"), still_held(found).schema, players)
    write_parquet(silver_versions(written["profiles"], written["stats"], held), f"{path}/versions/silver")
    versions = scan_parquet(spark, f"{path}/versions/silver")
    write_buckets(still_held(versions), ["player_id"], f"{path}/silver", before("silver"))
    return versions


def still_held(versions: DataFrame) -> DataFrame:
    """The current version of every key, with the step since which it holds as ``at``."""
    return versions.where("until is null").withColumnRenamed("since", "at").drop("until")


def untouched_silver(versions: DataFrame, path: str) -> DataFrame:
    """Silver rows in buckets that the merge into ``path`` left alone, in the form of its ``versions``."""
    schema = still_held(versions).schema
    rows = read_buckets(versions.sparkSession, f"{path}/silver", schema, ~F.col("folder").startswith(f"{path}/"))
    return rows.withColumnRenamed("at", "since").withColumn("until", F.lit(None).cast(versions.schema["until"].dataType)).select(*versions.columns)


def merged_silver(spark: SparkSession, path: str) -> DataFrame:
    """The whole silver table after the merge into ``path``."""
    return read_buckets(spark, f"{path}/silver", SILVER).select(*SILVER_COLUMNS)


def incremental_silver(spark: SparkSession, profiles: DataFrame, stats: DataFrame, folder: str) -> DataFrame:
    """Bring the silver kept in ``folder`` up to the last run, and return its log: per run, players inserted, updated and in all.

    All unfinished runs are merged in one pass, which gives the same log as one run after
    the other. A pass counts once its log is written, the last thing it does: after a stop,
    the next call starts again from the state before. Runs must arrive in ascending order.
    """
    log = scan_written(spark, f"{folder}/*/log", LOG)
    last = log.orderBy(F.desc("run_id")).first()
    if last is not None:
        profiles, stats = (rows.where(F.col("run_id") > last["run_id"]) for rows in (profiles, stats))
    runs = run_ids(profiles, stats)
    if runs:
        path = f"{folder}/{runs[-1]}"
        state = f"{folder}/{last['run_id']}" if last is not None else None
        versions = merge_runs(state, *(rows.where(F.col("run_id").isNotNull()).withColumn("at", F.col("run_id")) for rows in (profiles, stats)), path)
        every = spark.createDataFrame([(r,) for r in runs], "run_id long")
        counts = every.join(version_counts(versions), every["run_id"] == F.col("at"), "left")
        inserted, updated = (F.coalesce(c, F.lit(0)) for c in ("added", "changed"))
        players = F.sum(inserted).over(Window.orderBy("run_id")) + F.lit(last["players"] if last is not None else 0)  # one row per run
        counts.select("run_id", inserted.alias("inserted"), updated.alias("updated"), players.alias("players")).write.mode("overwrite").parquet(f"{path}/log")
    return scan_written(spark, f"{folder}/*/log", LOG)


def current_silver(spark: SparkSession, folder: str) -> DataFrame:
    """The silver table after the last run in the log of ``folder``."""
    last = scan_written(spark, f"{folder}/*/log", LOG).agg(F.max("run_id")).first()[0]
    return merged_silver(spark, f"{folder}/{last}")


def silver_upsert_merge(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """Merge run R (default: the latest run) into the silver of all earlier runs, and return it.

    The earlier silver is built on the first call and kept; merging a run twice changes nothing.
    """
    profiles, stats = read_table(spark, root, "profiles"), read_table(spark, root, "stats_snapshots")
    if run_id is None:
        run_id = read_table(spark, root, "crawl_runs").agg(F.max("run_id")).first()[0]
    folder = work_dir(spark, f"silver_merge/{run_id}", root)
    for upto in (F.col("run_id") < run_id, F.col("run_id") <= run_id):
        incremental_silver(spark, profiles.where(upto), stats.where(upto), folder)
    return current_silver(spark, folder)


def incremental_silver_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Log of inserts and updates per run; later calls process only runs that came since."""
    return incremental_silver(spark, read_table(spark, root, "profiles"), read_table(spark, root, "stats_snapshots"), work_dir(spark, "incremental_silver", root))


def gold_as_of(profiles: DataFrame, stats: DataFrame, run_id: int) -> DataFrame:
    return country_summary(players_silver(profiles.where(F.col("run_id") <= run_id), stats.where(F.col("run_id") <= run_id)))


def gold_snapshot_diff(profiles: DataFrame, stats: DataFrame, run_a: int, run_b: int) -> DataFrame:
    """Countries added, removed or changed in the summary between runs A and B."""
    a = gold_as_of(profiles, stats, run_a)
    b = gold_as_of(profiles, stats, run_b)
    cols = [c for c in a.columns if c != "country"]
    a2 = a.select("country", F.struct(*cols).alias("_a"))
    b2 = b.select("country", F.struct(*cols).alias("_b"))
    j = a2.join(b2, "country", "full_outer")
    change = (
        F.when(F.col("_a").isNull(), F.lit("added"))
        .when(F.col("_b").isNull(), F.lit("removed"))
        .when(~F.col("_a").eqNullSafe(F.col("_b")), F.lit("changed"))
    )
    return j.select(
        "country",
        change.alias("change"),
        F.col("_a.total_players").alias("old_total_players"),
        F.col("_b.total_players").alias("new_total_players"),
        F.col("_a.avg_blitz_rating").alias("old_avg_blitz_rating"),
        F.col("_b.avg_blitz_rating").alias("new_avg_blitz_rating"),
        F.col("_a.top_player_name").alias("old_top_player_name"),
        F.col("_b.top_player_name").alias("new_top_player_name"),
    ).where(F.col("change").isNotNull())


def gold_snapshot_diff_job(spark: SparkSession, root: str) -> DataFrame:
    """Diff between the second-latest and the latest crawl run."""
    last_two = read_table(spark, root, "crawl_runs").select("run_id").orderBy(F.col("run_id").desc()).limit(2).collect()
    run_b, run_a = last_two[0][0], last_two[-1][0]
    return gold_snapshot_diff(read_table(spark, root, "profiles"), read_table(spark, root, "stats_snapshots"), run_a, run_b)


def stale_dedup_audit(profiles: DataFrame, stats: DataFrame) -> DataFrame:
    """Players whose joined rows carry two or more distinct blitz ratings.

    Distinct joined rows are counted without materialising the join: per
    (player, username) the distinct profile rows times the distinct stats
    rows of that username.
    """
    p = profiles.where(F.col("player_id").isNotNull() & F.col("username").isNotNull()).distinct()
    s = stats.where(F.col("username").isNotNull()).distinct()
    p_counts = p.groupBy("player_id", "username").agg(F.count(F.lit(1)).alias("_np"))
    s_counts = s.groupBy("username").agg(F.count(F.lit(1)).alias("_ns"))
    s_ratings = s.select("username", F.col("chess_blitz.last.rating").alias("rating")).where(F.col("rating").isNotNull()).distinct()
    candidates = p_counts.join(s_counts, "username").groupBy("player_id").agg(F.sum(F.col("_np") * F.col("_ns")).cast("long").alias("candidates"))
    ratings = (
        p_counts.select("player_id", "username")
        .join(s_ratings, "username")
        .select("player_id", "rating")
        .distinct()
        .groupBy("player_id")
        .agg(
            F.count(F.lit(1)).alias("distinct_ratings"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        .where(F.col("distinct_ratings") >= 2)
    )
    chosen = players_silver(profiles, stats).select("player_id", F.col("blitz_lastRating").alias("newest_rating"))
    return ratings.join(candidates, "player_id").join(chosen, "player_id", "left").select(
        "player_id", "candidates", "distinct_ratings", "newest_rating", "min_rating", "max_rating"
    )


def stale_dedup_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return stale_dedup_audit(read_table(spark, root, "profiles"), read_table(spark, root, "stats_snapshots"))


def counted_runs(crawl_runs: DataFrame, run_date) -> DataFrame:
    """The run ids that count for dates up to ``run_date`` (reruns replace stops)."""
    return effective_runs(crawl_runs.where(F.col("run_date") <= F.lit(run_date))).select("run_id", "run_date")


def daily_refresh(
    spark: SparkSession,
    tables_root: str,
    output_root: str,
    run_date=None,
    backfill: bool = False,
) -> DataFrame:
    """Land, build silver and gold, and publish for one run date.

    Configuration is validated before any work. Bronze is JSON Lines
    partitioned by run date; only the folder of D is replaced, and it is replaced
    whole, so a stopped run leaves nothing behind even if its rerun landed no rows.
    ``backfill`` first lands the earlier dates that the output folder lacks, or holds from a run that
    no longer counts. Silver is overwritten whole from the runs that count. Gold is written to a folder
    of its own before the table points to it, so readers always find whole files.
    """
    if not tables_root or not output_root:
        raise ValueError("tables_root and output_root must both be configured")
    runs = read_table(spark, tables_root, "crawl_runs")
    if run_date is None:
        run_date = runs.agg(F.max("run_date")).first()[0]
    counted = counted_runs(runs, run_date)
    out = output_root.rstrip("/")
    landed = scan_written(spark, f"{out}/bronze/landed", LANDED)
    due = counted.join(landed, ["run_id", "run_date"], "left_anti") if backfill else counted.where("false")
    due = [tuple(r) for r in due.where(F.col("run_date") != F.lit(run_date)).select("run_id", "run_date").collect()]  # one small row per date
    for table, layer in (("profiles", "profiles"), ("stats_snapshots", "stats")):
        rows = read_table(spark, tables_root, table)
        if due:
            earlier = rows.join(F.broadcast(spark.createDataFrame(due, LANDED)), "run_id")
            write_json_lines(earlier, f"{out}/bronze/{layer}", partition_by=["run_date"])
        today = rows.join(counted.where(F.col("run_date") == F.lit(run_date)).select("run_id"), "run_id", "left_semi")
        write_json_lines(today, f"{out}/bronze/{layer}/run_date={run_date}", whole=True)
    done = counted.where(F.col("run_date") == F.lit(run_date)).select("run_id", "run_date").union(spark.createDataFrame(due, LANDED))
    done.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(f"{out}/bronze/landed")
    counted_ids = counted.select("run_id")
    bronze_profiles = scan_json(spark, f"{out}/bronze/profiles", _with_run_date(PROFILE), "lines").join(counted_ids, "run_id", "left_semi")
    bronze_stats = scan_json(spark, f"{out}/bronze/stats", _with_run_date(STATS_SNAPSHOT), "lines").join(counted_ids, "run_id", "left_semi")
    write_parquet(players_silver(bronze_profiles, bronze_stats), f"{out}/silver/players")
    gold = f"{out}/gold/run_date={run_date}/{uuid.uuid4().hex}"
    write_parquet(country_summary(scan_parquet(spark, f"{out}/silver/players")), gold)
    return publish_gold(spark, gold)


def _with_run_date(schema):
    return T.StructType(list(schema.fields) + [T.StructField("run_date", T.DateType())])


def daily_refresh_run(spark: SparkSession, root: str) -> DataFrame:
    """Daily refresh for the latest run date over the tables under ``root``; dates landed by earlier calls stay."""
    return daily_refresh(spark, root, work_dir(spark, "daily", root), backfill=True)
