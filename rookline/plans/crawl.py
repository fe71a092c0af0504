"""Crawl bookkeeping: roster lists, run choice, coverage and request outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookline.functions import is_blank, snapshot_time
from rookline.operators import nearest_rank_quantiles
from rookline.sources import read_table


def roster_members(roster_docs: DataFrame) -> DataFrame:
    """One row per listed username with its 1-based position; empty lists give none."""
    exploded = roster_docs.select("doc_id", "run_id", "roster_title", F.posexplode("players").alias("_pos", "username"))
    return exploded.select("doc_id", (F.col("_pos") + 1).cast("int").alias("position"), "run_id", "roster_title", "username")


def players_in_multiple_rosters(members: DataFrame) -> DataFrame:
    """Usernames listed under two or more titles in the same run."""
    pairs = members.where(F.col("username").isNotNull()).select("run_id", "username", "roster_title").distinct()
    grouped = pairs.groupBy("run_id", "username").agg(F.sort_array(F.collect_list("roster_title")).alias("titles"))
    return grouped.where(F.size("titles") >= 2).select("run_id", "username", "titles", F.size("titles").cast("int").alias("n_titles"))


def _roster_sets(roster_docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    groups = roster_docs.select("run_id", "roster_title").distinct()
    sets = roster_members(roster_docs).where(F.col("username").isNotNull()).select("run_id", "roster_title", "username").distinct()
    return groups, sets


def roster_profile_gaps(roster_docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per run and roster title: listed usernames, those with a profile that run, and the rest."""
    groups, sets = _roster_sets(roster_docs)
    fetched_names = profiles.where(F.col("username").isNotNull()).select("run_id", "username").distinct().withColumn("_hit", F.lit(1))
    flagged = sets.join(fetched_names, ["run_id", "username"], "left")
    counts = flagged.groupBy("run_id", "roster_title").agg(
        F.count(F.lit(1)).alias("listed"), F.count("_hit").alias("fetched")
    )
    joined = groups.join(counts, ["run_id", "roster_title"], "left")
    listed = F.coalesce(F.col("listed"), F.lit(0)).cast("long")
    fetched = F.coalesce(F.col("fetched"), F.lit(0)).cast("long")
    return joined.select("run_id", "roster_title", listed.alias("listed"), fetched.alias("fetched"), (listed - fetched).alias("missing"))


def roster_churn(roster_docs: DataFrame) -> DataFrame:
    """Members joining and leaving each title's roster between consecutive runs."""
    groups, sets = _roster_sets(roster_docs)
    # One row per (title, run with a roster): few, so a window per title is cheap.
    w = Window.partitionBy("roster_title").orderBy("run_id")
    links = groups.select("roster_title", "run_id", F.lag("run_id").over(w).alias("prev_run"), F.lead("run_id").over(w).alias("next_run"))
    members = sets.groupBy("run_id", "roster_title").agg(F.count(F.lit(1)).alias("members"))

    current = sets.join(links, ["run_id", "roster_title"])
    previous = sets.select(F.col("run_id").alias("prev_run"), "roster_title", "username")
    joined = (
        current.join(previous, ["prev_run", "roster_title", "username"], "left_anti")
        .groupBy("run_id", "roster_title")
        .agg(F.count(F.lit(1)).alias("joined"))
    )
    following = sets.select(F.col("run_id").alias("next_run"), "roster_title", "username")
    left = (
        current.where(F.col("next_run").isNotNull())
        .join(following, ["next_run", "roster_title", "username"], "left_anti")
        .groupBy(F.col("next_run").alias("run_id"), "roster_title")
        .agg(F.count(F.lit(1)).alias("left"))
    )
    out = links.join(members, ["run_id", "roster_title"], "left").join(joined, ["run_id", "roster_title"], "left").join(
        left, ["run_id", "roster_title"], "left"
    )
    zero = F.lit(0).cast("long")
    return out.select(
        "run_id",
        "roster_title",
        F.coalesce("members", zero).alias("members"),
        F.coalesce("joined", zero).alias("joined"),
        F.coalesce("left", zero).alias("left"),
    )


def effective_runs(crawl_runs: DataFrame) -> DataFrame:
    """Per run date, the run that counts (latest start, ties to the greater id)."""
    agg = crawl_runs.groupBy("run_date").agg(
        F.max_by(F.struct("run_id", "state", "started_at"), F.struct("started_at", "run_id")).alias("_c"),
        F.sort_array(F.collect_list("run_id")).alias("_all"),
    )
    return agg.select(
        "run_date",
        F.col("_c.run_id").alias("run_id"),
        F.col("_c.state").alias("state"),
        F.col("_c.started_at").alias("started_at"),
        F.filter("_all", lambda r: r != F.col("_c.run_id")).alias("replaced_runs"),
        (F.col("_c.state") == "success").alias("is_complete"),
    )


def rating_history_gaps(profiles: DataFrame, stats: DataFrame) -> DataFrame:
    """Per username, the runs that fetched its profile but landed no stats of it.

    Both tables are reduced to (username, run) pairs in one aggregate, so neither
    repeated rows nor a very active username reach a single task. Usernames
    without a gap are left out.
    """
    fetched = profiles.where(~is_blank("username")).select("username", "run_id", F.lit(True).alias("profiled"))
    landed = stats.select("username", "run_id", F.lit(False).alias("profiled"))
    pairs = fetched.union(landed).groupBy("username", "run_id").agg(
        F.bool_or("profiled").alias("profiled"), F.bool_and("profiled").alias("gap")
    )
    per_name = pairs.where("profiled").groupBy("username").agg(
        F.count(F.lit(1)).alias("profiled_runs"),
        F.count_if("gap").alias("gap_runs"),
        F.array_sort(F.collect_list(F.when(F.col("gap"), F.col("run_id")))).alias("gap_run_ids"),
    )
    return per_name.where("gap_runs > 0")


def stats_coverage_per_run(profiles: DataFrame, stats: DataFrame) -> DataFrame:
    """Share of a run's profiled usernames whose stats landed in the same run."""
    runs = profiles.select("run_id").distinct()
    names = profiles.where(~is_blank("username")).select("run_id", "username").distinct()
    stats_names = stats.select("run_id", "username").distinct().withColumn("_hit", F.lit(1))
    flagged = names.join(stats_names, ["run_id", "username"], "left")
    counts = flagged.groupBy("run_id").agg(F.count(F.lit(1)).alias("profiled"), F.count("_hit").alias("with_stats"))
    joined = runs.join(counts, "run_id", "left")
    profiled = F.coalesce(F.col("profiled"), F.lit(0)).cast("long")
    with_stats = F.coalesce(F.col("with_stats"), F.lit(0)).cast("long")
    return joined.select(
        "run_id",
        profiled.alias("profiled"),
        with_stats.alias("with_stats"),
        F.when(profiled > 0, with_stats / profiled).alias("coverage"),
    )


def run_completeness(
    crawl_runs: DataFrame,
    roster_docs: DataFrame,
    profiles: DataFrame,
    stats: DataFrame,
    responses: DataFrame,
) -> DataFrame:
    """Per crawl run: what it landed in each layer and how many requests failed."""
    starts = crawl_runs.select("run_id", F.unix_seconds("started_at").alias("_start_s"))
    rosters = roster_docs.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("roster_docs"),
        F.sum(F.when(F.col("players").isNull(), 0).otherwise(F.size("players"))).cast("long").alias("roster_entries"),
    )
    prof = profiles.groupBy("run_id").agg(F.count(F.lit(1)).alias("profile_rows"))
    st = (
        stats.select("run_id", snapshot_time("snapshot_ts", "source_file").alias("_t"))
        .join(starts, "run_id", "left")
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("stats_rows"), F.count_if(F.col("_t") < F.col("_start_s")).alias("late_stats_rows"))
    )
    req = responses.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") != 200).alias("failed_requests")
    )
    out = crawl_runs.select("run_id", "run_date", "state", "started_at")
    for part in (rosters, prof, st, req):
        out = out.join(part, "run_id", "left")
    zero = F.lit(0).cast("long")
    counted = ["roster_docs", "roster_entries", "profile_rows", "stats_rows", "late_stats_rows", "requests", "failed_requests"]
    return out.select("run_id", "run_date", "state", "started_at", *[F.coalesce(c, zero).alias(c) for c in counted])


def crawl_request_stats(responses: DataFrame) -> DataFrame:
    """Outcomes and exact nearest-rank latency percentiles per run and endpoint."""
    outcomes = responses.groupBy("run_id", "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == 200).alias("ok"),
        F.count_if(F.col("status").between(400, 499)).alias("client_errors"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
        F.max("elapsed_ms").alias("max_ms"),
    )
    q = nearest_rank_quantiles(responses, ["run_id", "endpoint"], "elapsed_ms", {"p50_ms": 0.5, "p95_ms": 0.95})
    joined = outcomes.join(q, ["run_id", "endpoint"], "left")
    return joined.select(
        "run_id", "endpoint", "requests", "ok", "client_errors", "server_errors",
        F.col("p50_ms").cast("int"), F.col("p95_ms").cast("int"), F.col("max_ms").cast("int"),
    )


def response_latency_approx(responses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate latency percentiles per endpoint (values taken from the data)."""
    agg = responses.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("elapsed_ms", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select("endpoint", "requests", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p50_ms", "p90_ms", "p99_ms"])])


# Entry points over the tables under a folder.


def roster_members_job(spark: SparkSession, root: str) -> DataFrame:
    return roster_members(read_table(spark, root, "roster_docs"))


def players_in_multiple_rosters_job(spark: SparkSession, root: str) -> DataFrame:
    return players_in_multiple_rosters(roster_members(read_table(spark, root, "roster_docs")))


def roster_profile_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return roster_profile_gaps(read_table(spark, root, "roster_docs"), read_table(spark, root, "profiles"))


def roster_churn_job(spark: SparkSession, root: str) -> DataFrame:
    return roster_churn(read_table(spark, root, "roster_docs"))


def effective_runs_job(spark: SparkSession, root: str) -> DataFrame:
    return effective_runs(read_table(spark, root, "crawl_runs"))


def stats_coverage_per_run_job(spark: SparkSession, root: str) -> DataFrame:
    return stats_coverage_per_run(read_table(spark, root, "profiles"), read_table(spark, root, "stats_snapshots"))


def rating_history_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return rating_history_gaps(read_table(spark, root, "profiles"), read_table(spark, root, "stats_snapshots"))


def run_completeness_job(spark: SparkSession, root: str) -> DataFrame:
    t = {n: read_table(spark, root, n) for n in ("crawl_runs", "roster_docs", "profiles", "stats_snapshots", "responses")}
    return run_completeness(t["crawl_runs"], t["roster_docs"], t["profiles"], t["stats_snapshots"], t["responses"])


def crawl_request_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return crawl_request_stats(read_table(spark, root, "responses"))


def response_latency_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return response_latency_approx(read_table(spark, root, "responses"))


def username_case_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    from rookline.plans.profiles import username_case_conflicts

    return username_case_conflicts(
        roster_members(read_table(spark, root, "roster_docs")),
        read_table(spark, root, "profiles"),
        read_table(spark, root, "stats_snapshots"),
    )
