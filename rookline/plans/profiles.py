"""Profile jobs: the current-player directory, change history and data quality.

The directory keeps each player's latest fetched profile as a partial
aggregate per player_id. Consecutive-fetch comparisons (title changes,
versioned history) use the bucketed previous-row operator over UTC days of
``fetched_at``, so a frequently fetched player never sorts in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rookline.functions import country_code, encode_json, epoch_micros, utc_date
from rookline.operators import (
    approx_distinct,
    asc,
    desc,
    distinct_row_counts,
    order_key,
    top_k_per_group,
    with_previous,
)
from rookline.schemas import PROFILE_JSON_FIELDS
from rookline.sources import read_table, scan_written, stored, work_dir

DAY_MICROS = 86_400_000_000

# Profile columns examined by the null-rate report, in report order.
NULL_RATE_COLUMNS = [
    "player_id",
    "username",
    "name",
    "title",
    "country",
    "location",
    "followers",
    "status",
    "joined",
    "last_online",
    "is_streamer",
    "verified",
    "league",
    "roster_title",
    "fetched_at",
]

DIRECTORY_COLUMNS = [
    "username",
    "title",
    "country",
    "followers",
    "status",
    "joined_date",
    "last_online_date",
    "is_streamer",
    "fetched_at",
]


def player_directory_with_epochs(profiles: DataFrame, counted: bool = True) -> DataFrame:
    """Latest profile per non-null player_id, cleaned, with its last_online epoch.

    Order: greatest fetched_at, then greatest run_id, then the smallest output
    values in column order (nulls last). If ``counted``, ``fetches`` counts
    distinct rows, which shuffles all of them once more.
    """
    rows = profiles.where(F.col("player_id").isNotNull())
    cleaned = (rows.distinct() if counted else rows).select(
        "player_id",
        "run_id",
        "username",
        "title",
        country_code("country").alias("country"),
        "followers",
        "status",
        utc_date("joined").alias("joined_date"),
        utc_date("last_online").alias("last_online_date"),
        "is_streamer",
        "fetched_at",
        F.col("last_online").alias("last_online_epoch"),
    )
    order = [desc(epoch_micros("fetched_at")), desc("run_id")] + [asc(c) for c in DIRECTORY_COLUMNS] + [
        asc("last_online_epoch")
    ]
    payload = DIRECTORY_COLUMNS + ["last_online_epoch"]
    counts = [F.count(F.lit(1)).alias("fetches")] if counted else []
    picked = cleaned.groupBy("player_id").agg(F.min_by(F.struct(*payload), order_key(order)).alias("_p"), *counts)
    return picked.select("player_id", *[F.col(f"_p.{c}").alias(c) for c in payload], *["fetches"] * counted)


def player_directory(profiles: DataFrame, counted: bool = True) -> DataFrame:
    return player_directory_with_epochs(profiles, counted).select("player_id", *DIRECTORY_COLUMNS, *["fetches"] * counted)


def account_status_breakdown(directory: DataFrame) -> DataFrame:
    return directory.groupBy("status", "title").agg(
        F.count(F.lit(1)).alias("players"), F.count_if(F.col("is_streamer")).alias("streamers")
    )


def joined_cohorts(directory: DataFrame) -> DataFrame:
    return directory.groupBy(F.year("joined_date").alias("join_year"), "title").agg(
        F.count(F.lit(1)).alias("players"),
        F.coalesce(F.sum("followers"), F.lit(0)).cast("long").alias("followers"),
        F.max("followers").alias("max_followers"),
    )


def streamers_by_country(directory: DataFrame) -> DataFrame:
    d = directory.where(F.col("country").isNotNull())
    streaming = F.coalesce(F.col("is_streamer"), F.lit(False))
    top_key = order_key([desc("followers"), asc("username")])
    agg = d.groupBy("country").agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(streaming).alias("streamers"),
        F.coalesce(F.sum(F.when(streaming, F.col("followers"))), F.lit(0)).cast("long").alias("streamer_followers"),
        F.min_by(F.when(streaming, F.struct("username")), F.when(streaming, top_key)).alias("_top"),
    )
    return agg.select("country", "players", "streamers", "streamer_followers", F.col("_top.username").alias("top_streamer"))


def followers_top_per_country(directory: DataFrame, k: int = 5) -> DataFrame:
    ranked = top_k_per_group(
        directory.where(F.col("country").isNotNull()),
        ["country"],
        [F.col("followers").desc_nulls_last(), F.col("username").asc_nulls_last(), F.col("player_id").asc_nulls_last()],
        k,
    )
    return ranked.select("country", F.col("rank").cast("int"), "player_id", "username", "followers")


def inactive_players(directory: DataFrame, reference_epoch, threshold_days: int = 30) -> DataFrame:
    """Players whose current profile was last online at least N whole days before T."""
    days = F.floor((F.lit(reference_epoch) - F.col("last_online_epoch")) / 86400).cast("long")
    return (
        directory.where(F.col("last_online_epoch").isNotNull())
        .select("player_id", "username", "title", "status", days.alias("days_inactive"))
        .where(F.col("days_inactive") >= threshold_days)
    )


def title_changes(profiles: DataFrame) -> DataFrame:
    """Each change of a player's title between consecutive fetches (null titles skipped)."""
    rows = profiles.where(F.col("player_id").isNotNull() & F.col("title").isNotNull()).select(
        "player_id", "fetched_at", "run_id", "title"
    ).distinct()
    keyed = rows.withColumn("_order", order_key([asc(epoch_micros("fetched_at")), asc("run_id"), asc("title")]))
    prev = with_previous(
        keyed, ["player_id"], "_order", ["title"], F.floor(epoch_micros("fetched_at") / DAY_MICROS)
    )
    return prev.where(F.col("prev_title").isNotNull() & (F.col("prev_title") != F.col("title"))).select(
        "player_id",
        F.col("fetched_at").alias("changed_at"),
        "run_id",
        F.col("prev_title").alias("old_title"),
        F.col("title").alias("new_title"),
    )


_VERSIONED = ["username", "title", "country", "status"]


STATES = "player_id long, fetched_at timestamp, run_id long, username string, title string, country string, status string"
VERSIONS = "player_id long, version int, username string, title string, country string, status string, valid_from timestamp, valid_to timestamp, is_current boolean"
#: Partitions of the stored history, by a hash of the player.
HISTORY_BUCKETS = 16


def profile_states(profiles: DataFrame) -> DataFrame:
    """What each fetched profile said of the four versioned fields; repeated rows once, rows without an id never."""
    found = profiles.where(F.col("player_id").isNotNull())
    return found.select("player_id", "fetched_at", "run_id", "username", "title", country_code("country").alias("country"), "status").distinct()


def state_versions(states: DataFrame) -> DataFrame:
    """Versions of each player's (username, title, country, status) with validity times."""
    keyed = states.withColumn(
        "_order",
        order_key([asc(epoch_micros("fetched_at")), asc("run_id")] + [asc(c) for c in _VERSIONED]),
    )
    prev = with_previous(keyed, ["player_id"], "_order", _VERSIONED, F.floor(epoch_micros("fetched_at") / DAY_MICROS))
    changed = F.col("prev__order").isNull()
    for c in _VERSIONED:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    starts = prev.where(changed).select("player_id", "_order", "fetched_at", *_VERSIONED)
    # Versions are few per player (one per observed change), so numbering
    # them with a window per player_id is bounded by changes, not fetches.
    w = Window.partitionBy("player_id").orderBy("_order")
    return starts.select(
        "player_id",
        F.row_number().over(w).cast("int").alias("version"),
        *_VERSIONED,
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(w).alias("valid_to"),
        F.lead("fetched_at").over(w).isNull().alias("is_current"),
    )


def profile_change_history(profiles: DataFrame) -> DataFrame:
    """The versions of all players in ``profiles``, without a stored table."""
    return state_versions(profile_states(profiles))


def extend_profile_history(spark: SparkSession, folder: str, profiles: DataFrame) -> DataFrame:
    """Add the runs in ``profiles`` that the history in ``folder`` lacks, and return the whole history.

    Runs may come in any order: a late row can split a version, so the players that new
    rows name are versioned again from all their states, and no others. States are entered
    last. If a stop prevents that, the next call adds the same runs again, to the same result.
    """
    states, versions = f"{folder}/states", f"{folder}/versions"
    known = scan_written(spark, states, f"{STATES}, bucket int")
    runs = known.select("run_id").distinct()
    bucket = F.pmod(F.xxhash64("player_id"), F.lit(HISTORY_BUCKETS)).cast("int")
    new = stored(profile_states(profiles.join(F.broadcast(runs), "run_id", "left_anti")).withColumn("bucket", bucket), "new-states")  # one row per run
    touched = [r[0] for r in new.select("bucket").distinct().collect()]  # at most HISTORY_BUCKETS
    if touched:
        if known.isEmpty():
            merged = state_versions(new.drop("bucket")).withColumn("bucket", bucket)
        else:
            old = scan_written(spark, versions, f"{VERSIONS}, bucket int").where(F.col("bucket").isin(touched))
            players = new.select("player_id").distinct()
            again = known.where(F.col("bucket").isin(touched)).join(players, "player_id", "left_semi").unionByName(new)
            kept = old.join(players, "player_id", "left_anti")
            merged = stored(kept.unionByName(state_versions(again.drop("bucket")).withColumn("bucket", bucket)), "new-versions")
        merged.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(versions)
        new.hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(states)
    return scan_written(spark, versions, f"{VERSIONS}, bucket int").drop("bucket")


def profile_null_rates(profiles: DataFrame) -> DataFrame:
    """Per run and examined column: rows, nulls, empty strings and null share."""
    string_cols = {f.name for f in profiles.schema.fields if isinstance(f.dataType, T.StringType)}
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in NULL_RATE_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        empty = F.count_if(F.col(c) == "") if c in string_cols else F.lit(0).cast("long")
        aggs.append(empty.alias(f"e_{c}"))
    per_run = profiles.groupBy("run_id").agg(*aggs)
    stacked = per_run.select(
        "run_id",
        "rows",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("nulls"), F.col(f"e_{c}").alias("empty_strings"))
                    for c in NULL_RATE_COLUMNS
                ]
            )
        ).alias("_c"),
    )
    return stacked.select(
        "run_id",
        "_c.column_name",
        "rows",
        "_c.nulls",
        "_c.empty_strings",
        (F.col("_c.nulls") / F.col("rows")).alias("null_fraction"),
    )


def country_code_from_url(profiles: DataFrame, countries: DataFrame) -> DataFrame:
    counts = profiles.groupBy("country").agg(F.count(F.lit(1)).alias("profiles"))
    coded = counts.withColumn("country_code", country_code("country"))
    ref = countries.select(F.col("country_code").alias("_ref_code")).distinct()
    joined = coded.join(ref, coded["country_code"] == ref["_ref_code"], "left")
    return joined.select(
        "country", "country_code", "profiles", F.col("_ref_code").isNotNull().alias("in_reference")
    )


def profile_dates_utc(profiles: DataFrame) -> DataFrame:
    return profiles.select(
        "player_id",
        "username",
        "run_id",
        utc_date("joined").alias("joined_date"),
        utc_date("last_online").alias("last_online_date"),
    )


def encode_profiles_json(profiles: DataFrame) -> DataFrame:
    return profiles.select("player_id", "run_id", "fetched_at", encode_json(PROFILE_JSON_FIELDS).alias("json"))


def distinct_players_per_country_approx(profiles: DataFrame) -> DataFrame:
    p = profiles.where(F.col("player_id").isNotNull() & F.col("country").isNotNull()).select(
        country_code("country").alias("country_code"), "player_id"
    )
    rows = p.groupBy("country_code").agg(F.count(F.lit(1)).alias("rows"))
    est = approx_distinct(p, ["country_code"], "player_id", "est_players")
    return rows.join(est, "country_code", "inner").select("country_code", "rows", "est_players")


def duplicate_landed_rows(profiles: DataFrame, stats: DataFrame) -> DataFrame:
    return distinct_row_counts(profiles).select(F.lit("profiles").alias("table_name"), "*").unionByName(
        distinct_row_counts(stats).select(F.lit("stats_snapshots").alias("table_name"), "*")
    )


def orphan_stats(stats: DataFrame, profiles: DataFrame) -> DataFrame:
    """Stats usernames no profile carries exactly, and whether one matches ignoring case."""
    per_name = stats.distinct().groupBy("username").agg(F.count(F.lit(1)).alias("snapshots"))
    names = profiles.where(F.col("username").isNotNull()).select("username").distinct()
    orphans = per_name.join(names, "username", "left_anti")
    lowered = names.select(F.lower("username").alias("_key")).distinct()
    flagged = orphans.join(lowered, F.lower(orphans["username"]) == lowered["_key"], "left")
    return flagged.select("username", "snapshots", F.col("_key").isNotNull().alias("case_match"))


def username_case_conflicts(roster_members: DataFrame, profiles: DataFrame, stats: DataFrame) -> DataFrame:
    """Lower-cased usernames with two or more exact spellings across the tables."""
    names = (
        roster_members.select("username")
        .unionAll(profiles.select("username"))
        .unionAll(stats.select("username"))
        .where(F.col("username").isNotNull())
    )
    per_spelling = names.groupBy("username").agg(F.count(F.lit(1)).alias("_n"))
    grouped = per_spelling.groupBy(F.lower("username").alias("name_key")).agg(
        F.sort_array(F.collect_list("username")).alias("spellings"),
        F.sum("_n").cast("long").alias("occurrences"),
    )
    return grouped.where(F.size("spellings") >= 2)


# Entry points over the tables under a folder.


def _profiles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "profiles")


def player_directory_job(spark: SparkSession, root: str) -> DataFrame:
    return player_directory(_profiles(spark, root))


def account_status_breakdown_job(spark: SparkSession, root: str) -> DataFrame:
    return account_status_breakdown(player_directory(_profiles(spark, root), counted=False))


def joined_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    return joined_cohorts(player_directory(_profiles(spark, root), counted=False))


def streamers_by_country_job(spark: SparkSession, root: str) -> DataFrame:
    return streamers_by_country(player_directory(_profiles(spark, root), counted=False))


def followers_top_per_country_job(spark: SparkSession, root: str) -> DataFrame:
    return followers_top_per_country(player_directory(_profiles(spark, root), counted=False))


def inactive_players_job(spark: SparkSession, root: str) -> DataFrame:
    """Inactive for 30+ days before the latest fetch time in the profiles."""
    profiles = _profiles(spark, root)
    latest = profiles.agg(F.max(F.unix_seconds("fetched_at")).alias("t")).first()["t"]
    return inactive_players(player_directory_with_epochs(profiles, counted=False), latest)


def title_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return title_changes(_profiles(spark, root))


def profile_change_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Versions of every player, kept in a table that later calls extend by new runs."""
    return extend_profile_history(spark, work_dir(spark, "profile_history", root), _profiles(spark, root))


def profile_null_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return profile_null_rates(_profiles(spark, root))


def country_code_from_url_job(spark: SparkSession, root: str) -> DataFrame:
    return country_code_from_url(_profiles(spark, root), read_table(spark, root, "countries"))


def profile_dates_utc_job(spark: SparkSession, root: str) -> DataFrame:
    return profile_dates_utc(_profiles(spark, root))


def encode_profiles_json_job(spark: SparkSession, root: str) -> DataFrame:
    return encode_profiles_json(_profiles(spark, root))


def distinct_players_per_country_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_players_per_country_approx(_profiles(spark, root))


def duplicate_landed_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_landed_rows(_profiles(spark, root), read_table(spark, root, "stats_snapshots"))


def orphan_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return orphan_stats(read_table(spark, root, "stats_snapshots"), _profiles(spark, root))
