"""Silver layer: one clean row per player from landed profiles and stats.

The silver row of a player is picked from the inner join of profiles and
stats on the exact username. Among the joined rows of one player_id the
winner has the greatest snapshot time, then the greatest last_online epoch,
then the greatest fetched_at, then the smallest output values in column
order (nulls last). All null player_ids form one row.

Because that order compares the snapshot time first, then only profile
fields, then only stats fields, the winning stats row of any username is the
same whichever profile it pairs with. Stats are therefore reduced to one row
per username before the join (a partial aggregate that absorbs very active
usernames map-side), and the join is many-to-one instead of many-to-many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.functions import country_code, epoch_micros, mode_leaf, snapshot_time, utc_date
from rookline.operators import asc, desc, pick_one
from rookline.schemas import SILVER_COLUMNS, SILVER_STATS_LEAVES, STATS_OUTPUT_COLUMNS
from rookline.sources import fresh_dir, read_table, scan_parquet, write_parquet


def flatten_stats(stats: DataFrame, *more: str) -> DataFrame:
    """Lift the nested blitz and rapid leaves to named columns.

    Columns: username, run_id, snapshot_time, the ten silver stats columns, then ``more``.
    A null mode struct (or inner struct) gives null leaves.
    """
    return stats.select(
        "username",
        "run_id",
        snapshot_time("snapshot_ts", "source_file").alias("snapshot_time"),
        *[mode_leaf(mode, path).alias(name) for mode, name, path in SILVER_STATS_LEAVES],
        *more,
    )


def newest_stats_per_username(flat_stats: DataFrame) -> DataFrame:
    """One flattened stats row per username: greatest snapshot time, then the
    smallest stats values in column order (nulls last)."""
    orders = [desc("snapshot_time")] + [asc(c) for c in STATS_OUTPUT_COLUMNS]
    return pick_one(
        flat_stats.where(F.col("username").isNotNull()),
        ["username"],
        orders,
        ["snapshot_time", *STATS_OUTPUT_COLUMNS],
    )


def clean_profiles(profiles: DataFrame, *more: str) -> DataFrame:
    """The nine silver profile columns, the epochs used to order fetches, and ``more``."""
    return profiles.select(
        "username",
        "player_id",
        country_code("country").alias("country"),
        "followers",
        "title",
        "status",
        utc_date("joined").alias("joined"),
        utc_date("last_online").alias("last_online"),
        "is_streamer",
        F.col("last_online").alias("_last_online_epoch"),
        epoch_micros("fetched_at").alias("_fetched_micros"),
        *more,
    )


def silver_order():
    """The total order that picks a player's silver row (first row wins)."""
    return (
        [desc("snapshot_time"), desc("_last_online_epoch"), desc("_fetched_micros")]
        + [asc(c) for c in SILVER_COLUMNS]
    )


def players_silver(profiles: DataFrame, stats: DataFrame) -> DataFrame:
    """Build the 19-column silver table from profile and stats rows."""
    joined = joined_players(profiles, stats)
    payload = [c for c in SILVER_COLUMNS if c != "player_id"]
    picked = pick_one(joined, ["player_id"], silver_order(), payload)
    return picked.select(*SILVER_COLUMNS)


def joined_players(profiles: DataFrame, stats: DataFrame) -> DataFrame:
    """Profiles joined to each username's newest stats row (exact username).

    Carries the silver columns, snapshot_time and the fetch-order epochs.
    """
    p = clean_profiles(profiles).where(F.col("username").isNotNull())
    s = newest_stats_per_username(flatten_stats(stats))
    return p.join(s, on="username", how="inner")


def build_players_silver_layer(spark: SparkSession, profiles: DataFrame, stats: DataFrame, path: str) -> DataFrame:
    """Overwrite the silver Parquet layer at ``path`` as a whole and read it back."""
    write_parquet(players_silver(profiles, stats), path)
    return scan_parquet(spark, path)


def build_players_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver job over the profile and stats tables under ``root``.

    Writes the silver layer to a fresh folder under the shared folder and
    returns it, so later stages read a materialised table, not the lineage.
    """
    profiles = read_table(spark, root, "profiles")
    stats = read_table(spark, root, "stats_snapshots")
    return build_players_silver_layer(spark, profiles, stats, fresh_dir(spark, "silver"))


def silver_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """The silver rows computed in-plan from the tables under ``root``."""
    return players_silver(read_table(spark, root, "profiles"), read_table(spark, root, "stats_snapshots"))


def flatten_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Every stats snapshot with its nested blitz and rapid leaves flattened."""
    return flatten_stats(read_table(spark, root, "stats_snapshots"))


__all__ = [
    "build_players_silver",
    "build_players_silver_layer",
    "clean_profiles",
    "flatten_stats",
    "flatten_stats_job",
    "joined_players",
    "newest_stats_per_username",
    "players_silver",
    "silver_from_tables",
    "silver_order",
]
