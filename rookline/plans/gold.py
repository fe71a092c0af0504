"""Gold layer: one summary row per country, and its published SQL table.

The summary is one grouped aggregate over silver: two rounded averages, the
player count, ten conditional title counts and the blitz leader, picked as
the minimum of a sort key (rating descending, nulls last, then username).
One scan and one shuffle replace a pivot, a window and two joins, and the
leader survives even when a country has no blitz rating at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.functions import round_half_up
from rookline.operators import asc, desc, order_key
from rookline.plans.silver import players_silver
from rookline.schemas import GOLD, GOLD_COLUMNS, TITLE_CODES
from rookline.sources import fresh_dir, publish_table, read_table, scan_parquet, shared_dir, write_parquet

GOLD_DATABASE = "chess_analytics"
GOLD_TABLE = "gold_stats_country"


def leader_key() -> Column:
    """Highest blitz_lastRating first, nulls last, ties to the smallest username."""
    return order_key([desc("blitz_lastRating"), asc("username")])


def country_summary(silver: DataFrame, *keys: str) -> DataFrame:
    """The 16 gold columns per non-null country of ``silver``, for each value of ``keys`` if given."""
    agg = (
        silver.where(F.col("country").isNotNull())
        .groupBy(*keys, "country")
        .agg(
            round_half_up(F.avg("blitz_lastRating"), 1).alias("avg_blitz_rating"),
            round_half_up(F.avg("rapid_LastRating"), 1).alias("avg_rapid_rating"),
            F.count("player_id").alias("total_players"),
            *[F.count_if(F.col("title") == code).alias(f"count_{code}") for code in TITLE_CODES],
            F.min_by(F.struct("username", "blitz_lastRating"), leader_key()).alias("_leader"),
        )
    )
    return agg.select(
        *keys,
        *GOLD_COLUMNS[:-2],
        F.col("_leader.username").alias("top_player_name"),
        F.col("_leader.blitz_lastRating").cast("int").alias("top_player_elo"),
    )


def gold_from_tables(spark: SparkSession, root: str) -> DataFrame:
    profiles = read_table(spark, root, "profiles")
    stats = read_table(spark, root, "stats_snapshots")
    return country_summary(players_silver(profiles, stats))


def write_gold_layer(spark: SparkSession, silver: DataFrame, path: str) -> DataFrame:
    """Overwrite the unpartitioned gold layer with the summary of ``silver``."""
    write_parquet(country_summary(silver), path)
    return scan_parquet(spark, path, GOLD)


def country_summary_gold(spark: SparkSession, root: str) -> DataFrame:
    """Gold job: silver from the tables under ``root``, written, then summarised.

    Silver is materialised first, so gold reads a written layer, as the
    nightly pipeline does.
    """
    silver_path = fresh_dir(spark, "silver")
    write_parquet(players_silver(read_table(spark, root, "profiles"), read_table(spark, root, "stats_snapshots")), silver_path)
    return write_gold_layer(spark, scan_parquet(spark, silver_path), fresh_dir(spark, "gold"))


def publish_gold(spark: SparkSession, gold_path: str) -> DataFrame:
    """Register the gold folder as the external table with the fixed schema."""
    return publish_table(
        spark,
        GOLD_DATABASE,
        GOLD_TABLE,
        gold_path,
        GOLD,
        database_location=f"{shared_dir(spark)}/catalog/{GOLD_DATABASE}.db",
    )


def publish_gold_table(spark: SparkSession, root: str) -> DataFrame:
    """Build gold from the tables under ``root``, publish it, select from the table."""
    gold_path = fresh_dir(spark, "gold")
    write_parquet(gold_from_tables(spark, root), gold_path)
    return publish_gold(spark, gold_path)
