"""Reports over the silver players: counts, averages, leaders and distributions.

Every report takes the silver DataFrame, so it can run over a written silver
layer or over silver computed in the same plan. The ``*_job`` style entry
points at the bottom compute silver from the tables under a folder.

Leaders and top-k lists use partial aggregates or row-number filters (planned
as a WindowGroupLimit below the shuffle). Ranks, medians and percent ranks
are computed from value counts, so a large group never sorts in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookline.functions import round_half_up
from rookline.operators import exact_median, pivot_count, prefix_columns, strictly_below_counts, top_k_per_group
from rookline.plans.gold import country_summary, leader_key
from rookline.plans.silver import build_players_silver, silver_from_tables
from rookline.schemas import TITLE_CODES
from rookline.sources import read_table


def _rated_sort():
    """Blitz rating descending, nulls last, then username, then player_id."""
    return [
        F.col("blitz_lastRating").desc_nulls_last(),
        F.col("username").asc_nulls_last(),
        F.col("player_id").asc_nulls_last(),
    ]


def country_title_counts(silver: DataFrame) -> DataFrame:
    """Long-form players per (country, title); null values are groups of their own."""
    return silver.groupBy("country", "title").agg(F.count(F.lit(1)).alias("players"))


def country_title_wide(silver: DataFrame) -> DataFrame:
    """One row per country with a zero-filled ``count_<title>`` column for every title found.

    Titles come in alphabetical order; players without a title count in no column.
    The titles are found in a pass of their own, so pass a written silver layer.
    """
    titles = [r["title"] for r in silver.where("title IS NOT NULL").select("title").distinct().sort("title").collect()]
    return prefix_columns(pivot_count(silver, ["country"], "title", titles), "count_", exclude=["country"])


def country_rating_averages(silver: DataFrame) -> DataFrame:
    """Rounded mean blitz/rapid rating, player and rated counts per country."""
    return silver.groupBy("country").agg(
        round_half_up(F.avg("blitz_lastRating"), 1).alias("avg_blitz_rating"),
        round_half_up(F.avg("rapid_LastRating"), 1).alias("avg_rapid_rating"),
        F.count("player_id").alias("total_players"),
        F.count("blitz_lastRating").alias("rated_blitz"),
        F.count("rapid_LastRating").alias("rated_rapid"),
    )


def country_blitz_leader(silver: DataFrame) -> DataFrame:
    """Leader and runner-up rating per country (ties: username, then player_id)."""
    top2 = top_k_per_group(silver.where(F.col("country").isNotNull()), ["country"], _rated_sort(), 2)
    return top2.groupBy("country").agg(
        F.max(F.when(F.col("rank") == 1, F.col("username"))).alias("top_player_name"),
        F.max(F.when(F.col("rank") == 1, F.col("player_id"))).alias("top_player_id"),
        F.max(F.when(F.col("rank") == 1, F.col("blitz_lastRating"))).cast("int").alias("top_player_elo"),
        F.max(F.when(F.col("rank") == 2, F.col("blitz_lastRating"))).cast("int").alias("runner_up_elo"),
    )


def country_top_k_blitz(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k best blitz players of each country, ranked 1..k without gaps."""
    ranked = top_k_per_group(silver.where(F.col("country").isNotNull()), ["country"], _rated_sort(), k)
    return ranked.select("country", F.col("rank").cast("int"), "username", "player_id", "blitz_lastRating")


def title_rating_averages(silver: DataFrame) -> DataFrame:
    return silver.groupBy("title").agg(
        F.count(F.lit(1)).alias("players"),
        round_half_up(F.avg("blitz_lastRating"), 1).alias("avg_blitz_rating"),
        round_half_up(F.avg("rapid_LastRating"), 1).alias("avg_rapid_rating"),
        F.max("blitz_lastRating").alias("max_blitz_rating"),
        F.max("rapid_LastRating").alias("max_rapid_rating"),
    )


def title_win_rate_summary(silver: DataFrame) -> DataFrame:
    """Game totals and score rate per title, over rows with a complete record."""
    aggs = []
    for mode, (w, l, d) in {
        "blitz": ("blitz_Wins", "blitz_Losses", "blitz_Draws"),
        "rapid": ("rapid_Wins", "rapid_Losses", "rapid_Draws"),
    }.items():
        complete = F.col(w).isNotNull() & F.col(l).isNotNull() & F.col(d).isNotNull()
        for name, c in (("wins", w), ("losses", l), ("draws", d)):
            aggs.append(F.coalesce(F.sum(F.when(complete, F.col(c))), F.lit(0)).cast("long").alias(f"{mode}_{name}"))
    summed = silver.groupBy("title").agg(*aggs)
    out = [F.col("title")]
    for mode in ("blitz", "rapid"):
        wins, losses, draws = (F.col(f"{mode}_{x}") for x in ("wins", "losses", "draws"))
        total = wins + losses + draws
        out += [
            wins,
            losses,
            draws,
            F.when(total != 0, (wins + draws * 0.5) / total).alias(f"{mode}_score"),
        ]
    return summed.select(*out)


def best_vs_last_gap(silver: DataFrame, threshold: int = 200) -> DataFrame:
    """Players whose blitz rating is far below their best, or above it."""
    gap = F.col("blitz_BestRating") - F.col("blitz_lastRating")
    flagged = silver.where(F.col("blitz_BestRating").isNotNull() & F.col("blitz_lastRating").isNotNull()).select(
        "player_id",
        "username",
        "blitz_BestRating",
        "blitz_lastRating",
        gap.alias("gap"),
        F.when(gap >= threshold, F.lit("far_below_best")).when(gap < 0, F.lit("last_above_best")).alias("flag"),
    )
    return flagged.where(F.col("flag").isNotNull())


def continent_rollup(silver: DataFrame, countries: DataFrame) -> DataFrame:
    """Gold-style summary per continent; unmatched codes fall under 'Unknown'."""
    ref = countries.select(F.col("country_code"), F.col("continent"))
    s = silver.where(F.col("country").isNotNull())
    joined = s.join(ref, s["country"] == ref["country_code"], "left").withColumn(
        "continent", F.coalesce(F.col("continent"), F.lit("Unknown"))
    )
    agg = joined.groupBy("continent").agg(
        F.count_distinct("country").alias("countries"),
        F.count("player_id").alias("total_players"),
        round_half_up(F.avg("blitz_lastRating"), 1).alias("avg_blitz_rating"),
        round_half_up(F.avg("rapid_LastRating"), 1).alias("avg_rapid_rating"),
        F.min_by(F.struct("username", "blitz_lastRating"), leader_key()).alias("_leader"),
    )
    return agg.select(
        "continent",
        "countries",
        "total_players",
        "avg_blitz_rating",
        "avg_rapid_rating",
        F.col("_leader.username").alias("top_player_name"),
        F.col("_leader.blitz_lastRating").cast("int").alias("top_player_elo"),
    )


def country_title_cube(silver: DataFrame) -> DataFrame:
    """Counts per (country, title), per country, per title and overall.

    One cube aggregate; the grouping id tells a subtotal's null apart from a
    null title value.
    """
    cube = (
        silver.where(F.col("country").isNotNull())
        .cube("country", "title")
        .agg(F.count(F.lit(1)).alias("players"), F.grouping_id().alias("_gid"))
    )
    level = (
        F.when(F.col("_gid") == 0, "country_title")
        .when(F.col("_gid") == 1, "country")
        .when(F.col("_gid") == 2, "title")
        .otherwise("all")
    )
    return cube.select(level.alias("level"), "country", "title", "players")


def rating_band_histogram(silver: DataFrame) -> DataFrame:
    """Players per 100-point band of last blitz and rapid rating."""
    modes = silver.select(
        F.explode(
            F.array(
                F.struct(F.lit("blitz").alias("mode"), F.col("blitz_lastRating").alias("rating")),
                F.struct(F.lit("rapid").alias("mode"), F.col("rapid_LastRating").alias("rating")),
            )
        ).alias("m")
    ).select("m.mode", "m.rating")
    banded = modes.where(F.col("rating").isNotNull()).select(
        "mode", (F.floor(F.col("rating") / 100) * 100).cast("long").alias("band_start")
    )
    return banded.groupBy("mode", "band_start").agg(F.count(F.lit(1)).alias("players"))


def country_rating_median(silver: DataFrame) -> DataFrame:
    """Exact median last blitz rating per country (mean of the two middle values)."""
    s = silver.where(F.col("country").isNotNull())
    med = exact_median(s, ["country"], "blitz_lastRating", "median_blitz")
    countries = s.select("country").distinct()
    joined = countries.join(med, "country", "left")
    return joined.select(
        "country",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("rated"),
        "median_blitz",
    )


def country_rating_quantiles_approx(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th/50th/90th blitz percentiles per country (values from the data)."""
    rated = silver.where(F.col("country").isNotNull() & F.col("blitz_lastRating").isNotNull())
    q = rated.groupBy("country").agg(
        F.count(F.lit(1)).alias("rated"),
        F.percentile_approx("blitz_lastRating", [0.1, 0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("country", "rated", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p10", "p50", "p90"])])


def rating_percent_rank(silver: DataFrame) -> DataFrame:
    """Percent rank of last blitz rating within each title.

    pct_rank = rows of the title strictly below the rating / (n - 1), from a
    count per (title, rating), so no title is sorted whole in one task.
    """
    rated = silver.where(F.col("title").isNotNull() & F.col("blitz_lastRating").isNotNull())
    below = strictly_below_counts(rated, ["title"], "blitz_lastRating")
    joined = rated.join(below, ["title", "blitz_lastRating"], "inner")
    return joined.select(
        "player_id",
        "username",
        "title",
        "blitz_lastRating",
        F.when(F.col("n") == 1, F.lit(0.0)).otherwise(F.col("below") / (F.col("n") - 1)).alias("pct_rank"),
    )


def title_rating_outliers(silver: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """Players more than ``z_limit`` population standard deviations from their title's mean."""
    rated = silver.where(F.col("title").isNotNull() & F.col("blitz_lastRating").isNotNull())
    moments = rated.groupBy("title").agg(
        F.avg("blitz_lastRating").alias("_mean"), F.stddev_pop("blitz_lastRating").alias("_sd")
    )
    z = (F.col("blitz_lastRating") - F.col("_mean")) / F.col("_sd")
    scored = rated.join(moments.where(F.col("_sd") > 0), "title", "inner").select(
        "player_id", "username", "title", "blitz_lastRating", z.alias("z")
    )
    return scored.where(F.abs(F.col("z")) > z_limit)


def country_title_share(silver: DataFrame) -> DataFrame:
    """Share of each catalog title among a country's rows holding any of the ten."""
    titled = silver.where(F.col("country").isNotNull() & F.col("title").isin(TITLE_CODES))
    counts = titled.groupBy("country", "title").agg(F.count(F.lit(1)).alias("players"))
    total = F.sum("players").over(Window.partitionBy("country"))
    return counts.select("country", "title", "players", (F.col("players") / total).alias("share"))


def women_title_share(silver: DataFrame, titles: DataFrame) -> DataFrame:
    """Titled players and the share holding a women-only title, per country."""
    ref = titles.select(F.col("title_code"), F.col("women_only"))
    s = silver.where(F.col("country").isNotNull())
    joined = s.join(ref, s["title"] == ref["title_code"], "inner")
    agg = joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("titled"),
        F.count_if(F.col("women_only")).alias("women"),
    )
    return agg.select("country", "titled", "women", (F.col("women") / F.col("titled")).alias("share"))


def top_countries_by_gm(gold: DataFrame, k: int = 10) -> DataFrame:
    """The k countries with the most grandmasters (a top-k report)."""
    ordered = gold.orderBy(
        F.col("count_GM").desc(), F.col("total_players").desc(), F.col("country").asc_nulls_last()
    ).limit(k)
    w = Window.orderBy(F.col("count_GM").desc(), F.col("total_players").desc(), F.col("country").asc_nulls_last())
    return ordered.select(
        F.row_number().over(w).cast("int").alias("rank"), "country", "count_GM", "total_players", "avg_blitz_rating"
    )


def blitz_rapid_correlation(silver: DataFrame) -> DataFrame:
    """Pearson correlation of last blitz and rapid rating per title."""
    both = silver.where(
        F.col("title").isNotNull() & F.col("blitz_lastRating").isNotNull() & F.col("rapid_LastRating").isNotNull()
    )
    agg = both.groupBy("title").agg(
        F.count(F.lit(1)).alias("n"),
        F.corr("blitz_lastRating", "rapid_LastRating").alias("_r"),
        F.var_pop("blitz_lastRating").alias("_vb"),
        F.var_pop("rapid_LastRating").alias("_vr"),
    )
    defined = (F.col("n") >= 2) & (F.col("_vb") > 0) & (F.col("_vr") > 0)
    return agg.select("title", "n", F.when(defined, F.col("_r")).alias("correlation"))


# Entry points over the tables under a folder.


def country_title_wide_job(spark: SparkSession, root: str) -> DataFrame:
    return country_title_wide(build_players_silver(spark, root))


def country_title_pivot_job(spark: SparkSession, root: str) -> DataFrame:
    """Silver players counted by (country, title), titles discovered from the data."""
    return country_title_counts(silver_from_tables(spark, root))


def country_rating_averages_job(spark: SparkSession, root: str) -> DataFrame:
    return country_rating_averages(silver_from_tables(spark, root))


def country_blitz_leader_job(spark: SparkSession, root: str) -> DataFrame:
    return country_blitz_leader(silver_from_tables(spark, root))


def country_top_k_blitz_job(spark: SparkSession, root: str) -> DataFrame:
    return country_top_k_blitz(silver_from_tables(spark, root))


def title_rating_averages_job(spark: SparkSession, root: str) -> DataFrame:
    return title_rating_averages(silver_from_tables(spark, root))


def title_win_rate_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return title_win_rate_summary(silver_from_tables(spark, root))


def best_vs_last_gap_job(spark: SparkSession, root: str) -> DataFrame:
    return best_vs_last_gap(silver_from_tables(spark, root))


def continent_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return continent_rollup(silver_from_tables(spark, root), read_table(spark, root, "countries"))


def country_title_cube_job(spark: SparkSession, root: str) -> DataFrame:
    return country_title_cube(silver_from_tables(spark, root))


def rating_band_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return rating_band_histogram(silver_from_tables(spark, root))


def country_rating_median_job(spark: SparkSession, root: str) -> DataFrame:
    return country_rating_median(silver_from_tables(spark, root))


def country_rating_quantiles_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return country_rating_quantiles_approx(silver_from_tables(spark, root))


def rating_percent_rank_job(spark: SparkSession, root: str) -> DataFrame:
    return rating_percent_rank(silver_from_tables(spark, root))


def title_rating_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    return title_rating_outliers(silver_from_tables(spark, root))


def country_title_share_job(spark: SparkSession, root: str) -> DataFrame:
    return country_title_share(silver_from_tables(spark, root))


def women_title_share_job(spark: SparkSession, root: str) -> DataFrame:
    return women_title_share(silver_from_tables(spark, root), read_table(spark, root, "titles"))


def top_countries_by_gm_job(spark: SparkSession, root: str) -> DataFrame:
    return top_countries_by_gm(country_summary(silver_from_tables(spark, root)))


def blitz_rapid_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    return blitz_rapid_correlation(silver_from_tables(spark, root))

