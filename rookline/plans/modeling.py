"""Identity resolution and models over the player tables.

- Identities: usernames and player ids linked through renames form connected
  components, found by graph contraction without a limit on rounds.
- Title classifier: a random forest (Spark ML, trained on executors) that
  predicts a player's title from ratings and game records; evaluated on a
  held-out split chosen by a hash of the player id.
- Rating forecast: a per-username least-squares trend of blitz rating over
  time, from aggregate sums only, projected to the next expected run.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.functions import is_blank, mode_leaf
from rookline.operators.components import connected_components
from rookline.plans.history import latest_snapshots, rating_history
from rookline.plans.profiles import player_directory
from rookline.schemas import MODES, TITLE_CODES
from rookline.sources import read_table, stored


def identity_components(profiles: DataFrame) -> DataFrame:
    """Connected identities of usernames and player ids (one row per username).

    Player ids that share a username are linked; a chain of renames of any length
    ends up in one component, named by its smallest player id.
    """
    named = stored(
        profiles.where(F.col("player_id").isNotNull() & ~is_blank("username")).select("player_id", "username").distinct(), "identities"
    )
    first = stored(named.groupBy("username").agg(F.min("player_id").alias("first")), "first-ids")
    members = connected_components(named.join(first, "username").select("player_id", "first"))
    ids = members.groupBy("component").agg(F.count(F.lit(1)).alias("ids"))
    labels = stored(first.join(members.withColumnRenamed("node", "first"), "first").select("username", "component"), "identity-labels")
    names = labels.groupBy("component").agg(F.count(F.lit(1)).alias("usernames"))
    return labels.join(ids, "component").join(names, "component").select(
        "username", F.col("component").alias("component_id"), "ids", "usernames"
    )


def player_identity_components(spark: SparkSession, root: str) -> DataFrame:
    return identity_components(read_table(spark, root, "profiles"))


FEATURES = [f"{m}_{x}" for m in MODES for x in ("last", "best", "win", "loss", "draw", "present")]


def title_training_rows(profiles: DataFrame, stats: DataFrame) -> DataFrame:
    """Players with a catalog title and the features of their newest snapshot."""
    directory = player_directory(profiles, counted=False).where(F.col("title").isin(TITLE_CODES)).select("player_id", "username", "title")
    latest = latest_snapshots(stats, counted=False)
    feats = latest.select(
        "username",
        *[
            F.coalesce(mode_leaf(m, path), F.lit(0)).cast("double").alias(f"{m}_{name}")
            for m in MODES
            for name, path in (("last", "last.rating"), ("best", "best.rating"), ("win", "record.win"), ("loss", "record.loss"), ("draw", "record.draw"))
        ],
        *[F.col(f"chess_{m}").isNotNull().cast("double").alias(f"{m}_present") for m in MODES],
    )
    return directory.join(feats, "username", "inner")


def held_out(df: DataFrame, test_percent: int = 20) -> tuple[DataFrame, DataFrame]:
    """Deterministic train/test split by a hash of player_id."""
    bucket = F.pmod(F.xxhash64("player_id"), F.lit(100))
    return df.where(bucket >= test_percent), df.where(bucket < test_percent)


def title_classifier(profiles: DataFrame, stats: DataFrame, seed: int = 7) -> DataFrame:
    """Predicted title for every held-out player, with the true title.

    Columns: player_id, username, title, predicted_title, correct.
    """
    rows = title_training_rows(profiles, stats)
    train, test = held_out(rows)
    indexer = StringIndexerModel.from_labels(TITLE_CODES, inputCol="title", outputCol="label", handleInvalid="skip")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=seed)
    back = IndexToString(inputCol="prediction", outputCol="predicted_title", labels=TITLE_CODES)
    model = Pipeline(stages=[indexer, assembler, forest, back]).fit(train)
    scored = model.transform(test)
    return scored.select(
        "player_id", "username", "title", "predicted_title", (F.col("title") == F.col("predicted_title")).alias("correct")
    )


def title_classifier_from_ratings(spark: SparkSession, root: str) -> DataFrame:
    return title_classifier(read_table(spark, root, "profiles"), read_table(spark, root, "stats_snapshots"))


DAY = 86400.0
#: Readings below this are faults of the source, not ratings.
LEAST_RATING = 100


def rating_forecast(history: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Blitz forecast per username at the next expected run start.

    Ratings wander without a lasting trend, so the forecast is the newest
    plausible rating (the newest of all if none is plausible): held out, it errs
    less than a fitted line or the plain last value. ``slope_per_day`` reports the
    least-squares trend. All of it comes from sums and maxima that aggregate
    partially. The next run is expected one average run interval after the latest
    run start.
    """
    starts = crawl_runs.agg(
        F.max(F.unix_seconds("started_at")).alias("last"),
        F.min(F.unix_seconds("started_at")).alias("first"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    interval = (starts["last"] - starts["first"]) / (starts["n"] - 1) if starts["n"] > 1 else DAY
    next_run = starts["last"] + interval
    origin = starts["first"]
    pts = history.where(F.col("blitz_last").isNotNull() & F.col("snapshot_time").isNotNull()).select(
        "username", ((F.col("snapshot_time") - origin) / DAY).alias("x"), F.col("blitz_last").cast("double").alias("y"), "snapshot_time"
    )
    s = pts.groupBy("username").agg(
        F.count(F.lit(1)).alias("points"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.max_by("y", "snapshot_time").alias("last_rating"),
        F.max_by("y", F.when(F.col("y") >= LEAST_RATING, F.col("snapshot_time"))).alias("last_plausible"),
    )
    n = F.col("points")
    denom = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when((n >= 2) & (F.abs(denom) > 1e-9), (n * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    return s.select(
        "username",
        "points",
        F.col("last_rating").cast("long").alias("last_rating"),
        slope.alias("slope_per_day"),
        F.lit(int(next_run)).cast("long").alias("forecast_time"),
        F.coalesce("last_plausible", "last_rating").alias("forecast_blitz"),
    )


def rating_forecast_next_run(spark: SparkSession, root: str) -> DataFrame:
    runs = read_table(spark, root, "crawl_runs")
    return rating_forecast(rating_history(read_table(spark, root, "stats_snapshots"), runs), runs)
