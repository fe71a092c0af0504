"""From the API's answers to the published country table: one run date, or all that are unfinished."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookline.ingest.crawl import STEPS, Answer, Bronze, crawl, profile_rows, recorded_answers, stats_rows, title_codes
from rookline.plans.crawl import effective_runs
from rookline.plans.gold import country_summary, publish_gold
from rookline.plans.runs import merge_runs, untouched_silver
from rookline.plans.silver import players_silver
from rookline.plans.timeline import silver_at, version_counts, with_step
from rookline.schemas import GOLD_COLUMNS
from rookline.sources import read_table, scan_parquet, scan_written, work_dir, write_parquet

CATCH_UP_LOG = (
    "run_date date, run_id long, requests long, rejected long, players long, players_added long, players_changed long, countries_changed long"
)


def _runs(spark: SparkSession, tables: str, run_date: dt.date | None) -> tuple[DataFrame, dt.date]:
    """The runs that count up to a date (default: the latest), and that date."""
    runs = effective_runs(read_table(spark, tables, "crawl_runs"))
    latest = runs.agg(F.max("run_date")).first()[0]
    if latest is None:
        raise ValueError("there is no crawl run")
    return runs.where(F.col("run_date") <= F.lit(run_date or latest)), run_date or latest


def _crawl(spark: SparkSession, tables: str, folder: str, runs: DataFrame, answer: Answer | None, again: list[int]) -> Bronze:
    responses = read_table(spark, tables, "api_responses")
    crawlers = responses.select("run_id", "crawler_id").distinct().join(runs.select("run_id"), "run_id", "left_semi")
    return crawl(spark, folder, crawlers, title_codes(spark, tables), answer or recorded_answers(responses), again)


def refresh(spark: SparkSession, tables: str, folder: str, run_date: dt.date | None = None, answer: Answer | None = None) -> DataFrame:
    """Crawl, build silver and gold and publish for one run date; returns the published table.

    Documents of earlier runs that count are crawled once and stay in use. The date's
    own run is crawled anew, unless a stop left it unfinished: then it goes on where
    it was. Each step starts only after the one before has succeeded. Gold is
    written to a folder of its own before the table points to it, so readers always find whole files.
    """
    if not tables or not folder:
        raise ValueError("the tables and an output folder must be configured")
    runs, run_date = _runs(spark, tables, run_date)
    today = [r[0] for r in runs.where(F.col("run_date") == F.lit(run_date)).select("run_id").collect()]
    bronze = _crawl(spark, tables, f"{folder}/bronze", runs, answer, today)
    counted = F.broadcast(runs.select("run_id"))  # one row per date
    profiles, stats = (bronze.documents(e).join(counted, "run_id", "left_semi") for e in ("player", "stats"))
    write_parquet(players_silver(profile_rows(profiles), stats_rows(stats)), f"{folder}/silver/players")
    gold = f"{folder}/gold/run_date={run_date}/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    write_parquet(country_summary(scan_parquet(spark, f"{folder}/silver/players")), gold)
    return publish_gold(spark, gold)


def refresh_from_api(spark: SparkSession, root: str) -> DataFrame:
    """The whole daily run for the latest run date."""
    return refresh(spark, root, work_dir(spark, "refresh", root))


def catch_up(spark: SparkSession, tables: str, folder: str, answer: Answer | None = None) -> DataFrame:
    """Bring bronze, silver and gold in ``folder`` up to the latest run date; returns the log of all dates.

    Unfinished dates are merged into the state of the last finished one in a single pass,
    which gives each date's silver and gold as if it had been processed alone. The
    table is published after each date in turn. A date is finished once it is in the log,
    which is written last, so a stopped pass is done again from the same state.
    """
    if not tables or not folder:
        raise ValueError("the tables and an output folder must be configured")
    log = scan_written(spark, f"{folder}/passes/*/log", CATCH_UP_LOG)
    last = log.orderBy(F.desc("run_date")).first()
    runs, newest = _runs(spark, tables, None)
    if last is not None:
        runs = runs.where(F.col("run_date") > F.lit(last["run_date"]))
    days = {r["run_date"]: r["run_id"] for r in runs.select("run_date", "run_id").collect()}  # one small row per date
    if not days:
        return log
    bronze = _crawl(spark, tables, f"{folder}/bronze", runs, answer, [])
    path, state = f"{folder}/passes/{newest}", f"{folder}/passes/{last['run_date']}" if last is not None else None
    rows = (with_step(made(bronze.documents(e)), runs) for made, e in ((profile_rows, "player"), (stats_rows, "stats")))
    versions = merge_runs(state, *rows, path)

    dates = sorted(days)
    known = [last["run_date"]] if last is not None else []
    every_row = versions.union(untouched_silver(versions, path))
    gold = country_summary(silver_at(every_row, known + dates), "at").withColumnRenamed("at", "run_date")
    gold.hint("rebalance", "run_date").write.mode("overwrite").partitionBy("run_date").parquet(f"{path}/gold")
    gold = scan_written(spark, f"{path}/gold", gold.schema)

    places = F.array(*map(F.lit, known + dates))
    order = Window.partitionBy("country").orderBy("place")
    seen = gold.select("country", F.struct(*GOLD_COLUMNS).alias("row"), F.array_position(places, F.col("run_date")).alias("place"))
    seen = seen.select("place", "row", F.lag("place").over(order).alias("before"), F.lag("row").over(order).alias("old"), F.lead("place").over(order).alias("after"))
    same = (F.col("before") == F.col("place") - 1) & F.col("row").eqNullSafe(F.col("old"))
    came = seen.where(~F.coalesce(same, F.lit(False))).select("place")
    went = seen.where((F.col("place") < len(known + dates)) & ~F.col("after").eqNullSafe(F.col("place") + 1)).select((F.col("place") + 1).alias("place"))
    countries = came.union(went).groupBy(F.element_at(places, F.col("place").cast("int")).alias("run_date")).agg(F.count(F.lit(1)).alias("countries_changed"))

    asked = None
    for endpoint in STEPS:
        part = bronze.requests(endpoint).select("run_id", "reason")
        asked = part if asked is None else asked.union(part)
    asked = asked.groupBy("run_id").agg(F.count(F.lit(1)).alias("requests"), F.count("reason").alias("rejected"))
    every = spark.createDataFrame(sorted(days.items()), "run_date date, run_id long")
    players = version_counts(versions).withColumnRenamed("at", "run_date")
    found = every.join(asked, "run_id", "left").join(players, "run_date", "left").join(countries, "run_date", "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    total = F.sum(count("added")).over(Window.orderBy("run_date")) + F.lit(last["players"] if last is not None else 0)  # one row per date
    done = found.select(
        "run_date",
        "run_id",
        count("requests").alias("requests"),
        count("rejected").alias("rejected"),
        total.alias("players"),
        count("added").alias("players_added"),
        count("changed").alias("players_changed"),
        count("countries_changed").alias("countries_changed"),
    )
    with_rows = {r[0] for r in gold.select("run_date").distinct().collect()}
    for day in dates:
        if day in with_rows:
            publish_gold(spark, f"{path}/gold/run_date={day}")
    done.write.mode("overwrite").parquet(f"{path}/log")
    return scan_written(spark, f"{folder}/passes/*/log", CATCH_UP_LOG)


def catch_up_from_api(spark: SparkSession, root: str) -> DataFrame:
    """Process all unfinished run dates; the log has one row per date."""
    return catch_up(spark, root, work_dir(spark, "catch_up", root))
