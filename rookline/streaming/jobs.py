"""Structured Streaming versions of the incremental jobs.

Every job reads landed files as a stream and keeps a checkpoint, its tables and their
state in one folder, which is the same on every call. So a later call takes up only files that
came since. What a batch writes goes into a folder named by its batch id and rests only
on batches before it: a batch replayed after a stop writes the same again, and
nothing is lost or counted twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rookline.functions import mode_leaf, snapshot_time, utc_date
from rookline.operators import asc, desc, pick_one
from rookline.plans.gold import country_summary, publish_gold
from rookline.plans.silver import clean_profiles, flatten_stats, newest_stats_per_username, silver_order
from rookline.schemas import GOLD, PROFILE, PROFILE_OUTPUT_COLUMNS, SILVER_COLUMNS, STATS_SNAPSHOT
from rookline.sources import merge_buckets, read_buckets, scan_written, work_dir, write_parquet

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_source(root: str, name: str) -> str:
    """A streaming source path for table ``name`` under ``root``.

    The brace glob matches the table whether it is one Parquet file or a
    folder of landed files (a plain file path is not a valid stream source).
    """
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def landed_stream(spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_stream(rows: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None]) -> None:
    """Hand all rows that came since the last call to ``write``, batch by batch."""
    query = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, so it may outgrow the executors' memory."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def last_batch(spark: SparkSession, table: str, before: int | None = None) -> str | None:
    """Folder of the newest finished batch of ``table`` (below ``before``), None if there is none."""
    done = scan_written(spark, f"{table}/done", "batch_id long")
    found = (done if before is None else done.where(F.col("batch_id") < before)).agg(F.max("batch_id")).first()[0]
    return None if found is None else f"{table}/{found}"


def mark_done(spark: SparkSession, table: str, batch_id: int) -> None:
    spark.createDataFrame([(0,)], "mark int").coalesce(1).write.mode("overwrite").parquet(f"{table}/done/batch_id={batch_id}")


def merge_batch(rows: DataFrame, keys: list[str], reduce: Callable[[DataFrame], DataFrame], table: str, batch_id: int) -> None:
    """Merge one batch into a keyed table, of which only the buckets with new rows are written anew."""
    spark = rows.sparkSession
    merge_buckets(rows, keys, reduce, f"{table}/{batch_id}", last_batch(spark, table, batch_id))
    mark_done(spark, table, batch_id)


LATEST_COLUMNS = ["snapshot_time", "run_id", "blitz_last", "rapid_last", "bullet_last", "fide"]


def stream_latest_stats(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Newest snapshot per username, maintained as files arrive (late ones too).

    The table holds one row per username: the newest time, then the greatest run, then the
    smallest values. A late row with an older time never wins, one with a newer time does.
    """
    rows = landed_stream(spark, source, STATS_SNAPSHOT, max_files_per_trigger).select(
        "username",
        snapshot_time("snapshot_ts", "source_file").alias("snapshot_time"),
        "run_id",
        mode_leaf("blitz", "last.rating").alias("blitz_last"),
        mode_leaf("rapid", "last.rating").alias("rapid_last"),
        mode_leaf("bullet", "last.rating").alias("bullet_last"),
        "fide",
    )
    order = [desc("snapshot_time"), desc("run_id")] + [asc(c) for c in LATEST_COLUMNS[2:]]
    newest = lambda found: pick_one(found, ["username"], order, LATEST_COLUMNS)
    table = f"{folder}/table"
    run_stream(rows.where("username is not null"), f"{folder}/checkpoint", lambda batch, i: merge_batch(batch, ["username"], newest, table, i))
    return read_buckets(spark, last_batch(spark, table), rows.schema)


def stats_stream_latest(spark: SparkSession, root: str) -> DataFrame:
    return stream_latest_stats(spark, stream_source(root, "stats_snapshots"), work_dir(spark, "stream/stats_latest", root))


SEEN = "username string, row_hash long, row_hash_2 long, batch_id long, day date"
DAILY = "day date, snapshots long, players long"


def stream_daily_counts(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct snapshots and players per UTC capture day, as files arrive.

    Days never close: each batch keeps one short row per distinct snapshot (username and
    two hashes of the whole row) under its day, and counts only the days anew for which it
    brought rows. So a row counts however late it lands, and no state is held in memory.
    """
    whole = F.to_json(F.struct(*STATS_SNAPSHOT.fieldNames()))
    seen, counts = f"{folder}/seen", f"{folder}/counts"

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        short = batch.select(
            "username",
            F.xxhash64(whole).alias("row_hash"),
            F.xxhash64(F.lit("second"), whole).alias("row_hash_2"),
            utc_date(snapshot_time("snapshot_ts", "source_file")).alias("day"),
        )
        short.distinct().hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{seen}/batch_id={batch_id}")
        rows = scan_written(session, seen, SEEN).where(F.col("batch_id") <= batch_id)
        days = [r[0] for r in rows.where(F.col("batch_id") == batch_id).select("day").distinct().collect()]  # one value per day
        touched = F.coalesce(F.col("day").isin([d for d in days if d is not None]), F.lit(None in days))
        per_user = rows.where(touched).select("day", "username", "row_hash", "row_hash_2").distinct().groupBy("day", "username").agg(F.count(F.lit(1)).alias("n"))
        found = per_user.groupBy("day").agg(F.sum("n").alias("snapshots"), F.count("username").alias("players"))
        before = last_batch(session, counts, batch_id)
        if before is not None:
            found = found.union(scan_written(session, before, DAILY).where(~touched))
        found.coalesce(1).write.mode("overwrite").parquet(f"{counts}/{batch_id}")
        mark_done(session, counts, batch_id)

    run_stream(landed_stream(spark, source, STATS_SNAPSHOT, max_files_per_trigger), f"{folder}/checkpoint", write)
    return scan_written(spark, last_batch(spark, counts) or counts, DAILY)


def stats_stream_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return stream_daily_counts(spark, stream_source(root, "stats_snapshots"), work_dir(spark, "stream/daily_counts", root))


def stream_profile_dedup(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Land profile rows once each: exact repeats (a file read twice) are dropped.

    The stream's state holds one key per distinct row, on disk and in the checkpoint.
    """
    distinct_rows = landed_stream(spark, source, PROFILE, max_files_per_trigger).dropDuplicates(PROFILE.fieldNames())
    table = f"{folder}/table"
    with state_on_disk(spark):
        run_stream(distinct_rows, f"{folder}/checkpoint", lambda batch, i: write_parquet(batch, f"{table}/batch_id={i}"))
    order = ["player_id", "username", "name", "title", "country", "location", "followers", "status", "joined",
             "last_online", "is_streamer", "verified", "league", "roster_title", "run_id", "fetched_at"]
    return scan_written(spark, table, PROFILE).select(*order)


def profile_stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    return stream_profile_dedup(spark, stream_source(root, "profiles"), work_dir(spark, "stream/profile_dedup", root))


def best_profiles(found: DataFrame) -> DataFrame:
    """The profile row of every player and username that the silver order puts first."""
    order = [desc("_last_online_epoch"), desc("_fetched_micros")] + [asc(c) for c in PROFILE_OUTPUT_COLUMNS]
    return pick_one(found, ["player_id", "username"], order, [c for c in found.columns if c not in ("player_id", "username")])


def stream_gold(
    spark: SparkSession,
    profiles_source: str,
    stats_source: str,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Country summary kept current from the profile and stats streams.

    Each stream keeps a reduced table: the newest stats row per username, and
    the best profile row per player and username under the silver order. Both are exact for
    silver, so after every batch gold follows from these two tables (one row per player,
    not per landed row), whichever stream came first. Each summary is written to a folder of its
    own before the published table points to it, so readers always find whole files.
    """
    profiles = clean_profiles(landed_stream(spark, profiles_source, PROFILE, max_files_per_trigger)).where("username is not null")
    stats = flatten_stats(landed_stream(spark, stats_source, STATS_SNAPSHOT, max_files_per_trigger)).drop("run_id").where("username is not null")
    tables = {"profiles": f"{folder}/profiles", "stats": f"{folder}/stats"}

    def publish(session: SparkSession) -> str:
        best = read_buckets(session, last_batch(session, tables["profiles"]), profiles.schema)
        joined = best.join(read_buckets(session, last_batch(session, tables["stats"]), stats.schema), "username")
        silver = pick_one(joined, ["player_id"], silver_order(), [c for c in SILVER_COLUMNS if c != "player_id"])
        path = f"{folder}/gold/{uuid.uuid4().hex}"
        write_parquet(country_summary(silver.select(*SILVER_COLUMNS)), path)
        publish_gold(session, path)
        return path

    published = []
    for name, rows, reduce in (("stats", stats, newest_stats_per_username), ("profiles", profiles, best_profiles)):

        def write(batch: DataFrame, batch_id: int) -> None:
            merge_batch(batch, ["username"], lambda found: reduce(found).select(*batch.columns), tables[name], batch_id)
            published.append(publish(batch.sparkSession))

        run_stream(rows, f"{folder}/checkpoint_{name}", write)
    return scan_written(spark, published[-1] if published else publish(spark), GOLD)


def gold_stream_final(spark: SparkSession, root: str) -> DataFrame:
    return stream_gold(spark, stream_source(root, "profiles"), stream_source(root, "stats_snapshots"), work_dir(spark, "stream/gold", root))
