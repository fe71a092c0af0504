"""Landing raw crawl responses as bronze documents, with failures kept aside.

A response is landed when its status is exactly 200 and its body, trimmed,
is one JSON object; every other response goes to a rejects table with the
reason. Landed documents are written as JSON Lines partitioned by run and
endpoint, and rerunning a run replaces only that run's partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rookline.functions import build_url, epoch_seconds, is_blank, is_json_object, parse_json, strip_whitespace
from rookline.schemas import PROFILE, PROFILE_BODY, STATS_BODY
from rookline.sources import (
    fresh_dir,
    read_table,
    scan_json,
    write_json_arrays,
    write_json_batches,
    write_json_lines,
    write_parquet,
)

DEFAULT_STATS_BASE = "https://api.example.test/pub/player/"

_LANDED_BODY = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("players", T.ArrayType(T.StringType())),
    ]
)


def rejection_reason(status: Column, body: Column) -> Column:
    """Why a response yields no document, or null when it is landed."""
    return (
        F.when(status != 200, F.lit("http_status"))
        .when(body.isNull() | (strip_whitespace(body) == ""), F.lit("empty_body"))
        .when(~is_json_object(body), F.lit("malformed_json"))
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    return responses.withColumn("reason", rejection_reason(F.col("status"), F.col("body")))


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Every response that produced no usable document, with the reason."""
    return (
        classify_responses(responses)
        .where(F.col("reason").isNotNull())
        .select("request_id", "run_id", "endpoint", "request_key", "status", "reason")
    )


def landed_documents(responses: DataFrame) -> DataFrame:
    """One row per landed response, with its username, title and roster size.

    The requested key wins over any username inside a stats body.
    """
    ok = classify_responses(responses).where(F.col("reason").isNull())
    parsed = ok.withColumn("_doc", parse_json(F.col("body"), _LANDED_BODY))
    titled = F.col("endpoint") == "titled"
    return parsed.select(
        "request_id",
        "run_id",
        "endpoint",
        "request_key",
        "fetched_at",
        F.when(~titled, F.col("request_key")).alias("username"),
        F.when(titled, F.col("request_key")).otherwise(F.col("_doc.title")).alias("title"),
        F.when(titled, F.coalesce(F.size(F.col("_doc.players")), F.lit(0)))
        .cast("int")
        .alias("n_players"),
        "body",
    )


def land_bronze(spark: SparkSession, responses: DataFrame, output_root: str, run_id: int | None = None) -> tuple[str, str]:
    """Write landed documents (JSON Lines by run and endpoint) and rejects.

    With ``run_id`` only that run is landed, and its folders are replaced whole:
    nothing of an earlier attempt stays, even where the new one has no rows.
    Without it the layer is written anew for all runs in ``responses``. Returns the
    landed and rejects paths.
    """
    if not output_root:
        raise ValueError("an output root must be configured before landing")
    landed_path = f"{output_root.rstrip('/')}/bronze/documents"
    rejects_path = f"{output_root.rstrip('/')}/bronze/rejects"
    if run_id is None:
        write_json_lines(landed_documents(responses), landed_path, partition_by=["run_id", "endpoint"], whole=True)
        rejected_responses(responses).write.mode("overwrite").partitionBy("run_id").parquet(rejects_path)
    else:
        one = responses.where(F.col("run_id") == run_id)
        write_json_lines(landed_documents(one).drop("run_id"), f"{landed_path}/run_id={run_id}", partition_by=["endpoint"], whole=True)
        rejected_responses(one).drop("run_id").write.mode("overwrite").parquet(f"{rejects_path}/run_id={run_id}")
    return landed_path, rejects_path


_LANDED_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("request_key", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("username", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("n_players", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("run_id", T.LongType()),
    ]
)

LANDED_COLUMNS = ["request_id", "run_id", "endpoint", "request_key", "fetched_at", "username", "title", "n_players"]


def land_bronze_documents(spark: SparkSession, root: str) -> DataFrame:
    """Land every response under ``root`` and return the landed documents read back."""
    out = fresh_dir(spark, "landing")
    landed_path, _ = land_bronze(spark, read_table(spark, root, "responses"), out)
    return scan_json(spark, landed_path, _LANDED_SCHEMA, layout="lines").select(*LANDED_COLUMNS)


def rejected_responses_job(spark: SparkSession, root: str) -> DataFrame:
    return rejected_responses(read_table(spark, root, "responses"))


def stats_fetch_queue(profiles: DataFrame, base: str = DEFAULT_STATS_BASE) -> DataFrame:
    """One stats request per (run, username) among profiles with a usable username."""
    usable = profiles.where(~is_blank("username"))
    queue = usable.groupBy("run_id", "username").agg(F.min("roster_title").alias("roster_title"))
    return queue.select("run_id", "username", "roster_title", build_url(base, "username", "/stats").alias("url"))


def stats_fetch_queue_job(spark: SparkSession, root: str) -> DataFrame:
    return stats_fetch_queue(read_table(spark, root, "profiles"))


def stamp_stats_snapshots(responses: DataFrame) -> DataFrame:
    """Successful stats bodies as snapshots stamped with the requested username."""
    ok = responses.where((F.col("endpoint") == "stats") & (F.col("status") == 200) & is_json_object(F.col("body")))
    parsed = ok.withColumn("_s", parse_json(F.col("body"), STATS_BODY))
    return parsed.select(
        "request_id",
        "run_id",
        F.col("request_key").alias("username"),
        epoch_seconds("fetched_at").alias("snapshot_ts"),
        F.col("_s.chess_blitz.last.rating").alias("blitz_last_rating"),
        F.col("_s.chess_blitz.best.rating").alias("blitz_best_rating"),
        F.col("_s.chess_rapid.last.rating").alias("rapid_last_rating"),
        F.col("_s.chess_rapid.best.rating").alias("rapid_best_rating"),
        F.col("_s.fide").alias("fide"),
    )


def stamp_stats_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    return stamp_stats_snapshots(read_table(spark, root, "responses"))


def parse_profile_bodies(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed profile bodies and the quarantined (unparseable) ones."""
    candidates = responses.where((F.col("endpoint") == "player") & (F.col("status") == 200))
    good = is_json_object(F.col("body"))
    parsed = candidates.where(good).withColumn("_p", parse_json(F.col("body"), PROFILE_BODY))
    out = parsed.select("request_id", "run_id", *[F.col(f"_p.{f.name}").alias(f.name) for f in PROFILE_BODY.fields])
    quarantine = candidates.where(~good).select("request_id", "run_id", "body")
    return out, quarantine


def parse_profile_bodies_job(spark: SparkSession, root: str) -> DataFrame:
    """Parsed profiles; the bodies that are not JSON objects go to a quarantine table."""
    parsed, quarantine = parse_profile_bodies(read_table(spark, root, "responses"))
    write_parquet(quarantine, fresh_dir(spark, "quarantine/profile_bodies"))
    return parsed


def json_batch_manifest(spark: SparkSession, profiles: DataFrame, path: str, batch_size: int = 100) -> DataFrame:
    """Land profiles per (run, roster title) in files of at most ``batch_size`` records.

    Returns, per folder, the records and files actually written, read back
    from the landed files themselves.
    """
    write_json_batches(profiles, path, batch_size, ["run_id", "roster_title"])
    data_fields = [f for f in PROFILE.fields if f.name not in ("run_id", "roster_title")]
    landed = scan_json(spark, path, T.StructType(data_fields), layout="lines").select(
        "run_id", "roster_title", F.col("_metadata.file_path").alias("_file")
    )
    return landed.groupBy(F.col("run_id").cast("long").alias("run_id"), "roster_title").agg(
        F.count(F.lit(1)).alias("documents"), F.count_distinct("_file").alias("files")
    )


def json_batch_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    return json_batch_manifest(spark, read_table(spark, root, "profiles"), fresh_dir(spark, "json_batches"))


def _multiset_diff(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Rows read, rows missing from ``actual`` and extra in it, as multisets."""
    cols = expected.columns
    a = expected.groupBy(*cols).agg(F.count(F.lit(1)).alias("_in"))
    b = actual.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_out"))
    cond = [a[c].eqNullSafe(b[c]) for c in cols]
    j = a.join(b, cond, "full_outer")
    n_in = F.coalesce(F.col("_in"), F.lit(0))
    n_out = F.coalesce(F.col("_out"), F.lit(0))
    return j.agg(
        F.coalesce(F.sum(n_out), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.greatest(n_in - n_out, F.lit(0))), F.lit(0)).cast("long").alias("missing"),
        F.coalesce(F.sum(F.greatest(n_out - n_in, F.lit(0))), F.lit(0)).cast("long").alias("extra"),
    )


def landed_json_roundtrip(spark: SparkSession, profiles: DataFrame, folder: str, batch_size: int = 100) -> DataFrame:
    """Write profiles as JSON arrays and as JSON Lines, read both back, compare.

    Both layouts are read with the declared profile schema and the layout
    stated explicitly. One row per layout: records read, input rows missing
    and read rows extra (multiset comparison, null equal to null).
    """
    expected = profiles.select(*[f.name for f in PROFILE.fields])
    array_path, lines_path = f"{folder}/array", f"{folder}/lines"
    write_json_arrays(expected, array_path, batch_size)
    write_json_lines(expected, lines_path)
    names = [f.name for f in PROFILE.fields]
    out = None
    for layout, path in (("array", array_path), ("lines", lines_path)):
        read = scan_json(spark, path, PROFILE, layout=layout).select(*names)
        row = _multiset_diff(expected, read).select(F.lit(layout).alias("layout"), "rows", "missing", "extra")
        out = row if out is None else out.unionByName(row)
    return out


def landed_json_roundtrip_job(spark: SparkSession, root: str) -> DataFrame:
    return landed_json_roundtrip(spark, read_table(spark, root, "profiles"), fresh_dir(spark, "json_roundtrip"))
