"""Parquet and JSON layers: writers and readers with declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rookline.sources.inference import infer_schema

# Microsecond timestamps survive a JSON round trip only with an explicit format.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

LAYOUTS = ("lines", "array")


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace a whole unpartitioned Parquet layer."""
    df.write.mode("overwrite").parquet(path)


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet files under ``path``, or no rows as long as nothing was written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_json_lines(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    replace_partitions: bool = True,
    max_records_per_file: int | None = None,
    whole: bool = False,
) -> None:
    """Land documents as JSON Lines, one record per line, nulls kept as null.

    With ``partition_by`` and ``replace_partitions`` a rerun replaces only the
    partitions present in ``df`` (dynamic partition overwrite), or with ``whole``
    everything under ``path``.
    """
    writer = (
        df.write.mode("overwrite" if replace_partitions else "append")
        .option("ignoreNullFields", "false")
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "static" if whole else "dynamic")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.json(path)


def scan_json(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    layout: str = "lines",
) -> DataFrame:
    """Read landed JSON with a declared schema; without one, with the schema that most records fit.

    ``layout`` must be stated: 'lines' reads one record per line (splittable),
    'array' reads files that each hold one JSON array of records. Reading one
    layout as the other silently loses rows, so there is no default guess.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}, got {layout!r}")
    reader = spark.read.schema(schema or infer_schema(spark, path, layout)).option("timestampFormat", JSON_TIMESTAMP_FORMAT).option("mode", "PERMISSIVE")
    if layout == "array":
        reader = reader.option("multiLine", "true")
    return reader.json(path)


def dense_index(df: DataFrame, keys: Sequence[str], index_col: str = "_idx") -> DataFrame:
    """A 0-based position for every row within its group of ``keys``.

    Positions are assigned per (group, input partition) and shifted by the
    sizes of the group's earlier partitions, so a very large group is numbered
    by many tasks instead of one. The order within a group follows the input.
    """
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    sizes = tagged.groupBy(*keys, "_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(*keys, "_pid").orderBy("_mid")
    numbered = tagged.withColumn("_local", F.row_number().over(local) - 1)
    cond = [numbered[k].eqNullSafe(offsets[k]) for k in keys] + [numbered["_pid"] == offsets["_pid"]]
    joined = numbered.join(offsets, on=cond, how="inner")
    return joined.select(
        *[numbered[c] for c in df.columns],
        (F.col("_offset") + F.col("_local")).alias(index_col),
    )


def write_json_batches(
    df: DataFrame,
    path: str,
    batch_size: int,
    partition_by: Sequence[str],
    partitions: int | None = None,
) -> None:
    """Land records as JSON Lines in the fewest files of at most ``batch_size``.

    Each group of ``partition_by`` gets its own folder holding ceil(n / B)
    files, of which at most one is partial. Rows are numbered within their group
    (skew-safe), cut into batches of B, and each batch is routed to a single
    write task; the writer's file limit then splits a task's rows at exactly
    the batch boundaries.
    """
    numbered = dense_index(df, partition_by)
    batched = numbered.withColumn("_batch", F.floor(F.col("_idx") / batch_size)).drop("_idx")
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    routed = batched.repartition(n, *partition_by, "_batch").sortWithinPartitions(*partition_by, "_batch").drop("_batch")
    (
        routed.write.mode("overwrite")
        .partitionBy(*partition_by)
        .option("maxRecordsPerFile", batch_size)
        .option("ignoreNullFields", "false")
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .json(path)
    )


def write_json_arrays(df: DataFrame, path: str, batch_size: int) -> None:
    """Land records as files that each hold one JSON array of at most B records.

    Records are numbered (skew-safe), grouped into batches of B, and each batch
    becomes one single-line array document in a folder of its own.
    """
    numbered = dense_index(df.withColumn("_all", F.lit(0)), ["_all"])
    encoded = numbered.select(
        F.floor(F.col("_idx") / batch_size).alias("batch"),
        F.to_json(
            F.struct(*[F.col(c) for c in df.columns]),
            {"ignoreNullFields": "false", "timestampFormat": JSON_TIMESTAMP_FORMAT},
        ).alias("_doc"),
    )
    arrays = encoded.groupBy("batch").agg(
        F.concat(F.lit("["), F.concat_ws(",", F.collect_list("_doc")), F.lit("]")).alias("value")
    )
    arrays.repartition("batch").write.mode("overwrite").partitionBy("batch").text(path)
