"""Keyed tables that are updated in the hash buckets that new rows fall into.

Every update has a folder of its own. It holds the changed buckets and a short list of
where the newest rows of all buckets are, in this folder or in earlier ones. The list is
written last, so a stopped update leaves the table before it whole, and can be done again.
Folders of earlier updates must stay in place as long as a list names them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rookline.sources.storage import scan_written

BUCKETS = 16
PLACES = "bucket int, folder string"


def bucket_of(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")


def buckets_in(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """The buckets that ``rows`` fall into, at most ``BUCKETS`` numbers."""
    return [r[0] for r in rows.select(bucket_of(keys).alias("bucket")).distinct().collect()]


def read_buckets(spark: SparkSession, path: str | None, schema: T.StructType | str, only: Column | None = None) -> DataFrame:
    """Rows of the table as it was after the update in ``path``; None stands for an empty table.

    ``only`` is a condition on ``bucket`` and ``folder``; other buckets are not read.
    """
    places = scan_written(spark, f"{path}/places", PLACES) if path is not None else spark.createDataFrame([], PLACES)
    folders = [r["folder"] for r in (places if only is None else places.where(only)).collect()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def write_buckets(rows: DataFrame, keys: Sequence[str], path: str, before: str | None) -> None:
    """Write ``rows``, which are whole buckets, as the update in ``path`` that follows the one in ``before``."""
    spark = rows.sparkSession
    rows.withColumn("bucket", bucket_of(keys)).hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/rows")
    places = {r["bucket"]: r["folder"] for r in scan_written(spark, f"{before}/places", PLACES).collect()} if before is not None else {}
    for (bucket,) in scan_written(spark, f"{path}/rows", "bucket int").distinct().collect():
        places[bucket] = f"{path}/rows/bucket={bucket}"
    spark.createDataFrame(sorted(places.items()), PLACES).coalesce(1).write.mode("overwrite").parquet(f"{path}/places")


def merge_buckets(rows: DataFrame, keys: Sequence[str], reduce: Callable[[DataFrame], DataFrame], path: str, before: str | None) -> None:
    """Merge new ``rows`` into the table; ``reduce`` cuts old and new rows together to those that stay."""
    held = read_buckets(rows.sparkSession, before, rows.schema, F.col("bucket").isin(buckets_in(rows, keys)))
    write_buckets(reduce(rows.union(held)), keys, path, before)
