"""Publishing a Parquet layer as a named external SQL table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def publish_table(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    schema: T.StructType,
    database_location: str | None = None,
) -> DataFrame:
    """Expose the Parquet files under ``path`` as ``database.table``.

    The database is created when missing; the table is external (dropping it
    leaves the files) and declares ``schema``, so consumers see fixed types.
    An existing table is pointed at ``path`` again, and the table is refreshed so a new write is seen whole. Returns the table.
    """
    location = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{location}")
    name = f"`{database}`.`{table}`"
    if spark.catalog.tableExists(f"{database}.{table}"):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    else:
        spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(f"{database}.{table}")

