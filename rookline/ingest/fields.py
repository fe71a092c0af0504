"""Catalog of the fields that API documents really contain, to notice API changes."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.sources import read_table

COLUMNS = "endpoint string, path string, json_type string, documents bigint, first_run_id bigint, last_run_id bigint"


class Fields(list):
    """Names and values of a JSON object in their order, repeated names included."""


TYPE_NAMES = {Fields: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "number"}


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


#: The values of numbers do not matter, so that very long ones cost nothing.
DECODER = json.JSONDecoder(object_pairs_hook=Fields, parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=_refuse, strict=True)


def document_fields(body: str) -> set[tuple[str, str]]:
    """Path and type of every field of a JSON object; none if the body is anything else.

    Objects are entered at any depth, arrays are not.
    """
    try:
        document = DECODER.decode(body)
    except (ValueError, RecursionError):
        return set()
    found, todo = set(), [("", document)] if isinstance(document, Fields) else []
    while todo:
        prefix, fields = todo.pop()
        for name, value in fields:
            found.add((prefix + name, TYPE_NAMES[type(value)]))
            if isinstance(value, Fields):
                todo.append((f"{prefix}{name}.", value))
    return found


def _batch_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        seen: dict[tuple[str, str, str], tuple[int, int, int]] = {}
        for endpoint, run, body in zip(batch["endpoint"], batch["run_id"], batch["body"]):
            for path, kind in document_fields(body):
                n, first, last = seen.get((endpoint, path, kind), (0, run, run))
                seen[endpoint, path, kind] = n + 1, min(first, run), max(last, run)
        yield pd.DataFrame([(*k, *v) for k, v in seen.items()], columns=[c.split()[0] for c in COLUMNS.split(", ")])


def field_catalog(responses: DataFrame) -> DataFrame:
    """Per endpoint, field path and JSON type: how many documents have it, and in which runs it was first and last seen.

    Counts are summed per batch before the shuffle, so little more than the catalog itself is shuffled.
    """
    endpoint = F.when(F.contains("url", F.lit("/pub/titled/")), "titled").when(F.endswith("url", F.lit("/stats")), "stats").otherwise("player")
    good = responses.where("status = 200 AND body IS NOT NULL").select(endpoint.alias("endpoint"), "run_id", "body")
    return good.mapInPandas(_batch_fields, COLUMNS).groupBy("endpoint", "path", "json_type").agg(
        F.sum("documents").alias("documents"), F.min("first_run_id").alias("first_run_id"), F.max("last_run_id").alias("last_run_id")
    )


def api_field_catalog(spark: SparkSession, root: str) -> DataFrame:
    return field_catalog(read_table(spark, root, "api_responses"))
