"""A schema for JSON records that declare none."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kinds of values; on equal counts the earlier one wins.
KINDS = {str: "string", float: "number", int: "number", bool: "boolean", dict: "object", list: "array"}
#: Stands for the elements of an array in a path.
ELEMENT = 0

Path = tuple


def value_kinds(record: str) -> set[tuple[Path, str, bool]]:
    """Path and kind of every value in a record that is not null, and whether it is a number with a fraction."""
    found, todo = set(), []
    try:
        todo.append(((), json.loads(record)))
    except (ValueError, RecursionError):
        return found
    while todo:
        path, value = todo.pop()
        if value is None:
            continue
        found.add((path, KINDS[type(value)], isinstance(value, float)))
        if isinstance(value, dict):
            todo += [((*path, name), v) for name, v in value.items()]
        elif isinstance(value, list):
            todo += [((*path, ELEMENT), v) for v in value]
    return found


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        seen = Counter(kind for record in batch["value"] for kind in value_kinds(record or ""))
        yield pd.DataFrame([(json.dumps(p), k, f, n) for (p, k, f), n in seen.items()], columns=["path", "kind", "fraction", "n"])


def records(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """The text of every record under ``path``, in the column ``value``."""
    if layout == "lines":
        return spark.read.text(path).select("value")
    whole = spark.read.option("wholetext", "true").text(path)
    return whole.select(F.explode(F.from_json("value", "array<variant>")).alias("record")).select(F.to_json("record").alias("value"))


def infer_schema(spark: SparkSession, path: str, layout: str = "lines") -> T.StructType:
    """The schema that most records fit.

    Every field gets the kind of value that most records hold there, so a stray text among
    numbers reads as null and does not turn the column into text. Numbers are long, or double if
    any has a fraction. A field that is null everywhere is left out. All records are
    read; only the counts of their fields come to the driver.
    """
    counted = records(spark, path, layout).mapInPandas(_count, "path string, kind string, fraction boolean, n long")
    kinds, fractions, names = defaultdict(Counter), set(), defaultdict(set)
    for place, kind, fraction, n in counted.groupBy("path", "kind", "fraction").agg(F.sum("n")).collect():
        at = tuple(json.loads(place))
        kinds[at][kind] += n
        if at:
            names[at[:-1]].add(at[-1])
        if fraction:
            fractions.add(at)

    def build(at: Path) -> T.DataType:
        order = list(dict.fromkeys(KINDS.values()))
        kind = min(kinds[at], key=lambda k: (-kinds[at][k], order.index(k)), default="string")
        if kind == "object":
            return T.StructType([T.StructField(name, build((*at, name))) for name in sorted(n for n in names[at] if n != ELEMENT)])
        if kind == "array":
            return T.ArrayType(build((*at, ELEMENT)))
        return {"string": T.StringType(), "boolean": T.BooleanType(), "number": T.DoubleType() if at in fractions else T.LongType()}[kind]

    return build(()) if kinds[()]["object"] else T.StructType([])
