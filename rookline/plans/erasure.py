"""Erasing players' personal data from every landed table."""

from __future__ import annotations

import json
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rookline.functions import is_blank, is_json_object, parse_json
from rookline.plans.gold import country_summary
from rookline.plans.silver import players_silver
from rookline.schemas import ROSTER_BODY
from rookline.sources import fresh_dir, read_table, scan_parquet, stored, table_path, write_parquet

TABLES = ("roster_docs", "profiles", "stats_snapshots", "responses")


def without_players(body: str, names: set[str]) -> str:
    """A JSON object's text without these ``players``; every other character stays as it is."""
    decode = json.JSONDecoder()
    skip = lambda i: i + len(body[i:]) - len(body[i:].lstrip(" \t\r\n,:"))
    out, copied, at = [], 0, skip(body.index("{") + 1)
    while body[at] != "}":
        field, at = decode.raw_decode(body, at)
        at = skip(at)
        value, end = decode.raw_decode(body, at)
        if field == "players" and isinstance(value, list):
            left = [p for p in value if not (isinstance(p, str) and p in names)]
            if len(left) < len(value):
                out += [body[copied:at], json.dumps(left, ensure_ascii=body.isascii())]
                copied = end
        at = skip(end)
    return "".join(out) + body[copied:]


@F.pandas_udf(T.StringType())
def _cut(body: pd.Series, names: pd.Series) -> pd.Series:
    return pd.Series([without_players(b, set(n)) for b, n in zip(body, names)], dtype=object)


def _listed(rows: DataFrame, key: str, players, erased: DataFrame) -> DataFrame:
    """Per ``key``, the names of its list that must go, spelled as they are there."""
    listed = rows.select(key, F.explode(players).alias("listed")).withColumn("name", F.lower("listed"))
    return listed.join(erased, "name", "left_semi").groupBy(key).agg(F.collect_set("listed").alias("gone"))


def erase_players(spark: SparkSession, tables: str, target: str, player_ids: Sequence[int] | None = None) -> DataFrame:
    """Write the four landed tables below ``target`` without these players, and report what was removed.

    Without ``player_ids``, players are erased whose account was closed at any time. Their
    names are all usernames that profiles pairs with the ids, in any letter case. Rows of
    these players are deleted; rosters, and the raw bodies of roster responses, lose the
    names and stay. A roster body that is no JSON object cannot be searched, so it becomes null.
    One row per table: ``rows_before``, ``rows_deleted`` and ``rows_changed``.
    """
    old = {t: read_table(spark, tables, t) for t in TABLES}
    profiles = old["profiles"]
    if player_ids is None:
        ids = profiles.where(F.col("status").startswith("closed") & F.col("player_id").isNotNull()).select("player_id").distinct()
    else:
        ids = spark.createDataFrame([(i,) for i in player_ids], "player_id long")
    ids = stored(ids, "erased-ids")
    named = profiles.join(ids, "player_id", "left_semi").where(~is_blank("username"))
    names = stored(named.select(F.lower("username").alias("name")).distinct(), "erased-names")
    unnamed = lambda rows, column: rows.join(names, F.lower(rows[column]) == names["name"], "left_anti")

    new = {"profiles": unnamed(profiles.join(ids, "player_id", "left_anti"), "username"), "stats_snapshots": unnamed(old["stats_snapshots"], "username")}

    rosters = old["roster_docs"]
    gone = _listed(rosters, "doc_id", F.col("players"), names)
    stays = lambda player: player.isNull() | ~F.array_contains("gone", player)
    edited = F.when(F.col("gone").isNull(), F.col("players")).otherwise(F.filter("players", stays))
    rosters = rosters.join(gone, "doc_id", "left").withColumn("players", edited).withColumn("_changed", F.col("gone").isNotNull())
    new["roster_docs"] = rosters.select(*old["roster_docs"].columns, "_changed")

    raw = old["responses"]
    titled = F.col("endpoint") == "titled"
    readable = raw.where(titled & is_json_object("body"))
    gone = _listed(readable, "request_id", parse_json(F.col("body"), ROSTER_BODY)["players"], names)
    unreadable = titled & F.col("body").isNotNull() & ~is_json_object("body")
    kept = unnamed(raw.where(~titled), "request_key").withColumn("_changed", F.lit(False))
    marked = raw.where(titled).join(gone, "request_id", "left").select(*raw.columns, "gone", unreadable.alias("_unreadable"))
    cut = marked.where("gone is not null").withColumn("body", _cut("body", "gone")).withColumn("_changed", F.lit(True))
    rest = marked.where("gone is null").withColumn("body", F.when(~F.col("_unreadable"), F.col("body"))).withColumn("_changed", F.col("_unreadable"))
    for part in (cut, rest):
        kept = kept.union(part.select(*raw.columns, "_changed"))
    new["responses"] = kept

    report = None
    for table in TABLES:
        rows = stored(new[table] if "_changed" in new[table].columns else new[table].withColumn("_changed", F.lit(False)), "erased")
        write_parquet(rows.select(old[table].columns), table_path(target, table))
        before = old[table].agg(F.count(F.lit(1)).alias("rows_before"))
        after = rows.agg(F.count(F.lit(1)).alias("left"), F.count_if("_changed").alias("rows_changed"))
        line = before.join(after, F.lit(True)).select(  # one row each
            F.lit(table).alias("table_name"), "rows_before", (F.col("rows_before") - F.col("left")).alias("rows_deleted"), "rows_changed"
        )
        report = line if report is None else report.union(line)
    return report


def erase_closed_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Erase all closed accounts, then rebuild silver and gold from what is left."""
    target = fresh_dir(spark, "erased-tables")
    report = stored(erase_players(spark, root, target), "erasure-report")
    write_parquet(players_silver(read_table(spark, target, "profiles"), read_table(spark, target, "stats_snapshots")), f"{target}/silver/players")
    write_parquet(country_summary(scan_parquet(spark, f"{target}/silver/players")), f"{target}/gold/stats_by_country")
    return report
