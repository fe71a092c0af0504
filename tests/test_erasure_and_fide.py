"""Erasure against a plain version over all rows, and the estimate of official ratings."""

from __future__ import annotations

import json

import pytest
from conftest import data_root
from pyspark.sql import functions as F

from rookline.plans import erasure, fide
from rookline.sources import read_table


def test_player_names_are_cut_from_bodies_and_nothing_else():
    # Made-up bodies with odd spacing, escapes, repeated fields and nested lists.
    body = '{ "a" : [1, {"players": ["x"]}],"players":["x", "\\u00e9", null, 3 , "y"] ,"players": [], "z":"players"}'
    assert erasure.without_players(body, {"x", "é"}) == '{ "a" : [1, {"players": ["x"]}],"players":[null, 3, "y"] ,"players": [], "z":"players"}'
    assert erasure.without_players(body, {"q"}) == body
    assert erasure.without_players(' {"players": ["é", "x"]}\n', {"x"}) == ' {"players": ["é"]}\n'


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_erasure_equals_a_plain_version(spark, tmp_path, which):
    root, target = f"{data_root()}/{which}", str(tmp_path / "once")
    old = {t: read_table(spark, root, t).collect() for t in erasure.TABLES}
    ids = {r["player_id"] for r in old["profiles"] if (r["status"] or "").startswith("closed")} - {None}
    names = {r["username"].lower() for r in old["profiles"] if r["player_id"] in ids and r["username"]}
    erased = lambda name: name is not None and name.lower() in names
    want, changed = {}, dict.fromkeys(erasure.TABLES, 0)
    want["profiles"] = [r for r in old["profiles"] if r["player_id"] not in ids and not erased(r["username"])]
    want["stats_snapshots"] = [r for r in old["stats_snapshots"] if not erased(r["username"])]
    want["roster_docs"] = [{**r.asDict(), "players": r["players"] and [p for p in r["players"] if not erased(p)]} for r in old["roster_docs"]]
    changed["roster_docs"] = sum(w["players"] != r["players"] for w, r in zip(want["roster_docs"], old["roster_docs"]))
    want["responses"] = []
    for r in old["responses"]:
        body = r["body"]
        if r["endpoint"] != "titled":
            if erased(r["request_key"]):
                continue
        elif body is not None:
            try:
                found = json.loads(body)
            except ValueError:
                found = None
            if not isinstance(found, dict):
                body = None
            elif any(isinstance(p, str) and erased(p) for p in found.get("players") or []):
                body = json.dumps({**found, "players": [p for p in found["players"] if not (isinstance(p, str) and erased(p))]}, ensure_ascii=body.isascii())
            changed["responses"] += body != r["body"]
        want["responses"].append({**r.asDict(), "body": body})
    report = {r["table_name"]: tuple(r)[1:] for r in erasure.erase_players(spark, root, target).collect()}
    assert report == {t: (len(old[t]), len(old[t]) - len(want[t]), changed[t]) for t in erasure.TABLES}
    assert names and changed["responses"] and changed["roster_docs"]
    for t in erasure.TABLES:
        rows = [w if isinstance(w, dict) else w.asDict() for w in want[t]]
        assert sorted(map(str, (r.asDict() for r in read_table(spark, target, t).collect()))) == sorted(map(str, rows)), t
    again = erasure.erase_players(spark, target, str(tmp_path / "twice")).collect()
    assert all(r["rows_deleted"] == r["rows_changed"] == 0 for r in again)


def test_erasing_named_ids(spark, tiny, tmp_path):
    some = read_table(spark, tiny, "profiles").where("status not like 'closed%' and player_id is not null").first()["player_id"]
    erasure.erase_players(spark, tiny, str(tmp_path), [some])
    left = read_table(spark, str(tmp_path), "profiles")
    assert left.where(F.col("player_id") == some).isEmpty() and not left.where("status like 'closed%'").isEmpty()


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_fide_estimates(spark, which):
    stats = read_table(spark, f"{data_root()}/{which}", "stats_snapshots")
    found = {r["username"]: r for r in fide.fide_rating_estimate(stats).collect()}
    assert len(found) == stats.select("username").distinct().count()
    assert all(r["estimated_fide"] is not None for r in found.values())
    known = sorted(r["known_fide"] for r in found.values() if r["known_fide"] is not None)
    middle = known[len(known) // 2]
    error = sum(abs(r["estimated_fide"] - r["known_fide"]) for r in found.values() if r["known_fide"] is not None)
    assert len(known) >= 300 and error <= 2 / 3 * sum(abs(k - middle) for k in known)


def test_own_fide_never_reaches_the_estimate(spark, tiny):
    stats = read_table(spark, tiny, "stats_snapshots")
    before = {r["username"]: r["estimated_fide"] for r in fide.fide_rating_estimate(stats).collect()}
    name = stats.where("fide is not null").agg(F.min("username")).first()[0]
    changed = stats.withColumn("fide", F.when(F.col("username") == name, 3000).otherwise(F.col("fide")))
    after = {r["username"]: r["estimated_fide"] for r in fide.fide_rating_estimate(changed).collect()}
    assert after[name] == before[name] and after != before


def test_fide_without_any_known_rating(spark, tiny):
    none = read_table(spark, tiny, "stats_snapshots").withColumn("fide", F.lit(None).cast("long"))
    assert {r["estimated_fide"] for r in fide.fide_rating_estimate(none).collect()} == {float(fide.MIDDLE)}
