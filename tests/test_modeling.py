"""Identity components, title classifier, rating forecast and the fetcher."""

from __future__ import annotations

import numpy as np
from compare import duck
from pyspark.sql import functions as F

from rookline.ingest.fetch import fetch_documents, split_rejects
from rookline.plans import modeling


def test_identity_components_match_union_find(spark, odd):
    got = {r["username"]: r for r in modeling.player_identity_components(spark, odd).collect()}
    edges = duck(odd).execute(
        "SELECT DISTINCT player_id, username FROM profiles WHERE player_id IS NOT NULL AND username IS NOT NULL AND username <> ''"
    ).fetchall()
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for pid, name in edges:
        parent[find(("u", name))] = find(("p", pid))
    comp: dict = {}
    for pid, name in edges:
        comp.setdefault(find(("u", name)), set()).add((pid, name))
    assert set(got) == {n for _, n in edges}
    for members in comp.values():
        ids = {p for p, _ in members}
        names = {n for _, n in members}
        for n in names:
            assert (got[n]["component_id"], got[n]["ids"], got[n]["usernames"]) == (min(ids), len(ids), len(names))


def test_title_classifier_beats_majority_on_held_out_players(spark, sf001):
    preds = modeling.title_classifier_from_ratings(spark, sf001).toPandas()
    assert len(preds) > 50
    accuracy = preds["correct"].mean()
    majority = preds["title"].value_counts(normalize=True).iloc[0]
    assert accuracy > majority


def test_fetcher_isolates_failures(spark):
    # Made-up requests and transport for the test; no network is used.
    def transport(url):
        if url.endswith("boom"):
            raise TimeoutError("timed out")
        if url.endswith("gone"):
            return 410, None
        return 200, '{"ok": true}'

    reqs = spark.createDataFrame([(f"k{i}", f"https://api.example.test/{s}") for i, s in enumerate(["a", "boom", "gone", "b"])], "request_key string, url string")
    ok, rejects = split_rejects(fetch_documents(reqs, transport, requests_per_second=1000, partitions=2))
    assert sorted(r["request_key"] for r in ok.collect()) == ["k0", "k3"]
    bad = {r["request_key"]: (r["status"], r["error"]) for r in rejects.collect()}
    assert bad["k2"] == (410, None)
    assert bad["k1"][0] == 0 and "TimeoutError" in bad["k1"][1]
