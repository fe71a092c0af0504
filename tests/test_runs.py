"""Run-by-run jobs: upsert merge, per-run log, leader history, diff and refresh."""

from __future__ import annotations

import pytest
from compare import assert_same, duck, rows_of_duck
from conftest import data_root
from pyspark.sql import functions as F

from rookline.plans import runs, timeline
from rookline.plans import silver as silver_module
from rookline.plans.oracle import reference_sql

CASES = [
    (runs.silver_upsert_merge, "silver_upsert_merge"),
    (runs.stale_dedup_audit_job, "stale_dedup_audit"),
    (runs.gold_snapshot_diff_job, "gold_snapshot_diff"),
    (runs.daily_refresh_run, "daily_refresh_run"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_runs_match_reference(spark, which, job, sql):
    root = f"{data_root()}/{which}"
    assert_same(job(spark, root), root, reference_sql(sql))


def _silver_upto(con, run):
    sql = (
        f"WITH profiles AS (SELECT * FROM profiles WHERE run_id <= {run}), "
        f"stats_snapshots AS (SELECT * FROM stats_snapshots WHERE run_id <= {run}) "
        f"SELECT * FROM ({reference_sql('players_silver')})"
    )
    return {r[1]: r for r in con.execute(sql).fetchall()}


def test_incremental_log_equals_rebuilds(spark, tiny):
    con = duck(tiny)
    log = {r["run_id"]: r for r in runs.incremental_silver_by_run(spark, tiny).collect()}
    all_runs = sorted(
        r[0] for r in con.execute("SELECT run_id FROM profiles UNION SELECT run_id FROM stats_snapshots").fetchall()
    )
    assert sorted(log) == all_runs
    prev: dict = {}
    for run in all_runs:
        cur = _silver_upto(con, run)
        inserted = len(set(cur) - set(prev))
        updated = sum(1 for k in set(cur) & set(prev) if cur[k] != prev[k])
        assert (log[run]["inserted"], log[run]["updated"], log[run]["players"]) == (inserted, updated, len(cur)), run
        prev = cur


def test_runs_added_one_by_one_equal_one_pass(spark, odd, tmp_path):
    profiles, stats = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("profiles", "stats_snapshots"))
    every = runs.run_ids(profiles, stats)
    step, whole = str(tmp_path / "step"), str(tmp_path / "whole")
    for cut in (every[4], every[5], every[5], every[-1]):  # also a call without a new run
        log = runs.incremental_silver(spark, profiles.where(f"run_id <= {cut}"), stats.where(f"run_id <= {cut}"), step)
    once = runs.incremental_silver(spark, profiles, stats, whole)
    assert sorted(log.collect()) == sorted(once.collect())
    silver = [sorted(map(str, runs.current_silver(spark, f).collect())) for f in (step, whole)]
    assert silver[0] == silver[1] == sorted(map(str, silver_module.players_silver(profiles, stats).collect()))


def test_stop_before_the_log_is_written(spark, tiny, tmp_path, monkeypatch):
    profiles, stats = (spark.read.parquet(f"{tiny}/{t}.parquet") for t in ("profiles", "stats_snapshots"))
    early = f"run_id <= {runs.run_ids(profiles, stats)[20]}"
    folder = str(tmp_path / "stopped")
    runs.incremental_silver(spark, profiles.where(early), stats.where(early), folder)

    def stop(versions):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(runs, "version_counts", stop)
        with pytest.raises(KeyboardInterrupt):
            runs.incremental_silver(spark, profiles, stats, folder)
    resumed = runs.incremental_silver(spark, profiles, stats, folder)
    assert sorted(resumed.collect()) == sorted(runs.incremental_silver(spark, profiles, stats, str(tmp_path / "whole")).collect())


def test_leader_history_matches_rebuilds(spark, tiny):
    con = duck(tiny)
    got = {(r["run_id"], r["country"]): r for r in timeline.country_leader_history(spark, tiny).collect()}
    crawl = [r[0] for r in con.execute("SELECT run_id FROM crawl_runs ORDER BY run_id").fetchall()]
    prev_leaders: dict = {}
    expected = {}
    for run in crawl:
        sql = (
            f"WITH profiles AS (SELECT * FROM profiles WHERE run_id <= {run}), "
            f"stats_snapshots AS (SELECT * FROM stats_snapshots WHERE run_id <= {run}) "
            f"SELECT country, top_player_name, top_player_elo FROM ({reference_sql('country_summary')})"
        )
        leaders = {c: (n, e) for c, n, e in rows_of_duck(con, sql)}
        for c, (n, e) in leaders.items():
            expected[(run, c)] = (n, e, c not in prev_leaders or prev_leaders[c][0] != n)
        prev_leaders = leaders
    assert set(got) == set(expected)
    for k, (n, e, changed) in expected.items():
        assert (got[k]["top_player_name"], got[k]["top_player_elo"], got[k]["changed"]) == (n, e, changed), k


def test_merging_a_run_again_changes_nothing(spark, odd, tmp_path):
    profiles, stats = (spark.read.parquet(f"{odd}/{t}.parquet").withColumn("at", F.col("run_id")) for t in ("profiles", "stats_snapshots"))
    last = f"at = {max(runs.run_ids(profiles, stats))}"
    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    runs.merge_runs(None, profiles, stats, once)
    runs.merge_runs(once, profiles.where(last), stats.where(last), twice)
    assert sorted(map(str, runs.merged_silver(spark, once).collect())) == sorted(map(str, runs.merged_silver(spark, twice).collect()))


def test_country_history_equals_a_summary_per_date(spark, odd, tmp_path):
    con = duck(odd)
    whole = str(tmp_path / "whole")
    got = {}
    for r in timeline.extend_country_history(spark, odd, whole).collect():
        got.setdefault(r["run_date"], []).append(tuple(r)[1:])
    dates = [r[0] for r in con.execute("SELECT DISTINCT run_date FROM crawl_runs ORDER BY 1").fetchall()]
    for day in [*dates[:2], *dates[9::12], dates[-1]]:
        upto = f"WITH crawl_runs AS (SELECT * FROM crawl_runs WHERE run_date <= DATE '{day}') "
        assert sorted(got.get(day, []), key=str) == sorted(rows_of_duck(con, upto + f"SELECT * FROM ({reference_sql('daily_refresh_run')})"), key=str), day
    # Some dates alone, in any order and one twice, then the rest.
    step = str(tmp_path / "step")
    for some in ([dates[7]], [dates[3], dates[5]], [dates[7]], None):
        table = timeline.extend_country_history(spark, odd, step, some)
    assert sorted(map(str, table.collect())) == sorted(map(str, spark.read.parquet(whole).select(table.columns).collect()))
