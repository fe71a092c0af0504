"""Profile and crawl-bookkeeping jobs against their DuckDB reference SQL."""

from __future__ import annotations

import pytest
from compare import assert_same, duck
from conftest import data_root
from pyspark.sql import functions as F

from rookline.plans import crawl, profiles
from rookline.plans.oracle import reference_sql

CASES = [
    (profiles.player_directory_job, "player_directory"),
    (profiles.account_status_breakdown_job, "account_status_breakdown"),
    (profiles.joined_cohorts_job, "joined_cohorts"),
    (profiles.streamers_by_country_job, "streamers_by_country"),
    (profiles.followers_top_per_country_job, "followers_top_per_country"),
    (profiles.inactive_players_job, "inactive_players"),
    (profiles.title_changes_job, "title_changes"),
    (profiles.profile_change_history_job, "profile_change_history"),
    (profiles.profile_null_rates_job, "profile_null_rates"),
    (profiles.country_code_from_url_job, "country_code_from_url"),
    (profiles.profile_dates_utc_job, "profile_dates_utc"),
    (profiles.duplicate_landed_rows_job, "duplicate_landed_rows"),
    (profiles.orphan_stats_job, "orphan_stats"),
    (crawl.roster_members_job, "roster_members"),
    (crawl.players_in_multiple_rosters_job, "players_in_multiple_rosters"),
    (crawl.roster_profile_gaps_job, "roster_profile_gaps"),
    (crawl.roster_churn_job, "roster_churn"),
    (crawl.effective_runs_job, "effective_runs"),
    (crawl.stats_coverage_per_run_job, "stats_coverage_per_run"),
    (crawl.rating_history_gaps_job, "rating_history_gaps"),
    (crawl.run_completeness_job, "run_completeness"),
    (crawl.crawl_request_stats_job, "crawl_request_stats"),
    (crawl.username_case_conflicts_job, "username_case_conflicts"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference(spark, which, job, sql):
    root = f"{data_root()}/{which}"
    assert_same(job(spark, root), root, reference_sql(sql))


def test_distinct_players_estimate_bounds(spark, odd):
    got = {r["country_code"]: r for r in profiles.distinct_players_per_country_approx_job(spark, odd).collect()}
    exact = {
        c: (n, d)
        for c, n, d in duck(odd).execute(
            "SELECT string_split(country, '/')[-1], count(*), count(DISTINCT player_id) FROM profiles "
            "WHERE player_id IS NOT NULL AND country IS NOT NULL GROUP BY 1"
        ).fetchall()
    }
    assert set(got) == set(exact)
    for code, (rows, distinct) in exact.items():
        assert got[code]["rows"] == rows
        est = got[code]["est_players"]
        assert est == distinct if distinct <= 100 else abs(est - distinct) <= round(0.05 * distinct)


def test_latency_estimates_within_rank_error(spark, odd):
    got = {r["endpoint"]: r for r in crawl.response_latency_approx_job(spark, odd).collect()}
    values: dict = {}
    for e, v in duck(odd).execute("SELECT endpoint, elapsed_ms FROM responses").fetchall():
        values.setdefault(e, []).append(v)
    assert set(got) == set(values)
    for e, vs in values.items():
        n = len(vs)
        assert got[e]["requests"] == n
        for name, q in (("p50_ms", 0.5), ("p90_ms", 0.9), ("p99_ms", 0.99)):
            v = got[e][name]
            assert v in vs
            assert sum(x <= v for x in vs) >= (q - 0.01) * n
            assert sum(x < v for x in vs) <= (q + 0.01) * n


def test_encoded_profiles_keep_nulls(spark, odd):
    import json

    rows = profiles.encode_profiles_json_job(spark, odd).collect()
    assert len(rows) == duck(odd).execute("SELECT count(*) FROM profiles").fetchone()[0]
    keys = {"player_id", "country", "followers", "username", "title", "status", "joined", "last_online", "is_streamer"}
    assert all(set(json.loads(r["json"])) == keys for r in rows)
    assert any(json.loads(r["json"])["title"] is None for r in rows)


@pytest.mark.parametrize("order", ["ascending", "descending", "shuffled"])
def test_history_extended_run_by_run_equals_one_pass(spark, odd, tmp_path, order):
    given = spark.read.parquet(f"{odd}/profiles.parquet")
    runs = sorted(r[0] for r in given.select("run_id").distinct().collect())
    parts = [runs[i::6] for i in range(6)] if order == "shuffled" else [runs[i : i + 12] for i in range(0, len(runs), 12)][:: 1 if order == "ascending" else -1]
    for part in parts:
        table = profiles.extend_profile_history(spark, str(tmp_path), given.where(F.col("run_id").isin(part)))
    again = profiles.extend_profile_history(spark, str(tmp_path), given)
    want = sorted(map(str, profiles.profile_change_history(given).collect()))
    assert sorted(map(str, table.collect())) == sorted(map(str, again.collect())) == want
