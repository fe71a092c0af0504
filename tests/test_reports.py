"""Silver and gold reports against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from rookline.plans import gold, reports, silver
from rookline.plans.oracle import reference_sql

CASES = [
    (silver.silver_from_tables, "players_silver"),
    (gold.gold_from_tables, "country_summary"),
    (reports.country_title_pivot_job, "country_title_counts"),
    (reports.country_rating_averages_job, "country_rating_averages"),
    (reports.country_blitz_leader_job, "country_blitz_leader"),
    (reports.country_top_k_blitz_job, "country_top_k_blitz"),
    (reports.title_rating_averages_job, "title_rating_averages"),
    (reports.title_win_rate_summary_job, "title_win_rate_summary"),
    (reports.best_vs_last_gap_job, "best_vs_last_gap"),
    (reports.continent_rollup_job, "continent_rollup"),
    (reports.country_title_cube_job, "country_title_cube"),
    (reports.rating_band_histogram_job, "rating_band_histogram"),
    (reports.country_rating_median_job, "country_rating_median"),
    (reports.rating_percent_rank_job, "rating_percent_rank"),
    (reports.title_rating_outliers_job, "title_rating_outliers"),
    (reports.country_title_share_job, "country_title_share"),
    (reports.women_title_share_job, "women_title_share"),
    (reports.top_countries_by_gm_job, "top_countries_by_gm"),
    (reports.blitz_rapid_correlation_job, "blitz_rapid_correlation"),
]


def test_quantiles_within_rank_error(spark, odd):
    """Approximate quantiles are data values within 1% rank error of exact."""
    import duckdb

    got = {r["country"]: r for r in reports.country_rating_quantiles_approx_job(spark, odd).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW profiles AS SELECT * FROM '{odd}/profiles.parquet'")
    con.execute(f"CREATE VIEW stats_snapshots AS SELECT * FROM '{odd}/stats_snapshots.parquet'")
    silver_rows = con.execute(
        f"SELECT country, blitz_lastRating FROM ({reference_sql('players_silver')}) "
        "WHERE country IS NOT NULL AND blitz_lastRating IS NOT NULL"
    ).fetchall()
    by_country: dict = {}
    for c, v in silver_rows:
        by_country.setdefault(c, []).append(v)
    assert set(got) == set(by_country)
    for c, values in by_country.items():
        n = len(values)
        assert got[c]["rated"] == n
        for name, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            v = got[c][name]
            assert v in values
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x < v for x in values) <= (q + 0.01) * n


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_wide_title_table_agrees_with_the_long_one(spark, which):
    from conftest import data_root

    root = f"{data_root()}/{which}"
    long = {(r["country"], r["title"]): r["players"] for r in reports.country_title_pivot_job(spark, root).collect()}
    wide = reports.country_title_wide_job(spark, root)
    titles = sorted({t for _, t in long if t is not None})
    assert wide.columns == ["country", *[f"count_{t}" for t in titles]]
    rows = wide.collect()
    assert sorted(str(r["country"]) for r in rows) == sorted({str(c) for c, _ in long})
    assert all(r[f"count_{t}"] == long.get((r["country"], t), 0) for r in rows for t in titles)
