"""Streaming jobs: final state equals the batch answer, in any arrival order and across restarts."""

from __future__ import annotations

import pytest
from compare import assert_same
from conftest import data_root
from pyspark.errors import StreamingQueryException

from rookline.plans.oracle import reference_sql
from rookline.streaming import jobs

CASES = [
    (jobs.stats_stream_latest, "stats_stream_latest"),
    (jobs.stats_stream_daily_counts, "stats_stream_daily_counts"),
    (jobs.profile_stream_dedup, "profile_stream_dedup"),
    (jobs.gold_stream_final, "country_summary"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
def test_stream_final_state_matches_batch(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, reference_sql(sql))


def _split_by_run(spark, root, table, folder, descending=False):
    df = spark.read.parquet(f"{root}/{table}.parquet")
    runs = sorted((r[0] for r in df.select("run_id").distinct().collect()), reverse=descending)
    for i, run in enumerate(runs):
        df.where(f"run_id = {run}").coalesce(1).write.parquet(f"{folder}/part_{i:04d}")
    return runs


@pytest.mark.parametrize("job,sql", [(jobs.stream_latest_stats, "stats_stream_latest"), (jobs.stream_daily_counts, "stats_stream_daily_counts")])
def test_late_files_and_a_stop_within_a_batch(spark, odd, tmp_path, monkeypatch, job, sql):
    src = str(tmp_path / "stats")
    # Files land in reverse run order, so newer snapshots arrive before older ones.
    _split_by_run(spark, odd, "stats_snapshots", src, descending=True)
    work = str(tmp_path / "work")
    mark_done = jobs.mark_done

    def stop_in_second_batch(session, table, batch_id):
        if batch_id == 1:
            raise RuntimeError("stopped")
        mark_done(session, table, batch_id)

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "mark_done", stop_in_second_batch)
        with pytest.raises(StreamingQueryException):
            job(spark, f"{src}/*", work, max_files_per_trigger=25)
    for _ in range(2):  # the second call finds nothing new
        again = job(spark, f"{src}/*", work, max_files_per_trigger=25)
    assert_same(again, odd, reference_sql(sql))


def test_profile_rows_that_land_again_later_are_dropped(spark, odd, tmp_path):
    src, work = str(tmp_path / "profiles"), str(tmp_path / "work")
    rows = spark.read.parquet(f"{odd}/profiles.parquet")
    for _ in range(2):
        rows.coalesce(1).write.mode("append").parquet(src)
        again = jobs.stream_profile_dedup(spark, src, work)
    assert_same(again, odd, reference_sql("profile_stream_dedup"))


def test_gold_stream_with_interleaved_files(spark, odd, tmp_path):
    _split_by_run(spark, odd, "profiles", str(tmp_path / "p"), descending=True)
    _split_by_run(spark, odd, "stats_snapshots", str(tmp_path / "s"))
    got = jobs.stream_gold(spark, str(tmp_path / "p/*"), str(tmp_path / "s/*"), str(tmp_path / "w"), max_files_per_trigger=40)
    assert_same(got, odd, reference_sql("country_summary"))
