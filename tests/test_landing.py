"""Landing jobs against their DuckDB reference SQL, plus write/read round trips."""

from __future__ import annotations

import pytest
from compare import assert_same, duck
from conftest import data_root

from rookline.ingest import landing
from rookline.plans.oracle import reference_sql

CASES = [
    (landing.rejected_responses_job, "rejected_responses"),
    (landing.land_bronze_documents, "land_bronze_documents"),
    (landing.stats_fetch_queue_job, "stats_fetch_queue"),
    (landing.stamp_stats_snapshots_job, "stamp_stats_snapshots"),
    (landing.parse_profile_bodies_job, "parse_profile_bodies"),
    (landing.json_batch_manifest_job, "json_batch_manifest"),
    (landing.landed_json_roundtrip_job, "landed_json_roundtrip"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_landing_matches_reference(spark, which, job, sql):
    root = f"{data_root()}/{which}"
    assert_same(job(spark, root), root, reference_sql(sql))


def test_landed_and_rejected_partition_the_requests(spark, odd):
    landed = {r[0] for r in landing.land_bronze_documents(spark, odd).select("request_id").collect()}
    rejected = {r[0] for r in landing.rejected_responses_job(spark, odd).select("request_id").collect()}
    every = {r[0] for r in duck(odd).execute("SELECT request_id FROM responses").fetchall()}
    assert not landed & rejected
    assert landed | rejected == every


def test_rejection_reasons_on_made_up_bodies(spark):
    # Bodies below are made up for the test: truncated, array, scalar, blank.
    rows = [
        (1, 200, '{"a": 1}'),
        (2, 200, '  {"a": 1}\n'),
        (3, 200, '{"a": 1'),
        (4, 200, "[1, 2]"),
        (5, 200, "3"),
        (6, 200, "   "),
        (7, 200, None),
        (8, 404, '{"error": "not found"}'),
        (9, 429, None),
    ]
    df = spark.createDataFrame(rows, "request_id long, status int, body string").selectExpr(
        "request_id", "1L AS run_id", "'player' AS endpoint", "'k' AS request_key", "status", "body"
    )
    got = {r["request_id"]: r["reason"] for r in landing.rejected_responses(df).collect()}
    assert got == {3: "malformed_json", 4: "malformed_json", 5: "malformed_json", 6: "empty_body", 7: "empty_body", 8: "http_status", 9: "http_status"}


def test_rerun_replaces_only_its_run(spark, tmp_path, odd):
    responses = spark.read.parquet(f"{odd}/responses.parquet")
    root = str(tmp_path)
    landing.land_bronze(spark, responses, root)
    before = spark.read.json(f"{root}/bronze/documents").groupBy("run_id").count().collect()
    run = max(r["run_id"] for r in before)
    landing.land_bronze(spark, responses, root, run_id=run)
    after = spark.read.json(f"{root}/bronze/documents").groupBy("run_id").count().collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))
