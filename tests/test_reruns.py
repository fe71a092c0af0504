"""Reruns, strict JSON, late rows and long rename chains, on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from rookline.functions import is_json_object, parse_json
from rookline.ingest.landing import land_bronze
from rookline.operators import approx_distinct
from rookline.plans import runs
from rookline.plans.modeling import identity_components
from rookline.plans.runs import daily_refresh
from rookline.sources import read_table
from rookline.streaming.jobs import stream_daily_counts


def test_json_bodies_and_types(spark):
    good = ['{"a":1}', ' {"a": {"b": []}}\n', "{}"]
    bad = ['{"a":1} {"b":2}', '{"a":1}}', '{"a":1} x}', "{'a':1}", '{"a":1},{"b":2}', "[{}]", '"{}"', '{"a":', "", None, "1"]
    rows = spark.createDataFrame([(x,) for x in good + bad], "body string").select("body", is_json_object("body").alias("ok")).collect()
    assert {r["body"]: r["ok"] for r in rows} == {x: x in good for x in good + bad}
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.LongType())])
    texts = ['{"name":"x","n":1}', '{"name":"y","z":1,"z":2,"n":3}', '{"name":123,"n":2}', '{"name":true,"n":"z"}', '{"name":{"a":1}}', '{"name":null}']
    got = spark.createDataFrame([(x,) for x in texts], "body string").select(parse_json("body", schema).alias("p")).select("p.*").collect()
    assert [tuple(r) for r in got] == [("x", 1), ("y", 3), (None, 2), (None, None), (None, None), (None, None)]


def test_second_attempt_of_a_run_replaces_all_of_the_first(spark, tmp_path, sf001):
    responses = read_table(spark, sf001, "responses")
    run, other = sorted(r[0] for r in responses.select("run_id").distinct().collect())[:2]
    second = responses.where("endpoint = 'player' and status = 200 and body like '{%}'")
    for attempt in (responses, second):
        land_bronze(spark, attempt, str(tmp_path / "twice"), run_id=run)
        land_bronze(spark, responses, str(tmp_path / "twice"), run_id=other)
    land_bronze(spark, second, str(tmp_path / "once"), run_id=run)
    land_bronze(spark, responses, str(tmp_path / "once"), run_id=other)
    twice, once = (spark.read.json(str(tmp_path / x / "bronze/documents")).select("request_id", "run_id", "endpoint") for x in ("twice", "once"))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    assert spark.read.parquet(str(tmp_path / "twice/bronze/rejects")).count() == spark.read.parquet(str(tmp_path / "once/bronze/rejects")).count()


def test_rerun_that_landed_nothing_leaves_no_rows_of_the_stopped_run(spark, tmp_path, tiny):
    runs = read_table(spark, tiny, "crawl_runs")
    day = runs.groupBy("run_date").count().where("count > 1").agg(F.max("run_date")).first()[0]
    stopped, rerun = [r["run_id"] for r in runs.where(F.col("run_date") == F.lit(day)).orderBy("started_at").collect()]
    for name in ("profiles", "stats_snapshots"):
        rows = read_table(spark, tiny, name).where(F.col("run_id") != rerun)
        rows.write.parquet(str(tmp_path / f"tables/{name}.parquet"))
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    runs.where(F.col("run_id") != rerun).write.parquet(f"{tables}/crawl_runs.parquet")
    first = daily_refresh(spark, tables, out, day, backfill=True).count()
    runs.write.mode("overwrite").parquet(f"{tables}/crawl_runs.parquet")
    again = sorted(map(str, daily_refresh(spark, tables, out, day).collect()))
    clean = sorted(map(str, daily_refresh(spark, tables, str(tmp_path / "clean"), day, backfill=True).collect()))
    assert first and again == clean
    assert stopped not in {r[0] for r in spark.read.json(f"{out}/bronze/profiles").select("run_id").distinct().collect()}


def test_rename_chain_of_300_links(spark):
    rows = [(i, f"user{i + j}") for i in range(300) for j in (0, 1)] + [(900, "alone"), (None, "user1"), (901, "")]
    got = identity_components(spark.createDataFrame(rows, "player_id long, username string")).collect()
    assert {(r["component_id"], r["ids"], r["usernames"]) for r in got} == {(0, 300, 301), (900, 1, 1)} and len(got) == 302


def test_row_landing_a_month_late_counts(spark, tmp_path, tiny):
    stats = read_table(spark, tiny, "stats_snapshots").where("snapshot_ts is not null").limit(20)
    new = stats.withColumn("snapshot_ts", F.col("snapshot_ts") + 90 * 86_400)
    late = stats.limit(1).withColumn("snapshot_ts", F.lit(int(dt.datetime(2020, 5, 5, tzinfo=dt.timezone.utc).timestamp())))
    source = str(tmp_path / "source")
    new.coalesce(1).write.parquet(source)
    stream_daily_counts(spark, source, str(tmp_path / "work"))
    late.union(late).coalesce(1).write.mode("append").parquet(source)
    got = {str(r["day"]): (r["snapshots"], r["players"]) for r in stream_daily_counts(spark, source, str(tmp_path / "work")).collect()}
    assert got["2020-05-05"] == (1, 1)


def test_approximate_distinct_is_exact_for_small_groups(spark):
    rows = spark.range(60_000).selectExpr("id % 3 as k", "if(id % 3 = 0, id % 5000, if(id % 3 = 1, id, null)) as v")
    got = {r["k"]: r["n"] for r in approx_distinct(rows, ["k"], "v", "n").collect()}
    assert got[0] == 5000 and got[2] == 0 and abs(got[1] - 20_000) < 1_000


def test_daily_refresh_lands_only_dates_it_lacks(spark, tmp_path, tiny, monkeypatch):
    days = sorted(r[0] for r in read_table(spark, tiny, "crawl_runs").select("run_date").distinct().collect())
    out = str(tmp_path / "out")
    daily_refresh(spark, tiny, out, days[-3], backfill=True)
    landed = []
    write = runs.write_json_lines

    def noted(rows, path, **options):
        landed.append({r[0] for r in rows.select("run_date").distinct().collect()} if "partition_by" in options else path[-10:])
        write(rows, path, **options)

    monkeypatch.setattr(runs, "write_json_lines", noted)
    got = sorted(map(str, daily_refresh(spark, tiny, out, days[-1], backfill=True).collect()))
    assert landed == [{days[-2]}, str(days[-1])] * 2
    assert got == sorted(map(str, daily_refresh(spark, tiny, str(tmp_path / "clean"), days[-1], backfill=True).collect()))
