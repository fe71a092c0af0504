"""The crawl, the refresh and the catch-up against a plain crawl, one request after the other."""

from __future__ import annotations

import json

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from compare import rows_of_duck, rows_of_spark
from pyspark.sql import functions as F

from rookline.ingest import crawl
from rookline.plans import refresh
from rookline.plans.oracle import reference_sql
from rookline.sources import read_table

API = "https://api.example.test/pub"


def document(status, body):
    """The JSON object of a usable answer, else the reason for its rejection."""
    if status is None:
        return "no_answer"
    if status != 200:
        return "http_status"
    if body is None or not body.strip():
        return "empty_body"
    try:
        found = json.loads(body)
    except ValueError:
        return "malformed_json"
    return found if isinstance(found, dict) else "malformed_json"


def plain_crawl(rows, titles):
    """(run, crawler, endpoint, key) -> (document or reason, fetched_at), requested one by one."""
    answers = {(r["run_id"], r["crawler_id"], r["url"]): r for r in rows}
    out = {}

    def get(run, crawler, endpoint, key, path):
        answer = answers.get((run, crawler, f"{API}/{path}"))
        found = document(answer and answer["status"], answer and answer["body"])
        out[run, crawler, endpoint, key] = found, answer and answer["fetched_at"]
        return found if isinstance(found, dict) else {}

    for run, crawler in sorted({(r["run_id"], r["crawler_id"]) for r in rows}):
        for title in titles:
            for name in get(run, crawler, "titled", title, f"titled/{title}").get("players") or []:
                if name and (run, crawler, "player", name) not in out:
                    own = get(run, crawler, "player", name, f"player/{name}").get("username")
                    if isinstance(own, str) and own and (run, crawler, "stats", own) not in out:
                        get(run, crawler, "stats", own, f"player/{own}/stats")
    return out


def typed(value, kind):
    """The value if it has the column's type, else null."""
    if isinstance(kind, dict):
        return {k: typed(value.get(k), v) for k, v in kind.items()} if isinstance(value, dict) else None
    return value if type(value) is kind else None


MODE = {"last": {"rating": int}, "best": {"rating": int}, "record": {"win": int, "loss": int, "draw": int}}
PROFILE = {"player_id": int, "username": str, "country": str, "followers": int, "title": str, "status": str, "joined": int, "last_online": int, "is_streamer": bool}
MODE_TYPE = pa.struct([("last", pa.struct([("rating", pa.int64())])), ("best", pa.struct([("rating", pa.int64())])), ("record", pa.struct([(k, pa.int64()) for k in ("win", "loss", "draw")]))])
ARROW = {int: pa.int64(), str: pa.string(), bool: pa.bool_()}


def summary(found, runs, folder, query="country_summary"):
    """The reference SQL over the documents of ``runs``."""
    profiles = [{**typed(d, PROFILE), "run_id": r, "fetched_at": at} for (r, _, e, _), (d, at) in found.items() if e == "player" and isinstance(d, dict) and r in runs]
    stats = [
        {"username": k, "run_id": r, "source_file": None, "snapshot_ts": int(at.timestamp()), **{f"chess_{m}": typed(d.get(f"chess_{m}"), MODE) for m in ("blitz", "rapid")}}
        for (r, _, e, k), (d, at) in found.items()
        if e == "stats" and isinstance(d, dict) and r in runs
    ]
    schemas = {
        "profiles": pa.schema([*((k, ARROW[v]) for k, v in PROFILE.items()), ("run_id", pa.int64()), ("fetched_at", pa.timestamp("us", "UTC"))]),
        "stats_snapshots": pa.schema([("username", pa.string()), ("run_id", pa.int64()), ("source_file", pa.string()), ("snapshot_ts", pa.int64()), ("chess_blitz", MODE_TYPE), ("chess_rapid", MODE_TYPE)]),
    }
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, rows in (("profiles", profiles), ("stats_snapshots", stats)):
        pq.write_table(pa.Table.from_pylist(rows, schemas[name]), f"{folder}/{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return rows_of_duck(con, reference_sql(query))


@pytest.fixture(scope="module")
def plain(spark, sf001):
    rows = read_table(spark, sf001, "api_responses").withColumn("fetched_at", F.to_timestamp("fetched_at")).toArrow().to_pylist()
    return plain_crawl(rows, crawl.title_codes(spark, sf001))


@pytest.fixture(scope="module")
def counted(spark, sf001):
    runs = refresh.effective_runs(read_table(spark, sf001, "crawl_runs")).orderBy("run_date").collect()
    return {r["run_date"]: r["run_id"] for r in runs}


def test_requests_and_outcomes(spark, sf001, plain, tmp_path):
    got = crawl.crawl_recorded_runs(spark, sf001, str(tmp_path)).collect()
    want = {k: d if isinstance(d, str) else None for k, (d, _) in plain.items()}
    assert {(r["run_id"], r["crawler_id"], r["endpoint"], r["request_key"]): r["reason"] for r in got} == want
    assert len(got) == len(want) and {"no_answer", "http_status", "malformed_json"} <= set(want.values())


def test_retry_work_list(spark, sf001, plain, tmp_path):
    attempts = {}
    for (run, *document_key), (found, _) in sorted(plain.items(), key=lambda x: x[0][0]):
        attempts.setdefault(tuple(document_key), []).append((run, isinstance(found, dict), found))
    want = set()
    for key, tries in attempts.items():
        if not tries[-1][1]:
            good = [r for r, ok, _ in tries if ok]
            failed = [r for r, ok, _ in tries if not ok and (not good or r > good[-1])]
            want.add((*key, len(failed), failed[0], tries[-1][0], good[-1] if good else None, tries[-1][2]))
    found = crawl.retry_work_list(crawl.crawl_recorded_runs(spark, sf001, str(tmp_path)))
    got = {(r["crawler_id"], r["endpoint"], r["request_key"], r["failed_attempts"], r["first_failed_run_id"], r["last_run_id"], r["last_success_run_id"], r["reason"]) for r in found.collect()}
    assert got == want and want


@pytest.mark.parametrize("stop", [None, 1, 2, 3])
def test_refresh_also_after_a_stop_at_any_step(spark, sf001, plain, counted, tmp_path, stop):
    recorded, asked = crawl.recorded_answers(read_table(spark, sf001, "api_responses")), []

    def answer(requests):
        asked.append(requests.first()["endpoint"])
        if len(asked) == stop:
            raise ConnectionError("made up: the crawler is stopped here")
        return recorded(requests)

    day = sorted(counted)[20]
    if stop:
        with pytest.raises(ConnectionError):
            refresh.refresh(spark, sf001, str(tmp_path / "out"), day, answer)
    got = rows_of_spark(refresh.refresh(spark, sf001, str(tmp_path / "out"), day, answer))
    assert got == summary(plain, {r for d, r in counted.items() if d <= day}, tmp_path)
    steps = ["titled", "player", "stats"]
    assert asked == (steps[:stop] + steps[stop - 1 :] if stop else steps)  # finished steps are not requested again


def test_running_a_date_again_requests_only_its_own_run(spark, sf001, counted, tmp_path):
    recorded, runs = crawl.recorded_answers(read_table(spark, sf001, "api_responses")), []

    def answer(requests):
        runs.append({r[0] for r in requests.select("run_id").distinct().collect()})
        return recorded(requests)

    day = sorted(counted)[5]
    first, again = (rows_of_spark(refresh.refresh(spark, sf001, str(tmp_path), day, answer)) for _ in range(2))
    assert first == again and runs[3:] == [{counted[day]}] * 3


def test_catch_up_equals_a_refresh_of_every_date(spark, sf001, plain, counted, tmp_path):
    # First the runs up to some date, then all: the log and layers must not show the difference.
    early, days = tmp_path / "early", sorted(counted)
    for name in ("titles", "api_responses"):
        read_table(spark, sf001, name).write.parquet(str(early / f"{name}.parquet"))
    read_table(spark, sf001, "crawl_runs").where(F.col("run_date") <= F.lit(days[30])).write.parquet(str(early / "crawl_runs.parquet"))
    refresh.catch_up(spark, str(early), str(tmp_path / "steps"))
    steps = refresh.catch_up(spark, sf001, str(tmp_path / "steps"))
    log = {r["run_date"]: r for r in refresh.catch_up(spark, sf001, str(tmp_path / "whole")).collect()}
    assert sorted(steps.collect()) == sorted(log.values())
    silver, gold, upto = {}, {}, set()
    for day in days:
        upto.add(counted[day])
        if day in days[:4] + days[28:34] + days[-1:]:
            new = {r[1]: r for r in summary(plain, upto, tmp_path, "players_silver")}
            countries = {r[0]: r for r in summary(plain, upto, tmp_path)}
            asked = [d for (r, *_), (d, _) in plain.items() if r == counted[day]]
            got = log[day]
            assert (got["requests"], got["rejected"], got["players"]) == (len(asked), sum(isinstance(d, str) for d in asked), len(new))
            if silver.get("day") == days[days.index(day) - 1] or day == days[0]:
                old, was = silver.get("rows", {}), gold
                assert got["players_added"] == len(set(new) - set(old))
                assert got["players_changed"] == sum(old[k] != new[k] for k in set(old) & set(new))
                assert got["countries_changed"] == sum(was.get(c) != countries.get(c) for c in set(was) | set(countries))
            silver, gold = {"day": day, "rows": new}, countries
    assert rows_of_spark(spark.table("chess_analytics.gold_stats_country")) == sorted(gold.values(), key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))
