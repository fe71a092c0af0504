"""The daily crawl: rosters, then the profiles they list, then those players' stats.

Every step derives its requests from the documents that the step before has landed.
Requests are answered by a function from a table of requests to the same table with
``status``, ``fetched_at`` and ``body``: the HTTP fetcher, or answers recorded earlier.

A ledger names the runs that have finished each step. After a stop, finished steps
are not requested again. Documents and rejects carry the attempt that wrote them, and
only those of the attempt in the ledger count.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.functions import epoch_seconds, is_blank, parse_json
from rookline.ingest.fetch import Transport, fetch_documents
from rookline.ingest.landing import classify_responses
from rookline.schemas import PROFILE_BODY, ROSTER_BODY, STATS_BODY
from rookline.sources import read_table, scan_json, scan_written, stored, work_dir, write_json_lines

API = "https://api.example.test/pub"

#: Steps in their order, each with the path of its documents below the API's address.
STEPS = {"titled": ("titled/", ""), "player": ("player/", ""), "stats": ("player/", "/stats")}

Answer = Callable[[DataFrame], DataFrame]

REQUEST = ["run_id", "crawler_id", "endpoint", "request_key", "url"]
DOCUMENT = "run_id long, crawler_id long, endpoint string, request_key string, url string, status int, fetched_at timestamp, reason string, body string, attempt string"
LEDGER = "endpoint string, run_id long, attempt string, finished_at timestamp"


def recorded_answers(responses: DataFrame) -> Answer:
    """Answers looked up by run, crawler and url in a table of responses; a url without a row has no answer."""
    found = responses.select("run_id", "crawler_id", "url", "status", "fetched_at", "body")
    return lambda requests: requests.join(found, ["run_id", "crawler_id", "url"], "left")


def http_answers(transport: Transport, requests_per_second: float = 20.0, partitions: int = 4) -> Answer:
    """Answers fetched on executors within a rate budget, and stored at once, so that no later step asks again.

    A task that is lost repeats its own requests only; more partitions make that fewer.
    """

    def answer(requests: DataFrame) -> DataFrame:
        fetched = fetch_documents(requests, transport, requests_per_second, partitions)
        return stored(fetched, "fetched").select(*REQUEST, F.when(F.col("status") > 0, F.col("status")).alias("status"), "fetched_at", "body")

    return answer


def _requests(rows: DataFrame, endpoint: str, key: Column, api: str) -> DataFrame:
    """Each document once per run and crawler; unusable keys are left out."""
    before, after = STEPS[endpoint]
    keyed = rows.select("run_id", "crawler_id", F.lit(endpoint).alias("endpoint"), key.alias("request_key")).where(~is_blank("request_key")).distinct()
    return keyed.withColumn("url", F.concat(F.lit(f"{api}/{before}"), "request_key", F.lit(after)))


def roster_requests(crawlers: DataFrame, titles: Sequence[str], api: str = API) -> DataFrame:
    """One roster per title for every crawler of every run (``run_id``, ``crawler_id``)."""
    return _requests(crawlers, "titled", F.explode(F.array(*map(F.lit, titles))), api)


def profile_requests(rosters: DataFrame, api: str = API) -> DataFrame:
    """The usernames that landed rosters list, as written there."""
    return _requests(rosters, "player", F.explode(parse_json(F.col("body"), ROSTER_BODY)["players"]), api)


def stats_requests(profiles: DataFrame, api: str = API) -> DataFrame:
    """The usernames that landed profiles state themselves."""
    return _requests(profiles, "stats", parse_json(F.col("body"), PROFILE_BODY)["username"], api)


class Bronze:
    """Landed documents, rejects and the ledger below one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        if not folder:
            raise ValueError("a folder for the landed documents must be configured")
        self.spark, self.folder = spark, folder.rstrip("/")

    def finished(self, endpoint: str) -> DataFrame:
        """``run_id`` and ``attempt`` of the last finished attempt of every run at this step."""
        ledger = scan_written(self.spark, f"{self.folder}/ledger", LEDGER).where(F.col("endpoint") == endpoint)
        return ledger.groupBy("run_id").agg(F.max_by("attempt", "finished_at").alias("attempt"))

    def requests(self, endpoint: str) -> DataFrame:
        """Every request of this step with its outcome; ``reason`` is null where a document landed."""
        landed = f"{self.folder}/documents/endpoint={endpoint}"
        if self.finished(endpoint).isEmpty():
            return self.spark.createDataFrame([], DOCUMENT).drop("attempt")
        documents = scan_json(self.spark, landed, self.spark.createDataFrame([], DOCUMENT).schema, "lines")
        rejects = scan_written(self.spark, f"{self.folder}/rejects/endpoint={endpoint}", DOCUMENT)
        rows = documents.withColumn("endpoint", F.lit(endpoint)).unionByName(rejects.withColumn("endpoint", F.lit(endpoint)))
        return rows.join(F.broadcast(self.finished(endpoint)), ["run_id", "attempt"], "left_semi").drop("attempt")  # one row per run

    def documents(self, endpoint: str) -> DataFrame:
        return self.requests(endpoint).where(F.col("reason").isNull())

    def land(self, endpoint: str, runs: Sequence[int], answers: DataFrame) -> None:
        """Write documents as JSON Lines and rejects as a table of their own, by run, then enter the runs in the ledger."""
        attempt = uuid.uuid4().hex
        answered = F.when(F.col("status").isNull(), "no_answer").otherwise(F.col("reason"))
        rows = stored(classify_responses(answers).withColumn("reason", answered).withColumn("attempt", F.lit(attempt)), "answers").drop("endpoint")
        write_json_lines(rows.where("reason is null").hint("rebalance", "run_id"), f"{self.folder}/documents/endpoint={endpoint}", partition_by=["run_id"])
        rejects = rows.where("reason is not null").hint("rebalance", "run_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        rejects.partitionBy("run_id").parquet(f"{self.folder}/rejects/endpoint={endpoint}")
        done = self.spark.createDataFrame([(endpoint, r, attempt) for r in runs], "endpoint string, run_id long, attempt string")
        done.withColumn("finished_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{self.folder}/ledger")


def crawl(spark: SparkSession, folder: str, crawlers: DataFrame, titles: Sequence[str], answer: Answer, again: Sequence[int] = (), api: str = API) -> Bronze:
    """Land rosters, profiles and stats of all runs in ``crawlers`` below ``folder``, step by step.

    Runs that have finished a step skip it, but those in ``again`` start anew if
    they have finished all steps; only their own documents are replaced. Failed requests
    become rejects and never stop the others.
    """
    if not titles:
        raise ValueError("the titles to crawl must be configured")
    bronze = Bronze(spark, folder)
    wanted = {r[0] for r in crawlers.select("run_id").distinct().collect()}  # one small row per crawl
    done = {e: {r[0] for r in bronze.finished(e).collect()} for e in STEPS}
    complete = set(again) & done["titled"] & done["player"] & done["stats"]
    for endpoint in STEPS:
        runs = sorted(wanted - done[endpoint] | wanted & complete)
        if not runs:
            continue
        now = F.col("run_id").isin(runs)
        if endpoint == "titled":
            requests = roster_requests(crawlers.where(now), titles, api)
        elif endpoint == "player":
            requests = profile_requests(bronze.documents("titled").where(now), api)
        else:
            requests = stats_requests(bronze.documents("player").where(now), api)
        bronze.land(endpoint, runs, answer(requests))
    return bronze


def profile_rows(players: DataFrame) -> DataFrame:
    """Landed player documents as profiles; a field that is missing or of another type is null on its own."""
    parsed = players.withColumn("_p", parse_json(F.col("body"), PROFILE_BODY))
    return parsed.select("run_id", "fetched_at", *[F.col(f"_p.{f.name}").alias(f.name) for f in PROFILE_BODY])


def stats_rows(stats: DataFrame) -> DataFrame:
    """Landed stats documents as snapshots of the requested username, taken when they were fetched."""
    parsed = stats.withColumn("_s", parse_json(F.col("body"), STATS_BODY))
    return parsed.select(
        F.col("request_key").alias("username"),
        "run_id",
        F.lit(None).cast("string").alias("source_file"),
        epoch_seconds("fetched_at").alias("snapshot_ts"),
        *[F.col(f"_s.{f.name}").alias(f.name) for f in STATS_BODY],
    )


def title_codes(spark: SparkSession, root: str) -> list[str]:
    return sorted(r[0] for r in read_table(spark, root, "titles").select("title_code").collect())  # a fixed catalog


def crawl_recorded_runs(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Crawl all runs that ``api_responses`` has answers for, and return every request with its outcome."""
    responses = read_table(spark, root, "api_responses")
    bronze = crawl(spark, folder, responses.select("run_id", "crawler_id").distinct(), title_codes(spark, root), recorded_answers(responses))
    requests = [bronze.requests(e) for e in STEPS]
    return requests[0].unionByName(requests[1]).unionByName(requests[2])


def fetch_api_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every request of every crawl run, with its document or the reason why there is none."""
    found = crawl_recorded_runs(spark, root, work_dir(spark, "bronze", root))
    return found.select(*REQUEST, "status", "reason", "fetched_at", "body")


def retry_work_list(requests: DataFrame) -> DataFrame:
    """Documents whose last attempt failed, with the failures since their last success.

    A document is requested at most once in a run, so its attempts are few and sit in one array.
    """
    attempt = F.struct("run_id", "url", "status", "reason")
    tried = requests.groupBy("crawler_id", "endpoint", "request_key").agg(
        F.max_by(attempt, "run_id").alias("last"),
        F.max(F.when(F.col("reason").isNull(), F.col("run_id"))).alias("last_success_run_id"),
        F.collect_list(F.when(F.col("reason").isNotNull(), F.col("run_id"))).alias("failed"),
    )
    since = F.filter("failed", lambda run: F.col("last_success_run_id").isNull() | (run > F.col("last_success_run_id")))
    return tried.where("last.reason is not null").select(
        "crawler_id",
        "endpoint",
        "request_key",
        "last.url",
        F.size(since).cast("long").alias("failed_attempts"),
        F.array_min(since).alias("first_failed_run_id"),
        F.col("last.run_id").alias("last_run_id"),
        "last_success_run_id",
        "last.status",
        "last.reason",
    )


def retry_work_list_job(spark: SparkSession, root: str) -> DataFrame:
    return retry_work_list(crawl_recorded_runs(spark, root, work_dir(spark, "bronze", root)))
