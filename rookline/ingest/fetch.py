"""Fetching API documents on executors with a rate budget and rejects.

Requests are a DataFrame of keys and URLs. They are spread over a fixed
number of partitions and fetched by ``mapInPandas`` on executors; each
partition paces itself to its share of a global requests-per-second budget.
A transport is any picklable callable ``url -> (status, body)``; failures are
recorded per key (status 0 and the error text) instead of stopping the run.
Land the result before reusing it, since a retried task repeats its requests.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Transport = Callable[[str], tuple[int, str | None]]

ANSWER = "status int, body string, fetched_at timestamp, elapsed_ms int, error string"


def http_transport(user_agent: str, timeout_s: float = 10.0) -> Transport:
    """A plain HTTPS GET transport with a timeout and a User-Agent header."""

    def get(url: str) -> tuple[int, str | None]:
        req = urllib.request.Request(url, headers={"User-Agent": user_agent})
        try:
            with urllib.request.urlopen(req, timeout=timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, None

    return get


def fetch_documents(requests: DataFrame, transport: Transport, requests_per_second: float = 20.0, partitions: int = 4, url: str = "url") -> DataFrame:
    """``requests`` with the answer to each ``url``, fetched on executors within the budget."""
    if requests_per_second <= 0 or partitions <= 0:
        raise ValueError("the rate budget and the partition count must be positive")
    per_partition_gap = partitions / requests_per_second
    answer = T.StructType.fromDDL(ANSWER)

    def fetch(batches):
        last = 0.0
        for pdf in batches:
            out = []
            for address in pdf[url]:
                wait = last + per_partition_gap - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                last = time.monotonic()
                started = time.time()
                try:
                    status, body, error = *transport(address), None
                except Exception as exc:  # isolate failures per key
                    status, body, error = 0, None, f"{type(exc).__name__}: {exc}"
                out.append((int(status), body, pd.Timestamp(int(started * 1e6), unit="us", tz="UTC"), int((time.time() - started) * 1000), error))
            yield pdf.assign(**{name: [row[i] for row in out] for i, name in enumerate(answer.names)})

    return requests.repartition(partitions, url).mapInPandas(fetch, T.StructType([*requests.schema.fields, *answer.fields]))


def split_rejects(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Successful responses (status 200) and the rejects table of the rest."""
    return responses.where(F.col("status") == 200), responses.where(F.col("status") != 200)
