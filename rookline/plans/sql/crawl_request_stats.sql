-- Outcomes and nearest-rank latency percentiles per run and endpoint.
SELECT run_id, endpoint, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (status = 200) AS BIGINT) AS ok,
       CAST(count(*) FILTER (status BETWEEN 400 AND 499) AS BIGINT) AS client_errors,
       CAST(count(*) FILTER (status BETWEEN 500 AND 599) AS BIGINT) AS server_errors,
       CAST(quantile_disc(elapsed_ms, 0.5) AS INTEGER) AS p50_ms,
       CAST(quantile_disc(elapsed_ms, 0.95) AS INTEGER) AS p95_ms,
       max(elapsed_ms) AS max_ms
FROM responses GROUP BY run_id, endpoint
