-- uses: unique_events
SELECT
    date_trunc('hour', event_ts) AS hour_ts,
    count(*) AS event_count,
    count(*) FILTER (latency IS NULL) AS unstamped_count,
    count(*) FILTER (latency < 0) AS negative_count,
    quantile_cont(latency, 0.5) AS p50_s,
    quantile_cont(latency, 0.95) AS p95_s,
    quantile_cont(latency, 0.99) AS p99_s,
    max(latency) AS max_s
FROM (
    SELECT *, date_diff('microsecond', event_ts, ingestion_ts) / 1e6 AS latency FROM unique_events
)
GROUP BY ALL
