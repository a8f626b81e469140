-- uses: live_records
SELECT
    driver_id,
    date_trunc('minute', msg_ts) + to_minutes(ahead) AS window_ts,
    count(*) FILTER (event_type = 'OVERSPEED') AS overspeed_count,
    count(*) AS total_events,
    max(speed_kmh - max_speed) FILTER (event_type = 'OVERSPEED') AS top_excess_kmh
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS ahead FROM live_records)
GROUP BY driver_id, window_ts
HAVING overspeed_count >= 5
