-- uses: live_records
SELECT
    route_id,
    time_bucket(INTERVAL 5 MINUTE, msg_ts) + INTERVAL 5 MINUTE AS window_ts,
    count(DISTINCT bus_id) AS bus_count,
    count(*) AS total_events,
    count(*) FILTER (event_type <> 'NORMAL') AS incident_count,
    avg(speed_kmh) FILTER (isfinite(speed_kmh) AND speed_kmh >= 0) AS avg_speed
FROM live_records
GROUP BY ALL
