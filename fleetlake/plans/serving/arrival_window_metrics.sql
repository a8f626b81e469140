-- uses: live_records
SELECT
    bus_id,
    time_bucket(INTERVAL 30 SECOND, msg_ts) + INTERVAL 30 SECOND AS window_ts,
    mean_in_hundredths(speed_kmh) AS avg_speed,
    count(*) FILTER (event_type = 'OVERSPEED') AS overspeed_count,
    count(*) FILTER (event_type = 'HARSH_BRAKE') AS harsh_brake_count,
    count(*) FILTER (event_type = 'OFF_ROUTE') AS off_route_count,
    count(*) AS total_events
FROM live_records
GROUP BY ALL
