-- uses: unique_events
SELECT
    station_no,
    max_speed,
    count(speed_kmh) AS speed_count,
    quantile_cont(speed_kmh, 0.5) AS p50_speed,
    quantile_cont(speed_kmh, 0.85) AS p85_speed,
    quantile_cont(speed_kmh, 0.95) AS p95_speed,
    avg((speed_kmh > max_speed)::INTEGER) AS over_limit_share
FROM stations
LEFT JOIN unique_events ON next_station = station_no AND isfinite(speed_kmh) AND speed_kmh > 0
GROUP BY ALL
