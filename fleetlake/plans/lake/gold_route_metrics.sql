-- uses: labelled_rows
SELECT
    route_id,
    zone_id AS zone,
    risk_of(speed_kmh, max_speed) AS risk_level,
    avg(speed_kmh) AS avg_speed,
    count(*) AS total_events,
    count(*) FILTER (event_type = 'OVERSPEED') AS overspeed_events,
    count(*) FILTER (event_type = 'HARSH_BRAKE') AS harsh_brakes
FROM labelled_rows
GROUP BY ALL
