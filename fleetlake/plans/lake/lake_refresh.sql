-- uses: silver_rebuild, station_points
WITH labelled AS (
    SELECT route_id, zone_id, speed_kmh, max_speed, event_label(e, s) AS event_type
    FROM silver_rebuild AS e
    JOIN stations AS s ON next_station = station_no
)
SELECT
    route_id,
    zone_id AS zone,
    risk_of(speed_kmh, max_speed) AS risk_level,
    avg(speed_kmh) AS avg_speed,
    count(*) AS total_events,
    count(*) FILTER (event_type = 'OVERSPEED') AS overspeed_events,
    count(*) FILTER (event_type = 'HARSH_BRAKE') AS harsh_brakes
FROM labelled
GROUP BY ALL
