-- uses: history_rows, silver_rebuild, station_points
WITH both_sources AS (
    SELECT *, false AS is_new FROM history_rows
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM silver_rebuild
), labelled AS (
    SELECT
        event_ts::DATE AS event_date, route_id, zone_id, speed_kmh, max_speed, is_new,
        event_label(e, s) AS event_type
    FROM both_sources AS e
    JOIN stations AS s ON next_station = station_no
)
SELECT
    event_date,
    route_id,
    zone_id AS zone,
    risk_of(speed_kmh, max_speed) AS risk_level,
    avg(speed_kmh) AS avg_speed,
    count(*) AS total_events,
    count(*) FILTER (event_type = 'OVERSPEED') AS overspeed_events,
    count(*) FILTER (event_type = 'HARSH_BRAKE') AS harsh_brakes,
    refreshed
FROM (SELECT *, bool_or(is_new) OVER (PARTITION BY event_date) AS refreshed FROM labelled)
GROUP BY ALL
