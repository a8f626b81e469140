-- uses: unique_events
WITH nearest AS (
    SELECT
        a.event_id,
        a.bus_id,
        a.event_ts,
        b.event_id AS other_event_id,
        b.bus_id AS other_bus_id,
        great_circle_m(a.lat, a.lon, b.lat, b.lon) AS distance_m
    FROM unique_events AS a
    JOIN unique_events AS b
        ON b.event_ts BETWEEN a.event_ts - INTERVAL 5 SECOND AND a.event_ts + INTERVAL 5 SECOND
    WHERE a.acceleration_ms2 < -3 AND a.bus_id <> b.bus_id AND distance_m <= 50
    QUALIFY distance_m <= min(distance_m) OVER (PARTITION BY a.event_id) + 1e-6
)
SELECT * FROM nearest QUALIFY other_event_id = min(other_event_id) OVER (PARTITION BY event_id)
