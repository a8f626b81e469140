-- uses: unique_events
WITH marked AS (
    SELECT
        bus_id, station_no, route_id, event_ts,
        event_ts - lag(event_ts) OVER in_order > INTERVAL 120 SECOND AS begins
    FROM unique_events AS e
    JOIN stations AS s ON next_station = station_no
    WHERE round(e.lat * 1e6) = round(s.lat * 1e6) AND round(e.lon * 1e6) = round(s.lon * 1e6)
    WINDOW in_order AS (PARTITION BY bus_id, station_no ORDER BY event_ts)
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER in_order AS visit_no
    FROM marked
    WINDOW in_order AS (PARTITION BY bus_id, station_no ORDER BY event_ts)
)
SELECT
    bus_id,
    station_no,
    min(event_ts) AS arrival_ts,
    max(event_ts) AS departure_ts,
    route_id,
    count(*) AS event_count
FROM numbered
GROUP BY bus_id, station_no, route_id, visit_no
