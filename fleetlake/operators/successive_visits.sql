-- Two successive visits of a bus on one route, at most 900 seconds apart.
-- uses: station_arrivals, route_stops
WITH pairs AS (
    SELECT
        bus_id,
        station_no AS from_station,
        arrival_ts AS from_ts,
        lead(station_no) OVER in_order AS to_station,
        lead(arrival_ts) OVER in_order AS to_ts
    FROM station_arrivals
    WINDOW in_order AS (PARTITION BY bus_id ORDER BY arrival_ts, station_no)
)
SELECT
    pairs.*,
    a.route_id,
    a.stop_count,
    a.stop_no AS from_stop,
    b.stop_no AS to_stop,
    date_diff('microsecond', from_ts, to_ts) / 1e6 AS travel_s
FROM pairs
JOIN route_stops AS a ON a.station_no = from_station
JOIN route_stops AS b ON b.station_no = to_station AND b.route_id = a.route_id
WHERE to_ts <= from_ts + INTERVAL 900 SECOND
