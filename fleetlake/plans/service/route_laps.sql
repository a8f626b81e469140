-- uses: station_arrivals, route_stops
WITH laps AS (
    SELECT
        bus_id,
        route_id,
        stop_count,
        arrival_ts AS start_ts,
        lead(arrival_ts) OVER (PARTITION BY bus_id, route_id ORDER BY arrival_ts) AS end_ts
    FROM station_arrivals
    JOIN route_stops USING (station_no, route_id)
    WHERE stop_no = 0
)
SELECT
    bus_id,
    route_id,
    start_ts,
    end_ts,
    date_diff('microsecond', start_ts, end_ts) / 1e6 AS lap_s,
    count(DISTINCT station_no) AS stations_visited,
    count(DISTINCT station_no) = stop_count AS complete
FROM laps
JOIN station_arrivals USING (bus_id, route_id)
WHERE lap_s <= 7200 AND arrival_ts >= start_ts AND arrival_ts < end_ts
GROUP BY bus_id, route_id, start_ts, end_ts, stop_count
